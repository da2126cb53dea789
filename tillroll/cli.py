"""Command-line entry points for the batch and incremental jobs.

Examples::

    spark-submit -m tillroll.cli weekly-mart --receipt-lines dw.receipt_lines \\
        --receipts dw.receipts --stores dw.stores --products dw.products \\
        --start 2019-11-04 --end 2019-12-08 --keyword попкорн --output /marts/weekly

    python -m tillroll.cli profile --receipts /data/receipts --stores /data/stores \\
        --start 2019-01-01 --end 2020-01-01 --format D --months 12 --output /marts/profile

Table arguments are catalog names or Parquet paths.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tillroll.plans.aa_design import AA_BINS, AA_ITERATIONS, AA_SEED, AA_SIZES, AADesign, run_aa_design_comparison
from tillroll.plans.customer_profile import (
    PROFILE_END,
    PROFILE_FORMAT,
    PROFILE_MONTHS,
    PROFILE_START,
    run_loyal_customer_profile,
)
from tillroll.plans.incremental import (
    merge_receipt_delivery,
    update_loyal_customer_profile,
    update_store_week_panel,
    update_weekly_category_mart,
)
from tillroll.plans.store_panel import PANEL_END, PANEL_FORMAT, PANEL_START, PANEL_SUBJECT, PANEL_WEEKS
from tillroll.plans.weekly_mart import (
    CHANNEL_FORMATS,
    MART_END,
    MART_KEYWORD,
    MART_START,
    run_weekly_category_mart,
    run_weekly_category_mart_keywords,
)
from tillroll.session import get_session
from tillroll.sources import read_table


def _subject(value: str) -> int | None:
    """A federal subject code, or ``any`` for every subject."""
    return None if value.lower() == "any" else int(value)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail receipt analytics on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)

    mart = jobs.add_parser("weekly-mart", help="weekly category mart for a keyword")
    for name in ("receipt-lines", "receipts", "stores", "products", "output"):
        mart.add_argument(f"--{name}", required=True)
    mart.add_argument("--start", default=MART_START)
    mart.add_argument("--end", default=MART_END, help="inclusive")
    mart.add_argument("--keyword", default=MART_KEYWORD)
    mart.add_argument("--keywords", default=None,
                      help="comma-separated; one mart with a keyword column, from one scan")
    mart.add_argument("--formats", default=",".join(CHANNEL_FORMATS))

    profile = jobs.add_parser("profile", help="loyal-customer profile")
    for name in ("receipts", "stores", "output"):
        profile.add_argument(f"--{name}", required=True)
    profile.add_argument("--start", default=PROFILE_START)
    profile.add_argument("--end", default=PROFILE_END, help="exclusive")
    profile.add_argument("--format", default=PROFILE_FORMAT)
    profile.add_argument("--months", type=int, default=PROFILE_MONTHS)

    aa = jobs.add_parser("aa-design", help="A/A comparison of random and matched control groups")
    for name in ("receipts", "stores", "output"):
        aa.add_argument(f"--{name}", required=True)
    aa.add_argument("--start", default=PANEL_START)
    aa.add_argument("--end", default=PANEL_END, help="exclusive")
    aa.add_argument("--format", default=PANEL_FORMAT)
    aa.add_argument("--subject", type=_subject, default=PANEL_SUBJECT, help="code, or 'any'")
    aa.add_argument("--weeks", type=int, default=PANEL_WEEKS)
    aa.add_argument("--sizes", default=",".join(map(str, AA_SIZES)))
    aa.add_argument("--iterations", type=int, default=AA_ITERATIONS)
    aa.add_argument("--seed", type=int, default=AA_SEED)
    aa.add_argument("--methods", default="random,nearest")
    aa.add_argument("--bins", type=int, default=AA_BINS)

    upd = jobs.add_parser("update-weekly-mart", help="incremental run of the weekly mart up to a cutoff")
    for name in ("receipt-lines", "receipts", "stores", "products", "state"):
        upd.add_argument(f"--{name}", required=True)
    upd.add_argument("--cutoff", default=None, help="ISO timestamp; default now")
    upd.add_argument("--start", default=MART_START)
    upd.add_argument("--end", default=MART_END)
    upd.add_argument("--keyword", default=MART_KEYWORD)

    updp = jobs.add_parser("update-profile", help="incremental run of the customer profile up to a cutoff")
    for name in ("receipts", "stores", "state"):
        updp.add_argument(f"--{name}", required=True)
    updp.add_argument("--cutoff", default=None, help="ISO timestamp; default now")
    updp.add_argument("--start", default=PROFILE_START)
    updp.add_argument("--end", default=PROFILE_END)
    updp.add_argument("--format", default=PROFILE_FORMAT)
    updp.add_argument("--months", type=int, default=PROFILE_MONTHS)

    updpanel = jobs.add_parser("update-panel", help="incremental run of the store-week panel up to a cutoff")
    for name in ("receipts", "stores", "state"):
        updpanel.add_argument(f"--{name}", required=True)
    updpanel.add_argument("--cutoff", default=None, help="ISO timestamp; default now")
    updpanel.add_argument("--start", default=PANEL_START)
    updpanel.add_argument("--end", default=PANEL_END, help="exclusive")
    updpanel.add_argument("--format", default=PANEL_FORMAT)
    updpanel.add_argument("--subject", type=_subject, default=PANEL_SUBJECT, help="code, or 'any'")
    updpanel.add_argument("--weeks", type=int, default=PANEL_WEEKS)

    merge = jobs.add_parser("merge-receipts", help="upsert one delivery of receipt headers by receipt id")
    for name in ("receipts", "state"):
        merge.add_argument(f"--{name}", required=True)
    merge.add_argument("--delivery", type=int, required=True, help="number of the delivery, rising in arrival order")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = get_session()
    cutoff = getattr(args, "cutoff", None) or dt.datetime.now(dt.timezone.utc)
    if args.job == "weekly-mart" and args.keywords:
        run_weekly_category_mart_keywords(spark, args.receipt_lines, args.receipts, args.stores, args.products,
                                          args.output, args.keywords.split(","), args.start, args.end,
                                          args.formats.split(","))
    elif args.job == "weekly-mart":
        run_weekly_category_mart(spark, args.receipt_lines, args.receipts, args.stores, args.products,
                                 args.output, args.start, args.end, args.keyword, args.formats.split(","))
    elif args.job == "profile":
        run_loyal_customer_profile(spark, args.receipts, args.stores, args.output, args.start, args.end,
                                   args.format, args.months)
    elif args.job == "aa-design":
        design = AADesign(start=args.start, end=args.end, unit_format=args.format, subject=args.subject,
                          weeks_num=args.weeks, sizes=[int(k) for k in args.sizes.split(",")],
                          iterations=args.iterations, seed=args.seed, methods=args.methods.split(","),
                          bins=args.bins)
        run_aa_design_comparison(spark, args.receipts, args.stores, args.output, design)
    elif args.job == "update-weekly-mart":
        update_weekly_category_mart(
            read_table(spark, args.receipt_lines, "receipt_lines"), read_table(spark, args.receipts, "receipts"),
            read_table(spark, args.stores, "stores"), read_table(spark, args.products, "products"),
            args.state, cutoff, args.start, args.end, args.keyword)
    elif args.job == "update-profile":
        update_loyal_customer_profile(
            read_table(spark, args.receipts, "receipts"), read_table(spark, args.stores, "stores"),
            args.state, cutoff, args.start, args.end, args.format, args.months)
    elif args.job == "update-panel":
        update_store_week_panel(
            read_table(spark, args.receipts, "receipts"), read_table(spark, args.stores, "stores"),
            args.state, cutoff, args.start, args.end, args.format, args.subject, args.weeks)
    elif args.job == "merge-receipts":
        merge_receipt_delivery(read_table(spark, args.receipts, "receipts"), args.state, args.delivery)


if __name__ == "__main__":
    main()
