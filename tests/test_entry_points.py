"""Entry points read tables by name or path, write to the output folder, and
replace earlier output; sinks round-trip."""

from __future__ import annotations

import os

import pytest

from compare import compare
from tillroll import cli
from tillroll.plans.state import CommitLog
from tillroll.plans.aa_design import AADesign, run_aa_design_comparison
from tillroll.plans.customer_profile import loyal_customer_profile, run_loyal_customer_profile
from tillroll.plans.weekly_mart import run_weekly_category_mart, weekly_category_mart
from tillroll.sources import table_path, write_json, write_parquet


def test_weekly_mart_entry_point_overwrites(spark, sf01, scratch):
    out = os.path.join(scratch, "mart")
    paths = [table_path(sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")]
    run_weekly_category_mart(spark, *paths, out, keyword="нет такого слова")
    assert spark.read.parquet(out).count() == 0
    written = run_weekly_category_mart(spark, *paths, out)
    assert compare(written.collect(), weekly_category_mart(spark, sf01).collect())[0]


def test_tables_by_catalog_name(spark, sf01, scratch):
    for t in ("receipts", "stores"):
        spark.read.parquet(table_path(sf01, t)).createOrReplaceTempView(f"raw_{t}")
    out = os.path.join(scratch, "profile")
    written = run_loyal_customer_profile(spark, "raw_receipts", "raw_stores", out)
    assert compare(written.collect(), loyal_customer_profile(spark, sf01).collect())[0]


def test_cli_weekly_mart(spark, sf01, scratch):
    out = os.path.join(scratch, "cli_mart")
    cli.main(["weekly-mart", "--receipt-lines", table_path(sf01, "receipt_lines"),
              "--receipts", table_path(sf01, "receipts"), "--stores", table_path(sf01, "stores"),
              "--products", table_path(sf01, "products"), "--output", out])
    assert compare(spark.read.parquet(out).collect(), weekly_category_mart(spark, sf01).collect())[0]


def test_cli_keywords_mart_and_panel_update(spark, sf01, scratch):
    out = os.path.join(scratch, "cli_keywords")
    cli.main(["weekly-mart", "--receipt-lines", table_path(sf01, "receipt_lines"),
              "--receipts", table_path(sf01, "receipts"), "--stores", table_path(sf01, "stores"),
              "--products", table_path(sf01, "products"), "--output", out, "--keywords", "попкорн,чипсы"])
    written = spark.read.parquet(out)
    assert written.columns[0] == "keyword"
    popcorn = [tuple(r)[1:] for r in written.where("keyword = 'попкорн'").collect()]
    assert compare(popcorn, weekly_category_mart(spark, sf01).collect())[0]
    state = os.path.join(scratch, "cli_panel")
    cli.main(["update-panel", "--receipts", table_path(sf01, "receipts"), "--stores", table_path(sf01, "stores"),
              "--state", state, "--subject", "any"])
    panel = CommitLog(spark, state).read("panel", "store_id bigint, week int, total_rto decimal(28,2)")
    assert panel.select("store_id").distinct().count() == 8


def test_aa_entry_point_writes_summary_and_histogram(spark, sf1, scratch):
    out = os.path.join(scratch, "aa")
    design = AADesign(sizes=(5,), iterations=200)
    summary = run_aa_design_comparison(spark, table_path(sf1, "receipts"), table_path(sf1, "stores"), out, design)
    assert sorted((r.method, r.group_size) for r in summary.collect()) == [("nearest", 5), ("random", 5)]
    hist = spark.read.parquet(os.path.join(out, "histogram"))
    assert hist.count() == 2 * 50
    trials = spark.read.parquet(os.path.join(out, "trials"))
    assert trials.count() == 2 * 200
    mde = {(r.method, r.group_size): r.mde for r in spark.read.parquet(os.path.join(out, "mde")).collect()}
    assert mde == pytest.approx({(r.method, r.group_size): 2.801585 * r.std for r in summary.collect()}, rel=1e-6)
    with pytest.raises(ValueError, match="unknown A/A design"):
        run_aa_design_comparison(spark, table_path(sf1, "receipts"), table_path(sf1, "stores"), out,
                                 AADesign(methods=("random", "closest")))


def test_sinks_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
    write_parquet(df, os.path.join(scratch, "p"))
    write_parquet(df, os.path.join(scratch, "p"), single_file=True)
    assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "p")).collect())) == [(1, "a"), (2, None)]
    write_json(df, os.path.join(scratch, "j"))
    back = spark.read.schema("id bigint, v string").json(os.path.join(scratch, "j"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(1, "a"), (2, None)], key=repr)
