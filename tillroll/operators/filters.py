"""Row filters and projections on the four retail tables.

Each filter projects only the columns its consumers need, so column pruning and
the date predicates reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    contains_keyword,
    has_loyalty_card,
    in_closed_range,
    in_half_open_range,
    iso_week,
)


def lines_in_period(lines: DataFrame, start, end) -> DataFrame:
    """Receipt lines whose own date lies in ``[start, end]``.

    Keeps every matching row, repeats included; a NULL date never matches.
    Returns the three keys, revenue and cost.
    """
    return lines.where(in_closed_range("rtl_txn_dt", start, end)).select(
        "rtl_txn_id", "store_id", "plu_id", "turnover_no_vat_amt", "prime_cost_no_vat_amt")


def loyalty_receipts(receipts: DataFrame, start, end) -> DataFrame:
    """Receipt headers in ``[start, end]`` that carry a loyalty card.

    A card is anything but NULL or ``''``: a card of only spaces counts, with no
    trimming. Repeated rows and rows with a NULL id are kept.
    """
    return receipts.where(
        has_loyalty_card() & in_closed_range("rtl_txn_dt", start, end)
    ).select("rtl_txn_id", "rtl_txn_dt")


def receipts_in_period_with_week(receipts: DataFrame, start, end) -> DataFrame:
    """Receipt headers in ``[start, end)``, any card or none, with the ISO week."""
    return receipts.where(in_half_open_range("rtl_txn_dt", start, end)).select(
        "store_id", "rtl_txn_dt", iso_week("rtl_txn_dt").alias("week"), "turnover_no_vat_amt")


def stores_by_format(stores: DataFrame, formats: Iterable[str]) -> DataFrame:
    """Stores whose format code equals one of ``formats`` exactly.

    The comparison is case- and space-sensitive and NULL matches nothing.
    """
    return stores.where(F.col("financial_unit_format_dk").isin(list(formats))).select(
        "store_id", "financial_unit_format_dk")


def stores_by_format_subject(stores: DataFrame, unit_format: str, subject: int | None) -> DataFrame:
    """Stores of one exact format code in one federal subject (``None``: any subject)."""
    condition = F.col("financial_unit_format_dk") == F.lit(unit_format)
    if subject is not None:
        condition = condition & (F.col("federal_subject_dk") == F.lit(subject))
    return stores.where(condition).select("store_id")


def products_by_keyword(products: DataFrame, keyword: str) -> DataFrame:
    """Products whose level-4 description contains ``keyword``, case ignored.

    Only case is folded (Cyrillic included); hyphens, look-alike Latin letters
    and decomposed characters are left as they are, so they do not match.
    """
    return products.where(contains_keyword("plu_hierarchy_lvl_4_desc", keyword)).select(
        "plu_id", "plu_hierarchy_lvl_2_desc")


def products_by_keywords(products: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Products whose level-4 description contains any of ``keywords``, one row
    per matching (keyword, product); a product matching two keywords appears
    under both.

    Returns ``keyword, plu_id, plu_hierarchy_lvl_2_desc``. The keyword list is
    the caller's and is expanded against the product dimension with a
    generator, not a join; the test per pair is the one of
    ``products_by_keyword``.
    """
    if not keywords:
        raise ValueError("at least one keyword is needed")
    keyword_col = F.explode(F.array(*[F.lit(k) for k in dict.fromkeys(keywords)]))
    description = F.lower(F.col("plu_hierarchy_lvl_4_desc"))
    return (products.select("plu_id", "plu_hierarchy_lvl_2_desc", description.alias("_desc"),
                            keyword_col.alias("keyword"))
            .where(F.coalesce(F.col("_desc").contains(F.lower(F.col("keyword"))), F.lit(False)))
            .select("keyword", "plu_id", "plu_hierarchy_lvl_2_desc"))
