"""Grouped aggregations: the weekly mart, card activity and metrics, store panels.

Aggregations are written so that Spark can combine map-side before it shuffles:
a hot key (a busy online store, a cashier loyalty card swiped for thousands of
shoppers) reaches the shuffle as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import iso_week, line_margin, recode_channel, safe_ratio

CARD = "loyalty_card_no"


def deal_out(rows: DataFrame, n_rows: float, *keys: str, most: int = 250_000) -> DataFrame:
    """``rows`` dealt by ``keys`` to one task for every ``most`` of ``n_rows``.

    For grouping by keys that seldom repeat: combining them before the shuffle
    saves nothing and takes memory for nearly every row that a task reads. Dealt
    out first, a task holds a bounded number of groups however large the table is.
    Spark writes to up to 200 tasks without keeping rows in memory, so there are
    more only if each would get over eight times ``most``.
    """
    tasks = max(1, min(200, math.ceil(n_rows / most)), math.ceil(n_rows / (8 * most)))
    return rows.repartition(tasks, *keys)


def weekly_sales_agg(star: DataFrame, exact_distinct: bool = True,
                     extra_keys: Sequence[str] = ()) -> DataFrame:
    """Revenue, distinct products and margin per channel, store, category and week.

    ``star`` is the output of ``star_join`` carrying the header's ``rtl_txn_dt``.
    The week is the ISO week of the receipt date, without the year. The margin
    sums revenue minus cost over lines with a known cost; it is not the
    difference of the two sums. With ``exact_distinct=False`` the product count
    comes from a theta sketch (see ``approx_distinct_products``).
    ``extra_keys`` are columns of ``star`` that lead the grouping key.
    """
    rows = star.select(
        *extra_keys,
        recode_channel().alias("shop_type"),
        F.col("store_id").alias("plant"),
        F.col("plu_hierarchy_lvl_2_desc").alias("ui2_name"),
        iso_week("rtl_txn_dt").alias("week"),
        "plu_id",
        "turnover_no_vat_amt",
        line_margin().alias("marg"),
    )
    keys = [*extra_keys, "shop_type", "plant", "ui2_name", "week"]
    traffic = (F.count_distinct("plu_id") if exact_distinct
               else approx_distinct_products("plu_id"))
    return rows.groupBy(*keys).agg(
        F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("total_rto"),
        traffic.cast("bigint").alias("total_traffic"),
        F.sum("marg").cast("decimal(29,2)").alias("front_marginality"),
    )


def approx_distinct_products(col: str, lg_nom_entries: int = 12) -> F.Column:
    """Distinct count estimate from a DataSketches theta sketch.

    Until a group holds 2^lg_nom_entries distinct values (4,096 by default) the
    sketch keeps every value's 64-bit hash, so the count is exact unless two
    values collide (about n^2 / 2^65 for n values: below 1e-16 for a group of
    50). Beyond that it keeps the smallest hashes, with a relative standard
    error of about 1.6%. Memory per group is bounded, sketches merge map-side,
    and repeated rows never change a sketch.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_nom_entries))


def distinct_period_count(df: DataFrame, key: str, period: str, alias: str,
                          key_alias: str | None = None) -> DataFrame:
    """Number of distinct ``period`` values per ``key``."""
    return df.groupBy(F.col(key).alias(key_alias or key)).agg(
        F.count_distinct(period).alias(alias))


def card_base(enriched: DataFrame) -> DataFrame:
    """Enriched loyalty receipts combined to one row per card, store, month and weekday.

    Every card-level figure is derived from this table, which is a small fraction
    of the receipts and is combined map-side, so the hot cashier cards shuffle as
    one partial row per task. ``visits`` counts non-NULL receipt ids.
    """
    return enriched.groupBy(CARD, "plant", "region_nm", "month", "weekday").agg(
        F.sum("turnover_no_vat_amt").alias("rto"),
        F.count("rtl_txn_id").alias("visits"),
    )


def card_month_activity(base: DataFrame) -> DataFrame:
    """Distinct months with receipts per card."""
    return base.groupBy(F.col(CARD).alias("zloyid")).agg(
        F.count_distinct("month").alias("active_month_num"))


def active_cards(base: DataFrame, month_num: int) -> DataFrame:
    """Cards whose receipts fall in exactly ``month_num`` distinct months."""
    return card_month_activity(base).where(F.col("active_month_num") == F.lit(month_num)).select("zloyid")


WEEKDAY_VISITS = [f"visits_{day}" for day in range(1, 8)]


def _flag(col: str) -> F.Column:
    """An integer with the bit set that ``col`` names."""
    return F.call_function("shiftleft", F.lit(1), F.col(col))


def card_store_partials(enriched: DataFrame) -> DataFrame:
    """Enriched loyalty receipts combined to one row per card and store.

    Returns ``loyalty_card_no, plant, region_nm, rto, visits``, bit masks of the
    ``months`` and ``weekdays`` with receipts, and the visits of each weekday
    (``visits_1`` is Sunday). ``visits`` counts non-NULL receipt ids. A store listed
    with several regions has a row for each. Rows of disjoint receipt sets can be
    unioned and passed on together.
    """
    by_weekday = [F.count(F.when(F.col("weekday") == day, F.col("rtl_txn_id"))).alias(name)
                  for day, name in enumerate(WEEKDAY_VISITS, 1)]
    return enriched.groupBy(CARD, "plant", "region_nm").agg(
        F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("rto"),
        F.count("rtl_txn_id").alias("visits"),
        F.bit_or(_flag("month")).alias("months"),
        F.bit_or(_flag("weekday")).alias("weekdays"),
        *by_weekday)


def _added_partials() -> list[F.Column]:
    return [F.sum("rto").cast("decimal(28,2)").alias("rto"),
            F.bit_or("months").alias("months"), F.bit_or("weekdays").alias("weekdays"),
            *[F.sum(name).alias(name) for name in ("visits", *WEEKDAY_VISITS)]]


def merge_card_store_partials(partials: DataFrame) -> DataFrame:
    """Add up partial rows that repeat a card, store and region."""
    merged = partials.groupBy(CARD, "plant", "region_nm").agg(*_added_partials())
    return merged.select(*partials.columns)


def card_figures(partials: DataFrame, month_num: int) -> DataFrame:
    """Every card-level figure from the partial rows of its stores.

    Returns ``zloyid, total_rto, total_traffic, n_plants, avg_check,
    avg_monthly_rto, avg_monthly_traffic, n_regions, most_freq_plant,
    most_freq_weekday, active_month_num``. Averages divide by ``month_num``
    whatever the card's own months; the average check is NULL without visits.
    Favourites go to the most visits, ties to the smallest value.

    One shuffle by card serves both groupings. A card has at most one row per
    store and slice there, so a cashier card is no hot key.
    """
    stores = (partials.repartition(CARD).groupBy(CARD, "plant")
              .agg(*_added_partials(), F.collect_set("region_nm").alias("regions")))
    cards = stores.groupBy(F.col(CARD).alias("zloyid")).agg(
        *_added_partials(),
        F.count(F.lit(1)).alias("n_plants"),
        F.size(F.array_distinct(F.flatten(F.collect_set("regions")))).cast("bigint").alias("n_regions"),
        F.min_by("plant", F.struct(-F.col("visits"), F.col("plant"))).alias("most_freq_plant"))
    # Weekdays with receipts, busiest first; one may have no visit if its receipts have no id.
    weekdays = F.array(*[F.when(F.col("weekdays").bitwiseAND(F.lit(1 << day)) != 0,
                                F.struct((-F.col(name)).alias("order"), F.lit(day).alias("weekday")))
                         for day, name in enumerate(WEEKDAY_VISITS, 1)])
    return cards.select(
        "zloyid",
        F.col("rto").alias("total_rto"),
        F.col("visits").alias("total_traffic"),
        "n_plants",
        safe_ratio(F.col("rto"), F.col("visits")).alias("avg_check"),
        (F.col("rto").cast("double") / F.lit(float(month_num))).alias("avg_monthly_rto"),
        (F.col("visits").cast("double") / F.lit(float(month_num))).alias("avg_monthly_traffic"),
        "n_regions",
        "most_freq_plant",
        F.array_min(weekdays)["weekday"].alias("most_freq_weekday"),
        F.bit_count("months").cast("bigint").alias("active_month_num"))


def card_summary(enriched: DataFrame, month_num: int) -> DataFrame:
    """Every card-level figure of the enriched loyalty receipts in one pass.

    The receipts are scanned once and reach the first shuffle as at most one row
    per card and store of each task.
    """
    return card_figures(card_store_partials(enriched), month_num)


def visit_counts(base: DataFrame, col: str) -> DataFrame:
    """Visits (rows with a non-NULL receipt id) per card and value of ``col``."""
    return base.groupBy(F.col(CARD).alias("zloyid"), F.col(col)).agg(
        F.sum("visits").cast("bigint").alias("visit_cnt"))


def most_frequent_value(visits: DataFrame, col: str, key: str = "zloyid",
                        count_col: str = "visit_cnt") -> DataFrame:
    """Each key's value of ``col`` with the highest count; ties go to the smallest value.

    A single grouped ``min_by`` over (negated count, NULL flag, value): no window
    sort, and the aggregation combines map-side. NULL values lose ties.
    """
    order = F.struct(-F.col(count_col), F.col(col).isNull(), F.col(col))
    return visits.groupBy(key).agg(F.min_by(F.col(col), order).alias(f"most_freq_{col}"))


def store_week_revenue(rows: DataFrame) -> DataFrame:
    """Revenue per store and ISO week; NULL when every turnover is NULL."""
    return rows.groupBy("store_id", "week").agg(
        F.sum("turnover_no_vat_amt").cast("decimal(28,2)").alias("total_rto"))


def store_week_activity(revenue: DataFrame) -> DataFrame:
    """Distinct weeks per store, from the store-week revenue rows."""
    return revenue.groupBy("store_id").agg(F.count(F.lit(1)).alias("active_weeks_cnt"))


def active_store_weeks(revenue: DataFrame, weeks_num: int) -> DataFrame:
    """Store-week revenue rows of stores present in exactly ``weeks_num`` weeks.

    A window count per store keeps this to one shuffle by store.
    """
    n_weeks = F.count(F.lit(1)).over(Window.partitionBy("store_id"))
    return revenue.withColumn("_n_weeks", n_weeks).where(
        F.col("_n_weeks") == F.lit(weeks_num)).drop("_n_weeks")
