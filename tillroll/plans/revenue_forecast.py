"""Weekly revenue forecasts, one model per store.

A store's level is the mean of its past weeks, recent ones weighing more. How fast
the weights fall is fitted to each store: the rate that would have forecast its last
weeks best. The level is multiplied by the season, which is how the whole chain's
revenue moved in the same weeks a year earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import as_date, date_lit, in_half_open_range, week_start
from tillroll.sources import read_from_folder

# The first forecast week (a Monday), how many weeks, and how recently a store must have traded.
FIRST_WEEK, HORIZON, RECENT_WEEKS = "2020-05-04", 8, 10
# Weeks that a level is made of, and by how much each week weighs less than the next.
LEVEL_WEEKS, RATES = 26, (0.05, 0.1, 0.2, 0.4, 0.8)
# Past forecasts that the rate is fitted to started so many weeks before the first week.
ORIGINS = (8, 12, 16)


def weekly_revenue(receipts: DataFrame, first_week, weeks: int) -> DataFrame:
    """store_id, ``ago`` (1 for the week before ``first_week``) and revenue of the ``weeks`` weeks before it."""
    start = as_date(first_week) - dt.timedelta(weeks=weeks)
    ago = (F.datediff(date_lit(first_week), week_start("rtl_txn_dt")) / 7).cast("int")
    return (receipts.where(in_half_open_range("rtl_txn_dt", start, first_week)).groupBy("store_id", ago.alias("ago"))
            .agg(F.coalesce(F.sum("turnover_no_vat_amt"), F.lit(0)).cast("double").alias("rto")))


def level(weeks: Column, skipped: int, rate: float) -> Column:
    """Weighted mean of an array of weeks, the latest first, without the first ``skipped``; NULLs don't count."""
    weights = F.array(*[F.lit((1 - rate) ** k) for k in range(LEVEL_WEEKS)])
    past = F.slice(weeks, skipped + 1, LEVEL_WEEKS)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))

    return F.try_divide(total(F.zip_with(past, weights, lambda x, w: x * w)),
                        total(F.zip_with(past, weights, lambda x, w: F.when(x.isNotNull(), w))))


def forecast_revenue(receipts: DataFrame, first_week=FIRST_WEEK, horizon: int = HORIZON,
                     recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """``forecast_rto`` for each of ``horizon`` ISO weeks and each store that traded in the ``recent_weeks`` before.

    Reads only receipts dated before ``first_week``. A week without receipts counts as 0
    from the store's first week on. Without revenue a year earlier there is no season.
    """
    first_week = as_date(first_week)
    length = max(ORIGINS) + LEVEL_WEEKS
    weekly = weekly_revenue(receipts, first_week, 52 + horizon)
    by_week = F.map_from_entries(F.collect_list(F.struct("ago", "rto")))
    opened = F.max("ago")
    stores = (weekly.groupBy("store_id").agg(by_week.alias("by_week"), opened.alias("opened"), F.min("ago").alias("latest"))
              .where(F.col("latest") <= recent_weeks)
              .select("store_id", F.transform(F.sequence(F.lit(1), F.lit(length)), lambda ago: F.when(
                  ago <= F.col("opened"), F.coalesce(F.col("by_week")[ago], F.lit(0.0)))).alias("weeks")))

    # Every past level and what it was off by, each computed once.
    stores = stores.select("*", *[level(F.col("weeks"), origin, rate).alias(f"level_{origin}_{place}")
                                  for origin in (0, *ORIGINS) for place, rate in enumerate(RATES)])

    def off(origin: int, place: int) -> Column:
        return F.aggregate(F.slice("weeks", origin - horizon + 1, horizon), F.lit(0.0), lambda total, week: total + F.coalesce(
            F.abs(week - F.col(f"level_{origin}_{place}")), F.lit(0.0)))

    fitted = F.array_min(F.array(*[F.struct(sum((off(origin, place) for origin in ORIGINS), F.lit(0.0)).alias("error"),
                                            F.col(f"level_0_{place}").alias("level")) for place in range(len(RATES))]))["level"]
    season = (weekly.where(F.col("ago") > 52 - horizon).groupBy("ago").agg(F.sum("rto").alias("rto")).agg(
        F.map_from_entries(F.collect_list(F.struct("ago", "rto"))).alias("year_ago"),
        F.avg(F.when(F.col("ago") > 52, F.col("rto"))).alias("before")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead")
    # The season is a single row.
    forecasts = stores.select("store_id", fitted.alias("level")).crossJoin(F.broadcast(season)).select("*", ahead)
    factor = F.when((F.col("before") > 0) & (F.col("year_ago")[52 - F.col("ahead")] > 0),
                    F.col("year_ago")[52 - F.col("ahead")] / F.col("before")).otherwise(1.0)
    week = F.weekofyear(F.date_add(date_lit(first_week), F.col("ahead") * 7))
    return forecasts.select("store_id", week.alias("week"), F.greatest(F.col("level") * factor, F.lit(0.0)).alias("forecast_rto"))


def store_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of ISO weeks 19 to 26 of 2020."""
    return forecast_revenue(read_from_folder(spark, tables_dir, "receipts"))
