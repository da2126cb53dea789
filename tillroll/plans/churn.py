"""Which loyalty cards will stay away: a churn probability for every card.

A logistic regression learns from the past: features as they stood one forecast
period ago, and whether each card has been seen since. The same features as they
stand now give the scores, so nothing after the scoring date is ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import as_date, date_lit, has_loyalty_card, in_half_open_range
from tillroll.sources import read_from_folder

SCORING_DATE = "2020-04-01"
# Cards are scored if seen in the year before; they are lost if not seen for so long after.
HISTORY_MONTHS, ABSENCE_MONTHS = 12, 3
FEATURES = ["visits_month", "visits_quarter", "visits_half", "visits", "absence", "absence_days", "age", "absence_in_gaps",
            "single_visit", "single_visit_absence", "absence_days_2", "absence_visits", "absence_2"]


def months_before(date: dt.date, months: int) -> dt.date:
    """The first of the month ``months`` earlier; ``date`` must be the first of a month."""
    if date.day != 1:
        raise ValueError("churn is scored as of the first of a month")
    month = date.year * 12 + date.month - 1 - months
    return dt.date(month // 12, month % 12 + 1, 1)


def card_features(receipts: DataFrame, date, history_months: int = HISTORY_MONTHS) -> DataFrame:
    """``zloyid`` and ``FEATURES`` of the cards seen in the months before ``date``, from receipts before it.

    Visits are distinct dates. Receipts are reduced to one row per card and date first,
    so a card swiped for everybody costs no more than its dates.
    """
    date = as_date(date)
    days = (receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", months_before(date, history_months), date))
            .select(F.col("loyalty_card_no").alias("zloyid"), F.datediff(date_lit(date), "rtl_txn_dt").alias("ago")).distinct())
    cards = days.groupBy("zloyid").agg(
        F.min("ago").alias("last"), F.max("ago").alias("first"), F.count("*").alias("n"),
        *[F.count_if(F.col("ago") <= n).alias(f"n{n}") for n in (30, 91, 182)])
    gap = (F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1))
    single = (F.col("n") == 1).cast("double")
    values = [F.log1p("n30"), F.log1p("n91"), F.log1p("n182"), F.log1p("n"), F.log("last"), F.col("last") / 100, F.log("first"),
              F.log1p(F.col("last") / (gap + 3)), single, single * F.log("last"), F.pow(F.col("last") / 100, 2),
              F.log("last") * F.log1p("n"), F.pow(F.log("last"), 2)]
    return cards.select("zloyid", *[v.alias(name) for name, v in zip(FEATURES, values)])


def churn_scores(receipts: DataFrame, date=SCORING_DATE, history_months: int = HISTORY_MONTHS,
                 absence_months: int = ABSENCE_MONTHS) -> DataFrame:
    """``zloyid`` and ``churn_prob``, the probability of no receipt in the ``absence_months`` from ``date`` on.

    Covers the cards seen in the ``history_months`` before ``date``. Without any card to
    learn from, every probability is one half.
    """
    date = as_date(date)
    earlier = months_before(date, absence_months)
    seen = (receipts.where(has_loyalty_card() & in_half_open_range("rtl_txn_dt", earlier, date))
            .select(F.col("loyalty_card_no").alias("zloyid")).distinct().withColumn("label", F.lit(0.0)))
    known = (card_features(receipts, earlier, history_months).join(seen, "zloyid", "left")
             .withColumn("label", F.coalesce("label", F.lit(1.0))))
    cards = card_features(receipts, date, history_months)
    if not known.head(1):
        return cards.select("zloyid", F.lit(0.5).alias("churn_prob"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.transform(known).select("features", "label"))
    scored = model.transform(vectors.transform(cards).select("zloyid", "features"))
    # Sums of floats depend on the order of rows in their last digits.
    return scored.select("zloyid", F.round(vector_to_array("probability")[1], 6).alias("churn_prob"))


def loyalty_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probabilities as of April 2020."""
    return churn_scores(read_from_folder(spark, tables_dir, "receipts"))
