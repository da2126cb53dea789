"""A/A experiment statistics: per-trial group differences, their summary, their
histogram and the theoretical spread of the random design.

An arm's value is the mean over weeks of the arm's mean weekly revenue, skipping
NULL cells at both steps. Means are taken on decimals, so a trial's outcome does
not depend on partitioning or summation order; it becomes a double at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIAL = ["method", "group_size", "iteration"]
SERIES = ["method", "group_size"]


def arm_membership(random_arms: DataFrame, matches: DataFrame) -> DataFrame:
    """Both designs' arms as ``method, group_size, iteration, arm, store_id`` rows."""
    random_rows = random_arms.select(F.lit("random").alias("method"), "group_size", "iteration",
                                     "arm", "store_id")
    matched = matches.select(F.lit("nearest").alias("method"), "group_size", "iteration",
                             F.explode(F.array(
                                 F.struct(F.lit(1).alias("arm"), F.col("arm1_store").alias("store_id")),
                                 F.struct(F.lit(2).alias("arm"), F.col("matched_store").alias("store_id"))
                             )).alias("_m")).select("method", "group_size", "iteration", "_m.*")
    return random_rows.unionByName(matched)


def trial_differences(membership: DataFrame, panel: DataFrame) -> DataFrame:
    """Per trial: arm 1 minus arm 2 as ``mean_diff``."""
    weekly = (membership.join(panel, "store_id")
              .groupBy(*TRIAL, "arm", "week").agg(F.avg("total_rto").alias("_week_mean")))
    # Each (arm, week) is one row, so an arm's value is the average of its rows'
    # weekly means (NULL weeks skipped): one aggregation per trial for both arms.
    return weekly.groupBy(*TRIAL).agg(
        (F.avg(F.when(F.col("arm") == 1, F.col("_week_mean")))
         - F.avg(F.when(F.col("arm") == 2, F.col("_week_mean")))).cast("double").alias("mean_diff"))


def mean_diffs(membership: DataFrame, panel: DataFrame) -> DataFrame:
    """Per trial: both arms as sorted id arrays and arm 1 minus arm 2.

    ``membership`` is read twice.
    """
    arms = membership.groupBy(*TRIAL).agg(
        F.array_sort(F.collect_list(F.when(F.col("arm") == 1, F.col("store_id")))).alias("arm1"),
        F.array_sort(F.collect_list(F.when(F.col("arm") == 2, F.col("store_id")))).alias("arm2"))
    return (arms.join(trial_differences(membership, panel), TRIAL)
            .select(*TRIAL, "arm1", "arm2", "mean_diff"))


def aa_summary(diffs: DataFrame) -> DataFrame:
    """Mean and population standard deviation of the outcomes per method and size."""
    return diffs.groupBy(*SERIES).agg(F.avg("mean_diff").alias("mean"),
                                      F.stddev_pop("mean_diff").alias("std"))


def aa_histogram(diffs: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width density histogram of each method and size's outcomes.

    Bins run from the series' minimum to its maximum and are numbered from 0;
    the last bin is closed; a constant series v spans v - 0.5 to v + 0.5. A value
    is placed by its offset from the minimum and then checked against the bin
    edges, so values on an edge land in the upper bin. Empty bins are listed with
    n = 0, and density = n / (count * width) so that the areas sum to 1.
    """
    stats = diffs.groupBy(*SERIES).agg(F.min("mean_diff").alias("_min"),
                                       F.max("mean_diff").alias("_max"),
                                       F.count("mean_diff").alias("_total"))
    flat = F.col("_max") == F.col("_min")
    stats = stats.select(*SERIES, "_total",
                         F.when(flat, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                         F.when(flat, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(b):
        return F.when(b >= F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + b * step)

    guess = F.least(F.greatest(F.floor((F.col("mean_diff") - F.col("_lo")) / step), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    placed = (diffs.where(F.col("mean_diff").isNotNull()).join(stats, SERIES)
              .withColumn("_g", guess)
              .withColumn("_g", F.when(F.col("mean_diff") < edge(F.col("_g")), F.col("_g") - 1)
                          .otherwise(F.col("_g")))
              .withColumn("bin", F.when((F.col("mean_diff") >= edge(F.col("_g") + 1))
                                        & (F.col("_g") < bins - 1), F.col("_g") + 1)
                          .otherwise(F.col("_g")))
              .groupBy(*SERIES, "bin").agg(F.count(F.lit(1)).alias("n")))
    every_bin = stats.select(*SERIES, "_total", "_lo", "_hi",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (every_bin.join(placed, [*SERIES, "bin"], "left")
            .select(*SERIES, F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin")).alias("bin_lo"),
                    edge(F.col("bin") + 1).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "_total")
            .withColumn("density", F.col("n") / (F.col("_total") * (F.col("bin_hi") - F.col("bin_lo"))))
            .drop("_total"))


def random_std_theory(panel: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """sqrt(2 S^2 / k) per feasible k, S^2 being the n-1 variance of store means.

    Under the random design on a complete panel this is the exact standard
    deviation of the outcome.
    """
    store_means = panel.groupBy("store_id").agg(F.avg("total_rto").cast("double").alias("_m"))
    stats = store_means.agg(F.count(F.lit(1)).alias("n_stores"), F.var_samp("_m").alias("store_mean_var"))
    sizes_col = F.filter(F.array(*[F.lit(int(k)) for k in sizes]),
                         lambda k: (k * 2 <= F.col("n_stores")) & (k > 0))
    return (stats.select(F.explode(sizes_col).alias("group_size"),
                         F.col("n_stores").cast("bigint").alias("n_stores"), "store_mean_var")
            .withColumn("group_size", F.col("group_size").cast("int"))
            .withColumn("theory_std", F.sqrt(F.lit(2.0) * F.col("store_mean_var") / F.col("group_size"))))


def minimum_detectable_effect(summary: DataFrame, panel: DataFrame, alpha: float = 0.05,
                              power: float = 0.8) -> DataFrame:
    """The smallest true difference a test of each design and size would detect.

    With the A/A spread ``std`` of the no-treatment difference, a two-sided
    test at level ``alpha`` with the given ``power`` detects differences of
    (z(1 - alpha/2) + z(power)) * std; z is the standard normal quantile. The
    share divides that by the panel's mean store-week revenue. Returns
    ``method, group_size, std, mde, mde_share``.
    """
    if not (0 < alpha < 1 and 0 < power < 1):
        raise ValueError("alpha and power must lie strictly between 0 and 1")
    factor = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    # One number per panel, computed by a global aggregate.
    level = panel.agg(F.avg("total_rto").cast("double").alias("_level")).first()["_level"]
    mde = F.col("std") * F.lit(factor)
    share = F.try_divide(mde, F.lit(level).cast("double"))
    return summary.select(*SERIES, "std", mde.alias("mde"), share.alias("mde_share"))
