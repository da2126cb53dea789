"""Revenue effect of a store pilot, measured as a difference in differences.

Each pilot store gets the control store whose weekly revenue before the pilot was
closest; its effect is how much more its mean weekly revenue changed than the
control's. Stores without revenue in any week before or during the pilot are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import store_week_revenue
from tillroll.operators.matching import control_pool, nearest_neighbours, pair_distances, panel_matrix, period_weeks
from tillroll.plans.store_panel import PANEL_END, PANEL_FORMAT, PANEL_START, PANEL_SUBJECT, panel_rows
from tillroll.sources import read_from_folder

PILOT_START, PILOT_END = "2020-05-04", "2020-06-29"


def match_each_once(pilots: DataFrame, candidates: DataFrame) -> DataFrame:
    """``store_id``, ``control_store`` and ``distance``: in ascending id, each pilot takes the nearest candidate left.

    A pilot store can find at most all other pilots' controls taken, so its nearest
    candidates, as many as there are pilots, are enough. They make one row for the
    pilot, whose size the number of stores bounds. Where no candidate is left, control
    and distance are NULL.
    """
    nearest = nearest_neighbours(pair_distances(pilots, candidates), max(1, pilots.count()))
    lists = (nearest.groupBy("store_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "distance"))).alias("near"))
             .agg(F.sort_array(F.collect_list(F.struct("store_id", "near"))).alias("pilots")))
    taken = F.aggregate("pilots", F.array().cast("array<bigint>"), lambda taken, pilot: F.array_append(
        taken, F.try_element_at(F.array_except(pilot["near"]["other_id"], taken), F.lit(1))))
    pairs = lists.select(F.explode(F.arrays_zip(F.col("pilots").alias("pilot"), taken.alias("control"))).alias("pair")).select(
        F.col("pair.pilot.store_id").alias("store_id"), F.col("pair.control").alias("control_store"))
    distances = nearest.select("store_id", F.col("other_id").alias("control_store"), "distance")
    return (pilots.select("store_id").join(pairs, "store_id", "left")
            .join(distances, ["store_id", "control_store"], "left"))


def pilot_effects(receipts: DataFrame, stores: DataFrame, pilot_stores: DataFrame, before=(PANEL_START, PANEL_END),
                  during=(PILOT_START, PILOT_END), unit_format: str = PANEL_FORMAT,
                  subject: int | None = PANEL_SUBJECT) -> DataFrame:
    """One row per store of ``pilot_stores`` (``store_id``) in the panel, with its control store and effect.

    The periods are half-open and must meet different ISO weeks. All other stores of
    the format and subject with revenue in every week are candidates for controls.
    """
    weeks_before, weeks_during = period_weeks(*before), period_weeks(*during)
    revenue = [store_week_revenue(panel_rows(receipts, stores, *period, unit_format, subject)) for period in (before, during)]
    weeks = panel_matrix(revenue[0].unionByName(revenue[1]), weeks_before + weeks_during).where(
        F.forall("weekly_rto_exact", lambda week: week.isNotNull()))

    def mean(first: int, number: int):
        total = F.aggregate(F.slice("weekly_rto_exact", first, number), F.lit(0).cast("decimal(38,2)"),
                            lambda a, b: (a + b).cast("decimal(38,2)"))
        return total.cast("double") / number

    n = len(weeks_before)
    panel = weeks.select("store_id", F.slice("weekly_rto_exact", 1, n).alias("weekly_rto_exact"), mean(1, n).alias("pre"),
                         mean(n + 1, len(weeks_during)).alias("post"))
    pilots, candidates = control_pool(panel, pilot_stores)
    controls = panel.select(F.col("store_id").alias("control_store"), F.col("pre").alias("control_pre"),
                            F.col("post").alias("control_post"))
    return (match_each_once(pilots, candidates).join(pilots, "store_id").join(controls, "control_store", "left")
            .select("store_id", "control_store", "distance", F.col("pre").alias("pilot_pre"), F.col("post").alias("pilot_post"),
                    "control_pre", "control_post",
                    ((F.col("post") - F.col("pre")) - (F.col("control_post") - F.col("control_pre"))).alias("effect")))


def mean_effect(effects: DataFrame) -> DataFrame:
    """Number of pairs, their mean effect and its standard error (NULL below two pairs), in one row."""
    return effects.agg(F.count("effect").alias("n_pairs"), F.avg("effect").alias("mean_effect"),
                       F.try_divide(F.stddev_samp("effect"), F.sqrt(F.count("effect"))).alias("std_error"))


def pilot_store_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects in May and June 2020, taking every store whose id is divisible by four as a pilot store."""
    stores = read_from_folder(spark, tables_dir, "stores")
    return pilot_effects(read_from_folder(spark, tables_dir, "receipts"), stores, stores.where(F.col("store_id") % 4 == 0))
