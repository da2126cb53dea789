"""Store similarity: the wide weekly panel, pair distances, nearest neighbours and
greedy control-store matching.

Units are stores of one format and subject, so their number is bounded by the
store dimension (hundreds to a few thousand), while the facts behind the panel
grow without bound. The pair table is quadratic in the number of stores by
definition; it is computed once per job and reused by every trial.

Distances compare exactly: squared differences are summed as decimals, so equal
distances are really equal and ties go to the smaller store id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import as_date

PANEL_INCOMPLETE = "incomplete store panel: an active store-week has no revenue"


def period_weeks(start, end) -> list[int]:
    """ISO week numbers met in ``[start, end)``, in calendar order, each once."""
    first, stop = as_date(start), as_date(end)
    weeks: list[int] = []
    day = first
    while day < stop:
        week = day.isocalendar().week
        if week not in weeks:
            weeks.append(week)
        day += dt.timedelta(days=1)
    return weeks


def panel_matrix(panel: DataFrame, weeks: list[int]) -> DataFrame:
    """One row per store with its weekly revenues in ``weeks`` order.

    ``weekly_rto`` is the double vector, converted after the exact sum, and
    ``weekly_rto_exact`` keeps the decimals for exact distance comparison.
    A week without a row is NULL, never zero.
    """
    week_array = F.array(*[F.lit(w) for w in weeks])
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "total_rto")))
    exact = F.transform(week_array, lambda w: F.col("_by_week")[w])
    return (panel.groupBy("store_id").agg(by_week.alias("_by_week"))
            .select("store_id",
                    F.transform(exact, lambda v: v.cast("double")).alias("weekly_rto"),
                    exact.alias("weekly_rto_exact")))


def require_complete(matrix: DataFrame) -> DataFrame:
    """Fail the job at runtime if any store's vector has a NULL week."""
    incomplete = F.exists("weekly_rto_exact", lambda v: v.isNull())
    # As a filter the check also runs when no column of the result is read.
    return matrix.where(F.when(incomplete, F.raise_error(F.lit(PANEL_INCOMPLETE)).cast("boolean")).otherwise(True))


def complete_stores(panel: DataFrame) -> DataFrame:
    """The rows of the stores whose revenue is known in every week.

    One unknown week leaves a store's mean and all its distances undefined.
    """
    unknown = F.count_if(F.col("total_rto").isNull()).over(Window.partitionBy("store_id"))
    return panel.withColumn("_unknown", unknown).where(F.col("_unknown") == 0).drop("_unknown")


def control_pool(stores: DataFrame, group: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``stores`` that are in ``group`` and those outside it, by ``store_id``.

    Stores of the group that ``stores`` lacks are in neither.
    """
    ids = group.select("store_id")
    return stores.join(ids, "store_id", "left_semi"), stores.join(ids, "store_id", "left_anti")


def pair_distances(matrix: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Euclidean distance for every ordered pair of distinct stores, or from ``matrix`` to ``others``.

    Returns ``store_id, other_id, sq_distance`` (exact decimal) and ``distance``.
    The self-join has only the inequality as condition: the output is every
    ordered pair by definition. Spark broadcasts the smaller side when its
    measured size allows it, else plans a distributed cartesian product.
    """
    zero = F.lit(0).cast("decimal(38,4)")
    a = matrix.select(F.col("store_id"), F.col("weekly_rto_exact").alias("_a"))
    b = (others or matrix).select(F.col("store_id").alias("other_id"), F.col("weekly_rto_exact").alias("_b"))
    sq = F.aggregate(F.zip_with("_a", "_b", lambda x, y: (x - y) * (x - y)), zero,
                     lambda acc, v: acc + v)
    return (a.join(b, F.col("store_id") != F.col("other_id"))
            .select("store_id", "other_id", sq.alias("sq_distance"))
            .withColumn("distance", F.sqrt(F.col("sq_distance").cast("double"))))


def nearest_neighbours(distances: DataFrame, m: int) -> DataFrame:
    """Each store's ``m`` closest other stores, ranked 1..m, ties to the smaller id."""
    order = Window.partitionBy("store_id").orderBy("sq_distance", "other_id")
    return (distances.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(m))
            .select("store_id", F.col("rank").cast("int").alias("rank"), "other_id",
                    "distance", "sq_distance"))


def neighbour_lists(distances: DataFrame, m: int) -> DataFrame:
    """Per store, its ``m`` nearest stores as ordered arrays of ids and distances."""
    ranked = nearest_neighbours(distances, m)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "other_id", "distance")))
    return (ranked.groupBy("store_id").agg(ordered.alias("_nb"))
            .select("store_id",
                    F.transform("_nb", lambda e: e["other_id"]).alias("neighbour_ids"),
                    F.transform("_nb", lambda e: e["distance"]).alias("neighbour_dists")))


def greedy_matching(arm1: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Match every trial's arm-1 stores greedily to control stores.

    ``arm1`` has ``group_size, iteration, store_id``; ``neighbours`` comes from
    ``neighbour_lists``, every store with the same number m >= 2k - 1 of
    entries. Each trial becomes one row holding its arm-1 stores in ascending
    id with their neighbour lists (k * m ids, bounded by the store count).
    Trials are independent rows processed in parallel; inside a trial a
    higher-order ``aggregate`` walks the arm-1 stores in order and appends, for
    each, the first of its neighbours that is neither in arm 1 nor chosen
    earlier (``array_except`` keeps the order of its first argument). A list of
    2k - 1 neighbours has at most 2k - 2 unavailable entries, so a choice always
    exists. Everything stays on the JVM.

    Returns ``group_size, iteration, arm1_store, matched_store, distance``.
    """
    trials = (arm1.join(neighbours, "store_id")
              .groupBy("group_size", "iteration")
              .agg(F.array_sort(F.collect_list(F.struct("store_id", "neighbour_ids", "neighbour_dists")))
                   .alias("_t")))
    arm_ids = F.transform("_t", lambda x: x["store_id"])
    chosen = F.aggregate(
        "_t", F.array().cast("array<bigint>"),
        lambda taken, x: F.array_append(
            taken, F.element_at(F.array_except(x["neighbour_ids"], F.concat(arm_ids, taken)), 1)))
    pairs = trials.select("group_size", "iteration",
                          F.explode(F.arrays_zip(F.col("_t").alias("t"), chosen.alias("m"))).alias("_z"))
    matched = F.col("_z.m")
    position = F.array_position("_z.t.neighbour_ids", matched).cast("int")
    return pairs.select(
        F.col("group_size").cast("int").alias("group_size"),
        F.col("iteration").cast("int").alias("iteration"),
        F.col("_z.t.store_id").alias("arm1_store"),
        F.when(matched.isNull(), F.raise_error(F.lit("neighbour list too short for greedy matching")))
        .otherwise(matched).alias("matched_store"),
        F.element_at("_z.t.neighbour_dists", position).alias("distance"))
