"""Repeatable fixed-size random samples of units, many trials at once.

A *trial* is one (method, group size, iteration). Within a trial every unit gets
a draw key, the MD5 of ``seed:method:group_size:iteration:unit``, and the units
with the smallest keys form the sample (ties, which MD5 makes practically
impossible, go to the smaller unit id). The keys are independent of
partitioning, executor count and row order, so a rerun with the same seed gives
the same samples, and any SQL engine with MD5 can reproduce them. Taking the k
smallest of exchangeable keys gives every k-set the same chance, and the first
2k split into two halves gives every ordered pair of disjoint k-sets the same
chance.

Trials become rows: each unit row is expanded over the trial list by generators
(no join), then a window per trial ranks the units, one window per design so
that each keeps only its own depth before the shuffle. A trial's window holds one
row per unit, and the units are bounded by the store dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METHODS = ("random", "nearest")


def check_methods(methods: Iterable[str]) -> list[str]:
    """Validate design names; an unknown one is an error, never silently skipped."""
    methods = list(methods)
    unknown = [m for m in methods if m not in METHODS]
    if unknown:
        raise ValueError(f"unknown A/A design method(s) {unknown}; expected one of {list(METHODS)}")
    return methods


def feasible_sizes(n_units: int, sizes: Iterable[int]) -> list[int]:
    """Distinct group sizes k with two disjoint groups available (2k <= N)."""
    return [k for k in dict.fromkeys(map(int, sizes)) if 0 < 2 * k <= n_units]


def trial_grid(units: DataFrame, methods: Sequence[str], sizes: Sequence[int],
               iterations: int) -> DataFrame:
    """Every method x feasible size x iteration, derived from the unit count."""
    methods = check_methods(methods)
    counted = units.agg(F.count(F.lit(1)).alias("_n"))
    sizes_col = F.filter(F.array(*[F.lit(k) for k in dict.fromkeys(map(int, sizes))]),
                         lambda k: (k * 2 <= F.col("_n")) & (k > 0))
    return (counted
            .select(F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"), sizes_col.alias("_k"))
            .select("method", F.explode("_k").alias("group_size"))
            .select("method", F.col("group_size").cast("int").alias("group_size"),
                    F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration"))
            .withColumn("iteration", F.col("iteration").cast("int")))


def draw_key(seed: int, method: str | F.Column = "method", unit: str = "store_id") -> F.Column:
    """MD5 draw key of a unit in a trial."""
    m = F.col(method) if isinstance(method, str) else method
    return F.md5(F.concat_ws(":", F.lit(str(seed)), m, F.col("group_size").cast("string"),
                             F.col("iteration").cast("string"), F.col(unit).cast("string")))


def ranked_draws(units: DataFrame, specs: Sequence[tuple[str, int, int]], iterations: int,
                 seed: int, unit: str = "store_id") -> DataFrame:
    """Units ranked by draw key within each trial, keeping ranks up to each spec's depth.

    ``specs`` holds (method, group_size, depth) triples. Returns
    ``method, group_size, iteration, <unit>, draw_rank``. Each spec gets its
    own window with its depth as a literal limit, so Spark keeps only that many
    rows per trial in every task before the shuffle (``WindowGroupLimit``).
    """
    if not specs:
        return units.sparkSession.createDataFrame(
            [], f"method string, group_size int, iteration int, {unit} bigint, draw_rank int")
    # The unit list is small and usually sits in one partition; spreading it
    # first makes the expansion over iterations and the draw keys run in
    # parallel rather than in one task.
    spread = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread_units = units.select(unit).repartition(spread, unit)
    order = Window.partitionBy("method", "group_size", "iteration").orderBy("_key", unit)
    frames = []
    for method, group_size, depth in specs:
        rows = (spread_units
                .select(unit, F.lit(method).alias("method"), F.lit(int(group_size)).alias("group_size"),
                        F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration"))
                .withColumn("_key", draw_key(seed, unit=unit)))
        frames.append(rows.withColumn("draw_rank", F.row_number().over(order))
                      .where(F.col("draw_rank") <= F.lit(int(depth)))
                      .select("method", "group_size", "iteration", unit,
                              F.col("draw_rank").cast("int").alias("draw_rank")))
    return reduce(DataFrame.unionByName, frames)


def design_specs(methods: Sequence[str], sizes: Sequence[int]) -> list[tuple[str, int, int]]:
    """Draw depth per design: 2k units for random (two arms), k for nearest (arm 1)."""
    return [(m, k, 2 * k if m == "random" else k) for m in check_methods(methods) for k in sizes]


def sampled_units(draws: DataFrame, unit: str = "store_id") -> DataFrame:
    """The first arm of every trial: its k lowest-ranked units."""
    return draws.where(F.col("draw_rank") <= F.col("group_size")).select(
        "method", "group_size", "iteration", unit)


def random_groups(draws: DataFrame, unit: str = "store_id") -> DataFrame:
    """Two disjoint random arms per random-design trial: ranks 1..k and k+1..2k."""
    return (draws.where((F.col("method") == "random") & (F.col("draw_rank") <= F.col("group_size") * 2))
            .select("group_size", "iteration",
                    F.when(F.col("draw_rank") <= F.col("group_size"), F.lit(1)).otherwise(F.lit(2))
                    .alias("arm"), unit))
