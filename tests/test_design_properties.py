"""Laws of the A/A design operators, checked on generated panels.

Samples: exact sizes, disjoint arms, the same draws under any partitioning,
counts per unit close to uniform. Matching: equal to a brute-force greedy run.
Outcomes: exact given the arms. Histogram: counts and areas add up.
"""

from __future__ import annotations

import hashlib
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.experiments import aa_histogram, arm_membership, mean_diffs, random_std_theory
from tillroll.operators.matching import greedy_matching, neighbour_lists, pair_distances, panel_matrix
from tillroll.operators.sampling import (
    check_methods,
    design_specs,
    random_groups,
    ranked_draws,
    sampled_units,
    trial_grid,
)
from tillroll.plans.aa_design import AADesign, AATrials

WEEKS = [9, 10, 11, 12]


def synthetic_panel(spark, n_stores: int, seed: int, levels: int = 6):
    """A complete panel with few distinct values per week, so exact distance ties occur."""
    rng = random.Random(seed)
    rows = [(1000 + s, w, Decimal(rng.randrange(levels) * 100))
            for s in range(n_stores) for w in WEEKS]
    return spark.createDataFrame(rows, "store_id bigint, week int, total_rto decimal(28,2)")


def test_unknown_method_is_rejected():
    with pytest.raises(ValueError, match="unknown A/A design"):
        check_methods(["random", "closest"])


def test_trial_grid_counts_feasible_sizes(spark):
    units = spark.range(30).select(F.col("id").alias("store_id"))
    grid = trial_grid(units, ["random", "nearest"], [5, 15, 16], 7)
    assert grid.count() == 2 * 2 * 7
    assert {r.group_size for r in grid.collect()} == {5, 15}


def test_draws_are_exact_disjoint_and_partition_independent(spark):
    units = spark.range(40).select((F.col("id") + 7).alias("store_id"))
    specs = design_specs(["random", "nearest"], [3, 10])
    a = ranked_draws(units, specs, 50, seed=11)
    b = ranked_draws(units.repartition(7).orderBy(F.rand(3)), specs, 50, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    arms = random_groups(a).groupBy("group_size", "iteration", "arm").agg(
        F.count("*").alias("n"), F.count_distinct("store_id").alias("d")).collect()
    assert all(r.n == r.group_size and r.d == r.group_size for r in arms)
    overlap = random_groups(a).groupBy("group_size", "iteration", "store_id").count().where("count > 1")
    assert overlap.count() == 0
    other_seed = ranked_draws(units, specs, 50, seed=12)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, other_seed.collect()))


def test_sample_counts_are_close_to_uniform(spark):
    n, k, trials = 30, 5, 1000
    units = spark.range(n).select(F.col("id").alias("store_id"))
    counts = (sampled_units(ranked_draws(units, [("nearest", k, k)], trials, seed=328))
              .groupBy("store_id").count().collect())
    expected = trials * k / n
    sd = math.sqrt(trials * (k / n) * (1 - k / n))
    assert len(counts) == n
    assert all(abs(r["count"] - expected) <= 5 * sd for r in counts)


def brute_force_greedy(vectors: dict[int, np.ndarray], arm1: list[int]) -> dict[int, int]:
    used, chosen = set(arm1), {}
    for s in sorted(arm1):
        best = min((float(np.sum((vectors[s] - vectors[o]) ** 2)), o) for o in vectors if o not in used)
        chosen[s] = best[1]
        used.add(best[1])
    return chosen


@pytest.mark.parametrize("n_stores,k", [(12, 6), (41, 20)])
def test_greedy_matching_equals_brute_force(spark, n_stores, k):
    panel = synthetic_panel(spark, n_stores, seed=n_stores)
    vectors = {}
    for r in panel.collect():
        vectors.setdefault(r.store_id, {})[r.week] = float(r.total_rto)
    vectors = {s: np.array([v[w] for w in WEEKS]) for s, v in vectors.items()}
    units = panel.select("store_id").distinct()
    arm1 = sampled_units(ranked_draws(units, [("nearest", k, k)], 40, seed=5)).drop("method")
    neighbours = neighbour_lists(pair_distances(panel_matrix(panel, WEEKS)), min(2 * k - 1, n_stores - 1))
    got = {}
    for r in greedy_matching(arm1, neighbours).collect():
        got.setdefault(r.iteration, {})[r.arm1_store] = r.matched_store
    groups = {}
    for r in arm1.collect():
        groups.setdefault(r.iteration, []).append(r.store_id)
    assert len(got) == 40
    for it, members in groups.items():
        assert got[it] == brute_force_greedy(vectors, members)
        assert not set(got[it].values()) & set(members)
        assert len(set(got[it].values())) == k


def test_mean_diff_is_exact_given_arms(spark):
    panel = synthetic_panel(spark, 20, seed=3)
    values = {(r.store_id, r.week): float(r.total_rto) for r in panel.collect()}
    units = panel.select("store_id").distinct()
    arms = random_groups(ranked_draws(units, [("random", 4, 8)], 30, seed=9))
    empty = spark.createDataFrame(
        [], "group_size int, iteration int, arm1_store bigint, matched_store bigint, distance double")
    for r in mean_diffs(arm_membership(arms, empty), panel).collect():
        def value(stores):
            return np.mean([np.mean([values[(s, w)] for s in stores]) for w in WEEKS])
        assert r.mean_diff == pytest.approx(value(r.arm1) - value(r.arm2), rel=1e-12, abs=1e-9)
        assert len(r.arm1) == len(r.arm2) == 4 and not set(r.arm1) & set(r.arm2)


def test_histogram_counts_and_area(spark):
    rng = random.Random(1)
    diffs = spark.createDataFrame(
        [("random", 5, i, rng.gauss(0, 1)) for i in range(1000)]
        + [("nearest", 5, i, float(i % 7)) for i in range(1000)],
        "method string, group_size int, iteration int, mean_diff double")
    hist = aa_histogram(diffs, 50).collect()
    for method in ("random", "nearest"):
        rows = [r for r in hist if r.method == method]
        assert sorted(r.bin for r in rows) == list(range(50))
        assert sum(r.n for r in rows) == 1000
        assert sum(r.density * (r.bin_hi - r.bin_lo) for r in rows) == pytest.approx(1.0)
    values = sorted(r.mean_diff for r in diffs.where("method = 'random'").collect())
    counts, _ = np.histogram(values, bins=50)
    mine = [r.n for r in sorted((r for r in hist if r.method == "random"), key=lambda r: r.bin)]
    assert mine == counts.tolist()


def test_random_design_spread_matches_theory(spark):
    panel = synthetic_panel(spark, 60, seed=8, levels=50)
    design = AADesign(sizes=(5, 20), iterations=1000, methods=("random",), weeks_num=4)
    trials = AATrials(panel, design)
    outcomes = trials.outcomes()
    stds = {r.group_size: r.s for r in outcomes.groupBy("group_size").agg(F.stddev_pop("mean_diff").alias("s")).collect()}
    theory = {r.group_size: r.theory_std for r in random_std_theory(panel, (5, 20)).collect()}
    for k in (5, 20):
        # 2 S^2 / k is exact; 1,000 trials estimate the spread to about 2%.
        assert stds[k] == pytest.approx(theory[k], rel=0.10)


def test_draw_ranks_equal_brute_force_md5(spark):
    """Ranks follow the MD5 of seed:method:size:iteration:unit, ties to the smaller unit."""
    ids = [7, 8, 11, 15, 23, 42, 99, 100, 1000, 12345]
    units = spark.createDataFrame([(i,) for i in ids], "store_id bigint")
    specs = [("random", 2, 4), ("nearest", 3, 3), ("random", 4, 8)]
    got = sorted(tuple(r) for r in ranked_draws(units, specs, 6, seed=328).collect())
    expected = []
    for method, k, depth in specs:
        for it in range(6):
            keys = sorted((hashlib.md5(f"328:{method}:{k}:{it}:{u}".encode()).hexdigest(), u) for u in ids)
            expected += [(method, k, it, u, rank + 1) for rank, (_, u) in enumerate(keys[:depth])]
    assert got == sorted(expected)
