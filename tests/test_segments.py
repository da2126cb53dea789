"""Customer segments against k-means in numpy and on made-up cards."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import compare
from tillroll.plans import segments
from tillroll.sources import read_from_folder

TABLES = ("receipt_lines", "receipts", "stores", "products")


def cost(profiles, numbers):
    return sum(((profiles[numbers == n] - profiles[numbers == n].mean(0)) ** 2).sum() for n in set(numbers))


def nearest(profiles, centres):
    return ((profiles[:, None] - centres) ** 2).sum(2).argmin(1)


def cheapest_of_random_starts(profiles, k, runs=20):
    pick, found = np.random.default_rng(4), []
    for _ in range(runs):
        centres = profiles[pick.choice(len(profiles), k, replace=False)]
        for _ in range(100):
            numbers = nearest(profiles, centres)
            moved = np.array([profiles[numbers == n].mean(0) if (numbers == n).any() else centres[n] for n in range(k)])
            if np.allclose(moved, centres):
                break
            centres = moved
        found.append(cost(profiles, numbers))
    return min(found)


def test_spend_equals_sql(spark, sf01, duck01):
    rows = segments.category_spend(*(read_from_folder(spark, sf01, t) for t in TABLES)).collect()
    ok, msg = compare(rows, duck01.sql(segments.CATEGORY_SPEND_SQL).fetchall())
    assert ok and rows, msg


def test_segments_cost_little_more_than_the_best_of_many_runs(spark, sf1, scratch):
    paths = [os.path.join(scratch, name) for name in ("segments", "report")]
    tables = [read_from_folder(spark, sf1, t) for t in TABLES]
    segments.save_shopper_segments(*tables, *paths)
    members = {r.zloyid: r.segment for r in spark.read.parquet(paths[0]).collect()}
    spend = segments.category_spend(*tables).toPandas()
    shares = spend.fillna({"category": "-"}).pivot(index="zloyid", columns="category", values="spend").fillna(0)
    shares = shares.div(shares.sum(axis=1), axis=0)
    assert set(members) == set(shares.index) and len(members) == spark.read.parquet(paths[0]).count()
    profiles, numbers = shares.to_numpy(), np.array([members[c] for c in shares.index])
    assert set(numbers) == set(range(1, 9))
    assert cost(profiles, numbers) <= 1.1 * cheapest_of_random_starts(profiles, 8)
    centres = np.array([profiles[numbers == n].mean(0) for n in range(1, 9)])
    assert (nearest(profiles, centres) + 1 != numbers).mean() <= 0.01

    report = spark.read.parquet(paths[1]).collect()
    assert {r.segment: r.n_cards for r in report} == {n: (numbers == n).sum() for n in range(1, 9)}
    column = {c: i for i, c in enumerate(shares.columns)}
    for r in report:
        assert r.mean_share == pytest.approx(centres[r.segment - 1][column[r.category or "-"]])


@pytest.mark.parametrize("kinds", [0, 1, 8, 9])
def test_few_profiles(spark, kinds):
    # Made-up cards: each kind splits its spend in its own way, half of the cards at ten times the price.
    rows = [(f"{kind}-{i}", category, amount * 10 ** (i % 2)) for kind in range(kinds) for i in range(6)
            for category, amount in ((None, kind + 1), ("tea", 7), (f"c{kind % 3}", 5))]
    found = segments.card_segments(spark.createDataFrame(rows, "zloyid string, category string, spend long")).collect()
    assert len(found) == 6 * kinds
    by_kind = {}
    for r in found:
        by_kind.setdefault(r.zloyid.split("-")[0], set()).add(r.segment)
    assert all(len(numbers) == 1 for numbers in by_kind.values())
    assert len(set().union(*by_kind.values())) == min(kinds, 8)
