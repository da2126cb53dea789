"""Pilot effects against matching the stores one after another."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tillroll.plans import pilot_effect
from tillroll.sources import read_from_folder


def expected_effects(spark, folder, pilots):
    """Rows by store from weekly sums in Python."""
    receipts, stores = (read_from_folder(spark, folder, t) for t in ("receipts", "stores"))
    rows = (receipts.where("rtl_txn_dt >= '2020-02-24' AND rtl_txn_dt < '2020-06-29' AND rtl_txn_dt <> '2020-05-03'")
            .join(stores.where("financial_unit_format_dk = 'D' AND federal_subject_dk = 77"), "store_id")
            .groupBy("store_id", F.weekofyear("rtl_txn_dt").alias("week")).agg(F.sum("turnover_no_vat_amt").alias("rto")).collect())
    weeks = {}
    for r in rows:
        if r.rto is not None:
            weeks.setdefault(r.store_id, {})[r.week] = r.rto
    panel = {s: [w[k] for k in range(9, 27)] for s, w in weeks.items() if len(w) == 18}
    left = {s for s in panel if not pilots(s)}
    found = {}
    for s in sorted(filter(pilots, panel)):
        def far(c, s=s):
            return sum((a - b) ** 2 for a, b in zip(panel[s][:10], panel[c][:10]))
        c = min(left, key=lambda c: (far(c), c), default=None)
        left -= {c}
        change = [float(sum(panel[x][10:]) / 8 - sum(panel[x][:10]) / 10) for x in (s, c) if x is not None]
        found[s] = (c, None if c is None else math.sqrt(far(c)), None if c is None else change[0] - change[1])
    return found


@pytest.mark.parametrize("divisor", [4, 3])
def test_effects_equal_one_by_one_matching(spark, sf1, divisor):
    """With two pilot stores in three, some find no control left."""
    pilots = (lambda s: s % 4 == 0) if divisor == 4 else (lambda s: s % 3 != 0)
    receipts, stores = (read_from_folder(spark, sf1, t) for t in ("receipts", "stores"))
    chosen = stores.where("store_id % 4 = 0" if divisor == 4 else "store_id % 3 <> 0")
    effects = pilot_effect.pilot_effects(receipts, stores, chosen).cache()
    rows = effects.collect()
    expected = expected_effects(spark, sf1, pilots)
    assert len(rows) == len(expected) > 3
    assert any(c is None for c, _, _ in expected.values()) == (divisor != 4)
    for r in rows:
        control, distance, effect = expected[r.store_id]
        assert r.control_store == control
        assert r.distance == (distance and pytest.approx(distance)) and r.effect == (effect and pytest.approx(effect, abs=1e-6))
    values = [e for _, _, e in expected.values() if e is not None]
    row = pilot_effect.mean_effect(effects).first()
    assert row.n_pairs == len(values) and row.mean_effect == pytest.approx(statistics.mean(values))
    assert row.std_error == pytest.approx(statistics.stdev(values) / math.sqrt(len(values)))
