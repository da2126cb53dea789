"""One A/A study over a small made-up panel: every table has rows and the designs keep their rules."""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators.experiments import aa_histogram, aa_summary
from tillroll.plans.aa_design import AADesign, AATrials
from tillroll.plans.store_panel import PANEL_SCHEMA


def test_study_on_a_small_panel(spark):
    # Weekly revenues made up for the test.
    panel = spark.createDataFrame([(store, week, Decimal(store * 100 + week * (store % 4)))
                                   for store in range(1, 13) for week in range(9, 19)], PANEL_SCHEMA)
    trials = AATrials(panel, AADesign(sizes=(2, 5, 7), iterations=15), check_complete=True)
    outcomes = {(r["method"], r["group_size"], r["iteration"]): r for r in trials.outcomes().collect()}
    assert len(outcomes) == 2 * 2 * 15
    revenue = {}
    for r in panel.collect():
        revenue[r["store_id"]] = revenue.get(r["store_id"], 0) + float(r["total_rto"]) / 10
    for (_, size, _), r in outcomes.items():
        assert len(set(r["arm1"])) == len(set(r["arm2"])) == size and not set(r["arm1"]) & set(r["arm2"])
        expected = (sum(revenue[s] for s in r["arm1"]) - sum(revenue[s] for s in r["arm2"])) / size
        assert abs(r["mean_diff"] - expected) < 1e-3

    differences = trials.differences()
    assert {(r["method"], r["group_size"], r["iteration"]): r["mean_diff"] for r in differences.collect()} == {
        key: r["mean_diff"] for key, r in outcomes.items()}
    assert "collect_list(CASE" not in differences._jdf.queryExecution().optimizedPlan().toString()
    assert aa_summary(differences).count() == 4
    assert sum(r["n"] for r in aa_histogram(differences, 5).collect()) == len(outcomes)
