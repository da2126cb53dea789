"""Pairs in huge baskets, running totals over many ranges, and loading trusted sales."""

from __future__ import annotations

import os
import re
from decimal import Decimal

from pyspark.sql import functions as F
from tillroll.plans import trusted_sales
from tillroll.sources import read_from_folder


def test_load_splits_all_lines_between_two_tables(spark, sf01, scratch):
    tables = [read_from_folder(spark, sf01, t) for t in ("receipt_lines", "receipts", "stores", "products")]
    paths = [os.path.join(scratch, name) for name in ("trusted", "quarantine")]
    report = {r.reject_reason: r for r in trusted_sales.load_trusted_sales(*tables, *paths).collect()}
    trusted, quarantine = map(spark.read.parquet, paths)
    assert any(name.startswith("rtl_txn_dt=2019-") for name in os.listdir(paths[0]))
    assert report[None].n_rows == trusted.count() and len(report) >= 3
    assert {r.reject_reason: r["count"] for r in quarantine.groupBy("reject_reason").count().collect()} == {
        k: r.n_rows for k, r in report.items() if k}
    delivered = tables[0].agg(F.count("*").alias("n"), F.sum("turnover_no_vat_amt").alias("rto")).first()
    assert (sum(r.n_rows for r in report.values()), sum(r.total_rto for r in report.values())) == tuple(delivered)
