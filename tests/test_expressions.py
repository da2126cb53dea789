"""Column expressions on boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import (
    contains_keyword,
    has_loyalty_card,
    in_closed_range,
    in_half_open_range,
    iso_week,
    line_margin,
    month_of,
    recode_channel,
    safe_ratio,
    utc_date,
    week_start,
    weekday_sunday_first,
)


def test_calendar_functions(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2020, 3, 1),), (dt.date(2019, 11, 3),)], "d date")
    rows = df.select(iso_week("d").alias("w"), month_of("d").alias("m"), weekday_sunday_first("d").alias("wd"),
                     week_start("d").alias("ws")).collect()
    assert [(r.w, r.m, r.wd) for r in rows] == [(1, 12, 2), (9, 3, 1), (44, 11, 1)]
    assert rows[1].ws == dt.date(2020, 2, 24)


def test_ranges_and_cards(spark):
    df = spark.createDataFrame([(dt.date(2019, 11, 4), ""), (dt.date(2019, 12, 8), " "), (None, None)],
                               "d date, c string")
    rows = df.select(in_closed_range("d", "2019-11-04", "2019-12-08").alias("closed"),
                     in_half_open_range("d", "2019-11-04", "2019-12-08").alias("half"),
                     has_loyalty_card("c").alias("card")).collect()
    assert [tuple(r) for r in rows] == [(True, True, False), (True, False, True), (None, None, False)]


def test_channel_margin_ratio_keyword(spark):
    df = spark.createDataFrame([("S", Decimal("10.00"), Decimal("4.50"), "ПОПКОРН"),
                                ("O", Decimal("1.00"), None, None), ("D", Decimal("2.00"), Decimal("3.00"), "x")],
                               "financial_unit_format_dk string, turnover_no_vat_amt decimal(18,2), "
                               "prime_cost_no_vat_amt decimal(18,2), name string")
    rows = df.select(recode_channel().alias("ch"), line_margin().alias("mg"),
                     safe_ratio(F.col("turnover_no_vat_amt"), F.lit(0)).alias("r0"),
                     contains_keyword("name", "Попкорн").alias("kw")).collect()
    assert [tuple(r) for r in rows] == [("Offline", Decimal("5.50"), None, True), ("Online", None, None, False),
                                        (None, Decimal("-1.00"), None, False)]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "load_ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        assert df.select(utc_date().alias("d")).first().d == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_array_except_keeps_the_order_of_its_first_argument(spark):
    """Greedy matching takes the first neighbour left after removing unavailable stores."""
    row = spark.range(1).select(
        F.array_except(F.array(*[F.lit(v) for v in (9, 3, 7, 1, 8, 2)]),
                       F.array(F.lit(7), F.lit(5), F.lit(9))).alias("left")).first()
    assert row.left == [3, 1, 8, 2]
