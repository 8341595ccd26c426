"""Column functions: text keys, calendar attributes, money and segments."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import line_profit, line_total, pct_change, ratio
from salesmart.functions.segments import spend_segment
from salesmart.functions.text import full_name, strip, text_key


def one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col.alias("out")).first()["out"]


def test_text_key_strips_unicode_space_and_lowers(spark):
    for raw, want in [
        ("  Zürich\t", "zürich"),
        ("  ÖLUND ", "ölund"),
        (" Audio & Video　", "audio & video"),
        ("", ""),
        (None, None),
    ]:
        assert one(spark, text_key("v"), raw, "string") == want
    assert one(spark, strip("v"), "\ta b ", "string") == "a b"


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Gus", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ann Lee", None]


def test_calendar_attributes(spark):
    days = [date(2021, 1, 1), date(2024, 12, 30), date(2023, 1, 1), date(2024, 2, 29), date(2024, 3, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(
        cal.date_key("d"), cal.iso_week("d"), cal.day_name("d"), cal.is_weekend("d"),
        cal.iso_weekday("d"), cal.week_start("d"), cal.month_start("d"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (20210101, 53, "Friday", False, 5, date(2020, 12, 28), date(2021, 1, 1)),
        (20241230, 1, "Monday", False, 1, date(2024, 12, 30), date(2024, 12, 1)),
        (20230101, 52, "Sunday", True, 7, date(2022, 12, 26), date(2023, 1, 1)),
        (20240229, 9, "Thursday", False, 4, date(2024, 2, 26), date(2024, 2, 1)),
        (20240330, 13, "Saturday", True, 6, date(2024, 3, 25), date(2024, 3, 1)),
    ]


def test_utc_date_ignores_the_session_time_zone(spark):
    ts = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, cal.utc_date("v"), ts, "timestamp") == date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_money_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([(1, D("10.25")), (3, D("166.67")), (None, D("1.00")), (2, None)], "quantity int, unit_price decimal(10,2)")
    got = df.select(line_total().alias("t")).select("t", line_profit("t")).collect()
    assert [tuple(r) for r in got] == [(D("10.25"), D("3.08")), (D("500.01"), D("150.00")), (None, None), (None, None)]


def test_ratios_and_changes_are_null_without_a_denominator(spark):
    df = spark.createDataFrame([(D("10"), D("0")), (D("15"), D("10")), (D("5"), None)], "a decimal(18,2), b decimal(18,2)")
    got = df.select(ratio(F.col("a"), F.col("b")), pct_change(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (1.5, 50.0), (None, None)]


def test_segments_are_strict(spark):
    df = spark.createDataFrame([(D(v),) for v in ["1000.01", "1000.00", "500.01", "500.00", "0.00"]], "s decimal(18,2)")
    assert [r[0] for r in df.select(spend_segment("s")).collect()] == ["Premium", "Gold", "Gold", "Standard", "Standard"]
