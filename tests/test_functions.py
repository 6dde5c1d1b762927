"""Column expressions: campaign file names, rates, labels, status classes, time labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mailroll.functions import (
    campaign_cycle,
    campaign_number,
    day_label,
    flag_as_count,
    is_attempt,
    is_bounced,
    is_campaign_file,
    is_delivered,
    is_scrubbed,
    lob_label,
    log_stamp,
    plain_rate,
    rate,
    window_bounds,
)

FILE_NAMES = [
    ("JC0042_007.shp", "0042", "007"),
    ("JC1002_017_b.shp", "1002", "017"),
    ("JC1002_12345.shp", "1002", "123"),
    ("JC1002_1.shp", "1002", "1.s"),
    ("JC_003.shp", None, "003"),
    ("_12.shp", None, "12."),
    ("JC1003.shp", None, "JC1"),
    ("JC1004_002.SHP", None, None),
    ("my_list.csv", None, None),
    ("JC004217_003.shp", "004217", "003"),
    ("JC004217.shp", None, "JC0"),
    ("J_x.shp", None, "x.s"),
    ("/data/in/JC000001_002.shp", "ata/in/JC000001", "002"),
    (None, None, None),
]


def test_campaign_file_fields(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in FILE_NAMES], "name string")
    got = df.select(
        "name",
        campaign_number(F.col("name")).alias("no"),
        campaign_cycle(F.col("name")).alias("cycle"),
    ).collect()
    assert {(r.name, r.no, r.cycle) for r in got} == set(FILE_NAMES)


def test_suffix_is_case_sensitive(spark):
    df = spark.createDataFrame([("a.shp",), ("a.SHP",), ("a.shp ",), (None,)], "name string")
    got = [r.s for r in df.select(is_campaign_file(F.col("name")).alias("s")).collect()]
    assert got == [True, False, False, None]


RATES = [
    (2, 3, 100, Decimal("66.67")),
    (1, 32, 100, Decimal("3.13")),
    (23, 4000, 100, Decimal("0.58")),
    (23, 40, 1, Decimal("0.58")),
    (4, 1000, 1, Decimal("0.00")),
    (0, 5, 100, Decimal("0.00")),
    (5, 0, 100, None),
    (1, 8, 100, Decimal("12.50")),
    (1, 200, 1, Decimal("0.01")),
    (1, 201, 1, Decimal("0.00")),
    (7, 3, 100, Decimal("233.33")),
]


@pytest.mark.parametrize("n,d,scale,expected", RATES)
def test_rate_rounds_half_up(spark, n, d, scale, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    r = rate(F.col("n"), F.col("d"), scale) if scale != 1 else plain_rate(F.col("n"), F.col("d"))
    got = df.select(r.alias("r")).first().r
    assert got == expected
    assert df.select(r.alias("r")).schema["r"].dataType.simpleString() == "decimal(18,2)"


def test_rate_matches_exact_fractions_on_many_pairs(spark):
    # Every numerator 0..399 against every denominator 1..400.
    df = spark.range(0, 160_000).select((F.col("id") % 400).alias("n"), (F.col("id") / 400 + 1).cast("bigint").alias("d"))
    got = df.select("n", "d", rate(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        exact = (Decimal(row.n) * 100 / Decimal(row.d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert row.r == exact, (row.n, row.d, row.r, exact)


def test_lob_labels_and_flags(spark):
    df = spark.createDataFrame(
        [("C", "N"), ("B", "n"), ("BC", " N"), ("X", None), ("c", "Y"), (None, "N ")], "lob string, flag string"
    )
    got = df.select(lob_label(F.col("lob")).alias("l"), flag_as_count(F.col("flag")).alias("f")).collect()
    assert [(r.l, r.f) for r in got] == [
        ("CONSUMER", 1), ("BUSINESS", 0), ("BOTH", 0), (None, 0), (None, 0), (None, 0)
    ]


def test_status_classes(spark):
    df = spark.createDataFrame([(3,), (-9,), (-2,), (0,), (1,), (None,), (4,), (-1,)], "s int")
    s = F.col("s")
    got = df.select(
        F.coalesce(is_attempt(s), F.lit(False)).alias("a"),
        F.coalesce(is_delivered(s), F.lit(False)).alias("d"),
        F.coalesce(is_bounced(s), F.lit(False)).alias("b"),
        F.coalesce(is_scrubbed(s), F.lit(False)).alias("x"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, False, False),
        (True, False, True, False),
        (False, False, False, True),
        (False, False, False, False),
        (False, False, False, False),
        (False, False, False, False),
        (False, False, False, False),
        (False, False, False, True),
    ]


def test_window_touches_days_plus_one_calendar_dates():
    lower, upper = window_bounds(dt.datetime(2024, 3, 31, 12), 30)
    assert lower == dt.datetime(2024, 3, 1)
    assert upper == dt.datetime(2024, 3, 31, 12)


def test_time_labels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 11, 30, 13, 5, 9, 250000),), (dt.datetime(2026, 1, 2, 0, 0, 0),),
         (dt.datetime(2026, 7, 4, 12, 30, 59, 999999),), (None,)],
        "ts timestamp_ntz",
    )
    got = df.select(day_label(F.col("ts")).alias("d"), log_stamp(F.col("ts")).alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [
        ("11302026", "11/30/2026 01:05:09 PM"),
        ("01022026", "01/02/2026 12:00:00 AM"),
        ("07042026", "07/04/2026 12:30:59 PM"),
        (None, None),
    ]
