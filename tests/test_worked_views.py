"""Data-quality views and roll-ups against rows worked out by hand, and loading of files of mixed widths."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from builders import tables, ts
from mailroll import jobs
from mailroll.plans import quality, report, rollups
from mailroll.plans.params import ReportParams
from mailroll.schemas import TABLE_SCHEMAS


def send(tx, when="2026-11-15 08:00:00", seq=1, status=3, opened=0, clicked=0, app="AEDW", file="JC000001_001.shp", name="t"):
    """A made-up sends row."""
    return (tx, seq, app, name, "m", file, "T", "EMAIL", when and ts(when), status, opened, clicked)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_ids_tell_missing_from_empty_text(spark):
    base = send(1)
    swapped = [send(4)[:3] + pair + send(4)[5:] for pair in [(None, "x"), ("x", None)]]
    sends = spark.createDataFrame(
        [base, base, base[:3] + (None,) + base[4:], base[:3] + ("",) + base[4:], send(2), send(3, None), send(3, None), *swapped], TABLE_SCHEMAS["sends"]
    )
    assert rows(quality.repeated_send_ids(sends)) == [(1, 4, 3), (3, 2, 1), (4, 2, 2)]


def test_send_dates_outside_the_span(spark):
    given = tables(spark, sends=[send(1, None), send(2, "1900-01-01 00:00:00"), send(3, "2027-01-01 00:00:00"), send(4, "2026-12-31 23:59:59"), send(5, "2025-01-01 00:00:00")])
    found = quality.send_date_anomalies(given, *quality.plausible_span(dt.datetime(2026, 11, 30)))
    assert {r.tx_id: r.reason for r in found.collect()} == {1: "missing", 2: "too_early", 3: "too_late"}


def test_orphans_and_fanout(spark):
    flags = ("Y",) * 7
    given = tables(
        spark,
        sends=[send(1), send(1), send(2, seq=9), send(3, "2026-11-16 08:00:00", seq=9), send(4, seq=None)],
        templates=[(1, 100, "S", "K1", "C")],
        optins=[(1, *flags), (1, *flags), (7, *flags)],
        optouts=[(1, "a@example.com"), (2, None), (7, "b@example.com"), (7, "b@example.com")],
    )
    assert rows(quality.orphan_sends(given)) == [
        (9, 2, ts("2026-11-15 08:00:00"), ts("2026-11-16 08:00:00")), (None, 1, ts("2026-11-15 08:00:00"), ts("2026-11-15 08:00:00")),
    ]
    assert rows(quality.orphan_tracking_rows(given)) == [("optins", 7, 1), ("optouts", 7, 2)]
    assert rows(quality.tracking_fanout(given)) == [(1, 2, 2, 1, 4), (2, 1, 0, 1, 1)]


def test_engagement_that_contradicts_the_status(spark):
    given = tables(spark, sends=[send(1, opened=1, clicked=1), send(2, status=-9, opened=1), send(3, status=None, clicked=2), send(4, clicked=1, opened=None)])
    found = {(r.tx_id, r.anomaly) for r in quality.engagement_anomalies(given).collect()}
    assert found == {(2, "engaged_not_delivered"), (3, "engaged_not_delivered"), (3, "click_without_open"), (4, "click_without_open")}


def test_sends_after_an_optout(spark):
    # Made-up addresses; message 1 is the first that belongs to a@example.com.
    given = tables(
        spark,
        sends=[
            send(1, "2026-10-01 08:00:00"), send(1, "1900-01-01 00:00:00"), send(2, "2026-10-11 08:00:00"), send(3, "2026-10-11 08:00:01", status=-9),
            send(4, "2026-11-01 08:00:00", status=-3), send(5, None), send(6, "2026-11-01 08:00:00", status=None), send(6, "2026-11-02 08:00:00"),
        ],
        optouts=[(tx, address) for tx, address in enumerate(["a@example.com", " A@example.com\t", "a@EXAMPLE.com", "a@example.com", "a@example.com", "b@example.com"], 1)]
        + [(3, "a@example.com"), (6, "a@example.com"), (6, ""), (6, None), (9, "a@example.com")],
    )
    first = ts("2026-10-01 08:00:00")
    assert rows(quality.sends_after_optout(given)) == [
        ("a@example.com", 3, ts("2026-10-11 08:00:01"), first), ("a@example.com", 6, ts("2026-11-01 08:00:00"), first),
    ]


def test_period_change(spark):
    given = tables(
        spark,
        sends=[
            send(1), send(2, status=-9), send(3, "2026-10-15 08:00:00", opened=1), send(4, "2026-10-15 08:00:00", seq=2),
            send(5, "2026-10-30 13:00:00", seq=3), send(6, seq=4, status=-3),
        ],
        templates=[(n, 100 * n, "S", "K1", "C") for n in (1, 2, 3, 4)],
        optouts=[(3, "a@example.com")],
    )
    params = ReportParams(as_of=ts("2026-11-30 12:00:00"))
    found = {r.template_id: r for r in rollups.template_period_change(given, params).collect()}
    assert sorted(found) == [100, 200, 400]  # The send of template 300 lies between the periods.
    assert tuple(found[100])[1:] == (
        2, 1, 1, 1, 0, 1, Decimal("50.00"), Decimal("100.00"), Decimal("-50.00"), Decimal("0.00"), Decimal("100.00"), Decimal("-100.00"), None, Decimal("0.00"), None,
    )
    assert (found[200].attempts, found[200].prev_attempts, found[200].delivery_rate, found[200].delivery_rate_change) == (0, 1, None, None)
    earlier = {r.template_id: r for r in rollups.template_period_change(given, params.at("2026-10-30 12:00:00")).collect()}
    assert earlier[100].delivery_rate == found[100].prev_delivery_rate and earlier[100].opt_out == found[100].prev_opt_out


def window_tables(spark):
    """Made-up sends with tracking: message 1 has two opt-in and three opt-out rows, so it counts six times."""
    return tables(
        spark,
        sends=[
            send(1, opened=2, clicked=1), send(2, "2026-11-16 09:00:00", seq=2, status=-9), send(3, "2026-11-17 10:00:00", status=-2, file="list.csv"),
            send(4, "2026-11-15 07:00:00", seq=3, file="JC9.shp"), send(5, "2026-10-30 23:59:59"), send(6, app="OTHER"), send(7, app=None), send(8, app=""), send(9, seq=99),
        ],
        templates=[(1, 100, "S", "K1", "C"), (2, 100, "S", "K1", "B"), (3, 300, "S", "K9", None)],
        optins=[(1, "N", *"YYYYYY"), (1, "N", "N", *"YYYYY")],
        optouts=[(1, " A@example.com "), (1, "a@EXAMPLE.com"), (1, None), (2, "b@example.com"), (5, "c@example.com")],
    )


WINDOW = ReportParams(as_of=ts("2026-11-30 12:00:00"))


def test_totals_of_templates_and_files(spark):
    given, d = window_tables(spark), Decimal
    assert rows(rollups.template_window_totals(given, WINDOW)) == [
        (100, 7, 6, 1, 1, 6, 12, 6, 6, 5, d("85.71"), d("100.00"), d("100.00"), d("0.83")),
        (300, 1, 1, 0, 0, 0, 0, 0, 0, 0, d("100.00"), d("0.00"), None, d("0.00")),
    ]
    assert rows(rollups.file_delivery_summary(given, WINDOW)) == [
        ("JC000001_001.shp", "000001", "001", ts("2026-11-15 08:00:00"), ts("2026-11-16 09:00:00"), 7, 6, 1, 0, 6, 12, 6, 6, 5, d("85.71"), d("100.00"), d("100.00"), d("0.83")),
        ("JC9.shp", None, "JC9", ts("2026-11-15 07:00:00"), ts("2026-11-15 07:00:00"), 1, 1, 0, 0, 0, 0, 0, 0, 0, d("100.00"), d("0.00"), None, d("0.00")),
        ("list.csv", None, None, ts("2026-11-17 10:00:00"), ts("2026-11-17 10:00:00"), 0, 0, 0, 1, 0, 0, 0, 0, 0, None, None, None, None),
    ]
    declined = {(r.template_id, r.send_day.day): tuple(r)[2:] for r in rollups.preference_declines_daily(given, WINDOW).collect()}
    assert declined[100, 15] == (6, 3, 0, 0, 0, 0, 0)
    assert rows(quality.optout_addresses_distinct(given, WINDOW)) == [(100, 2)]


def test_reports_by_week_and_for_all_applications(spark):
    given = window_tables(spark)
    # 15 November 2026 is a Sunday, the last day of its week.
    weekly = report.campaign_report_weekly(given, WINDOW).select("week_start", "file_name", "attempts")
    sunday, monday = dt.date(2026, 11, 9), dt.date(2026, 11, 16)
    assert rows(weekly) == [(monday, "JC000001_001.shp", 1), (monday, "list.csv", 0), (sunday, "JC000001_001.shp", 6), (sunday, "JC9.shp", 1)]
    every = report.campaign_report_all_apps(given, WINDOW).groupBy("app_name").agg(F.sum("attempts"))
    assert rows(every) == [("", 1), ("AEDW", 8), ("OTHER", 1), (None, 1)]


def test_campaign_files_without_a_campaign(spark):
    names = ["JC004217_003.shp", "JC004217_003.shp", "JC_003.shp", "JC004217.shp", "JC4217_1.shp", "JC000009_001.SHP", "", None]
    given = tables(spark, sends=[send(i, file=name) for i, name in enumerate(names)], campaigns=[("004217", None)])
    assert rows(quality.campaign_file_fields(given)) == [
        ("JC000009_001.SHP", False, None, None, 1), ("JC004217.shp", True, None, "JC0", 1), ("JC004217_003.shp", True, "004217", "003", 2),
        ("JC4217_1.shp", True, "4217", "1.s", 1), ("JC_003.shp", True, None, "003", 1),
    ]
    assert rows(quality.unmatched_campaign_files(given)) == [("JC004217.shp", None, 1), ("JC4217_1.shp", "4217", 1), ("JC_003.shp", None, 1)]


def test_files_of_mixed_widths_load(spark, scratch):
    ids = spark.range(3).select(F.col("id").alias("tx_id"), F.lit("a@example.com").alias("email_address"))
    ids.coalesce(1).write.parquet(f"{scratch}/optouts.parquet")
    ids.withColumn("tx_id", (F.col("tx_id") + 3).cast("int")).coalesce(1).write.mode("append").parquet(f"{scratch}/optouts.parquet")
    assert sorted(r.tx_id for r in jobs.load_optouts(spark, scratch).collect()) == [0, 1, 2, 3, 4, 5]


def test_a_later_process_finds_the_stored_tables(scratch):
    code = """
import sys
from pyspark.sql import SparkSession
from mailroll.operators.sinks import job_folder
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
print("folder", job_folder(spark, "/data/in", "report"))
"""
    env = {k: v for k, v in os.environ.items() if k != "MAILROLL_STATE"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = lambda: subprocess.run([sys.executable, "-c", code, scratch], env=env, capture_output=True, text=True, check=True).stdout.split("folder ")[1]
    first = run()
    assert first == run() and first.startswith(f"{scratch}/mailroll/")
