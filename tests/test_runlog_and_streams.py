"""Run log of the refresh, the report stream across restarts, and the connector export path."""

from __future__ import annotations

import itertools
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import tables
from compare import normalized
from mailroll.operators.sinks import NullKeyError
from mailroll.plans import refresh, runlog
from mailroll.plans.export import write_to_connector
from mailroll.plans.params import ReportParams
from mailroll.plans.report import named_report
from mailroll.sources.tables import ReportTables
from mailroll.streaming import jobs as streams
from test_golden_report import CAMPAIGNS, CATEGORIES, OPTINS, OPTOUTS, PARAMS, SENDS, TEMPLATES


def golden(spark, campaigns=CAMPAIGNS):
    return tables(
        spark, sends=SENDS, templates=TEMPLATES, optins=OPTINS, optouts=OPTOUTS,
        campaigns=campaigns, categories=CATEGORIES,
    )


def test_run_log_records_each_step(spark, scratch):
    log = runlog.RunLog(spark, f"{scratch}/log")
    target = refresh.report_table(spark, f"{scratch}/report")
    out = runlog.logged_refresh(golden(spark), PARAMS, target, log)
    events = {r.event: r for r in log.events().collect()}
    assert set(events) == {"start", "insert_done", "names_done"}
    assert events["insert_done"].rows == out.count() == 8
    assert events["start"].log_name.startswith(runlog.LOG_PREFIX) and events["start"].log_name.endswith(".log")
    assert events["start"].stamp[2] == "/" and events["start"].stamp[-2:] in ("AM", "PM")


def test_run_log_records_the_error_and_keeps_the_report(spark, scratch):
    target = refresh.report_table(spark, f"{scratch}/report")
    runlog.logged_refresh(golden(spark), PARAMS, target, runlog.RunLog(spark, f"{scratch}/log"))
    log = runlog.RunLog(spark, f"{scratch}/log")
    broken = golden(spark, CAMPAIGNS + [("1001", "Other")])
    with pytest.raises(Exception, match="repeated lookup code"):
        runlog.logged_refresh(broken, PARAMS, target, log)
    events = {r.event: r for r in log.events().collect()}
    assert set(events) == {"start", "insert_done", "error"}
    assert "repeated lookup code" in events["error"].message
    assert events["error"].error_code
    assert target.current().count() == 8


def test_report_stream_restart_matches_batch_report(spark, sf0001, scratch):
    sends = spark.read.parquet(os.path.join(sf0001, "sends.parquet"))
    parts = sends.withColumn("_part", F.ntile(3).over(Window.orderBy("tx_id")))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staged = []
    for p in (1, 2, 3):
        path = os.path.join(scratch, f"part{p}")
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)

    def land(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged[i], name), os.path.join(landing, f"{i}-{name}"))

    t = ReportTables.from_folder(spark, sf0001)
    state = os.path.join(scratch, "state")
    land(0)
    streams.campaign_report_stream(spark, landing, t, state, "AEDW")
    land(1)
    land(2)
    got = streams.campaign_report_stream(spark, landing, t, state, "AEDW", max_files=1)
    # The runs' copies of the tracking are gone, and so are their names.
    assert os.listdir(os.path.join(state, "tracking")) == []
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("mailroll_tracking")]
    all_days = t.replace(sends=t.sends.where(F.col("sent_date").isNotNull()))
    expected = named_report(all_days, ReportParams(as_of="2100-01-01 00:00:00", days=100_000))
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_connector_path_writes_one_row_per_key_and_rejects_null_keys(spark, scratch):
    batch = spark.createDataFrame([("a", 1), ("a", 3), ("b", None)], "k string, v bigint")
    write_to_connector(batch, "parquet", ["k"], path=f"{scratch}/store")
    stored = spark.read.parquet(f"{scratch}/store")
    assert normalized([tuple(r) for r in stored.collect()]) == [("a", 3), ("b", None)]
    with pytest.raises(NullKeyError):
        write_to_connector(spark.createDataFrame([(None, 1)], "k bigint, v bigint"), "parquet", ["k"], path=f"{scratch}/x")


def test_continuous_volume_stream_picks_up_files_while_running(spark, sf0001, scratch):
    from mailroll.plans.rollups import app_daily_volume

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    query = streams.delivery_status_stream(spark, landing, state, processing_time="1 second")
    try:
        shutil.copy(os.path.join(sf0001, "sends.parquet"), os.path.join(landing, "sends-1.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    stored = streams.volume_table(spark, state).read()
    expected = app_daily_volume(ReportTables.from_folder(spark, sf0001))
    assert normalized([tuple(r) for r in stored.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_report_stream_shuffles_only_the_micro_batch(spark, sf0001, scratch):
    import contextlib
    import io

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(sf0001, "sends.parquet"), os.path.join(landing, "sends-1.parquet"))
    t = ReportTables.from_folder(spark, sf0001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = streams.campaign_report_stream(
            spark, landing, t, os.path.join(scratch, "state"), "AEDW", processing_time="1 second"
        )
        try:
            query.processAllAvailable()
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                query.explain()
        finally:
            query.stop()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    plan = out.getvalue()
    tracking_scan = [line for line in plan.splitlines() if "FileScan" in line and "mailroll_tracking_" in line]
    assert tracking_scan
    # One exchange on tx_id: the micro-batch's. The tracking table is read bucket by bucket.
    tx_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(tx_id" in line]
    assert len(tx_exchanges) == 1, tx_exchanges
    # What it shuffles are sends without their template's texts, which are attached afterwards.
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    start = lines.index(tx_exchanges[0])
    shuffled = list(itertools.takewhile(lambda line: depth(line) > depth(lines[start]), lines[start + 1:]))
    assert any("template_seq_id" in line for line in shuffled)
    assert not any("subject" in line for line in shuffled), shuffled


def test_stored_sends_of_the_optout_stream_get_more_buckets_as_they_grow(spark, sf0001, scratch, monkeypatch):
    t = ReportTables.from_folder(spark, sf0001)
    counts = lambda folder: sorted(tuple(r) for r in streams.optout_stream_counts(spark, sf0001, t, os.path.join(scratch, folder), "AEDW", "optouts*.parquet").collect())
    few = counts("few")
    stored, store = [], streams.keyed_by_message

    def keep(*args):
        table, database = store(*args)
        stored.append({r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {database}.messages").collect()}["Num Buckets"])
        return table, database

    monkeypatch.setattr(streams, "keyed_by_message", keep)
    monkeypatch.setattr(streams, "ROWS_PER_BUCKET", 500)
    assert counts("many") == few and few
    assert int(stored[0]) == -(-t.sends.count() // 500) > 8
