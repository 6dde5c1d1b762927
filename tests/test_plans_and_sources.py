"""Physical-plan checks and typed source reads."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report
from mailroll.plans.report_sql import REPORT_TIME
from mailroll.plans.rollups import template_day_delivery
from mailroll.sources.tables import ReportTables, SchemaMismatchError, read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def report_plan(spark, sf001):
    return plan_text(campaign_report(ReportTables.from_folder(spark, sf001), ReportParams(as_of=REPORT_TIME)))


def test_window_and_application_filters_reach_the_scan(report_plan):
    scans = [block for block in report_plan.split("\n\n") if "Scan parquet" in block and "sends" in block]
    assert scans
    pushed = " ".join(line for s in scans for line in s.splitlines() if "PushedFilters" in line)
    assert "sent_date" in pushed and "app_name" in pushed


def test_no_python_evaluation_or_cartesian_product(report_plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in report_plan


def test_templates_are_broadcast_and_sends_shuffled_at_most_once(report_plan):
    assert "BroadcastHashJoin" in report_plan
    # The tracking summary's shuffle, at most one of sends on tx_id, and the report keys'.
    exchanges = [line for line in report_plan.splitlines() if line.strip().startswith("Arguments: hashpartitioning(")]
    assert 2 <= len(exchanges) <= 3, exchanges


def test_partial_aggregation_before_the_report_shuffle(report_plan):
    assert "partial_sum" in report_plan and "partial_min" in report_plan


def test_unused_columns_are_not_read(spark, sf001):
    plan = plan_text(template_day_delivery(ReportTables.from_folder(spark, sf001), ReportParams(as_of=REPORT_TIME)))
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "tx_id" in line]
    assert not read, read
    assert "ReadSchema: struct<template_seq_id:bigint,app_name:string,sent_date:timestamp_ntz,status_id:int>" in plan


def test_empty_text_becomes_null_except_application(spark, scratch):
    path = os.path.join(scratch, "sends.parquet")
    spark.createDataFrame(
        [(1, 1, "", "", "", "", "", "", None, 3, 1, 1)],
        "tx_id bigint, template_seq_id bigint, app_name string, template_name string, marketing_id string, "
        "input_id string, disp_template_name string, del_medium string, sent_date timestamp_ntz, "
        "status_id int, opened int, clicked int",
    ).write.parquet(path)
    row = read_table(spark, "sends", path).first()
    assert row.app_name == ""
    assert row.template_name is None and row.input_id is None and row.del_medium is None
    stored = read_table(spark, "sends", path, as_stored=True).first()
    assert stored.template_name == ""


def test_incompatible_file_fails_before_reading_rows(spark, scratch):
    # Made-up files with a wrong column type and a missing column.
    wrong_type = os.path.join(scratch, "optouts_text_id.parquet")
    spark.createDataFrame([("x", "a@example.com")], "tx_id string, email_address string").write.parquet(wrong_type)
    with pytest.raises(SchemaMismatchError, match="tx_id"):
        read_table(spark, "optouts", wrong_type)
    missing = os.path.join(scratch, "optouts_no_address.parquet")
    spark.createDataFrame([(1,)], "tx_id bigint").write.parquet(missing)
    with pytest.raises(SchemaMismatchError, match="email_address"):
        read_table(spark, "optouts", missing)


def test_narrower_integers_are_widened(spark, scratch):
    path = os.path.join(scratch, "optouts_int_id.parquet")
    spark.createDataFrame([(7, "a@example.com")], "tx_id int, email_address string").write.parquet(path)
    df = read_table(spark, "optouts", path)
    assert df.schema["tx_id"].dataType.simpleString() == "bigint"
    assert df.where(F.col("tx_id") == 7).count() == 1


def test_frequent_messages_of_bucketed_tables_are_joined_apart(spark, monkeypatch):
    from builders import tables
    from compare import normalized
    from mailroll.operators import joins
    from mailroll.operators.joins import SEND_COLUMNS, weighted_sends, weighted_sends_by_message

    # Made-up rows: message 7 is sent 60 times, message 8 twice.
    send = lambda tx: (tx, 1, "AEDW", "t", "m", "JC000001_001.shp", "T", "EMAIL", REPORT_TIME, 3, 1, 1)
    made = tables(
        spark, sends=[send(tx) for tx in [7] * 60 + [8, 8, 9, 10]], templates=[(1, 1, "s", "K1", "C")],
        optins=[(7, "N", *"YYYYYY"), (7, *"YYYYYYY"), (9, *"NNNNNNN")], optouts=[(7, "a@example.com"), (8, None)],
    )
    inputs = made.sends.select(*SEND_COLUMNS), made.templates, made.optins, made.optouts
    monkeypatch.setattr(joins, "FREQUENT_SENDS", 50)
    assert joins.frequent_messages(made.sends, 50) == [7] and joins.frequent_messages(made.sends.limit(0), 1) == []
    apart = weighted_sends_by_message(*inputs)
    assert "Union" in plan_text(apart)
    rows = lambda df: normalized([tuple(r) for r in df.collect()])
    assert rows(apart) == rows(weighted_sends(*inputs))


def test_sends_without_tracking_rows_are_told_apart_before_the_join(spark, monkeypatch):
    from builders import tables
    from compare import normalized
    from mailroll.operators import tracked
    from mailroll.operators.joins import SEND_COLUMNS, weighted_sends
    from mailroll.plans import quality

    # Made-up rows: five of 2,002 messages have tracking rows, two tracked ids have no message.
    send = lambda tx: (tx, 1, "AEDW", "t", "m", "JC000001_001.shp", "T", "EMAIL", REPORT_TIME, 3, 1, 1)
    ids = [*range(2000), 7, 7, -1, 2**62]
    made = tables(
        spark, sends=[send(tx) for tx in ids], templates=[(1, 1, "s", "K1", "C")],
        optins=[(7, "N", *"YYYYYY"), (7, *"YYYYYYY"), (9, *"NNNNNNN"), (5000, *"YYYYYYY")],
        optouts=[(7, "a@example.com"), (8, None), (-1, "b@example.com"), (2**62, "b@example.com"), (6000, None)],
    )
    rows = lambda df: normalized([tuple(r) for r in df.collect()])
    results = lambda: [
        rows(weighted_sends(made.sends.select(*SEND_COLUMNS), made.templates, made.optins, made.optouts)),
        *[rows(view(made)) for view in (quality.orphan_tracking_rows, quality.tracking_fanout, quality.sends_after_optout, quality.optout_suppression_list)],
    ]
    assert tracked.MessageFilter.of(made.optins, made.optouts) is None
    plain = results()
    monkeypatch.setattr(tracked, "MIN_ROWS", 0)
    assert results() == plain
    maybe, never = ([r.tx_id for r in part.collect()] for part in tracked.MessageFilter.of(made.optins, made.optouts).split(made.sends))
    assert sorted(maybe + never) == sorted(ids)
    assert {7, 8, 9, -1, 2**62} <= set(maybe) and len(maybe) < 100


def test_template_texts_are_not_shuffled_with_the_sends(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(campaign_report(ReportTables.from_folder(spark, sf001), ReportParams(as_of=REPORT_TIME))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffled = [rows for rows, arguments in zip(plan, plan[1:]) if arguments.startswith("Arguments: hashpartitioning(~tx_id")]
    assert shuffled and not any("subject#" in rows for rows in shuffled), shuffled


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from mailroll.operators.dimensions import bounded_broadcast

    # Made-up dimension rows: three short ones and one very long text value.
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "x" * 5000)], "k bigint, v string")
    fact = spark.range(100).withColumnRenamed("id", "k")

    def joins(side):
        return plan_text(fact.join(side, "k"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in joins(bounded_broadcast(dim))
        assert "BroadcastHashJoin" not in joins(bounded_broadcast(dim, max_rows=3))
        assert "BroadcastHashJoin" not in joins(bounded_broadcast(dim, max_bytes=1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_name_lookups_keep_the_row_count(spark, sf001):
    from mailroll.plans.report import named_report

    tables = ReportTables.from_folder(spark, sf001)
    params = ReportParams(as_of=REPORT_TIME)
    assert named_report(tables, params).count() == campaign_report(tables, params).count()


def test_sends_of_a_hot_message_are_split_over_tasks(spark, capsys):
    from mailroll.operators.joins import SEND_COLUMNS, weighted_sends
    from mailroll.schemas import TABLE_SCHEMAS

    def table(name, **values):
        return [F.expr(values.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        # Made-up rows: nine tenths of the sends carry message id 7.
        sends = spark.range(0, 40000, 1, 8).select(
            *table("sends", tx_id="if(id % 10 = 0, id, 7)", template_seq_id="1", input_id="sha2(cast(id AS string), 256)")
        )
        templates = spark.range(1).select(*table("templates", seq_id="1", template_id="1"))
        optins = spark.range(0, 40000, 7).select(*table("optins", tx_id="id"))
        optouts = spark.range(7, 9).select(*table("optouts", tx_id="id", email_address="'a@example.com'"))
        joined = weighted_sends(sends.select(*SEND_COLUMNS), templates, optins, optouts)
        assert joined.where("optout_weight = 1").count() >= 36000
        joined.collect()
        joined.explain()
        assert "skew=true" in capsys.readouterr().out
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
