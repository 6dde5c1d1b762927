"""Message views against hand-worked rows and SQL, and loading from many files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import tables, ts
from compare import assert_same, duck, normalized
from mailroll import jobs
from mailroll.plans import messages
from mailroll.plans.params import ReportParams, params_from_session
from mailroll.plans.report import campaign_report
from mailroll.schemas import TABLE_SCHEMAS
from mailroll.sources.tables import ReportTables, SchemaMismatchError, read_table


def small(spark):
    # Made-up sends, flags and addresses.
    send = lambda tx, seq, app, when, opened, clicked, status=3: (tx, seq, app, "t", "m", "f", "T", "EMAIL", when and ts(when), status, opened, clicked)
    return tables(
        spark,
        sends=[
            send(1, 1, "MKT", "2024-03-10 09:00:00", 2, None), send(1, 1, "MKT", "2024-03-10 09:00:00", 3, 0, 4), send(1, 1, "MKT", "2024-03-10 09:00:00", 3, 0, 4),
            send(2, 9, "MKT", "2024-03-10 09:00:00", None, None), send(3, 1, "MKT", None, 0, 0), send(4, 1, None, None, 0, 0),
        ],
        templates=[(1, 100, "S", "K1", "C")],
        optins=[(1, "N", "n", " N", "Y", "", None, "N"), (1, "Y", "Y", "Y", "Y", "Y", "Y", "Y")],
        optouts=[(1, None), (1, ""), (2, "x@example.com"), (8, "y@example.com")],
    )


def test_message_facts_keep_the_latest_state(spark):
    found = {r.tx_id: r for r in messages.message_facts(small(spark)).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert (found[1].opened, found[1].clicked, found[1].status_id, found[1].opted_out) == (3, 0, 4, False)
    assert tuple(found[1])[-7:] == (True, False, False, False, False, False, True)
    assert found[2].opted_out and not found[3].opted_out


def test_reconciliation_accounts_for_every_row(spark):
    found = {r.outcome: tuple(r)[1:] for r in messages.report_reconciliation(small(spark), ReportParams("MKT", ts("2024-03-31 12:00:00"))).collect()}
    assert found == {"other_app": (1, 1, 0), "no_date": (1, 1, 0), "outside_window": (0, 0, 0), "no_template": (1, 1, 0), "reported": (3, 1, 12)}


def test_message_views_match_sql(spark, sf001):
    assert_same(jobs.message_facts(spark, sf001), duck(sf001), messages.MESSAGE_FACTS_SQL)
    assert_same(jobs.report_reconciliation(spark, sf001), duck(sf001), messages.reconciliation_sql(params_from_session(spark)))


@pytest.fixture()
def landing(spark, sf0001, scratch):
    """The tables as folders of several files each."""
    for table in TABLE_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/in/{table}.parquet")
    return f"{scratch}/in"


def test_nightly_run_equals_the_refresh_and_stores_the_tables(spark, sf0001, landing):
    rows = lambda df: normalized([tuple(r) for r in df.collect()])
    expected = rows(jobs.campaign_report_refresh(spark, sf0001))
    assert rows(jobs.campaign_nightly_run(spark, landing)) == expected
    assert rows(jobs.campaign_nightly_run(spark, landing)) == expected
    spark.conf.set("mailroll.tables", "stored")
    try:
        assert rows(jobs.campaign_report_refresh(spark, landing)) == expected
    finally:
        spark.conf.unset("mailroll.tables")


def test_reports_on_stored_sends_read_only_the_days_of_the_window(spark, landing, scratch, capsys):
    rows = lambda df: normalized([tuple(r) for r in df.collect()])
    params = ReportParams("MKT", ts("2024-03-31 12:00:00"))
    day = "2024-03-{:02d} 10:00:00".format
    # Made-up sends before, in and after the window, and one without a date.
    sends = [(i, 1, "MKT", "t", "m", "f", "T", "EMAIL", when and ts(when), 3, 1, 0) for i, when in enumerate(
        ["2024-02-29 23:59:59", "2024-03-01 00:00:00", day(10), day(10), "2024-03-31 12:00:00", "2024-03-31 12:00:01", "2024-04-01 00:00:00", None]
    )]
    spark.createDataFrame(sends, TABLE_SCHEMAS["sends"]).write.mode("overwrite").parquet(f"{landing}/sends.parquet")
    spark.createDataFrame([(1, 100, "S", "K1", "C")], TABLE_SCHEMAS["templates"]).write.mode("overwrite").parquet(f"{landing}/templates.parquet")
    expected = rows(campaign_report(ReportTables.from_folder(spark, landing), params))
    for table in TABLE_SCHEMAS:
        assert rows(jobs.load_typed_table(spark, landing, table)) == rows(read_table(spark, table, f"{landing}/{table}.parquet"))
    stored = jobs._stored_tables(spark, landing)
    report = campaign_report(stored, params)
    report.explain("formatted")
    assert "PartitionFilters: [isnotnull(send_day" in capsys.readouterr().out
    # Files of other days can't be read any more, which the report doesn't notice.
    broken = [f.removeprefix("file://") for f in stored.sends.inputFiles() if not f.split("send_day=")[1].startswith("2024-03")]
    assert len(broken) == 3
    for file in broken:
        Path(file).write_bytes(b"not a table")
    assert rows(campaign_report(jobs._stored_tables(spark, landing), params)) == expected and len(expected) == 3
    with pytest.raises(Exception):
        stored.sends.collect()


def test_a_file_without_a_declared_column_fails_the_load(spark, landing):
    path = f"{landing}/optouts.parquet"
    one = spark.read.parquet(path).limit(5)
    one.withColumn("email_address", F.lit(None).cast("string")).write.mode("append").parquet(path)
    jobs.load_optouts(spark, landing)
    one.select("tx_id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="email_address"):
        jobs.campaign_nightly_run(spark, landing)


def test_only_repeated_or_tracked_messages_are_grouped(spark, monkeypatch):
    made = small(spark)
    # Made-up sends without tracking rows.
    single = made.sends.where("tx_id = 3").crossJoin(spark.range(100, 2100)).withColumn("tx_id", F.col("id")).drop("id")
    made = made.replace(sends=made.sends.union(single))
    rows = lambda df: normalized([tuple(r) for r in df.collect()])
    plain = rows(messages.message_facts(made))
    grouped, group = [], messages._grouped_facts
    monkeypatch.setattr(messages, "MANY_SENDS", 0)
    monkeypatch.setattr(messages, "_grouped_facts", lambda sends, given: grouped.append(sends.count()) or group(sends, given))
    assert rows(messages.message_facts(made)) == plain and len(plain) == 2004
    assert 4 <= grouped[0] < 100
