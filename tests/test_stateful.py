"""Stored tables: publication, positional insert, keyed upsert, backfill, incremental, streams."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import tables, ts
from compare import normalized
from mailroll.operators.sinks import KeyedStore, UpdateLog, VersionedTable, rows_by_position, upsert_by_key
from mailroll.plans import backfill, incremental, refresh
from mailroll.plans.export import EXPORT, STORE_KEYS, export_report, export_store, report_store, store_report
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report, named_report
from mailroll.plans.rollups import app_daily_volume
from mailroll.sources.tables import ReportTables
from mailroll.streaming import jobs as streams

KV = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_failed_publish_keeps_previous_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", KV)
    table.publish(spark.createDataFrame([("a", 1)], KV))
    failing = spark.createDataFrame([("b", 2)], KV).select(
        "k", F.raise_error(F.lit("boom")).cast("bigint").alias("v")
    )
    with pytest.raises(Exception, match="boom"):
        table.publish(failing)
    assert rows(table.current()) == [("a", 1)]


def test_upsert_overwrites_equal_keys(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], KV)
    batch = spark.createDataFrame([("b", 3), ("c", 4)], KV)
    assert rows(upsert_by_key(current, batch, ["k"])) == [("a", 1), ("b", 3), ("c", 4)]


def test_upsert_picks_greatest_batch_row_and_is_idempotent(spark):
    current = spark.createDataFrame([("a", 1)], KV)
    batch = spark.createDataFrame([("a", None), ("a", 5), ("a", 2), ("b", None)], KV)
    once = upsert_by_key(current, batch, ["k"])
    assert rows(once) == [("a", 5), ("b", None)]
    assert rows(upsert_by_key(once, batch, ["k"])) == rows(once)


def test_upsert_with_all_columns_as_keys_is_a_union(spark):
    current = spark.createDataFrame([("a", 1)], KV)
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2)], KV)
    assert rows(upsert_by_key(current, batch, ["k", "v"])) == [("a", 1), ("a", 2)]


GOLDEN_PARAMS = ReportParams(app="MKT", as_of=dt.datetime(2024, 3, 31, 12), days=30)


def small_tables(spark) -> ReportTables:
    # Made-up sends, templates, tracking rows and addresses for the test.
    def send(tx, seq, file, when, status, tname="t"):
        return (tx, seq, "MKT", tname, "m", file, "T", "EMAIL", ts(when), status, 1, 0)

    return tables(
        spark,
        sends=[
            send(1, 1, "JC1001_001.shp", "2024-03-10 09:00:00", 3),
            send(2, 1, "JC1001_001.shp", "2024-03-11 09:00:00", -9),
            send(3, 2, "list.csv", "2024-03-20 09:00:00", 3),
            send(4, 2, "list.csv", "2024-03-20 10:00:00", 3, tname=None),
        ],
        templates=[(1, 100, "S", "K1", "C"), (2, 101, "S", "K2", "B")],
        optins=[(1, "N", "N", "N", "N", "N", "N", "N")],
        optouts=[(3, "x@example.com")],
        campaigns=[("1001", "Spring")],
        categories=[("K1", "Promo")],
    )


def test_export_stores_null_keys_as_empty_text(spark, scratch):
    t = small_tables(spark)
    target = export_store(spark, f"{scratch}/export", ["template_name"])
    got = {r.template_name: r.jcn_no for r in export_report(t, GOLDEN_PARAMS, target).collect()}
    assert got == {"t": None, "": None}


def test_store_keeps_days_that_left_the_window(spark, scratch):
    t = small_tables(spark)
    store = report_store(spark, f"{scratch}/store")
    first = rows(store_report(t, GOLDEN_PARAMS, store))
    assert len(first) == 4 and rows(store_report(t, GOLDEN_PARAMS, store)) == first
    later = store_report(t, GOLDEN_PARAMS.at("2024-04-15 00:00:00"), store)
    assert rows(later) == first
    assert later.where(" or ".join(f"{k} is null" for k in STORE_KEYS)).isEmpty()


def test_update_log_takes_the_newest_row_and_repeated_updates_once(spark, scratch):
    log = UpdateLog(spark, f"{scratch}/log", KV, ["k"])
    assert rows(log.read()) == []
    log.append(spark.createDataFrame([("a", 5), (None, 1)], KV), 0)
    log.append(spark.createDataFrame([("a", 3)], KV), 1)
    log.append(spark.createDataFrame([("a", 3), ("b", 2)], KV), 1)
    assert rows(log.read()) == rows(spark.createDataFrame([("a", 3), ("b", 2), (None, 1)], KV))


def test_compacted_updates_are_not_read_again(spark, scratch):
    log = UpdateLog(spark, f"{scratch}/log", KV, ["k"], compact_every=3)
    update = lambda number, *pairs: log.append(spark.createDataFrame(pairs, KV), number)
    newest = {}
    for number in range(8):
        pairs = [("all", number), (f"k{number % 5}", 10 - number), (None, -number)]
        update(number, *pairs)
        newest.update(pairs)
        assert rows(log.read()) == rows(spark.createDataFrame(list(newest.items()), KV))
    # Read are the compacted rows and update 7, not the first six.
    read = {file.rsplit("/", 2)[-2] for file in log.read().inputFiles()}
    assert len(read) == 2 and "log" not in read
    # The last compacted update is repeated after a crash, and an older one can't win any more.
    update(6, ("all", 6), ("k1", 4), (None, -6))
    assert rows(log.read()) == rows(spark.createDataFrame(list(newest.items()), KV))


def test_export_upserts_and_repeats_idempotently(spark, scratch):
    t = small_tables(spark)
    only_named = t.replace(sends=t.sends.where(F.col("template_name").isNotNull()))
    target = export_store(spark, f"{scratch}/export", ["template_name", "file_name"])
    first = rows(export_report(only_named, GOLDEN_PARAMS, target))
    assert first == rows(
        campaign_report(only_named, GOLDEN_PARAMS)
        .select(*EXPORT.fieldNames())
        .distinct()
    )
    again = rows(export_report(only_named, GOLDEN_PARAMS, target))
    assert again == first


def test_positional_insert_leaves_names_unset(spark, scratch):
    t = small_tables(spark)
    target = refresh.report_table(spark, f"{scratch}/report")
    target.publish(named_report(t, GOLDEN_PARAMS))
    before = target.folders()
    out = refresh.insert_report_rows(t, GOLDEN_PARAMS, target)
    assert target.folders()[:-1] == before
    got = out.collect()
    assert len(got) == 2 * campaign_report(t, GOLDEN_PARAMS).count()
    assert sum(1 for r in got if r.campaign_name is None and r.category_name is None and r.file_name is not None) >= 2


def test_rows_by_position_ignore_names(spark):
    new = spark.createDataFrame([("zz", 9)], "v string, y bigint")
    assert rows(rows_by_position(KV, new, ["k", "v"])) == [("zz", 9)]
    assert rows(rows_by_position(KV, new.select("v"), ["k"])) == [("zz", None)]
    with pytest.raises(ValueError):
        rows_by_position(KV, new, ["k"])


DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType())])


def test_versions_share_the_folders_of_what_did_not_change(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/days", DAYS, "day")
    day = lambda i: dt.date(2026, 1, i)
    frame = lambda *found: spark.createDataFrame(list(found), DAYS)
    table.publish(frame((day(1), 1), (day(2), 2), (None, 3)))
    first = table.folders()
    got = table.replace_partitions(frame((day(2), 5), (day(4), 6)), [day(2), day(3), day(4)])
    assert rows(got) == rows(frame((day(1), 1), (day(2), 5), (None, 3), (day(4), 6)))
    assert len(set(first) & set(table.folders())) == 2 and len(table.folders()) == 4
    assert rows(table.append(frame((day(1), 9)))) == rows(frame((day(1), 1), (day(1), 9), (day(2), 5), (None, 3), (day(4), 6)))
    assert rows(table.read_partitions([day(1), None])) == rows(frame((day(1), 1), (day(1), 9), (None, 3)))
    before = rows(table.current()), table.versions()
    with pytest.raises(ValueError, match="2026-01-05"):
        table.replace_partitions(frame((day(5), 1)), [day(4)])
    with pytest.raises(Exception, match="boom"):
        table.replace_partitions(frame((day(4), 1)).select("day", F.raise_error(F.lit("boom")).cast("bigint").alias("n")), [day(4)])
    assert (rows(table.current()), table.versions()) == before
    assert rows(table.replace_partitions(frame(), [day(1), day(2), day(4), None])) == []
    assert rows(table.read_version(table.versions()[0])) == rows(frame((day(1), 1), (day(2), 2), (None, 3)))


def test_small_upserts_leave_most_of_a_keyed_store_alone(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/keyed", KV, ["k"], parts=16)
    every = {f"key{i}": i for i in range(500)}
    store.upsert(spark.createDataFrame(list(every.items()), KV))
    before = set(store.table.folders())
    got = store.upsert(spark.createDataFrame([("key7", -7), (None, 1), ("key7", -9)], KV))
    assert {r.k: r.v for r in got.collect()} == every | {"key7": -7, "": 1} and got.count() == 501
    assert len(before & set(store.table.folders())) >= 14
    version = store.table.current_version()
    assert store.upsert(spark.createDataFrame([], KV)).count() == 501 and store.table.current_version() == version


def test_names_update_recomputes_every_row(spark, scratch):
    t = small_tables(spark)
    target = refresh.report_table(spark, f"{scratch}/report")
    target.publish(refresh.unnamed(campaign_report(t, GOLDEN_PARAMS)))
    updated = refresh.update_names(t, target)
    assert rows(updated) == rows(named_report(t, GOLDEN_PARAMS))
    assert rows(refresh.update_names(t, target)) == rows(updated)


def test_backfill_matches_daily_runs_and_replaces_only_its_days(spark, scratch):
    t = small_tables(spark)
    target = backfill.backfill_table(spark, f"{scratch}/backfill")
    start, end = dt.date(2024, 3, 9), dt.date(2024, 3, 21)
    out = backfill.backfill_report(t, start, end, target, app="MKT", days=3)
    expected = []
    day = start
    while day <= end:
        params = ReportParams(app="MKT", as_of=dt.datetime.combine(day, backfill.END_OF_DAY), days=3)
        expected += [(day,) + tuple(r) for r in named_report(t, params).collect()]
        day += dt.timedelta(days=1)
    assert rows(out) == normalized(expected)
    # Rerun a sub-range on changed inputs: only those report days change, and only they are written.
    before = {folder for folder in target.folders() if not folder.endswith(("2024-03-20", "2024-03-21"))}
    fewer = t.replace(sends=t.sends.where(F.col("tx_id") != 3))
    rerun = backfill.backfill_report(fewer, dt.date(2024, 3, 20), dt.date(2024, 3, 21), target, app="MKT", days=3)
    kept = [r for r in expected if not (dt.date(2024, 3, 20) <= r[0] <= dt.date(2024, 3, 21))]
    fresh = backfill.backfill_rows(fewer, dt.date(2024, 3, 20), dt.date(2024, 3, 21), "MKT", 3)
    assert rows(rerun) == normalized(kept + [tuple(r) for r in fresh.collect()])
    assert before and before <= set(target.folders())


def test_incremental_equals_full_refresh_after_changes(spark, scratch):
    t = small_tables(spark)
    target, state = incremental.incremental_tables(spark, f"{scratch}/inc")
    first = incremental.incremental_refresh(t, GOLDEN_PARAMS, target, state)
    assert rows(first) == rows(named_report(t, GOLDEN_PARAMS))
    version = target.current_version()
    incremental.incremental_refresh(t, GOLDEN_PARAMS, target, state)
    assert target.current_version() == version
    # A changed opt-out, a removed send and a moved as_of.
    changed = t.replace(
        optouts=tables(spark, optouts=[(3, None), (1, "y@example.com")]).optouts,
        sends=t.sends.where(F.col("tx_id") != 2),
    )
    later = GOLDEN_PARAMS.at("2024-04-12 00:00:00")
    for tabs, params in [(changed, GOLDEN_PARAMS), (changed, later)]:
        got = incremental.incremental_refresh(tabs, params, target, state)
        assert rows(got) == rows(named_report(tabs, params))


def test_incremental_run_without_changes_joins_nothing(spark, scratch, monkeypatch):
    t = small_tables(spark)
    target, state = incremental.incremental_tables(spark, f"{scratch}/inc")
    first = rows(incremental.incremental_refresh(t, GOLDEN_PARAMS, target, state))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "report_inputs", None)
        assert rows(incremental.incremental_refresh(t, GOLDEN_PARAMS, target, state)) == first
    # A run over other sends stops after publishing its report; then the old sends are back.
    fewer = t.replace(sends=t.sends.where(F.col("tx_id") != 2))
    with monkeypatch.context() as patch:
        patch.setattr(state, "publish", None)
        with pytest.raises(TypeError):
            incremental.incremental_refresh(fewer, GOLDEN_PARAMS, target, state)
    assert rows(incremental.incremental_refresh(t, GOLDEN_PARAMS, target, state)) == first


def _split_sends(spark, folder: str, landing: str, parts: int) -> list[str]:
    """Writes the sends of ``folder`` as ``parts`` files, in tx_id order, under ``landing``."""
    sends = spark.read.parquet(os.path.join(folder, "sends.parquet"))
    bucketed = sends.withColumn("_part", F.ntile(parts).over(Window.orderBy("tx_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part{p}")
        bucketed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_gives_same_result_as_batch(spark, sf0001, scratch):
    t = ReportTables.from_folder(spark, sf0001)
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _split_sends(spark, sf0001, staging, 3)
    state = os.path.join(scratch, "state")

    def land(i):
        src = parts[i]
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(landing, f"{i}-{name}"))

    land(0)
    streams.delivery_status_stream(spark, landing, state, max_files=1)
    land(1)
    land(2)
    # A second run resumes from the saved progress and reads only the new files.
    got = streams.delivery_status_stream(spark, landing, state, max_files=1)
    assert rows(got) == rows(app_daily_volume(t))
    again = streams.delivery_status_stream(spark, landing, state, max_files=1)
    assert rows(again) == rows(got)



def test_versions_are_numbered_in_sequence(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/seq", KV)
    assert table.current_version() is None
    for expected in ("000000000001", "000000000002", "000000000003"):
        table.publish(spark.createDataFrame([("a", 1)], KV))
        assert table.current_version().startswith(expected + "-")


def test_report_changes_is_a_multiset_difference(spark, scratch):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], KV)
    new = spark.createDataFrame([("a", 1), ("c", 3), ("c", 3)], KV)
    got = normalized([tuple(r) for r in refresh.report_changes(old, new).collect()])
    assert got == normalized([("added", "c", 3), ("added", "c", 3), ("removed", "a", 1), ("removed", "b", 2)])
    table = VersionedTable(spark, f"{scratch}/t", KV)
    table.publish(old)
    assert normalized([tuple(r) for r in refresh.latest_changes(table).collect()]) == normalized(
        [("added", "a", 1), ("added", "a", 1), ("added", "b", 2)]
    )
    table.publish(new)
    assert normalized([tuple(r) for r in refresh.latest_changes(table).collect()]) == got


def test_versions_are_compared_in_one_shuffle(spark):
    old, new = spark.range(5).toDF("n"), spark.range(3, 9).toDF("n")
    plan = refresh.report_changes(old, new)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_incremental_run_joins_every_send_once(spark, scratch, monkeypatch):
    joined, inputs = spark.sparkContext.accumulator(0), incremental.report_inputs

    def counted(*args):
        seen = F.udf(lambda _: joined.add(1) or True, "boolean").asNondeterministic()
        return inputs(*args).where(seen("tx_id"))

    monkeypatch.setattr(incremental, "report_inputs", counted)
    # Made-up sends of two days.
    send = lambda tx, day: (tx, 1, "AEDW", "t", "m", "f", "T", "EMAIL", dt.datetime(2024, 3, day), 3, 1, 1)
    made = tables(spark, sends=[send(1, 9), send(2, 9), send(3, 10)], templates=[(1, 1, "s", None, "C")])
    stored = incremental.incremental_tables(spark, scratch)
    report = incremental.incremental_refresh(made, ReportParams(as_of=dt.datetime(2024, 3, 10, 12)), *stored)
    assert sorted(r.delivered for r in report.collect()) == [1, 2]
    assert joined.value == 3


def test_each_partition_is_replaced_by_rows_of_its_own(spark, scratch):
    day = lambda n: dt.date(2024, 3, n)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType())])
    table = VersionedTable(spark, scratch, schema, "day")
    frame = lambda d, *ns: spark.createDataFrame([(day(d), n) for n in ns], schema)
    table.publish(frame(1, 1).union(frame(2, 2)).union(frame(3, 3)))
    got = table.replace_each({day(2): frame(2, 5, 6), day(4): frame(4, 7)}, [day(2), day(3), day(4)])
    assert sorted(map(tuple, got.collect())) == [(day(1), 1), (day(2), 5), (day(2), 6), (day(4), 7)]
    assert sorted(table.partition_values()) == ["2024-03-01", "2024-03-02", "2024-03-04"]
    with pytest.raises(ValueError, match="2024-03-05"):
        table.replace_each({day(5): frame(5, 1)}, [day(4)])
