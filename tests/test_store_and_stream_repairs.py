"""Streams over folders of part files, change detection across columns, text in pushed SQL, and the keyed stores."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailroll import jobs
from mailroll.operators.sinks import job_folder
from mailroll.plans import export, quality
from mailroll.plans.incremental import day_fingerprints
from mailroll.sources.tables import ReportTables
from mailroll.streaming.jobs import delivery_status_stream


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    sends = spark.read.parquet(f"{sf0001}/sends.parquet")
    sends.repartition(3).write.parquet(f"{scratch}/landing/sends.parquet")
    volume = delivery_status_stream(spark, f"{scratch}/landing", f"{scratch}/job", pattern="sends*.parquet")
    assert volume.agg(F.sum("sends")).first()[0] == sends.count()


def test_a_value_that_moves_to_another_column_changes_the_day(spark):
    # Made up for the test: the same number once as opens, once as clicks.
    rows = lambda opened, clicked: spark.createDataFrame(
        [(1, opened, clicked, None)], "tx_id long, opened int, clicked int, sent_date timestamp_ntz"
    )
    digest = lambda df: day_fingerprints(df).first()["digest"]
    assert digest(rows(None, 4)) != digest(rows(4, None))


def test_job_folder_is_the_same_in_every_session_that_names_it(spark):
    spark.conf.set("mailroll.state", "hdfs://store/state")
    try:
        folder = job_folder(spark, "hdfs://store/landing", "report")
    finally:
        spark.conf.unset("mailroll.state")
    assert folder.startswith("hdfs://store/state/") and folder.endswith("/report")
    assert job_folder(spark, "hdfs://store/landing", "report").split("/")[-2] == folder.split("/")[-2]


def test_small_groups_are_estimated_exactly(spark):
    # Made-up addresses: groups of 2 to 20.
    rows = [(g, f"user{i}.{g}@example.com") for g in range(2000) for i in range(2 + g % 19)]
    counts = spark.createDataFrame(rows, "g int, address string").groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", quality.SKETCH_BITS)).alias("n"), F.count("*").alias("exact")
    )
    assert counts.where("abs(n - exact) > 0.05 * exact").count() == 0


def test_key_check_counts_nulls_and_values(spark):
    batch = spark.createDataFrame([("a", None), ("a", ""), ("A", "x")], "k string, v string")
    found = {r["column_name"]: tuple(r)[1:] for r in export.key_check(batch).collect()}
    assert found == {"k": (3, 0, 2), "v": (3, 2, 1)}
    empty = {r["column_name"]: tuple(r)[1:] for r in export.key_check(batch.limit(0)).collect()}
    assert empty == {"k": (0, 0, 0), "v": (0, 0, 0)}


def test_suppression_list_merges_spellings(spark):
    # Made-up addresses and messages.
    outs = spark.createDataFrame([(1, " Ann@example.com\n"), (2, "ann@EXAMPLE.com"), (2, "ann@example.com"), (3, " "), (9, None)], "tx_id long, email_address string")
    sends = spark.sql("select 1L tx_id, timestamp_ntz'2026-01-01 00:00:00' sent_date union all select 1L, timestamp_ntz'2026-02-01 00:00:00'")
    rows = quality.optout_suppression_list(ReportTables(optouts=outs, sends=sends)).collect()
    assert [(r["address"], r["messages"], r["first_sent"].month, r["last_sent"].month) for r in rows] == [("ann@example.com", 2, 1, 2)]


def test_template_store_keeps_totals_and_repeats_nothing(spark, sf0001):
    first = jobs.template_totals_store(spark, sf0001)
    again = jobs.template_totals_store(spark, sf0001)
    assert first.count() == jobs.template_window_totals(spark, sf0001).count()
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
