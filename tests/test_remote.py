"""The report evaluated inside a relational database, read back in parallel ranges.

The database is an embedded in-memory one inside the test's own Spark
process: no server and no port.  It holds the made-up golden tables.
"""

from __future__ import annotations

import contextlib
import uuid

import pytest
from pyspark.sql import functions as F

from compare import normalized
from mailroll import jobs
from mailroll.plans import export, source_copy
from mailroll.plans.report import campaign_report, named_report
from mailroll.schemas import TABLE_SCHEMAS
from mailroll.sources import jdbc
from mailroll.sources.jdbc import read_by_key
from mailroll.sources.tables import ReportTables
from builders import tables
from test_golden_report import CAMPAIGNS, CATEGORIES, OPTINS, OPTOUTS, PARAMS, SENDS, TEMPLATES


@pytest.fixture()
def database(spark):
    url = f"jdbc:derby:memory:golden_{uuid.uuid4().hex};create=true"
    raw = {
        "sends": SENDS, "templates": TEMPLATES, "optins": OPTINS, "optouts": OPTOUTS, "campaigns": CAMPAIGNS, "categories": CATEGORIES,
    }
    for name, rows in raw.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.format("jdbc").option("url", url).option(
            "dbtable", name
        ).mode("overwrite").save()
    return url


def golden_tables(spark):
    return tables(
        spark, sends=SENDS, templates=TEMPLATES, optins=OPTINS, optouts=OPTOUTS,
        campaigns=CAMPAIGNS, categories=CATEGORIES,
    )


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@contextlib.contextmanager
def settings(spark, **values: str):
    named = {f"mailroll.{key.replace('__', '.')}": value for key, value in values.items()}
    for key, value in named.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in named:
            spark.conf.unset(key)


def test_tables_are_read_in_even_ranges_and_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "SAMPLED", 20)
    url = f"jdbc:derby:memory:ranges_{uuid.uuid4().hex};create=true"
    # Made-up ids in steps, with a gap and an outlier, some repeated and one missing.
    ids = F.when(F.col("id") == 0, None).when(F.col("id") == 1, 2**60).when(F.col("id") < 20000, F.col("id") * 10).otherwise(F.col("id") * 10 + 10**9)
    made = spark.range(40000).select(ids.alias("tx_id"), F.lit("x").alias("v"))
    made = made.union(made.where("tx_id < 1000"))
    made.write.format("jdbc").option("url", url).option("dbtable", "made").save()
    read = read_by_key(spark, url, "made", "tx_id", 4)
    assert rows(read) == rows(made)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.5 * min(sizes)


def test_report_from_a_database_equals_the_one_from_files(spark, database):
    source = ReportTables.from_database(spark, database, parts=3)
    golden = golden_tables(spark)
    for name in ReportTables.NAMES:
        assert getattr(source, name).schema == getattr(golden, name).schema
        assert rows(getattr(source, name)) == rows(getattr(golden, name))
    assert rows(named_report(source, PARAMS)) == rows(named_report(golden, PARAMS))


def test_copies_of_a_database_carry_the_report_and_survive_a_failed_run(spark, database, scratch):
    source, golden = ReportTables.from_database(spark, database), golden_tables(spark)
    summary = source_copy.copy_tables(spark, source, scratch, buckets=4)
    expected = []
    for name in ReportTables.NAMES:
        found = [tuple(r) for r in getattr(golden, name).collect()]
        expected.append((name, len(found), len(set(found)), sum(value is None for row in found for value in row)))
    assert [tuple(r) for r in summary.collect()] == expected
    broken = source.replace(categories=source.categories.withColumn("category_name", F.raise_error(F.lit("boom")).cast("string")))
    with pytest.raises(Exception, match="boom"):
        source_copy.copy_tables(spark, broken, scratch, buckets=4)
    copies = source_copy.copied_tables(spark)
    assert rows(named_report(copies, PARAMS)) == rows(named_report(golden, PARAMS))
    empty = ReportTables(**{name: getattr(golden, name).limit(0) for name in ReportTables.NAMES})
    assert [tuple(r)[1:] for r in source_copy.copy_tables(spark, empty, scratch, prefix="empty_", buckets=2).collect()] == [(0, 0, 0)] * 6


def test_report_goes_from_a_database_through_a_connector(spark, database, scratch):
    with settings(
        spark, tables="database", database__url=database, app=PARAMS.app, as_of=str(PARAMS.as_of), days=str(PARAMS.days),
        store__format="jdbc", store__option__url=database, store__option__dbtable="dashboard",
    ):
        written = jobs.campaign_report_store(spark, scratch)
    expected = export.report_store(spark, f"{scratch}/store").upsert(export.store_batch(golden_tables(spark), PARAMS))
    assert written.columns == expected.columns
    ordered = lambda df: df.select(*[F.col(f.name).cast(f.dataType) for f in expected.schema.fields])
    assert rows(ordered(written)) == rows(expected)
