"""Copies the base tables of a database into named catalog tables, from which the report jobs run in Spark alone.

Every run stores new tables, bucketed by message id, and only when all six are
complete do the names point to them.  A failed run leaves the earlier copies as
they are; a catalog that outlives the session keeps the names for later ones.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroll.sources.catalog import save_typed_tables
from mailroll.sources.tables import ReportTables

#: Names of the copies: this before the table's own.
PREFIX = "source_"
BUCKETS = 32


def copied_tables(spark: SparkSession, prefix: str = PREFIX) -> ReportTables:
    """The copies, by name."""
    return ReportTables.from_catalog(spark, {table: f"{prefix}{table}" for table in ReportTables.NAMES})


def copy_tables(spark: SparkSession, source: ReportTables, location: str, *, prefix: str = PREFIX, buckets: int = BUCKETS) -> DataFrame:
    """Stores all tables of ``source`` under ``location`` and names them; returns a summary of the copies.

    The summary has a row for each table, ``table_name, row_count,
    distinct_rows, null_values``, counted on what was stored.  ``buckets``
    should make a bucket of the sends a few hundred megabytes.
    """
    version = uuid.uuid4().hex[:12]
    save_typed_tables(spark, source, f"{location.rstrip('/')}/{version}", buckets, f"{prefix}{version}_")
    for table in ReportTables.NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{table}` AS SELECT * FROM `{prefix}{version}_{table}`")
    copies = copied_tables(spark, prefix)
    return functools.reduce(DataFrame.unionByName, [_summary(name, getattr(copies, name)) for name in ReportTables.NAMES])


def _summary(name: str, rows: DataFrame) -> DataFrame:
    """Counted by different rows first, so that repeats are combined before the shuffle."""
    nulls = functools.reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in rows.columns])
    different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).select("_n", (nulls * F.col("_n")).alias("_nulls"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return different.agg(total("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"), total("_nulls").alias("null_values")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows", "null_values"
    )
