"""Jobs that maintain the stored, named report.

* :func:`refresh_report` replaces the stored report with a freshly computed
  one, publishing only a complete result.
* :func:`insert_report_rows` appends unnamed report rows to an existing
  33-column table by position, leaving both names unset.
* :func:`update_names` recomputes both names on every stored row.

All of them write a new version of the target and publish it in one step
(:class:`mailroll.operators.sinks.VersionedTable`), so a failure -- a used
repeated lookup code, an executor lost beyond retries -- leaves the previous
report readable and raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.operators.lookups import add_names
from mailroll.operators.sinks import VersionedTable, rows_by_position
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report, named_report
from mailroll.schemas import NAMED_REPORT, NAMED_REPORT_COLUMNS, REPORT_COLUMNS
from mailroll.sources.tables import ReportTables


def report_table(spark, path: str) -> VersionedTable:
    """The stored 33-column report at ``path``."""
    return VersionedTable(spark, path, NAMED_REPORT)


def refresh_report(tables: ReportTables, params: ReportParams, target: VersionedTable) -> DataFrame:
    """Computes the named report and makes it the stored report.

    Earlier rows, including days that left the window, are gone afterwards:
    the new version holds exactly the returned rows.
    """
    return target.publish(named_report(tables, params))


def insert_report_rows(tables: ReportTables, params: ReportParams, target: VersionedTable) -> DataFrame:
    """Appends the unnamed report to ``target`` by position; names stay NULL, and stored rows aren't touched."""
    return target.append(rows_by_position(target.schema, campaign_report(tables, params), list(REPORT_COLUMNS)))


def update_names(tables: ReportTables, target: VersionedTable) -> DataFrame:
    """Recomputes campaign and category names on every stored row.

    Row count and all other columns stay as stored; the new version is
    published only when every row has its names.
    """
    stored = target.current_or_empty().drop("campaign_name", "category_name")
    renamed = add_names(stored, tables.campaigns, tables.categories)
    return target.publish(renamed.select(*NAMED_REPORT_COLUMNS))


def unnamed(report: DataFrame) -> DataFrame:
    """The 33-column form of 31-column report rows, with both names NULL."""
    return report.select(
        *REPORT_COLUMNS,
        F.lit(None).cast("string").alias("campaign_name"),
        F.lit(None).cast("string").alias("category_name"),
    )


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added and removed between two versions of a stored report.

    A multiset difference, as identical report rows are legal: a row stored
    twice before and once now is one ``removed`` row.  Columns: ``change``
    (``added`` or ``removed``) followed by the report's columns.  Both versions
    are shuffled once: equal rows meet and cancel out.
    """
    counted = new.withColumn("_copies", F.lit(1)).unionByName(old.withColumn("_copies", F.lit(-1)))
    differing = counted.groupBy(*new.columns).agg(F.sum("_copies").cast("int").alias("_copies")).where("_copies <> 0")
    change = F.when(F.col("_copies") > 0, "added").otherwise("removed")
    each = F.explode(F.array_repeat(change, F.abs("_copies"))).alias("change")
    return differing.select(each, *new.columns)


def latest_changes(target: VersionedTable) -> DataFrame:
    """:func:`report_changes` between the two newest published versions of ``target``."""
    versions = target.versions()
    if not versions:
        raise ValueError(f"{target.path} has no published version")
    new = target.read_version(versions[-1])
    old = target.read_version(versions[-2]) if len(versions) > 1 else new.where(F.lit(False))
    return report_changes(old, new)
