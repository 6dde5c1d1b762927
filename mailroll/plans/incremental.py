"""Incremental refresh: recompute only the send days whose inputs changed.

After each run the stored report equals a full refresh for that ``as_of``.
To get there without rewriting unchanged days, each run joins and groups the
window's sends once and fingerprints every send day: the number of its report
groups and the sum of a 64-bit hash of each one (keys, totals and declines),
plus one fingerprint of both lookup tables.  Fingerprints are
order-independent, merge across partitions and cost one small aggregate over
the groups, which the changed days' rows are then made from.

Before that, each input table is fingerprinted by itself, without a join; when
all are as the last run left them, the stored report is returned at once.

A day is recomputed when its fingerprint differs from the one stored by the
previous run; days that left the window are dropped; a change of either
lookup table renames every day.  The new report version is published first
and the fingerprints second, with the version they describe; after an
interrupted run the next one recomputes every day.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailroll.functions.time import send_day
from mailroll.operators.lookups import add_names
from mailroll.operators.sinks import VersionedTable, cut_lineage
from mailroll.plans.params import ReportParams
from mailroll.plans.report import finish_report, report_groups, report_inputs, window_sends
from mailroll.schemas import NAMED_REPORT, NAMED_REPORT_COLUMNS
from mailroll.sources.tables import ReportTables

FINGERPRINTS = T.StructType(
    [
        T.StructField("send_day", T.DateType()),
        T.StructField("inputs", T.LongType()),
        T.StructField("digest", T.DecimalType(38, 0)),
        T.StructField("lookups", T.DecimalType(38, 0)),
        T.StructField("app", T.StringType()),
    ]
)

INPUTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("digest", T.DecimalType(38, 0)),
        T.StructField("report_version", T.StringType()),
    ]
)


def _digest(df: DataFrame) -> F.Column:
    # The hash skips NULLs, so a value that moves to a neighbouring column shows only in where the NULLs are.
    return F.sum(F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)"))


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """``send_day, inputs, digest`` for every send day present in ``rows``, which have a ``sent_date``."""
    return (
        rows.withColumn("send_day", send_day(F.col("sent_date")))
        .groupBy("send_day")
        .agg(F.count(F.lit(1)).alias("inputs"), _digest(rows).alias("digest"))
    )


def lookup_fingerprint(tables: ReportTables):
    """A digest of both lookup tables: one number, computed by two small aggregates."""
    camp = tables.campaigns.select(_digest(tables.campaigns).alias("d"))
    cat = tables.categories.select(_digest(tables.categories).alias("d"))
    row = camp.unionByName(cat).agg(F.coalesce(F.sum("d"), F.lit(0)).alias("lookups")).first()
    return row["lookups"]


def input_fingerprints(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Rows and digest of each input table, of ``sends`` only those the report reads."""
    sources = {
        "sends": window_sends(tables, params),
        "templates": tables.templates,
        "optins": tables.optins,
        "optouts": tables.optouts,
        "campaigns": tables.campaigns,
        "categories": tables.categories,
    }
    parts = [
        rows.agg(F.count(F.lit(1)).alias("rows"), _digest(rows).alias("digest")).select(F.lit(name).alias("source"), "rows", "digest")
        for name, rows in sources.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def incremental_refresh(
    tables: ReportTables, params: ReportParams, target: VersionedTable, state: VersionedTable
) -> DataFrame:
    """Brings ``target`` up to date for ``params``; returns the stored report."""
    seen = VersionedTable(target.spark, f"{state.path}_inputs", INPUTS)
    inputs = {tuple(r) for r in input_fingerprints(tables, params).collect()}  # six rows
    known = {tuple(r) for r in seen.current_or_empty().collect()}
    # A run that stopped half-way leaves a report that the fingerprints do not describe.
    described = {r[-1] for r in known} == {target.current_version()}
    if described and {r[:-1] for r in known} == inputs:
        return target.current()
    report = _refresh_changed_days(tables, params, target, state, state.current_or_empty() if described else None)
    version = target.current_version()
    seen.publish(target.spark.createDataFrame([(*r, version) for r in inputs], INPUTS))
    return report


def _refresh_changed_days(
    tables: ReportTables, params: ReportParams, target: VersionedTable, state: VersionedTable, previous: DataFrame | None
) -> DataFrame:
    """Replaces the days that differ from the ``previous`` fingerprints, or every day without them."""
    groups = report_groups(report_inputs(tables, params)).persist()
    try:
        return _replace_changed_days(tables, params, target, state, previous, groups)
    finally:
        groups.unpersist()


def _replace_changed_days(
    tables: ReportTables, params: ReportParams, target: VersionedTable, state: VersionedTable, previous: DataFrame | None, groups: DataFrame
) -> DataFrame:
    fresh = day_fingerprints(groups).select(
        "send_day",
        "inputs",
        "digest",
        F.lit(lookup_fingerprint(tables)).cast("decimal(38,0)").alias("lookups"),
        F.lit(params.app).alias("app"),
    )
    # Pin the fingerprints: the day comparison below and the stored state must agree.
    fresh = cut_lineage(fresh)

    described = previous is not None
    previous = (target.spark.createDataFrame([], FINGERPRINTS) if previous is None else previous).alias("p")
    compare = fresh.alias("f").join(previous, "send_day", "full_outer").select(
        "send_day",
        F.col("f.inputs").isNotNull().alias("in_window"),
        (
            F.col("p.inputs").isNull()
            | F.col("f.inputs").isNull()
            | (F.col("f.inputs") != F.col("p.inputs"))
            | (F.col("f.digest") != F.col("p.digest"))
            | (F.col("f.lookups") != F.col("p.lookups"))
            | (F.col("f.app") != F.col("p.app"))
        ).alias("changed"),
    )
    # At most days + 1 window days plus the previous run's days: a bounded list.
    days_seen = compare.collect()
    changed = sorted(r["send_day"] for r in days_seen if r["in_window"] and r["changed"])
    dropped = [r["send_day"] for r in days_seen if not r["in_window"]]
    stored = target.current()
    if stored is not None and not changed and not dropped:
        return stored

    recomputed = add_names(finish_report(groups.where(F.col("send_day").isin(changed))), tables.campaigns, tables.categories)
    # Without fingerprints, whatever days are stored are replaced.
    old_days = dropped if described else target.partition_values()
    published = target.replace_partitions(recomputed.select(*NAMED_REPORT_COLUMNS), {*changed, *old_days})
    state.publish(fresh)
    return published


def incremental_tables(spark, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The stored report, by send day, and its fingerprints, under ``folder``."""
    return (
        VersionedTable(spark, f"{folder}/report", NAMED_REPORT, "send_day", send_day(F.col("sent_date"))),
        VersionedTable(spark, f"{folder}/fingerprints", FINGERPRINTS),
    )
