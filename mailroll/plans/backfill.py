"""Backfill: the named report of every day of a date range, as each day's run made it.

The run of report day ``D`` uses ``as_of = D 23:59:59.999999``, so its window
covers the whole send days ``D - days`` to ``D``.  Report groups are keyed
by send day, so a group lies wholly inside or outside any such window, and
its measures do not depend on ``D``.  The backfill therefore aggregates the
sends of ``[start - days, end]`` once, then gives every group one copy per
report day whose window holds its send day (at most ``days + 1`` copies of
each aggregated row; sends are read and shuffled once, not once per day).

The stored table is partitioned by ``report_day``.  A run writes exactly the
report days of its range; the files of other days stay as they are.  Each day
is written from the same groups, so their copies are never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailroll.operators.lookups import add_names
from mailroll.operators.sinks import VersionedTable
from mailroll.plans.params import ReportParams
from mailroll.plans.report import finish_report, report_groups, report_inputs
from mailroll.schemas import NAMED_REPORT, NAMED_REPORT_COLUMNS
from mailroll.sources.tables import ReportTables

BACKFILL = T.StructType([T.StructField("report_day", T.DateType())] + NAMED_REPORT.fields)
END_OF_DAY = dt.time(23, 59, 59, 999999)


def _day(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _named_groups(tables: ReportTables, start: dt.date, end: dt.date, app: str, days: int) -> DataFrame:
    """Named report rows of every send day that a window of the range holds, each once, with their ``send_day``."""
    if end < start:
        raise ValueError("end_day precedes start_day")
    # One window spanning every report day's window: send days start-days .. end.
    span = ReportParams(app=app, as_of=dt.datetime.combine(end, END_OF_DAY), days=(end - start).days + days)
    groups = report_groups(report_inputs(tables, span))
    # Rates, file-name fields and names depend on the group only: compute them
    # once per group, then copy the finished row to each report day.
    finished = finish_report(groups, ("send_day",))
    return add_names(finished, tables.campaigns, tables.categories)


def backfill_rows(
    tables: ReportTables, start_day: dt.date | str, end_day: dt.date | str, app: str, days: int
) -> DataFrame:
    """Named report rows of every report day in ``[start_day, end_day]``, tagged ``report_day``."""
    start, end = _day(start_day), _day(end_day)
    named = _named_groups(tables, start, end, app, days)
    report_day = F.explode(
        F.sequence(
            F.greatest(F.col("send_day"), F.lit(start)),
            F.least(F.date_add(F.col("send_day"), days), F.lit(end)),
        )
    ).alias("report_day")
    return named.select(report_day, *NAMED_REPORT_COLUMNS)


def backfill_report(
    tables: ReportTables,
    start_day: dt.date | str,
    end_day: dt.date | str,
    target: VersionedTable,
    app: str = ReportParams.app,
    days: int = ReportParams.days,
) -> DataFrame:
    """Replaces the report days ``start_day..end_day`` of ``target``; other days stay."""
    start, end = _day(start_day), _day(end_day)
    report_days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    window = dt.timedelta(days=days)
    named = _named_groups(tables, start, end, app, days).hint("rebalance", "send_day").persist()
    try:
        send_days = [row[0] for row in named.select("send_day").distinct().collect()]  # at most the days of all windows
        filled = [day for day in report_days if any(day - window <= sent <= day for sent in send_days)]
        return target.replace_each({day: named.where(F.col("send_day").between(F.lit(day - window), F.lit(day))) for day in filled}, report_days)
    finally:
        named.unpersist()


def backfill_table(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, BACKFILL, partition_by="report_day")
