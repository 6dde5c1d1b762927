"""Small typed input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from mailroll.schemas import TABLE_SCHEMAS
from mailroll.sources.tables import ReportTables, conform


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[tuple]):
    """Rows in declared column order, passed through the same typing as a file read."""
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return conform(raw, name)


def tables(spark, **rows: list[tuple]) -> ReportTables:
    return ReportTables(**{name: table(spark, name, rows.get(name, [])) for name in TABLE_SCHEMAS})
