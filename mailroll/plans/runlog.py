"""Run log of the report refresh, and the time labels the log uses.

Every refresh run appends dated events to a log table: ``start``, then
``insert_done`` once the unnamed report is materialised (with its row
count), then ``names_done`` once the named report is published, or
``error`` with the error's class, SQL state and message.  Each event row
carries the run's log name (``campaign_report_refresh_<MMDDYYYY>.log`` for
the day the run started), its 12-hour stamp, and the run id.

Errors are logged and then raised again: the previous report stays
published and the caller learns that the run failed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailroll.functions.text import concat_text
from mailroll.functions.time import day_label, log_stamp, ntz_literal
from mailroll.operators.lookups import add_names
from mailroll.operators.sinks import VersionedTable, cut_lineage
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report
from mailroll.schemas import NAMED_REPORT_COLUMNS
from mailroll.sources.tables import ReportTables

LOG_PREFIX = "campaign_report_refresh_"

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def send_time_labels(tables: ReportTables) -> DataFrame:
    """Each send's time as the log's compact day label and 12-hour stamp."""
    ts = F.col("sent_date")
    return tables.sends.select(
        "tx_id", "sent_date", day_label(ts).alias("day_label"), log_stamp(ts).alias("stamp")
    )


class RunLog:
    """Append-only log of one job's runs, stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.run_id = uuid.uuid4().hex
        self.started = dt.datetime.now()
        self.name = None

    def write(self, event: str, rows: int | None = None, error_code: str | None = None, message: str | None = None) -> None:
        now = dt.datetime.now()
        entry = self.spark.createDataFrame(
            [(self.run_id, now, event, rows, error_code, message)],
            "run_id string, logged_at timestamp_ntz, event string, rows bigint, "
            "error_code string, message string",
        )
        entry = entry.select(
            "run_id",
            concat_text(F.lit(LOG_PREFIX), day_label(ntz_literal(self.started)), F.lit(".log")).alias(
                "log_name"
            ),
            "logged_at",
            log_stamp(F.col("logged_at")).alias("stamp"),
            "event",
            "rows",
            "error_code",
            "message",
        )
        entry.coalesce(1).write.mode("append").parquet(self.path)

    def events(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG).parquet(self.path).where(F.col("run_id") == self.run_id)


def _error_code(exc: BaseException) -> str:
    cls = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    state = getattr(exc, "getSqlState", None)
    parts = [type(exc).__name__]
    try:
        if cls and cls():
            parts.append(cls())
        if state and state():
            parts.append(state())
    except Exception:
        pass
    return "/".join(parts)


def logged_refresh(
    tables: ReportTables, params: ReportParams, target: VersionedTable, log: RunLog
) -> DataFrame:
    """Refreshes ``target`` and records start, insert, names or the error in ``log``."""
    log.write("start", message=f"app={params.app} as_of={params.as_of.isoformat(sep=' ')} days={params.days}")
    try:
        report = cut_lineage(campaign_report(tables, params))
        log.write("insert_done", rows=report.count())
        named = add_names(report, tables.campaigns, tables.categories).select(*NAMED_REPORT_COLUMNS)
        published = target.publish(named)
        log.write("names_done", rows=published.count())
        return published
    except Exception as exc:
        log.write("error", error_code=_error_code(exc), message=str(exc))
        raise
