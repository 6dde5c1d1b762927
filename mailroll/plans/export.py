"""Keyed exports of the report: its six identity columns, or all of it.

The batch is the report reduced to template name, marketing id, file name,
campaign number, cycle and display name, repeats kept.  It is upserted into
a keyed store: equal keys overwrite, other stored rows stay.  Key columns
are chosen by the caller.  A keyed store holds no NULL in a key, so text keys
store it as ``''``, which is unambiguous: the report reads ``''`` as NULL.

The store here is a Parquet table in parts of the key space, of which a run
rewrites those it touches; the same batch can go to any keyed store through its Spark connector (equal primary keys overwrite there
by themselves) -- see :func:`write_to_connector`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroll.operators.sinks import KeyedStore, check_no_null_keys, fill_text_keys, upsert_by_key
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report, finish_report, report_groups, report_inputs
from mailroll.schemas import EXPORT_COLUMNS, REPORT
from mailroll.sources.tables import ReportTables
from pyspark.sql import types as T

EXPORT = T.StructType([REPORT[c] for c in EXPORT_COLUMNS])


def export_batch(tables: ReportTables, params: ReportParams) -> DataFrame:
    """The report's six identity columns, values unchanged, repeats kept."""
    return campaign_report(tables, params).select(*EXPORT_COLUMNS)


def export_store(spark: SparkSession, path: str, keys: list[str]) -> KeyedStore:
    """The store of the six columns at ``path``, keyed by ``keys``; stores with other keys need other paths."""
    unknown = [k for k in keys if k not in EXPORT_COLUMNS]
    if not keys or unknown:
        raise ValueError(f"keys must be a non-empty subset of {EXPORT_COLUMNS}, got {keys}")
    return KeyedStore(spark, path, EXPORT, keys)


def export_report(tables: ReportTables, params: ReportParams, target: KeyedStore) -> DataFrame:
    """Upserts the export batch into ``target``; returns the target after the run."""
    return target.upsert(export_batch(tables, params))


#: What tells the report's groups apart, the keys it does not show included.
STORE_KEYS = [
    "template_name", "marketing_id", "file_name", "display_temp_name", "subject", "send_day", "template_id", "category", "tactic", "lob_code",
]
_HIDDEN = ("send_day", "template_id", "lob_code")
STORE = T.StructType([T.StructField("send_day", T.DateType()), T.StructField("template_id", T.LongType()), T.StructField("lob_code", T.StringType()), *REPORT.fields])


def report_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, STORE, STORE_KEYS)


def store_batch(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Every report row with its hidden keys."""
    return finish_report(report_groups(report_inputs(tables, params)), _HIDDEN)


def store_report(tables: ReportTables, params: ReportParams, store: KeyedStore) -> DataFrame:
    """Upserts every report row with its hidden keys into ``store``; rows of days that left the window stay."""
    return store.upsert(store_batch(tables, params))


def write_to_connector(batch: DataFrame, fmt: str, keys: list[str], **options: str) -> None:
    """Appends ``batch`` to a keyed store through a Spark connector (e.g. a wide-column store).

    The connector overwrites equal primary keys, and each key keeps one
    deterministic row of the batch.  NULL text keys are stored as ``''``;
    other NULL keys are rejected first.
    """
    batch = fill_text_keys(batch, keys)
    check_no_null_keys(batch, keys)
    empty = batch.limit(0)
    one_per_key = upsert_by_key(empty, batch, keys)
    one_per_key.write.format(fmt).options(**options).mode("append").save()


def key_check(batch: DataFrame) -> DataFrame:
    """How often each column of an export batch is NULL and how many values it has: what a key column needs to show.

    One row per column, ``column_name, batch_rows, null_rows, distinct_values``, also for an empty batch.
    Each row's columns are unfolded and counted by value first, so a frequent value is combined before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c).cast("string"), F.lit("")).alias("value")) for c in batch.columns]))
    values = batch.select(pairs.alias("pair")).select("pair.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("batch_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    names = batch.sparkSession.createDataFrame([(c,) for c in batch.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("batch_rows", "null_rows", "distinct_values")]
    return names.join(found, "column_name", "left").select("column_name", *counts)
