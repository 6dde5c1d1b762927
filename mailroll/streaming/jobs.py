"""Streaming maintenance of the report and its volume counts.

Sends (or opt-outs) arrive as Parquet files in a landing folder and are read
with Structured Streaming, oldest file first.  Each job is a stateful
streaming aggregation in update mode: every micro-batch emits the new totals
of the groups it touched, which are appended to the output under the batch's
number; readers take each group's newest row.

Progress and aggregation state live in a checkpoint folder, so a stopped
job resumes where it stopped: files already committed are not read again,
and a micro-batch interrupted mid-way is replayed with the same input.  The
output takes a repeated batch once (it holds the same totals), so no row is
lost or counted twice.  No watermark is set: late, early and
far-off send times all count, as the results cover every send day.

Static inputs (templates, tracking, lookups) are joined to each micro-batch.
Per-message static tables (the tracking summary, the sends summary) are
written once per run under the job's folder, bucketed by ``tx_id``, so each
micro-batch neither re-aggregates nor re-shuffles them.  A run that ends by
itself removes them; those of a continuous query stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailroll.operators.dimensions import bounded_broadcast
from mailroll.operators.joins import SEND_COLUMNS, attach_tracking, join_templates
from mailroll.operators.lookups import add_names
from mailroll.operators.sinks import UpdateLog
from mailroll.operators.tracking import tracking_per_message
from mailroll.plans.report import GROUP_KEYS, finish_report, group_measures, with_group_keys
from mailroll.plans.rollups import status_volume_expressions
from mailroll.schemas import NAMED_REPORT_COLUMNS, OPTOUTS, SENDS
from mailroll.functions.time import send_day
from mailroll.sources.tables import ReportTables, conform


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str, max_files: int | None) -> DataFrame:
    """Typed stream of the Parquet files, or folders of them, in ``folder`` that match ``pattern``, oldest first."""
    schema = {"sends": SENDS, "optouts": OPTOUTS}[table]
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # The pattern belongs to the path: a table may be one file or a folder of part files.
    return conform(reader.parquet(f"{folder}/{pattern}"), table, f"{folder}/{pattern}")


#: Rows of a static table in one bucket, about; a task sorts a bucket at a time.
ROWS_PER_BUCKET = 1_000_000


def buckets_for(spark: SparkSession, rows: int) -> int:
    """Buckets for a static table of up to ``rows`` rows: no fewer than shuffle partitions, or Spark would shuffle the table again."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-rows // ROWS_PER_BUCKET))


def keyed_by_message(spark: SparkSession, df: DataFrame, folder: str, name: str, buckets: int) -> tuple[DataFrame, str]:
    """Stores a static per-message table bucketed by ``tx_id``; returns it and the database made for it.

    With :func:`buckets_for` its rows, it meets each micro-batch in a merge
    join that shuffles only the micro-batch: the static side is read bucket by
    bucket, never re-shuffled, and a bucket stays small however many rows
    there are.  Each run has a database of its own in a new folder under
    ``folder``; :func:`forget` removes both.
    """
    run = uuid.uuid4().hex[:12]
    database = f"mailroll_{name}_{run}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/{name}/{run}'")
    df.write.bucketBy(buckets, "tx_id").sortBy("tx_id").saveAsTable(f"{database}.messages")
    return spark.table(f"{database}.messages"), database


def forget(spark: SparkSession, database: str) -> None:
    """Drops what :func:`keyed_by_message` made in this run, with its files."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def start(
    aggregated: DataFrame, output: UpdateLog, checkpoint: str, name: str, processing_time: str | None = None
) -> StreamingQuery:
    """Starts the stream, adding the groups that each micro-batch changes to ``output``.

    With ``processing_time`` (e.g. ``"5 minutes"``) the query keeps running
    and picks up new files at that interval; without it, it processes every
    file available now and stops.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(output.append)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


# Daily volume and status classes per application --------------------------

VOLUME_KEYS = ["app_name", "send_day"]
VOLUME = T.StructType(
    [T.StructField("app_name", T.StringType()), T.StructField("send_day", T.DateType())]
    + [
        T.StructField(c, T.LongType())
        for c in ("sends", "attempts", "delivered", "bounced", "scrubbed", "other")
    ]
)


def delivery_status_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    processing_time: str | None = None,
) -> DataFrame | StreamingQuery:
    """Keeps daily volume and status classes per application current as sends arrive.

    Returns the output table after processing the files available now, or,
    with ``processing_time``, the running query (the output table is then at
    ``<folder>/volume``).
    """
    sends = read_stream(spark, landing, "sends", pattern, max_files)
    aggregated = sends.groupBy("app_name", send_day(F.col("sent_date")).alias("send_day")).agg(
        *status_volume_expressions()
    )
    output = volume_table(spark, folder)
    query = start(aggregated, output, f"{folder}/checkpoint", "delivery_status_stream", processing_time)
    if processing_time:
        return query
    query.awaitTermination()
    return output.read()


def volume_table(spark: SparkSession, folder: str) -> UpdateLog:
    """The output of :func:`delivery_status_stream` in ``folder``."""
    return UpdateLog(spark, f"{folder}/volume", VOLUME, VOLUME_KEYS)


# The named report over all send days ---------------------------------------

REPORT_GROUPS = T.StructType(
    [
        T.StructField("template_name", T.StringType()),
        T.StructField("marketing_id", T.StringType()),
        T.StructField("input_id", T.StringType()),
        T.StructField("disp_template_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("send_day", T.DateType()),
        T.StructField("template_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("del_medium", T.StringType()),
        T.StructField("lob_code", T.StringType()),
        T.StructField("sent_date", T.TimestampNTZType()),
    ]
    + [
        T.StructField(c, T.LongType())
        for c in (
            "attempts", "delivered", "bounced", "scrubbed", "unique_opens", "total_opens",
            "unique_clicks", "total_clicks", "opt_out",
            "spotlight", "sports", "payperview", "vod", "prodenhance", "premiumvd", "equip",
        )
    ]
)


def campaign_report_stream(
    spark: SparkSession,
    landing: str,
    tables: ReportTables,
    folder: str,
    app: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    processing_time: str | None = None,
) -> DataFrame | StreamingQuery:
    """Keeps the named report over all send days current as sends of ``app`` arrive.

    ``tables`` supplies the static templates, tracking and lookup tables;
    its ``sends`` is not used.  Returns the named report after processing
    the files available now, or, with ``processing_time``, the running query
    (read the report with :func:`stream_report`).
    """
    sends = read_stream(spark, landing, "sends", pattern, max_files).select(*SEND_COLUMNS)
    sends = sends.where((F.col("app_name") == F.lit(app)) & F.col("sent_date").isNotNull())
    tracking, static = keyed_by_message(
        spark,
        tracking_per_message(tables.optins, tables.optouts),
        folder,
        "tracking",
        buckets_for(spark, tables.optins.count() + tables.optouts.count()),
    )
    # Template texts are attached after the shuffle; sends without a template drop out before it.
    known = bounded_broadcast(tables.templates.select(F.col("seq_id").alias("template_seq_id")))
    weighted = join_templates(attach_tracking(sends.join(known, "template_seq_id", "left_semi"), tracking), tables.templates)
    aggregated = with_group_keys(weighted).groupBy(*GROUP_KEYS).agg(*group_measures())
    output = _group_log(spark, folder)
    query = start(aggregated, output, f"{folder}/checkpoint", "campaign_report_stream", processing_time)
    if processing_time:
        return query
    try:
        query.awaitTermination()
    finally:
        forget(spark, static)
    return stream_report(spark, tables, folder)


def _group_log(spark: SparkSession, folder: str) -> UpdateLog:
    return UpdateLog(spark, f"{folder}/groups", REPORT_GROUPS, list(GROUP_KEYS))


def stream_report(spark: SparkSession, tables: ReportTables, folder: str) -> DataFrame:
    """The named report as maintained so far by :func:`campaign_report_stream` in ``folder``."""
    return add_names(finish_report(_group_log(spark, folder).read()), tables.campaigns, tables.categories).select(*NAMED_REPORT_COLUMNS)


# Opt-outs per template, counted as opt-out rows arrive -----------------------

OPTOUT_COUNTS = T.StructType(
    [T.StructField("template_id", T.LongType()), T.StructField("opt_out", T.LongType())]
)


def optout_stream_counts(
    spark: SparkSession,
    landing: str,
    tables: ReportTables,
    folder: str,
    app: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    processing_time: str | None = None,
) -> DataFrame | StreamingQuery:
    """Opt-out pairs per template: opt-out rows with an address times matching sends.

    Sends of ``app`` with a known template are static; they are summarised
    once per run to one row per message and template, so each arriving
    opt-out row joins at most one row per template of its message.
    """
    outs = read_stream(spark, landing, "optouts", pattern, max_files).where(F.col("email_address").isNotNull())
    sends = tables.sends.where(F.col("app_name") == F.lit(app)).select("tx_id", "template_seq_id")
    templates = bounded_broadcast(tables.templates.select("seq_id", "template_id"))
    buckets = buckets_for(spark, tables.sends.count())
    per_message = (
        sends.join(templates, sends["template_seq_id"] == templates["seq_id"], "inner")
        .select("tx_id", "template_id")
        .repartition(buckets, "tx_id")  # one bucket for each task, which also groups it
        .groupBy("tx_id", "template_id")
        .agg(F.count(F.lit(1)).alias("send_rows"))
    )
    per_message, static = keyed_by_message(spark, per_message, folder, "sends_by_message", buckets)
    aggregated = (
        outs.join(per_message, "tx_id", "inner")
        .groupBy("template_id")
        .agg(F.sum("send_rows").cast("bigint").alias("opt_out"))
    )
    output = UpdateLog(spark, f"{folder}/counts", OPTOUT_COUNTS, ["template_id"])
    query = start(aggregated, output, f"{folder}/checkpoint", "optout_stream_counts", processing_time)
    if processing_time:
        return query
    try:
        query.awaitTermination()
    finally:
        forget(spark, static)
    return output.read()
