"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job reads ``<folder>/<table>.parquet`` for the six inputs, takes its
parameters from the session configuration (see
:func:`mailroll.plans.params.params_from_session`), and returns a DataFrame.
Jobs that maintain stored tables keep them under the session's shared
``spark.checkpoint.dir``, in a folder per input dataset, and return the
stored table as read back after the run.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroll.functions.time import send_day
from mailroll.operators.sinks import KeyedStore, VersionedTable, job_folder
from mailroll.plans import backfill, export, incremental, messages, quality, refresh, report, rollups, runlog, source_copy
from mailroll.plans.params import params_from_session
from mailroll.schemas import TABLE_SCHEMAS
from mailroll.sources.tables import ReportTables, check_every_file, read_table, table_path
from mailroll.streaming import jobs as streams


def _tables(spark: SparkSession, folder: str) -> ReportTables:
    """The raw files in ``folder``, or what ``mailroll.tables`` names instead.

    ``stored``: the typed tables loaded from these files; ``catalog``: the
    named copies of a database's tables; ``database``: the tables of the
    database at ``mailroll.database.url`` themselves.
    """
    source = spark.conf.get("mailroll.tables", "files")
    if source == "files":
        return ReportTables.from_folder(spark, folder)
    if source == "stored":
        return _stored_tables(spark, folder)
    if source == "catalog":
        return source_copy.copied_tables(spark)
    if source == "database":
        return _database(spark)
    raise ValueError(f"mailroll.tables is {source!r}; it can be files, stored, catalog or database")


def _database(spark: SparkSession) -> ReportTables:
    return ReportTables.from_database(spark, spark.conf.get("mailroll.database.url"), int(spark.conf.get("mailroll.database.parts", "8")))


def _typed_table(spark: SparkSession, folder: str, table: str) -> VersionedTable:
    base = job_folder(spark, folder, "typed")
    if table == "sends":  # stored by day, so that a report reads only the days of its window
        return VersionedTable(spark, f"{base}/sends_by_day", TABLE_SCHEMAS[table], "send_day", send_day(F.col("sent_date")))
    return VersionedTable(spark, f"{base}/{table}", TABLE_SCHEMAS[table])


def _stored_tables(spark: SparkSession, folder: str) -> ReportTables:
    def newest(table: str, read: Callable[[VersionedTable], DataFrame | None] = VersionedTable.current) -> DataFrame:
        rows = read(_typed_table(spark, folder, table))
        if rows is None:
            raise RuntimeError(f"{table} of {folder} was never loaded")
        return rows

    tables = ReportTables(**{table: functools.partial(newest, table) for table in TABLE_SCHEMAS})
    tables.sends_by_day = functools.partial(newest, "sends", VersionedTable.with_partition_column)
    return tables


# Loading -------------------------------------------------------------------


def load_typed_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads the raw files of ``table`` with its declared types and stores the typed table.

    Fails on a file whose columns cannot take the declared types.  Every
    input row is kept; only the empty-text rule and the casts apply.
    """
    check_every_file(spark, table, table_path(folder, table))
    return _typed_table(spark, folder, table).publish(read_table(spark, table, table_path(folder, table)))


def load_sends(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "sends")


def load_templates(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "templates")


def load_optins(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "optins")


def load_optouts(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "optouts")


def load_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "campaigns")


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_table(spark, folder, "categories")


# The report and its stored forms -------------------------------------------


def campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.campaign_report(_tables(spark, folder), params_from_session(spark))


def campaign_report_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return report.campaign_report_weekly(_tables(spark, folder), params_from_session(spark))


def campaign_report_all_apps(spark: SparkSession, folder: str) -> DataFrame:
    return report.campaign_report_all_apps(_tables(spark, folder), params_from_session(spark))


def campaign_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: compute the named report and replace the stored one in one step."""
    target = refresh.report_table(spark, job_folder(spark, folder, "campaign_report"))
    return refresh.refresh_report(_tables(spark, folder), params_from_session(spark), target)


def campaign_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole nightly job: checks all raw files, stores the six typed tables, and publishes the named report made from them."""
    for table in TABLE_SCHEMAS:
        check_every_file(spark, table, table_path(folder, table))
    for table in TABLE_SCHEMAS:
        _typed_table(spark, folder, table).publish(read_table(spark, table, table_path(folder, table)))
    target = refresh.report_table(spark, job_folder(spark, folder, "campaign_report"))
    return refresh.refresh_report(_stored_tables(spark, folder), params_from_session(spark), target)


def source_tables_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copies the tables of the database at ``mailroll.database.url`` into named catalog tables; a summary of each."""
    return source_copy.copy_tables(spark, _database(spark), job_folder(spark, folder, "source_copies"))


def campaign_report_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the whole report into the keyed store that dashboards read.

    With ``mailroll.store.format`` the rows go through that Spark connector,
    whose options are the settings ``mailroll.store.option.<name>``, and are
    read back from it.
    """
    connector = spark.conf.get("mailroll.store.format", None)
    if connector:
        prefix = "mailroll.store.option."
        options = {key.removeprefix(prefix): value for key, value in spark.conf.getAll.items() if key.startswith(prefix)}
        batch = export.store_batch(_tables(spark, folder), params_from_session(spark))
        export.write_to_connector(batch, connector, export.STORE_KEYS, **options)
        return spark.read.format(connector).options(**options).load()
    store = export.report_store(spark, job_folder(spark, folder, "campaign_store"))
    return export.store_report(_tables(spark, folder), params_from_session(spark), store)


def campaign_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of the report's identity columns, keyed by ``mailroll.export.keys``.

    Keys default to all six columns; a NULL in a key column is stored as ``''``.
    """
    keys_conf = spark.conf.get("mailroll.export.keys", ",".join(export.EXPORT_COLUMNS))
    keys = [k.strip() for k in keys_conf.split(",") if k.strip()]
    target = export.export_store(spark, job_folder(spark, folder, f"campaign_export/{'-'.join(keys)}"), keys)
    return export.export_report(_tables(spark, folder), params_from_session(spark), target)


def export_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the export could be keys: their NULLs and distinct values."""
    return export.key_check(export.export_batch(_tables(spark, folder), params_from_session(spark)))


def template_totals_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the window totals of every template, with the report time, into a store keyed by ``template_id``."""
    params = params_from_session(spark)
    totals = rollups.template_window_totals(_tables(spark, folder), params)
    as_of = F.lit(params.as_of).cast("timestamp_ntz").alias("as_of")
    batch = totals.select("template_id", as_of, *[c for c in totals.columns if c != "template_id"])
    return KeyedStore(spark, job_folder(spark, folder, "template_totals"), batch.schema, ["template_id"]).upsert(batch)


def campaign_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Report days ``mailroll.backfill.start`` .. ``mailroll.backfill.end`` (default: the window)."""
    params = params_from_session(spark)
    end = spark.conf.get("mailroll.backfill.end", params.as_of.date().isoformat())
    start = spark.conf.get(
        "mailroll.backfill.start",
        (params.as_of.date() - dt.timedelta(days=params.days)).isoformat(),
    )
    target = backfill.backfill_table(spark, job_folder(spark, folder, "campaign_backfill"))
    return backfill.backfill_report(_tables(spark, folder), start, end, target, params.app, params.days)


def campaign_report_incremental(spark: SparkSession, folder: str) -> DataFrame:
    target, state = incremental.incremental_tables(spark, job_folder(spark, folder, "campaign_incremental"))
    return incremental.incremental_refresh(_tables(spark, folder), params_from_session(spark), target, state)


def refresh_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the refresh with its dated run log and returns this run's log events."""
    base = job_folder(spark, folder, "campaign_report_logged")
    log = runlog.RunLog(spark, f"{base}/runlog")
    target = refresh.report_table(spark, f"{base}/report")
    try:
        runlog.logged_refresh(_tables(spark, folder), params_from_session(spark), target, log)
    except Exception:
        pass  # the error is in the log; the previous report stays published
    return log.events()


# Roll-ups --------------------------------------------------------------------


def template_day_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.template_day_delivery(_tables(spark, folder), params_from_session(spark))


def template_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.template_window_totals(_tables(spark, folder), params_from_session(spark))


def template_period_change(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.template_period_change(_tables(spark, folder), params_from_session(spark))


def campaign_cycle_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.campaign_cycle_totals(_tables(spark, folder), params_from_session(spark))


def category_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.category_daily_totals(_tables(spark, folder), params_from_session(spark))


def medium_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.medium_daily_engagement(_tables(spark, folder), params_from_session(spark))


def lob_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.lob_window_totals(_tables(spark, folder), params_from_session(spark))


def marketing_id_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.marketing_id_totals(_tables(spark, folder), params_from_session(spark))


def file_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.file_delivery_summary(_tables(spark, folder), params_from_session(spark))


def preference_declines_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.preference_declines_daily(_tables(spark, folder), params_from_session(spark))


def app_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.app_daily_volume(_tables(spark, folder))


# Single messages -------------------------------------------------------------


def message_facts(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_facts(_tables(spark, folder))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return messages.report_reconciliation(_tables(spark, folder), params_from_session(spark))


# Data quality ----------------------------------------------------------------


def orphan_sends(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sends(_tables(spark, folder))


def orphan_tracking_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_tracking_rows(_tables(spark, folder))


def repeated_send_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids of the raw sends, whose empty texts differ from missing ones, or of the tables named instead."""
    if spark.conf.get("mailroll.tables", "files") == "files":
        return quality.repeated_send_ids(read_table(spark, "sends", table_path(folder, "sends"), as_stored=True))
    return quality.repeated_send_ids(_tables(spark, folder).sends)


def send_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    first, last = quality.plausible_span(params_from_session(spark).as_of)
    earliest = spark.conf.get("mailroll.dates.earliest", first.isoformat(sep=" "))
    latest = spark.conf.get("mailroll.dates.latest", last.isoformat(sep=" "))
    return quality.send_date_anomalies(_tables(spark, folder), earliest, latest)


def campaign_file_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.campaign_file_fields(_tables(spark, folder))


def unmatched_campaign_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_campaign_files(_tables(spark, folder))


def lookup_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_key_check(_tables(spark, folder), params_from_session(spark))


def tracking_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tracking_fanout(_tables(spark, folder))


def engagement_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.engagement_anomalies(_tables(spark, folder))


def preference_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, "optins", table_path(folder, "optins"), as_stored=True)
    return quality.preference_flag_profile(raw)


def optout_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    return quality.optout_suppression_list(_tables(spark, folder))


def sends_after_optout(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent to opted-out addresses more than ``mailroll.grace_days`` days later."""
    return quality.sends_after_optout(_tables(spark, folder), int(spark.conf.get("mailroll.grace_days", "10")))


def optout_addresses_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return quality.optout_addresses_distinct(_tables(spark, folder), params_from_session(spark))


def optout_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    return quality.optout_addresses_approx(_tables(spark, folder), params_from_session(spark))


def send_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.send_time_labels(_tables(spark, folder))


# Streams -----------------------------------------------------------------------
#
# In these jobs the input folder doubles as the landing folder: the stream
# picks up ``sends.parquet`` (or ``optouts.parquet``) and any file added
# under that name pattern later.


def delivery_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.delivery_status_stream(
        spark, folder, job_folder(spark, folder, "delivery_status_stream"), pattern="sends*.parquet"
    )


def campaign_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    params = params_from_session(spark)
    return streams.campaign_report_stream(
        spark,
        folder,
        _tables(spark, folder),
        job_folder(spark, folder, "campaign_report_stream"),
        params.app,
        pattern="sends*.parquet",
    )


def optout_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    params = params_from_session(spark)
    return streams.optout_stream_counts(
        spark,
        folder,
        _tables(spark, folder),
        job_folder(spark, folder, "optout_stream_counts"),
        params.app,
        pattern="optouts*.parquet",
    )
