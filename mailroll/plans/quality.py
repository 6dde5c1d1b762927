"""Data-quality views of the inputs: what the report drops, repeats or misreads.

Each view is a plain aggregate or filter over whole tables.  Anti-joins
against the small template table are broadcast after a size check; checks
keyed on ``tx_id`` aggregate each side by ``tx_id`` first, so the join
compares one row per message per side.  Sends that certainly have no tracking
rows are left out before, where only the others count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.functions.measures import is_attempt
from mailroll.functions.text import campaign_cycle, campaign_number, is_campaign_file
from mailroll.functions.time import ntz_literal
from mailroll.operators.dimensions import bounded_broadcast
from mailroll.operators.joins import join_templates
from mailroll.operators.lookups import used_repeated_codes
from mailroll.operators.tracked import possibly_tracked
from mailroll.operators.tracking import tracking_per_message
from mailroll.plans.params import ReportParams
from mailroll.plans.report import campaign_report, window_sends
from mailroll.schemas import PREFERENCE_FLAGS
from mailroll.sources.tables import ReportTables


def plausible_span(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Send times that a report at ``as_of`` takes for plausible by default: its year and the year before."""
    return dt.datetime(as_of.year - 1, 1, 1), dt.datetime(as_of.year, 12, 31, 23, 59, 59, 999999)


def orphan_sends(tables: ReportTables) -> DataFrame:
    """Sends whose template reference is NULL or unknown, per reference."""
    seq = bounded_broadcast(tables.templates.select("seq_id"))
    orphans = tables.sends.join(seq, tables.sends["template_seq_id"] == seq["seq_id"], "left_anti")
    return orphans.groupBy("template_seq_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("sent_date").alias("first_sent"),
        F.max("sent_date").alias("last_sent"),
    )


def orphan_tracking_rows(tables: ReportTables) -> DataFrame:
    """Opt-in and opt-out rows whose message is missing from sends, per source and tx_id."""
    per_message = (
        tables.optins.select(F.lit("optins").alias("source"), "tx_id")
        .unionByName(tables.optouts.select(F.lit("optouts").alias("source"), "tx_id"))
        .groupBy("source", "tx_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = possibly_tracked(tables.sends.select("tx_id"), tables.optins, tables.optouts).distinct()
    return per_message.join(known, "tx_id", "left_anti").select("source", "tx_id", "rows")


def repeated_send_ids(sends: DataFrame) -> DataFrame:
    """Transaction ids on two or more sends rows, with their number of distinct versions.

    Rows of an id are told apart by 128 bits of hashes over all columns as
    given, where NULL equals NULL only, so whole rows are never shuffled.
    Grouping by id and hashes first spreads a much-repeated id over many tasks.
    """
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in sends.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *sends.columns).alias(f"hash{seed}") for seed in (1, 2)]
    versions = sends.select("tx_id", *hashes).groupBy("tx_id", "hash1", "hash2").agg(F.count(F.lit(1)).alias("copies"))
    ids = versions.groupBy("tx_id").agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return ids.where(F.col("rows") >= 2)


def send_date_anomalies(tables: ReportTables, earliest: dt.datetime | str, latest: dt.datetime | str) -> DataFrame:
    """Sends with a missing send time or one outside ``[earliest, latest]``."""
    lo, hi = ntz_literal(earliest), ntz_literal(latest)
    ts = F.col("sent_date")
    reason = (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts < lo, F.lit("too_early"))
        .when(ts > hi, F.lit("too_late"))
    )
    return (
        tables.sends.select("tx_id", "sent_date", "app_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def campaign_file_fields(tables: ReportTables) -> DataFrame:
    """Every distinct input file name with its campaign fields and number of sends."""
    files = tables.sends.where(F.col("input_id").isNotNull()).groupBy("input_id").agg(
        F.count(F.lit(1)).alias("sends")
    )
    name = F.col("input_id")
    return files.select(
        "input_id",
        is_campaign_file(name).alias("is_shp"),
        campaign_number(name).alias("jcn_no"),
        campaign_cycle(name).alias("jcn_cycle"),
        "sends",
    )


def unmatched_campaign_files(tables: ReportTables) -> DataFrame:
    """Campaign files whose campaign number is NULL or has no campaign."""
    files = tables.sends.where(is_campaign_file(F.col("input_id"))).groupBy("input_id").agg(
        F.count(F.lit(1)).alias("sends")
    )
    parsed = files.withColumn("jcn_no", campaign_number(F.col("input_id")))
    numbers = bounded_broadcast(tables.campaigns.select("jcn_no").where(F.col("jcn_no").isNotNull()).distinct())
    return parsed.join(numbers, "jcn_no", "left_anti").select("input_id", "jcn_no", "sends")


def lookup_key_check(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Repeated campaign numbers and category codes, and whether the report uses them."""
    return used_repeated_codes(campaign_report(tables, params), tables.campaigns, tables.categories)


def tracking_fanout(tables: ReportTables) -> DataFrame:
    """Rows each message contributes to the report join, from its tracking row counts."""
    tracking = tracking_per_message(tables.optins, tables.optouts)
    sends = possibly_tracked(tables.sends.select("tx_id"), tables.optins, tables.optouts).groupBy("tx_id").agg(F.count(F.lit(1)).alias("send_rows"))
    joined = sends.join(tracking, "tx_id", "inner")
    m, n = F.col("optin_rows"), F.col("optout_rows")
    return joined.select(
        "tx_id",
        "send_rows",
        m.alias("optin_rows"),
        n.alias("optout_rows"),
        (F.col("send_rows") * F.greatest(m, F.lit(1)) * F.greatest(n, F.lit(1))).cast("bigint").alias("joined_rows"),
    )


def engagement_anomalies(tables: ReportTables) -> DataFrame:
    """Sends whose opens and clicks contradict their status; one row per anomaly shown."""
    opened, clicked, status = F.col("opened"), F.col("clicked"), F.col("status_id")
    engaged = F.coalesce(opened > 0, F.lit(False)) | F.coalesce(clicked > 0, F.lit(False))
    not_delivered = status.isNull() | (status != 3)
    click_no_open = F.coalesce(clicked > 0, F.lit(False)) & (opened.isNull() | (opened == 0))
    anomalies = F.array(
        F.when(engaged & not_delivered, F.lit("engaged_not_delivered")),
        F.when(click_no_open, F.lit("click_without_open")),
    )
    return (
        tables.sends.select("tx_id", "status_id", "opened", "clicked", F.explode(anomalies).alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
    )


def preference_flag_profile(raw_optins: DataFrame) -> DataFrame:
    """Rows per preference flag and stored value (``''`` and NULL distinct).

    Takes the opt-in rows exactly as stored, before the empty-text rule.
    """
    pairs = ", ".join(f"'{flag}', {flag}" for flag, _ in PREFERENCE_FLAGS)
    long = raw_optins.select(F.expr(f"stack({len(PREFERENCE_FLAGS)}, {pairs}) AS (flag, value)"))
    return long.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("rows"))


def _window_optout_addresses(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Normalised opt-out addresses joined to windowed sends with a template."""
    address = F.lower(F.trim(F.col("email_address")))
    outs = (
        tables.optouts.select("tx_id", address.alias("address"))
        .where(F.col("address").isNotNull() & (F.col("address") != ""))
        .distinct()
    )
    sends = window_sends(tables, params, ("tx_id", "template_seq_id"))
    # Both sides are reduced to distinct (message, value) pairs before the join,
    # map-side first, so a message repeated many times yields its template x
    # address pairs once, not once per repeated row.
    with_template = join_templates(sends, tables.templates).select("tx_id", "template_id").distinct()
    return with_template.join(outs, "tx_id", "inner").select("template_id", "address")


def optout_addresses_distinct(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Exact number of distinct opted-out addresses per template (case and blanks ignored)."""
    pairs = _window_optout_addresses(tables, params).distinct()
    return pairs.groupBy("template_id").agg(F.count(F.lit(1)).alias("addresses"))


# Size of the distinct-count sketch (2**14 registers): within 5% with near
# certainty, exact for small groups, and mergeable across partitions.
SKETCH_BITS = 14


def optout_addresses_approx(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Estimated distinct opted-out addresses per template, from mergeable sketches."""
    pairs = _window_optout_addresses(tables, params)
    return pairs.groupBy("template_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", SKETCH_BITS)).cast("double").alias("addresses_est")
    )


def _optout_addresses(tables: ReportTables) -> DataFrame:
    """``tx_id, address`` of every opt-out, once: lower case, without surrounding blanks, NULL and empty ones dropped."""
    address = F.lower(F.regexp_replace("email_address", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return tables.optouts.select("tx_id", address.alias("address")).where("address <> ''").distinct()


def optout_suppression_list(tables: ReportTables) -> DataFrame:
    """Every address that ever opted out, once, with its messages and when they were sent.

    Case and surrounding blanks do not matter; NULL and empty addresses are dropped.
    """
    outs = _optout_addresses(tables)
    sends = possibly_tracked(tables.sends.select("tx_id", "sent_date"), tables.optouts)
    sent = sends.groupBy("tx_id").agg(F.min("sent_date").alias("first"), F.max("sent_date").alias("last"))
    return outs.join(sent, "tx_id", "left").groupBy("address").agg(
        F.count(F.lit(1)).alias("messages"), F.min("first").alias("first_sent"), F.max("last").alias("last_sent")
    )


# Send time that the loader writes where it has none.
LOADER_DATE = dt.datetime(1900, 1, 1)


def sends_after_optout(tables: ReportTables, grace_days: int = 10) -> DataFrame:
    """Messages attempted to an address over ``grace_days`` days after the first message through which it opted out.

    A message was sent at the earliest time of its rows; those without any
    are left out.  First times are joined back to the messages rather than
    taken in a window, so an address with very many messages can be split.
    """
    time = F.when(F.col("sent_date") != ntz_literal(LOADER_DATE), F.col("sent_date"))
    sends = possibly_tracked(tables.sends.select("tx_id", "sent_date", "status_id"), tables.optouts)
    sent = sends.groupBy("tx_id").agg(F.min(time).alias("sent_date"), F.max(is_attempt(F.col("status_id"))).alias("attempted"))
    messages = _optout_addresses(tables).join(sent.where("sent_date IS NOT NULL"), "tx_id")
    first = messages.groupBy("address").agg(F.min("sent_date").alias("optout_sent"))
    late = F.col("sent_date") > F.col("optout_sent") + F.make_dt_interval(F.lit(grace_days))
    return messages.where("attempted").join(first, "address").where(late).select("address", "tx_id", "sent_date", "optout_sent")
