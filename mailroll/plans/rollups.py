"""Roll-ups of the report's joined rows along other dimensions.

Every roll-up aggregates the same weighted sends as the report (same
application, window, joins and fan-out), so its totals equal the sum of
the matching report rows and its rates are recomputed from those totals.
All measures are sums, so Spark combines them map-side before the single
shuffle on the roll-up key; a key holding a third of all rows costs one
partial row per task.  Where a roll-up key is derived through a lookup
(category names), rows are first aggregated by the raw code, then named,
then re-aggregated, so the lookup touches aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.functions.measures import (
    is_attempt,
    is_bounced,
    is_delivered,
    is_scrubbed,
    lob_label,
    rate,
    weighted_count,
)
from mailroll.functions.text import campaign_cycle, campaign_number, is_campaign_file
from mailroll.functions.time import in_window, send_day
from mailroll.operators.aggregates import (
    DECLINES,
    TOTALS,
    decline_expressions,
    rate_expressions,
    total_expressions,
    window_totals,
)
from mailroll.operators.joins import join_templates
from mailroll.operators.lookups import add_category_name, scalar_lookup
from mailroll.plans.params import ReportParams
from mailroll.plans.report import report_inputs, window_sends
from mailroll.schemas import RATE
from mailroll.sources.tables import ReportTables



def _day() -> F.Column:
    return send_day(F.col("sent_date")).alias("send_day")


def template_day_delivery(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Share of each template's attempts delivered, per send day (no tracking joins)."""
    sends = window_sends(tables, params, ("template_seq_id", "sent_date", "status_id"))
    joined = join_templates(sends, tables.templates.select("seq_id", "template_id", "subject", "category", "lob"))
    one = F.lit(1).cast("bigint")
    daily = joined.groupBy("template_id", _day()).agg(
        weighted_count(is_attempt(F.col("status_id")), one).cast("bigint").alias("attempts"),
        weighted_count(is_delivered(F.col("status_id")), one).cast("bigint").alias("delivered"),
    )
    return daily.select(
        "template_id", "send_day", "attempts", "delivered",
        rate(F.col("delivered"), F.col("attempts")).alias("delivery_rate"),
    )


def template_window_totals(tables: ReportTables, params: ReportParams) -> DataFrame:
    return window_totals(report_inputs(tables, params), ["template_id"])


def template_period_change(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Each template's totals and rates in the window beside those of the window before it, and how the rates changed.

    The earlier window ends ``days + 1`` days before this one.  Both are
    totalled in one pass over their sends.  Without sends in a period, its
    counts are 0 and its rates NULL.
    """
    shift = params.days + 1
    both = ReportParams(params.app, params.as_of, params.days + shift)
    ts = F.col("sent_date")
    period = F.when(in_window(ts, params.as_of, params.days), "").when(in_window(ts, params.as_of - dt.timedelta(days=shift), params.days), "prev_")
    weighted = report_inputs(tables, both).withColumn("period", period).where("period IS NOT NULL")
    totals = window_totals(weighted, ["template_id", "period"])
    counts, rates = ("attempts", "delivered", "opt_out"), ("delivery_rate", "unique_open_rate", "unique_click_rate")
    # A template has one row for each period.
    beside = totals.groupBy("template_id").agg(
        *[F.max(F.when(F.col("period") == p, F.col(c))).alias(p + c) for c in counts + rates for p in ("", "prev_")]
    )
    columns = [F.coalesce(p + c, F.lit(0).cast("bigint")).alias(p + c) for c in counts for p in ("", "prev_")]
    for c in rates:
        columns += [F.col(c), F.col(f"prev_{c}"), (F.col(c) - F.col(f"prev_{c}")).cast(RATE).alias(f"{c}_change")]
    return beside.select("template_id", *columns)


def campaign_cycle_totals(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Totals per campaign number and cycle of campaign files, with the campaign's name."""
    weighted = report_inputs(tables, params).where(is_campaign_file(F.col("input_id")))
    # Aggregate per file first (few distinct files), then parse and re-aggregate.
    per_file = weighted.groupBy("input_id").agg(*total_expressions().values())
    parsed = per_file.select(
        campaign_number(F.col("input_id")).alias("jcn_no"),
        campaign_cycle(F.col("input_id")).alias("jcn_cycle"),
        *TOTALS,
    )
    totals = parsed.groupBy("jcn_no", "jcn_cycle").agg(*[F.sum(t).cast("bigint").alias(t) for t in TOTALS])
    named = scalar_lookup(
        totals, F.col("jcn_no"), tables.campaigns, "jcn_no", "campaign_name", "campaign_name", "campaign number"
    )
    return named.select("jcn_no", "jcn_cycle", "campaign_name", *TOTALS, *rate_expressions().values())


def category_daily_totals(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Daily totals per category name; rows without a name form one group per day."""
    per_code = report_inputs(tables, params).groupBy("category", _day()).agg(*total_expressions().values())
    named = add_category_name(per_code, tables.categories)
    totals = named.groupBy("category_name", "send_day").agg(
        *[F.sum(t).cast("bigint").alias(t) for t in TOTALS]
    )
    return totals.select("category_name", "send_day", *TOTALS, *rate_expressions().values())


def medium_daily_engagement(tables: ReportTables, params: ReportParams) -> DataFrame:
    return window_totals(report_inputs(tables, params), [F.col("del_medium").alias("tactic"), _day()])


def lob_window_totals(tables: ReportTables, params: ReportParams) -> DataFrame:
    return window_totals(report_inputs(tables, params), [lob_label(F.col("lob")).alias("lob")])


def marketing_id_totals(tables: ReportTables, params: ReportParams) -> DataFrame:
    return window_totals(
        report_inputs(tables, params), ["marketing_id"], {"first_sent": F.min("sent_date")}
    )


def file_delivery_summary(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Totals per input file with its parsed campaign number and cycle and its send span."""
    totals = window_totals(
        report_inputs(tables, params),
        [F.col("input_id").alias("file_name")],
        {"first_sent": F.min("sent_date"), "last_sent": F.max("sent_date")},
    )
    return totals.select(
        "file_name",
        campaign_number(F.col("file_name")).alias("jcn_no"),
        campaign_cycle(F.col("file_name")).alias("jcn_cycle"),
        *[c for c in totals.columns if c != "file_name"],
    )


def preference_declines_daily(tables: ReportTables, params: ReportParams) -> DataFrame:
    weighted = report_inputs(tables, params)
    return weighted.groupBy("template_id", _day()).agg(*decline_expressions().values()).select(
        "template_id", "send_day", *DECLINES
    )


def status_volume_expressions() -> list:
    """Per-group volume and status classes of plain sends rows."""
    status = F.col("status_id")
    one = F.lit(1).cast("bigint")
    classes = {
        "attempts": is_attempt(status),
        "delivered": is_delivered(status),
        "bounced": is_bounced(status),
        "scrubbed": is_scrubbed(status),
    }
    other = ~F.coalesce(is_delivered(status) | is_bounced(status) | is_scrubbed(status), F.lit(False))
    return (
        [F.count(F.lit(1)).alias("sends")]
        + [weighted_count(c, one).cast("bigint").alias(k) for k, c in classes.items()]
        + [weighted_count(other, one).cast("bigint").alias("other")]
    )


def app_daily_volume(tables: ReportTables) -> DataFrame:
    """Daily volume and status classes per application as stored, over all sends."""
    return tables.sends.groupBy("app_name", _day()).agg(*status_volume_expressions())
