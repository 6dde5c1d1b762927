"""The campaign report: daily delivery, engagement, opt-out and decline measures.

For one sending application and a trailing window, sends are joined to
their template (inner) and to their opt-in and opt-out tracking (left), and
grouped by template name, marketing id, input file, display name, subject,
send day, template id, category, channel and raw line of business.  Every
joined row counts, so tracking rows multiply a send (see
:mod:`mailroll.operators.joins`).  Template id, send day and the raw line
of business are grouping keys that the report does not show, so identical
visible rows are legal and are never de-duplicated.

Physical plan, for any data size: the window and application filters are
pushed into the Parquet scan of ``sends``; templates are broadcast after a
size check; the tracking tables are summarised per message in one shuffle;
the filtered, projected sends are exchanged once on ``tx_id``; measures are
partially aggregated before the one shuffle on the report keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.functions.measures import lob_label
from mailroll.functions.text import campaign_cycle, campaign_number
from mailroll.functions.time import in_window, send_day, window_bounds
from mailroll.operators.aggregates import (
    DECLINES,
    TOTALS,
    decline_expressions,
    rate_expressions,
    total_expressions,
)
from mailroll.operators.joins import SEND_COLUMNS, weighted_sends, weighted_sends_by_message
from mailroll.operators.lookups import add_names
from mailroll.plans.params import ReportParams
from mailroll.schemas import NAMED_REPORT_COLUMNS, REPORT_COLUMNS
from mailroll.sources.tables import ReportTables

# Grouping keys of a report row, in the report's order.  send_day,
# template_id and the raw lob code are grouped on but not shown.
GROUP_KEYS = (
    "template_name",
    "marketing_id",
    "input_id",
    "disp_template_name",
    "subject",
    "send_day",
    "template_id",
    "category",
    "del_medium",
    "lob_code",
)


def window_sends(
    tables: ReportTables, params: ReportParams, columns: Sequence[str] = SEND_COLUMNS, by_app: bool = True
) -> DataFrame:
    """``columns`` of the application's sends inside ``[midnight(as_of - days), as_of]``."""
    cond = in_window(F.col("sent_date"), params.as_of, params.days)
    if by_app:
        cond = (F.col("app_name") == F.lit(params.app)) & cond
    lower, upper = window_bounds(params.as_of, params.days)
    return tables.sends_of_days(lower.date(), upper.date()).where(cond).select(*columns)


def report_inputs(
    tables: ReportTables, params: ReportParams | None, by_app: bool = True
) -> DataFrame:
    """Weighted joined sends the report aggregates.

    With ``params=None`` no window applies (every send, whatever its date);
    with ``by_app=False`` every application is kept.
    """
    if params is None and by_app:
        raise ValueError("an application filter needs report parameters")
    sends = tables.sends.select(*SEND_COLUMNS) if params is None else window_sends(tables, params, by_app=by_app)
    join = weighted_sends_by_message if tables.stored_by_message else weighted_sends
    return join(sends, tables.templates, tables.optins, tables.optouts)


def with_group_keys(weighted: DataFrame) -> DataFrame:
    return weighted.withColumn("send_day", send_day(F.col("sent_date"))).withColumnRenamed(
        "lob", "lob_code"
    )


def group_measures() -> list[Column]:
    """Aggregates of one report group: first send time, totals and declines."""
    return (
        [F.min("sent_date").alias("sent_date")]
        + list(total_expressions().values())
        + list(decline_expressions().values())
    )


def report_groups(weighted: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per report group with its hidden keys, totals and declines (no rates)."""
    return with_group_keys(weighted).groupBy(*extra_keys, *GROUP_KEYS).agg(*group_measures())


def finish_report(groups: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Projects report groups to the report's 31 columns (after any extra keys)."""
    rates = rate_expressions()
    file_name = F.col("input_id")
    cols = {
        "template_name": F.col("template_name"),
        "marketing_id": F.col("marketing_id"),
        "file_name": file_name,
        "jcn_no": campaign_number(file_name),
        "jcn_cycle": campaign_cycle(file_name),
        "display_temp_name": F.col("disp_template_name"),
        "subject": F.col("subject"),
        "category": F.col("category"),
        "sent_date": F.col("sent_date"),
        **{t: F.col(t) for t in TOTALS},
        **rates,
        **{d: F.col(d) for d in DECLINES},
        "tactic": F.col("del_medium"),
        "lob": lob_label(F.col("lob_code")),
    }
    return groups.select(*extra_keys, *[cols[c].alias(c) for c in REPORT_COLUMNS])


def campaign_report(tables: ReportTables, params: ReportParams) -> DataFrame:
    """The 31-column report for ``params.app`` over the trailing window."""
    return finish_report(report_groups(report_inputs(tables, params)))


def campaign_report_weekly(tables: ReportTables, params: ReportParams) -> DataFrame:
    """The report with ISO weeks in place of send days, ``week_start`` (a Monday) first.

    Groups are the report's with the send day replaced by the week's Monday;
    ``sent_date`` is the first send of the group's week and rates come from
    the weekly totals.  Weeks at the edges of the window hold only their days
    inside it.
    """
    weighted = with_group_keys(report_inputs(tables, params)).withColumn(
        "send_day", F.trunc(F.col("send_day"), "week")
    )
    groups = weighted.groupBy(*GROUP_KEYS).agg(*group_measures()).withColumnRenamed("send_day", "week_start")
    return finish_report(groups, ("week_start",))


def campaign_report_all_apps(tables: ReportTables, params: ReportParams) -> DataFrame:
    """The report for every application in one pass, ``app_name`` first.

    Application names are kept exactly as stored: case, blanks, ``''`` and
    NULL are distinct applications.
    """
    weighted = report_inputs(tables, params, by_app=False)
    return finish_report(report_groups(weighted, ("app_name",)), ("app_name",))


def named_report(tables: ReportTables, params: ReportParams) -> DataFrame:
    """The report plus campaign and category names (33 columns)."""
    report = campaign_report(tables, params)
    return add_names(report, tables.campaigns, tables.categories).select(*NAMED_REPORT_COLUMNS)
