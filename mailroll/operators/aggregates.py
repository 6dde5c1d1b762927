"""Report measures over weighted sends.

Each measure is a sum of the send's weight where a condition holds, so it
merges across partial aggregates: Spark combines map-side before the shuffle
on the grouping keys, and a hot template or file costs one partial row per
task.  Rates are derived from the finished totals, never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.functions.measures import (
    is_attempt,
    is_bounced,
    is_delivered,
    is_scrubbed,
    plain_rate,
    rate,
    weighted_count,
)
from mailroll.operators.joins import weight_column
from mailroll.schemas import PREFERENCE_FLAGS

# Totals shared by every roll-up of the report, in the order roll-ups list them.
TOTALS = (
    "attempts",
    "delivered",
    "bounced",
    "scrubbed",
    "unique_opens",
    "total_opens",
    "unique_clicks",
    "total_clicks",
    "opt_out",
)
RATES = ("delivery_rate", "unique_open_rate", "unique_click_rate", "opt_out_rate")
DECLINES = tuple(out for _, out in PREFERENCE_FLAGS)


def total_expressions(weighted: bool = True) -> dict[str, Column]:
    """Aggregate expressions of the nine totals.

    Over weighted sends every send counts ``fanout`` times; with
    ``weighted=False`` every input row counts once (plain sends, no joins).
    """
    w = F.col("fanout") if weighted else F.lit(1).cast("bigint")
    status, opened, clicked = F.col("status_id"), F.col("opened"), F.col("clicked")
    exprs = {
        "attempts": weighted_count(is_attempt(status), w),
        "delivered": weighted_count(is_delivered(status), w),
        "bounced": weighted_count(is_bounced(status), w),
        "scrubbed": weighted_count(is_scrubbed(status), w),
        "unique_opens": weighted_count(opened > 0, w),
        "total_opens": F.sum(opened.cast("bigint") * w),
        "unique_clicks": weighted_count(clicked > 0, w),
        "total_clicks": F.sum(clicked.cast("bigint") * w),
        "opt_out": F.sum(F.col("optout_weight")) if weighted else F.lit(0).cast("bigint"),
    }
    return {k: v.cast("bigint").alias(k) for k, v in exprs.items()}


def decline_expressions() -> dict[str, Column]:
    """Seven counts of joined rows whose preference flag is exactly ``'N'``."""
    return {out: F.sum(F.col(weight_column(out))).cast("bigint").alias(out) for out in DECLINES}


def rate_expressions() -> dict[str, Column]:
    """The four report rates, computed from totals already in the frame."""
    return {
        "delivery_rate": rate(F.col("delivered"), F.col("attempts")).alias("delivery_rate"),
        "unique_open_rate": rate(F.col("unique_opens"), F.col("delivered")).alias("unique_open_rate"),
        "unique_click_rate": rate(F.col("unique_clicks"), F.col("unique_opens")).alias(
            "unique_click_rate"
        ),
        "opt_out_rate": plain_rate(F.col("opt_out"), F.col("delivered")).alias("opt_out_rate"),
    }


def window_totals(
    weighted: DataFrame, keys: list[Column | str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """Groups weighted sends by ``keys``; returns keys, extras, totals and rates."""
    extra = extra or {}
    grouped = weighted.groupBy(*keys).agg(
        *[v.alias(k) for k, v in extra.items()], *total_expressions().values()
    )
    key_cols = grouped.columns[: len(keys)]
    return grouped.select(*key_cols, *extra, *TOTALS, *rate_expressions().values())
