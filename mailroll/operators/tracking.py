"""Opt-in and opt-out tracking, reduced to one row per message.

The report left-joins both tracking tables to the sends on ``tx_id`` and
aggregates after the joins, so a send with ``m`` opt-in rows and ``n``
opt-out rows stands for ``max(1, m) * max(1, n)`` joined rows.  Rather than
materialising that product, each message's tracking is summarised once:

* ``optin_rows`` (m), and per preference flag the rows that decline it;
* ``optout_rows`` (n), and ``optout_addresses``: rows with an address.

Every measure of the joined rows follows from these numbers (see
:func:`mailroll.operators.joins.weighted_sends`).  Both tables are unioned
and grouped in a single shuffle on ``tx_id``; partial aggregation runs before
the shuffle, so a message repeated many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.functions.measures import flag_as_count
from mailroll.schemas import PREFERENCE_FLAGS


def decline_column(out: str) -> str:
    """Name of the per-message count of rows declining the ``out`` topic."""
    return f"{out}_declines"


def tracking_per_message(optins: DataFrame, optouts: DataFrame) -> DataFrame:
    """One row per ``tx_id`` found in either tracking table.

    Columns: ``tx_id, optin_rows, optout_rows, optout_addresses`` and one
    ``<topic>_declines`` column per preference flag, all ``bigint``.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def declines(source: str) -> list[Column]:
        cols = []
        for flag, out in PREFERENCE_FLAGS:
            value = flag_as_count(F.col(flag)).cast("bigint") if source == "optins" else zero
            cols.append(value.alias(decline_column(out)))
        return cols

    ins = optins.select(
        "tx_id",
        one.alias("optin_rows"),
        zero.alias("optout_rows"),
        zero.alias("optout_addresses"),
        *declines("optins"),
    )
    outs = optouts.select(
        "tx_id",
        zero.alias("optin_rows"),
        one.alias("optout_rows"),
        F.col("email_address").isNotNull().cast("bigint").alias("optout_addresses"),
        *declines("optouts"),
    )
    measures = ["optin_rows", "optout_rows", "optout_addresses"] + [
        decline_column(out) for _, out in PREFERENCE_FLAGS
    ]
    return ins.unionByName(outs).groupBy("tx_id").agg(*[F.sum(c).alias(c) for c in measures])
