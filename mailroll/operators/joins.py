"""The report's joins: sends to templates, and sends to their tracking.

``weighted_sends`` returns one row per filtered send that has a template,
carrying the numbers that make aggregation over it equal to aggregation
over the fully fanned-out four-table join:

* ``fanout`` = ``max(1, m) * max(1, n)``: joined rows the send stands for;
* ``optout_weight`` = ``max(1, m) * a``: joined rows with an opt-out
  address, ``a`` being the send's opt-out rows with an address;
* ``<topic>_weight`` = ``max(1, n) * d``: joined rows declining the topic,
  ``d`` being the send's opt-in rows with flag ``'N'``.

Plan: sends without a template drop out before the ``tx_id`` shuffle, and so do
those that certainly have no tracking rows, whose weights are known; neither
cross the network.  The other sends (projected and filtered) and the much
smaller tracking summary are exchanged for the sort-merge join, where Spark
splits the rows of a hot ``tx_id``.  The templates' own columns are attached
after it, so that their texts are not shuffled and sorted once for every send.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.operators.dimensions import bounded_broadcast
from mailroll.operators.tracked import MessageFilter
from mailroll.operators.tracking import decline_column, tracking_per_message
from mailroll.schemas import PREFERENCE_FLAGS

TEMPLATE_COLUMNS = ("template_id", "subject", "category", "lob")

SEND_COLUMNS = (
    "tx_id",
    "template_seq_id",
    "app_name",
    "template_name",
    "marketing_id",
    "input_id",
    "disp_template_name",
    "del_medium",
    "sent_date",
    "status_id",
    "opened",
    "clicked",
)


def weight_column(out: str) -> str:
    return f"{out}_weight"


WEIGHT_COLUMNS: tuple[str, ...] = ("fanout", "optout_weight") + tuple(
    weight_column(out) for _, out in PREFERENCE_FLAGS
)


def join_templates(sends: DataFrame, templates: DataFrame) -> DataFrame:
    """Inner equi-join on ``template_seq_id = seq_id``; sends without a template drop out."""
    dim = bounded_broadcast(templates.select("seq_id", *TEMPLATE_COLUMNS))
    return sends.join(dim, sends["template_seq_id"] == dim["seq_id"], "inner").drop("seq_id")


def attach_tracking(sends: DataFrame, tracking: DataFrame) -> DataFrame:
    """Left-joins the per-message tracking summary and derives the fan-out weights.

    ``tracking`` is :func:`mailroll.operators.tracking.tracking_per_message`.
    """
    return with_weights(sends.join(tracking, "tx_id", "left"), sends.columns)


def with_weights(joined: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of sends joined to their tracking summary, and the fan-out weights."""
    m = F.greatest(F.coalesce(F.col("optin_rows"), F.lit(0)), F.lit(1))
    n = F.greatest(F.coalesce(F.col("optout_rows"), F.lit(0)), F.lit(1))
    weights = [
        (m * n).cast("bigint").alias("fanout"),
        (m * F.coalesce(F.col("optout_addresses"), F.lit(0))).cast("bigint").alias("optout_weight"),
    ] + [
        (n * F.coalesce(F.col(decline_column(out)), F.lit(0))).cast("bigint").alias(weight_column(out))
        for _, out in PREFERENCE_FLAGS
    ]
    return joined.select(*columns, *weights)


#: Sends of one message from which on they are joined apart, and messages whose sends are counted at once.
FREQUENT_SENDS = 1_000_000
COUNTED_MESSAGES = 10_000


def frequent_messages(sends: DataFrame, least: int) -> list[int]:
    """The message ids with at least about ``least`` sends each, 100 at most, found with a small sketch for each task."""
    found = sends.select(F.expr(f"approx_top_k(tx_id, 100, {COUNTED_MESSAGES})")).first()[0]
    return [row["item"] for row in found if row["item"] is not None and row["count"] >= least]


def weighted_sends_by_message(sends: DataFrame, templates: DataFrame, optins: DataFrame, optouts: DataFrame) -> DataFrame:
    """:func:`weighted_sends` for tables that are stored bucketed by ``tx_id``: no send is shuffled.

    Buckets can't be split, so the sends of very frequent messages are joined
    apart, with those messages' summaries at hand in every task.
    """
    with_template, tracking = join_templates(sends, templates), tracking_per_message(optins, optouts)
    frequent = frequent_messages(sends, FREQUENT_SENDS)
    if not frequent:
        return attach_tracking(with_template, tracking)
    apart: Column = F.col("tx_id").isin(frequent)
    rest = attach_tracking(with_template.where(~F.coalesce(apart, F.lit(False))), tracking)
    # At most 100 messages; their ids also keep the scans to the files' parts that can hold them.
    own = tracking_per_message(optins.where(apart), optouts.where(apart))
    return rest.unionByName(attach_tracking(with_template.where(apart), F.broadcast(own)))


def weighted_sends(
    sends: DataFrame,
    templates: DataFrame,
    optins: DataFrame,
    optouts: DataFrame,
) -> DataFrame:
    """Filtered sends joined to templates and weighted by their tracking rows.

    Spark splits a hot key only where both sides come straight from a shuffle.
    The summary leaves its aggregation partitioned on ``tx_id``; joining on the
    inverted id makes it shuffle once more, which is cheap as it is small.
    """
    known = bounded_broadcast(templates.select("seq_id"))
    with_template = sends.join(known, sends["template_seq_id"] == known["seq_id"], "left_semi")
    tracked = MessageFilter.of(optins, optouts)
    maybe, untracked = tracked.split(with_template) if tracked else (with_template, None)
    tracking = tracking_per_message(optins, optouts).withColumnRenamed("tx_id", "_message")
    same_message = F.bitwise_not(maybe["tx_id"]) == F.bitwise_not(tracking["_message"])
    weighted = with_weights(maybe.join(tracking, same_message, "left"), sends.columns)
    if tracked:
        alone = [F.lit(int(name == "fanout")).cast("bigint").alias(name) for name in WEIGHT_COLUMNS]
        weighted = weighted.union(untracked.select(*sends.columns, *alone))
    return join_templates(weighted, templates).select(*sends.columns, *TEMPLATE_COLUMNS, *WEIGHT_COLUMNS)
