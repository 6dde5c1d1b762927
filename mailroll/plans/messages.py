"""Views that follow single messages: their latest state, and what becomes of them in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.functions.time import in_window
from mailroll.operators.dimensions import bounded_broadcast
from mailroll.operators.sinks import cut_lineage
from mailroll.operators.tracked import MessageFilter
from mailroll.operators.tracking import decline_column, tracking_per_message
from mailroll.plans.params import ReportParams
from mailroll.schemas import PREFERENCE_FLAGS, SENDS
from mailroll.sources.tables import ReportTables

# What can become of a sends row, in the order in which it is decided.
OUTCOMES = ("other_app", "no_date", "outside_window", "no_template", "reported")


#: Sends from which on single messages without tracking rows are told apart before the others are grouped.
MANY_SENDS = 1_000_000


def message_facts(tables: ReportTables) -> DataFrame:
    """One row per ``tx_id``: its latest sends row, whether it led to an opt-out, and the topics declined.

    Counters only grow, so the latest row has the most opens, then the most
    clicks; ties go to the row greatest by the other columns, NULLs lowest.
    Repeated rows of any table change nothing.  Both sides are reduced by
    ``tx_id`` before they meet, so the join needs no shuffle of its own.

    Most messages have one sends row and no tracking rows; that row is the
    result.  Of many sends, only the ids are shuffled to find the repeated ones,
    and whole rows only where an id may be repeated or tracked.
    """
    if tables.sends.count() < MANY_SENDS:
        return _grouped_facts(tables.sends, tables)
    repeated = tables.sends.groupBy("tx_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("tx_id")
    maybe, single = MessageFilter.of(cut_lineage(repeated), tables.optins, tables.optouts, least=0).split(tables.sends)
    # The filter knows no NULL ids.
    grouped = _grouped_facts(maybe.where("tx_id is not null").union(tables.sends.where("tx_id is null")), tables)
    untouched = [F.lit(False).alias(name) for name in ("opted_out", *[topic for _, topic in PREFERENCE_FLAGS])]
    return grouped.union(single.where("tx_id is not null").select(*SENDS.fieldNames(), *untouched))


def _grouped_facts(sends: DataFrame, tables: ReportTables) -> DataFrame:
    columns = SENDS.fieldNames()
    order = ["opened", "clicked"] + [c for c in columns if c not in ("tx_id", "opened", "clicked")]
    latest = sends.groupBy("tx_id").agg(F.max(F.struct(*order)).alias("latest"))
    tracking = tracking_per_message(tables.optins, tables.optouts)
    some = lambda count: F.coalesce(F.col(count) > 0, F.lit(False))
    return latest.join(tracking, "tx_id", "left").select(
        "tx_id",
        *[F.col(f"latest.{c}").alias(c) for c in columns if c != "tx_id"],
        some("optout_addresses").alias("opted_out"),
        *[some(decline_column(topic)).alias(topic) for _, topic in PREFERENCE_FLAGS],
    )


def report_reconciliation(tables: ReportTables, params: ReportParams) -> DataFrame:
    """Where every sends row ends up: one row for each of :data:`OUTCOMES`, zeros included.

    ``send_rows`` counts rows, ``messages`` distinct ids, and ``joined_rows``
    what the report aggregates for them, tracking rows multiplied in.
    """
    known = bounded_broadcast(tables.templates.select(F.col("seq_id").alias("template_seq_id"), F.lit(True).alias("known")).distinct())
    sends = tables.sends.select("tx_id", "template_seq_id", "app_name", "sent_date").join(known, "template_seq_id", "left")
    outcome = (
        F.when(~F.col("app_name").eqNullSafe(F.lit(params.app)), "other_app")
        .when(F.col("sent_date").isNull(), "no_date")
        .when(~in_window(F.col("sent_date"), params.as_of, params.days), "outside_window")
        .when(F.col("known").isNull(), "no_template")
        .otherwise("reported")
    )
    # Rows of one message are combined before the shuffle and meet its tracking once.
    messages = sends.groupBy("tx_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    tracking = tracking_per_message(tables.optins, tables.optouts).select("tx_id", "optin_rows", "optout_rows")
    times = lambda count: F.greatest(F.coalesce(F.col(count), F.lit(0)), F.lit(1))
    joined = F.when(F.col("outcome") == "reported", F.col("rows") * times("optin_rows") * times("optout_rows")).otherwise(0)
    counts = messages.join(tracking, "tx_id", "left").groupBy("outcome").agg(
        F.sum("rows").alias("send_rows"), F.count(F.lit(1)).alias("messages"), F.sum(joined).alias("joined_rows")
    )
    every = tables.sends.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select(
        "outcome", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("send_rows", "messages", "joined_rows")]
    )


_TEXT = ("template_name", "marketing_id", "input_id", "disp_template_name", "del_medium")

#: The latest row of every message with its tracking, by ranking and plain subqueries.
MESSAGE_FACTS_SQL = f"""
WITH typed AS (
  SELECT * REPLACE ({", ".join(f"NULLIF({c}, '') AS {c}" for c in _TEXT)}) FROM sends
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {", ".join(
      f"{c} DESC NULLS LAST" for c in ["opened", "clicked"] + [c for c in SENDS.fieldNames()[1:] if c not in ("opened", "clicked")]
  )}) AS place FROM typed
)
SELECT {", ".join(SENDS.fieldNames())},
  tx_id IN (SELECT tx_id FROM optouts WHERE email_address <> '') AS opted_out,
  {", ".join(f"tx_id IN (SELECT tx_id FROM optins WHERE {flag} = 'N') AS {topic}" for flag, topic in PREFERENCE_FLAGS)}
FROM ranked WHERE place = 1"""


def reconciliation_sql(params: ReportParams) -> str:
    """The outcomes of all sends, with the tracking rows joined one by one."""
    app = params.app.replace("'", "''")
    return f"""
WITH placed AS (
  SELECT s.tx_id, CASE
    WHEN app_name IS DISTINCT FROM '{app}' THEN 'other_app'
    WHEN sent_date IS NULL THEN 'no_date'
    WHEN sent_date < date_trunc('day', TIMESTAMP '{params.as_of}') - INTERVAL {params.days} DAY OR sent_date > TIMESTAMP '{params.as_of}' THEN 'outside_window'
    WHEN template_seq_id IS NULL OR template_seq_id NOT IN (SELECT seq_id FROM templates) THEN 'no_template'
    ELSE 'reported' END AS outcome
  FROM sends s
), joined AS (
  SELECT count(*) AS n FROM placed LEFT JOIN optins USING (tx_id) LEFT JOIN optouts USING (tx_id) WHERE outcome = 'reported'
)
SELECT o.outcome, count(p.tx_id) AS send_rows, count(DISTINCT p.tx_id) AS messages,
  CASE WHEN o.outcome = 'reported' THEN (SELECT n FROM joined) ELSE 0 END AS joined_rows
FROM (VALUES {", ".join(f"('{o}')" for o in OUTCOMES)}) o(outcome) LEFT JOIN placed p USING (outcome)
GROUP BY o.outcome"""
