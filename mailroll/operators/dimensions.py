"""Size-checked broadcast of dimension tables.

Dimension tables (templates, campaigns, categories) are small today, but
nothing in the data model bounds them.  A side is broadcast only after its
row count is measured against a bound; beyond the bound the plan is left to
the optimizer, which then shuffles both sides (sort-merge join, with AQE's
skew handling for hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is shipped whole to every task: at most this many
# rows, and at most this many bytes of column values.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(df: DataFrame) -> F.Column:
    """Approximate in-memory bytes of a row: text by its length, other values as 8 bytes."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    bounded_by: DataFrame | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Returns ``broadcast(df)`` when ``df`` is within both bounds, else ``df``.

    ``bounded_by`` may name a table at least as large as ``df`` (e.g. the
    dimension a per-key summary was aggregated from); measuring it is
    cheaper than running the aggregation.  The check is one job over the
    dimension only (never over the fact table) that stops reading after
    ``max_rows + 1`` rows and sums the size of their values.
    """
    measured = df if bounded_by is None else bounded_by
    size = measured.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_value_bytes(measured)), F.lit(0)).alias("bytes")
    ).first()
    within = size["rows"] <= max_rows and size["bytes"] <= max_bytes
    return F.broadcast(df) if within else df
