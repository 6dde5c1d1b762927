"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.llm.shared_files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each pass points every id at its smallest smaller neighbour, follows the
    pointers to their roots and contracts the links to links between roots,
    so a star takes one pass and a chain a logarithmic number.  All state
    stays in Spark; an id with very many links is one side of a plain join
    that Spark can split, or is combined before the shuffle.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct()
    )
    ids = edges.select("id").union(edges.select("to")).distinct()
    labels = stored(ids.select("id", F.col("id").alias("component")))
    while not edges.isEmpty():
        roots = _follow(edges.groupBy("id").agg(F.min("to").alias("to")))
        labels = stored(
            labels.join(roots.withColumnRenamed("id", "component"), "component", "left")
            .select("id", F.coalesce("to", "component").alias("component"))
        )
        ends = edges.join(roots.select("id", F.col("to").alias("x")), "id").join(
            roots.select(F.col("id").alias("to"), F.col("to").alias("y")), "to", "left"
        ).select("x", F.coalesce("y", "to").alias("y"))
        edges = stored(
            ends.where("x <> y").select(F.greatest("x", "y").alias("id"), F.least("x", "y").alias("to")).distinct()
        )
    return labels


def _follow(pointers: DataFrame) -> DataFrame:
    """Each id's last stop along ``pointers(id, to)``, which always lead to smaller ids."""
    pointers = stored(pointers)
    while True:
        onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        pointers = stored(
            pointers.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved"))
        )
        if pointers.where("moved").isEmpty():
            return pointers.select("id", "to")
        pointers = pointers.select("id", "to")
