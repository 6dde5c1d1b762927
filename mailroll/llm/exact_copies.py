"""Exact deduplication of whole texts, with Bloom filtering in two passes.

The first pass counts every text's 64-bit hash, combined before the shuffle, and
keeps the hashes that occur more than once.  Different texts practically never
share one, so a table without copies leaves none, and Spark drops the second pass.
These hashes fill a bit array of bounded size that every task receives.  In the second pass a text whose bits
are not all set is certainly unique and passes straight through; only the
others are shuffled and compared by SHA-256.

Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.llm.bloom import mark_possible
from mailroll.llm.shared_files import stored


def _hash() -> Column:
    return F.xxhash64("text")


def _possibly_repeated(rows: DataFrame) -> DataFrame:
    """``rows(text, ...)`` with a column ``maybe``: false where no other row has the text."""
    repeated = stored(rows.groupBy(_hash().alias("hash")).count().where("count > 1").select("hash"))
    return mark_possible(rows.withColumn("hash", _hash()), repeated, "hash").drop("hash")


def _groups(maybe: DataFrame) -> DataFrame:
    """The texts that do repeat: digest, the largest id and the number of rows."""
    groups = maybe.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored, so that Spark can split a digest that very many rows have when they are joined to it.
    return stored(groups.where("group_size > 1"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; null counts as empty.  Of equal
    texts the row with the largest id stays.  Rows that repeat with their id
    carry the same marks; a null id stays only where all ids of its group are
    null.  Other columns are ignored.
    """
    rows = _possibly_repeated(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    rows = rows.select("doc_id", "maybe", F.sha2("text", 256).alias("digest"))
    alone = rows.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.col("digest").alias("text_sha256")
    )
    maybe = rows.where("maybe")
    found = maybe.join(_groups(maybe), "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return alone.union(
        found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)), F.col("doc_id").eqNullSafe(keep), "digest")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies of texts, all columns as they were.

    The row with the largest ``doc_id`` stays, as in :func:`mark_copies`; of
    rows that repeat with their id, one.
    """
    rows = _possibly_repeated(
        docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    )
    maybe = rows.where("maybe").withColumn("digest", F.sha2("text", 256)).drop("text")
    groups = _groups(maybe.select("digest", "doc_id"))
    found = maybe.join(groups, "digest", "left")
    single = found.where("group_size is null").select("row.*")
    first = found.where(F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.first("row").alias("row"))
    return rows.where("not maybe").select("row.*").union(single).union(first.select("row.*"))
