"""Bloom filters as Spark tables: which rows may have one of many keys, without shuffling the rows.

A filter is a bounded number of 4 KiB bitmaps that every task receives.  A key
picks one bitmap and some bits in it.  Rows whose bits are not all set
certainly lack the keys.  All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.llm.shared_files import stored


#: Bits per key, bits set for each, and the largest filter.  With more keys than it is made for a filter
#: lets more rows pass to the exact step behind it; results stay the same.
BITS_PER_KEY = 12
HASHES = 3
MAX_BYTES = 512 << 20

#: Size of one of Spark's bitmaps.
_BITMAP_BYTES = 4096


def _place(key: str, i: int) -> Column:
    """Bit of a key in its bitmap under the i-th hash."""
    return F.pmod(F.xxhash64(key, F.lit(i)), F.lit(_BITMAP_BYTES * 8))


def _is_set(place: Column) -> Column:
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.cast("int") % 8) == 1


def mark_ids(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: whether the whole number ``doc_id`` is in ``ids(doc_id)``.

    Exact, with a bit for each id, and without shuffling ``docs`` as long as
    the bitmaps stay within ``MAX_BYTES``; beyond that the ids are joined.
    """
    bucket, place = F.expr("bitmap_bucket_number(doc_id)"), F.expr("bitmap_bit_position(doc_id)")
    filled = stored(
        ids.where("doc_id is not null").select(bucket.alias("_bitmap"), place.alias("bit"))
        .groupBy("_bitmap").agg(F.expr("bitmap_construct_agg(bit)").alias("_bits"))
    )
    if filled.count() * _BITMAP_BYTES > MAX_BYTES:
        return docs.join(ids.select("doc_id", F.lit(True).alias(name)).distinct(), "doc_id", "left").fillna(False, [name])
    marked = docs.withColumn("_bitmap", bucket).join(F.broadcast(filled), "_bitmap", "left")
    return marked.withColumn(name, F.coalesce(_is_set(place), F.lit(False))).drop("_bitmap", "_bits")


def mark_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``maybe``: false where the column ``key`` is certainly not among ``keys`` (one column of that name)."""
    count = min(keys.count() * BITS_PER_KEY // (_BITMAP_BYTES * 8) + 1, MAX_BYTES // _BITMAP_BYTES)
    bitmap = F.pmod(F.xxhash64(key), F.lit(count))
    filled = (
        keys.select(bitmap.alias("_bitmap"), F.explode(F.array(*(_place(key, i) for i in range(HASHES)))).alias("bit"))
        .groupBy("_bitmap").agg(F.expr("bitmap_construct_agg(bit)").alias("_bits"))
    )
    is_set = F.lit(True)
    for i in range(HASHES):
        is_set = is_set & _is_set(_place(key, i))
    # At most MAX_BYTES, by the number of bitmaps.
    probed = rows.withColumn("_bitmap", bitmap).join(F.broadcast(filled), "_bitmap", "left")
    return probed.withColumn("maybe", F.coalesce(is_set, F.lit(False))).drop("_bitmap", "_bits")


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids(doc_id)``; only rows that may be are shuffled."""
    ids = stored(ids.select("doc_id").distinct())
    return _rows(docs, ids).where("maybe").join(ids, "doc_id", "left_semi").select("row.*")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids(doc_id)``, null ids too; only rows that may be are shuffled."""
    ids = stored(ids.select("doc_id").distinct())
    rows = _rows(docs, ids)
    return rows.where("not maybe").select("row.*").union(rows.where("maybe").join(ids, "doc_id", "left_anti").select("row.*"))


def _rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return mark_possible(docs.select(F.struct("*").alias("row"), "doc_id"), ids, "doc_id")
