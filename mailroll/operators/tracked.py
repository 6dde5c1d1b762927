"""Bloom filters on message ids: which sends may have tracking rows, without shuffling the sends.

Few messages lead to an opt-in or opt-out, but only a join tells which.  A
filter of the tracked ids, some bits for each, goes to every task; a send whose
bits are not all set certainly has no tracking rows and needs no join.  The
few sends that pass by chance are sorted out by the join itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.operators.sinks import cut_lineage

#: Tracking rows from which on a filter pays; fewer are joined as they are.
MIN_ROWS = 100_000
#: Bits for each tracking row, bits set for each id, and the largest filter.  Beyond
#: that more sends pass it; results stay the same.
BITS_PER_ROW = 8
HASHES = 3
MAX_BYTES = 256 << 20

#: A filter's row: 2**15 bits in 512 numbers.
_BLOCK_BITS = 15
_WORDS = 1 << (_BLOCK_BITS - 6)


class MessageFilter:
    """Tells of rows with a ``tx_id`` whether it may be among those of some tables."""

    def __init__(self, blocks: int, bits: DataFrame):
        self.blocks, self.bits = blocks, bits

    @classmethod
    def of(cls, *tables: DataFrame, least: int | None = None) -> MessageFilter | None:
        """The filter of the ids in ``tables``, or None where they have fewer than ``least`` rows (by default :data:`MIN_ROWS`)."""
        rows = sum(table.count() for table in tables)
        if rows < (MIN_ROWS if least is None else least):
            return None
        blocks = min(rows * BITS_PER_ROW >> _BLOCK_BITS, (MAX_BYTES << 3) >> _BLOCK_BITS) + 1
        ids = tables[0].select("tx_id")
        for table in tables[1:]:
            ids = ids.union(table.select("tx_id"))
        marked = ids.where("tx_id is not null").select(_block(blocks).alias("block"), F.explode(F.array(*_places())).alias("place")).select(
            "block", F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits")
        )
        # Every number of every block is there, so that its place in the list is its own.
        number = F.col("id")
        empty = ids.sparkSession.range(blocks * _WORDS).select(
            F.expr(f"id div {_WORDS}").alias("block"), (number % _WORDS).alias("word"), F.lit(0).cast("long").alias("bits")
        )
        words = marked.union(empty).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
        lists = words.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words"))
        return cls(blocks, cut_lineage(lists.withColumnRenamed("block", "_block")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The ``rows`` whose id may be in the tables, and those whose id certainly is not."""
        # At most MAX_BYTES, by the number of blocks.
        probed = rows.withColumn("_block", _block(self.blocks)).join(F.broadcast(self.bits), "_block", "left")
        is_set = F.lit(True)
        for place in _places():
            is_set = is_set & (F.getbit(F.get("_words", F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1)
        maybe = F.coalesce(is_set, F.lit(False))
        return probed.where(maybe).select(*rows.columns), probed.where(~maybe).select(*rows.columns)


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("tx_id", F.lit(1)), F.lit(blocks).cast("long"))


def _places() -> list[Column]:
    """The bits of an id within its block."""
    return [F.shiftrightunsigned(F.xxhash64("tx_id"), _BLOCK_BITS * i).bitwiseAND((1 << _BLOCK_BITS) - 1) for i in range(HASHES)]


def possibly_tracked(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``tx_id`` is in none of ``tables``; none that is in one is lost."""
    found = MessageFilter.of(*tables)
    return found.split(rows)[0] if found else rows
