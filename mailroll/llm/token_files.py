"""Compressed token files: range asymmetric numeral system (rANS) with static, shared frequencies.

Texts are encoded to token ids, the ids of all texts are counted once, and
every block of the files is coded with the one table of these frequencies.  A
block holds whole documents and can be decoded by itself: its ids are dealt
over interleaved lanes, each with a coder state of its own, so that numpy
codes a step of all lanes at once.  The table of checkpoints says where each
block lies, which ids it has and its CRC-32, so blocks are decoded in parallel.

Block: number of documents (u4), their ids (i8 each), token counts (u4 each)
and whether the id is missing (u1 each), lanes (u4), final states (u8 each),
then the code words (u4 each).
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailroll.llm.byte_bpe import byte_letters
from mailroll.llm.shared_files import create, new_folder, open_store, stored
from mailroll.llm.words import text_pieces

#: Frequencies add up to 2**SCALE_BITS; a coder state stays in [2**31, 2**63).
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
#: Ids that fill a block (a longer document has one of its own), and most lanes.
BLOCK_IDS = 1 << 18
LANES = 2048
#: Blocks that a task decodes.
BLOCKS_PER_TASK = 16
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 800_000

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")
# The model takes the bytes of other letters than a-z as characters of their own.
_AS_BYTES = {code: "".join(byte_letters()[byte] for byte in chr(code).encode()) for code in range(0xC0, 0x100)}


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space and never joins what it separates.

    Each distinct word is encoded once, as long as there is room to remember
    it.  Words of plain and accented Latin letters and ASCII marks go straight
    to the tokenizer's model, piece by piece; all others take its whole path.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return array(self.kind.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return self._piece(plain[1].lower()) + self._piece(plain[2])

    def _piece(self, piece: str) -> bytes:
        """Ids of lower-case letters, or of marks: such a piece is a word itself, which many words share."""
        ids = self.known.get(piece)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(piece.translate(_AS_BYTES)) if piece else []
            ids = array(self.kind.char, [token.id for token in tokens]).tobytes()
            if len(self.known) < REMEMBERED_WORDS:
                self.known[piece] = ids
        return ids

    def encode(self, text: str, end: bytes) -> bytes:
        known = self.known
        # Blank and line feed separate words in every tokenizer; other white space stays inside and is dropped there.
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join([known[word] for word in words]) + end
        except KeyError:
            new = {word: self._encode(word) for word in set(words).difference(known)}
            if len(known) + len(new) <= REMEMBERED_WORDS:
                known.update(new)
                return b"".join([known[word] for word in words]) + end
            return b"".join([new[word] if word in new else known[word] for word in words]) + end


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


@dataclass
class Frequencies:
    """How often each id occurs, scaled to 2**SCALE_BITS; every id that occurs has at least 1."""

    share: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        total, scale = max(1, int(counts.sum())), 1 << SCALE_BITS
        share = np.where(counts > 0, np.maximum(1, (counts.astype(np.float64) / total * scale).astype(np.int64)), 0)
        if not share.any():
            share[0] = scale
        while (over := int(share.sum()) - scale) > 0:  # the many rare ids that were raised to 1 are paid for by the frequent
            share -= np.where(share > 1, np.minimum(share - 1, -(-share * over // int(share[share > 1].sum()))), 0)
        share[np.argmax(share)] += scale - int(share.sum())
        start = np.concatenate(([0], np.cumsum(share)[:-1]))
        return cls(share.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(share), dtype=np.uint32), share))


def encode_ids(ids: np.ndarray, table: Frequencies) -> bytes:
    """Lanes, final states and code words of one block."""
    lanes = int(np.clip(len(ids) // 128, 1, LANES))
    steps = -(-len(ids) // lanes)
    padded = np.concatenate((ids, np.full(steps * lanes - len(ids), ids[-1] if len(ids) else 0, ids.dtype))).reshape(steps, lanes)
    state, words = np.full(lanes, _LOW), []
    for step in padded[::-1]:
        share = table.share[step]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        whole, rest = np.divmod(state, share)
        state = (whole << np.uint64(SCALE_BITS)) + rest + table.start[step]
    return np.uint32(lanes).tobytes() + state.astype("<u8").tobytes() + b"".join(x.tobytes() for x in words[::-1])


def decode_ids(data: bytes, size: int, table: Frequencies) -> np.ndarray:
    """The ``size`` ids of a block that :func:`encode_ids` made."""
    lanes = int(np.frombuffer(data, "<u4", 1)[0])
    state = np.frombuffer(data, "<u8", lanes, 4).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=4 + 8 * lanes), 0
    out = np.empty((-(-size // lanes), lanes), np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for i in range(len(out)):
        slot = state & mask
        out[i] = step = table.symbol[slot]
        state = table.share[step] * (state >> np.uint64(SCALE_BITS)) + slot - table.start[step]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << np.uint64(32)) | words[at: at + len(low)]
        at += len(low)
    return out.ravel()[:size]


@dataclass
class TokenFiles:
    """Written token files: their blocks in order of the documents' ids, and the shared frequencies."""

    checkpoints: DataFrame  # part, block, file, offset, bytes, crc32, n_docs, n_ids
    table: Frequencies


def write_token_files(docs: DataFrame, tokenizer_file: str, *, end_id: int, folder: str | None = None) -> TokenFiles:
    """Encodes ``docs(doc_id, text)`` and writes all ids, in ascending order of ``doc_id``, to files in ``folder``.

    Each document ends with ``end_id``; a null or empty text has only that.
    ``doc_id`` must be a whole number; rows with equal ids keep together, in
    the order of their token ids, and rows without an id come first.
    Files of tasks that were lost and run again have no checkpoints.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast(definition)
    kind = _tokenizer(definition).kind
    size = max(_tokenizer(definition).tokenizer.get_vocab_size(), end_id + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            for piece in text_pieces(batch):
                ids = [tokenizer.encode(text.as_py() or "", end) for text in piece["text"]]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in _runs(batch["ids"], kind):
                total += np.bincount(part, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    # Stored once: the ids are counted before they are coded, and texts should not be encoded twice.
    encoded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded.mapInArrow(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(f"{folder}/ids")
    id_rows = spark.read.schema("doc_id long, ids binary").parquet(f"{folder}/ids")
    counts = np.zeros(size, np.int64)
    for row in id_rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():  # one row per id of the vocabulary
        counts[row["id"]] = row["n"]
    table = Frequencies.of(counts)
    tables = spark.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, name = TaskContext.get().partitionId(), f"{folder}/blocks/{uuid.uuid4().hex}.rans"
        found, offset, out = [], 0, None
        for doc_ids, missing, sizes, ids in _blocks(batches, kind):
            out = out or create(name)
            head = np.uint32(len(doc_ids)).tobytes() + doc_ids.astype("<i8").tobytes() + sizes.astype("<u4").tobytes() + missing.astype("u1").tobytes()
            data = head + encode_ids(ids, tables.value)
            out.write(data)
            found.append((part, len(found), name, offset, len(data), zlib.crc32(data), len(doc_ids), len(ids)))
            offset += len(data)
        if out:
            out.close()
            names = ["part", "block", "file", "offset", "bytes", "crc32", "n_docs", "n_ids"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found])

    ordered = id_rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    schema = "part long, block long, file string, offset long, bytes long, crc32 long, n_docs long, n_ids long"
    return TokenFiles(stored(ordered.mapInArrow(write, schema)), table)


def _runs(column: pa.Array, kind: np.dtype, limit: int = 1 << 20) -> Iterator[np.ndarray]:
    """All values of a binary column of ids, in parts."""
    held, size = [], 0
    for value in column:
        held.append(value.as_buffer())
        size += len(held[-1])
        if size > limit:
            yield np.frombuffer(b"".join(held), kind)
            held, size = [], 0
    yield np.frombuffer(b"".join(held), kind)


def _blocks(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of whole documents (0 if missing), whether they are missing, numbers of tokens, and all token ids."""
    doc_ids, held, size = [], [], 0
    block = lambda: (
        np.array([x or 0 for x in doc_ids], np.int64), np.array([x is None for x in doc_ids]),
        np.array([len(x) // kind.itemsize for x in held]), np.frombuffer(b"".join(held), kind),
    )
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            doc_ids.append(doc_id)
            held.append(ids.as_py())
            size += len(held[-1]) // kind.itemsize
            if size >= BLOCK_IDS:
                yield block()
                doc_ids, held, size = [], [], 0
    if held:
        yield block()


def read_token_files(files: TokenFiles) -> DataFrame:
    """``doc_id, start, ids`` for each document, decoded from the files in parallel.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.  A block whose checksum differs
    fails the read.
    """
    table = files.checkpoints.sparkSession.sparkContext.broadcast(files.table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as file:
                    data = file.read_at(row["bytes"], row["offset"])
                if zlib.crc32(data) != row["crc32"]:
                    raise ValueError(f"damaged block at {row['offset']} of {row['file']}")
                n = row["n_docs"]
                doc_ids, sizes = np.frombuffer(data, "<i8", n, 4), np.frombuffer(data, "<u4", n, 4 + 8 * n).astype(np.int64)
                missing = np.frombuffer(data, "u1", n, 4 + 12 * n).astype(bool)
                ids = decode_ids(data[4 + 13 * n:], row["n_ids"], table.value).astype("<u4")
                ends = np.cumsum(sizes)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=missing), pa.array(row["start"] + ends - sizes), pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"]
                )

    # Starts: of the parts among each other (one row per task that wrote), then of the blocks in each part.
    before = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.checkpoints.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before("n", Window.orderBy("part")).alias("base"))
    placed = files.checkpoints.withColumn("inner", before("n_ids", Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    blocks = placed.select("file", "offset", "bytes", "crc32", "n_docs", "n_ids", (F.col("base") + F.col("inner")).alias("start"))
    # A number of its own, as the table of blocks is far smaller than what it stands for.
    tasks = 1 + files.checkpoints.count() // BLOCKS_PER_TASK
    return blocks.repartition(tasks, "file", "offset").mapInArrow(read, "doc_id long, start long, ids binary")
