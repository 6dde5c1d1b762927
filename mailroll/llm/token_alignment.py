"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens, so each is a sparse matrix of
tokens by bytes.  The product of one with the transpose of the other says how
many bytes two tokens share: the overlap links.  Offsets where tokens of both
sides end cut the text into groups; the product of the matrices of tokens by
groups gives the links between all tokens that share a group.  Both products
are computed row by row (Gustavson's method) over compressed rows.

How many documents link two token ids is counted over all documents.  These
counts come back to the documents in parts of bounded size.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailroll.llm.byte_bpe import PATTERN, byte_letters, split_safely
from mailroll.llm.shared_files import stored
from mailroll.llm.words import text_pieces

#: Products of entries that are held at once.
PRODUCTS = 1 << 21
#: Bytes of text, or of stored token ids, that are aligned at once.
PIECE_BYTES = 1 << 20
#: Linked id pairs whose counts are sent to the tasks together; more are sent to steps that follow each other.
PAIRS_PER_STEP = 4_000_000

_ALIGNED = "n_a long, n_b long, n_groups long, n_overlaps long, a_ids binary, b_ids binary, a_ends binary, b_ends binary"


@dataclass
class Csr:
    """A sparse matrix in compressed rows: row ``i`` has ``values[first[i]:first[i + 1]]`` in ``columns`` of the same range."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def runs(cls, ends: np.ndarray) -> Csr:
        """Row ``i`` has a 1 in each column from where row ``i - 1`` ends up to ``ends[i]``."""
        width = int(ends[-1]) if len(ends) else 0
        return cls(np.concatenate(([0], ends)), np.arange(width, dtype=np.int32), np.ones(width, np.int32), width)

    @classmethod
    def counted(cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Csr:
        """Counts how often each row meets each column."""
        cells, values = np.unique(rows * width + columns, return_counts=True)
        rows, columns = np.divmod(cells, width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        first = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Csr(first, self.rows()[order], self.values[order], len(self.first) - 1)

    def __matmul__(self, other: Csr) -> Csr:
        """Row ``i`` of the product adds up the rows of ``other`` that row ``i`` names, in blocks of ``PRODUCTS``."""
        lengths = np.diff(other.first)[self.columns]
        before = np.concatenate(([0], np.cumsum(lengths)))
        at_row = before[self.first]
        rows, cells, values, start = self.rows(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while start < len(rows):
            # Whole rows, one at least.
            row = max(rows[start] + 1, np.searchsorted(at_row, before[start] + PRODUCTS, "right") - 1)
            end = int(self.first[row])
            n = lengths[start:end]
            at = np.arange(int(n.sum())) + np.repeat(other.first[self.columns[start:end]] - (before[start:end] - before[start]), n)
            cell = np.repeat(rows[start:end], n) * other.width + other.columns[at]
            value = np.repeat(self.values[start:end], n) * other.values[at]
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            new = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else cell
            cells.append(cell[new])
            values.append(np.add.reduceat(value[order], new) if len(cell) else cell)
            start = end
        row, columns = np.divmod(np.concatenate(cells), max(1, other.width))
        return Csr(np.searchsorted(row, np.arange(len(self.first))), columns, np.concatenate(values), other.width)


class ByteTokenizer:
    """Byte-level BPE from a tokenizer's JSON file, and the bytes of its tokens."""

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)["model"]
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(letters[x] for x in token): rank for token, rank in model["vocab"].items()}
        merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokens' ids must be in the order of their merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = _by_id(ranks)

    def encode(self, text: str) -> list[int]:
        return [x for part in split_safely(text) for x in self.encoding.encode_ordinary(part)]


class PieceTokenizer:
    """A sentencepiece model, and the bytes of its tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def _by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@functools.lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer, np.ndarray, np.ndarray]:
    a, b = ByteTokenizer(definition), PieceTokenizer(model)
    return a, b, *(np.array([len(token) for token in x.tokens]) for x in (a, b))


def _joined(ids: list[int], tokens: list[bytes]) -> bytes:
    return b"".join([tokens[i] for i in ids])


def _slices(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The values up to each end."""
    return [values[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` its tokens on both sides and the groups they form.

    ``a_ids`` are the ids of a space and the text by the byte-level BPE of
    ``byte_file``, ``b_ids`` those of the text by the sentencepiece model of
    ``piece_file``, which puts the space there itself.  They are little-endian
    unsigned integers of 16 bits, or of 32 if a vocabulary needs them.
    ``a_ends`` and ``b_ends`` have a bit for each token, set where it ends its
    group.  ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups,
    ``n_overlaps`` pairs of tokens that share bytes.  A null or empty text has
    no tokens, nor has one whose tokens do not give back its bytes on both
    sides.  Texts that look like special tokens are ordinary text.
    """
    with open(byte_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, a_bytes, b_bytes = _tokenizers(*files.value)
        kind = "<u2" if max(len(a_bytes), len(b_bytes)) <= 1 << 16 else "<u4"
        binary = lambda arrays: pa.array([x.tobytes() for x in arrays], pa.binary())
        for batch in batches:
            for piece in text_pieces(batch, PIECE_BYTES):
                a_ids, b_ids = [], []
                for text in piece["text"].to_pylist():
                    sides = (a.encode(" " + text), b.encode(text)) if text else ([], [])
                    same = text and all(_joined(ids, x.tokens) == b" " + text.encode() for ids, x in zip(sides, (a, b)))
                    a_ids.append(sides[0] if same else [])
                    b_ids.append(sides[1] if same else [])
                a_docs, b_docs = (np.cumsum([len(x) for x in ids]) for ids in (a_ids, b_ids))
                a_all, b_all = (np.fromiter((i for x in ids for i in x), np.int64, n[-1]) for ids, n in ((a_ids, a_docs), (b_ids, b_docs)))
                a_ends, b_ends = np.cumsum(a_bytes[a_all]), np.cumsum(b_bytes[b_all])
                overlaps = Csr.runs(a_ends) @ Csr.runs(b_ends).transposed()
                cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
                sides = ((a_all, a_ends, a_docs), (b_all, b_ends, b_docs))
                last = [np.isin(ends, cuts, assume_unique=True) for _, ends, _ in sides]
                count = lambda total, docs: pa.array(np.diff(np.concatenate(([0], total))[docs], prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], *(count(np.arange(1, len(ids) + 1), docs) for ids, _, docs in sides), count(np.cumsum(last[0]), a_docs),
                     count(overlaps.first[1:], a_docs), *(binary(_slices(ids.astype(kind), docs)) for ids, _, docs in sides),
                     *(binary(map(np.packbits, _slices(bits, docs))) for bits, (_, _, docs) in zip(last, sides))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "a_ids", "b_ids", "a_ends", "b_ends"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(run, f"doc_id {kind}, {_ALIGNED}")


@functools.lru_cache(maxsize=4)
def _marked(bits: int) -> np.ndarray:
    """All ids of so many bits as text, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(1 << bits)] for mark in ",|;"], object)


@dataclass
class _Aligned:
    """Some documents' tokens on both sides, and of each token its group."""

    rows: pa.RecordBatch

    def __post_init__(self):
        self.n_a, self.n_b = self.rows["n_a"].to_numpy(), self.rows["n_b"].to_numpy()
        (self.a, self.a_groups), (self.b, self.b_groups) = self._side("a", self.n_a), self._side("b", self.n_b)
        self.docs = np.repeat(np.arange(self.rows.num_rows), self.n_a)

    def _side(self, side: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = b"".join(self.rows[f"{side}_ids"].to_pylist())
        bits = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(self.rows[f"{side}_ends"], sizes)]
        last = np.concatenate(bits).astype(np.int64)
        return np.frombuffer(ids, f"<u{len(ids) // max(1, len(last)) or 2}").astype(np.int64), np.cumsum(last) - last

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked id pairs of each document (``a << 32 | b``), how often they occur there, and the document."""
        if not len(self.a):
            return (np.zeros(0, np.int64),) * 3
        n_groups = int(self.a_groups[-1]) + 1
        names, place = np.unique(self.docs << 32 | self.a, return_inverse=True)
        found = Csr.counted(place, self.a_groups, len(names), n_groups) @ Csr.counted(self.b_groups, self.b, n_groups, int(self.b.max()) + 1)
        name = names[found.rows()]
        return (name & 0xFFFFFFFF) << 32 | found.columns, found.values, name >> 32

    def groups_text(self) -> list[str]:
        """The ids of each document by groups, such as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(self.a) + len(self.b), object)
        for side, ids, groups, others in (
            (0, self.a, self.a_groups, np.searchsorted(self.b_groups, self.a_groups)),
            (1, self.b, self.b_groups, np.searchsorted(self.a_groups, self.b_groups, "right")),
        ):
            last = np.concatenate((groups[1:] != groups[:-1], [True])) if len(groups) else np.zeros(0, bool)
            out[np.arange(len(ids)) + others] = _marked(int(ids.max(initial=0)).bit_length())[last * (1 + side), ids]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(out[a:b])[:-1] for a, b in zip([0, *ends], ends)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Aligned]:
    for batch in batches:
        for piece in text_pieces(batch, PIECE_BYTES // 2, "a_ids"):
            yield _Aligned(piece)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best`` of the id pairs that the documents of :func:`align_tokens` link.

    ``pair`` is ``a << 32 | b``; ``best`` tells whether no other partner of
    ``a`` is linked in more documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []

        def merged():
            pairs, counts = (np.concatenate(x) for x in zip(known, *held))
            names, place = np.unique(pairs, return_inverse=True)
            return names, np.bincount(place, counts, len(names)).astype(np.int64)

        for piece in _pieces(batches):
            held.append(np.unique(piece.links()[0], return_counts=True))
            if len(held) == 16:
                known, held = merged(), []
                if len(known[0]) > PAIRS_PER_STEP:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in known], names=["pair", "n"])
                    known = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["pair", "n"])

    counts = aligned.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    # An id has no more partners than the other vocabulary has ids.
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == most).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what the counts of all documents say about each document's links.

    Last columns: ``n_links``, pairs of tokens that share a group; ``n_best``,
    those whose id pair is the best of its first id; ``count_sum``, the summed
    counts of their id pairs; ``groups``, the ids as text, by groups.
    ``aligned`` is read twice, so it should be a stored table.
    """
    spark, counts = aligned.sparkSession, stored(count_links(aligned))
    steps = 1 + counts.count() // PAIRS_PER_STEP
    rated = aligned.selectExpr("*", "0L n_links", "0L n_best", "0L count_sum", "'' groups")

    def add(part, with_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n_docs, best = part.value
            for piece in _pieces(batches):
                pair, n, doc = piece.links()
                at = np.searchsorted(pairs, pair)
                n = np.where(pairs[at] == pair, n, 0)
                first = np.searchsorted(doc, np.arange(piece.rows.num_rows + 1))
                columns = dict(zip(piece.rows.schema.names, piece.rows.columns))
                for name, values in {"n_links": n, "n_best": n * best[at], "count_sum": n * n_docs[at]}.items():
                    columns[name] = pc.add(columns[name], pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[first])))
                if with_text:
                    columns["groups"] = pa.array(piece.groups_text(), pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        return run

    for step in range(steps):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(steps)) == step).orderBy("pair").toArrow()
        # The last entry is greater than any pair, so that every pair has a place.
        ends = {"pair": np.iinfo(np.int64).max, "n_docs": 0, "best": False}
        part = spark.sparkContext.broadcast(tuple(np.append(own[name].to_numpy(), end) for name, end in ends.items()))
        rated = rated.mapInArrow(add(part, step == steps - 1), rated.schema)
    return rated
