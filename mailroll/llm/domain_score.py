"""Scores texts by cross-entropy difference between two word models.

A target model and a background model of the same form (bigrams smoothed with
unigrams) share one vocabulary.  The background is counted over all documents,
the target over those chosen, and the background's counts are scaled to the
target's size so that both models are equally sure of what they have seen.  A
document's score is the mean over its words of the loss under the target minus
that under the background: the lower, the more it reads like the target.

No document is scored by its own words.  All documents are dealt into two
halves by their texts, copies together, and each half is scored with models
counted on the other.

Words and bigrams are counted under their 64-bit hashes, as many as the
documents have.  Each task gathers texts to chunks and sends every distinct
n-gram of a chunk once, with its counts there, to the bucket of its hash.  The
bucket adds the counts up and returns the totals to the chunks that asked, so
an n-gram that all documents hold costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.llm.words import mix, split_words, text_bytes, text_pieces

#: Bytes of text in a chunk, and bytes of text whose n-grams one bucket counts.
CHUNK_TEXT_BYTES = 8 << 20
BUCKET_TEXT_BYTES = 8 << 20
#: Weight of the unigram estimate beside the bigram counts, in words seen.
SMOOTHING = 5.0

#: Stands for the word before a text's first.
_BEGINNING = np.uint64(0x6A09E667F3BCC909)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_ASKED = "bucket int, chunk long, half int, names binary, counts binary, texts binary"
_ANSWERED = "bucket int, chunk long, half int, counts binary, texts binary"
_ASKED_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("chunk", pa.int64()), ("half", pa.int32()), ("names", pa.binary()), ("counts", pa.binary()), ("texts", pa.binary())]
)
#: The half of texts that the models aren't counted on; they are scored with all counts.
_OUTSIDE = 2
_HALF = "pmod(xxhash64(cast(text as string)), 2)"


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, then of the word before each, then of both together; and each text's first word."""
    words = split_words(*text_bytes(texts))
    before = np.concatenate(([_BEGINNING], words.hashes[:-1]))[: len(words.hashes)]
    before[words.first[:-1][words.first[:-1] < len(before)]] = _BEGINNING
    return np.concatenate((words.hashes, before, mix(before * _FACTOR + words.hashes))), words.first


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of about ``CHUNK_TEXT_BYTES`` of text, all of one half."""
    held, sizes = {}, {}
    for batch in batches:
        for piece in text_pieces(batch):
            for half in pc.unique(piece["half"]).to_pylist():
                own = piece.filter(pc.equal(piece["half"], half))
                held.setdefault(half, []).append(own)
                sizes[half] = sizes.get(half, 0) + (pc.sum(pc.binary_length(own["text"])).as_py() or 0)
                if sizes[half] >= CHUNK_TEXT_BYTES:
                    yield pa.concat_batches(held.pop(half))
                    sizes[half] = 0
    yield from map(pa.concat_batches, held.values())


def _flags(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(bool)


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit values by byte planes: the high bytes of counts and of sorted hashes are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return np.int64(len(values)).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_buffer()
    size = int(np.frombuffer(data, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each chunk; rows without a word carry the numbers of words in a half."""
    for chunk in _chunks(batches):
        words = split_words(*text_bytes(chunk["text"]))
        names, sizes = np.unique(words.hashes), np.diff(words.first)
        none = pa.nulls(len(names), pa.int64())
        columns = [[None], [chunk["half"][0].as_py()], [int(sizes.sum())], [int(sizes[_flags(chunk["target"])].sum())]]
        columns = [pa.concat_arrays([pa.array(x, pa.int64()), y]) for x, y in zip(columns, (pa.array(names.view(np.int64)), none, none, none))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "half", "n", "n_target"])


def _ask(buckets: int):
    """Per chunk and bucket the distinct n-grams with their counts; per chunk its texts.

    Four counts each: in the background and in the target, as such and as the word before another.
    """
    width = (1 << 64) // buckets + 1
    edges = np.array([i * width for i in range(1, buckets)], np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for at, chunk in enumerate(_chunks(batches)):
            ngrams, first = _ngrams(chunk["text"])
            names, place = np.unique(ngrams, return_inverse=True)
            counts = []
            for model in ("counted", "target"):
                chosen = np.repeat(_flags(chunk[model]), np.diff(first))
                words, before, pairs = (x[chosen] for x in np.split(place, 3))
                counts += [np.bincount(x, minlength=len(names)) for x in (np.concatenate((words, pairs)), before)]
            cuts = np.concatenate(([0], np.searchsorted(names, edges), [len(names)]))
            # Without a number, a chunk gets no answer.
            half, number = chunk["half"][0].as_py(), part << 32 | at if _flags(chunk["scored"]).any() else None
            for i in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[i], cuts[i + 1])
                row = {"bucket": i, "chunk": number, "half": half, "names": _pack(names[own]), "counts": _pack(np.concatenate([x[own] for x in counts])), "texts": None}
                yield pa.RecordBatch.from_pylist([row], _ASKED_SCHEMA)
            if number is not None:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as stream:
                    stream.write_batch(chunk)
                row = {"bucket": (part + at) % buckets, "chunk": number, "half": half, "names": None, "counts": None, "texts": sink.getvalue().to_pybytes()}
                yield pa.RecordBatch.from_pylist([row], _ASKED_SCHEMA)

    return scan


def _answer(group: pa.Table) -> pa.Table:
    """Of one bucket: the counts that the n-grams each chunk sent have outside its half, in the same order; texts as they are."""
    texts, asked = group.filter(pc.is_valid(group["texts"])), group.filter(pc.is_valid(group["names"]))
    columns = ["bucket", "chunk", "half", "counts", "texts"]
    if not asked.num_rows:
        return texts.select(columns)
    names = [_unpack(x, np.uint64) for x in asked["names"]]
    ends = np.cumsum([len(x) for x in names])
    counts = np.concatenate([_unpack(x, np.int64).reshape(4, -1) for x in asked["counts"]], axis=1)
    known, place = np.unique(np.concatenate(names), return_inverse=True)
    halves = asked["half"].to_pylist()
    half = np.repeat(halves, [len(x) for x in names])
    totals = [np.stack([np.bincount(place[half == i], x[half == i], len(known)).astype(np.int64) for x in counts]) for i in (0, 1)]
    others = {0: totals[1], 1: totals[0], _OUTSIDE: totals[0] + totals[1]}
    answers = [_pack(others[i][:, place[end - len(x): end]].ravel()) for x, end, i in zip(names, ends, halves)]
    asked = asked.set_column(asked.schema.get_field_index("counts"), "counts", pa.array(answers, group.schema.field("counts").type))
    return pa.concat_tables([texts, asked.filter(pc.is_valid(asked["chunk"]))]).select(columns)


@dataclass
class WordModels:
    """The documents that both models are counted on, each half's words in background and target, and how many are distinct."""

    docs: DataFrame
    words: tuple[int, int]
    target_words: tuple[int, int]
    vocabulary: int

    def without(self, half: int) -> tuple[int, int]:
        """Words of background and target outside a half."""
        return tuple(sum(n for i, n in enumerate(sizes) if i != half) for sizes in (self.words, self.target_words))


def _losses(sizes: tuple[int, int], vocabulary: int, model: int, words: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Loss of each word under the background (0) or the target (1), by the counts of its n-grams there."""
    scale = 1 if model else sizes[1] / max(1, sizes[0])
    single = (scale * words + 1) / (sizes[1] + max(1, vocabulary))
    return -np.log((scale * pairs + SMOOTHING * single) / (scale * before + SMOOTHING))


def count_models(docs: DataFrame) -> WordModels:
    """Models of all of ``docs(text, target)``; rows whose ``target`` is true make up the target model."""
    rows = docs.selectExpr("cast(text as string) text", "coalesce(target, false) target", f"{_HALF} half")
    counts = rows.mapInArrow(_count_words, "word long, half long, n long, n_target long").groupBy("word", "half").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    sums = [F.coalesce(F.sum(F.when(F.col("half") == half, F.col(name))), F.lit(0)) for name in ("n", "n_target") for half in (0, 1)]
    *sizes, vocabulary = counts.agg(*sums, F.count("word")).first()
    return WordModels(docs, tuple(sizes[:2]), tuple(sizes[2:]), vocabulary)


def score_domain(docs: DataFrame, models: WordModels) -> DataFrame:
    """``doc_id, n_words, difference`` for each row of ``docs(doc_id, text)``.

    A null text, or one without words, has a difference of 0, and so has every
    text if there is no target document.  If ``docs`` is the very table that
    the models are counted on, its texts are read once for both, and each is
    scored with the counts of the half it isn't in; other texts with all counts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text, target = "cast(text as string) text", "coalesce(target, false) target"
    if docs is models.docs:
        rows = docs.selectExpr("doc_id", text, "true counted", target, "true scored", f"{_HALF} half")
    else:
        counted = models.docs.selectExpr(f"cast(null as {kind}) doc_id", text, "true counted", target, "false scored", f"{_HALF} half")
        rows = counted.union(docs.selectExpr("doc_id", text, "false counted", "false target", "true scored", f"{_OUTSIDE}L half"))
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_TEXT_BYTES
    sizes, vocabulary = [models.without(half) for half in (0, 1, _OUTSIDE)], models.vocabulary

    def score(group: pa.Table) -> pa.Table:
        answers = group.filter(pc.is_valid(group["counts"])).sort_by("bucket")
        chunk = pa.ipc.open_stream(group.filter(pc.is_valid(group["texts"]))["texts"][0].as_buffer()).read_next_batch()
        ngrams, first = _ngrams(chunk["text"])
        n, gap = np.diff(first), np.zeros(1)
        if len(ngrams):
            total = np.concatenate([_unpack(x, np.int64).reshape(4, -1) for x in answers["counts"]], axis=1)
            place = np.unique(ngrams, return_inverse=True)[1]
            own_sizes = sizes[chunk["half"][0].as_py()]
            single, before, pairs = np.split(place, 3)
            background, target = (_losses(own_sizes, vocabulary, i, own[single], as_before[before], own[pairs]) for i, (own, as_before) in enumerate((total[:2], total[2:])))
            gap = np.concatenate((gap, np.cumsum(target - background)))
        mean = (gap[first[1:]] - gap[first[:-1]]) / np.maximum(1, n)
        found = pa.table({"doc_id": chunk["doc_id"], "n_words": pa.array(n, pa.int64()), "difference": pa.array(mean)})
        return found.filter(chunk["scored"])

    answered = rows.mapInArrow(_ask(buckets), _ASKED).groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    return answered.groupBy("chunk").applyInArrow(score, f"doc_id {kind}, n_words long, difference double")
