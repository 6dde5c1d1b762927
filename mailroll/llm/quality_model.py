"""Quality classifier that learns from document labels which passages matter.

A document is a bag of passages of 64 words.  Every passage is encoded from
how its letters, digits, marks and breaks follow each other and how its words
repeat.  Gated attention weighs the encodings, and the weighted passage
representation is scored (attention-based multiple-instance learning).  The
weights are learned on the driver from a bounded sample of labelled
documents; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroll.llm.words import split_words, text_bytes, text_pieces

PASSAGE_WORDS = 64

#: Labelled documents that the weights are learned from, at most; chosen by a hash of their ids.
MAX_TRAINING_DOCS = 8_000

#: Byte classes: lower case, upper case, digit, blank, line break, sentence mark,
#: exclamation or question mark, symbol, table or code mark, other mark, non-ASCII, control.
_CLASS = np.full(256, 11)
for _i, _marks in enumerate([
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!?",
    b"*&%$#@^~", b"|<>{}[]_\\/=+", b"'\"()-`", bytes(range(128, 256)),
]):
    _CLASS[list(_marks)] = _i
_CLASSES = 12
_LAGS = (1, 2, 3, 4)
N_FEATURES = _CLASSES * _CLASSES + len(_LAGS) + 2


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and each text's first passage; a text without words has one of zeros."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(passages)))
    inner = np.arange(int(first[-1])) - np.repeat(first[:-1], passages)
    begin = np.repeat(words.first[:-1], passages) + inner * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, np.repeat(words.first[1:], passages))
    n = end - begin
    out = np.zeros((len(begin), N_FEATURES), np.float32)
    full = np.flatnonzero(n)
    if not len(full):
        return out, first
    # Bytes from a passage's first word to its last, counted by the classes of neighbours.
    low, high = words.starts[begin[full]], words.ends[end[full] - 1]
    kinds = _CLASS[data].astype(np.int16)
    pairs = kinds[:-1] * _CLASSES + kinds[1:]
    width = _CLASSES * _CLASSES
    for at in range(0, len(full), 4096):
        rows = full[at: at + 4096]
        sizes = np.maximum(0, high[at: at + 4096] - low[at: at + 4096] - 1)
        place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - low[at: at + 4096], sizes)
        found = np.bincount(np.repeat(np.arange(len(rows)) * width, sizes) + pairs[place], minlength=len(rows) * width)
        out[rows, :width] = found.reshape(-1, width) / np.maximum(1, sizes)[:, None]
    for i, lag in enumerate(_LAGS):
        same = np.zeros(len(words.hashes) + 1, np.int64)
        same[lag + 1:] = np.cumsum(words.hashes[lag:] == words.hashes[:-lag])
        start = np.minimum(begin[full] + lag, end[full])
        out[full, width + i] = (same[end[full]] - same[start]) / n[full]
    out[full, -2] = (high - low) / n[full] / 10
    out[full, -1] = np.log1p(n[full])
    return out, first


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, rows = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encode"] + w["encode0"])
        u = np.tanh(h @ w["attend"] + w["attend0"])
        g = 1 / (1 + np.exp(-(h @ w["gate"] + w["gate0"])))
        e = (u * g) @ w["focus"]
        a = np.exp(e - np.maximum.reduceat(e, first[:-1])[rows])
        a /= np.add.reduceat(a, first[:-1])[rows]
        m = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"rows": rows, "h": h, "u": u, "g": g, "a": a, "m": m, "score": 1 / (1 + np.exp(-np.clip(m @ w["score"] + w["score0"], -30, 30)))}

    def score(self, texts: pa.Array) -> np.ndarray:
        x, first = encode_passages(texts)
        return self.forward((x - self.mean) / self.scale, first)["score"] if len(first) > 1 else np.zeros(0)


def _gradient(model: QualityModel, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    w, f = model.weights, model.forward(x, first)
    rows, h, u, g, a = (f[k] for k in ("rows", "h", "u", "g", "a"))
    ds = (f["score"] - y) / len(y)
    dm = (ds[:, None] * w["score"])[rows]
    da = (h * dm).sum(1)
    de = a * (da - np.add.reduceat(a * da, first[:-1])[rows])
    du, dg = de[:, None] * w["focus"] * g * (1 - u * u), de[:, None] * w["focus"] * u * g * (1 - g)
    dz = (a[:, None] * dm + du @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
    return {
        "encode": x.T @ dz, "encode0": dz.sum(0), "attend": h.T @ du, "attend0": du.sum(0), "gate": h.T @ dg, "gate0": dg.sum(0),
        "focus": (u * g).T @ de, "score": f["m"].T @ ds, "score0": ds.sum(),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, *, hidden: int = 32, epochs: int = 30, batch: int = 64, seed: int = 7) -> QualityModel:
    """Learns from one feature matrix per document and its label (Adam, fixed seed)."""
    random = np.random.default_rng(seed)
    every = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    mean, scale = every.mean(0), every.std(0) + 1e-3
    shapes = {"encode": (N_FEATURES, hidden), "encode0": hidden, "attend": (hidden, 16), "attend0": 16, "gate": (hidden, 16), "gate0": 16, "focus": 16, "score": hidden}
    model = QualityModel(mean, scale, {k: random.normal(0, 0.1, s) for k, s in shapes.items()} | {"score0": np.float64(0)})
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    model.weights["score0"] = np.log(share / (1 - share))
    bags = [(x - mean) / scale for x in bags]
    state, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}, 0
    for epoch in range(epochs):
        order, rate = random.permutation(len(bags)), 0.004 * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            some, step = order[at: at + batch], step + 1
            first = np.concatenate(([0], np.cumsum([len(bags[i]) for i in some])))
            for k, d in _gradient(model, np.concatenate([bags[i] for i in some]), first, labels[some]).items():
                m, v = state[k]
                state[k] = m, v = 0.9 * m + 0.1 * d, 0.999 * v + 0.001 * d * d
                model.weights[k] = model.weights[k] - rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + 1e-3 * model.weights[k])
    return model


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a fifth, by the CRC-32 of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, *, max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Learns from ``labels(doc_id, quality)`` of documents in ``docs(doc_id, text)``, at most ``max_docs``.

    Rows with a null id or label and held-out ids are left aside.  Without
    any labelled document every text scores the same.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality is not null").where(~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                x, first = encode_passages(piece["text"])
                bags = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["quality"], pa.array(bags, pa.binary())], names=["doc_id", "quality", "bag"])

    # At most max_docs ids.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen.withColumn("doc_id", F.col("doc_id").cast("long"))), "doc_id")
    rows = texts.select("doc_id", "text", "quality").mapInArrow(features, "doc_id long, quality int, bag binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, N_FEATURES) for x in rows["bag"]]
    return fit(bags, rows["quality"].to_numpy().astype(float))


def scorer(model: QualityModel):
    """A function of a text column that gives its scores, for conditions on tables whose other columns needn't travel."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        pieces = text_pieces(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(model.score(piece["text"]) for piece in pieces)]))

    return quality


def score(docs: DataFrame, model: QualityModel, *, keep: list[str] | None = None) -> DataFrame:
    """``keep``, or all columns of ``docs``, and ``score`` from 0 to 1: how likely the text is of quality.

    Only ``text`` is looked at; a null text scores as an empty one.  A column
    of ``docs`` that is named ``score`` is replaced.
    """
    names = [name for name in keep or docs.columns if name != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                yield pa.RecordBatch.from_arrays([piece["row"], pa.array(model.score(piece["text"]), pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(*names).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
