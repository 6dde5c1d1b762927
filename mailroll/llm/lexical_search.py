"""Ranked lexical search with hashed max-sketches.

A term's impact on a document is the part of its score that does not depend on
the query.  Each document's impacts are folded into a sketch: every term writes
its impact to a few hashed places, and each place keeps the greatest.  The
least value at a term's places is never below its impact, so the sum over a
query's terms, weighted by their rarity, bounds the score from above.

A search looks all items up in all sketches.  The documents with the highest
bounds are scored exactly from their texts first; their scores give each item a
threshold, and only documents whose bounds reach it are scored after them.  The
ranking is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailroll.llm.bloom import keep_ids
from mailroll.llm.shared_files import stored
from mailroll.llm.words import split_words, text_bytes, text_pieces

#: Places each term writes to, and at least so many places in a sketch for each distinct term.
HASHES = 4
PLACES_PER_TERM = 16
#: An impact is at most a million; sketches hold it in steps of this size, rounded up to one byte.
IMPACT_STEP = 3922
#: Documents with the highest bounds that are scored first, for each one wanted.
FIRST_PER_RANK = 4
#: Query terms looked up together; more are taken in several passes over the sketches.
TERMS_PER_PASS = 300_000
#: Bounds that a task holds at once.
HELD_BOUNDS = 1 << 21

#: What separates terms: ASCII characters other than letters and digits.
SEPARATORS = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _counted_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Of each text: its distinct terms' hashes in order, how often each occurs, and the number of all."""
    words = split_words(*text_bytes(texts), SEPARATORS)
    for start, end in zip(words.first[:-1], words.first[1:]):
        yield *np.unique(words.hashes[start:end], return_counts=True), int(end - start)


def _places(terms: np.ndarray, size: int) -> np.ndarray:
    """The places of each term in a sketch whose size is a power of two, a row for each hash."""
    step = (terms >> np.uint64(32)) | np.uint64(1)
    return ((terms + np.arange(HASHES, dtype=np.uint64)[:, None] * step) & np.uint64(size - 1)).astype(np.int64)


@dataclass
class SearchIndex:
    """Sketches of all documents, in how many documents each term occurs, and the numbers of documents and terms."""

    docs: DataFrame  # doc_id, text
    sketches: DataFrame  # doc_id, size, sketch
    terms: DataFrame  # term, df
    n_docs: int
    n_terms: int


def _impacts(counts: np.ndarray, length: int, n_docs: int, n_terms: int) -> np.ndarray:
    """What ``counts`` occurrences of a term add to the score of a document of ``length`` terms, before the term's weight."""
    norm = 50 + 50 * length * n_docs // n_terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def build_index(docs: DataFrame) -> SearchIndex:
    """An index of ``docs(doc_id, text)``.

    Terms are runs of letters and digits, A-Z in lower case.  Null, empty and
    wordless texts have none and count as no document.  A row without an id
    counts in the statistics but can't be found.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 8 << 20):
                found = list(_counted_terms(piece["text"]))
                terms, df = np.unique(np.concatenate([x[0] for x in found]), return_counts=True)
                lengths = [x[2] for x in found]
                # The row without a term carries the numbers of documents and terms.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array(np.concatenate(([np.count_nonzero(lengths)], df))),
                     pa.array(np.concatenate(([sum(lengths)], np.zeros_like(df))))],
                    names=["term", "df", "n"],
                )

    terms = stored(docs.select("text").mapInArrow(count, "term long, df long, n long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("n").alias("n")))
    n_docs, n_terms = terms.where("term is null").agg(F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                sizes, sketches = [], []
                for own, counts, length in _counted_terms(piece["text"]):
                    size = 1 << int(PLACES_PER_TERM * len(own) - 1).bit_length() if length else 0
                    values = np.zeros(size, np.uint8)
                    if length:
                        steps = -(-_impacts(counts, length, n_docs, n_terms) // IMPACT_STEP)
                        for places in _places(own, size):
                            np.maximum.at(values, places, steps.astype(np.uint8))
                    sizes.append(size)
                    sketches.append(pa.compress(values, codec="zstd", asbytes=True))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], names=["doc_id", "size", "sketch"])

    sketches = docs.where("doc_id is not null").mapInArrow(sketch, "doc_id long, size long, sketch binary").where("size > 0")
    return SearchIndex(docs, stored(sketches), terms.where("term is not null").select("term", "df"), n_docs, n_terms)


@dataclass
class _Queries:
    """Items looked up together: all their terms, and of each item its terms' numbers and weights."""

    terms: np.ndarray
    place: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, items: list) -> _Queries:
        terms, place = np.unique(np.array([t for item in items for t in item["terms"]], np.int64).view(np.uint64), return_inverse=True)
        return cls(terms, place, np.array([w for item in items for w in item["weights"]], np.int64), np.cumsum([0] + [len(item["terms"]) for item in items[:-1]]))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Of each item the weighted sum of its terms' values."""
        return np.add.reduceat(values[self.place] * self.weights, self.first)

    def bounds(self, rows: pa.RecordBatch) -> np.ndarray:
        """Upper bounds of the items' scores, a row for each sketch."""
        out = np.empty((rows.num_rows, len(self.first)), np.int64)
        places: dict[int, np.ndarray] = {}
        for i, (size, sketch) in enumerate(zip(rows["size"].to_pylist(), rows["sketch"])):
            if size not in places:
                places[size] = _places(self.terms, size)
            values = np.frombuffer(pa.decompress(sketch.as_buffer(), size, codec="zstd"), np.uint8)
            out[i] = self.sums(values[places[size]].min(axis=0).astype(np.int64)) * IMPACT_STEP
        return out


def _best(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each ``query``: of parts of them first, so that no task sorts all of a query's rows."""
    ranked = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= n)
    parts = ranked(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), "query", "part")
    return ranked(parts.drop("part", "rank"), "query")


def search(index: SearchIndex, items: DataFrame, *, n: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``n`` highest-scoring documents of each item of ``items(item_id, text)``.

    Only scores above 0 count; of equal scores the smallest ``doc_id`` comes
    first.  Rows with the same ``item_id``, null included, are one item with
    the terms of all.  An item without terms finds nothing.
    """
    asked = stored(_item_terms(items))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    # Terms that no document has add nothing.
    weighted = asked.join(index.terms, "term").select("item_id", "term", weight)
    queries = stored(weighted.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    passes = 1 + (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS
    found = None
    for i in range(passes):
        # About TERMS_PER_PASS terms.
        block = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if block:
            names = index.docs.sparkSession.createDataFrame([(j, item["item_id"]) for j, item in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
            ranked = _search_block(index, _Queries.of(block), n).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
            found = ranked if found is None else found.union(ranked)
    return found if found is not None else items.selectExpr("item_id", "0 rank", "0L doc_id", "0L score").limit(0)


def _item_terms(items: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                terms = [x[0] for x in _counted_terms(piece["text"])]
                owner = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
                yield pa.RecordBatch.from_arrays([piece["item_id"].take(pa.array(owner)), pa.array(np.concatenate(terms).view(np.int64))], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.selectExpr("item_id", "cast(text as string) text").mapInArrow(split, f"item_id {kind}, term long").distinct()


def _search_block(index: SearchIndex, queries: _Queries, n: int) -> DataFrame:
    spark = index.docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    n_first = n * FIRST_PER_RANK

    def pairs(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())], names=["query", "doc_id", "score"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, HELD_BOUNDS // len(shared.value.first))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                yield rows["doc_id"].to_numpy(), shared.value.bounds(rows)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each item the documents of this task with the highest bounds."""
        ids = bounds = None
        for doc_id, own in looked_up(batches):
            own_ids = np.broadcast_to(doc_id[:, None], own.shape)
            ids, bounds = (own_ids, own) if ids is None else (np.concatenate((ids, own_ids)), np.concatenate((bounds, own)))
            if len(ids) > n_first:
                top = np.argpartition(bounds, -n_first, axis=0)[-n_first:]
                ids, bounds = np.take_along_axis(ids, top, 0), np.take_along_axis(bounds, top, 0)
        if ids is not None:
            row, query = np.nonzero(bounds)
            yield pairs(query, ids[row, query], bounds[row, query])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact scores of whole texts for all items."""
        asked = shared.value
        for batch in batches:
            for piece in text_pieces(batch):
                for doc_id, (terms, counts, length) in zip(piece["doc_id"].to_pylist(), _counted_terms(piece["text"])):
                    if length:
                        at = np.minimum(np.searchsorted(terms, asked.terms), len(terms) - 1)
                        scores = asked.sums(np.where(terms[at] == asked.terms, _impacts(counts, length, index_docs, index_terms)[at], 0))
                        query = np.flatnonzero(scores)
                        yield pairs(query, np.full(len(query), doc_id), scores[query])

    index_docs, index_terms = index.n_docs, index.n_terms
    schema, descending = "query int, doc_id long, score long", [F.desc("score"), F.asc("doc_id")]
    scored = lambda ids: stored(_best(keep_ids(index.docs, ids).mapInArrow(score, schema), descending, n).drop("rank"))

    first = stored(_best(index.sketches.mapInArrow(highest, schema), descending, n_first).select("doc_id").distinct())
    best = scored(first)
    # An item with fewer results than wanted has no threshold but 1.
    limits = np.ones(len(queries.first), np.int64)
    for row in best.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= n).collect():  # one row per item
        limits[row["query"]] = row["least"]

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, bounds in looked_up(batches):
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[(bounds >= limits).any(axis=1)])], names=["doc_id"])

    rest = index.sketches.mapInArrow(reaching, "doc_id long").join(first, "doc_id", "left_anti")
    return _best(best.union(scored(rest)), descending, n)
