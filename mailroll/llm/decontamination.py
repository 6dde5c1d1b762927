"""Finds passages of benchmark items in whole documents, as a prefix-filtered join.

An item's windows are its runs of ten words.  A document can only contain a
window if it contains the window's rarest shingle, so only that one is looked
up: shingles of up to three words are put in order of how often the documents
have them, each window is keyed by its first, and a document position that
holds the key is a candidate.  The key's place in the window gives the only
possible start; the window has to fit there, and its words are compared.

Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroll.llm.bloom import drop_ids
from mailroll.llm.shared_files import stored

#: Words in a window and in a shingle.
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows looked up at once; more are taken in several passes over the documents.
WINDOWS_PER_PASS = 500_000

#: What separates words: ASCII characters other than letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_words(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """``keep`` and ``words``; A-Z in lower case, other letters as they are."""
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.array_remove(F.split(lowered, _SEPARATORS), "")
    # A one-element explode keeps the split from being repeated for each use of the words.
    return rows.select(*keep, F.explode(F.array(words)).alias("words"))


def _shingles(words: str, size: Column | int) -> Column:
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    every = F.transform(starts, lambda i: F.xxhash64(F.slice(F.col(words), i, size)))
    return F.when(F.size(words) >= size, every)


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows: ``window_id, window, item_ids``; an item of fewer words is one window."""
    items = _with_words(benchmark, "text", "item_id").where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return (
        items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
        .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("window_id", F.sha2(F.concat_ws(" ", "window"), 256))
    )


def _keyed(docs: DataFrame, windows: DataFrame, sizes: list[int], passes: int) -> DataFrame:
    """Each window with its rarest shingle and that shingle's place in it."""
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    placed = stored(windows.select("window_id", "window", F.posexplode(_shingles("window", size)).alias("place", "shingle")))
    wanted = placed.select("shingle").distinct()
    seen = _with_words(docs, "text").select(F.explode(_all_shingles(sizes)).alias("shingle"))
    counts = None
    for part in _parts(wanted, "shingle", passes):
        found = seen.join(F.broadcast(part), "shingle").groupBy("shingle").count()
        counts = found if counts is None else counts.union(found)
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "place")
    return (
        placed.join(counts, "shingle", "left").groupBy("window_id").agg(F.first("window").alias("window"), F.min(order).alias("key"))
        .where("key.count > 0").select("window_id", "window", "key.shingle", "key.place")
    )


def _all_shingles(sizes: list[int]) -> Column:
    lists = [F.coalesce(_shingles("words", n), F.array().cast("array<long>")) for n in sizes]
    return lists[0] if len(lists) == 1 else F.concat(*lists)


def _parts(rows: DataFrame, key: str, n: int) -> list[DataFrame]:
    return [rows] if n == 1 else [rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(n)) == i) for i in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence of a window: ``doc_id, start, length, item_ids``.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` are compared by
    their words: letters and digits, A-Z in lower case.  ``start`` counts
    words from 0.  Null, empty and wordless texts contain nothing and are
    contained in nothing; other columns are ignored.
    """
    windows = stored(_windows(benchmark, window_words))
    shape = windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size")).count().collect()
    if not shape:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("item_ids")).limit(0)
    sizes, passes = sorted(r["size"] for r in shape), 1 + sum(r["count"] for r in shape) // WINDOWS_PER_PASS
    keys = stored(_keyed(docs, windows, sizes, passes))
    found = None
    for part in _parts(keys, "window_id", passes):
        hits = _probe(docs, part, sizes)
        found = hits if found is None else found.union(hits)
    return found.join(windows.select("window_id", "item_ids"), "window_id").select("doc_id", "start", "length", "item_ids")


def _probe(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    hits = None
    for size in sizes:
        own = keys.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size)
        at = _with_words(docs, "text", "doc_id").select("doc_id", "words", F.posexplode(_shingles("words", size)).alias("at", "shingle"))
        start, length = F.col("at") - F.col("place"), F.size("window")
        found = (
            # At most WINDOWS_PER_PASS windows.
            at.join(F.broadcast(own), "shingle")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", start + 1, length) == F.col("window"))
            .select("doc_id", start.alias("start"), length.alias("length"), "window_id")
        )
        hits = found if hits is None else hits.union(found)
    return hits


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for each row of ``docs``: words inside passages, and the sorted items."""
    hits = stored(find_passages(docs, benchmark))
    words = hits.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
    covered = words.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = hits.select("doc_id", F.explode("item_ids").alias("item")).groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    marks = stored(covered.join(items, "doc_id", "left"))
    return (
        _with_words(docs, "text", "doc_id").select("doc_id", F.size("words").cast("long").alias("n_words")).join(marks, "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no window of the benchmark, all columns as they were."""
    return drop_ids(docs, find_passages(docs, benchmark).select("doc_id"))
