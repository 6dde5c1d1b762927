"""URL rules as a cascade of Bloom filters that is exact for the whole corpus.

A rule names a host with all its subdomains and how the path starts.  Every
URL has a few keys that a rule could be: its host's endings, each with the
starts of its path as long as the rules' paths.  The first filter holds the
listed keys.  One pass over all URLs finds the corpus's keys that it holds by
mistake; these go into the second filter, the listed keys that this one holds
by mistake into the third, and so on until none is left.  For every key of the
corpus, the first filter without it then tells whether it is listed, and no
table of rules has to be joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mistakes of the first filter that are collected, per listed key; more make it larger and the pass is repeated.
MISTAKES_PER_KEY = 4
#: Keys that a URL is expected to have, for the first filter's size.
KEYS_PER_URL = 8


class BloomFilter:
    """Set of strings that never misses a member."""

    def __init__(self, keys: Iterable[str], error: float, level: int):
        keys = list(keys)
        self.level, self.hashes = level, max(1, round(-math.log2(error)))
        self.size = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        bits = np.zeros(self.size, bool)
        bits[[place for key in keys for place in self._places(key)]] = True
        self.bits = np.packbits(bits, bitorder="little").tobytes()

    def _places(self, key: str) -> Iterator[int]:
        whole = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), seed=self.level)
        low, step = whole & 0xFFFFFFFFFFFFFFFF, (whole >> 64) | 1
        return ((low + i * step) % self.size for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[place >> 3] >> (place & 7) & 1 for place in self._places(key))


@dataclass
class Cascade:
    """Exact for all keys that it was built over; others may count as listed by mistake."""

    levels: list[BloomFilter] = field(default_factory=list)

    @classmethod
    def build(cls, first: BloomFilter, listed: set[str], mistaken: set[str]) -> Cascade:
        levels, held, others = [first], mistaken, listed
        while held:
            levels.append(BloomFilter(held, 0.5, len(levels)))
            held, others = {key for key in others if key in levels[-1]}, held
        return cls(levels)

    def __contains__(self, key: str) -> bool:
        for i, level in enumerate(self.levels):
            if key not in level:
                return i % 2 == 1
        return len(self.levels) % 2 == 1


def host_and_path(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host in lower case and path of a URL column; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def keys_of(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """All rules that would fit, longest first; of equally long ones the longer host first."""
    if not host:
        return []
    labels = host.split(".")
    ends = [".".join(labels[i:]) for i in range(len(labels))]
    fits = [(len(end) + n, len(end), end + path[:n]) for end in ends for n in lengths if n <= len(path)]
    return [key for _, _, key in sorted(fits, reverse=True)]


def judge_urls(pages: DataFrame, rules: dict[str, str], *, url: str = "url", default: str = "allow") -> DataFrame:
    """All rows of ``pages`` as ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps rules such as ``example.com/en/`` (a host, then how the
    path starts) to verdicts.  The longest rule that fits decides; its verdict
    is returned, or ``default`` with a null rule if none fits.  Null URLs and
    URLs without ``://`` have an empty host and path, which no rule fits.
    """
    lengths = tuple(sorted({len(rule) - rule.index("/") for rule in rules}))
    host, path = host_and_path(url)
    places = pages.select(host.alias("host"), path.alias("path"))
    listed = {verdict: {rule for rule, v in rules.items() if v == verdict} for verdict in sorted(set(rules.values()))}
    universe = max(1, pages.count() * KEYS_PER_URL)
    first = {v: BloomFilter(keys, min(0.5, len(keys) / universe), 0) for v, keys in listed.items()}

    def mistakes(filters: dict[str, BloomFilter]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = {key for pair in set(zip(*(batch[c].to_pylist() for c in ("host", "path")))) for key in keys_of(*pair, lengths)}
                found = [(v, key) for v, level in filters.items() for key in keys if key in level and key not in listed[v]]
                yield pa.RecordBatch.from_pylist([{"verdict": v, "key": key} for v, key in found], pa.schema([("verdict", pa.string()), ("key", pa.string())]))

        return places.mapInArrow(run, "verdict string, key string").distinct()

    bound = 1000 + MISTAKES_PER_KEY * len(rules)
    while len(found := mistakes(first).limit(bound + 1).collect()) > bound:
        first = {v: BloomFilter(keys, 2.0 ** -(2 * first[v].hashes), 0) for v, keys in listed.items()}
    cascades = {v: Cascade.build(first[v], keys, {row["key"] for row in found if row["verdict"] == v}) for v, keys in listed.items()}

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for pair in zip(hosts, paths):
            fits = ((key, v) for key in keys_of(*pair, lengths) for v, cascade in cascades.items() if key in cascade)
            out.append(next(fits, (None, default)))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    return rows.withColumn("judged", judged("host", "path")).select("row", "host", "path", "judged.rule", "judged.verdict")
