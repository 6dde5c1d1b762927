"""Ranked search against scores of every document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from mailroll.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts: dict, items: dict, n: int) -> set[tuple]:
    docs = {i: Counter(_terms(text)) for i, text in texts.items() if _terms(text)}
    total, holders = sum(map(Counter.total, docs.values())), Counter(t for own in docs.values() for t in own)
    out = set()
    for item, terms in items.items():
        scores = []
        for i, own in docs.items():
            m = 50 + 50 * own.total() * len(docs) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms if t in own), i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:n], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "naïve"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = dict(enumerate([text(rng.randint(1, 80)) for _ in range(400)] + ["W1, w2; W250!"] * 30 + [None, "", "?!", text(5000), "only here"]))
    items = [(i, text(12)) for i in range(12)] + [(3, "w250 w251"), (None, "Only"), (20, None), (21, ""), (22, "nowhere"), (23, "w250")]
    docs = spark.createDataFrame([(i, x, i) for i, x in texts.items()], "doc_id long, text string, size long").repartition(4)
    wanted: dict = {}
    for item, own in items:
        wanted.setdefault(item, set()).update(_terms(own))
    index = lexical_search.build_index(docs)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for terms in (300_000, 30):  # one pass, and several
        monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms)
        found = lexical_search.search(index, asked, n=7)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == _expected(texts, wanted, 7)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.where("false")), items).collect() == []
    assert lexical_search.search(lexical_search.build_index(docs.where("doc_id = 1")), items).collect() == []
    assert lexical_search.search(lexical_search.build_index(docs), items.where("false")).collect() == []
