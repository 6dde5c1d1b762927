"""The training order by source schedules, against targets shared out step by step. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from mailroll.llm import curriculum

POINTS = "source string, points array<struct<time: double, weight: double>>"
DOCS = "doc_id long, text string, source string, size string, use int"


def _docs(spark):
    rng = random.Random(2)
    sizes = {"a": 300, "b": 60, "c": 40, None: 20}
    rows = [(source, "word " * rng.randint(1, 40)) for source, n in sizes.items() for _ in range(n)]
    rows += [("a", None), ("b", " \n\t"), ("unscheduled", "x y z"), ("a", "long " * 900)]
    rows = [(i, text, source, "own column", 7) for i, (source, text) in enumerate(rows)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id", "b", None, None)], DOCS)


def _targets(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Shares by weight, with what is above twice a source's size shared out again until nothing is."""
    full: set[int] = set()
    while True:
        left, open_ = total - sum(2 * sizes[i] for i in full), sum(w for i, w in enumerate(weights) if i not in full)
        targets = [2 * size if i in full else left * weight / open_ for i, (size, weight) in enumerate(zip(sizes, weights))]
        above = {i for i, size in enumerate(sizes) if i not in full and targets[i] > 2 * size}
        if not above:
            return targets
        full |= above


def test_mix_meets_targets_and_follows_the_schedules(spark):
    docs = _docs(spark)
    schedules = spark.createDataFrame(
        [("a", [(0.0, 2.0), (1.0, 0.0)]), ("b", [(0.0, 0.0), (0.5, 0.0), (0.5, 4.0), (1.0, 4.0)]), ("c", [(0.0, 3.0), (1.0, 3.0)]), (None, [(0.0, 1.0), (1.0, 1.0)])], POINTS
    )
    mix = lambda: curriculum.mix_sources(docs, schedules, share=1.2, max_repeats=2, keep=("text",))
    rows = mix().collect()
    assert rows == mix().collect()
    source_rows = [r for r in docs.collect()]
    assert sum(r.use in (None, 1) for r in rows) == len(source_rows)
    names, weights = ["a", "b", "c", None], [1.0, 2.0, 3.0, 1.0]
    sizes = [sum(len((r.text or "").split()) for r in source_rows if r.source == name) for name in names]
    targets = _targets(sizes, weights, 1.2 * (sum(sizes) + 3))
    for name, size, target in zip(names, sizes, targets):
        own = [r for r in rows if r.source == name]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(target)
        assert abs(sum(r.size for r in own if r.use) - target) <= max(r.size for r in own) / 2
    assert all(r.uses <= 2 and (r.uses > 0) == (r.use is not None) == (r.time is not None) for r in rows)
    times = [r.time for r in rows if r.time is not None]
    assert times == sorted(times) and all(r.time is None for r in rows[len(times):])
    # Half of a falling schedule's words are due by 1 - sqrt(1/2); b starts at half-time.
    early = sum(r.size for r in rows if r.source == "a" and r.time is not None and r.time < 1 - 0.5**0.5)
    assert early == pytest.approx(targets[0] / 2, abs=900)
    assert min(r.time for r in rows if r.source == "b" and r.time is not None) >= 0.5
    assert all(r.use is None for r in rows if r.source == "unscheduled" or not (r.text or "").split())


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    assert curriculum.mix_sources(empty, spark.createDataFrame([], POINTS), share=1.5, max_repeats=2).collect() == []
