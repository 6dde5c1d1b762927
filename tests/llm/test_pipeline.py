"""The stages that prepare documents for training, each and together. All texts and labels are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline

WORDS = "river stone market evening letter garden window bridge winter harvest captain silver morning village music paper".split()


def _good(rng: random.Random, n: int = 120) -> str:
    return " ".join(" ".join(rng.choices(WORDS, k=8)).capitalize() + "." for _ in range(n // 8))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(5)
    passage = " ".join(f"benchmark{i}" for i in range(12))
    texts = {i: _good(rng) for i in range(60)}
    texts |= {i: "$$$ ### " * 60 + str(i) for i in range(60, 120)}
    texts |= {200: texts[0], 201: texts[0], 202: texts[1] + " ending", 203: _good(rng) + " " + passage + " " + _good(rng)}
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "made up", i) for i, text in texts.items()] + [(204, None, None, None)], "doc_id long, text string, score string, n_hit long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_columns_and_drop_what_they_name(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema == docs.schema
        kept.append({r.doc_id for r in found.select("doc_id").collect()})
    quality, exact, near, clean = kept
    assert quality - {204} == {*range(60), 200, 201, 202, 203}
    assert {0, 200, 201} & exact == {201} and len(exact) == 123
    assert {0, 200, 201} & near == {0} and {1, 202} & near == {1}
    assert clean == {r.doc_id for r in docs.collect()} - {203}


def test_run_returns_the_tokens_of_what_all_stages_keep(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) - {204} == {*range(1, 60), 201}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(row.text_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() and len(row.ids) == 4 * row.n_tokens for i, row in rows.items())
