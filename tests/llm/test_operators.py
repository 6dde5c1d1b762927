"""Operators on training data against brute-force versions and round trips, odd rows included.

All texts, pages and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailroll.llm import (
    bloom, byte_bpe, components, decontamination, domain_score, exact_copies, jaccard_join, licence_scan, quality_model, token_files, url_filter, web_archive,
)

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, row string, digest int"


def _texts() -> list[str | None]:
    """Texts with exact and near copies, a common passage, and nulls, blanks, short and very long ones."""
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(40)]
    common = " ".join(WORDS[:30])
    near = []
    for text in base[:12]:
        words = text.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    odd = [None, None, "", " \n", "one", "ONE", "one two three four", "É é", common, common + " x", " ".join(WORDS * 60)]
    return base + near + base[:6] + base[:1] * 20 + [f"{common} {text}" for text in base[12:20]] + odd


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "r", i) for i, text in enumerate(_texts())], DOCS).repartition(3).cache()


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs):
    texts = _texts()
    for row in exact_copies.mark_copies(docs).collect():
        same = [i for i, t in enumerate(texts) if (t or "") == (texts[row.doc_id] or "")]
        digest = hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        assert tuple(row) == (row.doc_id, max(same), len(same), row.doc_id == max(same), digest)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({max(i for i, t in enumerate(texts) if (t or "") == (u or "")) for u in texts})


def test_exact_copies_of_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")], "doc_id long, text string")
    assert sorted(r.text for r in exact_copies.drop_copies(docs).collect()) == ["a", "b", "c"]
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_different_texts_are_not_taken_for_possible_copies(spark):
    # Their 64-bit hashes begin with the same 40 bits.
    docs = spark.createDataFrame([(1, "text 2652089"), (2, "text 3900344"), (3, "c")], "doc_id long, text string")
    assert exact_copies._possibly_repeated(docs).where("maybe").count() == 0


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_match_all_pairs(docs):
    sets = [_shingles(text) for text in _texts()]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_texts_that_share_a_passage_link_only_when_similar(spark):
    # Made-up texts: a passage of 120 words in each, followed by 10 to 130 words of their own or of the text before.
    passage = [f"p{i}" for i in range(120)]
    rows = [(i, " ".join(passage + [f"w{i // 2 * 2}_{k}" if k > 5 * (i % 7) else f"w{i}_{k}" for k in range(10 + 2 * i)])) for i in range(60)]
    sets = {i: {tuple(words[k:k + 5]) for k in range(len(words) - 4)} for i, words in ((i, text.split()) for i, text in rows)}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert 1 < len(set(component.values())) < len(component)


def test_texts_do_not_meet_on_a_passage_that_many_hold(spark):
    # Made-up sets: 30 with the same 40 tokens and 60 of their own each, in the order of their hashes.
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(-(1 << 63), 1 << 63, n)
    passage = draw(40)
    sets = [np.sort(np.concatenate((passage, draw(60))).view(np.uint64)).view(np.int64).tolist() for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(sets)), "id long, tokens array<long>")
    order = jaccard_join._second_order(jaccard_join._common_cells(rows), 75)
    fronts = {r.id: r.front for r in rows.mapInArrow(order, "id long, front array<long>").collect()}
    assert {len(front) for front in fronts.values()} == {26} and all(set(front) <= set(sets[i]) for i, front in fronts.items())
    assert not {token for front in fronts.values() for token in front} & set(passage.tolist())


def test_similar_texts_with_negative_ids(spark, docs):
    key = lambda rows: {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()}
    moved = docs.select((F.col("doc_id") - 1000).alias("doc_id"), "text").repartition(7, "doc_id")
    expected = {i - 1000: (n, component - 1000) for i, (n, component) in key(jaccard_join.near_duplicate_classes(docs)).items()}
    assert key(jaccard_join.near_duplicate_classes(moved)) == expected


def test_shared_tokens_are_added_up_in_small_even_parts(docs, monkeypatch):
    assert jaccard_join.COUNTED_DOCS <= 10_000
    kinds = {"tokens": "binary", "owners": "binary", "bucket": "int32"}
    names = ["bucket", "tokens", "owners", "doc_id", "n_shingles", "set_a", "set_b", "shared"]
    schema = jaccard_join.pa.schema([(name, kinds.get(name, "int64")) for name in names])
    group = jaccard_join.pa.Table.from_pylist([{"bucket": 0, "doc_id": 64 * i, "n_shingles": 1} for i in range(800)], schema)
    assert min(np.bincount(jaccard_join._count_shared(8)(group)["part"].to_numpy(), minlength=8)) > 50
    whole = sorted(jaccard_join.near_duplicate_classes(docs).collect())
    monkeypatch.setattr(jaccard_join, "COUNTED_DOCS", 9)
    assert sorted(jaccard_join.near_duplicate_classes(docs).collect()) == whole


def test_similar_texts_of_an_empty_table(docs):
    assert jaccard_join.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(160, 100), (200, 200)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 161)}}


def test_bloom_filter_keeps_and_drops_exactly(docs, spark):
    ids = spark.createDataFrame([(i,) for i in range(0, 60, 7)], "doc_id long")
    kept, left = (sorted(r.doc_id for r in f(docs, ids).collect()) for f in (bloom.keep_ids, bloom.drop_ids))
    assert kept == list(range(0, 60, 7)) and sorted(kept + left) == list(range(len(_texts())))


def test_ids_are_marked_exactly(docs, spark, monkeypatch):
    ids = spark.createDataFrame([(i,) for i in [0, 1, 50, 50, None, 40_000]], "doc_id long")
    for size in (bloom.MAX_BYTES, 0):
        monkeypatch.setattr(bloom, "MAX_BYTES", size)
        marked = bloom.mark_ids(docs, ids, "chosen").where("chosen")
        assert sorted(r.doc_id for r in marked.collect()) == [0, 1, 50]


def test_benchmark_passages(spark, docs):
    texts = _texts()
    items = [("a", " ".join(texts[3].split()[:14])), ("b", WORDS[0].upper() + ", " + "; ".join(WORDS[1:25])), ("c", "one"), ("d", None), ("e", "?"), ("c", "É")]
    windows: dict[tuple, set] = {}
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i: i + 10]), set()).add(item)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, held = words_of(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at: at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= names
        expected[i] = (len(words), len(hit), sorted(held))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, benchmark).collect()}
    assert found == expected
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, x in expected.items() if not x[1]]
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_byte_bpe_in_parts_equals_the_library_on_whole_texts(docs):
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        encoder = byte_bpe._encoding(file.read())
    text = "It's  a\n\n test \t of 12 ünits<|endoftext|> " * 9
    assert [x for part in byte_bpe.split_safely(text, 20) for x in encoder.encode_ordinary(part)] == encoder.encode_ordinary(text)
    texts = _texts()
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks_file), ranks_file).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encode_ordinary(texts[row.doc_id] or "")


def test_token_files_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, path, end_id=1)
    rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[i].start, np.frombuffer(rows[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_token_files_hold_documents_without_an_id(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(0, "a b"), (None, "c d e"), (-5, "f"), (None, None)], "doc_id long, text string")
    rows = token_files.read_token_files(token_files.write_token_files(docs, path, end_id=1)).orderBy("start").collect()
    assert [(r.doc_id, len(r.ids) // 4) for r in rows] == [(None, 1), (None, 4), (-5, 2), (0, 3)]


def test_words_are_tokenized_as_whole_texts_are():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "Don't STOP!!! a.b,c İstanbul e\u0301t\u00e9 12ab x\u00a0y\tz <|endoftext|> <b>don&#39;t</b> ''s 'S it'Re \x1c q\u2028r [x] ~~~ "
    plain = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_files.WordTokenizer(definition).encode(text, b""), "<u2").tolist() == plain


@pytest.mark.parametrize("size", [0, 1, 127, 5000])
def test_rans_blocks(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 50_000
    table = token_files.Frequencies.of(np.bincount(ids, minlength=50_000))
    assert (token_files.decode_ids(token_files.encode_ids(ids, table), size, table) == ids).all()


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {
        "http://Example.COM/en/1?x": ("example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://a.net/es/#t": ("net/es/", "block"), "https://a.net/es": (None, "allow"), "x://com": (None, "allow"),
        "xcom/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://notexample.com/en/": ("com/", "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls] + [(f"http://h{i}.org/{i}", "") for i in range(500)], "url string, rule string")
    judged = {r.row.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert {u: judged[u] for u in urls} == urls and sum(rule is None for rule, _ in judged.values()) == 505


def test_cascade_is_exact_for_its_universe():
    listed, others = {f"in{i}" for i in range(300)}, {f"out{i}" for i in range(5000)}
    first = url_filter.BloomFilter(listed, 0.3, 0)
    cascade = url_filter.Cascade.build(first, listed, {key for key in others if key in first})
    assert all(key in cascade for key in listed) and not any(key in cascade for key in others)


def test_web_archive(spark):
    page = "<p>é\r\n\r\n</p>" * 200
    rows = [(1, "http://b.example.com/x", page), (2, None, page), (3, "http://a.example.com/\ny", "short"), (4, "", None), (5, "http://c.example.com", "short")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), date="2026-01-01T00:00:00Z")
    found = {r.page_id: r for r in archive.records().collect()}
    for page_id, _, html in rows:
        data, record = (html or "").encode(), found[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert page_id == 1 or bytes(record.payload) == data
    assert [r["page_id"] for r in archive.lookup(["https://A.example.com/\ny", "http://none.example.com/"])] == [3]


def test_licence_notices(spark):
    texts = [(1, "Some words.\nReleased under the MIT License.\nMore"), (2, "licensed under CC BY-NC 4.0"), (3, "license"), (4, None), (5, "")]
    found = {r.doc_id: r.licence for r in licence_scan.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: "MIT", 2: "CC-BY-NC-4.0"}


def test_quality_stage_keeps_a_score_column_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("score", F.concat(F.lit("own "), "doc_id"))
    kept = corpus_pipeline.keep_quality(spark, docs, f"{data_root}/sf0.01")
    assert kept.columns == docs.columns
    rows = kept.select("doc_id", "score").collect()
    assert rows and all(r.score == f"own {r.doc_id}" for r in rows)


def _licences(spark, texts: list[str]) -> list[list[str]]:
    rows = licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[r.licence for r in rows if r.doc_id == i] for i in range(len(texts))]


def test_licence_notices_inside_lines_and_over_several_lines(spark):
    wrapped = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following", "conditions are met:"]
    texts = ["Copyright 2024 Example Ltd. Licensed under the MIT License. All of it, and more words."]
    texts += [end.join(["Some words before it.", blank, *wrapped, blank, "Some words after it."]) for end, blank in (("\r\n", ""), ("\n", "  "), ("\n# ", ""))]
    assert _licences(spark, texts) == [["MIT"], ["BSD"], ["BSD"], ["BSD"]]
    data = "a b\r\n\r\nc d\ne\n * \nf".encode()
    words = licence_scan.split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), licence_scan._PUNCTUATION)
    assert [x.tolist() for x in licence_scan._units(np.frombuffer(data, np.uint8), np.array([0, len(data)]), words)][1] == [0, 2, 5, 6]


def test_licences_are_named_by_the_words_that_tell_them_apart(spark):
    gnu = licence_scan._GNU
    expected = {
        gnu.format("Affero ", 3): "AGPL-3.0-or-later", gnu.format("", 3): "GPL-3.0-or-later", gnu.format("", 2): "GPL-2.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the BSD License.": "BSD", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        dict(licence_scan.TEMPLATES)["ISC"]: "ISC", dict(licence_scan.TEMPLATES)["BSD-2-Clause"]: "BSD-2-Clause",
        dict(licence_scan.TEMPLATES)["BSD-3-Clause"] + " This software is provided by the copyright holders": "BSD-3-Clause",
    }
    assert _licences(spark, list(expected)) == [[licence] for licence in expected.values()]
    assert _licences(spark, ["Licensed under the Example License.", "Licensed under CC BY 9.0."]) == [[], []]


def test_domain_score_prefers_the_target(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choices(words, k=60))
    rows = [(i, text(WORDS[:100] if i % 2 else WORDS[100:]), bool(i % 2)) for i in range(200)] + [(900, None, None), (901, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.difference for r in domain_score.score_domain(docs, domain_score.count_models(docs)).collect()}
    assert found[900] == found[901] == 0
    assert max(found[i] for i in range(1, 200, 2)) < min(found[i] for i in range(0, 200, 2))


def test_domain_score_does_not_tell_whether_a_document_is_in_the_target(spark):
    rng = random.Random(8)
    # Made-up texts of one kind, half of them in the target, each with words of its own; and texts of another kind.
    text = lambda i, words: " ".join(rng.choices(words, k=60) + [f"own{i}x{j}" for j in range(20)])
    rows = [(i, text(i, WORDS[:100]), i % 2 == 0) for i in range(400)] + [(i, text(i, WORDS[100:200]), False) for i in range(400, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.difference for r in domain_score.score_domain(docs, domain_score.count_models(docs)).collect()}
    inside, outside, other = (np.mean([found[i] for i in ids]) for ids in (range(0, 400, 2), range(1, 400, 2), range(400, 800)))
    assert abs(inside - outside) < 0.05 * (other - outside)


def test_domain_score_counts_every_word_and_bigram_by_itself(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS[: 40 + i], k=rng.randint(1, 50))) for i in range(120)] + [None, " ", "W1 w1"]
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)
    halves = {r.doc_id: r.half for r in docs.selectExpr("doc_id", "pmod(xxhash64(text), 2) half").collect()}
    # Of the texts outside half 0, outside half 1, and of all.
    counts = [[Counter(), Counter()] for _ in range(3)]
    grams = lambda words: [gram for a, b in zip([None, *words], words) for gram in (b, ("before", a), (a, b))]
    for i, text, target in rows:
        for model in range(1 + target):
            for half in {0, 1, 2} - {halves[i]}:
                counts[half][model].update(grams(_lower(text).split()))
    sizes = [[sum(n for gram, n in c.items() if isinstance(gram, str)) for c in models] for models in counts]
    vocabulary = sum(isinstance(gram, str) for gram in counts[2][0])

    def loss(half, model, a, b):
        size, scale = sizes[half], 1 if model else sizes[half][1] / sizes[half][0]
        seen = lambda gram: scale * counts[half][model][gram]
        return -math.log((seen((a, b)) + 5 * (seen(b) + 1) / (size[1] + vocabulary)) / (seen(("before", a)) + 5))

    def difference(text, half=2):
        words = _lower(text).split()
        return sum(loss(half, 1, a, b) - loss(half, 0, a, b) for a, b in zip([None, *words], words)) / max(1, len(words))

    monkeypatch.setattr(domain_score, "BUCKET_TEXT_BYTES", 2000)
    others = spark.createDataFrame([("a", "w1 w2 unseen w3"), ("b", None), (None, texts[5])], "doc_id string, text string")
    models = domain_score.count_models(docs)
    found = {r.doc_id: r.difference for r in domain_score.score_domain(docs, models).collect()}
    assert found == pytest.approx({i: difference(text, halves[i]) for i, text, _ in rows})
    found = {r.doc_id: r.difference for r in domain_score.score_domain(others, models).collect()}
    assert found == pytest.approx({r.doc_id: difference(r.text) for r in others.collect()})


def test_quality_model_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    model = quality_model.train(docs, labels)
    scored = quality_model.score(docs, model).join(labels, "doc_id").where(quality_model.held_out())
    share = scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert share > 0.93
    odd = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (3, "x" * 300_000, 3.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    blank = quality_model.train(docs, labels.limit(0))
    assert quality_model.score(odd, blank).count() == 3


