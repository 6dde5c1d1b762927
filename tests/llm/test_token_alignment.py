"""Token alignment against a plain version. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import numpy as np

from mailroll.llm import token_alignment
from mailroll.llm.shared_files import stored

TEXTS = [
    None, "", " ", "one", "Some words, naïve café.", "Some words twice, some words twice.", "two  blanks\nand\ta tab", "中文字符和词", "=" * 400, "emoji 👩‍🚀 and <|endoftext|> </s>",
    "ﬁ ligature", "a▁b", "word " * 3000, "Some words, naïve café.",
]


def test_products_of_sparse_matrices():
    random = np.random.default_rng(3)
    a, b = random.integers(0, 3, (7, 5)) * random.integers(0, 2, (7, 5)), random.integers(0, 3, (5, 6))
    b[2] = 0

    def sparse(x: np.ndarray) -> token_alignment.Csr:
        rows, columns = np.nonzero(x)
        return token_alignment.Csr.counted(np.repeat(rows, x[rows, columns]), np.repeat(columns, x[rows, columns]), *x.shape)

    def dense(x: token_alignment.Csr) -> np.ndarray:
        out = np.zeros((len(x.first) - 1, x.width), int)
        out[x.rows(), x.columns] = x.values
        return out

    assert (dense(sparse(a) @ sparse(b)) == a @ b).all() and (dense(sparse(a).transposed()) == a.T).all()


def test_alignment_equals_plain_version(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as text, open(files[1], "rb") as model:
        a, b = token_alignment.ByteTokenizer(text.read()), token_alignment.PieceTokenizer(model.read())
    expected, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        ids = (a.encode(" " + text), b.encode(text)) if text else ([], [])
        parts = [[x.tokens[t] for t in own] for own, x in zip(ids, (a, b))]
        if not text or any(b"".join(x) != (" " + text).encode() for x in parts):
            ids, parts = ([], []), ([], [])
        ends = [list(accumulate(map(len, x))) for x in parts]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for t, end in zip(own, at) if start < end <= cut] for own, at in zip(ids, ends)])
            start = cut
        overlaps = sum(max(x - len(p), y - len(q)) < min(x, y) for x, p in zip(ends[0], parts[0]) for y, q in zip(ends[1], parts[1])) if len(ids[0]) < 1000 else None
        expected[i] = ids, groups, overlaps
        counts.update({(x, y) for left, right in groups for x in left for y in right})
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = stored(token_alignment.align_tokens(docs, *files))
    for pairs in (4_000_000, 20):  # all counts in one step, and in several
        monkeypatch.setattr(token_alignment, "PAIRS_PER_STEP", pairs)
        rows = {r.doc_id: r for r in token_alignment.rate_links(aligned).collect()}
        assert len(rows) == len(TEXTS)
        for i, (ids, groups, overlaps) in expected.items():
            links = [(x, y) for left, right in groups for x in left for y in right]
            row = rows[i]
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(ids[0]), len(ids[1]), len(groups), len(links))
            assert overlaps is None or row.n_overlaps == overlaps
            assert (row.n_best, row.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
            assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    assert [i for i, (ids, _, _) in expected.items() if not ids[0]] == [0, 1, 11]
    empty = docs.where("false")
    assert token_alignment.rate_links(stored(token_alignment.align_tokens(empty, *files))).collect() == []
