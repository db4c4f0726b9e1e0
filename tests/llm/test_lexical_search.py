"""The best documents of each query, against a score of every pair."""

import math
import random
import re
from collections import Counter

import pytest

from quantloom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    for item, text in items.items():
        weights = {t: c * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t, c in terms(text).items()}
        scores = []
        for (i, c), size in zip(counts, sizes, strict=True):
            damping = 75 + 25 * size * n // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * damping)) for t, w in weights.items() if t in c)
            scores += [(-score, i is None, i)] if score else []
        yield from [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with ties, repeated rows, a missing id and odd characters."""
    rng = random.Random(8)
    pick = lambda lo, hi: " ".join(f"t{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.randrange(lo, hi)))
    docs = [(i, pick(0, 120)) for i in range(900)]
    docs += [docs[5], (None, "t1 t2 t3"), (2000, None), (2001, "--- !"), (2002, "Ünï-CODE t7"), (2003, "t3 " * 20_000)]
    items = {i: pick(1, 30) for i in range(40)} | {50: "ünï code", 51: "", 52: "nowhere", 53: "Ünï"}
    return docs, items


def test_results_equal_a_full_ranking(spark, corpus, monkeypatch):
    docs, items = corpus
    rows = [*items.items(), (0, items[0]), (60, None)]
    search = lambda: [tuple(r) for r in lexical_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string"), k=20).collect()]
    want = sorted(ranked(docs, items, 20), key=lambda r: r[:2])
    assert sorted(search(), key=lambda r: r[:2]) == want
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 17)  # several blocks
    assert sorted(search(), key=lambda r: r[:2]) == want


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    items = spark.createDataFrame([(1, "t1")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
