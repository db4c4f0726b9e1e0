"""Near copies by shared shingles, against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quantloom.llm import minhash_tables


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    label = {i: i for i in texts}
    near = [(a, b) for a, b in combinations(texts, 2)
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


def made_up_texts():
    """Families of texts, each with words exchanged at random, and odd ones."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "two words", "Two\twords", "é É", "x" * 300_000]
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(150)]
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(150), rng.randrange(0, 14)):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items(), (9, texts[9])], "doc_id long, text string").withColumn("node", F.lit("mine"))
    for width in (2, 5):
        sets, label = components(texts, width, 80)
        out = minhash_tables.near_copies(docs, words=width).collect()
        assert len(out) == len(texts) + 1
        for r in out:
            i = r["doc_id"]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), label[i], label[i] == i), i
    left = minhash_tables.without_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(label.values())) + (label[9] == 9)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (5, text + " end"), (None, "alone"), (7, "a b c"), (None, "a b c")], "doc_id long, text string")
    out = [(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in minhash_tables.near_copies(docs, words=2).collect()]
    assert set(out) == {(None, 29, 5, False), (5, 30, 5, True), (None, 1, None, True), (7, 2, 7, True), (None, 2, 7, False)}
    assert minhash_tables.near_copies(docs.limit(0)).count() == 0


def test_only_shared_buckets_stay_across_batches():
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 400, 600))
    nodes = np.arange(600)
    cuts = [0, 1, 2, 3, 100, 100, 350, 599, 600]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[a:b]), pa.array(nodes[a:b])], ["bucket", "node"])
               for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    got = [tuple(r.values()) for b in minhash_tables._shared_buckets(iter(batches)) for r in b.to_pylist()]
    first = {k: int(nodes[keys == k][0]) for k in set(keys.tolist())}
    assert got == [(k, n, first[k]) for k, n in zip(keys.tolist(), nodes.tolist(), strict=True) if (keys == k).sum() > 1]


def test_bitmaps_never_rule_out_a_near_copy():
    rng = np.random.default_rng(2)
    for size in (5, 50, 3000):
        a = rng.integers(0, 2**64, size, dtype=np.uint64)
        b = np.concatenate((a[size // 6:], rng.integers(0, 2**64, size // 20, dtype=np.uint64)))
        bits = minhash_tables._odd_bits(np.concatenate((a, b)), np.repeat([0, 1], [len(a), len(b)]), 2)
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))
