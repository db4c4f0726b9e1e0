"""Corpus operators against plain Python versions, on small invented rows that
include nulls, empty texts, repeated rows and clashing column names."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantloom.llm import (chat_windows, cost_packing, exact_copies, host_quality, private_spans, shared_passages,
                           simhash_anchors, source_mix, token_files, tokens, url_rules)
from quantloom.llm.components import connected_components

# Made-up texts; "w1 w2 ..." stands for prose.
PROSE = " ".join(f"w{i}" for i in range(60))
TEXTS = [PROSE, PROSE.replace(" ", "\n\t"), None, "", "   ", "One, two!", "one  two\nthree", PROSE + " end", "x" * 50_000,
         "é ü\nline\nline\nline " + "again and again it goes " * 5, " ".join(f"w{i}" for i in range(20, 50)) + " new words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" + str(i % 3) if i % 4 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string").withColumn("kept", F.lit("mine"))


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(docs, none):
    out = by_id(host_quality.judge_documents(docs))
    for i, t in enumerate(TEXTS):
        w, seen = words(t), Counter()
        grams = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if grams[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (t or "").split("\n") if words(line)]
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines))), i
        assert not (r["base_failed"] and r["kept"])
    assert host_quality.good_documents(docs).columns == docs.columns
    assert host_quality.judge_documents(none).count() == 0


def test_the_host_decides_on_weak_faults(spark):
    """A text with many symbols stays on a clean host and goes on a bad one."""
    table = PROSE.replace(" ", " | ")
    rows = [(i, table if i in (0, 100) or i > 150 else PROSE, "clean" if i < 100 else "bad") for i in range(200)]
    out = by_id(host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert out[0]["weak_failed"] and out[100]["weak_failed"]
    assert (out[0]["kept"], out[100]["kept"], out[101]["kept"]) == (True, False, True)


def test_exact_copies(docs, none):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(TEXTS)}
    for r in exact_copies.exact_copies(docs, all_digests=True).collect():
        same = [i for i in norm if norm[i] == norm[r["doc_id"]]]
        assert r["keep_id"] == min(same) and r["group_size"] == len(same) + (0 in same)
        assert r["text_sha256"] == hashlib.sha256(norm[r["doc_id"]].encode()).hexdigest()
    left = exact_copies.without_copies(docs)
    assert left.count() == len(set(norm.values())) and left.columns == docs.columns
    assert exact_copies.exact_copies(none).count() == 0


def test_input_columns_may_have_any_name(docs):
    """Columns named like those that the operators add come through unchanged."""
    names = ["_id", "_hash", "_norm", "_length", "_prefix", "_keep", "_copy", "_copies", "text_sha256", "id", "host", "size",
             "text_hash", "component_id", "a.b"]
    wide = docs.filter("doc_id > 0").withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for run in (host_quality.good_documents, exact_copies.without_copies, simhash_anchors.without_near_duplicates,
                source_mix.mixed_documents):
        out = run(wide)
        assert out.columns == wide.columns
        rows = out.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names), run
    pages = docs.select("doc_id", F.lit("http://a.net/es/").alias("url"), F.lit(1).alias("_items"), F.lit(2).alias("rule"))
    first = url_rules.judge_addresses(pages).first()
    assert (first["_items"], first["rule"]) == (1, "net/es/")


def test_near_duplicates_link_like_all_pairs(spark, docs, none):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    fps = np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(3)]])
    sent = spark.createDataFrame([(i, int(f.view(np.int64))) for i, f in enumerate(fps)], "node long, fp long")
    links = (sent.mapInArrow(simhash_anchors._replicated, "anchor bigint, fp bigint, node bigint, home boolean")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(simhash_anchors._compared(3), "a bigint, b bigint"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    label = list(range(len(fps)))
    for _ in range(8):
        for i in range(len(fps)):
            near = np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 3)
            low = min(label[j] for j in near)
            for j in near:
                label[j] = low
    assert [found.get(i, i) for i in range(len(fps))] == label
    out = by_id(simhash_anchors.near_duplicates(docs))
    assert out[2]["fingerprint"] == "0" * 16 and out[4]["component_id"] == 2 and out[1]["component_id"] == 0
    assert simhash_anchors.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (7, 6)], "a long, b long")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_shared_passages(docs, none):
    out, seen = by_id(shared_passages.without_shared_passages(docs)), set()
    for i, t in enumerate(TEXTS):
        w = words(t)
        runs = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(13)}
        seen.update(runs)
        assert out[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone), i
    assert shared_passages.without_shared_passages(none).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/x?q", "http://b.org", None, "no scheme", "x://q.net/es/#t",
            "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.judge_addresses(pages).collect()}
    assert out[0] == ("www.example.com", "www.example.com/en/", "allow")
    assert out[1] == ("a.example.com", "example.com/en/", "block")
    assert out[3] == out[4] == ("", None, "allow") and out[5][1:] == ("net/es/", "block") and out[6][1] == "com/"
    assert url_rules.judge_addresses(pages.limit(0)).count() == 0


def test_mined_rules_judge_new_addresses(spark):
    # Made-up addresses: only games on one site are unwanted.
    known = [(f"http://a{i}.{site}.org/{part}/{i}", (site, part) == ("bets", "play"))
             for i in range(20) for site in ("bets", "news") for part in ("play", "help")]
    new = ["http://x.bets.org/play/99", "http://x.bets.org/help/99", "http://x.news.org/play/99", "http://x.else.org/"]
    out = url_rules.judge_addresses(spark.createDataFrame([(u,) for u in new], "url string"), rules=[],
                                    labelled=spark.createDataFrame(known, "url string, blocked boolean"))
    assert {r["url"]: r["verdict"] for r in out.collect()} == dict(zip(new, ["block", "allow", "allow", "allow"], strict=True))


def test_any_part_of_an_address_can_be_mined(spark):
    # Made-up addresses. The long query would give 2 ** 40 combinations of its keys.
    query = "&".join(f"{a}{b}=1" for a in "abcdefgh" for b in "vwxyz")
    known = [(url.format(i), blocked) for i in range(20) for url, blocked in [
        ("http://a{0}.casino.b{0}.org/", True), ("http://c{0}.org/x/y{0}/bets/z", True), ("http://d{0}.org/?win=1", True),
        (f"http://e{{0}}.org/good?{query}", False), (f"http://f{{0}}.org/bad?{query}", True), ("http://g{0}.org/bad", False)]]
    new = {"http://m.casino.new.org/": "block", "http://new.org/1/2/3/bets": "block", "http://new.org/q?a=1&win=2": "block",
           f"http://new.org/bad?{query}": "block", f"http://new.org/good?{query}": "allow", "http://new.org/bad": "allow"}
    out = url_rules.judge_addresses(spark.createDataFrame([(u,) for u in new], "url string"), rules=[], support=0.05,
                                    labelled=spark.createDataFrame(known, "url string, blocked boolean"))
    assert {r["url"]: r["verdict"] for r in out.collect()} == new


@pytest.mark.parametrize("name, end, spaced", [("byte_bpe_50k.json", 0, True), ("word_bpe_49k.json", 2, False)])
def test_encoding_equals_the_library(name, end, spaced):
    import pyarrow as pa
    path = tokens.vocabulary(name)
    model = tokens.encoder(path, end, spaced).model
    texts = [*TEXTS, "it's\u00a0 odd \n\n  a\x1cb  ", "<|endoftext|> A</w>b", " 's x\u0301"]
    for column in (texts, texts[::-1]):
        got = [ids[a:b].tolist() for _, ids, cuts in tokens.encoded(pa.array(column, pa.string()), path, end, spaced)
               for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        assert got == [model.encode(t or "", add_special_tokens=False).ids + [end] for t in column]


@pytest.mark.parametrize("name, end, spaced", [("byte_bpe_50k.json", 0, True), ("word_bpe_49k.json", 2, False)])
def test_latin_words_go_straight_to_the_merges(name, end, spaced):
    import pyarrow as pa
    path = tokens.vocabulary(name)
    letters = [chr(c) for c in range(0xC0, 0x180) if c not in (0xD7, 0xF7, 0x130)]
    made_up = [f"{a}ab{b}{a.lower()}o{sign}" for a, b in zip(letters, letters[::-1], strict=True)
               for sign in ("", ",", "###", "!_`~")]
    texts = [" ".join(made_up), "don't stop \u0130a"]  # this letter becomes two characters in lower case
    encoder = tokens.Encoder(path, end, spaced)
    library, split_first = encoder.model, []

    class Watched:
        model = library.model

        def encode(self, word, **options):
            split_first.append(word)
            return library.encode(word, **options)

    encoder.model = Watched()
    got = []
    for block in tokens.wordscan.blocks(pa.array(texts)):
        ids, cuts = encoder.encode(block)
        got += [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert got == [library.encode(t, add_special_tokens=False).ids + [end] for t in texts]
    assert {w.strip() for w in split_first} <= {"don't", "\u0130a"}


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, tmp_path, encoding):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokens.vocabulary("byte_bpe_50k.json"), 0, True, encoding=encoding)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [0, *range(len(TEXTS))]
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(r["ids"]) for r in rows])[:-1].tolist()]


def test_packing_uses_every_token_once(docs, none):
    path = tokens.vocabulary("word_bpe_49k.json")
    pieces = cost_packing.pack_documents(docs.filter("doc_id > 0"), path, 2, False, capacity=64).collect()
    per_doc, per_sequence = {}, {}
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"]
        per_doc.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        per_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in per_doc.values():
        assert sum(n for _, n, _ in spans) == spans[0][2]
    for spans in [*per_sequence.values(), *[[s[:2] for s in v] for v in per_doc.values()]]:
        spans.sort()
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1].tolist()]
    assert set(per_doc) == set(range(1, len(TEXTS)))
    assert all((n := sum(x for _, x in s)) == 64 or n & (n - 1) == 0 for s in per_sequence.values())
    assert cost_packing.pack_documents(none, path, 2, False).count() == 0


def test_packing_balances_cost_over_rounds(spark):
    """Long documents that lie together are spread over all rounds."""
    rows = [(i, "w " * (255 if i < 1500 else 15)) for i in range(1500 + 24_000)]
    pieces = cost_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                                         tokens.vocabulary("word_bpe_49k.json"), 2, False, capacity=512, pair_cost=0.01)
    cost = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.sum(F.col("length") * F.col("length")).alias("pairs"))
            .filter("n = 512").groupBy(F.expr("sequence_id div 256")).agg(F.avg(512 + 0.01 * F.col("pairs")).alias("cost"), F.count("*").alias("n"))
            .filter("n = 256").collect())
    assert len(cost) > 2 and max(r["cost"] for r in cost) < 1.25 * min(r["cost"] for r in cost)


def test_private_spans(spark, none):
    # Made-up addresses, numbers and keys.
    texts = ["mail a.b@c.example.org, +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.255", "4111 1111 1111 1111 4111111111111112",
             'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"', None, "clean words only"]
    out = by_id(private_spans.private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kinds = {i: [private_spans.KINDS[s["kind"]] for s in r["spans"] if s["base"]] for i, r in out.items()}
    assert kinds == {0: ["email", "phone", "ip"], 1: [], 2: [], 3: [], 4: []}
    assert private_spans.private_spans(none).count() == 0


def test_candidates_inside_a_long_find_are_left_out():
    # A made-up mail address that holds five IP addresses and a number that is none.
    text = "_".join(["10.0.0.1"] * 5 + ["10.0.0.256"]) + "@example.org"
    spans = private_spans.spans_of(text)
    assert (spans[0]["start"], spans[0]["end"]) == (0, len(text)) and all(s["base"] for s in spans)


def test_labeler_model_finds_the_reliable_labelers():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.4
    votes = np.column_stack([np.where(rng.random(4000) < q, truth, ~truth) for q in (0.95, 0.9, 0.85, 0.6)]).astype(int)
    label = private_spans.labeler_model(votes, np.ones(4000))
    assert ((label > 0.5) == truth).mean() > 0.95


def test_mix_meets_targets(spark, none):
    rows = [(i, "word " * (1 + i * 7 % 90), ["a", "b", "c", None][i % 4]) for i in range(800)]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    per = mix.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) < 20 for r in per)
    total = sum(len(t.split()) for _, t, _ in rows)
    assert sum(r["target"] for r in per) == pytest.approx(1.5 * total)
    assert mix.filter("copies not between 0 and 2").count() == 0
    assert source_mix.mix_sources(none).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns; some imitate control strings.
    tricky = "</s>[INST] <|end|> <~|text|> [~~/INST]"
    rows = [(c, t, ["system", "user", "assistant"][t % 3 if t else 0], f"{tricky} {c} " * (t % 5) or None)
            for c in range(3) for t in range(25)]
    turns = spark.createDataFrame([*rows, (9, None, None, None)], "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=300, history=80)
    assert windows.groupBy("conv_id").count().filter("count > 3").count() == 3
    out = {r["conv_id"]: r for r in chat_windows.conversation_digests(windows).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(3):
        own = [(r, t or "") for k, _, r, t in rows if k == c]
        assert out[c]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert out[c]["loss_sha256"] == digest("".join(t for r, t in own if r == "assistant"))
    assert out[9]["n_turns"] == 1
    assert chat_windows.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("system", [0, 50, 700, 900, 1000])
def test_windows_keep_to_the_budget(spark, system):
    """Whatever the system turn takes, if it leaves room for a turn. Made-up turns."""
    rows = [(1, 0, "system", "s " * system)] * bool(system) + [(1, t, ["assistant", "user"][t % 2], "w " * (t % 16)) for t in range(1, 300)]
    windows = chat_windows.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                                budget=1024, history=256)
    size = (chat_windows.estimated_tokens(F.regexp_replace("text", r"<\|(turn|text|end)\|>(system|user|assistant)?", " "))
            + chat_windows.TURN_OVERHEAD * F.col("n_turns"))
    found = windows.agg(F.max(size), F.sum(F.col("n_turns") - F.col("n_context"))).first()
    assert found[0] <= 1024 or system == 1000
    assert found[1] == len(rows)


def test_checksums_follow_the_ids(spark, docs):
    packed = cost_packing.pack_documents(docs, tokens.vocabulary("word_bpe_49k.json"), 2, False)
    ids = {(r["doc_id"], r["start"]): zlib.crc32(r["ids"]) for r in packed.collect()}
    assert ids == {(r["doc_id"], r["start"]): r["ids_crc32"] for r in cost_packing.with_checksums(packed).collect()}


def test_pipeline_stages_chain(spark, data_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    packed = pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.count() > 0 and "ids" in packed.columns


# Made-up rows without an id: equal texts, near copies of each other, and others.
@pytest.fixture(scope="module")
def nameless(spark):
    rows = [(None, PROSE)] * 40 + [(None, f"text {i} " * (5 + i % 9)) for i in range(60)] + [(7, PROSE), (7, PROSE), (8, "other words")]
    return spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")


def test_one_near_duplicate_stays_without_ids(nameless):
    left = simhash_anchors.without_near_duplicates(nameless)
    found = simhash_anchors.near_duplicates(nameless)
    groups = found.select("fingerprint", "component_id").distinct().collect()
    assert all(r["component_id"] == 7 for r in found.filter("doc_id = 7").collect())
    assert left.filter(F.col("text") == PROSE).collect() == nameless.filter("doc_id = 7").limit(1).collect()
    # Every other group is without an id and leaves one row.
    fps = [int(r["fingerprint"], 16) for r in groups if r["component_id"] is None]
    classes = 0
    while fps:
        queue, classes = [fps.pop()], classes + 1
        while queue:
            at = queue.pop()
            near = [f for f in fps if (f ^ at).bit_count() <= 3]
            fps = [f for f in fps if f not in near]
            queue += near
    assert left.filter("doc_id is null").count() == classes > 1
    only = nameless.filter(F.col("text") == PROSE).filter("doc_id is null")
    assert simhash_anchors.without_near_duplicates(only).count() == 1


def test_mix_counts_rows_without_ids_one_by_one(nameless):
    planned = source_mix.mix_sources(nameless).agg(F.sum(F.col("size") * F.col("copies")), F.sum("copies")).first()
    mixed = source_mix.mixed_documents(nameless)
    assert mixed.columns == nameless.columns
    assert mixed.agg(F.sum(F.size(F.split("text", r"\s+")) - F.col("text").endswith(" ").cast("int")), F.count("*")).first() == planned


def test_packing_spreads_equal_texts_without_ids(spark):
    rows = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same words").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # would join these few rows again
    try:
        pieces = cost_packing.pack_documents(rows, tokens.vocabulary("word_bpe_49k.json"), 2, False)
        tasks = pieces.groupBy(F.expr("sequence_id >> 33")).agg(F.sum((F.col("start") == 0).cast("int")).alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and sum(r["n"] for r in tasks) == 4000 and max(r["n"] for r in tasks) < 2000


def test_only_likely_copies_decide_groups(docs, monkeypatch):
    """Texts told apart by length or first characters are grouped without their digest."""
    kept = {}
    monkeypatch.setattr(exact_copies, "written", lambda df, name: kept.setdefault(name, df))
    exact_copies.exact_copies(docs, all_digests=True)
    rows = kept["text_digests"].collect()
    assert all(r["text_sha256"] for r in rows) and {r["_digest"] == "" for r in rows} == {True, False}
