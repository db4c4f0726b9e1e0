"""Near-duplicate documents by SimHash, found through the words of a covering code.

Fingerprints that differ in up to three of 64 bits differ in at most one bit
in one of their halves. The anchors of a half are the words of the Hamming code
of length 31, a perfect covering code: every half lies within distance 1 of
exactly one anchor, its home. A half that differs from it in one bit therefore
lies within distance 2, the covering radius plus the threshold, of the same
anchor. Every fingerprint is sent to all anchors of each half within that
distance, at most 16, and is compared there with the fingerprints at home.

Equal fingerprints are compared once. At an anchor, groups of close
fingerprints are linked like a tree: a fingerprint is only compared with those
that no earlier one has reached, so a group of a thousand variants gives 999
links, not half a million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import wordscan
from quantloom.llm.components import connected_components
from quantloom.llm.ordering import with_total_before
from quantloom.llm.tables import one_of_each, read_table, text_hash, written

SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words, repeats included."""
    parts = text.translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    n = len(parts)
    if n <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:n - words].tolist()]
    hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED)
              for a, b in zip(starts, (ends[words - 1:] - 1).tolist(), strict=True)]
    total = len(hashed)
    counts = np.zeros(64, np.int64)
    values = np.array(hashed, dtype=">u8").view(np.uint8).reshape(total, 8)
    for i in range(0, total, 1 << 16):
        counts += np.unpackbits(values[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str, text: str, words: int) -> DataFrame:
    """``id``, ``text_hash`` and ``fp``, the fingerprint as a signed 64-bit integer."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts = wordscan.buffers(batch.column(2))
            raw = memoryview(data)
            fps = np.array([fingerprint(bytes(raw[a:b]), words) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                           dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fps.view(np.int64))],
                                                 ["id", "text_hash", "fp"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), text_hash(text).alias("text_hash"),
                        F.col(text).alias("text"))
            .mapInArrow(scan, "id bigint, text_hash bigint, fp bigint"))


def _syndrome(half: np.ndarray) -> np.ndarray:
    """XOR of the numbers (1 to 31) of the set bits; bit 0 of a half is spare."""
    out = np.zeros(len(half), np.uint64)
    for bit in range(1, 32):
        out ^= ((half >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit)
    return out


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within distance 2 of each 32-bit half: row, anchor, is home.

    The spare bit belongs to the anchor, and one differing spare bit uses up
    the threshold, so the home with that bit flipped counts as well.
    """
    one = np.uint64(1)
    error = _syndrome(half)
    home = half ^ np.where(error > 0, one << error, np.uint64(0))
    rows = np.arange(len(half))
    out = [(rows, home, np.ones(len(half), bool)), (rows, home ^ one, np.zeros(len(half), bool))]
    for bit in range(1, 32):
        # Flipping this bit and the one that then restores the code.
        other = error ^ np.uint64(bit)
        at = (error > 0) & (other > bit)
        flip = (one << np.uint64(bit)) ^ (one << other)
        out.append((rows[at], (half ^ flip)[at], np.zeros(int(at.sum()), bool)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _replicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 1 << 15):
            part = batch.slice(lo, 1 << 15)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            fps = part.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for side, half in enumerate((fps & _HALF, fps >> np.uint64(32))):
                row, anchor, home = anchors(half)
                key = (anchor | np.uint64(side << 32)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(fps[row].view(np.int64)), pa.array(ids[row]), pa.array(home)],
                    ["anchor", "fp", "node", "home"])


def _tree(fps: np.ndarray, nodes: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of these fingerprints that are connected."""
    out = []
    left = np.arange(len(fps))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= bits
            if near.any():
                found, left = left[near], left[~near]
                out.append((np.full(len(found), nodes[at]), nodes[found]))
                queue.extend(found.tolist())
    return out


def _compared(bits: int):
    """Links among the rows of each anchor; rows come sorted by anchor."""
    def links(table: pa.Table) -> pa.RecordBatch | None:
        key = table.column(0).to_numpy()
        fps = table.column(1).to_numpy().view(np.uint64)
        nodes = table.column(2).to_numpy()
        home = table.column(3).to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
        sizes, homes = np.diff(cuts), np.add.reduceat(home.astype(np.int64), cuts[:-1])
        out = []
        small = (sizes > 1) & (sizes <= 32) & (homes > 0)
        inside = np.repeat(small, sizes)
        for step in range(1, 32):
            i = np.flatnonzero(inside[:-step] & (key[step:] == key[:-step])) if step < len(key) else []
            if not len(i):
                break
            near = np.bitwise_count(fps[i] ^ fps[i + step]) <= bits
            out.append((nodes[i[near]], nodes[i[near] + step]))
        for g in np.flatnonzero((sizes > 32) & (homes > 0)):
            span = slice(cuts[g], cuts[g + 1])
            out.extend(_tree(fps[span], nodes[span], bits))
        a, b = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the anchor that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column(0)[-1].as_py()
            if held and held[0].column(0)[0].as_py() == last:
                held.append(batch)
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            cut = int(np.searchsorted(rows.column(0).to_numpy(), last))
            if cut:
                yield links(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield links(pa.Table.from_batches(held).combine_chunks())

    return compare


def _grouped(docs: DataFrame, id_col: str, text: str, words: int, bits: int) -> tuple[DataFrame, int]:
    """``id``, ``text_hash``, ``fp`` and ``group`` of each row, and the largest id.

    A group is named by its smallest id. One without any has a number above all ids.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the anchors cover differences of up to 3 bits")
    rows = written(with_fingerprints(docs, id_col, text, words), "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("id").alias("node")), "distinct_fingerprints")
    top = distinct.agg(F.coalesce(F.max("node"), F.lit(0))).first()[0]
    unnamed = with_total_before(distinct.filter("node is null").withColumn("one", F.lit(1)), ["fp"], "one", "rank")
    nodes = distinct.filter("node is not null").select("node", "fp").union(
        unnamed.select((F.col("rank") + top + 1).alias("node"), "fp"))
    sent = nodes.mapInArrow(_replicated, "anchor bigint, fp bigint, node bigint, home boolean")
    links = (sent.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compared(bits), "a bigint, b bigint"))
    found = connected_components(links)
    named = nodes.join(found, "node", "left").select(F.col("fp").alias("_fp"), F.coalesce("component", "node").alias("group"))
    return rows.join(named, F.col("fp") == F.col("_fp")).drop("_fp"), top


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    words: int = 3, bits: int = 3) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits), ``component_id`` and ``text_hash`` of each row.

    Documents whose fingerprints differ in at most ``bits`` (3 at most) bits are
    linked; ``component_id`` is the smallest id that links lead to, its own
    included. Null, empty and blank texts have the fingerprint zero and are
    linked like others. Repeated rows each get the same result. Rows without an
    id are linked like others; a component without any id has none. Other columns
    are not read.
    """
    rows, top = _grouped(docs, id_col, text, words, bits)
    return rows.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                       F.when(F.col("group") <= top, F.col("group")).alias("component_id"), "text_hash")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                            words: int = 3, bits: int = 3) -> DataFrame:
    """One document of each component, with all its columns: the one with the
    smallest id, rows without an id last."""
    rows, _ = _grouped(docs, id_col, text, words, bits)
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("first"))
    return one_of_each(docs, first.select(F.col("first.id").alias(id_col), "first.text_hash"), id_col, text)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job: the near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
