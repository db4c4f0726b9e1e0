"""Near-duplicate documents by the share of word shingles they have in common.

MinHash finds candidates: documents meet where several minima of their hashed
shingles agree. The tables in which they meet are tensored: a document has a few
small groups of minima, and each pair of groups forms the key of one table. With
14 groups of 3 minima there are 91 tables of 6 minima each for 42 minima in all,
not 546. Two documents that share 80 % of their shingles miss each other in all
tables once in 1,500 times; for 85 % it is once in 25,000.

Candidates are verified on their full sets, without comparing all pairs of a
bucket. First, each document of a bucket is compared with one pivot, which joins
most of them. Those still apart are compared with the nearest document of another
component, and only what is apart then with all of them. Which pairs are worth
it tells a bound: a bitmap holds, for each class of hashes, whether a set has an
odd number of them, and no fewer elements than the differing bits can differ.

Documents with equal sets are one node throughout, so thousands of copies cost
no more than one. Sets are held as 64-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import wordscan
from quantloom.llm.components import connected_components
from quantloom.llm.tables import only_chosen, read_table, text_hash, written

BITMAP_BITS = 1024
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and sorted distinct shingle hashes of the texts of each block."""
    for block in wordscan.blocks(column):
        block.data = _LOWER[block.data]
        grams, _ = block.grams(words)
        sets = []
        for lo, hi in zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True):
            if hi - lo >= words:
                s = np.sort(grams[lo:hi - words + 1])
                s = s[np.concatenate(([True], s[1:] != s[:-1]))]
            else:
                # Too short for a shingle: the whole sequence, hashed word by word.
                s = np.zeros(min(1, hi - lo), np.uint64)
                for h in block.hashes(block.starts[lo:hi], block.ends[lo:hi]):
                    s = wordscan.mixed(s + h)
            sets.append(s)
        yield block.first, sets


def _odd_bits(flat: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The parity bitmap of each set."""
    at = owner * BITMAP_BITS + (flat % np.uint64(BITMAP_BITS)).astype(np.int64)
    counts = np.bincount(at, minlength=n * BITMAP_BITS).reshape(n, BITMAP_BITS)
    return np.packbits((counts & 1).astype(np.uint8), axis=1)


def _fixed(rows: np.ndarray) -> pa.Array:
    """A binary column with one value for each row of a 2-d array."""
    raw = np.ascontiguousarray(rows).view(np.uint8)
    cuts = np.arange(len(rows) + 1, dtype=np.int32) * raw.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(raw)])


def _unfixed(column: pa.Array, width: int) -> np.ndarray:
    _, cuts, data = column.buffers()
    first = np.frombuffer(cuts, np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(data, np.uint8, len(column) * width, first).reshape(-1, width).view(np.uint64)


def _signed(groups: int, minima: int, words: int):
    """Set size, two digests that name the set, groups of minima, and bitmap."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(2), words):
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                digest, low = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), groups), np.uint64)
                bitmap = np.zeros((len(sets), BITMAP_BITS // 8), np.uint8)
                if len(full):
                    flat = np.concatenate(sets)
                    cuts = (np.cumsum(size) - size)[full]
                    digest[0, full] = np.add.reduceat(wordscan.mixed(flat), cuts)
                    digest[1, full] = np.add.reduceat(wordscan.mixed(flat ^ _SEEDS[0, -1]), cuts)
                    for k in range(groups * minima):
                        least = np.minimum.reduceat(flat * (_SEEDS[0, k] | np.uint64(1)) + _SEEDS[1, k], cuts)
                        low[full, k // minima] = wordscan.mixed(low[full, k // minima] + least)
                    for lo in range(0, len(sets), 4096):
                        part = size[lo:lo + 4096]
                        own = flat[size[:lo].sum():size[:lo].sum() + part.sum()]
                        bitmap[lo:lo + 4096] = _odd_bits(own, np.repeat(np.arange(len(part)), part), len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)), pa.array(size),
                     *(pa.array(d.view(np.int64)) for d in digest), _fixed(low), _fixed(bitmap)],
                    ["id", "text_hash", "n", "digest", "digest2", "minima", "bitmap"])

    return scan


def _keyed(groups: int):
    """A row for each table and node; the key tells the table too."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, nodes = _unfixed(batch.column(1), 8 * groups), batch.column(0)
            for i in range(groups):
                for j in range(i + 1, groups):
                    key = wordscan.mixed(low[:, i] * np.uint64(2 * i + 3) + wordscan.mixed(low[:, j] + np.uint64(j)))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), nodes], ["bucket", "node"])

    return scan


def _shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, those with company, each with its bucket's first node."""
    key = node = pivot = np.zeros(0, np.int64)  # the last row so far, which may have company yet
    paired = np.zeros(0, bool)

    def kept(rows: slice, company: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(company[rows])
        return pa.RecordBatch.from_arrays([pa.array(c[rows][at]) for c in (key, node, pivot)], ["bucket", "node", "pivot"])

    for batch in batches:
        if not batch.num_rows:
            continue
        old, old_pivot, old_paired = len(key), pivot, paired
        key = np.concatenate((key, batch.column(0).to_numpy()))
        node = np.concatenate((node, batch.column(1).to_numpy()))
        same = np.concatenate(([False], key[1:] == key[:-1]))
        start = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
        pivot = node[start]
        if old:
            pivot[start == 0], same[0] = old_pivot[0], old_paired[0]
        paired = same.copy()
        paired[:-1] |= same[1:]
        yield kept(slice(0, -1), paired)
        key, node, pivot, paired = key[-1:], node[-1:], pivot[-1:], paired[-1:]
    if len(key):
        yield kept(slice(None), paired)


def _open_pairs(percent: int, nearest: bool):
    """Pairs of one bucket, in different components, that may be similar enough;
    or only the nearest of each row.

    Rows come sorted by bucket, those of its largest component last. Only rows
    outside of that component are held.
    """
    def near(held: tuple, rows: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node, component, n, bitmap = rows
        for a, c, size, bits in zip(*held, strict=True):
            least = np.bitwise_count(bitmap ^ bits).sum(axis=1, dtype=np.int64)
            at = np.flatnonzero((component != c) & (least * (100 + percent) <= (n + size) * (100 - percent)))
            if nearest and len(at):
                at = at[np.argmin(least[at] / (n[at] + size))][None]
            if len(at):
                yield np.minimum(node[at], a), np.maximum(node[at], a)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            key, main, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:5])
            values.append(_unfixed(batch.column(5), BITMAP_BITS // 8))
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (main[1:] != main[:-1])) + 1).tolist(), len(key)]
            out = []
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if hi == lo:
                    continue
                if key[lo] != bucket:
                    bucket, held = key[lo], []
                rows = tuple(v[lo:hi] for v in values)
                if not main[lo]:
                    held.append(tuple(v.copy() for v in rows))
                for part in held:
                    out.extend(near(part, rows))
            # A pair may meet in many tables.
            a, b = np.unique([np.concatenate(x) for x in zip(*out, strict=True)], axis=1) if out else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return scan


def _full_sets(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(1), words):
                cuts = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)),
                                                  pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat))], ["node", "shingles"])

    return scan


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
    same = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", same.alias("same"), (F.size("sa") + F.size("sb")).alias("total"))
            .filter(100 * F.col("same") >= percent * (F.col("total") - F.col("same"))).select("a", "b"))


def _apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several components, and whether each is of
    the largest there."""
    placed = shared.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("bucket", "component").count()
    several = parts.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                          F.count("*").alias("parts")).filter("parts > 1")
    return placed.join(several, "bucket").withColumn("main", F.col("component") == F.col("largest"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                groups: int = 14, minima: int = 3) -> DataFrame:
    """The id, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` of each row.

    Documents are linked if they have at least ``percent`` % of their distinct
    shingles of ``words`` words in common, A-Z in lower case. A shorter text is
    one shingle. ``component_id`` is the smallest id that links lead to, and the
    document with that id is ``kept``. Null and blank texts have no shingles and
    are linked with nothing. Repeated rows get the same result. Rows without an
    id take part, but are kept only where a component has no id at all. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_hash(text).alias("text_hash"), F.col(text).alias("text"))
    rows = written(texts.mapInArrow(_signed(groups, minima, words), "id bigint, text_hash bigint, n bigint, digest bigint, "
                                    "digest2 bigint, minima binary, bitmap binary"), "shingle_minima")
    key = ["digest", "digest2"]
    nodes = written(rows.filter("n > 0").groupBy(*key, "n")
                    .agg(F.min("id").alias("lowest_id"), F.min(F.struct("id", "text_hash")).alias("example"),
                         F.first("minima").alias("minima"), F.first("bitmap").alias("bitmap"))
                    .withColumn("node", F.monotonically_increasing_id()), "shingle_sets")
    shared = written(nodes.select("node", "minima").mapInArrow(_keyed(groups), "bucket bigint, node bigint")
                     .repartition("bucket").sortWithinPartitions("bucket", "node")
                     .mapInArrow(_shared_buckets, "bucket bigint, node bigint, pivot bigint"), "shared_buckets")
    asked = nodes.join(shared.select("node").distinct(), "node").select("node", "example.*")
    same_row = texts["id"].eqNullSafe(asked["id"]) & (texts["text_hash"] == asked["text_hash"])
    sets = written(texts.join(asked, same_row).select("node", "text").dropDuplicates(["node"])
                   .mapInArrow(_full_sets(words), "node bigint, shingles array<bigint>"), "compared_sets")

    star = shared.filter("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_confirmed(star, sets, percent), "near_copy_links")
    found = connected_components(links)
    for nearest in (True, False):
        apart = _apart(shared, found).join(nodes.select("node", "n", "bitmap"), "node")
        pairs = (apart.select("bucket", "main", "node", "component", "n", "bitmap")
                 .repartition("bucket").sortWithinPartitions("bucket", "main")
                 .mapInArrow(_open_pairs(percent, nearest), "a bigint, b bigint").distinct())
        links = written(links.union(_confirmed(pairs, sets, percent)), "near_copy_links")
        found = connected_components(links)

    placed = (nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = placed.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    named = placed.join(lowest, "component").select(*[F.col(k).alias(f"_{k}") for k in key], "component_id")
    same_set = (F.col("digest") == F.col("_digest")) & (F.col("digest2") == F.col("_digest2")) & (F.col("n") > 0)
    out = rows.join(named, same_set, "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"), "text_hash")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each component, with all its columns."""
    return only_chosen(docs, near_copies(docs, id_col, text, **options).filter("kept"), id_col, text)


def documents_with_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Job: the component of documents that share 80 % of their word pairs."""
    return near_copies(read_table(spark, root, "documents"), words=2)
