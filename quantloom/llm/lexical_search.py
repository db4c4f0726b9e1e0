"""The best documents for each of many queries, by the words they share.

Documents are scored by their counts of the query's terms, weighed by rarity and
damped by length. The search is exact but looks at few documents one by one. It
holds a hierarchy over queries and one over documents, in which every node knows
the largest value that each coordinate (a term) takes below it. The product of
two nodes bounds the scores of all their pairs. Where it lies below the weakest
k-th score that any query of the node has so far, the whole batch is skipped.

Each task searches the documents it reads and returns k results a query, from
which the best are taken. Queries are worked on in blocks of bounded size, each
of which costs a pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom.llm import wordscan
from quantloom.llm.tables import read_table, written

#: A block of queries ends with the one that reaches either bound.
BLOCK_QUERIES, BLOCK_CHARS = 256, 1 << 18
#: Queries and documents in a lowest node, and documents under a root at most.
QUERIES, LEAF, ROOT = 16, 32, 1024
#: Bounds are computed in floats, so they are raised by more than their error.
SLACK = np.float32(1.001)
_NO_ID = np.iinfo(np.int64).max

#: Letters, digits and all bytes of characters outside ASCII; A-Z in lower case.
_TERM_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _scanned(column: pa.Array) -> Iterator[tuple[wordscan.Block, np.ndarray]]:
    """Blocks of texts and the hashes of their terms."""
    data, cuts = wordscan.buffers(column)
    texts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(_TERM_BYTES[data]))
    for block in wordscan.blocks(texts):
        yield block, block.hashes(block.starts, block.ends)


def _counted(owner: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, times = np.unique(owner * terms + term, return_counts=True)
    return pairs // terms, pairs % terms, times


def _term_counts(vocabulary: np.ndarray):
    """Length of each document, and its counts of the terms of a vocabulary."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes in _scanned(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                owner, term, times = _counted(block.text_of_word()[known], place[known], len(vocabulary))
                cuts = pa.array(np.searchsorted(owner, np.arange(block.n + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), pa.array(np.diff(block.words)), *lists],
                                                 ["id", "n", "terms", "times"])

    return scan


def _near_together(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which each run of ``leaf`` points lies close together."""
    order, spans = np.arange(len(points)), [(0, len(points))]
    while spans:
        lo, hi = spans.pop()
        if hi - lo > leaf:
            part = points[order[lo:hi]]
            mid = leaf * ((hi - lo + leaf) // (2 * leaf))
            order[lo:hi] = order[lo:hi][np.argpartition(part[:, part.var(axis=0).argmax()], mid - 1)]
            spans += [(lo, lo + mid), (lo + mid, hi)]
    return order


def _maxima(rows: np.ndarray, leaf: int) -> np.ndarray:
    return np.maximum.reduceat(rows, np.arange(0, len(rows), leaf), axis=0)


class Search:
    """The best ``k`` documents so far for each query of a block."""

    def __init__(self, weights: np.ndarray, k: int):
        self.k = k
        self.directions = np.random.default_rng(5).standard_normal((weights.shape[1], 8)).astype(np.float32)
        self.order = _near_together(self._directed(weights.astype(np.float32)), QUERIES)
        self.exact = weights[self.order]
        self.queries = self.exact.astype(np.float32)
        self.nodes = _maxima(self.queries, QUERIES)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.exact]
        self.kth = np.zeros(len(weights), np.int64)
        self.weakest = np.zeros(len(self.nodes), np.int64)

    def _directed(self, rows: np.ndarray) -> np.ndarray:
        points = rows @ self.directions
        return points / (np.linalg.norm(points, axis=1, keepdims=True) + 1)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents, given by a row of whole-numbered values each."""
        order = _near_together(self._directed(values), LEAF)
        ids, values = ids[order], values[order]
        leaves = _maxima(values, LEAF)
        open_nodes = np.flatnonzero(self._reach(self.nodes @ leaves.max(axis=0), self.weakest))
        bounds = leaves @ self.nodes[open_nodes].T
        for leaf in np.argsort(-bounds.max(axis=1, initial=0)).tolist():
            rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
            for node in open_nodes[self._reach(bounds[leaf], self.weakest[open_nodes])].tolist():
                self._compare(node, ids[rows], values[rows])

    @staticmethod
    def _reach(bound: np.ndarray, score: np.ndarray) -> np.ndarray:
        return (bound > 0) & (bound * SLACK >= score)

    def _compare(self, node: int, ids: np.ndarray, values: np.ndarray) -> None:
        lo = node * QUERIES
        near = self._reach(values @ self.queries[lo:lo + QUERIES].T, self.kth[lo:lo + QUERIES])
        for q in np.flatnonzero(near.any(axis=0)).tolist():
            at = np.flatnonzero(near[:, q])
            score = np.concatenate((self.found[lo + q][0], values[at].astype(np.int64) @ self.exact[lo + q]))
            doc = np.concatenate((self.found[lo + q][1], ids[at]))
            best = np.lexsort((doc, -score))[:self.k]
            self.found[lo + q] = score[best], doc[best]
            if len(best) == self.k:
                self.kth[lo + q] = score[best[-1]]
        self.weakest[node] = self.kth[lo:lo + QUERIES].min()


def _searched(item_ids: list, weights: tuple[np.ndarray, ...], terms: int, documents: int, length: int, k: int):
    """The best documents among those that a task reads; ``weights`` has the
    query, term and weight of each entry."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(item_ids), terms), np.int64)
        table[weights[0], weights[1]] = weights[2]
        search = Search(table, k)
        step = max(LEAF, min(ROOT, (1 << 24) // terms))
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            n = batch.column(1).to_numpy()
            cuts = batch.column(2).offsets.to_numpy().astype(np.int64)
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            owner = np.repeat(np.arange(len(n)), np.diff(cuts))
            damping = 75 + 25 * n * documents // length
            value = 1_000_000_000 * times // (1000 * times + 12 * damping[owner])
            cuts -= cuts[0]
            for lo in range(0, len(n), step):
                hi = min(lo + step, len(n))
                part = slice(cuts[lo], cuts[hi])
                values = np.zeros((hi - lo, terms), np.float32)  # below 2 ** 24, so exact
                values[owner[part] - lo, term[part]] = value[part]
                search.add(ids[lo:hi], values)
        for q, (score, doc) in zip(search.order.tolist(), search.found, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item_ids[q]] * len(doc), pa.int64()), pa.array(doc, mask=doc == _NO_ID),
                                              pa.array(score)], ["item_id", "doc_id", "score"])

    return scan


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if len(ids) == BLOCK_QUERIES or size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _best_of_block(docs: DataFrame, ids: list, texts: list, k: int) -> DataFrame | None:
    scanned = [(block.first + block.text_of_word(), hashes) for block, hashes in _scanned(pa.array(texts, pa.string()))]
    owner, hashes = (np.concatenate(x) for x in zip(*scanned, strict=True))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    counts = written(docs.mapInArrow(_term_counts(vocabulary), "id bigint, n bigint, terms array<int>, times array<int>")
                     .filter("n > 0"), "term_counts")
    documents, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    # As many rows as the block has terms.
    for t, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[t] = n
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    owner, term, times = _counted(owner, term, len(vocabulary))
    return counts.filter(F.size("terms") > 0).mapInArrow(
        _searched(ids, (owner, term, rarity[term] * times), len(vocabulary), documents, length, k),
        "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    Terms are runs of letters, digits and characters outside ASCII, A-Z in lower
    case. Only scores above 0 count; equal scores rank by id, rows without an id
    last. Repeated document rows rank one by one. Item rows that share an id are
    one query with the terms of all its different texts. Null and empty texts
    have no terms, and items without terms no results. Other columns are not
    read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    queries = (items.groupBy(F.col(item_id).cast("bigint").alias("item"))
               .agg(F.concat_ws(" ", F.sort_array(F.collect_set(item_text))).alias("text")).orderBy("item"))
    found = [_best_of_block(texts, ids, words, k) for ids, words in _query_blocks(queries)]
    none = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return (reduce(DataFrame.union, [f for f in found if f is not None], none)
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job: the 20 documents closest to each benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
