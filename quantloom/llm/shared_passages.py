"""Removing passages that an earlier document already has.

Every run of ``width`` words is looked up among those of all other documents.
The lookup is an exchange of hashes: documents send the hashes of their runs,
packed by the thousand, to the part of the key space where equal runs meet;
back comes, for each run that a document with a smaller id has too, its hash;
and the words that such runs cover are cut out of the text.

A task first settles the runs that repeat within what it has read itself and
sends only the earliest document of each. A passage that millions of documents
share thus reaches the meeting place once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import wordscan
from quantloom.llm.tables import read_table

PACK = 2_000_000  # runs that a task holds before it sends them
KEY_BYTES = 7  # of a hash, beside what its part of the key space tells
_KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
_LAST = np.iinfo(np.int64).max  # documents without an id come after all others


def _planes(values: np.ndarray, width: int) -> bytes:
    """Integers byte plane by byte plane, so that equal high bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _runs(block: wordscan.Block, docs: np.ndarray, width: int, parts: int) -> tuple[np.ndarray, ...]:
    """Part of the key space, key, and document of each run, and its first word."""
    grams, whole = block.grams(width)
    at = np.flatnonzero(whole)
    part, key = grams[at] % np.uint64(parts), grams[at] // np.uint64(parts) & _KEY_MASK
    return part.astype(np.int64), key, docs[block.text_of_word()[at]], at


def _later(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags the entries whose key a smaller document has, and for each key one
    entry of its smallest document."""
    order = np.argsort(keys)
    s, d = keys[order], docs[order]
    new = np.ones(len(s), bool)
    new[1:] = s[1:] != s[:-1]
    cuts = np.flatnonzero(new)
    lowest = np.minimum.reduceat(d, cuts) if len(cuts) else d
    run = np.cumsum(new) - 1
    later = np.zeros(len(s), bool)
    later[order] = d > lowest[run]
    is_lowest = np.flatnonzero(d == lowest[run])
    first = np.zeros(len(s), bool)
    if len(is_lowest):
        r = run[is_lowest]
        first[order[is_lowest[np.concatenate(([True], r[1:] != r[:-1]))]]] = True
    return later, first


def _packed(part: np.ndarray, keys: np.ndarray, docs: np.ndarray, settled: bool, parts: int) -> Iterator[tuple]:
    """Rows of (part, settled, keys, docs), one for each part that occurs."""
    order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.uint32), kind="stable")
    part, keys, docs = part[order], keys[order], docs[order]
    cuts = np.concatenate((np.flatnonzero(np.diff(part, prepend=-1)), [len(part)]))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield int(part[a]), settled, _planes(keys[a:b], KEY_BYTES), _planes(np.diff(docs[a:b], prepend=0).view(np.uint64), 8)


def _unpacked(keys: list[bytes], docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([_from_planes(k, KEY_BYTES) for k in keys]),
            np.concatenate([np.cumsum(_from_planes(d, 8).view(np.int64)) for d in docs]))


_PACKS = "part int, settled boolean, keys binary, docs binary"


def _pack_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
        ["part", "settled", "keys", "docs"])


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_LAST).to_numpy(zero_copy_only=False)


def _sent_runs(width: int, parts: int):
    def send(held: list[tuple]) -> pa.RecordBatch:
        part, keys, docs = (np.concatenate(c) for c in zip(*held, strict=True))
        # Each key is unique to its part only, so the part takes the free byte.
        later, first = _later(keys ^ (part.astype(np.uint64) << np.uint64(8 * KEY_BYTES)), docs)
        # Settled runs may go anywhere; their documents spread them evenly.
        return _pack_batch([*_packed(part[first], keys[first], docs[first], False, parts),
                            *_packed(docs[later] % parts, keys[later], docs[later], True, parts)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = _ids(batch.column(0))
            for block in wordscan.blocks(batch.column(1)):
                part, keys, docs, _ = _runs(block, ids[block.first:block.first + block.n], width, parts)
                held.append((part, keys, docs))
                count += len(keys)
                if count >= PACK:
                    yield send(held)
                    held, count = [], 0
        if count:
            yield send(held)

    return scan


def _found_runs(parts: int):
    """Answers, packed by the part of the documents that asked."""
    def answer(waiting: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        keys, docs = _unpacked([w[0] for w in waiting], [w[1] for w in waiting])
        later, _ = _later(keys, docs)
        return keys[later], docs[later]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, out, count = [], None, [], 0
        for batch in batches:
            for p, settled, keys, docs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if p != part and waiting:
                    out.append(answer(waiting))
                    count += len(out[-1][0])
                    waiting = []
                part = p
                if settled:
                    out.append(_unpacked([keys], [docs]))
                    count += len(out[-1][0])
                else:
                    waiting.append((keys, docs))
                if count >= PACK:
                    keys, docs = (np.concatenate(c) for c in zip(*out, strict=True))
                    yield _pack_batch(list(_packed(docs % parts, keys, docs, True, parts)))
                    out, count = [], 0
        if waiting:
            out.append(answer(waiting))
        if out:
            keys, docs = (np.concatenate(c) for c in zip(*out, strict=True))
            yield _pack_batch(list(_packed(docs % parts, keys, docs, True, parts)))

    return meet


def _cut_texts(width: int, parts: int):
    def known(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return wordscan.mixed(keys + wordscan.mixed(docs.view(np.uint64)))

    def cut(block: wordscan.Block, docs: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, ...]:
        _, keys, owners, at = _runs(block, docs, width, parts)
        asked = known(keys, owners)
        place = np.minimum(np.searchsorted(removed, asked), max(0, len(removed) - 1))
        found = np.zeros(len(block.starts), bool)
        found[at] = removed[place] == asked if len(removed) else False
        gone = wordscan.covered(found, width)
        # Each word left, and the byte after it unless it is its text's last.
        left = np.flatnonzero(~gone)
        owner = block.text_of_word()[left]
        follows = np.zeros(len(left), bool)
        follows[:-1] = owner[1:] == owner[:-1]
        steps = np.zeros(len(block.data) + 2, np.int8)
        steps[block.starts[left]] += 1
        np.add.at(steps, block.ends[left] + follows, -1)
        taken = np.cumsum(steps, dtype=np.int8)[:len(block.data)] > 0
        text = block.data.copy()
        text[block.space] = 32
        return np.diff(block.words), block.count_words(gone), text[taken], block.count(taken)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, answers, removed = None, [], np.zeros(0, np.uint64)
        for batch in batches:
            parts_here = batch.column(0).to_numpy()
            cuts = np.concatenate((np.flatnonzero(np.diff(parts_here, prepend=-1)), [len(parts_here)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                rows = batch.slice(a, b - a)
                if parts_here[a] != part:
                    part, answers, removed = parts_here[a], [], np.zeros(0, np.uint64)
                n = rows.num_rows - rows.column(1).null_count  # answers come first
                if n:
                    answers.append(known(*_unpacked(rows.column(1)[:n].to_pylist(), rows.column(2)[:n].to_pylist())))
                rows = rows.slice(n)
                if rows.num_rows and answers:
                    removed, answers = np.sort(np.concatenate([removed, *answers])), []
                ids = _ids(rows.column(3))
                for block in wordscan.blocks(rows.column(4)):
                    words, gone, text, sizes = cut(block, ids[block.first:block.first + block.n], removed)
                    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(3).slice(block.first, block.n), pa.array(words.astype(np.int64)),
                         pa.array(gone.astype(np.int64)),
                         pa.StringArray.from_buffers(block.n, pa.py_buffer(offsets), pa.py_buffer(text))],
                        ["id", "n_words", "n_removed", "kept_text"])

    return scan


def without_shared_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """One row per document row: its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces.

    A word goes if a run of ``width`` words around it also starts in a document
    with a smaller id; runs are judged on the input, not on what is left. A
    null text has no words. Rows that share an id are one document, which
    never removes its own words; rows without an id come after all others.
    Other columns are not read.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    answers = (texts.mapInArrow(_sent_runs(width, parts), _PACKS)
               .repartition("part").sortWithinPartitions("part")
               .mapInArrow(_found_runs(parts), _PACKS))
    both = (answers.select("part", "keys", "docs", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("text"))
            .union(texts.select(F.pmod(F.coalesce("id", F.lit(_LAST)), F.lit(parts)).cast("int"),
                                F.lit(None).cast("binary"), F.lit(None).cast("binary"), "id", "text")))
    return (both.repartition("part").sortWithinPartitions("part", F.col("keys").isNull())
            .mapInArrow(_cut_texts(width, parts), "id bigint, n_words bigint, n_removed bigint, kept_text string")
            .withColumnRenamed("id", id_col))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Job: cut shared passages out of all documents and digest what is left."""
    return without_shared_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
