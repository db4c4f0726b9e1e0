"""Packing documents into training sequences of balanced cost.

Attention within a document makes its cost grow with its length and with the
square of it, so sequences of equal length can differ much in work. Longest
first, every document goes to the cheapest sequence that still has room for it.
The sequences of a round together hold as many tokens as the round fills, so a
document is cut only where no sequence has room for all of it, and nothing is
padded: a task's last tokens go to sequences whose lengths are powers of two.

Every task packs a few hundred sequences at a time, so memory does not grow with
the input. Documents are first dealt out and ordered by a hash, so that each round
sees the corpus's mix of lengths even where long documents lie together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import tokens
from quantloom.llm.tables import read_table

CAPACITY = 4096
ROUND = 256  # sequences packed together
#: Cost of a token pair within a piece, in units of the cost of one token: for
#: a model of width 4096, attention equals the rest at about 25,000 tokens.
PAIR_COST = 1 / 25_000


def assign(lengths: np.ndarray, room: np.ndarray, pair_cost: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill all room.

    ``room`` holds at most as many tokens as the documents; those that find
    none left stay out, or lose their first tokens only.
    """
    left, cost, offset = room.copy(), np.zeros(len(room)), np.zeros(len(room), np.int64)
    pieces = []
    total = int(left.sum())
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, rest = 0, int(lengths[doc])
        while rest and total:
            fits = left >= rest
            if fits.any():
                at, take = int(np.where(fits, cost, np.inf).argmin()), rest
            else:
                at = int(left.argmax())
                take = int(left[at])
            pieces.append((doc, start, take, at, int(offset[at])))
            cost[at] += take + pair_cost * take * take
            left[at] -= take
            offset[at] += take
            total -= take
            start += take
            rest -= take
        if not total:
            break
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, keeps_space: bool, id_col: str = "doc_id",
                   text: str = "text", capacity: int = CAPACITY, pair_cost: float = PAIR_COST) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` there, and ``ids`` as packed
    little-endian unsigned 32-bit integers.

    A null text is an empty one, which has the end id only. Repeated rows and
    rows without an id are packed like others. Other columns are not read.
    ``docs`` must be a stored table, or give its rows in the same order each
    time, if rows lack an id: a lost task then repeats exactly what it did.
    """
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    names = [f.split()[0] for f in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # id, tokens of the whole document, first token that waits, its ids from there
        held = sequences = task = 0

        def fill(room: np.ndarray) -> pa.RecordBatch:
            nonlocal waiting, held, sequences
            lengths = np.array([len(w[3]) for w in waiting])
            # Only the first documents that fill the room: of more, the short ones would be left to later rounds.
            enough = int(np.searchsorted(np.cumsum(lengths), room.sum())) + 1
            pieces = assign(lengths[:enough], room, pair_cost)
            base = (task << 33) + sequences
            rows = [(waiting[d][0], waiting[d][2] + start, n, waiting[d][1], base + at, offset,
                     waiting[d][3][start:start + n].tobytes()) for d, start, n, at, offset in pieces]
            used = np.zeros(len(waiting), np.int64)
            for d, _, n, _, _ in pieces:
                used[d] += n
            waiting = [(i, total, first + u, ids[u:]) for (i, total, first, ids), u in zip(waiting, used.tolist(), strict=True)
                       if u < len(ids)]
            held -= int(room.sum())
            sequences += len(room)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)], names)

        for batch in batches:
            if batch.num_rows:
                task = batch.column(2)[0].as_py()
            keys = batch.column(0).to_pylist()
            for first, ids, cuts in tokens.encoded(batch.column(1), vocabulary, end_id, keeps_space):
                ids = ids.astype("<u4", copy=False)
                waiting += [(keys[first + i], int(b - a), 0, ids[a:b])
                            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                held += len(ids)
                while held >= (ROUND + 1) * capacity:
                    yield fill(np.full(ROUND, capacity))
        if held:
            rest = held % capacity
            yield fill(np.array([capacity] * (held // capacity)
                                + [1 << b for b in range(capacity.bit_length(), -1, -1) if rest >> b & 1]))

    # Rows without an id are spread by their place in the table, as many may share a text.
    mixed = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
             .withColumn("place", F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.monotonically_increasing_id()))
                         .otherwise(F.xxhash64("doc_id", "text")))
             .repartition("place").sortWithinPartitions("place"))
    return mixed.select("doc_id", "text", F.spark_partition_id().alias("task")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Job: pack all documents and give each piece's place and checksum."""
    return with_checksums(pack_documents(
        read_table(spark, root, "documents"), tokens.vocabulary("word_bpe_49k.json", tokenizer_dir),
        end_id=2, keeps_space=False))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
