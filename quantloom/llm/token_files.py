"""Token ids of documents in Parquet files made for selective reads.

Ids are a list column, dictionary- or delta-encoded, and documents lie in
ascending order of their id. Small pages with an index of their ids let a
reader fetch single documents, or only their metadata, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import tokens
from quantloom.llm.ordering import add_range_offsets
from quantloom.llm.tables import read_table, written
from quantloom.session import run_path

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, keeps_space: bool,
                 id_col: str = "doc_id", text: str = "text", encoding: str = "dictionary") -> None:
    """Encode the documents and write ``doc_id``, ``shard``, ``n_tokens`` and ``ids``.

    ``shard`` numbers the files in document order. A null text is an empty one
    and has only the end id; repeated rows are written each; rows without an
    id come first. ``encoding`` is 'dictionary' or 'delta'. Other columns are
    not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, cuts in tokens.encoded(batch.column(2), vocabulary, end_id, keeps_space):
                part = batch.slice(first, len(cuts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(cuts)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["doc_id", "shard", "n_tokens", "ids"])

    (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", F.spark_partition_id().alias("shard"), "text")
     .mapInArrow(encode, "doc_id bigint, shard int, n_tokens bigint, ids array<int>")
     .write.options(**LAYOUT).option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the ids of all documents before."""
    stored = spark.read.parquet(path)
    return add_range_offsets(stored, "shard", ["doc_id"], "n_tokens", "start")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        cuts = lists.offsets.to_numpy()
        ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "shard", "n_tokens", "ids_crc32"])


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Job: write the token files of all documents and report, from the files,
    where each document's ids start, how many there are and their checksum."""
    path = run_path(spark, "token_files")
    write_tokens(read_table(spark, root, "documents"), path,
                 tokens.vocabulary("byte_bpe_50k.json", tokenizer_dir), end_id=0, keeps_space=True)
    read = written(spark.read.parquet(path).select("doc_id", "shard", "ids")
                   .mapInArrow(_checksums, "doc_id bigint, shard int, n_tokens bigint, ids_crc32 bigint"),
                   "token_checksums")
    return (add_range_offsets(read, "shard", ["doc_id"], "n_tokens", "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
