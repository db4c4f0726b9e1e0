"""Exact copies of documents, found by reading less and less of them.

Texts count as equal when they agree after every run of white space is
replaced by one space. Documents are grouped by length, those with company by
a hash of their first characters too, and only texts that still share both are
hashed whole. Which documents those are reaches the scan as a bitmap of fixed
size; a false hit there costs one needless hash and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom.llm.tables import put_back, read_table, set_apart, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 64
#: Rows of the bitmap, each a key and 64 bits: 32 MB at most.
BITMAP_WORDS = 1 << 21


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _with_marks(docs: DataFrame, text: str) -> DataFrame:
    return (docs.withColumn("_norm", normalised(F.col(text)))
            .withColumn("_length", F.length("_norm"))
            .withColumn("_prefix", F.xxhash64(F.substring("_norm", 1, PREFIX_CHARS))))


def _bit(hash_col: Column) -> tuple[Column, Column]:
    """Row and single-bit mask of a 64-bit hash in the bitmap."""
    return (hash_col.bitwiseAND(BITMAP_WORDS - 1),
            F.expr("shiftleft(1L, cast(shiftrightunsigned(_hash, 58) as int))"))


def _shared_marks(marks: DataFrame) -> DataFrame:
    """Bitmap of the (length, prefix hash) pairs that several rows have."""
    lengths = marks.groupBy("_length").count().filter("count > 1").select("_length")
    pairs = (marks.join(lengths, "_length", "left_semi")
             .groupBy("_length", "_prefix").count().filter("count > 1"))
    row, mask = _bit(F.col("_hash"))
    return (pairs.select(F.xxhash64("_length", "_prefix").alias("_hash"))
            .groupBy(row.alias("_row")).agg(F.bit_or(mask).alias("_bits")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 all_digests: bool = False) -> DataFrame:
    """One row per document row: its id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and the marks ``text_length`` and ``prefix_hash``.

    Of equal texts the smallest id is the one to keep. ``text_sha256``, of the
    normalised text, is NULL for documents told apart before their whole text
    was needed, unless ``all_digests`` asks for it; groups are found in the same
    way then. A null text counts as
    empty. Repeated rows of one id and text count one by one and are kept or
    dropped together; rows without an id are kept only if no row with an id
    has their text. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    marks = written(_with_marks(texts, "_text").select("_length", "_prefix"), "text_marks")
    row, mask = _bit(F.col("_hash"))
    marked = (_with_marks(texts, "_text").withColumn("_hash", F.xxhash64("_length", "_prefix"))
              .withColumn("_row", row)
              .join(F.broadcast(_shared_marks(marks)), "_row", "left"))
    digest = F.sha2("_norm", 256)
    needed = F.when(F.col("_bits").bitwiseAND(mask) != 0, digest)
    rows = written(marked.select("_id", "_length", "_prefix", F.coalesce(needed, F.lit("")).alias("_digest"),
                                 (digest if all_digests else needed).alias("text_sha256")), "text_digests")
    key = ["_length", "_prefix", "_digest"]
    groups = rows.groupBy(*key).agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, key).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        F.col("_length").alias("text_length"), F.col("_prefix").alias("prefix_hash"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents to keep, with all their columns, one row for each text."""
    keep = (exact_copies(docs, id_col, text).filter("kept")
            .select(F.col(id_col).alias("_keep"), F.col("text_length").alias("_keep_length"),
                    F.col("prefix_hash").alias("_keep_prefix"), "text_sha256").distinct())
    marked = _with_marks(set_apart(docs), f"in_{text}")
    joined = marked.join(keep, F.col(f"in_{id_col}").eqNullSafe(F.col("_keep"))
                         & (F.col("_length") == F.col("_keep_length"))
                         & (F.col("_prefix") == F.col("_keep_prefix"))
                         & (F.col("text_sha256").isNull() | (F.sha2("_norm", 256) == F.col("text_sha256"))))
    one = Window.partitionBy(f"in_{id_col}", "_length", "_prefix", "text_sha256").orderBy(F.lit(1))
    return put_back(joined.withColumn("_copy", F.row_number().over(one)).filter("_copy = 1"), docs.columns)


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job: the group of equal texts of every document."""
    return exact_copies(read_table(spark, root, "documents"), all_digests=True)
