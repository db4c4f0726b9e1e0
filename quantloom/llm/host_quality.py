"""Document quality rules whose weight depends on the host's record.

Every document is measured against a few rules. One of them, the base rule,
always decides. The others are weak evidence: a page with many symbols may be
junk or a table. How often a host's documents break any rule tells which, so
failures are summed by host, each host's rate is shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves, and the verdict on
the host goes back to its documents: the weak rules remove documents of
distrusted hosts only. A document that breaks no rule always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm import wordscan
from quantloom.llm.tables import only_chosen, read_table, text_hash, written

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def measures(block: wordscan.Block) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for the texts of a block."""
    data, n_words = block.data, np.diff(block.words)
    letters = ~block.space & ((data & 0xC0) != 0x80)

    edge = np.zeros(len(data) + 1, bool)
    edge[:-1] = data == 10
    line_ends = np.union1d(np.flatnonzero(edge), block.cuts[1:])
    line_starts = np.concatenate(([0], line_ends[:-1] + (edge[line_ends[:-1]])))
    written_bytes = np.concatenate(([0], np.cumsum(~block.space)))
    worded = written_bytes[line_ends] > written_bytes[np.minimum(line_starts, line_ends)]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    text = np.searchsorted(block.cuts, line_starts, side="right") - 1
    lines = block.hashes(line_starts, line_ends) + wordscan.mixed(text.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[first] = False

    grams, whole = block.grams(WINDOW)
    at = np.flatnonzero(whole)
    owner = block.text_of_word()[at].astype(np.uint64)
    repeated = np.zeros(len(grams), bool)
    repeated[at] = wordscan.seen_before_or_after(grams[at] + wordscan.mixed(owner))
    return [n_words, block.count(letters), block.count(_IS_SYMBOL[data]),
            np.bincount(text[again], minlength=block.n)[:block.n],
            block.count_words(wordscan.covered(repeated, WINDOW))]


def with_measures(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` and the measures of each text; a null text counts as empty."""
    kept = docs.select(*keep)
    names = kept.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"{m} bigint" for m in MEASURES])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measures(b) for b in wordscan.blocks(batch.column(len(names)))]
            if parts:
                cols = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(names)] + cols, names + MEASURES)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(scan, schema)


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def weak_failed() -> Column:
    """Signs of junk that good pages show as well: many symbols, repeated
    lines, or words far from the usual length."""
    return ((10 * F.col("n_symbols") > F.col("n_words"))
            | (5 * F.col("n_dup_lines") * WINDOW > F.col("n_words"))
            | (F.col("word_chars") < 2 * F.col("n_words"))
            | (F.col("word_chars") > 15 * F.col("n_words")))


def host_verdicts(failures: DataFrame, limit: float) -> DataFrame:
    """One row per host: documents, failures, shrunk rate, and whether it is
    distrusted. ``failures`` has ``host`` and a boolean ``failed``.

    The beta prior has the mean and variance of the hosts' own rates, less the
    variance that chance alone gives them. Without hosts that differ, every
    host gets the common rate.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("host_docs"),
                                         F.sum(F.col("failed").cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    prior = hosts.agg(
        (F.sum("host_failures") / F.sum("host_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1.0 / F.col("host_docs")).alias("chance"))
    room = F.col("mean") * (1 - F.col("mean"))
    real = F.greatest(F.col("spread") - room * F.col("chance"), room * 1e-3)
    weight = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(room, real) - 1, F.lit(1.0)))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = ((F.col("host_failures") + F.col("mean") * F.col("weight"))
              / (F.col("host_docs") + F.col("weight")))
    # The prior is one row.
    return (hosts.join(F.broadcast(prior))
            .select("host", "host_docs", "host_failures", shrunk.alias("host_rate"),
                    (shrunk > limit).alias("host_distrusted")))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    host: str = "source", host_limit: float = 0.05) -> DataFrame:
    """One row per document row: its id and ``text_hash``, the measures,
    ``base_failed``, ``weak_failed``, the host's record and ``kept``.

    A null or empty text has no words and fails the base rule. Documents
    without a host share one record. Repeated rows are judged one by one and
    all count in the record. A host needs fewer than ``host_limit`` failures per
    document to be trusted. Other columns are not read.
    """
    rows = written(with_measures(docs, text, [F.col(id_col), F.col(host).alias("_host"),
                                               text_hash(text).alias("text_hash")])
                   .withColumn("base_failed", base_failed())
                   .withColumn("weak_failed", weak_failed()), "document_measures")
    verdicts = host_verdicts(rows.select(F.col("_host").alias("host"),
                                         (F.col("base_failed") | F.col("weak_failed")).alias("failed")),
                             host_limit)
    joined = rows.join(verdicts, F.col("_host").eqNullSafe(F.col("host")), "left")
    return joined.drop("_host").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("weak_failed") & F.col("host_distrusted")))


def good_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that pass, with all their columns."""
    return only_chosen(docs, judge_documents(docs, id_col, text, **options).filter("kept"), id_col, text)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Job: the quality verdict on every document."""
    return judge_documents(read_table(spark, root, "documents"))
