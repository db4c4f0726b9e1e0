"""Mixing sources to target weights by entropy balancing.

Each source has a target in words. Among all ways to repeat or drop documents
that meet it, the one closest to taking every document once, in relative
entropy, takes a document at the rate exp(tilt * size), twice at most, with one
tilt per source. The tilts solve a convex dual problem; Newton steps run for
all sources at once over the counts of (source, size), which hold everything
the problem needs, however many documents there are. Rates then become whole
copies, so that each source's words still meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom.llm.ordering import with_total_before
from quantloom.llm.tables import put_back, read_table, set_apart, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = [5.0, 2.0, 1.0]
MOST_COPIES = 2
SALTS = 64
#: Newton stops when every source's words are this near their target.
TOLERANCE = 1e-5
MOST_STEPS = 60


def _source_key(source: Column) -> Column:
    """Sorts like the source by code point, with NULL last."""
    return F.when(source.isNull(), F.lit("b")).otherwise(F.concat(F.lit("a"), source))


def source_targets(sizes: DataFrame, share: float, weights: list[float]) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    Weights repeat along the sources in code point order. A target beyond
    ``MOST_COPIES`` times its source's size is cut to that, and what it loses is
    shared among the others by weight, until none is beyond.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_one", F.lit(1))
    ranked = with_total_before(sources, ["source"], "_one", "_rank")
    weighted = written(ranked.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
        .alias("weight")), "weighted_sources")
    limit = F.col("source_size") * MOST_COPIES
    level, cut = 0.0, -1
    while True:
        over = F.col("weight") * level > limit
        row = weighted.agg((F.sum("source_size") * share).alias("all"), F.count_if(over).alias("cut"),
                           F.sum(F.when(over, limit)).alias("fixed"), F.sum(F.when(~over, F.col("weight"))).alias("free")).first()
        if row["cut"] == cut or not row["free"]:
            break
        cut = row["cut"]
        level = (row["all"] - (row["fixed"] or 0)) / row["free"]
    return weighted.select("source", "source_size", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))


def _rate() -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.col("tilt") * F.col("size") / F.col("scale")))


def tilted_rates(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``rate`` to the counts of (source, size).

    A Newton step that leaves the interval known to hold the answer is replaced
    by its middle, so the steps always converge.
    """
    spread = counts.groupBy("source").agg(
        F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("size") * F.col("size")), F.sum(F.col("n") * F.col("size"))),
                   F.lit(1.0)).alias("scale"))
    state = written(targets.join(spread, "source").select(
        "source", "source_size", "target", F.greatest("scale", F.lit(1.0)).alias("scale"), F.lit(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(False).alias("done")), "tilts")
    words = F.col("n") * F.col("size") * _rate()
    slope = F.when(_rate() < MOST_COPIES, words * F.col("size") / F.col("scale")).otherwise(0.0)
    for _ in range(MOST_STEPS):
        at = (counts.join(state.filter(~F.col("done")).select("source", "tilt", "scale"), "source")
              .groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        # Without one end of the interval, steps of doubling length look for it.
        middle = (F.when(low.isNull(), F.least(high * 2, high - 1)).when(high.isNull(), F.greatest(low * 2, low + 1))
                  .otherwise((low + high) / 2))
        inside = (newton > F.coalesce(low, newton - 1)) & (newton < F.coalesce(high, newton + 1)) & (F.abs(newton - F.col("tilt")) < 50)
        met = F.abs(gap) <= TOLERANCE * F.col("source_size")
        state = written(state.join(at, "source", "left").select(
            "source", "source_size", "target", "scale",
            F.when(F.col("done") | met, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), (F.col("done") | met).alias("done")), "tilts")
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    return (counts.join(state, "source")
            .withColumn("rate", F.when(full, float(MOST_COPIES)).otherwise(_rate()))
            .select("source", "source_size", "target", "size", "n", "rate"))


def whole_copies(rates: DataFrame) -> DataFrame:
    """Adds ``copies``, how often the documents of one source and size are
    taken in all.

    Running totals of the rates are rounded from the longest documents to the
    shortest, which leaves a source at most about one long document from its
    target. The shortest documents make up for that.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("source")
    total = F.sum(F.col("n") * F.col("rate")).over(down)
    rounded = (rates.withColumn("_sum", F.round(total).cast("long"))
               .withColumn("_copies", F.greatest(F.lit(0), F.least(
                   F.col("_sum") - F.coalesce(F.lag("_sum").over(Window.partitionBy("source").orderBy(F.desc("size"))), F.lit(0)),
                   F.col("n") * MOST_COPIES)))
               .withColumn("_gap", F.col("target") - F.sum(F.col("_copies") * F.col("size")).over(every)))
    more = F.col("_gap") > 0
    room = F.when(more, F.col("n") * MOST_COPIES - F.col("_copies")).otherwise(F.col("_copies"))
    before = F.sum(F.col("_room") * F.col("size")).over(up) - F.col("_room") * F.col("size")
    change = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(
        F.col("_room"), F.floor((F.abs("_gap") - F.col("_before")) / F.greatest("size", F.lit(1)))))).otherwise(0)
    return (rounded.withColumn("_room", room).withColumn("_before", before)
            .withColumn("copies", F.col("_copies") + F.when(more, change).otherwise(-change))
            .select("source", "source_size", "target", "size", "n", "copies"))


def _measured(apart: DataFrame, id_col: str, text: str, source: str) -> DataFrame:
    """Adds ``source``, ``size``, ``draw``, which orders equally long documents,
    and ``salt`` to documents set apart."""
    id_, text_ = F.col(f"in_{id_col}"), F.col(f"in_{text}")
    return apart.withColumns({
        "source": _source_key(F.col(f"in_{source}")),
        "size": F.coalesce(F.regexp_count(text_, F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": F.when(id_.isNull(), F.xxhash64(text_)).otherwise(F.xxhash64(id_)),
    }).withColumn("salt", F.pmod("draw", F.lit(SALTS)).cast("int"))


def _mix_plan(rows: DataFrame, share: float, weights: list[float]) -> DataFrame:
    """Copies of each (source, size), and the number of its documents before
    each salt."""
    salted = written(rows.groupBy("source", "size", "salt").agg(F.count("*").alias("m")), "size_counts")
    counts = salted.groupBy("source", "size").agg(F.sum("m").alias("n"))
    plan = whole_copies(tilted_rates(counts, source_targets(
        salted.select("source", (F.col("size") * F.col("m")).alias("size")), share, weights)))
    earlier = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    return (salted.withColumn("first", F.coalesce(F.sum("m").over(earlier), F.lit(0)))
            .join(plan, ["source", "size"]).drop("m"))


def _with_copies(rows: DataFrame, plan: DataFrame, id_col: str) -> DataFrame:
    """Adds ``copies`` and the plan's columns to measured documents.

    Documents of one source and size are numbered through their salts, which
    keeps each window small, and copies are spread evenly over the numbers.
    """
    place = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy("draw", f"in_{id_col}"))
    taken = lambda p: F.floor(p * F.col("copies") / F.col("n"))
    at = F.col("first") + F.col("place")
    return (rows.withColumn("place", place).join(plan, ["source", "size", "salt"])
            .withColumn("copies", (taken(at) - taken(at - 1)).cast("int")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                share: float = 1.5, weights: list[float] | None = None) -> DataFrame:
    """One row per document row: its id, ``size`` in words, ``source_size``,
    ``target`` of its source and ``copies``, how often the mix takes it.

    The mix has ``share`` times the words of all documents. A null text has no
    words and documents without words are taken by rate like others; documents
    without a source are a source of their own. Which of several equally long
    documents are taken depends on a hash of their ids, or of the texts of those
    without an id, so reruns agree. Repeated rows count one by one. Other columns
    are not read.
    """
    rows = written(_measured(set_apart(docs), id_col, text, source)
                   .select(f"`in_{id_col}`", "source", "size", "draw", "salt"), "document_sizes")
    return _with_copies(rows, _mix_plan(rows, share, weights or WEIGHTS), id_col).select(
        F.col(f"in_{id_col}").alias(id_col), "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                    share: float = 1.5, weights: list[float] | None = None) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it.
    Every row has copies of its own, also where rows share an id or have none."""
    rows = _measured(set_apart(docs), id_col, text, source)
    sizes = written(rows.select("source", "size", "salt"), "document_sizes")
    taken = _with_copies(rows, _mix_plan(sizes, share, weights or WEIGHTS), id_col).filter("copies > 0")
    return put_back(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Job: how many words the mix takes of every document."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
