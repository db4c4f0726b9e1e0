"""Evaluation metrics of direction, probability, move and strategy over a
predictions table, per caller-chosen key (symbol and fold by default).

Every metric is an ordinary hash aggregate of conditional expressions, so all
of them for one key come out of a single partial-then-final aggregate. Only
the exact ROC AUC needs a second aggregate, over distinct scores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import round_half_even, safe_div

KEYS = ["symbol", "fold"]
#: Equal parts of the scores from 0 to 1 that the ROC AUC is added up from.
SCORE_RANGES = 1024


def _p():
    return F.col("direction_prob")


def _y():
    return F.col("target_direction")


def _r():
    return F.col("target_return")


def UP():
    return _p() > 0.5


def CORRECT():
    return UP() == (_y() == 1)


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


def labelled(preds: DataFrame) -> DataFrame:
    return preds.filter(_y().isNotNull())


def classification_aggs() -> list[Column]:
    tp = F.count_if(UP() & (_y() == 1))
    fp = F.count_if(UP() & (_y() == 0))
    tn = F.count_if(~UP() & (_y() == 0))
    fn = F.count_if(~UP() & (_y() == 1))
    return [tp.alias("_tp"), fp.alias("_fp"), tn.alias("_tn"), fn.alias("_fn"),
            F.count(F.lit(1)).alias("n")]


def classification_columns() -> list[Column]:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("_tp", "_fp", "_tn", "_fn"))
    prec = zero_if_null(safe_div(tp, tp + fp))
    rec = zero_if_null(safe_div(tp, tp + fn))
    return [
        zero_if_null(safe_div(tp + tn, F.col("n").cast("double"))).alias("accuracy"),
        prec.alias("precision_bull"),
        zero_if_null(safe_div(tn, tn + fn)).alias("precision_bear"),
        rec.alias("recall"),
        zero_if_null(safe_div(F.lit(2.0) * prec * rec, prec + rec)).alias("f1"),
    ]


def classification_metrics(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Accuracy, precision of up and of down calls, recall and F1; a zero
    denominator gives 0. A probability of exactly 0.5 is a down call."""
    agg = labelled(preds).groupBy(*keys).agg(*classification_aggs())
    return agg.select(*keys, "n", *classification_columns())


def roc_auc(preds: DataFrame, keys: list[str] = KEYS, one_class: float = 0.5) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney): the share of (positive, negative) pairs
    ranked correctly, ties counting one half; ``one_class`` when a class is
    missing. Rows are first counted per distinct score, then a running sum of
    negatives below each score replaces any pairing of rows. It runs within
    narrow ranges of scores and then over the ranges, so that a key with very
    many scores is no single task."""
    ranged = [*keys, "_range"]
    by_score = (labelled(preds).groupBy(*keys, "direction_prob")
                .agg(F.count_if(_y() == 1).alias("pos"), F.count_if(_y() == 0).alias("neg"))
                .withColumn("_range", F.floor(_p() * SCORE_RANGES)))

    def wins(within, order):
        w = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.col("pos") * F.coalesce(F.sum("neg").over(w), F.lit(0))

    inside = (by_score.withColumn("_wins", wins(ranged, "direction_prob") + F.col("pos") * F.col("neg") * F.lit(0.5))
              .groupBy(*ranged).agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "_wins")]))
    agg = (inside.withColumn("_wins", F.col("_wins") + wins(keys, "_range"))
           .groupBy(*keys).agg(F.sum("_wins").alias("wins"), F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("wins") / (F.col("P") * F.col("N"))).otherwise(F.lit(one_class))
    return agg.select(*keys, auc.alias("roc_auc"))


def brier_aggs() -> list[Column]:
    return [F.avg(F.when(_y().isNotNull(), F.pow(_p() - _y(), 2))).alias("brier_score")]


def brier_score(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return labelled(preds).groupBy(*keys).agg(*brier_aggs())


def high_conf_aggs(hi: float = 0.65, lo: float = 0.35) -> list[Column]:
    confident = _y().isNotNull() & ((_p() > hi) | (_p() < lo))
    return [F.avg(F.when(confident, CORRECT().cast("double"))).alias("high_conf_accuracy"),
            F.count_if(confident).alias("high_conf_n")]


def high_confidence_accuracy(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Accuracy and count of calls with p > 0.65 or p < 0.35; NULL accuracy
    when there are none."""
    return labelled(preds).groupBy(*keys).agg(*high_conf_aggs())


def conviction_sweep(preds: DataFrame, thresholds=None, keys: list[str] = ("symbol",),
                     min_n: int = 5) -> DataFrame:
    """Per key and threshold t: count, accuracy and share of calls with
    p > t or p < 1 - t, kept when the count reaches ``min_n``. All thresholds
    come from one aggregate pass, then are unpacked into rows."""
    thresholds = thresholds or config.CONVICTION_THRESHOLDS
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_all")]
    for i, t in enumerate(thresholds):
        # 1 - t as the decimal it denotes (1 - 0.55 is 0.44999999999999996 in floats)
        sel = (_p() > t) | (_p() < round(1.0 - t, 12))
        aggs += [F.count_if(sel).alias(f"_n{i}"), F.count_if(sel & CORRECT()).alias(f"_c{i}")]
    agg = labelled(preds).groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_n{i}").alias("n"),
                              F.col(f"_c{i}").alias("c"))
                     for i, t in enumerate(thresholds)])
    out = agg.select(*keys, "_all", F.inline(rows))
    return (out.filter(F.col("n") >= min_n)
            .select(*keys, "threshold", "n",
                    (F.col("c") / F.col("n")).alias("accuracy"),
                    (F.col("n") / F.col("_all")).alias("share")))


def correlation_aggs() -> list[Column]:
    m = F.col("expected_move")
    both = m.isNotNull() & _r().isNotNull()
    mm, rr = F.when(both, m), F.when(both, _r())
    return [F.count_if(both).alias("_pairs"), F.covar_pop(mm, rr).alias("_cov"),
            F.stddev_pop(mm).alias("_sm"), F.stddev_pop(rr).alias("_sr"),
            # Deviations merged from several tasks need not come out as 0.
            ((F.min(mm) == F.max(mm)) | (F.min(rr) == F.max(rr))).alias("_constant")]


def correlation_column() -> Column:
    corr = safe_div(F.col("_cov"), F.col("_sm") * F.col("_sr"))
    return F.when(F.col("_pairs") <= 2, F.lit(0.0)).when(~F.col("_constant"), corr).alias("move_correlation")


def move_correlation(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Pearson correlation of predicted and realised returns over complete
    pairs; 0 with two pairs or fewer, NULL when a side is constant."""
    return preds.groupBy(*keys).agg(*correlation_aggs()).select(*keys, correlation_column())


def strategy_aggs() -> list[Column]:
    pnl = F.when(_r().isNotNull(), F.when(UP(), _r()).otherwise(-_r()))
    return [F.avg(pnl).alias("avg_return_per_signal"), F.sum(pnl).alias("total_return"),
            F.stddev_pop(pnl).alias("_sd")]


def sharpe_column() -> Column:
    return (F.col("avg_return_per_signal") / (F.col("_sd") + F.lit(1e-8))
            * F.lit(math.sqrt(252.0))).alias("sharpe_approx")


def strategy_returns(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Long when the call is up, short otherwise: mean, plain sum and
    annualised Sharpe ratio (population deviation), without costs."""
    agg = preds.filter(_r().isNotNull()).groupBy(*keys).agg(*strategy_aggs())
    return agg.select(*keys, "avg_return_per_signal", "total_return", sharpe_column())


def accuracy_by_regime(preds: DataFrame, keys: list[str] = KEYS, min_n: int = 5) -> DataFrame:
    agg = (labelled(preds).groupBy(*keys, "regime")
           .agg(F.avg(CORRECT().cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n")))
    return agg.filter(F.col("n") >= min_n)


FOLD_COLUMNS = [
    "symbol", "fold", "test_start", "test_end", "n", "accuracy", "precision_bull",
    "precision_bear", "recall", "f1", "roc_auc", "brier_score", "high_conf_accuracy",
    "high_conf_n", "move_correlation", "avg_return_per_signal", "total_return",
    "sharpe_approx", "by_regime",
]


def fold_metrics(preds: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One report row per key combining every metric above.

    The conditional metrics come from one aggregate over all rows (each
    applies its own row filter inside the aggregate); AUC and the per-regime
    map are two small aggregates joined back on the key.
    """
    lab = _y().isNotNull()
    tp = F.count_if(lab & UP() & (_y() == 1)).alias("_tp")
    fp = F.count_if(lab & UP() & (_y() == 0)).alias("_fp")
    tn = F.count_if(lab & ~UP() & (_y() == 0)).alias("_tn")
    fn = F.count_if(lab & ~UP() & (_y() == 1)).alias("_fn")
    main = preds.groupBy(*keys).agg(
        F.min("date").alias("test_start"), F.max("date").alias("test_end"),
        tp, fp, tn, fn, F.count_if(lab).alias("n"), *brier_aggs(), *high_conf_aggs(),
        *correlation_aggs(), *strategy_aggs())
    main = main.select(*keys, "test_start", "test_end", "n", *classification_columns(),
                       "brier_score", "high_conf_accuracy", "high_conf_n", correlation_column(),
                       "avg_return_per_signal", "total_return", sharpe_column())
    regimes = (accuracy_by_regime(preds, keys)
               .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
                   "regime", F.struct("accuracy", "n")))).alias("by_regime")))
    out = (main.join(roc_auc(preds, keys), keys, "left")
               .join(regimes, keys, "left"))
    empty = F.create_map().cast("map<string,struct<accuracy:double,n:bigint>>")
    rest = [c for c in FOLD_COLUMNS if c not in ("symbol", "fold")]
    return out.withColumn("by_regime", F.coalesce(F.col("by_regime"), empty)).select(*keys, *rest)


def fold_summary(folds: DataFrame, metrics: list[str] | None = None,
                 keys: list[str] = ("symbol",)) -> DataFrame:
    """Across-fold mean, population std, min and max of each metric (rounded
    half-even to 4 places; NULLs skipped) and the fold count."""
    metrics = metrics or config.SUMMARY_METRICS
    keys = list(keys)
    counted = folds.withColumn("n_folds", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    long = counted.select(*keys, "n_folds",
                        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                    F.col(m).cast("double").alias("value"))
                                           for m in metrics])))
    agg = long.groupBy(*keys, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.first("n_folds").alias("n_folds"))
    return agg.select(*keys, "metric", *[round_half_even(c, 4).alias(c)
                                         for c in ("mean", "std", "min", "max")],
                      F.col("n_folds").cast("bigint").alias("n_folds"))


def horizon_agreement(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """How often daily and weekly probabilities point the same way, and how
    often the daily call is then right, per symbol and level: 'agree' for both
    strictly on one side of 0.5, 'strong' for both beyond 0.6 or 0.4. Levels
    with too few pairs (10 and 5) are left out."""
    d, w = F.col("direction_prob"), F.col("weekly_prob")
    side = lambda low, high: ((d > high) & (w > high)) | ((d < low) & (w < low))
    hit = ((d > 0.5) == (F.col("target_direction") == 1)).cast("double")
    levels = [("agree", side(0.5, 0.5), 10), ("strong", side(0.4, 0.6), 5)]
    pairs = daily.filter("target_direction is not null").join(weekly, ["symbol", "date"])
    counted = pairs.groupBy("symbol").agg(F.count("*").alias("_all"), *[
        F.struct(F.lit(name).alias("level"), F.count_if(at).alias("n"), F.avg(F.when(at, hit)).alias("accuracy"),
                 F.lit(least).alias("least")).alias(name) for name, at, least in levels])
    return (counted.select("symbol", "_all", F.explode(F.array(*[name for name, _, _ in levels])).alias("v"))
            .filter("v.n > v.least")
            .select("symbol", "v.level", "v.n", (F.col("v.n") / F.col("_all")).alias("share"), "v.accuracy"))
