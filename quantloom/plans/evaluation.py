"""Evaluation jobs over the walk-forward prediction log: per-fold metrics, the
fold report, across-fold summaries, the fold calendar and signal scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import latest_rows
from quantloom.operators import alignment as al
from quantloom.operators import calibration as cal
from quantloom.operators import metrics as m
from quantloom.operators import scoring as sc
from quantloom.operators import signals as sg
from quantloom.session import checkpointed, table_path
from quantloom.sources import bars as src
from quantloom.sources.tables import Tables


def _preds(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).prediction_log


def classification_metrics(spark, root):
    return m.classification_metrics(_preds(spark, root))


def roc_auc(spark, root):
    return m.roc_auc(_preds(spark, root))


def brier_score(spark, root):
    return m.brier_score(_preds(spark, root))


def high_confidence_accuracy(spark, root):
    return m.high_confidence_accuracy(_preds(spark, root))


def conviction_sweep(spark, root):
    return m.conviction_sweep(_preds(spark, root))


def move_correlation(spark, root):
    return m.move_correlation(_preds(spark, root))


def strategy_returns(spark, root):
    return m.strategy_returns(_preds(spark, root))


def accuracy_by_regime(spark, root):
    return m.accuracy_by_regime(_preds(spark, root)).select(
        "symbol", "fold", "regime", "accuracy", "n")


def calibrated_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log with probabilities that mean what they say."""
    return cal.calibrated_probabilities(_preds(spark, root))


def export_report(folds: DataFrame, summary: DataFrame, path: str,
                  report_config: dict | None = None) -> None:
    """Write the fold report: one CSV row per fold (the regime map as JSON
    text) and one JSON document per symbol holding the run's configuration,
    the across-fold summary and the folds. Both overwrite, so a rerun is safe.
    """
    (folds.withColumn("by_regime", F.to_json("by_regime"))
        .write.mode("overwrite").option("header", True).csv(path + "/folds_csv"))
    cfg = F.struct(*[F.lit(v).alias(k) for k, v in (report_config or {}).items()]) \
        if report_config else F.struct(F.lit(None).cast("string").alias("note"))
    per_fold = folds.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in folds.columns if c != "symbol"])),
                     lambda a, b: a["fold"] - b["fold"]).alias("folds"))
    agg = summary.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct(
        "metric", F.struct("mean", "std", "min", "max")))).alias("aggregate"),
        F.first("n_folds").alias("n_folds"))
    (per_fold.join(agg, "symbol", "left").select("symbol", cfg.alias("config"), "n_folds",
                                                 "aggregate", "folds")
        .write.mode("overwrite").json(path + "/report_json"))


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold metrics of the prediction log, exported as the fold report."""
    folds = checkpointed(m.fold_metrics(_preds(spark, root)))
    summary = m.fold_summary(folds)
    export_report(folds, summary, table_path(spark, "backtest_report", root),
                  {"predictions": "prediction_log", "call_threshold": 0.5,
                   "high_confidence_band": "p > 0.65 or p < 0.35"})
    return folds


def fold_summary(spark, root):
    return m.fold_summary(m.fold_metrics(_preds(spark, root)))


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    spine = al.target_spine(src.bar_store(t.price_bars), t.instruments)
    return sg.walk_forward_folds(spine, config.WALK_FORWARD_START)


def bias_score(spark, root):
    return _preds(spark, root).select("prediction_id", sc.bias_score().alias("bias_score"))


def confidence_score(spark, root):
    p = _preds(spark, root).select("prediction_id", sc.confidence_score().alias("confidence"))
    return p.withColumn("confidence_label", sc.confidence_label("confidence"))


def horizon_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the daily and the weekly model agree, from their stored
    predictions; of repeated ones the newest counts."""
    t = Tables(spark, root)
    newest = lambda rows, *cols: latest_rows(rows.select("symbol", "date", "prediction_id", *cols), ["symbol", "date"],
                                             "prediction_id").drop("prediction_id")
    daily = newest(t.prediction_log, "direction_prob", "target_direction")
    weekly = newest(t.weekly_prediction_log, F.col("direction_prob").alias("weekly_prob"))
    return m.horizon_agreement(daily, weekly)
