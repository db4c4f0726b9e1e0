"""Signal-table jobs: merge fresh scores, settle outcomes, export documents,
and the read-side views behind the signal and dashboard screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.operators import signals as sg
from quantloom.plans.prices import refresh_bars
from quantloom.session import table_path
from quantloom.sources import bars as src
from quantloom.sources.sinks import month_of, overwrite_partitions, replace_keys
from quantloom.sources.tables import Tables

SIGNAL_AS_OF = "2026-06-24"
EXPORT_COLS = ["symbol", "signal_date", "bias_score", "direction_probability",
               "expected_move_pct", "confidence", "confidence_label", "regime",
               "regime_probability", "model_version"]


def merged_signals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sg.upsert_signals(t.signal_history, t.signal_updates)


def write_signals(signals: DataFrame, path: str) -> DataFrame:
    """Write rows into the signal table, kept by month of signal date. Stored
    rows of other signals stay, so jobs that score different days share the
    table, and a run after a stop writes the same rows again, never a second
    copy."""
    return replace_keys(signals, path, sg.KEY, "month", month_of("signal_date")).drop("month")


def upsert_signals(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_signals(spark, root)
    table = write_signals(merged, table_path(spark, "signals", root))
    return table.join(merged.select(*sg.KEY), sg.KEY, "left_semi").select(
        *sg.KEY, *sg.PREDICTION_COLS, *sg.ACTUAL_COLS, "updated_at")


def evening_settlement_job(spark: SparkSession, root: str, as_of: str = "2026-06-30") -> DataFrame:
    """After the close: refresh the bars, settle open signals and store them."""
    settled = sg.with_outcomes(merged_signals(spark, root), refresh_bars(spark, root, as_of))
    path = table_path(spark, "settled_signals", root)
    rows = settled.select(*sg.KEY, "direction_probability", *sg.ACTUAL_COLS, "next_return", "next_correct")
    overwrite_partitions(rows.withColumn("month", month_of("signal_date")).hint("rebalance", "month"), path, ["month"])
    return spark.read.parquet(path).select(*rows.columns)


def export_signals(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per merged signal, in a folder per signal date;
    only the dates being exported are replaced."""
    rows = merged_signals(spark, root).select(*EXPORT_COLS)
    write_documents(rows, table_path(spark, "signal_documents", root))
    return rows


def write_documents(rows: DataFrame, path: str) -> None:
    """Every column goes into each document, NULLs and the date included."""
    document = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    documents = rows.select(document.alias("value"), F.col("signal_date").alias("date"))
    overwrite_partitions(documents.hint("rebalance", "date"), path, ["date"], fmt="text")


def settle_signals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    settled = sg.settle_signals(t.signal_history, src.bar_store(t.price_bars))
    return settled.select(*sg.KEY, *sg.ACTUAL_COLS)


def signal_on(spark: SparkSession, root: str, as_of: str = SIGNAL_AS_OF,
              tier: str = "free") -> DataFrame:
    return sg.signal_on(Tables(spark, root).signal_history, as_of, tier).select(
        "symbol", "signal_date", "bias_score", "direction_probability", "confidence",
        "confidence_label", "regime")


def signal_history_window(spark: SparkSession, root: str, as_of: str = SIGNAL_AS_OF,
                          days: int = 30, tier: str = "pro") -> DataFrame:
    return sg.signal_history_window(Tables(spark, root).signal_history, as_of, days, tier).select(
        "symbol", "signal_date", "bias_score", "direction_probability", "confidence_label",
        "regime", "was_correct")


def recent_signals(spark: SparkSession, root: str, as_of: str = SIGNAL_AS_OF,
                   tier: str = "pro") -> DataFrame:
    return sg.recent_signals(Tables(spark, root).signal_history, as_of, tier).select(
        "symbol", F.col("rank").cast("int").alias("rank"), "signal_date", "bias_score", "regime")


def signal_performance(spark: SparkSession, root: str, as_of: str = SIGNAL_AS_OF,
                       period: int = 30) -> DataFrame:
    return sg.signal_performance(Tables(spark, root).signal_history, as_of, period)


def trailing_hit_rate(spark: SparkSession, root: str, as_of: str = SIGNAL_AS_OF,
                      days: int = 30) -> DataFrame:
    return sg.trailing_hit_rate(Tables(spark, root).signal_history, as_of, days)


def upcoming_events(spark: SparkSession, root: str, as_of: str = "2026-06-22",
                    days: int = 7) -> DataFrame:
    return sg.upcoming_events(Tables(spark, root).event_calendar, as_of, days).select(
        "event_id", F.col("position").cast("int").alias("position"), "event_date", "event_time",
        "event_name", "event_type", "impact")


def latest_weekly_outlook(spark: SparkSession, root: str) -> DataFrame:
    return sg.latest_weekly_outlook(Tables(spark, root).weekly_outlooks).select(
        "symbol", "outlook_id", "week_start", "daily_forecasts", "narrative", "risk_events")
