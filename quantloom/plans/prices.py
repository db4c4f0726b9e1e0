"""Price jobs: the bar store, payload parsing, the incremental refresh and the
per-symbol indicator tables.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; jobs that persist a table write it under the shared storage root and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.operators import indicators as ind
from quantloom.session import checkpointed, table_path
from quantloom.sources import bars as src
from quantloom.sources.sinks import overwrite_partitions
from quantloom.sources.tables import Tables
from quantloom.sources.versions import current_version

KEY = ["symbol", "date"]


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned bar store computed from the raw bars."""
    return src.bar_store(Tables(spark, root).price_bars)


def write_bar_store(spark: SparkSession, root: str, path: str) -> None:
    """Write the bar store partitioned by year, and weekend bars to a
    quarantine table beside it. Overwrites, so a rerun after a stop is safe."""
    raw = Tables(spark, root).price_bars
    (src.bar_store(raw).withColumn("origin", F.lit("store")).withColumn("year", F.year("date"))
        .write.mode("overwrite").partitionBy("year").parquet(path + "/bars"))
    src.weekend_bars(raw).write.mode("overwrite").parquet(path + "/quarantine")


def bar_store(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(spark, "bar_store", root)
    write_bar_store(spark, root, path)
    return (spark.read.parquet(path + "/bars")
            .select("symbol", "date", *src.PRICE_COLS, "ingested_at"))


def parse_quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse refresh responses; write the bars and the rejected responses."""
    payloads = Tables(spark, root).quote_payloads
    path = table_path(spark, "payload_bars", root)
    src.parse_quote_payloads(payloads).write.mode("overwrite").parquet(path + "/bars")
    src.rejected_payloads(payloads).write.mode("overwrite").parquet(path + "/rejected")
    return spark.read.parquet(path + "/bars")


def refresh_bars(spark: SparkSession, root: str, as_of: str = "2026-06-30",
                 lookback_days: int = 3) -> DataFrame:
    """Merge freshly parsed bars into a bar store of their own.

    The store is built from the bars as they are now and built anew when they
    change. Only the year partitions that the fresh bars touch are read and
    rewritten. The merged rows are checkpointed before the write, so the job
    never overwrites the files it is reading, and a rerun after a stop writes
    the same partitions again instead of adding rows.
    """
    path = current_version(spark, "refreshed_bars", root, ["price_bars"],
                           lambda new: write_bar_store(spark, root, new)) + "/bars"
    stored = spark.read.parquet(path)
    fresh = checkpointed(src.parse_quote_payloads(Tables(spark, root).quote_payloads))
    touched = stored.join(F.broadcast(fresh.select(F.year("date").alias("year")).distinct()), "year", "left_semi")
    merged = src.merge_increment(touched, fresh, as_of, lookback_days)
    changed = checkpointed(merged.join(touched.select(*KEY, "ingested_at"), KEY, "left").withColumn("year", F.year("date")))
    overwrite_partitions(changed, path, ["year"])
    return spark.read.parquet(path).select(*KEY, *src.PRICE_COLS, F.coalesce("origin", F.lit("store")).alias("origin"))


def _indicator(spark: SparkSession, root: str, op, cols: list[str]) -> DataFrame:
    return op(stored_bars(spark, root)).select(*KEY, *cols)


def bar_returns(spark, root):
    return _indicator(spark, root, ind.bar_returns,
                      ["daily_return", "overnight_return", "intraday_return", "range_ratio"])


def momentum(spark, root):
    return _indicator(spark, root, ind.momentum, ["momentum_5d", "momentum_20d", "momentum_60d"])


def atr(spark, root):
    return _indicator(spark, root, ind.atr, ["atr", "atr_14"])


def realized_volatility(spark, root):
    return _indicator(spark, root, ind.realized_volatility, ["realized_vol_20d"])


def rsi(spark, root):
    return _indicator(spark, root, ind.rsi, ["rsi_14"])


def macd_slope(spark, root):
    return _indicator(spark, root, ind.macd_slope, ["macd", "macd_slope"])


def ma_trend(spark, root):
    return _indicator(spark, root, ind.ma_trend, ["ma_50", "ma_50_slope", "dist_from_ma50"])


def breakout(spark, root):
    return _indicator(spark, root, ind.breakout, ["breakout_20d"])


def next_day_targets(spark, root):
    return _indicator(spark, root, ind.next_day_targets,
                      ["target_return", "target_direction", "target_abs_return", "target_range"])


def weekly_targets(spark, root):
    return _indicator(spark, root, ind.weekly_targets,
                      ["target_weekly_return", "target_weekly_direction"])


def weekend_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekend-dated bars that the bar store sets aside, with the reason."""
    return src.weekend_bars(Tables(spark, root).price_bars).select(
        "symbol", "date", "bar_time", *src.PRICE_COLS, "ingested_at", "reason")


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Refresh responses that give no bars: broken JSON, an error body
    without values, or an empty values array."""
    return src.rejected_payloads(Tables(spark, root).quote_payloads)
