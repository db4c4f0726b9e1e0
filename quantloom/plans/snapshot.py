"""Technical snapshot jobs: the look-back bars, each indicator of the
snapshot, the rule score and its derived outputs, and the full record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom import config
from quantloom.operators import snapshot as sn
from quantloom.sources import bars as src
from quantloom.sources.tables import Tables

KEY = ["symbol", "date"]
SNAPSHOT_AS_OF = "2026-06-24"


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return src.bar_store(Tables(spark, root).price_bars)


def trailing_bars(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return sn.trailing_bars(src.bar_store(t.price_bars), t.instruments, as_of)


def snapshot_rsi(spark, root):
    return sn.snapshot_rsi(_bars(spark, root)).select(*KEY, "rsi_14", "rsi_7")


def macd_state(spark, root):
    return sn.macd_state(_bars(spark, root)).select(*KEY, "macd", "macd_prev", "state")


def bollinger(spark, root):
    return sn.bollinger(_bars(spark, root)).select(*KEY, "upper", "lower", "position")


def ma_signals(spark, root):
    # A plain inline would filter on the size of the array first and compute it twice.
    return (sn.ma_signals(_bars(spark, root))
            .select(*KEY, F.inline_outer("ma_signals")).filter("period is not null")
            .select(*KEY, F.col("period").cast("int").alias("period"), "value", "signal",
                    "distance_pct"))


def ma_cross(spark, root):
    return sn.ma_cross(_bars(spark, root)).select(*KEY, "cross")


def support_resistance(spark, root):
    return sn.support_resistance(_bars(spark, root)).select(
        *KEY, "resistance_2", "resistance_1", "support_1", "support_2", "pivot")


def cross_asset_context(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = src.bar_store(t.price_bars)
    targets = t.instruments.filter(F.col("role") == "target").select("symbol")
    rows = bars.join(targets, "symbol", "left_semi").select(*KEY, "close")
    return sn.cross_asset_context(rows, bars).select(
        *KEY, "dxy_ch", "vix", "vix_ch", "spx_r", "oil_r", "silver_r", "price_ratio")


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sn.technical_snapshot(src.bar_store(t.price_bars), t.instruments,
                                 config.SNAPSHOT_MIN_BARS)


def technical_snapshot(spark, root):
    return _snapshot(spark, root)


def chart_patterns(spark, root):
    return sn.chart_patterns(sn.snapshot_rsi(_bars(spark, root))).select(*KEY, "patterns")


def snapshot_regime(spark, root):
    return _snapshot(spark, root).select(*KEY, "regime")


def rule_drivers(spark, root):
    return _snapshot(spark, root).select(*KEY, "bullish_drivers", "bearish_drivers")


def rule_score(spark, root):
    return _snapshot(spark, root).select(*KEY, "daily_bias")


def weekly_bias(spark, root):
    return _snapshot(spark, root).select(*KEY, "weekly_bias", "weekly_probability",
                                         "weekly_confidence")


def five_day_forecast(spark, root):
    return _snapshot(spark, root).select(
        *KEY, F.posexplode("five_day_forecast").alias("day", "f")).select(
        *KEY, F.col("day").cast("int").alias("day"), F.col("f.date").alias("forecast_date"),
        "f.bias", "f.expected_move_pct", "f.price_target", "f.confidence")
