"""Per-symbol technical indicators over the bar store.

Every function takes bars (symbol, date, open, high, low, close, ...) and
returns them with indicator columns added. All windows share one
``partitionBy(symbol).orderBy(date)`` specification, so a chain of them costs
one shuffle and one sort. Offsets count rows (stored bars), not days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantloom.functions.columns import (
    ret, rolling, safe_div, symbol_window, trailing, with_full_history_ema,
)


def W():
    return symbol_window()


def lag(c: str, k: int = 1):
    return F.lag(c, k).over(W())


def bar_returns(bars: DataFrame) -> DataFrame:
    prev_close = lag("close")
    return bars.withColumns({
        "daily_return": ret(F.col("close"), prev_close),
        "overnight_return": safe_div(F.col("open") - prev_close, prev_close),
        "intraday_return": safe_div(F.col("close") - F.col("open"), F.col("open")),
        "range_ratio": safe_div(F.col("high") - F.col("low"), F.col("close")),
    })


def momentum(bars: DataFrame, periods=(5, 20, 60)) -> DataFrame:
    return bars.withColumns({f"momentum_{k}d": ret(F.col("close"), lag("close", k))
                             for k in periods})


def true_range(bars: DataFrame) -> DataFrame:
    pc = lag("close")
    return bars.withColumn("tr", F.greatest(F.col("high") - F.col("low"),
                                            F.abs(F.col("high") - pc),
                                            F.abs(F.col("low") - pc)))


def atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Simple mean of the true range over ``period`` rows, and ATR / close."""
    b = true_range(bars)
    b = b.withColumn("atr", rolling(F.avg("tr"), "tr", W(), period))
    return b.withColumn(f"atr_{period}", safe_div(F.col("atr"), F.col("close"))).drop("tr")


def realized_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    b = bars if "daily_return" in bars.columns else bar_returns(bars)
    return b.withColumn(f"realized_vol_{n}d",
                        rolling(F.stddev_samp("daily_return"), "daily_return", W(), n)
                        * F.lit(math.sqrt(252.0)))


def rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """RSI from simple means of gains and losses; NULL when there are no losses."""
    change = F.coalesce(F.col("close") - lag("close"), F.lit(0.0))
    frame = trailing(W(), period)
    g = F.avg(F.greatest(change, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-change, F.lit(0.0))).over(frame)
    enough = F.count(F.lit(1)).over(frame) == period
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_div(g, loss))
    return bars.withColumn(f"rsi_{period}", F.when(enough & (loss != 0), value))


def macd_slope(bars: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """MACD of weight-normalised EMAs over each symbol's whole history and its
    row-on-row change."""
    b = bars.withColumn("_rn", F.row_number().over(W()) - 1)
    b = with_full_history_ema(b, "close", fast, "_ema_fast")
    b = with_full_history_ema(b, "close", slow, "_ema_slow")
    b = b.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow"))
    return (b.withColumn("macd_slope", F.col("macd") - lag("macd"))
             .drop("_rn", "_ema_fast", "_ema_slow"))


def ma_trend(bars: DataFrame, n: int = 50, slope_lag: int = 5) -> DataFrame:
    b = bars.withColumn(f"ma_{n}", rolling(F.avg("close"), "close", W(), n))
    m = F.col(f"ma_{n}")
    return b.withColumns({
        f"ma_{n}_slope": safe_div(m - lag(f"ma_{n}", slope_lag), lag(f"ma_{n}", slope_lag)),
        f"dist_from_ma{n}": safe_div(F.col("close") - m, m),
    })


def breakout(bars: DataFrame, n: int = 20) -> DataFrame:
    """1 when the close beats the highest high of the previous n rows, else 0
    (also during warm-up or with a NULL in the frame)."""
    prev = W().rowsBetween(-n, -1)
    full = F.count("high").over(prev) == n
    hit = full & (F.col("close") > F.max("high").over(prev))
    return bars.withColumn(f"breakout_{n}d", F.when(hit, 1).otherwise(0).cast("int"))


def next_day_targets(bars: DataFrame) -> DataFrame:
    def nxt(c):
        return F.lead(c, 1).over(W())

    r = ret(nxt("close"), F.col("close"))
    b = bars.withColumn("target_return", r)
    tr = F.col("target_return")
    return b.withColumns({
        "target_direction": F.when(tr.isNotNull(), F.when(tr > 0, 1).otherwise(0)).cast("int"),
        "target_abs_return": F.abs(tr),
        "target_range": safe_div(nxt("high") - nxt("low"), F.col("close")),
    })


def weekly_targets(bars: DataFrame, horizon: int = 5) -> DataFrame:
    b = bars if "daily_return" in bars.columns else bar_returns(bars)
    ahead = W().rowsBetween(1, horizon)
    total = F.when(F.count("daily_return").over(ahead) == horizon,
                   F.sum("daily_return").over(ahead))
    b = b.withColumn("target_weekly_return", total)
    t = F.col("target_weekly_return")
    return b.withColumn("target_weekly_direction",
                        F.when(t.isNotNull(), F.when(t > 0, 1).otherwise(0)).cast("int"))


PRICE_FEATURES = [
    "daily_return", "overnight_return", "intraday_return", "momentum_5d", "momentum_20d",
    "momentum_60d", "atr_14", "realized_vol_20d", "range_ratio", "rsi_14", "macd_slope",
    "ma_50_slope", "dist_from_ma50", "breakout_20d",
]


def price_features(bars: DataFrame) -> DataFrame:
    """The 14 price features of the feature table, in one window pass."""
    b = bar_returns(bars)
    b = momentum(b)
    b = atr(b)
    b = realized_volatility(b)
    b = rsi(b)
    b = macd_slope(b)
    b = ma_trend(b)
    b = breakout(b)
    return b


__all__ = [
    "bar_returns", "momentum", "atr", "realized_volatility", "rsi", "macd_slope",
    "ma_trend", "breakout", "next_day_targets", "weekly_targets", "price_features",
    "PRICE_FEATURES",
]
