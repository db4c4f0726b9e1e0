"""Aligning context series to the target instruments' trading calendars.

Context (dollar, rates, macro surprises, volatility, sentiment) is computed
once per date. A date-keyed table holds at most one row per calendar day, so
its size is bounded by the calendar (about 250 rows a year), not by data
volume; that bound is what makes the explicit broadcasts below safe, and it is
why the few windows over the dollar calendar may run without a partition key.
The per-symbol spine keeps its hash partitioning by symbol through the
broadcast joins, so carrying values forward costs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import forward_fill, ret, symbol_window


def W():
    return symbol_window()


def _own_returns(bars: DataFrame, symbols: list[str], periods=(1,)) -> DataFrame:
    """close/close[k] - 1 for each symbol over its own rows."""
    w = Window.partitionBy("symbol").orderBy("date")
    b = bars.filter(F.col("symbol").isin(symbols)).select("symbol", "date", "close")
    return b.withColumns({f"r{k}": ret(F.col("close"), F.lag("close", k).over(w))
                          for k in periods})


def _wide(long: DataFrame, symbols: list[str], values: list[str]) -> DataFrame:
    """One row per date, ``<symbol>_<value>`` columns and ``<symbol>_n`` row
    presence counts, from a single pivot aggregate."""
    aggs = [F.first(v).alias(v) for v in values] + [F.count(F.lit(1)).alias("n")]
    return long.groupBy("date").pivot("symbol", symbols).agg(*aggs)


def presence(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """A one-row table of ``has_<symbol>`` flags: does the symbol have any bar."""
    present = bars.filter(F.col("symbol").isin(symbols)).groupBy().agg(
        *[F.max((F.col("symbol") == s).cast("int")).alias(f"has_{s}") for s in symbols])
    return present.select(*[F.coalesce(F.col(f"has_{s}"), F.lit(0)).cast("boolean").alias(f"has_{s}")
                            for s in symbols], F.lit(1).alias("_one"))


def with_flags(df: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach the one-row flag table to every row (a broadcast equi-join)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(flags), "_one").drop("_one")


def dollar_features(bars: DataFrame) -> DataFrame:
    """Dollar returns on the dollar index's calendar (negated EUR/USD returns
    on EUR/USD's calendar when the index has no bars at all), with EUR/USD and
    USD/JPY returns carried onto it."""
    syms = ["dxy", "eurusd", "usdjpy"]
    wide = _wide(_own_returns(bars, syms, (1, 5)), syms, ["r1", "r5"])
    wide = with_flags(wide, presence(bars, ["dxy"]))
    has = F.col("has_dxy")
    cal = wide.filter(F.when(has, F.col("dxy_n").isNotNull()).otherwise(F.col("eurusd_n").isNotNull()))
    w = Window.orderBy("date")
    return cal.select(
        "date",
        F.when(has, F.col("dxy_r1")).otherwise(-F.col("eurusd_r1")).alias("dxy_return"),
        F.when(has, F.col("dxy_r5")).otherwise(-F.col("eurusd_r5")).alias("dxy_5d_momentum"),
        forward_fill("eurusd_r1", w, 0.0).alias("eurusd_return"),
        forward_fill("usdjpy_r1", w, 0.0).alias("usdjpy_return"))


YIELD_SERIES = {"y2": "us_2y_yield", "y10": "us_10y_yield",
                "real": "us_10y_real_yield", "be": "us_10y_breakeven"}


def yield_features(calendar: DataFrame, observations: DataFrame) -> DataFrame:
    """First differences of yield levels on the calendar's dates, without
    filling: a missing level makes two changes NULL."""
    names = list(YIELD_SERIES.values())
    levels = (observations.filter(F.col("series_id").isin(names))
              .groupBy("date").pivot("series_id", names).agg(F.first("value")))
    j = calendar.select("date").join(F.broadcast(levels), "date", "left")
    w = Window.orderBy("date")

    def d(c):
        return F.col(c) - F.lag(c).over(w)

    curve = F.col("us_10y_yield") - F.col("us_2y_yield")
    return j.withColumn("_curve", curve).select(
        "date",
        d("us_2y_yield").alias("yield_2y_change"),
        d("us_10y_yield").alias("yield_10y_change"),
        d("us_10y_real_yield").alias("real_yield_change"),
        d("us_10y_breakeven").alias("breakeven_change"),
        d("_curve").alias("curve_2s10s_change"))


def target_spine(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bar-store rows of the scored (role 'target') instruments."""
    targets = instruments.filter(F.col("role") == "target").select("symbol")
    return bars.join(targets, "symbol", "left_semi")


def carry_join(spine: DataFrame, right: DataFrame, cols: list[str], default=None,
               mode: str = "spine") -> DataFrame:
    """Join date-keyed columns onto each symbol's spine, carry the last
    non-null value forward along the spine, then apply a default.

    ``mode="spine"`` keeps only values dated on a spine date; ``"asof"`` also
    lets a value dated between spine dates (a weekend release) reach the next
    spine date.
    """
    right = right.select("date", *cols)
    if mode == "asof":
        # Fill the context onto every calendar day between its first and last
        # date (bounded by the calendar), so an equi-join on the spine date
        # sees the latest value dated on or before it.
        days = right.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
            F.explode(F.sequence("lo", "hi")).alias("date"))
        w = Window.orderBy("date")
        right = days.join(right, "date", "left").select(
            "date", *[forward_fill(c, w).alias(c) for c in cols])
    j = spine.join(F.broadcast(right), "date", "left")
    return j.withColumns({c: forward_fill(c, W(), default) for c in cols})


def macro_features(spine: DataFrame, releases: DataFrame, mode: str = "spine") -> DataFrame:
    """Latest standardised surprise of each indicator on the spine, 0 before
    the first release."""
    names = [i for i, _ in config.MACRO_FEATURES]
    wide = (releases.filter(F.col("indicator").isin(names))
            .groupBy(F.col("release_date").alias("date"))
            .pivot("indicator", names).agg(F.first("surprise_std")))
    wide = wide.select("date", *[F.col(i).alias(f) for i, f in config.MACRO_FEATURES])
    return carry_join(spine, wide, [f for _, f in config.MACRO_FEATURES], 0.0, mode)


RISK_SYMBOLS = ["vix", "silver_spot", "spx", "crude_oil"]


def risk_features(spine: DataFrame, bars: DataFrame) -> DataFrame:
    """VIX and silver: carry the level, then take the change (a gap gives 0).
    Equities and oil: take the return on their own rows, then carry it (a gap
    repeats it), 0 before the first. A wholly absent VIX or silver gives 0."""
    wide = _wide(_own_returns(bars, RISK_SYMBOLS, (1,)), RISK_SYMBOLS, ["close", "r1"])
    wide = wide.select("date", "vix_close", "silver_spot_close", "spx_r1", "crude_oil_r1")
    j = with_flags(spine.join(F.broadcast(wide), "date", "left"),
                   presence(bars, ["vix", "silver_spot"]))
    j = j.withColumns({
        "_vix": forward_fill("vix_close", W()),
        "_silver": forward_fill("silver_spot_close", W()),
        "spx_return": forward_fill("spx_r1", W(), 0.0),
        "oil_return": forward_fill("crude_oil_r1", W(), 0.0),
    })

    def change(level, flag):
        return F.when(F.col(flag), ret(F.col(level), F.lag(level).over(W()))).otherwise(F.lit(0.0))

    return (j.withColumn("vix_change", change("_vix", "has_vix"))
             .withColumn("silver_return", change("_silver", "has_silver_spot"))
             .drop("vix_close", "silver_spot_close", "spx_r1", "crude_oil_r1", "_vix", "_silver",
                   "has_vix", "has_silver_spot"))


SENTIMENT_FEATURES = ["geopolitical_tension", "fed_hawkishness", "inflation_scare", "risk_off",
                      "safe_haven_demand"]


def sentiment_features(spine: DataFrame, daily: DataFrame, mode: str = "spine") -> DataFrame:
    """The five sentiment scores carried along the spine, neutral 50 by default."""
    return carry_join(spine, daily, SENTIMENT_FEATURES, 50.0, mode)
