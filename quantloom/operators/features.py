"""The model feature table: 40 base features and four next-day targets per
target instrument and day, the 13 enhanced features, and regime labels.

The whole table is one plan: one shuffle of the target bars by symbol, the
price windows, broadcast joins of the date-keyed context, and the carry-forward
windows on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import forward_fill, rolling, symbol_window, trailing
from quantloom.operators import alignment as al
from quantloom.operators import indicators as ind


def W():
    return symbol_window()


DOLLAR_FEATURES = ["dxy_return", "dxy_5d_momentum", "eurusd_return", "usdjpy_return"]
YIELD_FEATURES = ["yield_2y_change", "yield_10y_change", "real_yield_change",
                  "breakeven_change", "curve_2s10s_change"]
MACRO_FEATURES = [f for _, f in config.MACRO_FEATURES]
RISK_FEATURES = ["vix_change", "spx_return", "oil_return", "silver_return"]
BASE_FEATURES = (ind.PRICE_FEATURES + DOLLAR_FEATURES + YIELD_FEATURES + MACRO_FEATURES
                 + RISK_FEATURES + al.SENTIMENT_FEATURES)
TARGETS = ["target_return", "target_direction", "target_abs_return", "target_range"]
WEEKLY_TARGETS = ["target_weekly_return", "target_weekly_direction"]
INTERACTIONS = ["gold_x_dxy", "gold_x_real_yield", "gold_x_vix", "dxy_x_real_yield",
                "vix_x_spx", "momentum_vol_ratio", "oil_x_inflation", "geo_x_safehaven"]
ZSCORE_INPUTS = ["daily_return", "dxy_return", "vix_change", "real_yield_change"]
ZSCORES = [f"{c}_zscore" for c in ZSCORE_INPUTS]
ENHANCED_FEATURES = BASE_FEATURES + INTERACTIONS + ZSCORES + ["gold_vs_spx_momentum"]


def build_features(bars: DataFrame, instruments: DataFrame, observations: DataFrame,
                   releases: DataFrame, daily_sentiment: DataFrame,
                   start: str | None = "2018-01-01", complete: bool = True) -> DataFrame:
    """The feature table of every target instrument and day.

    Price features and targets are computed over each target's own bars;
    dollar and yield changes join on equal date; macro surprises, risk moves
    and sentiment are carried along the target's calendar. With ``complete``
    the rows are then cut to ``start``, forward-filled and made complete.
    """
    spine = al.target_spine(bars, instruments)
    f = ind.next_day_targets(ind.price_features(spine))
    dollar = al.dollar_features(bars)
    yields = al.yield_features(dollar, observations)
    context = dollar.join(yields, "date", "left")
    f = f.join(F.broadcast(context), "date", "left")
    f = al.macro_features(f, releases)
    f = al.risk_features(f, bars)
    f = al.sentiment_features(f, daily_sentiment)
    f = f.select("symbol", "date", *BASE_FEATURES, *TARGETS)
    return complete_rows(f, start) if complete else f


def complete_rows(features: DataFrame, start: str | None = "2018-01-01",
                  feature_cols: list[str] | None = None) -> DataFrame:
    """Keep rows from ``start``, forward-fill the features (not the targets)
    per symbol, then drop rows that still miss a feature. The date filter runs
    first, so a row before ``start`` never fills a later one."""
    cols = feature_cols or [c for c in features.columns
                            if c not in ("symbol", "date") and not c.startswith("target_")]
    f = features if start is None else features.filter(F.col("date") >= F.lit(start).cast("date"))
    f = f.withColumns({c: forward_fill(c, W()) for c in cols})
    return f.dropna(subset=cols)


def interaction_features(features: DataFrame) -> DataFrame:
    """Cross-asset products of the enhanced model, each only when its inputs
    exist in the table."""
    c = F.col
    have = set(features.columns)
    specs = {
        "gold_x_dxy": (["daily_return", "dxy_return"], lambda: c("daily_return") * c("dxy_return")),
        "gold_x_real_yield": (["daily_return", "real_yield_change"],
                              lambda: c("daily_return") * c("real_yield_change")),
        "gold_x_vix": (["daily_return", "vix_change"], lambda: c("daily_return") * c("vix_change")),
        "dxy_x_real_yield": (["dxy_return", "real_yield_change"],
                             lambda: c("dxy_return") * c("real_yield_change")),
        "vix_x_spx": (["vix_change", "spx_return"], lambda: c("vix_change") * c("spx_return")),
        "momentum_vol_ratio": (["momentum_20d", "realized_vol_20d"],
                               lambda: c("momentum_20d") / (c("realized_vol_20d") + F.lit(0.001))),
        "oil_x_inflation": (["oil_return", "inflation_scare"],
                            lambda: c("oil_return") * c("inflation_scare") / F.lit(100.0)),
        "geo_x_safehaven": (["geopolitical_tension", "safe_haven_demand"],
                            lambda: (c("geopolitical_tension") / F.lit(100.0))
                            * (c("safe_haven_demand") / F.lit(100.0))),
    }
    return features.withColumns({name: expr() for name, (needs, expr) in specs.items()
                                 if set(needs) <= have})


def rolling_zscore(features: DataFrame, cols: list[str] | None = None, n: int = 20,
                   min_periods: int = 5) -> DataFrame:
    """(x - rolling mean) / (rolling sample std + 0.0001) over the last n rows,
    the current one included, once at least ``min_periods`` values exist."""
    cols = [x for x in (cols or ZSCORE_INPUTS) if x in features.columns]
    frame = trailing(W(), n)
    out = {}
    for x in cols:
        mean, sd = F.avg(x).over(frame), F.stddev_samp(x).over(frame)
        enough = F.count(x).over(frame) >= min_periods
        out[f"{x}_zscore"] = F.when(enough, (F.col(x) - mean) / (sd + F.lit(0.0001)))
    return features.withColumns(out)


def relative_momentum(features: DataFrame, n: int = 5) -> DataFrame:
    """Target momentum minus the n-row sum of equity returns."""
    spx = rolling(F.sum("spx_return"), "spx_return", W(), n)
    return features.withColumn("gold_vs_spx_momentum", F.col("momentum_5d") - spx)


def enhanced_features(features: DataFrame) -> DataFrame:
    """The 53-feature table of the two-horizon model, with weekly targets."""
    f = relative_momentum(rolling_zscore(interaction_features(features)))
    return ind.weekly_targets(f)


def regime_labels(features: DataFrame) -> DataFrame:
    """Rule-based regime of each row; the first matching rule wins and an
    absent input counts as 0."""
    def v(name):
        return F.coalesce(F.col(name), F.lit(0.0)) if name in features.columns else F.lit(0.0)

    label = (F.when((v("vix_change") > 0.05) & (v("spx_return") < -0.01), "risk_off")
              .when(F.abs(v("dxy_return")) > 0.005, "usd_dominant")
              .when(F.abs(v("real_yield_change")) > 0.03, "real_yield_driven")
              .when(F.abs(v("cpi_surprise")) > 1.5, "inflation_scare")
              .when(F.abs(v("momentum_20d")) > 0.04, "trend")
              .otherwise("range_bound"))
    return features.withColumn("regime_label", label)
