"""Default parameters of the signal system.

Everything the system is tuned by lives here as plain data, so a caller can
pass other values to the operators instead of editing code.
"""

from __future__ import annotations

# The ten named rate series kept side by side in the wide rates table.
RATE_SERIES = [
    "us_2y_yield", "us_5y_yield", "us_10y_yield", "us_30y_yield",
    "us_10y_real_yield", "us_10y_breakeven", "us_5y_breakeven",
    "fed_funds_rate", "ted_spread", "high_yield_spread",
]

# How each macro indicator's level becomes its reported measure.
# yoy: 100*(v/v[12]-1); diff: v-v[1]; mom: 100*(v/v[1]-1);
# annualized: 400*(v/v[1]-1); level: v.
MACRO_TRANSFORMS = {
    "CPI": "yoy",
    "Core_CPI": "yoy",
    "PPI": "yoy",
    "PCE": "yoy",
    "Core_PCE": "yoy",
    "NFP": "diff",
    "Retail_Sales": "mom",
    "GDP": "annualized",
    "Unemployment": "level",
    "ISM_Manufacturing": "level",
    "Initial_Claims": "level",
    "Consumer_Confidence": "level",
}

# Macro surprise columns of the feature table, as (indicator, feature name).
MACRO_FEATURES = [
    ("CPI", "cpi_surprise"),
    ("NFP", "nfp_surprise"),
    ("Core_PCE", "pce_surprise"),
    ("ISM_Manufacturing", "ism_surprise"),
    ("Retail_Sales", "retail_surprise"),
    ("Initial_Claims", "claims_surprise"),
    ("Unemployment", "unemployment_surprise"),
    ("GDP", "gdp_surprise"),
]

# Market regimes in model class-id order (0..6).
REGIMES = [
    "risk_off", "usd_dominant", "real_yield_driven", "inflation_scare",
    "fed_event", "range_bound", "trend",
]

# News search queries pooled each day, in pool order, and the per-query cap.
NEWS_QUERIES = ["gold price", "federal reserve", "inflation", "geopolitical"]
NEWS_PER_QUERY = 50
NEWS_LANGUAGE = "en"

# Topic keyword lists; a keyword hits when it is a substring of the
# lower-cased "title description" text. Score = hits / list size.
TOPIC_KEYWORDS = {
    "gold": ["gold", "xauusd", "gold price", "bullion", "precious metal",
             "gold futures", "comex gold"],
    "inflation": ["inflation", "cpi", "consumer prices", "price index",
                  "cost of living", "pce"],
    "fed": ["federal reserve", "fed", "fomc", "powell", "rate hike",
            "rate cut", "monetary policy", "interest rate"],
    "geopolitical": ["war", "conflict", "sanctions", "military", "missile",
                     "attack", "invasion", "nuclear", "tension"],
    "recession": ["recession", "slowdown", "downturn", "contraction",
                  "economic decline", "gdp decline"],
    "banking": ["bank failure", "banking crisis", "bank run", "credit crunch",
                "financial stress", "liquidity"],
    "risk_off": ["safe haven", "flight to safety", "risk aversion",
                 "market crash", "sell-off", "panic"],
    "oil": ["oil price", "crude oil", "opec", "petroleum", "energy prices",
            "oil supply"],
    "usd": ["dollar", "usd", "dxy", "dollar index", "greenback",
            "dollar strength", "dollar weakness"],
}

# Tone word lists, matched against distinct whole words (no stemming).
# Multi-word phrases can never match a single word and are left out.
POSITIVE_WORDS = ["surge", "rally", "gain", "soar", "jump", "rise", "bullish",
                  "strong", "boom", "recovery"]
NEGATIVE_WORDS = ["crash", "plunge", "fall", "drop", "decline", "bearish",
                  "weak", "slump", "collapse", "fear"]
HAWKISH_WORDS = ["hike", "tighten", "hawkish", "restrictive"]
DOVISH_WORDS = ["cut", "ease", "dovish", "accommodative", "pivot", "pause"]

# Subscription tiers: look-back caps (days) of the signal history view.
TIER_HISTORY_CAP = {"free": 7, "pro": 90, "premium": 365}
DEFAULT_HISTORY_CAP = 7

# Snapshot look-back in bars for target and context symbols.
SNAPSHOT_TARGET_BARS = 250
SNAPSHOT_CONTEXT_BARS = 60
SNAPSHOT_MIN_BARS = 50

# Moving-average periods of the snapshot's MA readings.
MA_PERIODS = [9, 21, 50, 100, 200]

# Conviction thresholds of the conviction sweep.
CONVICTION_THRESHOLDS = [0.55, 0.60, 0.65, 0.70]

# Walk-forward defaults.
WALK_FORWARD_START = "2022-01-01"
WALK_FORWARD_BLOCK_DAYS = 90
WALK_FORWARD_MIN_TRAIN = 250
WALK_FORWARD_MIN_TEST = 10

# Fold metrics summarised across folds.
SUMMARY_METRICS = ["accuracy", "roc_auc", "brier_score", "f1",
                   "avg_return_per_signal", "sharpe_approx", "high_conf_accuracy"]

MODEL_VERSION = "2.4"
