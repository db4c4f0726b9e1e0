"""Exact values and properties of the operators on small frames built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantloom.operators import indicators as ind
from quantloom.operators import macro as mc
from quantloom.operators import metrics as m
from quantloom.operators import news as nw
from quantloom.operators import signals as sg
from quantloom.operators import snapshot as sn


def weekdays(n, start=dt.date(2020, 1, 6)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark, closes, symbol="gold_spot", highs=None, lows=None):
    days = weekdays(len(closes))
    rows = [(symbol, d, c, (highs[i] if highs else c + 1.0), (lows[i] if lows else c - 1.0), c, None)
            for i, (d, c) in enumerate(zip(days, closes))]
    return spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, volume double")


# ---------------------------------------------------------------- scores


# ---------------------------------------------------------------- news

# Headlines below are made up for the test. Topic scores are keywords found over
# keywords listed; tone counts positive against negative words.
HEADLINES = [
    ("Bullion could soar after the mine closures", {"gold": 1 / 7}, 1.0, 0.0),
    ("Missile test renews nuclear worries near the strait", {"geopolitical": 2 / 9}, 0.0, 0.0),
    ("Powell says monetary policy may pause this autumn", {"fed": 2 / 8}, 0.0, -1.0),
    ("Exports boom while wages gain pace", {}, 1.0, 0.0),
    ("Flight to safety and panic follow the slump", {"risk_off": 2 / 6}, -1.0, 0.0),
]


def test_headline_topics_and_tone(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), t, "") for t, *_ in HEADLINES],
                               "query_date date, title string, description string")
    out = {r["title"]: r for r in nw.score_articles(df).collect()}
    for title, topics, tone, fed_tone in HEADLINES:
        got = out[title]
        assert {k: pytest.approx(v) for k, v in topics.items()} == dict(got["topics"])
        assert got["tone"] == tone and got["fed_tone"] == fed_tone
    assert out[HEADLINES[0][0]]["is_gold_relevant"]
    assert out[HEADLINES[1][0]]["is_geopolitical"]
    assert out[HEADLINES[2][0]]["is_fed_relevant"]


def test_substring_topics_and_whole_word_tone(spark):
    # "award" holds "war"; "écut" is one word, not "cut"; phrases never hit tone lists.
    df = spark.createDataFrame([(dt.date(2024, 1, 2), "An award for écut higher for longer", "")],
                               "query_date date, title string, description string")
    r = nw.score_articles(df).first()
    assert r["is_geopolitical"] and r["fed_tone"] == 0.0


def test_dedupe_strips_keeps_case_and_drops_empty(spark):
    rows = [(dt.date(2024, 1, 2), 0, "gold price", 0, 1, "  Gold rises\t", None),
            (dt.date(2024, 1, 2), 1, "gold price", 1, 2, "Gold rises", "later copy"),
            (dt.date(2024, 1, 2), 2, "gold price", 2, 3, "GOLD rises", "other case"),
            (dt.date(2024, 1, 2), 3, "gold price", 3, 4, "   ", "empty")]
    pool = spark.createDataFrame(rows, "query_date date, pool_order int, query string, position int, "
                                       "article_id long, title string, description string")
    out = {r["title"]: r for r in nw.dedupe_articles(pool).collect()}
    assert set(out) == {"Gold rises", "GOLD rises"}
    assert out["Gold rises"]["pool_order"] == 0 and out["Gold rises"]["description"] == ""


def test_days_without_articles_are_neutral(spark):
    daily = nw.neutral_sentiment(spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date"))
    cal = nw.sentiment_calendar(daily.limit(0), "2024-01-03", 2)
    rows = cal.collect()
    assert len(rows) == 3
    assert all(r["geopolitical_tension"] == 50.0 and r["total_articles"] == 0 for r in rows)


# ---------------------------------------------------------------- macro

def test_macro_surprise_example(spark):
    levels = list(range(100, 111)) + [115]
    rows = [("Unemployment", dt.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(levels)]
    obs = spark.createDataFrame(rows, "series_id string, date date, value double")
    rel = mc.macro_releases(obs).orderBy("release_date").collect()
    assert [r["surprise"] for r in rel] == [1.0, 1.5] + [2.0] * 8 + [6.0]
    assert rel[3]["surprise_std"] == pytest.approx(4.0)
    assert rel[-1]["surprise_std"] == pytest.approx(17.7791, abs=1e-4)


# ---------------------------------------------------------------- indicators

def test_rsi_bounds_and_warmup(spark):
    rng = random.Random(7)
    closes, c = [], 100.0
    for _ in range(100):
        c += rng.gauss(0, 1)
        closes.append(c)
    out = ind.rsi(bars_frame(spark, closes)).orderBy("date").collect()
    values = [r["rsi_14"] for r in out]
    assert values[:13] == [None] * 13
    assert all(0 <= v <= 100 for v in values[13:] if v is not None)


def test_atr_of_a_constant_range(spark):
    # Every bar spans 5 around a close of 50.
    out = ind.atr(bars_frame(spark, [50.0] * 20, highs=[53.0] * 20, lows=[48.0] * 20)).orderBy("date").collect()
    assert [r["atr_14"] for r in out[:13]] == [None] * 13
    assert [r["atr_14"] for r in out[13:]] == [pytest.approx(0.1)] * 7


def test_rising_closes(spark):
    df = bars_frame(spark, [100.0 + i for i in range(30)])
    batch = ind.rsi(df).orderBy("date").collect()
    snap = sn.snapshot_rsi(df).orderBy("date").collect()
    assert all(r["rsi_14"] is None for r in batch)
    assert snap[-1]["rsi_14"] == pytest.approx(100 - 100 / (1 + 1 / 0.001), abs=0.05)


def test_constant_closes(spark):
    df = bars_frame(spark, [50.0] * 210)
    last = sn.ma_signals(sn.bollinger(sn.macd_state(sn.snapshot_rsi(df)))).orderBy(
        F.col("date").desc()).first()
    assert last["position"] == 50.0
    assert last["state"] == "Bearish"
    assert last["rsi_14"] == 0.0
    assert {m_["signal"] for m_ in last["ma_signals"]} == {"Bearish"}


def test_breakout_counts_twenty_rows_back(spark):
    closes = [100.0] * 40
    highs = [100.5] * 40
    highs[19] = 110.0  # exactly 20 rows before row 39
    closes[39] = 109.0
    df = bars_frame(spark, closes, highs=highs, lows=[99.0] * 40)
    feat = ind.breakout(df).orderBy("date").collect()[-1]["breakout_20d"]
    pats = sn.chart_patterns(sn.snapshot_rsi(df)).orderBy("date").collect()[-1]["patterns"]
    assert feat == 0
    assert any(p["name"] == "20-Day Breakout" for p in pats)


def test_windows_do_not_leak_between_symbols(spark):
    a = bars_frame(spark, [100.0 + math.sin(i) for i in range(80)], "a")
    b = bars_frame(spark, [50.0 + math.cos(i) for i in range(80)], "b")
    both = ind.price_features(a.unionByName(b).repartition(3)).filter("symbol = 'a'")
    alone = ind.price_features(a)
    cols = ["date"] + ind.PRICE_FEATURES
    assert sorted(both.select(cols).collect()) == sorted(alone.select(cols).collect())


def test_last_row_targets_are_null(spark):
    out = ind.weekly_targets(ind.next_day_targets(bars_frame(spark, [1.0 + i for i in range(10)])))
    last = out.orderBy(F.col("date").desc()).first()
    assert last["target_return"] is None and last["target_direction"] is None
    assert last["target_weekly_return"] is None


def test_macd_uses_full_history(spark):
    closes = [100 + 10 * math.sin(i / 7) for i in range(1500)]
    out = ind.macd_slope(bars_frame(spark, closes)).orderBy("date").collect()
    a12, a26 = 2 / 13, 2 / 27
    num12 = den12 = num26 = den26 = 0.0
    for i, c in enumerate(closes):
        num12, den12 = num12 * (1 - a12) + c, den12 * (1 - a12) + 1
        num26, den26 = num26 * (1 - a26) + c, den26 * (1 - a26) + 1
        if i in (0, 700, 1499):
            assert out[i]["macd"] == pytest.approx(num12 / den12 - num26 / den26, abs=1e-9)


# ---------------------------------------------------------------- metrics and folds

def test_fold_summary_golden(spark):
    rows = [("x", 13, 35 / 62), ("x", 14, 39 / 64), ("x", 15, 29 / 63), ("x", 16, 27 / 54)]
    folds = spark.createDataFrame(rows, "symbol string, fold int, accuracy double")
    out = m.fold_summary(folds, ["accuracy"]).first()
    assert (out["mean"], out["std"], out["n_folds"]) == (0.5336, 0.0574, 4)


def test_walk_forward_fold_dates_golden(spark):
    first, last = dt.date(2021, 1, 1), dt.date(2026, 3, 17)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = spark.createDataFrame([("x", d) for d in days], "symbol string, date date")
    folds = {r["fold"]: r for r in sg.walk_forward_folds(rows, "2022-01-01").collect()}
    assert [str(folds[k]["test_start"]) for k in (13, 14, 15, 16)] == [
        "2025-03-29", "2025-06-28", "2025-09-27", "2025-12-27"]
    assert str(folds[16]["test_end"]) == "2026-03-17"


def test_auc_ties_and_one_class(spark):
    rows = [("s", 1, 0.6, 1), ("s", 1, 0.6, 0), ("s", 1, 0.4, 0), ("s", 2, 0.7, 1)]
    preds = spark.createDataFrame(rows, "symbol string, fold int, direction_prob double, target_direction int")
    out = {r["fold"]: r["roc_auc"] for r in m.roc_auc(preds).collect()}
    assert out == {1: 0.75, 2: 0.5}


def test_correlation_constant_side_is_null(spark):
    rows = [("s", 1, 0.01, 0.02), ("s", 1, 0.01, -0.01), ("s", 1, 0.01, 0.03)]
    preds = spark.createDataFrame(rows, "symbol string, fold int, expected_move double, target_return double")
    assert m.move_correlation(preds).first()["move_correlation"] is None


# ---------------------------------------------------------------- signals

SIG = ("symbol string, signal_date date, bias_score double, direction_probability double, "
       "expected_move_pct double, confidence double, confidence_label string, regime string, "
       "regime_probability double, bullish_drivers array<struct<name:string,impact:double,detail:string>>, "
       "bearish_drivers array<struct<name:string,impact:double,detail:string>>, member_probs array<double>, "
       "model_version string")


def test_upsert_keeps_actuals_and_is_idempotent(spark):
    d = dt.date(2024, 7, 1)
    stored = spark.createDataFrame(
        [("g", d, 5.0, 0.6, 0.1, 0.5, "medium", "trend", 0.4, [], [], [0.6], "2.3",
          0.01, True, True, dt.datetime(2024, 7, 1, 7))],
        SIG + ", actual_return double, actual_direction boolean, was_correct boolean, updated_at timestamp_ntz")
    updates = spark.createDataFrame(
        [(1, "g", d, 6.0, 0.7, 0.2, 0.6, "medium", "trend", 0.5, None, [], [0.7], "2.4",
          dt.datetime(2024, 7, 1, 8))],
        "update_id long, " + SIG + ", scored_at timestamp_ntz")
    once = sg.upsert_signals(stored, updates)
    twice = sg.upsert_signals(once, updates)
    r = once.first()
    assert (r["bias_score"], r["actual_return"], r["was_correct"], r["bullish_drivers"]) == (6.0, 0.01, True, [])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_linear_macd_state_equals_the_recursive_fold(spark):
    rng = random.Random(5)
    closes = [100 + 5 * math.sin(i / 9) + rng.gauss(0, 0.5) for i in range(700)]
    for i in (3, 260, 261, 499, 500, 650):
        closes[i] = None  # gaps the window must skip
    df = bars_frame(spark, [c if c is not None else 0.0 for c in closes]).withColumn(
        "close", F.when(F.col("close") == 0.0, None).otherwise(F.col("close")))
    cols = ["date", "macd", "macd_prev", "state"]
    fast = sorted(sn.macd_state(df).select(cols).collect())
    slow = sorted(sn.macd_state_by_fold(df).select(cols).collect())
    assert fast == slow


# ---------------------------------------------------------------- newest rows

def test_latest_rows_equals_brute_force(spark):
    from quantloom.functions.columns import latest_rows
    rng = random.Random(7)
    # One hot key holds most rows; days repeat, so the second field breaks ties.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", rng.randrange(30),
             rng.randrange(1000), rng.choice([None, 1.5, -2.0])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "key string, day int, seq int, value double")
    got = latest_rows(df, ["key"], F.struct("day", "seq")).collect()
    want = {}
    for r in rows:
        if r[0] not in want or (r[1], r[2]) > (want[r[0]][1], want[r[0]][2]):
            want[r[0]] = r
    assert sorted(tuple(r) for r in got) == sorted(want.values())
    assert latest_rows(df, ["key"], "day").columns == ["key", "day", "seq", "value"]


# ---------------------------------------------------------------- exact rounding

def test_round_double_exact_equals_python_round(spark):
    import struct
    from quantloom.functions.columns import round_double_exact
    rng = random.Random(11)
    vals = [40.15, 60.35, 105.25, 96.75, -234.75, 2.675, 0.0, -0.05, None, float("nan")]
    for _ in range(3000):
        t = (rng.randrange(-10**6, 10**6) + 0.5) / 10 ** rng.choice([1, 2])
        bits = struct.unpack("<q", struct.pack("<d", t))[0]
        # The tie itself and its one-ulp neighbours on both sides.
        vals += [t] + [struct.unpack("<d", struct.pack("<q", bits + d))[0] for d in (-1, 1)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for places in (1, 2):
        for r in df.select("x", round_double_exact("x", places).alias("r")).collect():
            if r.x is None or math.isnan(r.x):
                assert r.r is None or math.isnan(r.r)
            else:
                assert r.r == round(r.x, places), (r.x, places)


def test_bollinger_bands_round_true_half_cent_ties_to_even(spark):
    # Ten closes of 10.00 and ten of 10.03: mid 10.015, sd 0.015, so the bands
    # are exactly 10.045 and 9.985, which round half-even to 10.04 and 9.98.
    closes = [10.00, 10.03] * 10
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    last = sn.bollinger(df).orderBy(F.col("date").desc()).first()
    assert (last["upper"], last["lower"]) == (10.04, 9.98)
    assert last["position"] == round((10.03 - 9.98) / (10.04 - 9.98) * 100, 1)


# ---------------------------------------------------------------- robustness

@pytest.mark.parametrize("missing, slope_input", [(201, -0.1392971), (277, -0.1903576)])
def test_macd_survives_long_gaps(spark, missing, slope_input):
    from quantloom.functions.columns import with_full_history_ema

    closes = [100.0 + i % 7 if i < 553 - missing else None for i in range(553)]
    df = spark.createDataFrame([("a", i, i, c) for i, c in enumerate(closes)],
                               "symbol string, date int, _rn int, close double")
    df = with_full_history_ema(with_full_history_ema(df, "close", 12, "fast"), "close", 26, "slow")
    row = df.filter("date = 552").first()
    assert row["fast"] - row["slow"] == pytest.approx(slope_input, abs=1e-7)


def test_correlation_with_a_constant_side_is_null(spark):
    from quantloom.operators import metrics

    rows = [(f"s{i % 40}", 1, 0.1 + (i % 40) / 7, (i * 37 % 101) / 1000) for i in range(4000)]
    preds = (spark.createDataFrame(rows, "symbol string, fold int, expected_move double, target_return double")
             .repartition(7))
    assert metrics.move_correlation(preds).filter("move_correlation is not null").count() == 0


def test_signal_documents_hold_every_field(spark, tmp_path):
    import json

    from quantloom.plans.signals import write_documents

    rows = spark.createDataFrame([("a", dt.date(2024, 5, 6), None)], "symbol string, signal_date date, bias_score double")
    write_documents(rows, str(tmp_path / "docs"))
    text = spark.read.text(str(tmp_path / "docs" / "date=2024-05-06")).first()["value"]
    assert json.loads(text) == {"symbol": "a", "signal_date": "2024-05-06", "bias_score": None}


def test_malformed_bar_dates_are_left_out(spark):
    from quantloom.sources import bars

    body = '{"values":[{"datetime":"not a date","close":"1"},{"datetime":"2024-05-06","close":"2"}]}'
    raw = spark.createDataFrame([(1, "a", dt.datetime(2024, 5, 7), 200, body)],
                                "payload_id long, symbol string, requested_at timestamp, http_status int, payload string")
    assert [r["close"] for r in bars.parse_quote_payloads(raw).collect()] == [2.0]


@pytest.mark.parametrize("price", [100.0, 1e7, 1e10])
def test_averages_and_bands_of_large_prices(spark, price):
    closes = [price * (1 + i / 1000) for i in range(210)]
    bars = spark.createDataFrame([("a", dt.date(2020, 1, 1) + dt.timedelta(i), c) for i, c in enumerate(closes)],
                                 "symbol string, date date, close double")
    row = sn.bollinger(sn.ma_cross(sn.ma_signals(bars))).orderBy(F.col("date").desc()).first()
    assert row["cross"] == "bullish"
    assert {m["period"]: m["value"] for m in row["ma_signals"]}[200] == pytest.approx(sum(closes[-200:]) / 200, abs=0.006)
    last = np.array(closes[-20:])
    assert row["upper"] == pytest.approx(last.mean() + 2 * last.std(), abs=0.006, rel=1e-12)
    assert row["lower"] == pytest.approx(last.mean() - 2 * last.std(), abs=0.006, rel=1e-12)
