"""Enhanced features, regimes and the rule-based scores against plain Python
versions of their rules, on random rows that the tests make up."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quantloom.operators import features as ft
from quantloom.operators import metrics as m
from quantloom.operators import snapshot as sn
from quantloom.plans import models

START = dt.date(2024, 1, 1)
FEATURES = ["daily_return", "dxy_return", "real_yield_change", "vix_change", "spx_return", "momentum_20d", "realized_vol_20d",
            "oil_return", "inflation_scare", "geopolitical_tension", "safe_haven_demand", "momentum_5d", "cpi_surprise"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for symbol in ("a", "b"):
        for i in range(40):
            r = {f: rng.gauss(0, 0.02) for f in FEATURES}
            r |= {"cpi_surprise": rng.gauss(0, 1), "inflation_scare": 50 * rng.random(), "vix_change": rng.gauss(0.03, 0.05)}
            if i % 11 == 3:
                r["spx_return"] = None
            out.append({"symbol": symbol, "date": START + dt.timedelta(days=i), **r})
    return out


@pytest.fixture(scope="module")
def features(spark, rows):
    schema = "symbol string, date date, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def found(df):
    return {(r["symbol"], r["date"]): r for r in df.collect()}


def near(a, b):
    return a is b is None or a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_interactions(features, rows):
    out = found(ft.interaction_features(features))
    for r in rows:
        o = out[r["symbol"], r["date"]]
        assert near(o["gold_x_vix"], r["daily_return"] * r["vix_change"])
        assert near(o["vix_x_spx"], None if r["spx_return"] is None else r["vix_change"] * r["spx_return"])
        assert near(o["momentum_vol_ratio"], r["momentum_20d"] / (r["realized_vol_20d"] + 0.001))
        assert near(o["oil_x_inflation"], r["oil_return"] * r["inflation_scare"] / 100)
        assert near(o["geo_x_safehaven"], r["geopolitical_tension"] * r["safe_haven_demand"] / 10_000)
    assert "gold_x_dxy" not in ft.interaction_features(features.drop("dxy_return")).columns


def test_zscore_and_relative_momentum(features, rows):
    out = found(ft.relative_momentum(ft.rolling_zscore(features)))
    for k, r in enumerate(rows):
        i = k % 40
        last = [x["daily_return"] for x in rows[k - min(i, 19):k + 1]]
        z = (last[-1] - statistics.mean(last)) / (statistics.stdev(last) + 0.0001) if len(last) >= 5 else None
        o = out[r["symbol"], r["date"]]
        assert near(o["daily_return_zscore"], z)
        spx = [x["spx_return"] for x in rows[k - 4:k + 1]] if i >= 4 else [None]
        assert near(o["gold_vs_spx_momentum"], None if None in spx else r["momentum_5d"] - sum(spx))


def test_regime_labels(features, rows):
    def label(r):
        if r["vix_change"] > 0.05 and (r["spx_return"] or 0) < -0.01:
            return "risk_off"
        for name, limit, regime in (("dxy_return", 0.005, "usd_dominant"), ("real_yield_change", 0.03, "real_yield_driven"),
                                    ("cpi_surprise", 1.5, "inflation_scare"), ("momentum_20d", 0.04, "trend")):
            if abs(r[name]) > limit:
                return regime
        return "range_bound"

    out = found(ft.regime_labels(features))
    assert all(out[r["symbol"], r["date"]]["regime_label"] == label(r) for r in rows)
    assert len({label(r) for r in rows}) >= 4


def test_complete_rows_fill_features_only(spark):
    day = lambda n: START + dt.timedelta(days=n)
    df = spark.createDataFrame(
        [("a", day(-1), 1.0, 1.0, 1.0), ("a", day(0), None, 2.0, 1.0), ("a", day(1), 3.0, None, 1.0), ("a", day(2), None, None, None)],
        "symbol string, date date, x double, y double, target_return double")
    out = [tuple(r)[1:] for r in ft.complete_rows(df, str(START)).orderBy("date").collect()]
    assert out == [(day(1), 3.0, 2.0, 1.0), (day(2), 3.0, 2.0, None)]


SNAPSHOT = ("symbol string, date date, close double, rsi_14 double, ret5 double, ret20 double, atr_pct double, dxy_ch double, "
            "vix double, vix_ch double, spx_r double, oil_r double, macd double, macd_prev double, state string, position double, "
            "ma_signals array<struct<signal:string>>, patterns array<struct<name:string,side:string,strength:int>>")


@pytest.fixture(scope="module")
def snapshots():
    rng = random.Random(9)
    patterns = [("Up", "bullish", 70), ("Down", "bearish", 65), ("Turn", "bullish", 55)]
    names = [c.split()[0] for c in SNAPSHOT.split(", ")]
    return [dict(zip(names, (
        "a", START + dt.timedelta(days=i), 100 + 10 * rng.random(), rng.uniform(15, 85), rng.gauss(0, 2.5), rng.gauss(0, 5),
        rng.uniform(0.5, 2), rng.gauss(0, 0.4), 20.0, rng.gauss(0, 2), rng.gauss(0, 1), rng.gauss(0, 1.5), rng.gauss(0, 5),
        rng.gauss(0, 5), rng.choice(["Bullish", "Bearish"]), rng.uniform(0, 100),
        [(rng.choice(["Bullish", "Bearish", "Neutral"]),) for _ in range(5)], rng.sample(patterns, rng.randrange(4))), strict=True))
        for i in range(60)]


def band(x, high, low, up, down):
    return up if x > high else down if x < low else 0


def expected_score(r):
    signals = [s for s, in r["ma_signals"]]
    s = 5 + band(r["rsi_14"], 70, 30, -0.8, 0.8) + 0.25 * (signals.count("Bullish") - signals.count("Bearish"))
    if r["macd"] > max(0, r["macd_prev"]):
        s += 0.4
    elif r["macd"] < min(0, r["macd_prev"]):
        s -= 0.4
    s += band(r["ret5"], 2, -2, 0.7, -0.7) or band(r["ret5"], 0, 0, 0.2, -0.2)
    s += band(r["dxy_ch"], 0.3, -0.3, -0.6, 0.6) + band(r["vix_ch"], 2, -2, 0.5, -0.4) + band(r["spx_r"], 1, -1, -0.3, 0.5)
    s += sum(n / 250 if side == "bullish" else -n / 250 for _, side, n in r["patterns"]) + band(r["position"], 90, 10, -0.3, 0.3)
    return min(max(s, 1), 10)


def expected_drivers(r, side):
    up = side == "bullish"
    rules = [("dxy_ch", r["dxy_ch"] < 0, (70, 40), (70, 30)), ("vix_ch", r["vix_ch"] > 0, (12, 42), (10, 28)),
             ("ret5", r["ret5"] > 0, (14, 42), (14, 32)), ("spx_r", r["spx_r"] < 0, (22, 32), (14, 22)),
             ("macd", r["state"] == "Bullish", (1.5, 38), (1.5, 28))]
    out = [min(int((good if up else bad)[0] * abs(r[x]) + (good if up else bad)[1]), 99)
           for x, bullish, good, bad in rules if bullish == up]
    if r["oil_r"] > 0.5 if up else r["oil_r"] < -0.5:
        out.append(min(int((10 if up else 8) * abs(r["oil_r"]) + (32 if up else 22)), 99))
    return sorted(out + [n for _, s, n in r["patterns"] if s == side], reverse=True)[:8]


def expected_regime(r):
    if r["vix_ch"] > 2 and r["spx_r"] < -0.5:
        return "Risk-Off / Flight to Safety"
    if abs(r["dxy_ch"]) > 0.3:
        return "USD-Dominant"
    if r["ret20"] > 5:
        return "Trend / Momentum"
    if r["oil_r"] > 1.5:
        return "Inflation Hedge"
    return "Low Vol / Range-Bound" if abs(r["ret5"]) < 1 and r["atr_pct"] < 1 else "Mixed / Transitional"


def test_rule_based_scores(spark, snapshots):
    out = found(sn.score_snapshot(spark.createDataFrame([tuple(r.values()) for r in snapshots], SNAPSHOT)))
    for i, r in enumerate(snapshots):
        o, s = out["a", r["date"]], expected_score(r)
        assert near(o["score"], s) and o["regime"] == expected_regime(r)
        ws = min(max(s + 0.15 * r["ret5"], 1), 10)
        assert near(o["ws"], ws)
        assert abs(o["weekly_probability"] - min(max(8 * s + 7.5, 25), 85)) <= 0.5 + 1e-9
        assert abs(o["weekly_confidence"] - min(max(14 * abs(s - 5) + 34.5, 20), 90)) <= 0.5 + 1e-9
        for side in ("bullish", "bearish"):
            assert [d["impact"] for d in o[f"{side}_drivers"]] == expected_drivers(r, side)

        trend = r["close"] / snapshots[i - 4]["close"] - 1 if i >= 5 else 0
        total, day = 0.0, r["date"]
        for k, f in enumerate(o["five_day_forecast"]):
            move = 0.3 * trend + 0.001 * (5 - ws) * (1 + 0.1 * k) + band(r["rsi_14"], 70, 30, -0.003, 0.003) * (k + 1)
            total += move
            day += dt.timedelta(days=1 if day.weekday() < 4 else 7 - day.weekday())
            assert f["date"] == day and f["confidence"] == max(25, 70 - 8 * k)
            assert abs(f["bias"] - min(max(ws + 200 * move, 1), 10)) <= 0.05 + 1e-9
            assert abs(f["expected_move_pct"] - 100 * move) <= 0.005 + 1e-9
            assert abs(f["price_target"] - r["close"] * (1 + total)) <= 0.005 + 1e-9


def test_agreement_of_two_horizons(spark):
    rng = random.Random(2)
    rows = [("a", START + dt.timedelta(days=i), rng.choice([0.3, 0.45, 0.5, 0.55, 0.7]), rng.choice([0.35, 0.5, 0.58, 0.8]),
             rng.randrange(2)) for i in range(80)]
    df = spark.createDataFrame(rows, "symbol string, date date, direction_prob double, weekly_prob double, target_direction int")
    got = models.horizon_agreement_report(df.drop("weekly_prob"), df.select("symbol", "date", "weekly_prob")).first()
    agree = [r for r in rows if (r[2] - 0.5) * (r[3] - 0.5) > 0]
    strong = [r for r in rows if min(r[2:4]) > 0.6 or max(r[2:4]) < 0.4]
    hits = lambda part: sum((r[2] > 0.5) == (r[4] == 1) for r in part) / len(part)
    assert (got["n"], got["agree_n"], got["strong_n"]) == (80, len(agree), len(strong))
    assert near(got["agree_accuracy"], hits(agree)) and near(got["strong_accuracy"], hits(strong))


def test_auc_adds_up_over_score_ranges(spark):
    """Scores that share a range, fill many, tie, or lie on the ends."""
    rng = random.Random(4)
    scores = [0.0, 1.0, 0.5, 0.5, *[rng.random() for _ in range(150)], *[0.25 + rng.random() / 5000 for _ in range(150)]]
    rows = [(k, p, int(rng.random() < p)) for p in scores for k in ("a", "b")]
    got = m.roc_auc(spark.createDataFrame(rows, "symbol string, direction_prob double, target_direction int"), ["symbol"])
    for r in got.collect():
        up, down = ([p for k, p, y in rows if k == r["symbol"] and y == side] for side in (1, 0))
        assert near(r["roc_auc"], sum((a > b) + 0.5 * (a == b) for a in up for b in down) / (len(up) * len(down)))
