"""Calibrated probabilities against the definition of the least-squares fit."""

import datetime as dt
import random

import numpy as np
import pytest

from quantloom.operators.calibration import calibrated_probabilities, rising_fit
from quantloom.plans import evaluation


def best_rising(x, y):
    """Largest over all starts of the smallest mean over all ends."""
    at = sorted(set(x))
    groups = [[b for a, b in zip(x, y, strict=True) if a == v] for v in at]
    mean = lambda a, b: np.mean([v for g in groups[a:b + 1] for v in g])
    return at, [max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))]


def test_fit_is_the_best_rising_one():
    rng = random.Random(5)
    for n in (1, 2, 7, 40):
        x = [round(rng.random(), 1 if n > 7 else 3) for _ in range(n)]
        y = [float(rng.random() < v) for v in x]
        at, fitted = rising_fit(np.array(x), np.array(y))
        want_at, want = best_rising(x, y)
        assert at.tolist() == want_at and fitted.tolist() == pytest.approx(want)


def test_only_earlier_outcomes_count(spark):
    day = dt.date(2024, 1, 1)
    rng = random.Random(6)
    rows = [(i, "a", i // 60, day + dt.timedelta(days=i), rng.random() if i % 50 else None, int(rng.random() < 0.5) if i % 17 else None)
            for i in range(240)]
    schema = "prediction_id long, symbol string, fold int, date date, direction_prob double, target_direction int"
    run = lambda table: {r["prediction_id"]: r["calibrated_prob"]
                         for r in calibrated_probabilities(spark.createDataFrame(table, schema), min_rows=100).collect()}
    out = run(rows)
    assert len(out) == 240 and all(out[i] is None for i in range(120))
    known = [r for r in rows[:180] if r[4] is not None and r[5] is not None]
    at, fitted = best_rising([round(r[4], 6) for r in known], [float(r[5]) for r in known])
    for i in range(180, 240):
        p = rows[i][4]
        assert out[i] == (None if p is None else pytest.approx(np.interp(round(p, 6), at, fitted)))
    # Outcomes of the last fold itself change nothing.
    assert run([r if r[0] < 180 else (*r[:5], 1) for r in rows]) == out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_prediction_is_returned(spark, data_dir, folder):
    rows = evaluation.calibrated_probabilities(spark, f"{data_dir}/{folder}")
    log = spark.read.parquet(f"{data_dir}/{folder}/prediction_log.parquet")
    assert rows.count() == log.count() and rows.filter("calibrated_prob not between 0 and 1").count() == 0
