import datetime as dt
import json

import pytest

from quantloom.plans import reviews


def test_newest_forecast_of_a_day_is_scored(spark):
    day = lambda n: dt.date(2024, 5, n)
    # Made-up forecasts; the second outlook replaces the first one's last day.
    old = [{"date": "2024-05-07", "bias": 7, "price_target": 110}, {"date": "2024-05-08", "bias": 1, "price_target": 1}]
    new = [{"date": "2024-05-08", "bias": 5, "price_target": 90}]
    rows = [(1, "a", json.dumps(old), dt.datetime(2024, 5, 6)), (2, "a", json.dumps(new), dt.datetime(2024, 5, 7)),
            (3, "a", json.dumps(new)[:-9], dt.datetime(2024, 5, 8))]
    outlooks = spark.createDataFrame(rows, "outlook_id long, symbol string, daily_forecasts string, created_at timestamp")
    bars = spark.createDataFrame([("a", day(6), 90.0), ("a", day(7), 100.0), ("a", day(8), 100.0)],
                                 "symbol string, date date, close double")
    out = reviews.outlook_errors(outlooks, bars).collect()
    # Both count at one day ahead: 10 % too high and right; 10 % too low and right, as flat is down.
    assert [(r["horizon"], r["n"], r["direction_accuracy"]) for r in out] == [(1, 2, 1.0)]
    assert out[0]["mean_abs_error"] == pytest.approx(0.1)


def test_unreadable_outlooks_are_set_aside_with_a_reason(spark):
    # Made-up forecasts, most of them broken on purpose.
    texts = ['[{"date":"2024-05-07"}]', '[{"date":"2024-', None, '"soon"']
    outlooks = spark.createDataFrame(list(enumerate(texts)), "outlook_id long, daily_forecasts string")
    out = {r["outlook_id"]: r["reason"] for r in reviews.unreadable_outlooks(outlooks).collect()}
    assert out == {1: "broken_json", 2: "no_forecasts", 3: "not_a_list"}
