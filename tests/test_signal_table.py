"""The signal table that several jobs write to."""

import datetime as dt

from pyspark.sql import functions as F

from quantloom.operators import signals as sg
from quantloom.plans import signals
from quantloom.session import table_path


def test_upsert_keeps_signals_of_other_days(spark, small):
    """A day that another job scored, and the merge knows nothing of, stays."""
    before = signals.upsert_signals(spark, small).count()
    path = table_path(spark, "signals", small)
    other = (signals.merged_signals(spark, small).limit(1)
             .withColumn("signal_date", F.lit(dt.date(2031, 5, 6))))
    signals.write_signals(other, path)
    assert signals.upsert_signals(spark, small).count() == before
    table = spark.read.parquet(path)
    assert table.count() == before + 1 and table.filter("signal_date = date'2031-05-06'").count() == 1


def test_outcomes_of_the_day_and_the_day_after(spark):
    day = lambda n: dt.date(2024, 1, n)
    bars = spark.createDataFrame([("a", day(2), 100.0), ("a", day(3), 110.0), ("a", day(5), 99.0)],
                                 "symbol string, date date, close double")
    stored = spark.createDataFrame(
        [("a", day(2), 0.7, None, None, None), ("a", day(3), 0.7, None, None, None), ("a", day(5), 0.7, 0.5, True, True),
         ("a", day(4), 0.7, None, None, None)],
        "symbol string, signal_date date, direction_probability double, actual_return double, actual_direction boolean, "
        "was_correct boolean")
    out = {r["signal_date"].day: r for r in sg.with_outcomes(stored, bars).collect()}
    assert out[2]["actual_return"] is None and out[2]["was_correct"] is None and out[2]["next_correct"] is True
    assert abs(out[3]["actual_return"] - 0.1) < 1e-12 and out[3]["was_correct"] is True and out[3]["next_correct"] is False
    assert out[5]["actual_return"] == 0.5 and out[5]["next_return"] is None and out[5]["next_correct"] is None
    assert out[4]["actual_return"] is None and out[4]["next_return"] is None
