"""Models on a small planted-signal table built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from quantloom.models import ensemble as ens
from quantloom.operators import metrics as m
from quantloom.operators.features import regime_labels
from quantloom.plans import models

FEATURES = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(11)
    rows = []
    start = dt.date(2020, 1, 1)
    for i in range(600):
        for sym in ("a", "b"):
            f1, f2, f3 = rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)
            up = 1 if f1 + 0.3 * rng.gauss(0, 1) > 0 else 0
            ret = (0.01 if up else -0.01) + 0.001 * f2
            rows.append((sym, start + dt.timedelta(days=i), f1, f2, f3, up, ret))
    return spark.createDataFrame(rows, "symbol string, date date, f1 double, f2 double, f3 double, "
                                       "target_direction int, target_return double")


def test_time_split_is_shared_by_date(table):
    train, test, end = ens.time_split(table)
    assert train.agg(F.max("date")).first()[0] <= test.agg(F.min("date")).first()[0]
    assert str(train.agg(F.max("date")).first()[0]) == end


def test_planted_signal_is_learned_out_of_sample(table):
    train, test, _ = ens.time_split(table)
    bundle = ens.fit_bundle(train, FEATURES, "fast")
    preds = ens.predict(bundle, test)
    acc = m.classification_metrics(preds.withColumn("fold", F.lit(0))).agg(F.min("accuracy")).first()[0]
    assert acc > 0.8
    regimes = preds.select("regime_probs").first()[0]
    assert len(regimes) == 7 and sum(regimes) == pytest.approx(1.0)


def test_boosting_stops_where_more_trees_do_not_help(table):
    """Noise needs few trees; settings are the most a model can have."""
    noise = table.withColumn("target_direction", (F.xxhash64("symbol", "date") % 2 == 0).cast("int"))
    fit = lambda rows, **more: ens.fit_bundle(rows, FEATURES, "fast", with_regime=False, with_move=False, members=["gbt_b"], **more)
    assert fit(noise).trees()["gbt_b"] <= 2 < fit(table).trees()["gbt_b"] <= 10
    assert fit(noise, trees={"gbt_b": 4}).trees() == {"gbt_b": 4}


def test_models_of_all_periods_grow_in_shared_jobs(spark, table):
    """More training periods need hardly more jobs, and change no period's model."""
    ends = ["2020-07-01", "2020-10-01", "2021-01-01", "2021-03-01", "2021-05-01"]

    def last_job():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    def fit(rows, ends):
        before = last_job()
        bundles = ens.fit_bundles(rows, ends, FEATURES, "fast", with_regime=False, with_move=False, members=["gbt_b"], trees={"gbt_b": 9})
        return bundles, last_job() - before

    (alone,), few = fit(table.filter(F.col("date") <= ends[0]), ends[:1])
    together, more = fit(table, ends)
    assert more < 2 * few
    first, second = (ens.predict(b, table).select("symbol", "date", "direction_prob") for b in (alone, together[0]))
    assert first.exceptAll(second).count() == 0
    assert len({b.members["gbt_b"].trees[0][1].rows[0] for b in together}) == len(ends)


def test_models_that_grow_together_follow_the_rules_of_single_ones(table):
    """As many boosted trees, and nearly the same probabilities."""
    options = dict(with_regime=False, members=["gbt_b", "forest"])
    single = ens.fit_bundle(table, FEATURES, "fast", **options)
    (shared,) = ens.fit_bundles(table, ["2021-08-22"], FEATURES, "fast", **options)
    assert shared.trees() == single.trees()
    a, b = (ens.predict(bundle, table).select("symbol", "date", F.col("member_probs").alias(f"p{i}"),
                                              F.pow(F.col("expected_move") - F.col("target_return"), 2).alias(f"miss{i}"))
            for i, bundle in enumerate((single, shared)))
    gaps = [F.avg(F.abs(F.col("p0")[i] - F.col("p1")[i])) for i in range(2)]
    boosted, forest, miss, shared_miss = a.join(b, ["symbol", "date"]).agg(*gaps, F.avg("miss0"), F.avg("miss1")).first()
    assert boosted < 0.05 and forest < 0.05
    assert shared_miss < 1.1 * miss


def test_planted_regimes_are_learned_out_of_sample(table):
    """One model for each regime, whose probabilities add up to one."""
    days = table.withColumns({"vix_change": F.when(F.col("f1") > 1, 0.1).otherwise(0.0), "spx_return": F.col("f2") / 50,
                              "dxy_return": F.col("f3") / 200, "real_yield_change": F.lit(0.0), "cpi_surprise": F.lit(0.0),
                              "momentum_20d": F.col("f2") / 40})
    cols = ["vix_change", "spx_return", "dxy_return", "momentum_20d"]
    train, test, _ = ens.time_split(days)
    bundle = ens.fit_bundle(train, cols, "fast", members=[], with_move=False)
    assert set(bundle.regimes) == {"risk_off", "usd_dominant", "range_bound", "trend"}
    out = ens.predict(bundle, regime_labels(test)).select("regime", "regime_label", "regime_probs").collect()
    assert all(sum(r["regime_probs"]) == pytest.approx(1) and len(r["regime_probs"]) == 7 for r in out)
    assert sum(r["regime"] == r["regime_label"] for r in out) > 0.9 * len(out)


def test_weekly_training_labels_end_before_the_test_period(table):
    """No return of the test period reaches a five-day training label."""
    rows = models.with_weekly_end(table)
    train, test, end = ens.time_split(rows)
    used = models.settled_by(train, end)
    last = used.groupBy("symbol").agg(F.max("date").alias("last"), F.max("weekly_end").alias("label_end")).collect()
    first_test = test.agg(F.min("date")).first()[0]
    assert all(r["label_end"] < first_test and (r["label_end"] - r["last"]).days == 5 for r in last)
    assert train.count() - used.count() == 2 * 5


def test_bundle_round_trip(spark, table, tmp_path):
    train, test, _ = ens.time_split(table)
    bundle = ens.fit_bundle(train, FEATURES, "fast")
    ens.save_bundle(spark, bundle, str(tmp_path / "bundle"))
    loaded = ens.load_bundle(spark, str(tmp_path / "bundle"))
    a = ens.predict(bundle, test).select("symbol", "date", "direction_prob", "expected_move", "regime")
    b = ens.predict(loaded, test).select("symbol", "date", "direction_prob", "expected_move", "regime")
    assert loaded.features == FEATURES
    assert a.exceptAll(b).count() == 0


def test_walk_forward_follows_its_inputs(spark, small, tmp_path):
    """A second evaluation of the same folder covers bars that came since."""
    for name in ("instruments", "series_observations", "news_articles"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    bars = spark.read.parquet(f"{small}/price_bars.parquet")

    def evaluated(until):
        bars.filter(F.col("bar_time") < until).write.mode("overwrite").parquet(f"{tmp_path}/price_bars.parquet")
        report = models.walk_forward_evaluate(spark, str(tmp_path), start="2025-10-01", profile="fast").collect()
        return {(r["symbol"], r["fold"]): r["n"] for r in report}

    before, after = evaluated("2025-11-15"), evaluated("2026-02-15")
    assert {fold for _, fold in before} == {0} and {fold for _, fold in after} == {0, 1}
    assert all(after[key] > n for key, n in before.items())
