"""Stored tables follow their inputs and survive a stop half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantloom.plans import daily, models, news, prices
from quantloom.sources import versions


def copied(spark, small, root, names):
    for name in names:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return str(root)


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def fresh_storage(spark, tmp_path_factory, run):
    """What a job gives where nothing is stored yet."""
    old = spark.conf.get("quantloom.storage.dir")
    spark.conf.set("quantloom.storage.dir", str(tmp_path_factory.mktemp("storage")))
    try:
        out = run()
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        spark.conf.set("quantloom.storage.dir", old)


@pytest.mark.parametrize("job, grown, column, until, names", [
    (prices.refresh_bars, "price_bars", "bar_time", "2026-03-01", ["price_bars", "quote_payloads"]),
    (news.news_refresh_job, "news_articles", "query_date", "2026-02-01", ["news_articles", "news_payloads"]),
])
def test_refreshed_tables_follow_their_inputs(spark, small, tmp_path, tmp_path_factory, job, grown, column, until, names):
    root = copied(spark, small, tmp_path, [n for n in names if n != grown])
    rows = spark.read.parquet(f"{small}/{grown}.parquet")
    rows.filter(F.col(column) < until).write.parquet(f"{root}/{grown}.parquet")
    before = job(spark, root).count()
    assert same_rows(job(spark, root), fresh_storage(spark, tmp_path_factory, lambda: job(spark, root)))
    rows.write.mode("overwrite").parquet(f"{root}/{grown}.parquet")
    after = job(spark, root)
    assert after.count() > before
    assert same_rows(after, fresh_storage(spark, tmp_path_factory, lambda: job(spark, root)))


def test_an_interrupted_build_is_run_again(spark, small, tmp_path, monkeypatch):
    root = copied(spark, small, tmp_path, ["price_bars", "quote_payloads"])
    whole = prices.write_bar_store

    def stopped(spark, root, path):
        whole(spark, root, path)
        spark.read.parquet(path + "/bars").limit(1).write.mode("overwrite").parquet(path + "/quarantine")
        raise RuntimeError("stopped")

    monkeypatch.setattr(prices, "write_bar_store", stopped)
    with pytest.raises(RuntimeError):
        prices.refresh_bars(spark, root)
    monkeypatch.setattr(prices, "write_bar_store", whole)
    expected = spark.read.parquet(f"{root}/price_bars.parquet").filter("weekday(bar_time) < 5").select(
        "symbol", F.to_date("bar_time")).distinct().count()
    assert prices.refresh_bars(spark, root).count() >= expected


def test_new_bars_are_scored(spark, small, tmp_path, monkeypatch):
    """Signals reach the newest stored day, and the daily job scores it."""
    monkeypatch.setattr(models, "PROFILE", "fast")
    root = copied(spark, small, tmp_path, ["instruments", "series_observations", "news_articles", "quote_payloads", "signal_history"])
    bars = spark.read.parquet(f"{small}/price_bars.parquet")
    newest = []
    for until in ("2026-03-01", "2026-07-01"):
        bars.filter(F.col("bar_time") < until).write.mode("overwrite").parquet(f"{root}/price_bars.parquet")
        newest.append(models.score_signals(spark, root).agg(F.max("signal_date")).first()[0])
    assert newest[0] < dt.date(2026, 3, 1) <= newest[1]
    todays = daily.daily_signal_job(spark, root).agg(F.max("signal_date")).first()[0]
    assert todays >= newest[1]


def test_fingerprints_change_with_any_table(spark, tmp_path):
    for name in ("a", "b"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}.parquet")
    mark = lambda: versions.fingerprint(spark, str(tmp_path), ["a", "b"])
    first = mark()
    assert mark() == first
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/b.parquet")
    assert mark() != first
