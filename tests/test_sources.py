"""Sources: parsing landed news search responses, and the bars and refresh
responses that the bar store sets aside."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quantloom import config, schemas
from quantloom.operators import macro as mc
from quantloom.operators import news as nw
from quantloom.plans import news
from quantloom.sources import news as ns
from quantloom.sources.tables import Tables

# Search responses below are made up for the test.
SEARCH_LAYOUT = json.dumps({"status": "ok", "articles": [
    {"id": 7, "source": {"id": None, "name": "Metals Desk"}, "author": "A. Writer",
     "title": " Silver slips\u2026", "description": "Bullion eases.",
     "url": "https://example.test/a", "publishedAt": "2024-01-02T10:15:00Z"},
    {"id": "x9", "source": "Wire", "author": None, "title": None, "description": None,
     "url": "https://example.test/b", "publishedAt": "yesterday"},
]})
LISTING_LAYOUT = json.dumps({"articles": [
    {"id": 8, "url": "https://example.test/c", "title": "Ports reopen", "seendate": "20240102T101500Z",
     "domain": "example.test", "language": "de"},
    {"id": 7, "url": "https://example.test/a", "title": "Silver slips", "seendate": "20240102T111500Z",
     "domain": "example.test"},
]})
REJECTED = [('{"articles": [{"title": "cut off', "broken_json"), (None, "broken_json"), ('{"articles": []}', "empty_articles"),
            ('{"status": "error", "message": "try later"}', "error_response")]
DAY = dt.date(2024, 1, 2)


def payloads(spark):
    bodies = [("gold price", SEARCH_LAYOUT), ("geopolitical", LISTING_LAYOUT), *[("inflation", b) for b, _ in REJECTED]]
    rows = [(i, q, DAY, "en", dt.datetime(2024, 1, 2, 12, 0), body) for i, (q, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RAW["news_payloads"])


def test_both_layouts_parse_in_response_order(spark):
    out = ns.parse_articles(payloads(spark)).orderBy("payload_id", "position").collect()
    got = [(r["position"], r["article_id"], r["title"], r["description"], r["source_name"], r["language"],
            r["published_at"]) for r in out]
    assert got == [
        (0, 7, " Silver slips\u2026", "Bullion eases.", "Metals Desk", "en", dt.datetime(2024, 1, 2, 10, 15)),
        (1, None, "", "", None, "en", None),
        (0, 8, "Ports reopen", "", "example.test", "de", dt.datetime(2024, 1, 2, 10, 15)),
        (1, 7, "Silver slips", "", "example.test", "en", dt.datetime(2024, 1, 2, 11, 15)),
    ]
    rejected = ns.rejected_searches(payloads(spark)).orderBy("payload_id").collect()
    assert [r["reason"] for r in rejected] == [reason for _, reason in REJECTED]


def test_a_repeated_key_is_valid_json(spark):
    # Made-up response.
    twice = payloads(spark).limit(1).withColumn("payload", F.lit('{"status":"ok","status":"ok","articles":[{"title":"a"}]}'))
    assert [r["title"] for r in ns.parse_articles(twice).collect()] == ["a"] and ns.rejected_searches(twice).count() == 0


def test_newest_response_replaces_a_search(spark):
    older = ns.parse_articles(payloads(spark))
    newer = older.filter("query = 'gold price' and position = 0").withColumns({
        "payload_id": F.lit(99).cast("bigint"), "title": F.lit("Revised")})
    fresh = ns.newest_responses(older.unionByName(newer))
    gold = fresh.filter("query = 'gold price'").collect()
    assert [r["title"] for r in gold] == ["Revised"] and fresh.count() == 3
    merged = ns.replace_searches(older, fresh)
    assert merged.count() == 3 and ns.replace_searches(merged, fresh).exceptAll(merged).count() == 0


def test_parsed_articles_feed_the_pool(spark):
    pool = nw.pool_articles(ns.parse_articles(payloads(spark))).collect()
    assert sorted((r["query"], r["position"]) for r in pool) == [("geopolitical", 1), ("gold price", 0), ("gold price", 1)]


def test_news_refresh_again_changes_nothing(spark, small):
    first = news.news_refresh_job(spark, small).orderBy("date").collect()
    again = news.news_refresh_job(spark, small).orderBy("date").collect()
    untouched = {r["date"]: r for r in news.daily_sentiment(spark, small).collect()}
    assert [r["date"] for r in first] == [r["date"] for r in again]
    assert all(a["total_articles"] == b["total_articles"] and a["overall_tone"] == pytest.approx(b["overall_tone"])
               for a, b in zip(first, again, strict=True))
    searched = {r[0] for r in ns.parse_articles(Tables(spark, small).news_payloads).select("query_date").distinct().collect()}
    old = [r for r in first if r["date"] not in searched]
    assert old and all(r["total_articles"] == untouched[r["date"]]["total_articles"] for r in old)


def test_surprises_know_only_what_was_out(spark, small):
    t = Tables(spark, small)
    names = dict(config.MACRO_FEATURES)
    days = [dt.date(2019, 3, 4), dt.date(2022, 7, 13), dt.date(2025, 11, 3)]
    dates = spark.createDataFrame([(d,) for d in days], "date date")
    out = {r["date"]: r for r in mc.point_in_time_surprises(dates, t.series_observations, names).collect()}
    for day in days:
        known = t.series_observations.filter(F.col("realtime_start") <= F.lit(day))
        newest = (mc.macro_releases(mc.parse_observations(known)).filter("surprise_std is not null")
                  .groupBy("indicator").agg(F.max_by("surprise_std", "release_date").alias("value")))
        value = {r["indicator"]: r["value"] for r in newest.collect()}
        for indicator, name in names.items():
            assert out[day][name] == pytest.approx(value.get(indicator, 0.0)), (day, name)


def _reason(body):
    """Why a refresh response gives no bars, or None when it gives bars;
    'unknown' for layouts the rule below does not decide."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return "broken_json"
    if not isinstance(doc, dict):
        return "broken_json"
    values = doc.get("values")
    if values is None:
        return "error_response"
    if isinstance(values, list):
        return "empty_values" if not values else None
    return "unknown"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_set_aside_rows_equal_brute_force(spark, data_dir, folder):
    import os
    import pandas as pd
    from quantloom.plans import prices
    root = os.path.join(data_dir, folder)
    bars = pd.read_parquet(os.path.join(root, "price_bars.parquet"))
    weekend = bars[pd.to_datetime(bars["bar_time"]).dt.dayofweek >= 5]
    got = prices.weekend_bars(spark, root).toPandas()
    assert sorted(zip(got["symbol"], got["bar_time"].astype(str))) == sorted(
        zip(weekend["symbol"], weekend["bar_time"].astype(str)))
    assert set(got["reason"]) <= {"weekend_date"}

    payloads = pd.read_parquet(os.path.join(root, "quote_payloads.parquet"))
    want = {(i, r) for i, r in zip(payloads["payload_id"], map(_reason, payloads["payload"]))
            if r is not None and r != "unknown"}
    decided = {i for i, r in zip(payloads["payload_id"], map(_reason, payloads["payload"]))
               if r != "unknown"}
    rejected = prices.rejected_payloads(spark, root).toPandas()
    got = {(i, r) for i, r in zip(rejected["payload_id"], rejected["reason"]) if i in decided}
    assert got == want
