"""The end-to-end daily signal job and its dashboard view."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.functions.columns import latest_rows
from quantloom.models import ensemble as ens
from quantloom.operators import features as ft
from quantloom.operators import macro as mc
from quantloom.operators import news as nw
from quantloom.operators import signals as sg
from quantloom.plans import models as pm
from quantloom.plans import prices
from quantloom.plans.signals import write_signals
from quantloom.session import checkpointed, table_path
from quantloom.sources.sinks import table_exists
from quantloom.sources.tables import Tables

log = logging.getLogger(__name__)


def signal_scorer(spark: SparkSession, root: str, bundle: ens.Bundle):
    """A function from a bar store to signal records of complete target rows,
    of every day, of the days in ``dates`` or only of each symbol's ``newest``,
    with the other inputs (rates, macro, news) from ``root``.

    Those inputs are prepared once, however often the function is called. Features
    look back over all bars, but only the wanted rows are scored.
    """
    t = Tables(spark, root)
    observations = checkpointed(mc.parse_observations(t.series_observations))
    releases = checkpointed(mc.macro_releases(observations))
    daily = checkpointed(nw.news_sentiment(t.news_articles))

    def score(bars: DataFrame, dates: DataFrame | None = None, newest: bool = False) -> DataFrame:
        f = ft.build_features(bars, t.instruments, observations, releases, daily).dropna(subset=ft.BASE_FEATURES)
        if dates is not None:
            f = f.join(dates, "date", "left_semi")
        if newest:
            f = latest_rows(f, ["symbol"], "date")
        # Predictions and drivers both start from these rows.
        return pm.signal_records(bundle, checkpointed(f))

    return score


def daily_signal_job(spark: SparkSession, root: str, as_of: str = "2026-06-30") -> DataFrame:
    """Refresh bars, rebuild features, score each target's latest day up to
    ``as_of`` with the stored models, and upsert the signals.

    Without landed responses it goes on with the stored bars. Any other failure
    stops the job before a signal is written.
    """
    try:
        bars = prices.refresh_bars(spark, root, as_of).drop("origin")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("No responses to refresh the bars from: %s", missing)
        bars = prices.stored_bars(spark, root)
    bars = bars.filter(F.col("date") <= F.lit(as_of).cast("date"))
    bundle = pm.stored_bundle(spark, root)
    fresh = checkpointed(signal_scorer(spark, root, bundle)(bars, newest=True)
                         .withColumn("update_id", F.lit(0).cast("bigint"))
                         .withColumn("scored_at", F.to_timestamp(F.lit(as_of)).cast("timestamp_ntz")))
    latest = fresh.select(*KEY)
    path = table_path(spark, "signals", root)
    stored = (spark.read.parquet(path).drop("month") if table_exists(spark, path)
              else Tables(spark, root).signal_history)
    changed = checkpointed(sg.upsert_signals(stored, fresh).join(latest, KEY, "left_semi"))
    return write_signals(changed, path).join(changed.select(*KEY), KEY, "left_semi")


KEY = ["symbol", "signal_date"]


def dashboard(spark: SparkSession, root: str, as_of: str = "2026-06-24",
              tier: str = "pro") -> DataFrame:
    """One nested dashboard record per symbol: the signal of the day (else
    the newest), recent signals, the latest weekly outlook (none for the free
    tier), the day's latest sentiment, the day's events and the 30-day hit
    rate. Every part is a small per-symbol or per-day aggregate joined on
    symbol; the day-level parts are one row each."""
    t = Tables(spark, root)
    signals = t.signal_history.filter(F.col("signal_date") <= F.lit(as_of).cast("date"))
    cols = ["signal_date", "bias_score", "direction_probability", "confidence",
            "confidence_label", "regime", "expected_move_pct"]
    today = sg.signal_on(signals, as_of, tier).select("symbol", F.struct(*cols).alias("today"))
    newest = latest_rows(signals.select("symbol", *cols), ["symbol"], "signal_date").select(
        "symbol", F.struct(*cols).alias("newest"))
    recent = (sg.recent_signals(signals, as_of, tier).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("rank", "signal_date", "bias_score", "regime")))
        .alias("recent_signals")))
    hit = sg.trailing_hit_rate(signals, as_of).select(
        "symbol", F.struct("total", "correct", "accuracy").alias("hit_rate"))
    base = newest.join(today, "symbol", "left").join(recent, "symbol", "left").join(hit, "symbol", "left")
    if tier != "free":
        outlook = sg.latest_weekly_outlook(t.weekly_outlooks.filter(
            F.col("week_start") <= F.lit(as_of).cast("date")))
        base = base.join(outlook.select("symbol", F.struct("week_start", "daily_forecasts", "narrative",
                                                           "risk_events").alias("outlook")),
                         "symbol", "left")
    else:
        base = base.withColumn("outlook", F.lit(None).cast(
            "struct<week_start:date,daily_forecasts:string,narrative:string,risk_events:string>"))
    # Only the newest day with usable news is scored.
    articles = t.news_articles.filter(F.col("query_date") <= F.lit(as_of).cast("date"))
    newest_day = nw.dedupe_articles(nw.pool_articles(articles)).agg(F.max("query_date").alias("query_date"))
    daily = nw.news_sentiment(articles.join(F.broadcast(newest_day), "query_date", "left_semi"))
    sentiment = daily.agg(F.max_by(F.struct("date", "total_articles", "geopolitical_tension",
                                            "fed_hawkishness", "inflation_scare", "risk_off",
                                            "safe_haven_demand"), "date").alias("sentiment"))
    events = sg.upcoming_events(t.event_calendar, as_of, 0).agg(F.array_sort(F.collect_list(F.struct(
        "position", "event_time", "event_name", "event_type", "impact"))).alias("events"))
    day = sentiment.withColumn("_one", F.lit(1)).join(events.withColumn("_one", F.lit(1)), "_one")
    out = base.withColumn("_one", F.lit(1)).join(F.broadcast(day), "_one", "left").drop("_one")
    return out.select("symbol", F.coalesce("today", "newest").alias("signal"),
                      F.col("today").isNull().alias("signal_is_fallback"),
                      "recent_signals", "outlook", "sentiment", "events", "hit_rate")
