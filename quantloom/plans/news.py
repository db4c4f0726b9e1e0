"""News jobs: pool, deduplicate, score and aggregate the daily news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.operators import news as op
from quantloom.session import checkpointed, table_path
from quantloom.sources import news as src
from quantloom.sources.sinks import month_of, overwrite_partitions, replace_keys
from quantloom.sources.tables import Tables
from quantloom.sources.versions import current_version


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return op.dedupe_articles(op.pool_articles(Tables(spark, root).news_articles))


def pool_articles(spark: SparkSession, root: str) -> DataFrame:
    return op.pool_articles(Tables(spark, root).news_articles)


def dedupe_articles(spark: SparkSession, root: str) -> DataFrame:
    return _deduped(spark, root)


def article_topics(spark: SparkSession, root: str) -> DataFrame:
    return op.article_topics(_deduped(spark, root)).select(
        "query_date", "title", "topics", "is_gold_relevant", "is_geopolitical", "is_fed_relevant")


def article_tone(spark: SparkSession, root: str) -> DataFrame:
    return op.article_tone(_deduped(spark, root)).select("query_date", "title", "tone", "fed_tone")


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return op.news_sentiment(Tables(spark, root).news_articles)


def sentiment_calendar(spark: SparkSession, root: str, as_of: str = "2026-06-30",
                       days_back: int = 30) -> DataFrame:
    last = F.lit(as_of).cast("date")
    shown = Tables(spark, root).news_articles.filter(F.col("query_date").between(F.date_sub(last, days_back), last))
    return op.sentiment_calendar(op.news_sentiment(shown), as_of, days_back)


def write_daily_sentiment(daily: DataFrame, path: str) -> DataFrame:
    """Write daily rows into the month-partitioned sentiment table; days
    present in ``daily`` replace their stored rows, so rerunning a day or
    restarting after a stop leaves one row per date."""
    return replace_keys(daily, path, ["date"], "month", month_of("date"))


def news_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily news job over every day of the input, written as a table."""
    path = table_path(spark, "daily_sentiment", root)
    written = write_daily_sentiment(op.news_sentiment(Tables(spark, root).news_articles), path)
    return written.select(*op.SENTIMENT_COLUMNS)


def parse_articles(spark: SparkSession, root: str) -> DataFrame:
    """Parse landed search responses; write the articles and the responses
    set aside, with the reason."""
    payloads = Tables(spark, root).news_payloads
    path = table_path(spark, "payload_articles", root)
    src.parse_articles(payloads).write.mode("overwrite").parquet(path + "/articles")
    src.rejected_searches(payloads).write.mode("overwrite").parquet(path + "/rejected")
    return spark.read.parquet(path + "/articles")


def write_articles(spark: SparkSession, root: str, path: str) -> None:
    """Store the articles by month, and the sentiment of all their days."""
    articles = Tables(spark, root).news_articles
    overwrite_partitions(articles.withColumn("month", month_of("query_date")).hint("rebalance", "month"), path + "/articles", ["month"])
    daily = op.news_sentiment(articles)  # a row per day
    daily.withColumn("month", month_of("date")).coalesce(1).write.mode("overwrite").partitionBy("month").parquet(path + "/daily")


def news_refresh_job(spark: SparkSession, root: str, language: str = "en") -> DataFrame:
    """Merge landed search responses into the stored articles and bring the
    daily sentiment up to date.

    The newest response to a search replaces the stored articles of that
    search. Only months with new responses are rewritten and only their days
    are scored again. Every run starts from the responses and replaces what
    they cover, so a run after a stop repeats no article and no day. When the
    raw articles change, both tables are built anew from them first.
    """
    path = current_version(spark, "refreshed_news", root, ["news_articles"], lambda new: write_articles(spark, root, new))
    payloads = Tables(spark, root).news_payloads.filter(F.col("language") == language)
    src.rejected_searches(payloads).write.mode("overwrite").parquet(path + "/rejected")
    fresh = checkpointed(src.newest_responses(src.parse_articles(payloads)))
    days = fresh.select("query_date").distinct()

    month = month_of("query_date")
    months = days.select(month.alias("month")).distinct()
    stored = spark.read.parquet(path + "/articles").join(F.broadcast(months), "month", "left_semi")
    merged = checkpointed(src.replace_searches(stored.select(*src.ARTICLE_COLS), fresh).withColumn("month", month))
    overwrite_partitions(merged.hint("rebalance", "month"), path + "/articles", ["month"])

    again = op.news_sentiment(merged.join(days, "query_date", "left_semi").select(*src.ARTICLE_COLS))
    # A day that no longer has news keeps an empty row, which replaces its old one.
    daily = days.select(F.col("query_date").alias("date")).join(again, "date", "left")
    return (write_daily_sentiment(daily, path + "/daily").filter("total_articles is not null")
            .select(*op.SENTIMENT_COLUMNS))
