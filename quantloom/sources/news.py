"""News search responses: parsing landed JSON payloads into article rows.

A payload is the body of one search call (one query, one day). Two feed
layouts are read: the search layout (``source.name``, ``author``,
``description``, ``publishedAt``) and the listing layout (``domain``, compact
``seendate``, no description). The rows have the columns of the
``news_articles`` table, so they feed the article pool directly. Each payload
is parsed inside its own row, so the work spreads over tasks with the payload
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every field is read as text first, so one of an unexpected type spoils
# neither its article nor the rest of the response.
ARTICLE_JSON = ("struct<articles:array<struct<id:string,source:string,author:string,title:string,description:string,"
                "url:string,publishedAt:string,seendate:string,domain:string,language:string>>>")

# Time layouts: ISO with a zone ("2024-01-02T10:15:00Z", fractions allowed)
# and the compact form "20240102T101500Z".
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
COMPACT_TIME = "yyyyMMdd'T'HHmmssX"
ARTICLE_COLS = ["position", "article_id", "query", "query_date", "language", "source_name", "author", "title",
                "description", "url", "published_at", "fetched_at"]


def _utc_time(text: Column, pattern: str) -> Column:
    """The UTC wall-clock time, whatever the session's time zone."""
    seconds = (F.unix_micros(F.try_to_timestamp(text, F.lit(pattern))) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``articles`` and ``reason``, why a response gives no rows."""
    # An object that repeats a key is valid JSON; by default Spark rejects it.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    articles = F.from_json("payload", ARTICLE_JSON, {"mode": "PERMISSIVE"})["articles"]
    return payloads.withColumn("articles", articles).withColumn(
        "reason", F.when(F.try_parse_json("payload").isNull(), "broken_json")
        .when(F.col("articles").isNull(), "error_response")
        .when(F.size("articles") == 0, "empty_articles"))


def rejected_searches(payloads: DataFrame) -> DataFrame:
    """Responses that give no articles, with the reason: broken JSON, a body
    without articles, or an empty list."""
    return (_parsed(payloads).filter("reason is not null")
            .select("payload_id", "query", "query_date", "fetched_at", "reason"))


def parse_articles(payloads: DataFrame) -> DataFrame:
    """One row per article of each usable search response, in response order:
    ``payload_id`` and the columns of the article table.

    ``position`` is the article's place in its response, 0 first. A missing
    title or description becomes ``''``; other missing or unreadable fields
    are NULL. An article without a language has the one the search asked for.
    """
    rows = (_parsed(payloads).filter("reason is null")
            .select("payload_id", "query", "query_date", "fetched_at", F.col("language").alias("_asked"),
                    F.posexplode("articles").alias("position", "a")))
    parsed = {
        "article_id": F.col("a.id").try_cast("bigint"),
        "language": F.coalesce("a.language", "_asked"),
        "source_name": F.coalesce(F.get_json_object("a.source", "$.name"), "a.domain"),
        "author": F.col("a.author"),
        "title": F.coalesce("a.title", F.lit("")),
        "description": F.coalesce("a.description", F.lit("")),
        "url": F.col("a.url"),
        "published_at": F.coalesce(_utc_time(F.col("a.publishedAt"), ISO_TIME),
                                   _utc_time(F.col("a.seendate"), COMPACT_TIME)),
    }
    return rows.withColumns(parsed).select("payload_id", *ARTICLE_COLS)


def newest_responses(articles: DataFrame) -> DataFrame:
    """Of several responses to one search (query and day), the articles of the
    one fetched last, ties by greater ``payload_id``."""
    newest = Window.partitionBy("query", "query_date")
    age = F.struct("fetched_at", "payload_id")
    return articles.withColumn("_newest", F.max(age).over(newest)).filter(age == F.col("_newest")).drop("_newest")


def replace_searches(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored articles, where those of every search in ``fresh`` give way to
    the fresh ones. Doing it again changes nothing."""
    searches = fresh.select("query", "query_date").distinct()
    return (stored.select(*ARTICLE_COLS).join(searches, ["query", "query_date"], "left_anti")
            .unionByName(fresh.select(*ARTICLE_COLS)))
