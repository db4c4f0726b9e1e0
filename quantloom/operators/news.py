"""News: the daily article pool, headline deduplication, keyword topics,
word-list tone and the daily sentiment aggregate.

Only the first step touches every raw row: exact copies are removed and each
(query, day) is cut to its first results with a ranking window that Spark
limits per partition before the shuffle. Everything after works on at most a
few hundred rows per day, and every aggregate is a partial-then-final hash
aggregate, so a hot query or a busy day does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import safe_div

SENTIMENT_SCORES = [
    "geopolitical_tension", "fed_hawkishness", "fed_dovishness", "inflation_scare",
    "recession_fear", "banking_stress", "risk_off", "safe_haven_demand", "commodity_shock",
]
SENTIMENT_COLUMNS = ["date", "total_articles", "gold_articles", *SENTIMENT_SCORES, "overall_tone"]

# Leading and trailing spaces, tabs and line breaks.
OUTER_SPACE = r"^\s+|\s+$"
# A word: a maximal run of Unicode letters, digits and underscores.
WORD = r"[\p{L}\p{N}_]+"


# Rank, then id and fetch time; title and description only settle ties
# between rows that differ in nothing else that orders them.
POOL_ORDER = ["position", "article_id", "fetched_at", "title", "description"]


def pool_articles(articles: DataFrame, queries: list[str] | None = None,
                  per_query: int = config.NEWS_PER_QUERY,
                  language: str = config.NEWS_LANGUAGE) -> DataFrame:
    """Each day's pool: the first ``per_query`` results of each core query in
    the given language, numbered by query order, then rank."""
    queries = queries or config.NEWS_QUERIES
    a = (articles.filter((F.col("language") == language) & F.col("query").isin(queries))
         .dropDuplicates())
    per = Window.partitionBy("query", "query_date").orderBy(*POOL_ORDER)
    kept = a.withColumn("_rank", F.row_number().over(per)).filter(F.col("_rank") <= per_query)
    qidx = F.array_position(F.array(*[F.lit(q) for q in queries]), F.col("query"))
    day = Window.partitionBy("query_date").orderBy(qidx, *POOL_ORDER)
    return kept.select(
        "query_date", (F.row_number().over(day) - 1).alias("pool_order"), "query", "position",
        "article_id", "title", "description")


def dedupe_articles(pool: DataFrame) -> DataFrame:
    """The first article (by pool order) of each stripped, case-sensitive title
    per day; empty titles are dropped and a missing description becomes ''."""
    t = pool.withColumn("title", F.regexp_replace("title", OUTER_SPACE, ""))
    first = F.min_by(F.struct("pool_order", "article_id", "description"), F.col("pool_order"))
    return (t.filter(F.col("title").isNotNull() & (F.col("title") != ""))
            .groupBy("query_date", "title").agg(first.alias("a"))
            .select("query_date", "title", F.col("a.pool_order").alias("pool_order"),
                    F.col("a.article_id").alias("article_id"),
                    F.coalesce(F.col("a.description"), F.lit("")).alias("description")))


def article_text(title: str = "title", description: str = "description") -> Column:
    return F.lower(F.concat_ws(" ", F.coalesce(F.col(title), F.lit("")),
                               F.coalesce(F.col(description), F.lit(""))))


def topic_columns(text: Column, lexicon: dict[str, list[str]] | None = None) -> dict[str, Column]:
    """Score of each topic: the share of its keywords found as substrings."""
    lexicon = lexicon or config.TOPIC_KEYWORDS
    return {topic: sum(text.contains(w).cast("int") for w in words) / F.lit(float(len(words)))
            for topic, words in lexicon.items()}


def article_topics(deduped: DataFrame, lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Per-topic scores as flat ``topic_<name>`` columns, the ``topics`` map
    of the topics with a hit, and the gold, geopolitical and Fed flags.

    Aggregates read the flat columns, so a plan that never selects the map
    never builds it.
    """
    lexicon = lexicon or config.TOPIC_KEYWORDS
    t = deduped.withColumns({f"topic_{k}": v for k, v in topic_columns(article_text(), lexicon).items()})
    entries = [x for k in lexicon for x in (F.lit(k), F.col(f"topic_{k}"))]

    def has(topic):
        return F.col(f"topic_{topic}") > 0 if topic in lexicon else F.lit(False)

    return t.withColumns({
        "topics": F.map_filter(F.create_map(*entries), lambda k, v: v > 0),
        "is_gold_relevant": has("gold"),
        "is_geopolitical": has("geopolitical"),
        "is_fed_relevant": has("fed"),
    })


def _balance(words: Column, up: list[str], down: list[str]) -> Column:
    u = F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in up])))
    d = F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in down])))
    return F.coalesce(safe_div((u - d).cast("double"), (u + d).cast("double")), F.lit(0.0))


def article_tone(deduped: DataFrame) -> DataFrame:
    """Market tone and Fed tone from distinct whole words of the article."""
    words = F.array_distinct(F.regexp_extract_all(article_text(), F.lit(WORD), 0))
    t = deduped.withColumn("_words", words)
    return t.withColumns({
        "tone": _balance(F.col("_words"), config.POSITIVE_WORDS, config.NEGATIVE_WORDS),
        "fed_tone": _balance(F.col("_words"), config.HAWKISH_WORDS, config.DOVISH_WORDS),
    }).drop("_words")


def score_articles(deduped: DataFrame) -> DataFrame:
    """Topics and tones of each deduplicated article in one projection."""
    return article_tone(article_topics(deduped))


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """One sentiment row per day from its scored articles."""
    def intensity(topic):
        flat = f"topic_{topic}"
        score = F.col(flat) if flat in scored.columns else F.col("topics")[topic]
        return F.lit(100.0) * F.avg(F.coalesce(score, F.lit(0.0)))

    hawk = F.lit(50.0) + F.lit(50.0) * F.avg(F.when(F.col("is_fed_relevant"), F.col("fed_tone")))
    agg = (scored.groupBy(F.col("query_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if(F.col("is_gold_relevant")).alias("gold_articles"),
        intensity("geopolitical").alias("geopolitical_tension"),
        F.coalesce(hawk, F.lit(50.0)).alias("fed_hawkishness"),
        intensity("inflation").alias("inflation_scare"),
        intensity("recession").alias("recession_fear"),
        intensity("banking").alias("banking_stress"),
        intensity("risk_off").alias("risk_off"),
        intensity("gold").alias("_gold"),
        intensity("oil").alias("commodity_shock"),
        F.avg("tone").alias("overall_tone"),
    ))
    return agg.select(
        "date", "total_articles", "gold_articles", "geopolitical_tension", "fed_hawkishness",
        (F.lit(100.0) - F.col("fed_hawkishness")).alias("fed_dovishness"),
        "inflation_scare", "recession_fear", "banking_stress", "risk_off",
        ((F.col("risk_off") + F.col("_gold")) / F.lit(2.0)).alias("safe_haven_demand"),
        "commodity_shock", "overall_tone")


def neutral_sentiment(dates: DataFrame) -> DataFrame:
    """Sentiment of days without articles: counts 0, scores 50, tone 0."""
    return dates.select(
        "date", F.lit(0).cast("bigint").alias("total_articles"),
        F.lit(0).cast("bigint").alias("gold_articles"),
        *[F.lit(50.0).alias(c) for c in SENTIMENT_SCORES], F.lit(0.0).alias("overall_tone"))


def sentiment_calendar(daily: DataFrame, as_of: str, days_back: int = 30) -> DataFrame:
    """One row per calendar day of [as_of - days_back, as_of]; days without
    articles are neutral."""
    spark = daily.sparkSession
    end = F.lit(as_of).cast("date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(end, days_back), end)).alias("date"))
    known = daily.join(days, "date", "left_semi")
    missing = neutral_sentiment(days.join(known.select("date"), "date", "left_anti"))
    return known.select(*SENTIMENT_COLUMNS).unionByName(missing)


def news_sentiment(articles: DataFrame) -> DataFrame:
    """The whole daily news chain from raw search results to daily sentiment."""
    return daily_sentiment(score_articles(dedupe_articles(pool_articles(articles))))
