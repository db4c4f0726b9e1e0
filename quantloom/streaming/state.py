"""What streams remember between batches, as keyed Spark state.

Rows travel as JSON text, which keeps large ids and exact prices as they are.
Every state has a fixed limit: a day's news pool holds the first results of each
query, a symbol's state its newest bars. Each task cuts its rows to the same
limits before the shuffle, so a busy day or symbol sends few rows to its state.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quantloom import config
from quantloom.operators import news as nw
from quantloom.sources.bars import PRICE_COLS, dated_bars, is_weekend

POOL_ROW = ("query string, position int, language string, article_id bigint, fetched_at string, "
            "title string, description string, rest string")
#: Where a bar's text has its date: ``bar_time`` comes first.
BAR_DATE = slice(len('{"bar_time":"'), len('{"bar_time":"yyyy-mm-dd'))
BAR_ROW = "bar_time string, ingested_at string, open double, high double, low double, close double, volume double"


def _order(row: dict, columns: Iterable[str]) -> tuple:
    """Sorts as Spark does: missing values first, NaN last."""
    values = [float(v) if v in ("NaN", "Infinity", "-Infinity") and c in PRICE_COLS else v
              for c, v in ((c, row.get(c)) for c in columns)]
    return tuple((v is not None, v != v, 0 if v is None or v != v else v) for v in values)


def first_results(rows: Iterable[str], per_query: int = config.NEWS_PER_QUERY) -> list[str]:
    """The first ``per_query`` distinct results of each query of one day."""
    by_query: dict[str, list[tuple[tuple, str]]] = {}
    for text in set(rows):
        row = json.loads(text)
        by_query.setdefault(row["query"], []).append((_order(row, [*nw.POOL_ORDER, "rest"]), text))
    return [text for _, found in sorted(by_query.items()) for _, text in sorted(found)[:per_query]]


def _bar_order(text: str) -> tuple:
    return _order(json.loads(text), ["ingested_at", "close", "open", "high", "low", "volume"]), text


def newest_bars(rows: Iterable[str], keep: int) -> list[str]:
    """One bar for each of the newest ``keep`` dates: the last ingested. Only
    the bars of dates that have several are read."""
    by_date: dict[str, set[str]] = defaultdict(set)
    for text in rows:
        by_date[text[BAR_DATE]].add(text)
    newest = [by_date[date] for date in sorted(by_date)[-keep:]]
    return [max(bars, key=_bar_order) if len(bars) > 1 else next(iter(bars)) for bars in newest]


def _cut_in_tasks(rows: DataFrame, key: str, cut: Callable[[Iterable[str]], list[str]]) -> DataFrame:
    """``rows`` (``key`` and ``row``) cut within each Arrow batch of a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_key = defaultdict(list)
            for k, row in zip(batch[key], batch["row"], strict=True):
                by_key[k].append(row)
            kept = [(k, row) for k, part in by_key.items() for row in cut(part)]
            yield pd.DataFrame(kept, columns=[key, "row"])
    return rows.mapInPandas(run, rows.schema)


def _remembered(cut: Callable[[Iterable[str]], list[str]], key_name: str, closes: bool):
    """The state function: what the key holds after new rows, if that changed."""
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        before = json.loads(state.get[0]) if state.exists else []
        held = before
        for chunk in chunks:
            held = cut(chain(held, chunk["row"]))
            if closes:
                state.setTimeoutTimestamp(int(chunk["closes"].iloc[0]))
        state.update((json.dumps(held),))
        if held != before:
            yield pd.DataFrame({key_name: [key[0]] * len(held), "row": held})
    return run


def day_pools(articles: DataFrame, max_delay_days: int) -> DataFrame:
    """The news pool of every day that new search results changed, as rows for
    :func:`quantloom.operators.news.news_sentiment`.

    The state of a day goes once results of a day more than ``max_delay_days``
    later have come; results that arrive after that are dropped.
    """
    rest = F.sha2(F.to_json(F.struct("source_name", "author", "url", F.col("published_at").cast("string"))), 256)
    rows = (articles.filter((F.col("language") == config.NEWS_LANGUAGE) & F.col("query").isin(config.NEWS_QUERIES)
                            & (F.datediff(F.to_date("fetched_at"), "query_date") <= max_delay_days))
            .select("query_date", F.to_json(F.struct(
                "query", "position", "language", "article_id", F.col("fetched_at").cast("string").alias("fetched_at"),
                "title", "description", rest.alias("rest"))).alias("row")))
    day = F.col("query_date").cast("timestamp")
    pools = (_cut_in_tasks(rows, "query_date", first_results)
             .withColumns({"day": day, "closes": F.unix_millis(day) + 1})
             .withWatermark("day", f"{max_delay_days + 1} days").groupBy("query_date")
             .applyInPandasWithState(_remembered(first_results, "query_date", True), "query_date date, row string",
                                     "pool string", "update", GroupStateTimeout.EventTimeTimeout))
    return pools.select("query_date", F.from_json("row", POOL_ROW).alias("r")).select("query_date", "r.*")


def recent_bars(price_bars: DataFrame, keep: int) -> DataFrame:
    """The newest ``keep`` weekday bars of every symbol that new bars changed, as
    rows for :func:`quantloom.sources.bars.bar_store`. A revised bar replaces the
    earlier one of its date."""
    cut = lambda rows: newest_bars(rows, keep)
    rows = dated_bars(price_bars).filter(~is_weekend("date") & F.col("symbol").isNotNull()).select("symbol", F.to_json(F.struct(
        F.col("bar_time").cast("string").alias("bar_time"), F.col("ingested_at").cast("string").alias("ingested_at"),
        *PRICE_COLS)).alias("row"))
    held = _cut_in_tasks(rows, "symbol", cut).groupBy("symbol").applyInPandasWithState(
        _remembered(cut, "symbol", False), "symbol string, row string", "bars string", "update", GroupStateTimeout.NoTimeout)
    return held.select("symbol", F.from_json("row", BAR_ROW).alias("r")).select("symbol", "r.*").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("bar_time", "ingested_at")})
