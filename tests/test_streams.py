"""Streams against the batch operators, over rows made up for the test that
arrive in several files, some late, repeated or revised."""

import datetime as dt
import json

from quantloom import config
from quantloom.plans import daily
from quantloom.sources import bars as src
from quantloom.sources.tables import Tables
from quantloom.streaming import state

START = dt.date(2024, 1, 1)


def arrive(spark, rows, schema, folder, name):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.parquet(str(folder / "in" / name))
    return df


def incoming(spark, schema, folder):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
            .parquet(str(folder / "in")))


def articles(day, fetched, n, first=0):
    topics = ["Gold rally as war fears rise", "Inflation and a rate hike", "Oil supply drop", None, "  "]
    return [(2**60 + first + i if i % 7 else None, config.NEWS_QUERIES[i % 2], START + dt.timedelta(day), i // 3, "en", "wire", None,
             f"{topics[i % 5]} {i % 60}" if topics[i % 5] else topics[i % 5], None if i % 4 else "bullion gains", f"u{i}", None,
             dt.datetime.combine(START + dt.timedelta(fetched), dt.time(12, 0, 0, i))) for i in range(n)]


def test_only_dates_with_several_bars_are_read(monkeypatch):
    """The last ingested bar of a date stays; a date's only bar is passed on as it is."""
    def bar(day, ingested, close):
        return json.dumps({"bar_time": f"2024-01-{day:02d} 00:00:00", "ingested_at": f"2024-02-{ingested:02d} 00:00:00", "close": close},
                          separators=(",", ":"))

    read = []
    monkeypatch.setattr(state, "_order", lambda row, columns, order=state._order: read.append(row["close"]) or order(row, columns))
    rows = [bar(d, 1, 100.0 + d) for d in range(1, 9)] + [bar(5, 3, 9.0), bar(5, 3, 10.0), bar(5, 2, 99.0), bar(8, 1, 108.0), bar(1, 9, 1.0)]
    assert state.newest_bars(rows, 5) == [bar(4, 1, 104.0), bar(5, 3, 10.0), *(bar(d, 1, 100.0 + d) for d in (6, 7, 8))]
    assert sorted(read) == [9.0, 10.0, 99.0, 105.0]


def test_only_wanted_days_reach_the_models(spark, small, monkeypatch):
    monkeypatch.setattr(daily.pm, "signal_records", lambda bundle, rows: rows)
    bars = src.bar_store(Tables(spark, small).price_bars)
    days = spark.createDataFrame([(dt.date(2024, 5, 14),), (dt.date(2024, 5, 16),)], "date date")
    scored = daily.signal_scorer(spark, small, None)(bars, days)
    assert sorted({r["date"] for r in scored.select("date").collect()}) == [dt.date(2024, 5, 14), dt.date(2024, 5, 16)]
