"""Daily bars: the cleaned bar store, parsing of refresh payloads, and the
incremental merge of fresh bars into the store.

Deduplication is a keyed aggregate on (symbol, date), so raw copies of a hot
symbol are combined map-side and spread over many tasks by the shuffle on the
full key before any per-symbol window sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantloom import schemas
from quantloom.functions.parsing import decimal_or_null

PRICE_COLS = ["open", "high", "low", "close", "volume"]


def is_weekend(date_col) -> F.Column:
    # dayofweek: 1 = Sunday, 7 = Saturday
    return F.dayofweek(date_col).isin(1, 7)


def dated_bars(price_bars: DataFrame) -> DataFrame:
    return price_bars.withColumn("date", F.to_date("bar_time"))


def bar_store(price_bars: DataFrame) -> DataFrame:
    """One row per (symbol, weekday date): the most recently ingested bar.

    Weekend-dated bars are left out (see :func:`weekend_bars`). Prices pass
    through unvalidated, NULLs included. Copies ingested at the same time
    normally carry equal prices; when they do not, the one with the greatest
    (close, open, high, low, volume), NULL lowest, is kept so reruns agree.
    """
    bars = dated_bars(price_bars).filter(~is_weekend("date"))
    latest = F.max_by(F.struct(*PRICE_COLS, "ingested_at"),
                      F.struct("ingested_at", "close", "open", "high", "low", "volume"))
    return (bars.groupBy("symbol", "date")
                .agg(latest.alias("b"))
                .select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in PRICE_COLS],
                        F.col("b.ingested_at").alias("ingested_at")))


def weekend_bars(price_bars: DataFrame) -> DataFrame:
    """The bars set aside by :func:`bar_store` because they fall on a weekend."""
    return (dated_bars(price_bars).filter(is_weekend("date"))
            .withColumn("reason", F.lit("weekend_date")))


def _parsed_payloads(payloads: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("payload"), schemas.QUOTE_PAYLOAD_JSON,
                         {"mode": "PERMISSIVE"})
    valid_json = F.get_json_object(F.col("payload"), "$").isNotNull()
    return (payloads.withColumn("j", parsed)
            .withColumn("reason",
                        F.when(~valid_json | F.col("j").isNull(), F.lit("broken_json"))
                         .when(F.col("j.values").isNull(), F.lit("error_response"))
                         .when(F.size("j.values") == 0, F.lit("empty_values"))))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that give no bars, with the reason: broken JSON, an error body
    without values, or an empty values array."""
    return (_parsed_payloads(payloads).filter(F.col("reason").isNotNull())
            .select("payload_id", "symbol", "requested_at", "http_status", "reason"))


def parse_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Typed bars from raw refresh responses, one per (symbol, date).

    Each element of ``values`` is a bar; price strings that are not plain
    decimals become NULL. When several responses hold the same day, the one
    requested last wins (ties: greater payload_id).
    """
    rows = (_parsed_payloads(payloads).filter(F.col("reason").isNull())
            .select("symbol", "requested_at", "payload_id",
                    F.explode("j.values").alias("v")))
    bars = rows.select(
        "symbol", "requested_at", "payload_id",
        F.substring(F.col("v.datetime"), 1, 10).try_cast("date").alias("date"),
        *[decimal_or_null(F.col(f"v.{c}")).alias(c) for c in PRICE_COLS])
    newest = F.max_by(F.struct(*PRICE_COLS, "requested_at", "payload_id"),
                      F.struct("requested_at", "payload_id"))
    return (bars.filter(F.col("date").isNotNull())
            .groupBy("symbol", "date").agg(newest.alias("b"))
            .select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in PRICE_COLS],
                    F.col("b.requested_at").alias("requested_at"),
                    F.col("b.payload_id").alias("payload_id")))


def merge_increment(stored: DataFrame, fresh: DataFrame, as_of: str,
                    lookback_days: int = 3) -> DataFrame:
    """Merge fresh bars into stored ones by (symbol, date).

    A key in both takes the fresh prices when its date is within the
    re-fetch window (date >= as_of - lookback_days), else the stored ones; a
    key only in fresh rows is added whatever its date. ``origin`` records where
    the prices came from. Merging the output again with the same fresh rows
    changes nothing.
    """
    s = stored.select("symbol", "date", *PRICE_COLS,
                      (F.col("origin") if "origin" in stored.columns else F.lit("store")).alias("origin"))
    f = fresh.select("symbol", "date", *[F.col(c).alias(f"f_{c}") for c in PRICE_COLS],
                     F.lit(True).alias("_fresh"))
    j = s.join(f, ["symbol", "date"], "full_outer")
    cutoff = F.date_sub(F.lit(as_of).cast("date"), lookback_days)
    take_fresh = F.col("_fresh") & (F.col("origin").isNull() | (F.col("date") >= cutoff))
    return j.select(
        "symbol", "date",
        *[F.when(take_fresh, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c) for c in PRICE_COLS],
        F.when(take_fresh, F.lit("payload")).otherwise(F.col("origin")).alias("origin"))
