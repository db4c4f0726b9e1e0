"""The stored signal table: merging fresh scores, settling outcomes, and the
read-side views (by date, history window, recent list, performance, hit rate),
plus event and outlook lookups and the walk-forward fold calendar.

No view reads the clock: ``as_of`` is an argument, so a past date replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantloom import config
from quantloom.functions.columns import round_half_even, symbol_window

PREDICTION_COLS = [
    "bias_score", "direction_probability", "expected_move_pct", "confidence", "confidence_label",
    "regime", "regime_probability", "bullish_drivers", "bearish_drivers", "member_probs",
    "model_version",
]
ACTUAL_COLS = ["actual_return", "actual_direction", "was_correct"]
KEY = ["symbol", "signal_date"]


def empty_drivers():
    return F.array().cast("array<struct<name:string,impact:double,detail:string>>")


def _date(d) -> F.Column:
    return F.lit(d).cast("date")


def latest_updates(updates: DataFrame) -> DataFrame:
    """The current score of each (symbol, signal_date): latest scored_at,
    ties by greater update_id."""
    newest = F.max_by(F.struct(*PREDICTION_COLS, "scored_at"), F.struct("scored_at", "update_id"))
    return updates.groupBy(*KEY).agg(newest.alias("u")).select(*KEY, "u.*")


def upsert_signals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored signals merged with fresh scores by (symbol, signal_date).

    A fresh row replaces the predictions (NULL drivers become an empty list)
    and keeps the stored settled outcomes; new dates have no outcomes yet.
    Merging the same updates again changes nothing.
    """
    fresh = latest_updates(updates).select(
        *KEY, *[F.col(c).alias(f"n_{c}") for c in PREDICTION_COLS], "scored_at",
        F.lit(True).alias("_fresh"))
    s = stored.select(*KEY, *PREDICTION_COLS, *ACTUAL_COLS, "updated_at")
    j = s.join(fresh, KEY, "full_outer")
    has = F.coalesce(F.col("_fresh"), F.lit(False))

    def pick(c):
        v = F.when(has, F.col(f"n_{c}")).otherwise(F.col(c))
        if c in ("bullish_drivers", "bearish_drivers"):
            v = F.when(has, F.coalesce(F.col(f"n_{c}"), empty_drivers())).otherwise(F.col(c))
        return v.alias(c)

    return j.select(*KEY, *[pick(c) for c in PREDICTION_COLS], *ACTUAL_COLS,
                    F.when(has, F.col("scored_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def settle_signals(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Fill the outcome of unsettled signals from the close of their date.

    The realised return is close / previous stored close - 1 on the signal
    date; rows already settled keep their outcome, and a missing bar or
    return leaves the outcome NULL.
    """
    w = symbol_window()
    rets = (bars.join(signals.select("symbol").distinct(), "symbol", "left_semi")
            .select("symbol", F.col("date").alias("signal_date"),
                    F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1.0)))
    rets = rets.toDF("symbol", "signal_date", "_r")
    j = signals.join(rets, KEY, "left")
    settled = F.col("actual_return").isNotNull()
    r = F.col("_r")
    direction = r > 0
    correct = (F.col("direction_probability") > 0.5) == direction
    return j.select(
        *[c for c in signals.columns if c not in ACTUAL_COLS],
        F.when(settled, F.col("actual_return")).otherwise(r).alias("actual_return"),
        F.when(settled, F.col("actual_direction")).otherwise(direction).alias("actual_direction"),
        F.when(settled, F.col("was_correct")).otherwise(F.when(r.isNotNull(), correct))
         .alias("was_correct"))


def with_outcomes(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Signals settled with the return of their own day, and the outcome of
    the day after, which is what they predicted: ``next_return`` and
    ``next_correct``. Settled signals keep their outcome, and so does a signal
    whose return is unknown."""
    w = symbol_window()
    moves = bars.select("symbol", F.col("date").alias("signal_date"),
                        (F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0).alias("_r"),
                        (F.try_divide(F.lead("close").over(w), F.col("close")) - 1.0).alias("next_return"))
    open_now = F.col("actual_return").isNull() & F.col("_r").isNotNull()
    called_up = F.col("direction_probability") > 0.5
    return (signals.join(moves, KEY, "left").withColumns({
        "actual_return": F.when(open_now, F.col("_r")).otherwise(F.col("actual_return")),
        "actual_direction": F.when(open_now, F.col("_r") > 0).otherwise(F.col("actual_direction")),
        "was_correct": F.when(open_now, called_up == (F.col("_r") > 0)).otherwise(F.col("was_correct")),
        "next_correct": called_up == (F.col("next_return") > 0)}).drop("_r"))


def signal_on(signals: DataFrame, as_of: str, tier: str = "free") -> DataFrame:
    """Signals dated ``as_of`` (one calendar day earlier for the free and
    unknown tiers), with no fallback to another date."""
    lag_days = 0 if tier in ("pro", "premium") else 1
    return signals.filter(F.col("signal_date") == F.date_sub(_date(as_of), lag_days))


def history_cap(tier: str) -> int:
    return config.TIER_HISTORY_CAP.get(tier, config.DEFAULT_HISTORY_CAP)


def signal_history_window(signals: DataFrame, as_of: str, days: int = 30,
                          tier: str = "pro") -> DataFrame:
    if not 1 <= days <= 365:
        raise ValueError("days must be within 1..365")
    since = F.date_sub(_date(as_of), min(days, history_cap(tier)))
    return signals.filter(F.col("signal_date") >= since).orderBy(
        F.col("signal_date").desc(), "symbol")


def recent_signals(signals: DataFrame, as_of: str, tier: str = "pro",
                   days: int = 30) -> DataFrame:
    """The newest k signals per symbol of the last ``days`` days (k = 3 for
    the free tier, else 10); rank 1 is the newest."""
    k = 3 if tier == "free" else 10
    w = Window.partitionBy("symbol").orderBy(F.col("signal_date").desc())
    s = signals.filter(F.col("signal_date") >= F.date_sub(_date(as_of), days))
    return s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def signal_performance(signals: DataFrame, as_of: str, period: int = 30) -> DataFrame:
    if period not in (7, 30, 90, 365):
        raise ValueError("period must be 7, 30, 90 or 365 days")
    s = signals.filter((F.col("signal_date") >= F.date_sub(_date(as_of), period))
                       & F.col("was_correct").isNotNull())
    hc = F.col("confidence") >= 0.70
    won = F.col("was_correct").cast("double")
    return s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total"),
        round_half_even(F.avg(won), 4).alias("accuracy"),
        F.count_if(hc).alias("high_conf_n"),
        round_half_even(F.avg(F.when(hc, won)), 4).alias("high_conf_accuracy"),
        round_half_even(F.avg(F.coalesce(F.col("expected_move_pct"), F.lit(0.0))), 4)
        .alias("avg_expected_move"),
        round_half_even(F.avg("actual_return"), 5).alias("avg_actual_return"))


def trailing_hit_rate(signals: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Settled signals of the last ``days`` days per symbol: count, correct
    count and accuracy (0 when there are none). Every symbol gets a row."""
    inside = (F.col("signal_date") >= F.date_sub(_date(as_of), days)) & F.col("was_correct").isNotNull()
    agg = signals.groupBy("symbol").agg(F.count_if(inside).alias("total"),
                                        F.count_if(inside & F.col("was_correct")).alias("correct"))
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")),
                     F.lit(0.0))
    return agg.select("symbol", "total", "correct", round_half_even(acc, 4).alias("accuracy"))


def upcoming_events(calendar: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Events in [as_of, as_of + days] ordered by date, then time text (NULL
    last), numbered from 1 (ties by event_id). The filtered window is a few
    days of events, so a single ordered window is cheap."""
    d = _date(as_of)
    e = calendar.filter(F.col("event_date").between(d, F.date_add(d, days)))
    w = Window.orderBy("event_date", F.col("event_time").asc_nulls_last(), "event_id")
    return e.withColumn("position", F.row_number().over(w))


def latest_weekly_outlook(outlooks: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("outlook_id", "week_start", "daily_forecasts", "narrative",
                               "risk_events"),
                      F.struct("week_start", "created_at", "outlook_id"))
    return outlooks.groupBy("symbol").agg(newest.alias("o")).select("symbol", "o.*")


def walk_forward_folds(rows: DataFrame, start: str = config.WALK_FORWARD_START,
                       block_days: int = config.WALK_FORWARD_BLOCK_DAYS,
                       min_train: int = config.WALK_FORWARD_MIN_TRAIN,
                       min_test: int = config.WALK_FORWARD_MIN_TEST,
                       key: str = "symbol") -> DataFrame:
    """Fold calendar per key: fold k tests [start + (B+1)k, min(that + B, last)]
    while its start is before the key's last date; training is every earlier
    row. Folds too small to train or test are omitted but keep their number.

    The blocks tile the dates exactly, so each row gets its fold index by
    arithmetic; one aggregate counts rows per (key, fold) and a running sum
    over the few folds gives the training counts. No range join is needed.
    """
    stride = block_days + 1
    s = _date(start)
    k = F.when(F.col("date") >= s, F.floor(F.datediff("date", s) / stride)).otherwise(-1)
    counts = rows.groupBy(key, k.cast("int").alias("fold")).agg(F.count(F.lit(1)).alias("n"))
    last = rows.groupBy(key).agg(F.max("date").alias("last"))
    n_folds = F.floor((F.datediff("last", s) - 1) / stride)
    folds = last.filter(F.col("last") > s).select(
        key, "last", F.explode(F.sequence(F.lit(0), n_folds.cast("int"))).alias("fold"))
    folds = folds.withColumn("test_start", F.date_add(s, F.col("fold") * stride)).withColumn(
        "test_end", F.least(F.date_add(F.col("test_start"), block_days), F.col("last")))
    allk = folds.select(key, "fold", "test_start", "test_end").unionByName(
        counts.filter(F.col("fold") < 0).select(key, "fold").withColumn("test_start", F.lit(None).cast("date"))
        .withColumn("test_end", F.lit(None).cast("date")))
    j = allk.join(counts, [key, "fold"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy(key).orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("n_train", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return (j.filter((F.col("fold") >= 0) & (F.col("n_train") >= min_train) & (F.col("n") >= min_test))
            .select(key, F.col("fold").cast("int").alias("fold"), "test_start", "test_end",
                    F.col("n_train").cast("bigint").alias("n_train"),
                    F.col("n").cast("bigint").alias("n_test")))
