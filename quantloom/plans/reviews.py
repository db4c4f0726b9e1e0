"""Looking back: how signals and weekly outlooks compare with what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom.session import table_path
from quantloom.sources import bars as src
from quantloom.sources.tables import Tables

MIN_SIGNALS = 5
FORECASTS = "array<struct<date:string,bias:double,price_target:double>>"


def event_accuracy(signals: DataFrame, events: DataFrame) -> DataFrame:
    """Accuracy and mean size of the move per symbol and kind of event. A
    signal counts once for each kind of its day; days without events are
    'none'."""
    settled = signals.filter("was_correct is not null and actual_return is not null")
    kinds = events.select(F.col("event_date").alias("signal_date"), "event_type").distinct()
    return (settled.join(kinds, "signal_date", "left")
            .groupBy("symbol", F.coalesce("event_type", F.lit("none")).alias("event_type"))
            .agg(F.count("*").alias("n"), F.avg(F.col("was_correct").cast("double")).alias("accuracy"),
                 F.avg(F.abs("actual_return")).alias("avg_abs_return"))
            .filter(F.col("n") >= MIN_SIGNALS))


def unreadable_outlooks(outlooks: DataFrame) -> DataFrame:
    """Outlooks whose forecasts cannot be scored, with the reason."""
    reason = (F.when(F.col("daily_forecasts").isNull(), "no_forecasts")
              .when(F.try_parse_json("daily_forecasts").isNull(), "broken_json")
              .when(F.from_json("daily_forecasts", FORECASTS).isNull(), "not_a_list"))
    return outlooks.withColumn("reason", reason).filter("reason is not null")


def outlook_errors(outlooks: DataFrame, bars: DataFrame) -> DataFrame:
    """Price-target error and direction accuracy per symbol and days ahead.

    Outlooks without readable forecasts are left out. Of several forecasts for
    a day the newest counts, and it is scored where the day and the bar before
    it have a close.
    """
    readable = outlooks.filter(F.try_parse_json("daily_forecasts").isNotNull())
    forecasts = (readable.select("symbol", "created_at", "outlook_id",
                                 F.posexplode(F.from_json("daily_forecasts", FORECASTS)).alias("place", "f"))
                 .select("symbol", F.col("f.date").try_cast("date").alias("date"), "created_at", "outlook_id",
                         (F.col("place") + 1).alias("horizon"), "f.bias", "f.price_target"))
    newest = (forecasts.groupBy("symbol", "date")
              .agg(F.max_by(F.struct("horizon", "bias", "price_target"), F.struct("created_at", "outlook_id", "horizon"))
                   .alias("f")).select("symbol", "date", "f.*"))
    closes = bars.select("symbol", "date", "close", F.lag("close").over(
        Window.partitionBy("symbol").orderBy("date")).alias("previous")).filter("close <> 0 and previous <> 0")
    right = (F.col("bias") > 5) == (F.col("close") > F.col("previous"))
    return (newest.join(closes, ["symbol", "date"]).groupBy("symbol", "horizon")
            .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("price_target") / F.col("close") - 1)).alias("mean_abs_error"),
                 F.avg(right.cast("double")).alias("direction_accuracy")))


def accuracy_by_event(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return event_accuracy(t.signal_history, t.event_calendar)


def outlook_review(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the readable outlooks; the others are written to a quarantine table."""
    t = Tables(spark, root)
    unreadable_outlooks(t.weekly_outlooks).write.mode("overwrite").parquet(table_path(spark, "unreadable_outlooks", root))
    return outlook_errors(t.weekly_outlooks, src.bar_store(t.price_bars))
