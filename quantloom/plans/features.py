"""Feature jobs: cross-asset context aligned to the target calendars and the
model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.operators import alignment as al
from quantloom.operators import features as ft
from quantloom.operators import macro as mc
from quantloom.operators import news as nw
from quantloom.sources import bars as src
from quantloom.sources.tables import Tables
from quantloom.sources.versions import current_version, mark_finished, version_path

KEY = ["symbol", "date"]


class Inputs:
    """The cleaned inputs of the feature jobs, derived from the raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        self.bars = src.bar_store(t.price_bars)
        self.instruments = t.instruments
        self.observations = mc.parse_observations(t.series_observations)
        self.releases = mc.macro_releases(self.observations)
        self.daily_sentiment = nw.news_sentiment(t.news_articles)

    def spine(self) -> DataFrame:
        return al.target_spine(self.bars, self.instruments).select(*KEY)


def dollar_features(spark: SparkSession, root: str) -> DataFrame:
    return al.dollar_features(src.bar_store(Tables(spark, root).price_bars))


def yield_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bars = src.bar_store(t.price_bars)
    return al.yield_features(al.dollar_features(bars), mc.parse_observations(t.series_observations))


def macro_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return al.macro_features(i.spine(), i.releases).select(*KEY, *ft.MACRO_FEATURES)


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return al.risk_features(i.spine(), i.bars).select(*KEY, *ft.RISK_FEATURES)


def sentiment_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return al.sentiment_features(i.spine(), i.daily_sentiment).select(*KEY, *al.SENTIMENT_FEATURES)


def raw_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return ft.build_features(i.bars, i.instruments, i.observations, i.releases,
                             i.daily_sentiment, complete=False)


def features_table(spark: SparkSession, root: str, start: str = "2018-01-01") -> DataFrame:
    i = Inputs(spark, root)
    return ft.build_features(i.bars, i.instruments, i.observations, i.releases,
                             i.daily_sentiment, start=start)


INPUTS = ["price_bars", "instruments", "series_observations", "news_articles"]


def write_features(spark: SparkSession, root: str, path: str) -> None:
    features_table(spark, root).write.mode("overwrite").partitionBy("symbol").parquet(path + "/rows")


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table and store it, partitioned by symbol."""
    path = version_path(spark, "features", root, INPUTS)
    write_features(spark, root, path)
    mark_finished(spark, path)
    return load_features(spark, root)


def load_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the inputs as they are now, built first if it is
    not stored yet."""
    path = current_version(spark, "features", root, INPUTS, lambda new: write_features(spark, root, new))
    return spark.read.parquet(path + "/rows").select(*KEY, *ft.BASE_FEATURES, *ft.TARGETS)


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    return ft.complete_rows(raw_features(spark, root), "2018-01-01", ft.BASE_FEATURES)


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.interaction_features(features_table(spark, root)).select(
        *KEY, *ft.INTERACTIONS)


def rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    return ft.rolling_zscore(features_table(spark, root)).select(*KEY, *ft.ZSCORES)


def relative_momentum(spark: SparkSession, root: str) -> DataFrame:
    return ft.relative_momentum(features_table(spark, root)).select(*KEY, "gold_vs_spx_momentum")


def regime_labels(spark: SparkSession, root: str) -> DataFrame:
    return ft.regime_labels(features_table(spark, root)).select(*KEY, "regime_label")


def enhanced_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.enhanced_features(features_table(spark, root))
