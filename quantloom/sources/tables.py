"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom import schemas


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, ``<root>/<name>.parquet``, read with its declared schema."""
    reader = spark.read
    if name in schemas.RAW:
        reader = reader.schema(schemas.RAW[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)
