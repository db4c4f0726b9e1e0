"""Reading inputs and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantloom.session import run_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it. The folder stays until its owner clears ``runs``, since the
    returned rows are read lazily.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_hash(text: str) -> Column:
    """Tells apart the texts of rows that share an id; a null text is empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def set_apart(df: DataFrame) -> DataFrame:
    """``df`` with ``in_`` before every column name, so that columns added to
    it cannot clash with its own. ``put_back`` gives the names back."""
    return df.toDF(*[f"in_{c}" for c in df.columns])


def put_back(apart: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` of a table set apart, then those ``added`` to it."""
    return apart.select(*[F.col(f"`in_{c}`").alias(c) for c in names], *added)


def only_chosen(docs: DataFrame, chosen: DataFrame, id_col: str, text: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id and text hash are
    in ``chosen`` (columns ``id_col`` and ``text_hash``)."""
    keys = chosen.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col(f"in_{id_col}").eqNullSafe(F.col("_id")) & (text_hash(f"in_{text}") == F.col("_hash"))
    return put_back(set_apart(docs).join(keys, same, "left_semi"), docs.columns)


def one_of_each(docs: DataFrame, chosen: DataFrame, id_col: str, text: str) -> DataFrame:
    """As ``only_chosen``, but of rows that share id and text one stays."""
    def keyed(df: DataFrame, id_: str, hash_: Column) -> DataFrame:
        # Plain columns, so that the join and the window share one shuffle.
        return df.withColumns({"_id": F.coalesce(F.col(id_), F.lit(0)), "_no_id": F.col(id_).isNull(), "_hash": hash_})

    keys = ["_id", "_no_id", "_hash"]
    joined = keyed(set_apart(docs), f"in_{id_col}", text_hash(f"in_{text}")).join(
        keyed(chosen, id_col, F.col("text_hash")).select(*keys), keys, "left_semi")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    return put_back(joined.withColumn("_place", place).filter("_place = 1"), docs.columns)
