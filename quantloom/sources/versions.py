"""Stored tables that follow the inputs they are derived from.

A derived table lies in a folder named for the state of its inputs. When an input
has grown or changed, its name is another one, so the table is built anew, and
what was built before stays readable until its owner clears it. A folder counts
once it is marked as finished: a job that stopped half-way is run again from the
start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from quantloom.session import table_path


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    """Changes with the size, the number of files or the time of any of the tables."""
    state = []
    for table in tables:
        fs, place = _file_system(spark, f"{root.rstrip('/')}/{table}.parquet")
        summary = fs.getContentSummary(place)
        state.append((table, summary.getLength(), summary.getFileCount(), fs.getFileStatus(place).getModificationTime()))
    return hashlib.sha1(repr(state).encode()).hexdigest()[:16]


def version_path(spark: SparkSession, name: str, root: str, tables: list[str]) -> str:
    return f"{table_path(spark, name, root)}/inputs={fingerprint(spark, root, tables)}"


def mark_finished(spark: SparkSession, path: str) -> None:
    fs, place = _file_system(spark, f"{path}/_FINISHED")
    fs.create(place, True).close()


def current_version(spark: SparkSession, name: str, root: str, tables: list[str], build: Callable[[str], None]) -> str:
    """Folder of the table derived from ``tables`` as they are now; ``build``
    writes it to the folder it is given, if that has not been done yet."""
    path = version_path(spark, name, root, tables)
    fs, place = _file_system(spark, f"{path}/_FINISHED")
    if not fs.exists(place):
        build(path)
        mark_finished(spark, path)
    return path
