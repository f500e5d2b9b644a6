"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later stages survive lost executors without recomputing it, read only the columns
    they need, and are planned with its true size (small tables are broadcast, large
    ones are not).
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that every task can hold at once.
FEW_ROWS = 300_000


def few(keys: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it is counted to be short; longer ones are left to a shuffle join."""
    return F.broadcast(keys) if keys.count() <= FEW_ROWS else keys
