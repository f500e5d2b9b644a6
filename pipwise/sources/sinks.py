"""Sinks: the monthly bar archive, per-symbol CSV exports and appends to a bar store.

Writers are partitioned by the columns readers filter on, so later reads prune
folders instead of scanning everything. Nothing already written is deleted:
archive runs are added as versions and exports go to new folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pipwise.session import materialize

ARCHIVE_SCHEMA = StructType([
    StructField("ts", TimestampType()), StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()), StructField("symbol", StringType()),
    StructField("resolution", StringType()), StructField("month", DateType()), StructField("run", LongType()),
])
CSV_SCHEMA = StructType([
    StructField("ts", TimestampType()), StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()), StructField("symbol", StringType()),
])
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


class ArchiveMismatch(RuntimeError):
    """The archive read back does not hold the rows written."""


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive as it stands: for every (symbol, resolution, month), the newest run's bars."""
    a = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    newest = a.groupBy("symbol", "resolution", "month").agg(F.max("run").alias("run"))
    return a.join(newest, ["symbol", "resolution", "month", "run"]).drop("run")


def monthly_archive(spark: SparkSession, bars: DataFrame, root: str, run: int | None = None) -> DataFrame:
    """Archive ``bars`` (``resolution, symbol, ts, open..close``) partitioned by symbol,
    resolution and half-open UTC month, then read the written months back and compare row
    counts per partition.

    Each call adds a run (``run``, default the current time in microseconds) under every
    month it writes; :func:`read_archive` takes the newest run per month, so a rerun
    supersedes exactly the months it writes and nothing is deleted. Returns one row per
    month with ``rows, first_ts, last_ts, verified``; raises :class:`ArchiveMismatch`
    when any count differs.
    """
    import time

    run_id = int(time.time() * 1_000_000) if run is None else run
    src = bars.withColumn("month", F.trunc("ts", "month"))
    summary = src.groupBy("symbol", "resolution", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    out = src.repartition("symbol", "resolution", "month").sortWithinPartitions("ts") \
        .select("ts", "open", "high", "low", "close", "symbol", "resolution", "month", F.lit(run_id).alias("run"))
    out.write.mode("append").partitionBy("symbol", "resolution", "month", "run").parquet(root)
    back = spark.read.schema(ARCHIVE_SCHEMA).parquet(root).filter(F.col("run") == run_id) \
        .groupBy("symbol", "resolution", "month").agg(F.count(F.lit(1)).alias("_back"))
    checked = summary.join(back, ["symbol", "resolution", "month"], "left") \
        .withColumn("verified", F.coalesce(F.col("_back") == F.col("rows"), F.lit(False))).drop("_back")
    checked = checked.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else checked.cache()
    bad = checked.filter(~F.col("verified")).limit(5).collect()
    if bad:
        raise ArchiveMismatch(f"archive counts differ for {[(r.symbol, r.resolution, str(r.month)) for r in bad]}")
    return checked.select("symbol", "resolution", "month", "rows", "first_ts", "last_ts", "verified")


def export_csv(spark: SparkSession, bars: DataFrame, root: str) -> DataFrame:
    """One CSV folder per symbol under a new folder ``root``, with a header, UTC times as
    ``yyyy-MM-dd HH:mm:ss`` and rows in ts order (range-partitioned, so part files follow
    one another in time). Returns the rows the files hold, read back."""
    out = bars.select("ts", "open", "high", "low", "close", "symbol") \
        .repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts")
    out.write.mode("errorifexists").option("header", True).option("timestampFormat", CSV_TIME_FORMAT) \
        .partitionBy("symbol").csv(root)
    back = spark.read.schema(CSV_SCHEMA).option("header", True).option("timestampFormat", CSV_TIME_FORMAT).csv(root)
    return back.select("symbol", "ts", "open", "high", "low", "close")


def append_new(spark: SparkSession, new_bars: DataFrame, store: str) -> DataFrame:
    """Append bars whose (symbol, ts) the store lacks; returns the rows added.

    Run again after the append, the anti-join finds every key stored and adds nothing.
    """
    from pipwise.operators.bars import gap_backfill
    from pipwise.streaming.bars import path_exists

    if path_exists(spark, store):
        stored = spark.read.schema(new_bars.schema).parquet(store).select("symbol", "ts")
        new_bars = gap_backfill(new_bars, stored)
    added = materialize(new_bars)
    added.write.mode("append").parquet(store)
    return added


def append_bars(spark: SparkSession, new_bars: DataFrame, store: str) -> int:
    """:func:`append_new`, returning how many rows were added."""
    return append_new(spark, new_bars, store).count()
