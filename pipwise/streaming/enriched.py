"""Enriched hours kept up to date by the tick stream, so that live features match those of training.

Each micro-batch updates the live bars (see :mod:`pipwise.streaming.bars`). Those it rewrote hold every
minute of the hours they touch, so the statistics of exactly these hours are computed from them and added
as a new version; no other hour is read. Hours without a bar take the prices of the nearest one when the
table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.operators.bars import PRICES, grid_nearest, intrabar_stats
from pipwise.streaming.bars import batch_bars, current_bars, path_exists, tick_stream, write_once

STATS = ("mid", "avg", "spread")


def start_enriched_stream(spark: SparkSession, source_dir: str, name: str, sec_types: DataFrame, out: str, files_per_batch: int | None = None):
    """Follow the tick log in ``source_dir`` and keep bars and hour statistics under ``out``; a restart goes on from there."""
    stream = tick_stream(spark, source_dir, name, files_per_batch)
    sec = sec_types.checkpoint(eager=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch_bars(batch_id, batch, f"{out}/messages", f"{out}/hour_states", f"{out}/bars", sec)
        changed = f"{out}/bars/version={batch_id}"
        if path_exists(spark, changed):
            minutes = spark.read.parquet(changed).filter("resolution = 'minute'")
            write_once(intrabar_stats(minutes, ("con_id",)), f"{out}/hour_stats/version={batch_id}")

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()


def current_enriched_hours(spark: SparkSession, out: str, con_symbols: DataFrame) -> DataFrame:
    """``symbol, ts, open..close, mid, avg, spread`` for every hour from an instrument's first to its last live bar.

    ``con_symbols`` (``con_id, symbol``) names the instruments; several symbols of one instrument each get its rows.
    """
    hours = current_bars(spark, f"{out}/bars").filter("resolution = 'hour'")
    stats = spark.read.parquet(f"{out}/hour_stats").groupBy("con_id", "ts").agg(F.max_by(F.struct(*STATS), "version").alias("_s"))
    grid = grid_nearest(hours, ("con_id",)).join(stats, ["con_id", "ts"], "left")
    return grid.join(con_symbols.select("con_id", "symbol").distinct(), "con_id").select("symbol", "ts", *PRICES, *[F.col(f"_s.{c}").alias(c) for c in STATS])
