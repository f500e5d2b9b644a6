"""Trading signals for every newly closed hour, driven by the tick stream.

Each micro-batch updates the live bars (see :mod:`pipwise.streaming.bars`),
then finds each symbol's hours to score: those that end at or before the latest
message seen and either have no signal yet or lie at or after the symbol's earliest
message in this batch. For those hours it combines the stored bars with the live
bars, builds features with the frozen training parameters, scores them with the
saved network, turns predictions into expected changes and writes BUY, SELL or
WAIT per symbol to a signal table (a version per batch, newest version wins, so
restarts and replays never duplicate a signal). However the messages are split
into files, the same signals result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.operators import models, strategy
from pipwise.operators.bars import gap_backfill
from pipwise.session import materialize
from pipwise.streaming.bars import batch_bars, current_bars, path_exists, tick_stream, write_once


@dataclass
class SignalModel:
    spec: models.FeatureSpec
    scales: DataFrame
    order: list[str]
    weights: dict[str, np.ndarray]
    target_scales: DataFrame


def live_symbol_bars(spark: SparkSession, live: DataFrame, con_symbols: DataFrame, resolution: str) -> DataFrame:
    """Live midpoint bars of one resolution, keyed by symbol instead of instrument."""
    b = live.filter(F.col("resolution") == resolution).join(con_symbols, "con_id")
    return b.select("symbol", "ts", "open", "high", "low", "close")


def signals_for(spark: SparkSession, hb: DataFrame, mb: DataFrame, model: SignalModel, hours: DataFrame) -> DataFrame:
    """Scored signals per symbol for the given closed ``hours`` (``symbol, ts``)."""
    # After a long pause many hours are scored at once; as many before them give the features their history.
    most = hours.groupBy("symbol").count().agg(F.max("count")).first()[0] or 0
    rows = materialize(models.frozen_rows(spark, hb, mb, model.spec, model.scales, model.order, max(600, 2 * most), stage=materialize).filter("complete"))
    rows = rows.join(hours, ["symbol", "ts"]).join(model.target_scales, "symbol", "left")
    scored = models.score(rows.select("symbol", "ts", "features", "weekday_code", "hour_code", "scale"),
                          model.weights)
    changes = strategy.expected_change(rows, scored, model.spec.target_base)
    return strategy.trade_signal(changes, model.spec.decision_threshold)


def start_signal_stream(spark: SparkSession, source_dir: str, file_glob: str, sec_types: DataFrame,
                        con_symbols: DataFrame, hb: DataFrame, mb: DataFrame, model: SignalModel, out: str):
    stream = tick_stream(spark, source_dir, file_glob)
    sec = sec_types.checkpoint(eager=True)
    maps = con_symbols.checkpoint(eager=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch_bars(batch_id, batch, f"{out}/messages", f"{out}/hour_states", f"{out}/bars", sec)
        live = current_bars(spark, f"{out}/bars").checkpoint(eager=True)
        # An hour has closed once a message at or after its end arrived; minute bars start on
        # minute boundaries, so the newest minute bar tells exactly which hours have closed.
        seen = live.filter(F.col("resolution") == "minute").agg(F.max("ts").alias("m")).first().m
        if seen is None:
            return
        closed = live.filter((F.col("resolution") == "hour") & (F.col("ts") + F.expr("INTERVAL 1 HOUR") <= F.lit(seen)))
        # Features look back only, so a message changes no signal of its instrument before its hour.
        touched = batch.groupBy("con_id").agg(F.date_trunc("hour", F.min("ts")).alias("_from"))
        hours = closed.join(touched, "con_id", "left").join(maps, "con_id").select("symbol", "ts", (F.col("ts") >= F.col("_from")).alias("_changed"))
        if path_exists(spark, f"{out}/signals"):
            done = spark.read.schema("symbol string, ts timestamp, version long").parquet(f"{out}/signals") \
                .filter(F.col("version") < batch_id).select("symbol", "ts").distinct().withColumn("_done", F.lit(True))
            hours = hours.join(done, ["symbol", "ts"], "left").filter("_done is null or _changed")
        hours = hours.select("symbol", "ts").distinct()
        hours = hours.checkpoint(eager=True)
        if hours.isEmpty():
            return
        # Where a stored bar exists, the live one is left out.
        all_hb = hb.unionByName(gap_backfill(live_symbol_bars(spark, live, maps, "hour"), hb))
        all_mb = mb.unionByName(gap_backfill(live_symbol_bars(spark, live, maps, "minute"), mb))
        sig = signals_for(spark, all_hb, all_mb, model, hours)
        write_once(sig.withColumn("version", F.lit(batch_id)), f"{out}/signals/version={batch_id}")

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()


def current_signals(spark: SparkSession, out: str) -> DataFrame:
    s = spark.read.parquet(f"{out}/signals")
    newest = s.groupBy("symbol", "ts").agg(F.max("version").alias("version"))
    return s.join(newest, ["symbol", "ts", "version"]).select("symbol", "ts", "expected", "signal")
