"""Live bars from the tick stream: minute and hour midpoint bars per instrument.

The tick log is read as a stream with an explicit schema. Each micro-batch:

1. appends its messages to a message store, in a partition named by the batch
   id, written once: a replayed batch (after a restart) whose folder is complete
   is skipped, so no row is added twice;
2. for every instrument in the batch, recomputes its bars from the earliest
   hour the batch touches, so a late message repairs bars closed before it
   arrived. The quote in force at that hour comes from a per-hour state table
   (last accepted bid and ask of each hour), not from a rescan of history;
3. appends the recomputed bars and hour states as a new version; readers take
   the newest version of each bar.

Re-sent messages (same instrument, time, field and value) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from pipwise.functions.sequence import carry_last
from pipwise.operators.market import BID, ASK, tick_bucket
from pipwise.sources.tables import SCHEMAS


def tick_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The tick log as a stream: the files in ``source_dir`` that match ``name``, or, where that
    names a folder, the part files in it.

    A micro-batch takes all files that are waiting, so that catching up costs one pass however many
    there are, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(SCHEMAS["tick_messages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(path):
        return reader.parquet(f"{source_dir}/{name}")
    return reader.option("pathGlobFilter", name).parquet(source_dir)


def earlier_states(spark: SparkSession, states: str, quote: list[str], batch_id: int) -> DataFrame | None:
    """Quotes in force at each hour's end as the batches before ``batch_id`` left them, whether or
    not one of them was cut short while writing; None before the first."""
    if not path_exists(spark, states):
        return None
    con_id = SCHEMAS["tick_messages"]["con_id"]
    schema = StructType([con_id, StructField("hour", TimestampType()), *[StructField(q, DoubleType()) for q in quote],
                         StructField("version", LongType())])
    return spark.read.schema(schema).parquet(states).filter(F.col("version") < batch_id)


def quote_observations(msgs: DataFrame, sec_types: DataFrame, carry_in: DataFrame | None = None) -> DataFrame:
    """Midpoint observations: after each accepted bid or ask message, when both sides exist.

    ``carry_in`` optionally gives each instrument's bid and ask in force before ``msgs``
    (columns ``con_id, in_bid, in_ask``).
    """
    m = msgs.join(sec_types, "con_id", "left")
    side_ok = F.coalesce(F.col("can_auto_execute"), F.lit(False)) | (F.col("_sec") == "OPT")
    ok = F.col("value").isNotNull() & (F.col("value") > 0) & side_ok
    m = m.withColumn("_b", F.when((F.col("field") == BID) & ok, F.col("value"))) \
        .withColumn("_a", F.when((F.col("field") == ASK) & ok, F.col("value")))
    m = carry_last(m, ["con_id"], ["ts", "seq"], tick_bucket(), {"bid": F.col("_b"), "ask": F.col("_a")})
    if carry_in is not None:
        m = m.join(carry_in, "con_id", "left").withColumn("bid", F.coalesce("bid", "in_bid")) \
            .withColumn("ask", F.coalesce("ask", "in_ask"))
    sets = F.col("_b").isNotNull() | F.col("_a").isNotNull()
    obs = m.filter(sets & F.col("bid").isNotNull() & F.col("ask").isNotNull())
    return obs.select("con_id", "ts", "seq", ((F.col("bid") + F.col("ask")) / 2).alias("mid"))


def midpoint_bars(obs: DataFrame) -> DataFrame:
    """Minute and hour bars of midpoint observations: first, max, min, last by (ts, seq), count."""
    order = F.struct("ts", "seq")
    minutes = obs.groupBy("con_id", F.date_trunc("minute", "ts").alias("bar_ts")).agg(
        F.min_by("mid", order).alias("open"), F.max("mid").alias("high"), F.min("mid").alias("low"),
        F.max_by("mid", order).alias("close"), F.count(F.lit(1)).alias("updates"))
    # An hour is made of its minutes, so the observations are gone through once.
    hours = minutes.groupBy("con_id", F.date_trunc("hour", "bar_ts").alias("_hour")).agg(
        F.min_by("open", "bar_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"), F.sum("updates").alias("updates")).withColumnRenamed("_hour", "bar_ts")
    out = minutes.withColumn("resolution", F.lit("minute")).unionByName(hours.withColumn("resolution", F.lit("hour")))
    return out.select("con_id", "resolution", F.col("bar_ts").alias("ts"), "open", "high", "low", "close", "updates")


def dedupe_messages(msgs: DataFrame) -> DataFrame:
    """Re-sent messages count once: the first copy by ``seq`` of each (con_id, ts, field, value)."""
    keys = ["con_id", "ts", "field", "value"]
    others = [c for c in msgs.columns if c not in keys]
    # Column by column, since a struct would have to be sorted instead of hashed. All columns come from the same copy.
    first = msgs.groupBy(*keys).agg(*[F.min_by(c, "seq").alias(f"_{c}") for c in others])
    return first.select(*keys, *[F.col(f"_{c}").alias(c) for c in others])


def batch_bars(batch_id: int, batch: DataFrame, store: str, states: str, bar_table: str,
               sec_types: DataFrame) -> None:
    """One micro-batch: store messages, recompute touched instruments' bars, append versions."""
    spark = batch.sparkSession
    store_messages(batch, batch_id, store)
    touched = batch.groupBy("con_id").agg(F.date_trunc("hour", F.min("ts")).alias("h0"))
    touched = touched.checkpoint(eager=True)
    if touched.isEmpty():
        return
    lo = touched.agg(F.min("h0")).first()[0]
    # Only quotes make bars.
    hist = stored_messages(spark, store, lo).filter(F.col("field").isin(BID, ASK)).drop("text")
    recent = hist.join(F.broadcast(touched), "con_id").filter(F.col("ts") >= F.col("h0"))
    recent = dedupe_messages(recent.drop("h0")).checkpoint(eager=True)
    carry = None
    held = earlier_states(spark, states, ["last_bid", "last_ask"], batch_id)
    if held is not None:
        st = held.join(touched, "con_id").filter(F.col("hour") < F.col("h0"))
        latest = st.groupBy("con_id", "hour").agg(F.max_by(F.struct("last_bid", "last_ask"), "version").alias("_s"))
        carry = latest.groupBy("con_id").agg(
            F.max_by(F.col("_s.last_bid"), F.when(F.col("_s.last_bid").isNotNull(), F.col("hour"))).alias("in_bid"),
            F.max_by(F.col("_s.last_ask"), F.when(F.col("_s.last_ask").isNotNull(), F.col("hour"))).alias("in_ask"))
    obs = quote_observations(recent, sec_types, carry)
    bars = midpoint_bars(obs).withColumn("version", F.lit(batch_id))
    write_once(bars, f"{bar_table}/version={batch_id}")
    side_ok = F.coalesce(F.col("can_auto_execute"), F.lit(False)) | (F.col("_sec") == "OPT")
    acc = recent.join(sec_types, "con_id", "left") \
        .filter(F.col("value").isNotNull() & (F.col("value") > 0) & side_ok & F.col("field").isin(BID, ASK))
    order = F.struct("ts", "seq")
    hour_state = acc.groupBy("con_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max_by("value", F.when(F.col("field") == BID, order)).alias("last_bid"),
        F.max_by("value", F.when(F.col("field") == ASK, order)).alias("last_ask"))
    write_once(hour_state.withColumn("version", F.lit(batch_id)), f"{states}/version={batch_id}")


STORE_SCHEMA = StructType([*SCHEMAS["tick_messages"].fields, StructField("batch_id", LongType()),
                           StructField("hour", TimestampType())])


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output folder. A replayed batch whose folder is complete
    (it holds the writer's success marker) is skipped, so nothing is written twice; only
    a folder this writer left incomplete is rewritten."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def store_messages(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write a micro-batch's messages once, under its batch id, partitioned by hour, so the
    store never holds a message twice. Messages of an hour are brought together first, or every
    task would write a file for every hour."""
    hourly = batch.withColumn("hour", F.date_trunc("hour", "ts")).hint("rebalance", "hour")
    write_once(hourly, f"{store}/batch_id={batch_id}", ["hour"])


def stored_messages(spark: SparkSession, store: str, since) -> DataFrame:
    """Stored messages from ``since`` on; the hour partitions before it are pruned."""
    m = spark.read.schema(STORE_SCHEMA).parquet(store)
    return m.filter((F.col("hour") >= F.date_trunc("hour", F.lit(since))) & (F.col("ts") >= F.lit(since))) \
        .drop("batch_id", "hour")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def current_bars(spark: SparkSession, bar_table: str) -> DataFrame:
    """The newest version of every bar written so far."""
    b = spark.read.parquet(bar_table)
    return b.groupBy("con_id", "resolution", "ts").agg(
        *[F.max_by(c, "version").alias(c) for c in ("open", "high", "low", "close", "updates")])


def start_bar_stream(spark: SparkSession, source_dir: str, file_glob: str, sec_types: DataFrame, out_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Start the bar stream over the tick files in ``source_dir`` matching ``file_glob``.

    State lives under ``out_dir``: the stream checkpoint, the message store, the hour
    states and the versioned bar table. Starting again with the same ``out_dir``
    resumes from the checkpoint.
    """
    stream = tick_stream(spark, source_dir, file_glob, files_per_batch)
    sec = sec_types.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else sec_types

    def run(batch: DataFrame, batch_id: int) -> None:
        batch_bars(batch_id, batch, f"{out_dir}/messages", f"{out_dir}/hour_states", f"{out_dir}/bars", sec)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bars_in_one_batch(ticks: DataFrame, sec_types: DataFrame) -> DataFrame:
    """The same bars computed in one batch over the whole log (the stream's target)."""
    return midpoint_bars(quote_observations(dedupe_messages(ticks), sec_types))


def start_print_bar_stream(spark: SparkSession, source_dir: str, file_glob: str, out: str,
                           lateness: str = "10 minutes", size: str = "1 hour", files_per_batch: int = 1):
    """Hour bars of trade prints closed by the watermark: a tumbling-window aggregation in
    append mode into a checkpointed Parquet sink. Re-sent messages are dropped within the
    watermark; a bar is written once the watermark passes its end, and prints later than
    ``lateness`` are left to the batch repair (:func:`pipwise.operators.bars.gap_backfill`)."""
    from pipwise.operators.market import trade_tape

    ticks = tick_stream(spark, source_dir, file_glob, files_per_batch)
    ticks = ticks.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["con_id", "ts", "field", "text"])
    tape = trade_tape(ticks)
    order = F.struct("ts", "seq")
    g = tape.groupBy("con_id", F.window("ts", size).alias("w")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("prints"))
    bars = g.select("con_id", F.col("w.start").alias("ts"), "open", "high", "low", "close", "prints")
    return bars.writeStream.outputMode("append").format("parquet").option("path", f"{out}/bars") \
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
