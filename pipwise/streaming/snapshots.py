"""Quote snapshots from the tick stream into hour-bucketed files, with the latest
order and position views rewritten after every micro-batch.

Snapshots follow :func:`pipwise.operators.market.quote_changes`: a row whenever
bid, ask or either size changes. A late message changes the book from its own
time onward, so each micro-batch recomputes, for every instrument it touches,
the snapshots from the start of the earliest hour it touches, starting from the
quote in force then (kept per hour in a state table). The recomputed hours are
written as a new version of their hour buckets; readers take the newest version
of each (instrument, hour), so a restart or a late message never leaves a
snapshot twice or loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.functions.sequence import carry_last
from pipwise.operators import orders
from pipwise.operators.market import ASK, ASK_SIZE, BID, BID_SIZE, QUOTE_FIELDS, tick_bucket
from pipwise.streaming.bars import earlier_states, store_messages, stored_messages, tick_stream, write_once

QUOTE = ["bid", "bid_size", "ask", "ask_size"]
CODES = {"bid": BID, "bid_size": BID_SIZE, "ask": ASK, "ask_size": ASK_SIZE}


def _accepted(msgs: DataFrame, sec_types: DataFrame) -> DataFrame:
    m = msgs.join(sec_types, "con_id", "left")
    v, f = F.col("value"), F.col("field")
    ok = v.isNotNull() & (v >= 0)
    side_ok = F.coalesce(F.col("can_auto_execute"), F.lit(False)) | (F.col("_sec") == "OPT")
    cols = {}
    for name, code in CODES.items():
        cond = (f == code) & ok
        if name in ("bid", "ask"):
            cond = cond & side_ok
        cols[f"_{name}"] = F.when(cond, v)
    return m.select("con_id", "ts", "seq", *[c.alias(k) for k, c in cols.items()])


def snapshots_from(msgs: DataFrame, sec_types: DataFrame, carry_in: DataFrame | None) -> DataFrame:
    """Quote changes over ``msgs`` (book-field messages), given the quote in force before them
    (``con_id, in_bid, in_bid_size, in_ask, in_ask_size``). The carried fill also yields the
    quote as of the previous message, so one pass over the messages suffices."""
    u = _accepted(msgs, sec_types)
    u = carry_last(u, ["con_id"], ["ts", "seq"], tick_bucket(), {q: F.col(f"_{q}") for q in QUOTE}, previous=True)
    if carry_in is not None:
        u = u.join(carry_in, "con_id", "left")
        u = u.withColumns({**{q: F.coalesce(q, f"in_{q}") for q in QUOTE},
                           **{f"prev_{q}": F.coalesce(f"prev_{q}", f"in_{q}") for q in QUOTE}})
    changed = F.lit(False)
    for q in QUOTE:
        changed = changed | ~F.col(q).eqNullSafe(F.col(f"prev_{q}"))
    return u.filter(changed).select("con_id", F.date_trunc("hour", "ts").alias("bucket"), "ts", "seq", *QUOTE)


def _batch(batch_id: int, batch: DataFrame, out: str, sec_types: DataFrame, order_events: DataFrame | None,
           portfolio: DataFrame | None) -> None:
    spark = batch.sparkSession
    store, states, snaps = f"{out}/messages", f"{out}/quote_states", f"{out}/snapshots"
    store_messages(batch, batch_id, store)
    touched = batch.filter(F.col("field").isin(QUOTE_FIELDS)).groupBy("con_id") \
        .agg(F.date_trunc("hour", F.min("ts")).alias("h0")).checkpoint(eager=True)
    if not touched.isEmpty():
        lo = touched.agg(F.min("h0")).first()[0]
        hist = stored_messages(spark, store, lo)
        recent = hist.filter(F.col("field").isin(QUOTE_FIELDS)).join(F.broadcast(touched), "con_id") \
            .filter(F.col("ts") >= F.col("h0")).drop("h0")
        carry = None
        held = earlier_states(spark, states, QUOTE, batch_id)
        if held is not None:
            st = held.join(touched, "con_id").filter(F.col("hour") < F.col("h0"))
            latest = st.groupBy("con_id", "hour").agg(F.max_by(F.struct(*QUOTE), "version").alias("_s"))
            carry = latest.groupBy("con_id").agg(
                *[F.max_by(F.col(f"_s.{q}"), F.when(F.col(f"_s.{q}").isNotNull(), F.col("hour"))).alias(f"in_{q}")
                  for q in QUOTE])
        snaps_df = snapshots_from(recent, sec_types, carry)
        touched_hours = recent.select("con_id", F.date_trunc("hour", "ts").alias("bucket")).distinct()
        # Every recomputed (instrument, hour) gets a version, even with no snapshot, so stale ones are superseded.
        marks = touched_hours.select("con_id", "bucket", *[F.lit(None).cast(t).alias(c) for c, t in
                                                           (("ts", "timestamp"), ("seq", "long"))],
                                     *[F.lit(None).cast("double").alias(q) for q in QUOTE])
        write_once(snaps_df.unionByName(marks).withColumn("version", F.lit(batch_id)), f"{snaps}/version={batch_id}")
        acc = _accepted(recent, sec_types)
        order = F.struct("ts", "seq")
        hs = acc.groupBy("con_id", F.date_trunc("hour", "ts").alias("hour")).agg(
            *[F.max_by(F.col(f"_{q}"), F.when(F.col(f"_{q}").isNotNull(), order)).alias(q) for q in QUOTE])
        write_once(hs.withColumn("version", F.lit(batch_id)), f"{states}/version={batch_id}")
    if order_events is not None:
        write_once(orders.order_status(order_events).withColumn("version", F.lit(batch_id)),
                   f"{out}/latest_orders/version={batch_id}")
    if portfolio is not None:
        write_once(orders.portfolio_snapshot(portfolio).withColumn("version", F.lit(batch_id)),
                   f"{out}/latest_positions/version={batch_id}")


def latest_view(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The order or position view as the newest batch wrote it (``latest_orders`` or
    ``latest_positions``): each batch writes a complete view as a new version."""
    v = spark.read.parquet(f"{out}/{name}")
    newest = v.agg(F.max("version").alias("version"))
    return v.join(newest, "version").drop("version")


def current_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Snapshots of the newest version of each (instrument, hour bucket)."""
    s = spark.read.parquet(f"{out}/snapshots")
    newest = s.groupBy("con_id", "bucket").agg(F.max("version").alias("version"))
    return s.join(newest, ["con_id", "bucket", "version"]).filter(F.col("seq").isNotNull()) \
        .select("con_id", "bucket", "ts", "seq", "bid", "bid_size", "ask", "ask_size")


def start_snapshot_stream(spark: SparkSession, source_dir: str, file_glob: str, sec_types: DataFrame, out: str,
                          order_events: DataFrame | None = None, portfolio: DataFrame | None = None,
                          files_per_batch: int | None = None):
    stream = tick_stream(spark, source_dir, file_glob, files_per_batch)
    sec = sec_types.checkpoint(eager=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        _batch(batch_id, batch, out, sec, order_events, portfolio)

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()
