"""Current-state views kept up to date by streams: top of book, depth book and order status.

Each is a streaming aggregation (or keyed state for orders) in update mode. Every
micro-batch appends the keys it changed as a new version, in a folder named by
the batch id and written once (a replayed batch that completed is skipped); :func:`latest_versions`
reads the current state as the newest version of each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pipwise.operators.market import ASK, ASK_SIZE, BID, BID_SIZE, LAST, LAST_SIZE, LAST_TIME, VOLUME
from pipwise.sources.tables import SCHEMAS
from pipwise.streaming.bars import write_once


def _stream(spark: SparkSession, table: str, source_dir: str, file_glob: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", file_glob) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _versioned_sink(df: DataFrame, out: str, mode: str = "update"):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("version", F.lit(batch_id)), f"{out}/state/version={batch_id}")

    return df.writeStream.outputMode(mode).foreachBatch(run).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest version of every key written by a state-view stream."""
    s = spark.read.parquet(f"{out}/state")
    others = [c for c in s.columns if c not in keys and c != "version"]
    g = s.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_s"))
    return g.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in others])


def start_depth_stream(spark: SparkSession, source_dir: str, file_glob: str, out: str):
    """Each (instrument, side, level) holds the price and size of its latest message."""
    d = _stream(spark, "depth_updates", source_dir, file_glob)
    latest = F.max_by(F.struct("price", "size", "ts"), F.struct("ts", "seq"))
    agg = d.groupBy("con_id", "side", "position").agg(latest.alias("_l"))
    return _versioned_sink(agg.select("con_id", "side", "position", "_l.price", "_l.size", "_l.ts"), out)


def start_book_stream(spark: SparkSession, source_dir: str, file_glob: str, sec_types: DataFrame, out: str):
    """Latest accepted bid, ask, last, sizes, volume and last-trade time per instrument."""
    t = _stream(spark, "tick_messages", source_dir, file_glob).join(sec_types, "con_id", "left")
    v, f = F.col("value"), F.col("field")
    ok = v.isNotNull() & (v >= 0)
    side_ok = F.coalesce(F.col("can_auto_execute"), F.lit(False)) | (F.col("_sec") == "OPT")
    order = F.struct("ts", "seq")

    def latest(code: int, need_side: bool = False):
        cond = (f == code) & ok & (side_ok if need_side else F.lit(True))
        return F.max_by(v, F.when(cond, order))

    last_time = F.timestamp_micros(F.round(F.trim(F.col("text")).try_cast("double") * 1_000_000).cast("long"))
    agg = t.groupBy("con_id").agg(
        latest(BID, True).alias("bid"), latest(ASK, True).alias("ask"), latest(LAST).alias("last"),
        latest(BID_SIZE).alias("bid_size"), latest(ASK_SIZE).alias("ask_size"), latest(LAST_SIZE).alias("last_size"),
        latest(VOLUME).alias("volume"),
        F.max_by(last_time, F.when((f == LAST_TIME) & last_time.isNotNull(), order)).alias("last_trade_ts"))
    return _versioned_sink(agg, out)


ORDER_OUT = ("order_id long, account string, symbol string, action string, order_type string, total_qty long, "
             "status string, ts timestamp, filled long, remaining long, avg_fill_price double")
ORDER_STATE = ("seq long, ts timestamp, status string, account string, symbol string, action string, "
               "order_type string, total_qty long, filled long, remaining long, avg_fill_price double")
ORDER_COLS = ["seq", "ts", "status", "account", "symbol", "action", "order_type", "total_qty", "filled", "remaining",
              "avg_fill_price"]


def _native(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v.item() if hasattr(v, "item") else v


def _order_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keyed state of one order: its status rows so far (an order has a handful)."""
    rows = [tuple(r) for r in state.get[0]] if state.exists else []
    seen = pd.DataFrame(rows, columns=ORDER_COLS) if rows else pd.DataFrame(columns=ORDER_COLS)
    new = pd.concat([b[ORDER_COLS] for b in batches], ignore_index=True)
    allr = pd.concat([seen, new], ignore_index=True).drop_duplicates(subset=["seq"]).sort_values(["ts", "seq"])
    st = allr["status"].astype(str).str.strip().str.upper()
    keep = st.ne(st.shift())
    last = allr[keep.to_numpy()].iloc[-1]
    first = allr.iloc[-1]
    state.update(([tuple(_native(v) for v in r) for r in allr.itertuples(index=False, name=None)],))
    yield pd.DataFrame([{
        "order_id": key[0], "account": first["account"], "symbol": first["symbol"], "action": first["action"],
        "order_type": first["order_type"], "total_qty": first["total_qty"],
        "status": str(last["status"]).strip().upper(), "ts": last["ts"], "filled": last["filled"],
        "remaining": last["remaining"], "avg_fill_price": last["avg_fill_price"]}])


def start_order_stream(spark: SparkSession, source_dir: str, file_glob: str, out: str):
    """Current state per order from its status log, as keyed state in update mode."""
    e = _stream(spark, "order_events", source_dir, file_glob)
    state_schema = f"rows array<struct<{', '.join(p.replace(' ', ':', 1) for p in ORDER_STATE.split(', '))}>>"
    cur = e.groupBy("order_id").applyInPandasWithState(_order_state, ORDER_OUT, state_schema, "update",
                                                       GroupStateTimeout.NoTimeout)
    return _versioned_sink(cur, out)


TIMELINE_OUT = ("order_id long, size long, status_times map<string,timestamp>, sent_ts timestamp, "
                "filled_ts timestamp, late boolean")
TIMELINE_STATE = "statuses array<string>, times array<timestamp>, size long, first_ts timestamp, first_seq long"


def _timeline_state(timeout_seconds: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            statuses, times, size, first_ts, first_seq = state.get
            first = dict(zip(statuses, [pd.Timestamp(t) for t in times]))
        else:
            first, size, first_ts, first_seq = {}, None, None, None
        timed_out = state.hasTimedOut
        if not timed_out:
            for b in batches:
                for r in b.itertuples(index=False):
                    st = str(r.status).strip().upper()
                    ts = pd.Timestamp(r.ts)
                    if st not in first or ts < first[st]:
                        first[st] = ts
                    if first_ts is None or (ts, r.seq) < (pd.Timestamp(first_ts), first_seq):
                        first_ts, first_seq = ts, r.seq
                        act = str(r.action).strip().upper()
                        size = -int(r.total_qty) if act == "SELL" else int(r.total_qty)
        sent = first.get("SENT", pd.Timestamp(first_ts) if first_ts is not None else None)
        filled = first.get("FILLED")
        deadline = sent + pd.Timedelta(seconds=timeout_seconds) if sent is not None else None
        late = filled is None or (filled - sent).total_seconds() > timeout_seconds
        state.update((list(first.keys()), [t.to_pydatetime() for t in first.values()], size,
                      pd.Timestamp(first_ts).to_pydatetime(), int(first_seq)))
        if filled is None and deadline is not None and not timed_out:
            ms = int(deadline.timestamp() * 1000)
            if ms > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(ms)
        yield pd.DataFrame([{"order_id": key[0], "size": size,
                             "status_times": {k: v.to_pydatetime() for k, v in first.items()},
                             "sent_ts": sent, "filled_ts": filled, "late": bool(late)}])

    return run


def start_timeline_stream(spark: SparkSession, source_dir: str, file_glob: str, out: str,
                          timeout_seconds: int = 90, lateness: str = "10 minutes"):
    """Status times per order as keyed state. An unfilled order is re-emitted as late when
    the event-time watermark passes its deadline (sent time plus ``timeout_seconds``),
    without waiting for more of its messages."""
    e = _stream(spark, "order_events", source_dir, file_glob).withWatermark("ts", lateness)
    cur = e.groupBy("order_id").applyInPandasWithState(
        _timeline_state(timeout_seconds), TIMELINE_OUT, TIMELINE_STATE, "update", GroupStateTimeout.EventTimeTimeout)
    return _versioned_sink(cur, out)
