"""The bar stream gives the batch result after several micro-batches in arrival
order (late rows included) and after a restart from its checkpoint."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from oracle_compare import assert_same
from pipwise.plans import jobs
from pipwise.streaming.bars import bars_in_one_batch, current_bars, dedupe_messages, start_bar_stream


def _write_part(pdf, folder, i):
    os.makedirs(folder, exist_ok=True)
    pdf.to_parquet(os.path.join(folder, f"part{i}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)


def test_stream_restart_matches_batch(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.01")
    ticks = jobs._ticks(spark, sf)
    pdf = ticks.toPandas().sort_values("seq")
    # The log is a folder of part files, and an earlier run was lost while it wrote its first state.
    src, out = str(tmp_path / "src" / "ticks.parquet"), str(tmp_path / "out")
    os.makedirs(f"{out}/hour_states/version=0/_temporary")
    parts = np.array_split(np.arange(len(pdf)), 4)
    sec = jobs.sec_types(spark, sf)
    for i in range(2):
        _write_part(pdf.iloc[parts[i]], src, i)
    start_bar_stream(spark, str(tmp_path / "src"), "ticks.parquet", sec, out, files_per_batch=1).awaitTermination()
    first = current_bars(spark, f"{out}/bars").count()
    assert first > 0
    for i in range(2, 4):
        _write_part(pdf.iloc[parts[i]], src, i)
    start_bar_stream(spark, str(tmp_path / "src"), "ticks.parquet", sec, out, files_per_batch=1).awaitTermination()
    got = current_bars(spark, f"{out}/bars").toPandas()
    ref = bars_in_one_batch(ticks, sec).toPandas()
    assert_same(got, ref, ["con_id", "resolution", "ts"])


def _split_table(data_dir, table, n, folder):
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(data_dir, "sf0.01", f"{table}.parquet")).sort_by("seq")
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(np.array_split(np.arange(t.num_rows), n)):
        pq.write_table(t.slice(int(idx[0]), len(idx)), os.path.join(folder, f"part{i}.parquet"))


def test_state_views_reach_batch_state(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from pipwise.streaming import state_views as sv

    sf = os.path.join(data_dir, "sf0.01")
    for table in ("depth_updates", "order_events", "tick_messages"):
        _split_table(data_dir, table, 3, str(tmp_path / table))
    out = str(tmp_path / "depth")
    sv.start_depth_stream(spark, str(tmp_path / "depth_updates"), "part*.parquet", out).awaitTermination()
    keys = ["con_id", "side", "position"]
    got = sv.latest_versions(spark, out, keys).select(*keys, "price", "size", "ts").toPandas()
    assert_same(got, jobs.final_depth(spark, sf).toPandas(), keys)

    out = str(tmp_path / "orders")
    sv.start_order_stream(spark, str(tmp_path / "order_events"), "part*.parquet", out).awaitTermination()
    want = jobs.current_orders(spark, sf)
    got = sv.latest_versions(spark, out, ["order_id"]).select(*want.columns).toPandas()
    assert_same(got, want.toPandas(), ["order_id"])

    out = str(tmp_path / "book")
    sv.start_book_stream(spark, str(tmp_path / "tick_messages"), "part*.parquet", jobs.sec_types(spark, sf),
                         out).awaitTermination()
    cols = ["bid", "ask", "last", "bid_size", "ask_size", "last_size", "volume", "last_trade_ts"]
    book = jobs.book_after_each_message(spark, sf)
    final = book.groupBy("con_id").agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("s")) \
        .select("con_id", *[F.col(f"s.{c}").alias(c) for c in cols])
    got = sv.latest_versions(spark, out, ["con_id"]).select("con_id", *cols).toPandas()
    assert_same(got, final.toPandas(), ["con_id"])


def test_timeline_stream_with_event_time_timeout(spark, data_dir, tmp_path):
    from pipwise.streaming import state_views as sv

    sf = os.path.join(data_dir, "sf0.01")
    _split_table(data_dir, "order_events", 3, str(tmp_path / "order_events"))
    out = str(tmp_path / "timeline")
    sv.start_timeline_stream(spark, str(tmp_path / "order_events"), "part*.parquet", out).awaitTermination()
    cols = ["order_id", "size", "status_times", "sent_ts", "filled_ts", "late"]
    got = sv.latest_versions(spark, out, ["order_id"]).select(*cols).toPandas()
    ref = jobs.order_times(spark, sf).toPandas()
    for df in (got, ref):
        df["status_times"] = df.status_times.map(lambda m: sorted(m.items()) if m is not None else None)
    assert_same(got, ref, ["order_id"])


def test_print_bars_close_on_the_watermark(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from pipwise.operators import market
    from pipwise.streaming.bars import start_print_bar_stream

    sf = os.path.join(data_dir, "sf0.01")
    _split_table(data_dir, "tick_messages", 5, str(tmp_path / "ticks"))
    out = str(tmp_path / "prints")
    start_print_bar_stream(spark, str(tmp_path / "ticks"), "part*.parquet", out).awaitTermination()
    got = spark.read.parquet(f"{out}/bars")
    tape = market.trade_tape(jobs._ticks(spark, sf).dropDuplicates(["con_id", "ts", "field", "text"]))
    counts = tape.groupBy("con_id", F.date_trunc("hour", "ts").alias("ts")).agg(F.count(F.lit(1)).alias("prints"))
    ref = market.hourly_print_bars(tape).join(counts, ["con_id", "ts"])
    closed = ref.join(got.select("con_id", "ts"), ["con_id", "ts"]).select(*got.columns)
    assert got.count() > 0 and got.count() <= ref.count()
    assert_same(got.toPandas(), closed.toPandas(), ["con_id", "ts"])


def test_first_copies_of_messages_are_found_without_sorting(spark):
    # Invented messages; the first copy lacks a flag that the second one has.
    rows = [(2, 1, 10, 5.0, True), (1, 1, 10, 5.0, None), (3, 1, 10, 6.0, False), (4, 1, 10, None, True), (5, 1, 10, None, False)]
    msgs = spark.createDataFrame(rows, "seq long, con_id long, field int, value double, can_auto_execute boolean") \
        .withColumn("ts", F.timestamp_seconds(F.lit(0)))
    first = dedupe_messages(msgs)
    assert sorted((r.seq, r.value, r.can_auto_execute) for r in first.collect()) == [(1, 5.0, None), (3, 6.0, False), (4, None, True)]
    assert "Sort" not in first._jdf.queryExecution().executedPlan().toString()
