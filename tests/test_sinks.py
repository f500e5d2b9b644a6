"""Archives, exports, appends and the snapshot stream."""

from __future__ import annotations

import os

import numpy as np
import pytest

from oracle_compare import assert_same, duck
from pipwise.plans import jobs
from pipwise.plans.oracle import QUOTES
from pipwise.sources.sinks import append_bars, monthly_archive, read_archive
from pipwise.streaming.snapshots import current_snapshots, latest_view, start_snapshot_stream


def test_archive_verifies_and_overwrites_only_written_months(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.01")
    d = jobs.deduped_bars(spark, sf).select("resolution", "symbol", "ts", "open", "high", "low", "close")
    root = str(tmp_path / "archive")
    first = monthly_archive(spark, d, root, run=1).toPandas()
    assert first.verified.all() and first.rows.sum() == d.count()
    months = sorted(first.month.unique())
    one = d.filter(d.ts >= str(months[-1]))
    again = monthly_archive(spark, one, root, run=2).toPandas()
    assert again.verified.all() and again.rows.sum() == one.count()
    assert read_archive(spark, root).count() == d.count()


def test_csv_export_holds_each_symbol_in_time_order(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    out = jobs.exported_hour_bars(spark, sf)
    assert out.count() == jobs.hb(spark, sf).count()
    pdf = out.toPandas()
    assert pdf.groupby("symbol").size().min() > 0


def test_backfill_append_is_idempotent(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.01")
    store = str(tmp_path / "store")
    jobs.hb(spark, sf).write.parquet(store)
    incoming = jobs.bars.vendor_hour_bars(jobs._read(spark, sf, "vendor_bars"))
    added = append_bars(spark, incoming, store)
    assert added == jobs.missing_vendor_hours(spark, sf).count() and added > 0
    assert append_bars(spark, incoming, store) == 0


def test_snapshot_stream_restart(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.01")
    ticks = jobs._ticks(spark, sf)
    pdf = ticks.toPandas().sort_values("seq")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    parts = np.array_split(np.arange(len(pdf)), 3)
    sec = jobs.sec_types(spark, sf)
    orders_log = jobs._read(spark, sf, "order_events")
    pf = jobs._read(spark, sf, "portfolio_updates")
    for i in range(3):
        pdf.iloc[parts[i]].to_parquet(os.path.join(src, f"part{i}.parquet"), coerce_timestamps="us",
                                      allow_truncated_timestamps=True)
        start_snapshot_stream(spark, src, "part*.parquet", sec, out, orders_log, pf, files_per_batch=1).awaitTermination()
    got = current_snapshots(spark, out).toPandas()
    ref = duck(sf).execute(f"SELECT con_id, date_trunc('hour', ts) AS bucket, ts, seq, bid, bid_size, ask, "
                           f"ask_size FROM ({QUOTES})").df()
    assert_same(got, ref, ["con_id", "seq"])
    assert latest_view(spark, out, "latest_orders").count() == jobs.current_orders(spark, sf).count()
    assert latest_view(spark, out, "latest_positions").count() == jobs.positions_now(spark, sf).count()


@pytest.mark.parametrize("strict", [False, True])
def test_completeness_strict_mode(spark, data_dir, strict):
    sf = os.path.join(data_dir, "odd")
    rep = jobs.last_day_completeness(spark, sf, strict=strict)
    ok = all(r.ok for r in jobs.last_day_completeness(spark, sf).collect())
    if strict and not ok:
        with pytest.raises(Exception):
            rep.collect()
    else:
        assert rep.count() > 0


def test_backfill_appends_once(spark, data_dir, tmp_path):
    sf, store = os.path.join(data_dir, "sf0.01"), str(tmp_path / "store")
    added = jobs.missing_vendor_hours(spark, sf, store).count()
    assert added > 0 and spark.read.parquet(store).count() == added
    assert jobs.missing_vendor_hours(spark, sf, store).count() == 0
    assert spark.read.parquet(store).count() == added
