"""Plan checks: ordered work over fact tables is windowed per block or bucket (never
over a whole instrument), no row-at-a-time Python UDF runs, and scans are pruned."""

from __future__ import annotations

import os
import re

import pytest

from pipwise.plans import jobs

# Columns the sequenced layout partitions by (blocks, buckets) or orders its summaries by.
LAYOUT_COLUMNS = ("_blk", "_pb", "_sb", "_cb", "_rb")

ORDERED_JOBS = [jobs.rsi, jobs.adx, jobs.trix, jobs.ichimoku, jobs.kst, jobs.volume_flow, jobs.negative_volume_index,
                jobs.masked_stale_bars, jobs.nearest_hourly_grid, jobs.enriched_differences, jobs.lagged_prices,
                jobs.price_emas, jobs.book_after_each_message, jobs.quote_snapshots, jobs.quote_sides,
                jobs.prints_with_quotes, jobs.stop_levels,
                jobs.train_test_split, jobs.close_ema]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ORDERED_JOBS, ids=lambda j: j.__name__)
def test_windows_use_the_sequenced_layout(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "BatchEvalPython" not in plan
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    for spec in specs:
        assert any(c in spec for c in LAYOUT_COLUMNS), spec


def test_order_status_has_one_window_per_order(spark, data_dir):
    """An order has few status rows, so its window needs no blocks."""
    plan = _plan(jobs.current_orders(spark, os.path.join(data_dir, "sf0.01")))
    assert all(spec.startswith("order_id#") for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan))


def test_scans_prune_and_push(spark, data_dir):
    plan = _plan(jobs.trade_prints(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(field,48)" in plan
    scan = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line][0]
    assert "value:double" not in scan and "can_auto_execute" not in scan


def test_backtest_windows_use_the_sequenced_layout(spark, data_dir):
    from pyspark.sql import functions as F

    sf = os.path.join(data_dir, "sf0.01")
    # Made-up predictions for the test: a flat forecast at every stored bar.
    preds = jobs.hb(spark, sf).select("symbol", "ts", F.lit(0.0).alias("prediction"), F.lit(1.0).alias("scale"))
    for df in (jobs.backtest(spark, sf, preds),):
        plan = _plan(df)
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
            assert any(c in spec for c in LAYOUT_COLUMNS), spec


def test_tick_bucket_width_does_not_change_results(spark, data_dir):
    from pipwise.operators import market

    sf = os.path.join(data_dir, "sf0.01")
    ticks, inst = jobs._ticks(spark, sf), jobs._instruments(spark, sf)
    a = market.quote_changes(ticks, inst)
    b = market.quote_changes(ticks, inst, bucket_seconds=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
