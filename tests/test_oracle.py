"""Every job with oracle SQL gives the same rows as DuckDB, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle_compare import assert_same, duck
from pipwise.plans import jobs
from pipwise.plans.oracle import ORACLE_SQL

# Job and key columns for each statement.
CASES = {
    "bar_normalize": (jobs.normalized_bars, ["resolution", "seq"]),
    "bar_dedupe": (jobs.deduped_bars, ["resolution", "symbol", "ts"]),
    "bar_scan": (jobs.scanned_bars, ["resolution", "symbol", "ts"]),
    "stored_timestamps": (jobs.recent_bar_times, ["symbol", "ts"]),
    "symbol_universe": (jobs.symbol_universe, ["symbol"]),
    "drop_invalid": (jobs.valid_hour_bars, ["symbol", "ts"]),
    "market_open_filter": (jobs.trading_week_bars, ["symbol", "ts"]),
    "fx_session_filter": (jobs.fx_session_bars, ["symbol", "ts"]),
    "to_utc": (jobs.vendor_dates_utc, ["seq"]),
    "stale_bar_mask": (jobs.masked_stale_bars, ["symbol", "ts"]),
    "completeness_check": (jobs.last_day_completeness, ["symbol"]),
    "grid_asfreq": (jobs.hourly_grid, ["symbol", "ts"]),
    "grid_nearest": (jobs.nearest_hourly_grid, ["symbol", "ts"]),
    "intrabar_stats": (jobs.minute_stats, ["symbol", "ts"]),
    "enriched_hours": (jobs.enriched_hours, ["symbol", "ts"]),
    "latest_observation": (jobs.newest_enriched_hour, ["symbol"]),
    "forward_target": (jobs.next_hour_target, ["symbol", "ts"]),
    "ohlc_bars": (jobs.hour_bars_from_minutes, ["symbol", "ts"]),
    "resample_mean": (jobs.hourly_means, ["symbol", "ts"]),
    "latest_bars": (jobs.newest_bars, ["symbol", "ts"]),
    "others_returns": (jobs.returns, ["symbol", "ts"]),
    "vendor_bar_ingest": (jobs.vendor_bars_typed, ["symbol", "resolution", "ts"]),
    "gap_backfill": (jobs.missing_vendor_hours, ["symbol", "ts"]),
    "depth_book": (jobs.final_depth, ["con_id", "side", "position"]),
    "trade_tape": (jobs.trade_prints, ["seq"]),
    "top_of_book": (jobs.book_after_each_message, ["seq"]),
    "quote_changes": (jobs.quote_snapshots, ["seq"]),
    "side_ticks": (jobs.quote_sides, ["seq", "side"]),
    "trade_quote_asof": (jobs.prints_with_quotes, ["seq"]),
    "option_greeks": (jobs.option_model_values, ["con_id"]),
    "order_status": (jobs.current_orders, ["order_id"]),
    "account_snapshot": (jobs.account_values, ["account", "key"]),
    "portfolio_snapshot": (jobs.positions_now, ["account", "con_id"]),
    "expiry_calendar": (jobs.expiries, ["con_id"]),
    "contract_chain": (jobs.option_chains, ["underlying", "expiry", "strike", "option_right"]),
    "front_contract": (jobs.front_futures, ["symbol"]),
    "hourly_bar_ingest": (jobs.streamed_hour_bars, ["con_id", "resolution", "ts"]),
    "first_difference": (jobs.enriched_differences, ["symbol", "ts", "feature"]),
    "lag_features": (jobs.lagged_prices, ["symbol", "ts", "feature", "shift"]),
    "rolling_mean_features": (jobs.trailing_means, ["symbol", "ts", "feature", "window"]),
    "calendar_features": (jobs.calendar, ["symbol", "ts"]),
    "chronological_split": (jobs.train_test_split, ["symbol", "ts"]),
    "target_scale": (jobs.scaled_target, ["symbol", "ts"]),
    "instrument_master": (jobs.instrument_keys, ["instrument_key"]),
    "tick_rounding": (jobs.rounded_prints, ["seq"]),
    "option_stats": (jobs.option_summary, ["con_id"]),
    "category_encoding": (jobs.category_codes, ["kind", "value"]),
    "walk_forward_folds": (jobs.fold_assignment, ["symbol", "ts", "fold"]),
    "band_breakout_hours": (jobs.print_band_breakouts, ["con_id", "ts"]),
    "bar_gap_report": (jobs.hour_bar_gaps, ["symbol", "ts"]),
    "quote_spread_stats": (jobs.hourly_spreads, ["con_id", "ts"]),
    "currency_strength": (jobs.hourly_currency_strength, ["ts", "currency"]),
    "option_board": (jobs.option_quotes_by_strike, ["exchange", "underlying", "currency", "expiry", "strike"]),
    "market_order_slippage": (jobs.slippage_of_market_orders, ["order_id"]),
    "position_reconciliation": (jobs.reconciled_positions, ["account", "con_id"]),
    "live_equity": (jobs.hourly_live_equity, ["account", "con_id", "ts"]),
    "symbol_correlations": (jobs.hourly_symbol_correlations, ["symbol", "other"]),
    "bar_reconciliation": (jobs.reconciled_hours, ["symbol", "ts"]),
}


def test_every_statement_has_a_case():
    assert set(ORACLE_SQL) == set(CASES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    job, key = CASES[name]
    got = job(spark, path).toPandas()
    ref = duck(path).execute(ORACLE_SQL[name]).df()
    assert_same(got, ref, key)
