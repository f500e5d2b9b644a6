"""End-to-end jobs over a folder of recorded tables.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame (lazily: nothing is collected). Jobs whose purpose is to write
something (archives, exports, appended bars) write into the shared work folder
(see :mod:`pipwise.session`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.operators import (bars, calendar_folds, context, features, indicators, instruments, live_results, market, models, orders, pair_models,
                               strategy)
from pipwise.session import ensure_utc, materialize, work_dir
from pipwise.sources.sinks import append_new
from pipwise.sources.tables import read_table

TRAINING_START = dt.datetime(2014, 1, 1)


def _read(spark: SparkSession, folder: str, name: str, cols: list[str] | None = None) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name, cols)


# ---- shared inputs -------------------------------------------------------------

def hb(spark: SparkSession, folder: str) -> DataFrame:
    """HB: hour bars typed and de-duplicated."""
    return bars.hour_bars_clean(_read(spark, folder, "hour_bars"))


def mb(spark: SparkSession, folder: str) -> DataFrame:
    """MB: minute bars typed and de-duplicated."""
    return bars.minute_bars_clean(_read(spark, folder, "minute_bars"))


def x_bars(spark: SparkSession, folder: str) -> DataFrame:
    """X: valid hour bars, the input of the price indicators."""
    return bars.drop_invalid(hb(spark, folder))


def vd_bars(spark: SparkSession, folder: str) -> DataFrame:
    """VD: daily vendor bars with volume, the input of the volume indicators."""
    return bars.daily_vendor_bars(_read(spark, folder, "vendor_bars"))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return bars.enriched_hours(hb(spark, folder), mb(spark, folder))


# ---- bars ----------------------------------------------------------------------

def normalized_bars(spark, folder):
    return bars.normalize_bars(_read(spark, folder, "hour_bars"), _read(spark, folder, "minute_bars"))


def deduped_bars(spark, folder):
    return bars.dedupe_bars(normalized_bars(spark, folder))


def scanned_bars(spark, folder, start: dt.datetime = TRAINING_START):
    return bars.bar_scan(_read(spark, folder, "hour_bars"), _read(spark, folder, "minute_bars"), start)


def recent_bar_times(spark, folder):
    return bars.stored_timestamps(_read(spark, folder, "hour_bars"))


def symbol_universe(spark, folder):
    cfg = _read(spark, folder, "symbol_config")
    counts = hb(spark, folder).groupBy("symbol").agg(F.count(F.lit(1)).alias("hour_bar_rows"))
    act = F.lower(F.trim(F.col("active")))
    active = F.when(act == "true", F.lit(True)).when(act == "false", F.lit(False))
    out = cfg.join(counts, "symbol", "left")
    return out.select("symbol", "base", "currency", "sec_type", active.alias("active"), "position_size",
                      F.coalesce("hour_bar_rows", F.lit(0)).cast("long").alias("hour_bar_rows"))


def valid_hour_bars(spark, folder):
    return x_bars(spark, folder)


def trading_week_bars(spark, folder):
    return bars.market_open_filter(hb(spark, folder))


def fx_session_bars(spark, folder):
    return bars.fx_session_filter(hb(spark, folder))


def vendor_dates_utc(spark, folder, zone: str = "America/New_York"):
    return bars.vendor_dates_to_utc(_read(spark, folder, "vendor_bars"), zone)


def masked_stale_bars(spark, folder):
    return bars.stale_bar_mask(hb(spark, folder))


def last_day_completeness(spark, folder, strict: bool = False):
    return bars.completeness_check(hb(spark, folder), strict)


def hourly_grid(spark, folder):
    return bars.grid_asfreq(hb(spark, folder))


def nearest_hourly_grid(spark, folder):
    return bars.grid_nearest(hb(spark, folder))


def minute_stats(spark, folder):
    return bars.intrabar_stats(mb(spark, folder))


def enriched_hours(spark, folder):
    return enriched(spark, folder)


def aligned_closes(spark, folder):
    return bars.cross_symbol_align(hb(spark, folder))


def hour_bars_from_minutes(spark, folder):
    return bars.ohlc_bars(mb(spark, folder))


def hourly_means(spark, folder):
    return bars.resample_mean(mb(spark, folder))


def newest_bars(spark, folder, k: int = 600):
    return bars.latest_bars(hb(spark, folder), k)


def newest_enriched_hour(spark, folder):
    return bars.latest_row(enriched(spark, folder))


def vendor_bars_typed(spark, folder):
    return bars.vendor_bar_ingest(_read(spark, folder, "vendor_bars"))


def missing_vendor_hours(spark, folder, store: str | None = None):
    """Append fetched hour bars that are neither stored in ``folder`` nor yet in ``store`` to
    ``store`` (by default a new folder); returns the rows added."""
    inc = bars.vendor_hour_bars(_read(spark, folder, "vendor_bars"))
    return append_new(spark, bars.gap_backfill(inc, hb(spark, folder)), store or work_dir(spark, "backfill"))


def hour_bar_gaps(spark, folder):
    """Missing trading-week hour bars per symbol and whether the vendor data can fill them."""
    return bars.bar_gap_report(hb(spark, folder), bars.vendor_hour_bars(_read(spark, folder, "vendor_bars")))


def reconciled_hours(spark, folder):
    """Stored hour bars checked against hours rebuilt from the stored minute bars."""
    return bars.bar_reconciliation(hb(spark, folder), mb(spark, folder))


# ---- indicators ----------------------------------------------------------------

def _wide(spark, folder, names):
    return indicators.price_indicators(x_bars(spark, folder), names)


def indicator_long(spark, folder, names="all"):
    x = materialize(x_bars(spark, folder))
    return indicators.indicator_set(x, vd_bars(spark, folder), names, stage=materialize)


def rsi(spark, folder):
    return _wide(spark, folder, ["momentum_rsi"])


def mfi(spark, folder):
    return indicators.volume_indicators(vd_bars(spark, folder), ["momentum_mfi"])


def tsi(spark, folder):
    return _wide(spark, folder, ["momentum_tsi"])


def ultimate_oscillator(spark, folder):
    return _wide(spark, folder, ["momentum_uo"])


def stochastic(spark, folder):
    return _wide(spark, folder, ["momentum_stoch", "momentum_stoch_signal", "momentum_wr"])


def awesome_oscillator(spark, folder):
    return _wide(spark, folder, ["momentum_ao"])


def volume_flow(spark, folder):
    return indicators.volume_indicators(vd_bars(spark, folder), ["volume_adi", "volume_obv", "volume_obvm",
                                                                 "volume_cmf", "volume_fi", "volume_eom",
                                                                 "volume_vpt"])


def negative_volume_index(spark, folder):
    return indicators.volume_indicators(vd_bars(spark, folder), ["volume_nvi"])


def average_true_range(spark, folder):
    return _wide(spark, folder, ["volatility_atr"])


def bollinger(spark, folder):
    return _wide(spark, folder, ["volatility_bbm", "volatility_bbh", "volatility_bbl", "volatility_bbhi",
                                 "volatility_bbli"])


def keltner(spark, folder):
    return _wide(spark, folder, ["volatility_kcc", "volatility_kch", "volatility_kcl", "volatility_kchi",
                                 "volatility_kcli"])


def donchian(spark, folder):
    return _wide(spark, folder, ["volatility_dch", "volatility_dcl", "volatility_dchi", "volatility_dchl"])


def macd(spark, folder):
    return _wide(spark, folder, ["trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_ema_fast",
                                 "trend_ema_slow"])


def adx(spark, folder):
    return _wide(spark, folder, ["trend_adx", "trend_adx_pos", "trend_adx_neg"])


def vortex(spark, folder):
    return _wide(spark, folder, ["trend_vortex_ind_pos", "trend_vortex_ind_neg", "trend_vortex_diff"])


def trix(spark, folder):
    return _wide(spark, folder, ["trend_trix"])


def mass_index(spark, folder):
    return _wide(spark, folder, ["trend_mass_index"])


def cci(spark, folder):
    return _wide(spark, folder, ["trend_cci"])


def dpo(spark, folder):
    return _wide(spark, folder, ["trend_dpo"])


def kst(spark, folder):
    return _wide(spark, folder, ["trend_kst", "trend_kst_sig", "trend_kst_diff"])


def ichimoku(spark, folder):
    return _wide(spark, folder, ["trend_ichimoku_a", "trend_ichimoku_b", "trend_visual_ichimoku_a",
                                 "trend_visual_ichimoku_b"])


def aroon(spark, folder):
    return _wide(spark, folder, ["trend_aroon_up", "trend_aroon_down", "trend_aroon_ind"])


def returns(spark, folder):
    return _wide(spark, folder, ["others_dr", "others_dlr"])


def range_and_breakouts(spark, folder):
    """Two indicators registered here, the bar's relative range and closes above the previous high, beside the RSI."""
    own = indicators.CustomIndicators()
    own.register("user_range", lambda high, low, close, w: (high - low) / close, history=0)
    own.register("user_breakout", lambda high, low, close, w: F.when(close > F.lag(high).over(w), 1.0).otherwise(0.0))
    return own.compute(x_bars(spark, folder), ["user_range", "user_breakout", "momentum_rsi"])


def print_band_breakouts(spark, folder):
    """Hour bars from trade prints with their upper Bollinger breakout flag and return."""
    tape = market.trade_tape(_read(spark, folder, "tick_messages", ["seq", "con_id", "ts", "field", "text"]))
    hourly = market.hourly_print_bars(tape)
    ind = indicators.price_indicators(hourly, ["volatility_bbhi", "others_dr"], keys=["con_id"])
    return hourly.select("con_id", "ts", "close").join(ind, ["con_id", "ts"])


# ---- features ------------------------------------------------------------------

def close_ema(spark, folder, span: int = 12):
    g = bars.grid_asfreq(hb(spark, folder)).select("symbol", "ts", "close")
    from pipwise.functions.sequence import ordered
    d = indicators.adjusted_ema(ordered(g), ["symbol"], F.col("close"), span, "ema")
    return d.select("symbol", "ts", "ema")


def enriched_differences(spark, folder):
    return features.first_difference(enriched(spark, folder))


def _grid_series(spark, folder, kinds):
    z = features.grid_long(bars.grid_asfreq(hb(spark, folder)))
    return features.series_expand(z, ("symbol", "feature"), kinds=kinds)


def lagged_prices(spark, folder):
    e = _grid_series(spark, folder, ("shift",))
    return e.select("symbol", "ts", "feature", F.col("n").cast("int").alias("shift"), "value")


def trailing_means(spark, folder):
    e = _grid_series(spark, folder, ("roll",))
    return e.select("symbol", "ts", "feature", F.col("n").cast("int").alias("window"), "value")


def price_emas(spark, folder):
    e = _grid_series(spark, folder, ("ewm",))
    return e.select("symbol", "ts", "feature", F.col("n").cast("int").alias("window"), "value")


def expanded_features(spark, folder, packed: bool = False):
    names = indicators.FX_INDICATORS
    eh = materialize(enriched(spark, folder))
    wide = materialize(indicators.price_indicators(materialize(x_bars(spark, folder)), names, stage=materialize, hours=eh))
    return features.feature_expansion(eh, wide, names, stage=materialize, packed=packed)


def hourly_currency_strength(spark, folder):
    return features.currency_strength(x_bars(spark, folder), _read(spark, folder, "symbol_config"))


def hourly_symbol_correlations(spark, folder):
    return features.symbol_correlations(x_bars(spark, folder))


def next_hour_target(spark, folder, base: str = "mid", start: dt.datetime | None = None):
    return features.forward_target(enriched(spark, folder), base, start)


def scaled_target(spark, folder):
    return features.target_scale(next_hour_target(spark, folder))


def signed_log_features(spark, folder):
    return features.symlog_features(expanded_features(spark, folder))


def _packed_signed_logs(spark, folder):
    return features.symlog_features(materialize(expanded_features(spark, folder, packed=True)))


def quantile_scaled_features(spark, folder, scales_to: str | None = None):
    """Features divided by their fitted scales, which are written to ``scales_to`` (by default a new folder) for later runs."""
    f, series, names = _packed_signed_logs(spark, folder), ["symbol", "series"], features.places()
    fitted = features.fit_abs_quantile(f, series, "values", 0.999, names=names)
    fitted = fitted.select(F.concat_ws("-", *series, "place").alias("feature"), "scale", "n", *series, "place")
    path = scales_to or work_dir(spark, "feature-scales")
    fitted.write.parquet(path)
    scales = spark.read.schema(fitted.schema).parquet(path)
    return features.unpacked(features.apply_scale(f, scales, series, "values", 2.5, names=names), ["scale", "value_scaled"])


def cross_pair_training_rows(spark, folder, symbols: list[str] | None = None, calendar: Sequence[str] = tuple(features.CALENDAR),
                             context_to: str | None = None):
    """Targets of every symbol with the features of the context ``symbols`` (by default the first three by name).

    The order and the scales of the features are written to ``context_to`` (by default a new folder) for later runs.
    """
    h, m = materialize(hb(spark, folder)), materialize(mb(spark, folder))
    hours = materialize(bars.enriched_hours(h, m))
    if symbols is None:
        symbols = [r.symbol for r in hours.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    chosen = F.col("symbol").isin(symbols)
    names = indicators.FX_INDICATORS
    wide = materialize(indicators.price_indicators(bars.drop_invalid(h).filter(chosen), names, stage=materialize, hours=hours))
    seen = materialize(features.symlog_features(features.feature_expansion(hours.filter(chosen), wide, names, stage=materialize)))
    fitted = context.save_context(context.fit_context(seen), context_to or work_dir(spark, "context-features"))
    targets = features.target_scale(features.forward_target(hours))
    return context.context_training_rows(targets, context.context_vectors(seen, fitted), calendar)


def approx_feature_scales(spark, folder):
    f = _packed_signed_logs(spark, folder)
    fitted = features.fit_abs_quantile(f, ["symbol", "series"], "values", 0.999, exact=False, names=features.places())
    return fitted.select(F.concat_ws("-", "symbol", "series", "place").alias("feature"), "scale", "n")


def calendar(spark, folder):
    return features.calendar_features(enriched(spark, folder))


def category_codes(spark, folder):
    return features.category_encoding(enriched(spark, folder))


def train_test_split(spark, folder, tts: float = 0.8):
    return features.chronological_split(enriched(spark, folder), tts)


def fold_assignment(spark, folder):
    return features.walk_forward_folds(hb(spark, folder))


# ---- strategy ----------------------------------------------------------------

def backtest(spark, folder, predictions, thresh: float = 2.5, slip: float = 0.3):
    """Per-hour profit of trading a model's predictions (``symbol, ts, prediction, scale``)
    on the stored hour bars after the stale-bar mask."""
    frame = strategy.backtest_frame(bars.stale_bar_mask(hb(spark, folder)), predictions)
    return strategy.backtest_pnl(frame, thresh, slip)


def pair_model_backtest(spark, folder, models_to: str | None = None):
    """Fit a model of its own for every symbol on the first 80% of its hours, store the models in ``models_to``
    (by default a new folder), and trade the other hours by their forecasts."""
    rows = materialize(pair_models.pair_rows(bars.stale_bar_mask(hb(spark, folder))))
    fitted = pair_models.save_pair_models(pair_models.fit_pair_models(rows), models_to or work_dir(spark, "pair-models"))
    return pair_models.pair_backtest(pair_models.pair_forecasts(rows.filter("not trains"), fitted))


def research_quarters(spark, folder):
    """Walk-forward results over the calendar quarters of the long research history."""
    hours = bars.dedupe_bars(_read(spark, folder, "research_hours"), ("symbol", "ts"))
    return calendar_folds.evaluate_folds(bars.stale_bar_mask(bars.drop_invalid(hours)))


# ---- market messages -----------------------------------------------------------

def _ticks(spark, folder):
    return _read(spark, folder, "tick_messages")


def _instruments(spark, folder):
    return _read(spark, folder, "instruments")


def trade_prints(spark, folder):
    return market.trade_tape(_ticks(spark, folder))


def book_after_each_message(spark, folder):
    return market.top_of_book(_ticks(spark, folder), _instruments(spark, folder))


def quote_snapshots(spark, folder):
    return market.quote_changes(_ticks(spark, folder), _instruments(spark, folder))


def quote_sides(spark, folder):
    return market.side_ticks(_ticks(spark, folder), _instruments(spark, folder))


def hourly_spreads(spark, folder):
    """Quoted spread statistics per instrument and hour, from the quote snapshots."""
    return market.quote_spread_stats(quote_snapshots(spark, folder))


def prints_with_quotes(spark, folder):
    return market.trade_quote_asof(_ticks(spark, folder), _instruments(spark, folder))


def final_depth(spark, folder):
    return market.depth_book(_read(spark, folder, "depth_updates"))


def option_summary(spark, folder):
    return market.option_stats(_ticks(spark, folder), _instruments(spark, folder))


def option_model_values(spark, folder):
    return market.option_greeks(_read(spark, folder, "option_updates"))


def option_quotes_by_strike(spark, folder):
    return market.option_board(_instruments(spark, folder), _ticks(spark, folder), _read(spark, folder, "option_updates"))


def rounded_prints(spark, folder):
    return instruments.tick_rounding(market.trade_tape(_ticks(spark, folder)), _instruments(spark, folder))


# ---- orders and account --------------------------------------------------------

def current_orders(spark, folder):
    return orders.order_status(_read(spark, folder, "order_events"))


def orders_grouped(spark, folder):
    return orders.orders_by_key(current_orders(spark, folder))


def order_times(spark, folder):
    return orders.order_timeline(_read(spark, folder, "order_events"))


def account_values(spark, folder):
    return orders.account_snapshot(_read(spark, folder, "account_updates"))


def positions_now(spark, folder):
    return orders.portfolio_snapshot(_read(spark, folder, "portfolio_updates"))


def stop_levels(spark, folder):
    return orders.trailing_stop_levels(_read(spark, folder, "order_events"), _ticks(spark, folder),
                                       _instruments(spark, folder), stage=materialize)


def fill_ledger(spark, folder):
    return orders.position_ledger(_read(spark, folder, "order_events"), stage=materialize)


def closed_trades(spark, folder):
    return orders.trade_results(_read(spark, folder, "order_events"), stage=materialize)


def reconciled_positions(spark, folder):
    return live_results.position_reconciliation(_read(spark, folder, "portfolio_updates"), _read(spark, folder, "order_events"), stage=materialize)


def hourly_live_equity(spark, folder):
    """What live trading has earned by the hour, with positions valued at the midpoint bars of the tick log."""
    from pipwise.streaming.bars import bars_in_one_batch

    hours = bars_in_one_batch(_ticks(spark, folder), sec_types(spark, folder)).filter(F.col("resolution") == "hour")
    return live_results.live_equity(_read(spark, folder, "order_events"), hours, stage=materialize)


def slippage_of_market_orders(spark, folder):
    return orders.market_order_slippage(_read(spark, folder, "order_events"), _ticks(spark, folder), _instruments(spark, folder))


# ---- instruments ---------------------------------------------------------------

def instrument_keys(spark, folder):
    return instruments.instrument_master(_instruments(spark, folder))


def expiries(spark, folder):
    return instruments.expiry_calendar(_instruments(spark, folder))


def option_chains(spark, folder):
    return instruments.contract_chain(_instruments(spark, folder))


def front_futures(spark, folder, as_of: dt.date = dt.date(2020, 12, 7)):
    return instruments.front_contract(_instruments(spark, folder), as_of)


# ---- streams -------------------------------------------------------------------

def sec_types(spark, folder):
    return _instruments(spark, folder).select("con_id", F.upper(F.trim("sec_type")).alias("_sec"))


def streamed_hour_bars(spark, folder):
    """Replay the tick log as a stream into a bar table, then return the table's bars."""
    from pipwise.streaming.bars import current_bars, start_bar_stream

    out = work_dir(spark, "hourly-bars")
    q = start_bar_stream(spark, folder, "tick_messages.parquet", sec_types(spark, folder), out)
    q.awaitTermination()
    return current_bars(spark, f"{out}/bars")


def con_symbols(spark, folder):
    """Which symbols each streamed instrument stands for."""
    return _read(spark, folder, "symbol_config").select("con_id", "symbol").distinct()


def live_enriched_hours(spark, folder, files_per_batch: int | None = None):
    """Replay the tick log as a stream and return enriched hours made from its bars alone."""
    from pipwise.streaming.enriched import current_enriched_hours, start_enriched_stream

    out = work_dir(spark, "live-enriched")
    start_enriched_stream(spark, folder, "tick_messages.parquet", sec_types(spark, folder), out, files_per_batch).awaitTermination()
    return current_enriched_hours(spark, out, con_symbols(spark, folder))


def refreshed_bar_store(spark, folder, store: str | None = None):
    """Add stored bars, fetched hours that are missing, and newly streamed bars to the bar store in ``store``
    (by default a new folder) in one step; returns the whole store.

    The stream's own state lies in the same folder, so the next refresh reads only new messages.
    """
    from pipwise.sources.bar_store import BarStore
    from pipwise.streaming.bars import current_bars, start_bar_stream

    store = store or work_dir(spark, "bar-store")
    start_bar_stream(spark, folder, "tick_messages.parquet", sec_types(spark, folder), f"{store}/stream").awaitTermination()
    live = current_bars(spark, f"{store}/stream/bars").join(con_symbols(spark, folder), "con_id")
    held = deduped_bars(spark, folder)
    fetched = bars.vendor_hour_bars(_read(spark, folder, "vendor_bars")).withColumn("resolution", F.lit("hour"))
    target = BarStore(spark, store)
    target.add([("stored", held), ("vendor", fetched), ("stream", live)])
    return target.read()


def streamed_quote_snapshots(spark, folder):
    """Replay the tick log as a stream into hour-bucketed snapshot files with latest
    order and position views; return the snapshots the sink holds."""
    from pipwise.streaming.snapshots import current_snapshots, start_snapshot_stream

    out = work_dir(spark, "quote-snapshots")
    q = start_snapshot_stream(spark, folder, "tick_messages.parquet", sec_types(spark, folder), out,
                              _read(spark, folder, "order_events"), _read(spark, folder, "portfolio_updates"))
    q.awaitTermination()
    return current_snapshots(spark, out)


# ---- archives and exports --------------------------------------------------------

def archived_months(spark, folder):
    """Archive clean hour and minute bars by symbol, resolution and month; verify counts."""
    from pipwise.sources.sinks import monthly_archive

    d = deduped_bars(spark, folder).select("resolution", "symbol", "ts", "open", "high", "low", "close")
    return monthly_archive(spark, d, work_dir(spark, "bar-archive"))


def exported_hour_bars(spark, folder):
    """Export clean hour bars as one CSV folder per symbol; return the rows written."""
    from pipwise.sources.sinks import export_csv

    return export_csv(spark, hb(spark, folder), work_dir(spark, "hour-bar-csv"))


def stored_vendor_bars(spark, folder):
    """Type the historical-data responses and store them as a bar table."""
    path = work_dir(spark, "vendor-bars")
    bars.vendor_bar_ingest(_read(spark, folder, "vendor_bars")).write.mode("errorifexists") \
        .partitionBy("resolution").parquet(path)
    return spark.read.parquet(path).select("symbol", "resolution", "ts", "open", "high", "low", "close", "volume")


# ---- models --------------------------------------------------------------------

def _clean_bars(spark, folder):
    """Hour and minute bars, cleaned once for all the steps that read them."""
    return materialize(hb(spark, folder)), materialize(mb(spark, folder))


def _training(spark, folder):
    return models.training_set(spark, *_clean_bars(spark, folder), models.FeatureSpec(), stage=materialize)


def training_rows(spark, folder):
    """The normalised training matrix: one row per symbol and hour with features, target and codes."""
    ts = _training(spark, folder)
    return ts.rows.select("symbol", "ts", "features", "weekday_code", "hour_code", "month_start", "month_end",
                          "quarter_start", "quarter_end", "y", "scale", "y_scaled")


def newest_inference_row(spark, folder):
    """Fit the feature parameters on the full history, then apply them, frozen, to the last
    600 hours of every symbol and return the newest row of each, with whether it is complete."""
    h, m = _clean_bars(spark, folder)
    ts = models.training_set(spark, h, m, models.FeatureSpec(), stage=materialize)
    return models.inference_rows(spark, h, m, ts.spec, ts.feature_scales, ts.order, stage=materialize)


def network_scores(spark, folder):
    """Fit the network (BatchNorm statistics and output layer) on the training rows and
    score every row with it."""
    ts = _training(spark, folder)
    rows = materialize(ts.rows)
    w = models.fit_network(rows, models.network_for(ts))
    return models.score(rows, w).select("symbol", "ts", "y_scaled", "prediction")


def robust_fits(spark, folder):
    """One Huber regression per walk-forward fold: coefficients summary per fold."""
    ts = _training(spark, folder)
    rows = materialize(ts.rows)
    folded = models.time_folds(rows)
    out = []
    for i in [r.fold for r in folded.select("fold").distinct().orderBy("fold").collect()]:
        train = folded.filter((F.col("fold") == i) & (F.col("role") == "train"))
        m = models.fit_robust(train)
        c = m.coefficients.toArray()
        out.append((int(i), int(train.count()), float(m.intercept), int(len(c)), float(abs(c).sum()),
                    int(m.summary.totalIterations)))
    return spark.createDataFrame(out, "fold int, train_rows bigint, intercept double, n_coefficients int, "
                                      "l1_norm double, iterations int")


def fold_evaluation(spark, folder):
    ts = _training(spark, folder)
    report, _ = models.walk_forward_evaluation(materialize(ts.rows), ts.spec)
    return report


def fit_leaderboard(spark, folder):
    ts = _training(spark, folder)
    return models.leaderboard(materialize(ts.rows), ts.spec, order=ts.order)


def state_roundtrip(spark, folder):
    """Save spec, scales, order and weights; a second save is refused; reload and compare."""
    import numpy as np

    ts = _training(spark, folder)
    w = models.fit_network(materialize(ts.rows), models.network_for(ts))
    path = work_dir(spark, "model-state")
    models.save_state(spark, path, ts.spec, ts.feature_scales, ts.order, w)
    refused = False
    try:
        models.save_state(spark, path, ts.spec, ts.feature_scales, ts.order, w)
    except models.StateExists:
        refused = True
    spec, scales, order, w2 = models.load_state(spark, path)
    left = ts.feature_scales.select("symbol", "feature", "scale")
    same_scales = left.exceptAll(scales).count() == 0 and scales.exceptAll(left).count() == 0
    rows = [("spec", spec == ts.spec), ("scales", same_scales), ("order", order == ts.order),
            ("weights", set(w) == set(w2) and all(np.array_equal(w[k], w2[k]) for k in w)),
            ("overwrite_refused", refused)]
    return spark.createDataFrame(rows, "item string, unchanged boolean")


def _run_signal_stream(spark, folder) -> str:
    """Fit feature parameters and the network on stored bars, then replay the tick log as a
    stream and write a signal per symbol for every newly closed hour; returns the stream's folder."""
    from pipwise.streaming.signals import SignalModel, start_signal_stream

    h, m = _clean_bars(spark, folder)
    ts = models.training_set(spark, h, m, models.FeatureSpec(), stage=materialize)
    tscales = materialize(ts.rows.select("symbol", "scale").distinct())
    rows = materialize(ts.rows)
    model = SignalModel(ts.spec, materialize(ts.feature_scales), ts.order,
                        models.fit_network(rows, models.network_for(ts)), tscales)
    out = work_dir(spark, "signals")
    q = start_signal_stream(spark, folder, "tick_messages.parquet", sec_types(spark, folder), con_symbols(spark, folder), h, m, model, out)
    q.awaitTermination()
    return out


def streamed_signals(spark, folder):
    """A signal per symbol for every hour that closed while the tick log was replayed as a stream."""
    from pipwise.streaming.signals import current_signals

    return current_signals(spark, _run_signal_stream(spark, folder))


def streamed_signal_outcomes(spark, folder):
    """What each streamed signal earned in the hour after it, by the same stream's hour bars."""
    from pipwise.streaming.bars import current_bars
    from pipwise.streaming.signals import current_signals, live_symbol_bars

    out = _run_signal_stream(spark, folder)
    hours = live_symbol_bars(spark, current_bars(spark, f"{out}/bars"), con_symbols(spark, folder), "hour")
    return strategy.signal_outcomes(current_signals(spark, out), hours)
