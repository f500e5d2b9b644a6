"""Oracle SQL (DuckDB dialect) for jobs whose result plain SQL can state.

The tables are registered as views under their own names; timestamps are read in
UTC. Tests compare each job's rows with these statements' rows. The statements
are written straight from each job's definition, without the distributed
layout, so they check that layout as well as the formulas.
"""

from __future__ import annotations


def _price(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _typed(table: str, resolution: str, volume: str) -> str:
    return (f"SELECT '{resolution}' AS resolution, seq, symbol, "
            f"try_strptime(bar_time, '%Y-%m-%d %H:%M:%S') AS ts, {_price('open')} AS open, "
            f"{_price('high')} AS high, {_price('low')} AS low, {_price('close')} AS close, {volume} AS volume "
            f"FROM {table}")


NORMALIZED = (f"SELECT * FROM ({_typed('hour_bars', 'hour', 'CAST(NULL AS DOUBLE)')} UNION ALL "
              f"{_typed('minute_bars', 'minute', _price('vol'))}) WHERE ts IS NOT NULL")

DEDUPED = ("SELECT resolution, symbol, ts, seq, open, high, low, close FROM ("
           "SELECT *, row_number() OVER (PARTITION BY resolution, symbol, ts ORDER BY seq) AS rn "
           f"FROM ({NORMALIZED})) WHERE rn = 1")

HB = f"SELECT symbol, ts, open, high, low, close FROM ({DEDUPED}) WHERE resolution = 'hour'"
MB = f"SELECT symbol, ts, open, high, low, close FROM ({DEDUPED}) WHERE resolution = 'minute'"

X = (f"SELECT * FROM ({HB}) WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL "
     "AND open <> 0 AND high <> 0 AND low <> 0 AND close <> 0 AND open < exp(709) AND high < exp(709) "
     "AND low < exp(709) AND close < exp(709)")

MASKED = (f"SELECT symbol, ts, CASE WHEN stale THEN NULL ELSE open END AS open, high, low, "
          f"CASE WHEN stale THEN NULL ELSE close END AS close FROM ("
          f"SELECT *, coalesce(open IS NOT NULL AND close IS NOT NULL AND open = lag(open) OVER w "
          f"AND close = lag(close) OVER w, false) AS stale FROM ({HB}) WINDOW w AS (PARTITION BY symbol ORDER BY ts))")

GRID_ASFREQ = (f"WITH hb AS ({HB}), span AS (SELECT symbol, min(ts) AS a, max(ts) AS b FROM hb GROUP BY symbol), "
               "g AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span) "
               "SELECT g.symbol, g.ts, hb.open, hb.high, hb.low, hb.close, hb.symbol IS NOT NULL AS filled "
               "FROM g LEFT JOIN hb USING (symbol, ts)")

GRID_NEAREST = (f"WITH hb AS ({HB}), span AS (SELECT symbol, min(ts) AS a, max(ts) AS b FROM hb GROUP BY symbol), "
                "g AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span), "
                "p AS (SELECT g.symbol, g.ts, hb.ts AS pts FROM g ASOF LEFT JOIN hb ON g.symbol = hb.symbol AND g.ts >= hb.ts), "
                "n AS (SELECT g.symbol, g.ts, hb.ts AS nts FROM g ASOF LEFT JOIN hb ON g.symbol = hb.symbol AND g.ts <= hb.ts), "
                "pick AS (SELECT p.symbol, p.ts, CASE WHEN pts IS NULL THEN nts WHEN nts IS NULL THEN pts "
                "WHEN (nts - p.ts) <= (p.ts - pts) THEN nts ELSE pts END AS source_ts FROM p JOIN n USING (symbol, ts)) "
                "SELECT pick.symbol, pick.ts, hb.open, hb.high, hb.low, hb.close, pick.source_ts FROM pick "
                "LEFT JOIN hb ON hb.symbol = pick.symbol AND hb.ts = pick.source_ts")

INTRABAR = (f"SELECT symbol, date_trunc('hour', ts) AS ts, median(x) AS mid, avg(x) AS avg, stddev_samp(x) AS spread, "
            f"count(x) AS minutes FROM (SELECT symbol, ts, (open + close) / 2 AS x FROM ({MB}) "
            "WHERE open IS NOT NULL AND close IS NOT NULL) GROUP BY 1, 2")

ENRICHED = (f"WITH st AS ({INTRABAR}), near AS ({GRID_NEAREST}), "
            "span AS (SELECT symbol, min(ts) AS a, max(ts) AS b FROM st GROUP BY symbol), "
            "g AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span) "
            "SELECT g.symbol, g.ts, near.open, near.high, near.low, near.close, st.mid, st.avg, st.spread "
            "FROM g LEFT JOIN near USING (symbol, ts) LEFT JOIN st USING (symbol, ts)")

TARGET = ("SELECT a.symbol, a.ts, b.mid - a.mid AS y FROM e a JOIN e b ON a.symbol = b.symbol "
          "AND b.ts = a.ts + INTERVAL 1 HOUR WHERE b.mid - a.mid IS NOT NULL")

TOB_UPDATES = (
    "SELECT t.con_id, t.ts, t.seq, t.field, "
    "CASE WHEN field = 1 AND value >= 0 AND (coalesce(can_auto_execute, false) OR upper(trim(i.sec_type)) = 'OPT') THEN value END AS u_bid, "
    "CASE WHEN field = 2 AND value >= 0 AND (coalesce(can_auto_execute, false) OR upper(trim(i.sec_type)) = 'OPT') THEN value END AS u_ask, "
    "CASE WHEN field = 4 AND value >= 0 THEN value END AS u_last, "
    "CASE WHEN field = 0 AND value >= 0 THEN value END AS u_bid_size, "
    "CASE WHEN field = 3 AND value >= 0 THEN value END AS u_ask_size, "
    "CASE WHEN field = 5 AND value >= 0 THEN value END AS u_last_size, "
    "CASE WHEN field = 8 AND value >= 0 THEN value END AS u_volume, "
    "CASE WHEN field = 45 THEN make_timestamp(CAST(round(TRY_CAST(trim(text) AS DOUBLE) * 1000000) AS BIGINT)) END AS u_ltt "
    "FROM tick_messages t LEFT JOIN instruments i USING (con_id) WHERE field IN ({fields})")


def _tob(fields: str) -> str:
    cols = ["bid", "ask", "last", "bid_size", "ask_size", "last_size", "volume", "ltt"]
    lv = ", ".join(f"last_value(u_{c} IGNORE NULLS) OVER w AS {c if c != 'ltt' else 'last_trade_ts'}" for c in cols)
    return (f"SELECT con_id, ts, seq, field, {lv} FROM ({TOB_UPDATES.format(fields=fields)}) "
            "WINDOW w AS (PARTITION BY con_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


TOB = _tob("0, 1, 2, 3, 4, 5, 8, 45")

QUOTES = ("SELECT con_id, ts, seq, bid, bid_size, ask, ask_size FROM ("
          "SELECT *, lag(bid) OVER w AS pb, lag(bid_size) OVER w AS pbs, lag(ask) OVER w AS pa, "
          "lag(ask_size) OVER w AS pas, row_number() OVER w AS rn "
          f"FROM ({TOB}) WINDOW w AS (PARTITION BY con_id ORDER BY ts, seq)) "
          "WHERE CASE WHEN rn = 1 THEN bid IS NOT NULL OR bid_size IS NOT NULL OR ask IS NOT NULL OR ask_size IS NOT NULL "
          "ELSE bid IS DISTINCT FROM pb OR bid_size IS DISTINCT FROM pbs OR ask IS DISTINCT FROM pa "
          "OR ask_size IS DISTINCT FROM pas END")

TAPE = ("SELECT seq, con_id, ts, make_timestamp(CAST(round(ms * 1000) AS BIGINT)) AS print_ts, price, size, volume, wap, "
        "lower(trim(p[6])) = 'true' AS single FROM ("
        "SELECT seq, con_id, ts, p, TRY_CAST(trim(p[1]) AS DOUBLE) AS price, TRY_CAST(trim(p[2]) AS DOUBLE) AS size, "
        "TRY_CAST(trim(p[3]) AS DOUBLE) AS ms, TRY_CAST(trim(p[4]) AS DOUBLE) AS volume, "
        "TRY_CAST(trim(p[5]) AS DOUBLE) AS wap FROM (SELECT seq, con_id, ts, string_split(text, ';') AS p "
        "FROM tick_messages WHERE field = 48)) WHERE len(p) = 6 AND price IS NOT NULL AND size IS NOT NULL "
        "AND ms IS NOT NULL AND volume IS NOT NULL AND wap IS NOT NULL")

EXPIRY = ("CASE WHEN upper(trim(sec_type)) = 'FUT' AND regexp_full_match(trim(expiry), '[0-9]{6}') THEN "
          "(SELECT d + CAST((5 - isodow(d) + 7) % 7 AS INTEGER) FROM (SELECT CAST(try_strptime(trim(expiry) || '15', '%Y%m%d') AS DATE) AS d)) "
          "WHEN upper(trim(sec_type)) = 'OPT' AND regexp_full_match(trim(expiry), '[0-9]{8}') THEN "
          "CAST(try_strptime(trim(expiry), '%Y%m%d') AS DATE) END")

STREAM_BARS = (
    "WITH d AS (SELECT * FROM (SELECT t.*, upper(trim(i.sec_type)) AS sec, row_number() OVER "
    "(PARTITION BY t.con_id, t.ts, t.field, t.value ORDER BY t.seq) AS rn FROM tick_messages t "
    "LEFT JOIN instruments i USING (con_id)) WHERE rn = 1), u AS (SELECT *, "
    "CASE WHEN field = 1 AND value > 0 AND (coalesce(can_auto_execute, false) OR sec = 'OPT') THEN value END AS ub, "
    "CASE WHEN field = 2 AND value > 0 AND (coalesce(can_auto_execute, false) OR sec = 'OPT') THEN value END AS ua "
    "FROM d), s AS (SELECT *, last_value(ub IGNORE NULLS) OVER w AS bid, last_value(ua IGNORE NULLS) OVER w AS ask "
    "FROM u WINDOW w AS (PARTITION BY con_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "o AS (SELECT con_id, ts, seq, (bid + ask) / 2 AS mid FROM s WHERE (ub IS NOT NULL OR ua IS NOT NULL) "
    "AND bid IS NOT NULL AND ask IS NOT NULL) "
    "SELECT con_id, r AS resolution, date_trunc(r, ts) AS ts, arg_min(mid, (ts, seq)) AS open, max(mid) AS high, "
    "min(mid) AS low, arg_max(mid, (ts, seq)) AS close, count(*) AS updates FROM o, (VALUES ('minute'), ('hour')) v(r) "
    "GROUP BY 1, 2, 3")

ORACLE_SQL: dict[str, str] = {
    "hourly_bar_ingest": STREAM_BARS,
    "bar_normalize": NORMALIZED,
    "bar_dedupe": DEDUPED,
    "bar_scan": (f"SELECT resolution, symbol, ts, open, high, low, close FROM ({DEDUPED}) "
                 "WHERE ts >= TIMESTAMP '2014-01-01 00:00:00'"),
    "stored_timestamps": (f"WITH n AS ({NORMALIZED}), e AS (SELECT max(ts) AS e FROM n WHERE resolution = 'hour') "
                          "SELECT DISTINCT symbol, ts FROM n, e WHERE resolution = 'hour' "
                          "AND ts > e.e - INTERVAL 600 HOUR AND ts <= e.e"),
    "symbol_universe": (f"WITH c AS (SELECT symbol, count(*) AS n FROM ({HB}) GROUP BY symbol) "
                        "SELECT s.symbol, base, currency, sec_type, CASE lower(trim(active)) WHEN 'true' THEN true "
                        "WHEN 'false' THEN false END AS active, position_size, coalesce(c.n, 0) AS hour_bar_rows "
                        "FROM symbol_config s LEFT JOIN c ON c.symbol = s.symbol"),
    "drop_invalid": X,
    "market_open_filter": (f"SELECT * FROM ({HB}) WHERE isodow(ts) BETWEEN 1 AND 4 OR (isodow(ts) = 5 AND hour(ts) < 21) "
                           "OR (isodow(ts) = 7 AND hour(ts) >= 9)"),
    "fx_session_filter": ("SELECT symbol, ts, open, high, low, close FROM (SELECT *, "
                          "timezone('America/New_York', timezone('UTC', ts)) AS ny, "
                          f"timezone('Australia/Sydney', timezone('UTC', ts)) AS syd FROM ({HB})) "
                          "WHERE NOT (((isodow(ny) = 5 AND hour(ny) >= 18) OR isodow(ny) IN (6, 7)) AND "
                          "(isodow(syd) IN (6, 7) OR (isodow(syd) = 1 AND hour(syd) < 7)))"),
    "to_utc": ("SELECT seq, symbol, date, timezone('UTC', timezone('America/New_York', try_strptime(date, '%Y%m%d'))) AS ts "
               "FROM vendor_bars WHERE regexp_full_match(date, '[0-9]{8}')"),
    "stale_bar_mask": MASKED,
    "completeness_check": (f"WITH hb AS ({HB}), l AS (SELECT symbol, max(ts) AS last_ts FROM hb GROUP BY symbol) "
                           "SELECT l.symbol, l.last_ts, count(*) AS rows_last_day, "
                           "count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_rows, "
                           "count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) = 0 AS ok "
                           "FROM hb JOIN l USING (symbol) WHERE hb.ts > l.last_ts - INTERVAL 24 HOUR GROUP BY 1, 2"),
    "grid_asfreq": GRID_ASFREQ,
    "grid_nearest": GRID_NEAREST,
    "intrabar_stats": INTRABAR,
    "enriched_hours": ENRICHED,
    "latest_observation": (f"SELECT symbol, ts, open, high, low, close, mid, avg, spread FROM ("
                           f"SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM ({ENRICHED})) "
                           "WHERE rn = 1"),
    "forward_target": f"WITH e AS ({ENRICHED}) {TARGET}",
    "ohlc_bars": (f"SELECT symbol, date_trunc('hour', ts) AS ts, arg_min(open, ts) AS open, max(high) AS high, "
                  f"min(low) AS low, arg_max(close, ts) AS close, count(*) AS minutes FROM ({MB}) "
                  "WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2"),
    "resample_mean": (f"SELECT symbol, date_trunc('hour', ts) AS ts, avg(open) AS open, avg(high) AS high, "
                      f"avg(low) AS low, avg(close) AS close FROM ({MB}) GROUP BY 1, 2"),
    "latest_bars": (f"SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS INTEGER) "
                    f"AS rank FROM ({HB})) WHERE rank <= 600"),
    "others_returns": (f"SELECT symbol, ts, coalesce(100 * (close / nullif(pc, 0) - 1), 0) AS others_dr, "
                       "coalesce(100 * (CASE WHEN close > 0 THEN ln(close) END - CASE WHEN pc > 0 THEN ln(pc) END), 0) "
                       f"AS others_dlr FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc FROM ({X}))"),
    "vendor_bar_ingest": ("SELECT symbol, resolution, ts, open, high, low, close, 0.0 AS volume FROM ("
                          "SELECT *, row_number() OVER (PARTITION BY symbol, resolution, ts ORDER BY seq) AS rn FROM ("
                          "SELECT seq, symbol, CASE WHEN length(date) <= 8 THEN 'day' ELSE 'hour' END AS resolution, "
                          "CASE WHEN length(date) <= 8 THEN try_strptime(date, '%Y%m%d') "
                          "ELSE make_timestamp(TRY_CAST(date AS BIGINT) * 1000000) END AS ts, open, high, low, close "
                          "FROM vendor_bars WHERE NOT lower(date) LIKE 'finished%' AND "
                          "(length(date) <= 8 OR regexp_full_match(date, '[0-9]+'))) WHERE ts IS NOT NULL) WHERE rn = 1"),
    "gap_backfill": (f"WITH hb AS ({HB}), inc AS (SELECT symbol, make_timestamp(CAST(date AS BIGINT) * 1000000) AS ts, "
                     "open, high, low, close, row_number() OVER (PARTITION BY symbol, date ORDER BY seq) AS rn "
                     "FROM vendor_bars WHERE regexp_full_match(date, '[0-9]+') AND length(date) > 8) "
                     "SELECT symbol, ts, open, high, low, close FROM inc WHERE rn = 1 "
                     "AND NOT EXISTS (SELECT 1 FROM hb WHERE hb.symbol = inc.symbol AND hb.ts = inc.ts)"),
    "depth_book": ("SELECT con_id, side, position, price, size, ts FROM (SELECT *, row_number() OVER "
                   "(PARTITION BY con_id, side, position ORDER BY ts DESC, seq DESC) AS rn FROM depth_updates) WHERE rn = 1"),
    "trade_tape": TAPE,
    "top_of_book": (f"SELECT con_id, ts, seq, bid, ask, last, bid_size, ask_size, last_size, volume, last_trade_ts "
                    f"FROM ({TOB})"),
    "quote_changes": QUOTES,
    "side_ticks": (f"SELECT con_id, ts, seq, 'Bid' AS side, bid AS price, bid_size AS size FROM ("
                   "SELECT *, row_number() OVER w AS rn, lag(bid) OVER w AS pb, lag(bid_size) OVER w AS pbs FROM "
                   f"({QUOTES}) WINDOW w AS (PARTITION BY con_id ORDER BY ts, seq)) "
                   "WHERE rn = 1 OR bid IS DISTINCT FROM pb OR bid_size IS DISTINCT FROM pbs "
                   "UNION ALL SELECT con_id, ts, seq, 'Ask', ask, ask_size FROM ("
                   "SELECT *, row_number() OVER w AS rn, lag(ask) OVER w AS pa, lag(ask_size) OVER w AS pas FROM "
                   f"({QUOTES}) WINDOW w AS (PARTITION BY con_id ORDER BY ts, seq)) "
                   "WHERE rn = 1 OR ask IS DISTINCT FROM pa OR ask_size IS DISTINCT FROM pas"),
    "trade_quote_asof": (f"WITH s AS ({_tob('0, 1, 2, 3, 48')}) SELECT t.seq, t.con_id, t.ts, t.price, t.size, "
                         f"s.bid, s.ask, s.bid_size, s.ask_size FROM ({TAPE}) t LEFT JOIN s USING (seq)"),
    "option_greeks": (
        "WITH c AS (SELECT con_id, ts, seq, field, CASE WHEN und_price < 1e9 THEN und_price END AS und_price, "
        + ", ".join(f"CASE WHEN {m} < 1e9 THEN {m} END AS {m}"
                    for m in ["imp_vol", "pv_dividend", "delta", "gamma", "vega", "theta", "opt_price"])
        + " FROM option_updates), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY con_id, field "
        "ORDER BY ts DESC, seq DESC) AS rn FROM c) WHERE rn = 1), u AS (SELECT con_id, und_price FROM ("
        "SELECT con_id, und_price, row_number() OVER (PARTITION BY con_id ORDER BY ts DESC, seq DESC) AS rn "
        "FROM c) WHERE rn = 1) SELECT u.con_id, "
        + ", ".join(f"CASE WHEN b.{m} IS NOT NULL AND a.{m} IS NOT NULL AND b.{m} <> 0 AND a.{m} <> 0 THEN "
                    f"CASE WHEN t.{m} IS NULL OR (b.{m} + a.{m}) / 2 > t.{m} THEN (b.{m} + a.{m}) / 2 ELSE t.{m} END "
                    f"ELSE t.{m} END AS {m}"
                    for m in ["imp_vol", "pv_dividend", "delta", "gamma", "vega", "theta", "opt_price"])
        + ", u.und_price FROM u LEFT JOIN l b ON b.con_id = u.con_id AND b.field = 10 "
        "LEFT JOIN l a ON a.con_id = u.con_id AND a.field = 11 LEFT JOIN l t ON t.con_id = u.con_id AND t.field = 12"),
    "order_status": ("SELECT order_id, account, symbol, action, order_type, total_qty, status, ts, filled, remaining, "
                     "avg_fill_price FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) AS rk "
                     "FROM (SELECT *, lag(st) OVER (PARTITION BY order_id ORDER BY ts, seq) AS pst FROM "
                     "(SELECT * REPLACE (upper(trim(status)) AS status), upper(trim(status)) AS st FROM order_events)) "
                     "WHERE pst IS NULL OR pst <> st) WHERE rk = 1"),
    "account_snapshot": ("SELECT account, key, v AS value, ts FROM (SELECT *, TRY_CAST(trim(value) AS DOUBLE) AS v, "
                         "row_number() OVER (PARTITION BY account, key ORDER BY ts DESC, seq DESC) AS rn FROM account_updates "
                         "WHERE key IN ('BuyingPower', 'CashBalance', 'DayTradesRemaining', 'NetLiquidation', "
                         "'InitMarginReq', 'MaintMarginReq', 'AvailableFunds', 'AvailableFunds-C', 'AvailableFunds-S', "
                         "'Commission') AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL) WHERE rn = 1"),
    "portfolio_snapshot": ("SELECT account, con_id, symbol, position, mp AS market_price, ac AS average_cost, "
                           "rp AS realized_pnl, up AS unrealized_pnl, rp + up AS total_pnl, ts FROM (SELECT *, "
                           "CASE WHEN abs(market_price) < 1e9 THEN market_price END AS mp, "
                           "CASE WHEN abs(average_cost) < 1e9 THEN average_cost END AS ac, "
                           "CASE WHEN abs(realized_pnl) < 1e9 THEN realized_pnl END AS rp, "
                           "CASE WHEN abs(unrealized_pnl) < 1e9 THEN unrealized_pnl END AS up, "
                           "row_number() OVER (PARTITION BY account, con_id ORDER BY ts DESC, seq DESC) AS rn "
                           "FROM portfolio_updates) WHERE rn = 1"),
    "expiry_calendar": f"SELECT con_id, sec_type, {EXPIRY} AS expiry_date FROM instruments",
    "contract_chain": ("WITH o AS (SELECT upper(trim(symbol)) AS u, expiry, strike, CASE upper(trim(option_right)) "
                       "WHEN 'CALL' THEN 'C' WHEN 'PUT' THEN 'P' ELSE upper(trim(option_right)) END AS r FROM instruments "
                       "WHERE upper(trim(sec_type)) = 'OPT'), e AS (SELECT DISTINCT u, expiry FROM o WHERE expiry IS NOT NULL), "
                       "k AS (SELECT DISTINCT u, strike FROM o WHERE strike IS NOT NULL) "
                       "SELECT e.u AS underlying, e.expiry, k.strike, r.r AS option_right, EXISTS (SELECT 1 FROM o "
                       "WHERE o.u = e.u AND o.expiry = e.expiry AND o.strike = k.strike AND o.r = r.r) AS listed "
                       "FROM e JOIN k USING (u), (VALUES ('C'), ('P')) r(r)"),
    "front_contract": (f"WITH f AS (SELECT upper(trim(symbol)) AS symbol, con_id, min_tick, {EXPIRY} AS d FROM instruments "
                       "WHERE upper(trim(sec_type)) = 'FUT'), g AS (SELECT symbol, CAST(count(*) AS INTEGER) AS members "
                       "FROM f GROUP BY symbol), fr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol "
                       "ORDER BY d, con_id) AS rn FROM f WHERE d >= DATE '2020-12-07') WHERE rn = 1) "
                       "SELECT g.symbol, members, members > 1 AS multi, fr.con_id AS front_con_id, fr.d AS front_expiry, "
                       "coalesce(fr.min_tick, 0.01::DECIMAL(12, 8)) AS min_tick FROM g LEFT JOIN fr USING (symbol)"),
}

_ENRICHED_COLS = ["open", "high", "low", "close", "mid", "avg", "spread"]
_GRID_LONG = (f"SELECT symbol, ts, feature, value FROM ({GRID_ASFREQ}) "
              "UNPIVOT INCLUDE NULLS (value FOR feature IN (open, high, low, close))")
_TARGET_SCALED = (f"WITH e AS ({ENRICHED}), t AS ({TARGET}), s AS (SELECT symbol, quantile_cont(abs(y), 0.995) AS scale "
                  "FROM t GROUP BY symbol) SELECT t.symbol, t.ts, t.y, s.scale, CASE WHEN s.scale = 0 THEN NULL "
                  "ELSE greatest(least(t.y / s.scale, 1.1), -1.1) END AS y_scaled FROM t JOIN s USING (symbol)")
_PRINT_BARS = (f"SELECT con_id, date_trunc('hour', ts) AS ts, arg_min(price, (ts, seq)) AS open, max(price) AS high, "
               f"min(price) AS low, arg_max(price, (ts, seq)) AS close FROM ({TAPE}) GROUP BY 1, 2")

ORACLE_SQL.update({
    "first_difference": (f"SELECT symbol, ts, feature, value FROM (SELECT symbol, ts, "
                         + ", ".join(f"{c} - lag({c}) OVER w AS {c}" for c in _ENRICHED_COLS)
                         + f" FROM ({ENRICHED}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)) "
                         "UNPIVOT INCLUDE NULLS (value FOR feature IN (" + ", ".join(_ENRICHED_COLS) + "))"),
    "lag_features": (f"SELECT symbol, ts, feature, CAST(s AS INTEGER) AS shift, CASE s "
                     + " ".join(f"WHEN {k} THEN lag(value, {k}) OVER w" for k in range(6))
                     + f" END AS value FROM ({_GRID_LONG}), range(6) r(s) "
                     "WINDOW w AS (PARTITION BY symbol, feature, s ORDER BY ts)"),
    "rolling_mean_features": (f"SELECT symbol, ts, feature, CAST(n AS INTEGER) AS window, CASE n "
                              + " ".join(f"WHEN {k} THEN avg(value) OVER (PARTITION BY symbol, feature, n ORDER BY ts "
                                         f"ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)" for k in (12, 24, 48, 72))
                              + f" END AS value FROM ({_GRID_LONG}), (VALUES (12), (24), (48), (72)) v(n)"),
    "calendar_features": (f"SELECT symbol, ts, CAST(day(ts) = 1 AS INTEGER) AS month_start, "
                          "CAST(CAST(ts AS DATE) = last_day(ts) AS INTEGER) AS month_end, "
                          "CAST(day(ts) = 1 AND month(ts) IN (1, 4, 7, 10) AS INTEGER) AS quarter_start, "
                          "CAST(CAST(ts AS DATE) = last_day(ts) AND month(ts) IN (3, 6, 9, 12) AS INTEGER) AS quarter_end, "
                          f"CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour FROM ({ENRICHED})"),
    "chronological_split": (f"SELECT symbol, ts, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts) <= "
                            f"floor(count(*) OVER (PARTITION BY symbol) * 0.8) THEN 'train' ELSE 'test' END AS split "
                            f"FROM ({ENRICHED})"),
    "target_scale": _TARGET_SCALED,
    "instrument_master": (
        "WITH k AS (SELECT con_id, listed_ts, replace(upper(CASE upper(trim(sec_type)) WHEN 'STK' THEN b "
        "ELSE b || '_' || upper(trim(sec_type)) END), ' ', '_') AS instrument_key FROM (SELECT *, CASE upper(trim(sec_type)) "
        "WHEN 'OPT' THEN upper(trim(symbol)) || trim(expiry) || CASE upper(trim(option_right)) WHEN 'CALL' THEN 'C' "
        "WHEN 'PUT' THEN 'P' ELSE upper(trim(option_right)) END || printf('%08d', CAST(round(strike * 1000) AS BIGINT)) "
        "WHEN 'FUT' THEN upper(trim(symbol)) || substr('FGHJKMNQUVXZ', CAST(substr(trim(expiry), 5, 2) AS INTEGER), 1) "
        "|| substr(trim(expiry), 1, 4) WHEN 'CASH' THEN upper(trim(symbol)) || upper(trim(currency)) "
        "WHEN 'CFD' THEN upper(trim(symbol)) || upper(trim(currency)) ELSE upper(trim(symbol)) END AS b FROM instruments)), "
        "g AS (SELECT instrument_key, min(listed_ts) AS f, coalesce(arg_min(con_id, (listed_ts, con_id)) FILTER "
        "(WHERE listed_ts IS NOT NULL), min(con_id)) AS c, CAST(count(*) AS INTEGER) AS listings FROM k GROUP BY 1) "
        "SELECT instrument_key, CAST(row_number() OVER (ORDER BY f NULLS LAST, c) - 1 AS INTEGER) AS ticker_id, "
        "listings FROM g"),
    "tick_rounding": (f"SELECT t.seq, t.con_id, t.price, coalesce(i.min_tick, 0.01::DECIMAL(12, 8)) AS tick, "
                      "CAST(round_even(CAST(CAST(t.price AS VARCHAR) AS DECIMAL(24, 10)) / coalesce(i.min_tick, 0.01), 0) "
                      f"* coalesce(i.min_tick, 0.01) AS DOUBLE) AS rounded FROM ({TAPE}) t LEFT JOIN instruments i USING (con_id)"),
    "option_stats": (
        "WITH o AS (SELECT con_id, upper(trim(option_right)) AS r FROM instruments WHERE upper(trim(sec_type)) = 'OPT'), "
        "m AS (SELECT t.*, o.r FROM tick_messages t JOIN o USING (con_id)), "
        "l AS (SELECT con_id, field, value FROM (SELECT *, row_number() OVER (PARTITION BY con_id, field ORDER BY ts DESC, "
        "seq DESC) AS rn FROM m WHERE value >= 0) WHERE rn = 1), "
        "p AS (SELECT con_id, max(r) AS r, " + ", ".join(
            f"max(value) FILTER (WHERE field = {k}) AS f{k}" for k in (24, 22, 27, 28, 29, 30, 8))
        + " FROM (SELECT DISTINCT con_id, r FROM m) LEFT JOIN l USING (con_id) GROUP BY con_id) "
        "SELECT con_id, round_even(f24, 2) AS implied_vol, coalesce(CASE WHEN r IN ('C', 'CALL') THEN f27 "
        "WHEN r IN ('P', 'PUT') THEN f28 END, f22) AS open_interest, coalesce(CASE WHEN r IN ('C', 'CALL') THEN f29 "
        "WHEN r IN ('P', 'PUT') THEN f30 END, f8) AS volume FROM p"),
    "category_encoding": (
        f"WITH t AS (SELECT DISTINCT ts FROM ({ENRICHED})), v AS (SELECT 'weekday' AS kind, isodow(ts) - 1 AS value, ts "
        "FROM t UNION ALL SELECT 'hour', hour(ts), ts FROM t), f AS (SELECT kind, value, min(ts) AS first FROM v "
        "GROUP BY 1, 2) SELECT kind, CAST(value AS INTEGER) AS value, CAST(row_number() OVER (PARTITION BY kind "
        "ORDER BY first, value) - 1 AS INTEGER) AS code, CAST(count(*) OVER (PARTITION BY kind) AS INTEGER) AS k, "
        "CAST(least(30, round_even(count(*) OVER (PARTITION BY kind) / 2.0, 0)) AS INTEGER) AS emb_size FROM f"),
    "walk_forward_folds": (
        f"WITH f AS (SELECT i, TIMESTAMP '2012-01-01' + to_months(CAST(3 * i AS INTEGER)) AS a FROM range(16) r(i)) "
        "SELECT hb.symbol, hb.ts, (CASE WHEN month(f.a + INTERVAL 36 MONTH) < 7 THEN year(f.a + INTERVAL 36 MONTH) - 1 "
        "ELSE year(f.a + INTERVAL 36 MONTH) END)::VARCHAR || 'Q' || ((((month(f.a + INTERVAL 36 MONTH) - 7) % 12 + 12) % 12) "
        "// 3 + 1)::VARCHAR AS fold, CASE WHEN hb.ts < f.a + INTERVAL 36 MONTH THEN 'train' ELSE 'test' END AS role "
        f"FROM ({HB}) hb JOIN f ON hb.ts >= f.a AND hb.ts < f.a + INTERVAL 39 MONTH"),
    "band_breakout_hours": (
        f"WITH b AS ({_PRINT_BARS}), w AS (SELECT *, CASE WHEN count(close) OVER x = 20 THEN avg(close) OVER x END AS m, "
        "CASE WHEN count(close) OVER x = 20 THEN stddev_samp(close) OVER x END AS sd, lag(close) OVER (PARTITION BY "
        "con_id ORDER BY ts) AS pc FROM b WINDOW x AS (PARTITION BY con_id ORDER BY ts ROWS BETWEEN 19 PRECEDING AND "
        "CURRENT ROW)) SELECT con_id, ts, close, CASE WHEN close > m + 2 * sd THEN 1.0 ELSE 0.0 END AS volatility_bbhi, "
        "coalesce(100 * (close / nullif(pc, 0) - 1), 0) AS others_dr FROM w"),
})

ORACLE_SQL.update({
    "bar_gap_report": (f"WITH g AS ({GRID_ASFREQ}), v AS (SELECT DISTINCT symbol, make_timestamp(CAST(date AS BIGINT) "
                       "* 1000000) AS ts FROM vendor_bars WHERE regexp_full_match(date, '[0-9]+') AND length(date) > 8) "
                       "SELECT g.symbol, g.ts, v.symbol IS NOT NULL AS fillable FROM g LEFT JOIN v USING (symbol, ts) "
                       "WHERE NOT g.filled AND (isodow(g.ts) BETWEEN 1 AND 4 OR (isodow(g.ts) = 5 AND hour(g.ts) < 21) "
                       "OR (isodow(g.ts) = 7 AND hour(g.ts) >= 9)) "
                       f"AND (g.ts IN (SELECT ts FROM ({HB})) OR g.ts IN (SELECT ts FROM v))"),
    "quote_spread_stats": ("SELECT con_id, date_trunc('hour', ts) AS ts, count(*) AS quotes, avg(ask - bid) AS mean_spread, "
                           "max(ask - bid) AS max_spread, min(ask - bid) AS min_spread, avg((ask + bid) / 2) AS mean_mid "
                           f"FROM ({QUOTES}) WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY 1, 2"),
})

_REBUILT = (f"SELECT symbol, date_trunc('hour', ts) AS ts, arg_min(open, ts) AS mo, max(high) AS mh, min(low) AS ml, "
            f"arg_max(close, ts) AS mc, count(*) AS minutes FROM ({MB}) WHERE open IS NOT NULL AND high IS NOT NULL "
            "AND low IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2")

ORACLE_SQL["bar_reconciliation"] = (
    f"SELECT h.symbol, h.ts, m.minutes, h.open - m.mo AS d_open, h.high - m.mh AS d_high, h.low - m.ml AS d_low, "
    "h.close - m.mc AS d_close, coalesce(abs(h.open - m.mo) <= 1e-9 * abs(m.mo) AND abs(h.high - m.mh) <= 1e-9 * "
    "abs(m.mh) AND abs(h.low - m.ml) <= 1e-9 * abs(m.ml) AND abs(h.close - m.mc) <= 1e-9 * abs(m.mc), false) AS agrees "
    f"FROM ({HB}) h JOIN ({_REBUILT}) m USING (symbol, ts)")

ORACLE_SQL["currency_strength"] = (
    f"WITH x AS (SELECT symbol, ts, CASE WHEN close > 0 THEN ln(close) END AS l FROM ({X})), c AS (SELECT DISTINCT symbol, "
    "upper(trim(base)) AS b, upper(trim(currency)) AS q FROM symbol_config WHERE upper(trim(sec_type)) = 'CASH'), "
    "m AS (SELECT x.ts, b, q, 100 * (x.l - p.l) AS move FROM x JOIN x p ON p.symbol = x.symbol AND x.ts = p.ts + INTERVAL 1 HOUR "
    "JOIN c ON c.symbol = x.symbol WHERE b IS DISTINCT FROM q AND x.l IS NOT NULL AND p.l IS NOT NULL) "
    "SELECT ts, currency, avg(move) AS strength, count(*) AS pairs FROM (SELECT ts, b AS currency, move FROM m UNION ALL "
    "SELECT ts, q, -move FROM m) WHERE currency IS NOT NULL GROUP BY 1, 2")

_SIDES = ", ".join(f"{s}.con_id AS {n}_con_id, {s}q.q.bid AS {n}_bid, {s}q.q.ask AS {n}_ask, {s}g.imp_vol AS {n}_imp_vol, {s}g.delta AS {n}_delta"
                   for s, n in (("c", "call"), ("p", "put")))
ORACLE_SQL["option_board"] = (
    "WITH o AS (SELECT con_id, exchange, upper(trim(symbol)) AS underlying, currency, expiry, strike, left(upper(trim(option_right)), 1) AS r "
    "FROM instruments WHERE upper(trim(sec_type)) = 'OPT' AND upper(trim(option_right)) IN ('C', 'CALL', 'P', 'PUT') AND expiry IS NOT NULL "
    "AND strike IS NOT NULL), k AS (SELECT exchange, underlying, currency, expiry, strike, min(con_id) FILTER (r = 'C') AS c, "
    "min(con_id) FILTER (r = 'P') AS p FROM o GROUP BY ALL), "
    f"q AS (SELECT con_id, arg_max(struct_pack(bid := bid, ask := ask), (ts, seq)) AS q FROM ({TOB}) GROUP BY 1), "
    f"g AS ({ORACLE_SQL['option_greeks']}), i AS (SELECT DISTINCT con_id FROM o) "
    f"SELECT k.exchange, underlying, k.currency, k.expiry, k.strike, {_SIDES} FROM k "
    "LEFT JOIN i c ON c.con_id = k.c LEFT JOIN q cq ON cq.con_id = k.c LEFT JOIN g cg ON cg.con_id = k.c "
    "LEFT JOIN i p ON p.con_id = k.p LEFT JOIN q pq ON pq.con_id = k.p LEFT JOIN g pg ON pg.con_id = k.p")

ORACLE_SQL["market_order_slippage"] = (
    "WITH e AS (SELECT *, upper(trim(status)) AS st FROM order_events), f AS (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY order_id ORDER BY ts, seq) AS rn FROM e WHERE st = 'FILLED') WHERE rn = 1 AND upper(trim(order_type)) = 'MKT'), "
    "s AS (SELECT order_id, min(ts) AS sent_ts FROM e WHERE st = 'SENT' GROUP BY 1), "
    f"b AS (SELECT con_id, ts, seq, bid, ask FROM ({TOB})), "
    "q AS (SELECT f.order_id, arg_max(struct_pack(m := (b.bid + b.ask) / 2), (b.ts, b.seq)) AS q FROM f JOIN s USING (order_id) "
    "JOIN b ON b.con_id = f.con_id AND b.ts <= s.sent_ts GROUP BY 1) "
    "SELECT order_id, account, con_id, symbol, sent_ts, avg_fill_price AS price, q.q.m AS mid, round(CASE upper(trim(action)) "
    "WHEN 'BUY' THEN avg_fill_price - q.q.m WHEN 'SELL' THEN q.q.m - avg_fill_price END / CASE WHEN symbol LIKE '%JPY' THEN 1e-2 ELSE 1e-4 END, 4) "
    "AS slippage_pips, (epoch_us(ts) - epoch_us(sent_ts)) / 1e6 AS seconds FROM f JOIN s USING (order_id) LEFT JOIN q USING (order_id)")

_FILLS = ("SELECT account, con_id, ts, seq, CASE WHEN upper(trim(action)) = 'SELL' THEN -total_qty ELSE total_qty END AS qty, "
          "avg_fill_price AS price FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS rn FROM order_events "
          "WHERE upper(trim(status)) = 'FILLED') WHERE rn = 1")

ORACLE_SQL["position_reconciliation"] = (
    f"WITH f AS ({_FILLS}), r AS (SELECT p.account, p.con_id, p.ts, p.seq, p.position AS reported, (SELECT coalesce(sum(qty), 0) FROM f "
    "WHERE f.account = p.account AND f.con_id = p.con_id AND f.ts <= p.ts) AS ledger FROM portfolio_updates p), "
    "l AS (SELECT account, con_id, arg_max(struct_pack(r := reported, l := ledger, t := ts), (ts, seq)) AS x, "
    "max((ts, seq)) FILTER (reported = ledger) AS agreed FROM r GROUP BY 1, 2), "
    "s AS (SELECT r.account, r.con_id, min(r.ts) AS since FROM r JOIN l USING (account, con_id) WHERE agreed IS NULL OR (r.ts, r.seq) > agreed "
    "GROUP BY 1, 2), k AS (SELECT account, con_id FROM f UNION SELECT account, con_id FROM r), "
    "a AS (SELECT account, con_id, sum(qty) AS q FROM f GROUP BY 1, 2) "
    "SELECT k.account, k.con_id, x.r AS reported, CAST(CASE WHEN x IS NULL THEN q ELSE x.l END AS BIGINT) AS ledger, "
    "CAST(coalesce(x.r, 0) - CASE WHEN x IS NULL THEN q ELSE x.l END AS BIGINT) AS difference, x.t AS checked_ts, since "
    "FROM k LEFT JOIN l USING (account, con_id) LEFT JOIN s USING (account, con_id) LEFT JOIN a USING (account, con_id)")

ORACLE_SQL["live_equity"] = (
    f"WITH f AS ({_FILLS}), b AS (SELECT con_id, ts, close FROM ({STREAM_BARS}) WHERE resolution = 'hour'), "
    "k AS (SELECT account, con_id, min(date_trunc('hour', ts)) AS t0 FROM f GROUP BY 1, 2), "
    "h AS (SELECT account, con_id, date_trunc('hour', ts) AS ts FROM f UNION SELECT account, con_id, b.ts FROM k JOIN b USING (con_id) WHERE b.ts >= t0), "
    "m AS (SELECT h.*, b.close AS mid FROM h ASOF LEFT JOIN b ON h.con_id = b.con_id AND h.ts >= b.ts), "
    "p AS (SELECT m.account, m.con_id, m.ts, m.mid, sum(qty) AS q, sum(qty * price) AS paid, count(*) - count(price) AS lost FROM m JOIN f "
    "ON f.account = m.account AND f.con_id = m.con_id AND f.ts < m.ts + INTERVAL 1 HOUR GROUP BY 1, 2, 3, 4), "
    "e AS (SELECT *, CASE WHEN lost = 0 THEN CASE WHEN q = 0 THEN 0 ELSE q * mid END - paid END AS e FROM p) "
    "SELECT account, con_id, ts, CAST(q AS BIGINT) AS position, mid, round(e, 4) AS equity, round(e - CASE WHEN row_number() OVER w = 1 THEN 0 "
    "ELSE lag(e) OVER w END, 4) AS change FROM e WINDOW w AS (PARTITION BY account, con_id ORDER BY ts)")

ORACLE_SQL["symbol_correlations"] = (
    f"WITH x AS (SELECT symbol, ts, ln(close) AS l FROM ({X}) WHERE close > 0), "
    "r AS (SELECT x.symbol, x.ts, x.l - p.l AS r FROM x JOIN x p ON p.symbol = x.symbol AND x.ts = p.ts + INTERVAL 1 HOUR), "
    "s AS (SELECT a.symbol, b.symbol AS other, count(*) AS hours, CASE WHEN count(*) > 2 THEN corr(a.r, b.r) END AS same_hour "
    "FROM r a JOIN r b ON a.ts = b.ts AND a.symbol <> b.symbol GROUP BY 1, 2), "
    "d AS (SELECT a.symbol, b.symbol AS other, count(*) AS n, CASE WHEN count(*) > 2 THEN corr(a.r, b.r) END AS lead "
    "FROM r a JOIN r b ON a.ts = b.ts + INTERVAL 1 HOUR AND a.symbol <> b.symbol GROUP BY 1, 2) "
    "SELECT s.symbol, s.other, hours, same_hour, coalesce(d.n, 0) AS lead_hours, lead FROM s LEFT JOIN d USING (symbol, other)")
