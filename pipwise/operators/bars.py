"""Bar tables: typing, de-duplication, filters, grids, hourly statistics.

Stored bars arrive as text (as a relational store's inserts wrote them). These
operators type them, keep the first insert of each bar, and build the hourly
views every later job reads. Per-symbol ordered work goes through the
sequenced layout (:mod:`pipwise.functions.sequence`) so that a symbol with a
long history is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.functions.exprs import OVERFLOW, parse_price
from pipwise.functions.sequence import month_bucket, previous_row

PRICES = ["open", "high", "low", "close"]
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _bar_ts(c: str) -> Column:
    return F.try_to_timestamp(F.col(c), F.lit(BAR_TIME_FORMAT))


def normalize_bars(hour_bars: DataFrame | None, minute_bars: DataFrame | None) -> DataFrame:
    """Typed bar rows of both resolutions: ``resolution, seq, symbol, ts, open..close, volume``.

    Rows whose bar time does not parse are dropped; price text that is empty,
    non-numeric, NaN, infinite or out of range becomes null. Repeats stay.
    """
    parts = []
    if hour_bars is not None:
        parts.append(hour_bars.select(F.lit("hour").alias("resolution"), "seq", "symbol", _bar_ts("bar_time").alias("ts"),
                                      *[parse_price(p).alias(p) for p in PRICES],
                                      F.lit(None).cast("double").alias("volume")))
    if minute_bars is not None:
        parts.append(minute_bars.select(F.lit("minute").alias("resolution"), "seq", "symbol",
                                        _bar_ts("bar_time").alias("ts"), *[parse_price(p).alias(p) for p in PRICES],
                                        parse_price("vol").alias("volume")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("ts").isNotNull())


def dedupe_bars(bars: DataFrame, keys: tuple[str, ...] = ("resolution", "symbol", "ts")) -> DataFrame:
    """One bar per key: the first insert (lowest ``seq``), prices as that row holds them.

    An aggregate with map-side partial results, so repeated keys never gather
    in one task and the result does not depend on row order.
    """
    value = F.struct(*[F.col(p) for p in PRICES])
    agg = bars.groupBy(*keys).agg(F.min("seq").alias("seq"), F.min_by(value, F.col("seq")).alias("_v"))
    return agg.select(*keys, "seq", *[F.col(f"_v.{p}").alias(p) for p in PRICES])


def hour_bars_clean(hour_bars: DataFrame) -> DataFrame:
    """HB: stored hour bars, typed and de-duplicated (``symbol, ts, open..close``)."""
    hb = dedupe_bars(normalize_bars(hour_bars, None))
    return hb.select("symbol", "ts", *PRICES)


def minute_bars_clean(minute_bars: DataFrame) -> DataFrame:
    """MB: stored minute bars, typed and de-duplicated (``symbol, ts, open..close``)."""
    mb = dedupe_bars(normalize_bars(None, minute_bars))
    return mb.select("symbol", "ts", *PRICES)


def prefilter_since(bars: DataFrame, start: dt.datetime) -> DataFrame:
    """Filter raw text bars on ``bar_time`` so the scan can skip row groups.

    The stored format is fixed-width, so text order is time order; rows that do
    not parse compare lower or are dropped when typed anyway.
    """
    return bars.filter(F.col("bar_time") >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))


def bar_scan(hour_bars: DataFrame, minute_bars: DataFrame, start: dt.datetime) -> DataFrame:
    """Distinct typed bars of both resolutions from ``start`` on, all symbols at once."""
    hb = prefilter_since(hour_bars, start)
    mb = prefilter_since(minute_bars, start)
    out = dedupe_bars(normalize_bars(hb, mb)).filter(F.col("ts") >= F.lit(start))
    return out.select("resolution", "symbol", "ts", *PRICES)


def stored_timestamps(hour_bars: DataFrame, lookback_hours: int = 600) -> DataFrame:
    """Distinct stored hour-bar times per symbol in the ``lookback_hours`` before the latest bar."""
    typed = normalize_bars(hour_bars, None)
    end = typed.agg(F.max("ts").alias("_end"))
    lo = F.col("_end") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    return (typed.crossJoin(F.broadcast(end))
            .filter((F.col("ts") > lo) & (F.col("ts") <= F.col("_end")))
            .select("symbol", "ts").distinct())


def drop_invalid(hb: DataFrame) -> DataFrame:
    """Keep bars whose four prices are all present, non-zero and below e^709."""
    cond = F.lit(True)
    for p in PRICES:
        cond = cond & F.col(p).isNotNull() & (F.col(p) != 0) & (F.col(p) < F.lit(OVERFLOW))
    return hb.filter(cond)


def market_open_filter(hb: DataFrame) -> DataFrame:
    """Trading week in UTC: Sunday from 09:00, Monday to Thursday, Friday before 21:00."""
    wd, hr = F.weekday("ts"), F.hour("ts")
    keep = wd.between(0, 3) | ((wd == 4) & (hr < 21)) | ((wd == 6) & (hr >= 9))
    return hb.filter(keep)


def fx_session_filter(hb: DataFrame, close_zone: str = "America/New_York", open_zone: str = "Australia/Sydney",
                      close_hour: int = 18, open_hour: int = 7) -> DataFrame:
    """Drop bars from Friday ``close_hour``:00 New York time to the next Monday
    ``open_hour``:00 Sydney time; both cities' daylight saving applies."""
    ny = F.from_utc_timestamp("ts", close_zone)
    syd = F.from_utc_timestamp("ts", open_zone)
    ny_wd, syd_wd = F.weekday(ny), F.weekday(syd)
    after_close = ((ny_wd == 4) & (F.hour(ny) >= close_hour)) | ny_wd.isin(5, 6)
    before_open = syd_wd.isin(5, 6) | ((syd_wd == 0) & (F.hour(syd) < open_hour))
    return hb.filter(~(after_close & before_open))


def vendor_dates_to_utc(vendor_bars: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Daily vendor dates are local exchange dates: midnight in ``zone``, as a UTC instant."""
    daily = vendor_bars.filter(F.col("date").rlike("^[0-9]{8}$"))
    local = F.try_to_timestamp(F.col("date"), F.lit("yyyyMMdd"))
    return daily.select("seq", "symbol", "date", F.to_utc_timestamp(local, zone).alias("ts"))


def stale_bar_mask(hb: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Null open and close of a bar that repeats the previous stored bar's open and close."""
    d = previous_row(hb, keys, ["ts"], month_bucket("ts"), ["open", "close"])
    stale = F.coalesce(F.col("open").isNotNull() & F.col("close").isNotNull()
                       & (F.col("open") == F.col("prev_open")) & (F.col("close") == F.col("prev_close")), F.lit(False))
    return d.select(*keys, "ts", F.when(stale, F.lit(None)).otherwise(F.col("open")).cast("double").alias("open"),
                    "high", "low",
                    F.when(stale, F.lit(None)).otherwise(F.col("close")).cast("double").alias("close"))


def completeness_check(hb: DataFrame, strict: bool = False) -> DataFrame:
    """Per symbol: rows in the last 24 hours before its latest bar, how many hold a null price, and ``ok``.

    ``strict`` makes the job fail when any symbol is not ok.
    """
    last = hb.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    any_null = F.lit(False)
    for p in PRICES:
        any_null = any_null | F.col(p).isNull()
    recent = hb.join(last, "symbol").filter(F.col("ts") > F.col("last_ts") - F.expr("INTERVAL 24 HOURS"))
    rep = recent.groupBy("symbol", "last_ts").agg(F.count(F.lit(1)).alias("rows_last_day"),
                                                   F.count_if(any_null).alias("null_rows"))
    rep = rep.withColumn("ok", F.col("null_rows") == 0)
    if strict:
        # In a filter, so that it runs even when nobody reads the column.
        rep = rep.filter(F.assert_true(F.col("ok"), F.lit("incomplete last day")).isNull())
    return rep


def hour_grid(spans: DataFrame, keys: tuple[str, ...] = ("symbol",), first: str = "first_ts",
              last: str = "last_ts") -> DataFrame:
    """Every whole hour from ``first`` to ``last`` per key.

    Two-level expansion: month slices first, repartitioned, then the hours of
    each slice, so one key's grid is generated by many tasks.
    """
    mstart = F.date_trunc("month", F.col(first))
    months = spans.select(*keys, first, last, F.explode(F.sequence(mstart, F.date_trunc("month", F.col(last)),
                                                                   F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    months = months.repartition(*keys, "_m")
    lo = F.greatest(F.col(first), F.col("_m"))
    hi = F.least(F.col(last), F.col("_m") + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 HOUR"))
    lo_h = F.when(lo == F.col(first), lo).otherwise(F.col("_m"))
    hours = months.select(*keys, F.explode(F.sequence(lo_h, hi, F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return hours


def _gap_hours(hb: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each bar with the hours since the previous bar of its symbol (the previous bar's
    hour excluded, its own included), carrying both bars' times and prices.

    One previous-row pass and an explode per gap; every whole hour of a symbol's span from
    first to last bar appears exactly once. Bars may lie between whole hours.
    """
    d = previous_row(hb.select(*keys, "ts", *PRICES), keys, ["ts"], month_bucket("ts"), ["ts", *PRICES],
                     prefix="_p_").withColumnRenamed("_p_ts", "_pts")
    an_hour, end = F.expr("INTERVAL 1 HOUR"), F.date_trunc("hour", "ts")
    start = F.when(F.col("_pts").isNotNull(), F.date_trunc("hour", "_pts") + an_hour).when(end == F.col("ts"), end)
    return d.select(*keys, "ts", *PRICES, "_pts", *[f"_p_{p}" for p in PRICES],
                    F.explode(F.when(start <= end, F.sequence(start, end, an_hour))).alias("hour"))


def grid_asfreq(hb: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Each symbol's bars on a complete hourly grid from its first to its last bar; gaps hold nulls."""
    g = _gap_hours(hb, keys)
    filled = F.col("hour") == F.col("ts")
    return g.select(*keys, F.col("hour").alias("ts"),
                    *[F.when(filled, F.col(p)).alias(p) for p in PRICES], filled.alias("filled"))


def grid_nearest(hb: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Complete hourly grid per symbol, each hour copying the nearest stored bar
    (the later one on a tie, future bars included); ``source_ts`` names it."""
    g = _gap_hours(hb, keys)
    to_next = F.unix_micros("ts") - F.unix_micros("hour")
    to_prev = F.unix_micros("hour") - F.unix_micros("_pts")
    later = F.col("_pts").isNull() | (to_next <= to_prev)
    return g.select(*keys, F.col("hour").alias("ts"),
                    *[F.when(later, F.col(p)).otherwise(F.col(f"_p_{p}")).alias(p) for p in PRICES],
                    F.when(later, F.col("ts")).otherwise(F.col("_pts")).alias("source_ts"))


def intrabar_stats(mb: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per series (by default symbol) and hour, over minute midpoints ``(open+close)/2``: median, mean, sample deviation, count."""
    x = (F.col("open") + F.col("close")) / 2
    m = mb.filter(F.col("open").isNotNull() & F.col("close").isNotNull()) \
        .select(*keys, F.date_trunc("hour", "ts").alias("ts"), x.alias("x"))
    return m.groupBy(*keys, "ts").agg(F.median("x").alias("mid"), F.avg("x").alias("avg"),
                                          F.stddev_samp("x").alias("spread"), F.count("x").alias("minutes"))


def enriched_hours(hb: DataFrame, mb: DataFrame) -> DataFrame:
    """The minute data's hourly range per symbol, with nearest-bar prices and minute statistics."""
    stats = intrabar_stats(mb)
    spans = stats.groupBy("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    grid = hour_grid(spans)
    near = grid_nearest(hb).select("symbol", "ts", *PRICES)
    out = grid.join(near, ["symbol", "ts"], "left").join(stats.drop("minutes"), ["symbol", "ts"], "left")
    return out.select("symbol", "ts", *PRICES, "mid", "avg", "spread")


def cross_symbol_align(hb: DataFrame, value: str = "close") -> DataFrame:
    """One row per hour with a map of every symbol's close at that hour."""
    g = hb.groupBy("ts").agg(F.map_from_entries(F.collect_list(F.struct("symbol", value))).alias("closes"))
    return g.withColumn("n_symbols", F.size("closes"))


def ohlc_bars(mb: DataFrame, unit: str = "hour") -> DataFrame:
    """Bars of ``unit`` from finer bars: first open, max high, min low, last close, rows used."""
    full = mb.filter(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                     & F.col("close").isNotNull())
    g = full.groupBy("symbol", F.date_trunc(unit, "ts").alias("bar"))
    return g.agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "ts").alias("close"), F.count(F.lit(1)).alias("minutes")) \
        .withColumnRenamed("bar", "ts")


def resample_mean(mb: DataFrame, unit: str = "hour") -> DataFrame:
    """Mean of each price column per symbol and ``unit``."""
    g = mb.groupBy("symbol", F.date_trunc(unit, "ts").alias("ts"))
    return g.agg(*[F.avg(p).alias(p) for p in PRICES])


def latest_bars(hb: DataFrame, k: int = 600) -> DataFrame:
    """The newest ``k`` bars of each symbol with ``rank`` 1 for the newest.

    The rank filter becomes a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return hb.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def latest_row(df: DataFrame, keys: tuple[str, ...] = ("symbol",), order: str = "ts") -> DataFrame:
    """The row with the greatest ``order`` per key, all columns as they are."""
    others = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def vendor_bar_ingest(vendor_bars: DataFrame) -> DataFrame:
    """Historical-data responses as typed bars: daily (``yyyyMMdd``) or hourly (epoch seconds).

    End markers are dropped, repeats keep the lowest ``seq`` and the vendor's
    volume, count and wap are discarded (``volume`` is 0).
    """
    d = F.col("date")
    v = vendor_bars.filter(~F.lower(d).startswith("finished"))
    day = F.try_to_timestamp(d, F.lit("yyyyMMdd"))
    hour = F.timestamp_seconds(d.try_cast("long"))
    typed = v.select("seq", "symbol",
                     F.when(F.length(d) <= 8, F.lit("day")).when(d.rlike("^[0-9]+$"), F.lit("hour")).alias("resolution"),
                     F.when(F.length(d) <= 8, day).when(d.rlike("^[0-9]+$"), hour).alias("ts"), *PRICES)
    typed = typed.filter(F.col("ts").isNotNull())
    out = dedupe_bars(typed, ("symbol", "resolution", "ts"))
    return out.select("symbol", "resolution", "ts", *PRICES, F.lit(0.0).alias("volume"))


def vendor_hour_bars(vendor_bars: DataFrame) -> DataFrame:
    """Fetched hour bars: all-digit dates longer than 8 characters, lowest ``seq`` per (symbol, hour)."""
    d = F.col("date")
    inc = vendor_bars.filter(d.rlike("^[0-9]+$") & (F.length(d) > 8)) \
        .select("seq", "symbol", F.timestamp_seconds(d.try_cast("long")).alias("ts"), *PRICES)
    return dedupe_bars(inc, ("symbol", "ts")).drop("seq")


def gap_backfill(incoming: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Incoming bars whose (symbol, ts) is not stored yet, compared over the whole incoming range."""
    return incoming.join(stored_keys.select("symbol", "ts").distinct(), ["symbol", "ts"], "left_anti")


def daily_vendor_bars(vendor_bars: DataFrame) -> DataFrame:
    """VD: daily vendor bars (8-digit dates at 00:00 UTC), first response per (symbol, date),
    volume -1 read as null, rows with a null or zero price dropped."""
    d = F.col("date")
    daily = vendor_bars.filter(d.rlike("^[0-9]{8}$")) \
        .select("seq", "symbol", F.try_to_timestamp(d, F.lit("yyyyMMdd")).alias("ts"), *PRICES,
                F.when(F.col("volume") == -1, F.lit(None)).otherwise(F.col("volume")).cast("double").alias("volume"))
    daily = daily.filter(F.col("ts").isNotNull())
    value = F.struct(*[F.col(p) for p in PRICES], F.col("volume"))
    first = daily.groupBy("symbol", "ts").agg(F.min_by(value, F.col("seq")).alias("_v"))
    out = first.select("symbol", "ts", *[F.col(f"_v.{p}").alias(p) for p in PRICES], F.col("_v.volume").alias("volume"))
    cond = F.lit(True)
    for p in PRICES:
        cond = cond & F.col(p).isNotNull() & (F.col(p) != 0)
    return out.filter(cond)


def bar_gap_report(hb: DataFrame, vendor_hours: DataFrame) -> DataFrame:
    """Hours of the trading week missing from each symbol's stored hour bars (between
    its first and last bar), and whether a fetched vendor hour bar could fill them.

    An hour without a stored or fetched bar of any symbol had no trading and is no gap."""
    grid = grid_asfreq(hb).filter(~F.col("filled")).select("symbol", "ts")
    traded = hb.select("ts").union(vendor_hours.select("ts")).distinct()
    open_hours = market_open_filter(grid).join(traded, "ts", "left_semi")
    fetched = vendor_hours.select("symbol", "ts").distinct().withColumn("fillable", F.lit(True))
    out = open_hours.join(fetched, ["symbol", "ts"], "left")
    return out.select("symbol", "ts", F.coalesce("fillable", F.lit(False)).alias("fillable"))


def bar_reconciliation(hb: DataFrame, mb: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored hour bars against hour bars rebuilt from the stored minute bars, for every
    symbol and hour holding both: the differences (stored minus rebuilt) and whether all
    four prices agree within ``tolerance`` relative to the rebuilt price."""
    rebuilt = ohlc_bars(mb).select("symbol", "ts", *[F.col(p).alias(f"_m_{p}") for p in PRICES], "minutes")
    j = hb.join(rebuilt, ["symbol", "ts"])
    diffs = {f"d_{p}": F.col(p) - F.col(f"_m_{p}") for p in PRICES}
    agree = F.lit(True)
    for p in PRICES:
        agree = agree & F.coalesce(F.abs(diffs[f"d_{p}"]) <= F.lit(tolerance) * F.abs(F.col(f"_m_{p}")), F.lit(False))
    return j.select("symbol", "ts", "minutes", *[v.alias(k) for k, v in diffs.items()], agree.alias("agrees"))
