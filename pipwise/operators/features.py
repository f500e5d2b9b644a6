"""Feature engineering: differences, shifts, trailing means and EMAs per series,
signed-log copies, quantile scaling, targets, calendar and category codes,
chronological and walk-forward splits.

Series are kept long (``symbol, ts, feature, value``) so that each
(symbol, feature) series is its own key in the sequenced layout. A wide frame
of hundreds of columns would fall out of whole-stage code generation and put
every series of a symbol in one task.

What a series is expanded to can also stay packed: one row per series and hour
(``symbol, ts, series, values``) with all its expansions in one array, in the order
of :func:`places`. Fits over many hours use that form, since a long row spends
most of its size on names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.exprs import symlog
from pipwise.functions.sequence import linear_scan, month_bucket, ordered, previous_row, windowed
from pipwise.operators.indicators import ema_specs, ema_value, hold_over_gaps, span_factor

ENRICHED = ["open", "high", "low", "close", "mid", "avg", "spread"]
SHIFTS = list(range(6))
WINDOWS = [12, 24, 48, 72]
# Indicators that are 0/1 flags and get no signed-log copy.
FLAG_INDICATORS = ["volatility_bbhi", "volatility_bbli", "volatility_kchi", "volatility_kcli", "volatility_dchi"]


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], feature: str = "feature",
            value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(columns), feature, value)


def first_difference(eh: DataFrame, dropped: Sequence[str] = (), columns: Sequence[str] = ENRICHED) -> DataFrame:
    """Row-to-row change of each remaining column per symbol, long form."""
    cols = [c for c in columns if c not in dropped]
    d = previous_row(eh.select("symbol", "ts", *cols), ["symbol"], ["ts"], month_bucket("ts"), cols)
    d = d.select("symbol", "ts", *[(F.col(c) - F.col(f"prev_{c}")).cast("double").alias(c) for c in cols])
    return to_long(d, ["symbol", "ts"], cols)


def _same(df: DataFrame) -> DataFrame:
    return df


def _expansions(shifts: Sequence[int], windows: Sequence[int], kinds: Sequence[str]) -> list[tuple[str, int]]:
    return [(kind, n) for kind in kinds for n in (shifts if kind == "shift" else windows)]


def places(shifts: Sequence[int] = SHIFTS, windows: Sequence[int] = WINDOWS) -> list[str]:
    """What the entries of packed features are called after :func:`symlog_features`: all linear ones, then all signed logs."""
    names = [f"timediff_{n}_{kind}" for kind, n in _expansions(shifts, windows, ("shift", "roll", "ewm"))]
    return [f"{name}-{copy}" for copy in ("lin", "log") for name in names]


def series_expand(long_df: DataFrame, keys: Sequence[str] = ("symbol", "feature"), shifts: Sequence[int] = SHIFTS,
                  windows: Sequence[int] = WINDOWS, kinds: Sequence[str] = ("shift", "roll", "ewm"),
                  stage: Callable[[DataFrame], DataFrame] = _same, packed: bool = False) -> DataFrame:
    """Per series (``keys``) in ts order: lags by ``shifts``, trailing means over
    ``windows`` (partial windows, nulls skipped) and adjusted EMAs with spans ``windows``.

    Returns ``keys, ts, kind, n, value``, or with ``packed`` ``keys, ts, values``, one row per input row.
    """
    keys = list(keys)
    d = stage(ordered(long_df.select(*keys, "ts", "value"), keys))
    halo = max([*(shifts if "shift" in kinds else [0]), *((w - 1 for w in windows) if "roll" in kinds else [0]), 1])

    def cols(w):
        o = {}
        if "shift" in kinds:
            for n in shifts:
                o[f"_shift_{n}"] = F.lag("value", n).over(w) if n else F.col("value")
        if "roll" in kinds:
            for n in windows:
                o[f"_roll_{n}"] = F.avg("value").over(w.rowsBetween(-(n - 1), 0))
        return o

    if "shift" in kinds or "roll" in kinds:
        d = windowed(d, keys, cols, halo=halo)
    if "ewm" in kinds:
        specs = []
        for n in windows:
            specs += ema_specs(f"_e{n}", F.col("value"), span_factor(n))
        d = linear_scan(d, keys, specs)
        for n in windows:
            d = d.withColumn(f"_ewm_{n}", ema_value(f"_e{n}"))
        d = hold_over_gaps(d, keys, F.col("value"), [f"_ewm_{n}" for n in windows])
    made = {(kind, n): F.col(f"_{kind}_{n}").cast("double") for kind, n in _expansions(shifts, windows, kinds)}
    if packed:
        return d.select(*keys, "ts", F.array(*made.values()).alias("values"))
    items = [F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("n"), x.alias("value")) for (kind, n), x in made.items()]
    out = d.select(*keys, "ts", F.explode(F.array(*items)).alias("_x"))
    return out.select(*keys, "ts", "_x.kind", "_x.n", "_x.value")


def grid_long(grid: DataFrame, columns: Sequence[str] = ("open", "high", "low", "close")) -> DataFrame:
    """Z: the hourly grid of prices in long form, one series per (symbol, feature)."""
    return to_long(grid.select("symbol", "ts", *columns), ["symbol", "ts"], list(columns))


def base_series(eh: DataFrame, indicators_wide: DataFrame, indicator_names: Sequence[str]) -> DataFrame:
    """Base series on the enriched-hour grid, long: first differences of its columns and
    the undifferenced indicators at the same hour (null where the indicator has no row)."""
    diffs = first_difference(eh)
    grid = eh.select("symbol", "ts")
    ind = grid.join(indicators_wide.select("symbol", "ts", *indicator_names), ["symbol", "ts"], "left")
    return diffs.unionByName(to_long(ind, ["symbol", "ts"], list(indicator_names)))


def feature_expansion(eh: DataFrame, indicators_wide: DataFrame, indicator_names: Sequence[str],
                      shifts: Sequence[int] = SHIFTS, windows: Sequence[int] = WINDOWS,
                      stage: Callable[[DataFrame], DataFrame] = _same, packed: bool = False) -> DataFrame:
    """Named features ``{symbol}-{series}-timediff_{n}_{shift|roll|ewm}`` per symbol and hour,
    expanding each :func:`base_series` by shifts, trailing means and EMAs.

    With ``packed``, one row ``symbol, ts, series, values`` per series and hour."""
    base = stage(base_series(eh, indicators_wide, indicator_names))
    ex = series_expand(base, ("symbol", "feature"), shifts, windows, stage=stage, packed=packed)
    if packed:
        return ex.withColumnRenamed("feature", "series")
    name = F.concat_ws("-", F.col("symbol"), F.col("feature"),
                       F.concat(F.lit("timediff_"), F.col("n").cast("string"), F.lit("_"), F.col("kind")))
    return ex.select("symbol", "ts", name.alias("feature"), "value")


def currency_strength(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per hour and currency, the mean percentage move (in logs) against all others, and of how many pairs.

    ``pairs`` names ``base`` and ``currency`` of each symbol. A move needs the close exactly one hour
    earlier, so the first hour after a gap has none. It counts negated for the quoted currency.
    """
    code = {c: F.upper(F.trim(c)) for c in ("base", "currency")}
    cash = pairs.filter(F.upper(F.trim("sec_type")) == "CASH").select("symbol", *[v.alias(c) for c, v in code.items()])
    cash = cash.filter(~F.col("base").eqNullSafe(F.col("currency"))).distinct()
    rows = bars.filter(F.col("close") > 0).select("symbol", "ts", F.log("close").alias("x"))
    before = rows.select("symbol", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("ts"), F.col("x").alias("_x"))
    moves = rows.join(before, ["symbol", "ts"]).join(cash, "symbol").withColumn("move", 100 * (F.col("x") - F.col("_x")))
    legs = F.array(F.struct(F.col("base").alias("currency"), F.col("move")), F.struct("currency", (-F.col("move")).alias("move")))
    each = moves.select("ts", F.explode(legs).alias("_l")).select("ts", "_l.*").filter(F.col("currency").isNotNull())
    return each.groupBy("ts", "currency").agg(F.avg("move").alias("strength"), F.count("*").alias("pairs"))


def symbol_correlations(bars: DataFrame) -> DataFrame:
    """How closely the hourly log returns of each symbol follow those of every other one.

    ``same_hour`` compares equal hours, ``lead`` the symbol's hour with the other's hour before it. A
    return needs the close exactly one hour earlier. A correlation is null for fewer than three hours
    or if one side does not vary.
    """
    an_hour = F.expr("INTERVAL 1 HOUR")
    closes = bars.filter(F.col("close") > 0).select("symbol", "ts", F.log("close").alias("x"))
    before = closes.select("symbol", (F.col("ts") + an_hour).alias("ts"), F.col("x").alias("_x"))
    moves = closes.join(before, ["symbol", "ts"]).select("symbol", "ts", (F.col("x") - F.col("_x")).alias("a"))
    shifted = F.explode(F.array(F.struct(F.lit(0).alias("lag"), F.col("ts")), F.struct(F.lit(1).alias("lag"), (F.col("ts") + an_hour).alias("ts"))))
    others = moves.select(F.col("symbol").alias("other"), F.col("a").alias("b"), shifted.alias("_s")).select("other", "b", "_s.*")
    # Equal hours are compared once for both orders of a pair, which so get the same number.
    pairs = moves.join(others, "ts").filter((F.col("symbol") < F.col("other")) | ((F.col("lag") == 1) & (F.col("symbol") != F.col("other"))))

    def varies(c: str) -> Column:
        # Logarithms of one constant growth differ in their last digits.
        return F.max(c) - F.min(c) > 1e-12

    r = F.when((F.count(F.lit(1)) >= 3) & varies("a") & varies("b"), F.corr("a", "b"))
    found = pairs.groupBy("symbol", "other", "lag").agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    both = F.explode(F.array(F.struct("symbol", "other"), F.struct(F.col("other").alias("symbol"), F.col("symbol").alias("other"))))
    same = found.filter("lag = 0").select(both.alias("_p"), F.col("n").alias("hours"), F.col("r").alias("same_hour")).select("_p.*", "hours", "same_hour")
    lead = found.filter("lag = 1").select("symbol", "other", F.col("n").alias("lead_hours"), F.col("r").alias("lead"))
    return same.join(lead, ["symbol", "other"], "left").select(
        "symbol", "other", "hours", "same_hour", F.coalesce("lead_hours", F.lit(0)).alias("lead_hours"), "lead")


def symlog_features(features: DataFrame, lin_exceptions: Sequence[str] = (), log_exceptions: Sequence[str] = (),
                    flags: Sequence[str] = FLAG_INDICATORS, names: Sequence[str] | None = None) -> DataFrame:
    """``{feature}-lin`` and ``{feature}-log`` (sign(x) ln(1+|x|)) copies; flag indicators get no log copy.

    Packed features get twice as many ``values``, called ``names`` (by default :func:`places`); copies left out are null there."""
    if "values" in features.columns:
        return _packed_symlog(features, lin_exceptions, log_exceptions, flags, names or places())
    series = F.substring_index(F.substring_index("feature", "-", 2), "-", -1)
    no_log = series.isin(list(flags)) if flags else F.lit(False)
    if log_exceptions:
        no_log = no_log | F.col("feature").isin(list(log_exceptions))
    no_lin = F.col("feature").isin(list(lin_exceptions)) if lin_exceptions else F.lit(False)
    copies = F.array(F.when(~no_lin, F.struct(F.concat(F.col("feature"), F.lit("-lin")).alias("f"),
                                              F.col("value").alias("v"))),
                     F.when(~no_log, F.struct(F.concat(F.col("feature"), F.lit("-log")).alias("f"),
                                              symlog("value").alias("v"))))
    out = features.select("symbol", "ts", F.explode(F.filter(copies, lambda x: x.isNotNull())).alias("_c"))
    return out.select("symbol", "ts", F.col("_c.f").alias("feature"), F.col("_c.v").cast("double").alias("value"))


def _packed_symlog(features: DataFrame, lin_exceptions: Sequence[str], log_exceptions: Sequence[str], flags: Sequence[str],
                   names: Sequence[str]) -> DataFrame:
    half = len(names) // 2
    bare = F.array(*[F.lit(n.rsplit("-", 1)[0]) for n in names[:half]])

    def kept(copy: Column, exceptions: Sequence[str]) -> Column:
        if not exceptions:
            return copy
        return F.zip_with(copy, bare, lambda v, n: F.when(~F.concat_ws("-", "symbol", "series", n).isin(list(exceptions)), v))

    nothing = F.array_repeat(F.lit(None).cast("double"), half)
    logs = kept(F.transform("values", symlog), log_exceptions)
    if flags:
        logs = F.when(F.col("series").isin(list(flags)), nothing).otherwise(logs)
    return features.withColumn("values", F.concat(kept(F.col("values"), lin_exceptions), logs))


def unpacked(features: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
             flags: Sequence[str] = FLAG_INDICATORS) -> DataFrame:
    """``symbol, ts, feature`` and the entries of the array ``columns``, one row per feature, of packed signed-log features."""
    names = list(names or places())
    d = features.select("symbol", "ts", "series", F.posexplode(F.arrays_zip(*columns)).alias("_at", "_x"))
    if flags:
        d = d.filter((F.col("_at") < len(names) // 2) | ~F.col("series").isin(list(flags)))
    name = F.concat_ws("-", "symbol", "series", F.array(*[F.lit(n) for n in names])[F.col("_at")])
    return d.select("symbol", "ts", name.alias("feature"), *[F.col(f"_x.{c}").alias(c) for c in columns])


def exact_quantile(df: DataFrame, by: Sequence[str], x: Column, q: float, accuracy: int = 10000) -> DataFrame:
    """Per group: the exact ``q`` quantile of ``x`` (linear between the order statistics
    at position ``q (N-1)``, 0-based) and ``n``, without holding a group's values in one task.

    A sketch with rank error ``1/accuracy`` brackets the two order statistics; a second
    pass counts the values below and tied at the bracket ends and gathers only the values
    strictly inside the bracket (a ``~8/accuracy`` share of the group). The order
    statistics are then picked by index from those counts and values. Groups smaller
    than ``accuracy`` rows are gathered whole.
    """
    by = list(by)
    d = df.select(*by, x.cast("double").alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    delta = 3.0 / accuracy
    probs = [max(0.0, q - delta), min(1.0, q + delta)]
    br = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", probs, accuracy).alias("_b"),
                            F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    lo = F.when(F.lit(probs[0]) == 0.0, F.col("_mn")).otherwise(F.col("_b")[0])
    hi = F.when(F.lit(probs[1]) == 1.0, F.col("_mx")).otherwise(F.col("_b")[1])
    br = br.select(*by, "n", lo.alias("_lo"), hi.alias("_hi"))
    j = d.join(br, by)
    xs = F.col("_x")
    # Below ``accuracy`` rows the rank conventions of sketch and interpolation can differ
    # by a whole row, so small groups keep all their values (at most ``accuracy`` of them).
    small = F.col("n") < accuracy
    inner = F.sort_array(F.collect_list(F.when(small | ((xs > F.col("_lo")) & (xs < F.col("_hi"))), xs)))
    agg = j.groupBy(*by, "n", "_lo", "_hi").agg(
        F.count_if(~small & (xs < F.col("_lo"))).alias("_below"),
        F.count_if(~small & (xs == F.col("_lo"))).alias("_at_lo"), inner.alias("_in"))
    posn = F.lit(q) * (F.col("n") - 1)
    k = F.floor(posn).cast("long")
    frac = posn - k

    def stat(i: Column) -> Column:
        r = i - F.col("_below")
        nin = F.size("_in").cast("long")
        return F.when(r < F.col("_at_lo"), F.col("_lo")) \
            .when(r < F.col("_at_lo") + nin, F.element_at("_in", (r - F.col("_at_lo") + 1).cast("int"))) \
            .otherwise(F.col("_hi"))

    k1 = F.least(k + 1, F.col("n") - 1)
    val = stat(k) + frac * (stat(k1) - stat(k))
    return agg.select(*by, val.alias("quantile"), "n")


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Absolute values of equally long arrays, a row each; -1 where there is none."""
    x = np.abs(values.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(-1, width)
    return np.where(np.isnan(x), -1.0, x)


def packed_quantile(df: DataFrame, by: Sequence[str], values: str, q: float, names: Sequence[str]) -> DataFrame:
    """Per group and entry of the arrays ``values``: the exact ``q`` quantile of the absolute values, as in
    :func:`exact_quantile`, and ``n``; ``place`` is the entry's name. Entries without any value are left out.

    Only the largest values decide about a high quantile. Every batch of rows hands on as many of them
    as the whole group has at or above its quantile, so a group's other values never meet in one task.
    """
    by, names, width = list(by), list(names), len(names)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    most = F.col("_n") - F.floor(q * (F.col("_n") - 1)) + 1
    d = df.select(*by, values).join(F.broadcast(sizes.select(*by, most.cast("int").alias("_most"))), by)
    keys = ", ".join(f"`{c}` {t}" for c, t in d.select(*by).dtypes)

    def largest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, most = _matrix(batch.column(values), width), batch.column("_most").to_numpy()
            groups = batch.select(by).to_pandas().groupby(by, sort=False).indices.values()
            tops, counts = [], []
            for rows in groups:
                part, spare = x[rows], max(0, len(rows) - most[rows[0]])
                counts.append((part >= 0).sum(axis=0))
                tops.append((np.partition(part, spare, axis=0)[spare:] if spare else part).reshape(-1))
            first = batch.select(by).take(pa.array([rows[0] for rows in groups], pa.int64()))
            yield pa.RecordBatch.from_arrays([*first.columns, pa.array(counts, pa.list_(pa.int64())), pa.array(tops, pa.list_(pa.float64()))],
                                             [*by, "counts", "top"])

    def quantiles(pdf: pd.DataFrame) -> pd.DataFrame:
        n = np.sum(np.stack(pdf["counts"].to_numpy()), axis=0)
        top = np.sort(np.concatenate(pdf["top"].to_numpy()).reshape(-1, width), axis=0)
        place = np.flatnonzero(n)
        n = n[place]
        at = np.floor(q * (n - 1)).astype(int)
        low, high = (top[len(top) - n + np.minimum(k, n - 1), place] for k in (at, at + 1))
        with np.errstate(invalid="ignore"):
            found = low + (q * (n - 1) - at) * (high - low)
        return pd.DataFrame({**{c: [pdf[c].iloc[0]] * len(place) for c in by}, "place": [names[i] for i in place], "quantile": found, "n": n})

    tops = d.mapInArrow(largest, f"{keys}, counts array<bigint>, top array<double>")
    return tops.groupBy(*by).applyInPandas(quantiles, f"{keys}, place string, quantile double, n bigint")


def fit_abs_quantile(df: DataFrame, by: Sequence[str], value: str, q: float, exact: bool = True,
                     accuracy: int = 10000, names: Sequence[str] | None = None) -> DataFrame:
    """Per group: the ``q`` quantile of ``|value|`` over non-null rows (0 becomes 1) and ``n``.

    ``exact`` interpolates between order statistics (:func:`exact_quantile`); otherwise a
    fixed-size sketch with rank error ``1/accuracy`` is used. If ``value`` holds arrays, ``names``
    tells what their entries are called, and each has a row of its own with its name as ``place``.
    """
    if names and not exact:
        entries = df.select(*by, F.posexplode(value).alias("_at", "_x"))
        g = fit_abs_quantile(entries, [*by, "_at"], "_x", q, exact, accuracy)
        return g.select(*by, F.array(*[F.lit(n) for n in names])[F.col("_at")].alias("place"), "scale", "n")
    a = F.abs(F.col(value))
    if names:
        g = packed_quantile(df, by, value, q, names).withColumnRenamed("quantile", "_q")
        by = [*by, "place"]
    elif exact:
        g = exact_quantile(df, by, a, q, accuracy).withColumnRenamed("quantile", "_q")
    else:
        g = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(F.percentile_approx(a, q, accuracy).alias("_q"),
                                                                  F.count(value).alias("n"))
    return g.select(*by, F.when(F.col("_q") == 0, F.lit(1.0)).otherwise(F.col("_q")).cast("double").alias("scale"), "n")


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null stays null (``greatest``/``least`` would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def apply_scale(df: DataFrame, scales: DataFrame, by: Sequence[str], value: str, limit: float,
                out: str = "value_scaled", names: Sequence[str] | None = None) -> DataFrame:
    """Divide by the fitted scale and clip to ``±limit``. Scales are one row per group, or, if ``value`` holds
    arrays with entries called ``names``, one per group and ``place``."""
    if names:
        held = scales.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("place", "scale"))).alias("_s"))
        held = held.select(*by, F.array(*[F.try_element_at("_s", F.lit(n)) for n in names]).alias("scale"))
        j = df.join(F.broadcast(held), list(by), "left")
        j = j.withColumn("scale", F.coalesce("scale", F.array_repeat(F.lit(None).cast("double"), len(names))))
        return j.withColumn(out, F.zip_with(value, "scale", lambda v, s: clip(F.try_divide(v, s), -limit, limit)))
    j = df.join(scales.select(*by, "scale"), list(by), "left")
    return j.withColumn(out, clip(F.try_divide(F.col(value), F.col("scale")), -limit, limit))


def forward_target(eh: DataFrame, base: str = "mid", start: dt.datetime | None = None) -> DataFrame:
    """``y = base`` at the next grid hour minus ``base`` now; rows before ``start`` or
    with a null ``y`` dropped. The grid is hourly, so the next row is ``ts + 1 hour``:
    an equi-join instead of an ordered window."""
    now = eh.select("symbol", "ts", F.col(base).alias("_b0"))
    nxt = eh.select("symbol", (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("ts"), F.col(base).alias("_b1"))
    y = now.join(nxt, ["symbol", "ts"]).select("symbol", "ts", (F.col("_b1") - F.col("_b0")).alias("y"))
    y = y.filter(F.col("y").isNotNull())
    if start is not None:
        y = y.filter(F.col("ts") >= F.lit(start))
    return y


def target_scale(target: DataFrame, q: float = 0.995, limit: float = 1.1) -> DataFrame:
    """Per symbol, divide ``y`` by the ``q`` quantile of ``|y|`` and clip to ``±limit``."""
    sc = exact_quantile(target, ["symbol"], F.abs(F.col("y")), q).select("symbol", F.col("quantile").alias("scale"))
    j = target.join(sc, "symbol", "left")
    return j.select("symbol", "ts", "y", "scale",
                    clip(F.try_divide(F.col("y"), F.col("scale")), -limit, limit).alias("y_scaled"))


def _starts(ts: str) -> Column:
    return F.dayofmonth(ts) == 1


def _ends(ts: str) -> Column:
    return F.to_date(ts) == F.last_day(ts)


#: Calendar columns by name, from the name of a time column. Boundary flags hold all day; weekday 0 is Monday.
CALENDAR: dict[str, Callable[[str], Column]] = {
    "month_start": lambda ts: _starts(ts).cast("int"),
    "month_end": lambda ts: _ends(ts).cast("int"),
    "quarter_start": lambda ts: (_starts(ts) & F.month(ts).isin(1, 4, 7, 10)).cast("int"),
    "quarter_end": lambda ts: (_ends(ts) & F.month(ts).isin(3, 6, 9, 12)).cast("int"),
    "weekday": F.weekday,
    "hour": F.hour,
}


def calendar_features(eh: DataFrame, names: Sequence[str] = tuple(CALENDAR)) -> DataFrame:
    """The :data:`CALENDAR` columns called ``names``, by default all of them, for each row."""
    return eh.select("symbol", "ts", *[CALENDAR[n]("ts").alias(n) for n in names])


def category_encoding(eh: DataFrame, max_emb: int = 30) -> DataFrame:
    """Weekday and hour codes in order of first appearance, with embedding sizes."""
    times = eh.select("ts").distinct()
    vals = times.select(F.explode(F.array(
        F.struct(F.lit("weekday").alias("kind"), F.weekday("ts").alias("value"), F.col("ts").alias("t")),
        F.struct(F.lit("hour").alias("kind"), F.hour("ts").alias("value"), F.col("ts").alias("t")))).alias("_v"))
    first = vals.groupBy("_v.kind", "_v.value").agg(F.min("_v.t").alias("_first"))
    from pyspark.sql import Window
    w = Window.partitionBy("kind").orderBy("_first", "value")
    out = first.withColumn("code", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("kind")).cast("int"))
    emb = F.least(F.lit(max_emb), F.bround(F.col("k") / 2.0, 0).cast("int"))
    return out.select("kind", F.col("value").cast("int").alias("value"), "code", "k", emb.cast("int").alias("emb_size"))


def chronological_split(eh: DataFrame, tts: float = 0.8) -> DataFrame:
    """First ``floor(N * tts)`` rows of each symbol train, the rest test."""
    d = ordered(eh.select("symbol", "ts"))
    cut = F.floor(F.col("n_rows") * F.lit(tts))
    return d.select("symbol", "ts", F.when(F.col("pos") < cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def fiscal_label(year: Column, month: Column) -> Column:
    """July fiscal year label: 2015-01 gives '2014Q3'."""
    fy = F.when(month < 7, year - 1).otherwise(year)
    q = F.floor(F.pmod(month - 7, F.lit(12)) / 3) + 1
    return F.concat(fy.cast("string"), F.lit("Q"), q.cast("string"))


def walk_forward_folds(df: DataFrame, start_year: int = 2012, start_month: int = 1, folds: int = 16,
                       train_months: int = 36, test_months: int = 3, step_months: int = 3) -> DataFrame:
    """Assign rows to walk-forward folds; each row lists every fold containing it.

    Fold i trains on ``train_months`` from the start plus ``i*step_months`` and tests on the
    next ``test_months``. Candidate folds come from month arithmetic, so no join is needed.
    """
    m = (F.year("ts") - start_year) * 12 + (F.month("ts") - start_month)
    span = train_months + test_months
    lo = F.greatest(F.lit(0), F.ceil((m - span + 1) / step_months))
    hi = F.least(F.lit(folds - 1), F.floor(m / step_months))
    d = df.select("symbol", "ts", m.alias("_m"), lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    d = d.select("symbol", "ts", "_m", F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    test_start = F.col("_i") * step_months + train_months
    role = F.when(F.col("_m") >= test_start, F.lit("test")).otherwise(F.lit("train"))
    tm = test_start + (start_month - 1)
    year = F.lit(start_year) + F.floor(tm / 12)
    month = F.pmod(tm, F.lit(12)) + 1
    return d.select("symbol", "ts", fiscal_label(year, month).alias("fold"), role.alias("role"))
