"""The 58 technical indicators, for every symbol at once.

Indicators are built from three kinds of column work on one symbol-ordered
series (rows numbered by :func:`pipwise.functions.sequence.ordered`):

* lags and bounded frames (SMA, SUM, MIN, MAX, SD over the last n rows), all in
  one halo-block window pass so a symbol's history is split over many tasks;
* linear recurrences (adjusted EMA, Wilder smoothing, the ATR and ADX
  averages, running products), evaluated by :func:`linear_scan`; recurrences
  that do not depend on each other share one pass;
* per-row arithmetic, with every division a ``try_divide`` and the ``->k``
  fills turning null, NaN and infinities into ``k``.

The formulas keep the library's historic (not textbook) definitions: RSI with
a span EMA, TSI smoothing by centre of mass, non-cumulative ADI/OBV/VPT, band
and channel *changes* rather than levels, an ATR seeded with the mean true
range of the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.functions.exprs import div, fill, flag
from pipwise.functions.sequence import carry_last, linear_scan, ordered, rolled, windowed

# Registry of indicator names, in the library's canonical order (58 entries).
REGISTRY = [
    "momentum_rsi", "momentum_mfi", "momentum_tsi", "momentum_uo", "momentum_stoch",
    "momentum_stoch_signal", "momentum_wr", "momentum_ao",
    "volume_adi", "volume_obv", "volume_obvm", "volume_cmf", "volume_fi", "volume_eom",
    "volume_vpt", "volume_nvi",
    "volatility_atr", "volatility_bbm", "volatility_bbh", "volatility_bbl", "volatility_bbhi",
    "volatility_bbli", "volatility_kcc", "volatility_kch", "volatility_kcl", "volatility_kchi",
    "volatility_kcli", "volatility_dch", "volatility_dcl", "volatility_dchi", "volatility_dchl",
    "trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_ema_fast", "trend_ema_slow",
    "trend_adx", "trend_adx_pos", "trend_adx_neg", "trend_vortex_ind_pos", "trend_vortex_ind_neg",
    "trend_vortex_diff", "trend_trix", "trend_mass_index", "trend_cci", "trend_dpo", "trend_kst",
    "trend_kst_sig", "trend_kst_diff", "trend_ichimoku_a", "trend_ichimoku_b",
    "trend_visual_ichimoku_a", "trend_visual_ichimoku_b", "trend_aroon_up", "trend_aroon_down",
    "trend_aroon_ind", "others_dr", "others_dlr",
]
# Indicators that read volume: computed over daily vendor bars, which carry it.
VOLUME_INDICATORS = [n for n in REGISTRY if n.startswith("volume_")] + ["momentum_mfi"]
# The 'fx' set: everything that needs no volume (49 names).
FX_INDICATORS = [n for n in REGISTRY if n not in VOLUME_INDICATORS]

# Deepest look-back of any bounded frame chain (visual Ichimoku B: 52 + 26).
HALO = 128


def resolve(names: str | Iterable[str]) -> list[str]:
    """'all', 'fx' or a list of registry names; unknown names raise ValueError."""
    if isinstance(names, str):
        if names == "all":
            return list(REGISTRY)
        if names == "fx":
            return list(FX_INDICATORS)
        raise ValueError(f"unknown indicator selection {names!r}: use 'all', 'fx' or a list of names")
    out = list(names)
    unknown = [n for n in out if n not in REGISTRY]
    if unknown:
        raise ValueError(f"unknown indicator names: {unknown}")
    return out


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _full(agg, x: Column | str, w: Window, n: int) -> Column:
    """``agg`` over the last ``n`` rows, null until all ``n`` rows hold values."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(F.count(c).over(_frame(w, n)) == n, agg(c).over(_frame(w, n)))


def sma(x, w, n):
    return _full(F.avg, x, w, n)


def ssum(x, w, n):
    return _full(F.sum, x, w, n)


def lag(x: str, w: Window, k: int = 1) -> Column:
    return F.lag(F.col(x), k).over(w)


def backfill_diff(level: str, w: Window, warmup: int) -> Column:
    """Db(x): backfill the level, then difference. Row 0 is null, warm-up rows are 0,
    and a series too short to ever fill its window stays null."""
    return F.when(F.col("pos") == 0, F.lit(None)) \
        .when(F.col("n_rows") < warmup, F.lit(None)) \
        .otherwise(F.coalesce(F.col(level) - lag(level, w), F.lit(0.0))).cast("double")


def span_factor(n: float) -> float:
    """Decay of an EMA with span n."""
    return 1.0 - 2.0 / (n + 1.0)


def com_factor(k: float) -> float:
    """Decay of an EMA with centre of mass k."""
    return 1.0 - 1.0 / (1.0 + k)


def ema_specs(name: str, x: Column, a: float) -> list[tuple[str, Column, float]]:
    """Scan specs of an adjusted EMA: numerator and weight, null inputs ageing the weights."""
    return [(f"{name}__n", x, a), (f"{name}__d", F.when(x.isNotNull(), F.lit(1.0)), a)]


def ema_value(name: str) -> Column:
    return div(F.col(f"{name}__n"), F.col(f"{name}__d"))


def adjusted_ema(df: DataFrame, keys: Sequence[str], x: Column, span: float, out: str = "ema",
                 pos: str = "pos") -> DataFrame:
    """Adjusted EMA ``sum r^k x[-k] / sum r^k`` over non-null x, r = 1 - 2/(span+1)."""
    d = linear_scan(df, keys, ema_specs(out, x, span_factor(span)), pos)
    return hold_over_gaps(d.withColumn(out, ema_value(out)).drop(f"{out}__n", f"{out}__d"), keys, x, [out], pos)


def hold_over_gaps(df: DataFrame, keys: Sequence[str], x: Column, averages: Sequence[str], pos: str = "pos") -> DataFrame:
    """``averages`` of ``x`` where ``x`` is null: as on the last row that has one.

    A gap ages the sum and the weights alike, so the average stands still, but both fade to
    zero in a long one."""
    return carry_last(df, keys, [pos], F.floor(F.col(pos) / 4096), {a: F.when(x.isNotNull(), F.col(a)) for a in averages})


def _same(df: DataFrame) -> DataFrame:
    return df


def price_indicators(x: DataFrame, names: Iterable[str], keys: Sequence[str] = ("symbol",),
                     stage: Callable[[DataFrame], DataFrame] = _same, hours: DataFrame | None = None) -> DataFrame:
    """Wide frame ``keys, ts, <name>...`` of the requested non-volume indicators over
    null-free bars ``x`` (``high, low, close``), one row per input row.

    ``hours`` (``keys, ts``) tells where indicators are wanted, if not everywhere: rows before the
    first of them then only serve as history.

    ``stage`` is applied between passes; jobs pass a checkpoint there to cut lineage."""
    names = resolve(list(names))
    bad = [n for n in names if n in VOLUME_INDICATORS]
    if bad:
        raise ValueError(f"volume indicators need volume bars: {bad}")
    want = set(names)
    keys = list(keys)
    H, L, C = F.col("high"), F.col("low"), F.col("close")
    pos = F.col("pos")
    d = stage(ordered(x.select(*keys, "ts", "high", "low", "close"), keys))

    def has(*ns: str) -> bool:
        return any(n in want for n in ns)

    adx_names = ("trend_adx", "trend_adx_pos", "trend_adx_neg")
    n_adx = 14

    # Pass 1: lags and per-row inputs of the recurrences.
    def lags(w):
        return {"_pc": lag("close", w), "_ph": lag("high", w), "_pl": lag("low", w)}

    def inputs(w):
        pc = F.col("_pc")
        out = {"_dc": F.when(pos > 0, C - pc)}
        out["_tr"] = F.when(pos > 0, F.greatest(H, pc) - F.least(L, pc))
        out["_tr_atr"] = F.coalesce(F.when(pos > 0, F.greatest(H, pc) - F.least(L, pc)), H - L)
        up, dn = H - F.col("_ph"), F.col("_pl") - L
        out["_pdm"] = F.when(pos > 0, F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0)))
        out["_ndm"] = F.when(pos > 0, F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0)))
        return out

    def seeds(w):
        f = _frame(w, n_adx)
        return {"_s_pdm": F.sum("_pdm").over(f), "_s_ndm": F.sum("_ndm").over(f), "_s_tr": F.sum("_tr").over(f)}

    steps = [lags, inputs]
    if has(*adx_names):
        steps.append(seeds)
    d = windowed(d, keys, steps, halo=32)

    # Level 1 recurrences.
    specs: list[tuple[str, Column, float]] = []
    if has("trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_ema_fast"):
        specs += ema_specs("_e12", C, span_factor(12))
    if has("trend_macd", "trend_macd_signal", "trend_macd_diff", "trend_ema_slow"):
        specs += ema_specs("_e26", C, span_factor(26))
    if has("trend_trix"):
        specs += ema_specs("_t1", C, span_factor(15))
    if has("momentum_rsi"):
        dc = F.col("_dc")
        specs += ema_specs("_ru", F.when(dc.isNotNull(), F.greatest(dc, F.lit(0.0))), span_factor(14))
        specs += ema_specs("_rd", F.when(dc.isNotNull(), F.greatest(-dc, F.lit(0.0))), span_factor(14))
    if has("momentum_tsi"):
        specs += ema_specs("_m1", F.col("_dc"), com_factor(25))
        specs += ema_specs("_a1", F.abs(F.col("_dc")), com_factor(25))
    if has("trend_mass_index"):
        specs += ema_specs("_x1", H - L, span_factor(9))
    if has("volatility_atr"):
        seed = d.filter(pos >= 1).groupBy(*keys).agg(F.avg("_tr_atr").alias("_atr_seed"))
        d = d.join(seed, keys, "left")
        specs.append(("_atr", F.when(pos == 0, F.col("_atr_seed")).otherwise(F.col("_tr_atr") / 14.0), 13.0 / 14.0))
    if has(*adx_names):
        for src, s in (("_pdm", "_s_pdm"), ("_ndm", "_s_ndm"), ("_tr", "_s_tr")):
            b = F.when(pos < n_adx, F.lit(0.0)).when(pos == n_adx, F.col(s)).otherwise(F.col(src))
            specs.append((f"_S{src}", b, 1.0 - 1.0 / n_adx))
    if specs:
        d = stage(linear_scan(d, keys, specs))

    if has(*adx_names):
        dip = 100 * div(F.col("_S_pdm"), F.col("_S_tr"))
        din = 100 * div(F.col("_S_ndm"), F.col("_S_tr"))
        d = d.withColumns({"_dip": F.when(pos >= n_adx, dip), "_din": F.when(pos >= n_adx, din)})
        dx = 100 * div(F.abs(F.col("_dip") - F.col("_din")), F.col("_dip") + F.col("_din"))
        d = d.withColumn("_dx", F.when(pos >= n_adx, dx))
    if has("trend_adx"):
        d = windowed(d, keys, lambda w: {"_dx_mean": F.when(F.count("_dx").over(_frame(w, n_adx)) == n_adx,
                                                             F.avg("_dx").over(_frame(w, n_adx)))}, halo=n_adx)

    # Level 2 recurrences.
    specs = []
    if has("trend_macd", "trend_macd_signal", "trend_macd_diff"):
        d = d.withColumn("_macd", ema_value("_e12") - ema_value("_e26"))
        if has("trend_macd_signal", "trend_macd_diff"):
            specs += ema_specs("_sig", F.col("_macd"), span_factor(9))
    if has("momentum_tsi"):
        specs += ema_specs("_m2", ema_value("_m1"), com_factor(13))
        specs += ema_specs("_a2", ema_value("_a1"), com_factor(13))
    if has("trend_mass_index"):
        d = d.withColumn("_x1v", ema_value("_x1"))
        specs += ema_specs("_x2", F.col("_x1v"), span_factor(9))
    if has("trend_trix"):
        specs += ema_specs("_t2", ema_value("_t1"), span_factor(15))
    if has("trend_adx"):
        start = 2 * n_adx - 1
        b = F.when(pos == start, F.col("_dx_mean")).when(pos > start, F.col("_dx") / n_adx)
        specs.append(("_adx", b, 1.0 - 1.0 / n_adx))
        specs.append(("_dx_nulls", F.when((pos >= n_adx) & F.col("_dx").isNull(), F.lit(1.0)), 1.0))
    if specs:
        d = stage(linear_scan(d, keys, specs))

    # Level 3 recurrences.
    if has("trend_trix"):
        d = linear_scan(d, keys, ema_specs("_t3", ema_value("_t2"), span_factor(15)))
        d = d.withColumn("_t3v", ema_value("_t3"))

    if hours is not None:
        wanted = hours.groupBy(*keys).agg(F.min("ts").alias("_from"))
        begins = d.join(F.broadcast(wanted), keys).filter("ts >= _from").groupBy(*keys).agg(F.min("pos").alias("_first"))
        d = d.join(F.broadcast(begins), keys).filter(pos >= F.col("_first") - 2 * HALO)

    # Frames over values of the rows themselves.
    tp = (H + L + C) / 3
    frames: dict[str, tuple[str, Column, int]] = {}

    def frame(out: str, kind: str, value: Column, n: int, *users: str) -> None:
        if has(*users):
            frames[out] = kind, value, n

    bands = ("volatility_bbm", "volatility_bbh", "volatility_bbl", "volatility_bbhi", "volatility_bbli")
    vortex = ("trend_vortex_ind_pos", "trend_vortex_ind_neg", "trend_vortex_diff")
    frame("_c20", "avg", C, 20, *bands, "trend_dpo")
    frame("_c20_sd", "sd", C, 20, *bands)
    frame("_kcc", "avg", tp, 10, "volatility_kcc")
    frame("_kch", "avg", (4 * H - 2 * L + C) / 3, 10, "volatility_kch")
    frame("_kcl", "avg", (-2 * H + 4 * L + C) / 3, 10, "volatility_kcl")
    frame("_dch", "max", C, 20, "volatility_dch", "volatility_dchi")
    frame("_dcl", "min", C, 20, "volatility_dcl", "volatility_dchl")
    for n, users in ((9, ("trend_ichimoku_a", "trend_visual_ichimoku_a")), (26, ("trend_ichimoku_a", "trend_visual_ichimoku_a")),
                     (52, ("trend_ichimoku_b", "trend_visual_ichimoku_b")), (14, ("momentum_stoch", "momentum_stoch_signal", "momentum_wr"))):
        frame(f"_hh{n}", "max", H, n, *users)
        frame(f"_ll{n}", "min", L, n, *users)
    for n in (7, 14, 28):
        frame(f"_bp{n}", "sum", F.when(pos > 0, C - F.least(L, F.col("_pc"))), n, "momentum_uo")
        frame(f"_tr{n}", "sum", F.col("_tr"), n, "momentum_uo")
    frame("_m5", "avg", (H + L) / 2, 5, "momentum_ao")
    frame("_m34", "avg", (H + L) / 2, 34, "momentum_ao")
    frame("_tp20", "avg", tp, 20, "trend_cci")
    frame("_tp20_sd", "sd", tp, 20, "trend_cci")
    frame("_vmp", "sum", F.abs(H - F.col("_pl")), 14, *vortex)
    frame("_vmm", "sum", F.abs(L - F.col("_ph")), 14, *vortex)
    frame("_vtr", "sum", F.coalesce(F.col("_tr"), H - L), 14, *vortex)
    if has("trend_mass_index"):
        frame("_mass", "sum", div(F.col("_x1v"), ema_value("_x2")), 25, "trend_mass_index")
    frame("_high_at", "first_max", C, 25, "trend_aroon_up", "trend_aroon_ind")
    frame("_low_at", "first_min", C, 25, "trend_aroon_down", "trend_aroon_ind")
    spent = ["_dc", "_tr_atr", "_atr_seed", *[f"{a}{b}" for a in ("", "_s", "_S") for b in ("_pdm", "_ndm")], "_s_tr", "_S_tr"]
    d = rolled(d.drop(*spent), keys, frames, halo=HALO)

    # What looks at other rows of those, one halo-block window pass.
    def levels(w):
        o: dict[str, Column] = {}
        if has(*bands):
            m, s = F.col("_c20"), F.col("_c20_sd")
            o["_bbm"], o["_bbh"], o["_bbl"] = m, m + 2 * s, m - 2 * s
        if has("trend_ichimoku_a", "trend_visual_ichimoku_a"):
            m9 = (F.col("_hh9") + F.col("_ll9")) / 2
            m26 = (F.col("_hh26") + F.col("_ll26")) / 2
            o["_ia"] = (m9 + m26) / 2
        if has("trend_ichimoku_b", "trend_visual_ichimoku_b"):
            o["_ib"] = (F.col("_hh52") + F.col("_ll52")) / 2
        if has("trend_kst", "trend_kst_sig", "trend_kst_diff"):
            def roc(r):
                return div(C - F.lag(C, r).over(w), F.lag(C, r).over(w))
            for r in (10, 15, 20, 30):
                o[f"_roc{r}"] = roc(r)
        if has("others_dlr"):
            o["_lnc"] = F.ln(C)
        return o

    def values(w):
        o: dict[str, Column] = {}
        if "momentum_rsi" in want:
            u, dd = ema_value("_ru"), ema_value("_rd")
            o["momentum_rsi"] = fill(100 * div(u, u + dd), 50)
        if "momentum_tsi" in want:
            o["momentum_tsi"] = fill(100 * div(ema_value("_m2"), ema_value("_a2")), 0)
        if "momentum_uo" in want:
            a = {k: div(F.col(f"_bp{k}"), F.col(f"_tr{k}")) for k in (7, 14, 28)}
            o["momentum_uo"] = fill(100 * (4 * a[7] + 2 * a[14] + a[28]) / 7, 50)
        if has("momentum_stoch", "momentum_stoch_signal"):
            o["_stoch"] = fill(100 * div(C - F.col("_ll14"), F.col("_hh14") - F.col("_ll14")), 50)
        if "momentum_wr" in want:
            o["momentum_wr"] = fill(-100 * div(F.col("_hh14") - C, F.col("_hh14") - F.col("_ll14")), -50)
        if "momentum_ao" in want:
            o["momentum_ao"] = fill(F.col("_m5") - F.col("_m34"), 0)
        if "volatility_atr" in want:
            o["volatility_atr"] = fill(F.col("_atr"), 0)
        for nm, lvl, warm in (("volatility_bbm", "_bbm", 20), ("volatility_bbh", "_bbh", 20),
                              ("volatility_bbl", "_bbl", 20), ("volatility_kcc", "_kcc", 10),
                              ("volatility_kch", "_kch", 10), ("volatility_kcl", "_kcl", 10),
                              ("volatility_dch", "_dch", 20), ("volatility_dcl", "_dcl", 20),
                              ("trend_ichimoku_a", "_ia", 26), ("trend_ichimoku_b", "_ib", 52)):
            if nm in want:
                o[nm] = backfill_diff(lvl, w, warm)
        if "volatility_bbhi" in want:
            o["volatility_bbhi"] = flag(C > F.col("_bbh"))
        if "volatility_bbli" in want:
            o["volatility_bbli"] = flag(C < F.col("_bbl"))
        if "volatility_kchi" in want:
            o["volatility_kchi"] = flag(C > (4 * H - 2 * L + C) / 3)
        if "volatility_kcli" in want:
            o["volatility_kcli"] = flag(C < (-2 * H + 4 * L + C) / 3)
        if "volatility_dchi" in want:
            o["volatility_dchi"] = flag(C >= F.col("_dch"))
        if "volatility_dchl" in want:
            o["volatility_dchl"] = flag(C <= F.col("_dcl"))
        if "trend_visual_ichimoku_a" in want:
            o["_via"] = lag("_ia", w, 26)
        if "trend_visual_ichimoku_b" in want:
            o["_vib"] = lag("_ib", w, 26)
        if has("trend_macd", "trend_macd_signal", "trend_macd_diff"):
            if "trend_macd" in want:
                o["trend_macd"] = fill(F.col("_macd"), 0)
            if "trend_macd_signal" in want:
                o["trend_macd_signal"] = fill(ema_value("_sig"), 0)
            if "trend_macd_diff" in want:
                o["trend_macd_diff"] = fill(F.col("_macd") - ema_value("_sig"), 0)
        if "trend_ema_fast" in want:
            o["_ef"] = ema_value("_e12")
        if "trend_ema_slow" in want:
            o["_es"] = ema_value("_e26")
        if "trend_adx" in want:
            adx = F.when(F.col("n_rows") < 2 * n_adx, F.lit(0.0)) \
                .when(pos < 2 * n_adx - 1, F.lit(0.0)) \
                .when(F.col("_dx_nulls") > 0, F.lit(None)) \
                .otherwise(F.col("_adx"))
            o["trend_adx"] = fill(adx, 20)
        if "trend_adx_pos" in want:
            o["trend_adx_pos"] = fill(F.when(pos <= n_adx, F.lit(0.0)).otherwise(F.col("_dip")), 20)
        if "trend_adx_neg" in want:
            o["trend_adx_neg"] = fill(F.when(pos <= n_adx, F.lit(0.0)).otherwise(F.col("_din")), 20)
        if "trend_trix" in want:
            o["trend_trix"] = fill(100 * div(F.col("_t3v") - lag("_t3v", w), lag("_t3v", w)), 0)
        if "trend_cci" in want:
            o["trend_cci"] = fill(div(tp - F.col("_tp20"), 0.015 * F.col("_tp20_sd")), 0)
        if "trend_dpo" in want:
            o["trend_dpo"] = fill(F.lag(C, 11).over(w) - F.col("_c20"), 0)
        if has("trend_kst", "trend_kst_sig", "trend_kst_diff"):
            o["_kst"] = 100 * (sma("_roc10", w, 10) + 2 * sma("_roc15", w, 10) + 3 * sma("_roc20", w, 10)
                               + 4 * sma("_roc30", w, 15))
        if has("trend_aroon_up", "trend_aroon_ind"):
            o["trend_aroon_up"] = fill(100 * F.col("_high_at") / 25, 0)
        if has("trend_aroon_down", "trend_aroon_ind"):
            o["trend_aroon_down"] = fill(100 * F.col("_low_at") / 25, 0)
        if "others_dr" in want:
            o["others_dr"] = fill(100 * (div(C, F.col("_pc")) - 1), 0)
        if "others_dlr" in want:
            o["others_dlr"] = fill(100 * (F.col("_lnc") - lag("_lnc", w)), 0)
        return o

    def finals(w):
        o: dict[str, Column] = {}
        if "momentum_stoch" in want:
            o["momentum_stoch"] = F.col("_stoch")
        if "momentum_stoch_signal" in want:
            o["momentum_stoch_signal"] = fill(sma("_stoch", w, 3), 50)
        if "trend_visual_ichimoku_a" in want:
            o["trend_visual_ichimoku_a"] = backfill_diff("_via", w, 52)
        if "trend_visual_ichimoku_b" in want:
            o["trend_visual_ichimoku_b"] = backfill_diff("_vib", w, 78)
        if "trend_ema_fast" in want:
            o["trend_ema_fast"] = F.when(pos > 0, F.col("_ef") - lag("_ef", w))
        if "trend_ema_slow" in want:
            o["trend_ema_slow"] = F.when(pos > 0, F.col("_es") - lag("_es", w))
        if has(*vortex):
            vp = fill(div(F.col("_vmp"), F.col("_vtr")), 1)
            vn = fill(div(F.col("_vmm"), F.col("_vtr")), 1)
            if "trend_vortex_ind_pos" in want:
                o["trend_vortex_ind_pos"] = vp
            if "trend_vortex_ind_neg" in want:
                o["trend_vortex_ind_neg"] = vn
            if "trend_vortex_diff" in want:
                o["trend_vortex_diff"] = F.abs(vp - vn)
        if "trend_mass_index" in want:
            o["trend_mass_index"] = fill(F.col("_mass"), 25)
        if "trend_kst" in want:
            o["trend_kst"] = fill(F.col("_kst"), 0)
        if "trend_kst_sig" in want:
            o["trend_kst_sig"] = fill(sma("_kst", w, 9), 0)
        if "trend_kst_diff" in want:
            o["_kstf"] = fill(F.col("_kst"), 0)
        if "trend_aroon_ind" in want:
            o["trend_aroon_ind"] = F.col("trend_aroon_up") - F.col("trend_aroon_down")
        return o

    def last(w):
        o: dict[str, Column] = {}
        if "trend_kst_diff" in want:
            o["trend_kst_diff"] = fill(F.col("_kstf") - sma("_kstf", w, 9), 0)
        return o

    d = windowed(d, keys, [levels, values, finals, last], halo=HALO)
    if hours is not None:
        d = d.filter(pos >= F.col("_first"))
    return d.select(*keys, "ts", *[F.col(n).cast("double").alias(n) for n in names])


def volume_indicators(vd: DataFrame, names: Iterable[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Wide frame ``keys, ts, <name>...`` of the requested volume indicators over bars
    with ``high, low, close, volume`` (volume may be null)."""
    names = resolve(list(names))
    bad = [n for n in names if n not in VOLUME_INDICATORS]
    if bad:
        raise ValueError(f"not volume indicators: {bad}")
    want = set(names)
    keys = list(keys)
    H, L, C, V = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    pos = F.col("pos")
    d = ordered(vd.select(*keys, "ts", "high", "low", "close", "volume"), keys)

    def lags(w):
        return {"_pc": lag("close", w), "_ph": lag("high", w), "_pl": lag("low", w), "_pv": lag("volume", w),
                "_pc2": lag("close", w, 2), "_pv2": lag("volume", w, 2)}

    def rows(w):
        dc = C - F.col("_pc")
        clv = F.when(H == L, F.lit(0.0)).otherwise(div((C - L) - (H - C), H - L))
        tpv = (H + L + C) / 3 * V
        return {"_dc": dc, "_clv": clv, "_a": clv * V,
                "_obv": fill(F.signum(dc) * V, 0),
                "_pf": F.when(pos == 0, F.lit(0.0)).when(dc > 0, tpv).otherwise(F.lit(0.0)),
                "_nf": F.when(pos == 0, F.lit(0.0)).when(dc < 0, tpv).otherwise(F.lit(0.0)),
                "_eom": div(((H - F.col("_ph")) + (L - F.col("_pl"))) * (H - L), 2 * V),
                "_v": div(V * dc, F.col("_pc")),
                "_f": F.when(V < F.col("_pv"), div(C, F.col("_pc")))}

    def values(w):
        o: dict[str, Column] = {}
        if "volume_adi" in want:
            o["volume_adi"] = fill(F.col("_a") + lag("_a", w), 0)
        if "volume_obv" in want:
            o["volume_obv"] = F.col("_obv")
        if "volume_obvm" in want:
            o["volume_obvm"] = fill(sma("_obv", w, 10), 0)
        if "volume_cmf" in want:
            o["volume_cmf"] = fill(div(ssum(F.col("_clv") * V, w, 20), ssum(V, w, 20)), 0)
        if "volume_fi" in want:
            o["volume_fi"] = fill((C - F.col("_pc2")) * (V - F.col("_pv2")), 0)
        if "volume_eom" in want:
            o["volume_eom"] = fill(sma("_eom", w, 20), 0)
        if "volume_vpt" in want:
            o["volume_vpt"] = fill(F.col("_v") + lag("_v", w), 0)
        if "momentum_mfi" in want:
            p, n = ssum("_pf", w, 14), ssum("_nf", w, 14)
            o["momentum_mfi"] = fill(100 * div(p, p + n), 50)
        return o

    d = windowed(d, keys, [lags, rows, values], halo=32)
    if "volume_nvi" in want:
        f = F.col("_f")
        ok = f.isNotNull() & ~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))) & (f != 0)
        d = linear_scan(d, keys, [("_lg", F.when(ok, F.log(F.abs(f))), 1.0),
                                  ("_ng", F.when(ok & (f < 0), F.lit(1.0)), 1.0)])
        sign = F.when(F.pmod(F.round(F.col("_ng")).cast("long"), F.lit(2)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
        d = d.withColumn("volume_nvi", fill(1000.0 * F.exp(F.col("_lg")) * sign, 1000))
    return d.select(*keys, "ts", *[F.col(n).cast("double").alias(n) for n in names])


def indicator_set(x: DataFrame, vd: DataFrame | None, names: str | Iterable[str] = "all",
                  keys: Sequence[str] = ("symbol",), stage: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Long ``keys, ts, indicator, value``: price indicators over ``x``, volume ones over ``vd``."""
    chosen = resolve(names)
    price = [n for n in chosen if n not in VOLUME_INDICATORS]
    vol = [n for n in chosen if n in VOLUME_INDICATORS]
    parts = []
    if price:
        wide = price_indicators(x, price, keys, stage)
        parts.append(wide.unpivot([*keys, "ts"], price, "indicator", "value"))
    if vol:
        if vd is None:
            raise ValueError("volume indicators need volume bars")
        wide = volume_indicators(vd, vol, keys)
        parts.append(wide.unpivot([*keys, "ts"], vol, "indicator", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class CustomIndicators:
    """Indicators of the user's own, computed together with the built-in ones.

    A function gets the columns ``high``, ``low`` and ``close`` and the window ``w`` of one
    series in time order, for use with ``lag`` and window functions; ``history`` is how many rows
    back it looks at most.
    """

    def __init__(self) -> None:
        self._own: dict[str, tuple[Callable[[Column, Column, Column, Window], Column], int]] = {}

    def register(self, name: str, function: Callable[[Column, Column, Column, Window], Column], history: int = 1) -> None:
        if name in self._own or name in resolve("all"):
            raise ValueError(f"indicator name already taken: {name}")
        self._own[name] = function, history

    def compute(self, x: DataFrame, names: Iterable[str], keys: Sequence[str] = ("symbol",), vd: DataFrame | None = None) -> DataFrame:
        """Long ``keys, ts, indicator, value`` of own and built-in ``names``; an unknown name is an error."""
        names = list(dict.fromkeys(names))
        own = [n for n in names if n in self._own]
        builtin = [n for n in names if n not in self._own]
        parts = [indicator_set(x, vd, builtin, keys)] if builtin else []
        if own:
            def values(w):
                return {f"_own_{i}": self._own[n][0](F.col("high"), F.col("low"), F.col("close"), w).cast("double") for i, n in enumerate(own)}

            d = windowed(ordered(x.select(*keys, "ts", "high", "low", "close"), keys), keys, values, halo=max(self._own[n][1] for n in own))
            # Names are values here, never column names, so any two different names can stand side by side.
            named = F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(f"_own_{i}").alias("value")) for i, n in enumerate(own)])
            parts.append(d.select(*keys, "ts", F.inline(named)))
        return reduce(DataFrame.unionByName, parts)
