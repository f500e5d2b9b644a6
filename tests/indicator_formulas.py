"""Small single-series pandas versions of the indicator formulas, used as test oracles."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _fill(s: pd.Series, k: float) -> pd.Series:
    v = s.to_numpy(dtype=float)
    return pd.Series(np.where(np.isfinite(v), v, k), index=s.index)


def _ema(s: pd.Series, n: float) -> pd.Series:
    return s.ewm(span=n, adjust=True, ignore_na=False).mean()


def _com(s: pd.Series, k: float) -> pd.Series:
    return s.ewm(com=k, adjust=True, ignore_na=False).mean()


def _db(s: pd.Series) -> pd.Series:
    return s.bfill().diff()


def _div(a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        r = a / b
    return r.where(np.isfinite(r))


def price_set(h: pd.Series, l: pd.Series, c: pd.Series) -> dict[str, pd.Series]:
    h, l, c = (x.reset_index(drop=True).astype(float) for x in (h, l, c))
    n = len(c)
    o: dict[str, pd.Series] = {}
    dc = c.diff()
    o["momentum_rsi"] = _fill(100 * _div(_ema(dc.clip(lower=0), 14), _ema(dc.clip(lower=0), 14) + _ema((-dc).clip(lower=0), 14)), 50)
    m1 = _com(_com(dc, 25), 13)
    m2 = _com(_com(dc.abs(), 25), 13)
    o["momentum_tsi"] = _fill(100 * _div(m1, m2), 0)
    pc = c.shift(1)
    tr = pd.concat([h, pc], axis=1).max(axis=1, skipna=False) - pd.concat([l, pc], axis=1).min(axis=1, skipna=False)
    bp = c - pd.concat([l, pc], axis=1).min(axis=1, skipna=False)
    a = {k: _div(bp.rolling(k).sum(), tr.rolling(k).sum()) for k in (7, 14, 28)}
    o["momentum_uo"] = _fill(100 * (4 * a[7] + 2 * a[14] + a[28]) / 7, 50)
    ll, hh = l.rolling(14).min(), h.rolling(14).max()
    st = _fill(100 * _div(c - ll, hh - ll), 50)
    o["momentum_stoch"] = st
    o["momentum_stoch_signal"] = _fill(st.rolling(3).mean(), 50)
    o["momentum_wr"] = _fill(-100 * _div(hh - c, hh - ll), -50)
    mp = (h + l) / 2
    o["momentum_ao"] = _fill(mp.rolling(5).mean() - mp.rolling(34).mean(), 0)
    tra = tr.copy()
    tra.iloc[0] = h.iloc[0] - l.iloc[0]
    atr = np.zeros(n)
    if n:
        atr[0] = tra.iloc[1:].mean() if n > 1 else np.nan
        for i in range(1, n):
            atr[i] = (atr[i - 1] * 13 + tra.iloc[i]) / 14
    o["volatility_atr"] = _fill(pd.Series(atr), 0)
    m, sd = c.rolling(20).mean(), c.rolling(20).std()
    o["volatility_bbm"] = _db(m)
    o["volatility_bbh"] = _db(m + 2 * sd)
    o["volatility_bbl"] = _db(m - 2 * sd)
    o["volatility_bbhi"] = (c > m + 2 * sd).astype(float)
    o["volatility_bbli"] = (c < m - 2 * sd).astype(float)
    tp = (h + l + c) / 3
    o["volatility_kcc"] = _db(tp.rolling(10).mean())
    o["volatility_kch"] = _db(((4 * h - 2 * l + c) / 3).rolling(10).mean())
    o["volatility_kcl"] = _db(((-2 * h + 4 * l + c) / 3).rolling(10).mean())
    o["volatility_kchi"] = (c > (4 * h - 2 * l + c) / 3).astype(float)
    o["volatility_kcli"] = (c < (-2 * h + 4 * l + c) / 3).astype(float)
    mx, mn = c.rolling(20).max(), c.rolling(20).min()
    o["volatility_dch"] = _db(mx)
    o["volatility_dcl"] = _db(mn)
    o["volatility_dchi"] = (c >= mx).astype(float)
    o["volatility_dchl"] = (c <= mn).astype(float)
    macd = _ema(c, 12) - _ema(c, 26)
    sig = _ema(macd, 9)
    o["trend_macd"] = _fill(macd, 0)
    o["trend_macd_signal"] = _fill(sig, 0)
    o["trend_macd_diff"] = _fill(macd - sig, 0)
    o["trend_ema_fast"] = _ema(c, 12).diff()
    o["trend_ema_slow"] = _ema(c, 26).diff()
    adx, dip_out, din_out = _adx(h, l, c, 14)
    o["trend_adx"], o["trend_adx_pos"], o["trend_adx_neg"] = adx, dip_out, din_out
    trv = tr.copy()
    trv.iloc[0] = h.iloc[0] - l.iloc[0]
    vp = _fill(_div((h - l.shift(1)).abs().rolling(14).sum(), trv.rolling(14).sum()), 1)
    vn = _fill(_div((l - h.shift(1)).abs().rolling(14).sum(), trv.rolling(14).sum()), 1)
    o["trend_vortex_ind_pos"], o["trend_vortex_ind_neg"], o["trend_vortex_diff"] = vp, vn, (vp - vn).abs()
    e3 = _ema(_ema(_ema(c, 15), 15), 15)
    o["trend_trix"] = _fill(100 * _div(e3.diff(), e3.shift(1)), 0)
    e = _ema(h - l, 9)
    o["trend_mass_index"] = _fill(_div(e, _ema(e, 9)).rolling(25).sum(), 25)
    o["trend_cci"] = _fill(_div(tp - tp.rolling(20).mean(), 0.015 * tp.rolling(20).std()), 0)
    o["trend_dpo"] = _fill(c.shift(11) - c.rolling(20).mean(), 0)
    roc = {r: _div(c - c.shift(r), c.shift(r)) for r in (10, 15, 20, 30)}
    kst = 100 * (roc[10].rolling(10).mean() + 2 * roc[15].rolling(10).mean() + 3 * roc[20].rolling(10).mean()
                 + 4 * roc[30].rolling(15).mean())
    o["trend_kst"] = _fill(kst, 0)
    o["trend_kst_sig"] = _fill(kst.rolling(9).mean(), 0)
    kf = _fill(kst, 0)
    o["trend_kst_diff"] = _fill(kf - kf.rolling(9).mean(), 0)
    conv = 0.5 * (h.rolling(9).max() + l.rolling(9).min())
    base = 0.5 * (h.rolling(26).max() + l.rolling(26).min())
    spa = 0.5 * (conv + base)
    spb = 0.5 * (h.rolling(52).max() + l.rolling(52).min())
    o["trend_ichimoku_a"], o["trend_ichimoku_b"] = _db(spa), _db(spb)
    o["trend_visual_ichimoku_a"], o["trend_visual_ichimoku_b"] = _db(spa.shift(26)), _db(spb.shift(26))
    up, dn = pd.Series(np.nan, index=c.index), pd.Series(np.nan, index=c.index)
    if n >= 25:
        windows = np.lib.stride_tricks.sliding_window_view(c.to_numpy(dtype=float), 25)
        up.iloc[24:] = 4.0 * (windows.argmax(axis=1) + 1)
        dn.iloc[24:] = 4.0 * (windows.argmin(axis=1) + 1)
    o["trend_aroon_up"], o["trend_aroon_down"] = _fill(up, 0), _fill(dn, 0)
    o["trend_aroon_ind"] = _fill(up, 0) - _fill(dn, 0)
    o["others_dr"] = _fill(100 * (_div(c, pc) - 1), 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        lc = np.log(c.where(c > 0))
    o["others_dlr"] = _fill(100 * lc.diff(), 0)
    return o


def _adx(h, l, c, n):
    N = len(c)
    pc = c.shift(1)
    tr = (pd.concat([h, pc], axis=1).max(axis=1, skipna=False)
          - pd.concat([l, pc], axis=1).min(axis=1, skipna=False)).to_numpy()
    up = (h - h.shift(1)).to_numpy()
    dn = (l.shift(1) - l).to_numpy()
    with np.errstate(invalid="ignore"):
        pdm = np.where((up > dn) & (up > 0), up, 0.0)
        ndm = np.where((dn > up) & (dn > 0), dn, 0.0)
    S = {k: np.full(N, np.nan) for k in ("tr", "p", "m")}
    for k, x in (("tr", tr), ("p", pdm), ("m", ndm)):
        if N > n:
            S[k][n] = np.sum(x[1:n + 1])
            for t in range(n + 1, N):
                S[k][t] = S[k][t - 1] * (1 - 1 / n) + x[t]
    with np.errstate(divide="ignore", invalid="ignore"):
        dip = 100 * S["p"] / S["tr"]
        din = 100 * S["m"] / S["tr"]
        dx = 100 * np.abs(dip - din) / (dip + din)
    dx[~np.isfinite(dx)] = np.nan
    adx = np.zeros(N)
    if N >= 2 * n:
        adx[2 * n - 1] = np.mean(dx[n:2 * n])
        for t in range(2 * n, N):
            adx[t] = (adx[t - 1] * (n - 1) + dx[t]) / n
    pos = np.zeros(N)
    neg = np.zeros(N)
    pos[n + 1:] = dip[n + 1:]
    neg[n + 1:] = din[n + 1:]
    return (_fill(pd.Series(adx), 20), _fill(pd.Series(pos), 20), _fill(pd.Series(neg), 20))


def volume_set(h, l, c, v) -> dict[str, pd.Series]:
    h, l, c, v = (x.reset_index(drop=True).astype(float) for x in (h, l, c, v))
    o = {}
    dc = c.diff()
    clv = _div((c - l) - (h - c), h - l)
    clv[h == l] = 0.0
    a = clv * v
    o["volume_adi"] = _fill(a + a.shift(1), 0)
    obv = _fill(np.sign(dc) * v, 0)
    o["volume_obv"] = obv
    o["volume_obvm"] = _fill(obv.rolling(10).mean(), 0)
    o["volume_cmf"] = _fill(_div((clv * v).rolling(20).sum(), v.rolling(20).sum()), 0)
    o["volume_fi"] = _fill((c - c.shift(2)) * (v - v.shift(2)), 0)
    o["volume_eom"] = _fill(_div((h.diff() + l.diff()) * (h - l), 2 * v).rolling(20).mean(), 0)
    vv = _div(v * dc, c.shift(1))
    o["volume_vpt"] = _fill(vv + vv.shift(1), 0)
    tpv = (h + l + c) / 3 * v
    pf = pd.Series(np.where(dc > 0, tpv, 0.0))
    nf = pd.Series(np.where(dc < 0, tpv, 0.0))
    pf[dc.isna()] = 0.0
    nf[dc.isna()] = 0.0
    p, nn = pf.rolling(14).sum(), nf.rolling(14).sum()
    o["momentum_mfi"] = _fill(100 * _div(p, p + nn), 50)
    nvi = np.zeros(len(c))
    for i in range(len(c)):
        if i == 0:
            nvi[i] = 1000.0
            continue
        f = c.iloc[i] / c.iloc[i - 1] if v.iloc[i] < v.iloc[i - 1] else np.nan
        nvi[i] = nvi[i - 1] * f if np.isfinite(f) and f != 0 else nvi[i - 1]
    o["volume_nvi"] = _fill(pd.Series(nvi), 1000)
    return o
