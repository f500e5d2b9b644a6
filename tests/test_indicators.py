"""All 58 indicators against small pandas versions of their formulas, on series
with short histories, flat bars, missing volumes and several symbols."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from indicator_formulas import price_set, volume_set
from pipwise.operators import indicators as ind
from pipwise.plans import jobs


@pytest.fixture(scope="module")
def bars(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k, n in (("A", 400), ("B", 60), ("C", 20), ("D", 1)):
        c = 100 + np.cumsum(rng.normal(size=n))
        h = c + rng.random(n)
        lo = c - rng.random(n)
        if k == "B":
            h[5] = lo[5] = c[5]
        for t in range(n):
            rows.append((k, pd.Timestamp("2020-01-01", tz="UTC") + pd.Timedelta(hours=t), h[t], lo[t], c[t],
                         float(rng.integers(0, 50)) if t % 7 else None))
    pdf = pd.DataFrame(rows, columns=["symbol", "ts", "high", "low", "close", "volume"])
    return spark.createDataFrame(pdf), pdf


def test_registry():
    assert len(ind.REGISTRY) == 58
    assert len(ind.FX_INDICATORS) == 49
    assert ind.resolve("fx") == ind.FX_INDICATORS
    with pytest.raises(ValueError):
        ind.resolve(["momentum_rsi", "no_such_indicator"])
    with pytest.raises(ValueError):
        ind.resolve("some")


def test_all_indicators_match_formulas(bars):
    df, pdf = bars
    price = ind.price_indicators(df, ind.FX_INDICATORS).toPandas()
    vol = ind.volume_indicators(df, ind.VOLUME_INDICATORS).toPandas()
    for k, g in pdf.groupby("symbol"):
        g = g.sort_values("ts")
        ref = price_set(g.high, g.low, g.close)
        ref.update(volume_set(g.high, g.low, g.close, g.volume))
        got = pd.concat([price[price.symbol == k].sort_values("ts").reset_index(drop=True),
                         vol[vol.symbol == k].sort_values("ts").reset_index(drop=True).drop(columns=["symbol", "ts"])],
                        axis=1)
        for name, r in ref.items():
            a, b = got[name].to_numpy(dtype=float), r.to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=1e-7, atol=1e-9, equal_nan=True), (k, name)


def test_long_form_set(bars):
    df, _ = bars
    out = ind.indicator_set(df, df, ["momentum_rsi", "volume_obv"]).toPandas()
    assert set(out.indicator) == {"momentum_rsi", "volume_obv"}
    assert len(out) == 2 * 481


CAUSAL = [n for n in ind.FX_INDICATORS if n not in ("volatility_atr",)]
# Backfilled differences read the first full window, so they are causal only after it.
WARMUP_FILLED = {"volatility_bbm", "volatility_bbh", "volatility_bbl", "volatility_kcc", "volatility_kch",
                 "volatility_kcl", "volatility_dch", "volatility_dcl", "trend_ichimoku_a", "trend_ichimoku_b",
                 "trend_visual_ichimoku_a", "trend_visual_ichimoku_b"}


def test_order_and_partitioning_do_not_matter(bars):
    df, _ = bars
    a = ind.price_indicators(df, ind.FX_INDICATORS).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    b = ind.price_indicators(shuffled, ind.FX_INDICATORS).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    for c in ind.FX_INDICATORS:
        assert np.allclose(a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float), equal_nan=True, rtol=1e-12), c


def test_appending_bars_keeps_past_values(bars):
    df, pdf = bars
    cut = pdf.ts.sort_values().iloc[300]
    head = df.filter(F.col("ts") <= F.lit(cut.to_pydatetime()))
    a = ind.price_indicators(head, CAUSAL).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = ind.price_indicators(df, CAUSAL).toPandas()
    b = b[b.ts <= cut.tz_convert("UTC").tz_localize(None)].sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(a) == len(b)
    for c in CAUSAL:
        x, y = a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float)
        if c in WARMUP_FILLED:
            ok = ~np.isnan(x) & ~np.isnan(y)
            x, y = x[ok], y[ok]
        assert np.allclose(x, y, equal_nan=True, rtol=1e-9, atol=1e-12), c


def test_own_indicators(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    got = jobs.range_and_breakouts(spark, sf).toPandas().set_index(["symbol", "ts", "indicator"])["value"].unstack()
    x = jobs.x_bars(spark, sf).toPandas().sort_values(["symbol", "ts"]).set_index(["symbol", "ts"])
    before = x.groupby(level=0).high.shift()
    np.testing.assert_allclose(got["user_range"], (x.high - x.low) / x.close)
    np.testing.assert_array_equal(got["user_breakout"], (x.close > before).astype(float))
    rsi = jobs.rsi(spark, sf).toPandas().set_index(["symbol", "ts"]).sort_index()
    np.testing.assert_allclose(got["momentum_rsi"], rsi["momentum_rsi"])


def test_own_indicator_names(spark, data_dir):
    own = ind.CustomIndicators()
    own.register("mine", lambda high, low, close, w: close)
    for taken in ("mine", "momentum_rsi"):
        with pytest.raises(ValueError):
            own.register(taken, lambda high, low, close, w: close)
    with pytest.raises(ValueError):
        own.compute(jobs.x_bars(spark, os.path.join(data_dir, "odd")), ["mine", "Mine"])


def test_hours_that_are_not_wanted_only_serve_as_history(bars):
    df, _ = bars
    everywhere = ind.price_indicators(df, ind.FX_INDICATORS).toPandas()
    first = everywhere.groupby("symbol").ts.transform(lambda t: t.sort_values().iloc[len(t) * 3 // 4])
    want = everywhere[everywhere.ts >= first].sort_values(["symbol", "ts"]).reset_index(drop=True)
    hours = df.sparkSession.createDataFrame(want[["symbol", "ts"]])
    got = ind.price_indicators(df, ind.FX_INDICATORS, hours=hours).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want)
