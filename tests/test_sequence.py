"""The sequenced layout gives the same answers as a whole-series computation,
whatever the bucket and block sizes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pipwise.functions import sequence as sq


def _series(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k, n in (("A", 3000), ("B", 7), ("C", 1)):
        for t in range(n):
            rows.append((k, t, None if rng.random() < 0.1 else float(rng.normal())))
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"])
    return spark.createDataFrame(pdf), pdf


def test_positions_scans_fills_and_halo(spark):
    df, pdf = _series(spark)
    d = sq.positions(df, ["k"], ["t"], F.floor(F.col("t") / 100))
    a = 1 - 2 / 13
    d = sq.linear_scan(d, ["k"], [("num", F.col("x"), a), ("den", F.when(F.col("x").isNotNull(), 1.0), a),
                                  ("cs", F.col("x"), 1.0), ("slow", F.col("x"), 0.9999)])
    d = sq.carry_last(d, ["k"], ["t"], F.floor(F.col("t") / 50), {"ff": F.col("x")}, previous=True)
    d = sq.carry_last(d, ["k"], ["t"], F.floor(F.col("t") / 50), {"bf": F.col("x")}, descending=True)
    d = sq.windowed(d, ["k"], lambda w: {"m10": F.avg("x").over(w.rowsBetween(-9, 0))}, halo=20, block_rows=256)
    got = d.toPandas()
    for k, g in got.groupby("k"):
        g = g.sort_values("t")
        src = pdf[pdf.k == k].sort_values("t")
        assert (g.pos.to_numpy() == np.arange(len(g))).all()
        assert (g.n_rows == len(g)).all()
        ref = src.x.ewm(span=12, adjust=True, ignore_na=False).mean().to_numpy()
        assert np.allclose((g.num / g.den).to_numpy(), ref, rtol=1e-10, equal_nan=True)
        assert np.allclose(g.cs.to_numpy(), src.x.fillna(0).cumsum().to_numpy())
        s, slow = 0.0, []
        for v in src.x.fillna(0):
            s = 0.9999 * s + v
            slow.append(s)
        assert np.allclose(g.slow.to_numpy(), slow)
        assert np.allclose(g.ff.to_numpy(), src.x.ffill().to_numpy(), equal_nan=True)
        assert np.allclose(g.prev_ff.to_numpy(dtype=float), src.x.ffill().shift(1).to_numpy(dtype=float),
                           equal_nan=True)
        assert np.allclose(g.bf.to_numpy(), src.x.bfill().to_numpy(), equal_nan=True)
        assert np.allclose(g.m10.to_numpy(), src.x.rolling(10, min_periods=1).mean().to_numpy(), equal_nan=True)


def test_halo_must_fit_block():
    import pytest

    with pytest.raises(ValueError):
        sq.with_halo(None, "pos", block_rows=4, halo=8)


def test_linear_scan_across_decay_factors(spark):
    rng = np.random.default_rng(11)
    n = 5000
    x = np.where(rng.random(n) < 0.05, np.nan, rng.normal(size=n) * 10)
    pdf = pd.DataFrame({"k": "A", "t": np.arange(n), "x": x})
    df = sq.positions(spark.createDataFrame(pdf), ["k"], ["t"], F.floor(F.col("t") / 97))
    factors = [0.0, 0.3, 0.8, 0.97, 0.99999, 1.0]
    out = sq.linear_scan(df, ["k"], [(f"y{i}", F.col("x"), a) for i, a in enumerate(factors)]).toPandas()
    out = out.sort_values("t")
    for i, a in enumerate(factors):
        s, ref = 0.0, []
        for v in np.nan_to_num(x):
            s = a * s + v
            ref.append(s)
        assert np.allclose(out[f"y{i}"].to_numpy(), ref, rtol=1e-9, atol=1e-9), a


def test_running_extreme_and_previous_row(spark):
    rng = np.random.default_rng(4)
    n = 3000
    pdf = pd.DataFrame({"k": np.where(np.arange(n) % 3 == 0, "B", "A"), "t": np.arange(n),
                        "x": np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n))})
    df = spark.createDataFrame(pdf)
    bucket = F.floor(F.col("t") / 113)
    d = sq.running_extreme(df, ["k"], ["t"], bucket, {"hi": ("max", F.col("x")), "lo": ("min", F.col("x"))})
    d = sq.previous_row(d, ["k"], ["t"], bucket, ["x"])
    got = d.toPandas()
    for k, g in got.groupby("k"):
        g = g.sort_values("t")
        src = pdf[pdf.k == k].sort_values("t").x
        assert np.allclose(g.hi.to_numpy(dtype=float), src.cummax().ffill().to_numpy(), equal_nan=True)
        assert np.allclose(g.lo.to_numpy(dtype=float), src.cummin().ffill().to_numpy(), equal_nan=True)
        assert np.allclose(g.prev_x.to_numpy(dtype=float), src.shift(1).to_numpy(dtype=float), equal_nan=True)


def test_rolled_frames_equal_whole_series(spark):
    df, pdf = _series(spark)
    d = sq.positions(df, ["k"], ["t"], F.floor(F.col("t") / 100))
    kinds = {"avg": "mean", "sum": "sum", "min": "min", "max": "max", "sd": "std"}
    frames = {f"{kind}{n}": (kind, F.col("x"), n) for kind in kinds for n in (2, 9)}
    frames |= {"low": ("first_min", F.round("x"), 5), "high": ("first_max", F.round("x"), 5)}
    got = sq.rolled(d, ["k"], frames, halo=16, block_rows=64).toPandas().sort_values(["k", "t"])
    assert len(got) == len(pdf)
    for k, g in pdf.groupby("k"):
        x, own = g.sort_values("t").x.reset_index(drop=True), got[got.k == k]
        for kind, name in kinds.items():
            for n in (2, 9):
                want = getattr(x.rolling(n, min_periods=n), name)()
                assert np.allclose(own[f"{kind}{n}"].to_numpy(float), want, equal_nan=True), (k, kind, n)
        for out, first in (("low", np.argmin), ("high", np.argmax)):
            want = x.round().rolling(5, min_periods=5).apply(lambda v: first(v) + 1, raw=True)
            assert np.array_equal(own[out].to_numpy(float), want, equal_nan=True), (k, out)
