"""Feature and strategy jobs on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pipwise.functions.sequence import ordered
from pipwise.operators import features, indicators, strategy
from pipwise.plans import jobs

UTC = dt.timezone.utc


def _hours(n, start=dt.datetime(2020, 1, 6, tzinfo=UTC)):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def test_ema_example(spark):
    vals = [None, 1.0, 3.0, None, 2.0, 8.0]
    df = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": _hours(6), "close": vals}))
    out = indicators.adjusted_ema(ordered(df), ["symbol"], F.col("close"), 7).orderBy("ts").toPandas()
    ref = [np.nan, 1.0, 2.142857, 2.142857, 2.070866, 4.453689]
    assert np.allclose(out.ema.to_numpy(dtype=float), ref, atol=1e-6, equal_nan=True)


@pytest.mark.parametrize("span", [12, 72])
def test_ema_stands_still_over_a_long_gap(spark, span):
    vals = [1.0, 4.0, *[None] * 40_000, 2.0, 8.0, None]
    df = spark.range(len(vals)).select(F.lit("S").alias("symbol"), F.col("id").alias("pos"), F.when(F.col("id") == 0, 1.0).when(
        F.col("id") == 1, 4.0).when(F.col("id") == len(vals) - 3, 2.0).when(F.col("id") == len(vals) - 2, 8.0).alias("close"))
    got = indicators.adjusted_ema(df, ["symbol"], F.col("close"), span).orderBy("pos").toPandas().ema.to_numpy(float)
    r = 1 - 2 / (span + 1)
    before, after = (4 + r) / (1 + r), (8 + 2 * r) / (1 + r)
    assert np.allclose(got, [1.0, *[before] * 40_001, 2.0, after, after], rtol=1e-9)


def test_close_ema_matches_pandas(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    got = jobs.close_ema(spark, sf).toPandas()
    grid = jobs.hourly_grid(spark, sf).toPandas()
    for sym, g in grid.groupby("symbol"):
        g = g.sort_values("ts")
        ref = g.close.ewm(span=12, adjust=True, ignore_na=False).mean().to_numpy()
        mine = got[got.symbol == sym].sort_values("ts").ema.to_numpy(dtype=float)
        assert np.allclose(mine, ref, rtol=1e-9, equal_nan=True)


def test_ewm_features_match_pandas(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    got = jobs.price_emas(spark, sf).toPandas()
    grid = jobs.hourly_grid(spark, sf).toPandas()
    for (sym, feat, win), g in got.groupby(["symbol", "feature", "window"]):
        src = grid[grid.symbol == sym].sort_values("ts")
        ref = src[feat].ewm(span=win, adjust=True, ignore_na=False).mean().to_numpy()
        assert np.allclose(g.sort_values("ts").value.to_numpy(dtype=float), ref, rtol=1e-9, equal_nan=True)


def test_quantile_scale_example(spark):
    df = spark.createDataFrame(pd.DataFrame({"feature": "f", "value": [1.0, 2.0, 4.0, 9.0, None]}))
    sc = features.fit_abs_quantile(df, ["feature"], "value", 0.999).first()
    assert abs(sc.scale - 8.985) < 1e-9 and sc.n == 4
    zero = spark.createDataFrame(pd.DataFrame({"feature": "z", "value": [0.0, 0.0]}))
    assert features.fit_abs_quantile(zero, ["feature"], "value", 0.999).first().scale == 1.0
    approx = features.fit_abs_quantile(df, ["feature"], "value", 0.999, exact=False).first()
    assert approx.scale == 9.0


def test_symlog_flags(spark):
    rows = [("S", _hours(1)[0], "S-volatility_bbhi-timediff_0_shift", 1.0),
            ("S", _hours(1)[0], "S-volatility_dchl-timediff_0_shift", 1.0),
            ("S", _hours(1)[0], "S-close-timediff_0_shift", -2.0)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, feature string, value double")
    out = {r.feature: r.value for r in features.symlog_features(df).collect()}
    assert "S-volatility_bbhi-timediff_0_shift-log" not in out
    assert "S-volatility_dchl-timediff_0_shift-log" in out
    assert abs(out["S-close-timediff_0_shift-log"] + np.log(3.0)) < 1e-12


def test_walk_forward_labels(spark):
    ts = [dt.datetime(2012, 1, 1, tzinfo=UTC), dt.datetime(2015, 1, 15, tzinfo=UTC),
          dt.datetime(2016, 12, 31, 23, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)]
    df = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": ts}))
    out = features.walk_forward_folds(df).toPandas()
    first = out[out.ts == pd.Timestamp("2012-01-01")]
    assert list(first.fold) == ["2014Q3"] and list(first.role) == ["train"]
    jan15 = out[out.ts == pd.Timestamp("2015-01-15")].set_index("fold").role.to_dict()
    assert jan15["2014Q3"] == "test" and jan15["2014Q4"] == "train"
    assert len(out[out.ts == pd.Timestamp("2030-01-01")]) == 0


def test_signal_to_trades_brute_force(spark):
    sigs = ["WAIT", "BUY", "BUY", "SELL", "WAIT", "SELL", "BUY", "BUY"]
    df = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": _hours(len(sigs)), "signal": sigs}))
    sizes = spark.createDataFrame([("S", 5)], "symbol string, position_size bigint")
    got = strategy.signal_to_trades(df, sizes).orderBy("ts", "leg").toPandas()
    legs, pos = [], 0
    for t, s in zip(_hours(len(sigs)), sigs):
        want = {"BUY": 5, "SELL": -5}.get(s)
        if want is None or pos == want:
            continue
        if pos != 0:
            legs.append((1, -pos, 0))
            legs.append((2, want, want))
        else:
            legs.append((1, want, want))
        pos = want
    assert list(zip(got.leg, got.qty, got.position)) == legs


def test_orders_by_key_and_alignment(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    g = jobs.orders_grouped(spark, sf).toPandas()
    cur = jobs.current_orders(spark, sf).toPandas()
    assert g.n_orders.sum() == len(cur)
    for r in g.itertuples():
        ids = [o["order_id"] for o in r.orders]
        assert ids == sorted(ids)
    al = jobs.aligned_closes(spark, sf).toPandas()
    hb = jobs.hb(spark, sf).toPandas()
    assert al.n_symbols.sum() == len(hb)


def test_unknown_indicator_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.indicator_long(spark, os.path.join(data_dir, "sf0.01"), ["momentum_rsi", "nonsense"])


def test_exact_quantile_matches_percentile(spark):
    from pipwise.operators.features import exact_quantile

    rng = np.random.default_rng(0)
    rows = []
    for g, n in (("one", 1), ("two", 2), ("cauchy", 30000), ("zeros", 12000), ("ties", 3000), ("spiky", 20000)):
        if g == "zeros":
            v = np.zeros(n)
            v[-3:] = [1, 2, 3]
        elif g == "ties":
            v = rng.integers(0, 5, n).astype(float)
        elif g == "spiky":
            v = np.where(rng.random(n) < 0.9995, 1.0, rng.normal(size=n) * 100)
        else:
            v = rng.standard_cauchy(n)
        rows += [(g, float(x)) for x in v]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["g", "v"])).repartition(7)
    for q in (0.0, 0.5, 0.995, 0.999, 1.0):
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], F.abs(F.col("v")), q).collect()}
        ref = {r.g: r.p for r in df.groupBy("g").agg(F.percentile(F.abs("v"), q).alias("p")).collect()}
        for k, want in ref.items():
            assert abs(got[k] - want) <= 1e-12 * max(1.0, abs(want)), (q, k)


def test_packed_quantile_matches_percentile(spark):
    rng = np.random.default_rng(1)
    x = np.stack([rng.standard_cauchy(30000), rng.integers(-3, 4, 30000), np.where(np.arange(30000) < 29990, np.nan, 2.0), np.full(30000, np.nan)], axis=1)
    df = spark.createDataFrame(pd.DataFrame({"g": np.where(np.arange(30000) < 7, "few", "many"), "v": list(x)})).repartition(5)
    df = df.withColumn("v", F.transform("v", lambda e: F.when(~F.isnan(e), e)))
    for q in (0.0, 0.5, 0.999, 1.0):
        got = {(r.g, r.place): (r.quantile, r.n) for r in features.packed_quantile(df, ["g"], "v", q, ["a", "b", "c", "d"]).collect()}
        want = {}
        for g, rows in (("few", x[:7]), ("many", x[7:])):
            for i, place in enumerate("abcd"):
                held = np.abs(rows[:, i][~np.isnan(rows[:, i])])
                if len(held):
                    want[g, place] = np.quantile(held, q), len(held)
        assert got.keys() == want.keys()
        assert all(np.isclose(got[k][0], want[k][0], rtol=1e-12, atol=0) and got[k][1] == want[k][1] for k in want)


def test_packed_features_hold_the_same_values(spark):
    hours = _hours(90)
    eh = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": hours, **{c: np.sin(np.arange(90.0) * (i + 1)) for i, c in enumerate(features.ENRICHED)}}))
    wide = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": hours[5:], "volatility_bbhi": np.arange(85) % 3 / 2.0}))
    skipped = {"lin_exceptions": ["S-close-timediff_0_shift"], "log_exceptions": ["S-open-timediff_12_ewm"]}
    long, packed = (features.symlog_features(features.feature_expansion(eh, wide, ["volatility_bbhi"], packed=p), **skipped) for p in (False, True))
    key = ["symbol", "ts", "feature"]
    want, got = (d.toPandas().set_index(key)["value"].sort_index() for d in (long, features.unpacked(packed.withColumnRenamed("values", "value"), ["value"])))
    # Copies left out by name are null in packed features.
    assert got.drop(want.index).isna().all() and len(got) == len(want) + 2 * 90
    assert np.allclose(got.loc[want.index].to_numpy(float), want.to_numpy(float), rtol=1e-12, atol=0, equal_nan=True)


def test_fx_session_edges(spark):
    from pipwise.operators import bars

    # Made-up bars around the Sunday re-open and the Friday close (New York winter time).
    times = [dt.datetime(2024, 1, 7, 19, tzinfo=UTC), dt.datetime(2024, 1, 7, 20, tzinfo=UTC),
             dt.datetime(2024, 1, 5, 22, tzinfo=UTC), dt.datetime(2024, 1, 5, 23, tzinfo=UTC),
             dt.datetime(2024, 7, 5, 21, tzinfo=UTC), dt.datetime(2024, 7, 5, 22, tzinfo=UTC)]
    df = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": times, "open": 1.0, "high": 1.0, "low": 1.0,
                                             "close": 1.0}))
    kept = sorted(r.ts for r in bars.fx_session_filter(df).collect())
    assert kept == sorted([pd.Timestamp("2024-01-07 20:00"), pd.Timestamp("2024-01-05 22:00"),
                           pd.Timestamp("2024-07-05 21:00")])
