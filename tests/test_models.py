"""Training matrix, frozen inference, scoring and saved state."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pipwise.operators import models
from pipwise.plans import jobs
from pipwise.session import materialize


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    spec = models.FeatureSpec(symbols=["EURUSD", "TBR"], indicators=["momentum_rsi", "trend_macd", "others_dr"],
                              shifts=[0, 1], windows=[12])
    hb, mb = materialize(jobs.hb(spark, sf)), materialize(jobs.mb(spark, sf))
    return hb, mb, models.training_set(spark, hb, mb, spec, stage=materialize)


def test_training_rows_are_complete(trained):
    _, _, ts = trained
    rows = ts.rows.toPandas()
    assert len(rows) > 0
    assert all(len(v) == len(ts.order) for v in rows.features)
    assert all(np.all(np.abs(np.array(v, dtype=float)) <= 2.5) for v in rows.features)
    assert rows.y_scaled.abs().max() <= 1.1
    # (7 differences + 3 indicators) x (2 shifts + 2 smoothers) x (lin + log) copies, however many symbols
    assert len(ts.order) == 10 * 4 * 2
    hours = rows[rows.duplicated("ts", keep=False)].groupby("ts").features
    assert len(hours) and all(len({tuple(v) for v in f}) == len(f) for _, f in hours)


def test_training_stages_hold_a_row_per_series_not_per_feature(spark):
    hours = pd.date_range("2020-01-06", periods=120, freq="h")
    price = 1 + np.sin(np.arange(120)) / 100
    bars = spark.createDataFrame(pd.DataFrame({"symbol": "S", "ts": hours, "open": price, "high": price + 0.01, "low": price - 0.01, "close": price + 0.001}))
    minutes = bars.unionByName(bars.withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 MINUTE")).withColumn("close", F.col("close") + 0.002))
    sizes = []

    def stage(df):
        kept = materialize(df)
        sizes.append(kept.count())
        return kept

    ts = models.training_set(spark, bars, minutes, models.FeatureSpec(indicators=["others_dr"]), stage=stage)
    assert ts.rows.count() > 0 and len(ts.order) == 8 * 14 * 2
    assert max(sizes) == 120 * 8


def test_earliest_rows_are_marked_without_moving_features(spark):
    hours = pd.date_range("2020-01-06", periods=10, freq="h")
    rows = pd.concat([pd.DataFrame({"symbol": s, "ts": hours[:n]}) for s, n in (("A", 10), ("B", 5), ("C", 1))])
    df = spark.createDataFrame(rows).withColumn("features", F.array(F.lit(1.0)))
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = models.earliest_rows(df)
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert not [line for line in plan.splitlines() if "SortMergeJoin [symbol" in line and "ts" in line]
    got = marked.toPandas()
    assert {s: sorted(g.ts[g._train]) for s, g in got.groupby("symbol")} == {"A": list(hours[:8]), "B": list(hours[:4]), "C": []}


def test_inference_row_equals_training_features(spark, trained):
    hb, mb, ts = trained
    inf = models.inference_rows(spark, hb, mb, ts.spec, ts.feature_scales, ts.order).toPandas()
    assert sorted(inf.symbol) == ["EURUSD", "TBR"]
    full = models.frozen_rows(spark, hb, mb, ts.spec, ts.feature_scales, ts.order, lookback=10**6).toPandas()
    both = inf.merge(full, on=["symbol", "ts"])
    assert len(both) == 2 and (full.groupby("symbol").ts.max().loc[inf.symbol].to_numpy() == inf.ts.to_numpy()).all()
    for a, b in zip(both.features_x, both.features_y):
        assert np.allclose(np.array(a, dtype=float), np.array(b, dtype=float), equal_nan=True)


def test_inference_job_cleans_the_bars_once(monkeypatch):
    read = []
    for name in ("hb", "mb"):
        monkeypatch.setattr(jobs, name, lambda spark, folder, name=name: read.append(name) or name)
    monkeypatch.setattr(jobs, "materialize", lambda df: df)
    monkeypatch.setattr(models, "training_set", lambda spark, h, m, spec, stage: models.TrainingSet(None, None, [], spec))
    monkeypatch.setattr(models, "inference_rows", lambda spark, h, m, *rest, stage: (h, m))
    assert jobs.newest_inference_row(None, "") == ("hb", "mb")
    assert read == ["hb", "mb"]


def test_score_matches_numpy(trained):
    _, _, ts = trained
    w = models.network_for(ts, n_hidden=16)
    got = models.score(ts.rows, w).toPandas()
    x = np.stack(got.features.to_numpy()).astype(float)
    ref = models.forward(w, x, got.weekday_code.to_numpy(dtype=int), got.hour_code.to_numpy(dtype=int))
    assert np.allclose(got.prediction.to_numpy(dtype=float), ref)


def test_state_roundtrip_refuses_overwrite(spark, trained, tmp_path):
    _, _, ts = trained
    w = models.network_for(ts, n_hidden=8)
    path = str(tmp_path / "state")
    models.save_state(spark, path, ts.spec, ts.feature_scales, ts.order, w)
    with pytest.raises(models.StateExists):
        models.save_state(spark, path, ts.spec, ts.feature_scales, ts.order, w)
    spec, scales, order, w2 = models.load_state(spark, path)
    assert spec == ts.spec and order == ts.order
    assert scales.exceptAll(ts.feature_scales.select("symbol", "feature", "scale")).count() == 0
    assert all(np.array_equal(w[k], w2[k]) for k in w)


def test_robust_fit_and_folds(trained):
    _, _, ts = trained
    folded = models.time_folds(ts.rows, 2)
    assert set(r.role for r in folded.select("role").distinct().collect()) == {"train", "test"}
    m = models.fit_robust(ts.rows)
    assert len(m.coefficients) == len(ts.order) + 4
    rep, _ = models.walk_forward_evaluation(ts.rows, ts.spec, n_folds=2)
    assert rep.filter(F.col("test_rows") > 0).count() >= 1


def test_fit_network_matches_numpy(trained):
    _, _, ts = trained
    w0 = models.network_for(ts, n_hidden=12)
    w = models.fit_network(ts.rows, w0, l2=0.5)
    pdf = ts.rows.toPandas()
    pdf = pdf[pdf.y_scaled.notna()]
    x = np.stack(pdf.features.to_numpy()).astype(float)
    wk, hr = pdf.weekday_code.to_numpy(dtype=int), pdf.hour_code.to_numpy(dtype=int)
    ref = {k: v.copy() for k, v in w0.items()}
    for k in (1, 2, 3):
        h = models.hidden(ref, x, wk, hr, layers=k, last_raw=True)
        ref[f"h{k}_bn_mean"], ref[f"h{k}_bn_var"] = h.mean(axis=0), h.var(axis=0)
    h = np.concatenate([models.hidden(ref, x, wk, hr), np.ones((len(x), 1))], axis=1)
    beta = np.linalg.solve(h.T @ h + 0.5 * np.eye(h.shape[1]), h.T @ pdf.y_scaled.to_numpy(dtype=float))
    assert np.allclose(w["h3_bn_var"], ref["h3_bn_var"])
    assert np.allclose(w["out_w"].reshape(-1), beta[:-1], atol=1e-8)


def test_the_network_sees_few_rows_at_a_time():
    batches = [pd.DataFrame({"n": range(k)}) for k in (1203, 0, 1)]
    pieces = list(models._pieces(batches, 500))
    assert [len(p) for p in pieces] == [500, 500, 203, 1]
    assert pd.concat(pieces[:3])["n"].tolist() == list(range(1203))
