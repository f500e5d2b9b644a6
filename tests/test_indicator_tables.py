"""Indicator and feature jobs on the recorded tables against pandas versions, per symbol."""

from __future__ import annotations

import os

import numpy as np
import pytest

from indicator_formulas import price_set, volume_set
from pipwise.operators import indicators as ind
from pipwise.plans import jobs

PRICE_JOBS = [jobs.rsi, jobs.tsi, jobs.ultimate_oscillator, jobs.stochastic, jobs.awesome_oscillator,
              jobs.average_true_range, jobs.bollinger, jobs.keltner, jobs.donchian, jobs.macd, jobs.adx, jobs.vortex,
              jobs.trix, jobs.mass_index, jobs.cci, jobs.dpo, jobs.kst, jobs.ichimoku, jobs.aroon, jobs.returns]
VOLUME_JOBS = [jobs.mfi, jobs.volume_flow, jobs.negative_volume_index]


def _compare(got, src, formulas):
    for sym, g in src.groupby("symbol"):
        g = g.sort_values("ts")
        args = [g.high, g.low, g.close] + ([g.volume] if formulas is volume_set else [])
        ref = formulas(*args)
        mine = got[got.symbol == sym].sort_values("ts")
        assert len(mine) == len(g)
        for c in mine.columns:
            if c in ("symbol", "ts"):
                continue
            assert np.allclose(mine[c].to_numpy(dtype=float), ref[c].to_numpy(dtype=float), rtol=1e-7, atol=1e-9,
                               equal_nan=True), (sym, c)


@pytest.mark.parametrize("job", PRICE_JOBS, ids=lambda j: j.__name__)
def test_price_indicator_jobs(spark, data_dir, job):
    sf = os.path.join(data_dir, "sf0.01")
    _compare(job(spark, sf).toPandas(), jobs.x_bars(spark, sf).toPandas(), price_set)


@pytest.mark.parametrize("job", VOLUME_JOBS, ids=lambda j: j.__name__)
def test_volume_indicator_jobs(spark, data_dir, job):
    sf = os.path.join(data_dir, "sf0.01")
    _compare(job(spark, sf).toPandas(), jobs.vd_bars(spark, sf).toPandas(), volume_set)


def test_indicator_set_covers_every_bar(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    out = jobs.indicator_long(spark, sf, "all")
    n_x, n_vd = jobs.x_bars(spark, sf).count(), jobs.vd_bars(spark, sf).count()
    assert out.count() == n_x * len(ind.FX_INDICATORS) + n_vd * len(ind.VOLUME_INDICATORS)


def test_approx_scales_meet_rank_bound(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    feats = jobs.signed_log_features(spark, sf).toPandas()
    approx = jobs.approx_feature_scales(spark, sf).toPandas().set_index("feature")
    checked = 0
    for feat, g in feats.groupby("feature"):
        v = np.sort(np.abs(g.value.dropna().to_numpy()))
        if len(v) == 0:
            continue
        row = approx.loc[feat]
        assert row.n == len(v)
        target = 0.999 * (len(v) - 1)
        if row.scale == 1.0 and not np.any(v == 1.0):
            assert np.quantile(v, 0.999) == 0 or v[int(round(target))] == 0
            continue
        ranks = np.where(v == row.scale)[0]
        assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.001 * len(v) + 1
        checked += 1
    assert checked > 100


def test_feature_expansion_names(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    out = jobs.expanded_features(spark, sf).toPandas()
    eh = jobs.enriched_hours(spark, sf).toPandas()
    per_symbol = (7 + len(ind.FX_INDICATORS)) * (6 + 4 + 4)
    assert out.feature.nunique() == per_symbol * eh.symbol.nunique()
    assert len(out) == per_symbol * len(eh)
    assert out.feature.str.match(r"^[^-]+-[a-z_]+-timediff_\d+_(shift|roll|ewm)$").all()
