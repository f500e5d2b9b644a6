"""Calendar folds put together from monthly sums equal direct fits on made-up bars from 2012 to 2018."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pipwise.operators import calendar_folds


def made_up_bars(spark):
    """Every fifth hour of seven years for one symbol, with moves that are half undone in the next bar."""
    ts = pd.date_range("2012-01-01", "2018-12-31 23:00", freq="5h")
    rng = np.random.default_rng(3)
    steps = rng.standard_normal(len(ts)) * 0.001
    close = 1 + np.cumsum(steps - 0.5 * np.r_[0, steps[:-1]])
    opens = np.r_[1, close[:-1]]
    return spark.createDataFrame(pd.DataFrame({"symbol": "A", "ts": ts, "open": opens, "high": np.maximum(opens, close) + 0.0005,
                                               "low": np.minimum(opens, close) - 0.0005, "close": close}))


def test_folds_equal_direct_fits_and_name_their_quarters(spark):
    from pipwise.session import materialize

    bars = materialize(made_up_bars(spark))
    rows = calendar_folds.scale_free_rows(bars).select("ts", "v").toPandas()
    fitted = calendar_folds.fit_folds(calendar_folds.scale_free_rows(bars))
    assert [f for f, _, _ in fitted] == list(range(16))
    for fold, n, weights in (fitted[0], fitted[7], fitted[15]):
        start = pd.Timestamp("2012-01-01") + pd.DateOffset(months=3 * fold)
        v = np.array(rows.v[(rows.ts >= start) & (rows.ts < start + pd.DateOffset(months=36))].tolist())
        assert n == len(v)
        ridge = np.diag([0.0] + [calendar_folds.PENALTY * n] * (v.shape[1] - 2))
        np.testing.assert_allclose(weights, np.linalg.solve(v[:, :-1].T @ v[:, :-1] + ridge, v[:, :-1].T @ v[:, -1]), atol=1e-8)
    report = {r.fold: r for r in calendar_folds.evaluate_folds(bars).collect()}
    assert sorted(report) == sorted(f"{2014 + (q + 2) // 4}Q{(q + 2) % 4 + 1}" for q in range(16))
    one = report["2014Q3"]
    assert (one.test_from, one.test_until) == (dt.date(2015, 1, 1), dt.date(2015, 4, 1))
    assert one.test_rows == ((rows.ts >= "2015-01-01") & (rows.ts < "2015-04-01")).sum()
    assert all(r.r2 > 0.05 for r in report.values())


def test_no_bars_give_no_folds(spark):
    assert calendar_folds.evaluate_folds(made_up_bars(spark).limit(0)).count() == 0
