"""Tables kept up to date from several sources: the bar store, live enriched hours, signals and their outcomes, models per symbol."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle_compare import assert_same
from pipwise.operators import bars, pair_models, strategy
from pipwise.plans import jobs
from pipwise.sources.bar_store import BarStore
from pipwise.sources.tables import SCHEMAS
from pipwise.streaming.bars import current_bars, start_bar_stream
from pipwise.streaming.enriched import current_enriched_hours, start_enriched_stream
from pipwise.streaming.signals import start_signal_stream
from pipwise.streaming.snapshots import start_snapshot_stream

T0 = dt.datetime(2021, 3, 1)
BAR = "resolution string, symbol string, ts timestamp, open double, high double, low double, close double"


def _bar(hour: int, price: float, symbol: str = "A", resolution: str = "hour") -> tuple:
    return resolution, symbol, T0 + dt.timedelta(hours=hour), price, price, price, price


def test_bar_store_adds_each_bar_once(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / "store"))
    assert store.read().count() == 0
    held, fetched = (spark.createDataFrame(rows, BAR) for rows in ([_bar(0, 1.0), _bar(1, 2.0)], [_bar(1, 9.0), _bar(2, 3.0), _bar(2, 3.0, "a")]))
    assert store.add([("stored", held), ("vendor", fetched)]).count() == 4
    assert store.add([("stored", held), ("vendor", fetched)]).count() == 0
    # A revised bar and an earlier source come too late for a bar that the store has.
    assert store.add([("stored", spark.createDataFrame([_bar(1, 5.0), _bar(2, 5.0), _bar(1, 5.0, resolution="minute")], BAR))]).count() == 1
    got = {(r.resolution, r.symbol, (r.ts - T0).seconds // 3600): (r.close, r.source) for r in store.read().collect()}
    assert got == {("hour", "A", 0): (1.0, "stored"), ("hour", "A", 1): (2.0, "stored"), ("hour", "A", 2): (3.0, "vendor"),
                   ("hour", "a", 2): (3.0, "vendor"), ("minute", "A", 1): (5.0, "stored")}


def test_bar_store_ignores_steps_lost_halfway(spark, tmp_path, monkeypatch):
    store = BarStore(spark, str(tmp_path / "store"))
    store.add([("stored", spark.createDataFrame([_bar(0, 1.0)], BAR))])

    def lost(number: int, step: str) -> bool:
        raise ConnectionError("lost before the commit")

    more = [("stream", spark.createDataFrame([_bar(1, 2.0)], BAR))]
    with monkeypatch.context() as m:
        m.setattr(store, "_commit", lost)
        with pytest.raises(ConnectionError):
            store.add(more)
    # Lost while it wrote the commit itself.
    open(tmp_path / "store" / "commits" / "00000001", "w").close()
    assert store.read().count() == 1
    assert store.add(more).count() == 1 and store.read().count() == 2
    assert not store._commit(2, "taken")


def test_refreshed_store_keeps_bars_and_finds_nothing_twice(spark, data_dir, tmp_path):
    sf, path = os.path.join(data_dir, "odd"), str(tmp_path / "store")
    first = jobs.refreshed_bar_store(spark, sf, path).toPandas()
    assert not first.duplicated(["resolution", "symbol", "ts"]).any()
    stored = jobs.deduped_bars(spark, sf).select("resolution", "symbol", "ts", "open", "high", "low", "close").toPandas()
    assert_same(first[first.source == "stored"].drop(columns="source"), stored, ["resolution", "symbol", "ts"])
    assert (first.source == "vendor").sum() == jobs.missing_vendor_hours(spark, sf).count()
    assert len(jobs.refreshed_bar_store(spark, sf, path).toPandas()) == len(first)


def test_live_hours_equal_enriched_hours_of_the_same_bars(spark, data_dir, tmp_path):
    """In four batches with a restart between them, and in arrival order, so that late messages repair earlier hours."""
    sf = os.path.join(data_dir, "sf0.01")
    ticks = jobs._ticks(spark, sf).toPandas().sort_values("seq")
    source, out, names = tmp_path / "src" / "ticks.parquet", str(tmp_path / "out"), jobs.con_symbols(spark, sf)
    source.mkdir(parents=True)
    for i, part in enumerate(np.array_split(np.arange(len(ticks)), 4)):
        ticks.iloc[part].to_parquet(source / f"part{i}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        if i % 2:
            start_enriched_stream(spark, str(tmp_path / "src"), "ticks.parquet", jobs.sec_types(spark, sf), out, files_per_batch=1).awaitTermination()
    got = current_enriched_hours(spark, out, names).toPandas()
    live = current_bars(spark, f"{out}/bars").join(names, "con_id")
    want = bars.enriched_hours(live.filter("resolution = 'hour'"), live.filter("resolution = 'minute'")).toPandas()
    assert len(got)
    assert_same(got, want, ["symbol", "ts"])
    assert_same(got, jobs.live_enriched_hours(spark, sf).toPandas(), ["symbol", "ts"])


@pytest.mark.parametrize("stream", ["bars", "enriched", "snapshots", "signals"])
def test_all_waiting_files_are_one_batch(spark, tmp_path, stream):
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    for i in range(5):
        rows = [(10 * i + k, 1, T0 + dt.timedelta(minutes=i), 1 + k, 1.0 + i + k, None, True) for k in range(2)]
        spark.createDataFrame(rows, SCHEMAS["tick_messages"]).coalesce(1).write.mode("append").parquet(f"{source}/ticks.parquet")
    kinds, names = spark.createDataFrame([(1, "CASH")], "con_id long, _sec string"), spark.createDataFrame([(1, "A")], "con_id long, symbol string")
    start = {"bars": lambda: start_bar_stream(spark, source, "ticks.parquet", kinds, out),
             "enriched": lambda: start_enriched_stream(spark, source, "ticks.parquet", kinds, out),
             "snapshots": lambda: start_snapshot_stream(spark, source, "ticks.parquet", kinds, out),
             # No hour closes here, so no model is needed.
             "signals": lambda: start_signal_stream(spark, source, "ticks.parquet", kinds, names, None, None, None, out)}
    start[stream]().awaitTermination()
    assert [p.name for p in (tmp_path / "out" / "messages").glob("batch_id=*")] == ["batch_id=0"]
    assert spark.read.parquet(f"{out}/messages").count() == 10


def test_signals_are_scored_by_the_next_hour_only(spark):
    signals = [("A", 0, "BUY"), ("A", 1, "SELL"), ("A", 2, "WAIT"), ("A", 5, "BUY"), ("XJPY", 0, "SELL"), ("A", 6, "SELL")]
    hours = [("A", 1, 1.0, 1.5), ("A", 2, 1.5, 1.0), ("A", 3, 1.0, 9.0), ("A", 7, 2.0, 2.25), ("XJPY", 1, 100.0, 50.0)]
    at = lambda rows: [(r[0], T0 + dt.timedelta(hours=r[1]), *r[2:]) for r in rows]
    s = spark.createDataFrame(at(signals), "symbol string, ts timestamp, signal string")
    h = spark.createDataFrame(at(hours), "symbol string, ts timestamp, open double, close double")
    got = {(r.symbol, (r.ts - T0).seconds // 3600): r for r in strategy.signal_outcomes(s, h).collect()}
    assert len(got) == 6 and got["A", 5].pnl is None and got["A", 5].actual is None
    want = {("A", 0): (0.49993, 0.49993), ("A", 1): (0.49993, 0.99986), ("A", 2): (0.0, 0.99986), ("A", 6): (-0.25007, 0.74979), ("XJPY", 0): (0.49993, 0.49993)}
    for key, (pnl, total) in want.items():
        assert got[key].pnl == pytest.approx(pnl) and got[key].total_pnl == pytest.approx(total)
    assert got["A", 5].total_pnl == pytest.approx(0.99986)


def _walk(symbol: str, n: int, seed: int) -> pd.DataFrame:
    """Made-up hours in which a move is half undone in the next hour."""
    rng = np.random.default_rng(seed)
    steps = rng.standard_normal(n) * 0.001
    moves = steps - 0.5 * np.r_[0, steps[:-1]]
    close = 1 + np.cumsum(moves)
    opens = np.r_[1, close[:-1]]
    return pd.DataFrame({"symbol": symbol, "ts": pd.date_range(T0, periods=n, freq="h"), "open": opens, "high": np.maximum(opens, close) + 0.0005,
                         "low": np.minimum(opens, close) - 0.0005, "close": close})


def _forecasts(spark, hours: pd.DataFrame) -> pd.DataFrame:
    rows = pair_models.pair_rows(spark.createDataFrame(hours, BAR.split(", ", 1)[1]))
    return pair_models.pair_forecasts(rows.filter("not trains"), pair_models.fit_pair_models(rows)).toPandas().sort_values(["symbol", "ts"], ignore_index=True)


def test_pair_models_learn_and_never_look_ahead(spark):
    hours = pd.concat([_walk("A", 1500, 1), _walk("B", 600, 2), _walk("SHORT", 120, 3)], ignore_index=True)
    hours.loc[700:705, ["open", "close"]] = np.nan
    got = _forecasts(spark, hours)
    assert got.groupby("symbol").size().to_dict() == {"A": 300, "B": 120, "SHORT": 24}
    assert got.forecast.isna().equals(got.symbol == "SHORT")
    a = got[got.symbol == "A"]
    assert np.corrcoef(a.forecast, a.y)[0, 1] > 0.3
    assert (a.y - a.forecast).abs().median() <= a.y.abs().median()
    # Bars at and after an hour change no forecast up to that hour, whatever the symbol.
    cut = a.ts.iloc[150]
    later = hours.assign(**{c: hours[c].where(hours.ts < cut, hours[c] * 3) for c in ("open", "high", "low", "close")})
    changed = _forecasts(spark, later)
    same = got.ts <= cut
    np.testing.assert_allclose(changed.forecast[same & (got.symbol == "A")], got.forecast[same & (got.symbol == "A")], atol=1e-12)


def test_pair_models_equal_a_direct_fit(spark, tmp_path):
    rows = pair_models.pair_rows(spark.createDataFrame(_walk("A", 800, 4), BAR.split(", ", 1)[1]))
    model = pair_models.save_pair_models(pair_models.fit_pair_models(rows), str(tmp_path / "models")).first()
    train = rows.filter("trains and y is not null").toPandas()
    assert model.rows == 640 and model.until == T0 + dt.timedelta(hours=639)
    x = np.array([[np.nan if v is None else v for v in r] for r in train.x], float) / np.array(model.scales)
    x = np.c_[np.ones(len(x)), np.nan_to_num(np.clip(x, -2.5, 2.5))]
    y = np.clip(train.y / model.y_scale, -1.1, 1.1)
    ridge = np.diag([0.0] + [pair_models.PENALTY * len(x)] * (x.shape[1] - 1))
    want = np.linalg.solve(x.T @ x + ridge, x.T @ y)
    np.testing.assert_allclose([model.intercept, *model.weights], want, atol=1e-9)
