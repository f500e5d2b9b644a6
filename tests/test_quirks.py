"""Edge cases the library keeps or fixes on purpose."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from pipwise.operators import indicators as ind
from pipwise.operators import bars, market, strategy
from pipwise.sources.sinks import monthly_archive, read_archive

UTC = dt.timezone.utc


def test_keltner_flags_need_a_malformed_bar(spark):
    # Made-up bars: the third closes above its high and the fourth below its low, as only broken data does.
    rows = [("S", dt.datetime(2020, 1, 1, h, tzinfo=UTC), hi, lo, c)
            for h, (hi, lo, c) in enumerate([(2.0, 1.0, 1.5), (2.0, 1.0, 1.9), (2.0, 1.5, 2.6), (2.0, 1.5, 0.9)])]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, high double, low double, close double")
    out = ind.price_indicators(df, ["volatility_kchi", "volatility_kcli"]).orderBy("ts").toPandas()
    assert out.volatility_kchi.tolist() == [0.0, 0.0, 1.0, 0.0]
    assert out.volatility_kcli.tolist() == [0.0, 0.0, 0.0, 1.0]


def test_signal_rule_is_signed_and_zero_waits(spark):
    rows = [("EURUSD", 2.5e-4), ("EURUSD", -2.5e-4), ("EURUSD", 0.0), ("EURUSD", None), ("USDJPY", 2.4e-2),
            ("USDJPY", -2.5e-2)]
    df = spark.createDataFrame([(s, dt.datetime(2020, 1, 1, i, tzinfo=UTC), e) for i, (s, e) in enumerate(rows)],
                               "symbol string, ts timestamp, expected double")
    got = [r.signal for r in strategy.trade_signal(df).orderBy("ts").collect()]
    assert got == ["BUY", "SELL", "WAIT", "WAIT", "WAIT", "SELL"]


def test_archive_months_are_half_open(spark, tmp_path):
    ts = [dt.datetime(2020, 9, 30, 23, tzinfo=UTC), dt.datetime(2020, 10, 1, 0, tzinfo=UTC)]
    df = spark.createDataFrame(pd.DataFrame({"resolution": "hour", "symbol": "S", "ts": ts, "open": 1.0,
                                             "high": 1.0, "low": 1.0, "close": 1.0}))
    rep = monthly_archive(spark, df, str(tmp_path / "a"), run=1).orderBy("month").toPandas()
    assert [str(m) for m in rep.month] == ["2020-09-01", "2020-10-01"] and rep.rows.tolist() == [1, 1]
    assert read_archive(spark, str(tmp_path / "a")).count() == 2


def test_command_line_lists_and_runs(data_dir, tmp_path):
    import os

    from pipwise.__main__ import available, main

    assert "enriched_hours" in available() and "rsi" in available()
    out = str(tmp_path / "rsi")
    assert main(["rsi", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_strict_completeness_fails_even_when_only_counted(spark):
    import pytest

    hb = spark.createDataFrame([("EURUSD", 0, 1.0), ("EURUSD", 3600, None)], "symbol string, s long, close double")
    hb = hb.selectExpr("symbol", "timestamp_seconds(s) ts", "close open", "close high", "close low", "close")
    assert bars.completeness_check(hb).count() == 1
    with pytest.raises(Exception, match="incomplete last day"):
        bars.completeness_check(hb, strict=True).count()


def test_prints_with_nan_are_dropped(spark):
    """Invented prints, one with a price and one with a time that is no number."""
    texts = ["1.5;100;1600000000000;10;1.5;true", "nan;100;1600000000000;10;1.5;true", "1.5;100;nan;10;1.5;true"]
    rows = spark.createDataFrame([(i, 1, 48, t) for i, t in enumerate(texts)], "seq long, con_id long, field int, text string")
    got = market.decode_prints(rows.selectExpr("*", "timestamp_seconds(1600000000) ts")).collect()
    assert [r.seq for r in got] == [0]


def test_bars_between_whole_hours_do_not_stop_the_grid(spark):
    minutes = [30, 60, 80, 100, 250]
    rows = [("A", dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m), *[float(m)] * 4) for m in minutes]
    hb = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double")
    near = bars.grid_nearest(hb).select(F.hour("ts").alias("h"), "close").orderBy("h").collect()
    assert [tuple(r) for r in near] == [(1, 60.0), (2, 100.0), (3, 250.0), (4, 250.0)]
    filled = bars.grid_asfreq(hb).select(F.hour("ts").alias("h"), "close", "filled").orderBy("h").collect()
    assert [tuple(r) for r in filled] == [(1, 60.0, True), (2, None, False), (3, None, False), (4, None, False)]
    assert bars.grid_nearest(hb.limit(1)).count() == 0
