"""Positions, earnings, correlations and shared context features on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pipwise.operators import context, features
from pipwise.plans import jobs
from pipwise.sources.tables import SCHEMAS

T0 = dt.datetime(2021, 3, 1, 10, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _fills(spark, rows):
    """Made-up market orders: (order, account, hours after T0, quantity, price)."""
    cols = SCHEMAS["order_events"].fieldNames()
    full = [dict(seq=i, order_id=o, account=a, con_id=7, symbol="X", ts=_at(h), status="Filled", action="BUY" if q > 0 else "SELL",
                 order_type="MKT", total_qty=abs(q), avg_fill_price=p) for i, (o, a, h, q, p) in enumerate(rows)]
    return spark.createDataFrame(pd.DataFrame(full).reindex(columns=cols).astype(object).where(lambda d: d.notna(), None), SCHEMAS["order_events"])


def _reports(spark, rows):
    return spark.createDataFrame([(i, a, 7, _at(h), p) for i, (a, h, p) in enumerate(rows)], "seq long, account string, con_id long, ts timestamp, position long")


def test_flat_equity_equals_the_realised_profit(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    flat = jobs.hourly_live_equity(spark, sf).filter("position = 0 and equity is not null")
    trades = jobs.closed_trades(spark, sf).groupBy("account", "con_id", F.date_trunc("hour", "ts").alias("ts")).agg(F.max_by("total_profit", F.struct("ts", "order_id")).alias("total"))
    both = flat.join(trades, ["account", "con_id", "ts"]).toPandas()
    assert len(both) and (both.equity - both.total).abs().max() < 1e-3


def test_correlations_of_copies_leads_and_constant_growth(spark):
    moves = [0.01, -0.02, 0.03, 0.01, -0.01, 0.02]

    def series(name, steps, factor=1.0):
        x, out = 0.0, [(name, T0, factor)]
        for i, s in enumerate(steps):
            x += s
            out.append((name, _at(i + 1), factor * math.exp(x)))
        return out

    rows = series("A", moves) + series("B", moves, 100.0) + series("C", [0.0, *moves[:-1]]) + series("D", [math.log(2)] * 6) + [("E", T0, 1.0), ("F", T0, -1.0)]
    got = {(r.symbol, r.other): r for r in features.symbol_correlations(spark.createDataFrame(rows, "symbol string, ts timestamp, close double")).collect()}
    assert set(got) == {(a, b) for a in "ABCD" for b in "ABCD" if a != b}
    assert math.isclose(got["A", "B"].same_hour, 1) and got["A", "B"].same_hour == got["B", "A"].same_hour and got["A", "B"].hours == 6
    assert math.isclose(got["C", "A"].lead, 1) and got["C", "A"].lead_hours == 5 and abs(got["A", "C"].lead) < 0.99
    assert got["A", "D"].same_hour is None and got["D", "A"].lead is None


@pytest.fixture(scope="module")
def sparse(spark):
    rows = [("A", 0, "A-x", 1.0), ("A", 0, "A-y", 3.0), ("A", 1, "A-x", 2.0), ("A", 1, "A-y", None), ("A", 2, "A-x", -4.0), ("A", 2, "A-y", 0.0), ("A", 3, "A-x", 1.0)]
    return spark.createDataFrame([(s, _at(h), f, v) for s, h, f, v in rows], "symbol string, ts timestamp, feature string, value double")


def test_context_is_shared_by_all_symbols_of_an_hour(spark, sparse, tmp_path):
    fitted = context.save_context(context.fit_context(sparse), str(tmp_path / "context"))
    vectors = context.context_vectors(sparse, fitted)
    targets = spark.createDataFrame([(s, _at(h), 0.1, 0.5) for s in "AZ" for h in range(5)], "symbol string, ts timestamp, y double, y_scaled double")
    rows = context.context_training_rows(targets, vectors).collect()
    assert sorted((r.symbol, r.ts.hour) for r in rows) == [("A", 10), ("A", 12), ("Z", 10), ("Z", 12)]
    by_hour = {r.ts.hour: r.features for r in rows}
    assert all(r.features == by_hour[r.ts.hour] for r in rows)
    # The first of March 2021, a Monday, starts a month but no quarter.
    assert by_hour[12][1:] == [0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 12.0] and math.isclose(by_hour[12][0], -1.0, rel_tol=0.01)
    short = context.context_training_rows(targets, vectors, ["hour", "month_start"]).first().features
    assert len(short) == 4 and short[2] == 1.0
    assert all(len(r.features) == 2 for r in context.context_training_rows(targets, vectors, []).collect())


def test_cross_pair_rows_hold_the_scaled_features_of_the_context(spark, data_dir):
    sf, symbols = os.path.join(data_dir, "sf0.01"), ["DLBA", "EURUSD"]
    rows = jobs.cross_pair_training_rows(spark, sf, symbols).toPandas()
    scaled = jobs.quantile_scaled_features(spark, sf).filter(F.col("symbol").isin(symbols)).toPandas().pivot(index="ts", columns="feature", values="value_scaled")
    whole = scaled[sorted(scaled.columns)].dropna()
    targets = jobs.scaled_target(spark, sf).toPandas()
    expected = targets[targets.ts.isin(whole.index)]
    assert len(rows) and set(zip(rows.symbol, rows.ts)) == set(zip(expected.symbol, expected.ts))
    assert all(abs(whole.loc[r.ts].to_numpy() - r.features[:-6]).max() < 1e-9 for r in rows.itertuples())


def test_context_features_without_any_value_leave_no_rows(spark, sparse):
    empty = sparse.unionByName(sparse.limit(1).withColumns({"feature": F.lit("A-z"), "value": F.lit(None).cast("double")}))
    assert context.context_vectors(empty, context.fit_context(empty)).count() == 0
    assert context.context_vectors(sparse.limit(0), context.fit_context(sparse.limit(0))).count() == 0


def test_calendar_columns_can_be_left_out(sparse):
    assert features.calendar_features(sparse, ["weekday", "month_end"]).columns == ["symbol", "ts", "weekday", "month_end"]
