"""Walk-forward evaluation over calendar quarters, with one pass for all folds.

Each fold trains on three years and is tested on the quarter after them, so folds overlap in most of their
months. Rows are therefore added up once into sums of products per month, and every fold's regression is
put together from the sums of its months. Prices are measured in the mean range of the day before, which is
known at the time, so nothing has to be fitted before the sums and no fold sees its test quarter.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.exprs import is_jpy
from pipwise.operators.features import fiscal_label
from pipwise.operators.pair_models import FEATURE_LIMIT, FEATURES, pair_rows, scaled
from pipwise.operators.strategy import pnl
from pipwise.session import materialize

#: Ridge penalty for each training row.
PENALTY = 0.05


def scale_free_rows(bars: DataFrame) -> DataFrame:
    """``symbol, ts, open, close, before, unit`` of each row with its features and move in units, ``v`` (first a 1, last the move)."""
    with_unit = {**FEATURES, "unit": lambda w: F.avg(F.col("high") - F.col("low")).over(w.rowsBetween(-24, -1))}
    rows = pair_rows(bars, with_unit).withColumn("unit", F.col("x")[len(FEATURES)]).filter("unit > 0 and y is not null")
    values = [F.lit(1.0), *[scaled(c, F.col("unit"), FEATURE_LIMIT) for c in (*[F.col("x")[i] for i in range(len(FEATURES))], F.col("y"))]]
    return rows.select("symbol", "ts", "open", "close", "before", "unit", F.array(*values).alias("v"))


def month_number(ts: Column, start: dt.date) -> Column:
    return (F.year(ts) - start.year) * 12 + F.month(ts) - start.month


def fit_folds(rows: DataFrame, start: dt.date = dt.date(2012, 1, 1), folds: int = 16, train: int = 36, test: int = 3) -> list[tuple[int, int, np.ndarray]]:
    """Number, training rows and weights of each fold that has training rows.

    Only the sums of each month reach the driver: some hundred numbers, however many rows there are.
    """
    size = len(FEATURES) + 2
    flat = rows.select(month_number(F.col("ts"), start).alias("m"), *[F.col("v")[i].alias(f"v{i}") for i in range(size)])
    products = [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i in range(size) for j in range(size)]
    months = {r["m"]: np.array(r["sums"]).reshape(size, size) for r in flat.groupBy("m").agg(F.array(*products).alias("sums")).collect()}
    out = []
    for fold in range(folds):
        total = sum((months[m] for m in range(fold * test, fold * test + train) if m in months), np.zeros((size, size)))
        if total[0, 0]:
            ridge = PENALTY * total[0, 0] * np.diag([0.0] + [1.0] * (size - 2))
            out.append((fold, int(total[0, 0]), np.linalg.solve(total[:-1, :-1] + ridge, total[:-1, -1])))
    return out


def evaluate_folds(bars: DataFrame, start: dt.date = dt.date(2012, 1, 1), folds: int = 16, train: int = 36, test: int = 3,
                   thresh: float = 2.5, slip: float = 0.3) -> DataFrame:
    """One row for each fold with training and test rows: its test quarter, errors, R squared and the profit of trading its forecasts.

    ``mae`` and ``r2`` compare moves in units of the day's mean range. Bars are ``symbol, ts, open..close``.
    """
    rows = materialize(scale_free_rows(bars))
    fitted = fit_folds(rows, start, folds, train, test)
    weights = rows.sparkSession.createDataFrame([(f, n, w.tolist()) for f, n, w in fitted], "number int, train_rows long, weights array<double>")
    number = F.floor((month_number(F.col("ts"), start) - train) / test).cast("int")
    # One short row for each fold.
    tested = rows.withColumn("number", number).join(F.broadcast(weights), "number")
    forecast = F.aggregate(F.zip_with(F.slice("v", 1, len(FEATURES) + 1), "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    unit = F.when(is_jpy("symbol"), 100.0).otherwise(1.0)
    actual = F.coalesce(F.col("close") - F.col("open"), F.lit(0.0)) / unit
    expected = F.coalesce(F.col("before") + F.col("_f") * F.col("unit") - F.col("open"), F.lit(0.0)) / unit
    scored = tested.withColumn("_f", forecast).withColumn("_y", F.element_at("v", -1)).withColumn("_pnl", pnl(expected, actual, thresh, slip))
    miss = F.col("_y") - F.col("_f")
    report = scored.groupBy("number", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(miss)).alias("mae"), (1 - F.avg(miss * miss) / F.nullif(F.var_pop("_y"), F.lit(0.0))).alias("r2"),
        F.count_if(F.col("_pnl") != 0).alias("trades"), F.sum("_pnl").alias("total_pnl"))
    first = F.add_months(F.lit(start), F.col("number") * test + train)
    return report.select(fiscal_label(F.year(first), F.month(first)).alias("fold"), first.alias("test_from"), F.add_months(first, test).alias("test_until"),
                         "train_rows", "test_rows", "mae", "r2", "trades", "total_pnl")
