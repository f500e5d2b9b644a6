"""A forecasting model of its own for every traded symbol, all fitted in one distributed pass.

Each symbol's first rows train its model and the rest are forecast. Features look only at earlier rows.
They are divided by scales fitted on the training rows and clipped, and a ridge regression on them needs
nothing but sums of products: Spark adds these up by symbol, so there is no loop over symbols and no
symbol's history in one task. The fitted models are a table with one row for each symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipwise.functions.exprs import is_jpy
from pipwise.functions.sequence import ordered, windowed
from pipwise.operators.strategy import pnl

#: Share of each symbol's rows that train its model, and rows that a model needs.
TRAIN_SHARE, LEAST_ROWS = 0.8, 100
#: Scales are this quantile of the absolute value; scaled features and targets are cut at these limits.
QUANTILE, FEATURE_LIMIT, TARGET_LIMIT = 0.99, 2.5, 1.1
#: Ridge penalty for each training row. It keeps forecasts near 0 where the features say little.
PENALTY = 0.05

Feature = Callable[[Window], Column]


def _change(k: int) -> Feature:
    return lambda w: F.lag("close", k).over(w) - F.lag("close", k + 1).over(w)


def _above_mean(k: int) -> Feature:
    return lambda w: F.lag("close", 1).over(w) - F.avg("close").over(w.rowsBetween(-k, -1))


#: What a forecast is made from, by name. Every feature looks at most HISTORY rows back and never at its own row.
FEATURES: dict[str, Feature] = {
    "change_1": _change(1), "change_2": _change(2), "change_3": _change(3), "change_24": _change(24),
    "above_mean_6": _above_mean(6), "above_mean_24": _above_mean(24),
    "range": lambda w: F.lag("high", 1).over(w) - F.lag("low", 1).over(w),
    "body": lambda w: F.lag("close", 1).over(w) - F.lag("open", 1).over(w),
}
HISTORY = 25


def pair_rows(bars: DataFrame, features: dict[str, Feature] = FEATURES, history: int = HISTORY) -> DataFrame:
    """``bars`` (``symbol, ts, open..close``) with the features ``x``, the move ``y`` from the previous close, and whether a row ``trains``."""
    d = ordered(bars.select("symbol", "ts", "open", "high", "low", "close"))
    d = windowed(d, ["symbol"], lambda w: {"before": F.lag("close", 1).over(w), "x": F.array(*[f(w) for f in features.values()])}, halo=history)
    return d.select("symbol", "ts", "open", "close", "before", "x", (F.col("close") - F.col("before")).alias("y"),
                    (F.col("pos") < F.floor(F.col("n_rows") * TRAIN_SHARE)).alias("trains"))


def scaled(value: Column, scale: Column, limit: float) -> Column:
    """``value / scale`` within ``limit``; 0 for a missing value or scale."""
    return F.coalesce(F.when((scale > 0) & value.isNotNull(), F.greatest(F.lit(-limit), F.least(F.lit(limit), value / scale))), F.lit(0.0))


def fit_pair_models(rows: DataFrame, size: int = len(FEATURES)) -> DataFrame:
    """One row for each symbol: ``rows`` and ``until`` (last hour) of its training, its ``scales`` and ``y_scale``, ``weights`` and ``intercept``.

    Symbols with fewer than LEAST_ROWS training rows have no model.
    """
    train = rows.filter("trains")

    def quantile(c: Column) -> Column:
        return F.percentile_approx(F.abs(c), F.lit(QUANTILE), F.lit(1000))

    scales = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("until"), quantile(F.col("y")).alias("y_scale"),
                                         F.array(*[quantile(F.col("x")[i]) for i in range(size)]).alias("scales")).filter(F.col("rows") >= LEAST_ROWS)
    # A 1 beside the features gives the intercept, and the target comes last.
    values = [F.lit(1.0), *[scaled(F.col("x")[i], F.col("scales")[i], FEATURE_LIMIT) for i in range(size)],
              scaled(F.col("y"), F.col("y_scale"), TARGET_LIMIT)]
    units = train.filter("y is not null").join(scales.select("symbol", "scales", "y_scale"), "symbol").select(
        "symbol", *[v.alias(f"v{i}") for i, v in enumerate(values)])
    products = [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i in range(size + 2) for j in range(size + 2)]
    sums = units.groupBy("symbol").agg(F.array(*products).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for flat in batch["sums"]:
                m = np.array(flat, float).reshape(size + 2, size + 2)
                left = m[:-1, :-1] + PENALTY * m[0, 0] * np.diag([0.0] + [1.0] * size)
                found.append(np.linalg.solve(left, m[:-1, -1]))
            yield pd.DataFrame({"symbol": batch["symbol"], "weights": [w[1:] for w in found], "intercept": [w[0] for w in found]})

    solved = sums.mapInPandas(solve, "symbol string, weights array<double>, intercept double")
    return scales.join(solved, "symbol", "left").select(
        "symbol", "rows", "until", "scales", "y_scale", F.coalesce("weights", F.array_repeat(F.lit(0.0), size)).alias("weights"),
        F.coalesce("intercept", F.lit(0.0)).alias("intercept"))


def save_pair_models(models: DataFrame, path: str) -> DataFrame:
    """Write fitted models to a new folder and continue from the written table."""
    models.write.parquet(path)
    return load_pair_models(models.sparkSession, path)


def load_pair_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def pair_forecasts(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with ``forecast``, the move from the previous close that the symbol's own model expects; null without a model."""
    terms = F.zip_with("x", F.arrays_zip("scales", "weights"), lambda x, m: scaled(x, m["scales"], FEATURE_LIMIT) * m["weights"])
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) + F.col("intercept")
    known = rows.join(models.select("symbol", "scales", "y_scale", "weights", "intercept"), "symbol", "left")
    return known.withColumn("forecast", F.when(F.col("weights").isNotNull(), total * F.coalesce("y_scale", F.lit(0.0))))


def pair_backtest(forecasts: DataFrame, thresh: float = 2.5, slip: float = 0.3) -> DataFrame:
    """Profit of trading each hour in the direction that its forecast gives at the open."""
    unit = F.when(is_jpy("symbol"), 100.0).otherwise(1.0)
    d = forecasts.select("symbol", "ts", "forecast", (F.coalesce(F.col("before") + F.col("forecast") - F.col("open"), F.lit(0.0)) / unit).alias("expected"),
                         (F.coalesce(F.col("close") - F.col("open"), F.lit(0.0)) / unit).alias("actual"))
    return d.withColumn("pnl", pnl(F.col("expected"), F.col("actual"), thresh, slip))
