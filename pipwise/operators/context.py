"""Training rows in which a model of one symbol sees the whole market.

The features of a few context symbols are computed once, scaled, and put into one array per hour,
which every traded symbol's rows of that hour share. The width follows the context alone, so
trading another symbol changes no other symbol's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipwise.operators.features import CALENDAR, apply_scale, fit_abs_quantile

QUANTILE, LIMIT = 0.999, 2.5


def fit_context(features: DataFrame) -> DataFrame:
    """``feature, place, scale`` of every context feature, in name order; the scale is null for one that has no value at all."""
    scales = fit_abs_quantile(features, ["feature"], "value", QUANTILE).select("feature", "scale")
    named = features.select("feature").distinct().join(scales, "feature", "left")
    # One row for each feature, so a single window over them is small.
    return named.select("feature", (F.row_number().over(Window.orderBy("feature")) - 1).alias("place"), "scale")


def save_context(fitted: DataFrame, path: str) -> DataFrame:
    """Write places and scales to a new folder and continue from the written table."""
    fitted.write.parquet(path)
    return load_context(fitted.sparkSession, path)


def load_context(spark, path: str) -> DataFrame:
    return spark.read.schema("feature string, place int, scale double").parquet(path)


def context_vectors(features: DataFrame, fitted: DataFrame) -> DataFrame:
    """``ts`` and ``context``, the scaled features in their places, for each hour in which none is missing."""
    width = fitted.agg(F.count(F.lit(1)).alias("_width"))
    placed = apply_scale(features.join(fitted.select("feature", "place"), "feature"), fitted, ["feature"], "value", LIMIT)
    rows = placed.filter(F.col("value_scaled").isNotNull()).groupBy("ts").agg(
        F.sort_array(F.collect_list(F.struct("place", "value_scaled"))).alias("_v"))
    whole = rows.crossJoin(F.broadcast(width)).filter(F.size("_v") == F.col("_width"))
    return whole.select("ts", F.transform("_v", lambda x: x["value_scaled"]).alias("context"))


def context_training_rows(targets: DataFrame, vectors: DataFrame, calendar: Sequence[str] = tuple(CALENDAR)) -> DataFrame:
    """``targets`` (``symbol, ts, y, y_scaled``) with the context and the chosen ``calendar`` columns of their hour as ``features``."""
    dates = F.array(*[CALENDAR[c]("ts").cast("double") for c in CALENDAR if c in calendar]).cast("array<double>")
    hours = vectors.select("ts", F.concat("context", dates).alias("features"))
    return targets.select("symbol", "ts", "y", "y_scaled").join(hours, "ts").select("symbol", "ts", "y", "y_scaled", "features")
