"""Training matrix, frozen-parameter inference, network scoring, robust fits,
walk-forward evaluation and saved model state.

Features stay packed, one row per series and hour, until the last step, where the values of
each symbol and hour are gathered into one array in a frozen column order. A feature has the same
place for every symbol, so the width does not grow with the symbols. Fitted parameters (scales, column order, weights) are the only
things brought to the driver; their size follows the feature spec, not the data.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pipwise.operators import bars, features, indicators

DEFAULT_HIDDEN = 512
# Calendar flags appended to the features of the robust fits.
CALENDAR_INPUTS = ["month_start", "month_end", "quarter_start", "quarter_end"]


@dataclasses.dataclass
class FeatureSpec:
    """What the training matrix holds and how it is normalised."""

    symbols: list[str] | None = None
    indicators: str | list[str] = "fx"
    shifts: list[int] = dataclasses.field(default_factory=lambda: list(features.SHIFTS))
    windows: list[int] = dataclasses.field(default_factory=lambda: list(features.WINDOWS))
    feature_quantile: float = 0.999
    feature_clip: float = 2.5
    target_quantile: float = 0.995
    target_clip: float = 1.1
    target_base: str = "mid"
    decision_threshold: float = 2.5
    lin_exceptions: list[str] = dataclasses.field(default_factory=list)
    log_exceptions: list[str] = dataclasses.field(default_factory=list)
    start: str | None = None

    def places(self) -> list[str]:
        """What each series is expanded to, in the order of the packed features."""
        return features.places(self.shifts, self.windows)

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        return cls(**json.loads(text))


def _same(df: DataFrame) -> DataFrame:
    return df


def _restrict(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    return df if not symbols else df.filter(F.col("symbol").isin(list(symbols)))


def signed_log_features(hb: DataFrame, mb: DataFrame, spec: FeatureSpec,
                        stage: Callable[[DataFrame], DataFrame] = _same) -> tuple[DataFrame, DataFrame]:
    """Enriched hours and their packed ``-lin``/``-log`` features for the spec's symbols."""
    hb, mb = _restrict(hb, spec.symbols), _restrict(mb, spec.symbols)
    names = indicators.resolve(spec.indicators)
    names = [n for n in names if n not in indicators.VOLUME_INDICATORS]
    eh = stage(bars.enriched_hours(hb, mb))
    wide = stage(indicators.price_indicators(bars.drop_invalid(hb), names, stage=stage, hours=eh))
    ex = stage(features.feature_expansion(eh, wide, names, spec.shifts, spec.windows, stage=stage, packed=True))
    return eh, features.symlog_features(ex, spec.lin_exceptions, spec.log_exceptions, names=spec.places())


def fit_feature_scales(feats: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``symbol, feature, scale, n`` of the packed features; a feature is named ``{series}-{place}``, without the symbol."""
    fitted = features.fit_abs_quantile(feats, ["symbol", "series"], "values", spec.feature_quantile, names=spec.places())
    return fitted.select("symbol", F.concat_ws("-", "series", "place").alias("feature"), "scale", "n")


def scale_features(feats: DataFrame, scales: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The packed features with scaled ``values``."""
    split = F.split("feature", "-", 2)
    parts = scales.select("symbol", split[0].alias("series"), split[1].alias("place"), "scale")
    out = features.apply_scale(feats, parts, ["symbol", "series"], "values", spec.feature_clip, names=spec.places())
    return out.select("symbol", "ts", "series", F.col("value_scaled").alias("values"))


def column_order(scales: DataFrame) -> list[str]:
    """Frozen feature order: the fitted feature names, sorted (parameter-sized)."""
    return sorted(r.feature for r in scales.select("feature").distinct().collect())


def assemble(spark: SparkSession, packed: DataFrame, order: Sequence[str], places: Sequence[str]) -> DataFrame:
    """One array per symbol and hour in ``order``; ``complete`` when every feature is present and non-null.

    Features of a series that follow each other in ``order`` travel as one array.
    """
    at = {name: i for i, name in enumerate(places)}
    runs: list[tuple[str, int, list[int]]] = []
    for i, name in enumerate(order):
        series, place = name.split("-", 1)
        if not runs or runs[-1][0] != series:
            runs.append((series, i, []))
        runs[-1][2].append(at[place])
    idx = spark.createDataFrame(runs, "series string, idx int, places array<int>")
    j = packed.join(F.broadcast(idx), "series").withColumn("values", F.transform("places", lambda p: F.col("values")[p]))
    g = j.groupBy("symbol", "ts").agg(F.sort_array(F.collect_list(F.struct("idx", "values"))).alias("_v"))
    g = g.select("symbol", "ts", F.flatten("_v.values").alias("_v"))
    vec = F.col("_v")
    complete = (F.size("_v") == len(order)) & F.forall(vec, lambda x: x.isNotNull())
    return g.select("symbol", "ts", vec.alias("features"), complete.alias("complete"))


def time_codes(eh: DataFrame) -> DataFrame:
    """Calendar flags and weekday/hour codes (order of first appearance) per hour."""
    cal = features.calendar_features(eh).drop("symbol").distinct()
    codes = features.category_encoding(eh)
    wk = codes.filter(F.col("kind") == "weekday").select(F.col("value").alias("weekday"),
                                                         F.col("code").alias("weekday_code"))
    hr = codes.filter(F.col("kind") == "hour").select(F.col("value").alias("hour"), F.col("code").alias("hour_code"))
    return cal.join(F.broadcast(wk), "weekday").join(F.broadcast(hr), "hour")


def targets(eh: DataFrame, spec: FeatureSpec) -> DataFrame:
    import datetime as dt

    start = dt.datetime.fromisoformat(spec.start) if spec.start else None
    t = features.forward_target(eh, spec.target_base, start)
    return features.target_scale(t, spec.target_quantile, spec.target_clip)


@dataclasses.dataclass
class TrainingSet:
    rows: DataFrame
    feature_scales: DataFrame
    order: list[str]
    spec: FeatureSpec


def training_set(spark: SparkSession, hb: DataFrame, mb: DataFrame, spec: FeatureSpec,
                 stage: Callable[[DataFrame], DataFrame] = _same) -> TrainingSet:
    """Each spec symbol's normalised features per hour with its scaled next-hour target and the
    hour's calendar codes; hours in which that symbol lacks a feature are dropped."""
    eh, feats = signed_log_features(hb, mb, spec, stage)
    scales = stage(fit_feature_scales(feats, spec))
    order = column_order(scales)
    vec = stage(assemble(spark, scale_features(feats, scales, spec), order, spec.places()))
    rows = targets(eh, spec).join(vec.filter("complete").drop("complete"), ["symbol", "ts"]).join(time_codes(eh), "ts")
    return TrainingSet(rows, scales, order, spec)


def frozen_rows(spark: SparkSession, hb: DataFrame, mb: DataFrame, spec: FeatureSpec, scales: DataFrame,
                order: Sequence[str], lookback: int = 600,
                stage: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Frozen scales and order applied to each symbol's last ``lookback`` hours: features in
    training column order with calendar codes and current prices (``close`` and the target's base).
    ``complete`` tells whether every feature has a value."""
    recent = bars.latest_bars(_restrict(hb, spec.symbols), lookback).drop("rank")
    lo = recent.groupBy("symbol").agg(F.min("ts").alias("_lo"))
    mb_recent = mb.join(lo, "symbol").filter(F.col("ts") >= F.col("_lo")).drop("_lo")
    eh, feats = signed_log_features(recent, mb_recent, spec, stage)
    vec = assemble(spark, scale_features(feats, scales, spec), order, spec.places())
    prices = eh.select("symbol", "ts", *dict.fromkeys(["close", spec.target_base]))
    return vec.join(prices, ["symbol", "ts"]).join(time_codes(eh), "ts")


def inference_rows(spark: SparkSession, hb: DataFrame, mb: DataFrame, spec: FeatureSpec, scales: DataFrame,
                   order: Sequence[str], lookback: int = 600,
                   stage: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """The newest hour of each symbol in :func:`frozen_rows`; see its ``complete`` before scoring it."""
    rows = stage(frozen_rows(spark, hb, mb, spec, scales, order, lookback, stage))
    newest = rows.groupBy("symbol").agg(F.max("ts").alias("ts"))
    return rows.join(newest, ["symbol", "ts"])


# ---- network scoring -------------------------------------------------------------

def init_network(n_in: int, n_weekday: int, n_hour: int, emb_weekday: int, emb_hour: int,
                 n_hidden: int = DEFAULT_HIDDEN, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights of the scoring network: feature multipliers, two embeddings, three
    Linear -> PReLU -> BatchNorm layers and a linear output (Glorot-scaled, seeded)."""
    rng = np.random.default_rng(seed)
    w: dict[str, np.ndarray] = {"betas": np.ones(n_in), "em_weekday": rng.normal(size=(n_weekday, emb_weekday)),
                                "em_hour": rng.normal(size=(n_hour, emb_hour))}
    width = n_in + emb_weekday + emb_hour
    for k in (1, 2, 3):
        w[f"h{k}_w"] = rng.normal(scale=np.sqrt(2.0 / (width + n_hidden)), size=(width, n_hidden))
        w[f"h{k}_b"] = np.zeros(n_hidden)
        w[f"h{k}_prelu"] = np.array([0.25])
        w[f"h{k}_bn_mean"] = np.zeros(n_hidden)
        w[f"h{k}_bn_var"] = np.ones(n_hidden)
        w[f"h{k}_bn_gamma"] = np.ones(n_hidden)
        w[f"h{k}_bn_beta"] = np.zeros(n_hidden)
        width = n_hidden
    w["out_w"] = rng.normal(scale=np.sqrt(1.0 / n_hidden), size=(n_hidden, 1))
    w["out_b"] = np.zeros(1)
    return w


def hidden(w: dict[str, np.ndarray], x: np.ndarray, weekday: np.ndarray, hour: np.ndarray,
           layers: int = 3, last_raw: bool = False) -> np.ndarray:
    """Activations after ``layers`` hidden layers; with ``last_raw`` the last layer's
    PReLU output before its BatchNorm (what the BatchNorm statistics are fitted on)."""
    z = np.concatenate([x * w["betas"], w["em_weekday"][weekday], w["em_hour"][hour]], axis=1)
    for k in range(1, layers + 1):
        z = z @ w[f"h{k}_w"] + w[f"h{k}_b"]
        z = np.where(z >= 0, z, w[f"h{k}_prelu"][0] * z)
        if last_raw and k == layers:
            return z
        z = (z - w[f"h{k}_bn_mean"]) / np.sqrt(w[f"h{k}_bn_var"] + 1e-5) * w[f"h{k}_bn_gamma"] + w[f"h{k}_bn_beta"]
    return z


def forward(w: dict[str, np.ndarray], x: np.ndarray, weekday: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """The network in evaluation mode (dropout off, BatchNorm with running statistics)."""
    return (hidden(w, x, weekday, hour) @ w["out_w"] + w["out_b"]).reshape(-1)


def _pieces(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """``batches`` cut to at most ``rows`` rows. A row has thousands of features, and the network keeps several copies of them."""
    for pdf in batches:
        for a in range(0, len(pdf), rows):
            yield pdf.iloc[a : a + rows]


def _inputs(pdf, w):
    x = np.stack(pdf["features"].to_numpy()).astype(float)
    wk = np.clip(pdf["weekday_code"].to_numpy(dtype=int), 0, len(w["em_weekday"]) - 1)
    hr = np.clip(pdf["hour_code"].to_numpy(dtype=int), 0, len(w["em_hour"]) - 1)
    return x, wk, hr


def _layer_sums(rows: DataFrame, w: dict[str, np.ndarray], layer: int, gram: bool) -> np.ndarray | None:
    """A matrix summed over all rows: sums, squares and count of a layer's raw activations, or the
    ridge normal equations of the output layer (its last column belongs to the target).

    Each partition gives its matrix line by line. Spark adds up equal lines, so the driver gets one
    matrix of the layer's width, however many partitions there are.
    """
    bw = rows.sparkSession.sparkContext.broadcast(w)

    def run(batches):
        ww = bw.value
        total = None
        for pdf in _pieces(batches):
            x, wk, hr = _inputs(pdf, ww)
            if gram:
                h = np.concatenate([hidden(ww, x, wk, hr), np.ones((len(x), 1))], axis=1)
                part = h.T @ np.column_stack([h, pdf["y_scaled"].to_numpy(dtype=float)])
            else:
                h = hidden(ww, x, wk, hr, layers=layer, last_raw=True)
                part = np.stack([h.sum(axis=0), (h * h).sum(axis=0), np.full(h.shape[1], float(len(h)))])
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(pdf):
        return pd.DataFrame({"line": pdf["line"][:1], "sums": [np.sum(np.stack(pdf["sums"].to_numpy()), axis=0)]})

    schema = "line int, sums array<double>"
    src = rows.select("features", "weekday_code", "hour_code", "y_scaled").filter(F.col("y_scaled").isNotNull())
    lines = src.mapInPandas(run, schema).groupBy("line").applyInPandas(add, schema).collect()
    return np.array([r.sums for r in sorted(lines, key=lambda r: r.line)]) if lines else None


def fit_network(rows: DataFrame, w: dict[str, np.ndarray], l2: float = 1.0) -> dict[str, np.ndarray]:
    """Fit the network's data-dependent parts in distributed passes: each hidden layer's
    BatchNorm running mean and variance, then the output layer as a ridge regression of
    ``y_scaled`` on the final activations. The hidden weights keep their seeded values."""
    w = {k: v.copy() for k, v in w.items()}
    for k in (1, 2, 3):
        sums = _layer_sums(rows, w, k, gram=False)
        if sums is None:
            return w
        mean = sums[0] / sums[2]
        w[f"h{k}_bn_mean"], w[f"h{k}_bn_var"] = mean, np.maximum(sums[1] / sums[2] - mean * mean, 0.0)
    sums = _layer_sums(rows, w, 3, gram=True)
    beta = np.linalg.solve(sums[:, :-1] + l2 * np.eye(len(sums)), sums[:, -1])
    w["out_w"], w["out_b"] = beta[:-1].reshape(-1, 1), beta[-1:].copy()
    return w


def score(rows: DataFrame, weights: dict[str, np.ndarray], out: str = "prediction") -> DataFrame:
    """Score ``features`` with the network over Arrow batches; weights are broadcast once."""
    spark = rows.sparkSession
    bw = spark.sparkContext.broadcast(weights)
    schema = StructType([*rows.schema.fields, StructField(out, DoubleType())])

    def run(batches):
        w = bw.value
        for pdf in _pieces(batches):
            x, wk, hr = _inputs(pdf, w)
            yield pdf.assign(**{out: forward(w, x, wk, hr)})

    return rows.mapInPandas(run, schema=schema)


def network_for(ts: TrainingSet, n_hidden: int = DEFAULT_HIDDEN, seed: int = 7) -> dict[str, np.ndarray]:
    codes = ts.rows.agg(F.max("weekday_code").alias("w"), F.max("hour_code").alias("h")).first()
    nw, nh = int(codes.w or 0) + 1, int(codes.h or 0) + 1
    return init_network(len(ts.order), nw, nh, min(30, max(1, round(nw / 2))), min(30, max(1, round(nh / 2))),
                        n_hidden, seed)


# ---- robust fits -------------------------------------------------------------------

def design(rows: DataFrame) -> DataFrame:
    """MLlib design matrix: features plus calendar flags as one vector, label y_scaled."""
    from pyspark.ml.functions import array_to_vector

    extra = F.array(*[F.col(c).cast("double") for c in CALENDAR_INPUTS])
    return rows.withColumn("fvec", array_to_vector(F.concat("features", extra))).withColumn("label", F.col("y_scaled"))


def fit_robust(train: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    """Huber regression of the scaled target (distributed L-BFGS in MLlib)."""
    from pyspark.ml.regression import LinearRegression

    lr = LinearRegression(featuresCol="fvec", labelCol="label", loss="huber", regParam=reg_param,
                          elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    return lr.fit(design(train).filter(F.col("label").isNotNull()))


def time_folds(rows: DataFrame, n_folds: int = 4) -> DataFrame:
    """Expanding walk-forward folds over the rows' own time span: the span is cut into
    ``n_folds + 1`` slices; fold i trains on slices 0..i and tests on slice i+1."""
    span = rows.agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
    width = (F.unix_micros("b") - F.unix_micros("a") + 1) / (n_folds + 1)
    sl = rows.crossJoin(F.broadcast(span)).withColumn(
        "_slice", F.least(F.floor((F.unix_micros("ts") - F.unix_micros("a")) / width), F.lit(n_folds)).cast("int"))
    folds = rows.sparkSession.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    j = sl.crossJoin(F.broadcast(folds)).filter(F.col("_slice") <= F.col("fold") + 1)
    role = F.when(F.col("_slice") <= F.col("fold"), F.lit("train")).otherwise(F.lit("test"))
    return j.withColumn("role", role).drop("_slice", "a", "b")


def evaluate(pred: DataFrame, thresh_pips: float, cost_pips: float = 0.7) -> list[Column]:
    """MAE, R squared, backtest profit and trade count of predictions against targets."""
    e = F.col("prediction") - F.col("label")
    expected = F.col("prediction") * F.col("scale")
    jpy = F.upper(F.trim("symbol")).endswith("JPY")
    th = F.when(jpy, F.lit(thresh_pips * 1e-2)).otherwise(F.lit(thresh_pips * 1e-4))
    cost = F.when(jpy, F.lit(cost_pips * 1e-2)).otherwise(F.lit(cost_pips * 1e-4))
    pnl = F.when(F.abs(expected) < th, F.lit(0.0)).otherwise(F.col("y") * F.signum(expected) - cost)
    return [F.avg(F.abs(e)).alias("mae"), (1 - F.avg(e * e) / F.var_pop("label")).alias("r2"),
            F.sum(pnl).alias("profit"), F.count_if(pnl != 0).alias("trades"), F.count(F.lit(1)).alias("test_rows")]


def walk_forward_evaluation(rows: DataFrame, spec: FeatureSpec, n_folds: int = 4, reg_param: float = 0.01
                            ) -> tuple[DataFrame, dict[int, object]]:
    """Fit one robust regressor per fold, score its test slice and report per fold."""
    folded = time_folds(rows, n_folds)
    spark = rows.sparkSession
    reports, models = [], {}
    for i in range(n_folds):
        train = folded.filter((F.col("fold") == i) & (F.col("role") == "train"))
        test = folded.filter((F.col("fold") == i) & (F.col("role") == "test"))
        if train.limit(2).count() < 2:
            continue
        m = fit_robust(train, reg_param)
        models[i] = m
        pred = m.transform(design(test))
        rep = pred.agg(*evaluate(pred, spec.decision_threshold)).withColumn("fold", F.lit(i)) \
            .withColumn("train_rows", F.lit(train.count()).cast("long"))
        reports.append(rep)
    if not reports:
        empty = "fold int, train_rows bigint, test_rows bigint, mae double, r2 double, profit double, trades bigint"
        return spark.createDataFrame([], empty), models
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("fold", "train_rows", "test_rows", "mae", "r2", "profit", "trades"), models


def earliest_rows(rows: DataFrame, tts: float = 0.8) -> DataFrame:
    """``rows`` with ``_train``, true for the first ``tts`` of each symbol's hours.

    Only the last such hour of each symbol is joined, so the feature arrays stay where they are."""
    from pipwise.functions.sequence import ordered

    d = ordered(rows.select("symbol", "ts").distinct())
    until = d.groupBy("symbol").agg(F.max(F.when(F.col("pos") < F.floor(F.col("n_rows") * tts), F.col("ts"))).alias("_until"))
    return rows.join(F.broadcast(until), "symbol").withColumn("_train", F.coalesce(F.col("ts") <= F.col("_until"), F.lit(False))).drop("_until")


def leaderboard(rows: DataFrame, spec: FeatureSpec, reg_params: Sequence[float] = (0.001, 0.01, 0.1),
                top_k: int | None = None, tts: float = 0.8, order: Sequence[str] | None = None) -> DataFrame:
    """Repeated fits (one per regularisation), ranked by test loss, with R squared, profit
    and the absolute weights, largest first, as feature importance (``top_k`` of them or all; named when ``order``, the
    training column order, is given)."""
    spark = rows.sparkSession
    r = earliest_rows(rows, tts)
    out = []
    train = r.filter("_train")
    fits = train.filter(F.col("y_scaled").isNotNull()).limit(2).count() >= 2
    for run, reg in enumerate(reg_params):
        if not fits:
            break
        m = fit_robust(train, reg)
        pred = m.transform(design(r.filter(~F.col("_train"))))
        met = pred.agg(*evaluate(pred, spec.decision_threshold)).first()
        coefs = np.abs(m.coefficients.toArray())
        top = [int(i) for i in np.argsort(-coefs)[:top_k]]
        names = list(order or []) + CALENDAR_INPUTS
        out.append((run, float(reg), met.mae, met.r2, met.profit, int(met.trades or 0),
                    [names[i] if order and i < len(names) else str(i) for i in top], [float(coefs[i]) for i in top]))
    lb = spark.createDataFrame(out, "run int, reg_param double, mae double, r2 double, profit double, trades bigint, "
                                    "top_features array<string>, top_abs_weight array<double>")
    from pyspark.sql import Window

    return lb.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), "run")))


# ---- saved state ------------------------------------------------------------------

class StateExists(RuntimeError):
    """A model state is already saved at the target folder."""


def save_state(spark: SparkSession, path: str, spec: FeatureSpec, scales: DataFrame, order: Sequence[str],
               weights: dict[str, np.ndarray]) -> None:
    """Save spec (JSON), fitted scales and column order (tables) and weights (a table of
    flattened arrays). An existing state is never overwritten."""
    from pipwise.streaming.bars import path_exists

    if path_exists(spark, path):
        raise StateExists(f"model state already saved at {path}")
    spark.createDataFrame([(spec.to_json(),)], "spec string").write.mode("errorifexists").json(f"{path}/spec")
    scales.select("symbol", "feature", "scale").write.mode("errorifexists").parquet(f"{path}/scales")
    spark.createDataFrame([(i, n) for i, n in enumerate(order)], "idx int, feature string") \
        .write.mode("errorifexists").parquet(f"{path}/order")
    wrows = [(k, list(v.shape), [float(x) for x in v.reshape(-1)]) for k, v in weights.items()]
    spark.createDataFrame(wrows, "name string, shape array<int>, values array<double>") \
        .write.mode("errorifexists").parquet(f"{path}/weights")


def load_state(spark: SparkSession, path: str):
    spec = FeatureSpec.from_json(spark.read.json(f"{path}/spec").first().spec)
    scales = spark.read.parquet(f"{path}/scales")
    order = [r.feature for r in spark.read.parquet(f"{path}/order").orderBy("idx").collect()]
    weights = {r.name: np.array(r["values"], dtype=float).reshape(r.shape)
               for r in spark.read.parquet(f"{path}/weights").collect()}
    return spec, scales, order, weights


def custom_target(eh: DataFrame, in_tx: Callable[[DataFrame], DataFrame],
                  predict: Callable[[DataFrame], DataFrame], out_tx: Callable[[DataFrame], Column]) -> DataFrame:
    """User hooks around a model: ``in_tx`` adds the target ``y`` to the hourly bars,
    ``predict`` adds ``prediction``, and ``out_tx`` turns it back into an expected change."""
    d = predict(in_tx(eh))
    return d.withColumn("expected", out_tx(d)).select("symbol", "ts", "y", "prediction", "expected")
