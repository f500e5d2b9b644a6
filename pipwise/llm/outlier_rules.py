"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a short vector of style ratios. For every (language, source) group the
minimum-covariance-determinant estimate of centre and scatter is found by concentration
steps: keep the half of the rows nearest to the current estimate, re-estimate from those, repeat.
Of several starts the one with the least determinant wins, so that copies of one odd text cannot
pull the estimate to themselves while they are fewer than half of the rows.
A row whose Mahalanobis distance from its group is too large is rejected. Everything is
grouped sums and approximate quantiles, so a source with most of the rows is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.storage import stored
from pipwise.llm.text_stats import style_vector, text_stats

#: Least standard deviation of each ratio of ``style_vector``: smaller differences never count as odd.
LEAST_SD = (0.08, 0.25, 0.2, 0.15, 0.08, 0.12)
#: Median of the chi-squared distribution with six degrees of freedom.
CHI2_MEDIAN = 5.348
#: Its 97.5% quantile: rows within it take part in the final estimate.
CHI2_EDGE = 14.449


def base_failed(stats: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])


def measure(docs: DataFrame, text: str = "text", into: str = "_stats") -> DataFrame:
    return docs.withColumn(into, text_stats(F.col(text)))


def _group_key(*columns: str) -> Column:
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def _distance(x: list[Column], mean: Column, inverse: Column) -> Column:
    p = len(x)
    d = [x[i] - mean[i] for i in range(p)]
    return sum((d[i] * d[j] * inverse[i * p + j] * (1.0 if i == j else 2.0) for i in range(p) for j in range(i, p)), F.lit(0.0))


def _inverse(params: DataFrame, p: int) -> DataFrame:
    """Replace the covariance in ``s`` (``p * p`` values) by its inverse, sweeping one pivot after another; ``log_det`` is that of the covariance."""
    params = params.withColumn("log_det", F.lit(0.0))
    for k in range(p):
        s = F.col("s")

        def cell(i: int, j: int, k: int = k, s: Column = s) -> Column:
            pivot = s[k * p + k]
            if i == k and j == k:
                return -1.0 / pivot
            if i == k or j == k:
                return s[i * p + j] / pivot
            return s[i * p + j] - s[i * p + k] * s[k * p + j] / pivot

        params = params.withColumns({"log_det": F.col("log_det") + F.log(s[k * p + k]), "s": F.array(*[cell(i, j) for i in range(p) for j in range(p)])})
    return params.withColumn("s", F.transform("s", lambda v: -v))


def _estimate(kept: DataFrame, keys: list[str], p: int, least_sd: tuple[float, ...]) -> DataFrame:
    """``mean``, inverse scatter ``s`` and ``log_det`` of the rows of each ``keys``."""
    x = [F.col("x")[i] for i in range(p)]
    sums = kept.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(p)],
        *[F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)])
    n = F.col("n")

    def cov(i: int, j: int) -> Column:
        i, j = min(i, j), max(i, j)
        c = F.col(f"s{i}_{j}") / n - F.col(f"s{i}") * F.col(f"s{j}") / (n * n)
        return F.greatest(c, F.lit(0.0)) + least_sd[i] ** 2 if i == j else c

    return _inverse(sums.select(*keys, F.array(*[F.col(f"s{i}") / n for i in range(p)]).alias("mean"),
                                F.array(*[cov(i, j) for i in range(p) for j in range(p)]).alias("s")), p)


def _spread(rows: DataFrame, params: DataFrame, distance: Column) -> DataFrame:
    """``params`` with ``spread``, by which distances are divided to have the median that they should have."""
    near = rows.join(params, "g").groupBy("g").agg(F.percentile_approx(distance, 0.5, 1000).alias("d"))
    return stored(params.join(near, "g").withColumn("spread", F.greatest(F.lit(1.0), F.col("d") / CHI2_MEDIAN)).drop("d"), "scatter")


def fit_scatter(rows: DataFrame, p: int, least_sd: tuple[float, ...], share: float = 0.5, steps: int = 3, starts: int = 5) -> DataFrame:
    """Centre ``mean``, inverse scatter ``s`` and ``spread`` for each ``g`` of ``rows`` (``g``, ``x`` array of ``p``).

    One start is the median, the others are rows drawn by a hash of their values, so copies count once.
    """
    x = [F.col("x")[i] for i in range(p)]
    drawn = [F.min(F.struct(F.xxhash64("x", F.lit(k)).alias("h"), F.col("x"))).alias(f"r{k}") for k in range(1, starts)]
    quartiles = rows.groupBy("g").agg(*[F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)], *drawn)

    def start(k: int) -> Column:
        sd = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(least_sd[i])) if k == 0 else F.lit(least_sd[i]) for i in range(p)]
        mean = F.col(f"r{k}")["x"] if k else F.array(*[F.col(f"q{i}")[1] for i in range(p)])
        inverse = F.array(*[1.0 / F.pow(sd[i], 2) if i == j else F.lit(0.0) for i in range(p) for j in range(p)])
        return F.struct(F.lit(k).alias("start"), mean.alias("mean"), inverse.alias("s"))

    params = quartiles.select("g", F.inline(F.array(*[start(k) for k in range(starts)])))
    distance = _distance(x, F.col("mean"), F.col("s"))
    for _ in range(steps):
        params = stored(params, "scatter")
        near = rows.join(params, "g").select("g", "start", "x", distance.alias("d"))
        limit = stored(near.groupBy("g", "start").agg(F.percentile_approx("d", share, 1000).alias("limit")), "limits")
        params = _estimate(near.join(limit, ["g", "start"]).filter("d <= limit"), ["g", "start"], p, least_sd)
    best = stored(params, "scatter").groupBy("g").agg(F.min(F.struct("log_det", "start", "mean", "s")).alias("b")).select("g", "b.mean", "b.s")
    # Half of the rows give a rough scatter; all that are no outliers by it give the final one.
    regular = rows.join(_spread(rows, stored(best, "scatter"), distance), "g").filter(distance <= CHI2_EDGE * F.col("spread")).select("g", "x")
    return _spread(rows, stored(_estimate(regular, ["g"], p, least_sd).drop("log_det"), "scatter"), distance)


def judge(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"), stats: str = "_stats",
          limit: float = 45.0, min_rows: int = 200, into: str = "_verdict", fit_on: DataFrame | None = None) -> DataFrame:
    """Add struct ``into``: ``base_failed``, ``distance`` (null if not judged) and ``kept``.

    The estimates come from ``fit_on`` (by default ``measured``), which is read several times and
    should be a stored table of the groups and counts of the same rows. Groups with fewer than
    ``min_rows`` usable rows are pooled per first group column, then all together; if even that
    pool is too small, its rows pass. Null group values form groups of their own. Rows that
    fail the fixed limits take no part in the estimates.
    """
    s = F.col(stats)
    p = len(LEAST_SD)
    vector = F.array(*style_vector(s))
    usable = (measured if fit_on is None else fit_on).select(_group_key(*groups).alias("own"), _group_key(groups[0]).alias("wide"),
                             vector.alias("x"), base_failed(s).alias("bad")).filter(~F.col("bad"))
    sizes = usable.groupBy("own", "wide").count()
    small = sizes.filter(F.col("count") < min_rows)
    pooled = small.groupBy("wide").agg(F.sum("count").alias("pool"))
    named = stored(sizes.join(pooled, "wide", "left").select(
        "own", F.when(F.col("count") >= min_rows, F.col("own"))
        .when(F.col("pool") >= min_rows, F.col("wide")).otherwise(F.lit("")).alias("g")), "groups")
    rows = usable.join(named, "own").select("g", "x")
    enough = rows.groupBy("g").count().filter(F.col("count") >= min_rows).select("g")
    params = fit_scatter(rows, p, LEAST_SD).join(enough, "g", "left_semi")
    table = stored(named.join(params, "g").select(F.col("own").alias("_own"), F.struct("mean", "s", "spread").alias("_fit")), "fits")
    fit = F.col("_fit")
    distance = _distance(style_vector(s), fit["mean"], fit["s"]) / fit["spread"]
    out = measured.withColumn("_own", _group_key(*groups)).join(table, "_own", "left")
    out = out.withColumn(into, F.struct(base_failed(s).alias("base_failed"), distance.alias("distance")))
    v = F.col(into)
    kept = ~v["base_failed"] & F.coalesce(v["distance"] <= limit, F.lit(True))
    return out.withColumn(into, F.struct(v["base_failed"].alias("base_failed"), v["distance"].alias("distance"),
                                         kept.alias("kept"))).drop("_own", "_fit")


def apply_rules(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns.

    Null and empty texts have no words and are rejected. Repeated rows are judged alike.
    """
    measured = measure(docs, text)
    judged = judge(measured, groups, fit_on=stored(measured.select(*groups, "_stats"), "counts"))
    return judged.filter(F.col("_verdict")["kept"]).select(*docs.columns)
