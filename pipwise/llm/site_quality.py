"""Quality classifier: what a document's own text says, weighed with how its site has done so far.

A logistic classifier turns the style ratios of a text into the probability that it is good.
Its mean over a site, and over each section of the site, is a posterior shrunk toward the level
above: sections toward their site, sites toward the whole corpus. The fewer documents a site has,
the less it moves the prior. The document itself is left out of the means that judge it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.outlier_rules import measure
from pipwise.llm.storage import stored
from pipwise.llm.text_stats import style_vector

#: Labelled rows that the classifier is fitted on at most, chosen by a hash of their id.
MAX_LABELLED = 20_000


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the last is the constant) by Newton steps with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def _features(stats: Column) -> list[Column]:
    x = style_vector(stats)
    return [*x, *[v * v for v in x], F.log(1.0 + stats["n_words"])]


def fit_text_classifier(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality",
                        stats: str = "_stats", max_labelled: int = MAX_LABELLED) -> list[float]:
    """Weights of the text classifier from documents whose id is in ``labels`` with 0 or 1.

    With no labelled row, or only one class, every text gets the share of good labels seen
    (one half without labels).
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_y"))
    rows = (measured.join(known, F.col(doc_id) == F.col("_id")).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
            .select("_y", F.array(*_features(F.col(stats))).alias("x")).toPandas())
    n = len(style_vector(F.col(stats))) * 2 + 1
    if rows["_y"].nunique() < 2:
        return [0.0] * n + [float(np.log((rows["_y"].sum() + 1) / (len(rows) - rows["_y"].sum() + 1)))]
    return fit_logistic(np.stack(rows["x"].to_numpy()), rows["_y"].to_numpy(float)).tolist()


def _logit(p: Column) -> Column:
    return F.log(p / (1.0 - p))


def _within(p: Column) -> Column:
    return F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))


def score(measured: DataFrame, weights: list[float], site: str = "source", section: str = "lang",
          stats: str = "_stats", strength: float = 50.0, cut: float = 0.25, into: str = "_quality",
          fit_on: DataFrame | None = None) -> DataFrame:
    """Add struct ``into``: ``p_text``, ``p_site``, ``p_section``, ``p_good`` and ``kept``.

    ``strength`` is the number of documents that a site or section needs to weigh as much as
    the level above it. The means are taken over ``fit_on`` (by default ``measured``), a table with the
    counts and sites of the same rows. Rows with a null site or section share one group each. A text without
    words is never kept.
    """
    x = _features(F.col(stats))
    p = _within(1.0 / (1.0 + F.exp(-sum((F.lit(w) * v for w, v in zip(weights, x)), F.lit(weights[-1])))))
    named = {"_p": p, "_site": F.to_json(F.array(F.col(site).cast("string"))),
             "_section": F.to_json(F.array(F.col(site).cast("string"), F.col(section).cast("string")))}
    out = measured.withColumns(named)
    seen = out if fit_on is None else fit_on.withColumns(named)
    sections = stored(seen.groupBy("_site", "_section").agg(F.sum("_p").alias("good"), F.count("*").alias("n")), "sections")
    prior = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    prior = min(max(0.5 if prior is None else prior, 1e-3), 1 - 1e-3)
    sites = sections.groupBy("_site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    sums = stored(sections.join(sites, "_site").select(
        "_section", F.struct("good", "n", "site_good", "site_n").alias("_sums")), "sites")
    s = F.col("_sums")
    p_site = (s["site_good"] - F.col("_p") + strength * prior) / (s["site_n"] - 1 + strength)
    out = out.join(sums, "_section").withColumn("_p_site", p_site)
    p_section = (s["good"] - F.col("_p") + strength * F.col("_p_site")) / (s["n"] - 1 + strength)
    out = out.withColumn("_p_section", p_section)
    odds = _logit(F.col("_p")) + _logit(_within(F.col("_p_section"))) - _logit(F.lit(prior))
    out = out.withColumn("_p_good", 1.0 / (1.0 + F.exp(-odds)))
    verdict = F.struct(F.col("_p").alias("p_text"), F.col("_p_site").alias("p_site"), F.col("_p_section").alias("p_section"),
                       F.col("_p_good").alias("p_good"),
                       ((F.col("_p_good") >= cut) & (F.col(stats)["n_words"] > 0)).alias("kept"))
    return out.withColumn(into, verdict).drop("_p", "_site", "_section", "_sums", "_p_site", "_p_section", "_p_good")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with the same columns."""
    measured = measure(docs)
    counts = stored(measured.select("doc_id", "source", "lang", "_stats"), "counts")
    scored = score(measured, fit_text_classifier(counts, labels), fit_on=counts)
    return scored.filter(F.col("_quality")["kept"]).select(*docs.columns)
