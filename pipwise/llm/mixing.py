"""Repeat documents so that domains reach target shares of the tokens, without hard domain labels.

A word classifier fitted on labelled documents gives each document a probability for every domain.
Its rate (how often to use it) is found by projected gradient on the squared difference between the
expected tokens per domain and their targets, with rates held at or above a floor. A step needs one
sum per domain over all documents; the rates themselves are recomputed from the steps taken, so
nothing per document is ever gathered.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.storage import stored
from pipwise.llm.text_stats import let, words

#: Labelled documents used for fitting at most, drawn by a hash of their text, and word cells of the classifier.
LABELLED, CELLS = 20_000, 4096
#: As many words of evidence count in full; words of one text depend on each other.
EVIDENCE = 30.0


def _cells(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.pmod(F.xxhash64(w), F.lit(CELLS)).cast("int"))


def fit_domains(labelled: DataFrame, domains: list[str], text: str = "text", domain: str = "domain") -> np.ndarray:
    """Log chance of each word cell in each domain (cells by domains) from ``labelled``; other domains are ignored."""
    # Rows are chosen by hash alone, so that no task sorts whole texts; copies of the last text drawn come along.
    labelled = labelled.filter(F.col(domain).isin(domains)).withColumn("_h", F.xxhash64(text))
    last = labelled.select("_h").orderBy("_h").limit(LABELLED).agg(F.max("_h")).first()[0]
    drawn = labelled.filter(F.col("_h") <= F.lit(last))
    found = drawn.select(F.col(domain).alias("d"), F.explode(_cells(F.col(text))).alias("c")).groupBy("d", "c").count().collect()
    counts = np.full((CELLS, len(domains)), 0.5)
    for row in found:
        counts[row["c"], domains.index(row["d"])] += row["count"]
    return np.log(counts / counts.sum(axis=0))


def _constants(values: np.ndarray) -> Column:
    return F.split(F.lit(",".join(f"{v:.4f}" for v in values)), ",").cast("array<double>")


def posteriors(text: Column, weights: np.ndarray) -> Column:
    """Struct ``n`` (words) and ``p`` (a probability per domain; equal ones for a text without words)."""
    k = weights.shape[1]
    centred = weights - weights.mean(axis=1, keepdims=True)

    def total(cells: Column, i: int) -> Column:
        return F.aggregate(cells, F.lit(0.0), lambda s, c: s + F.get(_constants(centred[:, i]), c))

    def score(cells: Column) -> Column:
        damp = F.lit(EVIDENCE) / F.greatest(F.lit(EVIDENCE), F.size(cells))
        sums = F.array(*[total(cells, i) * damp for i in range(k)])
        shares = let(let(sums, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s)))),
                     lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))
        return F.struct(F.size(cells).cast("double").alias("n"), shares.alias("p"))

    return let(_cells(text), score)


def solve_rates(rows: DataFrame, target: np.ndarray, floor: float = 0.0, steps: int = 12, close: float = 1e-3) -> list[list[float]]:
    """Gradient steps (one weight per domain each) for ``rows`` (struct ``_d`` of ``posteriors``).

    ``target`` holds shares. The total is the least at which no domain has to shrink, so that with
    reachable targets about every document is used at least once. Steps are scaled by the inverse of
    the matrix of shared tokens, the metric in which one step would do if no rate met the floor.
    """
    k = len(target)
    p, n = [F.col("_d")["p"][i] for i in range(k)], F.col("_d")["n"]
    sums = rows.agg(*[F.sum(n * p[i]) for i in range(k)], *[F.sum(n * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
    if sums[0] is None:
        return []
    now, shared = np.array(sums[:k]), np.array(sums[k:]).reshape(k, k)
    wanted = target * (now[target > 0] / target[target > 0]).max()
    metric = np.linalg.pinv(shared + 1e-9 * np.trace(shared) * np.eye(k))
    taken: list[list[float]] = []
    for _ in range(steps):
        gap = now - wanted
        if np.abs(gap).max() <= close * wanted.sum():
            break
        taken.append((metric @ gap).tolist())
        now = np.array(rows.agg(*[F.sum(n * p[i] * rate(F.col("_d"), taken, floor)) for i in range(k)]).first())
    else:
        if np.abs(now - wanted).max() > close * wanted.sum():
            warnings.warn(f"the target shares were not reached in {steps} steps", stacklevel=2)
    return taken


def rate(domains: Column, taken: list[list[float]], floor: float = 0.0) -> Column:
    """How often to use a document: its rate after the steps ``taken``, each followed by the projection."""
    out = F.lit(1.0)
    for step in taken:
        out = F.greatest(F.lit(floor), out - sum((F.lit(w) * domains["p"][i] for i, w in enumerate(step)), F.lit(0.0)))
    return out


def mix(docs: DataFrame, labelled: DataFrame, target: dict[str, float], text: str = "text", domain: str = "domain", floor: float = 0.0, prefix: str = "") -> DataFrame:
    """``docs`` with ``rate``, ``copies`` and ``domains`` (name to probability), their names after ``prefix``; columns of these names are replaced.

    ``copies`` is the rate rounded up or down, by a hash of the text, so that it is right on average.
    Tokens are counted as words. A null or empty text belongs to every domain alike and counts no tokens.
    """
    names = sorted(target)
    share = np.array([target[d] for d in names], float)
    weights = fit_domains(labelled, names, text, domain)
    rows = stored(docs.withColumn("_d", posteriors(F.col(text), weights)), "domains")
    taken = solve_rates(rows, share / share.sum(), floor)
    chance = F.pmod(F.xxhash64(text, F.lit("copies")), F.lit(1_000_003)) / 1_000_003.0
    named = F.map_from_arrays(F.array(*map(F.lit, names)), F.col("_d")["p"])
    out = rows.withColumn(f"{prefix}rate", rate(F.col("_d"), taken, floor)).withColumn(f"{prefix}domains", named)
    return out.withColumn(f"{prefix}copies", F.floor(F.col(f"{prefix}rate") + chance).cast("int")).drop("_d")


def repeat(mixed: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """Each row as often as its ``copies`` (the name after ``prefix``) say."""
    copies = F.col(f"{prefix}copies")
    return mixed.filter(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*columns)
