"""Near-duplicate vectors by product quantisation, without misses.

Unit vectors are filed in inverted lists under their nearest coarse centre, and what is left of
each (the residual) is coded by the nearest codeword in every subspace. A query looks into every
list that can hold a vector close enough (by the bound between two neighbouring cells), adds up
table-lookup distances to the codes there, and allows for the known error of each code. What
remains is compared exactly. Lists are cut into blocks, so a full list is many small tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.llm.components import components
from pipwise.llm.storage import stored

#: Vectors that centres and codewords are fitted on at most, drawn by a hash of their values.
FIT_ROWS = 20_000
SUBSPACES, CODEWORDS, BLOCK = 8, 64, 1000
#: Pairs of vectors that a task compares at once, and vectors that it compares with all centres at once.
PAIRS, SLICE = 10_000, 500


def k_means(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """``k`` centres (fewer if ``x`` has fewer rows), started from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(steps):
        near = nearest(x, centres)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (centres**2).sum(1)
    return np.concatenate([np.argmin(square - 2 * x[a : a + SLICE] @ centres.T, axis=1) for a in range(0, max(1, len(x)), SLICE)])


class Quantiser:
    """Coarse centres and, per subspace, codewords for residuals."""

    def __init__(self, x: np.ndarray, lists: int):
        self.centres = k_means(x, lists)
        parts = np.array_split(np.arange(x.shape[1]), min(SUBSPACES, x.shape[1]))
        rest = x - self.centres[nearest(x, self.centres)]
        self.parts, self.words = parts, [k_means(rest[:, p], CODEWORDS) for p in parts]

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each coded vector is from the true one."""
        rest = x - self.centres[home]
        codes = np.column_stack([nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)])
        coded = np.column_stack([w[codes[:, i]] for i, w in enumerate(self.words)])
        order = np.argsort(np.concatenate(self.parts))
        return codes, np.linalg.norm(rest - coded[:, order], axis=1)

    def distances(self, query: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of each query to each coded vector of one list, summed from tables."""
        rest = query - self.centres[home]
        total = np.zeros((len(query), len(codes)))
        for i, (p, w) in enumerate(zip(self.parts, self.words)):
            table = ((rest[:, p][:, None] - w[None]) ** 2).sum(2)
            total += table[:, codes[:, i]]
        return total

    def lists_within(self, x: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector nearer than ``reach``: those whose border with the own cell is within it."""
        size = (self.centres**2).sum(1)
        square = (x**2).sum(1)[:, None] + size - 2 * x @ self.centres.T
        # Rounding may not bring centres nearer than they are, or a list could be missed.
        apart = np.sqrt(np.maximum(size[home][:, None] + size - 2 * self.centres[home] @ self.centres.T, 0) + 1e-12)
        own = square[np.arange(len(x)), home][:, None]
        return square - own <= 2 * apart * (reach + 1e-9)


def _links(nodes: DataFrame, cosine: float) -> DataFrame:
    """``a, n, b``: links found between ``nodes``, whose vectors all have one length. ``n`` adds up to the rows linked with ``a``, ``b`` is connected with it."""
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node")).limit(FIT_ROWS).select("v").toPandas()["v"]
    x = np.stack(sample.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    quantiser = Quantiser(x / np.linalg.norm(x, axis=1, keepdims=True), lists=int(np.clip(total // 2000, 8, 4096)))
    shared = nodes.sparkSession.sparkContext.broadcast(quantiser)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def unit(v: pd.Series) -> np.ndarray:
        x = np.stack(v.to_numpy()).astype(float)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (b[a : a + SLICE] for b in batches for a in range(0, len(b), SLICE)):
            x, q = unit(rows["v"]), shared.value
            home = nearest(x, q.centres)
            # Links between two lists are found from the one that comes first.
            probes = [np.flatnonzero(r[h:]) + h for r, h in zip(q.lists_within(x, home, reach), home)]
            yield rows[["node", "label", "v", "copies"]].assign(home=home, probes=probes)

    filed = stored(nodes.mapInPandas(file, "node long, label string, v array<double>, copies long, home int, probes array<int>"), "lists")
    # Blocks of a list, and of those that ask it: a block is copied only for as many askers as fill one.
    sizes = filed.groupBy("label", F.col("home").alias("list")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    asking = filed.select("label", F.explode("probes").alias("list")).groupBy("label", "list").agg(F.ceil(F.count("*") / (8 * BLOCK)).cast("int").alias("asks"))
    sizes = stored(sizes.join(asking, ["label", "list"]), "list-sizes")
    held = filed.withColumn("list", F.col("home")).join(sizes, ["label", "list"]).withColumn("part", F.pmod(F.xxhash64("node"), "n").cast("int"))
    held = held.withColumn("ask", F.explode(F.sequence(F.lit(0), F.col("asks") - 1)))
    asked = filed.withColumn("list", F.explode("probes")).join(sizes, ["label", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    asked = asked.withColumn("ask", F.pmod(F.xxhash64("node", F.lit(1)), "asks").cast("int"))
    columns = ["label", "list", "part", "ask", "node", "v", "copies", (F.col("home") != F.col("list")).alias("guest")]
    both = held.select(*columns, F.lit(False).alias("query")).union(asked.select(*columns, F.lit(True).alias("query")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        q, asking = shared.value, group["query"].to_numpy()
        x, copies, home = unit(group["v"]), group["copies"].to_numpy(), int(group["list"].iloc[0])
        here, there = x[asking], x[~asking]
        codes, error = q.encode(there, np.full(len(there), home))
        # Places in the sorted nodes stand for them, so the least place of a group is its least node.
        node, place = np.unique(group["node"].to_numpy(), return_inverse=True)
        own, other, guest = place[asking], place[~asking], group["guest"].to_numpy()[asking]
        linked, top, touched = np.zeros(len(node), dtype="int64"), np.arange(len(node)), np.zeros(len(node), dtype=bool)
        for a in range(0, len(here), 256):
            i, j = np.nonzero(np.sqrt(q.distances(here[a : a + 256], home, codes)) <= reach + error + 1e-9)
            i += a
            exact = np.concatenate([np.einsum("ij,ij->i", here[i[k : k + PAIRS]], there[j[k : k + PAIRS]]) >= cosine for k in range(0, len(i), PAIRS)] or [[]])
            i, j = i[exact.astype(bool)], j[exact.astype(bool)]
            differ = own[i] != other[j]
            i, j = i[differ], j[differ]
            np.add.at(linked, own[i], copies[~asking][j])
            # Members of this list ask for their own links here, but not for those to vectors of earlier lists.
            abroad = guest[i]
            np.add.at(linked, other[j[abroad]], copies[asking][i[abroad]])
            touched[own[i]] = touched[other[j]] = True
            starts = np.flatnonzero(np.diff(i, prepend=-1))
            for k, partners in zip(i[starts], np.split(other[j], starts[1:])):
                roots = np.append(partners, own[k])
                while (top[roots] != roots).any():
                    roots = top[roots]
                top[roots] = roots.min()
        while (top[top] != top).any():
            top = top[top]
        return pd.DataFrame({"a": node[touched], "n": linked[touched], "b": node[top[touched]]})

    return stored(both.groupBy("label", "list", "part", "ask").applyInPandas(link, "a long, n long, b long"), "links")


def similar_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows``.

    Rows with equal labels are linked if their cosine is at least ``cosine``. A null, zero or
    non-finite vector, or a null label, is linked with nothing, and vectors of different lengths are
    not linked with each other. ``component_id`` is the smallest id reachable over links and ``kept``
    is true for the row with that id. Repeated rows each count as one.
    """
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).cast("string").alias("label"))
    usable = F.col("v").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) \
        & F.exists("v", lambda c: c != 0)
    usable = F.coalesce(usable, F.lit(False))
    # Equal vectors are one node from here on.
    rows = stored(rows.withColumn("node", F.when(usable, F.xxhash64("label", F.transform("v", lambda c: c + F.lit(0.0))))), "vectors")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("copies")), "vector-nodes")
    links = nodes.sparkSession.createDataFrame([], "a long, n long, b long")
    # A vector without another of its length has no links.
    for width in nodes.groupBy(F.size("v").alias("w")).count().filter("count > 1").orderBy("w").collect():
        links = links.union(_links(nodes.filter(F.size("v") == width["w"]), cosine))
    found = nodes.select("node", "copies").join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left") \
        .join(components(links), "node", "left").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "node").alias("root"))
    named = stored(rows.select("vec_id", "node").join(found, "node", "left"), "named")
    least = stored(named.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("least")), "least")
    component = F.coalesce("least", "vec_id")
    return named.join(least, "root", "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                                                    F.col("vec_id").eqNullSafe(component).alias("kept"))
