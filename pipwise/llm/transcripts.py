"""Recover who speaks in a transcript, and write its turns in one canonical form.

A hidden Markov model has the roles as states. It sees, for each line, the speaker marker at its
start ("User:", "A:" and the like), how long it is, whether it asks something, and whether it opens
the transcript. Chances are counted from transcripts of known roles. Viterbi's best path is a chain
of (max, +) products, so a transcript is cut into blocks: each block gives a small matrix, the
matrices are chained, and every block then traces its own part. A transcript of any length is
many small tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.storage import stored

ROLES = ("system", "user", "assistant")
#: Speaker markers at the start of a line, by role.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|client|question|q|me|you",
    "assistant": "assistant|ai|bot|chatbot|agent|model|answer|a",
}
TURNS = 500
LENGTHS = (20, 40, 80, 160, 320, 640, 1280, 2560)
#: A marker is nearly proof, also where the examples held none.
MARKER_TRUST = 0.9999


def _marked(role: str) -> str:
    return rf"(?i)^\s*(?:[\[<(*#|]*\s*)(?:{MARKERS[role]})\s*[\])>*|]*\s*[:>\]|]\s*"


def features(text: Column) -> Column:
    """Struct ``marker`` (0 none, else the role's number from 1) and ``shape`` (length class, twice for questions)."""
    marker = F.lit(0)
    for i, role in enumerate(ROLES):
        marker = F.when(text.rlike(_marked(role)), i + 1).otherwise(marker)
    size = sum((F.coalesce(F.length(text) >= n, F.lit(False)).cast("int") for n in LENGTHS), F.lit(0))
    asks = F.coalesce(F.regexp_like(text, F.lit(r"\?\s*$")), F.lit(False)).cast("int")
    return F.struct(F.coalesce(marker, F.lit(0)).alias("marker"), (size * 2 + asks).alias("shape"))


def without_marker(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), "|".join(f"(?:{_marked(r)})" for r in ROLES), "")


def _blocked(turns: DataFrame) -> DataFrame:
    """``turns`` with ``block``, about ``TURNS`` neighbouring turn numbers of a transcript."""
    return turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS))


class SpeakerModel:
    """Log chances of a role after another (the last row: at the start) and of each observation."""

    def __init__(self, first: np.ndarray, after: np.ndarray, shape: np.ndarray):
        def rate(x: np.ndarray) -> np.ndarray:
            return np.log((x + 0.5) / (x + 0.5).sum(axis=-1, keepdims=True))

        k = len(ROLES)
        self.after, self.shape = rate(np.vstack([after, first])), rate(shape)
        told = np.where(np.eye(k, dtype=bool), MARKER_TRUST, (1 - MARKER_TRUST) / (k - 1))
        self.marker = np.log(np.column_stack([np.ones(k), told]))

    def seen(self, marker: np.ndarray, shape: np.ndarray) -> np.ndarray:
        return self.marker[:, marker].T + self.shape[:, shape].T

    def product(self, seen: np.ndarray) -> np.ndarray:
        """Best log chance of a block by what came before it (rows: role or start) and role at its end."""
        best = self.after + seen[0]
        for s in seen[1:]:
            best = (best[:, :, None] + self.after[None, :-1]).max(axis=1) + s
        return best

    def path(self, seen: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Best roles of a block. ``start``: best log chance by what came before it; ``end``: of all that follows, by last role."""
        best, back = (start[:, None] + self.after).max(axis=0) + seen[0], []
        for s in seen[1:]:
            step = best[:, None] + self.after[:-1]
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + s
        out = [int((best + end).argmax())]
        for b in back[::-1]:
            out.append(int(b[out[-1]]))
        return np.array(out[::-1])


def chain(products: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block of a transcript, ``start`` and ``end`` of ``SpeakerModel.path``."""
    k = len(ROLES)
    starts, ends = [np.append(np.full(k, -np.inf), 0.0)], [np.zeros(k)]
    for b in products[:-1]:
        starts.append(np.append((starts[-1][:, None] + b).max(axis=0), -np.inf))
    for b in products[:0:-1]:
        ends.append((b[:-1] + ends[-1]).max(axis=1))
    return list(zip(starts, ends[::-1]))


def fit_speakers(turns: DataFrame) -> SpeakerModel:
    """Count a model from ``conv_id, turn, role, text``. Turns are followed within blocks; other roles are ignored."""
    k = len(ROLES)
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.lower("role")).cast("int") - 1
    rows = _blocked(turns.select("conv_id", "turn", number.alias("r"), features(F.col("text"))["shape"].alias("shape"))).filter("r >= 0")
    before = F.lag("r").over(Window.partitionBy("conv_id", "block").orderBy("turn", "r", "shape"))
    counts = rows.withColumn("before", F.when(F.col("turn") == 0, F.lit(-1)).otherwise(before)).groupBy("before", "r", "shape").count().collect()
    first, after, shape = np.zeros(k), np.zeros((k, k)), np.zeros((k, 2 * len(LENGTHS) + 2))
    for c in counts:
        shape[c["r"], c["shape"]] += c["count"]
        if c["before"] == -1:
            first[c["r"]] += c["count"]
        elif c["before"] is not None:
            after[c["before"], c["r"]] += c["count"]
    return SpeakerModel(first, after, shape)


def in_groups(rows: DataFrame, key: list[str], order: list[str], work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on the rows of each ``key`` in ``order``; many small groups share a task and its batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pd.concat([*rest, batch], ignore_index=True)
            cuts = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1).to_numpy())
            rest = [rows.iloc[cuts[-1] :]]
            if len(cuts) > 1:
                yield pd.concat([work(rows.iloc[a:b]) for a, b in zip(cuts, cuts[1:])])
        if rest:
            yield work(rest[0])

    return rows.repartition(*key).sortWithinPartitions(*key, *order).mapInPandas(run, schema)


def recover_roles(turns: DataFrame, model: SpeakerModel) -> DataFrame:
    """``conv_id, turn, role, content, rendered`` for every row of ``turns`` (``conv_id, turn, text``).

    ``content`` is the text without its speaker marker and ``rendered`` the turn in canonical form. Equal
    turn numbers are ordered by a hash of the text; a null turn number comes first; a null text is an empty turn; null
    conversation ids are one transcript.
    """
    shared = turns.sparkSession.sparkContext.broadcast(model)
    kind = {f.name: f.dataType.simpleString() for f in turns.schema.fields}
    seen = _blocked(turns.select("conv_id", "turn", "text", features(F.col("text")).alias("f"))).select(
        F.xxhash64("conv_id", F.col("conv_id").isNull()).alias("conversation"), "block", "conv_id", "turn", "text", "f.marker", "f.shape")

    def product(rows: pd.DataFrame) -> pd.DataFrame:
        best = shared.value.product(shared.value.seen(rows["marker"].to_numpy(), rows["shape"].to_numpy()))
        return pd.DataFrame({"conversation": rows["conversation"][:1], "block": rows["block"][:1], "best": [best.ravel().tolist()]})

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        found = chain([np.array(b).reshape(len(ROLES) + 1, -1) for b in rows["best"]])
        return rows[["conversation", "block"]].assign(start=[s.tolist() for s, _ in found], end=[e.tolist() for _, e in found])

    def trace(rows: pd.DataFrame) -> pd.DataFrame:
        path = shared.value.path(shared.value.seen(rows["marker"].to_numpy(), rows["shape"].to_numpy()), np.array(rows["start"].iloc[0]), np.array(rows["end"].iloc[0]))
        return rows[["conv_id", "turn", "text"]].assign(role=[ROLES[i] for i in path])

    key = ["conversation", "block"]
    light = seen.select(*key, "turn", F.xxhash64("text").alias("text"), "marker", "shape")
    products = stored(in_groups(light, key, ["turn", "text"], product, "conversation long, block long, best array<double>"), "products")
    chained = stored(in_groups(products, ["conversation"], ["block"], ends, "conversation long, block long, start array<double>, end array<double>"), "chains")
    joined = seen.join(chained, key).withColumn("hash", F.xxhash64("text"))
    roles = in_groups(joined, key, ["turn", "hash"], trace, f"conv_id {kind['conv_id']}, turn {kind['turn']}, text string, role string")
    content = F.trim(without_marker(F.col("text")))
    return roles.select("conv_id", "turn", "role", content.alias("content"),
                        F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), content, F.lit("\n<|end|>\n")).alias("rendered"))
