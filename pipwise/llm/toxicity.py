"""Toxicity of texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words and word beginnings of the examples; terms that tell
toxic from other examples weigh more than the rest. The examples lie in an inverted index cut into blocks.
The largest weight of each frequent term in a block bounds what any example in it can reach, so blocks that
cannot hold a nearer example are skipped and the neighbours are still exact. The nearer a neighbour, the more
its vote counts, so a copy of an example is decided by that example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.storage import stored

#: Labelled examples per class at most, drawn by a hash of their id.
EXAMPLES = 4000
STEM, BLOCK = 4, 64
#: Terms found in a larger share of the examples lie in a dense table instead of posting lists.
FREQUENT = 1 / 8
#: Weight of a term that says nothing about the class, beside 1 for one that tells the classes apart.
PLAIN = 0.05
#: Votes for the share of toxic labels that are added to those of the neighbours.
PRIOR = 5.0
#: Bytes of text cut into terms and scored at once; a text counts as so many more, since it needs a row of cosines.
SLICE, EACH = 2_000_000, 8000


def bags(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of some texts at a time: how many texts, and the text, hash and count of each distinct term, in order.

    Terms are words in lower case and the beginnings of longer words.
    """
    texts = texts.fill_null("")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + EACH) // SLICE
    ends = np.searchsorted(size, np.unique(size), "right")
    for a, b in zip([0, *ends], ends):
        parts = pc.split_pattern_regex(pc.utf8_lower(texts[a:b]), r"[^\pL\pM\pN_]+")
        owner = np.repeat(np.arange(b - a), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        words = parts.flatten().dictionary_encode()
        codes, known = words.indices.to_numpy(), words.dictionary.to_pylist()
        whole = pd.util.hash_array(np.array([*known, ""], object), categorize=False)[:-1]
        begun = pd.util.hash_array(np.array([*(w[:STEM] + "-" for w in known), ""], object), categorize=False)[:-1]
        terms, at = np.unique(np.concatenate([whole, begun]), return_inverse=True)
        length = np.array([len(w) for w in known], int)
        one, two = length[codes] > 0, length[codes] > STEM
        key = np.concatenate([owner[one] * len(terms) + at[: len(known)][codes[one]], owner[two] * len(terms) + at[len(known) :][codes[two]]])
        key, n = np.unique(key, return_counts=True)
        yield b - a, key // max(1, len(terms)), terms[key % max(1, len(terms))].view(np.int64), n


class ExampleIndex:
    """Inverted index over labelled examples, given by the example, hash and count of each of their distinct terms, as by ``bags``."""

    def __init__(self, toxic: np.ndarray, owner: np.ndarray, terms: np.ndarray, n: np.ndarray, base_rate: float, k: int = 15):
        self.k, self.base_rate = k, base_rate
        size = len(toxic)
        share = min(max(toxic.mean() if size else 0.5, 1e-3), 1 - 1e-3)
        self.terms, term = np.unique(terms, return_inverse=True)
        term = term.astype(np.int32)
        found, bad = np.bincount(term, minlength=len(self.terms)), np.bincount(term, toxic[owner], len(self.terms))
        self.weight = np.log(1 + size / np.maximum(found, 1)) * self._emphasis(found - bad, bad, size - toxic.sum(), toxic.sum())
        value = ((1 + np.log(n.astype(np.float32))) * self.weight[term]).astype(np.float32)
        value /= np.sqrt(np.bincount(owner, value**2, size))[owner].astype(np.float32)
        frequent = found > size * FREQUENT
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        held = frequent[term]
        # Like examples lie together: by class, then by their first term among the frequent ones of most weight.
        main = np.full(size, len(self.terms))
        strong = held & (value > 0.1)
        np.minimum.at(main, owner[strong], term[strong])
        self.number = np.lexsort((main, toxic))
        self.toxic = toxic[self.number]
        place = np.empty(size, np.int32)
        place[self.number] = np.arange(size)
        owner = place[owner]
        self.dense = np.zeros((size, int(frequent.sum())), np.float32)
        self.dense[owner[held], self.column[term[held]]] = value[held]
        self.vote = np.where(self.toxic == 1, base_rate / share, (1 - base_rate) / (1 - share))
        self.top = np.maximum.reduceat(self.dense, np.arange(0, size, BLOCK), axis=0) if size else self.dense
        owner, term, value = owner[~held], term[~held], value[~held]
        order = np.argsort(term, kind="stable")
        self.owner, self.value = owner[order], value[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1)).astype(np.int32)

    @staticmethod
    def _emphasis(good: np.ndarray, bad: np.ndarray, n_good: float, n_bad: float) -> np.ndarray:
        """From PLAIN to 1: how surely and how strongly a term belongs to one class."""
        p0, p1, mean = (good + 0.5) / (n_good + 1), (bad + 0.5) / (n_bad + 1), (good + bad + 1) / (n_good + n_bad + 2)
        sure = np.abs(p1 - p0) / np.sqrt(mean * (1 - mean) * (1 / max(n_good, 1) + 1 / max(n_bad, 1)))
        return PLAIN + (1 - PLAIN) * np.minimum(1, (sure / 5) ** 4) * np.minimum(1, (np.log(p1 / p0) / 2) ** 4)

    def vectors(self, size: int, owner: np.ndarray, terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries (text, term, value) of the unit vectors of ``size`` texts, given as by ``bags``; terms that no example has are left out."""
        at = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == terms if len(self.terms) else np.zeros(len(terms), bool)
        owner, term = owner[known], at[known]
        value = (1 + np.log(n[known])) * self.weight[term]
        return owner, term, value / np.sqrt(np.bincount(owner, value**2, size))[owner]

    def nearest(self, size: int, owner: np.ndarray, terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the places of the ``k`` examples of highest cosine above 0, nearest first, and their cosines (0: no more such examples)."""
        place, best = np.zeros((size, self.k), int), np.zeros((size, self.k))
        owner, term, value = self.vectors(size, owner, terms, n)
        if not len(term):
            return place, best
        column = self.column[term]
        query = np.zeros((size, self.dense.shape[1]), np.float32)
        query[owner[column >= 0], column[column >= 0]] = value[column >= 0]
        # Posting lists of the other terms, one text after another.
        owner, term, value = (x[column < 0] for x in (owner, term, value))
        partial, ends = np.zeros((size, len(self.toxic))), np.searchsorted(owner, np.arange(size + 1))
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            start = self.first[term[a:b]]
            length = self.first[term[a:b] + 1] - start
            at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
            partial[i] = np.bincount(self.owner[at], np.repeat(value[a:b], length) * self.value[at], partial.shape[1])
        bound = query @ self.top.T + np.maximum.reduceat(partial, np.arange(0, partial.shape[1], BLOCK), axis=1)
        for block in range(bound.shape[1]):
            # The margin covers the rounding of 32-bit products.
            some = np.flatnonzero(bound[:, block] > best[:, -1] - 1e-5)
            rows = np.arange(block * BLOCK, min((block + 1) * BLOCK, partial.shape[1]))
            cosine = np.hstack([best[some], partial[some, rows[0] : rows[-1] + 1] + query[some] @ self.dense[rows].T])
            found = np.hstack([place[some], np.broadcast_to(rows, (len(some), len(rows)))])
            order = np.argsort(-cosine, axis=1, kind="stable")[:, : self.k]
            best[some], place[some] = np.take_along_axis(cosine, order, 1), np.take_along_axis(found, order, 1)
        return place, best

    def score(self, size: int, owner: np.ndarray, terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """For each text the chance of label 1 and the numbers of the nearest examples, nearest first."""
        if not len(self.toxic):
            return np.full(size, self.base_rate), [[] for _ in range(size)]
        place, cosine = self.nearest(size, owner, terms, n)
        vote = np.where(cosine > 0, self.vote[place] / (np.maximum(0, 1 - cosine) + 0.02) ** 2, 0)
        chance = ((vote * self.toxic[place]).sum(axis=1) + PRIOR * self.base_rate) / (vote.sum(axis=1) + PRIOR)
        return np.clip(chance, 0, 1), [self.number[p[c > 0]].tolist() for p, c in zip(place, cosine)]


def fit_index(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
              examples: int = EXAMPLES) -> tuple[ExampleIndex, list]:
    """The index over at most ``examples`` labelled documents of each class, and the examples' ids.

    Labels other than 0 and 1 are ignored, and so is an id labelled both ways.
    """
    known = stored(labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id"))
                   .agg(F.min(label).alias("y"), F.max(label).alias("_y")).filter("y = _y").drop("_y"), "labels")
    count = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    drawn = [known.filter(F.col("y") == y).orderBy(F.xxhash64("_id"), "_id").limit(examples) for y in (0, 1)]
    # No more rows than the limit per class.
    chosen = F.broadcast(drawn[0].union(drawn[1]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for size, owner, term, n in bags(batch.column(2)):
                ends = pa.array(np.searchsorted(owner, np.arange(size + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start : start + size], batch.column(1)[start : start + size],
                                                  pa.ListArray.from_arrays(ends, pa.array(term)), pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))],
                                                 ["id", "y", "terms", "n"])
                start += size

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.join(chosen, F.col(doc_id) == F.col("_id")).select(F.col("_id").alias("id"), F.col("y").cast("int").alias("y"), F.col(text).alias("text"))
    found = stored(rows.mapInArrow(cut, f"id {kind}, y int, terms array<long>, n array<int>"), "examples").orderBy("id").toArrow()
    rate = (count.get(1, 0) + 0.5) / (sum(count.values()) + 1)
    terms = found["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(found), dtype=np.int32), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    return ExampleIndex(found["y"].to_numpy().astype(float), owner, terms.flatten().to_numpy(), found["n"].combine_chunks().flatten().to_numpy(), rate), found["id"].to_pylist()


def score_texts(docs: DataFrame, index: ExampleIndex, ids: list, doc_id: str = "doc_id", text: str = "text", evidence: int = 3) -> DataFrame:
    """``doc_id, score, evidence`` for every row: the chance that it is toxic and the ids of its nearest examples.

    Null and empty texts, like all that share no term with an example, get the share of toxic labels and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast((index, ids))
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids = shared.value
        for batch in batches:
            found = [index.score(*bag) for bag in bags(batch.column(1))]
            near = [[ids[i] for i in numbers[:evidence]] for _, part in found for numbers in part]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.concatenate([np.zeros(0), *(s for s, _ in found)])), pa.array(near, pa.list_(batch.column(0).type))],
                ["doc_id", "score", "evidence"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>")


def remainder(doc_id: Column, parts: int = 3) -> Column:
    """Which of ``parts`` folds a document belongs to, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
