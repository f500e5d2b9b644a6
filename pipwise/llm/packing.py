"""Pack documents into token sequences of a fixed length, leaving as little room as possible.

Only documents longer than a sequence are cut. How often each piece length occurs decides the plan,
and there are no more lengths than tokens in a sequence, however many documents there are. Taking
the longest pieces first, the plan looks up single lengths, pairs and triples that add up to exactly
the room left, and uses such a combination as often as the counts allow. What finds no exact
complement is filled up with the longest pieces that fit. Each piece then finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.storage import stored

#: How the public 50k byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, object] = {}


def encoder(ranks: str):
    """The byte-level BPE of a ``.tiktoken`` file of merge ranks, loaded once per process.

    Tokens added to the vocabulary, such as an end mark, are read from the ``.json`` file of the same name if there is one.
    """
    if ranks not in _encoders:
        import tiktoken

        with open(ranks, "rb") as f:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        added, described = {}, os.path.splitext(ranks)[0] + ".json"
        if os.path.exists(described):
            with open(described, encoding="utf-8") as f:
                added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        _encoders[ranks] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=added)
    return _encoders[ranks]


def token_ids(text: str, ranks: str) -> list[int]:
    """Ids of ``text``, in which added tokens written out count as what they are.

    White space of about a million characters in a row overflows the faster encoder's pattern
    matching; such texts go to the slower one, which reads the ``.json`` file.
    """
    try:
        return encoder(ranks).encode(text, allowed_special="all")
    except ValueError:
        described = os.path.splitext(ranks)[0] + ".json"
        if described not in _encoders:
            from tokenizers import Tokenizer

            _encoders[described] = Tokenizer.from_file(described)
        return _encoders[described].encode(text, add_special_tokens=False).ids


def complement(counts: np.ndarray, room: int, most: int = 3) -> list[int] | None:
    """At most ``most`` (up to three) lengths that add up to ``room`` and are available (``counts`` by length), the longest first."""
    if most and room < len(counts) and counts[room]:
        return [room]
    held = np.flatnonzero(counts[: room + 1])
    held = held[held > 0][::-1]
    other = room - held
    two = held[(held >= other) & (other > 0) & (counts[other] > (held == other))]
    if most >= 2 and len(two):
        return [int(two[0]), int(room - two[0])]
    for a in held[held * 3 >= room] if most >= 3 else ():
        rest = room - a
        b = held[(held <= a) & (held * 2 >= rest) & (held < rest)]
        c = rest - b
        need = 1 + (b == c) + (c == a)
        fits = b[(counts[c] >= need) & (counts[b] >= 1 + (b == a) + (b == c))]
        if len(fits):
            return [int(a), int(fits[0]), int(rest - fits[0])]
    return None


def plan(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """``(lengths, how often)`` for sequences of ``size`` that use up ``counts`` (how many pieces have each length).

    With few pieces, exact triples can use up what longer pieces would need, so the best of the
    plans with up to three, two, one and no exact complement is taken.
    """
    return min((_plan(counts, size, most) for most in (3, 2, 1, 0)), key=lambda p: sum(times for _, times in p))


def _plan(counts: np.ndarray, size: int, most: int) -> list[tuple[list[int], int]]:
    counts, out = counts.astype(np.int64).copy(), []

    def use(lengths: list[int]) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((counts[kinds] // each).min())
        counts[kinds] -= each * times
        out.append((lengths, times))

    if counts[size]:
        use([size])
    stuck = np.zeros_like(counts)
    for longest in range(size - 1, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            rest = complement(counts, size - longest, most)
            counts[longest] += 1
            if rest is None:
                stuck[longest], counts[longest] = counts[longest], 0
            else:
                use([longest, *rest])
    counts = stuck
    while counts.any():
        lengths, room, left = [], size, counts.copy()
        while (fit := np.flatnonzero(left[: room + 1])).size:
            lengths.append(int(fit[-1]))
            left[fit[-1]] -= 1
            room -= lengths[-1]
        use(lengths)
    return out


def pieces(docs: DataFrame, ranks: str, size: int = 1024, end: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece; the first of a cut document may be shorter."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", ranks), end], "<u4")
                first = (len(ids) - 1) % size + 1
                for k, b in enumerate(range(first, len(ids) + 1, size)):
                    a = max(0, b - size)
                    rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, ranks: str | None = None, size: int = 1024, end: int = 2) -> DataFrame:
    """Where each piece of each document (``doc_id, text``) lies: ``sequence_id`` and ``offset`` beside the columns of ``pieces``.

    Each document is its token ids followed by ``end``, so a null or empty text is one token long.
    ``ranks`` names the vocabulary's merge ranks (by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names). Repeated rows are packed as often as they occur.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = stored(pieces(docs, ranks, size, end), "pieces")
    # Number the pieces of each length, some thousand at a time.
    found = cut.groupBy("length").count().collect()
    counts = np.zeros(size + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, int(counts.max()) // 2000)))
    cut = cut.withColumn("cell", cell)
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = stored(cut.groupBy("length", "cell").count().select("length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "cells")
    inside = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("n", F.row_number().over(inside) - 1).join(cells, ["length", "cell"]).withColumn("n", F.col("n") + F.col("before"))

    places, taken, sequence = [], np.zeros(size + 1, np.int64), 0
    for lengths, times in plan(counts, size):
        offset = 0
        for length in lengths:
            places.append((length, int(taken[length]), int(taken[length]) + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = docs.sparkSession.createDataFrame(pd.DataFrame(places or [(0, 0, 0, 0, 0)], columns=["_length", "_from", "_to", "_sequence", "offset"]))
    # The plan has a few rows for each length at most, so every task can hold it.
    return numbered.join(F.broadcast(table), (F.col("length") == F.col("_length")) & (F.col("n") >= F.col("_from")) & (F.col("n") < F.col("_to"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_sequence") + F.col("n") - F.col("_from")).alias("sequence_id"), "offset")
