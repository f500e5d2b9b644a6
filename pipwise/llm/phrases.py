"""Phrases whose words occur together far more often than their parts do apart.

Phrases are counted by sorting suffixes. Each word starts a suffix of a few words, and a three-way
quicksort by one word after another gathers equal beginnings, so the size of an equal part is the count
of a phrase. Suffixes go to tasks by their leading words. Beginnings that are too rare are given up
before that: a first pass adds up word pairs in a table of hashed cells, and a suffix ends where the cell
of its next pair holds too little. Cells can only overstate a pair, so no frequent phrase is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.storage import few, stored

LONGEST = 4
#: Bits of the hashed cells of word pairs: a table of 8 MB, whatever the size of the input.
CELL_BITS = 26
#: Pairs found more often are dealt out by their third word too.
LARGE = 200_000
#: Suffixes that one task sorts.
SORTED = 500_000
#: Bytes of text cut into words at once. Its arrays take about thirty times as much memory.
SLICE = 1_500_000

#: A-Z in lower case, tabs as spaces, and the marks that end a piece as line feeds.
BYTES = bytes(32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
BREAK = pa.scalar(b"\n", pa.large_binary())


def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Per language of a batch ``(lang, text)`` its words as codes, -1 between pieces, and the words they stand for."""
    langs = batch.column(0).dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        texts = batch.column(1).filter(pc.equal(langs.indices, code)).cast(pa.large_binary())
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        ends = np.searchsorted(size // SLICE, np.unique(size // SLICE), "right")
        for a, b in zip([0, *ends], ends):
            whole = b"\n".join(texts[a:b].to_pylist()).translate(BYTES).replace(b"\n", b" \n ")
            words = pc.split_pattern(pa.array([whole], pa.large_binary()), b" ").flatten()
            words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
            codes, known = words.indices.to_numpy(), words.dictionary
            gap = pc.index(known, BREAK).as_py()
            yield lang, np.where(codes == gap, -1, codes).astype(np.int64), known


def cells(lang: str, codes: np.ndarray, known: pa.Array) -> np.ndarray:
    """The cell of the pair that each word forms with the next one; -1 where a piece ends."""
    own = pd.util.hash_array(np.array([*known.to_pylist(), lang.encode()], object), categorize=False)
    left = own * np.uint64(0x9E3779B97F4A7C15) ^ own[-1]
    first, second = codes[:-1], codes[1:]
    mixed = (left[first] ^ (left[first] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + own[second]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    found = (mixed >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return np.append(np.where((first < 0) | (second < 0), -1, found), -1)[: len(codes)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and cells with the number of pairs in them."""
    for batch in batches:
        for lang, codes, known in slices(batch):
            n = np.bincount(codes[codes >= 0], minlength=len(known))
            held = np.flatnonzero(n)
            cell, pairs = np.unique(cells(lang, codes, known), return_counts=True)
            pairs, cell = pairs[cell >= 0], cell[cell >= 0]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang], pa.string()).take(pa.array(np.zeros(len(held) + len(cell), int), mask=np.arange(len(held) + len(cell)) >= len(held))),
                pa.concat_arrays([known.take(pa.array(held)).cast(pa.binary()).cast(pa.string()), pa.nulls(len(cell), pa.string())]),
                pa.array(np.concatenate([np.zeros(len(held)), cell]).astype(np.int32)),
                pa.array(np.concatenate([n[held], pairs]))], ["lang", "phrase", "cell", "n"])


def _bits(chosen: DataFrame) -> np.ndarray:
    """A table of bits, one for each cell, with those of ``chosen`` set; Spark builds it in parts of 4 KB."""
    number = F.col("cell") + 1
    parts = chosen.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    out = np.zeros(((1 << CELL_BITS) // 32768, 4096), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (cell >= 0) & (bits[cell >> 3] >> (cell & 7) & 1 > 0)


def suffixes(lang: str, codes: np.ndarray, known: pa.Array, often: np.ndarray, large: np.ndarray) -> pa.RecordBatch:
    """Each distinct suffix of two words or more with its count. It ends before a pair whose cell is not set in ``often``."""
    cell = np.append(cells(lang, codes, known), [-1] * LONGEST)
    going = _is_set(often, cell)
    at = np.flatnonzero(going)
    codes = np.append(codes, [-1] * LONGEST)
    words = [codes[at]]
    for k in range(1, LONGEST):
        words.append(np.where(going[at + k - 1] & (words[-1] >= 0), codes[at + k], -1))
    # Equal suffixes of this slice become one, by numbers for their first and second half.
    size = len(known) + 1
    halves = [np.unique((a + 1) * size + b + 1, return_inverse=True)[1] for a, b in (words[:2], words[2:])]
    _, one, n = np.unique(halves[0] * (len(at) + 1) + halves[1], return_index=True, return_counts=True)
    by_third = _is_set(large, cell[at[one]])
    lead = np.where(by_third, cell[at[one]] << CELL_BITS | np.where(going[at[one] + 1], cell[at[one] + 1], 0), cell[at[one]])
    texts = [known.take(pa.array(w[one], mask=w[one] < 0)) for w in words]
    phrase = pc.binary_join_element_wise(*texts, pa.scalar(b" ", known.type), null_handling="skip").cast(pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(one), pa.string()), pa.array(lead), pa.array(by_third), phrase, pa.array(n)],
                                      ["lang", "lead", "by_third", "phrase", "n"])


def equal_parts(words: np.ndarray, n: np.ndarray, least: int, whole_from: int) -> Iterator[tuple[int, int, int]]:
    """Three-way quicksort of suffixes by one word after another: ``(one suffix, depth, count)`` of each equal part.

    ``words`` has a row for each suffix, -1 after its end, and ``n`` says how often it occurs. Beginnings of
    ``whole_from`` words or more lie here with all their suffixes, so parts with a count under ``least`` are given up.
    """
    rng = np.random.default_rng(0)
    todo = [(np.arange(len(words)), 0)] if len(words) else []
    while todo:
        at, depth = todo.pop()
        word = words[at, depth]
        pivot = word[rng.integers(len(word))]
        for part, deeper in ((at[word < pivot], 0), (at[word > pivot], 0), (at[word == pivot], 1)):
            count = int(n[part].sum())
            if not count or deeper and pivot < 0 or count < least and depth + 1 >= whole_from:
                continue
            if deeper:
                yield int(part[0]), depth + 1, count
            if depth + deeper < words.shape[1]:
                todo.append((part, depth + deeper))


def _sorted_counts(least: int):
    """Counts of the phrases of two words and more that the suffixes of one task begin with."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), SUFFIX).combine_chunks()
        for key in table.select(["lang", "by_third"]).group_by(["lang", "by_third"]).aggregate([]).to_pylist():
            some = table.filter(pc.and_(pc.equal(table["lang"], key["lang"]), pc.equal(table["by_third"], key["by_third"])))
            parts = pc.split_pattern(some["phrase"].combine_chunks(), " ")
            length = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
            flat = parts.flatten().dictionary_encode()
            words = np.full((len(length), LONGEST), -1, np.int32)
            words[np.arange(LONGEST) < length[:, None]] = flat.indices.to_numpy()
            found = [f for f in equal_parts(words, some["n"].to_numpy(), least, 3 if key["by_third"] else 1) if f[1] > 1]
            texts = flat.dictionary.to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([key["lang"]] * len(found), pa.string()), pa.array([" ".join(texts[w] for w in words[i, :depth]) for i, depth, _ in found], pa.string()),
                pa.array([n for _, _, n in found], pa.int64())], ["lang", "phrase", "n"])

    return count


SUFFIX = pa.schema([("lang", pa.string()), ("lead", pa.int64()), ("by_third", pa.bool_()), ("phrase", pa.string()), ("n", pa.int64())])


def phrase_counts(docs: DataFrame, least: int = 30, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases of one to four words found ``least`` times or more, and ``lang, n`` with all words of each language."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_counted, "lang string, phrase string, cell int, n long").groupBy("lang", "phrase", "cell").agg(F.sum("n").alias("n"))
    counted = stored(counted.filter(F.col("phrase").isNotNull() | (F.col("n") >= least)), "words")
    words, pairs = counted.filter("phrase is not null"), counted.filter("phrase is null")
    bits = spark.sparkContext.broadcast((_bits(pairs), _bits(pairs.filter(F.col("n") > LARGE))))
    most = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in slices(batch):
                yield suffixes(*one, *bits.value)

    tasks = max(spark.sparkContext.defaultParallelism, most // SORTED)
    routed = texts.mapInArrow(cut, "lang string, lead long, by_third boolean, phrase string, n long").repartition(tasks, "lang", "lead")
    longer = routed.mapInArrow(_sorted_counts(least), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    frequent = words.select("lang", "phrase", "n").union(longer).filter(F.col("n") >= least)
    return stored(frequent, "phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words of each language (null: ``und``).

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the cut where they hold together least, and
    ``score`` is two million times ``a / (l + r)``, rounded down. Phrases that mostly occur inside one longer
    phrase are left to that. ``n`` counts the words of the language. Null and empty texts hold no words,
    repeated rows count each, and an empty table gives no rows.
    """
    counts, totals = phrase_counts(docs, least, lang, text)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).withColumn("size", F.size("words")).filter("size > 1").withColumnRenamed("n", "a")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _part(F.col("words"), i, k))))
    inner = phrases.filter("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(inner, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 80 * a")

    cuts = free.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("first"), _part(F.col("words"), F.col("k") + 1, F.col("size")).alias("rest"))
    first, rest = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    # Decimals hold the product where 64 bits do not.
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn(
        "score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(few(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
