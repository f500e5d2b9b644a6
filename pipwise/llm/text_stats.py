"""Counts over the words and lines of whole texts, as plain column expressions.

A word is a run of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def windows(items: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` items; none when there are fewer.

    Hashes of short runs are paired into hashes of longer ones, so the work per item
    grows with the logarithm of ``n``.
    """
    def longer(step: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    hashes, span = F.transform(items, lambda x: F.xxhash64(x)), 1
    while span < n:
        step = min(span, n - span)
        hashes, span = let(hashes, longer(step)), span + step
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (n - 1), F.lit(0))))


def covered_by_repeats(hashes: Column, n: int) -> Column:
    """Words that lie in a window of ``n`` words whose hash occurs more than once."""

    def count(marks: Column) -> Column:
        def twin(m: Column, i: Column) -> Column:
            return F.coalesce(F.get(marks, i + 1)["h"] == m["h"], F.lit(False)) | F.coalesce(
                F.when(i > 0, F.get(marks, i - 1)["h"]) == m["h"], F.lit(False))

        starts = F.array_sort(F.transform(F.filter(marks, twin), lambda m: m["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(n), F.get(s, i + 1) - p)),
            F.lit(0), lambda total, k: total + k))

    marks = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(marks, count))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def count(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def text_stats(text: Column, window: int = 8) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_marks``.

    All are 0 for a null text. ``n_repeat_words`` counts the words in windows of
    ``window`` words found more than once in the text, the first occurrence included.
    """
    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"),
                        F.length(F.array_join(w, "")).cast("long").alias("chars"),
                        let(windows(w, window), lambda h: covered_by_repeats(h, window)).cast("long").alias("repeats"))

    return let(let(words(text), of_words), lambda w: F.struct(
        w["n"].alias("n_words"),
        w["chars"].alias("word_chars"),
        count(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        w["repeats"].alias("n_repeat_words"),
        count(text, r"\p{Lu}").alias("n_capitals"),
        count(text, r"[^\p{L}\p{N}\x20\x09-\x0D]").alias("n_marks")))


#: What a text is taken to hold before its first word, so that ratios of short texts stay near the ordinary.
PRIOR_WORDS = 40.0


def style_vector(stats: Column) -> list[Column]:
    """Ratios of a ``text_stats`` struct on scales on which ordinary prose is roughly normal."""
    n = stats["n_words"] + PRIOR_WORDS

    def rate(name: str, usual: float) -> Column:
        return (stats[name] + usual * PRIOR_WORDS) / n

    return [
        F.log(rate("word_chars", 5.5)),
        F.log(0.05 + rate("n_symbols", 0.0)),
        F.log(0.05 + rate("n_capitals", 0.12)),
        F.log(0.1 + rate("n_marks", 0.2)),
        F.sqrt(rate("n_dup_lines", 0.0)),
        F.sqrt(rate("n_repeat_words", 0.0)),
    ]
