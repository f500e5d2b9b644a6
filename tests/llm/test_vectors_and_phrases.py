"""Whitening, collocations and personal data against plain versions, on small made-up rows and odd ones."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from pipwise.llm import jobs, personal_data, phrases, whitening

DOCS = "doc_id long, text string, lang string, n string, score string"


def vectors(n: int, size: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, size)) * np.linspace(0.4, 0.1, size)).tolist()


def test_whitened_vectors_equal_a_dense_solution(spark):
    known = vectors(300, 12, 1)
    odd = [(1000, None), (1001, []), (1002, [None] + known[0][1:]), (1003, [float("nan")] + known[0][1:]), (1004, [float("inf")] + known[0][1:])]
    copies = [(2000 + i, known[0]) for i in range(150)] + [(5, known[5])]
    rows = [(i, v, "x") for i, v in [*enumerate(known), *odd, *copies]]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).toPandas()
    x = np.floor(np.array(known) * 256)
    y = x - x.mean(axis=0)
    value, direction = np.linalg.eigh(y.T @ y / len(x))
    value, direction = value[::-1][:4], direction[:, ::-1][:, :4]
    assert len(got) == 4 * (300 + 150 + 1) and set(got["n"]) == {300}
    assert got["identity_error"].max() < 1e-12
    assert got["vec_id"].value_counts()[5] == 8
    for k in range(4):
        mine = got[(got["component"] == k + 1) & (got["vec_id"] < 1000)].drop_duplicates("vec_id").sort_values("vec_id")
        want = y @ direction[:, k] / np.sqrt(value[k])
        assert np.abs(mine["whitened"].to_numpy() * np.sign(mine["whitened"].iloc[0] * want[0]) - want).max() < 1e-9
        assert mine["explained"].iloc[0] == pytest.approx(value[k] / (y**2).sum() * len(x))
        assert mine["deviation"].tolist() == [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]


def test_whitening_without_variance_and_with_two_lengths(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], kind)).count() == 0
    mixed = [(1, [0.5, 0.25]), (2, [0.25, 0.5]), (3, [0.5]), (4, [0.25])]
    got = whitening.whiten(spark.createDataFrame(mixed, kind)).collect()
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in got) == [(i, 1, 2, 1.0) for i in (1, 2, 3, 4)]


@pytest.mark.parametrize("size", [3, 40, 200])
def test_directions_with_close_and_equal_eigenvalues(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    value = np.sort(np.concatenate([[2.0, 2.0], 1 + 0.01 * rng.random(size - 2)]))[::-1]
    matrix = turn * value @ turn.T
    found, direction = whitening.leading_directions(lambda u: matrix @ u, size, 4)
    assert np.allclose(found, value[:4], rtol=1e-13)
    assert np.abs(matrix @ direction - direction * found).max() < 1e-12


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The same definition over all phrases in memory."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored += [(-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]])] if p not in inner else []
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("large", [phrases.LARGE, 40])
def test_collocations_equal_a_plain_count(spark, monkeypatch, large):
    monkeypatch.setattr(phrases, "LARGE", large)
    monkeypatch.setattr(phrases, "SLICE", 5000)
    rng = random.Random(4)
    stock = ["New", "york", "city", "of", "the", "Étoile", "x y", "a\x1cb", "the"] + [f"w{i}" for i in range(12)]
    texts = ["".join(rng.choice(stock) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 300))) for _ in range(80)]
    rows = [(i, t, ["en", "de", None, ""][i % 4], "", "") for i, t in enumerate(texts)]
    rows += [(500, None, "en", None, None), (501, "", "en", None, None), (502, "in the same words again " * 3000, "en", "", ""), (None, "the end", "fr", "", "")]
    rows += [(600, "copied text of the city", "en", "", "")] * 40
    for least, top in ((30, 2000), (5, 7)):
        got = phrases.collocations(spark.createDataFrame(rows, DOCS), least, top).collect()
        assert sorted(map(tuple, got)) == plain_collocations([(r[2], r[1]) for r in rows], least, top)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "")], DOCS)).collect() == []


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "phone": 9 <= len(digits) <= 15,
                    "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}
            out += [(kind, *m.span())] if good[kind] else []
    return out


def test_spans_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(30000):
        text = "".join(rng.choice("1125.- +()@ab%é") for _ in range(rng.randint(0, 60)))
        assert [(f["kind"], f["start"], f["end"]) for f in personal_data.find(text) if f["kind"] in PLAIN] == plain_spans(text)


# All numbers and addresses below are made up for these tests.
def test_checksums_and_context_decide():
    def kinds(text: str) -> list[str]:
        return [f["kind"] for f in personal_data.find(text)]

    assert kinds("IBAN DE89 3704 0044 0532 0130 00 is ours") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00 is ours") == []
    assert kinds("SSN: 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []
    assert kinds("call 555-123-4567 now") == ["local_phone"] and kinds("order 555-123-4567") == []
    assert kinds("+1 (555) 123-4567") == ["phone"]
    card, plain = personal_data.find("visa 4111 1111 1111 1111")[0], personal_data.find("order 4111111111111111")[0]
    assert card["score"] > plain["score"]
    text = "mail é@x.org or a.b@x.org, host 10.0.0.1"
    assert personal_data.redacted(text, personal_data.find(text)) == "mail é@x.org or [email], host [ip]"


@pytest.mark.parametrize("part", ["1", "1 ", "1.", "a", "a.b@", "+1", "(123) ", "AB12 ", "-", "@"])
def test_long_runs_take_time_in_proportion(part):
    start = time.perf_counter()
    personal_data.find(part * (400_000 // len(part)))
    assert time.perf_counter() - start < 20


def test_personal_data_of_odd_rows(spark, tmp_path):
    rows = [(1, None, "en", "a", ""), (2, "", None, None, None), (None, "a@b.co", "en", "", ""), (3, "a@b.co " * 3, "en", "", ""), (3, "a@b.co " * 3, "en", "", "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.personal_data_spans(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in got) == [
        (0, 1, "email:0:6"), (1, 0, ""), (2, 0, ""), *[(3, 3, "email:0:6,email:7:13,email:14:20")] * 2]
    texts = personal_data.find_in(spark.createDataFrame(rows, DOCS), redact=True).collect()
    assert {r.doc_id: r.redacted for r in texts}[3] == "[email] " * 3 and {r.doc_id: r.redacted for r in texts}[1] is None
    assert personal_data.find_in(spark.createDataFrame([], DOCS)).count() == 0
