"""Text operators against plain versions, on small made-up rows and odd ones."""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipwise.llm import license_scan, mixing, outlier_rules, packing, page_text, set_join, site_quality, toxicity, transcripts, vector_dedup
from pipwise.llm.components import components

WORDS = "[^\\x20\\x09-\\x0D]+"
DOCS = "doc_id long, text string, lang string, source string, n_words string"


def made_up(seed: int, n: int, words: int = 60) -> list[str]:
    """Invented prose."""
    rng = random.Random(seed)
    stock = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choice(stock) for _ in range(rng.randint(words // 2, words * 2))).capitalize() + "." for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Null, empty, blank, one-word, very long and repeated texts, null groups."""
    return [(1, None, "en", "a", "x"), (2, "", None, None, None), (3, " \n\t", "en", None, ""), (4, "word", None, "a", ""), (None, "null id", "en", "a", ""),
            (5, "long text again " * 20000, "en", "a", ""), (6, "same row twice", "en", "a", ""), (6, "same row twice", "en", "a", "")]


def counted(text: str | None) -> tuple[int, int, int, int, int]:
    words = re.findall(WORDS, text or "")
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(WORDS, line):
            again += line in seen
            seen.add(line)
    runs: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_counts_equal_a_plain_count(spark):
    texts = made_up(1, 5) + ["a b c d e f g h " * 3, "é ü x\x0by\x0cz", "one\ntwo\none\n\n\none # | <", "a b c d e f g h x a b c d e f g h y b c d e f g h x"]
    rows = odd_rows() + [(10 + i, t, "en", "a", "") for i, t in enumerate(texts)]
    got = outlier_rules.measure(spark.createDataFrame(rows, DOCS)).select("text", "_stats.*").collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)


def test_rules_reject_odd_style_and_keep_prose(spark):
    good = made_up(2, 400)
    junk = [re.sub(r"(\w+)", r"\1$$$", t.upper()) for t in made_up(3, 20)]
    rows = odd_rows() + [(100 + i, t, "en", "a", "") for i, t in enumerate(good + junk)]
    kept = {r.doc_id for r in outlier_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {100 + i for i, t in enumerate(good) if len(t.split()) >= 20}
    assert outlier_rules.apply_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_rules_reject_copies_of_one_odd_text(spark):
    """Also when they are two fifths of their group."""
    good = [t for t in made_up(2, 500) if len(t.split()) >= 20]
    junk = [re.sub(r"(\w+)", r"\1$$$", made_up(3, 1)[0].upper())] * (len(good) * 2 // 3)
    rows = [(i, t, "en", "a", "") for i, t in enumerate(good + junk)]
    kept = {r.doc_id for r in outlier_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(range(len(good)))


def test_quality_learns_from_labels_and_sites(spark):
    good, junk = made_up(4, 150), [t.upper().replace(" ", "!! ") for t in made_up(5, 150)]
    docs = spark.createDataFrame(odd_rows() + [(100 + i, t, "en", f"s{i % 3}", "") for i, t in enumerate(good + junk)], DOCS)
    labels = spark.createDataFrame([(100 + i, int(i < 150)) for i in range(0, 300, 2)] + [(None, 1), (101, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in site_quality.keep_good(docs, labels).collect() if r.doc_id and r.doc_id >= 100}
    assert kept == set(range(100, 250))
    assert site_quality.keep_good(docs.limit(0), labels).count() == 0
    assert site_quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def shingled(text: str | None) -> set:
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_set_join_equals_brute_force(spark):
    rng, texts = random.Random(6), []
    for base in made_up(7, 12, 120):
        for _ in range(rng.randint(1, 9)):
            words = base.split()
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    rows = [r for r in odd_rows() if r[0] is not None] + [(100 + i, t, "", "", "") for i, t in enumerate(texts)]
    sets = [(r[0], shingled(r[1])) for r in rows]
    least = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = set_join.similar_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(s), least[i]) for i, s in sets)
    assert set_join.similar_texts(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("load", [2, 8, 12])
def test_linked_sets_share_an_entry(load):
    """Also with few, crowded segments, where entries with one shingle taken out are needed."""
    rng = np.random.default_rng(8)
    for size in (1, 2, 5, 40, 70, 100, 250, 260, 900, 1100, 5000):
        for _ in range(20):
            x = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            drop = int(rng.integers(0, size // 7 + 1))
            y = np.unique(np.concatenate([x[drop:], rng.integers(0, 2**63, drop, np.uint64)]))
            x = np.unique(x)
            if set_join._linked(x, y, 75):
                none = np.zeros(0, np.uint64)
                assert np.intersect1d(set_join.signatures(x, none, load=load), set_join.signatures(y, none, load=load)).size


@pytest.mark.parametrize("middle", [1000, 4000])
def test_copies_of_all_widths_find_partners(middle):
    """Copies linked with the original only, on both sides of a size from which sketches have more bits."""
    rng = np.random.default_rng(9)
    original = rng.integers(0, 2**63, middle - 5, np.uint64)
    sets = [np.unique(original)]
    for more in rng.permutation(np.arange(-40, 40, 4)):
        kept = rng.permutation(original)[: int(middle * 0.87)]
        sets.append(np.unique(np.append(kept, rng.integers(0, 2**63, middle + more - len(kept), np.uint64))))
    linked = [any(i != j and set_join._linked(x, y, 75) for j, y in enumerate(sets)) for i, x in enumerate(sets)]
    for order in (np.arange(len(sets)), np.arange(len(sets))[::-1]):
        size = np.array([len(sets[i]) for i in order])
        group = set_join.partner_groups([set_join.coarse_sketch(sets[i]) for i in order], size, order)
        assert sum(linked) > 10 and all(g >= 0 for g, i in zip(group, order) if linked[i])


def test_common_shingles_are_counted_in_all_texts(spark):
    texts = [f"a{i} b{i} c{i} d{i} e{i}" + (" one line that many have" if i % 5 == 0 else "") for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3)
    common = set_join.common_shingles(docs)
    counts = np.zeros(len(common), int)
    for found in set_join.shingle_sets(texts):
        np.add.at(counts, set_join._cell(found), 1)
    assert (common == (counts > counts.mean() + 0.002 * 3002)).all() and common.sum() == 1
    assert common[set_join._cell(set_join.shingle_sets(["one line that many have"])[0])].all()


def test_common_shingles_count_every_copy(spark):
    texts = [f"a{i} b{i} c{i} d{i} e{i}" for i in range(100)] + ["one line that many have"] * 20
    common = set_join.common_shingles(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    assert common.sum() == 1 and common[set_join._cell(set_join.shingle_sets(["one line that many have"])[0])].all()


def test_sets_that_meet_in_many_buckets_are_listed_once(spark):
    texts = made_up(5, 3)
    docs = spark.createDataFrame([(t,) for text in texts for t in (text, text + " more")], "text string")
    found = set_join._meetings(set_join._index(docs, np.zeros(0, bool), 75, 8), 8).collect()
    assert len({r.node for r in found}) == 6 and len(found) == len({(r.meeting, r.node) for r in found}) == 6


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 90, 90: 90, 95: 90}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(60, 16))
    x = np.repeat(base, 5, axis=0) + rng.normal(size=(300, 16)) * rng.choice([0, 0.05, 0.12, 0.2], (300, 1))
    rows = [(i, v.tolist(), int(i // 5 % 3)) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, x[0].tolist(), None), (1004, [None] * 16, 1), (1005, [1.0], 1)]
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    least = np.arange(300)
    for _ in range(20):
        least = np.array([least[near[i]].min() for i in range(300)])
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(300)] == [(near[i].sum() - 1, least[i], least[i] == i) for i in range(300)]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)


def test_choosing_lists_takes_little_memory():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    quantiser = vector_dedup.Quantiser(x, lists=400)
    home = vector_dedup.nearest(x[:500], quantiser.centres)
    tracemalloc.start()
    chosen = quantiser.lists_within(x[:500], home, 0.2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chosen[np.arange(500), home].all() and peak < 20_000_000


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, i / 1000, 0.5], 1) for i in range(5)] + [(10, [1.0, 2.0], 1), (11, [2.0, 4.01], 1), (12, [2.0, -4.0], 1), (20, [3.0], 1), (21, [5.0], 1), (22, [3.0], 2)]
    rows += [(30, [1.0] * 20, 1), (31, [1.0] * 20, 1)]
    got = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (4, 0) for i in range(5)}, 10: (1, 10), 11: (1, 10), 12: (0, 12), 20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (1, 30), 31: (1, 30)}


def test_licences_match_in_any_spelling(spark):
    mit = license_scan.KNOWN[0][1]
    texts = [mit.upper().replace(",", " ,"), "Copyright (c) 2020 Nobody\n\n" + mit.replace("sublicense", "sub-license"), "Some text.\nreleased UNDER the M.I.T.".replace("M.I.T.", "MIT licence"), mit[:-20]]
    rows = odd_rows() + [(100 + i, t, "", "", "") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(got[100 + i].license, got[100 + i].notices) for i in range(4)] == [("MIT", []), ("MIT", []), (None, ["MIT"]), (None, [])]
    assert got[1].digest is None and got[1].notices == []


MIT_FILE = """MIT License

Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_FILE = """ISC License

Copyright (c) 2020, Nobody

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_FILE = """Copyright (c) 2020 The Example Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Example Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_licence_files_match_as_published(spark):
    files = sorted((Path(license_scan.__file__).parent / "licenses").glob("*.txt"))
    wanted = ["MIT", "ISC", "BSD-3-Clause", *(f.stem for f in files)]
    assert {"AGPL-3.0-only", "Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"} <= {*wanted}
    texts = [MIT_FILE, ISC_FILE, BSD_FILE, *(f.read_text("utf-8") for f in files)]
    # Other line breaks, so that other words begin lines; copyright statements keep theirs.
    texts += ["\n\n".join(p if re.search(r"(?im)^\W*copyright (\(c\)|\[yyyy|\d)", p) else textwrap.fill(p, 61) for p in t.split("\n\n")) for t in texts]
    got = license_scan.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in got] == wanted * 2


PAGE = ('<html><head><title>t</title><script>x("<p>")</script></head><body><div class="top">Our shop &amp; more</div><div class="sidebar">side</div>{}'
        "<form>mail<input></form><p>All about us</p><div id='comments'><p>reader says</p></div></body></html>")


def test_pages_lose_what_neighbours_share(spark):
    pages = [(i, f"http://h.example/a/{i}", PAGE.format(f"<p>Story  {i} <b>be</b>gins<br>here<p>and ends &eacute; {i}")) for i in range(5)]
    declared = (10, "http://h.example/b", PAGE.format("<article><h1>Head</h1><p>All about us</p></article>"))
    odd = [(11, None, None), (12, "no url", ""), (13, "http://x.example/", "plain < text"), (14, "http://x.example/", "plain < text")]
    got = {r.page_id: r for r in page_text.main_text(spark.createDataFrame([*pages, declared, *odd], "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(5)] == [f"Story {i} begins here and ends é {i}" for i in range(5)]
    assert [got[i].text for i in range(10, 15)] == ["Head All about us", "", "", "plain < text", "plain < text"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_differencing_decides_inside_articles_too(spark):
    """Made-up pages: what neighbours share goes although it lies in the article, and a teaser is no article."""
    follow = "<article><h1>News {0}</h1><p>Story {0} is told here.</p><p>Follow us on the site</p><p>As the mayor said, it rains.</p></article><p>Imprint</p>"
    teaser = "<article>Read more {0}</article><div>The long story {0} has no tag that names it, and goes on for a while.</div><p>Imprint</p>"
    pages = [(i, f"http://h.example/{kind}/{i % 10}", text.format(i % 10)) for i, (kind, text) in
             enumerate([("a", follow)] * 10 + [("b", teaser)] * 10)]
    # More columns than needed, and a very long page.
    rows = [(*r, "x", 1) for r in pages] + [(100, "http://long.example/", "<article>" + "<p>word</p>" * 50_000 + "</article>", "x", 1)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")).collect()}
    assert [got[i] for i in range(10)] == [f"News {i} Story {i} is told here. As the mayor said, it rains." for i in range(10)]
    assert [got[10 + i] for i in range(10)] == [f"The long story {i} has no tag that names it, and goes on for a while." for i in range(10)]
    assert got[100] == " ".join(["word"] * 50_000)
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_common_lines_are_longest():
    rng = random.Random(10)
    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got = page_text.common_lines(a, b)
        assert len(got) == best[-1][-1] and got == sorted(set(got))
        rest = iter(b)
        assert all(a[i] in rest for i in got)


def test_mixing_reaches_the_targets(spark):
    rows = [(i, " ".join(random.Random(i).choices(["alpha", "beta", "gamma"] if i % 4 else ["uno", "dos", "tres"], k=50)), "a" if i % 4 else "b") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", None)], "doc_id long, text string, domain string")
    got = mixing.mix(docs, docs, {"a": 0.5, "b": 0.5}, floor=1.0)
    sums = {r.domain: r.s for r in got.filter("doc_id < 900").groupBy("domain").agg(F.sum("rate").alias("s")).collect()}
    assert abs(sums["a"] / sums["b"] - 1) < 0.02
    assert got.filter("copies < 1").count() == 0
    assert mixing.repeat(got, docs.columns).columns == docs.columns
    assert mixing.mix(docs.limit(0), docs, {"a": 1.0}).count() == 0


def best_fit(lengths: np.ndarray, size: int) -> list[int]:
    """Room left in each sequence when every piece, the longest first, goes where it fits best."""
    room: list[int] = []
    for n in lengths:
        fits = [(r, i) for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits)[1]] -= n
        else:
            room.append(size - n)
    return room


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(11)
    for size in (8, 64, 1024):
        counts = np.bincount(rng.integers(1, size + 1, 3000), minlength=size + 1)
        used = np.zeros_like(counts)
        total = 0
        for lengths, times in packing.plan(counts, size):
            assert sum(lengths) <= size and times > 0
            np.add.at(used, lengths, times)
            total += times
        assert (used == counts).all()
        assert total <= len(best_fit(np.repeat(np.arange(size + 1), counts)[::-1], size)) * 1.01 + 1


def test_packing_round_trip(spark):
    texts = made_up(12, 60, 300)
    rows = odd_rows() + [(100 + i, t, "", "", "") for i, t in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, DOCS), size=256).toPandas()
    encode = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    for i, t in enumerate(texts):
        ids, p = np.array([*encode(t), 2], "<u4"), got[got.doc_id == 100 + i].sort_values("piece")
        assert p.length.sum() == len(ids) and (p.length[1:] == 256).all() and p.start.tolist() == (p.length.cumsum() - p.length).tolist()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(p.start, p.length)] == p.ids_crc32.tolist()
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 256
    assert len(got[got.doc_id == 1]) == 1 and len(got[got.doc_id == 6]) == 2


def test_added_tokens_have_one_id(spark):
    """Made-up texts with the end mark written out."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = Path(os.environ["TOKENIZER_DIR"])
    encode = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json")).encode
    texts = ["One story.<|endoftext|>Another  one", "<|endoftext|>", " <|endoftext|> <|endoftext|>\n\nx", "<|endoftext |> é"]
    got = packing.pack(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    ids = [np.array([*encode(t).ids, 2], "<u4") for t in texts]
    assert [(r.length, r.ids_crc32) for r in got] == [(len(i), zlib.crc32(i.tobytes())) for i in ids]


def test_speakers_across_blocks(spark, monkeypatch):
    """Invented chats: short questions, long answers, some with speaker markers."""
    rows = [(c, t, ["user", "assistant"][t % 2], ("Q: " if c % 3 == 0 and t % 2 == 0 else "") + ("why?" if t % 2 == 0 else "because of this and that " * 20)) for c in range(30) for t in range(12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    model = transcripts.fit_speakers(turns)
    odd = [(None, None, None), (None, 1, ""), (99, 0, "Assistant: hello there"), (99, 0, "Assistant: hello there")]
    asked = turns.select("conv_id", "turn", "text").union(spark.createDataFrame(odd, "conv_id long, turn long, text string"))
    whole = transcripts.recover_roles(asked, model).collect()
    assert all(r.role == ["user", "assistant"][r.turn % 2] for r in whole if r.conv_id is not None and r.conv_id < 30)
    assert len(whole) == len(rows) + 4
    assert all(r.role == "assistant" and r.content == "hello there" for r in whole if r.conv_id == 99)
    monkeypatch.setattr(transcripts, "TURNS", 5)
    assert sorted(map(str, transcripts.recover_roles(asked, model).collect())) == sorted(map(str, whole))


def test_nearest_examples_equal_brute_force(monkeypatch):
    """All terms count, and blocks are skipped only where they cannot matter."""
    monkeypatch.setattr(toxicity, "EACH", 50_000)
    examples = made_up(13, 500, 12) + ["", "one"]
    labels = np.array([i % 2 for i in range(len(examples))], float)

    def bags_of(texts: list[str | None]) -> list[dict[int, int]]:
        out = []
        for size, owner, term, n in toxicity.bags(pa.array(texts, pa.string())):
            out += [{int(t): int(c) for t, c in zip(term[owner == i], n[owner == i])} for i in range(size)]
        return out

    bags = bags_of(examples)
    assert [sorted(b.values()) for b in bags_of(["One two, twofold TWO", None])] == [[1, 1, 1, 2], []]
    flat = np.array([(i, t, n) for i, b in enumerate(bags) for t, n in b.items()], np.int64).T
    index = toxicity.ExampleIndex(labels, *flat, 0.5, k=7)
    weight = dict(zip(index.terms.tolist(), index.weight))

    def unit(bag: dict[int, int]) -> dict[int, float]:
        v = {t: (1 + np.log(n)) * weight[t] for t, n in bag.items() if t in weight}
        norm = sum(x * x for x in v.values()) ** 0.5
        return {t: x / norm for t, x in v.items()}

    known = [unit(b) for b in bags]
    texts = made_up(13, 60, 12) + made_up(14, 60, 30) + ["", None, "nowhere"]
    got = []
    for bag in toxicity.bags(pa.array(texts)):
        got += index.nearest(*bag)[1].tolist()
    for text, cosines in zip(bags_of(texts), got):
        v = unit(text)
        want = sorted((sum(x * k.get(t, 0) for t, x in v.items()) for k in known), reverse=True)[:7]
        assert np.allclose(cosines, want, atol=1e-5)


def test_copies_of_examples_with_words_of_their_own_are_found(spark):
    """Invented texts: each toxic one has a made-up insult that no other text has."""
    texts = [t + (f" You grobbel{'abcdefghij'[i % 10]}{i}!" if i % 10 == 0 else "") for i, t in enumerate(made_up(15, 400))]
    rows = [(i, t, "", "", "") for i, t in enumerate(texts)] + [(1000 + i, t, "", "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.score_texts(docs, *toxicity.fit_index(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 10 == 0) and r.evidence[0] == r.doc_id % 1000 for r in got)


def test_toxic_words_are_learnt(spark):
    """Invented texts; the made-up word "grobbel" stands for an insult."""
    texts = made_up(14, 300)
    rows = odd_rows() + [(100 + i, t + (" You grobbel!" if i % 5 == 0 else ""), "", "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(100 + i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (100, None)], "doc_id long, toxic int")
    got = toxicity.score_texts(docs, *toxicity.fit_index(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in got if r.doc_id and r.doc_id >= 100)
    assert all(0 <= r.score < 0.7 for r in got if r.doc_id is None or r.doc_id < 100)
    assert all(0 <= r.score <= 1 for r in toxicity.score_texts(docs, *toxicity.fit_index(docs, labels.limit(0))).collect())


def test_long_white_space_gets_the_ids_of_the_vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b"
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, f"{folder}/byte_bpe_50k.tiktoken") == want


def test_text_before_a_licence_is_not_dropped(spark):
    mit = license_scan.KNOWN[0][1]
    heads = {"这是一个说明文件\n第二行\nCopyright 2020 X": None, "Это текст\nCopyright (c) 2020 X": None, "Words\n© 2020 X": None, "© 2020 Müller": "MIT",
             "Copyright 2020 X\n\nAll rights reserved.": "MIT", "\n \n# (c) 2020 X": "MIT"}
    rows = [(i, f"{head}\n{mit}") for i, head in enumerate(heads)]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(heads.values()))


def test_empty_lines_take_time_in_proportion(spark):
    docs = spark.createDataFrame([(1, "\n" * 100_000), (2, "слово\n" * 100_000)], "doc_id long, text string")
    start = time.perf_counter()
    assert [r.license for r in license_scan.scan(docs).collect()] == [None, None]
    assert time.perf_counter() - start < 30
