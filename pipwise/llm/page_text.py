"""Main text of web pages, by comparing each page with its neighbour on the site.

Pages of a host are put in order of their URL path, and the visible lines of each are aligned with
those of the page before it (the first page: the one after it) by their longest common subsequence.
What both have is the site's frame and is deleted. Markup supports this: what names its purpose
(navigation, forms, adverts, reader comments and so on) is left out from the start, and where a page
declares an article, whole sentences in it stay although the neighbour has them too, since articles
quote each other. A declared article that is small beside the page's other own lines is a teaser.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.storage import stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object"}
FRAME = {"nav", "aside", "form", "footer", "header", "menu", "dialog", "select", "button", "head"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:nav(?:igation|bar)?|menu|side-?bar|footer|masthead|site-header|page-header|"""
                   r"""cookies?|consent|notice|banner|ads?|advert(?:s|isement|ising)?|sponsor(?:ed)?|promo|share|social|comments?(?:-list|-section)?|replies|"""
                   r"""related|breadcrumbs?|newsletter|subscribe|pop-?up|modal|complementary|contentinfo|search)(?![a-z])""", re.I)


def visible_lines(page: str | None) -> tuple[list[str], list[bool]]:
    """Text of the blocks outside named frames, in page order, and whether each lies in a declared article."""
    page = page or ""
    lines: list[str] = []
    declared: list[bool] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, bool]] = []
    hidden = article = 0
    at = 0

    def close(n: int) -> None:
        nonlocal hidden, article
        for _, hides, holds in open_[n:]:
            hidden -= hides
            article -= holds
        del open_[n:]

    def end_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)
            declared.append(article > 0)

    while True:
        tag = TAG.search(page, at)
        if not hidden:
            parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" " if not hidden else "")
            continue
        if not name or name in INLINE and not NAMED.search(tag[3]) and not any(o[0] == name for o in open_[-1:]):
            continue
        end_block() if name not in INLINE else None
        if tag[1]:
            for n in range(len(open_) - 1, -1, -1):
                if open_[n][0] == name:
                    close(n)
                    break
                if name in INLINE or open_[n][1] and open_[n][0] in FRAME and name in ("p", "li"):
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in ("p", "li", "tr", "td", "dd", "dt", "option") and open_ and open_[-1][0] == name:
                close(len(open_) - 1)
            frame = name in FRAME and not (name == "header" and article) or name not in ("html", "body", *ARTICLE) and bool(NAMED.search(tag[3]))
            holds = name in ARTICLE
            if frame or holds or name not in INLINE:
                open_.append((name, frame, holds))
                hidden += frame
                article += holds
    end_block()
    return lines, declared


#: A shared line of an article stays if it reads like prose: it ends like a sentence, or is at least so long.
SENTENCE_CHARS = 40
#: How many times as long as the declared article a page's other own lines must be to be the main text.
TEASER = 2

#: Share of an article from which the neighbour tells the same story, so that nothing of it is frame.
SAME_STORY = 0.75


def main_lines(lines: list[str], declared: list[bool], shared: set[int]) -> list[str]:
    """The lines that are main text, given those that the neighbour page has too."""
    article = [i for i, inside in enumerate(declared) if inside]
    others = [x for i, x in enumerate(lines) if not declared[i] and i not in shared]
    length = sum(len(lines[i]) for i in article)
    if sum(map(len, others)) > TEASER * length:
        return others
    if sum(len(lines[i]) for i in article if i in shared) > SAME_STORY * length:
        shared = set()

    def sentence(line: str) -> bool:
        return len(line) >= SENTENCE_CHARS or line.rstrip("\"'”’»)")[-1:] in tuple(".?…:;。？")

    return [lines[i] for i in article if i not in shared or sentence(lines[i])]


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places: dict[int, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chain: list[tuple[int, tuple | None]] = []
    for i, x in enumerate(a):
        for j in places.get(x, ()):
            k = bisect_left(ends, j)
            link = (i, chain[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chain.append(link)
            else:
                ends[k], chain[k] = j, link
    out, link = [], chain[-1] if chain else None
    while link:
        out.append(link[0])
        link = link[1]
    return out[::-1]


def _line_hashes(lines: list[str]) -> list[int]:
    return [int.from_bytes(blake2b(x.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) for x in lines]


def _frames(light: DataFrame) -> DataFrame:
    """``page, shared``: which lines each page shares with its neighbour."""
    key = "host string, path string, page long"

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = row = None
        edge = True

        def paired(after, last: bool) -> tuple:
            one, two = (x if x is not None and x.host == row.host else None for x in (before, after))
            other = one or two
            # The first row does not know the one before it, nor the last one the one after it.
            unsure = edge or last
            return (row.host, row.path, row.page, common_lines(list(row.lines), list(other.lines)) if other is not None else [], unsure,
                    list(row.lines) if unsure else None, one is not None)

        columns = ["host", "path", "page", "shared", "unsure", "lines", "sure"]
        for batch in batches:
            out = []
            for after in batch.itertuples(index=False):
                if row is not None:
                    out.append(paired(after, False))
                    edge = False
                before, row = row, after
            yield pd.DataFrame(out, columns=columns)
        if row is not None:
            yield pd.DataFrame([paired(None, True)], columns=columns)

    paired = stored(light.repartitionByRange("host", "path", "page").sortWithinPartitions("host", "path", "page").mapInPandas(
        pair, f"{key}, shared array<int>, unsure boolean, lines array<long>, sure boolean"), "pairs")
    # Two rows a task are left: the ends of its range.
    order = Window.partitionBy("host").orderBy("path", "page")
    ends = paired.filter("unsure").withColumns({"before": F.lag("lines").over(order), "after": F.lead("lines").over(order)})

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = []
            for row in batch.itertuples(index=False):
                other = row.before if row.before is not None else row.after
                shared.append(list(row.shared) if row.sure or other is None or len(row.shared) and row.before is None
                              else common_lines(list(row.lines), list(other)))
            yield pd.DataFrame({"page": batch["page"], "shared": shared})

    settled = ends.select("page", "shared", "lines", "sure", "before", "after").mapInPandas(settle, "page long, shared array<int>")
    return paired.filter("not unsure").select("page", "shared").union(settled).filter("size(shared) > 0")


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page_html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row: its blocks in page order, joined by a space.

    Null or empty HTML gives an empty text. A page whose URL is null or has no host is compared with the
    other such pages. Equal pages under one host are one page, so copies do not delete each other.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page_html).alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.withColumn("page", F.xxhash64(host, "html"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [visible_lines(h) for h in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": batch["path"], "page": batch["page"],
                                "lines": [_line_hashes(x) for x, _ in found]})

    path = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://[^/?#]*([^?#]*)", 1), F.lit(""))
    light = keyed.select(host.alias("host"), path.alias("path"), "page", "html").mapInPandas(
        read, "host string, path string, page long, lines array<long>")
    light = light.groupBy("host", "page").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    frames = stored(_frames(stored(light, "lines")), "frames")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for source, shared in zip(batch["html"], batch["shared"]):
                lines, declared = visible_lines(source)
                texts.append(" ".join(main_lines(lines, declared, set() if shared is None else set(shared))))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return keyed.join(frames, "page", "left").select("page_id", "url", "html", "shared").mapInPandas(
        write, f"page_id {kind}, url string, text string, n_chars long")
