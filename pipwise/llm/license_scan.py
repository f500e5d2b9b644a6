"""Licence texts found by their digest, whatever their case, punctuation or spelling.

A text and each of its lines are brought to one canonical form: lower case, copyright statements
dropped, variant spellings made equal, everything but letters and digits reduced to single spaces. The
digest of that form is looked up among the digests of known licence texts and notices. Long licences
lie as published in the folder ``licenses``, each under its SPDX name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.llm.text_stats import let

#: Spellings that mean the same in licence texts, after lower-casing.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense", "organisation": "organization",
    "acknowledgement": "acknowledgment", "favour": "favor", "judgement": "judgment", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "per cent": "percent", "copyright holder": "copyright owner", "https": "http",
    # Where a BSD licence names its holder.
    "neither the names? of .{1,200}? nor the names of (?:its|their|the|any) contributors": "neither the name of the copyright owner nor the names of its contributors",
    "this software is provided by .{1,200}? as is and any express": "this software is provided by the copyright owner as is and any express",
    "in no event shall .{1,200}? be liable for any direct": "in no event shall the copyright owner be liable for any direct",
}

#: Lines that state who holds the copyright. Running text can have a line that starts with the word too, but other words follow it there.
#: A match stays within its line, and letters of every script are letters (U).
STATEMENT = (r"(?imU)^[^\w\n]*+(?:copyright\b(?![^\w\n]*+(?:holders?|owners?|ownership|notices?|statements?|disclaimers?|interests?|laws?|licen[cs]es?|licensed|permission|"
             r"protection|patents?|treaty|doctrines|line|and|or|on|of|in|is|are|to|for|as|if|also|like|those|resulting|the (?:software|program|library|work))\b)[^\w\n]*+\w"
             r"|all rights reserved[^\w\n]*+$).*$"
             r"|^[^\w\n(©]*+(?:©|\(c\)[^\w\n]*+(?:\d{4}|copyright)\b).*$")

_PERMISSION = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
               "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
               "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
               "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
        "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.\n")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
              "software without specific prior written permission.\n")
_BSD_END = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
            "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
            "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
            "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
            "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
            "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Licence texts and notices by SPDX name.
KNOWN = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software.\n" + _PERMISSION),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies.\n" + _ISC),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies.\n" + _ISC),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising "
             "from the use of this software.\nPermission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:\n1. The origin of this software must not be misrepresented; you must "
             "not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be "
             "appreciated but is not required.\n2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
             "original software.\n3. This notice may not be removed or altered from any source distribution."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n" + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
                   "obtain a copy of the License at\nhttp://www.apache.org/licenses/LICENSE-2.0\nUnless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
                   "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                         "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Titles that files put above the short licences.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD-2-Clause", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License", "The BSD License"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng license"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}


def known_texts() -> Iterator[tuple[str, str]]:
    """SPDX name and text of every known licence and notice, in each form that files have it in."""
    for name, text in KNOWN:
        yield name, text
        if "\n" in text:
            for body in (text, re.sub(r"(?m)^\d\. ", "* ", text)):
                yield name, body
                yield from ((name, f"{title}\n{body}") for title in TITLES.get(name, ()))
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        name, text = file.stem, file.read_text("utf-8").strip()
        # Many copies end before the advice on how to apply the licence.
        for body in (text, re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0], re.split(r"\s*END OF TERMS AND CONDITIONS", text)[0]):
            yield name, body
            if name in TITLES:
                yield from ((name, f"{title}\n{body}") for title in TITLES[name])
            else:
                yield name, body.split("\n\n", 1)[1]


def canonical(text: Column) -> Column:
    """The form in which two spellings of one licence are equal; empty if nothing is left."""
    out = F.regexp_replace(F.lower(text), STATEMENT, " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))

    def respelt(x: Column) -> Column:
        for a, b in EQUIVALENT.items():
            x = F.regexp_replace(x, rf"\b{a}\b", b)
        return x

    return let(out, lambda x: F.when(x.rlike("|".join(EQUIVALENT)), respelt(x)).otherwise(x))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest, license``: one row for each canonical text, the first name given to it."""
    rows = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(known or known_texts())], "i int, license string, text string")
    return rows.groupBy(digest(F.col("text")).alias("digest")).agg(F.min_by("license", "i").alias("license"))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, digest, license, notices`` for every row of ``docs``.

    ``license`` names the licence that the entire text is (null: none), ``notices`` those that single
    lines state, sorted and each once. A null text has a null digest, no licence and no notices.
    """
    table = known_digests(docs.sparkSession, known)
    # A few lines of constants: every line looks them up without moving.
    names = F.map_from_entries(F.array(*[F.struct(F.lit(r["digest"]), F.lit(r["license"])) for r in table.collect()]))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    notices = let(names, lambda m: F.transform(lines, lambda x: F.try_element_at(m, digest(x))))
    rows = docs.select(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("digest"), F.array_sort(F.array_distinct(F.array_compact(notices))).alias("notices"))
    return rows.join(F.broadcast(table), "digest", "left").select("doc_id", "digest", "license", "notices")
