"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Mail addresses, IP addresses, payment cards and phone numbers with a country code are reported wherever
their pattern and check hold. Bank accounts, social security numbers and local phone numbers look like
many other numbers, so they need a checksum or a telling word beside them. All searches take time in
proportion to the text, also on a million digits in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds reported by pattern and check alone, in the order of the results, and kinds that need a score.
ALWAYS, SCORED = ("email", "ip", "card", "phone"), ("iban", "ssn", "local_phone")
#: Score from which spans of the second kind are reported, and how many characters around a span are its context.
LEAST, BEFORE, AFTER = 0.5, 50, 20

#: Score of a confirmed span without any telling word.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "ssn": 0.2, "local_phone": 0.3}
#: Words (English, German, French, Spanish) that make a kind likelier.
FOR = {
    "email": r"e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": r"ip|address|adresse|dirección|host|server|client|login",
    "card": r"card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|tel|telephone|call|mobile|cell|fax|telefon|anruf|handy|téléphone|appelez|teléfono|móvil|llame",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social security|social-security|taxpayer",
}
FOR["local_phone"] = FOR["phone"]
#: Words that make it likelier to be some other number.
AGAINST = r"version|release|isbn|issn|order|invoice|tracking|serial|part|section|chapter|bestellung|rechnung|commande|facture|pedido|factura"
CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, words in FOR.items()}
OTHER = re.compile(rf"\b(?:{AGAINST})\b", re.I)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")

#: Length of a bank account number (IBAN) by country.
ACCOUNT_LENGTH = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of a bank account number (no spaces) are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, found from their ``@`` outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def matches(pattern: re.Pattern, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m[0]))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank account numbers of the length of their country, with right check digits."""
    for m in ACCOUNT.finditer(text):
        places = [i for i, c in enumerate(m[0]) if c != " "]
        size = ACCOUNT_LENGTH.get(m[0][:2], 99)
        if size <= len(places):
            end = m.start() + places[size - 1] + 1
            if not text[end : end + 1].isalnum() and mod_97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": emails,
    "ip": matches(DOTTED, lambda t: all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in t.split("."))),
    "card": matches(DIGITS, lambda t: len(t) >= 13 and 13 <= len(d := only_digits(t)) <= 19 and luhn(d)),
    "phone": matches(DIALLED, lambda t: 9 <= len(only_digits(t)) <= 15),
    "iban": accounts,
    "ssn": matches(SOCIAL, lambda t: True),
    "local_phone": matches(LOCAL, lambda t: True),
}


def score(text: str, kind: str, start: int, end: int) -> float:
    """Confidence in a confirmed span, raised or lowered by the words around it."""
    near = text[max(0, start - BEFORE) : start] + " | " + text[end : end + AFTER]
    return round(min(1.0, max(0.0, PRIOR[kind] + 0.4 * bool(CONTEXT[kind].search(near)) - 0.3 * bool(OTHER.search(near)))), 2)


def find(text: str | None) -> list[dict]:
    """Spans of personal data (``kind, start, end, score, text``), by kind and start; positions count code points."""
    found: list[dict] = []
    text = text or ""
    taken = bytearray(len(text))
    for kind, spans in FINDERS.items():
        for start, end in spans(text):
            sure = score(text, kind, start, end)
            if kind in ALWAYS or sure >= LEAST and not any(taken[start:end]):
                taken[start:end] = b"x" * (end - start)
                found.append({"kind": kind, "start": start, "end": end, "score": sure, "text": text[start:end]})
    return found


def redacted(text: str | None, found: list[dict]) -> str | None:
    """``text`` with each span, or several that overlap, replaced by the kind of the first in brackets."""
    if not found:
        return text
    parts, at = [], 0
    for f in sorted(found, key=lambda f: (f["start"], -f["end"])):
        if f["start"] >= at:
            parts += [text[at : f["start"]], f"[{f['kind']}]"]
        at = max(at, f["end"])
    return "".join(parts) + text[at:]


FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("text", pa.string())]))


def find_in(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", redact: bool = False) -> DataFrame:
    """``doc_id, findings`` for every row of ``docs``, and the text without personal data as ``redacted`` if asked for.

    A null or empty text has no findings, and repeated rows are searched each. An empty table gives an empty one.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find(t) for t in texts]
            columns = [batch.column(0), pa.array(found, FINDINGS)]
            if redact:
                columns.append(pa.array([redacted(t, f) for t, f in zip(texts, found)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "findings", "redacted"][: len(columns)])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, f"doc_id {kind}, findings array<struct<kind string, start long, end long, score double, text string>>" + ", redacted string" * redact)


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
