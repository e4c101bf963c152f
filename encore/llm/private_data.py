"""Personal data and credentials in texts.

Regular expressions propose spans, checks such as the Luhn sum of a card number or the
remainder of an IBAN confirm them, and words nearby raise the score of weaker ones.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "id_number", "secret")
LEAST_SCORE = 0.6
NEARBY = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
WORD_PART = re.compile(r"[A-Za-z0-9]")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9+/_.~-]{12,})")
NAMES_SECRET = re.compile(r"(?:password|passwd|pwd|token|secret|api[ _-]?key|access[ _-]?key)[\"']?\s{0,3}$", re.IGNORECASE)
NAMES_ID = re.compile(r"\b(?:ssn|social security|national id|tax id|id number)\b", re.IGNORECASE)

# Characters of an IBAN by its country.
IBAN_LENGTH = {
    code: length
    for length, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_NOT_DIGIT = {c: None for c in map(ord, " ().-+")}


def luhn(digits: str) -> bool:
    """Whether the last digit is right: every second digit from the right counts double."""
    odd = sum(int(d) for d in digits[::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an IBAN without spaces leaves the remainder 1 when read as a number."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans around each @, which is quicker than trying every word as the start of an address."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of valid IBANs, which capital words or numbers may follow.

    The country fixes where one ends; for countries not listed, every end of a group is tried, the last first.
    """
    done = 0
    for m in IBAN.finditer(text):
        if m.start() < done:
            continue
        ends = [i + 1 for i in range(m.start(), m.end(2)) if text[i] != " "]
        length = IBAN_LENGTH.get(m[1])
        for end in ends[length - 1 : length] if length else ends[:13:-1]:
            if not WORD_PART.match(text, end) and mod_97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end
                done = end
                break


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of every span that scores enough, by kind and then by start."""
    found: dict[str, list[tuple[int, int, float]]] = {kind: [] for kind in KINDS}
    found["email"] = [(a, b, 1.0) for a, b in emails(text)]
    if re.search("[0-9]", text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found["ip"].append((*m.span(), 0.8))
        for m in DIGITS.finditer(text):
            digits = m[0].translate(_NOT_DIGIT)
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append((*m.span(), 1.0))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= len(m[0].translate(_NOT_DIGIT)) <= 15:
                    found["phone"].append((*m.span(), 0.8))
        found["iban"] = [(a, b, 1.0) for a, b in ibans(text)]
        for m in ID_NUMBER.finditer(text):
            near = NAMES_ID.search(text, max(0, m.start() - NEARBY), m.end() + NEARBY)
            found["id_number"].append((*m.span(), 0.4 + 0.5 * bool(near)))
    for m in SECRET.finditer(text) if "=" in text or ":" in text else ():
        near = NAMES_SECRET.search(text[max(0, m.start() - NEARBY) : m.start()])
        mixed = re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])
        found["secret"].append((*m.span(1), 0.2 + 0.5 * bool(near) + 0.2 * bool(mixed)))
    return [(kind, *span) for kind in KINDS for span in found[kind] if span[2] >= LEAST_SCORE]


def redacted(text: str, found: list[tuple[str, int, int, float]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find(documents: DataFrame, redact: bool = False) -> DataFrame:
    """Add the column ``spans`` to every document; a null or empty text has none.

    With ``redact``, the text is replaced by one without the data found.  A text without
    any stays as it is, null included.
    """
    documents = documents.drop("spans")
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            columns, texts = batch.columns, [t.as_py() for t in batch.column(at)]
            found = [spans(t or "") for t in texts]
            if redact:
                columns[at] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, found, strict=True)], pa.string())
            rows = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in f] for f in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _SPANS)], [*batch.schema.names, "spans"])

    return documents.mapInArrow(searched, f"{own}, spans {SPANS}")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
