"""Personal data found by anchors and local expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
schemes and account cues.  A small deterministic parser per kind then expands an
anchor to its boundaries and validates what it found, so no expression is ever
tried at every character of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from rainmill.llm.rows import map_texts, stored

#: Kinds in the order in which spans are listed.  The first four are found by
#: their form alone, the others by a cue and a validated value.
FORMS = ("email", "ip", "card", "phone")
CUED = ("iban", "login")
KINDS = FORMS + CUED

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_TAIL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED_RUN = re.compile(r"[0-9.]+")
#: Starts at the first of a run of digits only, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_LIKE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :.#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")

_CUES = {"@": "email", "+": "phone", "://": "login", "IBAN": "iban", "Iban": "iban",
         "iban": "iban"} | {str(d): "digit" for d in range(10)}


def luhn_valid(digits: str) -> bool:
    """The checksum that payment card numbers carry."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """The remainder that bank account numbers carry."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class PersonalDataFinder:
    """Finds (kind, start, end) in a text; offsets count code points, end exclusive."""

    def __init__(self):
        self._anchors = ahocorasick.Automaton()
        for cue, kind in _CUES.items():
            self._anchors.add_word(cue, (kind, len(cue)))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All spans by kind, then start.  Spans of one kind never overlap."""
        return sorted(self._found(text), key=lambda s: (KINDS.index(s[0]), s[1]))

    def _found(self, text: str) -> Iterator[tuple[str, int, int]]:
        # Up to where each parser has read the text.
        email = dotted = card = phone = 0
        for last, (kind, width) in self._anchors.iter(text):
            at = last + 1 - width
            if kind == "email":
                start = at
                while start > email and text[start - 1] in _LOCAL_TAIL:
                    start -= 1
                domain = _DOMAIN.match(text, at + 1) if start < at else None
                if domain:
                    email = domain.end()
                    yield "email", start, email
                else:
                    email = max(email, at + 1)
            elif kind == "digit":
                if at >= dotted:
                    dotted = _DOTTED_RUN.match(text, at).end()
                    for m in _IP.finditer(text, at, dotted):
                        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                            yield "ip", *m.span()
                if at >= card:
                    m = _CARD_LIKE.match(text, at)
                    card = m.end() if m else at + 1
                    if m and card - at >= 16:
                        digits = re.sub("[ -]", "", m[0])
                        if 16 <= len(digits) <= 19 and luhn_valid(digits):
                            yield "card", at, card
            elif kind == "phone":
                if at >= phone and (m := _PHONE.match(text, at)):
                    phone = m.end()
                    if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                        yield "phone", at, phone
            elif kind == "iban":
                if (m := _IBAN.match(text, last + 1)) and iban_valid(m[1]):
                    yield "iban", *m.span(1)
            elif m := _LOGIN.match(text, last + 1):
                yield "login", *m.span()


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as text: kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every found stretch replaced by its kind in brackets.
    Overlapping spans are replaced together, under the kind that starts first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


_SPANS = ArrayType(StructType([StructField("kind", StringType(), False),
                               StructField("start", IntegerType(), False),
                               StructField("end", IntegerType(), False)]), False)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``spans`` (kind, start, end) and ``masked`` (the text without them) to
    each document's id and kept columns.  A null text counts as empty."""
    def start():
        finder = PersonalDataFinder()

        def scan(text: str) -> tuple:
            spans = finder.spans(text)
            rows = [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            return rows, masked(text, spans)
        return scan

    return map_texts(docs, [StructField("spans", _SPANS, False),
                            StructField("masked", StringType(), False)],
                     start, id_col, text_col, keep)


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked and ``n_chars`` counted anew.
    A null text stays null; a document without findings keeps its row as it is."""
    packed = docs.select(docs["text"], F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    found = find_personal_data(packed, id_col="row")
    changed = F.size("spans") > 0
    new = {"text": F.when(changed, F.col("masked")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("masked")).otherwise(F.col("row.n_chars"))}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data per stored document, with a digest
    of the findings by form, to compare releases of a corpus."""
    def start():
        finder = PersonalDataFinder()

        def scan(text: str) -> tuple:
            spans = finder.spans(text)
            base = [s for s in spans if s[0] in FORMS]
            kinds = [s[0] for s in base]
            return (*(kinds.count(k) for k in FORMS),
                    hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans))
        return scan

    return map_texts(stored(spark, base_dir, "documents"), [
        *(StructField(f"n_{k}", LongType(), False) for k in FORMS),
        StructField("base_sha256", StringType(), False),
        StructField("spans", StringType(), False)], start)
