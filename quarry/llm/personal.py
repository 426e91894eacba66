"""Personal data in texts, found from anchors.

One Aho-Corasick pass over a text stops at signs that personal data cannot do
without: at-signs, plus signs, digits, address schemes and words that announce
an identifier. A small parser for each kind expands the anchor to the borders
of the address or number and validates it. No other part of the text is looked
at twice, so the work grows with the text alone, however long it is.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds that a pattern alone defines, and kinds that an announcing word or scheme adds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

# Words that announce a personal identifier, in English, German, French and Spanish.
CUES = ("account", "acct", "compte", "cuenta", "driver's license", "iban", "konto", "kontonummer", "passport",
        "pasaporte", "passeport", "reisepass", "social security", "ssn", "tax id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._%+:~-]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
# "no. ", "number: ", " = " and the like between a cue and its identifier.
_ANNOUNCED = re.compile(r"(?: ?(?i:no|nr|num|number|nummer|numero|numéro|número)\b\.?)?[ :#=]{1,4}"
                        r"([A-Z]{0,2}[0-9][A-Z0-9]*(?:[ -](?:[A-Z]{4} )?[0-9][A-Z0-9]*)*)(?![A-Za-z0-9])")

Span = tuple[int, int]


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "address"), *((d, "number") for d in "0123456789")]:
        anchors.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            anchors.add_word(form, ("account", len(form)))
    anchors.make_automaton()
    return anchors


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_valid(code: str) -> bool:
    """Whether an account number of two letters, two check digits and more has the right check digits."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> Span | None:
    """The address around the at-sign ``at`` that starts at ``free`` or later."""
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _ip_valid(dotted: str) -> bool:
    parts = [p.lstrip("0") for p in dotted.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card_valid(grouped: str) -> bool:
    digits = grouped.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn_valid(digits)


def _address(text: str, at: int, end: int) -> Span | None:
    """A web address with a user name before its host; ``at`` and ``end`` border the scheme's ``://``."""
    start = at
    while start > 0 and (text[start - 1].isascii() and text[start - 1].isalnum()):
        start -= 1
    login = _LOGIN.match(text, end) if start < at else None
    return (start, login.end()) if login else None


def _account(text: str, at: int, end: int) -> Span | None:
    """The identifier that the word from ``at`` to ``end`` announces: five digits or more, IBANs with valid check digits."""
    found = _ANNOUNCED.match(text, end) if at == 0 or not text[at - 1].isalpha() else None
    if not found:
        return None
    code = found[1].replace(" ", "").replace("-", "")
    international = len(code) >= 15 and code[:2].isalpha() and code[2:4].isdigit()
    valid = iban_valid(code[:34]) if international else sum(c.isdigit() for c in code) >= 5
    return found.span(1) if valid and len(code) <= 34 else None


def _covered(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others``, which are in order and apart, holds all of ``span``."""
    at = bisect_right(others, span[0], key=lambda other: other[0])
    return at > 0 and others[at - 1][1] >= span[1]


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, in the order of the kinds, then of the text."""
    found = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in anchors.iter(text):
        at, end = last + 1 - size, last + 1
        if kind == "number":
            if at >= free["ip"]:
                dotted = _DOTTED.match(text, at)
                free["ip"] = (dotted or _DIGITS.match(text, at)).end()
                if dotted and _ip_valid(dotted[0]):
                    found["ip"].append(dotted.span())
            if at >= free["card"]:
                grouped = _GROUPED.match(text, at)
                free["card"] = grouped.end()
                if _card_valid(grouped[0]):
                    found["card"].append(grouped.span())
        elif kind == "phone":
            dialled = _DIALLED.match(text, at)
            if dialled and 9 <= sum(c.isdigit() for c in dialled[0]) <= 15:
                found["phone"].append(dialled.span())
        elif at >= free[kind]:
            span = (_email(text, at, free["email"]) if kind == "email" else
                    _address(text, at, end) if kind == "address" else _account(text, at, end))
            if span:
                free[kind] = span[1]
                found[kind].append(span)
    for kind in KINDS[len(BASE_KINDS):]:
        found[kind] = [s for s in found[kind] if not any(_covered(s, found[base]) for base in BASE_KINDS)]
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def personal_data(text: Column) -> Column:
    """``array<struct<kind, start, end>>``: the personal data of each text, positions in characters, end exclusive.

    Kinds are email, ip, card, phone, address (a web address with a user name)
    and account (an identifier after a word such as "IBAN"). Addresses and
    accounts that another span covers are left out. Null texts have none.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = _automaton()
        fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py() or "", anchors)]
                            for t in texts], fields)
    return find(text)


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets; overlapping pieces go as one."""
    spans = F.array_sort(F.transform(personal_data(F.col(text_col)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text_col, done["end"] + 1, span["start"] - done["end"])
        marked = F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.when(span["start"] >= done["end"], marked).otherwise(done["text"]).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    whole = F.length(text_col)
    redacted = F.aggregate(spans, start, add,
                           lambda done: F.concat(done["text"], F.substring(text_col, done["end"] + 1, whole)))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the number of spans of each base kind, a digest of these spans, and all spans as text."""
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    others = [F.size(F.array_remove("found.kind", kind)) for kind in BASE_KINDS]
    counts = [(F.size("found") - n).cast("long").alias(f"n_{kind}") for kind, n in zip(BASE_KINDS, others)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
