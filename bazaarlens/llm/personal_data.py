"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Every kind has a pattern that proposes spans and a check that confirms them:
a card number must pass Luhn's test, an IBAN its remainder modulo 97, an
address its number ranges. A confirmed span starts with its kind's score, and
a telling word close before or after it adds to that. Spans below LEAST_SCORE
are dropped; the kinds with a sure form start above it, while bare numbers and
long hexadecimal strings need such a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int, float]
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_CHARS = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
WORD_END = re.compile(r"\b")
#: Characters of an IBAN, without blanks, by the country codes that have them.
IBAN_SIZES = {
    code: size
    for size, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """IPv4 addresses: each four numbers in a row of dotted numbers, if none is above 255."""
    for run in DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in four):
                yield start, end
            start = end + 1


def digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def luhn(number: str) -> bool:
    """Whether the digits pass Luhn's checksum."""
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) << (place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(number: str) -> bool:
    """Whether an IBAN's check digits are right."""
    number = number.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs, cut to their country's size, as words in capitals may follow.

    Those of other countries reach as far as the pattern does. The search goes
    on behind each IBAN, or inside of what turned out to be none.
    """
    at = 0
    while found := GROUPED.search(text, at):
        start, at = found.start(), found.start() + 1
        ends = [place for place, x in enumerate(found[0], start + 1) if x != " "]
        size = IBAN_SIZES.get(found[0][:2], len(ends))
        if size <= len(ends) and WORD_END.match(text, ends[size - 1]) and mod_97(text[start : ends[size - 1]]):
            at = ends[size - 1]
            yield start, at


def matching(pattern: str, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Finder of the pattern's matches that pass the check."""
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text) if check(m[0]))


@dataclass(frozen=True)
class Kind:
    """What to look for, how sure a confirmed span is, and which words nearby speak for it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: str

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.find(text):
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            told = re.search(rf"\b(?:{self.words})\b", near, re.IGNORECASE)
            score = min(1.0, self.score + CONTEXT_BONUS * bool(told))
            if score >= LEAST_SCORE:
                yield self.name, start, end, score


KINDS = (
    Kind("email", emails, 0.9, "mail|e-mail|email|contact"),
    Kind("ip", addresses, 0.6, "ip|host|server|address"),
    Kind(
        "card",
        matching(r"[0-9](?:[ -]?[0-9])+", lambda x: 13 <= len(n := digits(x)) <= 19 and luhn(n)),
        0.7,
        "card|visa|mastercard|credit|debit|payment",
    ),
    Kind(
        "phone",
        matching(r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
        0.7,
        "phone|tel|call|mobile|fax",
    ),
    Kind("iban", ibans, 0.8, "iban|account|bank"),
    Kind(
        "national_id",
        matching(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: x[:3] not in ("000", "666") and x[0] != "9"),
        0.3,
        "ssn|social security",
    ),
    Kind(
        "secret",
        matching(r"(?<![0-9A-Za-z])[0-9a-f]{32,128}(?![0-9A-Za-z])", lambda x: len(set(x)) > 6),
        0.3,
        "token|secret|password|passwd|api[_ -]?key",
    ),
)


def spans_of(text: str | None) -> list[Span]:
    """All spans of a text by kind, then start; offsets count code points."""
    return [span for kind in KINDS for span in kind.spans(text or "")]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every whole text of `docs` (doc_id, text).

    Returns doc_id and spans (kind, start, exclusive end, score), by kind
    and start; offsets count code points. Spans of one kind never overlap,
    those of two kinds may. Null and empty texts have none; repeated rows
    are searched each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans_of(x.as_py())] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS_ARROW)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in [EMAIL].

    Where spans of two kinds overlap, they are replaced together, by the kind
    that starts first.
    """
    out, done = [], 0
    for kind, start, end, _ in sorted(spans_of(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with the personal data in column text masked; all else stays as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(x.as_py()) for x in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
