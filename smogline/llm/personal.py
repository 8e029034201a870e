"""Personal data in texts, plain or disguised, with its place in the source.

Plain addresses and numbers are found as they stand. For disguised ones, a text is
also rewritten: look-alike characters become ASCII, spelled digits become digits, and
"at" and "dot" in brackets or between the parts of an address become signs. Every
character of the rewritten text remembers the source characters it came from, so a
find there maps back to an exact span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.characters import text_runs

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DIGIT_RUN = re.compile(r"[0-9][0-9 .-]{5}")


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Start, end and kind of the personal data that stands openly in a text, leftmost first in each kind."""
    out: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            out.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    if _ANY_DIGIT_RUN.search(text):
        out += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХУІЈЅαοινρτυκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXYIJSaoivptukABEZHIKMNOPTYX", strict=True))
#: English, German, French and Spanish words for the digits.
NUMBER_WORDS = {
    word: str(digit)
    for digit, words in enumerate(
        ("zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
         "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve")
    )
    for word in words.split()
}

_NUMBER = "|".join(sorted(NUMBER_WORDS, key=len, reverse=True))
_DIGIT_WORD = rf"(?:{_NUMBER}|plus|dot|point|[0-9]+|\+)"
_BETWEEN = "[ ,./-]+"
_SPELLED = re.compile(rf"(?<!\w){_DIGIT_WORD}(?:{_BETWEEN}{_DIGIT_WORD}){{3,}}(?!\w)", re.I)
_SPELLED_PART = re.compile(rf"(?<!\w)(?:({_NUMBER})|(plus)|(dot|point))(?!\w)|[ ,/]+", re.I)
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s+@\s*|\s*@\s+)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_ADDRESS = re.compile(rf"(?<![\w.%+-])[\w.%+-]+(?:{_DOT}[\w%+-]+){{0,20}}(?:{_AT}|@)[\w-]+(?:(?:{_DOT}|\.)[\w-]+)+", re.I)
_ADDRESS_PART = re.compile(rf"({_AT})|({_DOT})", re.I)
_MAYBE_ADDRESS = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]|\sdot\s|\s@|@\s", re.I)
_MAYBE_SPELLED = re.compile(rf"(?<!\w)(?:(?:{_NUMBER}){_BETWEEN}{_DIGIT_WORD}|{_DIGIT_WORD}{_BETWEEN}(?:{_NUMBER}))(?!\w)", re.I)


class Rewritten:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self._from = list(range(len(text)))
        self._to = list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, by) -> None:
        """Put ``by(match)`` in place of every match; None leaves it."""
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = by(m)
            if new is None or m.end() == m.start():
                continue
            parts += [self.text[at : m.start()], new]
            starts += self._from[at : m.start()] + [self._from[m.start()]] * len(new)
            ends += self._to[at : m.start()] + [self._to[m.end() - 1]] * len(new)
            at = m.end()
        if parts:
            self.text = "".join(parts) + self.text[at:]
            self._from, self._to = starts + self._from[at:], ends + self._to[at:]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._from[start], self._to[end - 1]


_NOT_ASCII = re.compile(r"[^\x00-\x7f]")


def _plain_character(m: re.Match) -> str | None:
    char = m[0]
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    wide = unicodedata.normalize("NFKC", char)
    if len(wide) == 1 and wide.isascii():
        return wide
    return str(unicodedata.digit(char)) if char.isdigit() else "" if unicodedata.category(char) == "Cf" else None


def _spelled(m: re.Match) -> str | None:
    if not re.search(_NUMBER, m[0], re.I):
        return None
    return _SPELLED_PART.sub(lambda p: NUMBER_WORDS[p[1].lower()] if p[1] else "+" if p[2] else "." if p[3] else "", m[0])


def _address(m: re.Match) -> str | None:
    parts = [p[0].strip() for p in _ADDRESS_PART.finditer(m[0])]
    if any(p.lower() == "at" for p in parts) and not any("dot" in p.lower() for p in parts):
        return None  # "at" between ordinary words
    return _ADDRESS_PART.sub(lambda p: "@" if p[1] else ".", m[0])


_UNUSUAL = re.compile("[^\\x00-\\x7f\\u00c0-\\u017f–—‘’“”«»…¡¿€°·]")


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and these together with the disguised ones."""
    base = plain_spans(text)
    odd = not text.isascii() and bool(_UNUSUAL.search(text))
    if not (odd or _MAYBE_ADDRESS.search(text) or _MAYBE_SPELLED.search(text)):
        return base, base
    new = Rewritten(text)
    if odd:
        new.replace(_NOT_ASCII, _plain_character)
    new.replace(_SPELLED, _spelled)
    new.replace(_ADDRESS, _address)
    taken, added = sorted((s, e) for s, e, _ in base), []
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    for start, end, kind in plain_spans(new.text):
        start, end = new.source(start, end)
        before = bisect_right(starts, start)
        if not before or reach[before - 1] < end:  # else it lies in a plain one
            added.append((start, end, kind))
    return base, sorted(base + added, key=_place) if added else base


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``plain`` and ``spans`` (``kind:start:end``, comma-joined) and ``masked``, its text without them.

    Places count code points and ends are exclusive. A disguised span is added unless it
    lies in a plain one; it may be wider than one. Null and empty texts have no spans, and a null text stays null. Other
    columns are kept; ``plain``, ``spans`` and ``masked`` replace columns of these names.
    """
    kept = [c for c in docs.columns if c not in (text_col, "plain", "spans", "masked")]
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, 1):
            plain, spans, new = [], [], []
            for text in texts:
                base, every = all_spans(text) if text else ([], [])
                plain.append(as_text(base))
                spans.append(as_text(every))
                new.append(masked(text, every) if every else text)
            columns = [batch.column(0), batch.column(1), *(pa.array(c, pa.string()) for c in (plain, spans, new))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "plain", "spans", "masked"])

    found = docs.mapInArrow(run, f"row {dict(docs.dtypes)['row']}, text string, plain string, spans string, masked string")
    return found.select("row.*", F.col("text").alias(text_col), "plain", "spans", "masked")
