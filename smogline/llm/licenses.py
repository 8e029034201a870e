"""Finding licences in texts by templates with optional and replaceable regions.

All templates form one automaton over words, and a text is read through it once, whatever the
number of templates. Its states are sets of places in the templates; they are made when a text
first needs them. A template matches only if all of its mandatory words follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.license_wording import TEMPLATES

MATCH = "struct<label: string, template: string, start: bigint, length: bigint>"
_MOST_STATES = 100_000  # beyond it the automaton's states are made anew, to bound its memory
_PIECE = 1 << 20  # bytes of a text that are split into words at once
_ANY = None  # stands for words that are in no template

# Digits, lower-case ASCII letters and all bytes of other letters stay, capitals become small, the rest are blanks.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of UTF-8 text: runs of ASCII letters (as small ones), digits and non-ASCII characters."""
    return text.translate(_FOLDED).split()


class _State(dict):
    """What follows each word, as far as it is known, and the templates that end here."""

    def __init__(self, places: frozenset[int], ends: list[int]):
        super().__init__()
        self.places, self.ends = places, ends


class Automaton:
    """The templates' words, numbered through. ``after[p]`` are the places that can follow place ``p``."""

    def __init__(self, templates: Mapping[str, str]):
        self.templates = list(templates.items())
        self.words: list[bytes | None] = []  # the word at each place, ``_ANY`` for a replaceable one
        self.after: list[set[int]] = []
        self.firsts: set[int] = set()
        self.ends: dict[int, int] = {}
        self.longest = 1
        for number, (template, _) in enumerate(self.templates):
            self._compile(number, template)
        self.before: list[list[int]] = [[] for _ in self.words]
        for place, following in enumerate(self.after):
            for later in following:
                self.before[later].append(place)
        self.alphabet = {w for w in self.words if w is not _ANY}
        self._reset()

    def _compile(self, number: int, template: str) -> None:
        open_ends: set[int | None] = {None}  # places before the next word; None is the template's start
        skipped, first = [], len(self.words)
        for token in re.findall(r"\[|\]|\{[0-9]+\}|[^][{}]+", template):
            if token == "[":
                skipped.append(set(open_ends))
            elif token == "]":
                open_ends |= skipped.pop()
            else:
                free = int(token[1:-1]) if token[0] == "{" else 0
                for word in [_ANY] * free or words_of(token.encode()):
                    place = len(self.words)
                    self.words.append(word)
                    self.after.append(set())
                    for before in open_ends:
                        (self.firsts if before is None else self.after[before]).add(place)
                    open_ends = open_ends | {place} if free else {place}
        if skipped or None in open_ends or any(self.words[p] is _ANY for p in self.firsts):
            raise ValueError(f"a template needs closed brackets and must begin with a word: {template!r}")
        self.ends |= dict.fromkeys(open_ends, number)
        self.longest = max(self.longest, len(self.words) - first)

    def _reset(self) -> None:
        self.states: dict[frozenset[int], _State] = {}
        self.start = self._state(frozenset())

    def _state(self, places: frozenset[int]) -> _State:
        if places not in self.states:
            self.states[places] = _State(places, sorted({self.ends[p] for p in places if p in self.ends}))
        return self.states[places]

    def follow(self, state: _State, word: bytes | None) -> _State:
        """The state after ``word``, which is ``_ANY`` for words that no template has."""
        if len(self.states) > _MOST_STATES:
            self._reset()
        reached = self.firsts.union(*(self.after[p] for p in state.places))
        state[word] = self._state(frozenset(p for p in reached if self.words[p] is _ANY or self.words[p] == word))
        return state[word]

    def start_of(self, template: int, words: list[bytes], end: int) -> int:
        """The earliest start of a match of ``template`` whose last word is ``words[end]``."""
        places, best, at = {p for p, t in self.ends.items() if t == template}, end, end
        while at >= 0:
            places = {p for p in places if self.words[p] is _ANY or self.words[p] == words[at]}
            if not places:
                break
            if places & self.firsts:
                best = at
            places = {b for p in places for b in self.before[p]}
            at -= 1
        return best

    def matches(self, text: bytes) -> tuple[int, list[tuple[int, int, int]]]:
        """The number of words, and (template, start, length) of every match, the longest one from each start."""
        state, found, offset, recent, at = self.start, {}, 0, [], 0
        alphabet, follow = self.alphabet, self.follow
        while at < len(text):
            end = at + _PIECE
            while end < len(text) and _FOLDED[text[end]] != 32:
                end += 1
            words = recent + words_of(text[at:end])
            for n in range(len(recent), len(words)):
                word = words[n] if words[n] in alphabet else _ANY
                following = state.get(word)
                state = follow(state, word) if following is None else following
                for template in state.ends:
                    start = self.start_of(template, words, n)
                    found[template, offset + start] = n - start + 1
            kept = min(self.longest, len(words))
            offset += len(words) - kept
            recent, at = words[len(words) - kept :], end
        return offset + len(recent), sorted((t, s, k) for (t, s), k in found.items())


def _covered(matches: list[tuple[int, int, int]]) -> int:
    """Words that lie in at least one match."""
    total = end = 0
    for start, length in sorted((s, k) for _, s, k in matches):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def license_matches(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``matches`` (label, template, start and length in words) and ``share`` of every row.

    ``templates`` map wording to labels (see :mod:`smogline.llm.license_wording`). ``share`` is the part of a text's
    words that lie in licence wording. All places are listed, overlapping ones too. A null text is empty and has
    no words, no matches and a share of 0. Repeated rows and rows without an id are each read like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(templates)
        labels = automaton.templates
        for batch in batches:
            counts, found, shares = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                count, matches = automaton.matches(text.as_py() or b"")
                counts.append(count)
                found.append([{"label": labels[t][1], "template": labels[t][0], "start": s, "length": k} for t, s, k in matches])
                shares.append(_covered(matches) / count if count else 0.0)
            fields = [("label", pa.string()), ("template", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
            found = pa.array(found, pa.list_(pa.struct(fields)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), found, pa.array(shares)], ["doc", "n_words", "matches", "share"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    out = rows.mapInArrow(run, f"doc {dict(rows.dtypes)['doc']}, n_words bigint, matches array<{MATCH}>, share double")
    return out.withColumnRenamed("doc", id_col)
