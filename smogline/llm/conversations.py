"""Repairing the turn structure of conversations with the fewest and cheapest edits.

A sound conversation has no turn at all, or perhaps a system turn followed by pairs of a user's and an
assistant's turn. Every row has a symbol for its role and fault, and equal symbols in a row are
one run. A small table holds what a symbol's row costs from each state of the structure to each other;
min-plus products of it with itself, kept for all powers of two, take a run of any length at once.
Going back over the runs gives the least cost from every place on, and going forward the edits.

Only a few bytes of each row take part in this. Texts are read once more, in order, when the edits are
known, and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.storage import saved

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that decides between equally cheap edits
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # of a truncated row that stays
_NONE = 1 << 60

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role of an inserted or changed turn
_SOUND = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_BLOCK = 4096  # rows of a run whose costs are held at once

# A row's symbol is x if it must be deleted, else its role's initial (o for others), as a capital if it is truncated.


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that deal with a row: letter, cost and the state after it."""
    yield DELETE, COST[DELETE], state
    if symbol != "x":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if symbol.lower() in _AFTER[state]:
            yield KEEP, COST[KEEP] + extra, _AFTER[state][symbol.lower()]
        yield REROLE, COST[REROLE] + extra, _AFTER[state][_WANTED[state]]


def _product(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    columns = list(zip(*b, strict=True))
    return [[min(x + y for x, y in zip(row, column, strict=True)) for column in columns] for row in a]


def _inserts() -> list[list[int]]:
    """The least cost between states by inserted turns alone."""
    one = [[0 if p == q else COST[INSERT] if q == _AFTER[p][_WANTED[p]] else _NONE for q in range(4)] for p in range(4)]
    return _product(one, _product(one, one))


@lru_cache(maxsize=None)  # nine symbols, and the powers of two below the longest run
def _power(symbol: str, k: int) -> list[list[int]]:
    """Least costs between states over ``2 ** k`` rows of a symbol, with turns inserted before each."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    row = [[_NONE] * 4 for _ in range(4)]
    for p in range(4):
        for _, cost, q in _edits(symbol, p):
            row[p][q] = min(row[p][q], cost)
    return _product(_inserts(), row)


def _costs_before(symbol: str, count: int, after: list[int]) -> list[int]:
    """The least cost to a sound end from each state before ``count`` equal rows, given that after them."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            after = [min(x + y for x, y in zip(row, after, strict=True)) for row in _power(symbol, k)]
    return after


def cheapest_edits(runs: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of a sound structure, and the first of the cheapest strings of edits in ASCII order."""
    runs = tuple(runs)
    end = [min(row[q] for q in _SOUND) for row in _inserts()]
    ends = [end]
    for symbol, count in reversed(runs):
        ends.append(_costs_before(symbol, count, ends[-1]))
    state, audit, total = 0, [], ends[-1][0]

    def insert(costs: list[int]) -> int:
        audit.append(INSERT)
        following = _AFTER[state][_WANTED[state]]
        assert costs[state] == COST[INSERT] + costs[following]
        return following

    for (symbol, count), after in zip(runs, reversed(ends[:-1]), strict=True):
        for left in range(count, 0, -_BLOCK):
            rows = min(left, _BLOCK)
            costs = [_costs_before(symbol, left - rows, after)]
            for _ in range(rows):
                costs.append(_costs_before(symbol, 1, costs[-1]))
            for n in range(rows, 0, -1):
                while True:
                    usable = {letter: q for letter, cost, q in _edits(symbol, state) if cost + costs[n - 1][q] == costs[n][state]}
                    inserted = COST[INSERT] + costs[n][_AFTER[state][_WANTED[state]]] == costs[n][state]
                    if DELETE in usable or not inserted:
                        break
                    state = insert(costs[n])
                letter = min(usable)
                audit.append(letter)
                state = usable[letter]
    while state not in _SOUND:
        state = insert(end)
    return total, "".join(audit)


@lru_cache(maxsize=100_000)  # most conversations are short and alike
def _known_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    return cheapest_edits(runs)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size, counting the characters of each row's last value."""
    held, length = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        length += len(row[-1] or "")
        if len(held) == size or length > characters:
            yield batch()
            held, length = [], 0
    if held:
        yield batch()


_REPORT = {
    "conv": "bigint", "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint", "cost": "bigint", "audit": "string",
}


def _schema(columns: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in columns.items()])


def _report(conv: int, rows: Iterable[tuple]) -> tuple:
    """Faults and edits of a conversation. Before the copies of a turn's first occurrence comes a row that is ``first``."""
    runs, faults, illegal = [], {"b": 0, "d": 0, "t": 0}, 0
    low = high = latest = None
    turns, before, original = 0, None, None
    for _, turn, role, digest, first, fault in rows:
        if first:
            original = (turn, role, digest)
            continue
        if turn is not None and turn != latest:
            low, high, latest, turns = turn if low is None else low, turn, turn, turns + 1
        if fault != "b" and original != (turn, role, digest):
            fault = "d"
        original = None  # only one row is the first one
        initial = role[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        symbol = "x" if fault in ("b", "d") else initial if initial in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
        symbol = symbol.upper() if fault == "t" else symbol
        if runs and runs[-1][0] == symbol:
            runs[-1] = (symbol, runs[-1][1] + 1)
        else:
            runs.append((symbol, 1))
    cost, audit = (_known_edits if len(runs) <= 16 else cheapest_edits)(tuple(runs))
    return conv, high - low + 1 - turns if turns else 0, faults["b"], faults["d"], faults["t"], illegal, cost, audit


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=lambda row: row[0])
    return _batches((_report(conv, rows) for conv, rows in conversations), _schema(_REPORT))


def _turns(conversations: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` and the text's ``digest``; a null role or text is empty."""
    conv, turn, role, text = columns
    rows = conversations.select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return rows.where("conv IS NOT NULL").withColumn("digest", F.unhex(F.md5("text")))


COLUMNS = ("conv_id", "turn", "role", "text")


def conversation_reports(conversations: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make its structure sound.

    ``columns`` names the conversation's id, the turn's number, its role and text. Rows are taken by turn, those
    without a number first, then by role and a digest of the text. Returns the id, ``gaps`` (turn numbers missing
    between the first and the last), rows that are ``blank``, else ``duplicate`` (role and text seen earlier), else
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end), ``illegal`` (neighbours whose roles don't fit), ``cost`` and
    ``audit``, a letter for each edit: D(elete), I(nsert an empty turn), K(eep) or R (change the role).

    A null role or text is empty, repeated rows are duplicates, rows without a conversation are left out. Of a
    conversation of any size one task holds one run for each change of symbol, and the audit, which is one value.
    """
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(text == "", "b").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise("")
    marks = saved(_turns(conversations, columns).select("conv", "turn", "role", "digest", fault.alias("fault")), "turns")
    firsts = marks.groupBy("conv", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).getField("turn").alias("turn"))
    firsts = firsts.select("conv", "turn", "role", "digest", F.lit(True).alias("first"), F.lit("").alias("fault"))
    every = firsts.union(marks.select("conv", "turn", "role", "digest", F.lit(False).alias("first"), "fault"))
    in_order = every.repartition("conv").sortWithinPartitions("conv", "turn", "role", "digest", F.desc("first"))
    reports = in_order.mapInArrow(_reports, ", ".join(f"{name} {kind}" for name, kind in _REPORT.items()))
    return reports.withColumnRenamed("conv", columns[0])


_REPAIRED = {"conv": "bigint", "role": "string", "text": "string"}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each conversation in order, the one with its audit first, to the rows that its edits leave."""
    def repaired() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            audit = next(rows)[1]
            state = 0
            for letter in audit:
                if letter == INSERT:
                    role, text = _ROLES[_WANTED[state]], ""
                else:
                    _, _, role, text = next(rows)
                    if letter == DELETE:
                        continue
                    role = role if letter == KEEP else _ROLES[_WANTED[state]]
                state = _AFTER[state][role[:1]]
                yield conv, role, text

    return _batches(repaired(), _schema(_REPAIRED))


def repaired_turns(conversations: DataFrame, reports: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """The turns that the edits of :func:`conversation_reports` leave: id, role and text.

    A conversation's turns follow each other in one partition, in their order.
    """
    rows = _turns(conversations, columns).select("conv", F.lit(None).cast("string").alias("audit"), "role", "text", "turn", "digest")
    audits = reports.select(F.col(columns[0]).alias("conv"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"))
    in_order = audits.union(rows).repartition("conv").sortWithinPartitions("conv", F.asc_nulls_last("audit"), "turn", "role", "digest")
    turns = in_order.select("conv", "audit", "role", "text").mapInArrow(_apply, ", ".join(f"{name} {kind}" for name, kind in _REPAIRED.items()))
    return turns.selectExpr(f"conv AS `{columns[0]}`", f"role AS `{columns[2]}`", f"text AS `{columns[3]}`")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashes() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), b""
            for _, role, text in rows:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield conv, digest.hexdigest()

    return _batches(hashes(), pa.schema([("conv", pa.int64()), ("sha256", pa.string())]))


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of its ``role:text`` lines, for turns laid out as :func:`repaired_turns` returns them."""
    return turns.mapInArrow(_hashed, "conv bigint, sha256 string")
