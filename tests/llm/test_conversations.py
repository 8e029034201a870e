"""Conversation repair against a search of all edits, and whole tables against a plain loop."""

import hashlib
import itertools
import random
import re

import pytest

from smogline.llm import conversations as repair

SOUND = re.compile(r"(s?(ua)+)?")


def search(symbols, most_inserts=3):
    """The cheapest edits of a few rows, by trying all of them."""
    best = None
    places = [(letter, role) for letter in "DKR" for role in ("ua" if letter == "R" else "-")]
    for edits in itertools.product(places, repeat=len(symbols)):
        if any(s == "x" and letter != "D" for s, (letter, _) in zip(symbols, edits, strict=True)):
            continue
        rows = [(letter, "" if letter == "D" else s.lower() if letter == "K" else role) for s, (letter, role) in zip(symbols, edits, strict=True)]
        cost = sum({"D": 2, "K": 0, "R": 1}[letter] + 5 * (s.isupper() and letter != "D") for s, (letter, _) in zip(symbols, rows, strict=True))
        for inserts in range(most_inserts + 1):
            for gaps in itertools.combinations_with_replacement(range(len(rows) + 1), inserts):
                for roles in itertools.product("ua", repeat=inserts):
                    out = [list(zip("I" * inserts, roles, gaps, strict=True))]
                    line = [r for k in range(len(rows) + 1) for r in [*[i[:2] for i in out[0] if i[2] == k], *rows[k : k + 1]]]
                    if SOUND.fullmatch("".join(role for _, role in line)):
                        found = (cost + 5 * inserts, "".join(letter for letter, _ in line))
                        best = min(best or found, found)
    return best


def runs_of(symbols):
    return [(s, len(list(g))) for s, g in itertools.groupby(symbols)]


def test_cheapest_edits_equal_a_search_of_all():
    for length in range(3):
        for symbols in itertools.product("xsuaoSUAO", repeat=length):
            assert repair.cheapest_edits(runs_of(symbols)) == search(symbols, 2), symbols
    rng = random.Random(0)
    for _ in range(150):
        symbols = rng.choices("xsuaoSUAO", k=rng.choice([3, 4]))
        assert repair.cheapest_edits(runs_of(symbols)) == search(symbols, 2), symbols


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_long_runs_equal_row_by_row(monkeypatch, block):
    whole = repair.cheapest_edits([("u", 9001), ("a", 3), ("U", 40), ("x", 5000), ("a", 1)])
    monkeypatch.setattr(repair, "_BLOCK", block)
    if block == 4096:
        assert repair.cheapest_edits([("u", 1)] * 9001 + [("a", 1)] * 3 + [("U", 1)] * 40 + [("x", 1)] * 5000 + [("a", 1)]) == whole
    else:
        short = [("u", 30), ("a", 7), ("U", 4)]
        assert repair.cheapest_edits(short) == repair.cheapest_edits([(s, 1) for s, n in short for _ in range(n)])


def plain_loop(rows):
    """One conversation's report and repaired lines; rows are already in order."""
    seen, counts, symbols, illegal = set(), {"b": 0, "d": 0, "t": 0}, [], 0
    for _, role, text in rows:
        role, text = role or "", text or ""
        kept = text.rstrip(" \t\n\x0b\f\r")
        fault = "b" if not kept else "d" if (role, text) in seen else "t" if kept[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols.append("x" if fault in ("b", "d") else initial.upper() if fault else initial)
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = search(symbols, 2)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, counts["b"], counts["d"], counts["t"], illegal, cost, audit)


def test_tables_with_odd_rows_equal_a_plain_loop(spark):
    # Chat turns made up for the test.
    rng, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No", " \n", None, "Why?\n", f"Ok {turn}!", "日本."])
            rows.append((conv, turn * rng.choice([1, 1, 3]) if turn else None, role, text))
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, {})[turn] = (turn, role, text)  # one row a turn, so that the order is known
    rows = [(c, *r, "extra") for c, turns in by_conv.items() for r in turns.values()]
    df = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    reports = repair.conversation_reports(df)
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    ordered = {c: [t[k] for k in sorted(t, key=lambda k: (k is not None, k))] for c, t in by_conv.items()}
    assert got == {c: plain_loop(r) for c, r in ordered.items()}

    turns = repair.repaired_turns(df, reports)
    lines = {}
    for partition in turns.rdd.glom().collect():
        for r in partition:
            lines.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, left in lines.items():
        assert SOUND.fullmatch("".join(role[0] for role, _ in left)) and len(left) == sum(e != "D" for e in got[conv][-1])
        kept = [r for r in ordered[conv]]
        assert {t for _, t in left if t} <= {t for _, _, t in kept}
    hashes = {r.conv: r.sha256 for r in repair.transcript_hashes(turns).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in v).encode()).hexdigest() for c, v in lines.items()}


def test_repeated_rows_are_duplicates_and_empty_table(spark):
    # Chat turns made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 3, "user", "Hello."), (1, 4, "user", "Bye."), (1, 4, "user", "Bye.")]
    assert [tuple(r) for r in repair.conversation_reports(spark.createDataFrame(rows, schema)).collect()] == [(1, 0, 0, 3, 0, 3, 8, "KKDDDD")]
    empty = spark.createDataFrame([], schema)
    reports = repair.conversation_reports(empty)
    assert reports.collect() == [] and repair.repaired_turns(empty, reports).collect() == []
