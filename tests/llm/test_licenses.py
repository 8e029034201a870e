"""Licence templates against patterns over words, their markup, odd texts, and the query against SQL-like counting."""

import itertools
import re

import pytest

from smogline.llm import licenses, queries
from smogline.llm.license_wording import BSD_NAMES_CLAUSE, BSD_START, ISC_TEXT, MIT_TEXT, TEMPLATES
from smogline.llm.licenses import Automaton, license_matches, words_of


def as_pattern(template):
    """The same template as a regular expression over words that are each followed by a blank."""
    out = ""
    for token in re.findall(r"\[|\]|\{[0-9]+\}|[^][{}]+", template):
        if token in "[]":
            out += "(?:" if token == "[" else ")?"
        elif token[0] == "{":
            out += f"(?:[^ ]+ ){{0,{token[1:-1]}}}"
        else:
            out += "".join(re.escape(w.decode()) + " " for w in words_of(token.encode()))
    return re.compile(out)


@pytest.mark.parametrize("template", ["a b", "a [b] a", "a {2} b", "a [b [a] {1}] c", "[a] b [c]", "a {1} b {1} c", "a a", "a {3}"])
def test_automaton_finds_what_a_pattern_finds(template):
    automaton, pattern = Automaton({template: "x"}), as_pattern(template)
    for words in itertools.chain.from_iterable(itertools.product("abcz", repeat=n) for n in range(7)):
        text, count = " ".join(words), len(words)
        ends = {e for s in range(count) for e in range(s + 1, count + 1) if pattern.fullmatch("".join(w + " " for w in words[s:e]))}
        total, found = automaton.matches(text.encode())
        assert total == count
        assert bool(found) == bool(ends)
        for _, start, length in found:
            assert pattern.fullmatch("".join(w + " " for w in words[start : start + length]))


def test_words_are_ascii_letters_digits_and_other_characters():
    text = "Ünder\tthe_MIT-License(c)İ 2.0\x00\x7fx 日本"
    assert words_of(text.encode()) == [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))]


def labels_in(text):
    automaton = Automaton(TEMPLATES)
    return {automaton.templates[t][1] for t, _, _ in automaton.matches(text.encode())[1]}


def test_licence_texts_need_their_mandatory_words_only():
    filled = re.sub(r"\{12\}", "the authors or copyright holders", re.sub(r"\[[^]]*\]", "", MIT_TEXT))
    assert labels_in(filled.upper()) == {"mit"}
    assert labels_in(filled.replace("free of charge", "for a fee")) == set()
    assert labels_in(re.sub(r"\[|\]", "", ISC_TEXT)) == {"isc"}
    assert labels_in(re.sub(r"\[|\]", "", BSD_START + BSD_NAMES_CLAUSE.replace("{12}", "the Example Company"))) == {"bsd-3-clause"}
    assert labels_in("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3") == {"gpl-3"}


def test_bad_templates_are_refused():
    for template in ("[a]", "{2} a", "a [b"):
        with pytest.raises(ValueError, match="template"):
            Automaton({template: "x"})


def test_long_text_is_read_in_pieces(monkeypatch):
    text = ("x" * 50 + " under the MIT license. ") * 400
    whole = Automaton(TEMPLATES | queries.LICENSE_PHRASES).matches(text.encode())
    monkeypatch.setattr(licenses, "_PIECE", 37)
    monkeypatch.setattr(licenses, "_MOST_STATES", 3)
    assert Automaton(TEMPLATES | queries.LICENSE_PHRASES).matches(text.encode()) == whole
    assert whole[0] == 2000 and len(whole[1]) == 400


def test_query_counts_phrases_of_odd_rows(spark, tmp_path):
    # Texts made up for the test.
    texts = ["Released under the MIT License.", None, "", "cc by nc cc-by-NC 4.0, Apache License, Version 2.0", "Under the MITs license", "under the\nMIT license", "cc by nc"]
    rows = [(n, t, "x", n) for n, t in enumerate(texts)] + [(0, texts[0], "x", 0), (None, texts[6], None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, matches string, share int").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.license_notices(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = next((t for i, t, _, _ in rows if i == r.doc_id), "")
        words = " ".join(w.decode() for w in words_of((text or "").encode()))
        places = sorted((words[: m.start()].count(" "), label) for p, label in queries.LICENSE_PHRASES.items() for m in re.finditer(rf"(?<![^ ]){p}(?![^ ])", words))
        assert (r.n_words, r.n_base) == (len(words.split()), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_matches(empty).collect() == []
