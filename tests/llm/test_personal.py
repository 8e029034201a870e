"""Personal data found in place; every address and number here is made up for the test."""

import random
import re

import pytest

from smogline.llm.personal import KINDS, _luhn, all_spans, as_text, masked, personal_data, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def test_plain_spans_equal_the_patterns():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "22", "255", "300", "4111 1111 1111 1111", "4111111111111111", "é", "(", ")", "x@y.zz", "1.2.3.4", "+1 (555) 123-4567", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert plain_spans(text) == by_patterns(text), text


@pytest.mark.parametrize(
    "text, kind, span",
    [
        ("mail jo.doe [at] example [dot] com now", "email", "jo.doe [at] example [dot] com"),
        ("mail jo dot doe at example dot com", "email", "jo dot doe at example dot com"),
        ("mail jo@exаmple.com now", "email", "jo@exаmple.com"),  # the second a is Cyrillic
        ("mail jo @ example.com now", "email", "jo @ example.com"),
        ("card ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("call plus one five five five one two three four five six seven ok", "phone", "plus one five five five one two three four five six seven"),
        ("call plus 4 nine 1 five 2 six 3 seven 4 eight ok", "phone", "plus 4 nine 1 five 2 six 3 seven 4 eight"),
        ("call plus/one/five/five/five/one/two/three/four/five ok", "phone", "plus/one/five/five/five/one/two/three/four/five"),
        ("host one nine two dot one six eight dot zero dot one up", "ip", "one nine two dot one six eight dot zero dot one"),
    ],
)
def test_disguised_data_maps_back_to_the_source(text, kind, span):
    base, every = all_spans(text)
    added = [(text[s:e], k) for s, e, k in every if (s, e, k) not in base]
    assert added == [(span, kind)]


@pytest.mark.parametrize("text", ["", "we met at noon. Then at example.com we saw it", "one two three four", "un deux un deux", "Дом 12", "a @ b", "room 12 at 5.30"])
def test_ordinary_text_has_none(text):
    assert all_spans(text) == ([], [])


def test_table_with_odd_rows_and_masking(spark):
    rows = [(1, "hi a@b.cc", "x"), (2, None, "x"), (3, "", None), (None, "no", "x"), (1, "hi a@b.cc", "x"), (4, "w " * 200_000 + "1.2.3.4", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data(docs).collect()
    assert len(found) == 6
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].spans == by_id[1].plain == "email:3:9" and by_id[1].masked == "hi [EMAIL]"
    assert by_id[2].masked is None and by_id[2].spans == by_id[3].spans == ""
    assert by_id[4].spans == "ip:400000:400007"
    assert personal_data(docs.limit(0)).collect() == []
    assert masked("1.2.3.4 x", plain_spans("1.2.3.4 x")) == "[IP] x" and as_text([]) == ""


def test_disguised_parts_do_not_outlive_masking_and_long_texts_take_little_time():
    # Addresses made up for the test.
    from time import perf_counter

    from smogline.llm.personal import all_spans, masked

    for text in ("jоhn@mail.com", "john@mail.example dot com"):  # the first one has a Cyrillic letter
        base, every = all_spans(text)
        assert base and set(base) <= set(every) and masked(text, every) == "[EMAIL]"
    start = perf_counter()
    base, every = all_spans("ann@example.com (at) " * 100_000)
    assert len(base) == 100_000 and set(base) <= set(every)
    all_spans("a dot " * 20_000)
    assert perf_counter() - start < 60
