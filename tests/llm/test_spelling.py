"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from cuvee.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> list[tuple]:
    """Random words with many variants of a few, anagrams, repeats, a very long word, and some that are too short or rare."""
    chance = random.Random(3)
    rows = [(None, 9), ("", 50), ("four", 50), ("rarely", 2), ("rarely", 1), ("seldom", 2), ("x" * 40_000, 4), ("x" * 39_999 + "é", 9)]
    for stem in ("winter", "éclair", "meadows", "aaaaaa"):
        rows.append((stem, 1000))
        for _ in range(150):
            at, letter = chance.randrange(len(stem) + 1), chance.choice("aeinrté")
            rows.append((chance.choice([stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at + 1:]]), chance.randint(3, 700)))
    rows += [("".join(chance.choices("abcde", k=chance.randint(5, 7))), chance.randint(1, 40)) for _ in range(900)]
    return rows + [("".join(chance.sample("stream", 6)), 5) for _ in range(200)]


@pytest.mark.parametrize(("unit", "leaf"), [(spelling.UNIT_LETTERS, spelling.LEAF), (200, 5)])
def test_variants_match_all_pairs(spark, monkeypatch, unit, leaf):
    monkeypatch.setattr(spelling, "UNIT_LETTERS", unit)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rows, counts = made_up_words(), Counter()
    for word, n in rows:
        counts[word] += n
    words = {w: n for w, n in counts.items() if w and len(w) >= 5 and n >= 3}
    want = {}
    for w, n in words.items():
        own = [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)]
        best = min(own, key=lambda x: (-words[x], x), default=None)
        want[w] = (n, len(own), best if best and words[best] >= 2 * n else None)
    got = spelling.variants(spark.createDataFrame([(w, n, 1, "x") for w, n in rows], "word string, n int, unit int, root string"))
    found = {r["word"]: r for r in got.collect()}
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in found.items()} == want
    for w, r in found.items():
        root = w
        while want[root][2]:
            root = want[root][2]
        assert r["root"] == root and r["form_n"] == words.get(r["form"])
    assert max(x[1] for x in want.values()) > 30


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([("word", 1)], "word string, n long")).count() == 0


def test_words_of_documents(spark):
    rows = [(1, "Éclair éclair, WINTER's winter_winter\nmeß×9"), (2, None), (3, ""), (4, "winter")]
    got = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("word").sum("n").collect()
    assert dict(map(tuple, got)) == {"Éclair": 1, "éclair": 1, "winter": 4, "s": 1, "meß×": 1}
