"""Stored backoff models against a recursive version over plain words."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from corpora import WORDS, odd_rows, prose, table
from cuvee.llm import backoff, katz

ORDER = 3


def words_of(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


class PlainModel:
    """The same model, with dictionaries of word tuples."""

    def __init__(self, texts: list[str | None]):
        self.counts = [Counter() for _ in range(ORDER)]
        for text in texts:
            words = ["<s>"] * (ORDER - 1) + words_of(text)
            for at in range(ORDER - 1, len(words)):
                for n in range(ORDER):
                    self.counts[n][tuple(words[at - n:at + 1])] += 1
        self.factors, self.after = [], {}
        for n, counts in enumerate(self.counts):
            types = Counter(counts.values())
            seen = np.array([0, *[types[r] for r in range(1, katz.RELIABLE + 2)]], dtype=float)
            self.factors.append((katz.pair_discounts if n else katz.discounts)(seen))
            for gram, count in counts.items():
                self.after.setdefault(gram[:-1], {})[gram[-1]] = count

    def probability(self, context: tuple, word: str) -> float:
        own = self.after.get(context)
        if own is None:
            return self.probability(context[1:], word)
        share = {w: self.factors[len(context)][min(c, katz.RELIABLE + 1)] * c / sum(own.values()) for w, c in own.items()}
        if word in share:
            return share[word]
        left = 1 - sum(share.values())
        return left / (1 - sum(self.probability(context[1:], w) for w in own)) * self.probability(context[1:], word) if context else left

    def score(self, text: str | None) -> float:
        words = ["<s>"] * (ORDER - 1) + words_of(text)
        return sum(log10(self.probability(tuple(words[at - ORDER + 1:at]), words[at])) for at in range(ORDER - 1, len(words)))


def test_a_stored_model_scores_new_documents_like_a_plain_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(backoff, "TOGETHER", 7)
    chance = random.Random(3)
    rare = ["".join(chance.choices("abcd", k=4)) for _ in range(60)]
    draw = lambda: " ".join(chance.choice(WORDS[:9] if chance.random() < 0.8 else rare) for _ in range(chance.randint(1, 40)))
    old = [(1, None), (2, ""), (3, "word"), (4, "WORD"), *[(100 + i, draw()) for i in range(200)], (500, "river " * 300)]
    new = [r for r in odd_rows() if r[0] != 6] + [(600 + i, draw()) for i in range(30)] + [(700, old[9][1]), (701, prose(3, 900))]
    backoff.fit(table(spark, old), f"{scratch}/model")
    plain = PlainModel([text for _, text in old])
    for context in [("<s>", "<s>"), ("<s>", "river"), ("river", "river"), (WORDS[0], WORDS[1]), ("never", "seen"), ("word",), ()]:
        assert sum(plain.probability(context, w) for w in [*[g for g, in plain.counts[0]], "never seen"]) == pytest.approx(1)
    got = {r["doc_id"]: (r["n_tokens"], r["score"]) for r in backoff.score(table(spark, new), f"{scratch}/model").collect()}
    assert got == {doc: (len(words_of(text)), pytest.approx(plain.score(text))) for doc, text in new}


def test_models_of_no_text_and_scores_of_no_documents(spark, scratch):
    none = table(spark, [])
    backoff.fit(none, f"{scratch}/none", order=2)
    got = backoff.score(table(spark, [(1, "some words"), (1, "again"), (None, None)]), f"{scratch}/none", order=2).collect()
    assert {tuple(r) for r in got} == {(1, 5, 0.0), (None, 1, 0.0)}
    assert backoff.score(none, f"{scratch}/none", order=2).count() == 0
    with pytest.raises(ValueError):
        backoff.fit(none, f"{scratch}/other", order=0)
