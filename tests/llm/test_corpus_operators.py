"""Near duplicates, benchmark search, toxicity and language scores against brute force or held-out text."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from corpora import WORDS, odd_rows, prose, table
from cuvee.llm import components, decontamination, katz, near, toxicity


def plain_words(text: str | None) -> list[str]:
    return re.split(f"[{re.escape(string.punctuation)} \t\n\x0b\x0c\r]+", (text or "").lower().strip(string.punctuation + " \t\n\r"))


def edited(text: str, seed: int, changes: int) -> str:
    words, chance = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[chance.randrange(len(words))] = chance.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("block", [near.BLOCK, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    base = [prose(i, 150) for i in range(8)]
    rows = odd_rows() + [(100 + i, edited(base[i % 8], i, i % 5)) for i in range(60)] + [(300 + i, base[0]) for i in range(5)]
    sets = {}
    for doc, text in rows:
        words = [w for w in plain_words(text) if w]
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links, parent = Counter(), {d: d for d in sets}

    def top(d):
        return d if parent[d] == d else top(parent[d])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update((a, b))
                parent[max(top(a), top(b))] = min(top(a), top(b))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near.near_duplicates(table(spark, rows)).collect()}
    assert got == {d: (top(d), links[d]) for d in sets}
    assert max(links.values()) > 8


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_least_matches_follow_the_posterior():
    for n, least in near.least_matches(0.8, 1e-5):
        x = np.linspace(0, 1, 200_001)

        def tail(m):
            density = x ** m * (1 - x) ** (n - m)
            return density[x >= 0.8].sum() / density.sum()

        assert tail(least) >= 0.99e-5 and tail(least - 1) < 1.01e-5


def test_benchmark_items_are_found_exact_and_edited(spark):
    items = [(i, prose(500 + i, 40)) for i in range(12)] + [(50, None), (51, "too short"), (3, prose(503, 40))]
    held = {200: prose(1, 80) + " " + items[3][1] + " " + prose(2, 50), 201: edited(items[5][1], 5, 4), 202: items[7][1].upper(),
            203: " ".join(items[8][1].split(" ")[:15] + ["left", "in"] + items[8][1].split(" ")[17:])}
    rows = odd_rows() + list(held.items()) + [(1000 + i, prose(i, 300)) for i in range(60)]
    rows += [(2000 + i, prose(9, 20) + "\n" + items[9][1]) for i in range(30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated(table(spark, rows), bench).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in got}
    assert pairs == {(200, 3), (201, 5), (202, 7), (203, 8)} | {(2000 + i, 9) for i in range(30)} and len(got) == len(pairs)
    assert decontamination.contaminated(table(spark, rows), bench.limit(0)).count() == 0


@pytest.mark.parametrize("every", [3, 4, 5, 7])
@pytest.mark.parametrize("block", [40, decontamination.BLOCK])
def test_evenly_edited_copies_are_found_beside_exact_ones(spark, monkeypatch, every, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    items = [(i, prose(700 + i, 42)) for i in range(4)]
    # Made-up edits: every third to seventh word is replaced.
    changed = [" ".join("edit" if n % every == every - 1 else w for n, w in enumerate(plain_words(t))) for _, t in items]
    rows = [(i, prose(i, 50) + " " + t + " " + prose(i + 9, 50)) for i, t in enumerate(changed)] + [(10, items[0][1]), (11, items[1][1])]
    got = decontamination.contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 1), (2, 2), (3, 3), (10, 0), (11, 1)]


def test_copies_match_an_alignment_of_every_document_with_every_item(spark):
    chance = random.Random(12)
    items = [(i, prose(800 + i, chance.choice([5, 6, 9, 14, 25, 60]))) for i in range(30)]
    rows = [(i, prose(i, 60)) for i in range(40)]
    for i in range(200):
        # Made-up edits: words replaced, added and left out.
        words = plain_words(items[i % 30][1])
        for _ in range(chance.randint(0, len(words) // 3)):
            at = chance.randrange(len(words))
            words[at:at + 1] = chance.choice([["edit"], ["edit"], [words[at], "more"], []]) if len(words) > 1 else words
        rows.append((100 + i, prose(i, 30) + "\n" + " ".join(words) + "\n" + prose(i + 1, 30)))
    want = {(doc, item) for doc, text in rows for item, own in items
            if decontamination.alignment(decontamination.words_of(own), decontamination.words_of(text)) >= 0.5}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) > 150
    planted = {(100 + i, items[i % 30][0]) for i in range(200)} & want
    assert len(got & planted) >= 0.98 * len(planted)


def test_short_benchmark_items_are_found_as_whole_lines(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "Paris"), (3, "who wrote it"), (4, "?"), (5, prose(3, 30))], "item_id long, text string")
    rows = [(1, prose(1, 40) + "\nwho wrote it\r\n" + prose(2, 9)), (2, "Paris."), (3, "They asked who wrote it in Paris, and left."), (4, None)]
    got = decontamination.contaminated(table(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["near_word"], r["similarity"]) for r in got) == [(1, 1, 40, 1), (1, 3, 40, 1), (2, 2, 0, 1)]


def test_alignment_matches_the_textbook_recursion():
    chance = np.random.default_rng(2)
    for _ in range(50):
        a, b = (chance.integers(0, 4, chance.integers(1, 12)).astype(np.uint64) for _ in range(2))
        cells = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                cells[i + 1, j + 1] = max(0, cells[i, j] + (2 if a[i] == b[j] else -1), cells[i, j + 1] - 1, cells[i + 1, j] - 1)
        assert decontamination.alignment(a, b) == cells.max() / (2 * len(a))


def test_toxicity_is_learnt_and_holds_on_unseen_documents(spark):
    # Made-up insults, with endings that differ between documents.
    bad = [stem + end for stem in ("grubbel", "snorfed", "blarkit") for end in ("", "s", "ing", "ed", "est", "y")]
    chance = random.Random(4)
    rows, labels = odd_rows(), []
    for i in range(900):
        text, toxic = prose(i, chance.randint(5, 200)), int(i % 3 == 0)
        if toxic:
            words = text.split(" ")
            for _ in range(1 + len(words) // 40):
                words.insert(chance.randrange(len(words)), chance.choice(bad))
            text = " ".join(words)
        rows.append((100 + i, text))
        labels.append((100 + i, toxic))
    given = spark.createDataFrame([x for x in labels if x[0] < 800] + [(1, None), (2, 0)], "doc_id long, toxic int")
    docs = table(spark, rows)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, given)).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = [(got[d] >= 0.5) == bool(y) for d, y in labels if d >= 800]
    assert np.mean(right) > 0.95
    unlabelled = toxicity.fit(docs, given.limit(0))
    assert {r["score"] < 0.5 for r in toxicity.score(docs, unlabelled).collect()} == {True}


def test_toxicity_is_learnt_from_every_labelled_document(spark):
    # Made-up insults; the second one is only in toxic documents whose ids come last by their hash.
    ids = spark.range(8000).selectExpr("id", "CAST(id % 2 AS INT) AS toxic", "xxhash64(id) AS hash").orderBy("hash").collect()
    late = {r["id"] for r in [r for r in ids if r["toxic"]][-60:]}
    rows = [(r["id"], prose(r["id"], 6) + (" blarkit" if r["id"] in late else " grubbel") * r["toxic"]) for r in ids]
    docs = table(spark, rows + [(9000 + i, prose(i, 6) + " blarkit") for i in range(20)])
    model = toxicity.fit(docs, spark.createDataFrame([(r["id"], r["toxic"]) for r in ids], "doc_id long, toxic int"))
    unseen = toxicity.score(docs.where("doc_id >= 9000"), model).collect()
    assert sum(r["score"] >= 0.5 for r in unseen) >= 19


def test_language_scores_follow_the_definitions_and_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(katz, "PARTITION_TOKENS", 300)
    monkeypatch.setattr(katz, "FREQUENT_SHARE", 0.03)
    chance = random.Random(8)
    rare = ["".join(chance.choices("abcd", k=4)) for _ in range(400)]
    draw = lambda n: " ".join(chance.choice(WORDS if chance.random() < 0.6 else rare) for _ in range(n))
    rows = odd_rows()[:5] + odd_rows()[6:] + [(100 + i, draw(chance.randint(1, 60))) for i in range(300)]
    words = {d: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for d, t in rows}
    learn = {d: ws for d, ws in words.items() if d % 4}
    one, two = Counter(w for ws in learn.values() for w in ws), Counter()
    for ws in learn.values():
        two.update(zip([None, *ws], ws))
    total, distinct = sum(one.values()), len(one)

    def factors(counts, discounts):
        n = Counter(counts.values())
        d = discounts(np.array([0, *[n[r] for r in range(1, katz.RELIABLE + 2)]], dtype=float))
        return lambda c: d[min(c, katz.RELIABLE + 1)]

    d1, d2 = factors(one, katz.discounts), factors(two, katz.pair_discounts)
    unknown = 1 - sum(d1(c) * c for c in one.values()) / total
    single = lambda w: d1(one[w]) * one[w] / total if w in one else unknown
    after = defaultdict(dict)
    for (h, w), c in two.items():
        after[h][w] = c

    def probability(h, w):
        if h not in one:
            return single(w)
        n = sum(after[h].values())
        if w in after[h]:
            return d2(after[h][w]) * after[h][w] / n
        left = 1 - sum(d2(c) * c for c in after[h].values()) / n
        return left / (1 - sum(single(x) for x in after[h])) * single(w)

    for h in [None, *WORDS[:3], *rare[:3], "never seen"]:
        assert sum(probability(h, w) for w in [*one, "never seen"]) == pytest.approx(1)
    got = katz.score(table(spark, rows), "doc_id % 4 <> 0").collect()
    assert len(got) == len(rows)
    for r in got:
        ws = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in one for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(log10((one[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r["score"] == pytest.approx(sum(log10(probability(h, w)) for h, w in zip([None, *ws], ws)))


def test_empty_tables(spark):
    none = table(spark, [])
    assert near.near_duplicates(none).count() == 0
    assert katz.score(none, "true").count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0
    assert decontamination.contaminated(none, spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")).count() == 0


def test_everything_can_be_held_out(spark):
    got = katz.score(table(spark, odd_rows()), "false").collect()
    assert all(r["n_known"] == 0 and r["score"] == 0 for r in got)
