"""Grade sets against their definition, computed in plain Python from the same probabilities."""

from __future__ import annotations

from collections import defaultdict

from cuvee.operators import forest
from cuvee.plans import grade_sets, quality
from cuvee.spec import WINE


def test_cut_offs_and_sets_follow_their_definition(spark, medium, scratch):
    model = quality.trained_model(spark, medium)
    train, validation = (quality.usable_rows(spark, medium, role) for role in ("training", "validation"))
    own = defaultdict(list)
    for r in forest.predict(model, validation, keep=[WINE.label]).collect():
        grade = int(r[WINE.label])
        own[grade].append(r["probability"][grade] if grade < len(r["probability"]) else None)
    want = {}
    for grade in {int(r[0]) for r in train.select(WINE.label).distinct().collect()}:
        k = -(-9 * (len(own[grade]) + 1) // 10)
        want[grade] = sorted(own[grade], reverse=True)[k - 1] if k <= len(own[grade]) else 0
    limits = grade_sets.cut_offs(model, train, validation)
    assert dict(map(tuple, limits.collect())) == want and len(set(want.values())) > 3
    grade_sets.save(model, limits, f"{scratch}/sets")
    rows = quality.usable_rows(spark, medium, "test").select(*WINE.features, WINE.label)
    found = grade_sets.add_sets(spark, f"{scratch}/sets", rows, [WINE.label]).collect()
    for r, p in zip(found, forest.predict(model, rows, keep=[]).collect()):
        assert r["grades"] == [g for g in sorted(want) if p["probability"][g] >= want[g]]
    five = [5 in r["grades"] for r in found if r[WINE.label] == 5]
    assert sum(five) > 0.85 * len(five)
