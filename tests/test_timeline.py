"""As-of lookups against a comparison of every event with every fact."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cuvee.operators import timeline


def test_latest_known_fact_matches_a_full_comparison(spark):
    chance, start = random.Random(7), datetime(2024, 3, 1)
    moment = lambda: start + timedelta(minutes=15 * chance.randrange(400))
    # One key has most of the rows; many times are equal.
    key = lambda: chance.choice([1, 1, 1, 1, 2, 3, None])
    facts = [(key(), moment(), (moment(), i)) for i in range(500)] + [(4, moment(), (moment(), 1))]
    events = [(i, key(), moment(), "x") for i in range(300)] + [(900, 5, moment(), "x"), (901, 1, None, "x")] + [(902, 1, moment(), "x")] * 2
    want = []
    for i, k, at, _ in events:
        known = [fact for own, since, fact in facts if k is not None and own == k and at is not None and since <= at]
        want.append((i, max(known, default=None)))
    got = timeline.known_at(spark.createDataFrame(events, "id long, key long, time timestamp, span string"),
                            spark.createDataFrame(facts, "key long, loaded timestamp, fact struct<at: timestamp, id: long>"), "key", "time", "loaded")
    assert got.columns == ["id", "key", "time", "span", "fact"]
    assert sorted(((r["id"], tuple(r["fact"]) if r["fact"] else None) for r in got.collect()), key=repr) == sorted(want, key=repr)
