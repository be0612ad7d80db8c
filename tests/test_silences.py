"""Silences of producers against their definition, with late requests and restarts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from cuvee.streaming import silences

START, LIMIT = datetime(2024, 1, 1), timedelta(days=30)


def plain_silences(rows):
    own, latest = defaultdict(set), max(at for _, at in rows)
    for producer, at in rows:
        own[producer].add(at)
    out = set()
    for producer in own.keys() - {None}:
        times = sorted(own[producer])
        out |= {(producer, a, b) for a, b in zip(times, times[1:]) if b - a > LIMIT}
        out |= {(producer, times[-1], None)} if latest - times[-1] > LIMIT else set()
    return out


def test_silences_are_corrected_by_late_requests_and_survive_restarts(spark, scratch):
    chance = random.Random(2)
    rows = [(chance.randrange(12), START + timedelta(hours=chance.randrange(24 * 500))) for _ in range(150)]
    # Exactly 30 days are no silence; requests without a producer move the clock.
    rows += [(50, START), (50, START + LIMIT), (51, START), (51, START + LIMIT + timedelta(seconds=1)), (None, START + timedelta(days=600))]
    seen = []
    for part in (rows[:60], rows[60:110], rows[110:] + rows[:5]):
        seen += part
        spark.createDataFrame(part, "producer_id long, submitted_at timestamp_ntz").repartition(2).write.mode("append").parquet(f"{scratch}/requests")
        silences.start_watching(spark, f"{scratch}/requests", f"{scratch}/out", f"{scratch}/checkpoint", 1).awaitTermination()
        got = [tuple(r) for r in silences.silences(spark, f"{scratch}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == plain_silences(seen)
