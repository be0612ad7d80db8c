"""Grade history against its definition, with late rows, ties and repeated additions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from cuvee.operators import history
from pyspark.sql import functions as F

START = datetime(2024, 1, 1)


def plain_versions(rows):
    """For every load time at which a sample changes, the end of each grade known by then."""
    first = {}
    for sample, grade, measured, loaded in rows:
        first[sample, measured] = min(first.get((sample, measured), (loaded, grade)), (loaded, grade))
    own = defaultdict(list)
    for (sample, measured), (loaded, grade) in first.items():
        own[sample].append((measured, loaded, grade))
    out = set()
    for sample, grades in own.items():
        for measured, loaded, grade in grades:
            spans = []
            for moment in sorted({at for _, at, _ in grades if at >= loaded}):
                end = min((m for m, at, _ in grades if at <= moment and m > measured), default=None)
                if not spans or spans[-1][1] != end:
                    spans.append((moment, end))
            for (since, end), until in zip(spans, [*[s for s, _ in spans[1:]], None]):
                out.add((sample, grade, measured, end, since, until))
    return out


def test_history_follows_its_definition_however_rows_arrive(spark, scratch):
    chance = random.Random(5)
    moment = lambda n: START + timedelta(hours=chance.randrange(n))
    rows = [(chance.randrange(25), chance.randrange(3, 9), moment(40), moment(60)) for _ in range(160)]
    table = lambda part: spark.createDataFrame(part, "sample_id long, quality int, measured_at timestamp, loaded_at timestamp")
    for number, part in enumerate([rows[:70], rows[70:75], rows[60:]]):
        assert history.add(table(part), scratch, number) > 0
    got = history.read(spark, scratch)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_versions(rows), key=repr)
    assert history.add(table(rows[20:90]), scratch, 9) == 0
    at = START + timedelta(hours=30)
    known = {(s, m): g for s, g, m, _, since, until in plain_versions(rows) if since <= at and (until is None or until > at)}
    assert {(r["sample_id"], r["valid_from"]): r["quality"] for r in history.known_at(got, F.lit(at)).collect()} == known


def test_an_empty_history(spark, scratch):
    none = spark.createDataFrame([], "sample_id long, quality int, measured_at timestamp, loaded_at timestamp")
    assert history.read(spark, scratch) is None and history.add(none, scratch, 1) == 0


def test_a_used_number_fails(spark, scratch):
    rows = spark.createDataFrame([(1, 5, START, START)], "sample_id long, quality int, measured_at timestamp, loaded_at timestamp")
    history.add(rows, scratch, 1)
    with pytest.raises(Exception, match="(?i)exists"):
        history.add(rows.withColumn("sample_id", F.lit(2).cast("long")), scratch, 1)
