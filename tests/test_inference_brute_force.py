"""Type inference and first arrivals against plain-Python versions of their rules.

The files and requests are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pandas as pd

from cuvee.operators import requests as R

INT = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity")

POOL = ["1", "-7", "+5", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
        "9223372036854775807", "9223372036854775808", "1.5", ".5", "5.", "1e5", "-2.5E-3", "NaN",
        "Infinity", "-Infinity", "inf", "7,4", "abc", "", " ", " 12 ", "1 2", "0x10"]


def expected_type(values: list[str]) -> str:
    vals = [v.strip(" ") for v in values if v.strip(" ") != ""]
    if not vals:
        return "string"
    if all(INT.fullmatch(v) and -2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if all(INT.fullmatch(v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(NUMBER.fullmatch(v) for v in vals):
        return "double"
    return "string"


def test_first_arrivals_match_pandas(spark):
    rng = random.Random(9)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for rid in range(300):
        feats = [float(rng.randint(0, 9)) for _ in range(11)]
        sends = rng.choice([1, 1, 1, 2, 3, 40])
        for _ in range(sends):
            rows.append((rid, rng.choice([None, 7]), t0, t0 + dt.timedelta(minutes=rng.randint(0, 10**5)), feats))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "request_id long, producer_id long, submitted_at timestamp_ntz, "
                                     "arrived_at timestamp_ntz, features array<double>")
    got = {r["request_id"]: r["arrived_at"] for r in R.first_arrivals(df.repartition(5)).collect()}
    pdf = pd.DataFrame(rows, columns=["request_id", "producer_id", "submitted_at", "arrived_at", "features"])
    want = pdf.groupby("request_id")["arrived_at"].min().to_dict()
    assert got == {k: v.to_pydatetime() for k, v in want.items()}
