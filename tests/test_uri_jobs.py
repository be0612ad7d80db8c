"""The end-to-end jobs and Spark's CSV reader on files written by the export job."""

from __future__ import annotations

import os

import pytest

from cuvee.plans import jobs
from cuvee.sources import csv
from cuvee.spec import WINE


def test_bind_columns_width_and_misplaced_names(spark):
    # Made-up one-row tables for the test.
    cols = list(WINE.header_names)
    df13 = spark.createDataFrame([tuple(range(13))], [*cols, "sample ref"])
    with pytest.raises(csv.BindError, match="13"):
        csv.bind_columns(df13)
    lenient = csv.bind_columns(df13, keep_extra=True)
    assert lenient.columns == [*WINE.columns, "sample ref"]
    swapped = [cols[1], cols[0], *cols[2:]]
    with pytest.raises(csv.BindError, match="fixed acidity"):
        csv.bind_columns(spark.createDataFrame([tuple(range(12))], swapped))
    with pytest.raises(csv.BindError):
        csv.bind_columns(spark.createDataFrame([tuple(range(10))], cols[:10]))
    snake = spark.createDataFrame([tuple(range(12))], list(WINE.columns))
    assert csv.bind_columns(snake).columns == list(WINE.columns)
