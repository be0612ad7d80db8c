"""Readers for the lab's Parquet tables.

Each reader selects only the columns its callers name, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.session import spread
from cuvee.spec import WINE

SAMPLE_COLUMNS = (
    "sample_id", "producer_id", "data_role", "measured_at", "loaded_at",
    *WINE.features, WINE.label,
)


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, optionally selecting columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def wine_samples(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Lab measurements, one row per measurement; defaults to the measurement and key columns."""
    return read_table(spark, folder, "wine_samples", *(columns or SAMPLE_COLUMNS))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries: one row per delivered delimited file."""
    return read_table(spark, folder, "landed_files",
                      "file_id", "file_path", "data_role", "producer_id", "landed_at")


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each delivery, one row per physical line, ready for parsing on all cores."""
    return spread(read_table(spark, folder, "file_lines", "file_id", "line_no", "line"))


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled samples sent for scoring, as they arrived."""
    return read_table(spark, folder, "score_requests",
                      "request_id", "producer_id", "submitted_at", "arrived_at", "features")


def producers(spark: SparkSession, folder: str) -> DataFrame:
    """Producer ids and display names."""
    return read_table(spark, folder, "producers", "producer_id", "producer_name")
