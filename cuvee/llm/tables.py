"""Reading the corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.session import scratch_path
from cuvee.sources.tables import read_table

# The white space that text comparison ignores: space, and tab to carriage return.
BLANKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and texts of the corpus."""
    return read_table(spark, folder, "documents", "doc_id", "text")


def whole_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with null texts as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to shared storage and read it back, so that later steps don't repeat its plan."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
