"""Facts with two times: when they hold, and when they were known.

A sample's grade holds from its measurement until the next one. Late loads change
what is known about the past, so every statement is kept for the span of load time
in which it was the latest knowledge. A table can then be read as of any past moment.

The history is a log. Adding rows appends only the versions that they change, in a
folder of their own; readers take the latest entry of each version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.session import stored

KEY = ["sample_id", "valid_from", "known_from"]
COLUMNS = ["sample_id", "quality", "valid_from", "valid_to", "known_from", "known_to"]
GRADE = ["sample_id", "valid_from"]


def versions(grades: DataFrame) -> DataFrame:
    """All versions of grades given as sample_id, quality, valid_from and loaded_at.

    Each grade is compared with the later ones of its sample, of which there are few.
    """
    later = grades.select("sample_id", F.col("valid_from").alias("next"), F.col("loaded_at").alias("next_loaded"))
    found = grades.join(later, "sample_id").where("next > valid_from").select(
        *GRADE, "quality", F.greatest("loaded_at", "next_loaded").alias("known_from"), "next")
    first = grades.select(*GRADE, "quality", F.col("loaded_at").alias("known_from"), F.lit(None).cast(grades.schema["valid_from"].dataType))
    own = Window.partitionBy(*GRADE).orderBy("known_from")
    steps = first.union(found.select(first.columns[:4] + ["next"])).toDF(*GRADE, "quality", "known_from", "next")
    ends = (steps.groupBy(*GRADE, "quality", "known_from").agg(F.min("next").alias("next"))
            .withColumn("valid_to", F.min("next").over(own)))
    changed = (F.row_number().over(own) == 1) | ~F.col("valid_to").eqNullSafe(F.lag("valid_to").over(own))
    kept = ends.withColumn("changed", changed).where("changed")
    return kept.withColumn("known_to", F.lead("known_from").over(own)).select(COLUMNS)


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The history at ``path``, or None if nothing was added yet."""
    try:
        log = spark.read.parquet(f"{path}/entry=*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    latest = log.groupBy(KEY).agg(F.max_by(F.struct("quality", "valid_to", "known_to"), "number").alias("now"))
    # A version that a later addition made void has an empty span.
    return latest.select(*KEY, "now.*").where("known_to IS NULL OR known_to > known_from").select(COLUMNS)


def add(grades: DataFrame, path: str, number: int) -> int:
    """Add grades to the history at ``path`` as its entry ``number``, and return how many versions changed.

    ``grades`` has sample_id, quality, measured_at and loaded_at. Numbers must rise from
    one addition to the next; a number that was used fails. Of several rows with the same
    sample and measurement time the first one loaded counts (of those, the lowest grade).
    Adding rows again changes nothing, and the order of additions does not matter.
    """
    spark = grades.sparkSession
    new = grades.select("sample_id", F.col("measured_at").alias("valid_from"), "loaded_at", "quality")
    old = read(spark, path)
    if old is not None:
        old = stored(old.join(new.select("sample_id").distinct(), "sample_id", "left_semi"), "touched-history")
        new = new.union(old.select("sample_id", "valid_from", F.col("known_from").alias("loaded_at"), "quality"))
    first = new.groupBy(*GRADE).agg(F.min(F.struct("loaded_at", "quality")).alias("first")).select(*GRADE, "first.*")
    changes = versions(stored(first, "grades"))
    if old is not None:
        void = old.join(changes, KEY, "left_anti").withColumn("known_to", F.col("known_from"))
        changes = changes.exceptAll(old).union(void.select(COLUMNS))
    changes = stored(changes.withColumn("number", F.lit(number)), "changed-history")
    n = changes.count()
    if n:
        changes.write.parquet(f"{path}/entry={number}")
    return n


def known_at(history: DataFrame, moment: F.Column) -> DataFrame:
    """All grades as they were known at a moment of load time."""
    return history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
