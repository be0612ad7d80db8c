"""Removal of lines that many documents share, such as menus and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import BLANKS, stored, whole_texts

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at either end, and A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop the lines found in many documents, except from the one with the largest id.

    A key of at least ``min_chars`` characters that occurs in ``min_documents``
    rows or more loses all its lines outside the largest ``doc_id`` that holds it.
    Returns per row: doc_id, text without those lines, n_lines before, n_dropped.
    Null and empty texts are one empty line. Repeated rows count as documents of
    their own; those with the largest id keep the line together.
    """
    rows = whole_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    keys = F.transform(F.split("text", "\n", -1), line_key)
    long_keys = F.array_distinct(F.filter(keys, lambda k: F.char_length(k) >= min_chars))
    shared = (rows.select("doc_id", F.explode(long_keys).alias("key"))
              .select("doc_id", F.unhex(F.md5("key")).alias("key"))
              .groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_documents).select("key", "keeper"))
    found = (rows.select("doc_id", "text_hash", F.posexplode(keys).alias("at", "key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc_id", "text_hash", "at", F.unhex(F.md5("key")).alias("key")))
    drops = (found.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.sort_array(F.collect_set("at")).alias("drops")))

    drops = stored(drops, "line-drops")
    lines = F.split("text", "\n", -1)
    # The text between one dropped line and the next is kept as a whole slice.
    bounds = F.concat(F.array(F.lit(-1)), F.col("drops"), F.array(F.size("lines")))
    slices = F.transform(F.sequence(F.lit(1), F.size("bounds") - 1), lambda i: F.slice(
        "lines", F.get("bounds", i - 1) + 2, F.get("bounds", i) - F.get("bounds", i - 1) - 1))
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(slices), "\n"))
    return (rows.join(drops, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .withColumn("lines", lines).withColumn("bounds", bounds)
            .select("doc_id", kept.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped")))
