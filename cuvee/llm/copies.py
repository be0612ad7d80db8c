"""Exact deduplication as a stream, with a keyed state on disk.

The state keeps, for every digest seen and without expiry, the document that
stays, where its content lies, and how many documents share the digest. Texts
that meet on a digest are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import BLANKS, stored, whole_texts
from cuvee.session import scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # Many small state stores would otherwise each reserve megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(stream: DataFrame, checkpoint: str, digest=sha256) -> None:
    """Add all documents that have arrived in ``stream`` to the state in ``checkpoint``.

    A later call with the same folder goes on where the last one ended.
    """
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        # The longest original text stays, then the smallest id.
        rank = F.struct(F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        (-F.col("doc_id")).alias("minus_id"), F.col("_metadata.file_path").alias("locator"))
        (stream.select(digest(normalised(F.col("text"))).alias("digest"), rank.alias("rank"))
         .groupBy("digest").agg(F.max("rank").alias("keeper"), F.count("*").alias("n"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state(spark, checkpoint: str) -> DataFrame:
    """The state as a table: digest, keep_id, locator of the kept content, group_size."""
    rows = spark.read.format("statestore").load(checkpoint)
    best, count = (F.col("value")[f.name] for f in rows.schema["value"].dataType.fields)
    return rows.select(F.col("key.digest").alias("digest"), (-best["minus_id"]).alias("keep_id"),
                       best["locator"].alias("locator"), count.alias("group_size"))


def deduplicate(stream: DataFrame, docs: DataFrame, checkpoint: str | None = None, digest=sha256) -> DataFrame:
    """Say for every document which of its exact copies stays.

    ``stream`` reads the same files as ``docs``. Texts are equal when they are
    identical without white space; the longest original stays, then the smallest
    id. Returns doc_id, keep_id, group_size, kept and text_sha256. Null texts are
    empty, and rows that repeat a document id are kept or dropped together.
    """
    spark = docs.sparkSession
    checkpoint = checkpoint or scratch_path(spark, "copies-state")
    update_state(stream, checkpoint, digest)
    groups = stored(state(spark, checkpoint), "copies-groups")
    text = normalised(F.col("text"))
    rows = stored(whole_texts(docs).select(
        "doc_id", F.char_length("text").alias("n_chars"), digest(text).alias("digest"),
        sha256(text).alias("text_sha256")).join(groups.drop("locator"), "digest"), "copies-rows")

    # A digest met before is only a hint: the full text is compared with the kept one.
    hits = rows.where("group_size > 1").select("doc_id", "digest", "keep_id").distinct()
    texts = stored(docs.select("doc_id", "text").join(hits, "doc_id").withColumn("text", text), "copies-texts")
    # Rows that repeat an id have met each other's digests too.
    texts = texts.where(digest(F.col("text")) == F.col("digest"))
    kept = texts.where("doc_id = keep_id").select("digest", F.col("text").alias("kept_text")).dropDuplicates(["digest"])
    other = stored(texts.join(kept, "digest").where("text <> kept_text").select("doc_id", "digest", "text"), "copies-clashes")
    fixed = rows.select("doc_id", "keep_id", "group_size", "text_sha256", "digest")
    if not other.isEmpty():
        fixed = regrouped(rows, other)
    return fixed.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def regrouped(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Group the texts that share a digest with a different kept text by the texts themselves."""
    clash = other.join(rows.select("doc_id", "n_chars"), "doc_id")
    exact = clash.groupBy("text").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"), F.count("*").alias("size"))
    moved = clash.join(exact, "text").select(
        "doc_id", (-F.col("best.minus_id")).alias("new_keep"), F.col("size").alias("new_size"))
    fewer = other.groupBy("digest").agg(F.count("*").alias("fewer"))
    return (rows.join(moved, "doc_id", "left").join(fewer, "digest", "left")
            .select("doc_id", "text_sha256", "digest", F.coalesce("new_keep", "keep_id").alias("keep_id"),
                    F.coalesce("new_size", F.col("group_size") - F.coalesce("fewer", F.lit(0))).alias("group_size")))
