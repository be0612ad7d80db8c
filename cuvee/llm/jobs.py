"""The corpus jobs: each runs one operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import copies, decontamination, katz, licences, lines, near, packing, planes, shards, toxicity
from cuvee.llm.tables import documents, read_table

SHARDS = 40
PLANES_END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from the crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, or an edited copy of one."""
    return decontamination.contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 ids, one row per piece."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return near.near_duplicates(documents(spark, folder))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and what stays."""
    return lines.drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state or consist of."""
    return licences.find_licences(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document; a fifth of the labels is held out from training."""
    docs = documents(spark, folder)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = documents(spark, folder)
    # As a pattern, the path may be one file or a folder of files.
    path = f"{folder.rstrip('/')}/documents[.]parquet"
    return copies.deduplicate(spark.readStream.schema(docs.schema).parquet(path), docs)


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as byte planes and read back."""
    ids = planes.round_trip(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), PLANES_END_ID)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shards.shard(documents(spark, folder), SHARDS)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document under a Katz backoff model of six sevenths of the corpus."""
    held_out = fold(7) == 2
    docs = documents(spark, folder).withColumn("held_out", held_out)
    return katz.score(docs, "NOT held_out").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
