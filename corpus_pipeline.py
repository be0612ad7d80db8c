"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the documents of the next stage. All stages but the
last return the columns they were given, whatever their names.

Documents with a null or empty text pass through the filters, and so do repeated
rows: rows that repeat a document id are kept or dropped together. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import decontamination, lines, near, packing, toxicity
from cuvee.llm.jobs import tokenizer_file
from cuvee.llm.tables import read_table, stored

# The share of its usual memory that the token encoder gets.
PACKING_MEMORY = 0.35


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose toxicity score is 0.5 or more."""
    scores = toxicity.score(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))
    return without(docs, scores.where("score >= 0.5"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that many documents share; a document that has only white space left goes.

    ``n_chars``, if there is such a column, follows the text.
    """
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    # Rows with the same id but different texts are different documents here.
    rows = docs.select(F.struct("doc_id", text_hash.alias("hash")).alias("doc_id"), "text")
    found = lines.drop_shared_lines(rows).where("n_dropped > 0").dropDuplicates(["doc_id"])
    kept = stored(found.select("doc_id.doc_id", "doc_id.hash", "text"), "shortened")
    changed = docs.join(kept, (docs["doc_id"] == kept["doc_id"]) & (text_hash == kept["hash"]), "left").where(
        kept["doc_id"].isNull() | kept["text"].rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": kept["text"], "n_chars": F.char_length(kept["text"])}
    return changed.select(*[F.when(kept["doc_id"].isNotNull(), new[c].cast(kind)).otherwise(docs[c]).alias(c) if c in new else docs[c]
                            for c, kind in docs.dtypes])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return without(docs, near.near_duplicates(docs).where("doc_id <> class_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without(docs, decontamination.contaminated(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left; the result is one row per piece of a sequence.

    The workers still hold memory of earlier stages, so the encoder takes less than usual.
    """
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), memory=PACKING_MEMORY)


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose id is not among those found."""
    ids = stored(found.select("doc_id").distinct(), "removed")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
