"""Katz backoff models of any order, kept as tables that can score later documents.

A model is a folder with two tables, each partitioned by the number of words:
``grams`` has the count and the log10 probability of every n-gram, and
``contexts`` has the log10 backoff weight of every context. N-grams and contexts
are 64-bit hashes. Single words have one context, the empty one, whose weight is
the probability of all words that were not seen.

Scoring asks for the longest n-gram of each token. Where it was not seen, the
token takes the weight of its context and asks again, one word shorter.

``katz`` scores a corpus against itself with pairs of words alone. It writes far
less to disk, but keeps no model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.hashing import mixed
from cuvee.llm.katz import RELIABLE, discounts, pair_discounts, tokens
from cuvee.llm.tables import stored

# Stands before the first word of a text; it is never predicted.
START = np.uint64(2)
EMPTY = 0
TABLES = {"grams": "gram long, n long, log_p double", "contexts": "context long, total long, log_weight double"}
# Documents whose n-grams are counted together before they are shuffled.
TOGETHER = 2000


def grams(text: str | None, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For 1 to ``order`` words, the n-gram that ends at each token of a text, and its context."""
    words = np.concatenate([np.full(order, START), tokens(text)])
    runs, ends, contexts = [words], [words[order:]], [np.full(len(words) - order, EMPTY, dtype=np.uint64)]
    for n in range(1, order):
        contexts.append(runs[-1][order - 1:-1])
        # The run that ends at a place, and the word before it; the first places have no full run and are not used.
        runs.append(mixed(runs[-1] + mixed(np.roll(words, n) + np.uint64(n))))
        ends.append(runs[-1][order:])
    return ends, contexts


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """The n-grams of all documents: words, gram, context, shorter (the n-gram without its first word) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                found = [grams(text, order) for text in batch[0][at:at + TOGETHER].to_pylist()]
                shorter = np.zeros(sum(len(ends[0]) for ends, _ in found), dtype=np.uint64)
                for n in range(order):
                    gram = np.concatenate([ends[n] for ends, _ in found])
                    context = np.concatenate([contexts[n] for _, contexts in found])
                    own, first, counts = np.unique(gram, return_index=True, return_counts=True)
                    columns = [np.full(len(own), n + 1, dtype=np.int32), own.view(np.int64), context[first].view(np.int64),
                               shorter[first].view(np.int64), counts]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["words", "gram", "context", "shorter", "n"])
                    shorter = gram

    parts = docs.select("text").mapInArrow(count, "words int, gram long, context long, shorter long, n long")
    return parts.groupBy("words", "gram").agg(F.first("context").alias("context"), F.first("shorter").alias("shorter"), F.sum("n").alias("n"))


def fit(docs: DataFrame, path: str, order: int = 3) -> None:
    """Write a model of the texts of ``docs`` to ``path``, which must not exist yet.

    Null texts count as empty: they have only the end token. Every row counts,
    repeated ones too. A model of an empty table gives every text a probability of 1.
    """
    if order < 1:
        raise ValueError("a model needs an order of at least 1")
    counts = stored(count_grams(docs, order), "ngrams")
    for words in range(1, order + 1):
        own = counts.where(F.col("words") == words)
        types = np.zeros(RELIABLE + 2)
        for r in own.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect():
            types[r["n"]] = r["count"]
        factors = (discounts if words == 1 else pair_discounts)(types)
        factor = F.get(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(RELIABLE + 1)).cast("int"))
        own = own.withColumn("discounted", F.col("n") * factor)
        if words == 1:
            seen = own.withColumn("lower", F.lit(0.0))
        else:
            lower = table(docs.sparkSession, path, "grams", words - 1)
            seen = own.join(lower.select(F.col("gram").alias("shorter"), F.pow(F.lit(10.0), "log_p").alias("lower")), "shorter")
        contexts = seen.groupBy("context").agg(
            F.sum("n").alias("total"), F.sum("discounted").alias("kept"), F.sum("lower").alias("lower"))
        # What the n-grams leave, over the share that the shorter model gives to all other words.
        weight = (1 - F.col("kept") / F.col("total")) / F.greatest(1 - F.col("lower"), F.lit(1e-300))
        contexts.select("context", "total", F.log10(weight).alias("log_weight")).write.parquet(f"{path}/contexts/words={words}")
        total = table(docs.sparkSession, path, "contexts", words).select("context", "total")
        own.join(total, "context").select("gram", "n", F.log10(F.col("discounted") / F.col("total")).alias("log_p")).write.parquet(
            f"{path}/grams/words={words}")


def table(spark: SparkSession, path: str, name: str, words: int) -> DataFrame:
    """The part of a model's table for one number of words."""
    return spark.read.schema(TABLES[name]).parquet(f"{path}/{name}/words={words}")


def score(docs: DataFrame, path: str, order: int = 3) -> DataFrame:
    """Score documents with a stored model: doc_id, n_tokens and score, the log10 probability of the text.

    ``order`` is at most that of the model. Null texts have only the end token. Rows
    that repeat a document id are scored together, as parts of one document.
    """
    names = [f"{kind}{n}" for kind in ("gram", "context") for n in range(1, order + 1)]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                found = [grams(text, order) for text in batch[1][at:at + TOGETHER].to_pylist()]
                docs_of = np.repeat(np.arange(at, at + len(found)), [len(ends[0]) for ends, _ in found])
                columns = map(np.concatenate, zip(*[(*ends, *contexts) for ends, contexts in found]))
                yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(docs_of)), *[pa.array(c.view(np.int64)) for c in columns]],
                                                 ["doc_id", *names])

    spark = docs.sparkSession
    waiting = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, "doc_id long, " + ", ".join(f"{c} long" for c in names))
    parts = []
    for words in range(order, 0, -1):
        gram, context = f"gram{words}", f"context{words}"
        known = table(spark, path, "grams", words).select(F.col("gram").alias(gram), "log_p")
        asked = stored(waiting.join(known, gram, "left").drop(gram), "asked")
        weights = table(spark, path, "contexts", words).select(F.col("context").alias(context), "log_weight")
        # A context that was not seen leaves everything to the shorter model.
        waiting = asked.where("log_p IS NULL").drop("log_p").join(weights, context, "left").drop(context)
        parts += [asked.where("log_p IS NOT NULL").select("doc_id", F.lit(1).alias("n"), "log_p"),
                  waiting.select("doc_id", F.lit(int(words == 1)).alias("n"), F.coalesce("log_weight", F.lit(0.0)).alias("log_p"))]
        waiting = waiting.drop("log_weight")
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    return scored.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.sum("log_p").alias("score"))
