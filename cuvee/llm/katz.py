"""Katz backoff language model over words.

Unigrams and bigrams have Good-Turing discounted counts, and each context's
backoff weight makes its probabilities sum to one exactly. Every word is a context.

Counts between frequent words are a small matrix. All other tokens go, packed, to
the partition of their word, or of their context if only that is rare, where all
tokens of a pair meet. A text's contexts are its own words in another order (the
end token comes before the first), so the counts that divide its bigrams are added
up with its words. Only pairs that were not seen wait for their context's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.hashing import BY_WHITE_SPACE, word_hashes
from cuvee.llm.tables import stored

# Counts above this are reliable and not discounted.
RELIABLE = 5
# What reliable pairs leave to others, or a context with no other pairs would rule out every new word.
RESERVE = 0.001
# Words that make up this share of the training text are frequent, a thousand at most.
FREQUENT_SHARE = 0.001
# Training tokens in one partition of pairs, on average.
PARTITION_TOKENS = 1_500_000
END = np.uint64(1)
NO_ID = -(1 << 63)
SUMS = "doc_id long, n_tokens long, n_known long, base double, score double"
CLASSES = [f"r{r}" for r in range(1, RELIABLE + 2)]
# Without a word: sums of a document, and its tokens by the count of their pair (the last class has all above).
# Without a document: a context's tokens, its pairs by count, and the unigrams of the words after it.
# With both: how many tokens of a document follow the context in pairs that were not seen.
PARTS = f"word long, {SUMS}, {', '.join(c + ' long' for c in CLASSES)}, unigrams double"


def tokens(text: str | None) -> np.ndarray:
    """The hashes of a text's words, and the end token."""
    return np.append(word_hashes(text, BY_WHITE_SPACE)[0], END)


def packed(values: np.ndarray) -> bytes:
    """An integer array as compressed byte planes."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def discounts(types: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors of the counts 0 to RELIABLE + 1, from the number of types with each count.

    Where the numbers of types are too irregular for factors between 0 and 1, as
    in a tiny corpus, half a count is taken from every count instead.
    """
    r = np.arange(1, RELIABLE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (RELIABLE + 1) * types[RELIABLE + 1] / types[1]
        factors = ((r + 1) * types[r + 1] / (r * types[r]) - common) / (1 - common)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        return np.concatenate([[0.0], (r - 0.5) / r, [1 - 0.5 / (RELIABLE + 1)]])
    return np.concatenate([[0.0], factors, [1.0]])


def pair_discounts(types: np.ndarray) -> np.ndarray:
    factors = discounts(types)
    factors[-1] = min(factors[-1], 1 - RESERVE)
    return factors


@dataclass
class Model:
    """What scoring needs of the whole corpus: everything here has a fixed size bound."""

    total: int
    distinct: int
    unigram_discounts: np.ndarray
    unknown: float                  # probability of any word outside the training text
    words: np.ndarray               # hashes of the frequent words, ascending
    word_counts: np.ndarray
    pairs: np.ndarray | None = None  # counts of (frequent context, frequent word)
    pair_discounts: np.ndarray | None = None
    weights: np.ndarray | None = None  # of the frequent contexts, see ``weight``

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, or their number."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        rate = self.unigram_discounts[np.minimum(counts, RELIABLE + 1)] * counts / max(1, self.total)
        return np.where(counts > 0, rate, self.unknown)

    def partial(self, pair_counts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of each word, log10: its pair's count if it was seen, or else its unigram, over the word's own count."""
        top = np.where(pair_counts > 0, pair_counts, self.unigram(counts))
        return np.log10(top / np.maximum(1, counts))

    def base(self, counts: np.ndarray) -> np.ndarray:
        """The add-one unigram score of each word."""
        return np.log10((counts + 1) / (self.total + self.distinct + 1))


def rows_of(kinds: str, **columns: np.ndarray) -> pa.RecordBatch:
    """A batch with the given columns; all others are null."""
    n = len(next(iter(columns.values())))
    names = [c.split() for c in kinds.split(", ")]
    types = {"long": pa.int64(), "double": pa.float64()}
    return pa.RecordBatch.from_arrays([
        pa.array(columns[c].astype(np.int64 if t == "long" else np.float64)) if c in columns else pa.nulls(n, types[t])
        for c, t in names], [c for c, _ in names])


def sums(kinds: str, ids: np.ndarray, docs: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Add up the tokens of each document; ``docs`` are places in ``ids``."""
    n = np.bincount(docs, minlength=len(ids))
    own = n > 0
    return rows_of(kinds, doc_id=ids[own], n_tokens=n[own],
                   **{c: np.bincount(docs, v, len(ids))[own] for c, v in columns.items()})


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            texts = batch[1][at:at + 5000].to_pylist()
            words, counts = np.unique(np.concatenate([tokens(t) for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def parts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[np.ndarray, ...]]:
    """A few thousand documents at a time: their ids, which are for training, and their tokens.

    Each token has its document's place, its context, its place among the frequent words, and its hash.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            texts = [tokens(t) for t in part[1].to_pylist()]
            words = np.concatenate(texts)
            ends = np.cumsum([len(t) for t in texts])
            place = model.place(words)
            # A text begins after the end token of the one before it.
            context = np.concatenate([place[-1:], place[:-1]])
            ids = part[0].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            training = part[2].to_numpy(zero_copy_only=False)
            yield ids, training, np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0)), context, place, words


def fit_unigrams(training: DataFrame) -> tuple[Model, DataFrame]:
    """The unigram part of the model, and the table of all word counts."""
    table = stored(training.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "unigrams")
    total, distinct = table.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    types = np.zeros(RELIABLE + 2)
    for r in table.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect():
        types[r["n"]] = r["count"]
    factors = discounts(types)
    small = table.where(F.col("n") <= RELIABLE).groupBy("n").count().collect()
    mass = sum((1 - factors[r["n"]]) * r["n"] * r["count"] for r in small)
    mass += (1 - factors[-1]) * (total - sum(r["n"] * r["count"] for r in small))
    frequent = table.where((F.col("n") >= FREQUENT_SHARE * total) | (F.col("word") == int(END))).collect()
    words = np.array([r["word"] for r in frequent] or [int(END)], dtype=np.int64).view(np.uint64)
    counts = np.array([r["n"] for r in frequent] or [0], dtype=np.int64)
    order = np.argsort(words)
    return Model(total, distinct, factors, mass / total if total else 1.0, words[order], counts[order]), table


def partition_tokens(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """All tokens of one partition: the documents' ids and which are for training, then each token's document, word and context."""
    columns, before = [], 0
    for r in rows:
        ids = unpacked(r["ids"], np.int64)
        contexts = np.cumsum(unpacked(r["contexts"], np.uint64), dtype=np.uint64)
        columns.append((ids, unpacked(r["training"], np.uint8), unpacked(r["docs"], np.uint32).astype(np.int64) + before,
                        np.cumsum(unpacked(r["words"], np.uint64), dtype=np.uint64), contexts[unpacked(r["places"], np.uint32)]))
        before += len(ids)
    return tuple(map(np.concatenate, zip(*columns)))


def partition_sums(rows: list[dict], model: Model) -> Iterator[pa.RecordBatch]:
    """What the pairs of one partition add to documents and contexts, as rows of ``PARTS``."""
    ids, training, docs, words, contexts = partition_tokens(rows)
    learn = training[docs]
    words, word = np.unique(words, return_inverse=True)
    contexts, context = np.unique(contexts, return_inverse=True)
    place = model.place(words)
    # Frequent words are spread over partitions by context; all tokens of any other word are here.
    counts = np.where(place < len(model.words), np.append(model.word_counts, 0)[place],
                      np.bincount(word, learn, len(words)).astype(np.int64))[word]
    _, first, pair = np.unique(word * len(contexts) + context, return_index=True, return_inverse=True)
    pair_counts = np.bincount(pair, learn).astype(np.int64)
    known = pair_counts > 0
    first, types = first[known], pair_counts[known]
    pair_counts = pair_counts[pair]
    yield sums(PARTS, ids, docs, n_known=counts > 0, base=model.base(counts), score=model.partial(pair_counts, counts),
               **{c: np.minimum(pair_counts, RELIABLE + 1) == r for r, c in enumerate(CLASSES, 1)})

    total = lambda values: np.bincount(context[first], values, len(contexts))
    n = total(types)
    own = n > 0
    yield rows_of(PARTS, word=contexts[own].view(np.int64), n_tokens=n[own], unigrams=total(model.unigram(counts[first]))[own],
                  **{c: total(types == r)[own] for r, c in enumerate(CLASSES, 1)})

    new = pair_counts == 0
    key, n = np.unique(docs[new] * len(contexts) + context[new], return_counts=True)
    yield rows_of(PARTS, word=contexts[key % len(contexts)].view(np.int64), doc_id=ids[key // len(contexts)], n_tokens=n)


def weight(factors: np.ndarray) -> Column:
    """log10 of what a context's pairs leave to words not seen after it, in tokens, over the unigrams of those words."""
    small = sum(F.col(c) * r for r, c in enumerate(CLASSES[:-1], 1))
    left = sum(F.col(c) * float(r * (1 - factors[r])) for r, c in enumerate(CLASSES[:-1], 1))
    return F.log10((left + (F.col("n_tokens") - small) * float(1 - factors[-1])) / F.greatest(1 - F.col("unigrams"), F.lit(1e-300)))


def whole_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each partition; they lie side by side."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["part"] != row["part"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def score(docs: DataFrame, training: str) -> DataFrame:
    """Score all documents with a model of those for which the SQL condition ``training`` holds.

    Words end at white space and have A to Z in lower case; every text has an end
    token. Returns doc_id, n_tokens, n_known (seen in training), train_tokens,
    base_score (add-one unigrams, log10) and score, the model's log10 probability.
    Unknown words count as one further word, in both. Null texts have only the end
    token. Rows that repeat a document id are scored together, as parts of one
    document. Without training text every word is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    model, table = fit_unigrams(rows.where("training"))
    n_parts = max(1, model.total // PARTITION_TOKENS)

    size = len(model.words)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, learn, doc, context, place, words in parts(batches, model):
            # A text begins after the end token of the one before it.
            before = np.roll(words, 1)
            part = (np.where(place < size, before, words) % np.uint64(n_parts)).astype(np.int64)
            order = np.flatnonzero((place == size) | (context == size))
            order = order[np.lexsort((words[order], part[order]))]
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
                used, local = np.unique(doc[own], return_inverse=True)
                contexts, places = np.unique(before[own], return_inverse=True)
                columns = (ids[used], learn[used].astype(np.uint8), local.astype(np.uint32), np.diff(words[own], prepend=np.uint64(0)),
                           np.diff(contexts, prepend=np.uint64(0)), places.astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([part[own[0]]]), *[pa.array([packed(c)]) for c in columns]],
                                                 ["part", "ids", "training", "docs", "words", "contexts", "places"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_partitions(batches):
            yield from partition_sums(held, model)

    blobs = ", ".join(f"{c} binary" for c in ("ids", "training", "docs", "words", "contexts", "places"))
    by_pair = stored(rows.mapInArrow(pack, f"part long, {blobs}").repartition(n_parts, "part").sortWithinPartitions("part")
                     .mapInArrow(count_pairs, PARTS), "bigrams")

    def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size + 1) * (size + 1), dtype=np.int64)
        for _, learn, doc, context, place, _ in parts(batches, model):
            counts += np.bincount((context * (size + 1) + place)[learn[doc]], minlength=len(counts))
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own])], ["pair", "n"])

    pairs = np.zeros((size + 1) * (size + 1), dtype=np.int64)
    for r in rows.where("training").mapInArrow(frequent_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    model.pairs = pairs.reshape(size + 1, size + 1)[:size, :size]

    frequent = [(int(w), int(n.sum()), *[int((n == r).sum()) for r in range(1, RELIABLE + 2)],
                 float(model.unigram(model.word_counts)[n > 0].sum())) for w, n in zip(model.words.view(np.int64), model.pairs)]
    fields = ["word", "n_tokens", *CLASSES, "unigrams"]
    among = docs.sparkSession.createDataFrame(frequent, ", ".join(f"{c} {'double' if c == 'unigrams' else 'long'}" for c in fields))
    contexts = by_pair.where("doc_id IS NULL").select(fields).union(among)
    types = contexts.agg(*[F.sum(c) for c in CLASSES]).first()
    model.pair_discounts = pair_discounts(np.array([0, *types], dtype=float))
    weights = lambda of: of.groupBy("word").agg(*[F.sum(c).alias(c) for c in fields[1:]]).where("n_tokens > 0").select(
        F.col("word").alias("context"), weight(model.pair_discounts).alias("weight"))
    is_frequent = F.col("word").isin([w for w, *_ in frequent])
    known = {r["context"]: r["weight"] for r in weights(contexts.where(is_frequent)).collect()}
    # After a context outside the training text, a word has its unigram probability.
    model.weights = np.array([known.get(w, 0.0) for w, *_ in frequent])

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, doc, context, place, _ in parts(batches, model):
            own = (place < size) & (context < size)
            doc, context, place = doc[own], context[own], place[own]
            counts, pair_counts = model.word_counts[place], model.pairs[context, place]
            rest = np.where(pair_counts > 0, np.log10(model.pair_discounts[np.minimum(pair_counts, RELIABLE + 1)],
                                                      where=pair_counts > 0, out=np.zeros(len(doc))), model.weights[context])
            yield sums(SUMS, ids, doc, n_known=counts > 0, base=model.base(counts), score=model.partial(pair_counts, counts) + rest)

    names = [c.split()[0] for c in SUMS.split(", ")]
    by_class = sum(F.col(c) * float(np.log10(model.pair_discounts[r])) for r, c in enumerate(CLASSES, 1))
    new = by_pair.where("word IS NOT NULL AND doc_id IS NOT NULL").select("word", "doc_id", "n_tokens")
    # Frequent contexts have many rows, so their weights go to the rows and not the rows to them.
    few = F.broadcast(docs.sparkSession.createDataFrame(list(known.items()), "context long, weight double"))
    weighted = new.where(is_frequent).join(few, F.col("word") == F.col("context")).union(
        new.where(~is_frequent).join(weights(contexts.where(~is_frequent)), F.col("word") == F.col("context")))
    zero = F.lit(0).cast("long")
    scored = rows.mapInArrow(score_frequent, SUMS).union(
        by_pair.where("word IS NULL").withColumn("score", F.col("score") + by_class).select(names)).union(
        weighted.select("doc_id", zero, zero, F.lit(0.0), F.col("weight") * F.col("n_tokens")))
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score")).withColumn(
        "doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
