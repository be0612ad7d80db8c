"""A convolutional text classifier for toxic documents, trained on all labelled ones.

Words are hashed into embedding tables, as whole words and by their first bytes,
so that unseen forms of a known word still count. Filters of several widths slide
over the words, and each keeps its strongest response in the whole text.

In every epoch each task trains a copy of the model on its own part of the documents,
and the changes are averaged. Only sums of the model's size reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.hashing import BY_PUNCTUATION, word_hashes
from cuvee.llm.tables import stored

BUCKETS = 1 << 15
PREFIXES = (4, 6)
TABLES = 1 + len(PREFIXES)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
# One labelled document in so many sets the thresholds instead of training the model.
THRESHOLD_SHARE = 5
# Log odds are counted in steps of this size when thresholds are set.
FINE = 1 / 64
# Numbers of a model or a table of counts that are summed together.
BLOCK = 1 << 15
RATE = 0.02
# Words of a long text convolved at a time.
STEP = 1 << 15
# Frequent words that tell languages apart; each language has a threshold of its own.
LANGUAGES = {
    "en": "the of and to in is that was for it with as be on are this by from",
    "de": "der die und das den von zu mit sich des auf ist im dem nicht ein eine",
    "fr": "le la et les des en un une du que est pour qui dans sur pas avec",
    "es": "el y los se del las por con para una su al lo como más pero sus",
}


def features(text: str | None) -> np.ndarray:
    """The bucket of each word in each embedding table."""
    return (word_hashes((text or "").lower(), BY_PUNCTUATION, PREFIXES) % np.uint64(BUCKETS)).astype(np.uint16)


def _language_of() -> np.ndarray:
    table = np.zeros(BUCKETS, dtype=np.int64)
    for number, words in enumerate(LANGUAGES.values(), 1):
        table[features(words)[0]] = number
    return table


@dataclass
class Classifier:
    """Embedding tables, filters of each width, output weights, and a threshold (log odds) per language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def embedded(self, words: np.ndarray) -> np.ndarray:
        x = sum(self.embedding[t][words[t]] for t in range(TABLES))
        short = max(WIDTHS) - len(x)
        return np.concatenate([x, np.zeros((short, DIMENSIONS), dtype=np.float32)]) if short > 0 else x

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded words, each filter's strongest response and where it lies."""
        x = self.embedded(words)
        top, where = [], []
        for width, kernel, bias in zip(WIDTHS, self.filters, self.biases):
            n = len(x) - width + 1
            z = sum(x[k:k + n] @ kernel[k] for k in range(width)) + bias
            at = z.argmax(axis=0)
            where.append(at)
            top.append(z[at, np.arange(FILTERS)])
        return x, np.maximum(np.concatenate(top), 0), np.concatenate(where)

    def logit(self, words: np.ndarray) -> float:
        """The log odds of a whole text, before its language's threshold."""
        best = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        for at in range(0, max(1, words.shape[1]), STEP):
            best = np.maximum(best, self.pooled(words[:, at:at + STEP + max(WIDTHS) - 1])[1])
        return float(best @ self.weights + self.bias)

    def score(self, words: np.ndarray, language_of: np.ndarray) -> float:
        return sigmoid(self.logit(words) - self.thresholds[language(words, language_of)])


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def language(words: np.ndarray, language_of: np.ndarray) -> int:
    """The number of the language whose frequent words occur most often; 0 if none does."""
    votes = np.bincount(language_of[words[0]], minlength=len(LANGUAGES) + 1)
    votes[0] = 0
    return int(votes.argmax())


def untrained(seen: np.ndarray, toxic: np.ndarray, base: float, random: np.random.Generator) -> Classifier:
    """Start from embeddings whose first dimension says how often a word's documents are toxic.

    ``seen`` and ``toxic`` count the documents, and the toxic ones, of each bucket of each table.
    """
    embedding = random.normal(0, 0.05, (TABLES, BUCKETS, DIMENSIONS)).astype(np.float32)
    # Ten documents at the base rate keep rare words near zero.
    rate = (toxic + 10 * base) / (seen + 10)
    embedding[:, :, 0] = (np.log(rate / (1 - rate)) - np.log(base / (1 - base))) / TABLES
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] += 1 / len(kernel)
    return Classifier(embedding, filters, [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS],
                      np.full(len(WIDTHS) * FILTERS, 0.1, dtype=np.float32), -2.0, np.zeros(len(LANGUAGES) + 1))


def learn(model: Classifier, words: np.ndarray, label: int) -> None:
    """Move the model towards the label of one text."""
    if not words.shape[1]:
        return
    x, top, where = model.pooled(words)
    error = sigmoid(float(top @ model.weights + model.bias)) - label
    if abs(error) < 0.02:
        return
    back = RATE * error * model.weights * (top > 0)
    model.weights -= RATE * error * top
    model.bias -= RATE * error
    for number, (width, kernel, bias) in enumerate(zip(WIDTHS, model.filters, model.biases)):
        own = slice(number * FILTERS, (number + 1) * FILTERS)
        bias -= back[own]
        for k in range(width):
            at, before = where[own] + k, kernel[k].T.copy()
            kernel[k] -= (x[at] * back[own, None]).T
            real = at < words.shape[1]
            for t in range(TABLES):
                np.subtract.at(model.embedding[t], words[t][at[real]], (before * back[own, None])[real])


def to_vector(model: Classifier) -> np.ndarray:
    """All trained numbers of a model in one array."""
    parts = [model.embedding, *model.filters, *model.biases, model.weights, np.array([model.bias])]
    return np.concatenate([p.ravel() for p in parts]).astype(np.float64)


def from_vector(vector: np.ndarray, like: Classifier) -> Classifier:
    """The model with these trained numbers and the shapes and thresholds of another one."""
    parts, at = [], 0
    for p in [like.embedding, *like.filters, *like.biases, like.weights]:
        parts.append(vector[at:at + p.size].reshape(p.shape).astype(np.float32))
        at += p.size
    n = len(WIDTHS)
    return Classifier(parts[0], parts[1:n + 1], parts[n + 1:-1], parts[-1], float(vector[at]), like.thresholds)


def labelled_words(batch: pa.RecordBatch) -> list[tuple[np.ndarray, int]]:
    """The buckets and the label of each row of ``toxic`` and ``words``."""
    return [(np.frombuffer(words, dtype=np.uint16).reshape(-1, TABLES).T, label)
            for words, label in zip(batch["words"].to_pylist(), batch["toxic"].to_pylist())]


def summed(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``of_task`` makes of each task's rows, added up block by block."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = of_task(batches)
        for block, at in enumerate(range(0, len(array), BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([array[at:at + BLOCK].tobytes()], pa.binary())],
                                             ["block", "numbers"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(n, dtype=np.float64) for n in table["numbers"].to_pylist()], axis=0)
        return pa.table({"block": table["block"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, numbers binary"
    found = rows.mapInArrow(blocks, schema).groupBy("block").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["numbers"] for r in sorted(found)), dtype=np.float64)


def count_words(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Documents of each label, then those of each label that have a word of each bucket."""
    n, seen = np.zeros(2), np.zeros((2, TABLES, BUCKETS))
    for batch in batches:
        for words, label in labelled_words(batch):
            n[label] += 1
            for t in range(TABLES):
                seen[label, t, np.unique(words[t])] += 1
    return np.concatenate([n, seen.ravel()])


def train(rows: DataFrame, seed: int = 7) -> Classifier:
    """Fit on all rows of ``toxic`` and ``words``.

    A number of the model moves by the mean change of the tasks that changed it, so
    a word that few tasks have met learns as fast as others.
    """
    counts = summed(rows, count_words)
    # An empty table gives no array at all.
    (clean, toxic), seen = (counts[:2], counts[2:].reshape(2, TABLES, BUCKETS)) if len(counts) else ((0, 0), np.zeros((2, TABLES, BUCKETS)))
    random = np.random.default_rng(seed)
    if not clean or not toxic:
        base = (toxic + 0.5) / (max(clean + toxic, 1) + 1)
        model = untrained(np.zeros(1), np.zeros(1), 0.5, random)
        model.weights[:], model.bias = 0, float(np.log(base / (1 - base)))
        return model
    model = untrained(seen.sum(axis=0), seen[1], toxic / (clean + toxic), random)
    for epoch in range(EPOCHS):
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def changes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            before, order = to_vector(shared.value), np.random.default_rng([seed, epoch])
            own = from_vector(before, shared.value)
            for batch in batches:
                texts = labelled_words(batch)
                for i in order.permutation(len(texts)):
                    learn(own, *texts[i])
            change = to_vector(own) - before
            return np.concatenate([change, change != 0])

        change, tasks = summed(rows, changes).reshape(2, -1)
        model = from_vector(to_vector(model) + change / np.maximum(tasks, 1), model)
        shared.unpersist()
    return model


def calibrate(model: Classifier, rows: DataFrame) -> None:
    """Per language, the middle of the thresholds with the fewest errors, weighing both classes alike."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_of = _language_of()
        for batch in batches:
            found = [(language(words, language_of), label, int(np.clip(shared.value.logit(words), -30, 30) // FINE))
                     for words, label in labelled_words(batch)]
            yield pa.RecordBatch.from_pylist([dict(zip(("language", "toxic", "step"), f)) for f in found],
                                             pa.schema([(c, pa.int64()) for c in ("language", "toxic", "step")]))

    # At most 3,841 steps for each language and label.
    found = rows.mapInArrow(place, "language long, toxic long, step long").groupBy("language", "toxic", "step").count().collect()
    lowest, steps = int(-31 / FINE), int(62 / FINE)
    counts = np.zeros((len(model.thresholds), 2, steps))
    for r in found:
        counts[r["language"], r["toxic"], r["step"] - lowest] = r["count"]
    cuts = (np.arange(steps) + lowest) * FINE
    for number, (clean, toxic) in enumerate(counts):
        if not clean.any() or not toxic.any():
            continue
        below = np.cumsum([clean, toxic], axis=1) - [clean, toxic]
        errors = below[1] / toxic.sum() + 1 - below[0] / clean.sum()
        best = cuts[errors <= errors.min() + 1e-12]
        model.thresholds[number] = best[np.abs(best - np.median(best)).argmin()]


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on four fifths of all labelled documents, then set each language's threshold on the rest."""
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [features(t).T.tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["rest"], pa.array(data, pa.binary())], ["toxic", "rest", "words"])

    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int")).distinct()
    # Labels grow with the documents, so they are never sent whole to every task.
    known = known.hint("shuffle_hash")
    rest = F.pmod(F.xxhash64("doc_id"), F.lit(THRESHOLD_SHARE)) == 0
    rows = stored(docs.select("doc_id", "text").join(known, "doc_id").select("toxic", rest.alias("rest"), "text")
                  .mapInArrow(buckets, "toxic int, rest boolean, words binary"), "labelled-words")
    model = train(rows.where("NOT rest"))
    calibrate(model, rows.where("rest"))
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """The probability that each whole text is toxic: doc_id and score.

    A score of 0.5 is the threshold of the text's language, which is guessed from
    its frequent words. Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, language_of = shared.value, _language_of()
        for batch in batches:
            scores = [own.score(features(t), language_of) for t in batch[1].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
