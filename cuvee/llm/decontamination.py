"""Search for benchmark items in training documents, exact or edited.

Pairs of neighbouring words of an item are its seeds, all but those most common in the
corpus. Where a document has several seeds of an item at nearly the same distance from
their places in it, the two are aligned by Smith-Waterman, which also scores copies
with words changed, added or left out.

A copy that still scores half of the best possible alignment has at most every third
word changed. It keeps at least a third of the item's pairs, so leaving out the most
common sixth never hides it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cuvee.llm.hashing import BY_PUNCTUATION, shingles, word_hashes
from cuvee.session import stored

# Words in a seed.
SEED = 2
# Items of fewer words are only found as whole lines.
SHORT = 5
# One in so many pairs of an item, the most common ones, is no seed.
COMMON = 6
# The share of an item's best possible alignment score that makes a document contaminated.
MIN_SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Words that may be added or left out between seeds, and words kept on both sides of a passage besides the item's length.
SHIFT, SLACK = 16, 10
# Benchmark n-grams sent to the tasks at once, some 20 bytes each; a larger benchmark is searched for in blocks.
BLOCK = 2_000_000


def words_of(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower(), BY_PUNCTUATION)[0]


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word and pair hashes of each item that has words; a short item is one n-gram."""
    for batch in batches:
        words = [(i, w) for i, w in zip(batch[0].to_pylist(), map(words_of, batch[1].to_pylist())) if len(w)]
        grams = [shingles(w, SEED if len(w) >= SHORT else len(w)).view(np.int64) for _, w in words]
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in words], pa.int64()), pa.array([w.tobytes() for _, w in words], pa.binary()),
            pa.array(grams, pa.list_(pa.int64()))], ["item_id", "item", "grams"])


@dataclass
class Seeds:
    """N-grams in ascending order, each with an item that holds it and its place there."""

    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, grams: dict[int, np.ndarray]) -> Seeds:
        sizes = [len(g) for g in grams.values()]
        found = np.concatenate([*grams.values(), np.zeros(0, dtype=np.uint64)])
        order = np.argsort(found, kind="stable")
        places = np.concatenate([*map(np.arange, sizes), np.zeros(0, dtype=np.int64)]).astype(np.int64)
        return cls(found[order], np.repeat(np.array(list(grams), dtype=np.int64), sizes)[order], places[order])

    def without(self, common: np.ndarray) -> Seeds:
        return Seeds(self.grams[~common], self.owners[~common], self.places[~common])

    def matches(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``grams`` and in the seeds that hold the same n-gram."""
        first, last = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        n = last - first
        return np.repeat(np.arange(len(grams)), n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


@dataclass
class Items:
    """Benchmark items to search for at once."""

    ids: list[int]
    words: list[np.ndarray]
    lines: Seeds            # of short items
    seeds: Seeds
    needed: np.ndarray      # seeds that a copy of each item has at least

    @classmethod
    def of(cls, rows: list[Row]) -> Items:
        words = [np.frombuffer(r["item"], dtype=np.uint64) for r in rows]
        grams = {i: np.array(r["grams"], dtype=np.int64).view(np.uint64) for i, r in enumerate(rows)}
        short = {i for i, w in enumerate(words) if len(w) < SHORT}
        return cls([r["item_id"] for r in rows], words, Seeds.of({i: g for i, g in grams.items() if i in short}),
                   Seeds.of({i: g for i, g in grams.items() if i not in short}), np.ones(len(rows), dtype=np.int64))

    def choose(self, counts: dict[int, int]) -> None:
        """Leave out the pairs of each item that are most common in the corpus."""
        seeds, lengths = self.seeds, np.array([len(w) for w in self.words], dtype=np.int64)
        n = np.array([counts.get(g, 0) for g in seeds.grams.view(np.int64).tolist()], dtype=np.int64)
        order = np.lexsort((seeds.grams, -n, seeds.owners))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(seeds.owners[order], seeds.owners[order])
        dropped = lengths // COMMON
        self.seeds = seeds.without(rank < dropped[seeds.owners])
        # Words added or left out may move half of the others out of reach.
        self.needed = np.maximum(1, (lengths // 3 - 1 - dropped) // 2)


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of the item's best possible score."""
    best = 0
    slope = -GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Gaps along the passage: the best earlier cell, less one gap for each step.
        above = np.maximum.accumulate(row + slope) - slope
        best = max(best, int(above.max()))
    return best / (MATCH * len(item))


def short_lines(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Where each short line begins, in words, and its hash."""
    begin = 0
    for line in (text or "").split("\n"):
        words = words_of(line)
        if 0 < len(words) < SHORT:
            yield begin, shingles(words, len(words))
        begin += len(words)


def gram_counts(batches: Iterator[pa.RecordBatch], grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each of the n-grams occurs in the texts of a task."""
    counts = np.zeros(len(grams) + 1, dtype=np.int64)
    for batch in batches:
        for text in batch[1]:
            found = shingles(words_of(text.as_py()), SEED)
            at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
            counts += np.bincount(np.where(grams[at] == found, at, len(grams)), minlength=len(counts))
    own = np.flatnonzero(counts[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(grams[own].view(np.int64)), pa.array(counts[own])], ["gram", "n"])


def passages(grams: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """An item, and the first and last place of its seeds, wherever enough of them lie on neighbouring diagonals."""
    at, seed = items.seeds.matches(grams)
    owner, diagonal = items.seeds.owners[seed], at - items.seeds.places[seed]
    # Longer steps between items than any diagonal, so that one number orders both.
    key = owner * (2 * len(grams) + 4 * max(map(len, items.words), default=0) + SHIFT) + diagonal
    order = np.argsort(key, kind="stable")
    key, at, owner = key[order], at[order], owner[order]
    end = np.searchsorted(key, key + SHIFT, "right")
    begin = np.flatnonzero(end - np.arange(len(key)) >= items.needed[owner])
    inside = np.zeros(len(key) + 1, dtype=np.int64)
    np.add.at(inside, begin, 1)
    np.add.at(inside, end[begin], -1)
    own = np.flatnonzero(np.cumsum(inside)[:-1])
    for part in np.split(own, np.flatnonzero(np.diff(key[own]) > SHIFT) + 1) if len(own) else ():
        yield int(owner[part[0]]), int(at[part].min()), int(at[part].max())


def search(batches: Iterator[pa.RecordBatch], items: Items, min_similarity: float) -> Iterator[pa.RecordBatch]:
    """Align each document with the items of which it holds enough seeds, around these."""
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[items.seeds.grams & np.uint64(0xFFFFF)] = True
    for batch in batches:
        rows = []
        for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            for begin, line in short_lines(text) if len(items.lines.grams) else ():
                rows.extend((doc, items.ids[items.lines.owners[i]], begin, 1.0) for i in items.lines.matches(line)[1])
            words = words_of(text)
            grams = shingles(words, SEED)
            if not len(words) >= SHORT or not maybe[grams & np.uint64(0xFFFFF)].any():
                continue
            for owner, first, last in passages(grams, items):
                item, reach = items.words[owner], len(items.words[owner]) + SLACK
                start = max(0, first - reach)
                passage = words[start:last + SEED + reach]
                # No alignment matches more words than occur in the passage.
                if np.isin(item, passage).sum() >= min_similarity * len(item):
                    rows.append((doc, items.ids[owner], start, alignment(item, passage)))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "near_word", "similarity"])


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents that hold a benchmark item, or an edited copy of one.

    Returns one row per document and item: doc_id, item_id, near_word (where the
    passage begins, at most an item's length early) and similarity. Words are in
    lower case and without punctuation. Null texts hold nothing. Items under five
    words are too short to tell a copy inside a sentence from chance; they are found
    where they are a whole line or text. Equal items are all reported, and rows that
    repeat a document id count as one document.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text")
                   .mapInArrow(item_words, "item_id long, item binary, grams array<long>"), "items")
    blocks = max(1, -(-(items.agg(F.sum(F.size("grams"))).first()[0] or 0) // BLOCK))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(blocks):
        part = Items.of(items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block).collect())
        if len(grams := np.unique(part.seeds.grams)):
            counts = rows.mapInArrow(lambda batches, grams=grams: gram_counts(batches, grams), "gram long, n long")
            part.choose({r["gram"]: r["n"] for r in counts.groupBy("gram").agg(F.sum("n").alias("n")).collect()})
        own = rows.mapInArrow(lambda batches, part=part: search(batches, part, min_similarity),
                              "doc_id long, item_id long, near_word long, similarity double")
        found = own if found is None else found.union(own)
    return (found
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id").agg(F.max_by("near_word", F.struct("similarity", -F.col("near_word"))).alias("near_word"),
                                              F.max("similarity").alias("similarity")))
