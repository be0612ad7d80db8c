"""Groups of spelling variants: words that differ by one letter, found in k-d trees.

A word is a point whose coordinates count its letters. One edit moves it by a distance
of at most two: a letter more, a letter less, or one of each. Words of each length
have a k-d tree, and a range search visits only boxes within reach. Words that come
that close are compared letter by letter.

Counts are held as bits: one says that a letter occurs, another that it occurs twice.
The tree splits at such a bit, a box is the set of bits fixed on the way to it, and
distances are numbers of different bits. They are never larger than those of the full
counts, so no neighbour is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.searches import search_units
from cuvee.session import stored

MIN_LENGTH, MIN_COUNT = 5, 3
# A word's standard form is at least this many times as frequent.
TIMES = 2
# Letters of all words in one unit of the search; it holds fewer words if they are long.
UNIT_LETTERS = 300_000
# Words that the upper splits of the trees are chosen from. All words are indexed.
SAMPLE = 200_000
# Words in a leaf, which are compared with all queries that reach its box.
LEAF = 64
# Letters compared at once.
STEP = 4_000_000
LETTERS = 32
WORD = re.compile("[A-Za-zÀ-ÿ]+")
TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of the same length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), length)


def count_bits(codes: np.ndarray) -> np.ndarray:
    """Two bits for each group of letters: whether it occurs in a word, and whether it does so twice."""
    out = np.zeros(len(codes), dtype=np.uint64)
    for place in range(codes.shape[1]):
        one = np.uint64(1) << (codes[:, place] % LETTERS).astype(np.uint64)
        out |= (out & one) << np.uint64(LETTERS) | one
    return out


@dataclass
class Box:
    """A node of a k-d tree: ``known`` bits have the values in ``value``. A leaf has items, other nodes two parts."""

    known: int
    value: int
    items: np.ndarray | None = None
    parts: tuple[Box, Box] | None = None

    def search(self, queries: np.ndarray, some: np.ndarray, more: int, less: int) -> Iterator[tuple[Box, np.ndarray]]:
        """The leaves that hold points with at most ``more`` and ``less`` letters than some of the queries."""
        bits, known, value = queries[some], np.uint64(self.known), np.uint64(self.value)
        near = (np.bitwise_count(~bits & value) <= more) & (np.bitwise_count(bits & known & ~value) <= less)
        some = some[near]
        if len(some) and self.parts:
            for part in self.parts:
                yield from part.search(queries, some, more, less)
        elif len(some):
            yield self, some


def tree(points: np.ndarray, items: np.ndarray, leaf: float, known: int = 0, value: int = 0) -> Box:
    """A k-d tree of the given items; each split is the bit that comes closest to halving them."""
    if len(items) > leaf:
        bits = points[items]
        held = [int((bits >> np.uint64(i) & np.uint64(1)).sum()) for i in range(2 * LETTERS)]
        best = min(range(2 * LETTERS), key=lambda i: abs(2 * held[i] - len(items)))
        if 0 < held[best] < len(items):
            has, bit = (bits >> np.uint64(best) & np.uint64(1)).astype(bool), 1 << best
            return Box(known, value, parts=(tree(points, items[~has], leaf, known | bit, value),
                                            tree(points, items[has], leaf, known | bit, value | bit)))
    return Box(known, value, items)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced letter, or by one that ``b`` has more."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    same = lambda x, y: np.logical_and.accumulate(x == y, axis=1).sum(axis=1)
    return same(a, b[:, :length]) + same(a[:, ::-1], b[:, :0:-1]) >= length


def near_pairs(root: Box, points: np.ndarray, codes: np.ndarray, queries: np.ndarray, query_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a query and a point that are one edit apart; points are as long as the queries or a letter longer."""
    less = 1 - (codes.shape[1] - query_codes.shape[1])
    found = []
    for box, some in root.search(queries, np.arange(len(queries)), 1, less):
        step = max(1, STEP // (len(box.items) * codes.shape[1]))
        for at in range(0, len(some), step):
            own = queries[some[at:at + step], None]
            there = points[box.items][None]
            q, p = np.nonzero((np.bitwise_count(there & ~own) <= 1) & (np.bitwise_count(own & ~there) <= less))
            q, p = some[at:at + step][q], box.items[p]
            right = one_edit(query_codes[q], codes[p])
            found.append((q[right], p[right]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2


@dataclass
class Regions:
    """The upper part of the trees: the boxes of all words of one length, and how many units share each box."""

    root: Box
    first: list[int]
    units: list[int]

    def of(self, bits: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a word and a box in its reach."""
        words, boxes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for box, some in self.root.search(bits, np.arange(len(bits)), more, less):
            words.append(some)
            boxes.append(np.full(len(some), box.items))
        return np.concatenate(words), np.concatenate(boxes)


def numbered(box: Box, leaves: list[Box]) -> list[Box]:
    """Number the leaves of a tree; their items become the number."""
    if box.parts:
        for part in box.parts:
            numbered(part, leaves)
    else:
        box.items = np.int64(len(leaves))
        leaves.append(box)
    return leaves


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each word length, with the bits of their words."""
    lengths = batch["length"].to_numpy()
    for length in np.unique(lengths).tolist():
        part = batch.take(pa.array(np.flatnonzero(lengths == length)))
        yield length, part, count_bits(letters(part["word"].to_pylist(), length))


def with_column(batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    part = batch.take(pa.array(rows)).select(["word", "n"])
    return pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns.values())], ["word", "n", *columns])


def regions(words: DataFrame) -> dict[int, Regions]:
    """Boxes of a bounded number of words for every length."""
    counts = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    total = sum(counts.values())
    sample = words.select("word", "length").where(F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < SAMPLE)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part, found in by_length(batch):
                yield pa.RecordBatch.from_arrays([part["length"], pa.array(found.view(np.int64))], ["length", "bits"])

    found = sample.mapInArrow(bits, "length int, bits long").toPandas()
    own = {length: x.to_numpy().view(np.uint64) for length, x in found.groupby("length")["bits"]}
    out = {}
    for length, count in counts.items():
        points = own.get(length, np.zeros(0, dtype=np.uint64))
        root = tree(points, np.arange(len(points)), max(1, len(points) * (UNIT_LETTERS / length) / count))
        numbered(root, leaves := [])
        out[length] = Regions(root, [0] * len(leaves), [0] * len(leaves))
    return out


def home(batches: Iterator[pa.RecordBatch], trees: dict[int, Regions]) -> Iterator[pa.RecordBatch]:
    """Each word with the number of the box it lies in."""
    for batch in batches:
        for length, part, bits in by_length(batch):
            words, boxes = trees[length].of(bits, 0, 0)
            # Bits that a box fixes as missing can't be had by its words, so just one box is left.
            held = np.full(len(bits), -1)
            held[words] = boxes
            yield pa.RecordBatch.from_arrays([part["word"], part["n"], part["length"], pa.array(held)], ["word", "n", "length", "box"])


def visits(batches: Iterator[pa.RecordBatch], trees: dict[int, Regions]) -> Iterator[pa.RecordBatch]:
    """The units that each word must be searched for in: those with its own length, and with a letter more.

    Two boxes of the same length are compared once, in the later one. ``both`` says
    that a pair found there counts for both words, and not only for the query.
    """
    for batch in batches:
        for length, part, bits in by_length(batch):
            held = part["box"].to_numpy()
            for other, less in ((length, 1), (length + 1, 0)):
                if other not in trees:
                    continue
                words, boxes = trees[other].of(bits, 1, less)
                if other == length:
                    words, boxes = words[boxes >= held[words]], boxes[boxes >= held[words]]
                both = np.ones(len(words), dtype=bool) if other > length else boxes != held[words]
                times = np.array(trees[other].units)[boxes]
                first = np.array(trees[other].first)[boxes]
                place = np.repeat(np.arange(len(words)), times)
                unit = first[place] + np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times)
                yield with_column(part, words[place], unit=unit, query=np.ones(len(place), dtype=bool), both=both[place])


def neighbours(units: Iterator[tuple[pa.Table, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """How many near words each word has in a unit, and the most frequent one of them."""
    index = None
    for table, batch in units:
        if table is not index:
            index = table
            words, counts = table["word"].to_pylist(), table["n"].to_numpy()
            codes = letters(words, len(words[0])) if words else None
            points = count_bits(codes) if words else None
            root = tree(points, np.arange(len(points)), LEAF) if words else None
        if not words:
            continue
        own = batch["word"].to_pylist()
        for length in {len(w) for w in own}:
            some = [i for i, w in enumerate(own) if len(w) == length]
            queries = [own[i] for i in some]
            n, both = batch["n"].to_numpy()[some], batch["both"].to_numpy(zero_copy_only=False)[some]
            query_codes = letters(queries, length)
            q, p = near_pairs(root, points, codes, count_bits(query_codes), query_codes)
            yield best_of(q, queries, p, words, counts)
            yield best_of(p[both[q]], words, q[both[q]], queries, n)


def best_of(word: np.ndarray, words: list[str], near: np.ndarray, nears: list[str], counts: np.ndarray) -> pa.RecordBatch:
    """Of each word in the pairs, the number of near words and the one of them with the largest count."""
    order = np.array(sorted(range(len(nears)), key=lambda i: (-counts[i], nears[i])), dtype=np.int64)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    least = np.full(len(words), len(order), dtype=np.int64)
    np.minimum.at(least, word, rank[near])
    n = np.bincount(word, minlength=len(words))
    own = np.flatnonzero(n)
    best = order[least[own]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in own], pa.string()), pa.array(n[own]), pa.array(counts[best].astype(np.int64)),
         pa.array([nears[i] for i in best], pa.string())], ["word", "n_near", "best_n", "best"])


def roots(words: DataFrame) -> DataFrame:
    """The last word that the forms of each word lead to, for words that have a form."""
    links = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if not links.where("moved").limit(1).count():
            return links.select("word", "root")
        links = links.select("word", "root")


def variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words that differ by exactly one letter: inserted, deleted or replaced.

    ``words`` has the columns word and n, the number of occurrences; rows that repeat a
    word are added up, and null words are left out. Words of at least ``min_length``
    letters and ``min_count`` occurrences take part. Returns word, n, n_near (the
    number of near words), form (the most frequent near word, if it is at least twice
    as frequent; the smaller word on ties), form_n, and root, the last of the forms
    that follow from the word; a word without a form is its own root.
    """
    counted = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                     .where((F.col("n") >= min_count) & (F.char_length("word") >= min_length))
                     .withColumn("length", F.char_length("word")), "words")
    trees = regions(counted)
    placed = stored(counted.mapInArrow(lambda batches: home(batches, trees), "word string, n long, length int, box long"), "boxes")
    units = 0
    for r in placed.groupBy("length", "box").count().orderBy("length", "box").collect():
        own = trees[r["length"]]
        own.first[r["box"]], own.units[r["box"]] = units, -(-r["count"] * r["length"] // (2 * UNIT_LETTERS))
        units += own.units[r["box"]]

    def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part, _ in by_length(batch):
                box = part["box"].to_numpy()
                shares = np.array(trees[length].units)[box]
                unit = np.array(trees[length].first)[box] + np.arange(len(box)) % shares
                no = np.zeros(len(box), dtype=bool)
                yield with_column(part, np.arange(len(box)), unit=unit, query=no, both=no)

    schema = "word string, n long, unit long, query boolean, both boolean"
    rows = placed.mapInArrow(units_of, schema).union(placed.mapInArrow(lambda batches: visits(batches, trees), schema))
    near = search_units(rows, units, neighbours, "word string, n_near long, best_n long, best string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("best"))
    has_form = -F.col("best")["n"] >= TIMES * F.col("n")
    formed = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best")["best"]).alias("form"),
        F.when(has_form, -F.col("best")["n"]).alias("form_n")), "forms")
    return formed.join(roots(formed), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def lower(word: str) -> str:
    """The word with A to Z in lower case; other letters stay as they are."""
    return word.lower() if word.isascii() else word.translate(TO_LOWER)


def document_words(docs: DataFrame) -> DataFrame:
    """The words of all texts with their counts, added up within a task; the same word may have several rows.

    Words are runs of Latin letters up to U+00FF, with A to Z in lower case. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch[0]:
                counts.update(WORD.findall(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(map(lower, counts), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long")
