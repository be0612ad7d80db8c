"""Hard negatives for training embeddings, found by their inner product in cover trees.

A hard negative of an anchor and one of its positives has another label but nearly the
positive's score. Candidates get one more coordinate that gives them all the same norm,
so that a smaller distance to an anchor is a larger inner product. Cover trees split
the candidates level by level into ever smaller balls. The distance to a ball's centre
and its covering radius bound all scores in it: a search skips balls outside its window
of scores, takes the most promising ones first, and compares their vectors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.searches import search_units
from cuvee.session import stored

# Vectors are compared as whole numbers of this part of one, so that scores are exact.
SCALE = 256
# A negative's score is at least this percentage of the positive's, and at most the same.
LEAST_PERCENT = 80
POSITIVES = NEGATIVES = 5
# Candidates in one tree.
UNIT_ROWS = 8192
# Vectors in a ball that is not split further, and vectors compared at once.
LEAF, STEP = 32, 1024
# Possible centres looked at together, and anchors searched for together.
SOME, QUERIES = 64, 200


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row for each vector, with zeros after the end of shorter ones."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if width is None or width == out.shape[1]:
        return out
    return np.pad(out[:, :width], ((0, 0), (0, max(0, width - out.shape[1]))))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def net(points: np.ndarray, centre: int, items: np.ndarray, radius: float) -> Iterator[tuple[int, np.ndarray]]:
    """Centres that are further than ``radius`` apart, the given one first, and the items that each covers."""
    left = np.concatenate([[centre], items[items != centre]])
    while len(left):
        some = left[:SOME]
        gaps = distances(points[some], points[some])
        chosen = [0]
        for i in range(1, len(some)):
            if gaps[i, chosen].min() > radius:
                chosen.append(i)
        gaps = distances(points[left], points[some[chosen]])
        nearest = gaps.argmin(axis=1)
        covered = gaps[np.arange(len(left)), nearest] <= radius
        nearest[chosen], covered[chosen] = np.arange(len(chosen)), True
        for place, i in enumerate(chosen):
            yield int(some[i]), left[covered & (nearest == place)]
        left = left[~covered]


@dataclass
class Level:
    """The balls of one level: their centres, covering radii and parents, and the items of those not split further."""

    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray
    items: list[np.ndarray | None]


class CoverTree:
    """Cover tree over vectors with ids and labels."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        norms = (vectors * vectors).sum(axis=1)
        self.top = norms.max(initial=0)
        points = np.column_stack([vectors, np.sqrt(self.top - norms)])
        self.levels: list[Level] = []
        balls = [(0, 0, np.arange(len(points)))] if len(points) else []
        while balls:
            radii, items, inside = [], [], []
            for place, (_, centre, own) in enumerate(balls):
                radii.append(distances(points[own], points[[centre]]).max())
                split = len(own) > LEAF and radii[-1] ** 2 > 1e-9 * self.top
                items.append(None if split else own)
                if split:
                    inside.extend((place, c, part) for c, part in net(points, centre, own, radii[-1] / 2))
            self.levels.append(Level(np.array([b[1] for b in balls]), np.array(radii), np.array([b[0] for b in balls]), items))
            balls = inside

    def leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The balls to look into, and for each query the largest score possible in them, or minus infinity."""
        size = (queries * queries).sum(axis=1)[:, None] + self.top
        slack = 1e-9 * size + 1e-6
        reached, bounds, items = np.ones((len(queries), 1), dtype=bool), [], []
        for level in self.levels:
            gaps = np.sqrt(np.maximum(0, size - 2 * queries @ self.vectors[level.centres].T))
            most = (size - np.maximum(0, gaps - level.radii) ** 2) / 2 + slack
            least = (size - (gaps + level.radii) ** 2) / 2 - slack
            reached = reached[:, level.parents] & (most >= low[:, None]) & (least <= high[:, None])
            ends = [i for i, own in enumerate(level.items) if own is not None]
            bounds.append(np.where(reached[:, ends], most[:, ends], -np.inf))
            items.extend(level.items[i] for i in ends)
        return np.concatenate(bounds, axis=1), items

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the ``first`` best items with a score from ``low`` to ``high``.

        They have the query's own label, or with ``same`` off another one; the query
        itself is none of them. Returns the places of queries and items, and scores.
        """
        bounds, items = self.leaves(queries, low, high)
        order = np.argsort(-bounds.max(axis=0, initial=-np.inf), kind="stable")
        order = order[bounds[:, order].max(axis=0, initial=-np.inf) > -np.inf]
        best = np.full((len(queries), first), -np.inf)
        found = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
        sizes = np.cumsum([len(items[i]) for i in order])
        for some in np.split(order, np.flatnonzero(np.diff(sizes // STEP)) + 1) if len(order) else ():
            # Queries that have enough better items already don't look into these balls.
            rows = np.flatnonzero((bounds[:, some].max(axis=1) >= best.min(axis=1)) & (bounds[:, some].max(axis=1) > -np.inf))
            own = np.concatenate([items[i] for i in some])
            scores = queries[rows] @ self.vectors[own].T
            fits = (self.labels[own] == labels[rows, None]) == same
            fits &= (self.ids[own] != ids[rows, None]) & (scores >= np.maximum(low[rows], best[rows].min(axis=1))[:, None])
            fits &= scores <= high[rows, None]
            q, i = np.nonzero(fits)
            found.append((rows[q], own[i], scores[q, i]))
            best[rows] = np.partition(np.concatenate([best[rows], np.where(fits, scores, -np.inf)], axis=1), -first, axis=1)[:, -first:]
        q, i, scores = map(np.concatenate, zip(*found))
        order = np.lexsort((self.ids[i], -scores, q))
        q, i, scores = q[order], i[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        return q[rank < first], i[rank < first], scores[rank < first]


def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Some queries at a time: their places in the batch, positives with scores, and lowest and highest scores."""
    for at in range(0, batch.num_rows, QUERIES):
        part = batch.slice(at, QUERIES)
        positives, scores = part["positives"], part["scores"]
        if positives.null_count:
            none = np.zeros(part.num_rows, dtype=np.int64)
            yield at + np.arange(part.num_rows), none, none, none - np.inf, none + np.inf
        else:
            score = scores.flatten().to_numpy()
            place = np.repeat(np.arange(part.num_rows), np.diff(positives.offsets.to_numpy()))
            yield at + place, positives.flatten().to_numpy(), score, -(-LEAST_PERCENT * score // 100), score


def searched(units: Iterator[tuple[pa.Table, pa.RecordBatch]], same: bool, first: int) -> Iterator[pa.RecordBatch]:
    """The best items of each unit for its queries."""
    index = None
    for table, batch in units:
        if table is not index:
            index = table
            vectors = table["vector"].combine_chunks()
            tree = CoverTree(matrix(vectors if isinstance(vectors, pa.Array) else vectors.chunk(0)) if len(table) else np.zeros((0, 0)),
                             table["vec_id"].to_numpy(), table["label"].to_numpy())
        if not tree.levels:
            continue
        queries, ids, labels = matrix(batch["vector"], tree.vectors.shape[1]), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        for place, positive, score, low, high in windows(batch):
            q, i, scores = tree.search(queries[place], ids[place], labels[place], low, high, same, first)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                ids[place][q], positive[q], score[q], tree.ids[i], scores.astype(np.int64))],
                ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def scaled(vectors: DataFrame) -> DataFrame:
    """The rows that can be compared, with their components as whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for every row of ``vectors`` that meets the SQL condition ``anchors``.

    ``vectors`` has vec_id, label and embedding. An anchor's positives are the rows of
    its own label with the best scores. Each of them gets the best rows of other labels
    that score between 80% of the positive's score and that score. Ties go to the
    smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Scores are inner products of the vectors, each
    component in whole 256ths, and exact up to 2**53.

    Rows with a null, or with a component that is null or not finite, take no part. Of
    rows that repeat an id, the one with the smallest label and vector does. A vector
    shorter than others counts as ending in zeros. Anchors without positives, and
    positives without rows in their window, give no rows.
    """
    rows = stored(scaled(vectors), "vectors")
    units = max(1, -(-rows.count() // UNIT_ROWS))
    no = F.lit(None).cast("array<long>")
    index = rows.select((F.pmod(F.xxhash64("vec_id"), F.lit(units))).alias("unit"), F.lit(False).alias("query"),
                        "vec_id", "label", "vector", no.alias("positives"), no.alias("scores"))

    def found(queries: DataFrame, same: bool, first: int) -> DataFrame:
        asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(units - 1).cast("long"))).alias("unit"),
                               F.lit(True).alias("query"), "vec_id", "label", "vector", "positives", "scores")
        best = search_units(index.union(asked), units, lambda pairs: searched(pairs, same, first),
                            "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return best.withColumn("rank", rank).where(F.col("rank") <= first)

    own = rows.where(anchors)
    near = found(own.withColumns({"positives": no, "scores": no}), True, positives).where("score >= 0")
    near = near.groupBy("anchor_id").agg(F.collect_list("vec_id").alias("positives"), F.collect_list("score").alias("scores"))
    asked = stored(own.join(near, own["vec_id"] == near["anchor_id"]), "positives")
    return found(asked, False, negatives).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                                 "positive_score", F.col("score").alias("negative_score"))
