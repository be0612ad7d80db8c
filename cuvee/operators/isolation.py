"""Isolation forest: rows that random cuts set apart quickly are unusual.

Every tree is grown in a task of its own from a small random sample of the rows. The
trees together have a fixed size bound, so they go to all tasks, which score
their rows in batches. Scores depend on a row's values alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 100
# Rows in the sample of one tree, on average. Smaller samples miss errors that few rows have.
SAMPLE = 4096
SEED = 42
NODES = "tree int, node int, feature int, cut double, child int, depth double"
# Rows scored together.
TOGETHER = 20_000


def usual_depth(n: np.ndarray | int) -> np.ndarray:
    """How many random cuts it takes on average to set one of ``n`` different rows apart."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def grow(values: np.ndarray, seed: int) -> list[tuple]:
    """Cut rows at random until each part is one row or has equal rows only: node, feature, cut, left child, depth.

    The right child follows the left one. A leaf has no feature; equal rows count as one.
    """
    chance = np.random.default_rng(seed)
    values = np.unique(values, axis=0)
    nodes: list[tuple] = [()]
    waiting = [(0, values, 0)]
    while waiting:
        at, rows, depth = waiting.pop()
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(low < high)
        if not len(varied):
            nodes[at] = (at, -1, 0.0, at, float(depth))
            continue
        feature = int(chance.choice(varied))
        # Halves keep the range of extreme values finite; the cut lies below the highest value.
        share = chance.random()
        cut = min(low[feature] * (1 - share) + high[feature] * share, np.nextafter(high[feature], -np.inf))
        cut = float(max(cut, low[feature]))
        nodes[at] = (at, feature, cut, len(nodes), float(depth))
        left = rows[:, feature] <= cut
        waiting += [(len(nodes), rows[left], depth + 1), (len(nodes) + 1, rows[~left], depth + 1)]
        nodes += [(), ()]
    return nodes


def fit(rows: DataFrame, features: list[str], trees: int = TREES, sample: int = SAMPLE) -> pd.DataFrame:
    """Grow trees from rows whose ``features`` are finite; the nodes have the columns of ``NODES``.

    Samples are drawn by a hash of the values, so the trees do not depend on how rows are stored.
    In a small table a row is in the samples of many trees, at most once in each.
    """
    n = rows.count()
    values = rows.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(features)])
    # In how many samples a row is on average; the fraction is settled by chance.
    share = min(trees, trees * sample / max(1, n))
    chance = F.pmod(F.xxhash64(F.lit(SEED), *values.columns), F.lit(1 << 30)) / float(1 << 30)
    times = (F.lit(int(share)) + (chance < share - int(share)).cast("int")).cast("int")
    order = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(
        F.xxhash64(t, *values.columns).alias("h"), t.alias("t"))))
    drawn = values.withColumn("times", times).where("times > 0").withColumn("tree", F.explode(F.slice(order, 1, F.col("times"))["t"]))

    names, columns = values.columns, [c.split()[0] for c in NODES.split(", ")]

    def one_tree(part: pd.DataFrame) -> pd.DataFrame:
        tree = int(part["tree"].iloc[0])
        nodes = grow(part[names].to_numpy(), SEED + tree)
        return pd.DataFrame([(tree, *node) for node in nodes], columns=columns)

    return drawn.drop("times").groupBy("tree").applyInPandas(one_tree, NODES).toPandas().sort_values(["tree", "node"])


def score(rows: DataFrame, features: list[str], nodes: pd.DataFrame, keep: list[str], sample: int = SAMPLE) -> DataFrame:
    """``keep`` and ``score`` of each row: between 0 and 1, larger for rows that fewer cuts set apart.

    Without any trees every row has a score of 0.5.
    """
    starts = np.flatnonzero(nodes["node"].to_numpy() == 0)
    first = np.repeat(starts, np.diff([*starts, len(nodes)]))
    feature, depth = nodes["feature"].to_numpy(np.int8), nodes["depth"].to_numpy(np.int16)
    cut, child = nodes["cut"].to_numpy(), (nodes["child"].to_numpy() + first).astype(np.int32)
    usual = float(max(1.0, usual_depth(sample)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(begin, TOGETHER)
                values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[len(keep):]], axis=1)
                cuts = np.zeros(len(values))
                for start in starts:
                    at, moving = np.full(len(values), start), np.arange(len(values))
                    while len(moving):
                        moving = moving[feature[at[moving]] >= 0]
                        own = at[moving]
                        at[moving] = child[own] + (values[moving, feature[own]] > cut[own])
                    cuts += depth[at]
                scores = 2.0 ** (-cuts / (len(starts) * usual)) if len(starts) else np.full(len(values), 0.5)
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, "score"])

    chosen = rows.select(*keep, *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(features)])
    schema = chosen.select(*keep).schema.add("score", "double")
    return chosen.mapInArrow(walk, schema)
