"""Near-duplicate documents: n-gram Jaccard join with Bayesian pruning.

Documents are sets of word shingles. Those that share a band of MinHash values
are candidates. Their values are compared a few at a time, and a pair is dropped
as soon as its posterior probability of reaching the threshold is too small. The
remaining pairs are verified on the full sets. Pairs are counted inside tasks and
never written out, so a group of thousands of copies costs rows in proportion to
its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.components import components
from cuvee.llm.hashing import BY_PUNCTUATION, mixed, shingles, word_hashes
from cuvee.llm.tables import stored

SHINGLE = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of the bands with a probability under 0.0001.
BANDS, BAND_ROWS = 25, 5
HASHES = BANDS * BAND_ROWS
# Values compared before each look at the posterior, and the probability at which a pair is dropped.
LOOK = 25
TOLERANCE = 1e-5
# Members of a group compared in one go, and the bytes of their shingle sets. A larger group is split into blocks,
# and each pair of blocks is a unit.
BLOCK, BLOCK_BYTES = 1000, 16 << 20


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """How many of the first n values must agree for a pair to stay, for each look at n values.

    With a uniform prior, the similarity after m of n agreements has the
    distribution Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return [(n, next(m for m in range(n + 1) if tail(m, n) >= tolerance)) for n in range(LOOK, HASHES + 1, LOOK)]


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    return np.unique(shingles(word_hashes((text or "").lower(), BY_PUNCTUATION)[0], SHINGLE))


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, as bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [shingle_set(t).tobytes() for t in part[1].to_pylist()]
            yield pa.RecordBatch.from_arrays([part[0], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash values, band keys and a digest of the shingle set of each text that has words."""
    seeds = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            ids, digests, values, bands = [], [], [], []
            for doc, text in zip(batch[0][at:at + 500].to_pylist(), batch[1][at:at + 500].to_pylist()):
                own = shingle_set(text)
                if not len(own):
                    continue
                least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
                for part in np.array_split(own, len(own) // 2000 + 1):
                    np.minimum(least, (((part ^ (part >> np.uint64(29))) * (seeds | np.uint64(1))) >> np.uint64(32))
                               .astype(np.uint32).min(axis=1), out=least)
                rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    key = mixed(key * np.uint64(31) + rows[:, i])
                ids.append(doc)
                digests.append(hashlib.md5(own.tobytes()).digest())
                values.append(least.tobytes())
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(values, pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "digest", "minhash", "bands"])


def similar(batches: Iterator[pa.RecordBatch], verify: bool) -> Iterator[pa.RecordBatch]:
    """The links among rows of equal ``unit``, which lie side by side.

    Returns one row per member with a link: its id, the copies it links to, and the
    smallest member reached through the links of its unit. Rows of a unit of two
    blocks are compared across the blocks only.
    """
    looks = least_matches(THRESHOLD, TOLERANCE)
    for table in whole_units(batches):
        unit, block, across = (table[c].to_numpy() for c in ("unit", "block", "across"))
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        values = np.frombuffer(b"".join(table["minhash"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()] if verify else None
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for lag in range(1, len(ids)):
            a = np.flatnonzero(unit[lag:] == unit[:-lag])
            if not len(a):
                break
            a = a[~across[a] | (block[a] != block[a + lag])]
            agree, seen = np.zeros(len(a), dtype=np.int64), 0
            for n, least in looks:
                agree = agree + (values[a, seen:n] == values[a + lag, seen:n]).sum(axis=1)
                a, agree, seen = a[agree >= least], agree[agree >= least], n
            for i in a.tolist():
                j = i + lag
                if verify:
                    both = np.concatenate([sets[i], sets[j]])
                    both.sort(kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    if shared < THRESHOLD * (len(both) - shared):
                        continue
                    links[i] += copies[j]
                    links[j] += copies[i]
                x, y = top(i), top(j)
                if x != y:
                    x, y = (x, y) if ids[x] <= ids[y] else (y, x)
                    root[y] = x
        tops = np.array([top(i) for i in range(len(ids))], dtype=np.int64)
        linked = (links > 0) | (tops != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[tops[linked]])],
                                         ["doc_id", "links", "root"])


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join record batches into tables that never cut a unit in two, each little larger than a unit may be."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(at, BLOCK // 4 or 1) for b in batches for at in range(0, b.num_rows, BLOCK // 4 or 1)):
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2 * BLOCK or sum(b.nbytes for b in held) >= 2 * BLOCK_BYTES:
            table = pa.Table.from_batches(held)
            unit = table["unit"].to_numpy()
            cut = int(np.argmax(unit == unit[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def compared(members: DataFrame, verify: bool) -> DataFrame:
    """Compare the members of each ``group``, in units of bounded size."""
    size = F.octet_length("shingles") if verify else F.lit(0)
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (members.join(sizes, "group").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", other)
             .withColumn("across", F.col("block") != F.col("other"))
             .withColumn("unit", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))))
    columns = ["unit", "block", "across", "doc_id", "copies", "minhash", *["shingles"] * verify]
    return (units.select(*columns).repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(lambda batches: similar(batches, verify), "doc_id long, links long, root long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every document, and its number of links.

    Two documents are linked when their sets of five-word shingles, in lower case
    and without punctuation, have a Jaccard similarity of at least 0.8. A class is
    everything that links connect; ``class_id`` is its smallest document id, and
    ``n_links`` counts the other documents that a document is linked to. A text
    under five words is one shingle; null texts and those without words have no
    links. Rows that repeat a document id count as copies of each other.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        signatures, "doc_id long, digest binary, minhash binary, bands array<long>"), "signatures")
    # Documents with the same set of shingles are compared once, as one.
    groups = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sets")
    copies = groups.select(F.col("first").alias("doc_id"), "copies")
    first = rows.join(copies, "doc_id").dropDuplicates(["doc_id"])

    banded = first.select("doc_id", F.explode("bands").alias("group"))
    shared = banded.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    members = stored(banded.join(shared, "group"), "band-members")
    values = stored(first.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                    .select("doc_id", "copies", "minhash"), "candidates")
    likely = compared(members.join(values, "doc_id"), verify=False)
    likely = stored(components(likely.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))), "likely")

    groups_of = likely.select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    sets = (docs.select("doc_id", "text").join(groups_of, "doc_id", "left_semi")
            .mapInArrow(shingle_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]))
    links = stored(compared(values.join(groups_of, "doc_id").join(sets, "doc_id"), verify=True), "links")
    classes = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    by_set = (groups.join(counts, groups["first"] == counts["doc_id"], "left").drop("doc_id")
              .join(classes, F.col("first") == F.col("node"), "left")
              .select("digest", F.coalesce("root", "first").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = rows.select("doc_id", "digest").join(by_set, "digest").select("doc_id", "class_id", "n_links")
    wordless = docs.select("doc_id").join(rows.select("doc_id"), "doc_id", "left_anti")
    return found.union(wordless.select("doc_id", "doc_id", F.lit(0).cast("long")))
