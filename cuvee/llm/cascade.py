"""Exact set membership in constants: a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the universe
that the first lets through by mistake, the third the listed keys that the second
lets through, and so on until no mistakes are left. For every key of the universe
the answer is then exact. The filters take a few bytes for each listed key, however
many other keys there are, and tasks get them as constants, so looking a key up needs
no join.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.session import stored

# How likely a filter after the first lets a wrong key through.
RATE = 0.5
# The relative error of the universe's estimated size, which only decides how large the first filter is.
ERROR = 0.05


@dataclass
class Level:
    """One filter: a session variable that holds its bits as 64-bit words."""

    name: str
    seed: int
    bits: int
    hashes: int

    def places(self, key: Column) -> tuple[Column, Column]:
        """Where the first bit of a key lies, and how far apart its bits are."""
        return tuple(F.pmod(F.xxhash64(key, F.lit(2 * self.seed + i)), F.lit(self.bits)) for i in (0, 1))

    def holds(self, key: Column) -> Column:
        """Whether all bits of a key are set."""
        first, step = self.places(key)

        def is_set(i: Column) -> Column:
            bit = F.pmod(first + i * step, F.lit(self.bits))
            return F.getbit(F.get(F.expr(self.name), F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

        return F.forall(F.sequence(F.lit(0), F.lit(self.hashes - 1)), is_set)


def level(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """A filter of ``count`` keys that lets through others at the given rate."""
    spark = keys.sparkSession
    words = max(1, ceil(count * log2(1 / rate) / log(2) / 64))
    made = Level(f"bloom_{uuid.uuid4().hex}", seed, 64 * words, max(1, round(log2(1 / rate))))
    first, step = made.places(F.col("key"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(made.hashes - 1)), lambda i: F.pmod(first + i * step, F.lit(made.bits)))
    set_bits = keys.select(F.explode(bits).alias("bit")).select(
        F.shiftright("bit", 6).alias("place"), F.expr("shiftleft(1L, CAST(bit % 64 AS INT))").alias("word"))
    # Every word is there, also one without a bit, so that its place in the array is its number.
    full = set_bits.union(spark.range(words).select("id", F.lit(0).cast("long"))).groupBy("place").agg(
        F.bit_or("word").alias("word"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"])
    full.agg(ordered.alias("words")).createOrReplaceTempView(made.name)
    spark.sql(f"DECLARE VARIABLE {made.name} ARRAY<BIGINT>")
    spark.sql(f"SET VAR {made.name} = (SELECT words FROM {made.name})")
    spark.catalog.dropTempView(made.name)
    return made


@dataclass
class Cascade:
    """Filters that say together whether a key of the universe is listed.

    Conditions must be used in a DataFrame before ``close`` frees the session
    variables; the DataFrame stays valid after that.
    """

    spark: SparkSession
    levels: list[Level] = field(default_factory=list)

    def holds(self, key: Column) -> Column:
        """Whether a key is listed; exact for the keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 0 and bool(self.levels))
        for n in range(len(self.levels), 0, -1):
            inner = self.levels[n - 1].holds(key)
            answer = inner if n == len(self.levels) else inner & ~answer
        return answer

    def close(self) -> None:
        for made in self.levels:
            self.spark.sql(f"DROP TEMPORARY VARIABLE {made.name}")


def cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters for the strings ``key`` in ``listed``, exact for all in ``universe``.

    Both may repeat keys and share some; null keys count as absent. Only keys that
    the first filter lets through, about as many as are listed, are ever shuffled.
    """
    made = Cascade(listed.sparkSession)
    inside = stored(listed.select("key").where("key IS NOT NULL").distinct(), "listed-keys")
    count = inside.count()
    if not count:
        return made
    others = universe.agg(F.approx_count_distinct("key", ERROR)).first()[0]
    made.levels.append(level(inside, count, min(RATE, sqrt(RATE) * count / max(1, others)), 1))
    passed = universe.select("key").where(made.levels[0].holds(F.col("key"))).distinct()
    outside = stored(passed.withColumn("listed", F.lit(0)).union(inside.withColumn("listed", F.lit(1)))
                     .groupBy("key").agg(F.max("listed").alias("listed")).where("listed = 0").select("key"), "passed-keys")
    while count := outside.count():
        made.levels.append(level(outside, count, RATE, len(made.levels) + 1))
        inside, outside = outside, stored(inside.where(made.levels[-1].holds(F.col("key"))), "passed-keys")
    return made
