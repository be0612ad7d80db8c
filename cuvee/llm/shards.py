"""Shards of near equal bytes, through a fixed number of virtual slots.

Every document hashes to one of a few thousand slots, and a small map says which
shard each slot lies in. Balancing edits the map: it moves whole slots from the
heaviest shard to the lightest, so other slots stay where they are. Each edit is
a new version of the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import stored, whole_texts
from cuvee.session import scratch_path

SLOTS = 4096
# Balancing ends when the shards differ by this share of their mean, or no slot can narrow the gap.
TOLERANCE = 0.001
# Bytes that a row takes besides its text.
ROW_BYTES = 16


def slot_rows(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Each document with its size, the crc32 of its text, and its virtual slot.

    Equal texts share a slot. Only a group of copies with more bytes than a shard
    should hold is dealt out by document id; there are fewer such groups than shards.
    """
    rows = whole_texts(docs).select(
        "doc_id", (F.octet_length("text") + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group"))
    rows = stored(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > total / shards).select("group", F.lit(True).alias("large")))
    salt = F.when(F.col("large"), F.col("doc_id")).otherwise(0)
    return (rows.join(F.broadcast(large), "group", "left")
            .select("doc_id", "size", "text_crc32",
                    F.pmod(F.xxhash64("group", salt), F.lit(slots)).cast("int").alias("virtual_slot")))


def balanced(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """The map after moving slots from the heaviest to the lightest shard while that evens them out."""
    shard_of = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    for slot, shard in enumerate(shard_of):
        if sizes[slot]:
            held[shard].add(slot)
            total[shard] += sizes[slot]
    while True:
        heavy, light = total.index(max(total)), total.index(min(total))
        gap = total[heavy] - total[light]
        if gap * shards <= TOLERANCE * sum(sizes):
            return shard_of
        slot = min((s for s in held[heavy] if sizes[s] < gap), default=None,
                   key=lambda s: (abs(2 * sizes[s] - gap), s))
        if slot is None:
            return shard_of
        held[heavy].remove(slot)
        held[light].add(slot)
        total[heavy] -= sizes[slot]
        total[light] += sizes[slot]
        shard_of[slot] = light


def write_map(spark: SparkSession, path: str, shard_of: list[int], version: int) -> None:
    """Append one version of the slot-to-shard map to its table."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    (spark.range(len(shard_of), numPartitions=1)
     .select(F.lit(version).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
             F.get(listed, F.col("id").cast("int")).cast("int").alias("shard"))
     .write.mode("append").parquet(path))


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the map at ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest)


def shard(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Put every document into a shard from 0 to ``shards - 1``, with near equal bytes in each.

    ``map_path`` names the table of map versions: an existing map is edited, a new
    one starts with its slots dealt out in turn. ``slot`` is the document's place
    in its shard, without gaps from 0. Null texts are empty, repeated rows are
    separate documents, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(slot_rows(docs, shards, slots), "slots")
    sizes, counts = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        sizes[r["virtual_slot"]], counts[r["virtual_slot"]] = r["size"], r["rows"]
    if map_path is None:
        map_path = scratch_path(spark, "slot-map")
        write_map(spark, map_path, [s % shards for s in range(slots)], 1)
    old = sorted((r["virtual_slot"], r["shard"], r["version"]) for r in latest_map(spark, map_path).collect())
    shard_of = balanced([r[1] for r in old], sizes, shards)
    write_map(spark, map_path, shard_of, old[0][2] + 1)

    filled, before = [0] * shards, []
    for slot, number in enumerate(shard_of):
        before.append(filled[number])
        filled[number] += counts[slot]
    starts = F.split(F.lit(",".join(map(str, before))), ",")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place)
            .join(F.broadcast(latest_map(spark, map_path)), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.get(starts, F.col("virtual_slot")).cast("long") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
