"""Shards by jump consistent hashing, in plain DataFrame functions.

A key's shard is found by jumping forward through the shard numbers: from shard b the next jump goes to
floor((b + 1) / u), where u in (0, 1] is the next random number seeded by the key. The last jump short of the shard count
is the answer. So a further shard takes keys only into itself, and no table of shards is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a key. Null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1  # 1 to 2**31
        after = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), after.cast("bigint").alias("next")))

    def run(first: int, last: int, state: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, jump) if first <= last else state

    # about ln(shards) jumps are needed; the rare key that is not done by then goes on to the longest possible way
    usual = min(shards, 8 + 4 * math.ceil(math.log(shards + 1)))
    state = run(1, usual, start)
    if usual < shards:
        state = F.when(state["next"] >= shards, state).otherwise(run(1, shards, start))
    return state["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, parts: int = 1024) -> DataFrame:
    """Shard and place within the shard of each document.

    Columns: doc_id, size (UTF-8 bytes of the text plus ``overhead``), text_crc32, shard, slot (from 0 without gaps in each
    shard), grown_shard (the shard if there were one more). Null texts have no bytes. A null or repeated doc_id is
    a key like any other: its rows share a shard, each with its own slot.

    Slots are numbered within ``parts`` pieces of each shard, cut by a hash of id and text, and then shifted by the sizes
    of the pieces before. So no task sees a whole shard, and a run that repeats after a failure gives the same slots.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), jump_shard(F.col("doc_id"), shards).alias("shard"),
                       jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = rows.groupBy("shard", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard")
