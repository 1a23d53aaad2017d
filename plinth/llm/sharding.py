"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

A document hashes to a tick of the ring and belongs to the shard of the next virtual node
clockwise. No shard takes more than its bound; what overflows continues clockwise to the
next shard with room. With the tightest bound, shard sizes differ by one row at most,
and still most documents stay where they are when a shard is added.

The ring has a fixed number of ticks. Overflow is settled on the counts of rows per tick,
so no document passes through the driver; a document then finds its shard by its rank
inside its tick.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TICKS = 1 << 14
VIRTUAL_NODES = 128


def ring(shards: int) -> list[int]:
    """The shard that owns each tick: that of the next virtual node clockwise."""
    nodes = {}
    for shard in reversed(range(shards)):  # on a shared tick the smallest shard wins
        for v in range(VIRTUAL_NODES):
            nodes[zlib.crc32(f"{shard}/{v}".encode()) % TICKS] = shard
    owner, out = nodes[min(nodes)], [0] * TICKS
    for tick in reversed(range(TICKS)):
        owner = out[tick] = nodes.get(tick, owner)
    return out


def settle(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (tick, first rank, end rank, shard, first slot) that place every document.

    Every shard first takes rows of its own ticks up to its bound; the rest continue
    clockwise from their tick, in ring order.
    """
    owners, total = ring(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, overflow = [0] * shards, [], []

    def take(tick: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            out.append((tick, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for tick in sorted(counts):
        left = take(tick, 0, counts[tick], owners[tick])
        if left < counts[tick]:
            overflow.append((tick, left))
    for tick, left in overflow:
        at = tick
        while left < counts[tick]:
            at = (at + 1) % TICKS
            left = take(tick, left, counts[tick], owners[at])
    return out


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot), one per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has no bytes. ``slot`` numbers
    a shard's rows from 0 without gaps. Rows with one id share a tick and are ordered by
    their text; a null id is one more id. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col), F.lit(TICKS)).cast("int").alias("tick"))
    counts = {r.tick: r["count"] for r in rows.groupBy("tick").count().collect()}
    table = docs.sparkSession.createDataFrame(
        settle(counts, shards),
        "on_tick int, first_rank long, end_rank long, shard int, first_slot long")
    rank = F.row_number().over(Window.partitionBy("tick").orderBy("doc_id", "text_crc32", "size"))
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return rows.withColumn("rank", (rank - 1).cast("long")).join(
        F.broadcast(table), (F.col("tick") == F.col("on_tick")) & inside).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))
