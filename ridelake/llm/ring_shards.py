"""Sharding on a consistent-hash ring with bounded loads.

Every shard has many places (virtual nodes) on a ring of hash cells, and takes
the documents between its places and the places before them. A shard takes no
more than its even share; what is left over goes on clockwise to the next place
whose shard has room. So shards are equally full, while a new shard moves
little besides what it takes in.

Documents of one stretch of the ring are interchangeable, so the placement is
decided on counts: one number for each stretch, whatever the size of the corpus.
"""

import json
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables

SHARDS = 8
PLACES_PER_SHARD = 64
RING_BITS = 16


def ring_stretches(shards: int, places: int = PLACES_PER_SHARD, ring_bits: int = RING_BITS) -> list[dict]:
    """Stretches of the ring in order: first and last cell, and the shard whose place ends them."""
    cells = 1 << ring_bits
    ends = {zlib.crc32(f"shard {s}, place {p}".encode()) % cells: s for s in reversed(range(shards)) for p in range(places)}
    out, first = [], 0
    for last in sorted(ends):
        out.append({"stretch": len(out), "first": first, "last": last, "shard": ends[last]})
        first = last + 1
    if first < cells:  # the ring closes: these cells belong to the first place
        out.append({"stretch": len(out), "first": first, "last": cells - 1, "shard": out[0]["shard"]})
    return out


def place_counts(counts: list[int], owners: list[int], shards: int) -> list[dict]:
    """Give every shard its even share of the counted rows.

    Returns pieces: rows ``low`` to ``high - 1`` of a stretch go to ``shard``,
    where they take the slots from ``slot`` on.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, pieces, left = [0] * shards, [], []

    def put(stretch: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - used[shard])
        if n:
            pieces.append({"stretch": stretch, "low": low, "high": low + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return low + n

    for k, n in enumerate(counts):
        low = put(k, 0, n, owners[k])
        if low < n:
            left.append((k, low, n))
    for k, low, high in left:
        step = k
        while low < high:
            step = (step + 1) % len(owners)
            low = put(k, low, high, owners[step])
    return pieces


def _table(like: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values known to the driver."""
    return like.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def assign_shards(docs: DataFrame, shards: int = SHARDS, places: int = PLACES_PER_SHARD, ring_bits: int = RING_BITS) -> DataFrame:
    """Per row: doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard and slot.

    Shards differ by at most one row, and slots run from 0 without a gap. The
    place on the ring depends on the doc_id alone, or on the text for rows
    without an id, so that many of these do not share one place. Null texts have size 1 and the checksum of no bytes. Equal rows are
    placed side by side in any order. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    hashed: Column = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    cell = F.shiftrightunsigned(hashed, 64 - ring_bits).cast("int")
    stretches = ring_stretches(shards, places, ring_bits)
    ring = _table(docs, stretches, "stretch:int,first:int,last:int").select("stretch", F.explode(F.sequence("first", "last")).alias("cell"))

    # At most 2 ** ring_bits rows: how many documents lie in each cell, and before it in its stretch.
    counts = docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).join(F.broadcast(ring), "cell")
    before = Window.partitionBy("stretch").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    cells = WorkTables(docs.sparkSession, "ring").keep(cells, "cells")
    filled = {row.stretch: row.n for row in cells.groupBy("stretch").agg(F.sum("n").alias("n")).collect()}
    pieces = place_counts([filled.get(x["stretch"], 0) for x in stretches], [x["shard"] for x in stretches], shards)
    pieces = _table(docs, pieces, "stretch:int,low:bigint,high:bigint,shard:int,slot:bigint")

    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), cell.alias("cell"), hashed.alias("hash"))
    in_cell = Window.partitionBy("cell").orderBy("hash", "doc_id", "text_crc32", "size")
    rows = rows.withColumn("number", F.row_number().over(in_cell) - 1).join(F.broadcast(cells.drop("n")), "cell")
    rows = rows.withColumn("number", F.col("number") + F.col("before"))
    placed = rows.join(F.broadcast(pieces), (rows["stretch"] == pieces["stretch"]) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("low")).alias("slot"))
