"""Cut a table into shards of near-equal size with sampled splitters.

Every record gets a 64-bit key: the hash of its text above a hash of its id.
Copies of one text lie side by side, yet a group of copies of any size can
still be cut. A size-weighted sample of the keys gives the range boundaries,
and a range that turns out overfull is cut again at its own quantiles. Within
a range, records are laid end to end in key order; with the totals of the
ranges before it, that gives each record its place in the whole table, and its
place says which shard it belongs to.

Records too large to be laid end to end without leaving shards uneven are few
by arithmetic (at most ``BIG_PARTS`` per shard). They are dealt to the emptiest
shards first, and the rest fill what room is left.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored
from pointcluster.sources.tables import load_table

#: A record of more than 1/BIG_PARTS of a shard is placed by itself.
BIG_PARTS = 32
#: Sampled draws per range; an overfull range is then rare.
DRAWS_PER_RANGE = 64


def _step(value: Column, edges: list[int], first: int = 0) -> Column:
    """How many of the ascending ``edges`` are at or below ``value``, as a balanced tree of comparisons."""
    if not edges:
        return F.lit(first)
    mid = len(edges) // 2
    return F.when(value < F.lit(edges[mid]), _step(value, edges[:mid], first)).otherwise(
        _step(value, edges[mid + 1:], first + mid + 1))


def _boundaries(small: DataFrame, total: int, ranges: int) -> list[int]:
    """Range boundaries from size-weighted draws, then cuts inside every range of over twice its due size."""
    step = max(1.0, total / (ranges * DRAWS_PER_RANGE))
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    drawn = small.withColumn("draws", F.floor(F.col("size") / step + chance)).filter("draws > 0")
    at = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = drawn.agg(F.percentile("key", at, F.col("draws"))).first()[0] or []
    edges = sorted({int(c) for c in cuts})
    due = total / ranges
    full = (small.groupBy(_step(F.col("key"), edges).alias("range"))
            .agg(F.sum("size").alias("bytes"),
                 F.percentile_approx("key", F.array(*[F.lit(i / 8) for i in range(1, 8)]), F.lit(1000)).alias("cuts"))
            .filter(F.col("bytes") > 2 * due).collect())
    return sorted(set(edges).union(c for row in full for c in row["cuts"]))


def shard_by_size(records: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 16, ranges_per_shard: int = 4) -> DataFrame:
    """One row per record: ``id_col``, size, text_crc32, shard and slot.

    A record's size is the UTF-8 length of its text (null: none) plus
    ``overhead``. Slots count from 0 within each shard without gaps. Repeated
    rows are placed one by one; null ids and null texts are placed like any
    other value; other columns are ignored; an empty table gives no rows.
    """
    octets = F.encode(F.col(text_col), "UTF-8")
    table = stored(records.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(octets, F.lit(b""))).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text_col), 24), 24)
        .bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_col), 40)).alias("key"),
    ), "shard-keys")
    total = table.agg(F.sum("size")).first()[0] or 0
    big_size = max(1, total // (shards * BIG_PARTS))

    big = table.filter(F.col("size") > big_size).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("size"), "key", "id")))
    load = [(0, s) for s in range(shards)]
    dealt = []
    for row in big.select("size").orderBy("place").collect():
        filled, shard = heapq.heappop(load)
        heapq.heappush(load, (filled + row["size"], shard))
        dealt.append(shard)
    filled = {shard: size for size, shard in load}

    small = table.filter(F.col("size") <= big_size)
    small_total = total - sum(filled.values())
    edges, at = [], 0
    for room in _rooms([filled[s] for s in range(shards)], small_total)[:-1]:
        at += room
        edges.append(at)
    ranged = small.withColumn(
        "range", _step(F.col("key"), _boundaries(small, max(small_total, 1), shards * ranges_per_shard)))
    in_order = Window.partitionBy("range").orderBy("key", "id")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    laid = ranged.withColumn("ends", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("row", F.row_number().over(in_order)).join(F.broadcast(starts), "range")
    middle = F.col("bytes_before") + F.col("ends") - F.floor(F.col("size") / 2)
    laid = stored(laid.select("id", "size", "text_crc32", _step(middle, edges).alias("shard"),
                              (F.col("rows_before") + F.col("row")).alias("row")), "shard-places")
    firsts = laid.groupBy("shard").agg(F.min("row").alias("first"))
    bigs_in = [dealt.count(s) for s in range(shards)]
    result = laid.join(F.broadcast(firsts), "shard").select(
        "id", "size", "text_crc32", "shard",
        (F.col("row") - F.col("first") + F.get(F.array(*map(F.lit, bigs_in)), F.col("shard"))).alias("slot"))
    if dealt:
        placed = big.withColumn("shard", F.get(F.array(*map(F.lit, dealt)), F.col("place") - 1))
        slot = F.row_number().over(Window.partitionBy("shard").orderBy("place")) - 1
        result = result.unionByName(placed.select("id", "size", "text_crc32", "shard", slot.alias("slot")))
    return result.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"))


def _rooms(filled: list[int], rest: int) -> list[int]:
    """How much of ``rest`` each shard takes so that all end level, or as level as what they hold allows."""
    level_of = sorted(filled)
    sums = [0]
    for size in level_of:
        sums.append(sums[-1] + size)
    levels = [level_of[i - 1] * i - sums[i] for i in range(1, len(level_of) + 1)]
    used = bisect_right(levels, rest)
    level = (rest + sums[used]) / used
    ends, at, taken = [], 0.0, 0
    for size in filled:
        at += max(0.0, level - size)
        ends.append(round(at) - taken)
        taken = round(at)
    return ends


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, shards near equal in bytes."""
    placed = shard_by_size(load_table(spark, base_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
