"""Balance indivisible groups of documents over shards by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayesmill.llm.storage import stored

BUNDLES = 8192     # bundles that small groups are put in
HEAVY = 1024       # a group with more than this part of a shard is placed by itself
PIECE_ROWS = 2000  # documents that get their places in a shard together


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, with the sums of the shards close together.

    Every item starts as a partial partition of one full and otherwise empty parts.
    The two partitions of the largest spread are combined, the largest part of one
    with the smallest of the other, until one is left.
    """
    if not sizes:
        return []
    heap = [(-size, i, (size,) + (0,) * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joined: dict[int, tuple[int, int, list[int]]] = {}  # partition: its two sources, and the order of their parts
    while len(heap) > 1:
        (_, a, first), (_, b, second) = heapq.heappop(heap), heapq.heappop(heap)
        sums = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(shards), key=lambda k: -sums[k])
        least, name = sums[order[-1]], len(sizes) + len(joined)
        joined[name] = a, b, order
        heapq.heappush(heap, (least - sums[order[0]], name, tuple(sums[k] - least for k in order)))
    shard_of, open_parts = [0] * len(sizes), [(heap[0][1], list(range(shards)))]
    while open_parts:
        name, shard = open_parts.pop()  # shard[k]: where the k-th largest part goes
        if name < len(sizes):
            shard_of[name] = shard[0]
            continue
        a, b, order = joined[name]
        place = [0] * shards
        for rank, k in enumerate(order):
            place[k] = shard[rank]
        open_parts += [(a, place), (b, place[::-1])]
    return shard_of


def shard_documents(docs: DataFrame, shards: int = 8, keep: tuple[str | Column, ...] = ("*",)) -> DataFrame:
    """Columns row (a struct of what ``keep`` names of a document), size (UTF-8 bytes of text plus 1), shard and slot (gapless from 0 in a shard).

    Documents of equal text form a group that stays in one shard, and the shards' bytes
    come as close as the groups allow.  Groups above a fixed part of a shard are placed
    one by one, and there can only be ``shards * HEAVY`` of them.  Smaller groups go into
    a fixed number of bundles by the hash of their text.  So differencing gets a bounded
    number of items at any corpus size.  Null and empty texts are groups of size 1 a row;
    rows that repeat a doc_id get a slot each.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct(*keep).alias("row"), "doc_id", F.xxhash64("text").alias("group"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    groups = stored(sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "groups")
    total, rows = groups.agg(F.sum("bytes"), F.sum("rows")).first()
    heavy = groups.where(F.col("bytes") * (shards * HEAVY) > (total or 0)).select(F.col("group").alias("heavy"))
    large = F.broadcast(spark.createDataFrame(heavy.collect(), "heavy long"))

    def bundled(df: DataFrame) -> DataFrame:
        return (df.join(large, F.col("group") == F.col("heavy"), "left")
                .withColumn("item", F.coalesce("heavy", F.pmod("group", F.lit(BUNDLES)))))

    items = sorted(bundled(groups).groupBy("item").agg(F.sum("bytes").alias("bytes")).collect())
    places = zip((r.item for r in items), difference([r.bytes for r in items], shards))
    chosen = F.broadcast(spark.createDataFrame(list(places), "item long, shard int"))
    pieces = max(1, -(-(rows or 0) // (shards * PIECE_ROWS)))
    placed = (bundled(sized).join(chosen, "item")
              .withColumn("piece", F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(pieces))))
    earlier = Window.partitionBy("s").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(placed.groupBy(F.col("shard").alias("s"), F.col("piece").alias("p")).agg(F.count("*").alias("n"))
                    .select("s", "p", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "starts")
    within = Window.partitionBy("shard", "piece").orderBy("doc_id")
    return (placed.join(starts, (F.col("shard") == F.col("s")) & (F.col("piece") == F.col("p")))
            .select("row", "size", "shard", (F.col("start") + F.row_number().over(within) - 1).cast("long").alias("slot")))
