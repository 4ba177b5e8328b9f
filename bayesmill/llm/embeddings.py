"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Every vector is projected onto random lines.  Near vectors lie close together on most
lines, others on few, so a pair's count of lines on which one lies in a window around
the other tells them apart.  A window in the middle of a line holds a fixed share of
all vectors, however many there are.  Each line's projections are therefore only read
from their two ends, where vectors are sparse: a vector is dealt to the pairs of line
ends at which it lies furthest out.  Inside such a list the projections on each line are
sorted, and every vector's window is a range of places in that order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from bayesmill.llm.components import connected_components
from bayesmill.llm.storage import stored

LINES = 128       # projections; a line has two ends
FURTHEST = 6      # ends that a vector is dealt by; pairs of them give its lists
COUNTED = 32      # lines on which collisions are counted
RECALL = 0.995    # share of pairs at the least similarity whose count passes
PART_ROWS = 1024  # rows of a list that are compared with as many others in one task
CHECKED = 1 << 16  # pairs whose cosine is taken together


@lru_cache(4)
def lines(dimension: int, seed: int = 5) -> np.ndarray:
    """Random unit vectors as columns, orthogonal in runs as long as the dimension allows."""
    rng = np.random.default_rng(seed)
    runs = [np.linalg.qr(rng.normal(size=(dimension, dimension)))[0] for _ in range(-(-LINES // dimension))]
    return np.concatenate(runs, axis=1)[:, :LINES]


def required_count(chance: float) -> int:
    """The most collisions that a share RECALL of pairs reaches, for a ``chance`` on each line."""
    reached, count = 1.0, 0
    while reached - (p := comb(COUNTED, count) * chance ** count * (1 - chance) ** (COUNTED - count)) >= RECALL:
        reached, count = reached - p, count + 1
    return count


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def collisions(queries: np.ndarray, others: np.ndarray, window: float) -> np.ndarray:
    """On how many lines each of ``others`` lies in the window around each query.  Both have a row for each line."""
    count = np.zeros((queries.shape[1], others.shape[1]), np.uint8)
    for centres, line in zip(queries, others):
        order = np.argsort(line)
        place = np.empty(len(line), np.uint16)
        place[order] = np.arange(len(line))
        start, end = (np.searchsorted(line[order], centres + edge, side) for edge, side in ((-window, "left"), (window, "right")))
        # Places before the start wrap around to large numbers, so one comparison tests both edges.
        count += place - start.astype(np.uint16)[:, None] < (end - start).astype(np.uint16)[:, None]
    return count


def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the ends where each vector lies furthest out, as a bit mask, and its lists."""
    for batch in batches:
        for _, rows in batch.groupby("dimension"):
            projected = unit(rows["embedding"]) @ lines(int(rows["dimension"].iloc[0]))
            far = np.argpartition(-np.abs(projected), FURTHEST, axis=1)[:, :FURTHEST]
            ends = np.sort(2 * far + (np.take_along_axis(projected, far, 1) > 0), axis=1)
            mask = np.zeros((len(rows), 2 * LINES), np.uint8)
            np.put_along_axis(mask, ends, 1, 1)
            lists = np.stack([ends[:, a] * 2 * LINES + ends[:, b] for a, b in combinations(range(FURTHEST), 2)], axis=1)
            yield rows.assign(ends=[m.tobytes() for m in np.packbits(mask, axis=1, bitorder="little")], lists=list(lists))


def linker(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the near pairs within one part of a list or between two parts."""
    distance = sqrt(2 - 2 * similarity)
    need = required_count(erf(1 / sqrt(2)))  # a window as wide as the spread of a pair at the least similarity

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        vectors, dimension = unit(rows["embedding"]), int(rows["dimension"].iloc[0])
        window = distance / sqrt(dimension)
        low, high, cell = int(rows["low"].iloc[0]), int(rows["high"].iloc[0]), int(rows["list"].iloc[0])
        part = rows["part"].to_numpy()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        projected = lines(dimension)[:, :COUNTED].T @ vectors.T
        near = collisions(projected[:, left], projected[:, right], window) >= need
        if low == high:
            near = np.triu(near, 1)
        # A pair that shares several lists counts in the first: no other common end may lie before this list's second.
        ends = np.unpackbits(np.stack([np.frombuffer(e, np.uint8) for e in rows["ends"]]), axis=1, bitorder="little")
        second = cell % (2 * LINES)
        ends[:, [cell // (2 * LINES), second]] = 0
        earlier = ends[:, :second].astype(np.float32)
        near &= earlier[left] @ earlier[right].T == 0
        a, b = (side[i] for side, i in zip((left, right), np.nonzero(near)))
        good = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + CHECKED]], vectors[b[i:i + CHECKED]]) >= similarity
                               for i in range(0, len(a), CHECKED)] or [np.zeros(0, bool)])
        a, b = a[good], b[good]
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        first = np.arange(len(rows))
        while (first[a] != first[b]).any():
            np.minimum.at(first, a, first[b])
            np.minimum.at(first, b, first[a])
        return pd.DataFrame({"node": node, "links": links.astype(np.int64), "first": node[first]})[links > 0]

    return link


def near_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Columns vec_id, n_links, component_id and kept, a row for each vector.

    Links join vectors with a cosine of at least ``similarity``, taken in double
    precision.  No link is below it; a pair at exactly that value is found with a
    probability of about 0.97, and nearer pairs more surely.  Equal vectors are compared
    once and counted as often as they occur.  Vectors that are null, empty, zero or hold
    null or non-finite numbers, and vectors of different lengths, have no links.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.exists("embedding", lambda x: x != 0) & ~bad, F.lit(False))
    keyed = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")).withColumn(
        "key", F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g"))))
    nodes = (keyed.where("key is not null").groupBy("key")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
             .withColumn("dimension", F.size("embedding")))
    shape = StructType(nodes.schema.fields[1:] + [StructField("ends", BinaryType()), StructField("lists", ArrayType(LongType()))])
    dealt = stored(nodes.drop("key").mapInPandas(deal, shape), "dealt")
    lists = dealt.select(F.explode("lists").alias("list")).groupBy("list").count().where("count > 1")
    parts = F.broadcast(lists.select("list", F.ceil(F.col("count") / PART_ROWS).alias("parts")))  # one row a pair of line ends
    compared = (dealt.select("node", "copies", "embedding", "dimension", "ends", F.explode("lists").alias("list"))
                .join(parts, "list")
                .withColumn("part", F.pmod(F.xxhash64("node", "list"), F.col("parts")))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    found = stored(compared.groupBy("dimension", "list", "low", "high").applyInPandas(
        linker(similarity), "node long, links long, first long"), "found")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    linked = (found.groupBy("node").agg(F.sum("links").alias("links"))
              .join(components, "node", "left"))
    groups = stored(nodes.select("key", "node", "copies").join(linked, "node", "left")
                    .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")), "groups")
    result = keyed.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
