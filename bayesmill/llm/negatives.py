"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Anchors are clustered by direction.  No member of a cluster lies further from the middle
than its radius, so an angle to the middle bounds the inner product with every member at
once.  Vectors are sorted by that bound, once for each cluster, and all members walk the
same list.  A member stops as soon as the bound of the next vectors proves that none of
them can enter its result.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayesmill.llm.storage import stored

SAMPLE_ROWS = 5000   # anchors that cluster middles are fitted on
MEMBERS = 512        # anchors of a cluster that walk a list together
LIST_ROWS = 1 << 15  # vectors of a list
STEP = 1024          # vectors that are looked at between two tests for the end
RANKS = 1 << 16      # more than the rows of a list, for keys of score and rank
NONE = -np.inf


def middles(sample: np.ndarray, clusters: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Unit vectors as the middles of clusters, by k-means on directions."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = unit[np.random.default_rng(seed).permutation(len(unit))[:clusters]]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def angles(vectors: np.ndarray, lengths: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Angles to ``middle``; vectors of length zero have any angle, so the best bound is harmless."""
    return np.arccos(np.clip(vectors @ middle / np.where(lengths > 0, lengths, 1), -1, 1))


def numbers_below(count: int) -> Column:
    return F.slice(F.sequence(F.lit(0).cast("long"), F.lit(count).cast("long")), 1, count)


def walk(members: np.ndarray, items: np.ndarray, fits: np.ndarray, limits: Callable, best: Callable) -> None:
    """Show the members the items by falling bound, until the bound certifies that no later one matters.

    ``best(rows, keys)`` gets, for the members still walking, a key for each of the next
    items: score * RANKS + rank, or NONE where ``fits`` rules the item out.  ``limits(rows)``
    are the scores that an item must reach to matter to these members.
    """
    lengths, sizes = np.linalg.norm(items, axis=1), np.linalg.norm(members, axis=1)
    total = members.sum(axis=0)
    middle = total / max(np.linalg.norm(total), 1e-300)
    radius = angles(members, sizes, middle).max()
    bound = lengths * np.cos(np.maximum(angles(items, lengths, middle) - radius, 0)) if total.any() else lengths
    order = np.argsort(-bound, kind="stable")
    ranks = np.arange(len(items))[::-1].astype(np.float64)  # of equal scores the first item has the largest key
    open_rows = np.arange(len(members))
    for start in range(0, len(order), STEP):
        # A little more than the bound, so that rounding never ends a walk too early.
        open_rows = open_rows[bound[order[start]] * sizes[open_rows] * (1 + 1e-9) + 1e-6 >= limits(open_rows)]
        if not len(open_rows):
            return
        part = order[start:start + STEP]
        scores = members[open_rows] @ items[part].T
        best(open_rows, np.where(fits[np.ix_(open_rows, part)], scores * RANKS + ranks[part], NONE))


def top(keys: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest keys of each row, largest first."""
    return -np.sort(np.partition(-keys, count - 1, axis=-1)[..., :count], axis=-1)


def positives_in(count: int) -> Callable:
    """A function that finds each member's best rows of its own label in a list."""

    def find(members: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if members.empty or items.empty:
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")
        items = items.sort_values("vec_id", ignore_index=True)
        ids, labels, anchors = items["vec_id"].to_numpy(), items["label"].to_numpy(), members["vec_id"].to_numpy()
        fits = (members["label"].to_numpy()[:, None] == labels) & (anchors[:, None] != ids)
        found = np.full((len(members), count), NONE)

        def best(rows: np.ndarray, keys: np.ndarray) -> None:
            found[rows] = top(np.concatenate([found[rows], keys], axis=1), count)

        walk(matrix(members["vector"]), matrix(items["vector"]), fits, lambda rows: np.floor(found[rows, -1] / RANKS), best)
        row, _ = where = np.nonzero(found > NONE)
        score = np.floor(found[where] / RANKS)
        rank = (found[where] - score * RANKS).astype(int)
        return pd.DataFrame({"anchor_id": anchors[row], "positive_id": ids[len(ids) - 1 - rank], "positive_score": score.astype("int64")})

    return find


def negatives_in(count: int, least: int) -> Callable:
    """A function that finds, for each positive of each member, the best rows of other labels in a list that score no higher."""

    def find(members: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if members.empty or items.empty:
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "negative_id": [], "positive_score": [], "negative_score": []}, dtype="int64")
        items = items.sort_values("vec_id", ignore_index=True)
        ids, anchors = items["vec_id"].to_numpy(), members["vec_id"].to_numpy()
        fits = members["label"].to_numpy()[:, None] != items["label"].to_numpy()
        sizes = members["positives"].map(len).to_numpy()
        highest = np.full((len(members), sizes.max()), NONE)
        highest[np.arange(sizes.max()) < sizes[:, None]] = [p["positive_score"] for ps in members["positives"] for p in ps]
        # Below zero the least score exceeds the highest, so nothing fits.
        lowest = np.where(highest >= 0, np.ceil(highest * least / 100), np.inf)
        found = np.full((*highest.shape, count), NONE)

        def best(rows: np.ndarray, keys: np.ndarray) -> None:
            score = np.floor(keys / RANKS)
            for k in range(highest.shape[1]):
                near = (score <= highest[rows, k, None]) & (score >= lowest[rows, k, None])
                found[rows, k] = top(np.concatenate([found[rows, k], np.where(near, keys, NONE)], axis=1), count)

        walk(matrix(members["vector"]), matrix(items["vector"]), fits,
             lambda rows: np.maximum(np.floor(found[rows, :, -1] / RANKS), lowest[rows]).min(axis=1), best)
        row, k, _ = where = np.nonzero(found > NONE)
        score = np.floor(found[where] / RANKS)
        rank = (found[where] - score * RANKS).astype(int)
        positive = [members["positives"].iloc[r][j]["positive_id"] for r, j in zip(row, k)]
        return pd.DataFrame({"anchor_id": anchors[row], "positive_id": np.array(positive, "int64"), "negative_id": ids[len(ids) - 1 - rank],
                             "positive_score": highest[row, k].astype("int64"), "negative_score": score.astype("int64")})

    return find


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` have vec_id, embedding and label.  Components are multiplied by ``scale`` and
    rounded down, so that scores (inner products) are whole numbers and equal on every
    machine; they are exact below 2 ** 36.  An anchor's positives are its best ``positives``
    other rows of the same label.  For each of them come the best ``negatives`` rows of
    other labels that score no more than the positive, and at least ``least`` percent of it.
    Of equal scores the smaller vec_id comes first.

    Rows without a vec_id, label or vector, or with components that are null or not finite,
    take no part; nor do vectors of another length than most.  A positive without such
    negatives has no rows.  vec_ids should be unique: rows that repeat one are candidates
    of their own, but never a positive of their copy.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
    rows = stored(usable.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                                is_anchor.alias("is_anchor")), "vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common.size if common else 0))
    anchors = rows.where("is_anchor").drop("is_anchor")
    total, count = rows.count(), anchors.count()
    lists, clusters = max(1, ceil(total / LIST_ROWS)), max(1, ceil(count / MEMBERS))
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    centres = middles(matrix(sample), clusters) if count else np.zeros((1, 1))

    @F.pandas_udf("int")
    def nearest(found: pd.Series) -> pd.Series:
        return pd.Series((matrix(found) @ centres.T).argmax(axis=1)) if len(found) else pd.Series([], dtype="int32")

    placed = stored(anchors.withColumn("cluster", nearest("vector")), "anchors")
    # A row for each cluster.  Groups of walkers are numbered; a large cluster is dealt into several.
    parts, groups = [], 0
    for cluster, size in sorted(map(tuple, placed.groupBy("cluster").count().collect())):
        parts.append((cluster, groups, ceil(size / MEMBERS)))
        groups += parts[-1][2]
    numbers = F.broadcast(rows.sparkSession.createDataFrame(parts, "cluster int, first long, parts long"))
    placed = placed.join(numbers, "cluster").select("vec_id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("group"))
    dealt = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64(F.lit("list"), "vec_id"), F.lit(lists)).cast("long").alias("list"))
    candidates = dealt.withColumn("group", F.explode(numbers_below(groups)))

    def meet(members: DataFrame, find: Callable, schema: str) -> DataFrame:
        everywhere = members.withColumn("list", F.explode(numbers_below(lists)))
        return everywhere.groupBy("group", "list").cogroup(candidates.groupBy("group", "list")).applyInPandas(find, schema)

    near = meet(placed, positives_in(positives), "anchor_id long, positive_id long, positive_score long")
    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    own = (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= positives).groupBy("anchor_id")
           .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    walkers = stored(placed.join(own, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = meet(walkers, negatives_in(negatives, least),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
