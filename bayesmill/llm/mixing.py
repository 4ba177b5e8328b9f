"""Mix sources to target weights by capped water-filling and seeded repetitions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bayesmill.llm.storage import stored
from bayesmill.operators.vocabulary import index_in_order
from bayesmill.session import ensure_checkpoint_dir

PIECE_ROWS = 2000  # documents that are put in order together


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Runs of characters other than ASCII white space in a UTF-8 text; null has none."""
    return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")


def source_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Columns source and weight: the sources by code point, null last, get the weights in turn."""
    ensure_checkpoint_dir(sources.sparkSession)
    named = index_in_order(sources.where("source is not null"), "source", "place")
    unnamed = sources.where("source is null").select("source").distinct().withColumn("place", F.lit(named.count()))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return named.union(unnamed).select(
        "source", F.get(values, F.pmod("place", F.lit(len(weights))).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the share of ``total`` by weight, at most ``max_epochs`` times source_size.

    Sources whose share lies above their cap are clamped to it, and the others share
    the rest by weight, until no share is too large.  Only sums reach the driver.  When
    every source is clamped, the targets add up to less than ``total``.
    """
    cap, level, clamped = F.col("source_size") * F.lit(float(max_epochs)), 0.0, -1
    while True:
        over = F.col("weight") * level > cap
        n, taken, free = sources.agg(F.count(F.when(over, 1)), F.sum(F.when(over, cap).otherwise(0.0)),
                                     F.sum(F.when(~over, F.col("weight")).otherwise(0.0))).first()
        if n == clamped or not free:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level) if free else cap)
        clamped, level = n, (total - taken) / free


def last_taken(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Columns name and cut: for each source, the place up to which documents are taken once more.

    The places are read in pieces of some PIECE_ROWS documents.  Sums of the pieces tell in
    which of them the source's rest is reached, and only that piece is put in order.
    """
    dealt = (sizes.join(plan, F.col("source").eqNullSafe(F.col("name"))).where("rest > 0")
             .withColumn("piece", F.floor(F.col("place") * F.ceil(F.col("docs") / PIECE_ROWS))))
    earlier = Window.partitionBy("name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    reached = (dealt.groupBy("name", "rest", "piece").agg(F.sum("size").alias("sum"))
               .withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
               .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("sum")))
               .select(F.col("name").alias("s"), F.col("piece").alias("p"), "before"))
    within = Window.partitionBy("name").orderBy("place")  # rows of equal place are taken together
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    inside = (dealt.groupBy("name", "rest", "piece", "place").agg(F.sum("size").alias("size"))
              .join(reached, F.col("name").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("p"))))
    taken = inside.withColumn("taken", middle <= F.col("rest"))
    # Without a document in the piece, all pieces before it are taken.
    return taken.groupBy("name").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.min("place") - 2.0 ** -41).alias("cut"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """Columns row (the document), size, source_size, target and copies for ``docs`` with doc_id and source.

    The sources' targets add up to ``share`` of all sizes.  A document is taken as often
    as its source's target holds the whole source, and once more when it comes early
    enough in a seeded order of the source's documents.  The words taken from a source
    thus miss its target by at most half a document.  A null source is a source; empty
    texts have size zero.  Rows that repeat a doc_id, or have none, count each; those of equal
    size are taken alike.

    Only sizes are put in order.  Documents stay where they are and are held against a
    cut for their source.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "size").bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size")).withColumn("place", place)
    sizes = stored(sized.select("source", "size", "place"), "sizes")
    sums = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), "sums")
    weighted = source_weights(sums, weights).withColumnRenamed("source", "name")
    sources = stored(sums.join(weighted, F.col("source").eqNullSafe(F.col("name"))).drop("source"), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(water_fill(sources, total, max_epochs).withColumn("whole", whole)
                  .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    cuts = last_taken(sizes, plan).withColumnRenamed("name", "cut_name")
    plan = stored(plan.join(cuts, F.col("name").eqNullSafe(F.col("cut_name")), "left")
                  .select("name", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut")), "plan")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("row", "size", "source_size", "target", (F.col("whole") + (F.col("place") <= F.col("cut")).cast("int")).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, word_count(F.col("text").cast("binary")), **settings).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
