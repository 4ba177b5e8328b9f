"""Hashed and exact-vocabulary feature vectors, stored sparsely.

A feature row is (doc_id, fold, label, num_features, idx, value).  Several hash
sizes are one column, so a whole grid of sizes is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.config import clean_sizes
from bayesmill.functions.arrays import summed
from bayesmill.functions.text import term_hash, term_sign
from bayesmill.operators.text import gathered, spread

KEYS = ("doc_id", "fold", "label")


def hash_vectors(bags: DataFrame, sizes, signed: bool = True, keep=KEYS) -> DataFrame:
    """One row per document and size with ``buckets``, an array of (idx, value), zero buckets included.

    ``bags`` hold a document's terms in one row (see ``term_bags``), where they are hashed
    and summed up.  A document without terms has no rows.
    """
    weight = lambda t: t.n * term_sign(t.term) if signed else t.n
    terms = F.transform("terms", lambda t: F.struct(term_hash(t.term).alias("h"), weight(t).alias("w")))
    hashed = bags.select(*keep, terms.alias("_terms"))  # once for all sizes
    wanted = F.when(F.size("_terms") > 0, F.array(*[F.lit(s) for s in clean_sizes(sizes)]))
    grid = hashed.select(*keep, "_terms", F.explode_outer(wanted).alias("num_features"))
    buckets = summed(F.col("_terms"), lambda t: t.h % F.col("num_features"), lambda t: t.w)
    return grid.where("num_features is not null").select(*keep, "num_features", buckets.alias("buckets"))


def hash_cells(counts: DataFrame, sizes, signed: bool = True, keep=KEYS) -> DataFrame:
    """Bucket sums of every document at every size, zero buckets included.

    ``counts`` are term counts, or bags of terms, which needn't be gathered first.  Each
    document keeps at least one row per size, even when signs cancel, so a scorer that
    groups these cells sees every document.
    """
    bags = counts if "terms" in counts.columns else gathered(counts, keep)
    return spread(hash_vectors(bags, sizes, signed, keep), "buckets")


def nonzero(cells: DataFrame) -> DataFrame:
    """Sparse feature rows: only buckets with a non-zero value."""
    return cells.where(F.col("value") != 0)


def hash_features(counts: DataFrame, size: int, signed: bool = True) -> DataFrame:
    """Sparse hashed features at one size (signed or unsigned)."""
    return nonzero(hash_cells(counts, [size], signed))


def hash_feature_grid(counts: DataFrame, sizes, signed: bool = True) -> DataFrame:
    """Sparse hashed features of every document at every size."""
    return nonzero(hash_cells(counts, sizes, signed))


def lexicon_features(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Counts of vocabulary terms at their index; terms outside the vocabulary are ignored.

    ``num_features`` is the vocabulary size.  The vocabulary grows with the
    corpus, so the join strategy is left to adaptive execution.
    """
    size = vocab.agg(F.count(F.lit(1)).cast("int").alias("num_features"))
    return (counts.join(vocab, "term").crossJoin(F.broadcast(size))
            .select(*KEYS, "num_features", "idx", F.col("n").cast("long").alias("value")))
