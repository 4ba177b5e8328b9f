"""Score the quality of documents with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.byte_network import ByteNetwork, train
from bayesmill.llm.storage import stored

SAMPLE_ROWS = 4000        # labelled documents that a network is trained on at most
SAMPLE_BYTES = 128 << 20  # of text that they may have together


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Train on a seeded sample of the labelled documents (labels: doc_id and quality, 0 or 1).

    Labels that are null or have no document don't count.  The network only sees texts, and
    whole ones: those that no longer fit into ``sample_bytes`` are left out of the training.
    """
    sample = (labels.where("quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = stored(texts.join(F.broadcast(sample), "doc_id").withColumn("place", F.xxhash64("doc_id", "text")), "sample")
    chosen, total = set(), 0
    for place, size in sorted(map(tuple, rows.select("place", F.length("text")).distinct().limit(sample_rows).collect())):
        if total + size <= sample_bytes:
            chosen.add(place)
            total += size
    kept = sorted(rows.where(F.col("place").isin(chosen)).dropDuplicates(["place"]).collect(), key=lambda r: (r.doc_id, r.text))
    return train([bytes(r.text) for r in kept], np.array([r.quality for r in kept], float))


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Probability that a text is of good quality, from all its bytes; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.score([t or b"" for t in texts]))

    return score(text.cast("binary"))
