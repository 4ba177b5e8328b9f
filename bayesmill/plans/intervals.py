"""Confidence intervals of validation metrics, by resampling senders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.operators.metrics import COUNT_COLUMNS, confusion, summary_ratios

RESAMPLES = 4000
METRICS = ["recall", "precision", "f1", "accuracy"]


def weighted_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Confusion counts of every resample over a partition's units, each with its own random weights.

    A unit's weights come from its name alone, so they are the same at every size, in every
    run and however the units are dealt to tasks.
    """
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for seed, sizes in zip(batch["seed"], batch["sizes"]):
            weights = np.random.Generator(np.random.Philox(key=seed & (1 << 64) - 1)).poisson(1.0, RESAMPLES)
            for row in sizes:
                total = sums.setdefault(row["num_features"], np.zeros((RESAMPLES, 4), np.int64))
                total += weights[:, None] * np.array([row[c] for c in COUNT_COLUMNS])
    for size, total in sums.items():
        yield pd.DataFrame(total, columns=COUNT_COLUMNS).assign(num_features=size, resample=range(RESAMPLES))


def metric_intervals(predictions: DataFrame) -> DataFrame:
    """Columns num_features, metric, value, low and high: each metric with its 95% interval.

    ``predictions`` have num_features, label, prediction and unit.  Rows of one unit count
    together, a Poisson-distributed number of times in each resample, so mail that is alike
    doesn't pass for independent evidence.  Only sums per resample are shuffled.
    """
    counts = confusion(predictions, ["unit", "num_features"]).checkpoint()
    units = counts.groupBy(F.xxhash64("unit").alias("seed"), "unit").agg(F.collect_list(F.struct("num_features", *COUNT_COLUMNS)).alias("sizes"))
    sums = [F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]
    resampled = (units.select("seed", "sizes").mapInPandas(weighted_counts, "tp long, fp long, fn long, tn long, num_features int, resample int")
                 .groupBy("num_features", "resample").agg(*sums))

    def long(rows: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
        return summary_ratios(rows).select("num_features", F.explode(pairs).alias("m")).select("num_features", "m.*")

    limits = long(resampled).groupBy("num_features", "metric").agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    return (long(counts.groupBy("num_features").agg(*sums)).join(limits, ["num_features", "metric"])
            .select("num_features", "metric", "value", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))
