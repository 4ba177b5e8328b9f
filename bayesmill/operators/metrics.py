"""Confusion counts and the experiment's ratios.

Every ratio is 0 when its denominator is 0.  tp_share and tn_share are shares
of all rows (TP/n and TN/n), and half_f1 is 1/(1/P + 1/R), half the usual F1;
the report keeps those historical definitions under accurate names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
SUMMARY_COLUMNS = ["tp", "fp", "fn", "tn", "n", "recall", "precision", "f1", "accuracy"]


def ratio(num, den):
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(F.lit(1.0) * num, den), F.lit(0.0))


def confusion(predictions: DataFrame, keys) -> DataFrame:
    """TP, FP, FN, TN per group; rows with a null label are left out.

    The cell of a row is 2*label + prediction: 0 tn, 1 fp, 2 fn, 3 tp.
    """
    cell = 2 * F.col("label") + F.col("prediction")
    return (predictions.where(F.col("label").isNotNull()).groupBy(*keys)
            .agg(F.count_if(cell == 3).alias("tp"), F.count_if(cell == 1).alias("fp"),
                 F.count_if(cell == 2).alias("fn"), F.count_if(cell == 0).alias("tn")))


def summary_ratios(counts: DataFrame) -> DataFrame:
    """Add n, recall, precision, f1 and accuracy to confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in COUNT_COLUMNS)
    return (counts.withColumn("n", tp + fp + fn + tn)
            .withColumn("recall", ratio(tp, tp + fn))
            .withColumn("precision", ratio(tp, tp + fp))
            .withColumn("f1", ratio(2 * tp, 2 * tp + fp + fn))
            .withColumn("accuracy", ratio(tp + tn, F.col("n"))))


def classification_metrics(counts: DataFrame, keys) -> DataFrame:
    """Seven totals and nine ratios from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in COUNT_COLUMNS)
    out = (counts
           .withColumn("actual_pos", tp + fn).withColumn("actual_neg", tn + fp)
           .withColumn("n", tp + fp + fn + tn)
           .withColumn("predicted_pos", tp + fp).withColumn("predicted_neg", tn + fn)
           .withColumn("n_correct", tp + tn).withColumn("n_errors", fn + fp)
           .withColumn("recall", ratio(tp, F.col("actual_pos")))
           .withColumn("precision", ratio(tp, F.col("predicted_pos")))
           .withColumn("tp_share", ratio(tp, F.col("n")))
           .withColumn("tn_share", ratio(tn, F.col("n")))
           .withColumn("error_rate", ratio(F.col("n_errors"), F.col("n")))
           .withColumn("accuracy", ratio(F.col("n_correct"), F.col("n")))
           .withColumn("f1", ratio(2 * tp, F.col("actual_pos") + F.col("predicted_pos"))))
    p, r = F.col("precision"), F.col("recall")
    out = (out.withColumn("half_f1", F.when((p > 0) & (r > 0), 1.0 / (1.0 / p + 1.0 / r)).otherwise(0.0))
           .withColumn("f1_from_pr", ratio(2 * p * r, p + r)))
    return out.select(*keys, "tp", "fp", "fn", "tn", "actual_pos", "actual_neg", "n", "predicted_pos",
                      "predicted_neg", "n_correct", "n_errors", "recall", "precision", "tp_share",
                      "tn_share", "error_rate", "accuracy", "f1", "half_f1", "f1_from_pr")


def round3(df: DataFrame, cols=("recall", "precision", "f1", "accuracy")) -> DataFrame:
    """Round ratios to 3 decimals, halves away from zero."""
    for c in cols:
        df = df.withColumn(c, F.round(F.col(c), 3))
    return df
