"""Spam probabilities that agree with how often validation mail of such a score was spam."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.plans.selection import margin


def calibrated(messages: DataFrame, scored: DataFrame) -> DataFrame | None:
    """``messages`` with margin and probability, or None without validation documents to calibrate on.

    The probability is the function of the margin that never falls and lies closest to the
    labels of the ``scored`` documents; between two of their margins it is a straight line.
    Documents of equal margin are summed up first, so the fit sees one row for each margin.
    """
    known = scored.select("label", margin().alias("margin")).where("margin is not null and label is not null")
    points = known.groupBy("margin").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    if points.isEmpty():
        return None
    fit = IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="weight", predictionCol="probability").fit(points)
    return fit.transform(messages.drop("prediction").withColumn("margin", margin()))
