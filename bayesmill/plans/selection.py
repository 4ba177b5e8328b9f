"""Choosing between configurations by the documents they were validated on: hash sizes and score thresholds."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayesmill.operators.metrics import COUNT_COLUMNS, confusion, ratio, summary_ratios

CRITICAL_CHI_SQUARE = 3.841  # one degree of freedom, 5% level


def margin() -> Column:
    """How much the scores speak for spam."""
    return F.round(F.col("score_1") - F.col("score_0"), 6)


def size_comparison(scored: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """McNemar's test for each pair of hash sizes over the same scored documents.

    Only documents that one size gets right and the other wrong speak for a difference.
    Pairs without documents have zero counts.
    """
    spark = scored.sparkSession
    right = scored.groupBy("doc_id").agg(*[
        F.max((F.col("num_features") == s) & (F.col("prediction") == F.col("label"))).alias(f"right_{s}") for s in sizes])
    pairs = list(combinations(sizes, 2))
    frame = spark.createDataFrame(pairs, "size_a int, size_b int")
    if not pairs:
        pairs = [(sizes[0], sizes[0])]  # gives the array below its type; the empty frame drops the pair
    compared = right.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("size_a"), F.lit(b).alias("size_b"), F.col(f"right_{a}").alias("a"), F.col(f"right_{b}").alias("b"))
        for a, b in pairs])).alias("pair")).select("pair.*")
    names = ["both_right", "only_a_right", "only_b_right", "both_wrong"]
    counts = compared.groupBy("size_a", "size_b").agg(
        F.count_if(F.col("a") & F.col("b")).alias("both_right"), F.count_if(F.col("a") & ~F.col("b")).alias("only_a_right"),
        F.count_if(~F.col("a") & F.col("b")).alias("only_b_right"), F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong"))
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    statistic = ratio((only_a - only_b) * (only_a - only_b), only_a + only_b)
    return (frame.join(counts, ["size_a", "size_b"], "left").fillna(0, names)
            .select("size_a", "size_b", *names, statistic.alias("statistic"))
            .withColumn("differs", F.col("statistic") > CRITICAL_CHI_SQUARE))


def _reaching(groups: DataFrame, value: str) -> DataFrame:
    """Per size, the group in which the (``skip`` + 1)-th entry from the top lies; ``skip`` then counts within it."""
    down = Window.partitionBy("num_features").orderBy(F.col(value).desc())
    before = F.coalesce(F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (groups.withColumn("before", before)
            .where((F.col("before") <= F.col("skip")) & (F.col("skip") < F.col("before") + F.col("n")))
            .select("num_features", value, (F.col("skip") - F.col("before")).alias("skip")))


def lowest_thresholds(ham: DataFrame, limit: float) -> DataFrame:
    """Per size, the smallest threshold that at most a share ``limit`` of the ham margins exceeds.

    That is an exact order statistic.  It is found in two counts: by whole units of
    margin, and then by the margins (of 6 decimals) within one unit, so that no task
    sorts the documents.
    """
    whole = ham.withColumn("unit", F.floor("margin"))
    units = whole.groupBy("num_features", "unit").agg(F.count(F.lit(1)).alias("n"))
    allowed = F.floor(F.sum("n").over(Window.partitionBy("num_features")).cast("decimal(20,0)") * F.lit(Decimal(str(limit))))
    unit = _reaching(units.withColumn("skip", allowed), "unit")  # one row per size
    margins = (whole.join(F.broadcast(unit), ["num_features", "unit"])
               .groupBy("num_features", "margin", "skip").agg(F.count(F.lit(1)).alias("n")))
    return _reaching(margins, "margin").select("num_features", F.col("margin").alias("threshold"))


def threshold_choice(scored: DataFrame, limit: float = 0.01) -> DataFrame:
    """Per size, the threshold chosen on validation documents and how it does on them and on the test fold.

    ``scored`` is read twice, so it should be stored.  Documents whose model has seen one
    class only have no margin and are left out.
    """
    if not 0 <= limit < 1:
        raise ValueError("limit must be at least 0 and below 1")
    known = (scored.select("num_features", F.when(F.col("phase") == "lap", "validation").otherwise("holdout").alias("phase"),
                           "label", margin().alias("margin")).where("margin is not null"))
    chosen = lowest_thresholds(known.where("phase = 'validation' and label = 0"), limit)  # one row per size
    flagged = known.join(F.broadcast(chosen), "num_features").withColumn("prediction", (F.col("margin") > F.col("threshold")).cast("int"))
    phases = chosen.withColumn("phase", F.explode(F.array(F.lit("validation"), F.lit("holdout"))))
    counts = phases.join(confusion(flagged, ["num_features", "phase"]), ["num_features", "phase"], "left").fillna(0, COUNT_COLUMNS)
    return summary_ratios(counts).select("num_features", "phase", "threshold", *COUNT_COLUMNS, "recall", "precision",
                                         ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("ham_flagged"))
