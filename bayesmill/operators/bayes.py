"""Multinomial Naive Bayes as aggregations and joins.

Naive Bayes statistics are sums, so the model of any set of training folds is
the total over all candidate folds minus the folds left out.  Per-fold sums
are bounded by folds x sizes x buckets whatever the corpus size, so every
lap's model comes from one small aggregation and no document is copied per
lap.

Labels are binary (1 spam, 0 ham).  A model row carries both classes side by
side: ``t0``/``t1`` are log feature probabilities and ``p0``/``p1`` log priors,
null for a class absent from that model's training documents, which is then
never predicted.

    log_prior[c] = ln((n_docs[c] + a) / (N + C*a))
    log_theta[c, j] = ln((mass[c, j] + a) / (total[c] + D*a))   for all j in 0..D-1
    score[c] = log_prior[c] + sum_j value[j] * log_theta[c, j]
    prediction = argmax_c score[c], an exact tie going to class 0
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model key of the model trained on every candidate fold (fold names hold no '/').
ALL_FOLDS = "/"
# A model table up to this many rows is broadcast to the scorers; beyond it the
# scoring join is a shuffle join.
MAX_BROADCAST_MODEL_ROWS = 4_000_000


def class_sum(col: str, label: int):
    return F.sum(F.when(F.col("label") == label, F.col(col)).otherwise(F.lit(0))).cast("long")


def fold_mass(cells: DataFrame) -> DataFrame:
    """Per (fold, num_features, idx): summed feature value of each class (m0, m1).

    Combined map-side before the shuffle, so the exchange carries at most
    partitions x folds x buckets rows.
    """
    return (cells.where(F.col("label").isNotNull())
            .groupBy("fold", "num_features", "idx")
            .agg(class_sum("value", 0).alias("m0"), class_sum("value", 1).alias("m1")))


def fold_docs(docs: DataFrame) -> DataFrame:
    """Per fold: number of training-eligible documents of each class (d0, d1)."""
    return (docs.where(F.col("label").isNotNull()).groupBy("fold")
            .agg(F.count_if(F.col("label") == 0).alias("d0"), F.count_if(F.col("label") == 1).alias("d1")))


def model_specs(spark, laps: list[str], with_all: bool = False) -> DataFrame:
    """One row per model to train: the key and the fold it leaves out (null for none)."""
    rows = [(lap, lap) for lap in laps] + ([(ALL_FOLDS, None)] if with_all else [])
    return spark.createDataFrame(rows, "model string, exclude string")


def model_rows_bound(n_models: int, sizes) -> int:
    return n_models * sum(sizes)


def train_models(mass: DataFrame, docs_per_fold: DataFrame, specs: DataFrame, sizes,
                 smoothing: float = 1.0) -> DataFrame:
    """Full-width models: one row per (model, num_features, idx) for idx in 0..D-1.

    ``mass`` and ``docs_per_fold`` hold only candidate training folds; model M
    is trained on all of them except ``specs.exclude`` (and ``specs.exclude2``
    when the specs carry that column).  Models with no training document are
    dropped.  Columns: model, num_features, idx, d0, d1,
    mass0, mass1, p0, p1, t0, t1.
    """
    spark = specs.sparkSession
    size_df = spark.createDataFrame([(int(s),) for s in sizes], "num_features int")
    frame = (specs.crossJoin(F.broadcast(size_df))
             .withColumn("idx", F.explode(F.sequence(F.lit(0).cast("long"), (F.col("num_features") - 1).cast("long")))))
    total = mass.groupBy("num_features", "idx").agg(F.sum("m0").alias("M0"), F.sum("m1").alias("M1"))
    left_out = mass.select(F.col("fold").alias("exclude"), "num_features", "idx",
                           F.col("m0").alias("x0"), F.col("m1").alias("x1"))
    two = "exclude2" in specs.columns
    joined = frame.join(total, ["num_features", "idx"], "left").join(left_out, ["exclude", "num_features", "idx"], "left")
    y0 = y1 = F.lit(0)
    if two:
        left_out2 = left_out.select(F.col("exclude").alias("exclude2"), "num_features", "idx",
                                    F.col("x0").alias("z0"), F.col("x1").alias("z1"))
        joined = joined.join(left_out2, ["exclude2", "num_features", "idx"], "left")
        y0, y1 = F.coalesce("z0", F.lit(0)), F.coalesce("z1", F.lit(0))
    cells = joined.select(
        "model", "num_features", "idx",
        (F.coalesce("M0", F.lit(0)) - F.coalesce("x0", F.lit(0)) - y0).cast("long").alias("mass0"),
        (F.coalesce("M1", F.lit(0)) - F.coalesce("x1", F.lit(0)) - y1).cast("long").alias("mass1"))
    doc_total = docs_per_fold.agg(F.coalesce(F.sum("d0"), F.lit(0)).alias("D0"),
                                  F.coalesce(F.sum("d1"), F.lit(0)).alias("D1"))
    doc_left_out = docs_per_fold.select(F.col("fold").alias("exclude"), F.col("d0").alias("y0"),
                                        F.col("d1").alias("y1"))
    per_model = specs.crossJoin(doc_total).join(doc_left_out, "exclude", "left")
    w0 = w1 = F.lit(0)
    if two:
        doc_left_out2 = doc_left_out.select(F.col("exclude").alias("exclude2"), F.col("y0").alias("v0"),
                                            F.col("y1").alias("v1"))
        per_model = per_model.join(doc_left_out2, "exclude2", "left")
        w0, w1 = F.coalesce("v0", F.lit(0)), F.coalesce("v1", F.lit(0))
    per_model = (per_model
                 .select("model", (F.col("D0") - F.coalesce("y0", F.lit(0)) - w0).cast("long").alias("d0"),
                         (F.col("D1") - F.coalesce("y1", F.lit(0)) - w1).cast("long").alias("d1"))
                 .where((F.col("d0") + F.col("d1")) > 0))
    # Class totals per (model, size): the size's total minus the left-out folds'
    # totals, from tables of at most folds x sizes rows.
    per_size = mass.groupBy("num_features").agg(F.sum("m0").alias("T0"), F.sum("m1").alias("T1"))
    per_fold = mass.groupBy("fold", "num_features").agg(F.sum("m0").alias("f0"), F.sum("m1").alias("f1"))
    totals = (specs.crossJoin(F.broadcast(size_df)).join(F.broadcast(per_size), "num_features", "left")
              .join(F.broadcast(per_fold.withColumnRenamed("fold", "exclude")), ["exclude", "num_features"], "left"))
    g0 = g1 = F.lit(0)
    if two:
        second = per_fold.select(F.col("fold").alias("exclude2"), "num_features",
                                 F.col("f0").alias("h0"), F.col("f1").alias("h1"))
        totals = totals.join(F.broadcast(second), ["exclude2", "num_features"], "left")
        g0, g1 = F.coalesce("h0", F.lit(0)), F.coalesce("h1", F.lit(0))
    totals = totals.select(
        "model", "num_features",
        (F.coalesce("T0", F.lit(0)) - F.coalesce("f0", F.lit(0)) - g0).alias("total0"),
        (F.coalesce("T1", F.lit(0)) - F.coalesce("f1", F.lit(0)) - g1).alias("total1"))
    return estimates(cells, per_model, totals, smoothing)


def estimates(masses: DataFrame, docs: DataFrame, totals: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Smoothed log priors and feature probabilities of each model.

    ``masses`` has mass0 and mass1 per (model, num_features, idx); ``docs`` (d0, d1 per
    model) and ``totals`` (total0, total1 per model and size) are small.
    """
    a = float(smoothing)
    n_classes = (F.col("d0") > 0).cast("int") + (F.col("d1") > 0).cast("int")
    n_docs = F.col("d0") + F.col("d1")
    priors = docs.select(
        "model", "d0", "d1",
        F.when(F.col("d0") > 0, F.log((F.col("d0") + a) / (n_docs + n_classes * a))).alias("p0"),
        F.when(F.col("d1") > 0, F.log((F.col("d1") + a) / (n_docs + n_classes * a))).alias("p1"))
    width = F.col("num_features").cast("double") * a
    return (masses.join(F.broadcast(priors), "model")
            .join(F.broadcast(totals), ["model", "num_features"])
            .select("model", "num_features", "idx", "d0", "d1", "mass0", "mass1", "p0", "p1",
                    F.when(F.col("d0") > 0, F.log((F.col("mass0") + a) / (F.col("total0") + width))).alias("t0"),
                    F.when(F.col("d1") > 0, F.log((F.col("mass1") + a) / (F.col("total1") + width))).alias("t1")))


def long_form(models: DataFrame) -> DataFrame:
    """One row per (num_features, class present, idx) with the standard model columns."""
    def side(label: int) -> DataFrame:
        return (models.where(F.col(f"d{label}") > 0)
                .select("model", "num_features", F.lit(label).alias("label"), "idx",
                        F.col(f"d{label}").alias("n_docs"), F.col(f"mass{label}").alias("mass"),
                        F.col(f"p{label}").alias("log_prior"), F.col(f"t{label}").alias("log_theta")))
    return side(0).unionByName(side(1))


def score_cells(cells: DataFrame, models: DataFrame, broadcast_model: bool,
                keys=("doc_id", "fold", "label")) -> DataFrame:
    """Class scores and prediction per (document, model, size).

    ``cells`` carry a ``model`` column naming the model that scores the
    document and include every document's zero buckets, so a document whose
    vector cancels is scored by its prior.  With the model broadcast, the join
    keeps the cells' partitioning by document and the per-document sum needs
    no exchange.
    """
    m = models.select("model", "num_features", "idx", "t0", "t1", "p0", "p1")
    if broadcast_model:
        m = F.broadcast(m)
    joined = cells.join(m, ["model", "num_features", "idx"])
    scores = (joined.groupBy(*keys, "model", "num_features")
              .agg((F.max("p0") + F.sum(F.col("value") * F.col("t0"))).alias("score_0"),
                   (F.max("p1") + F.sum(F.col("value") * F.col("t1"))).alias("score_1")))
    return scores.withColumn("prediction", prediction_of("score_0", "score_1"))


def prediction_of(score_0: str, score_1: str):
    """Higher score wins; an exact tie goes to class 0; an absent class never wins."""
    s0, s1 = F.col(score_0), F.col(score_1)
    return (F.when(s0.isNull(), F.lit(1)).when(s1.isNull(), F.lit(0))
            .when(s1 > s0, F.lit(1)).otherwise(F.lit(0)))
