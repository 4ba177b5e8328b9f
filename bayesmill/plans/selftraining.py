"""Naive Bayes that also learns from unlabelled mail, by expectation maximisation."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesmill.config import ExperimentConfig
from bayesmill.operators import bayes
from bayesmill.operators.features import hash_vectors
from bayesmill.operators.metrics import COUNT_COLUMNS, confusion, summary_ratios
from bayesmill.operators.text import term_bags
from bayesmill.plans.experiment import ExperimentError, HashExperiment
from bayesmill.session import work_folder

MODEL = "round int, p0 double, p1 double, t0 array<double>, t1 array<double>"


def score(label: int) -> Column:
    """Score of a row's buckets under the model beside them."""
    weights = F.col(f"t{label}")
    return F.aggregate("buckets", F.col(f"p{label}"), lambda total, b: total + b.value * F.get(weights, b.idx.cast("int")))


def estimates(docs: list[float], mass: list[list[float]], smoothing: float) -> tuple:
    """Log priors and bucket weights of both classes from document counts and bucket sums, which may be fractions."""
    priors = [log((n + smoothing) / (sum(docs) + 2 * smoothing)) for n in docs]
    return *priors, *[[log((m + smoothing) / (sum(row) + len(row) * smoothing)) for m in row] for row in mass]


def bucket_shares(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """Bucket sums of the messages in either class by their probabilities under ``model`` (one row); idx -1 counts the messages."""
    is_spam = 1 / (1 + F.exp(score(0) - score(1)))
    sums = F.concat("buckets", F.array(F.struct(F.lit(-1).cast("long").alias("idx"), F.lit(1).cast("long").alias("value"))))
    # The probability has a select of its own: beside inline, it would be computed again for each bucket.
    spread = vectors.join(F.broadcast(model)).select("buckets", is_spam.alias("spam")).select("spam", F.inline(sums))
    return spread.groupBy("idx").agg(F.sum(F.col("value") * (1 - F.col("spam"))), F.sum(F.col("value") * F.col("spam")))


def self_training(experiment: HashExperiment, messages: DataFrame, stop_words: DataFrame | None, rounds: int = 10) -> DataFrame:
    """One row per round: expected spam among the messages, and the metrics of that round's model on the test fold.

    ``experiment`` has one hash size; ``messages`` have message_id and body, one row each.
    Round 0 is trained on labelled mail alone.  In each later one, every message counts in
    both classes by the probabilities that the last model gives it.  A round reads the stored
    vectors of the messages once, and only its bucket sums reach the driver.
    """
    cfg: ExperimentConfig = experiment.cfg
    (size,), spark = cfg.sizes, experiment.spark
    experiment.require_test_fold()
    labelled = [r for r in experiment.docs_per_fold if r["fold"] != cfg.test_fold]
    docs = [sum(r[d] for r in labelled) for d in ("d0", "d1")]
    if not all(docs):
        raise ExperimentError("one_class", "labelled training mail of both classes is needed")
    mass = [[0] * size, [0] * size]
    for r in bayes.fold_mass(experiment.training_cells()).groupBy("idx").agg(F.sum("m0"), F.sum("m1")).collect():
        mass[0][r[0]], mass[1][r[0]] = r[1], r[2]
    keep, folder = ("message_id",), work_folder(spark, "message-vectors")
    bags = term_bags(messages.withColumnRenamed("body", "text"), stop_words, keep=keep)
    hash_vectors(bags, [size], cfg.signed, keep=keep).select("message_id", "buckets").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    models, expected, model = [], [], estimates(docs, mass, cfg.smoothing)
    for number in range(rounds + 1):
        models.append((number, *model))
        shares = bucket_shares(vectors, spark.createDataFrame(models[-1:], MODEL)).collect()
        soft = {r[0]: (r[1], r[2]) for r in shares}
        mail = soft.pop(-1, (0.0, 0.0))
        expected.append((number, float(mail[1])))
        added = [[m + soft.get(i, (0.0, 0.0))[c] for i, m in enumerate(mass[c])] for c in (0, 1)]
        model = estimates([docs[c] + mail[c] for c in (0, 1)], added, cfg.smoothing)
    tested = (experiment.vectors.where(F.col("fold") == cfg.test_fold).join(F.broadcast(spark.createDataFrame(models, MODEL)))
              .withColumn("prediction", (score(1) > score(0)).cast("int")))
    spam = spark.createDataFrame(expected, "round int, expected_spam double")
    return (summary_ratios(spam.join(confusion(tested, ["round"]), "round"))
            .select("round", "expected_spam", *COUNT_COLUMNS, "recall", "precision", "f1", "accuracy"))
