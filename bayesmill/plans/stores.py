"""Stored tables: hashed features, production models, inbox predictions and
resumable cross-validation results.

Stores live in folders passed by the caller (on a cluster, shared storage).
Writes are idempotent: each unit of work overwrites only its own partitions
and then leaves a marker file, so a rerun after a stop skips finished units
and redoes unfinished ones without duplicating rows.  Within its folder, a store
has a subfolder for each configuration and input, so that a run never takes up
the results of another one.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesmill.config import ExperimentConfig
from bayesmill.operators import bayes
from bayesmill.operators.features import hash_cells
from bayesmill.operators.metrics import confusion, summary_ratios
from bayesmill.functions.text import term_hash, term_sign
from bayesmill.operators.text import term_bags, term_counts
from bayesmill.plans.experiment import HashExperiment, stop_words_for
from bayesmill.sources.mail import path_parts, scan_corpus

FEATURE_STORE_SCHEMA = "doc_id string, fold string, label int, num_features int, idx bigint, value bigint"
MODEL_SCHEMA = "num_features int, label int, idx bigint, n_docs bigint, mass bigint, log_prior double, log_theta double"
MODEL_COLUMNS = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]


# -- markers ---------------------------------------------------------------
def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    fs, path = _fs(spark, f"{folder}/_done/{name}")
    return fs.exists(path)


def marker_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all markers directly under ``folder``."""
    fs, path = _fs(spark, f"{folder}/_done")
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, path = _fs(spark, path)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def put_marker(spark: SparkSession, folder: str, name: str) -> None:
    fs, path = _fs(spark, f"{folder}/_done/{name}")
    fs.create(path, True).close()


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, folder)
    return fs.exists(path)


def overwrite_partitions(df: DataFrame, folder: str, *parts: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(folder))


def partition_copies(*columns: str) -> dict:
    """Marked copies of text columns to partition by; a folder name alone would turn ``01`` into a number and '' into null."""
    return {f"in_{c}": F.concat(F.lit(f"{c}:"), F.col(c)) for c in columns}


def content_key(rows: DataFrame, *columns: str) -> tuple:
    """Number of rows and sum of their hashes, which tell two tables apart in any order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).first())


def run_key(mail_files: DataFrame | None, stop_lists: DataFrame, cfg: ExperimentConfig, *fields: str) -> str:
    """A name for the given fields of a configuration, its stop list and the file versions under its root.

    Files are told apart by path and time of change, so their text is not read.
    """
    parts = [(f, getattr(cfg, f)) for f in ("root", "marker", "signed", "stop_list", *fields)]
    parts.append(content_key(stop_lists.where(F.col("list_name") == F.lit(cfg.stop_list)), "line_no", "line"))
    if mail_files is not None:
        parts.append(content_key(mail_files.where(path_parts(cfg.root)[0]), "path", "modified_at"))
    return f"run-{sha256(repr(parts).encode()).hexdigest()[:16]}"


# -- feature store ---------------------------------------------------------
def feature_rows(cells: DataFrame) -> DataFrame:
    """Non-zero cells plus one (idx null, value null) row per all-zero document and size."""
    keys = ["doc_id", "fold", "label", "num_features"]
    nonzero = cells.where(F.col("value") != 0)
    zero = (cells.groupBy(*keys).agg(F.max("value").alias("_m")).where(F.col("_m") == 0)
            .select(*keys, F.lit(None).cast("long").alias("idx"), F.lit(None).cast("long").alias("value")))
    return nonzero.unionByName(zero)


def build_feature_store(spark: SparkSession, mail_files: DataFrame, stop_lists: DataFrame,
                        cfg: ExperimentConfig, folder: str) -> DataFrame:
    """Write hashed features partitioned by size and fold; resumable per size."""
    folder = f"{folder}/{run_key(mail_files, stop_lists, cfg)}"
    pending = [s for s in cfg.sizes if not has_marker(spark, folder, f"size={s}")]
    if pending:
        docs = scan_corpus(mail_files, cfg.root, cfg.marker)
        bags = term_bags(docs, stop_words_for(stop_lists, cfg.stop_list))
        rows = feature_rows(hash_cells(bags, pending, cfg.signed)).withColumns(partition_copies("fold"))
        # Files of an even size: without this, every task would write one to each partition.
        overwrite_partitions(rows.hint("rebalance", "num_features", "in_fold"), folder, "num_features", "in_fold")
        for s in pending:
            put_marker(spark, folder, f"size={s}")
    df = spark.read.schema(f"{FEATURE_STORE_SCHEMA}, in_fold string").parquet(folder) if exists(spark, folder) else (
        spark.createDataFrame([], FEATURE_STORE_SCHEMA))
    return df.where(F.col("num_features").isin(list(cfg.sizes))).select(
        "doc_id", "fold", "label", "num_features", "idx", "value")


# -- production model ------------------------------------------------------
def production_config(cfg: ExperimentConfig) -> ExperimentConfig:
    """Train on every fold: the test fold is a name no fold can have."""
    return cfg.with_(test_fold=bayes.ALL_FOLDS)


def production_model(spark, mail_files, stop_lists, cfg: ExperimentConfig) -> DataFrame:
    """Model per size from every document of every fold, in long form."""
    ex = HashExperiment(spark, mail_files, stop_lists, production_config(cfg))
    return bayes.long_form(ex.models(with_all=True, laps=[])).select(*MODEL_COLUMNS)


def build_model_store(spark, mail_files, stop_lists, cfg: ExperimentConfig, folder: str) -> DataFrame:
    """The production model per size, trained and written only for sizes that ``folder`` lacks.

    A model belongs to its configuration, stop list and file versions, so a folder that
    holds others never gives one of them.
    """
    folder = f"{folder}/{run_key(mail_files, stop_lists, cfg, 'smoothing')}"
    pending = tuple(s for s in cfg.sizes if not has_marker(spark, folder, f"size={s}"))
    if pending:
        overwrite_partitions(production_model(spark, mail_files, stop_lists, cfg.with_(sizes=pending)), folder, "num_features")
        for size in pending:
            put_marker(spark, folder, f"size={size}")
    model = spark.read.schema(MODEL_SCHEMA).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], MODEL_SCHEMA)
    return model.where(F.col("num_features").isin(list(cfg.sizes))).select(*MODEL_COLUMNS)


def model_from_statistics(stats: DataFrame, docs: DataFrame, sizes, smoothing: float = 1.0) -> DataFrame:
    """Long-form model from per-(size, idx) class sums ``m0``, ``m1`` and class document counts.

    ``docs`` has one row (d0, d1).  Every idx in 0..D-1 is present.
    """
    spark = stats.sparkSession
    specs = spark.createDataFrame([(bayes.ALL_FOLDS, None)], "model string, exclude string")
    mass = stats.select(F.lit("~").alias("fold"), "num_features", "idx", "m0", "m1")
    per_fold = docs.select(F.lit("~").alias("fold"), "d0", "d1")
    return bayes.long_form(bayes.train_models(mass, per_fold, specs, sizes, smoothing)).select(*MODEL_COLUMNS)


# Tables of an incremental model; each update adds one part to every table.
MODEL_PARTS = {
    "versions": "doc_id string, modified_at timestamp, replaced timestamp",
    "cells": "doc_id string, modified_at timestamp, label int, num_features int, idx bigint, value bigint",
    "changes": "num_features int, idx bigint, m0 bigint, m1 bigint",
    "documents": "d0 bigint, d1 bigint",
}


def update_model(spark: SparkSession, mail_files: DataFrame, stop_lists: DataFrame, cfg: ExperimentConfig,
                 folder: str) -> DataFrame:
    """Fold a batch of scanned files into the stored model and return the model; the first batch starts it.

    A file version counts only when it is newer than the stored one, whose cells are then
    subtracted.  An update writes a part of its own and marks it last.  Parts without a
    mark are never read, so a batch may be repeated after a stop at any point, and a batch
    that was stored already changes nothing.  Only the batch is tokenised.
    """
    folder = f"{folder}/{run_key(None, stop_lists, cfg, 'sizes')}"
    parts, part = marker_names(spark, folder), uuid.uuid4().hex

    def stored(table: str, names: list[str]) -> DataFrame:
        paths = [f"{folder}/{name}/{table}" for name in names]
        return spark.read.schema(MODEL_PARTS[table]).parquet(*paths) if paths else spark.createDataFrame([], MODEL_PARTS[table])

    known = stored("versions", parts).groupBy("doc_id").agg(F.max("modified_at").alias("replaced"))
    docs = (scan_corpus(mail_files, cfg.root, cfg.marker).join(known, "doc_id", "left")
            .where(F.col("replaced").isNull() | (F.col("modified_at") > F.col("replaced"))))
    docs.select("doc_id", "modified_at", "replaced").write.parquet(f"{folder}/{part}/versions")
    keep = ("doc_id", "modified_at", "label")
    (hash_cells(term_bags(docs, stop_words_for(stop_lists, cfg.stop_list), keep=keep), cfg.sizes, cfg.signed, keep=keep)
     .write.parquet(f"{folder}/{part}/cells"))
    gone = stored("versions", [part]).where("replaced is not null").select("doc_id", F.col("replaced").alias("modified_at"))
    signed = (stored("cells", [part]).withColumn("sign", F.lit(1))
              .unionByName(stored("cells", parts).join(gone, ["doc_id", "modified_at"], "left_semi").withColumn("sign", F.lit(-1))))
    (signed.withColumn("value", F.col("value") * F.col("sign")).groupBy("num_features", "idx")
     .agg(bayes.class_sum("value", 0).alias("m0"), bayes.class_sum("value", 1).alias("m1"))
     .write.parquet(f"{folder}/{part}/changes"))
    (signed.where(F.col("num_features") == cfg.sizes[0]).select("doc_id", "label", "sign").distinct()
     .agg(bayes.class_sum("sign", 0).alias("d0"), bayes.class_sum("sign", 1).alias("d1"))
     .write.parquet(f"{folder}/{part}/documents"))
    put_marker(spark, folder, part)
    parts = [*parts, part]
    stats = stored("changes", parts).groupBy("num_features", "idx").agg(F.sum("m0").alias("m0"), F.sum("m1").alias("m1"))
    counts = stored("documents", parts).agg(F.sum("d0").alias("d0"), F.sum("d1").alias("d1"))
    model_from_statistics(stats, counts, cfg.sizes, cfg.smoothing).write.parquet(f"{folder}/{part}/model")
    return spark.read.parquet(f"{folder}/{part}/model")


# -- inbox -----------------------------------------------------------------
def first_deliveries(inbox: DataFrame) -> DataFrame:
    """One delivery per message_id: earliest received_at, then smallest event_id.

    event_id is unique, so the windowed minimum of (received_at, event_id)
    names exactly one row; unlike a rank filter it adds no map-side sort of
    the message bodies before the shuffle.
    """
    key = F.struct("received_at", "event_id")
    first = F.min(key).over(Window.partitionBy("message_id"))
    return inbox.withColumn("_first", first).where(key == F.col("_first")).drop("_first")


def wide_model(model: DataFrame, size: int) -> DataFrame:
    """The stored long-form model at one size as (idx, t0, t1) plus priors (p0, p1)."""
    m = model.where(F.col("num_features") == size)
    return (m.groupBy("idx").agg(
        F.max(F.when(F.col("label") == 0, F.col("log_theta"))).alias("t0"),
        F.max(F.when(F.col("label") == 1, F.col("log_theta"))).alias("t1"),
        F.max(F.when(F.col("label") == 0, F.col("log_prior"))).alias("p0"),
        F.max(F.when(F.col("label") == 1, F.col("log_prior"))).alias("p1")))


def score_messages(messages: DataFrame, model: DataFrame, stop_words, size: int, signed: bool = True,
                   keep=("message_id", "event_id", "mailbox", "received_at", "sender"), also: dict | None = None) -> DataFrame:
    """Score message bodies with a stored model at ``size``.

    Bodies are tokenised, normalised, stop-filtered and hashed exactly like corpus
    documents, once, and each message is summed up where it sits.  A message without kept
    terms is scored by the priors.  The model (2 x size rows) is broadcast.  Columns:
    ``keep``, n_terms, score_0, score_1, prediction, and the aggregates ``also`` over a
    message's buckets (idx, value, terms and the model's t0 and t1).
    """
    counts = term_counts(messages.withColumnRenamed("body", "text"), stop_words, keep=keep, every=True)
    weight = F.col("n") * term_sign("term") if signed else F.col("n")
    buckets = counts.groupBy(*keep, (term_hash("term") % size).alias("idx")).agg(
        F.abs(F.sum(weight)).cast("long").alias("value"), F.sum("n").alias("n"), F.sort_array(F.collect_list("term")).alias("terms"))
    wide = wide_model(model, size)
    priors = wide.agg(F.max("p0").alias("p0"), F.max("p1").alias("p1"))
    scored = (buckets.join(F.broadcast(wide.select("idx", "t0", "t1")), "idx", "left").groupBy(*keep)
              .agg(F.sum("n").cast("long").alias("n_terms"), *[c.alias(name) for name, c in (also or {}).items()],
                   *[F.coalesce(F.sum(F.col("value") * F.col(f"t{c}")), F.lit(0.0)).alias(f"sum_{c}") for c in (0, 1)])
              .crossJoin(F.broadcast(priors)))
    return (scored.withColumns({f"score_{c}": F.col(f"p{c}") + F.col(f"sum_{c}") for c in (0, 1)})
            .withColumn("prediction", bayes.prediction_of("score_0", "score_1")).drop("sum_0", "sum_1", "p0", "p1"))


def spam_reasons(top: int = 5):
    """The buckets of a message that speak most for spam, as an aggregate for ``score_messages``."""
    contribution = F.round(F.col("value") * (F.col("t1") - F.col("t0")), 6)
    reason = F.struct((-contribution).alias("against"), "idx", "value", "terms")
    return F.slice(F.array_sort(F.collect_list(F.when((F.col("value") > 0) & (contribution > 0), reason))), 1, top)


# -- resumable cross-validation -------------------------------------------
CV_COLUMNS = ["lap", "num_features", "tp", "fp", "fn", "tn", "recall", "precision", "f1", "accuracy"]
CV_SCHEMA = ("tp bigint, fp bigint, fn bigint, tn bigint, recall double, precision double, "
             "f1 double, accuracy double, num_features int, lap string")


def resumable_cross_validate(spark, mail_files, stop_lists, cfg: ExperimentConfig, folder: str,
                             stop_after: int | None = None) -> DataFrame:
    """Cross-validation stored per (size, lap); stored sizes are skipped on rerun.

    All laps of a size are scored in one job, written as partitions with a partition
    overwrite and then marked done.  When nothing is left to do, no text is read.
    ``stop_after`` ends the run after that many sizes, as a stop would.
    """
    folder = f"{folder}/{run_key(mail_files, stop_lists, cfg, 'test_fold', 'smoothing')}"
    pending = [s for s in cfg.sizes if not has_marker(spark, folder, f"size={s}")]
    if pending[:stop_after]:
        ex = HashExperiment(spark, mail_files, stop_lists, cfg.with_(sizes=tuple(pending[:stop_after])))
        for size in ex.cfg.sizes:
            scored = ex.scored(holdout_refits=()).where(F.col("num_features") == size)
            rows = summary_ratios(confusion(scored, ["lap", "num_features"])).select(*CV_COLUMNS)
            overwrite_partitions(rows.withColumns(partition_copies("lap")), folder, "num_features", "in_lap")
            put_marker(spark, folder, f"size={size}")
    if not exists(spark, folder):
        return spark.createDataFrame([], CV_SCHEMA).select(*CV_COLUMNS)
    return (spark.read.schema(f"{CV_SCHEMA}, in_lap string").parquet(folder)
            .where(F.col("num_features").isin(list(cfg.sizes))).select(*CV_COLUMNS))
