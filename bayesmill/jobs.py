"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables, and returns a DataFrame.

Parameters default to the classic experiment: corpus root mailcorpus/bare,
stop list 'short', test fold part1, hash sizes 100 to 10000, signed hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesmill.config import ExperimentConfig
from bayesmill.operators.features import hash_features, hash_feature_grid, lexicon_features
from bayesmill.operators.metrics import classification_metrics, confusion, summary_ratios
from bayesmill.operators.text import (bag_of_words, corpus_stats, document_list, normalize_terms,
                                      remove_stopwords, spread, tokenize)
from bayesmill.operators.vocabulary import build_vocabulary
from bayesmill.plans.experiment import ExperimentError, HashExperiment, corpus_bags, corpus_counts, require_fold, stop_words_for, stored, vectors_under
from bayesmill.plans.lexicon import LexiconExperiment
from bayesmill.sources import mail
from bayesmill.sources.tables import STOP_LISTS_SCHEMA, read_table
from bayesmill.functions.text import UNICODE_WORD, term_hash, unicode_term_of
from bayesmill.operators import profile
from bayesmill.operators.near_duplicates import near_duplicate_pairs as find_near_duplicates
from bayesmill.operators.text import term_counts as count_terms
from bayesmill.plans import ingest as ingest_plan
from bayesmill.plans import runs, selection, stores
from bayesmill.plans.calibration import calibrated
from bayesmill.plans.disguises import disguised_terms
from bayesmill.plans.folds import balanced_folds
from bayesmill.plans.forward import forward_evaluation
from bayesmill.plans.intervals import metric_intervals as intervals_of
from bayesmill.plans.selftraining import self_training
from bayesmill.session import work_folder
from bayesmill.sources.results import read_results
from bayesmill.streaming.alarms import AlarmStream, run_alarm_stream
from bayesmill.streaming.corpus import run_corpus_stream
from bayesmill.streaming.inbox import run_inbox_stream

SUMMARY = ["num_features", "tp", "fp", "fn", "tn", "n", "recall", "precision", "f1", "accuracy"]


def inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "mail_files"), read_table(spark, data_dir, "stop_lists")


def documents(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return mail.scan_corpus(read_table(spark, data_dir, "mail_files"), cfg.root, cfg.marker)


def counts_of(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return corpus_counts(mf, sl, cfg)


def bags_of(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return corpus_bags(*inputs(spark, data_dir), cfg)


def experiment(spark, data_dir, cfg=ExperimentConfig()) -> HashExperiment:
    mf, sl = inputs(spark, data_dir)
    return HashExperiment(spark, mf, sl, cfg)


def with_test_fold(spark, data_dir, cfg: ExperimentConfig) -> ExperimentConfig:
    """The configuration itself, refused when no folder of the corpus has its test fold's name.  Only paths are read."""
    files = mail.corpus_files(read_table(spark, data_dir, "mail_files"), cfg.root).where(F.col("fold") == cfg.test_fold)
    require_fold(cfg, [r["fold"] for r in files.select("fold").limit(1).collect()])
    return cfg


# -- sources ---------------------------------------------------------------
def scan_corpus(spark, data_dir, root: str = "mailcorpus/bare") -> DataFrame:
    return documents(spark, data_dir, ExperimentConfig(root=root))


def scan_stopwords(spark, data_dir, list_name: str = "short") -> DataFrame:
    return mail.scan_stopwords(read_table(spark, data_dir, "stop_lists"), list_name)


def label_from_name(spark, data_dir) -> DataFrame:
    return mail.label_from_name(read_table(spark, data_dir, "mail_files"))


# -- text ------------------------------------------------------------------
def tokenize_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return tokenize(documents(spark, data_dir, cfg)).select("doc_id", "pos", "token")


def normalize_terms_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return normalize_terms(tokenize(documents(spark, data_dir, cfg)))


def remove_stopwords_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    terms = normalize_terms(tokenize(documents(spark, data_dir, cfg)))
    stop = stop_words_for(read_table(spark, data_dir, "stop_lists"), cfg.stop_list)
    return remove_stopwords(terms, stop).select("doc_id", "pos", "token", "term")


def term_counts_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return counts_of(spark, data_dir, cfg).select("doc_id", "fold", "label", "term", "n")


def bag_of_words_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return bag_of_words(counts_of(spark, data_dir, cfg))


def build_vocabulary_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return build_vocabulary(counts_of(spark, data_dir, with_test_fold(spark, data_dir, cfg)), cfg.test_fold)


def corpus_stats_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return corpus_stats(counts_of(spark, data_dir, cfg))


# -- features --------------------------------------------------------------
def hash_features_unsigned(spark, data_dir, size: int = 1000, cfg=ExperimentConfig()) -> DataFrame:
    return hash_features(bags_of(spark, data_dir, cfg), size, signed=False)


def hash_features_signed(spark, data_dir, size: int = 1000, cfg=ExperimentConfig()) -> DataFrame:
    return hash_features(bags_of(spark, data_dir, cfg), size, signed=True)


def hash_feature_grid_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return hash_feature_grid(bags_of(spark, data_dir, cfg), cfg.sizes, cfg.signed)


def lexicon_features_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    counts = counts_of(spark, data_dir, with_test_fold(spark, data_dir, cfg))
    return lexicon_features(counts, build_vocabulary(counts, cfg.test_fold))


# -- validation sets -------------------------------------------------------
def holdout_split(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    docs = document_list(counts_of(spark, data_dir, with_test_fold(spark, data_dir, cfg)))
    role = F.when(F.col("fold") == cfg.test_fold, "test").otherwise("train")
    return docs.select("doc_id", "fold", "label", role.alias("role"))


def union_folds(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return hash_feature_grid_job(spark, data_dir, with_test_fold(spark, data_dir, cfg)).where(F.col("fold") != cfg.test_fold)


def fold_training_sets(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Each lap with every training document of its model (all other non-test folds)."""
    docs = document_list(counts_of(spark, data_dir, with_test_fold(spark, data_dir, cfg))).where(F.col("fold") != cfg.test_fold)
    laps = docs.select(F.col("fold").alias("lap")).distinct()
    # One row per fold: bounded by the number of folds.
    return (docs.join(F.broadcast(laps), F.col("fold") != F.col("lap"))
            .select("lap", "doc_id", "fold", "label"))


# -- models and scoring ----------------------------------------------------
def train_naive_bayes(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """Model per size from the non-test folds, kept as a table for scoring."""
    folder = folder or work_folder(spark, "nb-model")
    experiment(spark, data_dir, cfg).full_model().drop("model").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def document_scores(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    scored = experiment(spark, data_dir, cfg).scored(holdout_refits=(True,), validation=False)
    return scored.select("doc_id", "num_features", "label", "score_0", "score_1",
                         (F.col("score_1") - F.col("score_0")).alias("margin"), "prediction")


def predict(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return document_scores(spark, data_dir, cfg).select("doc_id", "num_features", "label", "prediction")


def confusion_matrix(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return confusion(predict(spark, data_dir, cfg), ["num_features"]).select("num_features", "tn", "fp", "fn", "tp")


def classification_metrics_job(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return classification_metrics(confusion_matrix(spark, data_dir, cfg), ["num_features"])


def train_and_test(spark, data_dir, featurizers=("lexicon", "hash"), size: int = 1000,
                   cfg=ExperimentConfig()) -> DataFrame:
    """Train on the non-test folds and score the test fold, per featurizer."""
    cfg = cfg.with_(sizes=(size,))
    mf, sl = inputs(spark, data_dir)
    bags = corpus_bags(mf, sl, cfg).checkpoint()
    parts = []
    if "lexicon" in featurizers:
        lex = LexiconExperiment(spark, mf, sl, cfg, counts=spread(bags), materialize=False)
        s = lex.scored(holdout_refits=(True,), validation=False)
        if s is not None:
            parts.append(s.select("doc_id", F.lit("lexicon").alias("featurizer"), "num_features",
                                  "label", "prediction"))
    if "hash" in featurizers:
        ex = HashExperiment(spark, mf, sl, cfg, bags=bags)
        parts.append(ex.scored(holdout_refits=(True,), validation=False)
                     .select("doc_id", F.lit("hash").alias("featurizer"), "num_features", "label", "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- cross-validation ------------------------------------------------------
def cv_predictions(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """Every validation prediction, written as a table partitioned by size."""
    folder = folder or work_folder(spark, "cv-predictions")
    scored = experiment(spark, data_dir, cfg).scored(holdout_refits=())
    (scored.select("lap", "doc_id", "num_features", "label", "prediction")
     .write.mode("overwrite").partitionBy("num_features").parquet(folder))
    return spark.read.parquet(folder).select("lap", "doc_id", "num_features", "label", "prediction")


def misclassified_documents(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    scored = experiment(spark, data_dir, cfg).scored(holdout_refits=())
    return (scored.where(F.col("prediction") != F.col("label"))
            .select("lap", "doc_id", "num_features", "label",
                    F.when(F.col("label") == 0, "fp").otherwise("fn").alias("error"),
                    (F.col("score_1") - F.col("score_0")).alias("margin")))


def cross_validate(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return experiment(spark, data_dir, cfg).cross_validate()


def pooled_cv_summary(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return experiment(spark, data_dir, cfg).pooled()


def holdout_evaluation(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return experiment(spark, data_dir, cfg).holdout()


def mean_cv_summary(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    cv = cross_validate(spark, data_dir, cfg)
    return cv.groupBy("num_features").agg(
        F.count(F.lit(1)).alias("n_laps"), F.avg("recall").alias("mean_recall"),
        F.avg("precision").alias("mean_precision"), F.avg("f1").alias("mean_f1"),
        F.avg("accuracy").alias("mean_accuracy"))


def results_report(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return experiment(spark, data_dir, cfg).report()


def lexicon_cross_validate(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    rows = LexiconExperiment(spark, mf, sl, cfg).phase_rows(holdout_refits=())
    return rows.select("phase", "lap", "num_features", "tp", "fp", "fn", "tn", "recall", "precision",
                       "f1", "accuracy")


def lap_vocabulary_coverage(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    lex = LexiconExperiment(spark, mf, sl, cfg)
    scored = lex.scored(holdout_refits=())
    return scored.groupBy("lap").agg(
        F.max("num_features").cast("long").alias("vocab_size"), F.count(F.lit(1)).alias("val_docs"),
        F.sum("tokens").cast("long").alias("val_tokens"), F.sum("oov_tokens").cast("long").alias("oov_tokens"),
        F.count_if(F.col("n_vocab") == 0).alias("zero_docs"))


# -- comparisons -----------------------------------------------------------
def signed_unsigned_comparison(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    bags = corpus_bags(mf, sl, cfg).checkpoint()
    out = None
    for signed in (True, False):
        rows = (HashExperiment(spark, mf, sl, cfg.with_(signed=signed), bags=bags).pooled()
                .select(F.lit(signed).alias("signed"), *SUMMARY).drop("n"))
        out = rows if out is None else out.unionByName(rows)
    return out


def stopword_ablation(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Pooled validation metrics with no stop words and with each stored stop list.

    The newest text of each document is stored once.  Its terms are then counted and
    hashed under one list after the other, so only the hashed vectors are kept of each.
    """
    mf, sl = inputs(spark, data_dir)
    names = sorted(r["list_name"] for r in sl.select("list_name").distinct().collect())
    docs = stored(mail.scan_corpus(mf, cfg.root, cfg.marker).select("doc_id", "fold", "label", "text"), "texts")
    out = None
    for label, name in [("none", None), *[(n, n) for n in names]]:
        vectors = stored(vectors_under(docs, sl, cfg.with_(stop_list=name)), "vectors")
        rows = (HashExperiment(spark, mf, sl, cfg.with_(stop_list=name), vectors=vectors).pooled()
                .select(F.lit(label).alias("stop_list"), *SUMMARY).drop("n"))
        out = rows if out is None else out.unionByName(rows)
    return out


def holdout_refit_comparison(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    ex = experiment(spark, data_dir, cfg)
    scored = ex.scored(holdout_refits=(False, True), validation=False)
    rows = summary_ratios(confusion(scored, ["refit", "num_features"]))
    return rows.select("refit", *SUMMARY).drop("n")


def hash_size_comparison(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Per pair of hash sizes, whether they really differ on the validation documents."""
    return selection.size_comparison(experiment(spark, data_dir, cfg).scored(holdout_refits=()), cfg.sizes)


def spam_threshold_choice(spark, data_dir, limit: float = 0.01, cfg=ExperimentConfig()) -> DataFrame:
    """Per hash size, the score threshold that flags at most a share ``limit`` of the validation ham, and its results."""
    ex = experiment(spark, data_dir, cfg)
    return selection.threshold_choice(ex.scored(holdout_refits=(False,)).checkpoint(), limit)


def forward_in_time_evaluation(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Per month and hash size, how a filter trained on all earlier mail does on that month's new mail."""
    return forward_evaluation(*inputs(spark, data_dir), cfg)


def metric_intervals(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Validation metrics per hash size with 95% intervals, which allow for mail from one sender being alike."""
    sender = mail.scan_corpus(read_table(spark, data_dir, "mail_files").drop("body").withColumn("body", F.lit("")), cfg.root, cfg.marker, extra=("sender",))
    unit = F.coalesce(F.concat(F.lit("sender "), "sender"), F.concat(F.lit("document "), "doc_id"))
    scored = experiment(spark, data_dir, cfg).scored(holdout_refits=())
    return intervals_of(scored.join(sender.select("doc_id", unit.alias("unit")), "doc_id"))


def semi_supervised_filter(spark, data_dir, size: int = 1000, rounds: int = 10, cfg=ExperimentConfig()) -> DataFrame:
    """Per round of learning from the unlabelled inbox, how the filter does on the test fold."""
    messages = stores.first_deliveries(read_table(spark, data_dir, "inbox_events")).select("message_id", "body")
    stop = stop_words_for(read_table(spark, data_dir, "stop_lists"), cfg.stop_list)
    return self_training(experiment(spark, data_dir, cfg.with_(sizes=(size,))), messages, stop, rounds)


def build_balanced_folds(spark, data_dir, folds: int = 10, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """Split the corpus anew into folds of like size and spam share, and write its documents by fold."""
    folder = folder or work_folder(spark, "folds")
    balanced_folds(documents(spark, data_dir, cfg).drop("fold"), folds).write.partitionBy("new_fold").parquet(folder)
    return spark.read.schema("doc_id string, label int, new_fold string").parquet(folder)


def best_hash_size(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    ex = experiment(spark, data_dir, cfg.with_(refit=False))
    best = (ex.pooled().orderBy(F.col("f1").desc(), F.col("num_features").asc()).limit(1)
            .select("num_features", F.col("f1").alias("cv_f1")))
    hold = ex.holdout(refit=False).select(
        "num_features", *[F.col(c).alias(f"holdout_{c}") for c in ("tp", "fp", "fn", "tn", "f1")])
    return best.join(hold, "num_features", "left")


def test_fold_rotation(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Pooled and hold-out rows with each fold in turn as the test fold, in one plan."""
    return experiment(spark, data_dir, cfg).rotation()


def refit_test_fold_rotation(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """The rotation with every test fold scored by a model refitted on all other folds."""
    ex = experiment(spark, data_dir, cfg)
    if len(ex.folds) < 3:
        raise ExperimentError("too_few_folds", f"{cfg.root} has {len(ex.folds)} folds, at least 3 are needed")
    return ex.rotation(refit=True)


# -- profiles --------------------------------------------------------------
def term_class_frequencies(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.term_class_frequencies(counts_of(spark, data_dir, cfg))


def top_class_terms(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.top_class_terms(counts_of(spark, data_dir, cfg))


def hash_collision_profile(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.hash_collision_profile(counts_of(spark, data_dir, cfg), cfg.sizes)


def all_zero_documents(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    from bayesmill.operators.features import hash_cells
    bags = bags_of(spark, data_dir, cfg)
    return profile.all_zero_documents(spread(bags), hash_cells(bags, cfg.sizes, signed=True))


def fold_profile(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return profile.fold_profile(mail.scan_corpus(mf, cfg.root, cfg.marker), stop_words_for(sl, cfg.stop_list))


def stopword_hits(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    stop = mail.scan_stopwords(sl, cfg.stop_list)
    terms = normalize_terms(tokenize(mail.scan_corpus(mf, cfg.root, cfg.marker)))
    return profile.stopword_hits(terms, stop)


def duplicate_texts(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.duplicate_texts(documents(spark, data_dir, cfg))


def leakage_check(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.leakage_check(documents(spark, data_dir, with_test_fold(spark, data_dir, cfg)), cfg.test_fold)


def unicode_term_counts(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    docs = mail.scan_corpus(mf, cfg.root, cfg.marker)
    return count_terms(docs, stop_words_for(sl, cfg.stop_list), pattern=UNICODE_WORD,
                       term_fn=unicode_term_of).select("doc_id", "fold", "label", "term", "n")


def approx_distinct_terms(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.approx_distinct_terms(counts_of(spark, data_dir, cfg))


def approx_top_terms(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.approx_top_terms(counts_of(spark, data_dir, cfg))


def approx_length_quantiles(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return profile.approx_length_quantiles(counts_of(spark, data_dir, cfg))


def spam_indicative_terms(spark, data_dir, cfg=ExperimentConfig(), k: int = 20) -> DataFrame:
    """Vocabulary terms whose exact-vocabulary weights most favour spam, and ham."""
    mf, sl = inputs(spark, data_dir)
    lex = LexiconExperiment(spark, mf, sl, cfg)
    terms = lex.full_model_terms()
    odds = terms.where(F.col("t0").isNotNull() & F.col("t1").isNotNull()).select(
        "term", (F.col("t1") - F.col("t0")).alias("log_odds"))
    spam = profile.ranked(odds, [F.col("log_odds").desc(), F.col("term").asc()], k).withColumn("direction", F.lit("spam"))
    ham = profile.ranked(odds, [F.col("log_odds").asc(), F.col("term").asc()], k).withColumn("direction", F.lit("ham"))
    return spam.unionByName(ham).select("direction", F.col("rank").cast("int"), "term", "log_odds")


def spam_indicative_buckets(spark, data_dir, cfg=ExperimentConfig(), k: int = 10) -> DataFrame:
    """Per size, the buckets whose weights most favour spam, with the terms hashed into them."""
    ex = experiment(spark, data_dir, cfg)
    model = ex.models(with_all=True, laps=[])
    odds = model.where(F.col("t0").isNotNull() & F.col("t1").isNotNull()).select(
        "num_features", "idx", (F.col("t1") - F.col("t0")).alias("log_odds"))
    # At most sum(sizes) rows per window: bounded by the parameters.
    w = Window.partitionBy("num_features").orderBy(F.col("log_odds").desc(), F.col("idx").asc())
    top = odds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    terms = (counts_of(spark, data_dir, cfg).select("term").distinct()
             .select("term", term_hash("term").alias("_h"),
                     F.explode(F.array(*[F.lit(s) for s in cfg.sizes])).alias("num_features"))
             .select("term", "num_features", (F.col("_h") % F.col("num_features")).alias("idx")))
    in_top = (terms.join(F.broadcast(top.select("num_features", "idx")), ["num_features", "idx"])
              .groupBy("num_features", "idx").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    return (top.join(in_top, ["num_features", "idx"], "left")
            .select("num_features", F.col("rank").cast("int"), "idx", "log_odds",
                    F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


def near_duplicate_pairs(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    return find_near_duplicates(bags_of(spark, data_dir, cfg))


def sender_spam_rates(spark, data_dir, cfg=ExperimentConfig()) -> DataFrame:
    """Per sender of the corpus documents: spam share and the number of folds reached."""
    docs = mail.scan_corpus(read_table(spark, data_dir, "mail_files"), cfg.root, cfg.marker, extra=("sender",))
    return profile.sender_spam_rates(docs)


# -- stored tables and whole runs -----------------------------------------
def feature_store_build(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return stores.build_feature_store(spark, mf, sl, cfg, folder or work_folder(spark, "features"))


def model_store_build(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return stores.build_model_store(spark, mf, sl, cfg, folder or work_folder(spark, "model"))


def scored_inbox(spark, data_dir, model: DataFrame, size: int, cfg=ExperimentConfig(), also=None) -> DataFrame:
    """The first delivery of each incoming message with its scores under a stored model."""
    messages = stores.first_deliveries(read_table(spark, data_dir, "inbox_events"))
    stop = stop_words_for(read_table(spark, data_dir, "stop_lists"), cfg.stop_list)
    return stores.score_messages(messages, model, stop, size, cfg.signed, also=also)


def stored_model(spark, data_dir, size: int, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """The production model of this corpus and configuration in ``folder``, which is built first when missing."""
    folder = folder or work_folder(spark, "model")
    return stores.build_model_store(spark, *inputs(spark, data_dir), cfg.with_(sizes=(size,)), folder)


def classified_inbox(spark, data_dir, size: int = 1000, cfg=ExperimentConfig(),
                     model_folder: str | None = None, out_folder: str | None = None) -> DataFrame:
    """Score each message once with the stored model; returns the predictions table with sender."""
    scored = scored_inbox(spark, data_dir, stored_model(spark, data_dir, size, cfg, model_folder), size, cfg)
    out_folder = out_folder or work_folder(spark, "inbox-predictions")
    (scored.select("message_id", "event_id", "mailbox", "received_at", "sender", "n_terms", "prediction")
     .write.mode("overwrite").parquet(out_folder))
    return spark.read.parquet(out_folder)


def explain_flagged_messages(spark, data_dir, size: int = 1000, cfg=ExperimentConfig(),
                             model_folder: str | None = None) -> DataFrame:
    """For each message flagged as spam, the five buckets that speak most for it and the message's terms in them."""
    model = stored_model(spark, data_dir, size, cfg, model_folder)
    flagged = scored_inbox(spark, data_dir, model, size, cfg, {"reasons": stores.spam_reasons()}).where("prediction = 1")
    return (flagged.select("message_id", F.posexplode("reasons").alias("pos", "r"))
            .select("message_id", (F.col("pos") + 1).alias("rank"), "r.idx", "r.value", (-F.col("r.against")).alias("contribution"), "r.terms"))


def disguised_spam_terms(spark, data_dir, share: float = 0.01, factor: float = 2.0, size: int = 1000, cfg=ExperimentConfig()) -> DataFrame:
    """Words of incoming mail that the corpus lacks and that differ from a spam word by one character."""
    model = stored_model(spark, data_dir, size, cfg)
    messages = scored_inbox(spark, data_dir, model, size, cfg, {"terms": F.flatten(F.collect_list("terms"))})
    return disguised_terms(counts_of(spark, data_dir, cfg), messages, share, factor)


def calibrated_inbox(spark, data_dir, size: int = 1000, cfg=ExperimentConfig()) -> DataFrame:
    """Each incoming message with a spam probability calibrated on validation mail."""
    cfg = cfg.with_(sizes=(size,))
    messages = scored_inbox(spark, data_dir, stored_model(spark, data_dir, size, cfg), size, cfg)
    found = calibrated(messages, experiment(spark, data_dir, cfg).scored(holdout_refits=()))
    columns = "message_id string, event_id bigint, mailbox string, received_at timestamp, margin double, probability double"
    return spark.createDataFrame([], columns) if found is None else found.select(*[c.split()[0] for c in columns.split(", ")])


def release_spam_filter(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """Choose hash size and threshold on validation mail, train on all labelled mail, and sort the inbox.

    ``folder`` receives the released model, its settings and the sorted messages.
    """
    folder = folder or work_folder(spark, "release")
    choices = spam_threshold_choice(spark, data_dir, cfg=cfg).where("phase = 'validation'")
    best = choices.orderBy(F.col("recall").desc(), "num_features").select("num_features", "threshold").limit(1).collect()
    if not best:
        raise ExperimentError("no_threshold", "there is no validation ham to choose a threshold on")
    size, threshold = best[0]
    model = stored_model(spark, data_dir, size, cfg, f"{folder}/model")
    spark.createDataFrame(best, "num_features int, threshold double").write.parquet(f"{folder}/settings")
    where = F.when(F.col("margin") > threshold, "spam").otherwise("inbox")
    (scored_inbox(spark, data_dir, model, size, cfg).withColumn("margin", selection.margin())
     .select("message_id", "event_id", "mailbox", "received_at", F.lit(size).alias("num_features"), "margin", where.alias("folder"))
     .write.parquet(f"{folder}/messages"))
    return spark.read.parquet(f"{folder}/messages")


def classify_inbox(spark, data_dir) -> DataFrame:
    return classified_inbox(spark, data_dir).select("message_id", "event_id", "mailbox", "received_at",
                                                    "n_terms", "prediction")


def inbox_sender_summary(spark, data_dir) -> DataFrame:
    return classified_inbox(spark, data_dir).groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("prediction") == 1).alias("n_spam"),
        F.count_distinct("mailbox").alias("n_mailboxes"), F.min("received_at").alias("first_seen"))


def inbox_mailbox_summary(spark, data_dir) -> DataFrame:
    """Per mailbox: messages received (one per message id), spam flagged and distinct senders.

    Mailboxes are skewed; the counts combine map-side and the distinct senders
    are counted after a (mailbox, sender) pre-aggregation, so a busy mailbox
    never gathers its rows in one task.
    """
    return classified_inbox(spark, data_dir).groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("prediction") == 1).alias("n_spam"),
        F.count_distinct("sender").alias("n_senders"))


def model_incremental_update(spark, data_dir, cutoff: str = "2026-04-01 00:00:00",
                             cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    """Store the model of the files before ``cutoff``, then fold in the later files without reading the old texts."""
    mf, sl = inputs(spark, data_dir)
    folder, at = folder or work_folder(spark, "incremental"), F.to_timestamp(F.lit(cutoff))
    stores.update_model(spark, mf.where(F.col("modified_at") < at), sl, cfg, folder)
    return stores.update_model(spark, mf.where(F.col("modified_at") >= at), sl, cfg, folder)


def resumable_cross_validate(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return stores.resumable_cross_validate(spark, mf, sl, cfg, folder or work_folder(spark, "cv"))


def corpus_ingest(spark, data_dir, roots=("mailcorpus/bare", "mailcorpus/lemm")) -> DataFrame:
    folder = work_folder(spark, "ingest")
    ingest_plan.ingest(read_table(spark, data_dir, "mail_files"), list(roots), f"{folder}/documents",
                       f"{folder}/quarantine")
    return ingest_plan.read_ingested(spark, f"{folder}/documents", f"{folder}/quarantine")


def corpus_upsert(spark, data_dir, root: str = "mailcorpus/bare", n_batches: int = 3) -> DataFrame:
    """Merge mail_files into a documents table in batches, newest months first.

    Merging the later batches first makes every earlier batch arrive late,
    which exercises the rule that older versions never replace newer ones.
    """
    mf = read_table(spark, data_dir, "mail_files")
    folder = work_folder(spark, "documents")
    month = F.month("modified_at")
    batch_of = F.pmod(month, F.lit(n_batches))
    for b in reversed(range(n_batches)):
        ingest_plan.upsert(spark, mf.where(batch_of == b), folder, root)
    return ingest_plan.read_documents(spark, folder)


def write_results(spark, data_dir, run_id: str = "run-1", cfg=ExperimentConfig(),
                  folder: str | None = None) -> DataFrame:
    from bayesmill.sources.results import append_results
    folder = folder or work_folder(spark, "results")
    append_results(results_report(spark, data_dir, cfg), folder, run_id)
    return read_results(spark, folder)


def bayes_spam_experiment(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None,
                          run_id: str = "run-1") -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return runs.spam_experiment(spark, mf, sl, cfg, folder or work_folder(spark, "results"), run_id)


def mail_folder_experiment(spark, folder: str, stop_file: str | None = None, cfg=ExperimentConfig(),
                           results: str | None = None, run_id: str = "run-1") -> DataFrame:
    """The whole run on a mail folder tree and a stop-word file on disk (none: no stop words).

    A missing file or folder, an unknown test fold and fewer than three folds are refused
    before any training, and nothing is appended then.
    """
    lines = (spark.read.text(stop_file).select(F.lit("file").alias("list_name"), F.lit(1).alias("line_no"), F.col("value").alias("line"))
             if stop_file else spark.createDataFrame([], STOP_LISTS_SCHEMA))
    cfg = cfg.with_(stop_list=None if lines.isEmpty() else "file")
    return runs.spam_experiment(spark, mail.read_folder_tree(spark, folder, cfg.root), lines, cfg,
                                results or work_folder(spark, "results"), run_id)


def experiment_batch(spark, data_dir, folder: str | None = None) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return runs.run_batch(spark, mf, sl, read_table(spark, data_dir, "experiments"),
                          folder or work_folder(spark, "batch"))


def report_text_file(spark, data_dir, cfg=ExperimentConfig(), folder: str | None = None) -> DataFrame:
    mf, sl = inputs(spark, data_dir)
    return runs.write_report_file(spark, mf, sl, cfg, folder or work_folder(spark, "report"))


# -- streams -----------------------------------------------------------------
def corpus_stream(spark, data_dir, cfg=ExperimentConfig()):
    sl = read_table(spark, data_dir, "stop_lists")
    return run_corpus_stream(spark, data_dir, "mail_files.parquet", work_folder(spark, "corpus-stream"),
                             stop_words_for(sl, cfg.stop_list), cfg.root)


def stream_corpus_ingest(spark, data_dir) -> DataFrame:
    return corpus_stream(spark, data_dir).documents()


def stream_term_counts(spark, data_dir) -> DataFrame:
    return corpus_stream(spark, data_dir).term_counts()


def stream_corpus_stats(spark, data_dir) -> DataFrame:
    return corpus_stream(spark, data_dir).stats()


def inbox_stream(spark, data_dir, size: int = 1000, cfg=ExperimentConfig()):
    mf, sl = inputs(spark, data_dir)
    model_folder = work_folder(spark, "model")
    model = stores.build_model_store(spark, mf, sl, cfg.with_(sizes=(size,)), model_folder)
    return run_inbox_stream(spark, data_dir, "inbox_events.parquet", work_folder(spark, "inbox-stream"), model,
                            stop_words_for(sl, cfg.stop_list), size)


def stream_classify_inbox(spark, data_dir) -> DataFrame:
    return inbox_stream(spark, data_dir).predictions_table()


def stream_inbox_hourly(spark, data_dir) -> DataFrame:
    return inbox_stream(spark, data_dir).hourly_table()



def mailbox_spam_alarms(spark, data_dir, slack: float = 0.1, limit: float = 3.0, size: int = 1000, cfg=ExperimentConfig()) -> DataFrame:
    """Messages at which the spam share of their mailbox had risen above its usual level, from the inbox as a stream."""
    stop = stop_words_for(read_table(spark, data_dir, "stop_lists"), cfg.stop_list)
    stream = AlarmStream(spark, work_folder(spark, "alarms"), stored_model(spark, data_dir, size, cfg), stop, size, cfg.signed, slack, limit)
    return run_alarm_stream(stream, data_dir, "inbox_events.parquet").alarms()
