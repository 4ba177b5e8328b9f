"""Inputs that are larger, laid out differently or named unusually give the same answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bayesmill import jobs
from bayesmill.config import ExperimentConfig
from bayesmill.plans.experiment import ExperimentError
from bayesmill.sources.mail import path_below, read_folder_tree, scan_corpus
from tests.compare import rows_of_spark
from tests.helpers import MINI, mail_files, stop_lists


def long_list(spark):
    return spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("word")).union(
        spark.createDataFrame([("cash",), ("wins",)], "word string"))


def test_streams_read_table_folders(spark, data_root, tmp_path):
    for name in ("mail_files", "stop_lists", "inbox_events"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows_of_spark(jobs.stream_corpus_ingest(spark, str(tmp_path))) == rows_of_spark(jobs.scan_corpus(spark, str(tmp_path)))
    columns = ["message_id", "prediction"]
    want = rows_of_spark(jobs.classify_inbox(spark, str(tmp_path)).select(*columns))
    assert want and rows_of_spark(jobs.stream_classify_inbox(spark, str(tmp_path)).select(*columns)) == want


TEST_FOLD_JOBS = [
    jobs.build_vocabulary_job, jobs.lexicon_features_job, jobs.holdout_split, jobs.union_folds, jobs.fold_training_sets, jobs.train_naive_bayes,
    jobs.document_scores, jobs.predict, jobs.confusion_matrix, jobs.classification_metrics_job, jobs.cv_predictions, jobs.misclassified_documents,
    jobs.cross_validate, jobs.pooled_cv_summary, jobs.holdout_evaluation, jobs.mean_cv_summary, jobs.results_report, jobs.lexicon_cross_validate,
    jobs.lap_vocabulary_coverage, jobs.signed_unsigned_comparison, jobs.stopword_ablation, jobs.holdout_refit_comparison, jobs.hash_size_comparison,
    jobs.spam_threshold_choice, jobs.best_hash_size, jobs.leakage_check, jobs.spam_indicative_terms, jobs.spam_indicative_buckets,
    jobs.release_spam_filter, jobs.write_results, jobs.bayes_spam_experiment, jobs.resumable_cross_validate, jobs.report_text_file]


@pytest.fixture(scope="module")
def mini_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mini"))
    mail_files(spark, MINI).write.parquet(f"{folder}/mail_files.parquet")
    stop_lists(spark, ["the"]).write.parquet(f"{folder}/stop_lists.parquet")
    return folder


def test_unknown_test_folds_are_refused(spark, mini_tables):
    cfg = ExperimentConfig(test_fold="part99", sizes=(4,), stop_list="x")
    for job in [*TEST_FOLD_JOBS, lambda spark, folder, cfg: jobs.train_and_test(spark, folder, cfg=cfg)]:
        with pytest.raises(ExperimentError, match="no_test_fold"):
            job(spark, mini_tables, cfg=cfg)


def test_validation_sets_and_features_by_hand(spark, mini_tables):
    cfg = ExperimentConfig(sizes=(4,), stop_list="x")
    rows = lambda df, *columns: {tuple(r) for r in df.select(*columns).collect()}
    train = ["part2/spmsg1", "part2/msg2", "part3/spmsg2", "part3/msg4", "part4/spmsg3", "part4/msg5"]
    name = F.regexp_extract("doc_id", r"bare/(.*)\.txt", 1)
    roles = rows(jobs.holdout_split(spark, mini_tables, cfg), name, "role")
    assert roles == {(d, "train") for d in train} | {("part1/spmsg1", "test"), ("part1/msg1", "test")}
    laps = rows(jobs.fold_training_sets(spark, mini_tables, cfg), "lap", name)
    assert laps == {(lap, d) for lap in ("part2", "part3", "part4") for d in train if not d.startswith(lap)}
    # The cells of spmsg2 are all zero.
    assert rows(jobs.union_folds(spark, mini_tables, cfg), name, "idx", "value") == {
        ("part2/spmsg1", 0, 3), ("part2/msg2", 1, 2), ("part3/msg4", 1, 1), ("part4/spmsg3", 0, 2), ("part4/spmsg3", 2, 1),
        ("part4/msg5", 1, 1), ("part4/msg5", 2, 1)}
    # Vocabulary: agenda, cash, free, meeting, note, prize, win.
    lexicon = jobs.lexicon_features_job(spark, mini_tables, cfg)
    assert rows(lexicon.where("fold = 'part1'"), name, "num_features", "idx", "value") == {
        ("part1/spmsg1", 7, 5, 1), ("part1/spmsg1", 7, 6, 2), ("part1/msg1", 7, 3, 1), ("part1/msg1", 7, 4, 1)}
    assert rows(lexicon.where("fold = 'part2'"), name, "idx", "value") == {
        ("part2/spmsg1", 1, 2), ("part2/spmsg1", 2, 1), ("part2/msg2", 0, 1), ("part2/msg2", 3, 3)}
    tested = jobs.train_and_test(spark, mini_tables, size=4, cfg=cfg)
    assert rows(tested, name, "featurizer", "num_features", "label", "prediction") == {
        (d, f, n, label, label) for f, n in (("lexicon", 7), ("hash", 4)) for d, label in (("part1/spmsg1", 1), ("part1/msg1", 0))}
    mean = jobs.mean_cv_summary(spark, mini_tables, cfg).first()
    # The laps have an F1 of 1, 0 and 1, and accuracies of 1, 0.5 and 1.
    assert (mean.n_laps, mean.mean_f1, mean.mean_accuracy) == (3, pytest.approx(2 / 3), pytest.approx(5 / 6))


def test_a_model_store_of_another_configuration_is_not_used(spark, mini_tables, tmp_path):
    from bayesmill.sources.tables import INBOX_EVENTS_SCHEMA
    inbox = [(1, None, None, "a", "m", None, None, "free cash"), (2, None, None, "b", "m", None, None, "meeting notes"), (3, None, None, "c", "m", None, None, None)]
    spark.createDataFrame(inbox, INBOX_EVENTS_SCHEMA).write.mode("overwrite").parquet(f"{mini_tables}/inbox_events.parquet")
    cfg, store = ExperimentConfig(sizes=(4,), stop_list="x"), f"{tmp_path}/model"
    jobs.model_store_build(spark, mini_tables, cfg, store)
    for size, signed in ((1000, True), (1000, False), (4, False), (1000, True)):
        changed = cfg.with_(signed=signed)
        got = jobs.classified_inbox(spark, mini_tables, size, changed, model_folder=store)
        assert rows_of_spark(got) == rows_of_spark(jobs.classified_inbox(spark, mini_tables, size, changed))
        assert {r.message_id: r.prediction for r in got.collect()} == {"a": 1, "b": 0, "c": 0}


def test_an_empty_inbox_has_no_hours(spark, mini_tables, tmp_path):
    from bayesmill.sources.tables import INBOX_EVENTS_SCHEMA
    for name in ("mail_files", "stop_lists"):
        spark.read.parquet(f"{mini_tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], INBOX_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/inbox_events.parquet")
    assert jobs.stream_inbox_hourly(spark, str(tmp_path)).count() == 0


def test_folder_trees_with_unusual_names(spark, tmp_path):
    names = {"a+b.txt", "a b.txt", "50%.txt", "x(1).txt"}
    folder = tmp_path / "m[1] (2) +é" / "part1"
    folder.mkdir(parents=True)
    for name in names:
        (folder / name).write_text(name)
    docs = scan_corpus(read_folder_tree(spark, str(folder.parent), "r"), "r").collect()
    assert {(d.doc_id, d.text) for d in docs} == {(f"r/part1/{n}", n) for n in names}
    uri = spark.range(1).select(path_below(F.lit("hdfs://host:8020/mail/in/part1/a%20b+.txt"), "/mail/in/").alias("p"))
    assert uri.first().p == "part1/a b+.txt"
    uri = spark.range(1).select(path_below(F.lit("s3a://mail/mail/part1/x.txt"), "/mail/").alias("p"))
    assert uri.first().p == "part1/x.txt"


def test_refitted_rotation_scores_every_document_once(spark, data_root):
    d, cfg = f"{data_root}/sf0.001", ExperimentConfig(sizes=(100,))
    rows = jobs.refit_test_fold_rotation(spark, d, cfg).collect()
    pooled = rows_of_spark(jobs.test_fold_rotation(spark, d, cfg).where("phase = 'pooled'"))
    assert rows_of_spark(jobs.refit_test_fold_rotation(spark, d, cfg).where("phase = 'pooled'")) == pooled
    n_docs = jobs.term_counts_job(spark, d, cfg).select("doc_id").distinct().count()
    assert sum(r.tp + r.fp + r.fn + r.tn for r in rows if r.phase == "holdout") == n_docs
