"""Physical-plan checks: the scale properties the jobs are written for."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from bayesmill import jobs
from bayesmill.config import ExperimentConfig
from bayesmill.operators.text import term_bags_by_stop_list
from bayesmill.plans.experiment import HashExperiment
from bayesmill.plans.selftraining import MODEL, bucket_shares


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_batch_plans_have_no_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    for job in (jobs.term_counts_job, jobs.hash_feature_grid_job, jobs.results_report,
                jobs.lexicon_cross_validate, jobs.classify_inbox, jobs.near_duplicate_pairs):
        text = plan_text(job(spark, d))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_scan_prunes_columns_and_pushes_the_root_filter(spark, data_root):
    text = plan_text(jobs.term_counts_job(spark, f"{data_root}/sf0.01"))
    assert "StringStartsWith(path,mailcorpus/bare/)" in text
    assert "ReadSchema: struct<path:string,modified_at:timestamp,body:string>" in text


def test_term_counts_shuffle_text_once(spark, data_root):
    """Only the newest-version step exchanges rows; counting runs where documents sit."""
    text = plan_text(jobs.term_counts_job(spark, f"{data_root}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(path" in text


def test_hashed_features_need_no_second_exchange(spark, data_root):
    text = plan_text(jobs.hash_feature_grid_job(spark, f"{data_root}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 1


def test_lap_models_are_broadcast(spark, data_root):
    ex = jobs.experiment(spark, f"{data_root}/sf0.01")
    text = plan_text(ex.scored())
    assert re.search(r"BroadcastHashJoin \[model#\d+, num_features#\d+, idx#\d+L\]", text)


def test_profiles_read_the_text_once(spark, data_root):
    for job in (jobs.corpus_stats_job, jobs.fold_profile):
        text = plan_text(job(spark, f"{data_root}/sf0.01"))
        assert text.count("FileScan parquet") == 1, job.__name__


def test_terms_are_counted_and_hashed_inside_their_document(spark, data_root):
    """No aggregation over the occurrences or buckets of a corpus, which would be sorted on disk."""
    text = plan_text(jobs.hash_feature_grid_job(spark, f"{data_root}/sf0.01"))
    assert not re.search(r"Aggregate\(keys=\[[^]]*(idx|term)#", text)


def test_experiments_hash_inside_each_document(spark, data_root):
    """The text is shuffled once, and no hashed cell is grouped before it is stored."""
    mail, stop = jobs.inputs(spark, f"{data_root}/sf0.01")
    text = plan_text(HashExperiment(spark, mail, stop, ExperimentConfig(), materialize=False).cells)
    assert text.count("Exchange") == 1 and not re.search(r"Aggregate\(keys=\[[^]]*(idx|term)#", text)


def test_rotation_sorts_no_cells(spark, data_root):
    assert "SortAggregate" not in plan_text(jobs.test_fold_rotation(spark, f"{data_root}/sf0.01"))


def test_refitted_rotation_sorts_no_cells(spark, data_root):
    assert "SortAggregate" not in plan_text(jobs.refit_test_fold_rotation(spark, f"{data_root}/sf0.01"))


def test_probabilities_of_messages_are_computed_before_their_buckets_are_spread(spark):
    vectors = spark.range(3).select(F.array(F.struct(F.lit(0).cast("long").alias("idx"), F.col("id").alias("value"))).alias("buckets"))
    text = plan_text(bucket_shares(vectors, spark.createDataFrame([(0, -1.0, -1.0, [-1.0], [-2.0])], MODEL)))
    assert "EXP(" not in text[:text.index("Generate")] and "EXP(" in text


def test_stop_lists_are_compared_inside_each_document(spark, data_root):
    words = spark.createDataFrame([("x", "the")], "stop_list string, word string")
    text = plan_text(term_bags_by_stop_list(jobs.documents(spark, f"{data_root}/sf0.01"), words, ["none", "x"]))
    assert text.count("Exchange") == 1 and "Join" not in text


def test_reports_score_each_document_once(spark, data_root):
    """The pooled rows are sums of the laps' rows, not a second pass over the corpus."""
    d = f"{data_root}/sf0.01"
    hashed, rotated = plan_text(jobs.results_report(spark, d)), plan_text(jobs.refit_test_fold_rotation(spark, d))
    assert len(re.findall(r"Join \[model#\d+, num_features#\d+, idx#\d+L\]", hashed)) == 1
    assert len(re.findall(r"Join \[fold#\d+, num_features#\d+, idx#\d+L\]", rotated)) == 1


def test_forward_evaluation_stores_vectors_compressed(spark, data_root):
    text = plan_text(jobs.forward_in_time_evaluation(spark, f"{data_root}/sf0.01"))
    assert re.search(r"FileScan parquet \[[^]]*buckets#", text)
