"""Every job with a DuckDB statement returns exactly the statement's rows at sf0.01."""

from __future__ import annotations

import pytest

from bayesmill import jobs
from bayesmill.expected_sql import STATEMENTS
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = {
    "scan_corpus": jobs.scan_corpus,
    "scan_stopwords": jobs.scan_stopwords,
    "label_from_name": jobs.label_from_name,
    "tokenize": jobs.tokenize_job,
    "normalize_terms": jobs.normalize_terms_job,
    "remove_stopwords": jobs.remove_stopwords_job,
    "term_counts": jobs.term_counts_job,
    "corpus_stats": jobs.corpus_stats_job,
    "build_vocabulary": jobs.build_vocabulary_job,
    "holdout_split": jobs.holdout_split,
    "hash_features_signed": jobs.hash_features_signed,
    "hash_features_unsigned": jobs.hash_features_unsigned,
    "hash_feature_grid": jobs.hash_feature_grid_job,
    "union_folds": jobs.union_folds,
    "lexicon_features": jobs.lexicon_features_job,
    "fold_training_sets": jobs.fold_training_sets,
    "train_naive_bayes": jobs.train_naive_bayes,
    "document_scores": jobs.document_scores,
    "predict": jobs.predict,
    "confusion_matrix": jobs.confusion_matrix,
    "cv_predictions": jobs.cv_predictions,
    "misclassified_documents": jobs.misclassified_documents,
    "cross_validate": jobs.cross_validate,
    "pooled_cv_summary": jobs.pooled_cv_summary,
    "holdout_evaluation": jobs.holdout_evaluation,
    "mean_cv_summary": jobs.mean_cv_summary,
    "results_report": jobs.results_report,
    "term_class_frequencies": jobs.term_class_frequencies,
    "top_class_terms": jobs.top_class_terms,
    "hash_collision_profile": jobs.hash_collision_profile,
    "all_zero_documents": jobs.all_zero_documents,
    "fold_profile": jobs.fold_profile,
    "stopword_hits": jobs.stopword_hits,
    "duplicate_texts": jobs.duplicate_texts,
    "leakage_check": jobs.leakage_check,
    "lexicon_cross_validate": jobs.lexicon_cross_validate,
    "lap_vocabulary_coverage": jobs.lap_vocabulary_coverage,
    "spam_indicative_terms": jobs.spam_indicative_terms,
    "unicode_term_counts": jobs.unicode_term_counts,
    "classify_inbox": jobs.classify_inbox,
    "inbox_sender_summary": jobs.inbox_sender_summary,
    "holdout_refit_comparison": jobs.holdout_refit_comparison,
    "best_hash_size": jobs.best_hash_size,
    "signed_unsigned_comparison": jobs.signed_unsigned_comparison,
    "classification_metrics": jobs.classification_metrics_job,
    "train_and_test": jobs.train_and_test,
    "stopword_ablation": jobs.stopword_ablation,
    "sender_spam_rates": jobs.sender_spam_rates,
    "model_store_build": jobs.model_store_build,
    "model_incremental_update": jobs.model_incremental_update,
    "feature_store_build": jobs.feature_store_build,
    "resumable_cross_validate": jobs.resumable_cross_validate,
    "bayes_spam_experiment": jobs.bayes_spam_experiment,
    "write_results": jobs.write_results,
    "corpus_ingest": jobs.corpus_ingest,
    "corpus_upsert": jobs.corpus_upsert,
    "stream_corpus_ingest": jobs.stream_corpus_ingest,
    "stream_term_counts": jobs.stream_term_counts,
    "stream_corpus_stats": jobs.stream_corpus_stats,
    "spam_indicative_buckets": jobs.spam_indicative_buckets,
    "test_fold_rotation": jobs.test_fold_rotation,
    "inbox_mailbox_summary": jobs.inbox_mailbox_summary,
    "hash_size_comparison": jobs.hash_size_comparison,
    "spam_threshold_choice": jobs.spam_threshold_choice,
    "release_spam_filter": jobs.release_spam_filter,
    "explain_flagged_messages": jobs.explain_flagged_messages,
    "disguised_spam_terms": jobs.disguised_spam_terms,
    "forward_in_time_evaluation": jobs.forward_in_time_evaluation,
}


def test_stopword_ablation_matches_sql(spark, data_root):
    """The ablation statement names the stop lists of the test tables, so it is checked here."""
    from bayesmill.expected_sql import STOPWORD_ABLATION_SQL
    data_dir = f"{data_root}/sf0.01"
    got = rows_of_spark(jobs.stopword_ablation(spark, data_dir))
    want = rows_of_duck(duck(data_dir), STOPWORD_ABLATION_SQL)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}" if folder != "odd" else f"{data_root.rstrip('/')}/odd"
    got = rows_of_spark(JOBS[name](spark, data_dir))
    want = rows_of_duck(duck(data_dir), STATEMENTS[name])
    assert got == want, diff(got, want)
