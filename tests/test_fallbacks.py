"""Past their size bounds, joins switch from broadcasts and inline sets to shuffles;
the answers must not change."""

from __future__ import annotations

import re

from bayesmill import jobs
from bayesmill.operators import bayes, text
from tests.compare import rows_of_spark


# The scorer's join of cells with models, on (model, num_features, idx).
SCORER_BROADCAST = re.compile(r"BroadcastHashJoin \[model#\d+, num_features#\d+, idx#\d+L\]")


def test_shuffled_models_give_the_same_report(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.01"
    want = rows_of_spark(jobs.results_report(spark, d))
    monkeypatch.setattr(bayes, "MAX_BROADCAST_MODEL_ROWS", 0)
    # Spark would still broadcast a table this small on its own estimate; turn that off too.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        ex = jobs.experiment(spark, d)
        plan = ex.scored()._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [model" in plan
        assert not SCORER_BROADCAST.search(plan)
        assert rows_of_spark(ex.report()) == want
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_stop_words_by_anti_join_give_the_same_counts(spark, data_root, monkeypatch):
    d = f"{data_root}/odd"
    want = rows_of_spark(jobs.term_counts_job(spark, d))
    monkeypatch.setattr(text, "MAX_INLINE_STOPWORDS", 0)
    df = jobs.term_counts_job(spark, d)
    assert "LeftAnti" in df._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(df) == want
