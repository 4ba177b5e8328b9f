"""Hash sizes compared and thresholds chosen on hand-worked scores, and a filter tested forward in time."""

from __future__ import annotations

import datetime as dt
from bayesmill.plans.selection import size_comparison, threshold_choice


def test_sizes_are_compared_on_documents_that_one_gets_right(spark):
    right = {"a": (1, 1), "b": (0, 1), "c": (0, 1), "d": (0, 0), "e": (1, 0)}
    rows = [(d, size, 1, ok) for d, both in right.items() for size, ok in zip((10, 20), both)]
    scored = spark.createDataFrame(rows, "doc_id string, num_features int, label int, prediction int")
    assert [tuple(r) for r in size_comparison(scored, (10, 20)).collect()] == [(10, 20, 1, 1, 2, 1, 1 / 3, False)]
    assert [tuple(r) for r in size_comparison(scored.where("false"), (10, 20)).collect()] == [(10, 20, 0, 0, 0, 0, 0.0, False)]
    assert size_comparison(scored, (10,)).count() == 0


def test_threshold_is_the_smallest_that_spares_enough_ham(spark):
    ham = [-3.0, -1.5, -1.25, -1.25, 0.5, 2.0, 2.0, 7.0, -9.0, -9.0]
    rows = [("lap", 0, m) for m in ham] + [("lap", 1, 2.0), ("lap", 1, 2.5), ("lap", 1, None), ("holdout", 1, 3.0), ("holdout", 0, 2.0)]
    scored = spark.createDataFrame([(5, p, label, 0.0, m) for p, label, m in rows],
                                   "num_features int, phase string, label int, score_0 double, score_1 double")
    for limit, threshold, flagged in [(0.0, 7.0, 0), (0.1, 2.0, 1), (0.2, 2.0, 1), (0.3, 0.5, 3), (0.5, -1.25, 4), (0.99, -9.0, 8)]:
        found = {r.phase: r for r in threshold_choice(scored, limit).collect()}
        assert (found["validation"].threshold, found["validation"].fp) == (threshold, flagged)
    found = {r.phase: tuple(r)[3:7] for r in threshold_choice(scored, 0.1).collect()}
    assert found == {"validation": (1, 1, 1, 9), "holdout": (1, 0, 0, 1)}
    assert threshold_choice(scored.where("label = 1")).count() == 0
