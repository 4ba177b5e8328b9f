"""Hashing, Naive Bayes and metrics on hand-worked cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bayesmill.config import ExperimentConfig
from bayesmill.operators import bayes
from bayesmill.operators.features import hash_cells
from bayesmill.operators.metrics import classification_metrics
from bayesmill.plans.experiment import HashExperiment
from tests.helpers import MINI, mail_files, stop_lists

# Made-up bags of words worked by hand at 4 buckets.
BAGS = {"d1": {"cash": 2, "win": 3, "prize": 1, "note": 1},
        "d2": {"cash": 2, "free": 1, "agenda": 1},
        "d3": {"cash": 1, "win": 1}}


def bag_counts(spark):
    rows = [(d, "f", 1, t, n) for d, bag in BAGS.items() for t, n in bag.items()]
    return spark.createDataFrame(rows, "doc_id string, fold string, label int, term string, n bigint")


def vectors(cells):
    out = {}
    for r in cells.collect():
        out.setdefault(r["doc_id"], [0, 0, 0, 0])[r["idx"]] = r["value"]
    return out


def test_term_hash_value(spark):
    from bayesmill.functions.text import term_hash
    assert spark.range(1).select(term_hash(F.lit("cash"))).first()[0] == 663583276814422536


def test_unsigned_and_signed_hashing(spark):
    counts = bag_counts(spark)
    assert vectors(hash_cells(counts, [4], signed=False)) == {"d1": [5, 0, 2, 0], "d2": [3, 1, 0, 0], "d3": [2, 0, 0, 0]}
    assert vectors(hash_cells(counts, [4], signed=True)) == {"d1": [1, 0, 0, 0], "d2": [3, 1, 0, 0], "d3": [0, 0, 0, 0]}


def test_all_zero_document_keeps_a_cell(spark):
    cells = hash_cells(bag_counts(spark), [4], signed=True).where(F.col("doc_id") == "d3")
    assert cells.count() >= 1 and cells.agg(F.max("value")).first()[0] == 0


def cells_from(spark, vecs):
    rows = [(f"d{i}", "f", label, 4, j, v) for i, (label, vec) in enumerate(vecs) for j, v in enumerate(vec)]
    return spark.createDataFrame(rows, "doc_id string, fold string, label int, num_features int, idx bigint, value bigint")


def test_naive_bayes_fixture(spark):
    train = cells_from(spark, [(0, [0, 2, 1, 0]), (0, [0, 1, 0, 0]), (1, [3, 0, 1, 0])])
    docs = train.select("doc_id", "fold", "label").distinct()
    specs = bayes.model_specs(spark, [], with_all=True)
    model = bayes.train_models(bayes.fold_mass(train), bayes.fold_docs(docs), specs, [4])
    rows = {(r["label"], r["idx"]): r for r in bayes.long_form(model).collect()}
    assert math.isclose(math.exp(rows[(0, 0)]["log_prior"]), 0.6)
    assert math.isclose(math.exp(rows[(1, 0)]["log_prior"]), 0.4)
    assert [round(math.exp(rows[(0, j)]["log_theta"]), 6) for j in range(4)] == [0.125, 0.5, 0.25, 0.125]
    assert [round(math.exp(rows[(1, j)]["log_theta"]), 6) for j in range(4)] == [0.5, 0.125, 0.25, 0.125]
    test = cells_from(spark, [(1, [1, 0, 0, 0]), (0, [0, 1, 0, 0]), (0, [0, 0, 0, 0]), (0, [0, 0, 0, 5])])
    preds = bayes.score_cells(test.withColumn("model", F.lit(bayes.ALL_FOLDS)), model, True)
    got = {r["doc_id"]: r["prediction"] for r in preds.collect()}
    assert got == {"d0": 1, "d1": 0, "d2": 0, "d3": 0}


def test_single_class_training_predicts_that_class(spark):
    train = cells_from(spark, [(1, [3, 0, 1, 0])])
    docs = train.select("doc_id", "fold", "label").distinct()
    model = bayes.train_models(bayes.fold_mass(train), bayes.fold_docs(docs),
                               bayes.model_specs(spark, [], True), [4])
    test = cells_from(spark, [(0, [0, 1, 0, 0])]).withColumn("model", F.lit(bayes.ALL_FOLDS))
    assert bayes.score_cells(test, model, True).first()["prediction"] == 1


def test_metric_definitions(spark):
    counts = spark.createDataFrame([(1, 3, 1, 2, 4), (2, 0, 0, 0, 5), (3, 0, 0, 0, 0)],
                                   "k int, tp bigint, fp bigint, fn bigint, tn bigint")
    got = {r["k"]: r for r in classification_metrics(counts, ["k"]).collect()}
    r = got[1]
    assert (r["recall"], r["precision"], round(r["f1"], 6), round(r["half_f1"], 6), r["tp_share"],
            r["tn_share"], r["accuracy"], round(r["error_rate"], 6)) == (0.6, 0.75, 0.666667, 0.333333, 0.3, 0.4, 0.7, 0.3)
    assert (got[2]["recall"], got[2]["tn_share"], got[2]["accuracy"]) == (0.0, 1.0, 1.0)
    assert all(got[3][c] == 0.0 for c in ("recall", "precision", "f1", "half_f1", "accuracy", "error_rate"))


def mini_experiment(spark, **kw):
    cfg = ExperimentConfig(stop_list="x", sizes=(4,), test_fold="part1", **kw)
    return HashExperiment(spark, mail_files(spark, MINI), stop_lists(spark, ["the"]), cfg)


def test_mini_corpus_end_to_end(spark):
    rows = {(r["phase"], r["lap"]): (r["tp"], r["fp"], r["fn"], r["tn"], r["f1"])
            for r in mini_experiment(spark).report().collect()}
    assert rows == {("lap", "part2"): (1, 0, 0, 1, 1.0), ("lap", "part3"): (0, 0, 1, 1, 0.0),
                    ("lap", "part4"): (1, 0, 0, 1, 1.0), ("pooled", None): (2, 0, 1, 3, 0.8),
                    ("holdout", None): (1, 0, 0, 1, 1.0)}


def test_cross_validation_equals_one_fit_per_lap(spark):
    """The subtraction-based lap models equal models fitted on each lap's own rows."""
    ex = mini_experiment(spark)
    fast = {(r["model"], r["idx"]): (r["t0"], r["t1"], r["p0"], r["p1"]) for r in ex.models().collect()}
    for lap in ex.laps:
        own = ex.cells.where((F.col("fold") != "part1") & (F.col("fold") != lap))
        docs = own.select("doc_id", "fold", "label").distinct()
        plain = bayes.train_models(bayes.fold_mass(own), bayes.fold_docs(docs),
                                   bayes.model_specs(spark, [], True), [4])
        for r in plain.collect():
            assert fast[(lap, r["idx"])] == (r["t0"], r["t1"], r["p0"], r["p1"])


def test_test_fold_never_changes_validation(spark):
    base = {tuple(r) for r in mini_experiment(spark).cross_validate().collect()}
    edited = [(p, "cash cash free prize win" if p.startswith("part1") else b) for p, b in MINI]
    cfg = ExperimentConfig(stop_list="x", sizes=(4,), test_fold="part1")
    other = HashExperiment(spark, mail_files(spark, edited), stop_lists(spark, ["the"]), cfg)
    assert {tuple(r) for r in other.cross_validate().collect()} == base


def test_sizes_below_one_are_rejected():
    import pytest
    with pytest.raises(ValueError):
        ExperimentConfig(sizes=(0, 300))


def test_rotation_equals_one_experiment_per_test_fold(spark):
    ex = mini_experiment(spark)
    got = {tuple(r) for r in ex.rotation().collect()}
    want = set()
    for fold in ex.folds:
        one = HashExperiment(spark, None, None, ex.cfg.with_(test_fold=fold), vectors=ex.vectors)
        if not one.laps:
            continue
        for phase, rows in (("pooled", one.pooled()), ("holdout", one.holdout())):
            for r in rows.collect():
                want.add((fold, phase) + tuple(r)[:5] + tuple(r)[6:])
    assert got == want
    alone = HashExperiment(spark, mail_files(spark, [m for m in MINI if m[0].startswith("part1")]), stop_lists(spark, ["the"]), ex.cfg)
    assert alone.rotation().count() == 0
