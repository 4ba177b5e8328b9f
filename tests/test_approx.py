"""Approximate statistics stay within their stated error; bags sum to kept counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bayesmill import jobs


def test_approx_distinct_terms_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = jobs.term_counts_job(spark, d)
    exact = {r["fold"]: r["k"] for r in counts.groupBy("fold").agg(F.count_distinct("term").alias("k")).collect()}
    exact[None] = counts.select("term").distinct().count()
    tokens = {r["fold"]: r["t"] for r in counts.groupBy("fold").agg(F.sum("n").alias("t")).collect()}
    tokens[None] = sum(tokens.values())
    rows = jobs.approx_distinct_terms(spark, d).collect()
    assert {r["fold"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["approx_terms"] - exact[r["fold"]]) <= 0.05 * exact[r["fold"]]
        assert r["n_tokens"] == tokens[r["fold"]]


def test_approx_top_terms_error_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    true = Counter()
    for r in jobs.term_counts_job(spark, d).groupBy("term").agg(F.sum("n").alias("n")).collect():
        true[r["term"]] = r["n"]
    total = sum(true.values())
    rows = jobs.approx_top_terms(spark, d).collect()
    assert len(rows) == 100 and sorted(r["rank"] for r in rows) == list(range(1, 101))
    for r in rows:
        assert abs(r["est_count"] - true[r["term"]]) <= 0.001 * total
    hundredth = sorted(true.values(), reverse=True)[99]
    reported = {r["term"] for r in rows}
    assert all(t in reported for t, n in true.items() if n > hundredth + 0.002 * total)


def test_approx_length_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    lengths = {}
    for r in jobs.term_counts_job(spark, d).groupBy("doc_id", "label").agg(F.sum("n").alias("n")).collect():
        lengths.setdefault(r["label"], []).append(r["n"])
    for r in jobs.approx_length_quantiles(spark, d).collect():
        xs = sorted(lengths[r["label"]])
        assert r["n_docs"] == len(xs)
        ranks = [i for i, x in enumerate(xs, start=1) if x == r["tokens"]]
        assert ranks and min(abs(k - r["q"] * len(xs)) for k in ranks) <= max(0.01 * len(xs), 0.5)


def test_bag_values_sum_to_kept_occurrences(spark, data_root):
    d = f"{data_root}/sf0.01"
    bags = {r["doc_id"]: sum(r["bag"].values()) for r in jobs.bag_of_words_job(spark, d).collect()}
    kept = {r["doc_id"]: r["n"] for r in
            jobs.term_counts_job(spark, d).groupBy("doc_id").agg(F.sum("n").alias("n")).collect()}
    assert bags == kept
