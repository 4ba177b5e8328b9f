"""MinHash near-duplicate pairs against an exhaustive comparison of term sets."""

from __future__ import annotations

from itertools import combinations

from bayesmill import jobs


def test_near_duplicates_against_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    sets = {}
    for r in jobs.term_counts_job(spark, d).select("doc_id", "term").collect():
        sets.setdefault(r["doc_id"], set()).add(r["term"])
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            exact[(a, b)] = j
    got = {(r["doc_a"], r["doc_b"]): r["jaccard"] for r in jobs.near_duplicate_pairs(spark, d).collect()}
    assert all(abs(exact[p] - j) < 1e-12 for p, j in got.items())
    strong = [p for p, j in exact.items() if j >= 0.9]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
