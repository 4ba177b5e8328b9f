"""Tokens, terms, stop words and term counts on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bayesmill.operators.text import corpus_stats, term_counts
from bayesmill.sources.mail import scan_corpus, scan_stopwords
from tests.helpers import MINI, mail_files, stop_lists


def counts_of(spark, text, stop=None):
    docs = scan_corpus(mail_files(spark, [("part1/msg1.txt", text)]), "mailcorpus/bare")
    sw = None if stop is None else scan_stopwords(stop_lists(spark, stop), "x")
    return {r["term"]: r["n"] for r in term_counts(docs, sw).collect()}


@pytest.mark.parametrize("text, stop, expected", [
    ("Cats cats CAT", None, {"cat": 3}),
    ("class glass", None, {"clas": 1, "glas": 1}),
    ("it's", None, {"it": 1, "": 1}),
    ("it's", [""], {"it": 1}),
    ("café naïve", None, {"caf": 1, "na": 1, "ve": 1}),
    ("foo_bar 100s $5", None, {"foo_bar": 1, "100": 1, "5": 1}),
    ("This this", ["this"], {"thi": 1}),
    ("as", ["a"], {}),
    ("The the THE", ["the"], {}),
    ("!!! ...", None, {}),
    ("", None, {}),
    (None, None, {}),
])
def test_term_counts_cases(spark, text, stop, expected):
    assert counts_of(spark, text, stop) == expected


def test_stop_file_line_splits_with_empty_pieces(spark):
    words = {r["word"] for r in scan_stopwords(stop_lists(spark, ["a, this.", "", "über", "  he  "]), "x").collect()}
    assert words == {"a", "this", "", "ber", "he"}


def test_unknown_stop_list_gives_no_words(spark):
    assert scan_stopwords(stop_lists(spark, ["the"]), "nosuch").count() == 0


def test_scan_corpus_rules(spark):
    # Made-up paths covering every layout rule.
    files = [("part1/msg1.txt", "a", "2026-01-01"), ("part1/msg1.txt", "b", "2026-02-01"),
             ("part1/msg1.txt", "b", "2026-02-01"), ("msg9.txt", "root file"), ("part2/old/msg3.txt", "deep"),
             ("part2/_tmp.txt", "hidden"), ("part2/.x.swp", "hidden"), ("spmsg_archive/msg5.txt", "x"),
             ("part3/SPMSG5.txt", "x"), ("part3/fwd-spmsg5.eml", "x"), ("part4/msg1.txt", None)]
    import datetime as dt
    rows = [(p, b, dt.datetime.fromisoformat(t)) if t else (p, b) for p, b, *rest in files for t in [rest[0] if rest else None]]
    docs = {r["doc_id"]: r for r in scan_corpus(mail_files(spark, rows), "mailcorpus/bare").collect()}
    assert sorted(docs) == sorted(f"mailcorpus/bare/{p}" for p in
                                  ["part1/msg1.txt", "spmsg_archive/msg5.txt", "part3/SPMSG5.txt",
                                   "part3/fwd-spmsg5.eml", "part4/msg1.txt"])
    assert docs["mailcorpus/bare/part1/msg1.txt"]["text"] == "b"
    assert docs["mailcorpus/bare/spmsg_archive/msg5.txt"]["label"] == 0
    assert docs["mailcorpus/bare/part3/SPMSG5.txt"]["label"] == 0
    assert docs["mailcorpus/bare/part3/fwd-spmsg5.eml"]["label"] == 1
    assert docs["mailcorpus/bare/part4/msg1.txt"]["text"] is None


def test_mini_corpus_stats(spark):
    docs = scan_corpus(mail_files(spark, MINI), "mailcorpus/bare")
    stats = corpus_stats(term_counts(docs, scan_stopwords(stop_lists(spark, ["the"]), "x"))).first()
    assert (stats["n_tokens"], stats["n_terms"], stats["n_docs"]) == (20, 7, 8)


def test_unicode_terms(spark):
    from bayesmill.functions.text import UNICODE_WORD, unicode_term_of
    docs = scan_corpus(mail_files(spark, [("part1/m.txt", "café CAFÉS ΣΟΦΟΣ")]), "mailcorpus/bare")
    got = {r["term"]: r["n"] for r in term_counts(docs, None, pattern=UNICODE_WORD, term_fn=unicode_term_of).collect()}
    assert got == {"café": 2, "σοφοσ": 1}


def test_folder_tree_reads_like_the_table(spark, tmp_path):
    from bayesmill.sources.mail import read_folder_tree
    for rel, body in MINI:
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(body)
    (tmp_path / "stray.txt").write_text("a file directly in the root")
    docs = scan_corpus(read_folder_tree(spark, str(tmp_path), "mailcorpus/bare"), "mailcorpus/bare")
    got = {(r["doc_id"], r["fold"], r["label"], r["text"]) for r in docs.collect()}
    want = {(f"mailcorpus/bare/{p}", p.split("/")[0], int("spmsg" in p.split("/")[1]), b) for p, b in MINI}
    assert got == want


def test_arrays_are_summed_up_by_key(spark):
    from bayesmill.functions.arrays import summed
    entries = [(7, -2), (0, 1), (7, 5), (9, -(1 << 30)), (0, -1), (2_000_000_000, 3)]
    df = spark.createDataFrame([(entries,), ([],)], "a array<struct<k:bigint,w:bigint>>")
    got = [[tuple(x) for x in r[0]] for r in df.select(summed(F.col("a"), lambda x: x.k, lambda x: x.w)).collect()]
    assert got == [[(0, 0), (7, 3), (9, 1 << 30), (2_000_000_000, 3)], []]
