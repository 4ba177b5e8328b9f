"""Tokens, terms, stop-word removal and term counts.

All steps are narrow per-document transformations on built-in expressions.
Terms are counted inside their document's row, so the occurrences of a large
corpus are neither shuffled nor sorted on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesmill.functions.arrays import counted
from bayesmill.functions.text import ASCII_WORD, term_of, token_array
from bayesmill.operators.batches import term_bags_under

# A stop list at most this long is inlined as a hash-set filter; a longer one is
# applied with anti-joins, which adaptive execution sizes at run time.
MAX_INLINE_STOPWORDS = 50_000


def tokenize(docs: DataFrame, keep=("doc_id",), pattern: str = ASCII_WORD) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 0-based ``pos`` and ``token``."""
    return docs.select(*keep, F.posexplode(token_array("text", pattern)).alias("pos", "token"))


def normalize_terms(tokens: DataFrame, term_fn=term_of) -> DataFrame:
    """Add ``term``: the token lowered, with exactly one trailing 's' removed."""
    return tokens.withColumn("term", term_fn("token"))


def stopword_values(stop_words: DataFrame | None) -> list[str] | None:
    """The stop words as a list when the list is short enough to inline, else None."""
    if stop_words is None:
        return []
    head = [r["word"] for r in stop_words.limit(MAX_INLINE_STOPWORDS + 1).collect()]
    return head if len(head) <= MAX_INLINE_STOPWORDS else None


def remove_stopwords(terms: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop occurrences whose raw token or normalised term is a stop word.

    Matching is exact and case-sensitive; the stop list is not normalised.
    """
    words = stopword_values(stop_words)
    if words is None:
        stop = stop_words.select(F.col("word").alias("_stop"))
        return (terms.join(stop, terms["token"] == stop["_stop"], "left_anti")
                .join(stop, terms["term"] == stop["_stop"], "left_anti"))
    if not words:
        return terms
    removed = F.col("token").isin(words) | F.col("term").isin(words)
    return terms.where(~F.coalesce(removed, F.lit(False)))


def kept_terms(docs: DataFrame, stop_words: DataFrame | None, keep=("doc_id", "fold", "label"),
               pattern: str = ASCII_WORD, term_fn=term_of, every: bool = False) -> DataFrame:
    """Kept term occurrences of each document (no positions); ``every`` adds a null one to each document."""
    tokens = token_array("text", pattern)
    if every:
        null = F.array(F.lit(None).cast("string"))
        tokens = F.concat(F.coalesce(tokens, F.array().cast("array<string>")), null)
    occ = docs.select(*keep, F.explode(tokens).alias("token"))
    return remove_stopwords(occ.withColumn("term", term_fn("token")), stop_words)


def occurrences_in(text: str, pattern: str, term_fn) -> Column:
    """All occurrences of a text as an array of (token, term); a null text has none."""
    tokens = F.coalesce(token_array(text, pattern), F.array().cast("array<string>"))
    return F.transform(tokens, lambda t: F.struct(t.alias("token"), term_fn(t).alias("term")))


def counts_without(occurrences: Column, words: list[str]) -> Column:
    """Array of (term, n) over the occurrences whose token and term are not among ``words``."""
    if words:
        occurrences = F.filter(occurrences, lambda o: ~(o.token.isin(words) | o.term.isin(words)))
    return counted(F.transform(occurrences, lambda o: o.term))


def gathered(counts: DataFrame, keep=("doc_id", "fold", "label")) -> DataFrame:
    """Term counts with all terms of a document in one row, as in ``term_bags``."""
    return counts.groupBy(*keep).agg(F.collect_list(F.struct("term", "n")).alias("terms"))


def spread(bags: DataFrame, column: str = "terms") -> DataFrame:
    """One row for each entry of an array of structs; the reverse of gathering.

    An inner ``inline`` would have Spark test the array's size first, and compute it twice for that.
    """
    others = [c for c in bags.columns if c != column]
    last = bags.schema[column].dataType.elementType.names[-1]
    return bags.select(*others, F.inline_outer(column)).where(F.col(last).isNotNull())


def term_bags(docs: DataFrame, stop_words: DataFrame | None, keep=("doc_id", "fold", "label"),
              pattern: str = ASCII_WORD, term_fn=term_of, every: bool = False) -> DataFrame:
    """Kept terms of each document in one row: ``keep`` columns and ``terms``, an array of (term, n).

    ``keep`` identifies a document.  One without a kept occurrence has an empty array or no
    row.  With ``every``, each document has one more entry with a null term and n = 0.
    """
    words = stopword_values(stop_words)
    if words is None:
        occ = kept_terms(docs, stop_words, keep, pattern, term_fn, every)
        return gathered(occ.groupBy(*keep, "term").agg(F.count("term").alias("n")), keep)
    terms = counts_without(occurrences_in("text", pattern, term_fn), words)
    if every:
        terms = F.concat(terms, F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))))
    return docs.select(*keep, terms.alias("terms"))


def term_counts(docs: DataFrame, stop_words: DataFrame | None, keep=("doc_id", "fold", "label"),
                pattern: str = ASCII_WORD, term_fn=term_of, every: bool = False) -> DataFrame:
    """Kept occurrences per document and term: ``keep`` columns, ``term``, ``n``.

    A document without a kept occurrence has no rows.  With ``every``, each document has
    one more row with a null term and n = 0, so that none is lost.
    """
    return spread(term_bags(docs, stop_words, keep, pattern, term_fn, every))


def bag_of_words(counts: DataFrame, keep=("doc_id", "fold", "label")) -> DataFrame:
    """One row per document with a term -> count map (bounded by the document's size)."""
    entries = F.array_sort(F.collect_list(F.struct("term", "n")))
    return counts.groupBy(*keep).agg(F.map_from_entries(entries).alias("bag"))


def document_list(counts: DataFrame, keep=("doc_id", "fold", "label")) -> DataFrame:
    """Documents with at least one kept occurrence."""
    return counts.select(*keep).distinct()


def corpus_stats(counts: DataFrame) -> DataFrame:
    """Exact kept-token, distinct-term and surviving-document counts, one row.

    Each document is first gathered into one row where it already sits.  Its first term
    then carries the document and its tokens along, so that one shuffle by term, combined
    map-side, gives all three numbers from one reading of the text.
    """
    docs = counts.groupBy("doc_id").agg(F.sum("n").alias("n"), F.collect_list("term").alias("terms"))
    first = F.col("pos") == 0
    per_term = (docs.select("n", F.posexplode("terms").alias("pos", "term")).groupBy("term")
                .agg(F.sum(F.when(first, F.col("n"))).alias("n"), F.count_if(first).alias("docs")))
    zero = F.lit(0)
    return per_term.agg(F.coalesce(F.sum("n"), zero).cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"),
                        F.coalesce(F.sum("docs"), zero).cast("long").alias("n_docs"))


def term_bags_by_stop_list(docs: DataFrame, stop_words: DataFrame, names: list[str],
                           keep=("doc_id", "fold", "label"), pattern: str = ASCII_WORD,
                           term_fn=term_of) -> DataFrame:
    """Kept terms of each document under several stop lists, from one pass over the text.

    ``stop_words`` has the columns stop_list and word; ``names`` are all lists to
    compare, with or without words.  A term is counted for each list that removes
    neither it nor its token.  A row for each list and document, as in ``term_bags``.
    """
    known = stop_words.distinct().limit(MAX_INLINE_STOPWORDS + 1).collect()
    if len(known) <= MAX_INLINE_STOPWORDS and pattern == ASCII_WORD and term_fn is term_of:
        return term_bags_under(docs, {name: {r["word"] for r in known if r["stop_list"] == name} for name in names}, keep)
    occ = docs.select(*keep, F.explode(token_array("text", pattern)).alias("token"))
    pairs = occ.groupBy(*keep, "token").agg(F.count(F.lit(1)).alias("n")).withColumn("term", term_fn("token"))
    removed = stop_words.groupBy("word").agg(F.collect_set("stop_list").alias("_by"))
    by_token = removed.select(F.col("word").alias("token"), F.col("_by").alias("_by_token"))
    by_term = removed.select(F.col("word").alias("term"), F.col("_by").alias("_by_term"))
    none = F.array().cast("array<string>")
    left = F.array_except(F.array(*[F.lit(n) for n in names]),
                          F.array_union(F.coalesce("_by_token", none), F.coalesce("_by_term", none)))
    counts = (pairs.join(by_token, "token", "left").join(by_term, "term", "left")
              .select(*keep, "term", "n", F.explode(left).alias("stop_list"))
              .groupBy("stop_list", *keep, "term").agg(F.sum("n").alias("n")))
    return gathered(counts, ("stop_list", *keep))


def term_counts_by_stop_list(docs: DataFrame, stop_words: DataFrame, names: list[str],
                             keep=("doc_id", "fold", "label"), pattern: str = ASCII_WORD,
                             term_fn=term_of) -> DataFrame:
    """Term counts under several stop lists, with the list's name in ``stop_list``."""
    return spread(term_bags_by_stop_list(docs, stop_words, names, keep, pattern, term_fn))
