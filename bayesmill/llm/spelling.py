"""Group spelling variants: words that differ by one character from a much more frequent word.

Bigrams are ordered by how many words have them.  A word's prefix are its three rarest
bigrams, and its pivots two of these that don't overlap, as rare as possible.  One edit
can't destroy both pivots, so one of them is in the near word too.  If that word's prefix
reaches at least as far in the order, it holds the pivot; otherwise the same is true with
the two words exchanged.  So it is enough to look up pivots in the prefixes of other words.
A pivot's place is limited too: the edit lies before or after it, and the rest is equal.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.storage import stored

WORD = re.compile("[A-Za-z\\u00C0-\\u00FF]+")  # Latin letters with and without accents
HELD_WORDS = 500_000  # distinct words that a task counts before it writes them down


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """Columns word and n: runs of Latin letters in all texts, with A-Z in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall((text or b"").lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": str, "n": "int64"})

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word string, n long")
            .where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")))


def choose_pivots(grams: list[tuple[tuple[int, str], int]], pivots: int = 2) -> list[int]:
    """Places of ``pivots`` bigrams that don't overlap, with the least sum of frequencies.

    ``grams`` are ((frequency, bigram), place).  In the order of their places, the best
    choice of k bigrams up to one either leaves it out, or adds it to the best choice of
    k - 1 bigrams that end before it.
    """
    grams = sorted(grams, key=lambda g: g[1])
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] * (len(grams) + 1)]
    for k in range(1, pivots + 1):
        row: list[tuple[int, list[int]] | None] = [None]
        for i, ((frequency, _), at) in enumerate(grams):
            before = best[k - 1][sum(place <= at - 2 for _, place in grams)]
            row.append(min((x for x in (row[i], before and (before[0] + frequency, [*before[1], at])) if x), default=None))
        best.append(row)
    return best[pivots][-1][1]


def signature(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int], str, int]:
    """A word's pivots and prefix, by place; the last bigram of its prefix in the common order; and its letters as a bit mask.

    The prefix takes in all bigrams that aren't more frequent than those in it.
    """
    grams = sorted(((frequency[word[i:i + 2]], word[i:i + 2]), i) for i in range(len(word) - 1))
    (often, last), _ = grams[2]
    letters = sum({1 << ord(c) % 63 for c in word})
    return choose_pivots(grams[:3]), [i for gram, i in grams if gram <= (often, last)], f"{often:019d}{last}", letters


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (a, b), in both directions, that differ by one inserted, deleted or replaced character.

    ``words`` are distinct and have at least four characters.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # One entry for each pair of letters: bounded by the alphabet.
    frequency = {r.gram: r.n for r in words.select(F.explode(F.array_distinct(pairs)).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).collect()}

    @F.pandas_udf("pivots array<int>, prefix array<int>, last string, letters long")
    def signed(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signature(w, frequency) for w in values], columns=["pivots", "prefix", "last", "letters"])

    def places(of: str) -> DataFrame:
        """The text from either end of a word through each of its bigrams: an edit lies on one side, and the other stays equal."""
        rows = known.select("word", F.length("word").alias("size"), "s.last", "s.letters", F.explode(f"s.{of}").alias("at"))
        return rows.withColumn("side", F.explode(F.array(F.concat(F.lit("^"), F.substring("word", F.lit(1), F.col("at") + 2)),
                                                         F.concat(F.substring("word", F.col("at") + 1, F.col("size")), F.lit("$")))))

    known = stored(words.select("word", signed("word").alias("s")), "signatures")
    pivots = places("pivots").select(F.col("word").alias("a"), F.col("last").alias("last_a"), F.col("letters").alias("letters_a"), "side",
                                     F.explode(F.array(*[F.col("size") + change for change in (-1, 0, 1)])).alias("size"))
    # One edit changes two letters at most.  This test is cheap, and leaves few pairs to compare.
    alike = (F.bit_count(F.col("letters").bitwiseXOR(F.col("letters_a"))) <= 2) & (F.col("last_a") <= F.col("last"))
    met = (pivots.join(places("prefix").withColumnRenamed("word", "b"), ["side", "size"])
           .where(alike & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)))
    found = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")


def follow(forms: DataFrame, steps: int) -> DataFrame:
    """Columns word and root: where up to ``steps`` steps from word to form lead.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(ceil(log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for every frequent word of the texts.

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_length``
    (4 or more) characters, that occur at least ``least_count`` times (n).  n_near counts
    the words that differ by one inserted, deleted or replaced character.  The most
    frequent of them, of several the first by code point, is the word's form if it occurs
    at least ``factor`` times as often; form and form_n are null otherwise.  root is where
    the forms lead from one to the next, or the word itself.  Null and empty texts have no
    words; every row of ``docs`` counts, repeated ones too.
    """
    if least_length < 4 or factor < 2:
        raise ValueError("words need at least 4 characters, and forms at least twice the count")
    words = stored(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("m")).alias("less"), "b"))
    near = (near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
            .groupBy("a").agg(F.count("*").alias("n_near"), best.alias("best")))
    often = -F.col("best.less") >= factor * F.col("n")
    forms = stored(words.join(near, F.col("word") == F.col("a"), "left").select(
        "word", F.when(often, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow(forms.where("form is not null"), ceil(log(most, factor)) + 1)  # counts grow by the factor with every step
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
