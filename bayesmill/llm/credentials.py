"""Find secrets in texts, with a random forest that removes false positives.

Patterns propose candidates: private keys, access key ids, passwords in addresses, long runs
of letters and digits, and values that are assigned to a name.  A quoted value may hold
spaces if its name is that of a secret.  An assigned value runs to its closing quote or to white
space; without quotes it also ends before a tag, and at a comma or semicolon that ends a
clause or starts the next assignment.  Addresses are no values, but the values and long
runs in them are found.  Most are harmless, such as checksums or placeholders.  The
forest learns from labelled findings to tell them apart by the candidate's length,
changes between kinds of characters and dictionary words, by its path and by the words
around it.  The dictionary holds the words that are frequent in the corpus itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.spelling import count_words
from bayesmill.llm.storage import stored

CANDIDATE = re.compile(r"""
    (?s:-----BEGIN[ ][A-Z ]{0,40}PRIVATE[ ]KEY-----.*?-----END[ ][A-Z ]{0,40}PRIVATE[ ]KEY-----)
    | \b(?:AKIA|ASIA)[A-Z0-9]{16}\b  # access key ids
    | (?<=://) [^\s:/@"']{0,64} : (?P<login>[^\s/@"']{3,}) (?=@)  # passwords in addresses
    | (?i:pass(?:word|wd|phrase)|pwd|secret|token|credential) \w{0,20} ["']? [ ]{0,8} [:=] [ ]{0,8}  # secrets with spaces in them
      (?P<mark>["']) (?P<phrase>(?:\\. | (?!(?P=mark))[^\\\n]){8,}) (?P=mark)
    | (?<=[:=]) [ ]{0,8} (?!["']?(?:[A-Za-z][A-Za-z0-9+.-]{0,30}:)?//)  # assigned values, but no addresses
      (?: (?P<quote>["']) (?P<quoted>(?:\\\S | (?!(?P=quote))[^\s\\]){8,})
        | (?P<value>(?:[^\s"'<>,;] | [,;](?!\s|$|["'<>,;]|[\w.-]{1,64}[ ]?[:=])){8,}) )
    | (?<![\w+/-]) (?=[A-Za-z+/_-]*+\d) [A-Za-z0-9+/_-]{16,}={0,2}  # long runs with a digit
    """, re.VERBOSE)
# Words near a candidate, or in its path, that speak for or against a secret.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
HARMLESS_WORDS = ("commit", "sha", "checksum", "md5", "hash", "uuid", "revision", "digest", "etag", "id", "build")
PATH_WORDS = ("test", "example", "fixture", "sample", "mock", "doc")
# Words that placeholders are made of; they belong to every dictionary.
PLACEHOLDERS = ("change", "example", "sample", "dummy", "your", "here", "insert", "replace", "test", "secret", "password",
              "token", "placeholder", "value", "default", "config", "module", "version", "release", "index", "content")
SHORTEST, LONGEST = 4, 16  # letters of a dictionary word
DICTIONARY_WORDS = 20_000  # a dictionary word is at least one in so many, which also bounds their number
NEIGHBOURS = 40  # characters on each side that neighbouring words are taken from
WORD = re.compile(r"[a-z0-9]+")


def kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """Words of 4 to 16 Latin letters of which at least one in ``size`` is it, in all texts, and the words of placeholders."""
    words = stored(count_words(docs, SHORTEST).where(F.length("word") <= LONGEST), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.word for r in words.where(F.col("n") * size >= total).collect()).union(PLACEHOLDERS)


def coverage(candidate: str, words: frozenset[str]) -> float:
    """Share of the characters that lie in dictionary words, taking the longest word at each place."""
    text, at, covered = candidate.lower(), 0, 0
    while at <= len(text) - SHORTEST:
        size = next((n for n in range(min(LONGEST, len(text) - at), SHORTEST - 1, -1) if text[at:at + n] in words), 0)
        covered, at = covered + size, at + (size or 1)
    return covered / len(candidate)


def features(candidate: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    kinds, near = [kind(c) for c in candidate], set(WORD.findall(f"{before} {after}".lower()))
    return [float(len(candidate)), sum(a != b for a, b in pairwise(kinds)) / len(kinds),
            *(kinds.count(k) / len(kinds) for k in range(4)), len(set(candidate)) / len(candidate),
            coverage(candidate, words), candidate.count(" ") / len(candidate),
            float(any(w in path.lower() for w in PATH_WORDS)),
            float(any(w in n for w in SECRET_WORDS for n in near)), float(not near.isdisjoint(HARMLESS_WORDS)),
            float(before.rstrip(" \"'").endswith(("=", ":")))]


def candidates(text: str, path: str, words: frozenset[str] = frozenset(PLACEHOLDERS)) -> Iterator[tuple[int, str, list[float]]]:
    """Start, characters and features of each candidate in a text."""
    for match in CANDIDATE.finditer(text):
        start, end = match.span(next((name for name in ("login", "phrase", "quoted", "value") if match[name]), 0))
        yield start, text[start:end], features(text[start:end], text[max(0, start - NEIGHBOURS):start], text[end:end + NEIGHBOURS], path, words)


def train_forest(findings: DataFrame, words: frozenset[str] = frozenset(PLACEHOLDERS), trees: int = 30, depth: int = 8, seed: int = 3) -> RandomForestClassificationModel:
    """Train on findings with the columns before, candidate, after, path (texts) and is_secret.

    ``words`` are the dictionary, which must be the same when texts are scanned.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[["candidate", "before", "after", "path"]].fillna("").itertuples(index=False)
            yield pd.DataFrame({"features": [features(*t, words) for t in texts], "label": batch["is_secret"].astype(float)})

    rows = findings.where("candidate <> '' and is_secret is not null").mapInPandas(describe, "features array<double>, label double")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        rows.select("label", array_to_vector("features").alias("features")))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, words: frozenset[str] = frozenset(PLACEHOLDERS)) -> DataFrame:
    """A row for each candidate in ``docs`` (doc_id, text, source): its place, score and whether it is kept.

    Columns: doc_id, start (characters before it), length, secret_sha256, score (0 to 1)
    and is_secret (score of at least one half).  The secret itself is not repeated.  A
    text that is null or empty has no rows; a null source is an empty path.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, start, len(found), sha256(found.encode()).hexdigest(), values)
                                for doc_id, text, path in zip(batch["doc_id"], batch["text"], batch["path"]) if text
                                for start, found, values in candidates(text, path, words)],
                               columns=["doc_id", "start", "length", "secret_sha256", "features"])

    # As text, ids stay exact beside null ones.
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce("source", F.lit("")).alias("path")).mapInPandas(
        scan, "doc_id string, start long, length long, secret_sha256 string, features array<double>")
    scored = forest.transform(found.withColumns({"doc_id": F.col("doc_id").cast("long"), "features": array_to_vector("features")}))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "length", "secret_sha256", score.alias("score"), (score >= 0.5).alias("is_secret"))
