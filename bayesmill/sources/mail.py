"""The mail-file table as labelled documents.

A corpus root holds one folder per fold; each file directly inside a fold is a
document.  The table ``mail_files`` records every file a folder scan has seen,
including later versions of the same path, so a document is the newest version
of its path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayesmill.config import SPAM_MARKER
from bayesmill.functions.text import ASCII_SEPARATOR, base_name, label_of_name

DOC_COLUMNS = ["doc_id", "fold", "name", "label", "text", "modified_at"]


def latest_versions(files: DataFrame, *keys: str) -> DataFrame:
    """Keep the newest version (greatest ``modified_at``) of every path, or of every combination of ``keys``.

    Rows equal in path and modified_at are equal, so exact repeats collapse.
    This is the corpus's one wide step: the result is hash-partitioned by path,
    and every later per-document step (tokens, counts, hashed features, scores)
    keys on the document id and runs without another exchange.
    """
    # A windowed max plus a duplicate drop, rather than row_number() == 1: a rank
    # filter would add a map-side partial limit that sorts the whole text before
    # the shuffle, while here the rows are sorted once, after it, and the drop of
    # exact repeats reuses that partitioning and order.
    keys = keys or ("path",)
    by_path = Window.partitionBy(*keys)
    return (files.withColumn("_newest", F.max("modified_at").over(by_path))
            .where(F.col("modified_at") == F.col("_newest")).drop("_newest")
            .dropDuplicates(list(keys)))


def path_parts(root: str):
    """Columns splitting ``path`` into fold and name below ``root``.

    A file belongs to the corpus only when its path is exactly root/F/N with F
    and N free of '/'; the fold is F.
    """
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    in_root = F.col("path").startswith(prefix)
    parts = F.split(rest, "/", -1)
    exact = in_root & (F.size(parts) == 2)
    return in_root, exact, parts


def corpus_files(mail_files: DataFrame, root: str, extra=()) -> DataFrame:
    """Every version of the files that are documents of one corpus root, with fold and name.

    The prefix filter reaches the Parquet scan, so other roots are skipped at
    the source.  Files directly in the root, deeper down, or with a name that
    starts with '_' or '.' are not documents.
    """
    in_root, exact, parts = path_parts(root)
    return (mail_files.where(in_root)
            .select("path", "modified_at", "body", *extra,
                    parts.getItem(0).alias("fold"), parts.getItem(1).alias("name"), exact.alias("_exact"))
            .where(F.col("_exact") & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")))


def scan_corpus(mail_files: DataFrame, root: str, marker: str = SPAM_MARKER, extra=()) -> DataFrame:
    """Documents of one corpus root: (doc_id, fold, name, label, text, modified_at)."""
    return (latest_versions(corpus_files(mail_files, root, extra))
            .select(F.col("path").alias("doc_id"), "fold", "name",
                    label_of_name("name", marker).alias("label"),
                    F.col("body").alias("text"), "modified_at", *extra))


def monthly_versions(mail_files: DataFrame, root: str, marker: str = SPAM_MARKER) -> DataFrame:
    """The newest version of each document in every UTC month that changed it: (doc_id, label, text, month, first, until).

    ``first`` is the month in which the document appeared and ``until`` the month of its
    next version, null for the last one.  All three windows share one shuffle by path.
    """
    utc = F.to_utc_timestamp("modified_at", F.current_timezone())
    by_path = Window.partitionBy("path")
    files = corpus_files(mail_files, root).withColumn("month", F.trunc(utc, "month"))
    files = files.withColumn("first", F.min("month").over(by_path))
    return (latest_versions(files, "path", "month")
            .withColumn("until", F.lead("month").over(by_path.orderBy("month")))
            .select(F.col("path").alias("doc_id"), label_of_name("name", marker).alias("label"),
                    F.col("body").alias("text"), "month", "first", "until"))


def label_from_name(mail_files: DataFrame, marker: str = SPAM_MARKER) -> DataFrame:
    """One row per distinct path with its base name and 0/1 spam label."""
    return (mail_files.select("path").distinct()
            .select("path", base_name("path").alias("name"))
            .withColumn("label", label_of_name("name", marker)))


def scan_stopwords(stop_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct words of one stop list, split on non-word runs with no case folding.

    An empty line, or a separator at either end of a line, contributes the
    empty string, which is then a stop word like any other.
    """
    return (stop_lists.where(F.col("list_name") == list_name)
            .select(F.explode(F.split("line", ASCII_SEPARATOR, -1)).alias("word"))
            .distinct())


def fold_names(docs: DataFrame) -> DataFrame:
    """Distinct folds of a documents table."""
    return docs.select("fold").distinct()


def ingest_status(mail_files: DataFrame, roots: list[str], marker: str = SPAM_MARKER) -> DataFrame:
    """Classify the newest version of every path as a document or a quarantined file.

    status is the first that applies: 'unknown_root', 'outside_fold',
    'hidden_name', 'unreadable' (null body), 'no_tokens' (no ASCII word
    character), else 'ok'.  root, fold, name and label are filled only for
    paths of the form root/F/N.
    """
    latest = latest_versions(mail_files.select("path", "modified_at", "body"))
    root_col = F.lit(None).cast("string")
    exact_col = F.lit(False)
    fold_col = F.lit(None).cast("string")
    name_col = F.lit(None).cast("string")
    # Longer roots first, so a root nested in another wins.
    for root in sorted(roots, key=len):
        in_root, exact, parts = path_parts(root)
        root_col = F.when(in_root, F.lit(root.rstrip("/"))).otherwise(root_col)
        exact_col = F.when(in_root, exact).otherwise(exact_col)
        fold_col = F.when(in_root & exact, parts.getItem(0)).otherwise(fold_col)
        name_col = F.when(in_root & exact, parts.getItem(1)).otherwise(name_col)
    staged = latest.select(
        F.col("path").alias("doc_id"), F.col("modified_at"), F.col("body").alias("text"),
        root_col.alias("_root"), exact_col.alias("_exact"),
        fold_col.alias("fold"), name_col.alias("name"))
    status = (F.when(F.col("_root").isNull(), "unknown_root")
              .when(~F.col("_exact"), "outside_fold")
              .when(F.col("name").startswith("_") | F.col("name").startswith("."), "hidden_name")
              .when(F.col("text").isNull(), "unreadable")
              .when(~F.col("text").rlike("[A-Za-z0-9_]"), "no_tokens")
              .otherwise("ok"))
    return staged.select(
        "doc_id", status.alias("status"),
        F.when(F.col("_exact"), F.col("_root")).alias("root"), "fold", "name",
        F.when(F.col("_exact"), label_of_name("name", marker)).alias("label"),
        "modified_at", "text")


def path_below(uri, folder: str):
    """The part of a file's URI below ``folder``, a path without scheme and host that ends with a slash.

    Only percent escapes are decoded.
    """
    place = F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(place, F.lit("+"), F.lit("%2B")))
    return F.substring(path, len(folder) + 1, 1 << 30)


def read_folder_tree(spark, folder: str, root: str) -> DataFrame:
    """Read mail files on disk under ``folder`` as rows shaped like ``mail_files``.

    Each file becomes one row (``wholetext``); its path is reported as
    ``root`` plus the part below ``folder``, so ``scan_corpus(df, root)``
    applies the same layout rules.  Spark's file listing already skips names
    starting with '_' or '.'.
    """
    base = folder.rstrip("/")
    literal = re.sub(r"([\[\]{}*?\\])", r"\\\1", base)  # Spark takes these characters of a path for a pattern
    files = (spark.read.option("recursiveFileLookup", "true").text(literal, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_uri"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("_metadata.file_size").alias("size_bytes"),
                     F.col("value").alias("body")))
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    inside = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    relative = path_below(F.col("_uri"), inside)
    return files.select(F.concat(F.lit(root.rstrip("/") + "/"), relative).alias("path"), "modified_at",
                        F.col("size_bytes").cast("long"), F.lit(None).cast("string").alias("sender"), "body")
