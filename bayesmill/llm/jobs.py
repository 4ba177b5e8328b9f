"""Ready-to-run corpus jobs: f(spark, data_dir) -> DataFrame over the tables ``data_dir/<name>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesmill.llm.decontaminate import benchmark_matches
from bayesmill.llm.embeddings import near_vectors
from bayesmill.llm.mixing import mix_sources, word_count
from bayesmill.llm.passages import remove_repeated_passages
from bayesmill.llm.quality import quality_score, train_quality
from bayesmill.llm.sharding import shard_documents
from bayesmill.llm.simhash import near_duplicate_groups
from bayesmill.llm.storage import one_each, stored
from bayesmill.llm.token_store import read_documents, write_tokens
from bayesmill.llm.warc import read_warc, write_warc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from one half on)."""
    docs = table(spark, data_dir, "documents")
    network = train_quality(docs, table(spark, data_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records that the archives hold."""
    return read_warc(write_warc(table(spark, data_dir, "pages")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items, and a hash of the items' sorted ids."""
    found = benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from every document, with sources weighted 3, 1, 2 in turn."""
    docs = stored(table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text").cast("binary")).alias("words")), "words")
    return mix_sources(docs, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near vectors, and the group that they lead to, for every embedding."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents and list what the files hold: doc_id, start, n_tokens and ids_crc32.

    ``tokenizer`` is a file of the tokenizers library that folds case and splits at
    spaces; it defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(table(spark, data_dir, "documents"), tokenizer, end_id, lower=True)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                yield pd.DataFrame([(doc_id, start + at, len(ids), crc32(ids)) for doc_id, at, ids in read_documents(path)],
                                   columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_each(files).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place in it of every document, with the bytes of the shards balanced."""
    crc = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    placed = shard_documents(table(spark, data_dir, "documents"), shards, keep=("doc_id", crc.alias("text_crc32")))
    return placed.select("row.*", "size", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of 20 words from earlier on, and a hash of the text that is left."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
