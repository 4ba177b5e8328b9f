"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesmill.llm.decontaminate import drop_contaminated
from bayesmill.llm.jobs import held_out, table
from bayesmill.llm.mixing import mixed_documents
from bayesmill.llm.quality import quality_score, train_quality
from bayesmill.llm.sharding import shard_documents
from bayesmill.llm.simhash import drop_near_duplicates
from bayesmill.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a network trained on the labelled ones scores below one half."""
    network = train_quality(docs, table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(quality_score(network, F.col("text")) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def spread_over_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document and its slot there, as columns shard and slot; any of these names are replaced."""
    placed = shard_documents(docs.drop("shard", "slot"))
    return placed.select("row.*", "shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", spread_over_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``data_dir/documents.parquet``; each starts from the stored result of the one before."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
