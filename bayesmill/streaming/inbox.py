"""Continuous scoring of incoming mail.

Each micro-batch keeps the first delivery, in table order, of every message that no
earlier batch has scored; the stored predictions tell which ones those are.  Kept
deliveries are scored with the stored model; predictions and hourly partial counts are
written per epoch with overwrite, and a replayed epoch only looks at epochs before it,
so it never loses or duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesmill.plans.stores import exists, overwrite_partitions, score_messages
from bayesmill.sources.tables import INBOX_EVENTS_SCHEMA
from bayesmill.streaming.corpus import table_stream

PREDICTION_COLUMNS = ["message_id", "event_id", "mailbox", "received_at", "n_terms", "prediction"]
PREDICTION_SCHEMA = ("message_id string, event_id bigint, mailbox string, received_at timestamp, n_terms bigint, "
                     "prediction int, epoch bigint")


def first_in_table_order(batch: DataFrame) -> DataFrame:
    """The first delivery of every message in a micro-batch; file and row name exactly one."""
    place = F.struct("_file", "_row")
    first = F.min(place).over(Window.partitionBy("message_id"))
    return batch.withColumn("_first", first).where(place == F.col("_first")).drop("_first")


class InboxStream:
    def __init__(self, spark: SparkSession, folder: str, model: DataFrame, stop_words, size: int = 1000,
                 signed: bool = True):
        self.spark, self.folder = spark, folder
        self.model = model.where(F.col("num_features") == size)
        self.stop_words, self.size, self.signed = stop_words, size, signed
        self.predictions = f"{folder}/predictions"
        self.hourly = f"{folder}/hourly"
        self.checkpoint = f"{folder}/_stream"

    def process(self, batch: DataFrame, epoch: int) -> None:
        kept = first_in_table_order(batch)
        if exists(self.spark, self.predictions):
            seen = self.spark.read.schema(PREDICTION_SCHEMA).parquet(self.predictions).where(F.col("epoch") < epoch)
            kept = kept.join(seen.select("message_id"), "message_id", "left_anti")
        scored = (score_messages(kept, self.model, self.stop_words, self.size, self.signed)
                  .select(*PREDICTION_COLUMNS, "sender").withColumn("epoch", F.lit(epoch)).checkpoint())
        overwrite_partitions(scored, self.predictions, "epoch")
        hours = (scored.groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("prediction") == 1).alias("n_spam"))
                 .withColumn("epoch", F.lit(epoch)))
        overwrite_partitions(hours, self.hourly, "epoch")

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())

    def predictions_table(self) -> DataFrame:
        if not exists(self.spark, self.predictions):
            return self.spark.createDataFrame([], PREDICTION_SCHEMA).select(*PREDICTION_COLUMNS)
        return self.spark.read.schema(PREDICTION_SCHEMA).parquet(self.predictions).select(*PREDICTION_COLUMNS)

    def hourly_table(self) -> DataFrame:
        if not exists(self.spark, self.hourly):
            return self.spark.createDataFrame([], "window_start timestamp, n_messages bigint, n_spam bigint, spam_share double")
        schema = "window_start timestamp, n_messages bigint, n_spam bigint, epoch bigint"
        per = self.spark.read.schema(schema).parquet(self.hourly).groupBy("window_start").agg(
            F.sum("n_messages").cast("long").alias("n_messages"), F.sum("n_spam").cast("long").alias("n_spam"))
        return per.withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))


def run_inbox_stream(spark: SparkSession, source_folder: str, file_glob: str, folder: str, model: DataFrame,
                     stop_words, size: int = 1000, files_per_batch: int | None = None) -> InboxStream:
    ib = InboxStream(spark, folder, model, stop_words, size)
    stream = table_stream(spark, source_folder, file_glob, INBOX_EVENTS_SCHEMA, files_per_batch)
    ib.start(stream).awaitTermination()
    return ib
