"""Alarms when the spam share of a mailbox rises above its usual level, while mail arrives.

Each micro-batch stores the scores of its deliveries, and then follows the mailboxes that
it touched anew, from their stored scores in order of arrival.  So a late message takes its
place however late it is.  Both tables are written per epoch with overwrite, and a replayed
epoch only looks at epochs up to its own, so a restart neither loses nor repeats an alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayesmill.plans.stores import exists, first_deliveries, overwrite_partitions, score_messages
from bayesmill.sources.tables import INBOX_EVENTS_SCHEMA
from bayesmill.streaming.corpus import table_stream

SCORES_SCHEMA = "message_id string, event_id bigint, mailbox string, received_at timestamp, prediction int, epoch bigint"
ALARM_COLUMNS = "event_id bigint, mailbox string, received_at timestamp, n_messages bigint, spam_share double"


def rising_shares(slack: float, limit: float):
    """A function that follows messages, sorted by mailbox and arrival, and returns those that raise an alarm.

    This is a cumulative sum test: predictions above the mean so far plus ``slack`` add up,
    and an alarm is raised when the sum lies more than ``limit`` above its lowest value.  The
    next message of the mailbox starts afresh.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, n, spam, total, low = None, 0, 0, 0.0, 0.0
        for batch in batches:
            raised = []
            for i, (mailbox, x) in enumerate(zip(batch["mailbox"], batch["prediction"])):
                if mailbox != current:
                    current, n, spam, total, low = mailbox, 0, 0, 0.0, 0.0
                n, spam = n + 1, spam + x
                total += x - spam / n - slack
                low = min(low, total)
                if round(total - low, 9) > limit:
                    raised.append((i, n, spam / n))
                    n, spam, total, low = 0, 0, 0.0, 0.0
            rows = batch.iloc[[i for i, _, _ in raised]][["event_id", "mailbox", "received_at"]]
            yield rows.assign(n_messages=[n for _, n, _ in raised], spam_share=[share for _, _, share in raised])

    return follow


class AlarmStream:
    """Scores and alarms below ``folder``, fed by a stream of inbox_events rows."""

    def __init__(self, spark: SparkSession, folder: str, model: DataFrame, stop_words, size: int = 1000, signed: bool = True,
                 slack: float = 0.1, limit: float = 3.0):
        self.spark, self.folder, self.model, self.stop_words = spark, folder, model, stop_words
        self.size, self.signed, self.slack, self.limit = size, signed, slack, limit

    def process(self, batch: DataFrame, epoch: int) -> None:
        scored = score_messages(first_deliveries(batch), self.model, self.stop_words, self.size, self.signed)
        scored = scored.select("message_id", "event_id", "mailbox", "received_at", "prediction")
        overwrite_partitions(scored.withColumn("epoch", F.lit(epoch)), f"{self.folder}/scores", "epoch")
        if not exists(self.spark, f"{self.folder}/scores"):
            return
        log = self.spark.read.schema(SCORES_SCHEMA).parquet(f"{self.folder}/scores").where(F.col("epoch") <= epoch)
        # A redelivery that arrived earlier moves a message, maybe from another mailbox.
        here = log.where(F.col("epoch") == epoch).select("message_id").distinct()
        touched = log.join(here, "message_id", "left_semi").select("mailbox").distinct().checkpoint()
        mail = (first_deliveries(log).join(touched, "mailbox", "left_semi").select("event_id", "mailbox", "received_at", "prediction")
                .repartition("mailbox").sortWithinPartitions("mailbox", "received_at", "event_id"))
        alarms = mail.mapInPandas(rising_shares(self.slack, self.limit), ALARM_COLUMNS)
        # A row without an event says that the mailbox was followed, even when no alarm is left.
        rows = alarms.unionByName(touched, allowMissingColumns=True).withColumn("epoch", F.lit(epoch))
        overwrite_partitions(rows, f"{self.folder}/alarms", "epoch")

    def alarms(self) -> DataFrame:
        """The alarms of each mailbox as it was last followed."""
        if not exists(self.spark, f"{self.folder}/alarms"):
            return self.spark.createDataFrame([], ALARM_COLUMNS)
        log = self.spark.read.schema(f"{ALARM_COLUMNS}, epoch bigint").parquet(f"{self.folder}/alarms")
        last = F.max("epoch").over(Window.partitionBy("mailbox"))
        return log.withColumn("last", last).where("epoch = last and event_id is not null").drop("epoch", "last")


def run_alarm_stream(stream: AlarmStream, source_folder: str, file_glob: str, files_per_batch: int | None = None) -> AlarmStream:
    """Follow every file available now, then stop; a rerun resumes from the checkpoint."""
    events = table_stream(stream.spark, source_folder, file_glob, INBOX_EVENTS_SCHEMA, files_per_batch)
    (events.writeStream.foreachBatch(stream.process).option("checkpointLocation", f"{stream.folder}/_stream")
     .trigger(availableNow=True).start().awaitTermination())
    return stream
