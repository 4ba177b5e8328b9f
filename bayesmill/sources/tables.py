"""Declared schemas and readers of the input tables.

Every table is read with its schema declared up front, so a reader never
infers types from the data and a column added to the files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bayesmill.session import ensure_checkpoint_dir

MAIL_FILES_SCHEMA = (
    "path string, modified_at timestamp, size_bytes bigint, sender string, body string"
)
INBOX_EVENTS_SCHEMA = (
    "event_id bigint, received_at timestamp, sent_at timestamp, message_id string, "
    "mailbox string, sender string, subject string, body string"
)
STOP_LISTS_SCHEMA = "list_name string, line_no int, line string"
EXPERIMENTS_SCHEMA = (
    "exp_id bigint, corpus_root string, stop_list string, test_fold string, "
    "hash_sizes array<int>, signed boolean, use_hash boolean, use_lexicon boolean, "
    "refit boolean, smoothing double, label_marker string, created_at timestamp"
)

SCHEMAS = {
    "mail_files": MAIL_FILES_SCHEMA,
    "inbox_events": INBOX_EVENTS_SCHEMA,
    "stop_lists": STOP_LISTS_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``data_dir`` with its declared schema.

    Jobs materialise intermediate results with ``checkpoint()``, so the shared
    checkpoint folder is resolved here, where every job starts.
    """
    ensure_checkpoint_dir(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
