"""Streams split into several files give the batch answers, also across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from bayesmill import jobs
from bayesmill.plans import stores
from bayesmill.sources.tables import read_table
from bayesmill.streaming.inbox import run_inbox_stream
from tests.compare import rows_of_spark


def split_table(spark, df, name, parts):
    """Write ``df`` in table order as ``parts`` files named in order."""
    src = tempfile.mkdtemp(prefix="bayesmill-src-")
    rows = df.withColumn("_pos", F.monotonically_increasing_id())
    n = rows.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        part = rows.withColumn("_k", F.row_number().over(Window.orderBy("_pos")) - 1) \
                   .where((F.col("_k") >= lo) & (F.col("_k") < hi)).drop("_k", "_pos")
        part.coalesce(1).write.parquet(f"{src}/tmp{i}")
        import glob
        import shutil
        shutil.copy(glob.glob(f"{src}/tmp{i}/*.parquet")[0], f"{src}/{name}-{i:03d}.parquet")
    return src


def test_inbox_stream_keeps_first_delivery_in_table_order(spark, data_root):
    d = f"{data_root}/sf0.01"
    inbox = read_table(spark, d, "inbox_events")
    src = split_table(spark, inbox, "inbox_events", 3)
    mf, sl = jobs.inputs(spark, d)
    from bayesmill.plans.experiment import stop_words_for
    from bayesmill.config import ExperimentConfig
    model = stores.build_model_store(spark, mf, sl, ExperimentConfig(sizes=(1000,)),
                                     tempfile.mkdtemp(prefix="bayesmill-model-") + "/m")
    out = tempfile.mkdtemp(prefix="bayesmill-inbox-")
    stop = stop_words_for(sl, "short")
    # A first run sees one file; the second resumes from the checkpoint with the rest.
    run_inbox_stream(spark, src, "inbox_events-000.parquet", out, model, stop, files_per_batch=1)
    ib = run_inbox_stream(spark, src, "inbox_events-*.parquet", out, model, stop, files_per_batch=1)
    got = ib.predictions_table()
    # Brute force: the first row of each message_id in file order.
    pos = inbox.withColumn("_pos", F.monotonically_increasing_id())
    first = pos.withColumn("_r", F.row_number().over(Window.partitionBy("message_id").orderBy("_pos"))) \
               .where(F.col("_r") == 1)
    assert rows_of_spark(got.select("message_id", "event_id")) == \
        rows_of_spark(first.select("message_id", "event_id"))
    assert got.count() == inbox.select("message_id").distinct().count()
    assert got.select("message_id").distinct().count() == got.count()
    hourly = ib.hourly_table()
    assert hourly.agg(F.sum("n_messages")).first()[0] == got.count()
