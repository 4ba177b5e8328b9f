"""Laws of the stored tables: incremental equals full, upserts are order-free,
resumed runs equal uninterrupted ones."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bayesmill import jobs
from bayesmill.config import ExperimentConfig
from bayesmill.plans import  stores
from bayesmill.plans.experiment import HashExperiment
from tests.compare import rows_of_spark
from tests.helpers import MINI, T0, mail_files, stop_lists


def folder():
    return tempfile.mkdtemp(prefix="bayesmill-store-") + "/t"


def test_incremental_model_equals_full_model(spark, data_root):
    d = f"{data_root}/sf0.01"
    full = rows_of_spark(jobs.model_store_build(spark, d, folder=folder()))
    assert rows_of_spark(jobs.model_incremental_update(spark, d)) == full


def test_three_updates_with_replaced_versions_equal_full_training(spark):
    def at(day):
        return T0 + dt.timedelta(days=day)

    batches = [[("part1/spmsg1.txt", "cash win", at(0)), ("part2/msg1.txt", "meeting notes", at(0)), ("part2/msg2.txt", "the", at(0))],
               [("part1/spmsg1.txt", "free cash cash", at(2)), ("part3/msg3.txt", "agenda", at(1)), ("part2/msg2.txt", "notes", at(1))],
               [("part1/spmsg1.txt", "late and ignored", at(1)), ("part2/msg1.txt", "the", at(3)), ("part4/spmsg4.txt", "win", at(3))]]
    cfg, lists, f = ExperimentConfig(sizes=(4, 7), stop_list="x"), stop_lists(spark, ["the"]), folder()
    seen = []
    for batch in batches:
        seen += batch
        want = rows_of_spark(stores.production_model(spark, mail_files(spark, seen), lists, cfg))
        for _ in range(2):  # a repeated batch changes nothing
            assert rows_of_spark(stores.update_model(spark, mail_files(spark, batch), lists, cfg, f)) == want


def test_stores_in_one_folder_are_kept_apart(spark):
    lists, f = stop_lists(spark, ["the"]), folder()
    renamed = [(path.replace("part2", "02"), body) for path, body in MINI]
    cfg = ExperimentConfig(sizes=(4,), stop_list="x")
    for files, change in [(MINI, {}), (MINI, {"test_fold": "part2"}), (MINI, {"signed": False}), (renamed, {}), (renamed[:-1], {})]:
        mf, c = mail_files(spark, files), cfg.with_(**change)
        want = HashExperiment(spark, mf, lists, c)
        got = stores.resumable_cross_validate(spark, mf, lists, c, f)
        assert rows_of_spark(got) == rows_of_spark(want.cross_validate().select(*got.columns))
        features = stores.build_feature_store(spark, mf, lists, c, f"{f}-features").where("idx is not null")
        assert rows_of_spark(features) == rows_of_spark(want.cells.where("value <> 0").select(*features.columns))


def test_finished_cross_validation_reads_no_text(spark, monkeypatch):
    mf, lists, f = mail_files(spark, MINI), stop_lists(spark, ["the"]), folder()
    cfg = ExperimentConfig(sizes=(4,), stop_list="x")
    want = rows_of_spark(stores.resumable_cross_validate(spark, mf, lists, cfg, f))
    monkeypatch.setattr(stores, "HashExperiment", None)  # would fail if used again
    assert want and rows_of_spark(stores.resumable_cross_validate(spark, mf, lists, cfg, f)) == want


def test_resumed_cross_validation_equals_plain(spark, data_root):
    d = f"{data_root}/sf0.01"
    mf, sl = jobs.inputs(spark, d)
    f = folder()
    cfg = ExperimentConfig()
    stores.resumable_cross_validate(spark, mf, sl, cfg, f, stop_after=2)
    got = stores.resumable_cross_validate(spark, mf, sl, cfg, f)
    want = jobs.cross_validate(spark, d).drop("n")
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_feature_store_holds_grid_and_zero_documents(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = jobs.feature_store_build(spark, d, folder=folder())
    grid = rows_of_spark(jobs.hash_feature_grid_job(spark, d))
    assert rows_of_spark(got.where(F.col("idx").isNotNull())) == grid
    zero = rows_of_spark(jobs.all_zero_documents(spark, d).select("doc_id", "num_features"))
    assert rows_of_spark(got.where(F.col("idx").isNull()).select("doc_id", "num_features")) == zero


def test_feature_store_resumes_and_reruns_without_duplicates(spark, data_root):
    d = f"{data_root}/sf0.01"
    mf, sl = jobs.inputs(spark, d)
    f = folder()
    stores.build_feature_store(spark, mf, sl, ExperimentConfig(sizes=(100,)), f)  # a build stopped after one size
    once = rows_of_spark(stores.build_feature_store(spark, mf, sl, ExperimentConfig(), f))
    again = rows_of_spark(stores.build_feature_store(spark, mf, sl, ExperimentConfig(), f))
    assert once == again == rows_of_spark(jobs.feature_store_build(spark, d, folder=folder()))


def test_run_log_has_a_line_per_report_row(spark, data_root):
    d = f"{data_root}/sf0.01"
    f = folder()
    lines = [r["line"] for r in jobs.report_text_file(spark, d, folder=f).orderBy("line_no").collect()]
    report = jobs.results_report(spark, d).collect()
    results = [ln for ln in lines if ln and ln[0].isdigit()]
    assert len(results) == len(report)
    laps = sorted({r["lap"] for r in report if r["phase"] == "lap"})
    assert [ln for ln in lines if ln.startswith("== lap ")] == [f"== lap {lap} ==" for lap in laps]
    assert spark.read.text(f).count() == len(lines)
