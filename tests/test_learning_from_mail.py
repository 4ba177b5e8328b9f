"""Calibration, intervals, balanced folds, self-training and alarms against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import numpy as np
import pytest

from bayesmill import jobs
from bayesmill.config import ExperimentConfig
from bayesmill.operators.text import term_counts
from bayesmill.plans import stores
from bayesmill.plans.calibration import calibrated
from bayesmill.plans.experiment import ExperimentError, HashExperiment, stop_words_for
from bayesmill.plans.intervals import metric_intervals
from bayesmill.plans.selftraining import self_training
from bayesmill.sources.tables import read_table
from bayesmill.streaming.alarms import AlarmStream, run_alarm_stream
from tests.compare import rows_of_spark
from tests.helpers import MINI, T0, mail_files, stop_lists
from tests.test_streaming import split_table

SCORED = "num_features int, label int, score_0 double, score_1 double"


def test_probabilities_never_fall_and_lie_closest_to_the_labels(spark):
    rng = random.Random(5)
    known = [(round(rng.gauss(3 if label else -1, 2), 1), label) for label in (0, 1, 1, 0, 0) for _ in range(60)]
    steps = [[m, sum(y), len(y)] for m, y in sorted((m, [y for x, y in known if x == m]) for m in {m for m, _ in known})]
    pools: list = []
    for margin, spam, n in steps:  # merge neighbours until the means rise
        pools.append([[margin], spam, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    xs, ys = [m for p in pools for m in p[0]], [p[1] / p[2] for p in pools for _ in p[0]]
    margins = [x / 7 for x in range(-70, 90)]
    scored = spark.createDataFrame([(1, y, 0.0, m) for m, y in known] + [(1, 1, None, 0.0)], SCORED)
    messages = spark.createDataFrame([(m, 0.0, m) for m in margins], "id double, score_0 double, score_1 double")
    got = {r.id: r.probability for r in calibrated(messages, scored).collect()}
    assert [got[m] for m in margins] == pytest.approx(list(np.interp([round(m, 6) for m in margins], xs, ys)))
    assert calibrated(messages, scored.limit(0)) is None


def test_intervals_hold_the_stated_share_of_resamples(spark):
    rng = np.random.default_rng(1)
    units = [(f"u{i}", [(int(y), int(y ^ (rng.random() < 0.2))) for y in rng.integers(0, 2, rng.integers(1, 30))]) for i in range(40)]
    rows = [(unit, 7, y, p) for unit, pairs in units for y, p in pairs]
    got = {r.metric: r for r in metric_intervals(spark.createDataFrame(rows, "unit string, num_features int, label int, prediction int")).collect()}
    counts = np.array([[pairs.count((1, 1)), pairs.count((0, 1)), pairs.count((1, 0)), pairs.count((0, 0))] for _, pairs in units])
    tp, fp, fn, tn = (rng.poisson(1.0, (40_000, len(units))) @ counts).T  # other resamples than those of the job
    for metric, values in (("recall", tp / (tp + fn)), ("precision", tp / (tp + fp)), ("accuracy", (tp + tn) / (tp + fp + fn + tn))):
        assert got[metric].low < got[metric].value < got[metric].high
        assert 0.01 <= np.mean(values <= got[metric].low) and np.mean(values < got[metric].low) <= 0.04
        assert 0.01 <= np.mean(values >= got[metric].high) and np.mean(values > got[metric].high) <= 0.04


def plain_rounds(bags: list, mail: list, test: list, size: int, rounds: int) -> list:
    """Expectation maximisation over dense vectors: (expected spam, predictions of the test vectors) of each round."""
    out, soft = [], [(0.0, 0.0)] * len(mail)
    for _ in range(rounds + 1):
        docs = [sum(y == c for y, _ in bags) + sum(s[c] for s in soft) for c in (0, 1)]
        mass = [[sum(v[j] for y, v in bags if y == c) + sum(s[c] * v[j] for s, v in zip(soft, mail)) for j in range(size)] for c in (0, 1)]
        score = lambda v, c: math.log((docs[c] + 1) / (sum(docs) + 2)) + sum(
            x * math.log((mass[c][j] + 1) / (sum(mass[c]) + size)) for j, x in enumerate(v))
        soft = [(1 - p, p) for p in (1 / (1 + math.exp(score(v, 0) - score(v, 1))) for v in mail)]
        out.append((sum(p for _, p in soft), [int(score(v, 1) > score(v, 0)) for v in test]))
    return out


def test_self_training_equals_plain_rounds(spark, data_root):
    cfg, lists = ExperimentConfig(sizes=(4,), stop_list="x"), stop_lists(spark, ["the"])
    ex = HashExperiment(spark, mail_files(spark, MINI), lists, cfg)
    mail = spark.createDataFrame([("a", "free cash cash"), ("b", "agenda"), ("c", "the"), ("d", None), ("e", "Win prizes, WIN!")], "message_id string, body string")
    rows = sorted(self_training(ex, mail, stop_words_for(lists, "x"), 3).collect())
    # The vectors of the training documents, of the three messages with terms, and of the test documents.
    bags = [(1, [3, 0, 0, 0]), (0, [0, 2, 0, 0]), (1, [0, 0, 0, 0]), (0, [0, 1, 0, 0]), (1, [2, 0, 1, 0]), (0, [0, 1, 1, 0])]
    want = plain_rounds(bags, [[3, 0, 0, 0], [0, 1, 0, 0], [2, 0, 1, 0]], [[2, 0, 1, 0], [0, 1, 1, 0]], 4, 3)
    assert [r.expected_spam for r in rows] == pytest.approx([spam for spam, _ in want])
    assert [(r.tp, r.fp, r.fn, r.tn) for r in rows] == [(a, b, 1 - a, 1 - b) for _, (a, b) in want]
    d = f"{data_root}/sf0.01"
    first = jobs.semi_supervised_filter(spark, d, rounds=0).drop("round", "expected_spam")
    assert rows_of_spark(first) == rows_of_spark(jobs.holdout_evaluation(spark, d, ExperimentConfig(sizes=(1000,), refit=True)).select(*first.columns))
    with pytest.raises(ExperimentError, match="one_class"):
        self_training(HashExperiment(spark, mail_files(spark, [m for m in MINI if "spmsg" not in m[0] or "part1" in m[0]]), lists, cfg), mail, None)


def plain_alarms(messages: list, slack: float, limit: float) -> set:
    found = set()
    for mailbox in {m[1] for m in messages}:
        xs: list = []
        for event, _, at, x in sorted((m for m in messages if m[1] == mailbox), key=lambda m: (m[2], m[0])):
            xs.append(x)
            sums = [0.0]
            for i in range(len(xs)):
                sums.append(sums[-1] + xs[i] - sum(xs[:i + 1]) / (i + 1) - slack)
            if round(sums[-1] - min(sums), 9) > limit:
                found.add((event, mailbox, at, len(xs), round(sum(xs) / len(xs), 6)))
                xs = []
    return found


def test_alarms_of_a_restarted_stream_equal_a_plain_search(spark, data_root):
    rng = random.Random(8)
    rows = []
    for i in range(700):
        at = T0 + dt.timedelta(minutes=rng.randint(0, 10_000))
        spam = rng.random() < (0.8 if at > T0 + dt.timedelta(minutes=6000) else 0.1)
        rows.append((i, at, None, f"m{i}", f"box{rng.randint(0, 4)}", None, None, "free cash" if spam else "meeting agenda"))
    for k in range(60):  # redeliveries, some of which arrived earlier than the first row of the message, or elsewhere
        r = rng.choice(rows[:700])
        rows.append((700 + k, r[1] + dt.timedelta(minutes=rng.randint(-90, 90)), None, r[3], f"box{rng.randint(0, 4)}", *r[5:]))
    lists = stop_lists(spark, ["the"])
    inbox = spark.createDataFrame(rows, read_table(spark, f"{data_root}/sf0.001", "inbox_events").schema)
    model = stores.build_model_store(spark, mail_files(spark, MINI), lists, ExperimentConfig(sizes=(1000,), stop_list="x"), tempfile.mkdtemp() + "/m")
    source, folder = split_table(spark, inbox, "inbox_events", 3), tempfile.mkdtemp(prefix="bayesmill-alarms-")
    new = lambda: AlarmStream(spark, folder, model, stop_words_for(lists, "x"), slack=0.1, limit=3.0)
    run_alarm_stream(new(), source, "inbox_events-000.parquet")
    got = run_alarm_stream(new(), source, "inbox_events-*.parquet", files_per_batch=1).alarms()
    first = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        first.setdefault(r[3], (r[0], r[4], r[1], int("cash" in r[7])))
    want = plain_alarms(list(first.values()), 0.1, 3.0)
    assert len(want) > 4 and {(r.event_id, r.mailbox, r.received_at, r.n_messages, round(r.spam_share, 6)) for r in got.collect()} == want
