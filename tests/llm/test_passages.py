"""Repeated passages, spelling variants and hard negatives against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bayesmill.llm import passages
from bayesmill.llm.negatives import hard_negatives
from bayesmill.llm.passages import remove_repeated_passages
from bayesmill.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, kept string"


def plain_removal(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    """Kept text, words and removed words of each text, by comparing every window with all earlier ones."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def made_texts(seed: int, window: int) -> list[str | None]:
    """Random texts that share passages, with periodic, copied, short, empty and null ones."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    passages_ = [words(rng.randint(window - 1, 3 * window)) for _ in range(6)]
    texts: list = [None, "", " \t\r\n", "x " * (4 * window), "a b " * (3 * window), "é\x1c ü " * 9]
    for _ in range(60):
        parts = [p for _ in range(rng.randint(0, 3)) for p in (words(rng.randint(0, 2 * window)), rng.choice(passages_))]
        texts.append("  ".join(" ".join(p) for p in parts) + rng.choice(["", "\n", " end"]))
    return texts + texts[5:20] + [" ".join(words(40_000))]


@pytest.mark.parametrize("window", [2, 5, 20])
def test_repeated_passages_equal_a_plain_search(spark, window):
    texts = made_texts(window, window)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS).repartition(5)
    got = {r.row.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, window)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    full = passages.Sketch(5, passages.BLOCK_BITS, [(row, 0, b"\xff" * (1 << passages.BLOCK_BITS - 3)) for row in (0, 1)])
    monkeypatch.setattr(passages, "build_sketch", lambda rows, window, size: full)
    texts = made_texts(1, 5)
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).collect()
    assert [(r.kept, r.n_words, r.n_removed) for r in sorted(rows, key=lambda r: r.row.doc_id)] == plain_removal(texts, 5)


def test_first_places_do_not_depend_on_how_windows_arrive(monkeypatch):
    monkeypatch.setattr(passages, "HELD_WINDOWS", 40)
    rng = np.random.default_rng(3)
    windows = np.zeros(3000, passages.WINDOW)
    windows["a"] = rng.integers(0, 200, 3000).astype(np.uint64) << np.uint64(56)
    windows["b"], windows["key"] = rng.integers(0, 2, 3000), rng.integers(0, 90, 3000)
    windows["doc_id"] = windows["key"] // 4  # some documents share an id
    expected = {}
    for a, b, *place in windows.tolist():
        expected[a, b] = min(expected.get((a, b), place), place)
    parts = pd.concat([passages.packed([part], 3) for part in np.split(windows, 30)]).sort_values("bucket")
    found = Counter()
    for owned in passages.merge_places(parts[i:i + 9] for i in range(0, len(parts), 9)):
        found.update(zip(owned["owner"], owned["own"].to_numpy().view(np.uint64).tolist()))
    assert found == Counter((key, a) for (a, _), (_, key) in expected.items())


def test_one_of_repeated_rows_keeps_its_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text + " more"), (3, "short"), (3, "short")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.row.doc_id, r.kept) for r in got) == Counter([(1, text), (1, ""), (2, ""), (None, ""), (None, "more"), (3, "short"), (3, "short")])
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(120):
        word = "".join(rng.choices("abcé", k=rng.randint(4, 9)))
        n = rng.randint(1, 60)
        for _ in range(rng.randint(1, 6)):
            counts[word] += n
            at, n = rng.randrange(len(word)), n // rng.randint(1, 9)
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abÉz") + word[at:], word[:at] + rng.choice("abz") + word[at + 1:]])
    counts += Counter({"aaaaaa": 700, "aaaaaaa": 100, "aaaaaaaa": 19, "aaaaaaaaa": 3, "rootwords": 500, "rootword": 100, "rotword": 20, "rotwor": 4})
    tokens = [w.upper() if rng.random() < 0.3 and w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [rng.choice([" ", "-", "1", "×"[:0] + "\n"]).join(tokens[i::20]) for i in range(20)] + [None, "", "42"]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), 5, 3).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[v], v) for v in words if one_edit(v, w)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in words.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert sum(map(bool, form.values())) > 10 and root("aaaaaaaaa") == "aaaaaa"
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def plain_negatives(rows: list[tuple], anchors: set, least: int = 80) -> dict:
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = {}
    for anchor in anchors & set(vectors):
        a, own = vectors[anchor]
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, (v, label) in vectors.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            fit = [(i, -s) for s, i, label in scores if label != own and least * -p <= 100 * -s <= 100 * -p]
            found |= {(anchor, positive, k): (i, -p, s) for k, (i, s) in enumerate(fit[:5], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:  # many clusters, parts and lists, and walks in short steps; workers don't see it, so steps stay as they are there
        monkeypatch.setattr("bayesmill.llm.negatives.MEMBERS", 7)
        monkeypatch.setattr("bayesmill.llm.negatives.LIST_ROWS", 90)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in base[i % 12] + rng.normal(size=8) * rng.choice([0.1, 0.5, 2])], int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], i % 4) for i in range(30)] + [(430, [0.0] * 8, 1), (431, [-x for x in rows[0][1]], 9)]
    odd = [(500, None, 1), (501, [1.0] * 8, None), (502, [float("nan")] * 8, 1), (503, [None] * 8, 1), (504, [1.0], 1), (None, [1.0] * 8, 1), (505, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score)
           for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()}
    assert got == plain_negatives(rows, set(range(0, 600, 5))) and len(got) > 500
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
