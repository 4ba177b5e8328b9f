"""Remove passages that occurred earlier in the corpus, with a count-min sketch as a filter.

A window is a run of consecutive words.  Its anchor is the smallest hash among the
shorter word runs in it, so equal windows have equal anchors, and neighbouring windows
mostly share one.  A first pass counts the anchors in sketches, a sparse one for each
task, which are merged by adding them up.  Cells are shared, so a merged count is never
too low: a window whose anchor isn't counted twice occurs once.  A second pass groups the
remaining windows exactly, by a hash of 96 bits, and finds the first place of each.
Windows travel packed in binary values, a bucket of the hash space in each, and both sides
of the shuffle keep only the first place that they have seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bayesmill.llm.storage import numbered, stored

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd multipliers: of the two window hashes, and of the two rows of the sketch
BLOCK_BITS = 20        # cells of a sketch are merged in blocks of this many bits
SKETCH_BITS = 29       # bits of a row's cell numbers at most: two rows of 64 MiB
BYTES_PER_CELL = 8     # of text; about four cells for each anchor
HELD_ANCHORS = 1 << 20  # anchors that a task gathers before it writes them down
HELD_WINDOWS = 1 << 19  # windows that it gathers
BUCKET_BYTES = 16 << 20  # of text, whose windows are grouped together
LAST = (1 << 63) - 1    # stands for a missing doc_id
WINDOW = np.dtype([("a", "<u8"), ("b", "<u4"), ("doc_id", "<i8"), ("key", "<i8")])  # both hashes and the document


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(values: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every run of ``size`` values: their sum, weighted by powers of ``factor``."""
    if size == 1:
        return values
    half = size // 2
    part = run_hashes(values, half, factor)
    both = part[:-half] * np.uint64(pow(factor, half, 1 << 64)) + part[half:]
    return both if size % 2 == 0 else both[:-1] * np.uint64(factor) + values[size - 1:]


def smallest_in_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every run of ``size`` values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window, for texts with at least one."""
    short = (window + 1) // 2
    return smallest_in_runs(run_hashes(hashes, short, FACTORS[0]), window - short + 1)


def cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchors * np.uint64(FACTORS[row])) >> np.uint64(64 - bits)


def sketcher(window: int, bits: int) -> Callable:
    """A function that counts the anchors of a partition: for each block of cells the counted ones, up to twice each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def blocks() -> pd.DataFrame:
            anchors, rows = np.concatenate(held), []
            for row in range(len(FACTORS)):
                cell, times = np.unique(cells(anchors, row, bits), return_counts=True)
                cell = np.repeat(cell, np.minimum(times, 2))
                block = cell >> np.uint64(BLOCK_BITS)
                starts = np.flatnonzero(np.diff(block, prepend=np.uint64(1 << 63)))
                parts = np.split((cell & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4"), starts[1:])
                rows += [(row, int(block[at]), part.tobytes()) for at, part in zip(starts, parts)]
            return pd.DataFrame(rows, columns=["row", "block", "cells"])

        for batch in batches:
            for text in batch["text"]:
                words = (text or b"").split()
                if len(words) < window:
                    continue
                anchors = window_anchors(word_hashes(words), window)
                held.append(anchors[np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))])
                size += len(held[-1])
                if size >= HELD_ANCHORS:
                    yield blocks()
                    held, size = [], 0
        if held:
            yield blocks()

    return count


def merge_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up sorted blocks of cells; a bit for each cell says whether it was counted at least twice."""
    place, counts = None, None

    def merged() -> pd.DataFrame:
        return pd.DataFrame([(*place, np.packbits(counts > 1, bitorder="little").tobytes())], columns=["row", "block", "repeated"])

    for batch in batches:
        for row, block, part in zip(batch["row"], batch["block"], batch["cells"]):
            if place != (row, block):
                if place is not None:
                    yield merged()
                place, counts = (row, block), np.zeros(1 << BLOCK_BITS, np.uint8)
            cell = np.frombuffer(part, "<u4")
            repeats = np.flatnonzero(cell[1:] == cell[:-1])
            counts[cell] = np.minimum(counts[cell] + 1, 2)
            counts[cell[repeats]] = 2
    if place is not None:
        yield merged()


class Sketch:
    """Tells which windows may occur more than once; it errs only by naming too many."""

    def __init__(self, window: int, bits: int, blocks: list) -> None:
        self.window, self.bits = window, bits
        self.repeated = np.zeros((len(FACTORS), 1 << bits - 3), np.uint8)
        for row, block, part in blocks:
            self.repeated[row, block << BLOCK_BITS - 3:(block + 1) << BLOCK_BITS - 3] = np.frombuffer(part, np.uint8)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Starts of the windows whose anchor was counted at least twice in every row."""
        anchors = window_anchors(hashes, self.window)
        found = np.ones(len(anchors), bool)
        for row, repeated in enumerate(self.repeated):
            cell = cells(anchors, row, self.bits)
            found &= repeated[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1
        return np.flatnonzero(found)


def build_sketch(rows: DataFrame, window: int, size: int) -> Sketch:
    """Count the anchors of all texts (column row.text), ``size`` bytes.  The sketch grows with the corpus up to a fixed size."""
    bits = min(SKETCH_BITS, max(BLOCK_BITS, round(log2(size / BYTES_PER_CELL + 1))))
    parts = rows.select(F.col("row.text").cast("binary").alias("text")).mapInPandas(sketcher(window, bits), "row int, block int, cells binary")
    merged = (parts.repartition("row", "block").sortWithinPartitions("row", "block")
              .mapInPandas(merge_sketches, "row int, block int, repeated binary"))
    return Sketch(window, bits, merged.collect())


def first_places(windows: np.ndarray) -> np.ndarray:
    """The first place of each window: that of the smallest doc_id, then of the smallest key."""
    windows = windows[np.lexsort([windows[name] for name in ("key", "doc_id", "b", "a")])]
    a, b = windows["a"], windows["b"]
    new = np.ones(len(windows), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return windows[new]


def packed(held: list[np.ndarray], bits: int) -> pd.DataFrame:
    """A row for each bucket of the windows of several documents.  A document's windows lie together, which compresses well."""
    windows = first_places(np.concatenate(held))
    bucket = (windows["a"] >> np.uint64(64 - bits)).astype(np.int64)
    order = np.lexsort([windows["key"], bucket])
    numbers, starts = np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"bucket": numbers, "windows": [part.tobytes() for part in np.split(windows[order], starts[1:])]})


def merge_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted buckets, a row for each distinct window with the document that has it first.

    No more is held than a bucket's distinct windows and some new ones.
    """
    bucket, held, fresh = None, [np.zeros(0, WINDOW)], 0

    def owned() -> pd.DataFrame:
        first = first_places(np.concatenate(held))
        return pd.DataFrame({"owner": first["key"], "own": first["a"].astype(np.int64)})

    for batch in batches:
        for number, part in zip(batch["bucket"], batch["windows"]):
            if number != bucket:
                if bucket is not None:
                    yield owned()
                bucket, held, fresh = number, [np.zeros(0, WINDOW)], 0
            held.append(np.frombuffer(part, WINDOW))
            fresh += len(held[-1])
            if fresh > max(HELD_WINDOWS, len(held[0])):
                held, fresh = [first_places(np.concatenate(held))], 0
    if bucket is not None:
        yield owned()


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Columns row (the document), kept (its text without repeated passages), n_words and n_removed.

    A word goes when it lies in ``window`` consecutive words that also start earlier: in
    a document with a smaller doc_id, or further up in the same one.  Words are runs of
    characters other than ASCII white space; kept words are joined by single spaces.  A
    null doc_id counts as the largest, and rows of equal doc_id come in some fixed order,
    so of repeated rows one keeps its words.  Null and empty texts have no words, and texts
    shorter than a window stay as they are.  What several documents repeat is judged on
    the input, not on what is left of it.

    Beyond some 10 GB of text the sketch is full, and then names more and more windows
    that occur once.  These are grouped with the others, so results stay the same.
    """
    rows = numbered(docs)
    text_bytes = rows.agg(F.sum(F.octet_length("row.text"))).first()[0] or 0
    sketch = build_sketch(rows, window, text_bytes)
    bits = max(1, round(log2(text_bytes / BUCKET_BYTES + 1)))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
                words = (text or b"").split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words)
                at = sketch.suspects(hashes)
                first, index = np.unique(run_hashes(hashes, window, FACTORS[0])[at], return_index=True)
                found = np.empty(len(first), WINDOW)
                found["a"], found["b"] = first, run_hashes(hashes, window, FACTORS[1])[at[index]] >> np.uint64(32)
                found["doc_id"], found["key"] = doc_id, key
                held.append(found)
                size += len(found)
                if size >= HELD_WINDOWS:
                    yield packed(held, bits)
                    held, size = [], 0
        if size:
            yield packed(held, bits)

    named = rows.select("key", F.coalesce("row.doc_id", F.lit(LAST)).cast("long").alias("doc_id"), F.col("row.text").cast("binary").alias("text"))
    places = (named.mapInPandas(suspects, "bucket long, windows binary").repartition("bucket").sortWithinPartitions("bucket")
              .mapInPandas(merge_places, "owner long, own long"))
    own = stored(places.groupBy("owner").agg(F.collect_list("own").alias("own")), "first-places")

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(texts: pd.Series, own: pd.Series) -> pd.DataFrame:
        result = []
        for text, mine in zip(texts, own):
            words, gone = (text or b"").split(), None
            if len(words) >= window:
                hashes = word_hashes(words)
                at, values = sketch.suspects(hashes), run_hashes(hashes, window, FACTORS[0])
                repeated = ~np.isin(values[at], np.asarray([] if mine is None else mine, np.int64).view(np.uint64))
                later = np.ones(len(values), bool)
                later[np.unique(values, return_index=True)[1]] = False
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.union1d(at[repeated], np.flatnonzero(later))
                edges[starts] += 1
                edges[starts + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
            kept = words if gone is None or not gone.any() else [words[i] for i in np.flatnonzero(~gone)]
            result.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(result, columns=["kept", "n_words", "n_removed"])

    return (rows.join(own, F.col("key") == F.col("owner"), "left")
            .select("row", cut(F.col("row.text").cast("binary"), F.col("own")).alias("cut")).select("row", "cut.*"))
