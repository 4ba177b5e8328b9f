"""Find benchmark passages in a corpus by a prefix-filtered set join.

A window of consecutive item words occurs in a document only if all of its word
shingles do.  The shingles are ordered by how often the whole corpus has them, and
since none may be missing, the rarest one is a sufficient prefix: a document is a
candidate where it has that shingle.  The window's place around the shingle must fit
into the document, and then the windows themselves are compared.  Shingles are compared
by 64-bit hashes and windows by 128 bits, so a large benchmark fits into few blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.llm.passages import FACTORS, run_hashes, word_hashes
from bayesmill.llm.storage import numbered, stored

SHINGLE = 3
BLOCK_BYTES = 16 << 20  # item text that one pass over the documents looks for: some 100 MB in each task

# ASCII letters and digits belong to words, the letters in lower case; every other ASCII
# character separates words, and bytes of other characters stay.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def shingles_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; runs of different widths don't meet."""
    return run_hashes(hashes, width, FACTORS[0]) + np.uint64(width) if len(hashes) >= width else hashes[:0]


def places_in(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in a sorted table, and their first places there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    found = np.flatnonzero(table[at] == values) if len(table) else np.zeros(0, int)
    return found, at[found]


def _corpus_counts(texts: DataFrame, shingles: np.ndarray, widths: list[int]) -> np.ndarray:
    """How often all documents together have each of the given shingles, which are sorted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(shingles), np.int64)
        for batch in batches:
            for text in batch["text"]:
                hashes = word_hashes(words_of(text))
                for width in widths:
                    np.add.at(seen, places_in(shingles, shingles_of(hashes, width))[1], 1)
        yield pd.DataFrame({"shingle": np.flatnonzero(seen), "n": seen[seen > 0]})

    counts = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(shingles), np.int64)
    total[counts["shingle"].to_numpy()] = counts["n"].to_numpy()
    return total


def _searcher(texts: DataFrame, items: list, size: int) -> Callable:
    """A function that finds items in a text: its number of words, the places of hit words, and the items."""
    ids = [item_id for item_id, _ in items]
    by_length: dict[int, list] = defaultdict(list)  # windows: their items, both hashes, and their shingles
    for number, (_, text) in enumerate(items):
        if words := words_of(text):
            hashes, length = word_hashes(words), min(size, len(words))
            parts = shingles_of(hashes, min(SHINGLE, length))
            windows = run_hashes(hashes, length, FACTORS[0])
            by_length[length].append((np.full(len(windows), number), windows, run_hashes(hashes, length, FACTORS[1]),
                                      np.lib.stride_tricks.sliding_window_view(parts, len(parts) - len(windows) + 1)))
    groups = [(length, *map(np.concatenate, zip(*rows))) for length, rows in by_length.items()]
    widths = sorted({min(SHINGLE, length) for length in by_length})
    shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *[parts.ravel() for *_, parts in groups]]))
    counts, entries = _corpus_counts(texts, shingles, widths), []
    for length, owners, first, second, parts in groups:
        rarest = counts[np.searchsorted(shingles, parts)].argmin(axis=1)
        prefix = np.take_along_axis(parts, rarest[:, None], 1)[:, 0]
        entries.append((prefix, rarest, np.full(len(prefix), length), owners, first, second))
    columns = [np.concatenate(c) for c in zip(*entries)] or [np.zeros(0, np.uint64)] * 6
    order = np.argsort(columns[0], kind="stable")
    prefixes, before, lengths, owners, first, second = (c[order] for c in columns)

    def search(text: bytes | None) -> tuple[int, list[int], list]:
        words = words_of(text)
        hashes, edges, found = word_hashes(words), np.zeros(len(words) + 1, np.int64), set()
        for width in widths:
            here = shingles_of(hashes, width)
            at, low = places_in(prefixes, here)
            if not len(at):
                continue
            many = np.searchsorted(prefixes, here[at], "right") - low
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = np.repeat(at, many) - before[entry]
            fits = (start >= 0) & (start + lengths[entry] <= len(words))
            entry, start = entry[fits], start[fits]
            for length in np.unique(lengths[entry]).tolist():
                e, s = entry[lengths[entry] == length], start[lengths[entry] == length]
                same = (run_hashes(hashes, length, FACTORS[0])[s] == first[e]) & (run_hashes(hashes, length, FACTORS[1])[s] == second[e])
                np.add.at(edges, s[same], 1)
                np.add.at(edges, s[same] + length, -1)
                found.update(owners[e[same]].tolist())
        return len(words), np.flatnonzero(np.cumsum(edges[:-1])).tolist(), sorted({ids[i] for i in found if ids[i] is not None})

    return search


def _searchers(texts: DataFrame, benchmark: DataFrame, size: int) -> Iterator[Callable]:
    """A searcher for each block of items; blocks are of bounded size."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / BLOCK_BYTES))
    for block in range(blocks):
        yield _searcher(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect(), size)


def _matches(search: Callable, id_type: str) -> Callable:
    @F.pandas_udf(f"n_words long, hits array<int>, items array<{id_type}>")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search(t) for t in texts], columns=["n_words", "hits", "items"])

    return match


def _leaks(search: Callable) -> Callable:
    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(search(t)[1]) for t in texts], dtype=bool)

    return leaks


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Columns doc_id, n_words, n_hit, items (found item_ids) and contaminated, a row for each document.

    A word counts as hit when it lies in an occurrence of ``size`` consecutive words of
    an item, or of a whole item that is shorter.  A-Z count as lower case.  Null and
    empty texts have no words; items without words are never found; an item without an
    id marks words but isn't listed.  Rows that share a doc_id are judged one by one.
    A large benchmark is searched in blocks of bounded size, each in its own pass.
    """
    id_type, found = benchmark.schema["item_id"].dataType.simpleString(), None
    rows = numbered(docs, "doc_id", "text")
    for search in _searchers(rows.select("row.text"), benchmark, size):
        matches = rows.select("key", "row.doc_id", _matches(search, id_type)(F.col("row.text").cast("binary")).alias("m")).select("key", "doc_id", "m.*")
        found = matches if found is None else found.union(matches)
    merged = stored(found.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")), "matches")
    n_hit = F.size(F.array_distinct("hits")).cast("long")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item.  Every row is judged where it lies."""
    for search in _searchers(docs.select("text"), benchmark, size):
        docs = docs.where(~_leaks(search)(F.col("text").cast("binary")))
    return docs
