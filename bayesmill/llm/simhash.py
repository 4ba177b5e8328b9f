"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles.  Two documents are linked when their fingerprints differ in few bits.
Comparing all pairs is out of reach, so the bits are masked in a structured way:
every bit belongs to a non-zero vector of ``distance + 1`` binary digits, and table
``v`` keeps the bits whose vector has an odd overlap with ``v``.  For any ``distance``
bits some table keeps none of them, so every pair within the distance meets there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bayesmill.llm.components import connected_components
from bayesmill.llm.storage import numbered, stored

HASH_SEED = 42
BLOCK = 1 << 16  # shingles hashed together, which bounds memory for long texts
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; zero without words.

    A-Z count as lower case, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    total, ones = len(found) - width + 1, np.zeros((8, 8), np.int64)
    for at in range(0, total, BLOCK):
        block = found[at:at + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(block[k:] for k in range(width))))
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[k] += np.bincount(hashes[:, k], minlength=256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > total, bitorder="little").tobytes(), "little")


def covering_masks(distance: int) -> list[int]:
    """Masks of 64 bits such that any ``distance`` bits are all left out of at least one."""
    tables = 2 ** (distance + 1)
    return [sum(1 << bit for bit in range(64) if ((1 + bit % (tables - 1)) & table).bit_count() % 2)
            for table in range(1, tables)]


def _bits(value: int) -> Column:
    """A 64-bit pattern as Spark's signed long."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links that join all distinct fingerprints within the distance.

    ``nodes`` has a ``fingerprint`` and a ``node`` name per row.  Fingerprints that
    meet another one in a table are written down with up to half the distance of the
    bits changed that the table leaves out.  Two fingerprints share such a variant
    exactly when they lie within the distance, so nobody compares pairs, and a large
    group costs in proportion to its members.
    """
    masks = covering_masks(distance)
    tables = nodes.select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.col("fingerprint").bitwiseAND(_bits(m)).alias("kept"), _bits(~m % (1 << 64)).alias("free"))
        for m in masks])).alias("t")).select("fingerprint", "node", "t.*")
    met = (tables.groupBy("free", "kept").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
           .where("lo <> hi").select(F.xxhash64("free", "kept").alias("bucket")))
    candidates = (tables.withColumn("bucket", F.xxhash64("free", "kept")).join(met, "bucket")
                  .groupBy("fingerprint", "node").agg(F.bit_or("free").alias("free")))
    changes = F.array(*[_bits(sum(1 << b for b in bits)) for n in range(distance // 2 + 1)
                        for bits in combinations(range(64), n)])
    variants = stored(candidates.select("node", "fingerprint", F.explode(F.filter(
        changes, lambda c: c.bitwiseAND(F.bitwise_not("free")) == 0)).alias("change"))
        .select("node", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("variant")), "variants")
    first = variants.groupBy("variant").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
    return variants.join(first, "variant").select("a", F.col("node").alias("b"))


def _check(distance: int) -> None:
    if distance % 2 or not 0 <= distance <= 4:
        raise ValueError("distance must be 0, 2 or 4")


def _fingerprint(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text.cast("binary")).alias("fingerprint")


def _groups(prints: DataFrame, name: str, distance: int) -> DataFrame:
    """Columns fingerprint and component_id, the smallest value of column ``name`` that its links lead to."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(name).alias("node")), "nodes")
    components = connected_components(_links(nodes, distance)).withColumnRenamed("node", "linked")
    return stored(nodes.join(components, F.col("node") == F.col("linked"), "left")
                  .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id, a row for each document.

    component_id is the smallest doc_id that links of at most ``distance`` (an even
    number) differing bits lead to.  Texts that are null, empty or blank have
    fingerprint zero and are linked like others.  Rows that share a doc_id each keep
    their own fingerprint.  Other columns are ignored.
    """
    _check(distance)
    prints = stored(docs.select("doc_id", _fingerprint(F.col("text"), words)), "prints")
    return (prints.join(_groups(prints, "doc_id", distance), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of linked documents: that of the smallest doc_id, null last.

    Rows count by themselves, so of rows with equal doc_ids, or with none, one stays as well.
    """
    _check(distance)
    rows = numbered(docs)
    prints = stored(rows.select("key", "row.doc_id", _fingerprint(F.col("row.text"), words)), "prints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first")
    kept = (prints.groupBy("fingerprint").agg(first).join(_groups(prints, "key", distance), "fingerprint")
            .groupBy("component_id").agg(F.min("first").alias("first")).select("first.key"))
    extra = stored(prints.select("key").join(kept, "key", "left_anti"), "extra")
    return rows.join(extra, "key", "left_anti").select("row.*")
