"""Token ids of documents in seekable Zstandard files.

A file holds one frame per document, then a skippable frame with the doc_ids, then the
seek table of the public seekable Zstandard format: compressed size, size and checksum
of every frame.  A plain Zstandard reader gets all ids in order, and a reader with the
seek table decompresses only the documents it wants.  Ids are little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from bayesmill.llm.storage import locate, new_file, stored
from bayesmill.session import work_folder

SKIPPABLE = 0x184D2A50     # frame with the doc_ids
SEEK_TABLE = 0x184D2A5E    # frame with the seek table
SEEKABLE = 0x8F92EAB1      # last four bytes of a seekable file
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
ID = np.dtype([("known", "u1"), ("doc_id", "<i8")])
MARKS = (",", ".")
KNOWN_WORDS = 1_000_000    # words whose ids a task remembers


class Encoder:
    """Encodes texts word by word and remembers words, which gives the ids of the whole text.

    This holds for tokenizers that never join characters across a space, nor an ASCII letter
    or digit with a comma or full stop after it (other letters may end in a combining mark
    once they are normalized, which some tokenizers join with what follows), and the
    words of ASCII texts are only remembered in lower case when ``lower`` says that the
    tokenizer folds case.  Such words of letters alone are what its normalizer and splitter
    would hand to its model, so they go there at once.
    """

    def __init__(self, path: str, lower: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        self.tokenizer, self.lower, self.known = Tokenizer.from_file(path), lower, {}
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if self.lower and text.isascii() and not any(s[:2] in text for s in self.special):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            self.learn(set(words))
            return b"".join([self.known[w] for w in words])

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet; a comma or full stop after an ASCII letter or digit is a word of its own."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, list(words)
        ended = {w for w in new if w[-1:] in MARKS and w[-2:-1].isascii() and w[-2:-1].isalnum()}
        whole = [w for w in set(new).difference(ended).union(MARKS, (w[:-1] for w in ended)) if w not in self.known]
        plain = [w for w in whole if self.lower and w.isascii() and w.isalpha() and w.islower()]
        self.known.update((w, np.array([t.id for t in self.model.tokenize(w)], "<u4").tobytes()) for w in plain)
        rest = [w for w in whole if w not in self.known]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in ended)


@lru_cache(1)
def encoder(path: str, lower: bool) -> Encoder:
    return Encoder(path, lower)


def file_writer(folder: str, tokenizer: str, end_id: int, lower: bool) -> Callable:
    """A function that writes the documents of a partition to one file and describes it."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, table, path = [], [], f"{folder}/tokens-{uuid4().hex}.zst"
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        encode, compress = encoder(tokenizer, lower).encode, zstandard.ZstdCompressor(write_checksum=True).compress
        end = struct.pack("<I", end_id)
        with new_file(path) as out:
            batch = first
            while batch is not None:
                for doc_id, known, text in zip(batch["doc_id"], batch["known"], batch["text"]):
                    tokens = encode(text or "") + end
                    frame = compress(tokens)
                    out.write(frame)
                    ids.append((known, doc_id))
                    table.append((len(frame), len(tokens), xxh64_intdigest(tokens) & 0xFFFFFFFF))
                batch = next(batches, None)
            packed, entries = np.array(ids, ID).tobytes(), np.array(table, ENTRY)
            out.write(struct.pack("<II", SKIPPABLE, len(packed)) + packed)
            out.write(struct.pack("<II", SEEK_TABLE, entries.nbytes + 9) + entries.tobytes())
            out.write(struct.pack("<IBI", len(entries), 0x80, SEEKABLE))
        yield pd.DataFrame({"path": [path], "first_id": [int(first["doc_id"].iloc[0]) if first["known"].iloc[0] else None], "tokens": [int(entries["size"].sum(dtype=np.int64)) // 4]})

    return write


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, lower: bool = False) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; one row per file.

    Columns: path, start (ids in all files before it) and tokens.  A null text is
    empty; null doc_ids come first.  File names are new for every attempt of a task,
    and only files of successful attempts are listed.  ``folder`` must be reachable by
    all executors and defaults to a new one below the checkpoint folder.
    """
    folder = folder or work_folder(docs.sparkSession, "tokens")
    # Null ids would turn the others of a batch into fractions.
    known = F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text"
    files = stored(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(*known)
                   .mapInPandas(file_writer(folder, tokenizer, end_id, lower), "path string, first_id long, tokens long"), "files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_documents(path: str, rows: Sequence[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, start within the file and ids of the given documents of a file, by row, or of all.

    Only the wanted frames are read and decompressed; each is held against its checksum.
    """
    system, inner = locate(path)
    with system.open_input_file(inner) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        at = size - 9 - count * ENTRY.itemsize
        table = np.frombuffer(file.read_at(count * ENTRY.itemsize, at), ENTRY)
        ids = np.frombuffer(file.read_at(count * ID.itemsize, at - 8 - count * ID.itemsize), ID)
        offsets = np.cumsum(table["compressed"], dtype=np.int64) - table["compressed"]
        starts = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // 4
        decompress = zstandard.ZstdDecompressor().decompress
        for i in range(count) if rows is None else rows:
            tokens = decompress(file.read_at(int(table["compressed"][i]), int(offsets[i])), max_output_size=int(table["size"][i]))
            if xxh64_intdigest(tokens) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"{path}: document {i} is damaged")
            yield int(ids["doc_id"][i]) if ids["known"][i] else None, int(starts[i]), np.frombuffer(tokens, "<u4")
