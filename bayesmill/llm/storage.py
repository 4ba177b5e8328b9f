"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesmill.session import work_folder


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    The result no longer depends on the tasks that made it, so a lost executor
    costs a reread and not a recomputation.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Columns row (a struct of ``columns``, or of all) and key, a number of its own for every row.

    The numbers are stored with the rows, so they stay the same however often the result is read.
    """
    return stored(df.select(F.struct(*(columns or "*")).alias("row"), F.monotonically_increasing_id().alias("key")), "numbered", "zstd")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """An output stream to a new file; its folder is made when missing."""
    system, inner = locate(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        yield out


def one_each(files: DataFrame) -> DataFrame:
    """Deal a stored list of files, in column path, to as many tasks as there are files."""
    return files.repartition(max(1, files.count()), "path")
