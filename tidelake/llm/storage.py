"""Binary files that tasks write and read themselves, in a folder all executors share.

Every task attempt writes under a name of its own, and only names that a
finished Spark job returned are ever read, so attempts that failed or ran
twice leave no trace in results.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` and its path."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, name = _resolve(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(name, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """The file for reading from any place in it."""
    system, name = _resolve(path)
    return system.open_input_file(name)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df``, computed once, written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
