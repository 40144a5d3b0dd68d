"""Reading the first line of many files without reading the rest.

Spark's readers start every file from the beginning too, but take it whole.
Each task here opens its files itself, through pyarrow, and stops at the first
line end, so the cost follows the number of files and not their size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text read at a time.
STEP = 4096
#: Files that one task opens.
FILES_PER_TASK = 200


def first_line(path: str) -> str | None:
    """The first line of a text file, gzip or plain by its name, without its end; null if the file is gone."""
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    text = b""
    try:
        with system.open_input_stream(name, compression="gzip" if name.endswith(".gz") else None, buffer_size=STEP) as file:
            while b"\n" not in text and (more := file.read(STEP)):
                text += more
    except FileNotFoundError:
        return None
    return text.split(b"\n", 1)[0].decode("utf-8", "replace").rstrip("\r")


def with_first_lines(files: DataFrame, path: str = "file_path", alias: str = "header") -> DataFrame:
    """Adds the first line of the file named in ``path`` to every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [first_line(name) for name in batch.column(path).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.string())], names=[*batch.schema.names, alias])

    tasks = max(1, files.count() // FILES_PER_TASK)
    return files.repartition(tasks, F.col(path)).mapInArrow(read, T.StructType([*files.schema.fields, T.StructField(alias, T.StringType())]))
