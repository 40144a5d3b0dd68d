"""Token ids of a corpus as binary files that a training job can read from any document on.

A file holds the ids of a range of documents end to end, then a footer: the
Elias-Fano codes of the document boundaries and of the document ids. The
table of files says how many ids stand in earlier files, so any document is
found by its global or its local position without a table of 64-bit offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.elias_fano import EliasFano
from tidelake.llm.storage import create, open_file, stored
from tidelake.llm.text import blocks
from tidelake.llm.tokens import encoder

#: End of a file: bytes of the footer, bytes an id, documents without an id, smallest document id.
TAIL = "<QQQq"
FILES = "path string, documents long, ids long, unnamed long, first_doc_id long"
#: Documents that one task reads at a time.
READ_DOCUMENTS = 4096


def write_tokens(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids to ``folder`` in the order of ``doc_id``.

    Returns the table of files, also stored beside them: path, documents, ids
    and ``start``, the number of ids in earlier files. A null text counts as
    empty and yields the end id alone. Documents without an id come first;
    documents with the same id follow each other in the order of their texts.
    """
    width = 2 if max(end_id, _largest_id(vocabulary)) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, lengths, names, nulls = None, None, [], [], 0
        for block in blocks(batches, "text"):
            if out is None:
                path, out = create(folder, ".ids")
            ids, bounds = encoder(vocabulary).encode(block.column("text"))
            out.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
            lengths.append(np.diff(bounds) + 1)
            nulls += block.column("doc_id").null_count
            names.append(block.column("doc_id").drop_null().to_numpy())
        if out is None:
            return
        ends, names = np.cumsum(np.concatenate(lengths)), np.concatenate(names)
        first = int(names[0]) if len(names) else 0
        footer = EliasFano.of(np.insert(ends, 0, 0)).to_bytes() + EliasFano.of(names - first).to_bytes()
        out.write(footer + struct.pack(TAIL, len(footer), width, nulls, first))
        out.close()
        row = [path, len(ends), int(ends[-1]), nulls, first if len(names) else None]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, [pa.string()] + 4 * [pa.int64()])], names=["path", "documents", "ids", "unnamed", "first_doc_id"])

    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = stored(ordered.mapInArrow(write, FILES), f"{folder}/files")
    earlier = Window.orderBy(F.col("unnamed").desc(), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


#: Groups of ``READ_DOCUMENTS`` that one task reads, one after another.
PARTS_PER_TASK = 4


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Each task seeks to
    its documents by the boundaries in the footer.
    """
    parts = files.select("path", "start", F.explode(F.expr(f"sequence(0L, documents - 1, {READ_DOCUMENTS}L)")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(part["path"]) as file:
                    yield from _documents(file, part["start"], part["first"])

    # These are tiny rows, which Spark would put into one task unless told how many to use.
    spread = parts.repartition(max(1, parts.count() // PARTS_PER_TASK), "path", "first")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(file: pa.NativeFile, start: int, first: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    file.seek(size - struct.calcsize(TAIL))
    footer, width, unnamed, smallest = struct.unpack(TAIL, file.read(struct.calcsize(TAIL)))
    file.seek(size - struct.calcsize(TAIL) - footer)
    bounds, rest = EliasFano.from_bytes(file.read(footer))
    names, _ = EliasFano.from_bytes(rest)
    last = min(first + READ_DOCUMENTS, bounds.count - 1)
    offsets = bounds.select(first, last + 1)
    doc_ids = [None] * max(0, min(last, unnamed) - first) + (names.select(first - unnamed, last - unnamed) + smallest).tolist()
    for at in range(0, last - first, 256):
        part = offsets[at : at + 257]
        file.seek(int(part[0]) * width)
        ids = np.frombuffer(file.read(int(part[-1] - part[0]) * width), f"<u{width}").astype("<u4")
        values = [ids[a:b].tobytes() for a, b in zip(part - part[0], part[1:] - part[0])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[at : at + 256], pa.int64()), pa.array(part[:-1] + start), pa.array(values, pa.binary())],
            names=["doc_id", "start", "ids"],
        )


def _largest_id(vocabulary: bytes) -> int:
    if vocabulary[:1] == b"{":
        from tokenizers import Tokenizer

        return max(Tokenizer.from_str(vocabulary.decode()).get_vocab().values())
    return encoder(vocabulary).model.vocab_size() - 1
