"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Copies share a fingerprint, so all work is on distinct fingerprints. Two that
differ in at most d bits agree, in one of a few segments, up to one bit: each
fingerprint looks up every value within one bit of its own segments among the
others' segments, and the whole distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import stored
from tidelake.llm.text import as_bytes, blocks, words
from tidelake.llm.tokens import release
from tidelake.operators.components import components
from tidelake.workspace import new_run_folder

#: Shingles whose hashes are summed at a time.
SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters lower-cased; 0 without words."""
    found = words(text.lower())
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle_words)))) if len(found) > shingle_words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES):
        bits = np.unpackbits(hashes[at : at + SHINGLES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (a signed long) of every row; a null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for block in blocks(batches, "text"):
            values = [fingerprint(text, shingle_words) for text in as_bytes(block.column("text"))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(compute, "doc_id long, fingerprint long")


#: Fingerprints that one task compares with all others; each makes dozens of keys.
PROBING = 20_000


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in 1 to ``max_distance`` bits."""
    segments = max(2, max_distance // 2 + 1)
    starts = [64 * i // segments for i in range(segments + 1)]

    def keys(flips: bool) -> F.Column:
        found = []
        for segment, (low, high) in enumerate(zip(starts, starts[1:])):
            value = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).bitwiseOR(segment << 40)
            found += [value] + [value.bitwiseXOR(1 << bit) for bit in range(high - low) if flips]
        return F.explode(F.array(*found)).alias("key")

    table = distinct.select(F.col("fingerprint").alias("b"), keys(False))
    probes = distinct.select(F.col("fingerprint").alias("a"), keys(True))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(table, (probes.key == table.key) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's fingerprint and component: columns doc_id, fingerprint, component_id.

    Rows are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest doc_id reachable over any number of
    links. Rows without a doc_id take part, and have a null component if no
    row with one is reachable. Texts without words have fingerprint 0.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    rows = stored(fingerprints(docs, shingle_words, doc_id, text), f"{folder}/fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = stored(distinct, f"{folder}/distinct")
    spread = distinct.select("fingerprint").repartition(max(1, distinct.count() // PROBING), "fingerprint")
    roots = components(stored(links(spread, max_distance), f"{folder}/links"))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicates, unchanged.

    Rows that repeat an id and its text count once. Different texts under one
    id stay if any of them does, and rows without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, doc_id, text)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    named = docs.join(first, docs[doc_id] == F.col("_first"), "left_semi")
    named = named.withColumn("_text", F.xxhash64(text)).dropDuplicates([doc_id, "_text"]).drop("_text")
    return named.unionByName(docs.filter(docs[doc_id].isNull()))
