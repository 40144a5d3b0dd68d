"""Scoring texts for toxicity with a linear classifier on character n-grams.

A feature is a hashed run of a few bytes of the lower-cased text; it is present
or not, however often it occurs, so the length of a text matters little. Its
value is the naive Bayes log-count ratio: how much more often toxic documents
hold it than others do. Logistic regression on these values gives the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.storage import stored
from tidelake.llm.text import blocks, buffer_of
from tidelake.workspace import new_run_folder

#: Lengths of the n-grams in UTF-8 bytes.
GRAM_BYTES = (4, 5)
#: Hash values of n-grams, as a power of two.
BUCKET_BITS = 20
#: Text bytes that are hashed at a time.
STEP_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


@dataclass(frozen=True)
class Model:
    """Weights of the n-gram buckets that count (all others weigh nothing), and the score of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        return weights


def present(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``wanted`` n-gram buckets of every text: text numbers and buckets, sorted. Null counts as empty."""
    data, offsets = buffer_of(texts)
    found = []
    for first in range(0, len(data), STEP_BYTES):
        part = LOWER[data[first : first + STEP_BYTES + max(GRAM_BYTES) - 1]]
        for size in GRAM_BYTES:
            count = min(STEP_BYTES, len(part) - size + 1)
            if count <= 0:
                continue
            mixed = np.full(count, size, np.uint32)
            for i in range(size):
                mixed = (mixed ^ part[i : count + i]) * np.uint32(0x01000193)
                mixed += mixed >> np.uint32(15)
            bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            at = np.flatnonzero(wanted[bucket])
            text = np.searchsorted(offsets, first + at, side="right") - 1
            inside = first + at + size <= offsets[text + 1]
            found.append(np.unique(text[inside] << BUCKET_BITS | bucket[at[inside]]))
    keys = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def log_count_ratios(labelled: DataFrame, label: str, text: str, features: int) -> dict[int, float]:
    """Log-count ratios of the ``features`` buckets that tell the two labels apart most surely."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, counts = np.ones(1 << BUCKET_BITS, bool), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for block in blocks(batches, text, STEP_BYTES):
            of, bucket = present(block.column(text), every)
            positive = block.column(label).to_numpy(zero_copy_only=False).astype(bool)[of]
            for side in (0, 1):
                counts[side] += np.bincount(bucket[positive == side], minlength=1 << BUCKET_BITS)
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0][held]), pa.array(counts[1][held])], names=["bucket", "clean", "toxic"])

    totals = labelled.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    counts = labelled.select(label, text).mapInArrow(count, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # How surely a bucket tells the labels apart: the log-likelihood ratio of its counts.
    both, share = F.col("clean") + F.col("toxic"), totals[1] / max(1, sum(totals))
    parts = [F.when(n > 0, n * F.log(n / (both * part))).otherwise(0.0) for n, part in ((F.col("clean"), 1 - share), (F.col("toxic"), share))]
    ratio = F.log((F.col("toxic") + 1) / (totals[1] + 2)) - F.log((F.col("clean") + 1) / (totals[0] + 2))
    best = counts.select("bucket", ratio.alias("ratio"), sum(parts).alias("surety")).orderBy(F.desc("surety"), "bucket").limit(features)
    return {row.bucket: row.ratio for row in best.collect()}


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
    max_labelled: int = 20_000, features: int = 5_000,
) -> Model:
    """Learn from the documents that ``labels`` (doc_id, 0 or 1 in ``label``) marks.

    At most ``max_labelled`` labels are used, a fixed choice by the hash of
    their ids, so the labels are small enough to travel to the documents. Rows
    with a null id or label teach nothing. Without examples of both labels
    every text gets the same score, the share of label 1 as far as it is known.
    """
    spark = docs.sparkSession
    usable = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).filter("_id is not null AND _label in (0, 1)")
    chosen = usable.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled)
    taught = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    folder = new_run_folder(spark, "toxicity")
    taught = stored(taught.select("_label", "_text"), f"{folder}/taught")
    sizes = dict(taught.groupBy("_label").count().collect())
    if len(sizes) < 2:
        return Model(np.empty(0, np.int64), np.empty(0), float(np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))))
    ratios = log_count_ratios(taught, "_label", "_text", features)
    buckets = np.array(sorted(ratios))
    values = np.array([ratios[bucket] for bucket in buckets.tolist()])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << BUCKET_BITS, bool)
        wanted[buckets] = True
        for block in blocks(batches, "_text", STEP_BYTES):
            of, bucket = present(block.column("_text"), wanted)
            ends = pa.array(np.searchsorted(of, np.arange(block.num_rows + 1)), pa.int32())
            places = pa.ListArray.from_arrays(ends, pa.array(np.searchsorted(buckets, bucket), pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("_label").cast(pa.float64()), places], names=["label", "places"])

    vector = F.udf(lambda places: SparseVector(len(values), places, values[places]), VectorUDT())
    # Stored in between, as two Python steps in one task would hold two workers' memory.
    selected = stored(taught.mapInArrow(select, "label double, places array<int>"), f"{folder}/selected")
    rows = selected.select("label", vector("places").alias("features"))
    # Standardising the features would undo their scaling.
    found = LogisticRegression(regParam=1e-4, maxIter=50, standardization=False).fit(rows)
    return Model(buckets, found.coefficients.toArray() * values, float(found.intercept))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1 and higher for likelier toxic texts, replacing a column of that name.

    Every text is read whole. A null or empty text gets the score of a text
    without telling n-grams.
    """
    docs = docs.drop("score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.table()
        wanted = weights != 0
        for block in blocks(batches, text, STEP_BYTES):
            of, bucket = present(block.column(text), wanted)
            total = np.bincount(of, weights[bucket], block.num_rows) + model.intercept
            yield block.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500)))))

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
