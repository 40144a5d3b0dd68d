"""From raw documents to training sequences: a pipeline of five stages.

Documents of poor quality go, one of each group of near-duplicates stays,
passages that stand in an earlier document are cut, documents with benchmark
passages go, and the rest is packed into sequences of token ids. Each stage's
result is written to the shared folder and read again by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import decontaminate, packing, quality, repeats, simhash
from tidelake.llm.queries import SEQUENCE_TOKENS, table
from tidelake.llm.storage import stored
from tidelake.llm.tokens import tokenizer_file
from tidelake.workspace import new_run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by bands from the labelled documents among them."""
    measured = stored(quality.measure(docs, tokenizer_file("piece_bpe_32k.model")), new_run_folder(spark, "quality"))
    bands = quality.fit_bands(measured, table(spark, sf_dir, "labels"))
    return quality.judge_measured(measured, bands).filter("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which no word is left go."""
    left = repeats.remove_repeats(docs).filter("n_removed < n_words OR n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0, with_ids=True)
    return packing.pack(pieces, docs.count(), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
