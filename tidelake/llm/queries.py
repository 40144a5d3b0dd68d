"""Training-data jobs over a folder of Parquet tables; each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import decontaminate, packing, quality, repeats, simhash, token_counts, token_store, toxicity, url_rules, warc
from tidelake.llm.storage import stored
from tidelake.llm.tokens import tokenizer_file
from tidelake.workspace import new_run_folder

SEQUENCE_TOKENS = 2048
#: Hosts with the beginnings of paths, and whether their pages are wanted.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document's token ids in sequences of 2048; one row per piece of a document."""
    docs = table(spark, tables, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(pieces, docs.count(), SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to binary files and describe each document as read back."""
    docs = table(spark, tables, "documents")
    files = token_store.write_tokens(docs, new_run_folder(spark, "token-store"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many repeat a passage of an earlier one, and a digest of the rest."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " ")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document of its group."""
    return simhash.near_duplicates(table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, tokenizer measures and the verdict on every document."""
    docs = table(spark, tables, "documents").select("doc_id", "lang", "text")
    measured = stored(quality.measure(docs, tokenizer_file("piece_bpe_32k.model")).drop("text"), new_run_folder(spark, "quality"))
    judged = quality.judge_measured(measured, quality.fit_bands(measured, table(spark, tables, "labels")))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", *quality.MEASURES)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place and length."""
    return decontaminate.leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark")).drop("text_hash")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to web archives and describe each record as read back."""
    pages = table(spark, tables, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    archives = warc.write_archives(warc.with_revisits(pages), new_run_folder(spark, "archives"))
    page = "nullif(regexp_extract({}, '<urn:page:(.*)>', 1), '')"
    return warc.read_archives(archives).select(
        F.expr(page.format("record_id")).cast("long").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).cast("long").alias("refers_to"), "target_uri",
    )


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_rules.judge(table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def token_counts_by_document(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = token_counts.count_tokens(table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the labels of a fifth of them (``held_out``)."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
