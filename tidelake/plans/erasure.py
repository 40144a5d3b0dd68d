"""Erasing members from the files of the lake.

No stored file is changed here. Each file that holds rows of a member is written
again without them to a new folder. The job that owns the store then puts these
copies in place under the old names, so the sink's commit log and the publishing
manifest stay valid: ingests resume, and nothing is published a second time.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.layouts import DAY_KEYS, DEFAULT_USER_HEADER, LAKE_CSV_WRITE_OPTIONS
from tidelake.operators.nested import quote
from tidelake.plans.lake import RUN, RUN_FIELD
from tidelake.sources.streams import csv_table_scan, file_paths

FILE, LOST = "_file", "_lost"


class StoredTable(NamedTuple):
    """A lake table with the roots of its two zones and its layout."""

    name: str
    raw: str
    published: str
    schema: T.StructType


def bare(column: str) -> Column:
    """An identifier without outer white space, which the lake's readers need not keep."""
    return F.regexp_replace(quote(column), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _rows(spark: SparkSession, table: StoredTable, zone: str, files: list[str] | None = None) -> DataFrame:
    """Rows of a zone, or of some of its files, as the text they are stored as, with the path of each one's file."""
    root = table.raw if zone == "raw" else table.published
    text = T.StructType([T.StructField(field.name, T.StringType()) for field in table.schema])
    options = {"basePath": root} if files else None
    rows = csv_table_scan(spark, files or root, text, options, last=[] if zone == "raw" else [RUN_FIELD])
    return rows.withColumn(FILE, F.col("_metadata.file_path")).drop(RUN)


def _marked(rows: DataFrame, key: str, keys: DataFrame, member: str, members: list[str]) -> DataFrame:
    """Rows with ``_lost``: whether their ``key`` is among ``keys`` or their member among ``members``."""
    found = rows.join(keys.select(F.col("key").alias("_key")), bare(key) == F.col("_key"), "left")
    lost = F.col("_key").isNotNull() | F.coalesce(bare(member).isin(members), F.lit(False))
    return found.withColumn(LOST, lost).drop("_key")


def _keys(rows: DataFrame, column: str, path: str) -> DataFrame:
    """The distinct non-empty identifiers in ``column``, kept in ``path`` so that every later step sees the same."""
    rows.select(bare(column).alias("key")).where("key != ''").distinct().write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_clean_copies(
    spark: SparkSession, history: StoredTable, requests: StoredTable, members: list[str], folder: str
) -> tuple[DataFrame, list[tuple[str, str | None]]]:
    """Write every file that holds rows of ``members`` again without them, below the fresh ``folder``.

    An entry belongs to a member if any of its history rows, raw or published,
    names the member; all its rows go. Of the requests, those go that name a
    member or the checkout of such an entry. Identifiers compare exactly but
    for outer white space; null and empty ones match nothing.

    Returns the raw rows erased and left for each table and day (table_name,
    year, month, day, n_erased, n_left), and the stored files with their
    copies. A file of which no row is left has None. The list has at most one
    file for each erased row. Once all copies are in place, ``folder``, which
    also names the erased entries, should be deleted.
    """
    members = [member.strip("".join(map(chr, range(33)))) for member in members]
    members = [member for member in members if member]
    both = _rows(spark, history, "raw").unionByName(_rows(spark, history, "published"))
    entries = _keys(both.where(bare("upmId").isin(members)), "db_item_key", f"{folder}/entries")
    of_entries = _marked(both, "db_item_key", entries, "upmId", members).where(LOST)
    checkouts = _keys(of_entries, "checkoutId", f"{folder}/checkouts")
    rules = [(history, ("db_item_key", entries, "upmId", members)), (requests, ("checkoutId", checkouts, DEFAULT_USER_HEADER, members))]

    counts, replaced = [], []
    for table, rule in rules:
        for zone in ("raw", "published"):
            at = f"{folder}/{zone}/{table.name}"
            lost = F.col(LOST).cast("long")
            by_file = _marked(_rows(spark, table, zone), *rule).groupBy(*DAY_KEYS, FILE).agg(F.sum(lost).alias("n_erased"), F.sum(1 - lost).alias("n_left"))
            by_file.write.parquet(f"{at}/counts")
            by_file = spark.read.schema(by_file.schema).parquet(f"{at}/counts")
            if zone == "raw":
                of_day = by_file.groupBy(*DAY_KEYS).agg(F.sum("n_erased").alias("n_erased"), F.sum("n_left").alias("n_left"))
                counts.append(of_day.select(F.lit(table.name).alias("table_name"), "*"))
            files = [row[FILE] for row in by_file.where("n_erased > 0").select(FILE).collect()]
            if files:
                left = _marked(_rows(spark, table, zone, [unquote(file) for file in files]), *rule).where(~F.col(LOST))
                replaced += _copies(spark, left, files, f"{at}/copies")
    return counts[0].unionByName(counts[1]), replaced


def _copies(spark: SparkSession, left: DataFrame, files: list[str], path: str) -> list[tuple[str, str | None]]:
    """Write the rows ``left`` of ``files`` to one new file for each; returns the pairs."""
    rows = left.repartition(FILE).withColumn("copy", F.sha2(F.col(FILE), 256)).drop(FILE, LOST, *DAY_KEYS)
    rows.write.partitionBy("copy").options(**LAKE_CSV_WRITE_OPTIONS, maxRecordsPerFile="0").csv(path)
    written = {row.path.split("/copy=")[1].split("/")[0]: row.path for row in file_paths(spark, path).collect()}
    return [(unquote(file), written.get(hashlib.sha256(file.encode()).hexdigest())) for file in files]
