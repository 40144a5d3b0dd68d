"""Ingest jobs: the two raw zones and the stateful change-stream jobs.

Every job takes a DataFrame, batch or streaming, so the same code runs over
a Kinesis or Kafka subscription, a folder of text files, or a stored table
replayed as a stream. The stream jobs run with a trigger: a micro-batch every
30 seconds in production, or ``availableNow`` to drain what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.layouts import launch_entries_schema
from tidelake.operators.partitions import exclude_undated
from tidelake.plans.changes import LAUNCH_ENTRIES_COLUMNS, change_transform
from tidelake.plans.reports import ENTRY_EVENT_KEYS, LAUNCH_LOAD_KEYS, current_entries, greatest_entry_events, launch_load
from tidelake.plans.requests import request_transform
from tidelake.sources.streams import csv_table_scan
from tidelake.streaming.sinks import DEFAULT_INTERVAL, partitioned_csv_sink
from tidelake.streaming.state import compact_update_log, latest_rows, run_update_log, stored_rows

AVAILABLE_NOW = {"availableNow": True}
EVERY_30_SECONDS = {"processingTime": DEFAULT_INTERVAL}


def _run(query, trigger):
    if trigger == AVAILABLE_NOW and query is not None:
        query.awaitTermination()
    return query


def change_stream_job(records: DataFrame, raw: str, checkpoint: str | None = None, trigger=AVAILABLE_NOW, payload="data", added=(), **sink):
    """Land change payloads as launch_entries history files in the raw zone ``raw``.

    ``added`` lists the attributes that the lake has gained as columns (see
    ``lake.add_column``). A job resumed with more of them than before
    continues from its checkpoint: earlier files simply end sooner.
    """
    rows = change_transform(records, payload=payload, added=added)
    return _run(partitioned_csv_sink(rows, raw, checkpoint, trigger=trigger if records.isStreaming else None, **sink), trigger)


def request_log_job(messages: DataFrame, raw: str, checkpoint: str | None = None, trigger=AVAILABLE_NOW, payload="value", **sink):
    """Land entry-submission requests as waf_entries files in the raw zone ``raw``."""
    rows = request_transform(messages, payload=payload)
    return _run(partitioned_csv_sink(rows, raw, checkpoint, trigger=trigger if messages.isStreaming else None, **sink), trigger)


def read_history(spark: SparkSession, raw: str, year_type: T.DataType = T.IntegerType()) -> DataFrame:
    """The launch_entries rows of a raw or published zone, in table column order."""
    return csv_table_scan(spark, raw, launch_entries_schema(), year_type=year_type).select(*[f"`{c}`" for c in LAUNCH_ENTRIES_COLUMNS])


# ------------------------------------------------------------- running counts


COUNT_KEYS = ("year", "month", "day", "launchId", "status")


def daily_entry_counts_stream(records: DataFrame, log: str, checkpoint: str, trigger=AVAILABLE_NOW, payload="data"):
    """Keep per-day, launch and status counts of dated history rows up to date as records stream in."""
    rows = exclude_undated(change_transform(records, payload=payload))
    counts = rows.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return _run(run_update_log(counts, log, checkpoint, trigger), trigger)


COUNT_SCHEMA = "year int, month string, day string, launchId string, status string, n bigint, batch_id bigint"


def daily_entry_counts_table(spark: SparkSession, log: str) -> DataFrame:
    return latest_rows(spark, log, COUNT_KEYS, schema=COUNT_SCHEMA).select(*COUNT_KEYS, "n")


def launch_load_stream(messages: DataFrame, log: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Keep submissions, throttled and failed ones per minute and launch up to date as log messages stream in."""
    return _run(run_update_log(launch_load(messages), log, checkpoint, trigger), trigger)


def launch_load_table(spark: SparkSession, log: str) -> DataFrame:
    return latest_rows(spark, log, LAUNCH_LOAD_KEYS).select(*LAUNCH_LOAD_KEYS, "n_requests", "n_throttled", "n_failed")


# ------------------------------------------------------------- current entry state


def entry_state_stream(records: DataFrame, log: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Keep the greatest delivery of every entry's events up to date as change records stream in.

    The log holds a row per entry and event id, like the first step of the
    batch report, so a late, repeated or tied delivery has the same effect
    here as there, whichever micro-batch brings it.
    """
    return _run(run_update_log(greatest_entry_events(records), log, checkpoint, trigger), trigger)


def entry_state_table(spark: SparkSession, log: str) -> DataFrame:
    """Current entries from the state log: deleted entries are absent."""
    return current_entries(latest_rows(spark, log, ENTRY_EVENT_KEYS))


# ------------------------------------------------------------- compaction


#: The tables that streams keep up to date: keys and layout of their log, how to read them, and the column that counts records.
STREAM_TABLES = {
    "entry_state": (ENTRY_EVENT_KEYS, None, entry_state_table, "n_events"),
    "daily_entry_counts": (COUNT_KEYS, COUNT_SCHEMA, daily_entry_counts_table, "n"),
    "launch_load": (LAUNCH_LOAD_KEYS, None, launch_load_table, "n_requests"),
}


def compact_stream_table(spark: SparkSession, table: str, log: str, checkpoint: str) -> DataFrame:
    """Compact the log of one of ``STREAM_TABLES`` and describe the table in one row.

    n_rows and n_counted are what a reader gets; n_superseded counts the rows
    that it still goes through although a later version has replaced them.
    Call it on a schedule; the stream may keep running.
    """
    keys, schema, read, counted = STREAM_TABLES[table]
    compact_update_log(spark, log, keys, schema, checkpoint)
    rows = read(spark, log).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(counted), F.lit(0)).alias("n_counted"))
    versions = stored_rows(spark, log, schema).groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_superseded"))
    return rows.crossJoin(versions)


# ------------------------------------------------------------- deduplicated history


def dedupe_change_stream_job(records: DataFrame, raw: str, checkpoint: str, trigger=AVAILABLE_NOW, **sink):
    """Land the history with each event id delivered once; records without an event id are all kept.

    Seen event ids live in the query's state store across micro-batches and
    restarts. Copies of an event carry the same bytes, so whichever copy of
    a batch is kept gives the same row; a copy in a later batch is dropped.
    """
    rows = change_transform(records, keep=("shard_id", "sequence_number"))
    record_id = F.concat(F.lit("\u0000"), F.col("shard_id"), F.lit("/"), F.col("sequence_number"))
    keyed = rows.withColumn("_dedupe_key", F.coalesce(F.col("metadata_eventId"), record_id))
    unique = keyed.dropDuplicates(["_dedupe_key"]).select(*[f"`{c}`" for c in LAUNCH_ENTRIES_COLUMNS])
    return _run(partitioned_csv_sink(unique, raw, checkpoint, trigger=trigger, **sink), trigger)


def change_stream_pipeline(source: DataFrame, path: str, checkpoint: str, trigger=EVERY_30_SECONDS, payload="data", **sink):
    """Start the continuous change ingest: a source of change payloads to the launch_entries raw zone.

    One row per record; a micro-batch every 30 seconds by default. Returns
    the running query (or, with ``AVAILABLE_NOW``, the drained one).
    """
    return change_stream_job(source, path, checkpoint, trigger=trigger, payload=payload, **sink)


def request_log_pipeline(source: DataFrame, path: str, checkpoint: str, trigger=None, payload="value", **sink):
    """Start the continuous request-log ingest: entry submissions to the waf_entries raw zone.

    With no trigger, micro-batches run back to back as messages arrive.
    """
    rows = request_transform(source, payload=payload)
    query = partitioned_csv_sink(rows, path, checkpoint, trigger=trigger, **sink)
    return _run(query, trigger)
