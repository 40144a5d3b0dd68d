"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables as
Parquet (``change_records``, ``request_logs``, ``entry_docs``, ``launches``,
``table_columns``) and returns a DataFrame. Jobs that land files (raw zones,
checkpoints, published zones) write them under a fresh folder beneath the
session's ``spark.checkpoint.dir``. Those that publish or query a lake also
take the ``folder`` of a standing one: they add what its checkpoints have not
seen yet and leave the rest as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.layouts import launch_entries_schema, waf_entries_schema, with_added_attributes
from tidelake.operators.inference import CORRUPT_RECORD, infer_json_schema, json_rows, leaves_frame
from tidelake.plans import erasure, ingest, lake, reports
from tidelake.plans.changes import change_transform
from tidelake.sources.streams import change_payloads, csv_table_scan, table_stream
from tidelake.streaming.sinks import partitioned_csv_sink
from tidelake.workspace import LakePaths, new_run_folder

CHANGES = "launch_entries"
REQUESTS = "waf_entries"
DEFAULT_FIRST_DAY = "2026-03-09"
DEFAULT_LAST_DAY = "2026-03-15"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _records(spark, tables):
    return table(spark, tables, "change_records")


def _logs(spark, tables):
    return table(spark, tables, "request_logs")


# ------------------------------------------------------------------ change reports


def daily_entry_counts(spark: SparkSession, tables: str) -> DataFrame:
    """History rows per creation day, launch and status; undated rows never count."""
    return reports.daily_entry_counts(_records(spark, tables))


def entry_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per entry: latest INSERT or MODIFY by change time; deleted entries absent."""
    return reports.entry_latest_state(_records(spark, tables))


def entry_state_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per entry state with the time it was valid."""
    return reports.entry_state_history(_records(spark, tables))


def change_history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose old image is not the state that the entry's previous event left."""
    return reports.change_history_gaps(_records(spark, tables))


def dedupe_change_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event id with its first delivery and number of copies."""
    return reports.dedupe_change_events(_records(spark, tables))


def entry_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Update events per (old status, new status), each event once."""
    return reports.entry_status_transitions(_records(spark, tables))


def launch_entry_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: distinct entries seen in either image and distinct winning entries."""
    return reports.launch_entry_summary(_records(spark, tables), table(spark, tables, "launches"))


def daily_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records and distinct events per UTC change day and event type."""
    return reports.daily_change_counts(_records(spark, tables))


def decode_change_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's payload as UTF-8 text, keyed by shard and sequence number."""
    return reports.decode_change_payload(_records(spark, tables))


def change_event_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Event id, event name, table name, change time and item key of every record."""
    return reports.change_event_metadata(_records(spark, tables))


def unwrap_new_image(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 plain attributes of every record's new image, type wrappers removed."""
    return reports.unwrap_image(_records(spark, tables), "NewImage")


def unwrap_old_image(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 plain attributes of every record's old image, type wrappers removed."""
    return reports.unwrap_image(_records(spark, tables), "OldImage")


def parse_embedded_shipping(spark: SparkSession, tables: str) -> DataFrame:
    """The eleven leaves of the shipping and validation-summary documents of every record."""
    return reports.parse_embedded_shipping(_records(spark, tables))


def epoch_ms_day_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Creation-time day keys (UTC) of every record."""
    return reports.epoch_ms_day_keys_report(_records(spark, tables))


def removed_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Deleted entries with their last state from the old image, one row per event."""
    return reports.removed_entries(_records(spark, tables))


def late_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition day: history rows, and rows changed on a later day than created."""
    return reports.late_change_report(_records(spark, tables))


def undated_rows_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Records landing in the undated partition, with the reason."""
    return reports.undated_rows_quarantine(_records(spark, tables))


def change_arrival_lag_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per change day: record count and approximate arrival-lag percentiles in seconds."""
    return reports.change_arrival_lag_percentiles(_records(spark, tables))


def multi_entry_members(spark: SparkSession, tables: str) -> DataFrame:
    """Members holding two or more entries in one launch."""
    return reports.multi_entry_members(_records(spark, tables))


def attribute_tag_census(spark: SparkSession, tables: str) -> DataFrame:
    """Type-tag occurrences per image and attribute, flagging pairs the declared layout does not read."""
    return reports.attribute_tag_census(_records(spark, tables))


def flatten_change_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Every leaf of every parsed envelope, both images, one column each, breadth first."""
    return reports.flatten_change_envelope(_records(spark, tables))


def infer_change_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf paths and widened types of the change envelopes actually received."""
    return leaves_frame(spark, infer_json_schema(_records(spark, tables), "data"))


# ------------------------------------------------------------------ request reports


def strip_request_control_chars(spark: SparkSession, tables: str) -> DataFrame:
    """Every log message as text without line feeds and tabs."""
    return reports.strip_request_control_chars(_logs(spark, tables))


def extract_request_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The 14 key(value) fields of every log message."""
    return reports.extract_request_fields(_logs(spark, tables))


def request_time_day_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Day keys of every log message from the date written in its time field."""
    return reports.request_time_day_keys(_logs(spark, tables))


def filter_entry_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Entry-submission messages: POST to a path under /launch/entries."""
    return reports.filter_entry_requests(_logs(spark, tables))


def daily_entry_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Entry submissions per written request day and body launch id."""
    return reports.daily_entry_requests(_logs(spark, tables))


def requests_per_client_day(spark: SparkSession, tables: str) -> DataFrame:
    """Entry submissions per written request day and client IP."""
    return reports.requests_per_client_day(_logs(spark, tables))


def top_client_ips(spark: SparkSession, tables: str) -> DataFrame:
    """The ten client IPs with the most entry submissions."""
    return reports.top_client_ips(_logs(spark, tables))


def distinct_clients_per_launch_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct client IPs submitting entries per launch."""
    return reports.distinct_clients_per_launch_approx(_logs(spark, tables))


def dedupe_request_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct log payload: its first copy and number of copies."""
    return reports.dedupe_request_messages(_logs(spark, tables))


def request_body_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Entry submissions whose body is not a complete JSON object."""
    return reports.request_body_parse_failures(_logs(spark, tables))


def explode_invoice_items(spark: SparkSession, tables: str) -> DataFrame:
    """One row per invoice item of every entry submission; requests without items keep one row."""
    return reports.explode_invoice_items(_logs(spark, tables))


def requests_vs_entries_by_launch(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: entry submissions in the log against new entries in the history."""
    return reports.requests_vs_entries_by_launch(_logs(spark, tables), _records(spark, tables), table(spark, tables, "launches"))


def request_entry_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per client IP: submissions, checkouts, checkouts that became entries and that won."""
    return reports.request_entry_outcomes(_logs(spark, tables), _records(spark, tables))


def reconcile_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Checkouts with an accepted submission but no entry, or with an entry but no logged request."""
    return reports.reconcile_submissions(_logs(spark, tables), _records(spark, tables))


# ------------------------------------------------------------------ plain items


def infer_item_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf paths and widened types of plain entry items stored as JSON lines."""
    return leaves_frame(spark, infer_json_schema(table(spark, tables, "entry_docs"), "body"))


def plain_item_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Plain entry items as rows under their inferred schema; malformed lines keep their text in _corrupt_record."""
    docs = table(spark, tables, "entry_docs")
    schema = infer_json_schema(docs, "body")
    return json_rows(docs, "body", schema if CORRUPT_RECORD in schema.names else schema.add(CORRUPT_RECORD, "string"), keep=["doc_id"])


# ------------------------------------------------------------------ landing the raw zones


def _lake(spark: SparkSession, name: str, folder: str | None = None) -> LakePaths:
    return LakePaths(folder or new_run_folder(spark, name))


def _replay(spark: SparkSession, tables: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """A stored table replayed as a stream, one partition per file split."""
    return table_stream(spark, f"{tables.rstrip('/')}/{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def replayed_change_records(spark: SparkSession, tables: str, max_files_per_trigger=None) -> DataFrame:
    """change_records replayed as a stream of record payloads, as the shard stream delivers them."""
    return _replay(spark, tables, "change_records", max_files_per_trigger)


def replayed_request_logs(spark: SparkSession, tables: str, max_files_per_trigger=None) -> DataFrame:
    """request_logs replayed as a stream of message payloads, as the topic delivers them."""
    return _replay(spark, tables, "request_logs", max_files_per_trigger).select(F.col("payload").alias("value"))


def ingest_changes(spark: SparkSession, tables: str, paths: LakePaths) -> str:
    raw = paths.raw(CHANGES)
    added = lake.added_columns(spark, paths.added_columns(CHANGES))
    ingest.change_stream_job(replayed_change_records(spark, tables).select("data"), raw, paths.checkpoint(CHANGES), added=added)
    return raw


def ingest_requests(spark: SparkSession, tables: str, paths: LakePaths) -> str:
    raw = paths.raw(REQUESTS)
    ingest.request_log_job(replayed_request_logs(spark, tables), raw, paths.checkpoint(REQUESTS))
    return raw


def read_requests(spark: SparkSession, path: str, year_type=T.IntegerType()) -> DataFrame:
    schema = waf_entries_schema()
    return csv_table_scan(spark, path, schema, year_type=year_type).select(*[f"`{f.name}`" for f in schema.fields])


def change_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Land change_records, read as a stream from its first record, as the launch_entries raw zone; returns its rows."""
    paths = _lake(spark, "change_stream_ingest")
    return ingest.read_history(spark, ingest_changes(spark, tables, paths))


def change_batch_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The change transform over the saved records as one batch, written to the same layout without a checkpoint."""
    raw = _lake(spark, "change_batch_replay").raw(CHANGES)
    ingest.change_stream_job(_records(spark, tables).select("data"), raw)
    return ingest.read_history(spark, raw)


def request_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Land request_logs, read as a stream, as the waf_entries raw zone; returns its rows."""
    paths = _lake(spark, "request_log_ingest")
    return read_requests(spark, ingest_requests(spark, tables, paths))


def request_batch_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The request transform over saved log messages as one batch, written without a checkpoint."""
    raw = _lake(spark, "request_batch_replay").raw(REQUESTS)
    ingest.request_log_job(_logs(spark, tables).select(F.col("payload").alias("value")), raw)
    return read_requests(spark, raw)


def kinesis_change_source(spark: SparkSession, tables: str) -> DataFrame:
    """Record payloads as a change-stream subscription delivers them: bytes unchanged, transport columns dropped."""
    paths = _lake(spark, "kinesis_change_source")
    query = change_payloads(replayed_change_records(spark, tables)).writeStream.format("parquet").option(
        "path", paths.work("delivered")
    ).option("checkpointLocation", paths.checkpoint("delivered")).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(paths.work("delivered"))


def kafka_request_source(spark: SparkSession, tables: str) -> DataFrame:
    """Message payloads as a topic subscription delivers them, as ``value``."""
    paths = _lake(spark, "kafka_request_source")
    query = replayed_request_logs(spark, tables).writeStream.format("parquet").option(
        "path", paths.work("delivered")
    ).option("checkpointLocation", paths.checkpoint("delivered")).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(paths.work("delivered"))


def read_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """The launch_entries raw zone read from its root by position, day keys last as strings."""
    paths = _lake(spark, "read_raw_zone")
    return ingest.read_history(spark, ingest_changes(spark, tables, paths), year_type=T.StringType())


def lossless_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """History rows written as lake CSV and read back unchanged."""
    folder = _lake(spark, "lossless_csv_round_trip").work("round_trip")
    partitioned_csv_sink(change_transform(_records(spark, tables)), folder)
    return ingest.read_history(spark, folder)


# ------------------------------------------------------------------ stateful streams


def daily_entry_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-day, launch and status counts kept by a stream job, read after it drains."""
    paths = _lake(spark, "daily_entry_counts_stream")
    log = paths.work("counts_log")
    ingest.daily_entry_counts_stream(replayed_change_records(spark, tables), log, paths.checkpoint("counts"))
    return ingest.daily_entry_counts_table(spark, log)


def entry_state_stream_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Current entry state kept by a stream job merging every micro-batch, read after it drains."""
    paths = _lake(spark, "entry_state_stream_merge")
    log = paths.work("state_log")
    ingest.entry_state_stream(replayed_change_records(spark, tables), log, paths.checkpoint("state"))
    return ingest.entry_state_table(spark, log)


def dedupe_change_stream(spark: SparkSession, tables: str) -> DataFrame:
    """History landed by a stream job that drops repeated deliveries of an event id."""
    paths = _lake(spark, "dedupe_change_stream")
    raw = paths.raw(CHANGES)
    ingest.dedupe_change_stream_job(replayed_change_records(spark, tables), raw, paths.checkpoint(CHANGES))
    return ingest.read_history(spark, raw)


# ------------------------------------------------------------------ publishing and tables


def lake_schemas(spark: SparkSession, tables: str, paths: LakePaths) -> dict:
    """The declared layout of both tables, with the columns that the lake in ``paths`` has gained since."""
    layout = table(spark, tables, "table_columns")
    schemas = {name: lake.table_schema_from_layout(layout, name) for name in (CHANGES, REQUESTS)}
    return {name: with_added_attributes(schema, lake.added_columns(spark, paths.added_columns(name))) for name, schema in schemas.items()}


def history_schema(spark: SparkSession, paths: LakePaths) -> T.StructType:
    return with_added_attributes(launch_entries_schema(), lake.added_columns(spark, paths.added_columns(CHANGES)))


def publish_launch_entries(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The launch_entries published zone after landing and publishing the change history."""
    paths = _lake(spark, "publish_launch_entries", folder)
    raw, schema = ingest_changes(spark, tables, paths), history_schema(spark, paths)
    lake.publish_incremental(spark, raw, paths.published(CHANGES), paths.manifest(CHANGES), schema, purged=paths.purged(CHANGES))
    return lake.read_published(spark, paths.published(CHANGES), schema)


def purge_removed_entries(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The launch_entries published zone after deleting all rows of entries that the entry store has removed."""
    paths = _lake(spark, "purge_removed_entries", folder)
    publish_launch_entries(spark, tables, paths.root)
    deleted = reports.deleted_entries(_records(spark, tables))
    work, schema = f"{new_run_folder(spark, 'purge')}/kept", history_schema(spark, paths)
    lake.purge_entries(spark, paths.published(CHANGES), paths.purged(CHANGES), schema, deleted, work)
    return lake.read_published(spark, paths.published(CHANGES), schema)


def publish_waf_entries(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The waf_entries published zone after landing and publishing entry submissions."""
    paths = _lake(spark, "publish_waf_entries", folder)
    raw = ingest_requests(spark, tables, paths)
    lake.publish_incremental(spark, raw, paths.published(REQUESTS), paths.manifest(REQUESTS), waf_entries_schema())
    return lake.read_published(spark, paths.published(REQUESTS), waf_entries_schema())


def _database(paths: LakePaths) -> str:
    """A database name of its own for every lake folder, the same in every session."""
    return "lake_" + hashlib.sha256(paths.root.encode()).hexdigest()[:12]


def register_lake_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Registered columns of both lake tables, declared from the shared layout table."""
    paths = _lake(spark, "register_lake_tables")
    db = _database(paths)
    for name, schema in lake_schemas(spark, tables, paths).items():
        lake.register_table(spark, db, name, schema, paths.published(name))
    return lake.registered_columns(spark, db, (CHANGES, REQUESTS))


def _at_once(work: Callable, names) -> list:
    """Results of ``work`` for each of the lake tables ``names``, run side by side.

    The tables share no files, so one uses the cores that the other leaves
    idle while it lists, plans, commits or writes its last large day.
    """
    with ThreadPoolExecutor() as pool:
        running = [pool.submit(inheritable_thread_target(work), name) for name in names]
    return [one.result() for one in running]


def refresh(spark: SparkSession, tables: str, paths: LakePaths, database: str, names=(CHANGES, REQUESTS)) -> None:
    """Publish the raw zones ``names``, register their tables if missing and discover new days."""
    schemas = lake_schemas(spark, tables, paths)

    def publish(name: str) -> None:
        purged = paths.purged(name) if name == CHANGES else None
        lake.publish_incremental(
            spark, paths.raw(name), paths.published(name), paths.manifest(name), schemas[name], purged=purged
        )
        lake.register_table(spark, database, name, schemas[name], paths.published(name))
        lake.discover_partitions(spark, database, name)

    _at_once(publish, names)


def landed_lake(
    spark: SparkSession, tables: str, name: str, folder: str | None = None, names=(CHANGES, REQUESTS)
) -> tuple[LakePaths, str]:
    """The lake in ``folder`` (a fresh one for job ``name`` by default) and its database, with ``tables`` landed."""
    paths = _lake(spark, name, folder)
    _at_once(lambda landed: {CHANGES: ingest_changes, REQUESTS: ingest_requests}[landed](spark, tables, paths), names)
    db = _database(paths)
    refresh(spark, tables, paths, db, names)
    return paths, db


def lake_refresh(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Rows per table and partition day visible through SQL after landing new data and a refresh."""
    _, db = landed_lake(spark, tables, "lake_refresh", folder)
    return day_counts(spark, db)


def day_counts(spark: SparkSession, database: str) -> DataFrame:
    parts = [
        spark.sql(
            f"SELECT '{name}' AS table_name, year, month, day, count(*) AS n_rows "
            f"FROM `{database}`.`{name}` GROUP BY year, month, day"
        )
        for name in (CHANGES, REQUESTS)
    ]
    return parts[0].unionByName(parts[1])


def add_lake_column(spark: SparkSession, tables: str, folder: str, attribute: str, tag: str = "S") -> DataFrame:
    """The launch_entries table of the lake in ``folder`` after it gains an entry attribute as its last data column.

    New records land with the column and are published; earlier ones have null
    there. Later jobs on the lake keep the column. A second call changes nothing.
    """
    lake.add_column(spark, LakePaths(folder).added_columns(CHANGES), attribute, tag)
    _, db = landed_lake(spark, tables, "add_lake_column", folder, [CHANGES])
    return spark.table(f"`{db}`.`{CHANGES}`")


def merge_published_days(spark: SparkSession, tables: str, folder: str | None = None, max_rows: int = 100_000) -> DataFrame:
    """Rows and data files per published day of both tables, after merging each day into the fewest files of at most ``max_rows`` rows."""
    paths, db = landed_lake(spark, tables, "merge_published_days", folder)
    schemas = lake_schemas(spark, tables, paths)

    def merge(name: str) -> DataFrame:
        lake.merge_days(spark, paths.published(name), schemas[name], max_rows)
        lake.discover_partitions(spark, db, name)
        by_file = spark.table(f"`{db}`.`{name}`").groupBy("year", "month", "day", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
        of_day = by_file.groupBy("year", "month", "day").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))
        return of_day.select(F.lit(name).alias("table_name"), "*")

    changes, requests = _at_once(merge, list(schemas))
    return changes.unionByName(requests)


def expired_raw_files(spark: SparkSession, folder: str, older_than: dt.timedelta) -> DataFrame:
    """Files of both raw zones of the lake in ``folder`` that may be deleted (see ``lake.expired_files``), as ``file_path``."""
    paths = LakePaths(folder)
    zones = [lake.expired_files(spark, paths.raw(x), paths.published(x), paths.manifest(x), older_than).select("file_path") for x in (CHANGES, REQUESTS)]
    return zones[0].unionByName(zones[1])


def clean_copies_without(
    spark: SparkSession, tables: str, folder: str, members: list[str]
) -> tuple[DataFrame, list[tuple[str, str | None]]]:
    """Raw rows per table and day that go and stay when ``members`` are erased from the lake in ``folder``, and the files to replace.

    The store's owner puts each copy in its file's place, and deletes files
    without a copy (see ``erasure.write_clean_copies``).
    """
    paths = LakePaths(folder)
    stored = [erasure.StoredTable(x, paths.raw(x), paths.published(x), schema) for x, schema in lake_schemas(spark, tables, paths).items()]
    return erasure.write_clean_copies(spark, *stored, members, new_run_folder(spark, "erasure"))


def discover_partitions(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Registered day partitions of both tables after landing, publishing and discovery."""
    _, db = landed_lake(spark, tables, "discover_partitions", folder)
    return lake.partitions(spark, db, CHANGES).unionByName(lake.partitions(spark, db, REQUESTS))


def query_entries_by_day_range(
    spark: SparkSession, tables: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, folder: str | None = None
) -> DataFrame:
    """launch_entries rows of a day range, read through SQL with partition pruning."""
    _, db = landed_lake(spark, tables, "query_entries_by_day_range", folder, [CHANGES])
    return lake.query_day_range(spark, db, CHANGES, first, last)


def query_requests_by_day_range(
    spark: SparkSession, tables: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, folder: str | None = None
) -> DataFrame:
    """waf_entries rows of a day range, read through SQL with partition pruning."""
    _, db = landed_lake(spark, tables, "query_requests_by_day_range", folder, [REQUESTS])
    return lake.query_day_range(spark, db, REQUESTS, first, last)


# ------------------------------------------------------------------ launch operations


def launch_account_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: members whose accounts share client addresses, directly or through others, with their ring."""
    return reports.launch_account_rings(_logs(spark, tables))


def launch_entry_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: current entries, winners, paid and failed payments."""
    return reports.launch_entry_funnel(_records(spark, tables), table(spark, tables, "launches"))


def entry_request_status_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Entry submissions per written day and response status, with distinct client IPs."""
    return reports.entry_request_status_by_day(_logs(spark, tables))


def requests_outside_entry_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per launch: entry submissions before, inside and after its entry window, or untimed."""
    return reports.requests_outside_entry_window(_logs(spark, tables), table(spark, tables, "launches"))


def redelivered_records_by_shard_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard and arrival day: records, and records repeating an event delivered earlier."""
    return reports.redelivered_records_by_shard_day(_records(spark, tables))
