"""Publishing the raw zones and serving them as SQL tables.

Publishing copies committed, dated rows from a raw zone into a published
zone that holds only data files: no commit log, no undated partition.
Partition discovery registers new day folders with the catalog, and the
drift report compares what the files say with what the tables declare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.numbers import epoch_ms_long
from tidelake.layouts import (
    DAY_KEYS,
    DECLARED_TAGS,
    LAKE_CSV_READ_OPTIONS,
    LAKE_CSV_WRITE_OPTIONS,
    LAUNCH_ENTRIES_DATA_COLUMNS,
    TAG_TYPES,
    with_day_keys_last,
)
from tidelake.operators.nested import quote
from tidelake.sources.headers import with_first_lines
from tidelake.sources.streams import csv_table_scan, file_paths

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_PATTERN = r"year=([^/]+)/month=([^/]+)/day=([^/]+)/"

#: Every publishing, merging or purging run writes the days it changes to folders of their own, named by its number.
RUN = "run"
RUN_FIELD = T.StructField(RUN, T.LongType())
DAYS_SCHEMA = "year string, month string, day string, run bigint"
MANIFEST_SCHEMA = "file_path string, published_at timestamp, run bigint"
PURGED_SCHEMA = "db_item_key string, through_ms bigint"
ADDED_SCHEMA = "position int, attribute string, tag string"
#: Read options under which a missing file is an error.
EVERY_FILE = {"ignoreMissingFiles": "false"}
#: Table property with the last run whose days are registered.
REGISTERED_RUN = "registered_run"


# ------------------------------------------------------------------ publishing


def _rows_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a manifest or other list; one that does not exist yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def days_path(published: str) -> str:
    return published.rstrip("/") + "_days"


def published_days(spark: SparkSession, published: str) -> DataFrame:
    """The current folder of every published day: year, month, day and the run that wrote it."""
    log = _rows_so_far(spark, days_path(published), DAYS_SCHEMA).where(F.col("year").isNotNull())
    return log.groupBy(*DAY_KEYS).agg(F.max(RUN).alias(RUN))


def _last_run(spark: SparkSession, published: str) -> int:
    return _rows_so_far(spark, days_path(published), DAYS_SCHEMA).agg(F.max(RUN)).first()[0] or 0


def _day_texts(days: DataFrame) -> list[str]:
    return [row[0] for row in days.select(F.concat_ws("/", *days.columns)).distinct().collect()]


def committed_files(spark: SparkSession, raw: str) -> DataFrame:
    """Data files that a raw zone's sink has committed: file_path, modified_at and the day keys in their paths.

    Reading the sink's root goes through its commit log, so files of a batch
    that never committed are not listed, nor are expired ones. No file is read.
    """
    listed = spark.read.format("binaryFile").option("ignoreMissingFiles", "true").load(raw).select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"))
    return listed.select("*", *[F.regexp_extract("file_path", PARTITION_PATTERN, i + 1).alias(k) for i, k in enumerate(DAY_KEYS)])


def is_dated() -> Column:
    return (F.col("year") != "") & (F.col("year") != DEFAULT_PARTITION)


def _taken_files(spark: SparkSession, published: str, manifest: str) -> DataFrame:
    """Raw files whose rows are published. A run that failed before its days were recorded took none."""
    return _rows_so_far(spark, manifest, MANIFEST_SCHEMA).where(F.col(RUN) <= _last_run(spark, published))


def publish_incremental(
    spark: SparkSession,
    raw: str,
    published: str,
    manifest: str,
    schema: T.StructType,
    max_records_per_file: int | None = None,
    compact: bool = True,
    purged: str | None = None,
) -> DataFrame:
    """Bring newly committed raw files into the published zone; returns the files published.

    1. List the raw zone's committed data files (paths only). Files not in
       the manifest are new; their day folders are the days touched. Undated
       files are recorded but never published.
    2. Write each touched day anew, from its published rows and those of the
       new files alone, to a folder of this run. Older raw files are not read,
       so they may expire. With ``compact`` (the default) the rows are
       rebalanced by day first, which turns the many small files of frequent
       micro-batches into few files of Spark's advisory partition size.
    3. Record the new files in the manifest, then the days' new folders. This
       last step, a single file, puts all of them in force at once: a run that
       fails before it leaves the zone as it was, and the next one repeats it.

    Folders that a later run replaced stay, so queries that have started still
    find their files. A rerun with no new files writes nothing. Rows on the
    purge list ``purged`` (see ``purge_entries``) stay out.
    """
    # The list is fixed before any row is read: a batch committed later is taken up by the next run.
    new_files = committed_files(spark, raw).join(_taken_files(spark, published, manifest).select("file_path"), "file_path", "left_anti")
    new = new_files.collect()
    run = _last_run(spark, published) + 1
    dated = [row for row in new if row.year and row.year != DEFAULT_PARTITION]
    days = sorted({(row.year, row.month, row.day) for row in dated})
    if days:
        paths = [row.file_path for row in dated]
        rows = csv_table_scan(spark, paths, with_day_keys_last(schema, T.StringType()), {"basePath": raw, **EVERY_FILE})
        if purged:
            rows = _purge_join(rows, _rows_so_far(spark, purged, PURGED_SCHEMA), "left_anti")
        earlier = read_published(spark, published, schema).where(F.concat_ws("/", *DAY_KEYS).isin(["/".join(day) for day in days]))
        _write_days(earlier.unionByName(rows), run, published, max_records_per_file, compact)
    files = spark.createDataFrame(new, new_files.schema)
    if new:
        files.select("file_path", F.current_timestamp().alias("published_at")).write.mode("overwrite").parquet(f"{manifest}/{RUN}={run}")
        _put_in_force(spark, published, run, days)
    return files


def _put_in_force(spark: SparkSession, published: str, run: int, days: list[tuple]) -> None:
    """Make the folders that ``run`` wrote the current ones of ``days``; with no days the run is only counted."""
    rows = [(*day, run) for day in days] or [(None, None, None, run)]
    spark.createDataFrame(rows, DAYS_SCHEMA).coalesce(1).write.mode("append").parquet(days_path(published))


def _write_days(rows: DataFrame, run: int, published: str, max_records_per_file: int | None = None, compact: bool = True) -> None:
    """Write rows to their days' folders of ``run``; folders that a failed attempt of the run left are replaced."""
    if compact:
        # Adaptive rebalancing by day packs each day into files of the
        # advisory partition size and splits a hot day over several tasks.
        rows = rows.hint("rebalance", *DAY_KEYS)
    _write_folders(rows.withColumn(RUN, F.lit(run)), published, max_records_per_file)


def _write_folders(rows: DataFrame, published: str, max_records_per_file: int | None = None) -> None:
    opts = dict(LAKE_CSV_WRITE_OPTIONS)
    opts["partitionOverwriteMode"] = "dynamic"
    if max_records_per_file:
        opts["maxRecordsPerFile"] = str(max_records_per_file)
    rows.write.mode("overwrite").partitionBy(*DAY_KEYS, RUN).options(**opts).csv(published)


def merge_days(spark: SparkSession, published: str, schema: T.StructType, max_rows: int = 100_000) -> list[tuple]:
    """Merge the files of every published day into the fewest of at most ``max_rows`` rows; returns the days written.

    Days that already have so few files are left alone, so a second call
    writes nothing. The merged files go to new folders, as in publishing.
    """
    rows = read_published(spark, published, schema).withColumn("_file", F.col("_metadata.file_path"))
    counts = rows.groupBy(*DAY_KEYS, "_file").agg(F.count("*").alias("n"))
    sizes = counts.groupBy(*DAY_KEYS).agg(F.sum("n").alias("n"), F.count("*").alias("files"), F.max("n").alias("most"))
    fewest = F.ceil(F.col("n") / max_rows)
    days = [tuple(row) for row in sizes.where((F.col("files") > fewest) | (F.col("most") > max_rows)).select(*DAY_KEYS).collect()]
    if days:
        run = _last_run(spark, published) + 1
        chosen = rows.where(F.concat_ws("/", *DAY_KEYS).isin(["/".join(day) for day in days]))
        _write_folders(_in_chunks(chosen, max_rows).withColumn(RUN, F.lit(run)), published, max_rows)
        _put_in_force(spark, published, run, days)
    return days


def _in_chunks(rows: DataFrame, max_rows: int) -> DataFrame:
    """Deal the rows of each day to tasks in chunks of exactly ``max_rows``, the last one smaller.

    A gzip file is read by one task from its start, so a row's number in its
    file is the same in every read; added to the rows of the day's files
    before it, it numbers the day.
    """
    numbered = rows.withColumn("_id", F.monotonically_increasing_id())
    files = numbered.groupBy(*DAY_KEYS, "_file").agg(F.count("*").alias("n"), F.min("_id").alias("first"))
    before = F.sum("n").over(Window.partitionBy(*DAY_KEYS).orderBy("_file")) - F.col("n")
    starts = files.select("_file", (before - F.col("first")).alias("_shift"))
    chunk = F.expr(f"(_id + _shift) div {max_rows}")
    dealt = numbered.join(starts, "_file").withColumn("_chunk", chunk).repartition(*DAY_KEYS, "_chunk")
    return dealt.sortWithinPartitions(*DAY_KEYS, "_chunk").drop("_file", "_id", "_shift", "_chunk")


def expired_files(spark: SparkSession, raw: str, published: str, manifest: str, older_than: dt.timedelta) -> DataFrame:
    """Raw files that may be deleted: dated, with all rows published, and written longer ago than ``older_than``.

    The job that owns the store deletes them. Publishing never reads them
    again, the ingest resumes from its checkpoint, and readers of the raw zone
    skip files that are gone. Undated files, which no other place holds, are never listed.
    """
    published_files = _taken_files(spark, published, manifest).select("file_path")
    aged = F.col("modified_at") <= F.current_timestamp() - F.lit(older_than)
    return committed_files(spark, raw).where(is_dated() & aged).join(published_files, "file_path", "left_semi")


def _purge_join(rows: DataFrame, purged: DataFrame, how: str) -> DataFrame:
    """History rows that are (``left_semi``) or are not (``left_anti``) of a purged entry.

    An entry created anew under an old key, after the purged one's last
    change, is not on the list.
    """
    purged = purged.select(F.col("db_item_key").alias("_key"), "through_ms")
    changed = F.coalesce(epoch_ms_long("db_item_creationDateTime"), F.lit(-(2**63)))
    return rows.join(purged, (F.col("db_item_key") == F.col("_key")) & (changed <= F.col("through_ms")), how)


def purge_entries(spark: SparkSession, published: str, purged: str, schema: T.StructType, deleted: DataFrame, work: str) -> list[tuple]:
    """Delete every row of the ``deleted`` entries from the published history; returns the day folders rewritten.

    ``deleted`` has db_item_key and through_ms, the time of the entry's last
    change. It is first added to the purge list ``purged``, which later
    publishing obeys. Then all folders that hold such rows, also those that a
    later run replaced, are written again in place without them; the rows that
    stay are kept in ``work``, a fresh folder, meanwhile. A rerun finds no such
    rows and changes nothing. The raw zone still holds the rows until its own
    retention ends.
    """
    known = _rows_so_far(spark, purged, PURGED_SCHEMA)
    deleted.join(known, ["db_item_key", "through_ms"], "left_anti").select("db_item_key", "through_ms").write.mode("append").parquet(purged)
    listed = _rows_so_far(spark, purged, PURGED_SCHEMA)
    rows = _all_runs(spark, published, schema)
    folder = F.concat_ws("/", *DAY_KEYS, RUN)
    held = [tuple(row) for row in _purge_join(rows, listed, "left_semi").select(*DAY_KEYS, RUN).distinct().collect()]
    if held:
        in_held = rows.where(folder.isin(["/".join(map(str, one)) for one in held]))
        _purge_join(in_held, listed, "left_anti").write.parquet(work)
        rest = spark.read.schema(rows.schema).parquet(work)
        left = {tuple(row) for row in rest.select(*DAY_KEYS, RUN).distinct().collect()}
        _write_folders(rest.hint("rebalance", *DAY_KEYS, RUN), published)
        for year, month, day, run in set(held) - left:  # a folder without rows is not overwritten with the others
            nothing = rest.drop(*DAY_KEYS, RUN).limit(0)
            nothing.write.mode("overwrite").options(**LAKE_CSV_WRITE_OPTIONS).csv(f"{published}/year={year}/month={month}/day={day}/{RUN}={run}")
    return held


def _all_runs(spark: SparkSession, published: str, schema: T.StructType) -> DataFrame:
    """Rows of all published folders, replaced ones included, with the ``run`` of each."""
    return csv_table_scan(spark, published, with_day_keys_last(schema, T.StringType()), EVERY_FILE, last=[RUN_FIELD])


def read_published(spark: SparkSession, published: str, schema: T.StructType) -> DataFrame:
    """The published zone read with the declared layout; day keys are strings."""
    current = _day_texts(published_days(spark, published))
    if not current:
        return spark.createDataFrame([], with_day_keys_last(schema, T.StringType()))
    return _all_runs(spark, published, schema).where(F.concat_ws("/", *DAY_KEYS, RUN).isin(current)).drop(RUN)


# ------------------------------------------------------------------ added columns


def added_columns(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The (attribute, tag) pairs that the history table of a lake has gained as columns, in file order."""
    return [(row.attribute, row.tag) for row in _rows_so_far(spark, path, ADDED_SCHEMA).orderBy("position").collect()]


def add_column(spark: SparkSession, path: str, attribute: str, tag: str = "S") -> list[tuple[str, str]]:
    """Record in ``path`` that the history table gains the entry attribute ``attribute`` as its last data column.

    The ingest, publishing and the registered table follow this record from
    their next run on. Files written before end without the column and are
    read as null there, so none is rewritten. An attribute that was added
    before is not added again. Returns all added columns.
    """
    added = added_columns(spark, path)
    if (attribute, tag) in added:
        return added
    taken = {name.lower() for name in (*LAUNCH_ENTRIES_DATA_COLUMNS, *DAY_KEYS, *[name for name, _ in added])}
    if attribute.lower() in taken:
        raise ValueError(f"the table already has a column {attribute}")
    if tag not in TAG_TYPES or DECLARED_TAGS.get(attribute, tag) != tag:
        raise ValueError(f"attribute {attribute} cannot be read under the tag {tag}")
    row = spark.createDataFrame([(len(added) + 1, attribute, tag)], ADDED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)
    return [*added, (attribute, tag)]


# ------------------------------------------------------------------ catalog


def table_schema_from_layout(layout: DataFrame, table: str) -> T.StructType:
    """Declared data columns of ``table`` (in file order) then its partition keys, from a layout table
    of (table_name, col_index, column_name, data_type, is_partition)."""
    rows = (
        layout.where(F.col("table_name") == table)
        .select("col_index", "column_name", "data_type", "is_partition")
        .dropDuplicates(["col_index"])
        .orderBy("col_index")
        .collect()
    )
    return T.StructType([T.StructField(r.column_name, T.DataType.fromDDL(r.data_type)) for r in rows])


def _table_options() -> str:
    opts = {k: v for k, v in LAKE_CSV_READ_OPTIONS.items() if k not in ("mode",)}
    return ", ".join(f"'{k}' '{_escape(v)}'" for k, v in opts.items())


def _escape(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, database: str, name: str, schema: T.StructType, location: str) -> None:
    """Declare ``database`` and an external day-partitioned CSV table over ``location``, if missing.

    Columns bind to files by position; the header line of every file is
    skipped; year, month and day are string partition keys. A table declared
    earlier gains the data columns that ``schema`` has after its own; its
    partitions stay registered.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    data = [f for f in schema.fields if f.name not in DAY_KEYS]
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in data)
    keys = ", ".join(f"{quote(k)} string" for k in DAY_KEYS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(database)}.{quote(name)} ({cols}, {keys}) USING csv "
        f"OPTIONS ({_table_options()}) PARTITIONED BY ({', '.join(quote(k) for k in DAY_KEYS)}) "
        f"LOCATION '{_escape(location)}'"
    )
    known = [c.name for c in spark.catalog.listColumns(f"{quote(database)}.{quote(name)}") if not c.isPartition]
    if len(data) > len(known) and [f.name for f in data[: len(known)]] == known:
        new = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in data[len(known) :])
        spark.sql(f"ALTER TABLE {quote(database)}.{quote(name)} ADD COLUMNS ({new})")


def registered_columns(spark: SparkSession, database: str, tables) -> DataFrame:
    """One row per table and column position: data columns in file order, then the partition keys."""
    rows = []
    for name in tables:
        for i, c in enumerate(spark.catalog.listColumns(f"{quote(database)}.{quote(name)}"), start=1):
            rows.append((name, i, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(rows, "table_name string, col_index int, column_name string, data_type string, is_partition boolean")


def discover_partitions(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Register every published day of a table and point it at its current folder; earlier registrations stay.

    The number of the last run that was registered is kept with the table, so
    only days changed since are touched. A query that has started keeps
    reading the folders it began with. Returns the registered partitions as
    (table_name, year, month, day).
    """
    table, location = f"{quote(database)}.{quote(name)}", table_location(spark, database, name)
    done = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(REGISTERED_RUN, "0")
    known = partitions(spark, database, name).withColumn("known", F.lit(True)).drop("table_name")
    changed = published_days(spark, location).where(F.col(RUN) > int(done)).join(known, list(DAY_KEYS), "left").collect()
    if changed:
        specs = {row: "PARTITION (" + ", ".join(f"{k} = '{_escape(row[k])}'" for k in DAY_KEYS) + ")" for row in changed}
        folders = {row: f"LOCATION '{_escape(location)}/" + "/".join(f"{k}={row[k]}" for k in (*DAY_KEYS, RUN)) + "'" for row in changed}
        new = [f"{specs[row]} {folders[row]}" for row in changed if not row.known]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
        for row in changed:
            if row.known:
                spark.sql(f"ALTER TABLE {table} {specs[row]} SET {folders[row]}")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{REGISTERED_RUN}' = '{max(row[RUN] for row in changed)}')")
    spark.catalog.refreshTable(table)  # days known before may have new files
    return partitions(spark, database, name)


def partitions(spark: SparkSession, database: str, name: str) -> DataFrame:
    shown = spark.sql(f"SHOW PARTITIONS {quote(database)}.{quote(name)}")
    spec = F.concat(F.col("partition"), F.lit("/"))
    return shown.select(
        F.lit(name).alias("table_name"),
        *[F.regexp_extract(spec, PARTITION_PATTERN, i + 1).alias(k) for i, k in enumerate(DAY_KEYS)],
    )


def table_location(spark: SparkSession, database: str, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(database)}.{quote(name)}").where("col_name = 'Location'").collect()
    return rows[0].data_type


def query_tables(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the registered lake tables; predicates on year, month and day prune day folders."""
    return spark.sql(sql, args=args)


def query_day_range(spark: SparkSession, database: str, name: str, first: str, last: str) -> DataFrame:
    """Rows of a registered table whose partition day lies in [first, last] (yyyy-mm-dd).

    The predicate is on partition keys only, so Spark lists and reads only
    the day folders in range. Keys compare as padded strings.
    """
    first, last = (dt.date.fromisoformat(day).isoformat() for day in (first, last))
    return spark.sql(
        f"SELECT * FROM {quote(database)}.{quote(name)} "
        "WHERE concat(year, '-', month, '-', day) BETWEEN :first AND :last",
        args={"first": first, "last": last},
    )


# ------------------------------------------------------------------ drift


def report_drift(spark: SparkSession, database: str, name: str, days=None) -> DataFrame:
    """Published files whose header differs from the declared columns, and registered partitions without files.

    The table is only read, and of each file in force only the first line.
    ``days`` (yyyy-mm-dd strings) limits the report to those day folders; by
    default every day is checked.
    """
    declared = [c.name for c in spark.catalog.listColumns(f"{quote(database)}.{quote(name)}") if not c.isPartition]
    location = table_location(spark, database, name)
    files = file_paths(spark, location).select(F.col("path").alias("file_path"))
    keys = [F.regexp_extract("file_path", PARTITION_PATTERN, i + 1).alias(k) for i, k in enumerate(DAY_KEYS)]
    run = F.regexp_extract("file_path", f"/{RUN}=([0-9]+)/", 1).try_cast("long").alias(RUN)
    files = files.select("file_path", *keys, run).join(published_days(spark, location), [*DAY_KEYS, RUN], "left_semi")
    if days is not None:
        files = files.where(F.concat_ws("-", *DAY_KEYS).isin(list(days)))
    headers = with_first_lines(files.select("file_path")).where(F.col("header").isNotNull())
    found = F.transform(F.split("header", ",", -1), lambda x: F.regexp_replace(x, r'^"|"$', ""))
    declared_arr = F.array(*[F.lit(c) for c in declared])
    width = F.greatest(F.size(found), F.lit(len(declared)))
    positions = headers.select(
        "file_path",
        F.regexp_extract(F.concat("file_path"), PARTITION_PATTERN, 0).alias("_part"),
        found.alias("found"),
        F.explode(F.sequence(F.lit(1), width)).alias("col_index"),
    )
    compared = positions.select(
        "file_path",
        "_part",
        F.col("col_index").cast("int").alias("col_index"),
        F.try_element_at(declared_arr, F.col("col_index")).alias("declared_name"),
        F.try_element_at(F.col("found"), F.col("col_index")).alias("found_name"),
    )
    header_rows = compared.where(
        ~F.coalesce(F.lower("declared_name") == F.lower("found_name"), F.lit(False))
    ).select(
        F.lit(name).alias("table_name"),
        F.lit("header").alias("kind"),
        F.regexp_replace("_part", "/$", "").alias("partition"),
        "file_path",
        "col_index",
        "declared_name",
        "found_name",
    )
    with_files = headers.select(F.regexp_replace(F.regexp_extract("file_path", PARTITION_PATTERN, 0), "/$", "").alias("partition")).distinct()
    registered = partitions(spark, database, name)
    if days is not None:
        registered = registered.where(F.concat_ws("-", *DAY_KEYS).isin(list(days)))
    registered = registered.select(F.concat_ws("/", *[F.concat(F.lit(k + "="), F.col(k)) for k in DAY_KEYS]).alias("partition"))
    empty = registered.join(with_files, "partition", "left_anti").select(
        F.lit(name).alias("table_name"),
        F.lit("empty_partition").alias("kind"),
        "partition",
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("col_index"),
        F.lit(None).cast("string").alias("declared_name"),
        F.lit(None).cast("string").alias("found_name"),
    )
    return header_rows.unionByName(empty)
