"""Publishing, tables, partition discovery, drift and CSV fidelity."""

import datetime as dt
import glob
import gzip
import os
import threading

import pytest
from pyspark.sql import functions as F

from tidelake import jobs
from tidelake.layouts import launch_entries_schema
from tidelake.plans import ingest, lake
from tidelake.plans.changes import change_transform
from tidelake.sources.streams import table_stream
from tidelake.streaming.sinks import partitioned_csv_sink
from tidelake.workspace import LakePaths


def _sorted(df):
    return sorted(tuple("" if v is None else str(v).strip() for v in r) for r in df.collect())


def test_lossless_round_trip(spark, scratch):
    # Awkward values made up for the test.
    rows = [("a,b", "q\"uote", " sp ", "", None, "line1\nline2", "back\\slash", "测试é", "\ttab\t", "end\\"), (None, "", "", "x", "y", "z", "w", "u", "t", "s")]
    schema = ", ".join(f"c{i} string" for i in range(10)) + ", year int, month string, day string"
    df = spark.createDataFrame([r + (2026, "03", "05") for r in rows[:1]] + [rows[1] + (None, None, None)], schema)
    partitioned_csv_sink(df, f"{scratch}/csv")
    from tidelake.sources.streams import csv_table_scan
    from pyspark.sql import types as T

    back = csv_table_scan(spark, f"{scratch}/csv", df.schema, year_type=T.IntegerType()).select(*df.columns)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_publish_is_incremental_and_idempotent(spark, small, scratch):
    paths = LakePaths(scratch)
    records = spark.read.parquet(f"{small}/change_records.parquet")
    raw, ck = paths.raw("launch_entries"), paths.checkpoint("launch_entries")
    records.write.parquet(f"{scratch}/landing/d1")

    def land():
        stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=records.schema)
        ingest.change_stream_job(stream.select("data"), raw, ck)

    land()
    schema = launch_entries_schema()
    args = (spark, raw, paths.published("launch_entries"), paths.manifest("launch_entries"), schema)
    lake.publish_incremental(*args)
    published = lake.read_published(spark, paths.published("launch_entries"), schema)
    expected = change_transform(records).where("year is not null").withColumn("year", F.col("year").cast("string"))
    assert _sorted(published) == _sorted(expected)
    assert not glob.glob(paths.published("launch_entries") + "/*HIVE_DEFAULT*")
    assert not os.path.exists(paths.published("launch_entries") + "/_spark_metadata")
    before = sorted(glob.glob(paths.published("launch_entries") + "/year=*/month=*/day=*/run=*/*.gz"))
    lake.publish_incremental(*args)
    assert sorted(glob.glob(paths.published("launch_entries") + "/year=*/month=*/day=*/run=*/*.gz")) == before
    # The source delivers every record a second time: published rows double, nothing is lost.
    records.write.parquet(f"{scratch}/landing/d2")
    land()
    lake.publish_incremental(*args)
    again = lake.read_published(spark, paths.published("launch_entries"), schema)
    assert again.count() == 2 * expected.count()


def test_tables_partitions_and_drift(spark, small):
    paths, db = jobs.landed_lake(spark, small, "test_lake")
    cols = jobs.register_lake_tables(spark, small)
    declared = spark.read.parquet(f"{small}/table_columns.parquet")
    assert sorted((r.table_name, r.col_index, r.column_name.lower()) for r in cols.collect()) == sorted(
        (r.table_name, r.col_index, r.column_name.lower()) for r in declared.collect()
    )
    parts = lake.partitions(spark, db, "launch_entries").collect()
    rows = spark.sql(f"SELECT year, month, day FROM {db}.launch_entries").distinct().collect()
    assert {tuple(r)[1:] for r in parts} == {tuple(r) for r in rows}
    assert lake.report_drift(spark, db, "launch_entries").count() == 0
    first = sorted(glob.glob(paths.published("launch_entries") + "/year=*/month=*/day=*/run=*/*.csv.gz"))[0]
    with gzip.open(first, "rt", encoding="utf-8", newline="") as f:
        header, rest = f.read().split("\n", 1)
    with gzip.open(first, "wt", encoding="utf-8", newline="") as f:
        f.write(header.replace("status", "entryStatus") + "\n" + rest)
    crc = os.path.join(os.path.dirname(first), "." + os.path.basename(first) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    drift = lake.report_drift(spark, db, "launch_entries").collect()
    assert [(r.kind, r.declared_name, r.found_name) for r in drift] == [("header", "status", "entryStatus")]
    pruned = lake.query_day_range(spark, db, "launch_entries", "2026-03-09", "2026-03-15")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "concat" in plan
    assert pruned.where("concat(year,'-',month,'-',day) < '2026-03-09'").count() == 0


def test_publish_compacts_and_drift_can_check_chosen_days(spark, small):
    paths, db = jobs.landed_lake(spark, small, "test_compaction")
    raw_files = glob.glob(paths.raw("launch_entries") + "/year=2*/month=*/day=*/*.csv.gz")
    published = glob.glob(paths.published("launch_entries") + "/year=*/month=*/day=*/run=*/*.csv.gz")
    days = glob.glob(paths.published("launch_entries") + "/year=*/month=*/day=*")
    assert len(published) <= len(raw_files) and len(published) == len(days)
    first = sorted(published)[0]
    with gzip.open(first, "rt", encoding="utf-8", newline="") as f:
        header, rest = f.read().split("\n", 1)
    with gzip.open(first, "wt", encoding="utf-8", newline="") as f:
        f.write(header.replace("locale,", "") + "\n" + rest)
    crc = os.path.join(os.path.dirname(first), "." + os.path.basename(first) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    parts = first.split("/")
    day = "-".join(p.split("=")[1] for p in parts[-5:-2])
    other = [d for d in days if d.split("/")[-3:] != parts[-5:-2]][0].split("/")[-3:]
    other_day = "-".join(p.split("=")[1] for p in other)
    found = lake.report_drift(spark, db, "launch_entries", days=[day]).where("kind = 'header'").collect()
    assert found and all(r.file_path.endswith(os.path.basename(first)) for r in found)
    assert lake.report_drift(spark, db, "launch_entries", days=[other_day]).where("kind = 'header'").count() == 0


def test_batch_committed_while_publishing_is_published_next_time(spark, small, scratch, monkeypatch):
    paths = LakePaths(scratch)
    records = spark.read.parquet(f"{small}/change_records.parquet")

    def land(name):
        records.write.parquet(f"{scratch}/landing/{name}")
        stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=records.schema)
        ingest.change_stream_job(stream.select("data"), paths.raw("launch_entries"), paths.checkpoint("launch_entries"))

    land("d1")
    schema = launch_entries_schema()
    args = (spark, paths.raw("launch_entries"), paths.published("launch_entries"), paths.manifest("launch_entries"), schema)
    scan = lake.csv_table_scan
    with monkeypatch.context() as patch:
        patch.setattr(lake, "csv_table_scan", lambda *a, **b: (land("d2"), scan(*a, **b))[1])
        lake.publish_incremental(*args)
    lake.publish_incremental(*args)
    dated = change_transform(records).where("year is not null").count()
    assert lake.read_published(spark, paths.published("launch_entries"), schema).count() == 2 * dated


def test_published_rows_outlive_their_raw_files(spark, small, scratch):
    paths, schema = LakePaths(scratch), launch_entries_schema()
    raw, published, manifest = paths.raw("launch_entries"), paths.published("launch_entries"), paths.manifest("launch_entries")
    records = spark.read.parquet(f"{small}/change_records.parquet")
    early = F.col("arrival_ts") < "2026-03-20"

    def run(part, name):
        part.write.parquet(f"{scratch}/landing/{name}")
        stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=records.schema)
        ingest.change_stream_job(stream.select("data"), raw, paths.checkpoint("launch_entries"))
        lake.publish_incremental(spark, raw, published, manifest, schema)

    run(records.where(early), "d1")
    running = lake.read_published(spark, published, schema)
    assert lake.expired_files(spark, raw, published, manifest, dt.timedelta(days=1)).count() == 0
    gone = [row.file_path for row in lake.expired_files(spark, raw, published, manifest, dt.timedelta(0)).collect()]
    assert gone and not any("HIVE_DEFAULT" in path for path in gone)
    for path in gone:  # written by this test
        os.remove(path.replace("file:", ""))
    undated = change_transform(records.where(early)).where("year is null")
    assert ingest.read_history(spark, raw).count() == undated.count() > 0
    run(records.where(~early), "d2")
    dated = change_transform(records).where("year is not null").withColumn("year", F.col("year").cast("string"))
    assert _sorted(lake.read_published(spark, published, schema)) == _sorted(dated)
    assert running.count() == change_transform(records.where(early)).where("year is not null").count()


def test_a_failed_publish_is_repeated_without_loss(spark, small, monkeypatch):
    paths, _ = jobs.landed_lake(spark, small, "test_failed_publish", names=())
    jobs.ingest_changes(spark, small, paths)
    args = (spark, paths.raw("launch_entries"), paths.published("launch_entries"), paths.manifest("launch_entries"), launch_entries_schema())

    def fail(*_):
        raise RuntimeError("stopped before the days were in force")

    with monkeypatch.context() as patch:
        patch.setattr(lake, "_put_in_force", fail)
        with pytest.raises(RuntimeError):
            lake.publish_incremental(*args)
    assert lake.read_published(spark, args[2], args[4]).count() == 0
    lake.publish_incremental(*args)
    dated = change_transform(spark.read.parquet(f"{small}/change_records.parquet")).where("year is not null").count()
    assert lake.read_published(spark, args[2], args[4]).count() == dated


def test_merged_days_have_the_fewest_files(spark, small):
    paths, db = jobs.landed_lake(spark, small, "test_merge", names=["launch_entries"])
    published, schema = paths.published("launch_entries"), launch_entries_schema()
    before, running = _sorted(lake.read_published(spark, published, schema)), spark.table(f"{db}.launch_entries")
    assert lake.merge_days(spark, published, schema, max_rows=5)
    lake.discover_partitions(spark, db, "launch_entries")
    files = spark.table(f"{db}.launch_entries").groupBy("year", "month", "day", F.col("_metadata.file_path").alias("f")).count()
    for row in files.groupBy("year", "month", "day").agg(F.count("*").alias("files"), F.sum("count").alias("n"), F.max("count").alias("most")).collect():
        assert row.files == -(-row.n // 5) and row.most <= 5
    assert _sorted(lake.read_published(spark, published, schema)) == before and running.count() == len(before)
    assert lake.merge_days(spark, published, schema, max_rows=5) == []


def test_both_tables_land_side_by_side(spark, small, monkeypatch):
    meet = threading.Barrier(2, timeout=30)
    for name in ("ingest_changes", "ingest_requests"):
        monkeypatch.setattr(jobs, name, lambda *_: meet.wait())
    monkeypatch.setattr(jobs, "refresh", lambda *_: None)
    jobs.landed_lake(spark, small, "test_side_by_side")
