"""Stream jobs: batch equals stream, restarts neither lose nor repeat rows, late rows land in their old day."""

import glob
import os

from pyspark.sql import functions as F

from tidelake import jobs
from tidelake.plans import ingest
from tidelake.plans.changes import change_transform
from tidelake.sources.streams import table_stream, text_source


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def _halves(records):
    cut = records.select(F.percentile_approx(F.unix_micros("arrival_ts"), 0.5, 100000)).first()[0]
    return records.where(F.unix_micros("arrival_ts") <= cut), records.where(F.unix_micros("arrival_ts") > cut)


def test_restart_adds_only_new_rows(spark, small, scratch):
    records = spark.read.parquet(f"{small}/change_records.parquet")
    first, second = _halves(records)
    landing, raw, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    first.write.parquet(f"{landing}/d1")
    ingest.change_stream_job(table_stream(spark, f"{landing}/*/*.parquet", schema=records.schema).select("data"), raw, ck)
    after_first = ingest.read_history(spark, raw).count()
    assert after_first == first.count()
    ingest.change_stream_job(table_stream(spark, f"{landing}/*/*.parquet", schema=records.schema).select("data"), raw, ck)
    assert ingest.read_history(spark, raw).count() == after_first
    second.write.parquet(f"{landing}/d2")
    ingest.change_stream_job(table_stream(spark, f"{landing}/*/*.parquet", schema=records.schema).select("data"), raw, ck)
    assert _rows(ingest.read_history(spark, raw)) == _rows(change_transform(records))


def test_uncommitted_files_are_not_read(spark, small, scratch):
    records = spark.read.parquet(f"{small}/change_records.parquet")
    raw, ck = f"{scratch}/raw", f"{scratch}/ck"
    ingest.change_stream_job(table_stream(spark, f"{small}/change_records.parquet").select("data"), raw, ck)
    src = sorted(glob.glob(f"{raw}/year=2*/month=*/day=*/*.csv.gz"))[0]
    with open(src, "rb") as a, open(os.path.join(os.path.dirname(src), "part-99999-stray.c000.csv.gz"), "wb") as b:
        b.write(a.read())
    assert ingest.read_history(spark, raw).count() == records.count()


def test_text_files_equal_stream(spark, small, scratch):
    records = spark.read.parquet(f"{small}/change_records.parquet")
    first, second = _halves(records)
    landing, raw, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    for i, half in enumerate((first, second)):
        half.select(F.col("data").cast("string").alias("value")).write.option("lineSep", "\n").text(f"{landing}/d{i}")
        ingest.change_stream_job(text_source(spark, f"{landing}/*/part-*", streaming=True), raw, ck, payload="value")
    assert _rows(ingest.read_history(spark, raw)) == _rows(change_transform(records))


def test_late_record_lands_in_its_old_day(spark, small, scratch):
    records = spark.read.parquet(f"{small}/change_records.parquet")
    latest = records.orderBy(F.col("arrival_ts").desc()).limit(1)
    raw, ck = f"{scratch}/raw", f"{scratch}/ck"
    latest.write.parquet(f"{scratch}/landing/d1")
    ingest.change_stream_job(table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=records.schema).select("data"), raw, ck)
    expected = change_transform(latest).select("year", "month", "day").first()
    got = ingest.read_history(spark, raw).select("year", "month", "day").first()
    assert tuple(got) == tuple(expected)


def test_stateful_streams_equal_batch(spark, odd, scratch):
    records = spark.read.parquet(f"{odd}/change_records.parquet")
    first, second = _halves(records)
    landing = f"{scratch}/landing"
    first.write.parquet(f"{landing}/d1")

    def stream():
        return table_stream(spark, f"{landing}/*/*.parquet", schema=records.schema)

    ingest.entry_state_stream(stream(), f"{scratch}/state", f"{scratch}/ck_state")
    ingest.daily_entry_counts_stream(stream(), f"{scratch}/counts", f"{scratch}/ck_counts")
    ingest.dedupe_change_stream_job(stream(), f"{scratch}/dedupe", f"{scratch}/ck_dedupe")
    second.write.parquet(f"{landing}/d2")
    ingest.entry_state_stream(stream(), f"{scratch}/state", f"{scratch}/ck_state")
    ingest.daily_entry_counts_stream(stream(), f"{scratch}/counts", f"{scratch}/ck_counts")
    ingest.dedupe_change_stream_job(stream(), f"{scratch}/dedupe", f"{scratch}/ck_dedupe")
    from tidelake.plans import reports

    assert _rows(ingest.entry_state_table(spark, f"{scratch}/state")) == _rows(reports.entry_latest_state(records))
    assert _rows(ingest.daily_entry_counts_table(spark, f"{scratch}/counts")) == _rows(reports.daily_entry_counts(records))
    history = change_transform(records, keep=("arrival_ts", "shard_id", "sequence_number"))
    ranked = history.where(F.col("metadata_eventId").isNotNull()).dropDuplicates(["metadata_eventId"]).drop("arrival_ts", "shard_id", "sequence_number")
    unkeyed = history.where(F.col("metadata_eventId").isNull()).drop("arrival_ts", "shard_id", "sequence_number")
    assert _rows(ingest.read_history(spark, f"{scratch}/dedupe")) == _rows(ranked.unionByName(unkeyed))


def test_batch_and_stream_jobs_agree(spark, small):
    assert _rows(jobs.change_stream_ingest(spark, small)) == _rows(jobs.change_batch_replay(spark, small))
    assert _rows(jobs.request_log_ingest(spark, small)) == _rows(jobs.request_batch_replay(spark, small))


def test_continuous_ingest_with_interval(spark, small, scratch):
    from tidelake.streaming.sinks import micro_batch_ingest

    records = spark.read.parquet(f"{small}/change_records.parquet")
    first, second = _halves(records)
    first.write.parquet(f"{scratch}/landing/d1")
    stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=records.schema).select("data")
    query = micro_batch_ingest(change_transform(stream), f"{scratch}/raw", f"{scratch}/ck", interval="1 second")
    try:
        query.processAllAvailable()
        second.write.parquet(f"{scratch}/landing/d2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(ingest.read_history(spark, f"{scratch}/raw")) == _rows(change_transform(records))


def test_day_keys_in_the_middle_of_a_read_schema(spark, small, scratch):
    from pyspark.sql import types as T

    from tidelake.layouts import launch_entries_schema
    from tidelake.sources.streams import csv_table_scan

    records = spark.read.parquet(f"{small}/change_records.parquet")
    raw = f"{scratch}/raw"
    ingest.change_stream_job(table_stream(spark, f"{small}/change_records.parquet").select("data"), raw, f"{scratch}/ck")
    fields = launch_entries_schema(T.IntegerType()).fields
    keys, data = fields[-3:], fields[:-3]
    middle = T.StructType(data[:20] + keys + data[20:])
    got = csv_table_scan(spark, raw, middle, year_type=T.IntegerType()).select(*[f"`{f.name}`" for f in fields])
    assert _rows(got) == _rows(change_transform(records))


def test_request_pipeline_back_to_back(spark, small, scratch):
    from tidelake.plans.requests import request_transform

    logs = spark.read.parquet(f"{small}/request_logs.parquet")
    logs.write.parquet(f"{scratch}/landing/d1")
    stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=logs.schema).select(F.col("payload").alias("value"))
    query = ingest.request_log_pipeline(stream, f"{scratch}/raw", f"{scratch}/ck")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = request_transform(logs.select(F.col("payload").alias("value")), payload="value")
    assert _rows(jobs.read_requests(spark, f"{scratch}/raw")) == _rows(expected)


def _change(event_id, status, change_ms, arrival, number):
    """A change record of one entry, made up for the test."""
    import json
    from datetime import datetime

    envelope = {
        "eventName": "MODIFY",
        "dynamodb": {
            "ApproximateCreationDateTime": change_ms,
            "Keys": {"id": {"S": "entry"}},
            "NewImage": {"status": {"S": status}, "launchId": {"S": "launch"}},
        },
    }
    if event_id:
        envelope["eventID"] = event_id
    return (str(number), "shard", "entry", datetime(2026, 3, 2, 0, arrival), "stream", bytearray(json.dumps(envelope).encode()))


def test_entry_state_stream_equals_the_batch_report(spark, small, scratch):
    from tidelake.plans import reports

    schema = spark.read.parquet(f"{small}/change_records.parquet").schema
    deliveries = [
        # Two events tie on change time; the first of them is delivered again later and so wins.
        [_change("a", "FIRST", 1000, 1, 1), _change("b", "SECOND", 1000, 2, 2), _change("a", "FIRST", 1000, 3, 3)],
        # Records without an event id are different changes.
        [_change(None, "THIRD", 2000, 4, 4), _change(None, "FOURTH", 3000, 5, 5)],
        [_change(None, "LATE", 1500, 6, 6)],
    ]
    seen = []
    for i, rows in enumerate(deliveries):
        for j, row in enumerate(rows):  # each in a micro-batch of its own
            seen.append(row)
            spark.createDataFrame([row], schema).write.parquet(f"{scratch}/landing/{i}{j}")
            stream = table_stream(spark, f"{scratch}/landing/*/*.parquet", schema=schema)
            ingest.entry_state_stream(stream, f"{scratch}/state", f"{scratch}/ck")
        got = _rows(ingest.entry_state_table(spark, f"{scratch}/state"))
        assert got == _rows(reports.entry_latest_state(spark.createDataFrame(seen, schema)))
        assert ["FIRST", "FOURTH", "FOURTH"][i] in str(got)
