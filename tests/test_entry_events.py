"""Entry history, its gaps, reconciliation with the log, live load and purging, on sample tables and small cases."""

import glob
import gzip
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute as B
from tidelake import jobs
from tidelake.layouts import launch_entries_schema
from tidelake.plans import ingest, lake, reports
from tidelake.sources.streams import table_stream
from tidelake.workspace import LakePaths

DAY = 86_400_000


@pytest.fixture(params=["small", "medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _changes(spark, changes):
    """Change records made up for the tests, one a second, from (key, event id, name, old image, new image)."""
    rows = []
    for at, (key, event, name, old, new) in enumerate(changes):
        body = {"Keys": {"id": {"S": key}}, "ApproximateCreationDateTime": 20_000 * DAY + at, "OldImage": old, "NewImage": new}
        data = json.dumps({"eventID": event, "eventName": name, "dynamodb": body}).encode()
        rows.append((bytearray(data), "s", str(at), 1_700_000_000 + at))
    return spark.createDataFrame(rows, "data binary, shard_id string, sequence_number string, at long").withColumn(
        "arrival_ts", F.timestamp_seconds("at")
    )


def _image(status, day=19_999, **more):
    return {"status": {"S": status}, "creationTimestamp": {"N": str(day * DAY)}} | more


def test_history_of_states(spark):
    a, b = _image("A"), _image("B")
    records = _changes(spark, [
        ("k", "1", "INSERT", None, a), ("k", "2", "MODIFY", a, b), ("k", "2", "MODIFY", a, b),
        ("k", None, "MODIFY", b, a), ("k", None, "MODIFY", a, a), ("k", "3", "REMOVE", a, None), ("k", "4", "INSERT", None, b),
    ])
    rows = reports.entry_state_history(records).orderBy("version").collect()
    assert [(r.version, r.status, r.valid_from_ms - 20_000 * DAY) for r in rows] == [(1, "A", 0), (2, "B", 2), (3, "A", 3), (4, "A", 4), (6, "B", 6)]
    assert [r.valid_to_ms and r.valid_to_ms - 20_000 * DAY for r in rows] == [2, 3, 4, 5, None]


def test_open_states_are_the_current_entries(spark, tables):
    columns = ["db_item_key", "launchId", "skuId", "status", "paymentStatus", "rank"]
    current = jobs.entry_latest_state(spark, tables).select(columns).collect()
    history = jobs.entry_state_history(spark, tables).where("valid_to_ms IS NULL").select(columns).collect()
    assert Counter(map(tuple, history)) == Counter(map(tuple, current))


def test_gaps_in_the_history(spark):
    a, b = _image("A", other={"NULL": True}), _image("B")
    records = _changes(spark, [
        ("whole", "1", "INSERT", None, a), ("whole", "2", "MODIFY", dict(reversed(a.items())), b), ("whole", "2", "MODIFY", a, b),
        ("whole", "3", "REMOVE", b, None), ("whole", "4", "INSERT", None, a),
        ("late", "5", "MODIFY", a, b),
        ("lost", "6", "INSERT", None, a), ("lost", "7", "MODIFY", _image("A"), b), ("lost", "8", "REMOVE", a, None),
    ])
    rows = {tuple(r) for r in reports.change_history_gaps(records).drop("change_ms").collect()}
    assert rows == {("late", 1, "5", None, "starts_late"), ("lost", 2, "7", "6", "mismatch"), ("lost", 3, "8", "7", "mismatch")}


def test_gaps_compare_numbers_as_written(spark):
    a, b, c = (_image("A", size={"L": [{"N": number}, "1.10"]}) for number in ("number 1.10", "number 1.1", "1.10"))
    records = _changes(spark, [
        ("same", "1", "INSERT", None, a), ("same", "2", "REMOVE", a, None),
        ("digits", "3", "INSERT", None, a), ("digits", "4", "REMOVE", b, None),
        ("text", "5", "INSERT", None, a), ("text", "6", "REMOVE", c, None),
    ])
    bare = F.regexp_replace(F.col("data").cast("string"), '"number ([0-9.]+)"', "$1")
    rows = reports.change_history_gaps(records.withColumn("data", bare.cast("binary"))).collect()
    assert {(r.db_item_key, r.finding) for r in rows} == {("digits", "mismatch"), ("text", "mismatch")}


def _requests(spark, tables):
    for row in spark.read.parquet(f"{tables}/request_logs.parquet").select("kafka_ts", "payload").collect():
        line = B.log_line(row.payload)
        if line is not None and B.is_entry_request(line):
            yield row.kafka_ts, B.log_field(line, "status"), B.body(line) or {}


def test_reconciliation(spark, tables):
    logged, accepted, changed = set(), defaultdict(list), defaultdict(list)
    for at, status, body in _requests(spark, tables):
        checkout = B.as_text(body.get("checkoutId"))
        logged.add(checkout)
        if len(status) == 3 and status.isdigit() and status[0] == "2":
            accepted[checkout].append(at)
    for row in spark.read.parquet(f"{tables}/change_records.parquet").select("arrival_ts", "data").collect():
        env = B.envelope(row.data)
        for checkout in {B.attr(env, image, "checkoutId") for image in ("NewImage", "OldImage")}:
            changed[checkout].append(row.arrival_ts)
    expected = {(c, "no_entry", len(at), min(at)) for c, at in accepted.items() if c is not None and c not in changed}
    expected |= {(c, "no_request", len(at), min(at)) for c, at in changed.items() if c is not None and c not in logged}
    assert {tuple(r) for r in jobs.reconcile_submissions(spark, tables).collect()} == expected


def test_live_load_resumes(spark, small, scratch):
    logs = spark.read.parquet(f"{small}/request_logs.parquet")
    for half in (0, 1):
        logs.where(F.col("kafka_offset") % 2 == half).write.mode("append").parquet(f"{scratch}/logs")
        ingest.launch_load_stream(table_stream(spark, f"{scratch}/logs"), f"{scratch}/load", f"{scratch}/checkpoint")
    expected = defaultdict(lambda: [0, 0, 0])
    for at, status, body in _requests(spark, small):
        counts = expected[at.replace(second=0, microsecond=0), B.as_text(body.get("launchId"))]
        for i, counted in enumerate((True, status == "429", len(status) == 3 and status.isdigit() and status[0] == "5")):
            counts[i] += counted
    assert {(r[0], r[1]): list(r[2:]) for r in ingest.launch_load_table(spark, f"{scratch}/load").collect()} == expected


def test_purged_entries_stay_away(spark, scratch):
    paths, table = LakePaths(f"{scratch}/lake"), f"{scratch}/tables/change_records.parquet"
    alone, beside = _image("A", day=19_000), _image("A")
    changes = [
        ("alone", "1", "INSERT", None, alone), ("beside", "2", "INSERT", None, beside), ("stays", "3", "INSERT", None, beside),
        ("alone", "4", "REMOVE", alone, None), ("beside", "5", "REMOVE", beside, None),
    ]
    _changes(spark, changes).write.parquet(table)
    keys = lambda rows: sorted(r.db_item_key for r in rows.select("db_item_key").collect())
    assert keys(jobs.purge_removed_entries(spark, f"{scratch}/tables", paths.root)) == ["stays"]
    files = glob.glob(f"{paths.published('launch_entries')}/**/*.gz", recursive=True)
    assert files and not any(key in gzip.open(f).read() for f in files for key in (b"alone", b"beside"))

    deleted = reports.deleted_entries(spark.read.parquet(table))
    zones = [paths.published("launch_entries"), paths.purged("launch_entries")]
    assert lake.purge_entries(spark, *zones, launch_entries_schema(), deleted, f"{scratch}/kept") == []

    # An entry created anew under a purged key is a new one; its earlier rows stay away.
    later = changes + [("alone", "6", "INSERT", None, alone), ("stays", "7", "MODIFY", beside, beside)]
    _changes(spark, later).where("at >= 1700000005").write.mode("append").parquet(table)
    assert keys(jobs.publish_launch_entries(spark, f"{scratch}/tables", paths.root)) == ["alone", "stays", "stays"]
