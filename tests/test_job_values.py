"""Values of jobs over the sample tables, compared with plain Python or with the batch transforms."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute as B
from tidelake import jobs
from tidelake.layouts import DECLARED_TAGS
from tidelake.plans.changes import change_transform
from tidelake.plans.requests import request_transform
from tidelake.sources.streams import KINESIS_RECORD_KEYS, Secret, change_payloads, kafka_options


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _histories(spark, tables):
    """Dated rows of both lake tables by the batch transforms, with text day keys."""
    records = spark.read.parquet(f"{tables}/change_records.parquet").select("data")
    logs = spark.read.parquet(f"{tables}/request_logs.parquet")
    found = {"launch_entries": change_transform(records), "waf_entries": request_transform(logs)}
    return {n: df.where("year is not null").withColumn("year", F.col("year").cast("string")) for n, df in found.items()}


def test_sources_deliver_payloads_unchanged(spark, tables):
    for job, name, column in (
        (jobs.kinesis_change_source, "change_records", "data"),
        (jobs.kafka_request_source, "request_logs", "payload"),
    ):
        delivered = Counter(None if r[0] is None else bytes(r[0]) for r in job(spark, tables).collect())
        stored = spark.read.parquet(f"{tables}/{name}.parquet").select(column).collect()
        assert delivered == Counter(None if r[0] is None else bytes(r[0]) for r in stored)


def test_record_keys_of_a_connector(spark):
    # A row as a connector delivers it, made up for the test.
    delivered = spark.sql(
        "SELECT X'00' data, 'changes' stream, 'shard-1' shardId, '7' sequenceNumber, "
        "timestamp'2026-03-02 00:00:00' approximateArrivalTimestamp, 'k' partitionKey"
    )
    assert change_payloads(delivered).columns == ["data"]
    row = change_payloads(delivered, KINESIS_RECORD_KEYS).first()
    assert (row.shard_id, row.sequence_number, row.arrival_ts.day) == ("shard-1", "7", 2)


def test_secret_password_reaches_the_connector():
    # Login made up for the test.
    opts = kafka_options("b:1", "t", user='a"b', password=Secret("pa\\ss"), truststore="/t", truststore_password=Secret("store"))
    assert 'username="a\\"b" password="pa\\\\ss";' in opts["kafka.sasl.jaas.config"].reveal()
    assert opts["kafka.ssl.truststore.password"].reveal() == "store"


def test_tag_census(spark, tables):
    expected = Counter()
    for row in spark.read.parquet(f"{tables}/change_records.parquet").select("data").collect():
        images = B._get(B.envelope(row.data), "dynamodb")
        for image in ("NewImage", "OldImage"):
            for name, tagged in (B._get(images, image) or {}).items():
                expected.update((image, name, tag) for tag in (tagged if isinstance(tagged, dict) else {}))
    census = jobs.attribute_tag_census(spark, tables).collect()
    assert {(r.image, r.attribute, r.tag): r.n for r in census} == expected
    assert all(r.declared == (DECLARED_TAGS.get(r.attribute) == r.tag) for r in census)


def test_plain_items(spark, tables):
    expected = Counter()
    for row in spark.read.parquet(f"{tables}/entry_docs.parquet").collect():
        doc = B.envelope(None if row.body is None else row.body.encode())
        broken = row.body if doc is None else None
        expected[(row.doc_id, B.as_text(B._get(doc, "id")), B.as_text(B._get(doc, "launchId")), B.as_text(B._get(doc, "rank")), broken)] += 1
    got = jobs.plain_item_rows(spark, tables)
    assert _rows(got.select("doc_id", "id", "launchId", F.col("rank").cast("string"), "_corrupt_record")) == expected


def test_flattened_envelopes(spark, tables):
    flat = jobs.flatten_change_envelope(spark, tables)
    picked = ["eventID", "dynamodb_Keys_id_S", "dynamodb_NewImage_status_S", "dynamodb_OldImage_rank_N"]
    expected = Counter()
    for row in spark.read.parquet(f"{tables}/change_records.parquet").collect():
        env = B.envelope(row.data)
        values = [B.as_text(B._get(env, *name.split("_"))) for name in picked]
        expected[(row.shard_id, row.sequence_number, *values)] += 1
    assert _rows(flat.select("shard_id", "sequence_number", *picked)) == expected


def test_published_requests_and_refresh(spark, tables):
    histories = _histories(spark, tables)
    assert _rows(jobs.publish_waf_entries(spark, tables)) == _rows(histories["waf_entries"])
    counts = Counter()
    for name, rows in histories.items():
        counts.update((name, r.year, r.month, r.day) for r in rows.select("year", "month", "day").collect())
    assert {tuple(r)[:4]: r.n_rows for r in jobs.lake_refresh(spark, tables).collect()} == counts


def test_standing_lake_takes_only_new_data(spark, small, odd, scratch):
    """Two drops of data in one lake; a repeated run adds nothing."""
    folder, days = f"{scratch}/lake", ("2026-03-01", "2026-03-31")
    first, second = (_histories(spark, t)["waf_entries"].where("year = '2026' AND month = '03'") for t in (small, odd))
    for tables, expected in ((small, first), (small, first), (odd, first.unionByName(second))):
        got = jobs.query_requests_by_day_range(spark, tables, *days, folder=folder)
        assert _rows(got) == _rows(expected)
    assert _rows(jobs.publish_waf_entries(spark, odd, folder=folder).where("year = '2026' AND month = '03'")) == _rows(expected)


def test_null_marker_is_an_ordinary_value(spark, scratch):
    # Values made up for the test: texts that other systems use for null.
    image = {"status": {"S": "\\N"}, "locale": {"S": ""}, "creationTimestamp": {"N": "1772409600000"}}
    record = json.dumps({"eventID": "\\\\N", "eventName": "null", "dynamodb": {"NewImage": image}})
    records = spark.createDataFrame([(bytearray(record.encode()),)], "data binary")
    records.write.parquet(f"{scratch}/change_records.parquet")
    row = jobs.lossless_csv_round_trip(spark, scratch).first()
    assert row == change_transform(records).first()
    assert (row.status, row.locale, row.metadata_eventId, row.metadata_eventName, row.skuId) == ("\\N", "", "\\\\N", "null", None)
