"""DataFrame-level operators on small hand-built rows (all values are made up for the test)."""

import json

from pyspark.sql import Row

from tidelake.operators.changes import change_metadata, parse_change_envelope, unwrap_attributes
from tidelake.operators.nested import project_columns, promote_structs
from tidelake.operators.partitions import exclude_undated, partition_by_epoch_ms, partition_by_time_text


def _envelope(name, image_name, image):
    dyn = {"ApproximateCreationDateTime": 1704672000000, "Keys": {"id": {"S": "entry-9"}}, image_name: image}
    return json.dumps({"eventID": "ev-9", "eventName": name, "tableName": "entries", "dynamodb": dyn})


def test_envelope_metadata_and_both_images(spark):
    image = {"status": {"S": "PENDING"}, "rank": {"N": "3"}, "postpayRetry": {"BOOL": True}}
    df = spark.createDataFrame([(_envelope("REMOVE", "OldImage", image), "s-1")], "data string, shard string")
    parsed = parse_change_envelope(df, "data", images=("NewImage", "OldImage"))
    assert parsed.columns == ["shard", "_envelope"]
    meta = change_metadata(parsed).first()
    assert (meta.metadata_eventId, meta.metadata_eventName, meta.db_item_key) == ("ev-9", "REMOVE", "entry-9")
    attrs = [("status", "S"), ("rank", "N"), ("postpayRetry", "BOOL")]
    old = unwrap_attributes(parsed, image="OldImage", attributes=attrs).first()
    assert (old.status, old.rank, old.postpayRetry) == ("PENDING", "3", True)
    new = unwrap_attributes(parsed, image="NewImage", attributes=attrs).first()
    assert (new.status, new.rank, new.postpayRetry) == (None, None, None)


def test_day_key_operators(spark):
    df = spark.createDataFrame([("1704153600000", "2024-01-02T01:00:00+08:00"), ("abc", "-")], "ms string, t string")
    by_ms = partition_by_epoch_ms(df, "ms").collect()
    assert [(r.year, r.month, r.day) for r in by_ms] == [(2024, "01", "02"), (None, None, None)]
    by_text = partition_by_time_text(df, "t")
    assert by_text.columns == ["ms", "t", "year", "month", "day"]
    assert exclude_undated(by_text).count() == 1


def test_promote_and_project(spark):
    df = spark.createDataFrame([Row(a=Row(x=1, y=2), b=Row(z=3), keep="k")], "a struct<x: int, y: int>, b struct<z: int>, keep string")
    out = promote_structs(df, ["a", "b"], keep=["keep"])
    assert out.columns == ["x", "y", "z", "keep"]
    assert project_columns(out, ["keep", "x"]).columns == ["keep", "x"]
