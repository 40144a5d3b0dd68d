"""Strict reading of JSON held in text, and schema inference over it. All documents are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tidelake import jobs
from tidelake.functions.json import is_json_object
from tidelake.operators.inference import infer_json_schema, schema_leaves
from tidelake.plans import reports
from tidelake.plans.changes import change_transform

CHANGE = '{"eventID":"e","eventName":"INSERT","dynamodb":{"NewImage":{"status":{"S":"OPEN"}}}}'
BROKEN = {
    "control character": CHANGE.replace("OPEN", "OP\x01EN"),
    "single quotes": CHANGE.replace('"', "'"),
    "bracket after it": CHANGE + "]x",
    "element after it": CHANGE + ",0]x",
    "brace after it": CHANGE + "}",
    "two objects": CHANGE + "," + CHANGE,
    "cut off": CHANGE[:-1],
    "array": "[" + CHANGE + "]",
    "empty": "",
}
COMPLETE = [
    CHANGE,
    " \n\t" + CHANGE + "\r\n ",
    '{"a":1,"a":2}',
    '{"it\'s":"it\'s \\" \\\\ \\u00e9 ]x"}',
    "{}",
    json.dumps({"long": "\\x" * 2_000_000, "many": ["ab"] * 200_000}),
]


def test_only_complete_objects_count(spark):
    texts = [(t, False) for t in BROKEN.values()] + [(t, True) for t in COMPLETE] + [(None, False)]
    wrong = spark.createDataFrame(texts, "t string, good boolean").where(is_json_object("t") != F.col("good"))
    assert [r.t[:80] for r in wrong.collect()] == []


@pytest.mark.parametrize("kind", BROKEN)
def test_broken_changes_give_nulls_and_are_reported(spark, kind):
    records = spark.createDataFrame([("s", "1", bytearray(BROKEN[kind].encode()))], "shard_id string, sequence_number string, data binary")
    assert set(change_transform(records).first()) == {None}
    assert [tuple(r) for r in reports.undated_rows_quarantine(records).collect()] == [("s", "1", None, "unparseable")]


@pytest.mark.parametrize("body", ['{"launchId":"a\x01b"}', "{'launchId':'a'}", '{"launchId":"a"}]x', '{"launchId":"a'])
def test_broken_request_bodies_are_reported(spark, body):
    def message(text):
        line = f"request_method(POST), request_path(/launch/entries), request_traceid(t), request_body({text}), time(-)"
        return ("topic", 0, 1, bytearray(line.encode()))

    schema = "topic string, kafka_partition int, kafka_offset long, payload binary"
    failures = reports.request_body_parse_failures(spark.createDataFrame([message(body)], schema))
    assert [tuple(r) for r in failures.collect()] == [("topic", 0, 1, "t", len(body))]
    assert reports.request_body_parse_failures(spark.createDataFrame([message('{"launchId":"a"}')], schema)).count() == 0


def test_inferred_types(spark):
    docs = [
        '{"id":1,"ID":"x","whole":1.0,"mixed":1,"null":null,"any":1,"OBJECT":{"VARIANT":2,"a`b":[{"VOID":null}]},"sum":1}',
        '{"mixed":1.5,"any":"s","exp":1e3,"flag":true,"sum":{"x":1}}',
        '{"twice":1,"twice":2}',
        "  ",
        None,
    ]
    expected = {
        ("id", "bigint"), ("ID", "string"), ("whole", "double"), ("mixed", "double"), ("null", "string"),
        ("any", "string"), ("OBJECT.VARIANT", "bigint"), ("OBJECT.a`b", "array<struct<VOID:string>>"),
        ("exp", "double"), ("flag", "boolean"), ("sum", "string"), ("twice", "bigint"),
    }
    frame = spark.createDataFrame([(d,) for d in docs], "body string")
    leaves = schema_leaves(infer_json_schema(frame, "body"))
    assert len(leaves) == len(expected) and set(leaves) == expected
    broken = frame.unionByName(spark.createDataFrame([("{",)], "body string"))
    assert set(schema_leaves(infer_json_schema(broken, "body"))) == expected | {("_corrupt_record", "string")}
    assert schema_leaves(infer_json_schema(frame.where("false"), "body")) == []


def test_plain_items_with_names_that_differ_in_case(spark, scratch):
    docs = [(1, '{"id":1,"ID":"x"}'), (2, '{"id":2'), (3, "{}")]
    spark.createDataFrame(docs, "doc_id long, body string").write.parquet(f"{scratch}/entry_docs.parquet")
    rows = jobs.plain_item_rows(spark, scratch)
    assert set(map(tuple, rows.collect())) in (
        {(1, "x", 1, None), (2, None, None, '{"id":2'), (3, None, None, None)},
        {(1, 1, "x", None), (2, None, None, '{"id":2'), (3, None, None, None)},
    )


def test_change_times_keep_their_written_digits(spark):
    times = ["1773100000001.50", "1.7731E12", "1773100000001", '"1773100000001.50"']
    payloads = [(f'{{"dynamodb":{{"Keys":{{}},"ApproximateCreationDateTime" : {time},"x":1}}}}', time.strip('"')) for time in times]
    records = spark.createDataFrame([("s", time, bytearray(text.encode())) for text, time in payloads], "shard_id string, sequence_number string, data binary")
    assert all(r.db_item_creationDateTime == r.sequence_number for r in reports.change_event_metadata(records).collect())
