"""Source options and DataFrame-level payload steps (all connection values are made up for the test)."""

from pyspark.sql import types as T

from tidelake.operators.payloads import decode_payload, strip_control_chars
from tidelake.sources.streams import Secret, _replay_glob, json_source, kafka_options, kinesis_options, redacted


def test_kafka_options_hide_secrets():
    opts = kafka_options(
        "broker-1:9093", "waf-log", user="svc", password="hunter2", truststore="/certs/ts.jks",
        truststore_password="changeit", offsets="earliest", group_id="lake",
    )
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.group.id"] == "lake" and "group.id" not in opts
    assert opts["kafka.ssl.endpoint.identification.algorithm"] == "https"
    assert opts["startingOffsets"] == "earliest"
    shown = repr(opts) + str(opts) + repr(redacted(opts))
    assert "hunter2" not in shown and "changeit" not in shown
    assert isinstance(opts["kafka.sasl.jaas.config"], Secret)
    assert "hunter2" in opts["kafka.sasl.jaas.config"].reveal()
    off = kafka_options("b:1", "t", user="u", password="p", check_hostname=False)
    assert off["kafka.ssl.endpoint.identification.algorithm"] == ""
    assert kafka_options("b:1", "t")["startingOffsets"] == "latest"


def test_kinesis_options_pass_through():
    opts = kinesis_options("changes", "xx-test-1", "https://kinesis.example", options={"maxFetchRecordsPerShard": "500"})
    assert opts["streamName"] == "changes" and opts["startingPosition"] == "earliest"
    assert opts["maxFetchRecordsPerShard"] == "500"
    assert kinesis_options("s", "r", "e", options={"startingPosition": "latest"})["startingPosition"] == "latest"


def test_replay_glob():
    assert _replay_glob("/data/tables/change_records.parquet") == "/data/tables/[c]hange_records.parquet"
    assert _replay_glob("/data/landing/*/*.parquet") == "/data/landing/*/*.parquet"


def test_payload_steps(spark):
    df = spark.createDataFrame([(bytearray(b"a\nb\tc"), 1)], "data binary, shard int")
    text = decode_payload(df, "data", "text", keep=["shard"])
    assert text.columns == ["shard", "text"]
    assert strip_control_chars(text, "text").first().text == "abc"


def test_command_line_runner(spark, small, scratch):
    from tidelake.__main__ import job_names, main

    assert "entry_latest_state" in job_names() and "table" not in job_names()
    main(["daily_entry_counts", small, f"{scratch}/out"])
    from tidelake import jobs

    assert spark.read.parquet(f"{scratch}/out").count() == jobs.daily_entry_counts(spark, small).count()


def test_json_files_keep_names_that_differ_in_case(spark, scratch):
    lines = ['{"id":1,"ID":"x","in":{"a":1.5}}', '{"id":2}', '{"id":3,"ID":']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/json")
    found = json_source(spark, f"{scratch}/json")
    assert sorted(found.columns) == ["ID", "_corrupt_record", "id", "in"]
    rows = {tuple(str(value) for _, value in sorted(zip(found.columns, row))) for row in found.collect()}
    assert rows == {("x", "None", "1", "Row(a=1.5)"), ("None", "None", "2", "None"), ("None", lines[2], "None", "None")}
    assert [r[0] for r in json_source(spark, f"{scratch}/json", T.StructType().add("id", "integer")).sort("id").collect()] == [None, 1, 2]
