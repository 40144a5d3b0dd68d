
from pyspark.sql import functions as F

from tidelake.functions import (
    date_text_day_keys,
    decode_payload,
    digits_order_key,
    epoch_ms_day_keys,
    extract_log_field,
    strip_control_chars,
)


def test_extract_log_field_semantics(spark):
    rows = [
        ("request_time(0.1), time(2026-03-05)",),
        ("ua(App/1.0 (x; y) z), time(1)",),
        ("x(1\r), y(2)",),
        ("a(b) time(c",),
        (None,),
        ("status(5), upstream_status(6)",),
        ("upstream_status(6), status(5)",),
    ]
    df = spark.createDataFrame(rows, "l string")
    out = df.select(
        extract_log_field("l", "time").alias("time"),
        extract_log_field("l", "ua").alias("ua"),
        extract_log_field("l", "x").alias("x"),
        extract_log_field("l", "status").alias("status"),
    ).collect()
    assert out[0].time == "0.1"
    assert out[1].ua == "App/1.0 (x; y"
    assert out[2].x == ""
    assert out[3].time == ""
    assert out[4].time is None
    assert out[5].status == "5"
    assert out[6].status == "6"


def test_extract_log_field_never_goes_on_to_a_later_key(spark):
    lines = ["x(1\r), x(2)", "x(1 x(2)", "x(1\r x(2)", "x(", "x()"]
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    assert [row.x for row in df.select(extract_log_field("l", "x").alias("x")).collect()] == ["", "1 x(2", "", "", ""]


def test_strip_control_chars_idempotent(spark):
    df = spark.createDataFrame([("a\nb\tc\r d",), (None,)], "s string")
    once = df.select(strip_control_chars("s").alias("s"))
    twice = once.select(strip_control_chars("s").alias("s"))
    assert [r.s for r in once.collect()] == ["abc\r d", None]
    assert once.collect() == twice.collect()


def test_decode_payload_never_fails(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe{"),), (bytearray(b""),), (bytearray("测试".encode()),)], "b binary")
    out = [r.t for r in df.select(decode_payload("b").alias("t")).collect()]
    assert out[1] == "" and out[2] == "测试"


def test_epoch_ms_day_keys(spark):
    values = ["1772676849553", " 1772676849553 ", "1.772676849553e12", "abc", "", "-", "9000000000000000000", None, "NaN", "-86400000"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = df.select(*epoch_ms_day_keys("c")).collect()
    assert tuple(out[0]) == (2026, "03", "05")
    assert tuple(out[1]) == (2026, "03", "05")
    assert tuple(out[2]) == (2026, "03", "05")
    for i in (3, 4, 5, 6, 7, 8):
        assert tuple(out[i]) == (None, None, None)
    assert tuple(out[9]) == (1969, "12", "31")


def test_date_text_day_keys(spark):
    values = {
        "2026-03-05T01:00:00+08:00": (2026, "03", "05"),
        "2026": (2026, "01", "01"),
        "2026-3": (2026, "03", "01"),
        "2026-3-5 10:00": (2026, "03", "05"),
        " 2026-03-05Z ": (None, None, None),
        "  2026-03-05  ": (2026, "03", "05"),
        "0.123": (None, None, None),
        "-": (None, None, None),
        "": (None, None, None),
        "2026-02-30": (None, None, None),
        "12345": (None, None, None),
        "05/03/2026": (None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in values], "t string")
    out = df.select("t", *date_text_day_keys("t")).collect()
    for r in out:
        assert (r.year, r.month, r.day) == values[r.t], r.t


def test_digits_order_key_orders_numerically(spark):
    seqs = ["9", "10", "0011", "49590338271490256608559692538361571095921575989136588898", "49590338271490256608559692538361571095921575989136588899"]
    df = spark.createDataFrame([(s,) for s in seqs], "s string")
    ordered = [r.s for r in df.orderBy(digits_order_key("s")).collect()]
    assert ordered == seqs
