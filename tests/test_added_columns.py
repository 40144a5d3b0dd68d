"""A history table that gains a column while the lake is in use."""

import glob

import pytest
from pyspark.sql import functions as F

from tidelake import jobs
from tidelake.plans import lake
from tidelake.plans.changes import change_transform
from tidelake.workspace import LakePaths

MIDDLE = "timestamp'2026-03-16 00:00:00Z'"


def _sorted(rows):
    return sorted(tuple("" if v is None else str(v).strip() for v in row) for row in rows.collect())


def test_column_added_to_a_lake_in_use(spark, small, scratch):
    records = spark.read.parquet(f"{small}/change_records.parquet")
    tables, paths = f"{scratch}/tables", LakePaths(f"{scratch}/lake")
    spark.read.parquet(f"{small}/table_columns.parquet").write.parquet(f"{tables}/table_columns.parquet")
    early, late = records.where(f"arrival_ts < {MIDDLE}"), records.where(f"arrival_ts >= {MIDDLE}")
    early.write.parquet(f"{tables}/change_records.parquet")
    _, db = jobs.landed_lake(spark, tables, "lake", paths.root, [jobs.CHANGES])
    days = {tuple(row) for row in lake.partitions(spark, db, jobs.CHANGES).collect()}
    late.write.mode("append").parquet(f"{tables}/change_records.parquet")

    found = jobs.add_lake_column(spark, tables, paths.root, "totals")
    assert found.columns[48:] == ["db_item_key", "totals", "year", "month", "day"]
    image = F.get_json_object(F.col("data").cast("string"), "$.dynamodb.NewImage.totals.S")
    before = change_transform(early).withColumn("totals", F.lit(None).cast("string"))
    after = change_transform(late.withColumn("t", image), keep=["t"]).withColumnRenamed("t", "totals")
    expected = before.unionByName(after).where("year IS NOT NULL").select(*found.columns)
    assert after.where("totals IS NOT NULL AND year IS NOT NULL").count() > 0
    assert _sorted(found) == _sorted(expected)
    assert days <= {tuple(row) for row in lake.partitions(spark, db, jobs.CHANGES).collect()}

    # Neither a second call nor the other jobs on this lake change or lose the column.
    files = sorted(glob.glob(f"{paths.root}/*/launch_entries/**/*.gz", recursive=True))
    assert _sorted(jobs.add_lake_column(spark, tables, paths.root, "totals")) == _sorted(expected)
    assert _sorted(jobs.publish_launch_entries(spark, tables, paths.root)) == _sorted(expected)
    assert sorted(glob.glob(f"{paths.root}/*/launch_entries/**/*.gz", recursive=True)) == files


def test_attribute_that_no_layout_declares(spark):
    # An envelope made up for the test.
    data = '{"eventID": "1", "dynamodb": {"NewImage": {"id": {"S": "a"}, "giftWrap": {"BOOL": true}, "note": {"N": "5"}}}}'
    rows = change_transform(spark.createDataFrame([(data,)], "data string"), added=[("giftWrap", "BOOL"), ("note", "S")])
    assert rows.select("id", "giftWrap", "note").collect() == [("a", True, None)]
    assert rows.columns[49:] == ["giftWrap", "note", "year", "month", "day"]


def test_columns_that_cannot_be_added(spark, scratch):
    path = f"{scratch}/added"
    for attribute, tag in (("Status", "S"), ("year", "S"), ("totals", "N"), ("giftWrap", "M")):
        with pytest.raises(ValueError):
            lake.add_column(spark, path, attribute, tag)
    assert lake.added_columns(spark, path) == []
    lake.add_column(spark, path, "giftWrap", "BOOL")
    lake.add_column(spark, path, "totals")
    assert lake.add_column(spark, path, "giftWrap", "BOOL") == [("giftWrap", "BOOL"), ("totals", "S")]
    assert lake.added_columns(spark, path) == [("giftWrap", "BOOL"), ("totals", "S")]
