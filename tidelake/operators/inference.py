"""Schema inference over JSON text held in a column.

One aggregate reads every document: each task merges the types of its own
documents and only these partial schemas are shuffled. Conflicting types
widen (whole number with fraction gives double, any other mix gives string,
only null gives string).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.json import is_json_object, parse_json_object

CORRUPT_RECORD = "_corrupt_record"
REPEATED_NAMES_CONF = "spark.sql.variant.allowDuplicateKeys"
#: Quoted names, which stay as they are, and types to replace; an unquoted name is followed by a colon.
NAMES_AND_TYPES = re.compile(r"`(?:[^`]|``)*`|\b(OBJECT|VARIANT|VOID|DECIMAL)\b(?:\(\d+,\s*\d+\))?(?!:)")
COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING", "DECIMAL": "DOUBLE"}


def infer_json_schema(df: DataFrame, col: str) -> T.StructType:
    """Schema that fits every non-empty JSON object in text column ``col``.

    Names that differ only in case are different fields. A whole number
    beyond 64 bits counts as double. If any other non-empty document is
    present (cut off, not an object, not UTF-8), a ``_corrupt_record`` string
    field is added at the end.
    """
    spark = df.sparkSession
    docs = df.select(F.col(col).cast("string").alias("doc")).where(F.trim("doc") != "")
    checked = docs.select("doc", F.explode(F.array(is_json_object("doc"))).alias("valid"))
    before = spark.conf.get(REPEATED_NAMES_CONF)
    spark.conf.set(REPEATED_NAMES_CONF, "true")
    try:
        found, corrupt = checked.agg(
            F.schema_of_variant_agg(F.when(F.col("valid"), F.try_parse_json("doc"))), F.bool_or(~F.col("valid"))
        ).first()
    finally:
        spark.conf.set(REPEATED_NAMES_CONF, before)
    schema = _column_type(found) if found.startswith("OBJECT<") else T.StructType()
    if corrupt:
        schema = schema.add(CORRUPT_RECORD, T.StringType())
    return schema


def json_rows(df: DataFrame, col: str, schema: T.StructType, keep=()) -> DataFrame:
    """The JSON objects in text column ``col`` as rows under ``schema``, after the ``keep`` columns.

    A ``_corrupt_record`` field of the schema holds text that is not one complete object.
    """
    fields = T.StructType([f for f in schema.fields if f.name != CORRUPT_RECORD])
    corrupt = [F.when(~is_json_object(col), F.col(col)).alias(CORRUPT_RECORD)] if CORRUPT_RECORD in schema.names else []
    parsed = df.select(*keep, parse_json_object(col, fields).alias("_object"), *corrupt)
    # All fields at once: one that differs from another only in case has no name of its own to ask for.
    return parsed.select(*keep, "_object.*", *([CORRUPT_RECORD] if corrupt else []))


def _column_type(variant_schema: str) -> T.StructType:
    """The type for ``from_json`` that a variant schema such as ``OBJECT<a: VOID>`` describes."""
    ddl = NAMES_AND_TYPES.sub(lambda m: COLUMN_TYPES[m[1]] if m[1] else m[0], variant_schema)
    return T.DataType.fromDDL(ddl)


def type_name(dtype: T.DataType) -> str:
    """Spark's name of a type: bigint, double, boolean, string, or that of an array."""
    return dtype.simpleString()


def schema_leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, type name) for every leaf of ``schema``; structs are not leaves."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = prefix + f.name
        if isinstance(f.dataType, T.StructType):
            out += schema_leaves(f.dataType, path + ".")
        else:
            out.append((path, type_name(f.dataType)))
    return out


def leaves_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The leaves of a schema as a small DataFrame of (field_path, data_type)."""
    return spark.createDataFrame(schema_leaves(schema), "field_path string, data_type string")
