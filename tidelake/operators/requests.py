"""Operators on firewall request-log messages (``key(value), key(value), ...`` text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.json import parse_json_object
from tidelake.functions.text import decode_payload, extract_log_field, strip_control_chars
from tidelake.layouts import DEFAULT_USER_HEADER, LOG_FIELDS, device_info_schema, request_body_schema, request_header_schema
from tidelake.operators.nested import col, computed_once

LINE = "_line"


def _keep(df: DataFrame, keep, drop=()) -> list[str]:
    cols = list(df.columns) if keep is None else list(keep)
    return [c for c in cols if c not in drop]


def log_lines(df: DataFrame, col_name: str = "payload", alias: str = LINE, keep=None) -> DataFrame:
    """Payload bytes as text with line feeds and tabs deleted, so multi-line records match.

    The line is computed once per message even though the entry filter reads
    fields extracted from it (see ``computed_once``).
    """
    return computed_once(df, strip_control_chars(decode_payload(col_name)), alias, _keep(df, keep, drop=(col_name,)))


def extract_log_fields(df: DataFrame, col_name: str = LINE, keys=LOG_FIELDS, keep=None) -> DataFrame:
    """One text column per key (see ``extract_log_field``); the line itself is dropped."""
    return df.select(*_keep(df, keep, drop=(col_name,)), *[extract_log_field(col_name, k).alias(k) for k in keys])


def filter_requests(df: DataFrame, path_prefix: str = "/launch/entries", method: str = "POST") -> DataFrame:
    """Keep entry submissions: case-sensitive path prefix and method equality.

    Null or missing fields never pass; the response status is ignored. The
    method is tested first: it sits before the long body in a log line, so
    other methods are rejected without scanning for the path.
    """
    return df.where((F.col("request_method") == F.lit(method)) & F.col("request_path").startswith(path_prefix))


def parse_json_columns(df: DataFrame, schemas: dict) -> DataFrame:
    """Parse each named text column into a struct column ``{new_name: (text_column, schema)}``.

    Each column is parsed on its own and the raw text is kept, so a broken
    body does not hide the rest of the request. Text that is not one
    complete JSON object gives null.
    """
    return df.select("*", *[parse_json_object(col(src), schema).alias(name) for name, (src, schema) in schemas.items()])


def request_json_schemas(user_header: str = DEFAULT_USER_HEADER) -> dict:
    return {
        "_body": ("request_body", request_body_schema()),
        "_device": ("wxbb_info_tbl", device_info_schema()),
        "_header": ("request_header", request_header_schema(user_header)),
    }
