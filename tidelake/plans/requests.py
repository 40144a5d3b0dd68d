"""The request transform: firewall log messages to waf_entries rows.

Steps: bytes to text without line feeds and tabs, 14 ``key(value)`` fields,
keep entry submissions (POST to a path under ``/launch/entries``), parse the
body, device-info and header JSON, promote their children, flatten
breadth first (one row per invoice item, at least one per request) and add
day keys from the date written in ``time``.

The filter sits before the JSON parsing, so only kept messages pay for it;
the plan has no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.layouts import DEFAULT_USER_HEADER, LOG_FIELDS_KEPT
from tidelake.operators.nested import flatten, promote_structs
from tidelake.operators.partitions import partition_by_time_text
from tidelake.operators.requests import (
    extract_log_fields,
    filter_requests,
    log_lines,
    parse_json_columns,
    request_json_schemas,
)


def request_fields(df: DataFrame, payload: str = "payload", keep=()) -> DataFrame:
    """The 14 extracted log fields of every message, with ``keep`` columns in front."""
    keep = list(keep)
    return extract_log_fields(log_lines(df, payload, keep=keep), keep=keep)


def entry_requests(
    df: DataFrame,
    payload: str = "payload",
    keep=(),
    path_prefix: str = "/launch/entries",
    method: str = "POST",
) -> DataFrame:
    """Extracted fields of entry-submission messages only."""
    return filter_requests(request_fields(df, payload, keep), path_prefix, method)


def parsed_entry_requests(
    df: DataFrame,
    payload: str = "payload",
    keep=(),
    user_header: str = DEFAULT_USER_HEADER,
    path_prefix: str = "/launch/entries",
    method: str = "POST",
) -> DataFrame:
    """Entry-submission messages, one row each, with ``_body``, ``_device`` and ``_header`` parsed."""
    return parse_json_columns(entry_requests(df, payload, keep, path_prefix, method), request_json_schemas(user_header))


def request_transform(
    df: DataFrame,
    payload: str = "payload",
    keep=(),
    user_header: str = DEFAULT_USER_HEADER,
    path_prefix: str = "/launch/entries",
    method: str = "POST",
) -> DataFrame:
    """waf_entries rows (74 data columns, then year, month, day) from log payloads in ``payload``."""
    keep = list(keep)
    parsed = parsed_entry_requests(df, payload, keep, user_header, path_prefix, method)
    promoted = promote_structs(parsed, ["_body", "_device", "_header"], keep=keep + list(LOG_FIELDS_KEPT))
    return partition_by_time_text(flatten(promoted), "time")
