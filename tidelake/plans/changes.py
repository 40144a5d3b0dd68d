"""The change transform: entry-store change records to launch_entries history rows.

One transform serves the stream job, the batch replay and the text replay:
each record gives exactly one row of 49 data columns plus day keys, in table
order. Repeated deliveries stay repeated (the history is not deduplicated),
and unparseable records become rows of nulls with null day keys.

The plan has no shuffle and no Python: a JSON parse of the envelope, a
second parse of the two embedded documents, field access and arithmetic for
the day keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.functions.dates import epoch_ms_day_keys
from tidelake.layouts import DAY_KEYS, IMAGE_ATTRIBUTES, LAUNCH_ENTRIES_DATA_COLUMNS, METADATA_COLUMNS, PLAIN_ATTRIBUTES
from tidelake.operators.changes import (
    ENVELOPE,
    change_metadata_columns,
    embedded_document_columns,
    embedded_leaf_columns,
    parse_change_envelope,
    unwrap_columns,
)
from tidelake.operators.nested import col

LAUNCH_ENTRIES_COLUMNS = LAUNCH_ENTRIES_DATA_COLUMNS + DAY_KEYS


def change_transform(df: DataFrame, payload: str = "data", keep=(), added=()) -> DataFrame:
    """launch_entries rows from change payloads (bytes or text) in column ``payload``.

    ``keep`` names input columns to carry in front of the table columns,
    such as record keys for reports; the ingest jobs keep none. ``added``
    lists (attribute, tag) pairs that a lake in use has gained as columns;
    they stand after the other data columns and hold the attribute as stored.
    """
    keep = list(keep)
    attributes = tuple(dict([*IMAGE_ATTRIBUTES, *added]).items())
    parsed = parse_change_envelope(df, payload, images=("NewImage",), attributes=attributes, keep=keep)
    lifted = parsed.select(
        *[col(c) for c in keep],
        *unwrap_columns(ENVELOPE, "NewImage", PLAIN_ATTRIBUTES),
        *embedded_document_columns(ENVELOPE, "NewImage"),
        *change_metadata_columns(ENVELOPE),
        *unwrap_columns(ENVELOPE, "NewImage", added),
    )
    return lifted.select(
        *[col(c) for c in keep],
        *[col(n) for n, _ in PLAIN_ATTRIBUTES],
        *embedded_leaf_columns(),
        *[col(n) for n, _ in METADATA_COLUMNS],
        *[col(n) for n, _ in added],
        *epoch_ms_day_keys("creationTimestamp"),
    )


def parsed_changes(df: DataFrame, keep=(), images=("NewImage", "OldImage")) -> DataFrame:
    """Records with their parsed envelope in ``_envelope``, for reports over both images."""
    return parse_change_envelope(df, "data", images=images, keep=list(keep))

