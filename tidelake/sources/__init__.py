"""Readers for the lake's inputs: change and log streams, text and JSON files, lake CSV."""

from tidelake.sources.streams import (
    csv_table_scan,
    json_source,
    kafka_options,
    kafka_source,
    kinesis_options,
    kinesis_source,
    table_stream,
    text_source,
)

__all__ = [
    "csv_table_scan",
    "json_source",
    "kafka_options",
    "kafka_source",
    "kinesis_options",
    "kinesis_source",
    "table_stream",
    "text_source",
]
