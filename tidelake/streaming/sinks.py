"""The lake's file sink and the ingest loops built on it.

Raw zones are append-only, day-partitioned gzip CSV with a header line per
file, written by Spark's file sink. The sink keeps a commit log beside the
data (``_spark_metadata``), and a checkpoint keeps the source positions, so
a restarted job continues where the last committed micro-batch ended: no
committed row is lost or written twice. Rows with a null day key go to the
default (undated) partition.

Ingest never shuffles: each task writes one file per day it sees, so a
record that arrives late appends to its own older day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelake.layouts import DAY_KEYS, LAKE_CSV_WRITE_OPTIONS

DEFAULT_INTERVAL = "30 seconds"


def _options(options=None, max_records_per_file=None) -> dict:
    opts = dict(LAKE_CSV_WRITE_OPTIONS)
    opts.update(options or {})
    if max_records_per_file:
        opts["maxRecordsPerFile"] = str(max_records_per_file)
    return opts


def partitioned_csv_sink(
    df: DataFrame,
    path: str,
    checkpoint: str | None = None,
    keys=DAY_KEYS,
    options=None,
    trigger: dict | None = None,
    max_records_per_file: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Append ``df`` as gzip CSV under ``key=value`` folders of ``path``.

    A streaming DataFrame starts a query (``checkpoint`` is required) and
    returns it; a batch DataFrame is appended at once and None is returned.
    """
    opts = _options(options, max_records_per_file)
    if not df.isStreaming:
        df.write.mode("append").partitionBy(*keys).options(**opts).csv(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming sink needs a checkpoint folder")
    writer = (
        df.writeStream.format("csv")
        .outputMode("append")
        .partitionBy(*keys)
        .options(**opts)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def micro_batch_ingest(df: DataFrame, path: str, checkpoint: str, interval: str | None = DEFAULT_INTERVAL, **kwargs):
    """Start a continuous ingest: one micro-batch every ``interval``, or back to back when it is None."""
    trigger = {"processingTime": interval} if interval else None
    return partitioned_csv_sink(df, path, checkpoint, trigger=trigger, **kwargs)


def ingest_available(df: DataFrame, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Ingest everything the source holds now, then stop.

    Run again on the same checkpoint, it resumes from the saved positions
    and lands only what arrived since.
    """
    query = partitioned_csv_sink(df, path, checkpoint, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    return query


def resume_ingest(df: DataFrame, path: str, checkpoint: str, interval: str | None = DEFAULT_INTERVAL, **kwargs):
    """Restart an ingest on its existing checkpoint.

    The source continues from the positions saved with the last committed
    micro-batch and the sink's commit log skips a batch it already
    committed, so no committed row is lost or written twice. Records the
    source itself delivers twice stay twice.
    """
    return micro_batch_ingest(df, path, checkpoint, interval, **kwargs)
