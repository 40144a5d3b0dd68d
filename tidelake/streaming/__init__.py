"""The lake's file sink, micro-batch ingest and stateful stream helpers."""

from tidelake.streaming.sinks import ingest_available, micro_batch_ingest, partitioned_csv_sink, resume_ingest

__all__ = ["ingest_available", "micro_batch_ingest", "partitioned_csv_sink", "resume_ingest"]
