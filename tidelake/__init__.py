"""tidelake: turn raw entry-store change streams and firewall request logs into a
flat, day-partitioned, queryable data lake with Spark.

Subpackages:
    functions  column expressions (decoding, field extraction, day keys)
    operators  DataFrame -> DataFrame steps (envelope parsing, unwrapping, flattening)
    sources    stream and file readers (Kinesis, Kafka, text, JSON, lake CSV, table replay)
    streaming  sinks, micro-batch ingest and stateful stream jobs
    plans      the change and request transforms, reports and lake publishing
    jobs       ready-to-run jobs over a folder of input tables
"""

__version__ = "0.1.0"
