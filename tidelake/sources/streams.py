"""Stream and file sources.

Each source yields the payload column the transforms expect: ``data``
(bytes) for the change stream, ``value`` (bytes) for the log topic, and
``value`` (text) for text files. Transport columns such as keys, offsets and
arrival times are dropped at the source.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.inference import infer_json_schema, json_rows
from tidelake.layouts import LAKE_CSV_READ_OPTIONS, with_day_keys_last


class Secret(str):
    """A string that never shows its value when printed or logged."""

    def __repr__(self) -> str:
        return "Secret('****')"

    def __str__(self) -> str:
        return "****"

    def reveal(self) -> str:
        return str.__str__(self)


def kinesis_options(stream: str, region: str, endpoint: str, position: str = "earliest", options=None) -> dict:
    """Options of a Kinesis stream read from ``position`` (earliest by default).

    Connector-specific options in ``options`` pass through unchanged and win
    over the defaults.
    """
    opts = {
        "streamName": stream,
        "region": region,
        "endpointUrl": endpoint,
        "startingPosition": position,
        "initialPosition": position,
    }
    opts.update(options or {})
    return opts


#: Keys of change records, which the stateful stream jobs read, with the connector's names for them.
KINESIS_RECORD_KEYS = {
    "shard_id": "shardId",
    "sequence_number": "sequenceNumber",
    "partition_key": "partitionKey",
    "arrival_ts": "approximateArrivalTimestamp",
}


def change_payloads(delivered: DataFrame, keys=None) -> DataFrame:
    """The payload, ``data``, of change-stream rows as a connector delivers them.

    ``keys`` maps names of record keys to keep to the connector's names for
    them, as in ``KINESIS_RECORD_KEYS``; other transport columns are dropped.
    """
    return delivered.select("data", *[F.col(source).alias(name) for name, source in (keys or {}).items()])


def kinesis_source(
    spark: SparkSession,
    stream: str,
    region: str,
    endpoint: str,
    position: str = "earliest",
    options=None,
    fmt="kinesis",
    keys=None,
) -> DataFrame:
    """The change stream as a streaming DataFrame of one binary column, ``data``, and the record ``keys`` asked for.

    Needs a Kinesis connector on the cluster's class path. Jobs that keep
    entry state or drop repeated events need ``keys=KINESIS_RECORD_KEYS``,
    with other names on the right if the connector uses them.
    """
    reader = spark.readStream.format(fmt).options(**kinesis_options(stream, region, endpoint, position, options))
    return change_payloads(reader.load(), keys)


def kafka_options(
    servers: str,
    topic: str,
    user: str | None = None,
    password: str | None = None,
    truststore: str | None = None,
    truststore_password: str | None = None,
    offsets: str = "latest",
    group_id: str | None = None,
    check_hostname: bool = True,
    options=None,
) -> dict:
    """Options of an authenticated, encrypted topic subscription.

    With a user, the connection is SASL_SSL with a PLAIN login; a truststore
    pins the brokers' certificates. Host name checks stay on unless
    ``check_hostname`` is False. The consumer group is passed as
    ``kafka.group.id``, the name the connector hands on to the consumer.
    Returned secrets are ``Secret`` strings, which print as ``****``.
    """
    opts: dict = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": offsets,
    }
    if user is not None:
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{_quoted(user)}" password="{_quoted(_revealed(password or ""))}";'
        )
        opts.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": Secret(jaas),
            }
        )
    if truststore is not None:
        opts["kafka.ssl.truststore.location"] = truststore
        if truststore_password is not None:
            opts["kafka.ssl.truststore.password"] = Secret(_revealed(truststore_password))
    opts["kafka.ssl.endpoint.identification.algorithm"] = "https" if check_hostname else ""
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    opts.update(options or {})
    return opts


def _revealed(value: str) -> str:
    """The text of a plain or secret string."""
    return value.reveal() if isinstance(value, Secret) else value


def _quoted(value: str) -> str:
    """Text for use between double quotes in a login string."""
    return value.replace("\\", "\\\\").replace('"', '\\"')


def redacted(options: dict) -> dict:
    """Options safe to print: secrets replaced by ****."""
    return {k: ("****" if isinstance(v, Secret) else v) for k, v in options.items()}


def kafka_source(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """The request-log topic as a streaming DataFrame of one binary column, ``value``."""
    opts = kafka_options(servers, topic, **kwargs)
    plain = {k: (v.reveal() if isinstance(v, Secret) else v) for k, v in opts.items()}
    return spark.readStream.format("kafka").options(**plain).load().select("value")


def text_source(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    line_sep: str = "\n",
):
    """One payload per line of the text files under ``path``, as column ``value``.

    Lines end at ``line_sep`` only (a line feed by default), so a carriage
    return inside a payload stays in it. The streaming form picks up new
    files as they appear and remembers the files it has processed in the
    query's checkpoint.
    """
    if not streaming:
        return spark.read.option("lineSep", line_sep).text(path)
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def json_source(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Files of one JSON object per line, read with ``schema`` or a nested one inferred from all of them.

    Names that differ only in case are fields of their own. With an inferred
    schema, lines that are not complete objects keep their text in ``_corrupt_record``.
    """
    lines = spark.read.text(paths)
    return json_rows(lines, "value", infer_json_schema(lines, "value") if schema is None else schema)


def file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of all data files below ``folder``, as column ``path``; none if the folder does not exist.

    No file is opened: the binary-file source reads contents only when asked for.
    """
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "path string")
        raise


def csv_table_scan(spark: SparkSession, path: str | list[str], schema: T.StructType, options=None, year_type=None, last=()) -> DataFrame:
    """Read day-partitioned lake CSV under ``path`` by position with ``schema``.

    The day keys are moved to the end of the read schema (see
    ``with_day_keys_last``), followed by any further partition keys in
    ``last``. Reading a streaming sink's root honours its commit log, so files
    of an uncommitted batch are never read; committed files that have expired
    since are skipped. Values may span lines.
    """
    opts = {**LAKE_CSV_READ_OPTIONS, "ignoreMissingFiles": "true", **(options or {})}
    layout = T.StructType([*with_day_keys_last(schema, year_type).fields, *last])
    return spark.read.schema(layout).options(**opts).csv(path)


def _replay_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream over a single file needs a glob: Spark then treats the
    file's folder as the base path instead of the file itself.
    """
    path = path.rstrip("/")
    head, tail = posixpath.split(path)
    if not tail or any(ch in tail for ch in "*?[{"):
        return path
    return posixpath.join(head, "[" + tail[0] + "]" + tail[1:])


def table_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay a stored table (a file or a folder of files) as a stream.

    Files already processed are remembered in the consuming query's
    checkpoint; files added later arrive in later micro-batches.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_replay_glob(path))
