"""Reports over the raw change records and request-log messages.

Every report is a declarative DataFrame plan over whole tables. Aggregations
are written so that Spark can combine partially on the map side before any
shuffle (a hot launch or a bot client then costs one partial row per task,
not one task holding a third of the data), and distinct counts are computed
as a grouping on (group, id) followed by a plain count, which also combines
map-side. Joins are against aggregated sides; Spark's adaptive execution
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.dates import date_text_day_keys, epoch_ms_date, epoch_ms_day_keys
from tidelake.functions.json import is_json_object, numbers_as_written, parse_json_object
from tidelake.functions.numbers import digits_order_key, epoch_ms_long
from tidelake.functions.text import decode_payload, strip_control_chars
from tidelake.layouts import DECLARED_TAGS, DEFAULT_USER_HEADER, LOG_FIELDS, PLAIN_ATTRIBUTES, image_schema
from tidelake.operators.changes import ENVELOPE, change_metadata_columns, embedded_document_columns, embedded_leaf_columns, unwrap_columns
from tidelake.operators.components import components
from tidelake.operators.nested import computed_once, flatten, promote_structs
from tidelake.operators.partitions import exclude_undated
from tidelake.plans.changes import change_transform, parsed_changes
from tidelake.plans.requests import entry_requests, parsed_entry_requests, request_fields

RECORD_KEYS = ("shard_id", "sequence_number")
MESSAGE_KEYS = ("topic", "kafka_partition", "kafka_offset")


def _env(path: str) -> Column:
    c = F.col(ENVELOPE)
    for part in path.split("."):
        c = c.getField(part)
    return c


def change_events(
    records: DataFrame, keep=("arrival_ts", "shard_id", "sequence_number"), images=("NewImage", "OldImage")
) -> DataFrame:
    """One row per change record with the fields most reports read from its envelope.

    Only the row images in ``images`` are parsed; a report that reads one
    image (or none) does not pay for building the other.
    """
    parsed = parsed_changes(records, keep=keep, images=images)
    dynamodb = F.col(ENVELOPE).getField("dynamodb")

    def image(name):
        if name in images:
            return dynamodb.getField(name)
        return F.lit(None).cast(image_schema())

    return parsed.select(
        *keep,
        _env("eventID").alias("eventID"),
        _env("eventName").alias("eventName"),
        _env("userIdentity").alias("userIdentity"),
        _env("dynamodb.Keys.id.S").alias("db_item_key"),
        _env("dynamodb.ApproximateCreationDateTime").alias("change_time"),
        image("NewImage").alias("new_image"),
        image("OldImage").alias("old_image"),
    )


def _new(name: str, tag: str = "S") -> Column:
    return F.col("new_image").getField(name).getField(tag)


def _old(name: str, tag: str = "S") -> Column:
    return F.col("old_image").getField(name).getField(tag)


# ---------------------------------------------------------------- change history


def daily_entry_counts(records: DataFrame) -> DataFrame:
    """Rows of the history per creation day, launch and status; undated rows never count."""
    rows = exclude_undated(change_transform(records))
    return rows.groupBy("year", "month", "day", "launchId", "status").agg(F.count(F.lit(1)).alias("n"))


ENTRY_EVENT_KEYS = ("db_item_key", "eventID")


def greatest_entry_events(records: DataFrame) -> DataFrame:
    """One row per entry and event id: its greatest delivery, as ``best``.

    Deliveries compare by change time, then arrival, then sequence number.
    Only records with an entry key, a known event name and a numeric change
    time count. An entry's records without an event id form one group.
    """
    ev = change_events(records, images=("NewImage",)).select(
        "db_item_key",
        "eventID",
        "eventName",
        epoch_ms_long("change_time").alias("change_ms"),
        "arrival_ts",
        digits_order_key("sequence_number").alias("seq_key"),
        _new("launchId").alias("launchId"),
        _new("skuId").alias("skuId"),
        _new("status").alias("status"),
        _new("paymentStatus").alias("paymentStatus"),
        _new("rank", "N").alias("rank"),
    )
    ev = ev.where(
        F.col("db_item_key").isNotNull()
        & F.col("eventName").isin("INSERT", "MODIFY", "REMOVE")
        & F.col("change_ms").isNotNull()
    )
    order = F.struct("change_ms", "arrival_ts", "seq_key", "eventName", "launchId", "skuId", "status", "paymentStatus", "rank")
    return ev.groupBy(*ENTRY_EVENT_KEYS).agg(F.max(order).alias("best"))


def current_entries(events: DataFrame) -> DataFrame:
    """Current row per entry from its events (see ``greatest_entry_events``): absent when the latest is a REMOVE."""
    per_key = events.groupBy("db_item_key").agg(F.max("best").alias("best"), F.count("eventID").alias("n_events"))
    return per_key.where(F.col("best.eventName") != "REMOVE").select(
        "db_item_key",
        F.col("best.launchId").alias("launchId"),
        F.col("best.skuId").alias("skuId"),
        F.col("best.status").alias("status"),
        F.col("best.paymentStatus").alias("paymentStatus"),
        F.col("best.rank").alias("rank"),
        F.col("best.eventName").alias("last_event"),
        F.col("best.change_ms").alias("last_change_ms"),
        "n_events",
    )


def entry_latest_state(records: DataFrame) -> DataFrame:
    """Current row per entry: the latest INSERT or MODIFY by change time, absent when the latest is a REMOVE."""
    return current_entries(greatest_entry_events(records))


def entry_events(records: DataFrame, keep=()) -> DataFrame:
    """Every entry's events with their ``version`` (1, 2, ... in time order) and the columns ``keep`` of the records.

    The records that count are those of ``greatest_entry_events``. They follow
    each other by change time, arrival, sequence number and shard. Of repeated
    deliveries of an event only the last counts; records without an event id
    are events of their own. Both windows share one shuffle by entry.
    """
    ev = change_events(records, keep=("arrival_ts", "shard_id", "sequence_number", *keep), images=("NewImage",)).select(
        "*", epoch_ms_long("change_time").alias("change_ms"), digits_order_key("sequence_number").alias("seq_key")
    )
    ev = ev.where(
        F.col("db_item_key").isNotNull()
        & F.col("eventName").isin("INSERT", "MODIFY", "REMOVE")
        & F.col("change_ms").isNotNull()
    )
    order = ["change_ms", "arrival_ts", "seq_key", "shard_id"]
    ev = ev.select(
        *ENTRY_EVENT_KEYS, "eventName", *order, *keep,
        *[_new(name).alias(name) for name in ("launchId", "skuId", "status", "paymentStatus")],
        _new("rank", "N").alias("rank"),
    ).repartition("db_item_key")
    deliveries = Window.partitionBy(*ENTRY_EVENT_KEYS).orderBy(*[F.col(c).desc() for c in order])
    last = ev.withColumn("_nth", F.row_number().over(deliveries)).where("eventID IS NULL OR _nth = 1").drop("_nth")
    return last.withColumn("version", F.row_number().over(Window.partitionBy("db_item_key").orderBy(*order)).cast("bigint"))


def entry_state_history(records: DataFrame) -> DataFrame:
    """One row per entry state with the time it was valid, to look up entries as of any past moment.

    A state ends when the entry's next event begins; the current one has no
    end. A removal ends the state before it and has no row of its own.
    """
    by_version = Window.partitionBy("db_item_key").orderBy("version")
    states = entry_events(records).withColumn("valid_to_ms", F.lead("change_ms").over(by_version))
    return states.where("eventName <> 'REMOVE'").select(
        "db_item_key", "version", "eventID", "launchId", "skuId", "status", "paymentStatus", "rank",
        F.col("change_ms").alias("valid_from_ms"), "valid_to_ms",
    )


def _image_digest(text: str, name: str) -> Column:
    """SHA-256 of a row image of the envelope in column ``text``, whatever the order of its names and the white space between them; null without an image.

    A variant keeps names sorted. It refuses objects that repeat a name;
    those compare by their text.
    """
    path = f"$.dynamodb.{name}"
    image = F.to_json(F.variant_get(F.try_parse_json(F.col(text)), path, "variant"))
    image = F.when(F.try_parse_json(F.col(text)).isNull(), F.get_json_object(text, path)).otherwise(image)
    return F.sha2(F.nullif(image, F.lit("null")), 256)


def change_history_gaps(records: DataFrame) -> DataFrame:
    """Events whose old image is not the state that the entry's previous event left: changes in between are missing.

    ``finding`` is starts_late for an entry's first event and mismatch for any
    other. Images are compared by digest, so they do not travel; numbers are
    equal only if they are written alike.
    """
    texts = computed_once(records, numbers_as_written(decode_payload("data")), "_text", records.columns)
    digests = texts.select(*records.columns, _image_digest("_text", "OldImage").alias("before"), _image_digest("_text", "NewImage").alias("after"))
    by_version = Window.partitionBy("db_item_key").orderBy("version")
    left = F.when(F.col("eventName") != "REMOVE", F.col("after"))
    events = entry_events(digests, keep=("before", "after")).withColumn("left", left).select(
        "*", F.lag("left").over(by_version).alias("expected"), F.lag("eventID").over(by_version).alias("previous_eventID")
    )
    return events.where(~F.col("before").eqNullSafe(F.col("expected"))).select(
        "db_item_key", "version", "eventID", "previous_eventID", "change_ms",
        F.when(F.col("version") == 1, "starts_late").otherwise("mismatch").alias("finding"),
    )


def deleted_entries(records: DataFrame) -> DataFrame:
    """Keys of entries whose latest event is a removal, with the time of their last change of any kind."""
    ev = change_events(records, images=()).select(
        "db_item_key", "eventName", "arrival_ts",
        epoch_ms_long("change_time").alias("change_ms"), digits_order_key("sequence_number").alias("seq_key"),
    )
    counts = F.col("eventName").isin("INSERT", "MODIFY", "REMOVE") & F.col("change_ms").isNotNull()
    latest = F.max(F.when(counts, F.struct("change_ms", "arrival_ts", "seq_key", "eventName")))
    per_key = ev.where("db_item_key IS NOT NULL").groupBy("db_item_key").agg(latest.alias("latest"), F.max("change_ms").alias("through_ms"))
    return per_key.where("latest.eventName = 'REMOVE'").select("db_item_key", "through_ms")


def dedupe_change_events(records: DataFrame) -> DataFrame:
    """One row per event id: the first delivery (arrival, shard, sequence number) and the number of copies."""
    ev = change_events(records, images=()).where(F.col("eventID").isNotNull())
    first = F.struct(
        F.col("arrival_ts"),
        F.col("shard_id"),
        digits_order_key("sequence_number").alias("seq_key"),
        F.col("sequence_number"),
        F.col("eventName"),
        F.col("db_item_key"),
    )
    agg = ev.groupBy("eventID").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "eventID",
        F.col("first.eventName").alias("eventName"),
        F.col("first.db_item_key").alias("db_item_key"),
        F.col("first.shard_id").alias("first_shard_id"),
        F.col("first.sequence_number").alias("first_sequence_number"),
        F.col("first.arrival_ts").alias("first_arrival_ts"),
        "copies",
    )


def entry_status_transitions(records: DataFrame) -> DataFrame:
    """Number of update events per (old status, new status), each event once."""
    ev = change_events(records, keep=()).where((F.col("eventName") == "MODIFY") & F.col("eventID").isNotNull())
    per_event = ev.groupBy("eventID").agg(F.max(F.struct(_old("status").alias("o"), _new("status").alias("n"))).alias("s"))
    return per_event.groupBy(F.col("s.o").alias("old_status"), F.col("s.n").alias("new_status")).agg(
        F.count(F.lit(1)).alias("n")
    )


def launch_entry_summary(records: DataFrame, launches: DataFrame) -> DataFrame:
    """Per launch: distinct entries seen in either image, and distinct entries that won, with the product name."""
    ev = change_events(records, keep=()).where(F.col("db_item_key").isNotNull())
    pairs = ev.select(
        "db_item_key",
        F.explode(
            F.array(
                F.struct(_new("launchId").alias("launch_id"), (_new("status") == "WINNER").alias("won")),
                F.struct(_old("launchId").alias("launch_id"), F.lit(False).alias("won")),
            )
        ).alias("p"),
    ).select("db_item_key", "p.launch_id", F.coalesce("p.won", F.lit(False)).alias("won"))
    per_entry = pairs.where(F.col("launch_id").isNotNull()).groupBy("launch_id", "db_item_key").agg(F.max("won").alias("won"))
    per_launch = per_entry.groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count(F.when(F.col("won"), 1)).alias("n_winners")
    )
    return (
        launches.select("launch_id", "product_name")
        .join(per_launch, "launch_id", "left")
        .select(
            "launch_id",
            "product_name",
            F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
            F.coalesce("n_winners", F.lit(0)).cast("bigint").alias("n_winners"),
        )
    )


def daily_change_counts(records: DataFrame) -> DataFrame:
    """Records and distinct events per UTC change day and event type."""
    ev = change_events(records, keep=(), images=()).select(
        epoch_ms_date("change_time").alias("change_date"), "eventName", "eventID"
    )
    per_event = ev.where(F.col("change_date").isNotNull()).groupBy("change_date", "eventName", "eventID").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_event.groupBy("change_date", "eventName").agg(
        F.sum("c").cast("bigint").alias("n_records"), F.count("eventID").alias("n_events")
    )


def decode_change_payload(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_KEYS, decode_payload("data").alias("text"))


def change_event_metadata(records: DataFrame) -> DataFrame:
    parsed = parsed_changes(records, keep=RECORD_KEYS, images=())
    return parsed.select(*RECORD_KEYS, *change_metadata_columns(ENVELOPE))


def unwrap_image(records: DataFrame, image: str = "NewImage") -> DataFrame:
    """The 33 plain attributes of one row image, unwrapped from their type tags."""
    parsed = parsed_changes(records, keep=RECORD_KEYS, images=(image,))
    return parsed.select(*RECORD_KEYS, *unwrap_columns(ENVELOPE, image, PLAIN_ATTRIBUTES))


def parse_embedded_shipping(records: DataFrame) -> DataFrame:
    parsed = parsed_changes(records, keep=RECORD_KEYS, images=("NewImage",))
    docs = parsed.select(*RECORD_KEYS, *embedded_document_columns(ENVELOPE, "NewImage"))
    return docs.select(*RECORD_KEYS, *embedded_leaf_columns()[1:], embedded_leaf_columns()[0])


def epoch_ms_day_keys_report(records: DataFrame) -> DataFrame:
    parsed = parsed_changes(records, keep=RECORD_KEYS, images=("NewImage",))
    ts = parsed.select(*RECORD_KEYS, _env("dynamodb.NewImage.creationTimestamp.N").alias("creationTimestamp"))
    return ts.select("*", *epoch_ms_day_keys("creationTimestamp"))


def removed_entries(records: DataFrame) -> DataFrame:
    """Deleted entries with their last state from the old image, one row per event."""
    ev = change_events(records, keep=(), images=("OldImage",)).where((F.col("eventName") == "REMOVE") & F.col("eventID").isNotNull())
    row = F.struct(
        F.col("db_item_key"),
        epoch_ms_long("change_time").alias("removed_ms"),
        _old("launchId").alias("launchId"),
        _old("status").alias("status"),
        _old("paymentStatus").alias("paymentStatus"),
        _old("upmId").alias("upmId"),
        F.col("userIdentity").isNotNull().alias("by_service"),
    )
    return ev.groupBy("eventID").agg(F.max(row).alias("r")).select("eventID", "r.*")


def late_change_report(records: DataFrame) -> DataFrame:
    """Per partition day: rows, and rows changed on a later UTC day than the item was created."""
    rows = exclude_undated(change_transform(records))
    partition_date = F.make_date("year", F.col("month").cast("int"), F.col("day").cast("int"))
    late = F.coalesce(epoch_ms_date("db_item_creationDateTime") > partition_date, F.lit(False))
    return rows.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")
    )


def undated_rows_quarantine(records: DataFrame) -> DataFrame:
    """Records that land in the undated partition, with the first reason that applies."""
    text = decode_payload("data")
    envelope = "eventName string, dynamodb struct<NewImage: struct<creationTimestamp: struct<N: string>>>"
    parsed = computed_once(records, parse_json_object(text, envelope), "e", RECORD_KEYS)
    created = F.col("e.dynamodb.NewImage.creationTimestamp.N")
    reason = (
        F.when(F.col("e").isNull(), "unparseable")
        .when(F.col("e.dynamodb.NewImage").isNull(), "no_new_image")
        .otherwise("bad_creation_time")
    )
    return parsed.where(epoch_ms_date(created).isNull()).select(
        *RECORD_KEYS, F.col("e.eventName").alias("eventName"), reason.alias("reason")
    )


def change_arrival_lag_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC change day: record count and approximate 50th, 95th and 99th percentile arrival lag in seconds."""
    ev = change_events(records, keep=("arrival_ts",), images=())
    change_ms = F.col("change_time").try_cast("double")
    lag = (F.unix_micros("arrival_ts") / F.lit(1e6)) - change_ms / F.lit(1000.0)
    finite = change_ms.isNotNull() & ~F.isnan(change_ms) & (F.abs(change_ms) < F.lit(float("inf")))
    timed = ev.where(finite).select(
        epoch_ms_date("change_time").alias("change_date"), lag.alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("change_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "change_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def multi_entry_members(records: DataFrame) -> DataFrame:
    """Members holding two or more distinct entries in one launch."""
    ev = change_events(records, keep=(), images=("NewImage",))
    pairs = (
        ev.select(_new("launchId").alias("launchId"), _new("upmId").alias("upmId"), "db_item_key")
        .where(F.col("launchId").isNotNull() & F.col("upmId").isNotNull() & F.col("db_item_key").isNotNull())
        .distinct()
    )
    return pairs.groupBy("launchId", "upmId").agg(F.count(F.lit(1)).alias("n_entries")).where(F.col("n_entries") >= 2)


def attribute_tag_census(records: DataFrame) -> DataFrame:
    """Occurrences of each type tag per image and attribute, flagging pairs the declared schema does not read."""
    images = parse_json_object(
        decode_payload("data"), "dynamodb struct<NewImage: map<string, string>, OldImage: map<string, string>>"
    )
    per_image = records.select(images.alias("e")).select(
        F.explode(
            F.array(
                F.struct(F.lit("NewImage").alias("image"), F.col("e.dynamodb.NewImage").alias("attrs")),
                F.struct(F.lit("OldImage").alias("image"), F.col("e.dynamodb.OldImage").alias("attrs")),
            )
        ).alias("i")
    )
    attrs = per_image.select("i.image", F.explode("i.attrs").alias("attribute", "value"))
    tags = attrs.select(
        "image", "attribute", F.explode(F.map_keys(F.from_json("value", "map<string, string>"))).alias("tag")
    )
    counts = tags.groupBy("image", "attribute", "tag").agg(F.count(F.lit(1)).alias("n"))
    declared = F.create_map(*[x for name, tag in DECLARED_TAGS.items() for x in (F.lit(name), F.lit(tag))])
    return counts.select("*", F.coalesce(declared[F.col("attribute")] == F.col("tag"), F.lit(False)).alias("declared"))


def flatten_change_envelope(records: DataFrame) -> DataFrame:
    """Every leaf of the parsed envelope, both images included, one column each, breadth first."""
    parsed = parsed_changes(records, keep=RECORD_KEYS, images=("NewImage", "OldImage"))
    return flatten(promote_structs(parsed, [ENVELOPE], keep=RECORD_KEYS).select(*RECORD_KEYS, *_envelope_fields(parsed)))


def _envelope_fields(parsed: DataFrame) -> list[str]:
    return [f"`{n}`" for n in parsed.schema[ENVELOPE].dataType.fieldNames()]


# ---------------------------------------------------------------- request log


def strip_request_control_chars(logs: DataFrame) -> DataFrame:
    return logs.select(*MESSAGE_KEYS, strip_control_chars(decode_payload("payload")).alias("line"))


def extract_request_fields(logs: DataFrame) -> DataFrame:
    return request_fields(logs, keep=MESSAGE_KEYS).select(*MESSAGE_KEYS, *LOG_FIELDS)


def request_time_day_keys(logs: DataFrame) -> DataFrame:
    fields = request_fields(logs, keep=MESSAGE_KEYS).select(*MESSAGE_KEYS, "time")
    return fields.select("*", *date_text_day_keys("time"))


def filter_entry_requests(logs: DataFrame) -> DataFrame:
    return entry_requests(logs, keep=MESSAGE_KEYS).select(*MESSAGE_KEYS, "request_method", "request_path")


def daily_entry_requests(logs: DataFrame) -> DataFrame:
    """Entry-submission messages per written request day and body launch id."""
    req = parsed_entry_requests(logs).select(*date_text_day_keys("time"), F.col("_body.launchId").alias("launchId"))
    return req.groupBy("year", "month", "day", "launchId").agg(F.count(F.lit(1)).alias("n_requests"))


def requests_per_client_day(logs: DataFrame) -> DataFrame:
    req = entry_requests(logs).select(*date_text_day_keys("time"), "real_client_ip")
    return req.groupBy("year", "month", "day", "real_client_ip").agg(F.count(F.lit(1)).alias("n"))


def top_client_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k client IPs with the most entry submissions (count descending, then IP ascending).

    The top k is taken per partition and merged, so only k rows per task
    reach the final step.
    """
    counts = entry_requests(logs).groupBy("real_client_ip").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("real_client_ip").asc()).limit(k)
    ranked = Window.orderBy(F.col("n").desc(), F.col("real_client_ip").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "real_client_ip", "n")


def distinct_clients_per_launch_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty client IPs per body launch id."""
    req = parsed_entry_requests(logs).select(F.col("_body.launchId").alias("launchId"), "real_client_ip")
    ip = F.when(F.col("real_client_ip") != "", F.col("real_client_ip"))
    return req.groupBy("launchId").agg(F.approx_count_distinct(ip, rsd).cast("double").alias("n_clients_approx"))


def dedupe_request_messages(logs: DataFrame) -> DataFrame:
    """One row per distinct payload: its first copy (broker time, partition, offset) and the number of copies."""
    first = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic")
    # Messages travel as their SHA-256, not whole.
    agg = logs.where(F.col("payload").isNotNull()).groupBy(F.unhex(F.sha2("payload", 256)).alias("digest")).agg(
        F.min(first).alias("f"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("f.topic", "f.kafka_partition", "f.kafka_offset", "copies")


def request_body_parse_failures(logs: DataFrame) -> DataFrame:
    """Kept entry requests whose extracted body is not a complete JSON object."""
    req = entry_requests(logs, keep=MESSAGE_KEYS)
    return req.where(~is_json_object("request_body")).select(
        *MESSAGE_KEYS, "request_traceid", F.length("request_body").alias("body_chars")
    )


def explode_invoice_items(logs: DataFrame) -> DataFrame:
    """One row per invoice item of each kept request; a request without items keeps one row of nulls."""
    req = parsed_entry_requests(logs, keep=MESSAGE_KEYS)
    items = req.select(*MESSAGE_KEYS, F.posexplode_outer("_body.invoiceInfo").alias("item_pos", "item"))
    return items.select(
        *MESSAGE_KEYS,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.type").alias("invoiceInfo_type"),
        F.col("item.detail").alias("invoiceInfo_detail"),
        F.col("item.taxId").alias("invoiceInfo_taxId"),
    )


# ---------------------------------------------------------------- across both sources


def requests_vs_entries_by_launch(logs: DataFrame, records: DataFrame, launches: DataFrame) -> DataFrame:
    """Per launch: entry-submission requests in the log against new entries in the change history."""
    requests = (
        parsed_entry_requests(logs)
        .select(F.col("_body.launchId").alias("launch_id"))
        .where(F.col("launch_id").isNotNull())
        .groupBy("launch_id")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    inserts = (
        change_events(records, keep=(), images=("NewImage",))
        .where((F.col("eventName") == "INSERT") & F.col("db_item_key").isNotNull())
        .select(_new("launchId").alias("launch_id"), "db_item_key")
        .where(F.col("launch_id").isNotNull())
        .distinct()
        .groupBy("launch_id")
        .agg(F.count(F.lit(1)).alias("n_new_entries"))
    )
    return (
        launches.select("launch_id")
        .join(requests, "launch_id", "left")
        .join(inserts, "launch_id", "left")
        .select(
            "launch_id",
            F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
            F.coalesce("n_new_entries", F.lit(0)).cast("bigint").alias("n_new_entries"),
        )
    )


def request_entry_outcomes(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Per client IP: requests, distinct checkouts, checkouts that became entries and checkouts that won.

    Messages are first reduced to (IP, checkout) pairs with a count, so the
    join to the change history sees each pair once however many times a
    client repeated it.
    """
    pairs = (
        parsed_entry_requests(logs)
        .select("real_client_ip", F.col("_body.checkoutId").alias("checkoutId"))
        .groupBy("real_client_ip", "checkoutId")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    checkouts = (
        change_events(records, keep=(), images=("NewImage",))
        .select(_new("checkoutId").alias("checkoutId"), (_new("status") == "WINNER").alias("won"))
        .where(F.col("checkoutId").isNotNull())
        .groupBy("checkoutId")
        .agg(F.max(F.coalesce("won", F.lit(False))).alias("won"))
    )
    # Pairs without a checkout id match nothing. They are keyed by their IP,
    # since null keys would all land in one task.
    keyed = pairs.select(
        "*", F.coalesce("checkoutId", "real_client_ip").alias("key"), F.col("checkoutId").isNotNull().alias("known")
    )
    known_checkouts = checkouts.select(F.col("checkoutId").alias("key"), F.lit(True).alias("known"), "won")
    joined = keyed.join(known_checkouts, ["key", "known"], "left")
    return joined.groupBy("real_client_ip").agg(
        F.sum("c").cast("bigint").alias("n_requests"),
        F.count("checkoutId").alias("n_checkouts"),
        F.count(F.when(F.col("checkoutId").isNotNull() & F.col("won").isNotNull(), 1)).alias("n_entries"),
        F.count(F.when(F.col("checkoutId").isNotNull() & F.col("won"), 1)).alias("n_winners"),
    )


def reconcile_submissions(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Checkouts that only one side knows: accepted submissions without an entry, entries without a logged request.

    Both sides are reduced to one row per checkout before they meet.
    """
    accepted = F.col("status").rlike(r"^2[0-9]{2}\z")
    requests = (
        parsed_entry_requests(logs, keep=("kafka_ts",))
        .select(F.col("_body.checkoutId").alias("checkoutId"), F.when(accepted, F.col("kafka_ts")).alias("at"), accepted.alias("accepted"))
        .where(F.col("checkoutId").isNotNull())
        .groupBy("checkoutId")
        .agg(F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"), F.min("at").alias("first_accepted"))
    )
    entries = (
        change_events(records)
        .select("arrival_ts", F.explode(F.array_distinct(F.array(_new("checkoutId"), _old("checkoutId")))).alias("checkoutId"))
        .where(F.col("checkoutId").isNotNull())
        .groupBy("checkoutId")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.min("arrival_ts").alias("first_change"))
    )
    unentered = F.col("n_changes").isNull() & (F.col("n_accepted") > 0)
    return requests.join(entries, "checkoutId", "full").where(unentered | F.col("n_accepted").isNull()).select(
        "checkoutId",
        F.when(unentered, "no_entry").otherwise("no_request").alias("finding"),
        F.when(unentered, F.col("n_accepted")).otherwise(F.col("n_changes")).alias("n_records"),
        F.when(unentered, F.col("first_accepted")).otherwise(F.col("first_change")).alias("first_seen"),
    )


# ---------------------------------------------------------------- launch operations


LAUNCH_LOAD_KEYS = ("minute_start", "launchId")


def launch_load(logs: DataFrame) -> DataFrame:
    """Entry submissions, throttled (429) and failed (5xx) ones per UTC minute of arrival and launch."""
    minute = F.timestamp_micros(F.expr("unix_micros(kafka_ts) - pmod(unix_micros(kafka_ts), 60000000)"))
    req = parsed_entry_requests(logs, keep=("kafka_ts",)).select(
        minute.alias("minute_start"), F.col("_body.launchId").alias("launchId"), "status"
    )
    return req.groupBy(*LAUNCH_LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "429", 1)).alias("n_throttled"),
        F.count(F.when(F.col("status").rlike(r"^5[0-9]{2}\z"), 1)).alias("n_failed"),
    )


def launch_account_rings(logs: DataFrame, user_header: str = DEFAULT_USER_HEADER) -> DataFrame:
    """Member accounts that enter a launch through shared client addresses, directly or by way of other accounts.

    One row per launch and member of a ring of two or more; ``ring_id`` is its
    smallest member. Each address links all its members to their smallest one,
    so an address shared by many adds no more links than it has members.
    """
    req = parsed_entry_requests(logs, user_header=user_header).select(
        F.col("_body.launchId").alias("launchId"), F.col("_header").getField(user_header).alias("upmId"), F.col("real_client_ip").alias("address")
    )
    complete = (F.col("launchId") != "") & (F.col("upmId") != "") & (F.col("address") != "")
    used = req.where(complete).groupBy("launchId", "upmId", "address").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = used.groupBy("launchId", "address").agg(F.min("upmId").alias("first"))
    links = used.join(first, ["launchId", "address"]).select(
        F.struct("launchId", "upmId").alias("a"), F.struct("launchId", F.col("first").alias("upmId")).alias("b")
    )
    rings = components(links).select("node.launchId", "node.upmId", F.col("root.upmId").alias("ring_id"))
    placed = used.join(rings, ["launchId", "upmId"])
    members = placed.groupBy("launchId", "ring_id", "upmId").agg(F.sum("n").alias("n_requests"))
    sizes = members.groupBy("launchId", "ring_id").agg(F.count(F.lit(1)).alias("n_members"))
    addresses = placed.select("launchId", "ring_id", "address").distinct().groupBy("launchId", "ring_id").agg(F.count(F.lit(1)).alias("n_addresses"))
    found = members.join(sizes, ["launchId", "ring_id"]).join(addresses, ["launchId", "ring_id"])
    return found.select("launchId", "upmId", "ring_id", "n_members", "n_addresses", "n_requests")


def launch_entry_funnel(records: DataFrame, launches: DataFrame) -> DataFrame:
    """Per launch: entries that currently exist, how many of them won, paid, or failed payment.

    Built on the current state of every entry (latest event per key, deleted
    entries absent), so an entry counts once however many changes it had.
    """
    state = entry_latest_state(records).select(
        F.col("launchId").alias("launch_id"), "status", "paymentStatus"
    )
    per_launch = state.where(F.col("launch_id").isNotNull()).groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("status") == "WINNER", 1)).alias("n_winners"),
        F.count(F.when(F.col("paymentStatus") == "PAID", 1)).alias("n_paid"),
        F.count(F.when(F.col("paymentStatus") == "PAYMENT_FAILED", 1)).alias("n_payment_failed"),
    )
    counts = ["n_entries", "n_winners", "n_paid", "n_payment_failed"]
    return launches.select("launch_id", "product_name", "entry_method").join(per_launch, "launch_id", "left").select(
        "launch_id", "product_name", "entry_method", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def entry_request_status_by_day(logs: DataFrame) -> DataFrame:
    """Entry submissions per written request day and response status, with distinct non-empty client IPs.

    A day with many 429, 403 or 5xx answers shows throttled or failing submissions.
    """
    req = entry_requests(logs).select(*date_text_day_keys("time"), "status", "real_client_ip")
    per_client = req.groupBy("year", "month", "day", "status", "real_client_ip").agg(F.count(F.lit(1)).alias("c"))
    return per_client.groupBy("year", "month", "day", "status").agg(
        F.sum("c").cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("real_client_ip") != "", 1)).alias("n_clients"),
    )


def requests_outside_entry_window(logs: DataFrame, launches: DataFrame) -> DataFrame:
    """Per launch: entry submissions timed before its entry window opened, inside it, after it closed, or untimed.

    The request instant is the time field read as an ISO-8601 timestamp
    with its offset; any other text, such as a time without a date or
    without an offset, counts as untimed.
    """
    written = F.regexp_replace("time", r"^\s+|\s+$", "")
    complete = written.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:.*(Z|[+-]\d{2}:?\d{2})$")
    req = parsed_entry_requests(logs).select(
        F.col("_body.launchId").alias("launch_id"), F.when(complete, written.try_cast("timestamp")).alias("at")
    )
    # Requests are counted per (launch, instant) before the join, so a busy
    # launch reaches it as one row per distinct instant.
    per_instant = req.where(F.col("launch_id").isNotNull()).groupBy("launch_id", "at").agg(F.count(F.lit(1)).alias("c"))
    per_launch = launches.select("launch_id", "opens_at", "closes_at").join(per_instant, "launch_id", "inner")

    def total(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0))

    counts = per_launch.groupBy("launch_id").agg(
        total(F.col("at") < F.col("opens_at")).alias("n_before_open"),
        total((F.col("at") >= F.col("opens_at")) & (F.col("at") <= F.col("closes_at"))).alias("n_in_window"),
        total(F.col("at") > F.col("closes_at")).alias("n_after_close"),
        total(F.col("at").isNull()).alias("n_untimed"),
    )
    cols = ["n_before_open", "n_in_window", "n_after_close", "n_untimed"]
    return launches.select("launch_id", "opens_at", "closes_at").join(counts, "launch_id", "left").select(
        "launch_id", "opens_at", "closes_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def redelivered_records_by_shard_day(records: DataFrame) -> DataFrame:
    """Per shard and UTC arrival day: records, and records that repeat an event already delivered earlier.

    The first delivery of each event id (earliest arrival, then shard, then
    sequence number) is found by aggregation; every other record carrying
    that id counts as a redelivery, wherever it arrived. Records without an
    event id are never redeliveries. A high share points at a producer or
    stream retrying.

    Records are first reduced to one row per (event id, shard, day) with a
    count and the group's earliest delivery, so an event copied very many
    times is ranked as a handful of rows.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / F.lit(86_400_000_000)).cast("int"))
    ev = change_events(records, images=()).select(
        "shard_id",
        utc_day.alias("arrival_date"),
        "eventID",
        F.struct("arrival_ts", "shard_id", digits_order_key("sequence_number").alias("seq_key")).alias("order"),
    )
    groups = ev.groupBy("eventID", "shard_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("order").alias("group_first")
    )
    by_delivery = Window.partitionBy("eventID").orderBy("group_first")
    repeats = F.col("n") - F.when(F.row_number().over(by_delivery) == 1, 1).otherwise(0)
    counted = groups.select("shard_id", "arrival_date", "n", F.when(F.col("eventID").isNotNull(), repeats).otherwise(0).alias("repeats"))
    return counted.groupBy("shard_id", "arrival_date").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.sum("repeats").cast("bigint").alias("n_redelivered")
    )
