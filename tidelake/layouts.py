"""Declared layouts of the two lake tables and of the payloads they are built from.

Everything that depends on a layout (parse schemas, projections, CSV read
schemas and table DDL) is generated from the declarations in this module, so
the writer and the table definitions cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Attributes of an entry item as stored in the entry store, in output order,
# each with the type tag it is declared under (S text, N number held as text,
# BOOL boolean). The last three hold JSON documents inside their text.
IMAGE_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("id", "S"),
    ("appId", "S"),
    ("channel", "S"),
    ("checkoutId", "S"),
    ("creationTimestamp", "N"),
    ("currency", "S"),
    ("forwardedFor", "S"),
    ("geolocation", "S"),
    ("launchId", "S"),
    ("launchSkuStatus", "S"),
    ("launchSkuStatusValidation", "S"),
    ("locale", "S"),
    ("paymentStatus", "S"),
    ("paymentToken", "S"),
    ("postpayLink", "S"),
    ("postpayRetry", "BOOL"),
    ("rank", "N"),
    ("reentryPermitted", "BOOL"),
    ("reservationId", "S"),
    ("reservationJobId", "S"),
    ("reservationTimestamp", "N"),
    ("retailPickupPerson", "S"),
    ("selectedTimestamp", "N"),
    ("skuId", "S"),
    ("sort", "N"),
    ("status", "S"),
    ("upmId", "S"),
    ("ttl", "N"),
    ("traceContext", "S"),
    ("trueClientIp", "S"),
    ("userAgent", "S"),
    ("userType", "S"),
    ("waitingReason", "S"),
    ("shipping", "S"),
    ("totals", "S"),
    ("validationSummary", "S"),
)

# Attributes whose text is itself a JSON document; they are parsed, not copied.
EMBEDDED_DOCUMENT_ATTRIBUTES: tuple[str, ...] = ("shipping", "totals", "validationSummary")

# Spark type of the value under each type tag.
TAG_TYPES: dict[str, T.DataType] = {
    "S": T.StringType(),
    "N": T.StringType(),
    "BOOL": T.BooleanType(),
}

# Plain attributes copied to the history table, in table order.
PLAIN_ATTRIBUTES: tuple[tuple[str, str], ...] = tuple(
    (name, tag) for name, tag in IMAGE_ATTRIBUTES if name not in EMBEDDED_DOCUMENT_ATTRIBUTES
)
DECLARED_TAGS: dict[str, str] = dict(IMAGE_ATTRIBUTES)

# JSON held inside the shipping attribute (the delivery address of an entry).
SHIPPING_DOCUMENT_DDL = (
    "recipient struct<firstName: string, lastName: string, phoneNumber: string>, "
    "address struct<address1: string, city: string, state: string, postalCode: string, "
    "country: string, county: string>, "
    "method string, "
    "getBy struct<maxDate: struct<dateTime: string, timezone: string, precision: string>>"
)
# JSON held inside the validationSummary attribute.
VALIDATION_DOCUMENT_DDL = "result string"

# Leaves lifted from the embedded documents, as (column, document, path), in table order.
EMBEDDED_LEAVES: tuple[tuple[str, str, str], ...] = (
    ("validationSummary_result", "validationSummary", "result"),
    ("shipping_recipient_firstName", "shipping", "recipient.firstName"),
    ("shipping_recipient_lastName", "shipping", "recipient.lastName"),
    ("shipping_recipient_phoneNumber", "shipping", "recipient.phoneNumber"),
    ("shipping_address_address1", "shipping", "address.address1"),
    ("shipping_address_city", "shipping", "address.city"),
    ("shipping_address_state", "shipping", "address.state"),
    ("shipping_address_postalCode", "shipping", "address.postalCode"),
    ("shipping_address_country", "shipping", "address.country"),
    ("shipping_address_county", "shipping", "address.county"),
    ("shipping_method", "shipping", "method"),
)

# Change metadata columns and the envelope path each one comes from.
METADATA_COLUMNS: tuple[tuple[str, str], ...] = (
    ("metadata_eventId", "eventID"),
    ("metadata_eventName", "eventName"),
    ("metadata_tableName", "tableName"),
    ("db_item_creationDateTime", "dynamodb.ApproximateCreationDateTime"),
    ("db_item_key", "dynamodb.Keys.id.S"),
)

DAY_KEYS: tuple[str, ...] = ("year", "month", "day")

LAUNCH_ENTRIES_DATA_COLUMNS: tuple[str, ...] = (
    tuple(name for name, _ in PLAIN_ATTRIBUTES)
    + tuple(name for name, _, _ in EMBEDDED_LEAVES)
    + tuple(name for name, _ in METADATA_COLUMNS)
)

# Body of an entry-submission request (the JSON inside request_body).
REQUEST_BODY_DDL = (
    "launchId string, skuId string, locale string, "
    "shipping struct<"
    "recipient: struct<firstName: string, altFirstName: string, lastName: string, altLastName: string, "
    "middleName: string, phoneNumber: string, email: string>, "
    "address: struct<address1: string, address2: string, address3: string, city: string, "
    "state: string, postalCode: string, country: string, county: string>, "
    "getBy: struct<minDate: struct<dateTime: string, timezone: string, precision: string>, "
    "maxDate: struct<dateTime: string, timezone: string, precision: string>>, "
    "fulfillmentAnnotation: string>, "
    "totals struct<"
    "items: struct<total: double, details: struct<price: double, discount: double>>, "
    "valueAddedServices: struct<total: double, details: struct<price: double, discount: double>>, "
    "taxes: struct<total: double, details: struct<items: struct<tax: double, type: string>, "
    "shipping: struct<tax: double, type: string>, valueAddedServices: struct<tax: double, type: string>>>, "
    "fulfillment: struct<total: double, details: struct<price: double, discount: double>>>, "
    "currency string, paymentToken string, channel string, checkoutId string, deviceId string, "
    "previousEntryId string, offerId string, postpayLink string, "
    "invoiceInfo array<struct<type: string, detail: string, taxId: string>>, "
    "storeId string, retailPickupId string, "
    "geolocation struct<latitude: double, longitude: double>, "
    "retailPickupPerson struct<givenName: string, familyName: string>"
)

# Keys of a firewall log line, in the order they are extracted.
LOG_FIELDS: tuple[str, ...] = (
    "host",
    "http_user_agent",
    "https",
    "http_cookie",
    "real_client_ip",
    "status",
    "request_method",
    "request_body",
    "request_path",
    "request_traceid",
    "time",
    "user_id",
    "wxbb_info_tbl",
    "request_header",
)
# Log fields kept as plain text columns after the three JSON fields are parsed.
LOG_FIELDS_KEPT: tuple[str, ...] = (
    "host",
    "http_user_agent",
    "https",
    "http_cookie",
    "real_client_ip",
    "status",
    "request_method",
    "request_path",
    "request_traceid",
    "time",
    "user_id",
    "request_body",
    "wxbb_info_tbl",
    "request_header",
)
DEFAULT_USER_HEADER = "x-app-upmid"
DEVICE_INFO_DDL = "umid string"


def device_info_schema() -> T.StructType:
    return T.StructType.fromDDL(DEVICE_INFO_DDL)


def request_header_schema(user_header: str = DEFAULT_USER_HEADER) -> T.StructType:
    return T.StructType([T.StructField(user_header, T.StringType())])


def request_body_schema() -> T.StructType:
    return T.StructType.fromDDL(REQUEST_BODY_DDL)


def image_schema(attributes=IMAGE_ATTRIBUTES) -> T.StructType:
    """Struct of one-field structs, one per attribute, keyed by its declared tag."""
    return T.StructType(
        [T.StructField(name, T.StructType([T.StructField(tag, TAG_TYPES[tag])])) for name, tag in attributes]
    )


def change_envelope_schema(images=("NewImage",), attributes=IMAGE_ATTRIBUTES) -> T.StructType:
    """Schema of a change-stream envelope holding only the requested row images.

    Leaving out an image the job never reads keeps the JSON parser from
    building it for every record.
    """
    image = image_schema(attributes)
    dynamodb = [
        T.StructField("ApproximateCreationDateTime", T.StringType()),
        T.StructField("Keys", T.StructType([T.StructField("id", T.StructType([T.StructField("S", T.StringType())]))])),
    ]
    dynamodb += [T.StructField(name, image) for name in images]
    dynamodb.append(T.StructField("SizeBytes", T.IntegerType()))
    return T.StructType(
        [
            T.StructField("awsRegion", T.StringType()),
            T.StructField("eventID", T.StringType()),
            T.StructField("eventName", T.StringType()),
            T.StructField("userIdentity", T.StringType()),
            T.StructField("recordFormat", T.StringType()),
            T.StructField("tableName", T.StringType()),
            T.StructField("dynamodb", T.StructType(dynamodb)),
            T.StructField("eventSource", T.StringType()),
        ]
    )


def launch_entries_schema(day_key_type: T.DataType = T.StringType()) -> T.StructType:
    """Read layout of the history table: 49 data columns, then the day keys."""
    fields = []
    for name in LAUNCH_ENTRIES_DATA_COLUMNS:
        dtype = TAG_TYPES[DECLARED_TAGS[name]] if name in DECLARED_TAGS else T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields + day_key_fields(day_key_type))


def with_added_attributes(schema: T.StructType, added) -> T.StructType:
    """The history layout ``schema`` with a column for each (attribute, tag) in ``added`` after its data columns."""
    data = [f for f in schema.fields if f.name not in DAY_KEYS]
    keys = [f for f in schema.fields if f.name in DAY_KEYS]
    return T.StructType([*data, *[T.StructField(name, TAG_TYPES[tag]) for name, tag in added], *keys])


def day_key_fields(year_type: T.DataType = T.StringType()) -> list[T.StructField]:
    return [
        T.StructField("year", year_type),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]


def with_day_keys_last(schema: T.StructType, year_type: T.DataType | None = None) -> T.StructType:
    """Move year, month and day to the end of a schema.

    A raw zone written by a streaming sink must be read with its partition
    keys last: Spark counts them among the file columns at the sink root, so
    a key in the middle would shift every later value without an error.
    """
    by_name = {f.name: f for f in schema.fields}
    rest = [f for f in schema.fields if f.name not in DAY_KEYS]
    keys = []
    for k in DAY_KEYS:
        f = by_name.get(k, T.StructField(k, T.StringType()))
        if year_type is not None and k == "year":
            f = T.StructField("year", year_type)
        keys.append(f)
    return T.StructType(rest + keys)


# CSV options of the lake. Null is written as nothing and '' as a pair of
# quotes, so that both and values with outer spaces survive a round trip;
# values may span lines. Spark's reader names a missing value by a text, for
# which U+FFFF serves: Unicode reserves it, so no value consists of it.
LAKE_CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "gzip",
    "encoding": "UTF-8",
}
LAKE_CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "\uffff",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def promoted_request_schema(user_header: str = DEFAULT_USER_HEADER) -> T.StructType:
    """A kept request after its three JSON fields are parsed and their children promoted."""
    fields = list(request_body_schema().fields) + list(device_info_schema().fields)
    fields += list(request_header_schema(user_header).fields)
    fields += [T.StructField(name, T.StringType()) for name in LOG_FIELDS_KEPT]
    return T.StructType(fields)


def waf_entries_schema(user_header: str = DEFAULT_USER_HEADER, day_key_type: T.DataType = T.StringType()) -> T.StructType:
    """Read layout of the request table: 74 data columns (flattened breadth first), then the day keys."""
    from tidelake.operators.nested import flattened_fields

    return T.StructType(flattened_fields(promoted_request_schema(user_header)) + day_key_fields(day_key_type))
