"""DuckDB SQL stating what some reports return, computed straight from the raw tables.

Each constant is an independent statement of a report, used by the tests
to check the Spark plans. Field extraction follows the same rule: the text
from the first ``key(`` to the next ``)``, '' when missing or holding a
carriage return.
"""


def _field(key: str) -> str:
    value = f"regexp_extract(line, '{key}\\(([^)]*)\\)', 1)"
    return f"CASE WHEN contains({value}, chr(13)) THEN '' ELSE {value} END AS {key}"


_FIELDS = (
    "WITH lines AS (SELECT topic, kafka_partition, kafka_offset, "
    "replace(replace(try(decode(payload)), chr(10), ''), chr(9), '') AS line FROM request_logs), "
    "fields AS (SELECT topic, kafka_partition, kafka_offset, "
    + ", ".join(_field(k) for k in ("real_client_ip", "request_method", "request_path", "time"))
    + " FROM lines), "
    "kept AS (SELECT * FROM fields WHERE starts_with(request_path, '/launch/entries') AND request_method = 'POST')"
)

_ALL_KEYS = (
    "host", "http_user_agent", "https", "http_cookie", "real_client_ip", "status", "request_method",
    "request_body", "request_path", "request_traceid", "time", "user_id", "wxbb_info_tbl", "request_header",
)

REQUEST_LOG_FIELDS_SQL = (
    "WITH lines AS (SELECT topic, kafka_partition, kafka_offset, "
    "replace(replace(try(decode(payload)), chr(10), ''), chr(9), '') AS line FROM request_logs) "
    "SELECT topic, kafka_partition, kafka_offset, " + ", ".join(_field(k) for k in _ALL_KEYS) + " FROM lines"
)


def _written_date(text: str) -> str:
    t = f"trim({text})"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}(-\\d{{1,2}}(-\\d{{1,2}}([T ].*)?)?)?') THEN try(make_date("
        f"CAST(regexp_extract({t}, '^(\\d{{4}})', 1) AS INTEGER), "
        f"CAST(coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-(\\d{{1,2}})', 1), ''), '1') AS INTEGER), "
        f"CAST(coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), ''), '1') AS INTEGER))) END"
    )


REQUEST_TIME_DAY_KEYS_SQL = (
    "WITH f AS (" + REQUEST_LOG_FIELDS_SQL + "), d AS (SELECT topic, kafka_partition, kafka_offset, time, "
    + _written_date("time")
    + " AS d FROM f) SELECT topic, kafka_partition, kafka_offset, time, CAST(year(d) AS INTEGER) AS year, "
    "strftime(d, '%m') AS month, strftime(d, '%d') AS day FROM d"
)

ENTRY_REQUESTS_PER_DAY_LAUNCH_SQL = (
    "WITH f AS (" + REQUEST_LOG_FIELDS_SQL + "), kept AS (SELECT * FROM f WHERE request_method = 'POST' "
    "AND starts_with(request_path, '/launch/entries')), d AS (SELECT " + _written_date("time") + " AS d, "
    "try(json_extract_string(request_body, '$.launchId')) AS launchId FROM kept) "
    "SELECT CAST(year(d) AS INTEGER) AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day, launchId, "
    "count(*) AS n_requests FROM d GROUP BY ALL"
)

STRIPPED_REQUEST_LINES_SQL = (
    "SELECT topic, kafka_partition, kafka_offset, "
    "replace(replace(try(decode(payload)), chr(10), ''), chr(9), '') AS line FROM request_logs"
)

ENTRY_REQUESTS_SQL = _FIELDS + " SELECT topic, kafka_partition, kafka_offset, request_method, request_path FROM kept"

ENTRY_REQUESTS_PER_CLIENT_DAY_SQL = (
    _FIELDS
    + ", dated AS (SELECT real_client_ip, CASE WHEN regexp_full_match(trim(time), "
    "'\\d{4}(-\\d{1,2}(-\\d{1,2}([T ].*)?)?)?') THEN try(make_date("
    "CAST(regexp_extract(trim(time), '^(\\d{4})', 1) AS INTEGER), "
    "CAST(coalesce(nullif(regexp_extract(trim(time), '^\\d{4}-(\\d{1,2})', 1), ''), '1') AS INTEGER), "
    "CAST(coalesce(nullif(regexp_extract(trim(time), '^\\d{4}-\\d{1,2}-(\\d{1,2})', 1), ''), '1') AS INTEGER))) "
    "END AS d FROM kept) "
    "SELECT CAST(year(d) AS INTEGER) AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day, "
    "real_client_ip, count(*) AS n FROM dated GROUP BY ALL"
)

TOP_ENTRY_CLIENT_IPS_SQL = (
    _FIELDS
    + ", counts AS (SELECT real_client_ip, count(*) AS n FROM kept GROUP BY real_client_ip) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, real_client_ip ASC) AS INTEGER) AS rank, real_client_ip, n "
    "FROM counts ORDER BY n DESC, real_client_ip ASC LIMIT 10"
)

FIRST_COPY_PER_PAYLOAD_SQL = (
    "SELECT topic, kafka_partition, kafka_offset, copies FROM ("
    "SELECT topic, kafka_partition, kafka_offset, count(*) OVER (PARTITION BY payload) AS copies, "
    "row_number() OVER (PARTITION BY payload ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn "
    "FROM request_logs WHERE payload IS NOT NULL) WHERE rn = 1"
)

_CREATION_DAYS = (
    "WITH env AS (SELECT shard_id, sequence_number, try(decode(data)) AS doc FROM change_records), "
    "fields AS (SELECT shard_id, sequence_number, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.creationTimestamp.N')) AS creationTimestamp, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.launchId.S')) AS launchId, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.status.S')) AS status FROM env), "
    "ms AS (SELECT *, TRY_CAST(trim(creationTimestamp) AS DOUBLE) AS v FROM fields), "
    "days AS (SELECT *, CASE WHEN v IS NOT NULL AND NOT isnan(v) AND floor(v / 86400000) BETWEEN -719162 AND 2932896 "
    "THEN DATE '1970-01-01' + CAST(floor(v / 86400000) AS INTEGER) END AS d FROM ms)"
)

CREATION_DAY_KEYS_SQL = (
    _CREATION_DAYS
    + " SELECT shard_id, sequence_number, creationTimestamp, CAST(year(d) AS INTEGER) AS year, "
    "strftime(d, '%m') AS month, strftime(d, '%d') AS day FROM days"
)

ENTRY_CHANGES_PER_DAY_LAUNCH_STATUS_SQL = (
    _CREATION_DAYS
    + " SELECT CAST(year(d) AS INTEGER) AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day, "
    "launchId, status, count(*) AS n FROM days WHERE d IS NOT NULL GROUP BY ALL"
)

_CHANGE_FIELDS = (
    "WITH env AS (SELECT try(decode(data)) AS doc FROM change_records), "
    "e AS (SELECT try(json_extract_string(doc, '$.eventID')) AS eventID, "
    "try(json_extract_string(doc, '$.eventName')) AS eventName, "
    "try(json_extract_string(doc, '$.dynamodb.Keys.id.S')) AS db_item_key, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.status.S')) AS old_status, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.status.S')) AS new_status, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.launchId.S')) AS launchId, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.upmId.S')) AS upmId FROM env)"
)

STATUS_TRANSITIONS_OF_UPDATES_SQL = (
    _CHANGE_FIELDS
    + ", m AS (SELECT DISTINCT eventID, old_status, new_status FROM e "
    "WHERE eventName = 'MODIFY' AND eventID IS NOT NULL) "
    "SELECT old_status, new_status, count(*) AS n FROM m GROUP BY ALL"
)

MEMBERS_WITH_SEVERAL_ENTRIES_IN_A_LAUNCH_SQL = (
    _CHANGE_FIELDS
    + " SELECT launchId, upmId, count(DISTINCT db_item_key) AS n_entries FROM e "
    "WHERE launchId IS NOT NULL AND upmId IS NOT NULL AND db_item_key IS NOT NULL "
    "GROUP BY launchId, upmId HAVING count(DISTINCT db_item_key) >= 2"
)

_CHANGE_KEYS = (
    "WITH c AS (SELECT try(decode(data)) AS doc FROM change_records), "
    "ce AS (SELECT try(json_extract_string(doc, '$.eventName')) AS event_name, "
    "try(json_extract_string(doc, '$.dynamodb.Keys.id.S')) AS k, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.launchId.S')) AS nl, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.launchId.S')) AS ol, "
    "try(json_extract_string(doc, '$.dynamodb.NewImage.status.S')) AS st FROM c)"
)

ENTRIES_AND_WINNERS_PER_LAUNCH_SQL = (
    _CHANGE_KEYS
    + ", p AS (SELECT nl AS launch_id, k, coalesce(st = 'WINNER', false) AS won FROM ce "
    "WHERE k IS NOT NULL AND nl IS NOT NULL "
    "UNION ALL SELECT ol AS launch_id, k, false AS won FROM ce WHERE k IS NOT NULL AND ol IS NOT NULL), "
    "agg AS (SELECT launch_id, count(DISTINCT k) AS n_entries, count(DISTINCT CASE WHEN won THEN k END) AS n_winners "
    "FROM p GROUP BY launch_id) "
    "SELECT l.launch_id, l.product_name, coalesce(a.n_entries, 0) AS n_entries, coalesce(a.n_winners, 0) AS n_winners "
    "FROM launches l LEFT JOIN agg a ON a.launch_id = l.launch_id"
)

REQUESTS_AND_NEW_ENTRIES_PER_LAUNCH_SQL = (
    _CHANGE_KEYS
    + ", ins AS (SELECT nl AS launch_id, count(DISTINCT k) AS n FROM ce "
    "WHERE event_name = 'INSERT' AND k IS NOT NULL AND nl IS NOT NULL GROUP BY nl), "
    "f AS (" + REQUEST_LOG_FIELDS_SQL + "), "
    "rq AS (SELECT try(json_extract_string(request_body, '$.launchId')) AS launch_id, count(*) AS n FROM f "
    "WHERE request_method = 'POST' AND starts_with(request_path, '/launch/entries') GROUP BY 1) "
    "SELECT l.launch_id, coalesce(rq.n, 0) AS n_requests, coalesce(ins.n, 0) AS n_new_entries FROM launches l "
    "LEFT JOIN rq ON rq.launch_id = l.launch_id LEFT JOIN ins ON ins.launch_id = l.launch_id"
)

def _utc_date(ms: str) -> str:
    return (
        f"CASE WHEN {ms} IS NOT NULL AND NOT isnan({ms}) AND floor({ms} / 86400000) BETWEEN -719162 AND 2932896 "
        f"THEN DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER) END"
    )


_CHANGE_TIMES = (
    "WITH c AS (SELECT try(decode(data)) AS doc FROM change_records), "
    "e AS (SELECT try(json_extract_string(doc, '$.eventID')) AS eventID, "
    "try(json_extract_string(doc, '$.eventName')) AS eventName, "
    "TRY_CAST(trim(try(json_extract_string(doc, '$.dynamodb.ApproximateCreationDateTime'))) AS DOUBLE) AS change_ms, "
    "TRY_CAST(trim(try(json_extract_string(doc, '$.dynamodb.NewImage.creationTimestamp.N'))) AS DOUBLE) AS created_ms "
    "FROM c), "
    "d AS (SELECT *, " + _utc_date("change_ms") + " AS change_date, " + _utc_date("created_ms") + " AS created FROM e)"
)

RECORDS_AND_EVENTS_PER_CHANGE_DAY_SQL = (
    _CHANGE_TIMES
    + " SELECT change_date, eventName, count(*) AS n_records, count(DISTINCT eventID) AS n_events "
    "FROM d WHERE change_date IS NOT NULL GROUP BY ALL"
)

LATE_CHANGES_PER_CREATION_DAY_SQL = (
    _CHANGE_TIMES
    + " SELECT CAST(year(created) AS INTEGER) AS year, strftime(created, '%m') AS month, "
    "strftime(created, '%d') AS day, count(*) AS n_rows, "
    "count(*) FILTER (WHERE change_date > created) AS n_late FROM d WHERE created IS NOT NULL GROUP BY ALL"
)

UNPARSEABLE_ENTRY_REQUEST_BODIES_SQL = (
    "WITH f AS (" + REQUEST_LOG_FIELDS_SQL + ") "
    "SELECT topic, kafka_partition, kafka_offset, request_traceid, CAST(length(request_body) AS INTEGER) AS body_chars "
    "FROM f WHERE request_method = 'POST' AND starts_with(request_path, '/launch/entries') "
    "AND NOT coalesce(CASE WHEN json_valid(request_body) THEN try(json_type(request_body)) = 'OBJECT' END, false)"
)

UNDATED_RECORDS_WITH_REASON_SQL = (
    "WITH c AS (SELECT shard_id, sequence_number, try(decode(data)) AS doc FROM change_records), "
    "v AS (SELECT *, coalesce(CASE WHEN json_valid(doc) THEN try(json_type(doc)) = 'OBJECT' END, false) AS is_obj FROM c), "
    "e AS (SELECT shard_id, sequence_number, is_obj, "
    "CASE WHEN is_obj THEN try(json_extract_string(doc, '$.eventName')) END AS eventName, "
    "CASE WHEN is_obj THEN try(json_type(doc, '$.dynamodb.NewImage')) END AS image_type, "
    "CASE WHEN is_obj THEN TRY_CAST(trim(try(json_extract_string(doc, '$.dynamodb.NewImage.creationTimestamp.N'))) "
    "AS DOUBLE) END AS created_ms FROM v), "
    "d AS (SELECT *, " + _utc_date("created_ms") + " AS created FROM e) "
    "SELECT shard_id, sequence_number, eventName, CASE WHEN NOT is_obj THEN 'unparseable' "
    "WHEN image_type IS NULL OR image_type <> 'OBJECT' THEN 'no_new_image' ELSE 'bad_creation_time' END AS reason "
    "FROM d WHERE created IS NULL"
)

REMOVED_ENTRIES_WITH_LAST_STATE_SQL = (
    "WITH c AS (SELECT try(decode(data)) AS doc FROM change_records), "
    "e AS (SELECT try(json_extract_string(doc, '$.eventID')) AS eventID, "
    "try(json_extract_string(doc, '$.eventName')) AS event_name, "
    "try(json_extract_string(doc, '$.dynamodb.Keys.id.S')) AS db_item_key, "
    "trim(try(json_extract_string(doc, '$.dynamodb.ApproximateCreationDateTime'))) AS t, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.launchId.S')) AS launchId, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.status.S')) AS status, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.paymentStatus.S')) AS paymentStatus, "
    "try(json_extract_string(doc, '$.dynamodb.OldImage.upmId.S')) AS upmId, "
    "try(json_extract_string(doc, '$.userIdentity')) IS NOT NULL AS by_service FROM c) "
    "SELECT DISTINCT eventID, db_item_key, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) "
    "ELSE TRY_CAST(floor(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS removed_ms, launchId, status, paymentStatus, "
    "upmId, by_service FROM e WHERE event_name = 'REMOVE' AND eventID IS NOT NULL"
)

ORACLES: dict[str, str] = {
    "removed_entries": REMOVED_ENTRIES_WITH_LAST_STATE_SQL,
    "undated_rows_quarantine": UNDATED_RECORDS_WITH_REASON_SQL,
    "daily_change_counts": RECORDS_AND_EVENTS_PER_CHANGE_DAY_SQL,
    "late_change_report": LATE_CHANGES_PER_CREATION_DAY_SQL,
    "request_body_parse_failures": UNPARSEABLE_ENTRY_REQUEST_BODIES_SQL,
    "launch_entry_summary": ENTRIES_AND_WINNERS_PER_LAUNCH_SQL,
    "requests_vs_entries_by_launch": REQUESTS_AND_NEW_ENTRIES_PER_LAUNCH_SQL,
    "entry_status_transitions": STATUS_TRANSITIONS_OF_UPDATES_SQL,
    "multi_entry_members": MEMBERS_WITH_SEVERAL_ENTRIES_IN_A_LAUNCH_SQL,
    "daily_entry_counts": ENTRY_CHANGES_PER_DAY_LAUNCH_STATUS_SQL,
    "epoch_ms_day_keys": CREATION_DAY_KEYS_SQL,
    "strip_request_control_chars": STRIPPED_REQUEST_LINES_SQL,
    "extract_request_fields": REQUEST_LOG_FIELDS_SQL,
    "request_time_day_keys": REQUEST_TIME_DAY_KEYS_SQL,
    "daily_entry_requests": ENTRY_REQUESTS_PER_DAY_LAUNCH_SQL,
    "filter_entry_requests": ENTRY_REQUESTS_SQL,
    "requests_per_client_day": ENTRY_REQUESTS_PER_CLIENT_DAY_SQL,
    "top_client_ips": TOP_ENTRY_CLIENT_IPS_SQL,
    "dedupe_request_messages": FIRST_COPY_PER_PAYLOAD_SQL,
}
