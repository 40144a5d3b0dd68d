"""More reports against plain-Python versions, including the error bounds of the estimators."""

import math
from collections import Counter, defaultdict

import pytest

import brute as B
from tidelake import jobs


@pytest.fixture(params=["small", "medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _records(spark, tables):
    return spark.read.parquet(f"{tables}/change_records.parquet").toPandas()


def _entry_lines(spark, tables):
    logs = spark.read.parquet(f"{tables}/request_logs.parquet").toPandas()
    for r in logs.itertuples():
        line = B.log_line(r.payload)
        if line is not None and B.is_entry_request(line):
            yield r, line


def test_daily_change_counts_and_late_rows(spark, tables):
    records, events = Counter(), defaultdict(set)
    rows, late = Counter(), Counter()
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        change = B.as_text(B._get(env, "dynamodb", "ApproximateCreationDateTime"))
        d = B.epoch_ms_date(change)
        if d is not None:
            key = (d, B._get(env, "eventName"))
            records[key] += 1
            eid = B.as_text(B._get(env, "eventID"))
            if eid is not None:
                events[key].add(eid)
        created = B.epoch_ms_date(B.attr(env, "NewImage", "creationTimestamp", "N"))
        if created is not None:
            keys = B.day_keys(created)
            rows[keys] += 1
            if d is not None and d > created:
                late[keys] += 1
    got = {(r.change_date, r.eventName): (r.n_records, r.n_events) for r in jobs.daily_change_counts(spark, tables).collect()}
    assert got == {k: (n, len(events[k])) for k, n in records.items()}
    got_late = {(r.year, r.month, r.day): (r.n_rows, r.n_late) for r in jobs.late_change_report(spark, tables).collect()}
    assert got_late == {k: (n, late[k]) for k, n in rows.items()}


def test_embedded_documents_and_metadata(spark, tables):
    got = {(r.shard_id, r.sequence_number): r for r in jobs.parse_embedded_shipping(spark, tables).collect()}
    meta = {(r.shard_id, r.sequence_number): r for r in jobs.change_event_metadata(spark, tables).collect()}
    import json

    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        ship = B.attr(env, "NewImage", "shipping")
        try:
            doc = json.loads(ship) if ship is not None else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else None
        row = got[(r.shard_id, r.sequence_number)]
        assert row.shipping_address_city == B.as_text(B._get(doc, "address", "city"))
        assert row.shipping_recipient_lastName == B.as_text(B._get(doc, "recipient", "lastName"))
        assert row.shipping_method == B.as_text(B._get(doc, "method"))
        m = meta[(r.shard_id, r.sequence_number)]
        assert m.metadata_eventName == B.as_text(B._get(env, "eventName"))
        key = B._get(env, "dynamodb", "Keys", "id", "S")
        assert m.db_item_key == B.as_text(key)


def test_request_day_and_launch_reports(spark, tables):
    per_day, per_launch_clients, pairs = Counter(), defaultdict(set), Counter()
    for _, line in _entry_lines(spark, tables):
        doc = B.body(line)
        launch = B.as_text(doc.get("launchId")) if doc else None
        per_day[B.day_keys(B.text_date(B.log_field(line, "time"))) + (launch,)] += 1
        ip = B.log_field(line, "real_client_ip")
        if ip:
            per_launch_clients[launch].add(ip)
        else:
            per_launch_clients.setdefault(launch, set())
        checkout = B.as_text(doc.get("checkoutId")) if doc else None
        pairs[(ip, checkout)] += 1
    got = {tuple(r)[:4]: r.n_requests for r in jobs.daily_entry_requests(spark, tables).collect()}
    assert got == dict(per_day)
    approx = {r.launchId: r.n_clients_approx for r in jobs.distinct_clients_per_launch_approx(spark, tables).collect()}
    assert set(approx) == set(per_launch_clients)
    for launch, ips in per_launch_clients.items():
        assert abs(approx[launch] - len(ips)) <= 0.1 * len(ips), launch

    entries, winners = set(), set()
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        c = B.attr(env, "NewImage", "checkoutId")
        if c is not None:
            entries.add(c)
            if B.attr(env, "NewImage", "status") == "WINNER":
                winners.add(c)
    expected = defaultdict(lambda: [0, set()])
    for (ip, checkout), n in pairs.items():
        expected[ip][0] += n
        if checkout is not None:
            expected[ip][1].add(checkout)
    want = {ip: (n, len(cs), len(cs & entries), len(cs & winners)) for ip, (n, cs) in expected.items()}
    got = {r.real_client_ip: tuple(r)[1:] for r in jobs.request_entry_outcomes(spark, tables).collect()}
    assert got == want


def test_requests_vs_entries_by_launch(spark, tables):
    launches = [r.launch_id for r in spark.read.parquet(f"{tables}/launches.parquet").collect()]
    requests = Counter()
    for _, line in _entry_lines(spark, tables):
        doc = B.body(line)
        if doc and isinstance(doc.get("launchId"), str):
            requests[doc["launchId"]] += 1
    inserts = defaultdict(set)
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        key = B._get(env, "dynamodb", "Keys", "id", "S")
        lid = B.attr(env, "NewImage", "launchId")
        if B._get(env, "eventName") == "INSERT" and isinstance(key, str) and lid is not None:
            inserts[lid].add(key)
    got = {r.launch_id: (r.n_requests, r.n_new_entries) for r in jobs.requests_vs_entries_by_launch(spark, tables).collect()}
    assert got == {lid: (requests[lid], len(inserts[lid])) for lid in launches}


def test_lag_percentiles_within_rank_error(spark, tables):
    lags = defaultdict(list)
    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        change = B.as_text(B._get(env, "dynamodb", "ApproximateCreationDateTime"))
        v = B.number(change)
        if v is None or math.isnan(v) or math.isinf(v):
            continue
        lags[B.epoch_ms_date(change)].append(r.arrival_ts.timestamp() - v / 1000.0)
    got = {r.change_date: r for r in jobs.change_arrival_lag_percentiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for d, values in lags.items():
        values.sort()
        n = len(values)
        row = got[d]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-3]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_own_launch_reports(spark, tables):
    import datetime as dt

    state = {r.db_item_key: r for r in jobs.entry_latest_state(spark, tables).collect()}
    launches = {r.launch_id: r for r in spark.read.parquet(f"{tables}/launches.parquet").collect()}
    funnel = Counter()
    for r in state.values():
        if r.launchId is None:
            continue
        funnel[(r.launchId, "n")] += 1
        funnel[(r.launchId, "w")] += r.status == "WINNER"
        funnel[(r.launchId, "p")] += r.paymentStatus == "PAID"
        funnel[(r.launchId, "f")] += r.paymentStatus == "PAYMENT_FAILED"
    got = {r.launch_id: (r.n_entries, r.n_winners, r.n_paid, r.n_payment_failed) for r in jobs.launch_entry_funnel(spark, tables).collect()}
    assert got == {lid: tuple(funnel[(lid, k)] for k in "nwpf") for lid in launches}

    status, clients, window = Counter(), defaultdict(set), Counter()
    for _, line in _entry_lines(spark, tables):
        key = B.day_keys(B.text_date(B.log_field(line, "time"))) + (B.log_field(line, "status"),)
        status[key] += 1
        if B.log_field(line, "real_client_ip"):
            clients[key].add(B.log_field(line, "real_client_ip"))
        doc = B.body(line)
        lid = doc.get("launchId") if doc else None
        if lid in launches:
            text = B.log_field(line, "time").strip()
            try:
                at = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
                at = at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else at
            except ValueError:
                at = None
            lo, hi = launches[lid].opens_at, launches[lid].closes_at
            kind = "u" if at is None else "b" if at < lo else "a" if at > hi else "i"
            window[(lid, kind)] += 1
    got = {tuple(r)[:4]: (r.n_requests, r.n_clients) for r in jobs.entry_request_status_by_day(spark, tables).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in status.items()}
    got = {r.launch_id: (r.n_before_open, r.n_in_window, r.n_after_close, r.n_untimed) for r in jobs.requests_outside_entry_window(spark, tables).collect()}
    assert got == {lid: tuple(window[(lid, k)] for k in "biau") for lid in launches}


def test_redelivered_records(spark, tables):
    import datetime as dt

    rows = []
    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        rows.append((r.shard_id, r.arrival_ts, (len(r.sequence_number.lstrip("0") or "0"), r.sequence_number.lstrip("0") or "0"), B.as_text(B._get(env, "eventID"))))
    first = {}
    for shard, at, seq, eid in rows:
        if eid is not None and (eid not in first or (at, shard, seq) < first[eid]):
            first[eid] = (at, shard, seq)
    expected = Counter()
    repeats = Counter()
    for shard, at, seq, eid in rows:
        day = at.astimezone(dt.timezone.utc).date() if at.tzinfo else at.date()
        expected[(shard, day)] += 1
        repeats[(shard, day)] += eid is not None and first[eid] != (at, shard, seq)
    got = {(r.shard_id, r.arrival_date): (r.n_records, r.n_redelivered) for r in jobs.redelivered_records_by_shard_day(spark, tables).collect()}
    assert got == {k: (n, repeats[k]) for k, n in expected.items()}


def test_change_transform_rows(spark, tables):
    import json

    from tidelake.layouts import EMBEDDED_LEAVES, METADATA_COLUMNS, PLAIN_ATTRIBUTES

    def doc_of(text):
        if text is None:
            return None
        try:
            d = json.loads(text)
        except ValueError:
            return None
        return d if isinstance(d, dict) else None

    expected = Counter()
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        row = [B.attr(env, "NewImage", name, tag) for name, tag in PLAIN_ATTRIBUTES]
        docs = {d: doc_of(B.attr(env, "NewImage", d)) for d in ("shipping", "validationSummary")}
        row += [B.as_text(B._get(docs[d], *path.split("."))) for _, d, path in EMBEDDED_LEAVES]
        row += [B.as_text(B._get(env, *path.split("."))) for _, path in METADATA_COLUMNS]
        row += list(B.day_keys(B.epoch_ms_date(B.attr(env, "NewImage", "creationTimestamp", "N"))))
        expected[tuple(row)] += 1
    got = Counter(tuple(r) for r in jobs.change_batch_replay(spark, tables).collect())
    assert got == expected


def _leaf_paths(dtype, path=()):
    """(path, type) of every leaf of a struct type, breadth first, arrays marked by None."""
    from pyspark.sql import types as T

    queue = [(path + (f.name,), f.dataType) for f in dtype.fields]
    out = []
    while queue:
        i = next((k for k, (_, t) in enumerate(queue) if isinstance(t, (T.StructType, T.ArrayType))), None)
        if i is None:
            return queue
        p, t = queue[i]
        if isinstance(t, T.StructType):
            del queue[i]
            queue += [(p + (f.name,), f.dataType) for f in t.fields]
        else:
            queue[i] = (p + (None,), t.elementType)
    return out


def test_request_transform_rows(spark, tables):
    import json

    from pyspark.sql import types as T

    from tidelake.layouts import promoted_request_schema

    def doc_of(text):
        try:
            d = json.loads(text)
        except (ValueError, TypeError):
            return None
        return d if isinstance(d, dict) else None

    def value(v, dtype):
        if isinstance(dtype, T.DoubleType):
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        return B.as_text(v)

    leaves = _leaf_paths(promoted_request_schema())
    expected = Counter()
    for _, line in _entry_lines(spark, tables):
        body = doc_of(B.log_field(line, "request_body"))
        device = doc_of(B.log_field(line, "wxbb_info_tbl"))
        header = doc_of(B.log_field(line, "request_header"))
        top = dict(body or {})
        top = {k: (body or {}).get(k) for k in promoted_request_schema().fieldNames()}
        top["umid"] = (device or {}).get("umid")
        top["x-app-upmid"] = (header or {}).get("x-app-upmid")
        for k in ("host", "http_user_agent", "https", "http_cookie", "real_client_ip", "status", "request_method",
                  "request_path", "request_traceid", "time", "user_id", "request_body", "wxbb_info_tbl", "request_header"):
            top[k] = B.log_field(line, k)
        items = top.get("invoiceInfo")
        items = items if isinstance(items, list) and items else [None]
        keys = B.day_keys(B.text_date(top["time"]))
        for item in items:
            row = []
            for path, dtype in leaves:
                v = top
                for part in path:
                    if part is None:
                        v = item
                    else:
                        v = v.get(part) if isinstance(v, dict) else None
                row.append(value(v, dtype))
            expected[tuple(row) + keys] += 1
    got = Counter(tuple(r) for r in jobs.request_batch_replay(spark, tables).collect())
    assert got == expected


def _inferred(docs):
    """Leaf path -> type by the widening rules, computed from parsed JSON objects."""
    import json

    kinds = defaultdict(set)
    corrupt = False

    def walk(value, path):
        if isinstance(value, dict):
            kinds[path].add("object")
            for k, v in value.items():
                walk(v, path + (k,))
        elif isinstance(value, bool):
            kinds[path].add("boolean")
        elif isinstance(value, int):
            kinds[path].add("bigint")
        elif isinstance(value, float):
            kinds[path].add("double")
        elif isinstance(value, str):
            kinds[path].add("string")
        elif value is None:
            kinds[path].add("null")
        else:
            kinds[path].add("array")

    for text in docs:
        if text is None or not text.strip():
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            corrupt = True
            continue
        for k, v in doc.items():
            walk(v, (k,))

    out = {}

    def resolve(path):
        ks = kinds[path] - {"null"}
        if "object" in ks and len(ks) > 1:
            out[".".join(path)] = "string"
        elif ks == {"object"}:
            children = [p for p in kinds if len(p) == len(path) + 1 and p[: len(path)] == path]
            for c in children:
                resolve(c)
        elif not ks:
            out[".".join(path)] = "string"
        elif ks <= {"bigint", "double"}:
            out[".".join(path)] = "double" if "double" in ks else "bigint"
        elif len(ks) == 1:
            out[".".join(path)] = next(iter(ks))
        else:
            out[".".join(path)] = "string"

    for p in [p for p in kinds if len(p) == 1]:
        resolve(p)
    if corrupt:
        out["_corrupt_record"] = "string"
    return out


def test_schema_inference(spark, tables):
    items = spark.read.parquet(f"{tables}/entry_docs.parquet").toPandas().body
    got = {r.field_path: r.data_type for r in jobs.infer_item_schema(spark, tables).collect()}
    assert got == _inferred(items)
    payloads = []
    for data in _records(spark, tables).data:
        try:
            payloads.append(bytes(data).decode("utf-8"))
        except UnicodeDecodeError:
            payloads.append("\u0000not json")
    got = {r.field_path: r.data_type for r in jobs.infer_change_schema(spark, tables).collect()}
    assert got == _inferred(payloads)
