"""Reports against plain-Python versions computed from the same tables, on the small tables and on the odd ones."""

from collections import Counter, defaultdict

import pytest

import brute as B
from tidelake import jobs

TABLE_SETS = ["small", "medium", "odd"]


@pytest.fixture(params=TABLE_SETS)
def tables(request):
    return request.getfixturevalue(request.param)


def _records(spark, tables):
    return spark.read.parquet(f"{tables}/change_records.parquet").toPandas()


def _logs(spark, tables):
    return spark.read.parquet(f"{tables}/request_logs.parquet").toPandas()


def test_daily_entry_counts(spark, tables):
    expected = Counter()
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        keys = B.day_keys(B.epoch_ms_date(B.attr(env, "NewImage", "creationTimestamp", "N")))
        if keys[0] is not None:
            expected[keys + (B.attr(env, "NewImage", "launchId"), B.attr(env, "NewImage", "status"))] += 1
    got = {tuple(r)[:5]: r.n for r in jobs.daily_entry_counts(spark, tables).collect()}
    assert got == dict(expected)


def _seq(s):
    s = s.lstrip("0") or "0"
    return (len(s), s)


def test_entry_latest_state(spark, tables):
    best, events = {}, defaultdict(set)
    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        key, name = B._get(env, "dynamodb", "Keys", "id", "S"), B._get(env, "eventName")
        ms = B.epoch_ms_long(B.as_text(B._get(env, "dynamodb", "ApproximateCreationDateTime")))
        if not isinstance(key, str) or name not in ("INSERT", "MODIFY", "REMOVE") or ms is None:
            continue
        eid = B.as_text(B._get(env, "eventID"))
        if eid is not None:
            events[key].add(eid)
        order = (ms, r.arrival_ts, _seq(r.sequence_number))
        if key not in best or order > best[key][0]:
            vals = (B.attr(env, "NewImage", "launchId"), B.attr(env, "NewImage", "skuId"), B.attr(env, "NewImage", "status"),
                    B.attr(env, "NewImage", "paymentStatus"), B.attr(env, "NewImage", "rank", "N"), name, ms)
            best[key] = (order, vals)
    expected = {k: v[1] + (len(events[k]),) for k, v in best.items() if v[1][5] != "REMOVE"}
    got = {r.db_item_key: tuple(r)[1:] for r in jobs.entry_latest_state(spark, tables).collect()}
    assert got == expected


def test_dedupe_change_events(spark, tables):
    first, copies = {}, Counter()
    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        eid = B.as_text(B._get(env, "eventID"))
        if eid is None:
            continue
        copies[eid] += 1
        order = (r.arrival_ts, r.shard_id, _seq(r.sequence_number))
        if eid not in first or order < first[eid][0]:
            first[eid] = (order, r.shard_id, r.sequence_number)
    got = {r.eventID: (r.first_shard_id, r.first_sequence_number, r.copies) for r in jobs.dedupe_change_events(spark, tables).collect()}
    assert got == {e: (v[1], v[2], copies[e]) for e, v in first.items()}


def test_status_transitions_and_removed(spark, tables):
    trans, seen, removed = Counter(), set(), {}
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        eid = B.as_text(B._get(env, "eventID"))
        name = B._get(env, "eventName")
        if name == "MODIFY" and eid is not None and eid not in seen:
            seen.add(eid)
            trans[(B.attr(env, "OldImage", "status"), B.attr(env, "NewImage", "status"))] += 1
        if name == "REMOVE" and eid is not None:
            removed[eid] = B.attr(env, "OldImage", "launchId")
    got = {(r.old_status, r.new_status): r.n for r in jobs.entry_status_transitions(spark, tables).collect()}
    assert got == dict(trans)
    got_removed = {r.eventID: r.launchId for r in jobs.removed_entries(spark, tables).collect()}
    assert got_removed == removed


def test_launch_entry_summary_and_members(spark, tables):
    launches = {r.launch_id for r in spark.read.parquet(f"{tables}/launches.parquet").collect()}
    entries, winners, members = defaultdict(set), defaultdict(set), defaultdict(set)
    for data in _records(spark, tables).data:
        env = B.envelope(data)
        key = B._get(env, "dynamodb", "Keys", "id", "S")
        if not isinstance(key, str):
            continue
        new_l, old_l = B.attr(env, "NewImage", "launchId"), B.attr(env, "OldImage", "launchId")
        for lid in (new_l, old_l):
            if lid is not None:
                entries[lid].add(key)
        if new_l is not None and B.attr(env, "NewImage", "status") == "WINNER":
            winners[new_l].add(key)
        upm = B.attr(env, "NewImage", "upmId")
        if new_l is not None and upm is not None:
            members[(new_l, upm)].add(key)
    got = {r.launch_id: (r.n_entries, r.n_winners) for r in jobs.launch_entry_summary(spark, tables).collect()}
    assert got == {lid: (len(entries[lid]), len(winners[lid])) for lid in launches}
    got_members = {(r.launchId, r.upmId): r.n_entries for r in jobs.multi_entry_members(spark, tables).collect()}
    assert got_members == {k: len(v) for k, v in members.items() if len(v) >= 2}


def test_undated_rows_quarantine(spark, tables):
    expected = {}
    for r in _records(spark, tables).itertuples():
        env = B.envelope(r.data)
        created = B.attr(env, "NewImage", "creationTimestamp", "N")
        if B.epoch_ms_date(created) is not None:
            continue
        if env is None:
            reason = "unparseable"
        elif not isinstance(B._get(env, "dynamodb", "NewImage"), dict):
            reason = "no_new_image"
        else:
            reason = "bad_creation_time"
        expected[(r.shard_id, r.sequence_number)] = reason
    got = {(r.shard_id, r.sequence_number): r.reason for r in jobs.undated_rows_quarantine(spark, tables).collect()}
    assert got == expected


def test_request_field_extraction(spark, tables):
    logs = _logs(spark, tables)
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in jobs.extract_request_fields(spark, tables).collect()}
    assert len(got) == len(logs)
    for r in logs.itertuples():
        line = B.log_line(r.payload)
        row = got[(r.topic, r.kafka_partition, r.kafka_offset)]
        for key in ("host", "real_client_ip", "request_method", "request_path", "time", "request_body"):
            assert row[key] == B.log_field(line, key), (key, line)


def test_request_reports(spark, tables):
    logs = _logs(spark, tables)
    per_client_day, per_ip, failures, items = Counter(), Counter(), set(), 0
    for r in logs.itertuples():
        line = B.log_line(r.payload)
        if line is None or not B.is_entry_request(line):
            continue
        ip = B.log_field(line, "real_client_ip")
        per_client_day[B.day_keys(B.text_date(B.log_field(line, "time"))) + (ip,)] += 1
        per_ip[ip] += 1
        doc = B.body(line)
        if doc is None:
            failures.add((r.topic, r.kafka_partition, r.kafka_offset))
        inv = doc.get("invoiceInfo") if doc else None
        items += max(1, len(inv)) if isinstance(inv, list) else 1
    got = {tuple(r)[:4]: r.n for r in jobs.requests_per_client_day(spark, tables).collect()}
    assert got == dict(per_client_day)
    top = sorted(per_ip.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.rank, r.real_client_ip, r.n) for r in jobs.top_client_ips(spark, tables).collect()] == [
        (i + 1, ip, n) for i, (ip, n) in enumerate(top)
    ]
    assert {tuple(r)[:3] for r in jobs.request_body_parse_failures(spark, tables).collect()} == failures
    assert jobs.explode_invoice_items(spark, tables).count() == items


def test_dedupe_request_messages(spark, tables):
    first, copies = {}, Counter()
    for r in _logs(spark, tables).itertuples():
        if r.payload is None:
            continue
        p = bytes(r.payload)
        copies[p] += 1
        order = (r.kafka_ts, r.kafka_partition, r.kafka_offset)
        if p not in first or order < first[p][0]:
            first[p] = (order, r.topic)
    expected = {(v[1], v[0][1], v[0][2]): copies[p] for p, v in first.items()}
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.copies for r in jobs.dedupe_request_messages(spark, tables).collect()}
    assert got == expected
