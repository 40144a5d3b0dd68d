"""Account rings against a search in plain Python."""

import collections
import json

import brute as B

from tidelake import jobs
from tidelake.plans import reports


def rings(requests):
    """(launch, member) -> (ring, members, addresses, requests) from (launch, member, address) triples."""
    used, found = collections.Counter((launch, member) for launch, member, _ in requests), {}
    members, addresses = collections.defaultdict(set), collections.defaultdict(set)
    for launch, member, address in requests:
        members[launch, address].add(member)
        addresses[launch, member].add(address)
    for launch, member in used:
        ring, reached, waiting = {member}, set(), [member]
        while waiting:
            for address in addresses[launch, waiting.pop()] - reached:
                reached.add(address)
                waiting += members[launch, address] - ring
                ring |= members[launch, address]
        if len(ring) > 1:
            found[launch, member] = (min(ring), len(ring), len(reached), used[launch, member])
    return found


def message(launch, member, address):
    """A log message made up for the test."""
    header = json.dumps({"x-app-upmid": member}) if member is not None else "-"
    body = json.dumps({"launchId": launch})
    line = f"real_client_ip({address}), request_method(POST), request_path(/launch/entries), request_body({body}), request_header({header}), time(-)"
    return (bytearray(line.encode()),)


def test_rings_over_several_steps(spark):
    chain = [("L", f"m{i:02}", f"10.0.0.{i + k}") for i in range(12) for k in (0, 1)]
    odd = [("L", "alone", "10.1.0.1"), ("M", "m00", "10.0.0.1"), ("M", "M00", "10.0.0.1"), ("L", "", "10.0.0.1"), ("L", None, "10.0.0.1"), ("L", "m03", "10.0.0.3")]
    rows = reports.launch_account_rings(spark.createDataFrame([message(*one) for one in chain + odd], "payload binary")).collect()
    want = rings([one for one in chain + odd if one[1]])
    assert {(r.launchId, r.upmId): tuple(r)[2:] for r in rows} == want and len(rows) == len(want) == 14


def test_rings_of_stored_logs(spark, small):
    requests = []
    for row in spark.read.parquet(f"{small}/request_logs.parquet").select("payload").collect():
        line = B.log_line(row.payload)
        if line is None or not B.is_entry_request(line):
            continue
        header = B.envelope((B.log_field(line, "request_header") or "").encode()) or {}
        one = B.as_text((B.body(line) or {}).get("launchId")), B.as_text(header.get("x-app-upmid")), B.log_field(line, "real_client_ip")
        if all(one):
            requests.append(one)
    rows = jobs.launch_account_rings(spark, small).collect()
    assert {(r.launchId, r.upmId): tuple(r)[2:] for r in rows} == rings(requests)
