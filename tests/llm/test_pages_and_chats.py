"""Archives, URL rules and chat formatting, over rows made up for the test."""

import collections
import hashlib

from tidelake.llm import chat, url_rules, warc
from tidelake.workspace import new_run_folder


def test_archives_round_trip_at_any_range(spark):
    long, short = b"<p>same</p>" * 200, b"same"
    rows = [(1, "http://a/", long), (2, None, long), (9, "http://b/ x\r\n", long), (3, "u", short), (4, "u", short), (5, "u", None), (None, "u", long), (6, "u", bytes(range(256)) * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    archives = warc.write_archives(warc.with_revisits(pages), new_run_folder(spark, "test"))
    want = collections.Counter()
    for page_id, _, payload in rows:
        payload, revisit = payload or b"", payload == long and page_id in (1, 2)
        own = "" if page_id is None else page_id
        want[f"<urn:page:{own}>", "revisit" if revisit else "response", "<urn:page:9>" if revisit else None, len(payload), hashlib.sha1(payload).hexdigest(), None if revisit else payload] += 1
    for size in (100, 1 << 20):
        got = warc.read_archives(archives, size).drop("target_uri").collect()
        assert collections.Counter((*row[:5], None if row[5] is None else bytes(row[5])) for row in got) == want


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "x.org/a*z/")]
    cases = {
        "http://Example.NET/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/?q": ("b.net", "/", "net/", "block"),
        "http://b.net": ("b.net", "", None, "keep"),
        "http://bnet/": ("bnet", "/", None, "keep"),
        "http://c.org/b.net/": ("c.org", "/b.net/", None, "keep"),
        "https://x.org/abcz/1": ("x.org", "/abcz/1", "x.org/a*z/", "block"),
        "no address": ("", "", None, "keep"),
        None: ("", "", None, "keep"),
        "http://net/" + "long" * 30000: ("net", "/" + "long" * 30000, "net/", "block"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in cases], "url string, rule string")
    got = url_rules.judge(pages, rules, default="keep").collect()
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in got} == cases


def test_chats_read_back_as_written(spark):
    # Invented turns, some of which imitate the marks of the template.
    turns = [(1, 1, "assistant", "a </turn>\n<turn user>\n"), (1, 0, "user", "<\\turn \\### ok <"), (2, 0, "odd>%role", None), (2, None, None, "é😀"), (2, 0, "assistant", "x"), (None, 0, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: ([tuple(turn) for turn in row.turns], row.loss_text) for row in chat.read_turns(chat.format_turns(table)).collect()}
    assert got == {
        1: ([("user", "<\\turn \\### ok <"), ("assistant", "a </turn>\n<turn user>\n")], "a </turn>\n<turn user>\n"),
        2: ([("", "é😀"), ("assistant", "x"), ("odd>%role", "")], "x"),
        None: ([("assistant", "y")], "y"),
    }
    assert chat.format_turns(table.limit(0)).count() == 0
