"""Erasing members from both tables and both zones."""

import os
import shutil
from collections import Counter

from tidelake import jobs
from tidelake.plans import ingest, lake


def _put_in_place(replaced):
    for old, copy in replaced:  # all written by this test
        old = old.replace("file:", "")
        os.remove(os.path.join(os.path.dirname(old), f".{os.path.basename(old)}.crc"))
        if copy:
            shutil.copyfile(copy.replace("file:", ""), old)
        else:
            os.remove(old)


def _bytes(root):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".gz")]
    return {path: open(path, "rb").read() for path in found}


def test_erased_members_leave_no_row_and_the_rest_is_unchanged(spark, small):
    paths, db = jobs.landed_lake(spark, small, "test_erasure")

    def zones():
        schemas = jobs.lake_schemas(spark, small, paths)
        raw = [ingest.read_history(spark, paths.raw("launch_entries")), jobs.read_requests(spark, paths.raw("waf_entries"))]
        published = [lake.read_published(spark, paths.published(name), schema) for name, schema in schemas.items()]
        return [[row.asDict() for row in rows.collect()] for rows in (*raw, *published)]

    def text(rows):
        return Counter(tuple(sorted((k.lower(), str(v)) for k, v in row.items())) for row in rows)

    before = zones()
    # Every third member of the history, and one known from a request alone.
    ids = sorted({row["upmId"] for row in before[0] if row["upmId"]})[::3]
    ids.append(min({row["x-app-upmid"] for row in before[1] if row["x-app-upmid"]} - {row["upmId"] for row in before[0]}))
    entries = {row["db_item_key"] for row in before[0] if row["upmId"] in ids}
    checkouts = {row["checkoutId"] for row in before[0] if row["db_item_key"] in entries} - {None, ""}

    def kept(rows):
        return [r for r in rows if r.get("db_item_key", "") not in entries and r.get("x-app-upmid") not in ids and ("db_item_key" in r or r["checkoutId"] not in checkouts)]

    files = _bytes(paths.root)
    counts, replaced = jobs.clean_copies_without(spark, small, paths.root, [f" {one}\t" for one in ids] + [""])
    assert _bytes(paths.root) == files  # nothing changes before the copies are put in place
    _put_in_place(replaced)
    after = zones()
    assert [text(rows) for rows in after] == [text(kept(rows)) for rows in before]
    assert all(len(now) < len(then) for now, then in zip(after, before))
    touched = {old.replace("file:", "") for old, _ in replaced}
    assert {path: data for path, data in _bytes(paths.root).items() if path not in touched} == {path: data for path, data in files.items() if path not in touched}

    rows = counts.collect()
    for table, then, now in (("launch_entries", before[0], after[0]), ("waf_entries", before[1], after[1])):
        assert sum(r.n_left for r in rows if r.table_name == table) == len(now)
        assert sum(r.n_erased for r in rows if r.table_name == table) == len(then) - len(now)

    # Both ingests resume and publishing finds nothing new, nor does a second erasure.
    jobs.landed_lake(spark, small, "test_erasure", paths.root)
    assert [text(rows) for rows in zones()] == [text(rows) for rows in after]
    assert spark.table(f"{db}.launch_entries").count() == len(after[2])
    counts, replaced = jobs.clean_copies_without(spark, small, paths.root, ids)
    assert replaced == [] and counts.where("n_erased > 0").count() == 0
