"""The hash tree against one built in plain Python."""

import collections
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidelake.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def proof_tree(digests):
    """Root of a tree and, per leaf, the digests before and after it on each level."""
    levels, found = [digests], []
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    for i in range(len(digests)):
        witness = []
        for level in levels[:-1]:
            first = i - i % 16
            witness.append(("".join(level[first:i]), "".join(level[i + 1 : first + 16])))
            i //= 16
        found.append(witness)
    return levels[-1][0], found


# Trees of one leaf, one run, just over a block, and several blocks; odd names, repeated and null ids.
SIZES = {None: 3, "": 1, "a": 16, "B": 17, "é": 257, "zz": 700}
ROWS = [(i if i % 50 else None, source, f"{source}{i - i % 7}", "clash") for source, size in SIZES.items() for i in range(size)]


@pytest.fixture(scope="module")
def leaves(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, source string, text string, root string").repartition(5)
    return rows.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text")))


def test_witnesses_equal_those_of_a_plain_tree(leaves):
    trees = collections.defaultdict(list)
    for doc_id, source, text, _ in ROWS:
        fields = "".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, text))
        trees[source].append(((doc_id is not None, doc_id or 0), digest(fields), doc_id))
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {source: proof_tree([leaf for _, leaf, _ in sorted(trees[source])]) for source in order}
    root, above = proof_tree([built[source][0] for source in order])
    want = [
        (doc_id, source, leaf, built[source][0], root, tuple(own + outer))
        for source, outer in zip(order, above)
        for (_, leaf, doc_id), own in zip(sorted(trees[source]), built[source][1])
    ]
    got = merkle.with_witnesses(leaves).select("doc_id", "source", "leaf", "subroot", "root", "witness").collect()
    assert collections.Counter((*row[:5], tuple(map(tuple, row.witness))) for row in got) == collections.Counter(want)


def test_only_changed_rows_fail_verification(leaves):
    now = F.when(F.col("doc_id") == 11, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    rows = merkle.verified(merkle.with_witnesses(leaves), now).collect()
    assert len(rows) == len(ROWS) and all(row.verified == (row.doc_id != 11) for row in rows)


def test_one_leaf_and_no_leaf(leaves):
    only = merkle.with_witnesses(leaves.filter("source = ''")).first()
    assert only.leaf == only.subroot == only.root and only.witness == []
    assert merkle.with_witnesses(leaves.filter(F.lit(False))).count() == 0


def test_field_boundaries_matter(spark):
    pairs = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "bc"), ("-", "bc"), ("", "bc")], "x string, y string")
    assert pairs.select(merkle.leaf_digest(F.col("x"), F.col("y"))).distinct().count() == 5
