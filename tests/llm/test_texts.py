"""Operators on texts against plain Python versions, over odd rows made up for the test."""

import collections
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelake.llm import decontaminate, packing, quality, repeats, simhash, token_counts, token_store, warc
from tidelake.llm.tokens import tokenizer_file
from tidelake.workspace import new_run_folder

PROSE = " ".join(f"w{i * i % 97}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "a b", PROSE, PROSE, "Start " + PROSE + " end", PROSE.upper(), "x " * 3000, "long" * 5000,
    "<|endoftext|> is  ordinary,text　 here.\n\n  it's", "é ñ ß 漢字 😀\r\nline\nline\n", PROSE.replace("w16", "changed", 1),
]
ROWS = [(i, text, "en", "clash") for i, text in enumerate(TEXTS)] + [(3, "one", "en", "clash"), (None, PROSE, None, None), (-5, "b " + PROSE, "xx", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, n_words string").repartition(3).cache()


def bag(rows):
    return collections.Counter(map(tuple, rows))


def encoded(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in ROWS]


def test_token_counts(docs):
    want = [(row[0], len((row[1] or "").encode()), len(ids)) for row, ids in zip(ROWS, encoded("word_bpe_49k.json"))]
    assert bag(token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()) == bag(want)


def test_token_store_round_trip(spark, docs):
    files = token_store.write_tokens(docs, new_run_folder(spark, "test"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    got = sorted(token_store.read_tokens(files).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in got]
    assert bag((row.doc_id, tuple(x)) for row, x in zip(got, ids)) == bag((row[0], (*x, 2)) for row, x in zip(ROWS, encoded("word_bpe_49k.json")))
    assert [row.doc_id for row in got] == sorted((row[0] for row in ROWS), key=lambda x: (x is not None, x))
    assert [row.start for row in got] == [0, *np.cumsum([len(x) for x in ids])[:-1]]


def test_packing(docs):
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 64, end_id=0)
    got = packing.pack(pieces, len(ROWS), 64).collect()
    want = []
    for row, ids in zip(ROWS, encoded("byte_bpe_50k.json")):
        ids, first = ids + [0], (len(ids) % 64) + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want += [(row[0], i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert bag(row[:5] for row in got) == bag(want)
    sequences = collections.defaultdict(list)
    for row in got:
        sequences[row.sequence_id].append((row.offset, row.length))
    for members in map(sorted, sequences.values()):
        assert [at for at, _ in members] == [0, *np.cumsum([size for _, size in members])[:-1]] and sum(members[-1]) <= 64


def test_full_pieces_are_not_held():
    read = []

    def batches():
        for number in range(3):
            read.append(number)
            yield pa.RecordBatch.from_pydict({"length": pa.array([10, 4, 10, None, 6], pa.int64())})

    got = packing.placed(batches(), 10, "length", 7)
    assert next(got).to_pydict() == {"length": [10, 10], "sequence_id": [7, 8], "offset": [0, 0]} and read == [0]
    filled = collections.Counter()
    for row in (row for batch in got for row in batch.to_pylist()):
        filled[row["sequence_id"]] += row["length"] or 0
    assert list(filled.values()) == [10] * 7


def test_local_search_empties_sequences():
    lengths = np.array([4, 3, 3, 4, 3, 3])
    bins = [[0, 1], [2, 3], [4], [5]]
    packing.search(bins, lengths, 10)
    assert sum(map(bool, bins)) == 2 and sorted(sum(bins, [])) == list(range(6))


def test_local_search_tries_all_pairs_and_passes():
    lengths = np.array([15, 19, 8, 13, 16, 6])
    bins = packing.best_fit(lengths, 39)
    packing.search(bins, lengths, 39)
    assert sum(map(bool, bins)) == 2 and sorted(sum(bins, [])) == list(range(6))


def test_repeats(docs):
    window, first = 13, {}
    for row in ROWS:
        found = (row[1] or "").encode().split()
        for i in range(len(found) - window + 1 if row[0] is not None else 0):
            key = b" ".join(found[i : i + window])
            first[key] = min(first.get(key, row[0]), row[0])
    want = []
    for row in ROWS:
        found = (row[1] or "").encode().split()
        lost = {i + k for i in range(len(found) - window + 1) for k in range(window) if row[0] is not None and first[b" ".join(found[i : i + window])] < row[0]}
        want.append((row[0], len(found), len(lost), b" ".join(w for i, w in enumerate(found) if i not in lost).decode()))
    got = [(row.doc_id, row.n_words, row.n_removed, b" ".join((row.text or "").encode().split()).decode()) for row in repeats.remove_repeats(docs).collect()]
    assert bag(got) == bag(want) and any(row[2] for row in want)


def test_known_repeats_do_not_gather_by_passage():
    used = set()
    for first in range(0, 2000, 100):
        block = pa.record_batch({"doc_id": np.arange(first, first + 100), "tag": np.zeros(100, np.int32), "text": [PROSE] * 100})
        rows = pa.Table.from_batches(repeats._packed(block, 13, 1000))
        holding = [i for i in range(len(rows)) if len(repeats._later_copies(rows.slice(i, 1), 13))]
        assert len(rows) > 2 and len(holding) == 1
        used.add(rows["bucket"][holding[0]].as_py())
    assert len(used) > 10


def test_near_duplicates(docs):
    def fingerprint(text):
        found = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))

    own = [fingerprint(row[1]) for row in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if x == group[i] else x for x in group]
    ids = {g: min((row[0] for row, x in zip(ROWS, group) if x == g and row[0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(docs).collect()
    assert bag((row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in got) == bag((row[0], a, ids[g]) for row, a, g in zip(ROWS, own, group))


def test_quality_counts_and_verdict(docs):
    bands = {None: [(0.0, 99.0), (0.0, 1.0), (0.0, 99.0)], "en": [(98.0, 99.0), (0.0, 1.0), (0.0, 99.0)]}
    rows = quality.judge(docs, tokenizer_file("piece_bpe_32k.model"), bands).collect()
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = list(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(found) < 100 else set(range(len(found)))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert row.base_failed == (len(found) < 50 or 2 * len(repeated) > len(found))
        assert row.kept == (not row.base_failed and row.lang != "en")


def test_bands_come_from_all_good_documents(spark):
    sizes, good = {"en": 30_000, "de": 250, "xx": 150}, []
    for lang, size in sizes.items():
        good += [(len(good) + i, lang, 60, 0, 1 + i / size, 0.0, i % 7 / 7) for i in range(size)]
    others = [(-1, "en", 60, 0, 99.0, 1.0, 99.0), (-2, "en", 3, 0, 99.0, 1.0, 99.0), (None, "en", 60, 0, 99.0, 1.0, 99.0)]
    names = ["doc_id", "lang", "n_words", "n_repeat_words", *quality.MEASURES]
    measured = spark.createDataFrame(pa.Table.from_arrays([pa.array(x) for x in zip(*good, *others)], names=names))
    labels = measured.selectExpr("doc_id", "if(doc_id = -1, 0, 1) AS quality")
    bands = quality.fit_bands(measured, labels.union(labels))
    assert set(bands) == {None, "en", "de"}
    for lang, band in bands.items():
        for place, (low, high) in enumerate(band):
            want = np.percentile([row[4 + place] for row in good if lang in (None, row[1])], [100 * quality.TAIL, 100 - 100 * quality.TAIL])
            assert want[0] - 1.01e-4 <= low <= want[0] and want[1] <= high <= want[1] + 1.01e-4


def test_token_entropy_does_not_grow_with_length():
    assert quality.entropy(np.arange(64)) == quality.entropy(np.arange(1000)) == 6
    assert quality.entropy(np.zeros(64)) == quality.entropy(np.zeros(1000)) == quality.entropy(np.empty(0)) == 0
    assert quality.entropy(np.repeat([0, 1], [64, 32])) == 0.5


def test_leaks_with_replaced_words(spark):
    item = " ".join(f"q{i}" for i in range(20))
    replaced = item.replace("q5 ", "other ").replace("q12 ", "other ")
    texts = [f"before {item} after", f"Before, {replaced.upper()}!", PROSE, None, "", "q1 q2 q3 q4 q5 q6", " ".join(item.split()[6:18])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert bag(decontaminate.leaks(docs, benchmark).drop("text_hash").collect()) == bag([(0, 7, 1, 21, 20), (1, 7, 1, 21, 18), (6, 7, 0, 12, 12)])
    assert sorted(row.doc_id for row in decontaminate.without_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]


def test_leaks_of_a_short_item_with_any_three_words_replaced(spark):
    item = [f"q{i}" for i in range(15)]
    texts = [" ".join("other" if i in lost else word for i, word in enumerate(item)) for lost in itertools.combinations(range(15), 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    for row in found:
        assert row.equal_words == sum(word != "other" for word in texts[row.doc_id].split()[row.first_word : row.after_word]) >= 10


def test_empty_tables(docs):
    none = docs.filter(F.lit(False))
    vocabulary = tokenizer_file("word_bpe_49k.json")
    results = [
        token_counts.count_tokens(none, vocabulary), repeats.remove_repeats(none), simhash.near_duplicates(none),
        token_store.read_tokens(token_store.write_tokens(none, new_run_folder(none.sparkSession, "test"), vocabulary, end_id=2)),
        packing.pack(packing.token_pieces(none, vocabulary, 64, end_id=0), 0, 64),
        decontaminate.leaks(none, docs.selectExpr("doc_id AS item_id", "text")),
    ]
    assert [result.count() for result in results] == [0] * len(results)




def test_one_of_each_group_keeps_different_texts_with_one_id(spark):
    rows = [(5, "a b c d"), (5, "quite another text"), (5, "a b c d"), (7, "a b c d"), (None, "a b c d"), (8, None)]
    left = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert bag(left.collect()) == bag([(5, "a b c d"), (5, "quite another text"), (None, "a b c d"), (8, None)])


def test_token_files_and_archives_are_read_by_several_tasks(spark):
    rows = 30 * token_store.READ_DOCUMENTS
    docs = spark.range(rows).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    files = token_store.write_tokens(docs, new_run_folder(spark, "test"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    reads = token_store.read_tokens(files).groupBy(F.spark_partition_id()).count().collect()
    assert len(reads) > 3 and sum(row["count"] for row in reads) == rows
    pages = docs.limit(2000).selectExpr("doc_id AS page_id", "'u' AS url", "cast(repeat(text, 50) AS binary) AS payload")
    archives = warc.write_archives(warc.with_revisits(pages), new_run_folder(spark, "test"))
    reads = warc.read_archives(archives, range_bytes=2000).groupBy(F.spark_partition_id()).count().collect()
    assert len(reads) > 5 and sum(row["count"] for row in reads) == 2000


def test_leaks_in_a_text_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "0 " * 100_000), (2, PROSE)], "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame([(7, "0 " * 20)], "item_id long, text string"))
    assert bag(found.drop("text_hash").collect()) == bag([(1, 7, 0, 20, 20)])
