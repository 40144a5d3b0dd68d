"""Results of the training-data jobs and pipeline stages against plain Python versions, over tables with odd rows."""

import hashlib
import itertools
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tidelake.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return [(row.doc_id, row.text or "") for row in rows]


def bag(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def token_ids(text, name, end):
    if name not in token_ids.__dict__:
        setattr(token_ids, name, Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    return [*getattr(token_ids, name).encode(text, add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_digests_of_texts_without_repeats(spark, odd, texts):
    first = {}
    for doc, text in texts:
        found = WORDS.findall(text)
        for i in range(len(found) - 12 if doc is not None else 0):
            key = tuple(found[i : i + 13])
            first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, text in texts:
        found = WORDS.findall(text)
        lost = {i + j for i in range(len(found) - 12) if doc is not None and first[tuple(found[i : i + 13])] < doc for j in range(13)}
        kept = " ".join(word for i, word in enumerate(found) if i not in lost)
        want.append((doc, len(found), len(lost), hashlib.sha256(kept.encode()).hexdigest()))
    assert bag(queries.without_repeats(spark, odd), "doc_id", "n_words", "n_removed", "kept_sha256") == Counter(want)


def test_fingerprints_and_their_groups(spark, odd, texts):
    prints = []
    for _, text in texts:
        found = WORDS.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = {one: one for one in prints}

    def root(one):
        while group[one] != one:
            one = group[one]
        return one

    for a, b in itertools.combinations(group, 2):
        if (a ^ b).bit_count() <= 3:
            group[root(a)] = root(b)
    least = defaultdict(lambda: 1 << 63)
    for (doc, _), one in zip(texts, prints):
        if doc is not None:
            least[root(one)] = min(least[root(one)], doc)
    want = Counter((doc, f"{one:016x}", least[root(one)]) for (doc, _), one in zip(texts, prints))
    assert bag(queries.near_duplicate_groups(spark, odd), "doc_id", "fingerprint", "component_id") == want


def test_stored_token_digests(spark, odd, texts):
    got = queries.stored_tokens(spark, odd).orderBy("start").collect()
    assert [row.doc_id for row in got] == sorted(doc for doc, _ in texts)
    assert [row.start for row in got] == list(itertools.accumulate([0, *[row.n_tokens for row in got]]))[:-1]
    ids = [(doc, token_ids(text, "word_bpe_49k.json", 2)) for doc, text in texts]
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in got) == Counter((doc, len(x), crc(x)) for doc, x in ids)


def test_archived_page_digests(spark, odd):
    pages = [(row.page_id, (row.html or "").encode()) for row in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    last = {}
    for page, data in pages:
        last[data] = max(page, last.get(data, page))
    want = Counter()
    for page, data in pages:
        again = len(data) >= 1000 and last[data] != page
        want[page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[data] if again else None] += 1
    assert bag(queries.archived_pages(spark, odd), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_every_stage_takes_what_the_one_before_kept(spark, odd):
    docs = queries.table(spark, odd, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd).cache()
        ids, before = {row.doc_id for row in kept.select("doc_id").collect()}, {row.doc_id for row in docs.select("doc_id").collect()}
        assert ids and ids <= before, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        if name != "packing":
            assert kept.columns == columns, name
            docs = kept
    assert ids == before
    texts = dict(docs.select("doc_id", "text").collect())
    found = defaultdict(int)
    for row in kept.collect():
        found[row.doc_id] += row.length
    assert found == {doc: len(token_ids(text or "", "byte_bpe_50k.json", 0)) for doc, text in texts.items()}
