"""Removing passages that already stand in an earlier document.

A window is a fixed number of consecutive words. Neighbouring windows mostly
share their minimiser, the word triple with the smallest hash, so they travel
together as one packed string to the bucket of that minimiser. A bucket thus
holds every copy of its windows; sorting them shows in which document each one
starts first. Only the places of later copies return to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.text import as_bytes, binary_array, blocks, words
from tidelake.llm.tokens import release

#: Words of a minimiser. Single words would send many windows to the bucket of one frequent word.
MINIMISER_WORDS = 3
#: Input text bytes per bucket, which bounds what a task holds at a time.
BUCKET_BYTES = 4 << 20
PLACES = "doc_id long, tag int, start int, stop int"


def remove_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Returns the rows with ``text`` changed, plus ``n_words`` and ``n_removed``
    (columns of these names are replaced). A removed word takes the white
    space after it along; other text stays as it is. Windows are judged on the
    input. Texts shorter than a window, null texts and rows without an id lose
    nothing and remove nothing; rows with the same id do not affect each other.
    """
    docs = docs.drop("n_words", "n_removed")
    own_id, own_tag = docs[doc_id].cast("long"), _tag(docs[text])
    places = (
        repeated_places(docs.select(own_id.alias("doc_id"), own_tag.alias("tag"), docs[text].alias("text")).filter("doc_id is not null AND text is not null"), window)
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("tag").alias("_tag"))
        .agg(F.collect_list(F.struct("start", "stop")).alias("_places"))
    )
    joined = docs.join(places, (own_id == places["_doc_id"]) & (own_tag == places["_tag"]), "left").drop("_doc_id", "_tag")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            kept, counts, removed = [], [], []
            for value, ranges in zip(as_bytes(block.column(text)), block.column("_places")):
                found = words(value)
                lost = _covered(ranges.values, len(found)) if ranges.is_valid else None
                counts.append(len(found))
                removed.append(0 if lost is None else int(lost.sum()))
                kept.append(value if lost is None else _without(value, found, lost))
            texts = pc.if_else(block.column(text).is_null(), None, pa.array(kept, pa.binary()).cast(pa.string()))
            changed = {text: texts, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            names = [name for name in block.schema.names if name != "_places"] + ["n_words", "n_removed"]
            yield pa.RecordBatch.from_arrays([changed[name] if name in changed else block.column(name) for name in names], names=names)

    return joined.mapInArrow(cut, docs.schema.add("n_words", "long").add("n_removed", "long"))


def _tag(text: F.Column) -> F.Column:
    """Tells rows with the same id but different texts apart."""
    return (F.crc32(text.cast("binary")) - F.lit(1 << 31)).cast("int")


def _covered(places: pa.StructArray, count: int) -> np.ndarray:
    """Which of ``count`` words the places cover."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, places.field("start").to_numpy(), 1)
    np.add.at(change, places.field("stop").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _without(text: bytes, found: list[bytes], lost: np.ndarray) -> bytes:
    """The text without the lost words and the white space after each."""
    kept, at, runs = [], 0, np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]).astype(np.int8)))
    starts, place = [], 0
    for word in found:
        place = text.index(word, place)
        starts.append(place)
        place += len(word)
    starts.append(len(text))
    for first, after in runs.reshape(-1, 2).tolist():
        kept.append(text[at : starts[first]])
        at = starts[after]
    return b"".join([*kept, text[at:]])


def repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """Word ranges (doc_id, tag, start, stop) of the windows that also start in a document with a smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for block in blocks(batches, "text"):
            yield from _packed(block, window, buckets)

    def judge(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return _later_copies(table, window)

    packed = docs.mapInArrow(send, "bucket int, runs binary, texts binary")
    return packed.groupBy("bucket").applyInArrow(judge, PLACES)


def _windows(texts: list[bytes], window: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words end to end with a space after each, their ends, exact word numbers, per word its text and whether a window starts."""
    split = [words(text) for text in texts]
    joined = b"".join(b" ".join(found) + b" " for found in split if found)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1
    counts = np.fromiter(map(len, split), np.int64, len(split))
    of = np.repeat(np.arange(len(split)), counts)
    last = np.cumsum(counts)[of]
    return joined, np.insert(ends, 0, 0), of, np.arange(len(of)) + window <= last, np.arange(len(of)) - (last - counts[of])


def _packed(block: pa.RecordBatch, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same minimiser, one row for each bucket.

    Rows are taken in the order of their ids, so a run that an earlier
    document of the block holds as well needs no sending: its place is known
    to be a repeat and travels alone, to a bucket chosen by block, so that the
    places of a frequent passage do not meet in one.
    """
    block = block.take(pc.sort_indices(block.column("doc_id")))
    doc_ids, tags = block.column("doc_id").to_numpy(), block.column("tag").to_numpy()
    joined, bounds, of, starts_window, place = _windows(as_bytes(block.column("text")), window)
    if not starts_window.any():
        return
    coded = binary_array(np.frombuffer(joined, np.uint8), bounds).dictionary_encode()
    word_hash = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    least = _minimisers(word_hash[coded.indices.to_numpy()], window)
    begins = np.flatnonzero(starts_window)
    new = np.ones(len(begins), bool)
    new[1:] = (np.diff(begins) > 1) | (least[begins[1:]] != least[begins[:-1]]) | (of[begins[1:]] != of[begins[:-1]])
    first = begins[new]
    count = np.diff(np.append(np.flatnonzero(new), len(begins)))
    texts = [joined[a:b] for a, b in zip(bounds[first].tolist(), bounds[first + count + window - 1].tolist())]
    owners: dict[bytes, int] = {}
    doc_of = doc_ids[of[first]]
    known = np.fromiter((owners.setdefault(text, doc) < doc for text, doc in zip(texts, doc_of.tolist())), bool, len(texts))
    own_bucket = xxhash.xxh64_intdigest(doc_ids.tobytes()) % buckets
    bucket = np.where(known, own_bucket, (least[first] % np.uint64(buckets)).astype(np.int64))
    runs = np.rec.fromarrays([doc_of, tags[of[first]], place[first], np.where(known, -count, count)], dtype=[("doc", "<i8"), ("tag", "<i4"), ("place", "<i4"), ("count", "<i4")])
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    pack = zstandard.ZstdCompressor(level=5).compress
    rows = []
    for rank in np.split(order, cuts[1:]):
        strings = b"".join([texts[i] for i in rank[~known[rank]].tolist()])
        columns = b"".join(runs[name][rank].tobytes() for name in runs.dtype.names)
        rows.append((int(bucket[rank[0]]), pack(columns), pack(strings)))
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["bucket", "runs", "texts"])


def _minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a word triple in the window from each word on."""
    least = hashes.copy()
    for i in range(1, min(MINIMISER_WORDS, window)):
        least[:-i] = least[:-i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:]
    least ^= least >> np.uint64(32)
    width, span = window - min(MINIMISER_WORDS, window) + 1, 1
    while span < width:
        step = min(span, width - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _later_copies(table: pa.Table, window: int) -> pa.Table:
    """Ranges of the windows of one bucket that an earlier document also holds."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts: dict[str, list[np.ndarray]] = {"doc": [], "tag": [], "place": [], "count": []}
    for packed in table.column("runs").to_pylist():
        data = unpack(packed)
        rows, at = len(data) // 20, 0
        for name, kind in zip(parts, ("<i8", "<i4", "<i4", "<i4")):
            parts[name].append(np.frombuffer(data, kind, rows, at))
            at += rows * np.dtype(kind).itemsize
    doc, tag, place, count = (np.concatenate(x) for x in parts.values())
    known = count < 0
    found = [(doc[known], tag[known], place[known], place[known] - count[known] + window - 1)]
    doc, tag, place, count = (x[~known] for x in (doc, tag, place, count))
    joined = b"".join(map(unpack, table.column("texts").to_pylist()))
    if len(count):
        bounds = np.insert(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1, 0, 0)
        word = binary_array(np.frombuffer(joined, np.uint8), bounds).dictionary_encode().indices.to_numpy()
        first = np.cumsum(count + window - 1) - (count + window - 1)
        run = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        later = _starts_earlier(word, first[run] + step, doc[run], window)
        edge = np.diff(np.concatenate([[0], later, [0]]).astype(np.int8))
        new_run = np.append(True, run[1:] != run[:-1])
        begins = np.flatnonzero(later & (new_run | (edge[:-1] == 1)))
        ends = np.flatnonzero(later & (np.append(new_run[1:], True) | (edge[1:] == -1)))
        found.append((doc[run[begins]], tag[run[begins]], place[run[begins]] + step[begins], place[run[begins]] + step[ends] + window))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names=["doc_id", "tag", "start", "stop"])


def _starts_earlier(word: np.ndarray, at: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Which windows (beginning at ``at`` in ``word``) also begin in a document smaller than their own.

    Windows are sorted by a hash of their word numbers and compared word by
    word with the first of their hash; those that differ are sorted by their words.
    """
    mixed = np.zeros(len(at), np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word[at + i].astype(np.uint64)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    group = np.cumsum(np.diff(mixed[order], prepend=mixed[order[:1]]) != 0)
    heads = order[np.flatnonzero(np.diff(group, prepend=-1))][group]
    same = np.ones(len(at), bool)
    repeated = np.flatnonzero(heads != order)
    for i in range(window):
        same[repeated] &= word[at[heads[repeated]] + i] == word[at[order[repeated]] + i]
    earliest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group[same], doc[order[same]])
    result = np.zeros(len(at), bool)
    result[order] = earliest[group] < doc[order]
    odd = order[np.isin(group, group[~same])] if not same.all() else order[:0]
    firsts: dict[bytes, int] = {}
    keys = [word[at[i] : at[i] + window].tobytes() for i in odd]
    for key, owner in zip(keys, doc[odd].tolist()):
        firsts[key] = min(owner, firsts.get(key, owner))
    result[odd] = [firsts[key] < owner for key, owner in zip(keys, doc[odd].tolist())]
    return result
