"""Token counts of a corpus, from the counts of its distinct pieces of text.

Documents are cut into pre-tokens, which gives a table of frequencies
(pre-token, document, times). Each distinct pre-token is encoded once, its token
count is joined to its frequencies, and the products are summed by document. No
document's ids ever exist. The counts of the most frequent pre-tokens, a table
of bounded size, go to the documents. All other frequencies are dealt out by
pre-token and meet its count there; a row holds those of a block of documents in
one bucket of pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.text import binary_array, blocks, buffer_of
from tidelake.llm.tokens import PieceEncoder, encoder, piece_starts

#: Input text bytes per bucket of pre-tokens, which bounds what a task holds at a time.
BUCKET_BYTES = 24 << 20
#: Pre-tokens whose counts go to the documents, the longest of them in bytes, and how often a block of documents must hold them.
FREQUENT, LONGEST_FREQUENT, MIN_TIMES = 50_000, 64, 4
FREQUENCIES = "bucket int, block long, doc_ids array<bigint>, n_bytes array<bigint>, tokens array<bigint>, pieces binary, numbers binary"
SUMS = "block long, doc_ids array<bigint>, n_bytes array<bigint>, docs array<int>, tokens array<bigint>"


def count_tokens(docs: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every row: doc_id, n_bytes, n_tokens, without added special tokens.

    A null text counts as empty. ``docs`` should be a stored table, since a
    block of documents is known by its place in the input.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)
    frequent = frequent_pieces(texts)
    known = dict(zip(frequent, PieceEncoder(vocabulary).count(frequent).tolist()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(blocks(batches, "text")):
            yield _frequencies(block, TaskContext.get().partitionId() << 32 | number, buckets, known)

    def join(table: pa.Table) -> pa.Table:
        return _sums(table, vocabulary)

    frequencies = texts.mapInArrow(deal, FREQUENCIES)
    sums = frequencies.groupBy("bucket").applyInArrow(join, SUMS)
    return sums.groupBy("block").applyInArrow(_total, "doc_id long, n_bytes long, n_tokens long")


def frequent_pieces(texts: DataFrame) -> list[bytes]:
    """The most frequent pre-tokens of all texts. Which ones they are decides where they are counted, not how."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = buffer_of(block.column("text"))
            starts = piece_starts(data, offsets[:-1][np.diff(offsets) > 0])
            coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
            times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            short = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) <= LONGEST_FREQUENT
            often = np.flatnonzero((times >= MIN_TIMES) & short)
            yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(often)).cast(pa.binary()), pa.array(times[often])], names=["piece", "times"])

    counts = texts.select("text").mapInArrow(count, "piece binary, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    return [bytes(row.piece) for row in counts.orderBy(F.desc("times"), "piece").limit(FREQUENT).collect()]


def _frequencies(block: pa.RecordBatch, number: int, buckets: int, known: dict[bytes, int]) -> pa.RecordBatch:
    """How often each pre-token occurs in each document of the block, by bucket; one row names the documents and has their tokens in ``known`` pre-tokens."""
    data, offsets = buffer_of(block.column("text"))
    starts = piece_starts(data, offsets[:-1][np.diff(offsets) > 0])
    tokens, rows = np.zeros(len(block), np.int64), []
    if len(starts):
        coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        doc = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, offsets)))
        pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) << 32 | doc, return_counts=True)
        doc, spread = pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(pieces))
        ends = np.cumsum(spread)
        counted = np.fromiter((known.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        of = counted[pairs >> 32]
        tokens += np.bincount(doc[of > 0], (of * times)[of > 0], len(block)).astype(np.int64)
        bucket = np.fromiter((-1 if n >= 0 else xxhash.xxh64_intdigest(piece) % buckets for piece, n in zip(pieces, counted.tolist())), np.int64, len(pieces))
        order = np.argsort(bucket, kind="stable")[np.count_nonzero(counted >= 0) :]
        pack = zstandard.ZstdCompressor(level=3).compress
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
            at = np.repeat(ends[own] - np.cumsum(spread[own]), spread[own]) + np.arange(spread[own].sum())
            strings = [pieces[i] for i in own.tolist()]
            numbers = [[len(own), len(at)], list(map(len, strings)), spread[own], doc[at], times[at]]
            rows.append((int(bucket[own[0]]), number, None, None, None, pack(b"".join(strings)), pack(np.concatenate(numbers).astype("<u4").tobytes())))
    rows.append((number % buckets, number, block.column("doc_id").to_pylist(), np.diff(offsets).tolist(), tokens, None, None))
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["bucket", "block", "doc_ids", "n_bytes", "tokens", "pieces", "numbers"])


def _sums(table: pa.Table, vocabulary: bytes) -> pa.Table:
    """Tokens that the pre-tokens of one bucket add to each document."""
    unpack = zstandard.ZstdDecompressor().decompress
    named = table.filter(pc.is_valid(table.column("doc_ids")))
    rows = [(row["block"], row["doc_ids"], row["n_bytes"], range(len(row["doc_ids"])), row["tokens"]) for row in named.select(["block", "doc_ids", "n_bytes", "tokens"]).to_pylist()]
    table = table.filter(pc.is_valid(table.column("pieces")))
    if len(table):
        numbers = [np.frombuffer(unpack(x), "<u4").astype(np.int64) for x in table.column("numbers").to_pylist()]
        lengths = np.concatenate([x[2 : 2 + x[0]] for x in numbers])
        strings = np.frombuffer(b"".join(map(unpack, table.column("pieces").to_pylist())), np.uint8)
        coded = binary_array(strings, np.insert(np.cumsum(lengths), 0, 0)).dictionary_encode()
        tokens = encoder(vocabulary).count(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        first = 0
        for block, x in zip(table.column("block").to_pylist(), numbers):
            count, pairs = int(x[0]), int(x[1])
            spread, doc, times = x[2 + count : 2 + 2 * count], x[2 + 2 * count :][:pairs], x[2 + 2 * count + pairs :]
            total = np.bincount(doc, np.repeat(tokens[first : first + count], spread) * times).astype(np.int64)
            found = np.flatnonzero(total)
            rows.append((block, None, None, found, total[found]))
            first += count
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["block", "doc_ids", "n_bytes", "docs", "tokens"])


def _total(table: pa.Table) -> pa.Table:
    """The documents of one block with the sums of all buckets."""
    doc_ids, n_bytes = (table.column(name).combine_chunks().flatten() for name in ("doc_ids", "n_bytes"))
    docs, tokens = (table.column(name).combine_chunks().flatten().to_numpy() for name in ("docs", "tokens"))
    total = np.bincount(docs, tokens, len(doc_ids)).astype(np.int64)
    return pa.table([doc_ids, n_bytes, pa.array(total)], names=["doc_id", "n_bytes", "n_tokens"])
