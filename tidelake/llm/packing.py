"""Packing documents into training sequences of a fixed length with little padding.

Documents are dealt into groups of bounded size, one to a task. A group is
packed best fit first; then a local search empties sequences: it moves a piece
of the least filled sequence into another's gap, or exchanges it for a
shorter one, or two pieces for one. Every step makes a fuller sequence fuller,
so the sum of squared fills grows until no step is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.text import BLOCK_BYTES, blocks
from tidelake.llm.tokens import encoder, release

#: Pieces that are packed together. A group wastes less than one sequence where short pieces abound.
GROUP_PIECES = 20_000
#: Rows that are looked at and handed on together; with their ids they take a few megabytes.
SLICE_ROWS = 1_000


def token_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int, with_ids: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text as pieces of at most ``capacity`` token ids, the last followed by ``end_id``.

    Only longer texts are cut, and only their first piece may be shorter than
    ``capacity``. A null text counts as empty: one piece with the end id.
    Columns: doc_id, piece (from 0), start (ids before it in its document),
    length, ids_crc32 of the ids as little-endian unsigned 32-bit numbers,
    and with ``with_ids`` those ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES // 2 if with_ids else BLOCK_BYTES):  # ids to keep take memory, too
            ids, bounds = encoder(vocabulary).encode(block.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            pieces = -(-lengths // capacity)
            of = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = lengths[of] - (pieces[of] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            values = [ids[a:b].tobytes() for a, b in zip(bounds[of] + start, bounds[of] + end)]
            columns = [block.column("doc_id").take(pa.array(of)), piece.astype(np.int32), start, end - start, np.fromiter(map(zlib.crc32, values), np.int64, len(of))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns + [values] * with_ids], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack(items: DataFrame, expected: int, capacity: int, length: str = "length") -> DataFrame:
    """Give every row a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``length`` must lie between 0 and ``capacity``; null counts as 0.
    ``expected`` is about how many rows there are and sets the number of
    groups. Rows of a sequence follow each other from offset 0 without gaps.
    Input columns named sequence_id or offset are replaced.
    """
    items = items.drop("sequence_id", "offset")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        return placed(batches, capacity, length, TaskContext.get().partitionId() << 32)

    schema = items.schema.add("sequence_id", "long").add("offset", "long")
    return items.repartition(max(1, expected // GROUP_PIECES)).mapInArrow(place, schema)


def placed(batches: Iterator[pa.RecordBatch], capacity: int, length: str, sequence: int) -> Iterator[pa.RecordBatch]:
    """The rows with their places in sequences numbered from ``sequence``.

    A row of full length is a sequence by itself and handed on at once. Only
    shorter ones are held, until their group is complete.
    """
    held, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            full = pc.fill_null(pc.equal(part.column(length), capacity), False)
            alone = part.filter(full)
            if alone.num_rows:
                yield from _with_places(pa.Table.from_batches([alone]), np.arange(sequence, sequence + alone.num_rows), np.zeros(alone.num_rows, np.int64))
                sequence += alone.num_rows
            held.append(part.filter(pc.invert(full)))
            rows += held[-1].num_rows
        if rows >= 2 * GROUP_PIECES:
            yield from _pack_group(pa.Table.from_batches(held), capacity, length, sequence)
            sequence += rows
            held, rows = [], 0
    if rows:
        yield from _pack_group(pa.Table.from_batches(held), capacity, length, sequence)


def _pack_group(group: pa.Table, capacity: int, length: str, sequence: int) -> Iterator[pa.RecordBatch]:
    lengths = np.nan_to_num(group.column(length).to_numpy(), nan=0).astype(np.int64)
    bins = best_fit(lengths, capacity)
    search(bins, lengths, capacity)
    ids, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, members in enumerate(filter(None, bins), sequence):
        ids[members] = number
        offsets[members] = np.cumsum(lengths[members]) - lengths[members]
    return _with_places(group, ids, offsets)


def _with_places(rows: pa.Table, ids: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from rows.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).to_batches()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place rows, longest first, each where it leaves the smallest gap."""
    bins: list[list[int]] = []
    by_gap: dict[int, list[int]] = {}
    gaps = 0  # bit g is set while some bin has a gap of g
    for row in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[row])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            target = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, target = capacity, len(bins)
            bins.append([])
        bins[target].append(row)
        by_gap.setdefault(gap - size, []).append(target)
        gaps |= 1 << (gap - size)
    return bins


def search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> None:
    """Empty as many bins as moves and exchanges can; emptied bins stay as empty lists."""
    fewest = -(-int(lengths.sum()) // capacity)
    used = sum(map(bool, bins))
    if used <= fewest:
        return
    home = np.empty(len(lengths), np.int64)
    for number, members in enumerate(bins):
        home[members] = number
    gap = capacity - np.bincount(home, lengths, len(bins)).astype(np.int64)
    while True:
        before = gap.copy()
        for donor in np.argsort(-gap, kind="stable").tolist():
            if not bins[donor]:
                continue
            while bins[donor] and _step(bins, donor, lengths, home, gap):
                pass
            if not bins[donor]:
                gap[donor] = -1  # takes nothing any more
                used -= 1
                if used <= fewest:
                    return
        if np.array_equal(gap, before):
            return


def _step(bins: list[list[int]], donor: int, lengths: np.ndarray, home: np.ndarray, gap: np.ndarray) -> bool:
    """One move or exchange that leaves less in ``donor``; false if there is none."""
    own = sorted(bins[donor], key=lambda row: -lengths[row])
    room = gap.copy()
    room[donor] = -1
    fuller = room <= gap[donor]

    def shift(given: list[int], taken: list[int], target: int) -> bool:
        for rows, source, to in ((given, donor, target), (taken, target, donor)):
            for row in rows:
                bins[source].remove(row)
                bins[to].append(row)
                home[row] = to
                gap[source] += lengths[row]
                gap[to] -= lengths[row]
        return True

    for row in own:
        fits = np.flatnonzero((room >= lengths[row]) & fuller)
        if len(fits):
            return shift([row], [], int(fits[np.argmin(room[fits])]))
    open_rows = np.flatnonzero((room[home] > 0) & fuller[home])
    reach = lengths[open_rows] + room[home[open_rows]]
    top = int(lengths[own].sum()) + 1
    change = np.bincount(np.minimum(lengths[open_rows] + 1, top), minlength=top + 1) - np.bincount(np.minimum(reach + 1, top), minlength=top + 1)
    wanted = np.cumsum(change) > 0  # sizes for which some open row can be had
    few = np.array([row for i, row in enumerate(own) if i < 2 or lengths[row] < lengths[own[i - 2]]])  # two of each length make all pairs
    pairs = np.stack(np.triu_indices(len(few), 1), axis=1)
    for choices in (few[:, None], few[pairs]):
        possible = np.flatnonzero(wanted[lengths[choices].sum(axis=1)])
        if len(possible):
            given = choices[possible[0]].tolist()
            size = lengths[given].sum()
            fits = open_rows[(lengths[open_rows] < size) & (reach >= size)]
            row = int(fits[np.argmin(lengths[fits])])
            return shift(given, [row], int(home[row]))
    return False
