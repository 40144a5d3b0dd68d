"""Finding stretches of text that repeat themselves, and cutting the repeats.

A stretch that repeats its first p words several times has equal words p apart
all along, so it cannot slip between the points of a grid whose spacing is a
multiple of p. Every grid point with equal words p apart is a candidate; a
grammar of the text then tells exactly how far both places agree, forwards and
backwards. All periods together have about n log n grid points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.grammar import Grammar
from tidelake.llm.text import as_bytes, blocks, words

#: Grid points that are looked at together.
STEP_POINTS = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, text: str = "text", min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Adds ``runs`` to every row and cuts all of a run but its first period from ``text``.

    A run is a stretch of words with a smallest period p (words p apart are
    equal) that spans at least ``min_repeats`` (3 or more) periods and
    ``min_words`` words and could not be longer; runs may overlap. They are
    sorted by start, then period, and count words from 0. A text that loses
    words becomes the kept ones joined by one space; others stay as they are. A
    null or empty text has no runs. An input column named runs is replaced.
    """
    if min_repeats < 3:
        raise ValueError("a run needs three repeats or more")
    docs = docs.drop("runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            split = [words(value) for value in as_bytes(block.column(text))]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            coded = pa.array(chain.from_iterable(split), pa.binary(), size=int(counts.sum())).dictionary_encode()
            of, start, length, period = find_runs(coded.indices.to_numpy(), counts, min_repeats, min_words)
            texts, ends = block.column(text), np.searchsorted(of, np.arange(len(counts) + 1))
            if len(of):
                values = texts.to_pylist()
                for i in np.unique(of).tolist():
                    mine = slice(ends[i], ends[i + 1])
                    change = np.zeros(counts[i] + 1, np.int64)
                    np.add.at(change, start[mine] + period[mine], 1)
                    np.add.at(change, start[mine] + length[mine], -1)
                    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    values[i] = b" ".join([split[i][at] for at in kept.tolist()]).decode()
                texts = pa.array(values, texts.type)
            found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(RUNS_TYPE.value_type))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
            columns = [texts if name == text else block.column(name) for name in block.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, runs], names=[*block.schema.names, "runs"])

    return docs.mapInArrow(cut, docs.limit(0).selectExpr("*", f"cast(null as {RUNS}) as runs").schema)


def find_runs(symbols: np.ndarray, counts: np.ndarray, min_repeats: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of texts given end to end, ``counts`` symbols each: text number, start in the text, length and period."""
    begins = np.cumsum(counts) - counts
    told = np.zeros(len(counts), bool)  # texts with any candidate; most have none and need no grammar
    for of, _, _ in _candidates(symbols, begins, counts, np.arange(len(counts)), min_repeats):
        told[of] = True
    chosen = np.flatnonzero(told)
    if not len(chosen):
        return (np.empty(0, np.int64),) * 4
    sizes = counts[chosen]
    # A unique symbol before, between and after the texts keeps comparisons inside them.
    apart = np.cumsum(np.append(0, sizes + 1))
    joined = np.empty(apart[-1] + 1, np.int64)
    joined[apart] = -1 - np.arange(len(apart))
    inside = np.ones(len(joined), bool)
    inside[apart] = False
    joined[inside] = symbols[np.repeat(begins[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    shift = np.zeros(len(counts), np.int64)
    shift[chosen] = apart[:-1] + 1
    forwards, backwards, end = Grammar(joined), Grammar(joined[::-1]), len(joined) - 1
    found = [np.empty((0, 4), np.int64)]
    for of, at, period in _candidates(symbols, begins, counts, chosen, min_repeats):
        here = at + shift[of]
        start = at - backwards.common(end - here + 1, end - here - period + 1)
        length = at + period + forwards.common(here, here + period) - start
        enough = length >= np.maximum(min_words, min_repeats * period)
        found.append(np.unique(np.stack([of, start, length, period], axis=1)[enough], axis=0))
    # A run also shows at multiples of its period, which sort after it.
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]
    return tuple(runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))].T)


def _candidates(symbols: np.ndarray, begins: np.ndarray, counts: np.ndarray, texts: np.ndarray, min_repeats: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Grid points of ``texts`` with equal symbols a period apart: text number, place in the text and period.

    A run has equal symbols a period apart over ``min_repeats`` - 1 periods or
    more, so a grid of that spacing meets it, and the same holds one period
    after or before the point.
    """
    periods = counts[texts] // min_repeats
    of = np.repeat(texts, periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = (min_repeats - 1) * period
    points = -(-(counts[of] - period) // spacing)
    ends = np.cumsum(points)
    first = 0
    while first < len(of):
        done = int(ends[first - 1]) if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + STEP_POINTS, side="right")))
        times = points[first:stop]
        pair = np.repeat(np.arange(first, stop), times)
        at = (np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)) * spacing[pair]
        base = begins[of[pair]]
        equal = np.flatnonzero(symbols[base + at] == symbols[base + at + period[pair]])
        pair, at, base = pair[equal], at[equal], base[equal]
        p, end = period[pair], counts[of[pair]] - 1
        after = (at + 2 * p <= end) & (symbols[base + np.minimum(at + p, end)] == symbols[base + np.minimum(at + 2 * p, end)])
        before = (at >= p) & (symbols[base + np.maximum(at - p, 0)] == symbols[base + at])
        near = after | before
        if near.any():
            yield of[pair[near]], at[near], p[near]
        first = stop


def describe_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document (doc_id, text) in figures and digests.

    n_runs; start, length, period and exponent_milli (length in thousandths of
    a period) of the longest run, the first of several, or nulls;
    runs_sha256 of all runs as ``start,length,period`` lines; collapsed_sha256
    of the words left after cutting repeats, joined by one space.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    words_left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    described = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(words_left, 256).alias("collapsed_sha256"),
    )
    start, period = -F.col("longest.start"), -F.col("longest.period")
    return described.select(
        "doc_id", "n_runs", start.alias("start"), F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
