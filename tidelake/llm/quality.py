"""Quality rules: counts of words, symbols and repeats, and how well a public tokenizer fits the text.

Ordinary prose of a language gives a tokenizer a steady number of characters
per token, few bytes outside its vocabulary and a steady spread of tokens.
Separators between words, shouting, symbols and loops move these measures out
of the band in which good documents of that language lie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.text import as_bytes, blocks, words
from tidelake.llm.tokens import encoder

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character in UTF-8, so that the others count characters.
CONTINUING = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "fallback_share", "token_entropy"]
#: Tokens over which the entropy is taken at a time.
STRETCH = 64

#: Steps a unit in which measures are counted for the bands.
STEPS = 10_000
#: Share of good documents that each end of a band may leave outside.
TAIL = 0.002
#: A language with fewer good documents uses the band of all languages.
MIN_GOOD = 200

Bands = dict[str | None, list[tuple[float, float]]]


def counts(text: bytes) -> list[int]:
    """Words, characters in words, symbols, repeated lines, and words in three-word windows found more than once."""
    found = words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(found, found[1:], found[2:]))
    repeated = np.zeros(len(found), bool)
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        at = np.fromiter((i for i, window in enumerate(windows) if times[window] > 1), np.int64)
        for step in range(3):
            repeated[at + step] = True
    chars = len(b"".join(found).translate(None, CONTINUING))
    return [len(found), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum())]


def entropy(ids: np.ndarray) -> float:
    """Mean bits of information in one token drawn from a stretch; the stretches cover all ids, the last may overlap the one before.

    Stretches of one size make short and long texts comparable: the entropy
    of a whole text grows with its length.
    """
    size = min(len(ids), STRETCH)
    if not size:
        return 0.0
    rest = ids[len(ids) - size :] if len(ids) % size else ids[:0]
    stretches = np.sort(np.concatenate([ids[: len(ids) // size * size], rest]).reshape(-1, size), axis=1)
    changes = np.insert(stretches[:, 1:] != stretches[:, :-1], 0, True, axis=1)
    times = np.diff(np.append(np.flatnonzero(changes), changes.size))
    return float(np.log2(size) - (times * np.log2(times)).sum() / changes.size)


def measure(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """The rows with their counts and measures; columns of these names are replaced. Null text has no words."""
    docs = docs.drop(*COUNTS, *MEASURES)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary).model
        outside = np.fromiter(map(model.is_byte, range(model.vocab_size())), bool)
        for block in blocks(batches, text):
            counted = np.array([counts(value) for value in as_bytes(block.column(text))], np.int64).reshape(-1, len(COUNTS))
            ids, bounds = encoder(vocabulary).encode(block.column(text))
            tokens = np.maximum(np.diff(bounds), 1)
            fallbacks = np.diff(np.insert(np.cumsum(outside[ids]), 0, 0)[bounds])
            spread = [entropy(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            new = [*counted.T, counted[:, 1] / tokens, fallbacks / tokens, np.array(spread, float)]
            yield pa.RecordBatch.from_arrays(block.columns + [pa.array(x) for x in new], names=block.schema.names + COUNTS + MEASURES)

    schema = T.StructType(docs.schema.fields + [T.StructField(x, T.LongType()) for x in COUNTS] + [T.StructField(x, T.DoubleType()) for x in MEASURES])
    return docs.mapInArrow(compute, schema)


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def fit_bands(measured: DataFrame, labels: DataFrame) -> Bands:
    """Per language, and for all languages under None, the band of every measure among all labelled good documents.

    ``measured`` comes from ``measure``; ``labels`` has doc_id and quality (1:
    good). Documents are counted by their measures in steps of 1 / ``STEPS``,
    so a language takes a bounded number of rows however many documents it
    has; a band is wider by half a step at each end, so it leaves out no more.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    known = measured.filter(~base_failed()).select("doc_id", "lang", *MEASURES).join(good, "doc_id", "left_semi")
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.round(F.col(name) * STEPS).alias("step")) for name in MEASURES]))
    counted = known.select("lang", steps.alias("at")).groupBy("lang", "at.name", "at.step").agg(F.count("*").alias("n"))
    names = [F.col("name"), F.col("lang")]
    ends = counted.groupingSets([names, names[:1]], *names).agg(
        F.percentile("step", [TAIL, 1 - TAIL], F.col("n")).alias("ends"), F.sum("n").alias("n"), F.grouping("lang").alias("all")
    )
    bands: dict[str | None, dict[str, tuple[float, float]]] = {}
    for row in ends.collect():
        if row["all"] or row["lang"] and row["n"] >= MIN_GOOD:
            low, high = row["ends"]
            bands.setdefault(None if row["all"] else row["lang"], {})[row["name"]] = ((low - 0.5) / STEPS, (high + 0.5) / STEPS)
    return {lang: [band[name] for name in MEASURES] for lang, band in bands.items()}


def judge(docs: DataFrame, vocabulary: bytes, bands: Bands) -> DataFrame:
    """The rows with counts, measures and the verdict by ``bands`` (see ``judge_measured``)."""
    return judge_measured(measure(docs, vocabulary), bands)


def judge_measured(measured: DataFrame, bands: Bands) -> DataFrame:
    """The rows of ``measure`` with ``base_failed`` and ``kept``; columns of these names are replaced.

    A document is kept if it passes the counts and each measure lies in the
    band of its language. A language without a band uses that of all
    languages; with no band at all the counts decide alone.
    """
    inside = F.lit(True)
    for place, name in enumerate(MEASURES):
        low, high = (F.coalesce(*[F.when(F.col("lang") == lang, band[place][end]) for lang, band in bands.items() if lang is not None], F.lit(bands[None][place][end] if None in bands else None)) for end in (0, 1))
        above = F.lit(True) if name == "fallback_share" else F.col(name) >= low
        inside &= F.coalesce(above & (F.col(name) <= high), F.lit(True))
    return measured.drop("base_failed", "kept").withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & inside)
