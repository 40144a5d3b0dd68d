"""Conversations as training text, with a mask of what the model shall learn to say.

A turn reads ``<turn ROLE>``, a line feed, the text, ``</turn>`` and a line
feed. Text that looks like such a mark gets a backslash after its ``<``, which
reading takes away again. The output of a batch is laid out first: numpy sums
the lengths of marks and texts to offsets, then copies all bytes into one buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.text import binary_array, blocks, buffer_of

FORMATTED = "conv_id long, text string, loss array<struct<start: bigint, stop: bigint>>"
CLOSE = np.frombuffer(b"</turn>\n", np.uint8)
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): conv_id, text and loss.

    ``loss`` lists the character ranges of the texts by ``learned``. Turns are
    ordered by turn, then role and text; repeated rows stay. Null roles and
    texts count as empty, null turns come first, and rows without a conv_id
    form one conversation. A conversation has to fit in a task's memory.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for block in blocks(batches, "text"):
            ids = block.column("conv_id").to_pylist()
            cut = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)
            if not cut and held and held[-1].column("conv_id")[0].as_py() != ids[-1]:
                yield _assembled(held, learned)
                held = []
            if cut:
                yield _assembled([*held, block.slice(0, cut)], learned)
                held = []
            held.append(block.slice(cut))
        if held:
            yield _assembled(held, learned)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(assemble, FORMATTED)


def _copy(source: np.ndarray, start: np.ndarray, length: np.ndarray, out: np.ndarray, at: np.ndarray) -> None:
    """Copy stretches of ``source`` to the places ``at`` of ``out``."""
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(at, length) + step] = source[np.repeat(start, length) + step]


def _assembled(held: list[pa.RecordBatch], learned: str) -> pa.RecordBatch:
    """The text and loss ranges of whole conversations, whose turns stand together."""
    table = pa.Table.from_batches(held).combine_chunks()
    ids = table.column("conv_id").combine_chunks()
    role = pc.fill_null(table.column("role").combine_chunks(), "").dictionary_encode()
    opening, opening_at = buffer_of(pa.array([f"<turn {re.sub('[%>]', lambda x: f'%{ord(x[0]):02X}', name)}>\n" for name in role.dictionary.to_pylist()]))
    role_of = role.indices.to_numpy()
    text, text_at = buffer_of(pc.replace_substring_regex(pc.fill_null(table.column("text").combine_chunks(), ""), r"<(\\*/?turn)", r"<\\\1"))
    lengths = np.stack([np.diff(opening_at)[role_of], np.diff(text_at), np.full(len(role_of), len(CLOSE))], axis=1)
    ends = np.cumsum(lengths).reshape(-1, 3)
    begins = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    _copy(opening, opening_at[:-1][role_of], lengths[:, 0], out, begins[:, 0])
    _copy(text, text_at[:-1], lengths[:, 1], out, begins[:, 1])
    _copy(CLOSE, np.zeros(len(role_of), np.int64), lengths[:, 2], out, begins[:, 2])

    names = ids.to_pylist()
    first = np.array([i for i in range(len(names)) if not i or names[i] != names[i - 1]])
    chars = np.insert(np.cumsum((out & 0xC0) != 0x80), 0, 0)
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(names))))
    own = role_of == role.dictionary.to_pylist().index(learned) if learned in role.dictionary.to_pylist() else np.zeros(len(of), bool)
    before = chars[begins[first[of[own]], 0]]
    ranges = pa.StructArray.from_arrays([pa.array(chars[x[own, 1]] - before) for x in (begins, ends)], names=["start", "stop"])
    loss = pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(np.bincount(of[own], minlength=len(first))), 0, 0).astype(np.int32)), ranges)
    texts = binary_array(out, np.append(begins[first, 0], len(out))).cast(pa.large_string()).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), texts, loss], names=["conv_id", "text", "loss"])


def plain(text: str) -> str:
    """The text as it was before it was formatted."""
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations, and all text under the loss mask: conv_id, turns, loss_text, chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = []
            for row in block.to_pylist():
                turns = [{"role": re.sub("%(25|3E)", lambda x: chr(int(x[1], 16)), role), "text": plain(text)} for role, text in TURN.findall(row["text"])]
                rows.append({"conv_id": row["conv_id"], "turns": turns, "loss_text": "".join(plain(row["text"][x["start"] : x["stop"]]) for x in row["loss"]), "chars": len(row["text"])})
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("loss_text", pa.string()), ("chars", pa.int64())]))

    return formatted.mapInArrow(read, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, chars long")


def turn_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read, one row for each."""
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read_turns(format_turns(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
