"""Allow and block rules for addresses, all matched at once by one bit-parallel automaton.

A rule is a glob over host and path: ``*`` stands for any characters but a
slash, ``**`` for any characters. Every position in every rule is one bit of a
few machine words. For each character of an address, bits whose next character
it is move on, and bits at a wildcard stay; numpy does this for all addresses
of a batch together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.text import blocks, buffer_of

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Automaton:
    """Globs packed into bit masks, in the order of preference."""

    def __init__(self, globs: list[str]):
        moves, stays, finals = [], [], []
        for glob in globs:
            loop = set()
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL):
                if part[:1] == b"*":
                    loop = set(range(256)) - (set(b"/") if part == b"*" else set())
                else:
                    moves.append(part[0])
                    stays.append(loop)
                    loop = set()
            finals.append(len(moves))
            moves.append(None)
            stays.append(loop)
        size = -(-len(moves) // 64)
        move, stay = np.zeros((256, 64 * size), np.uint8), np.zeros((256, 64 * size), np.uint8)
        for place, (char, loop) in enumerate(zip(moves, stays)):
            if char is not None:
                move[char, place] = 1
            stay[list(loop), place] = 1
        begin, live = np.zeros((1, 64 * size), np.uint8), np.ones((1, 64 * size), np.uint8)
        begin[0, [0, *(place + 1 for place in finals[:-1])]] = 1
        live[0, [place for place in finals if len(stays[place]) == 256]] = 0  # matched, whatever follows
        self.move, self.stay, self.begin, self.live = (np.packbits(x, axis=1, bitorder="little").view("<u8") for x in (move, stay, begin, live))
        self.finals = np.array(finals)

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each address the number of the first glob that fits all of it, or -1."""
        state = np.repeat(self.begin, len(offsets) - 1, axis=0)
        place, open_rows = offsets[:-1].copy(), np.arange(len(state))
        while True:
            bits = state[open_rows]
            open_rows = open_rows[(place[open_rows] < offsets[open_rows + 1]) & (bits & self.live).any(axis=1)]
            if not len(open_rows):
                break
            char, bits = data[place[open_rows]], state[open_rows]
            moved = bits & self.move[char]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[open_rows] = shifted | bits & self.stay[char]
            place[open_rows] += 1
        fits = state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64) & np.uint64(1)
        return np.where(fits.any(axis=1), fits.argmax(axis=1), -1)


def judge(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row; columns of these names are replaced.

    ``rules`` are pairs of a verdict and a host with the beginning of a path,
    such as ("block", "example.com/de/"). A rule fits its host and all hosts
    below it. The longest fitting rule decides, of equally long ones the first;
    without one the verdict is ``default``. The host stands between the first
    ``://`` and the next of ``/ ? #`` with A-Z lower-cased, the path from there
    up to ``?`` or ``#``; both are empty if there is no ``://`` or no url.
    The masks take 4 KB for each 64 characters of rules, so use up to thousands of rules.
    """
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    pages = pages.withColumns({"host": F.translate(host, UPPER, UPPER.lower()), "path": path}).drop("rule", "verdict")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([f"*.{rule}**" for _, rule in ordered])
        names = pa.array([rule for _, rule in ordered] + [None], pa.string())
        verdicts = pa.array([verdict for verdict, _ in ordered] + [default], pa.string())
        for block in blocks(batches, "path"):
            address = pc.binary_join_element_wise(".", block.column("host"), block.column("path"), "")
            found = pa.array(automaton.first_match(*buffer_of(address)) % len(names))
            yield pa.RecordBatch.from_arrays(block.columns + [names.take(found), verdicts.take(found)], names=block.schema.names + ["rule", "verdict"])

    return pages.mapInArrow(match, T.StructType(pages.schema.fields + [T.StructField(x, T.StringType()) for x in ("rule", "verdict")]))
