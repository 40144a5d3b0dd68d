"""Token ids of whole texts, encoding every distinct piece of text only once.

A text is cut at places where no token can reach across: before white space,
and between a Latin letter and punctuation. Sentencepiece models put a space
before every text they encode, so for them a text is cut at single spaces only,
which are left out. Each distinct piece is encoded by the tokenizer library the
first time a worker meets it; the ids of a text are then gathered from those of
its pieces with numpy. The result equals that of encoding the whole text at once.

Most pieces are a single word of Latin letters. Normalizing and splitting such a
short text takes the tokenizers library longer than its model needs for the ids,
so these words go to the model as the library would spell them.
"""

from __future__ import annotations

import ctypes
import hashlib
import os
import re
import string
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from tidelake.llm.text import binary_array, buffer_of

#: Bytes of pieces and their ids that a worker remembers before it starts anew, and what each piece takes besides.
REMEMBERED_BYTES, PIECE_BYTES = 96 << 20, 150
#: Longer pieces are rarely met again and never remembered.
LONGEST_REMEMBERED = 64

SPACE, LETTER, PUNCTUATION = 1, 2, 4
KIND = np.zeros(256, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[list(b'.,;:!?"()#$%&*')] = PUNCTUATION
#: Second bytes of the letters U+00C0 to U+00FF in UTF-8, whose first byte is 0xC3.
ACCENTED = np.zeros(256, bool)
ACCENTED[0x80:0xC0] = True
ACCENTED[[0x97, 0xB7]] = False  # the signs for times and divided by

#: Letters that the words given straight to a model consist of.
LETTERS = string.ascii_letters + "".join(chr(0xC0 + i) for i in range(64) if ACCENTED[0x80 + i])
WORD = re.compile(f"([ \\n]?)([{LETTERS}]+)")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names.

    The caller reads it once and ships the bytes with its functions, so
    executors need no access to the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Offsets where a piece begins: each text, each white-space run, each punctuation mark after a letter.

    White space after a multi-byte character that may itself be white space
    (U+0085, U+00A0 and the three-byte ones) is not cut off, since tokenizers
    treat the run as a whole.
    """
    kind = KIND[data]
    before = np.zeros_like(kind)
    before[1:] = kind[:-1]
    cut = (kind == SPACE) & (before != SPACE)
    if len(data) > 3 and (data >= 0x80).any():
        cut[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
        cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
        before[2:][(data[:-2] == 0xC3) & ACCENTED[data[1:-1]]] = LETTER
    cut |= (kind == PUNCTUATION) & (before == LETTER)
    cut[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(cut)


def lone_spaces(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Which bytes are a space between two other characters of a text.

    A space beside U+2581, for which sentencepiece takes any space, does not count.
    """
    lone = np.zeros(len(data), bool)
    lone[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & (data[2:] != 32) & (data[:-2] != 0x81) & (data[2:] != 0xE2)
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    lone[inner] = False
    lone[inner - 1] = False
    return lone


def word_spelling(tokenizer) -> tuple[dict[str, str], dict[int, str]] | None:
    """How the tokenizer spells a word for its model: what it puts for white space before it, and for each letter.

    None if it does not take each word of ``LETTERS`` as a whole, letter by letter.
    """
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if not tokenizer.pre_tokenizer or not all(content.strip(LETTERS + " \n") for content in added):
        return None

    def spelled(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letters = {ord(letter): "".join(spelled(letter)) for letter in LETTERS}
    word = (2 * LETTERS).translate(letters)
    if spelled(2 * LETTERS) != [word]:
        return None
    spaced = {space: spelled(space + 2 * LETTERS) for space in ("", " ", "\n")}
    return {space: words[0].removesuffix(word) for space, words in spaced.items() if len(words) == 1 and words[0].endswith(word)}, letters


def library_ids(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """A function from pieces of text to the ids that this tokenizer of the tokenizers library gives them."""

    def whole(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    spelling = word_spelling(tokenizer)
    if not spelling:
        return whole
    (spaces, letters), tokenize = spelling, tokenizer.model.tokenize

    def ids(texts: list[str]) -> list[list[int]]:
        found = [WORD.fullmatch(text) for text in texts]
        words = [match and match[1] in spaces for match in found]
        others = iter(whole([text for text, word in zip(texts, words) if not word]))
        return [
            [token.id for token in tokenize(spaces[match[1]] + match[2].translate(letters))] if word else next(others)
            for match, word in zip(found, words)
        ]

    return ids


class PieceEncoder:
    """Ids of texts by a vocabulary file of the tokenizers library (JSON) or of sentencepiece (model)."""

    def __init__(self, vocabulary: bytes):
        self.model = None
        if vocabulary[:1] == b"{":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._encode = library_ids(Tokenizer.from_str(vocabulary.decode()))
        else:
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_proto=vocabulary)
            self._encode = lambda texts: self.model.encode(texts, num_threads=1)
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._held = 0
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)

    def _remember(self, pieces: list[bytes]) -> None:
        """Encode these pieces and keep their ids."""
        encoded = self._encode([piece.decode("utf-8", "replace") for piece in pieces])
        first = len(self._rows)
        self._rows.update(zip(pieces, range(first, first + len(pieces))))
        used = int(self._ends[first])
        ends = used + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(pieces)))
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while len(self._ends) < first + len(pieces) + 1:
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(ends[-1]) - used)
        self._ends[first + 1 : first + len(pieces) + 1] = ends
        self._held += sum(map(len, pieces)) + 4 * int(ends[-1] - used) + PIECE_BYTES * len(pieces)

    def _ids_of(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array that holds the ids of each of these distinct pieces, and where they start and end in it."""
        if self._held > REMEMBERED_BYTES:
            self._forget()
        known = self._rows
        rows = np.fromiter(map(known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = [i for i in np.flatnonzero(rows < 0).tolist() if len(pieces[i]) <= LONGEST_REMEMBERED]
        if new:
            rows[new] = np.arange(len(known), len(known) + len(new))
            self._remember([pieces[i] for i in new])
        first, last = self._ends[rows], self._ends[rows + 1]
        long = np.flatnonzero(rows < 0)
        if not len(long):
            return self._ids, first, last
        encoded = self._encode([pieces[i].decode("utf-8", "replace") for i in long.tolist()])
        used = int(self._ends[len(known)])
        last[long] = used + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(long)))
        first[long] = np.append(used, last[long][:-1])
        return np.concatenate([self._ids[:used], np.fromiter(chain.from_iterable(encoded), np.uint32)]), first, last

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many ids each of these pieces has."""
        return np.fromiter(map(len, self._encode([piece.decode("utf-8", "replace") for piece in pieces])), np.int64, len(pieces))

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts end to end; per text its first piece, plus the end. Null counts as empty."""
        data, offsets = buffer_of(texts)
        begins = offsets[:-1][np.diff(offsets) > 0]
        if self.model is None:
            starts = piece_starts(data, begins)
        else:
            lone = lone_spaces(data, begins)
            left_out = np.append(0, np.cumsum(lone))
            at = np.flatnonzero(lone)
            starts = np.union1d(at - left_out[at], begins - left_out[begins])
            data, offsets = data[~lone], offsets - left_out[offsets]
        return binary_array(data, np.append(starts, len(data))).dictionary_encode(), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset of each text plus the end. Null counts as empty."""
        pieces, bounds = self.cut(texts)
        ids, first, last = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        rows = pieces.indices.to_numpy()
        first, last = first[rows], last[rows]
        ends = np.append(0, np.cumsum(last - first))
        places = np.repeat(first - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
        return ids[places], ends[bounds]


_encoders: dict[bytes, PieceEncoder] = {}


def encoder(vocabulary: bytes) -> PieceEncoder:
    """The encoder of a vocabulary, kept by the Python worker until another one is asked for."""
    key = hashlib.sha256(vocabulary).digest()
    if key not in _encoders:
        release()
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def release() -> None:
    """Free what the last encoder remembers, for tasks that need the worker's memory otherwise."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library keeps freed blocks, too
    if trim:
        trim(0)
