"""Ids gathered from pieces against those of whole texts, for every kind of vocabulary."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidelake.llm import tokens

ODD = [
    None, "", " ", "  ", " a", "a ", " a b ", "a  b", "a \n b", "a\n b", "\ta b", "▁ a", "a ▁b ▁ c", "é ñ 漢 字", "a,b . c", "x" * 500 + " y", "word " * 2000,
    "<s> </s> <unk>", "<|endoftext|> a", "😀 😀", "a b c", "a　 b", "▁", "\r\n \r\n", "don't  stop",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_ids_equal_those_of_whole_texts(name, small, monkeypatch):
    chance = random.Random(6)
    made = ["".join(chance.choice("ab ,.\n\té漢▁'1") for _ in range(chance.randrange(40))) for _ in range(3000)]
    texts = ODD + made + pq.read_table(f"{small}/documents.parquet").column("text").to_pylist()
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        want = SentencePieceProcessor(model_file=path).encode([text or "" for text in texts])
    else:
        from tokenizers import Tokenizer

        want = [x.ids for x in Tokenizer.from_file(path).encode_batch([text or "" for text in texts], add_special_tokens=False)]
    encoder = tokens.PieceEncoder(tokens.tokenizer_file(name))
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1 << 20)
    for first in range(0, len(texts), 500):
        ids, bounds = encoder.encode(pa.array(texts[first : first + 500], pa.string()))
        got = [x.tolist() for x in np.split(ids, bounds[1:-1])]
        for text, mine, whole in zip(texts[first : first + 500], got, want[first : first + 500]):
            assert mine == whole, repr(text)[:200]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_latin_letters_skip_normalizing_and_splitting(name):
    from tokenizers import Tokenizer

    class Recorder:
        """A tokenizer that notes which texts it normalizes and splits."""

        def __init__(self):
            self.inner, self.seen = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), []

        def __getattr__(self, key):
            return getattr(self.inner, key)

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return self.inner.encode_batch_fast(texts, **options)

    texts = ["House", " house", " \u00c9t\u00e9", " stra\u00dfe", ", ", " a1", " e\u0301", " \u0130", "  a", " don't", "<|endoftext|>", "", " "]
    recorder = Recorder()
    assert tokens.library_ids(recorder)(texts) == [recorder.inner.encode(text, add_special_tokens=False).ids for text in texts]
    assert recorder.seen == texts[4:]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_accented_words_beside_signs(name):
    from tokenizers import Tokenizer

    chance = random.Random(7)
    texts = ["".join(chance.choice("aZ\u00c9\u00df\u00e9\u00d7\u00f7\u0301\u0338\u0130\u0153\u2026  \n.,!\"()#$%&*'-1") for _ in range(chance.randrange(30))) for _ in range(5000)]
    want = [x.ids for x in Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode_batch(texts, add_special_tokens=False)]
    ids, bounds = tokens.PieceEncoder(tokens.tokenizer_file(name)).encode(pa.array(texts))
    for text, mine, whole in zip(texts, np.split(ids, bounds[1:-1]), want):
        assert mine.tolist() == whole, repr(text)


def test_a_sign_after_an_accented_letter_begins_a_piece():
    data = np.frombuffer("\u00e9t\u00e9, \u00e9%% \u00d7,".encode(), np.uint8)
    pieces = [part.tobytes().decode() for part in np.split(data, tokens.piece_starts(data, np.array([0]))[1:])]
    assert pieces == ["\u00e9t\u00e9", ",", " \u00e9", "%%", " \u00d7,"]
