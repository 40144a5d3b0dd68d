"""Repeating stretches against a search over all periods, on rows made up for the test."""

import random

import numpy as np
import pytest

from tidelake.llm import periodic
from tidelake.llm.grammar import Grammar


def runs_of(symbols, repeats, least):
    found = {}
    for period in range(1, len(symbols) // repeats + 1):
        start = 0
        while start + period < len(symbols):
            end = start
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(chance):
    """A sequence of few symbols in which short patterns repeat."""
    made = []
    while chance.random() < 0.8:
        pattern = [chance.randrange(chance.choice([1, 2, 3, 9])) for _ in range(chance.randrange(1, 6))]
        made += (pattern * chance.randrange(1, 9))[: chance.randrange(1, 40)]
    return made


def test_runs_equal_those_of_a_full_search():
    chance = random.Random(3)
    for _ in range(300):
        texts, repeats = [repetitive(chance) for _ in range(4)], chance.choice([3, 4, 5])
        got = periodic.find_runs(np.array(sum(texts, []), np.int64), np.array(list(map(len, texts))), repeats, 6)
        want = [(number, *run) for number, text in enumerate(texts) for run in runs_of(text, repeats, 6)]
        assert list(zip(*(column.tolist() for column in got))) == want


def test_grammar_compares_any_two_places():
    chance = random.Random(4)
    symbols = np.array([-1, *repetitive(chance), *([2, 1] * 40), *range(9), -2])
    places = [(a, b) for a in range(len(symbols)) for b in range(len(symbols)) if a != b]
    want = []
    for a, b in places:
        same = 0
        while max(a, b) + same < len(symbols) and symbols[a + same] == symbols[b + same]:
            same += 1
        want.append(same)
    assert Grammar(symbols).common(*np.array(places).T).tolist() == want


TEXTS = [None, "", " \n\t", "a b c", "x " * 5000, "Say it. " * 4 + "Done\nnow", "é ñ\n" * 9, "spaces  stay\n as they are", "one two " * 3]


def test_repeats_are_cut_from_texts(spark):
    docs = spark.createDataFrame([(text, "clash", i) for i, text in enumerate(TEXTS)] + [(TEXTS[5], None, None)], "text string, runs string, doc_id long")
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        given = TEXTS[5 if row.doc_id is None else row.doc_id]
        found = (given or "").split()
        want, lost = runs_of(found, 4, 6), set()
        for start, length, period in want:
            lost.update(range(start + period, start + length))
        assert list(map(tuple, row.runs)) == want
        assert row.text == (" ".join(word for i, word in enumerate(found) if i not in lost) if lost else given)


def test_longest_run_is_described(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "none here")], "doc_id long, text string")
    rows = {row.doc_id: row for row in periodic.describe_runs(docs).collect()}
    assert rows[1][:6] == (1, 2, 0, 8, 2, 4000) and rows[2][:6] == (2, 0, None, None, None, None)
    assert periodic.describe_runs(docs.limit(0)).count() == 0


def test_two_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic.collapse_runs(spark.createDataFrame([("a a",)], "text string"), min_repeats=2)
