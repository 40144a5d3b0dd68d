"""The toxicity classifier: its features against plain Python, and its accuracy on rows it has not seen."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidelake.llm import toxicity

#: Invented words that stand for insults here.
INSULTS = ["grobnik", "vlarpish"]


def sentence(chance, toxic):
    found = ["".join(chance.choice("abcdeimnorstu") for _ in range(chance.randrange(2, 8))) for _ in range(chance.randrange(5, 120))]
    if toxic:
        found.insert(chance.randrange(len(found)), chance.choice(INSULTS) + chance.choice(["", "s", "ly"]))
    return " ".join(found).capitalize()


@pytest.fixture(scope="module")
def docs(spark):
    chance = random.Random(5)
    rows = [(i, sentence(chance, i % 4 == 0), "clash") for i in range(1200)]
    return spark.createDataFrame(rows + [(-1, None, None), (-2, "", ""), (-3, "VLARPISH " + "word " * 50_000, "long")], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None), (-1, 0), (-2, 0)], "doc_id long, toxic int")


def test_unseen_texts_are_told_apart(docs, labels):
    model = toxicity.fit(docs, labels)
    scores = {row.doc_id: row.score for row in toxicity.score(docs, model).collect()}
    assert len(scores) == 1203 and all(0 <= score <= 1 for score in scores.values())
    unseen = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 1200)]
    assert sum(unseen) > 0.97 * len(unseen)
    assert scores[-1] == scores[-2] < 0.5 < scores[-3]


def test_features_are_the_distinct_ngrams(monkeypatch):
    monkeypatch.setattr(toxicity, "STEP_BYTES", 16)
    texts = ["abcd", None, "", "abc", "ABCDABCDabcd é abcdabcdabcdabcd", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"]
    of, _ = toxicity.present(pa.array(texts), np.ones(1 << toxicity.BUCKET_BITS, bool))
    lowered = [(text or "").replace("A", "a").replace("B", "b").replace("C", "c").replace("D", "d").encode() for text in texts]
    want = [len({text[i : i + size] for size in toxicity.GRAM_BYTES for i in range(len(text) - size + 1)}) for text in lowered]
    assert np.bincount(of, minlength=len(texts)).tolist() == want


def test_without_both_labels_all_scores_are_equal(docs, labels):
    for taught in (labels.filter("toxic = 0"), labels.limit(0)):
        rows = toxicity.score(docs, toxicity.fit(docs, taught)).select("score").distinct().collect()
        assert len(rows) == 1 and rows[0].score <= 0.5
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
