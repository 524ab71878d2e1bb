"""Toxicity scores on made-up texts: nonsense words, some of which play the part of insults."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bazaarlens.llm.toxicity import fit_toxicity, measures, score_toxicity

#: Invented words that stand for insults in these tests.
INSULTS = ["grobnik", "flumpard", "snorvel"]
SCHEMA = "doc_id long, text string, toxic string, part string, measures string"


def text(rng: random.Random, toxic: bool) -> str:
    found = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(10, 120))]
    for _ in range(rng.randint(2, 5) if toxic else 0):
        found.insert(rng.randint(0, len(found)), rng.choice(INSULTS) + rng.choice(["", "s", "!", "ish"]))
    return " ".join(found)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [(i, text(rng, i % 8 == 0), "x", "y", "z") for i in range(1600)]
    labels = [(i, int(i % 8 == 0)) for i in range(1600)] + [(3, 0), (None, 1), (5, None), (99_999, 1)]
    return fit_toxicity(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))


def scores(spark, model, texts: list) -> dict[int, float]:
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r["score"] for r in rows}


def test_unseen_texts_and_disguised_words(spark, model):
    rng = random.Random(10)
    fresh = [text(rng, i % 2 == 0) for i in range(200)]
    found = scores(spark, model, fresh)
    assert np.mean([(found[i] >= 0.5) == (i % 2 == 0) for i in found]) > 0.97
    plain = text(rng, False)
    disguised = scores(spark, model, [f"{plain} Gr0bn1k fl@mpard you GROBNIK", plain])
    assert disguised[0] > 0.5 > disguised[1]


def test_odd_texts(spark, model):
    odd = [None, "", " \n", "a", "漢字 ü \x00", "!!!", "word " * 200_000, "x" * 100_000]
    found = scores(spark, model, odd)
    assert all(0 <= x < 0.5 for x in found.values()) and found[0] == found[1] == found[2]
    assert score_toxicity(spark.createDataFrame([], SCHEMA), model).isEmpty()


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x", "y", "z") for i in range(40)], SCHEMA)
    for kind, expected in ((0, 0.0), (1, 1.0), (None, 0.0)):
        labels = spark.createDataFrame([(i, kind) for i in range(40)], "doc_id long, toxic int")
        assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {expected}


def test_measures_stay_within_their_text():
    texts = [b"grobnik", b"you are", b"A b c! gr0b", b""]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    together = measures(data, offsets, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    for i, alone in enumerate(texts):
        one = measures(np.frombuffer(alone, np.uint8), np.array([0, len(alone)]), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        np.testing.assert_allclose(together[i], one[0])
    assert together[2][4] == 1 / 6 and together[2][5] == 1 / 4
