"""A quality classifier that learns from rules instead of from people.

Heuristic labellers vote on every document, their accuracies are estimated
from how the votes agree, and the resulting probabilities are the labels of a
linear scorer on hashed byte n-grams and a few measures of the text. The
scorer also judges documents on which no labeller has a say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.llm import bytegrams
from bazaarlens.llm.label_model import ABSTAIN, AGAINST, FOR, estimate_accuracies, quality
from bazaarlens.llm.textbytes import chunks, shingles, words

MEASURES = ("symbols", "capitals", "shouts", "repeats", "word_length")
LABELLER_ACCURACY = {
    "symbol_noise": 0.9,
    "all_capitals": 0.9,
    "shouting": 0.8,
    "repetition": 0.9,
    "word_shape": 0.7,
    "plain_prose": 0.8,
}
#: How much a mean n-gram share weighs in the scorer; shares are small numbers.
GRAM_SCALE = 30.0


def _classes(*kinds: bytes) -> np.ndarray:
    """For each byte, one column per kind that tells whether it belongs to it."""
    return np.array([np.isin(np.arange(256), list(kind)) for kind in kinds])


SYMBOLS, CAPITALS, LETTERS, SHOUTS = _classes(
    b"#*$%&|<>", bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)]), b"!"
)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MEASURES of each text, between 0 and about 1; 0 for texts without words."""

    def total(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    starts, ends, bounds = words(data, offsets)
    counts = np.diff(bounds)
    some = np.maximum(counts, 1)
    letters = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[bounds])
    fresh = np.diff(shingles(data, offsets)[1])
    return np.stack(
        [
            np.minimum(total(SYMBOLS) / some, 1),
            total(CAPITALS) / np.maximum(total(LETTERS), 1),
            np.minimum(total(SHOUTS) / some, 1),
            np.where(counts > 4, 1 - fresh / np.maximum(counts - 4, 1), 0),
            np.minimum(letters / some, 20) / 20,
        ],
        axis=1,
    )


def labellers() -> dict[str, Column]:
    """Votes of the labellers on a row of measures."""
    against = lambda bad: F.when(bad, AGAINST).otherwise(ABSTAIN)
    clean = (F.col("symbols") < 0.02) & (F.col("capitals") < 0.15) & (F.col("repeats") < 0.1)
    return {
        "symbol_noise": against(F.col("symbols") > 0.1),
        "all_capitals": against(F.col("capitals") > 0.5),
        "shouting": against(F.col("shouts") > 0.1),
        "repetition": against(F.col("repeats") > 0.3),
        "word_shape": against((F.col("word_length") > 0.5) | (F.col("word_length") < 0.1)),
        "plain_prose": F.when(clean & F.col("word_length").between(0.15, 0.4), FOR).otherwise(ABSTAIN),
    }


@dataclass(frozen=True)
class Scorer:
    """A logistic model on n-gram shares and measures."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        odds = GRAM_SCALE * bytegrams.means(data, offsets, self.grams[None])[:, 0]
        return 1 / (1 + np.exp(-np.clip(odds + measures(data, offsets) @ self.weights + self.bias, -30, 30)))


def fit_scorer(texts: list[bytes], labels: list[float], passes: int = 8, rate: float = 0.3) -> Scorer:
    """Train on texts and their probabilities of being good, by stochastic gradient descent."""
    grams, weights, bias = np.zeros(bytegrams.BUCKETS, np.float32), np.zeros(len(MEASURES)), 0.0
    rows = []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text, np.uint8)
        rows.append((*bytegrams.counts(data), measures(data, np.array([0, len(data)]))[0], label))
    random = np.random.default_rng(3)
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in random.permutation(len(rows)):
            at, share, measured, label = rows[i]
            odds = GRAM_SCALE * float(share @ grams[at]) + measured @ weights + bias
            error = step * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label)
            grams[at] -= error * GRAM_SCALE * share
            weights -= error * measured
            bias -= error
    grams[0] = 0
    return Scorer(grams, weights, bias)


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                columns = [pa.array(x) for x in measures(data, offsets).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1), *columns], ["doc_id", *MEASURES]
                )

    return docs.mapInArrow(run, ", ".join(["doc_id long", *(f"{x} double" for x in MEASURES)]))


def classify_quality(docs: DataFrame, sample_rows: int = 3000, least_score: float = 0.5) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text) for quality.

    All documents are put to the labellers. The scorer is then trained on
    about `sample_rows` of them, chosen by a hash of doc_id. Returns doc_id,
    score (0 to 1) and kept (the score reaches `least_score`).

    Null and blank texts have nothing to keep: score 0. Repeated rows are
    scored each; an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    votes = labellers()
    judged = checkpointed(_measured(texts)).select("doc_id", *[vote.alias(rule) for rule, vote in votes.items()])
    accuracies = estimate_accuracies(judged, LABELLER_ACCURACY)
    share = min(1.0, sample_rows / max(1, judged.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    labels = {r["doc_id"]: r["label"] for r in judged.where(chosen).select("doc_id", quality(accuracies).alias("label")).collect()}
    shown = texts.where(chosen & F.col("text").isNotNull() & F.col("doc_id").isNotNull()).toArrow().sort_by("doc_id")
    scorer = fit_scorer(
        [x.encode() for x in shown["text"].to_pylist()], [labels[i] for i in shown["doc_id"].to_pylist()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                scores = np.where(np.diff(words(data, offsets)[2]) > 0, scorer.scores(data, offsets), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(scores)), pa.array(scores), pa.array(scores >= least_score)],
                    ["doc_id", "score", "kept"],
                )

    return texts.mapInArrow(run, "doc_id long, score double, kept boolean")
