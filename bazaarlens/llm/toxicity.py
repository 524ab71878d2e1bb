"""Toxicity scores from boosted trees over a few dense measures of a text.

Which words are abusive is learned from labelled texts: word beginnings that
occur in toxic texts far more often than chance allows form a lexicon. A text
is then described by how densely it uses that lexicon, how near such words are to a
second-person word, and by its capitals, punctuation and disguised spellings.
Gradient-boosted trees turn the measures into a score, and isotonic
regression on labelled texts that the trees have not seen turns the score into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.llm.textbytes import Hasher, chunks, words

#: Labelled texts that a model learns from, about. They are sent to every task.
SAMPLE_ROWS = 20_000
#: Word beginnings in the lexicon at most, those with the clearest evidence.
LEXICON_SIZE = 4096
#: Lengths in bytes of the word beginnings.
STEMS = (4, 5, 6, 8)
#: Words on either side in which a second-person word makes an insult personal.
NEAR = 5
#: Second-person words in the usual languages of the corpus.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()
#: Digits and symbols that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
TREES = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.3, "seed": 7}

BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
LETTER = CAPITAL | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128)
DISGUISE = np.isin(BYTES, [ord(x) for x in DISGUISES])
SHOUT = np.isin(BYTES, list(b"!?"))
PUNCTUATION = (BYTES > 32) & (BYTES < 127) & ~LETTER & ~((BYTES >= 48) & (BYTES <= 57))
#: Plain lower-case letters for all that may be part of a word, and spaces for the rest.
PLAIN = np.where(LETTER | (BYTES >= 48) & (BYTES <= 57), BYTES + 32 * CAPITAL, 32).astype(np.uint8)
for _sign, _letter in DISGUISES.items():
    PLAIN[ord(_sign)] = ord(_letter)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon (hashes of word beginnings, sorted), the trees and the calibration.

    Without trees every text gets the score `usual`.
    """

    often: np.ndarray
    sometimes: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    usual: float = 0.0


def _stems(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of each word's beginnings, one column per length; 0 where a word is shorter."""
    hashes = Hasher(plain)
    found = np.zeros((len(starts), len(STEMS)), np.uint64)
    for at, length in enumerate(STEMS):
        long = ends - starts >= length
        found[long, at] = hashes.of(starts[long], starts[long] + length)
    return found


def _second_person() -> np.ndarray:
    texts = [np.frombuffer(x.encode(), np.uint8) for x in SECOND_PERSON]
    return np.sort(np.array([Hasher(x).of(np.array([0]), np.array([len(x)]))[0] for x in texts]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of `values` are in the sorted array `known`."""
    if not len(known):
        return np.zeros(values.shape, bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def measures(data: np.ndarray, offsets: np.ndarray, often: np.ndarray, sometimes: np.ndarray) -> np.ndarray:
    """The measures of each text, one row for each; all 0 for a text without words."""
    plain = PLAIN[data]
    starts, ends, bounds = words(plain, offsets)
    counts = np.diff(bounds)
    stems = _stems(plain, starts, ends)
    insults = _among(stems, often).any(1)
    personal = np.concatenate([[0], np.cumsum(_among(Hasher(plain).of(starts, ends), _second_person()))])
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(starts))
    near = personal[np.minimum(at + NEAR + 1, bounds[1:][text])] > personal[np.maximum(at - NEAR, bounds[:-1][text])]
    within = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[np.stack([starts, ends], 1)], axis=1)[:, 0] > 0
    single = np.append(ends - starts == 1, False)
    spelled_out = single[:-1] & single[1:]

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    some = np.maximum(counts, 1)
    found = np.stack(
        [
            of_words(insults) / some,
            np.log1p(of_words(insults)),
            of_words(_among(stems, sometimes).any(1)) / some,
            of_words(insults & near) / some,
            of_bytes(CAPITAL) / np.maximum(of_bytes(LETTER), 1),
            of_bytes(SHOUT) / some,
            of_bytes(PUNCTUATION) / some,
            of_words(within(LETTER) & within(DISGUISE) | spelled_out) / some,
        ],
        axis=1,
    )
    return np.where(counts[:, None] > 0, found, 0.0)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts have each word beginning."""
    for batch in batches:
        for first, data, offsets in chunks(batch.column(0)):
            toxic = batch.column(1).slice(first, len(offsets) - 1).to_numpy() > 0
            plain = PLAIN[data]
            starts, ends, bounds = words(plain, offsets)
            stems = _stems(plain, starts, ends)
            own = [np.unique(stems[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            all_stems, place = np.unique(np.concatenate(own), return_inverse=True)
            weights = np.repeat(toxic, [len(x) for x in own])
            found = [np.bincount(place, weights=w, minlength=len(all_stems)).astype(np.int64) for w in (weights, ~weights)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(all_stems.view(np.int64)), *map(pa.array, found)], ["stem", "toxic", "clean"]
            ).filter(pa.array(all_stems != 0))


def _lexicon(labelled: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Word beginnings of mostly toxic texts, and others that toxic texts have more often.

    The evidence for each is the logarithm of the chance to be in so many toxic texts by
    accident (Chernoff's bound). It must outweigh the number of word
    beginnings tried, so that a lexicon of none is expected from labels at random.
    """
    counts = labelled.select("text", "toxic").mapInArrow(_stem_counts, "stem long, toxic long, clean long")
    counts = checkpointed(counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")

    def part(of: str, expected: float) -> Column:
        return F.when(F.col(of) > 0, F.col(of) * F.log(F.col(of) / (both * expected))).otherwise(0.0)

    evidence = part("toxic", share) + part("clean", 1 - share)
    enough = float(np.log(100 * max(1, counts.count())))
    found = counts.where((F.col("toxic") > both * share) & (evidence > enough)).orderBy(evidence.desc(), "stem").limit(LEXICON_SIZE)
    rows = found.select("stem", (F.col("toxic") >= F.col("clean")).alias("often")).collect()
    pick = lambda often: np.sort(np.array([r["stem"] for r in rows if r["often"] == often], np.int64).view(np.uint64))
    return pick(True), pick(False)


def _measured(docs: DataFrame, often: np.ndarray, sometimes: np.ndarray) -> DataFrame:
    """The second column of `docs` replaced by the measures of its text."""
    key = docs.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                found = measures(data, offsets, often, sometimes)
                ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), lists], [key, "measures"])

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, measures array<double>"
    return docs.mapInArrow(run, schema).withColumn("measures", array_to_vector("measures"))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About `rows` labelled texts of `docs` at most, chosen by a hash of doc_id: text, toxic (0 or 1) and part (0 to 3)."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(place < int(share * (1 << 30))).select("doc_id", "toxic", (place % 4).alias("part"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "part")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks with 0 or 1.

    About `rows` of them are used at most, so the cost of learning doesn't grow
    with the labels. A quarter is kept from the trees for the calibration. With
    labels of one kind only, every text gets that label as its score; without
    labels, 0.
    """
    labelled = checkpointed(labelled_texts(docs, labels, rows))
    shown = labelled.where("part > 0")
    counts = {(r["shown"], r["toxic"]): r["count"] for r in labelled.groupBy((F.col("part") > 0).alias("shown"), "toxic").count().collect()}
    nothing = np.zeros(0, np.uint64)
    toxic, clean = counts.get((True, 1), 0), counts.get((True, 0), 0)
    if not toxic or not clean:
        return ToxicityModel(nothing, nothing, None, None, float(toxic > 0))
    often, sometimes = _lexicon(shown, toxic, clean)
    measured = checkpointed(_measured(labelled.select(F.struct("toxic", "part").alias("row"), "text"), often, sometimes))
    measured = measured.select(F.col("row.toxic").cast("double").alias("label"), "row.part", "measures").coalesce(4)
    trees = GBTClassifier(featuresCol="measures", labelCol="label", **TREES).fit(measured.where("part > 0"))
    calibration = None
    if counts.get((False, 1)) and counts.get((False, 0)):
        kept_back = _raw_scores(measured.where("part = 0"), trees)
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(kept_back)
    return ToxicityModel(often, sometimes, trees, calibration)


def _raw_scores(measured: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(measured).withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each whole text of `docs` (doc_id, text) is toxic.

    Returns doc_id and score (0 to 1). Null and blank texts have no words and
    get the score of a text without any sign of toxicity. Repeated rows are
    scored each; an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.usual).alias("score"))
    found = _raw_scores(_measured(texts, model.often, model.sometimes), model.trees)
    if model.calibration is None:
        return found.select("doc_id", F.col("raw").alias("score"))
    return model.calibration.transform(found).select("doc_id", "score")
