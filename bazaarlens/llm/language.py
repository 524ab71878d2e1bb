"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, and a
linear softmax on that average gives the language. Both are trained together
by stochastic gradient descent on a bounded sample of labelled texts. Part of
the sample is kept back to scale the scores to honest probabilities and to set
the limits beyond which a text counts as no known language.

A softmax has to share out all probability, so it is often sure of a language
it has never seen. The model therefore also knows how common each n-gram is in
the language that uses it most. A text whose n-grams are much rarer than those of
the texts kept back is in none of them, while one in several known languages is
like other texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm import bytegrams
from bazaarlens.llm.textbytes import chunks

UNDETERMINED = "und"
#: Lower-case letters and bytes of longer characters; everything else is a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
#: Standard deviations by which a text may differ from those kept back.
WIDEST = 6.0
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True


@dataclass(frozen=True)
class LanguageModel:
    """Values of every bucket by language, and the calibration of the scores.

    `commonness` holds the logarithm of each bucket's share of the n-grams in the
    language where it is largest. `limits` has, by language, its mean over a text, the
    variance of that mean among whole texts, and what a single n-gram adds to it.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    commonness: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0
    limits: np.ndarray | None = None

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, and whether the likeliest is too unlike the text."""
        found = bytegrams.means(LETTERS[data], offsets, np.vstack([self.table, self.commonness]))
        scores = _softmax(self.sharpness * (found[:, : len(self.languages)] + self.bias))
        best = scores.argmax(1)
        mean, spread, single = self.limits[best].T
        grams = np.maximum(len(bytegrams.SIZES) * np.diff(offsets), 1)
        return scores, found[:, -1] < mean - WIDEST * np.sqrt(spread + single / grams)


def _softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """About `per_language` texts of each language, chosen by a hash of doc_id."""
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30))
    share = F.lit(0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, int(min(1, per_language / size) * (1 << 30))).otherwise(share)
    rows = known.where(place < share).select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    return [x.encode() for x in rows["text"].to_pylist()], rows["lang"].to_pylist()


def fit(texts: list[bytes], labels: list[str], width: int = 16, passes: int = 6, rate: float = 0.5) -> LanguageModel:
    """Train on texts and their languages.

    Each text is also shown as one short stretch, so that the model knows
    short texts too. Without any text the model knows no language.
    """
    languages = sorted(set(labels))
    if not languages:
        nothing = np.zeros((0, bytegrams.BUCKETS), np.float32)
        return LanguageModel([], nothing, np.zeros(0), np.zeros(bytegrams.BUCKETS, np.float32))
    random = np.random.default_rng(5)
    rows = []
    common = np.full((len(languages), bytegrams.BUCKETS), 0.5 / bytegrams.BUCKETS)
    for at, (text, label) in enumerate(zip(texts, labels)):
        data = LETTERS[np.frombuffer(text, np.uint8)]
        start = int(random.integers(0, max(1, len(data) - 100)))
        for part in (data, data[start : start + 100]):
            buckets, share = bytegrams.counts(part)
            rows.append((buckets.astype(np.uint16), share, languages.index(label), at % 5 == 0, len(part)))
        if at % 5:
            common[languages.index(label), rows[-2][0]] += rows[-2][1]
    embedding = random.normal(0, 1 / width, (bytegrams.BUCKETS, width)).astype(np.float32)
    output = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    kept_back = [r for r in rows if r[3]]
    shown = [r for r in rows if not r[3]] or rows
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in random.permutation(len(shown)):
            at, share, label, *_ = shown[i]
            hidden = share @ embedding[at]
            error = _softmax(hidden @ output + bias)
            error[label] -= 1
            change = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            embedding[at] -= step * 20 * share[:, None] * change
    table = np.ascontiguousarray((embedding @ output).T)
    table[:, 0] = 0
    commonness = np.log(common / common.sum(1, keepdims=True)).max(0).astype(np.float32)
    commonness[0] = 0
    model = LanguageModel(languages, table, bias, commonness)
    return _calibrated(model, kept_back or shown)


def _calibrated(model: LanguageModel, rows: list[tuple]) -> LanguageModel:
    """Scale the scores to fit texts kept back, and set the least score.

    That is what all but one in a thousand right answers reach, but no more
    than one and a half times a blind guess, so that short texts stay.
    """
    values = np.array([model.table[:, at] @ share + model.bias for at, share, *_ in rows])
    labels = np.array([label for _, _, label, *_ in rows])
    right = np.arange(len(labels)), labels
    choices = np.geomspace(0.1, 20, 40)
    losses = [-np.log(_softmax(x * values)[right] + 1e-9).mean() for x in choices]
    sharpness = float(choices[int(np.argmin(losses))])
    scores = _softmax(sharpness * values)
    sure = scores.max(1)[scores.argmax(1) == labels]
    chance = 1 / len(model.languages)
    least = float(min(1.5 * chance, np.quantile(sure, 0.001))) if len(sure) and chance < 1 else 0.0
    return replace(model, sharpness=sharpness, least_score=least, limits=_limits(model, rows))


def _limits(model: LanguageModel, rows: list[tuple]) -> np.ndarray:
    """The `limits` of a model, from whole texts and short stretches of them."""
    own = np.array([model.commonness[at] @ share for at, share, *_ in rows])
    labels, grams = (np.array([row[i] for row in rows]) for i in (2, 4))
    grams = np.maximum(len(bytegrams.SIZES) * grams, 1)
    found = []
    for label in range(len(model.languages)):
        mine = labels == label if (labels == label).any() else np.ones(len(labels), bool)
        whole, short = own[mine][::2], own[mine][1::2]
        mean = np.median(whole)
        spread = np.square(whole - mean).mean() + 1e-3
        found.append((mean, spread, (np.square(short - mean) * grams[mine][1::2]).mean()))
    return np.array(found)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    seen = np.concatenate([[0], np.cumsum(IS_LETTER[data])])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
    return found


def _judged(model: LanguageModel, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first row, best language, score, and whether it is rejected."""
    unknown = len(model.languages)
    for first, data, offsets in chunks(column):
        best, score = np.full(len(offsets) - 1, unknown), np.zeros(len(offsets) - 1)
        strange = np.zeros(len(offsets) - 1, bool)
        if unknown:
            (scores, strange), some = model.scores(data, offsets), _has_letter(data, offsets)
            best[some], score[some] = scores.argmax(1)[some], scores.max(1)[some]
        yield first, best, score, (best == unknown) | (score < model.least_score) | strange


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text of `docs` (doc_id, text).

    Returns doc_id, lang_pred, score (0 to 1) and rejected: the score is
    below the model's least score, or the text is unlike all its languages. A text that is null or has no letter is
    `und` with score 0 and rejected, and so is every text if the model knows
    no language. Ties go to the first language by name. Repeated rows are
    scored each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, best, score, rejected in _judged(model, batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(best)), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` whose text is in a language that the model knows, as they are."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, _, rejected in _judged(model, batch.column(at)):
                yield batch.slice(first, len(rejected)).filter(pa.array(~rejected))

    return docs.mapInArrow(run, docs.schema)
