"""Quality filtering by weak supervision.

Rules of thumb about text (too many symbols, repeated passages, shouting) are
each wrong now and then, so a document need not pass all of them. They vote
or abstain, their accuracies are estimated from how the votes fall together,
and a document stays if its probability of being good is high enough.

All measures are built-in column functions over the text's array of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.llm.label_model import ABSTAIN, AGAINST, FOR, estimate_accuracies, quality

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
#: How often each rule is believed to be right before the votes are seen.
RULE_ACCURACY = {
    "symbols": 0.9,
    "capitals": 0.9,
    "shouting": 0.8,
    "repeated_words": 0.9,
    "repeated_lines": 0.7,
    "word_length": 0.6,
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the words and lines of every whole text of `docs`.

    Words are runs of anything but ASCII white space. Returns doc_id and:
    n_words, word_chars (code points in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in a five-word window that occurs twice or more),
    n_capitals (A to Z) and n_shouts (exclamation marks). A null text has none
    of anything.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, BLANKS), lambda x: x != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count("[A-Z]").alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    later = [lambda i, k=k: F.get("hashes", i + k) for k in range(1, WINDOW_WORDS)]
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW_WORDS + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *[of(i) for of in later]),
    )
    windowed = hashed.withColumn("windows", windows).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windowed.withColumn(
        "placed",
        F.when(repeats, F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))),
    ).drop("windows")
    same = lambda x, i: x["window"] == F.get("placed", i)["window"]
    twice = F.filter("placed", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    starts = placed.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("placed")
    # A repeated window covers the words up to the next repeated one, five at most.
    covered = F.transform(
        "starts", lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW_WORDS)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def _against(bad: Column) -> Column:
    return F.when(bad, AGAINST).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules' votes on a row of text measures."""
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    per_char = lambda name: F.col(name) / F.greatest("word_chars", F.lit(1))
    length = per_word("word_chars")
    return {
        "symbols": _against(per_word("n_symbols") > 0.1),
        "capitals": _against(per_char("n_capitals") > 0.4),
        "shouting": _against(per_word("n_shouts") > 0.1),
        "repeated_words": _against(per_word("n_repeat_words") > 0.2),
        "repeated_lines": _against((F.col("n_dup_lines") > 2) & (per_word("n_dup_lines") > 0.02)),
        "word_length": F.when((length < 3) | (length > 10), AGAINST).when(length.between(4, 7), FOR).otherwise(ABSTAIN),
    }


def judge_quality(docs: DataFrame, least_quality: float = 0.5, least_words: int = 10) -> DataFrame:
    """Whether to keep each document of `docs` (doc_id, text).

    Returns doc_id, the measures of `text_measures`, base_failed (fewer than
    `least_words` words, or more than a fifth of them in repeated windows),
    quality (the probability that it is good) and kept: it has not failed and
    its quality reaches `least_quality`.

    Null and empty texts have no words and fail. Repeated rows are judged
    each, equal texts alike; an empty table gives no rows.
    """
    votes = rule_votes()
    measured = checkpointed(text_measures(docs)).select("*", *[vote.alias(rule) for rule, vote in votes.items()])
    accuracies = estimate_accuracies(measured, RULE_ACCURACY)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "quality": quality(accuracies)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_quality)
    )
