"""Estimating how far rules can be trusted, without any true label.

Rules vote for or against a document or abstain. A rule's accuracy is how
often its votes are right. It is estimated by expectation-maximisation: judge
every document by the votes, weighted by the present accuracies; count how
often each rule agrees with that judgement; repeat. Documents with the same
votes are one row of a table of patterns, so each step is one small aggregate
whatever the number of documents.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed

FOR, ABSTAIN, AGAINST = 1, 0, -1
MOST_ACCURATE = 0.999


def quality(accuracies: dict[str, float]) -> Column:
    """Probability that a document is good, from its vote columns; 0.5 without votes."""
    odds = F.lit(0.0)
    for rule, accuracy in accuracies.items():
        odds += F.coalesce(rule, F.lit(ABSTAIN)) * log(accuracy / (1 - accuracy))
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(
    votes: DataFrame, start: dict[str, float], steps: int = 50, prior_votes: float = 20.0
) -> dict[str, float]:
    """The rules' accuracies, from their votes on all documents.

    `votes` has one column per rule of `start` with FOR, AGAINST or ABSTAIN
    (null abstains). `start` gives the accuracies believed at first; that
    belief counts as much as `prior_votes` votes, so the documents soon outweigh
    it, while rules that never meet another keep it. No rule is taken to be worse than a
    coin. An empty table changes nothing.
    """
    patterns = checkpointed(votes.groupBy(*start).agg(F.count("*").alias("documents")).coalesce(1))
    accuracies = dict(start)
    for _ in range(steps):
        good = quality(accuracies)
        sums = []
        for rule in start:
            agreed = F.when(F.col(rule) == FOR, good).when(F.col(rule) == AGAINST, 1 - good)
            cast = F.when(F.col(rule) != ABSTAIN, F.col("documents"))
            sums += [F.sum(agreed * F.col("documents")).alias(f"{rule} right"), F.sum(cast).alias(f"{rule} cast")]
        seen = patterns.agg(*sums).first()
        for rule, believed in start.items():
            right, cast = seen[f"{rule} right"] or 0, seen[f"{rule} cast"] or 0
            accuracies[rule] = min(MOST_ACCURATE, max(0.5, (right + prior_votes * believed) / (cast + prior_votes)))
    return accuracies
