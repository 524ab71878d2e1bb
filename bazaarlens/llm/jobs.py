"""The operators applied to a folder of tables: <folder>/<table>.parquet.

Each function takes a session and the folder and returns one row per
document (per query vector and rank for the neighbours), with digests in place
of long texts and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import language, pieces
from bazaarlens.llm.manifest import merkle_manifest
from bazaarlens.llm.mixing import count_tokens, mix_sources
from bazaarlens.llm.near_duplicates import near_duplicates as link_near_duplicates
from bazaarlens.llm.neighbours import nearest_neighbours as find_neighbours
from bazaarlens.llm.personal_data import KINDS, find_personal_data
from bazaarlens.llm.quality_classifier import classify_quality
from bazaarlens.llm.quality_rules import judge_quality
from bazaarlens.llm.repeated_passages import passage_digests, remove_repeated_passages
from bazaarlens.llm.sharding import shard_documents
from bazaarlens.llm.toxicity import fit_toxicity, score_toxicity
from bazaarlens.llm.whitening import whiten

#: Texts of each language that the language model learns from, about.
LANGUAGE_SAMPLE = 1000
#: The tree that sources are mixed by, and the target weights of its branches.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"web": 3, "curated": 7}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 1}}
WEB_SOURCES = ["src0"]
PIECE_MODEL = "piece_bpe_32k.model"
#: Kinds of personal data that a pattern and a checksum settle alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def with_domain(docs: DataFrame) -> DataFrame:
    """`docs` with the top level of the mixing tree: web crawls or curated sources."""
    return docs.withColumn("domain", F.when(F.col("source").isin(WEB_SOURCES), "web").otherwise("curated"))


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line measures of every document and whether the rules' weighed votes keep it."""
    return judge_quality(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document; the smallest doc_id of each is kept."""
    return link_near_duplicates(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for a training mix, one row for each epoch they are used in."""
    mixed = mix_sources(with_domain(read_documents(spark, folder)), MIX_LEVELS, MIX_WEIGHTS)
    return mixed.select("doc_id", *MIX_LEVELS, "epoch", count_tokens(F.col("text")).alias("n_tokens"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the hash of what is left."""
    return passage_digests(remove_repeated_passages(read_documents(spark, folder)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with hashes of its ids and of what they decode to."""
    model = piece_model()
    return pieces.digests(pieces.encode(read_documents(spark, folder), model), model)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from four fifths of them."""
    docs = read_documents(spark, folder)
    model = language.fit(*language.labelled_sample(docs.where(~_held_out()), LANGUAGE_SAMPLE))
    found = language.identify(docs, model)
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        *[F.size(of(k.name)).cast("long").alias(f"n_{k.name}") for k in KINDS if k.name not in BASE_KINDS],
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document out of 24 with equal numbers of rows."""
    placed = shard_documents(read_documents(spark, folder), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from heuristic labellers."""
    return classify_quality(read_documents(spark, folder))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of the documents, tried out on rows of which a seventh were altered."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    presented = {"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return merkle_manifest(read_documents(spark, folder), presented).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every embedding along the 32 directions of the largest variance, one row for each."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "pair")
    return found.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "pair.whitened",
        "pair.explained",
        "identity_error",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that learned from the labels of four fifths of them."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~_held_out())))
    held_out = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
