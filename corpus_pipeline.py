"""From raw documents to token ids for language-model training.

STAGES lists the steps in order. Each takes the session, the documents left by
the step before and the folder of the tables, and returns a table; `run`
writes each one and reads it again for the next, so a lost executor costs one
step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.config import job_folder
from bazaarlens.llm import jobs, language, pieces
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.near_duplicates import near_duplicates
from bazaarlens.llm.personal_data import mask_personal_data


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled ones.

    That includes null texts and texts without a letter. Repeated rows stay.
    """
    model = language.fit(*language.labelled_sample(docs, jobs.LANGUAGE_SAMPLE))
    return language.keep_known(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document.

    Rows that share a doc_id, or have none, are told apart by their text; of
    equal ones the first is kept. Documents without a word have no duplicates.
    Only keys of rows to drop meet the texts, so that these needn't be
    shuffled while few are dropped.
    """
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "document.text"))
    keys = keyed.groupBy("key").agg(F.count("*").alias("rows"))
    path = job_folder(spark, "repeated_documents")
    marked = groups.where("NOT kept").select(F.col("doc_id").alias("key"), F.lit(False).alias("once"))
    marked.unionAll(keys.where("rows > 1").select("key", F.lit(True))).groupBy("key").agg(F.min("once").alias("once")).write.parquet(path)
    found = keyed.join(spark.read.parquet(path), "key", "left")
    single = found.where("once IS NULL").select("document.*")
    return single.unionAll(found.where("once").dropDuplicates(["key"]).select("document.*"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again; null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents in the target proportions of domains, languages and sources.

    Documents without a word are left out. A null language or source is a
    branch of its own; repeated rows are taken or left together.
    """
    known = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))
    return mix_sources(jobs.with_domain(known), jobs.MIX_LEVELS, jobs.MIX_WEIGHTS).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, with the byte span of each token."""
    return pieces.encode(docs, jobs.piece_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("source mix", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in `folder` through all stages."""
    docs = jobs.read_documents(spark, folder)
    root = job_folder(spark, "corpus_pipeline")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{at}")
        docs = spark.read.parquet(f"{root}/{at}")
    return docs
