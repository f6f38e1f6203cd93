"""Preparation of a document corpus in five stages, each over all that the stage before it kept.

Documents without a recognisable language go, then lines that an earlier document holds, then near-copies of whole
documents; personal data and secrets get surrogates; what is left is packed into training windows. Each stage is
stored as Parquet and read again by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import jobs, language, lines, packing, simhash, surrogates
from turnstile.llm.shared import table
from turnstile.session import checkpoint_dir

#: A document stays if its likeliest language holds at least this share of the probability.
LEAST_CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from the labelled documents of the source folder."""
    labelled = table(spark, sf_dir, "documents").select("text", "lang")
    model = language.fit(labelled, jobs.vocabulary_file("piece_bpe_32k.model"))
    judged = language.with_language(docs, model, "__language")
    sure = (F.col("__language.lang") != language.UNKNOWN) & (F.col("__language.score") >= LEAST_CERTAIN)
    return judged.where(sure).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; a document left without any line goes."""
    kept = lines.without_repeated_lines(docs, min_chars=10, dropped_as="__dropped")
    return kept.where("__dropped = 0 OR text <> ''").select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.without_near_copies(docs, shingle=3, radius=3)


def private_data_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    return surrogates.with_surrogates(docs, jobs.surrogate_key(spark)).select(*docs.columns)


def training_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens."""
    return packing.pack(docs, jobs.vocabulary_file("word_bpe_49k.json"), window=2048, end_id=1)


STAGES = [
    ("language", known_language),
    ("line_dedup", new_lines),
    ("near_copies", distinct_documents),
    ("private_data", private_data_replaced),
    ("packing", training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
