"""One function for each corpus operation: ``(spark, source_dir) -> DataFrame`` over the tables in a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    bytepairs, fertility, language, lines, neighbours, packing, quality_model, simhash, suffixes, surrogates, toxicity)
from turnstile.llm.shared import table


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document how many bytes lie in 200-byte strings that occur elsewhere too, and the hash of the rest."""
    kept = suffixes.without_repeats(table(spark, source_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its number of lines, how many an earlier document already holds, and the hash of the rest."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", lines.line_count("text").alias("n_lines"))
    kept = lines.without_repeated_lines(docs, min_chars=10, dropped_as="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", text_hash("text").alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest doc_id among its near-copies."""
    found = simhash.near_copy_groups(table(spark, source_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its predicted language; a quarter of the documents is held out from learning."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")), vocabulary_file("piece_bpe_32k.model"))
    found = language.with_language(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score")


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document in training windows of 2048 tokens, with the sources in steady proportions."""
    return packing.pack(table(spark, source_dir, "documents"), vocabulary_file("word_bpe_49k.json"), window=2048, end_id=1)


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its counts and whether it reads like ordinary prose of its language."""
    return fertility.judged(table(spark, source_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``turnstile.surrogate.key``, or a new random key that nobody can use to undo the surrogates."""
    return spark.conf.get("turnstile.surrogate.key", None) or secrets.token_hex(32)


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates, and the kinds of what was replaced."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key(spark), kinds_as="replaced_kinds")


def toxic_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the probability that it is toxic; a quarter of the documents is held out from learning."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    model = toxicity.fit(docs.where(~F.col("held_out")), table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def good_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the probability that it is of good quality; a fifth of the documents is held out from learning."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out"))
    model = quality_model.fit(docs.where(~F.col("held_out")), table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", "held_out", quality_model.quality(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the number and hash of its byte-level BPE ids, and the hash of the text decoded from them."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    ids = bytepairs.encode(table(spark, source_dir, "documents"), ranks)
    return ids.select("doc_id", bytepairs.digests(ranks)("ids").alias("d")).select("doc_id", "d.*")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def vocabulary_file(name: str) -> str:
    """Path of a public vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str, parts: int = 4, part: int = 2):
    """True for the one of ``parts`` parts of the documents that no model may learn from, chosen by the checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part


def text_hash(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
