"""Rows that share an id, signs in unusual places, several shards, and every corpus job on a table of odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from turnstile.llm import jobs, lines, neighbours, packing, suffixes, surrogates

PASSAGE = "".join(chr(97 + (i * i * 7 + i // 3) % 26) for i in range(400))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "A line that others hold"), (2, "Only here in the second\na line that others hold"), (2, "Only here in the third"), (2, None)]
    kept = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 10, "gone").collect()
    assert sorted((r.doc_id, r.text or "", r.gone) for r in kept) == [
        (1, "A line that others hold", 0), (2, "", 0), (2, "Only here in the second", 1), (2, "Only here in the third", 0)]


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rows = [(1, "x" + PASSAGE), (1, PASSAGE + " and an end of its own"), (1, "short"), (None, PASSAGE)]
    found = suffixes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 200).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted([(1, "x"), (1, " and an end of its own"), (1, "short"), (0, PASSAGE)])


def test_packed_ids_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, kind = packing.tokenizer(path)[:2]
    rng, signs = random.Random(5), ["see", "[1]", ".", "'odd'", "f(x)", "[0],", "y", ")", "\"", "don't", " ", "\n", "é", "$5", "(a).", "]", "}", ";", "!?", "<|x|>"]
    texts = ["see [1].", "He called it 'odd'.", "f(x)[0], y", *["".join(rng.choices(signs, k=8)) for _ in range(3000)]]
    for text, ids in zip(texts, packing.token_ids(texts, path, 1)):
        assert np.frombuffer(ids, kind).tolist() == [*encoder.encode(text, add_special_tokens=False).ids, 1], text


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 150)
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    vectors = np.random.default_rng(6).normal(size=(1500, 12))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id): r.score for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 10).collect()}
    assert len(found) == 75 * 10
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += sum((query, int(i)) in found for i in np.argsort(-scores)[:10])
    assert hits >= 0.95 * len(found)


def test_places_are_not_people():
    # Names and places are made up for the test.
    text = "We met at Victoria Station, then at Madison Avenue with Madison Carter."
    changed = surrogates.replaced(text, b"key")[0]
    assert "Victoria Station" in changed and "Madison Carter" not in changed


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with null, empty, repeated and very long texts and a repeated id."""
    where = str(tmp_path_factory.mktemp("corpus"))
    words = "the river ran past old stone houses while children played and merchants sold bread near a wide market".split()
    rng = random.Random(7)
    texts = [" ".join(rng.choices(words, k=80)).capitalize() + "." for _ in range(60)]
    texts += [None, "", texts[0], texts[0], "word " * 20_000, "$$$ " * 100, "\n\n"]
    docs = [(i, t, "en" if i % 3 else None, None if i % 5 else "web", len(t or "")) for i, t in enumerate(texts)] + [(1, texts[1], "en", "web", 1)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 7 == 0)) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


PER_DOCUMENT = [jobs.repeated_passages, jobs.repeated_lines, jobs.near_copies, jobs.languages, jobs.quality, jobs.private_data, jobs.toxic_texts,
                jobs.good_texts, jobs.byte_pairs]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_jobs_return_every_document(spark, folder, empty_folder, job):
    expected = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, folder).collect()) == expected
    assert job(spark, empty_folder).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, folder, empty_folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} >= set(range(1, 50))
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
