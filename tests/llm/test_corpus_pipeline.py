"""Tests that each pipeline stage is applied to the previous stage's output. Toxic terms and secrets are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm.byte_bpe import BytePairCode
from tillroll.llm.corpus import materialize_with_shuffle_cleanup

TOXIC_IDS = range(100, 130)
NEAR_COPY = 200
WITH_SECRET = 201


def row(doc_id, words, source):
    return doc_id, " ".join(words), "en", source, len(" ".join(words))


@pytest.fixture(scope="module")
def rows():
    """Build rows that filter down to 60 from source "a" and 30 from "b" (double weight, one with a secret)."""
    rng = random.Random(11)
    clean = [
        row(doc_id, support.random_words(rng, 50, 40), "a" if doc_id < 60 else "b")
        for doc_id in range(89)
    ]
    toxic = [
        row(doc_id, [*support.random_words(rng, 49, 40), "grumblewort"], "b")
        for doc_id in TOXIC_IDS
    ]
    near_duplicate = row(NEAR_COPY, [clean[70][1], "more"], "b")
    return [
        *clean,
        *toxic,
        near_duplicate,
        row(WITH_SECRET, ["token=opensesame", *support.random_words(rng, 49, 40)], "b"),
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, rows, tmp_path_factory):
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id, *_ in rows]
    return support.write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


def test_pipeline_cleans_mixes_and_tokenizes_documents(spark, rows, corpus_dir):
    decoded = BytePairCode.load().decode(F.col("token_ids")).cast("string")
    result = corpus_pipeline.run(spark, corpus_dir).select("doc_id", decoded).collect()
    expected_texts = {
        doc_id: text.replace("opensesame", "<SECRET>") for doc_id, text, *_ in rows
    }
    ids = sorted(doc_id for doc_id, _ in result)
    assert all(text == expected_texts[doc_id] for doc_id, text in result)
    assert (
        len(set(ids[:30])) == 30
        and ids[29] < 60
        and ids[30:] == sorted([*range(60, 89), WITH_SECRET] * 2)
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir):
    edge_cases = [
        (None, None),
        (1, ""),
        (2, "w1 w2"),
        (2, "w1 w2"),
        (2, "w3 secret=opensesame"),
        (None, "w4 " * 200_000),
    ]
    docs = with_conflicting_columns(table(spark, "documents", edge_cases))
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    expected = [(*edge_cases[i], None) for i in (0, 1, 2, 5)] + [
        (2, "w3 secret=<SECRET>", 18)
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)
    assert corpus_pipeline.encode(spark, docs, corpus_dir).count() == len(expected)


def test_stages_handle_empty_input(spark, corpus_dir):
    assert [
        stage(spark, documents(spark, []), corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
