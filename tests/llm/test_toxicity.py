"""Tests for the toxicity model's held-out accuracy and robustness to misspellings. The insults are synthetic."""

import os
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.toxicity import ToxicityModel, Training, drop_toxic

INSULTS = ("grumblewort", "snotbadger")


def generate_text(rng, *insults):
    words = [
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(40)
    ] + list(insults)
    rng.shuffle(words)
    return " ".join(words)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def labelled_rows():
    rng = random.Random(9)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return [
        (doc_id, generate_text(rng, *rng.choices(INSULTS, k=toxic)))
        for doc_id, toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark, labelled_rows):
    docs, labels = labelled_rows
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (900, 1),
        (901, 0),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*docs, *docs[:9], (None, "text"), (901, None)])
    )
    return ToxicityModel.fit(
        docs,
        with_conflicting_columns(table(spark, "labels", labels + edge_case_labels)),
    )


def test_drops_unseen_misspellings_and_keeps_edge_case_rows(spark, model):
    rng = random.Random(10)
    toxic = [
        generate_text(rng, word, word)
        for word in ("GRUMBLEWORT!!", "grumblew0rt", "grummblewort", "snotbadgers")
    ]
    clean = [
        (None, generate_text(rng)),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "!"),
        (4, generate_text(rng) * 5000),
        (5, "x" * 10**6),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [*clean, *enumerate(toxic), (6, toxic[0] * 5000)])
    )
    assert_rows(
        drop_toxic(docs_df, model).select("doc_id", "text", "score"),
        [(*row, "score") for row in clean],
    )
    assert drop_toxic(documents(spark, []), model).count() == 0


def test_learns_insults_when_one_third_of_examples_are_near_duplicates(
    spark, labelled_rows
):
    rng, (docs, labels) = random.Random(12), labelled_rows
    spam = generate_text(rng, *[generate_text(rng) for _ in range(20)], INSULTS[0])
    near_duplicates = [(doc_id, f"{spam} {doc_id}") for doc_id in range(1000, 1200)]
    labels = table(
        spark, "labels", labels + [(doc_id, 1) for doc_id, _ in near_duplicates]
    )
    model = ToxicityModel.fit(table(spark, "documents", docs + near_duplicates), labels)
    unseen_df = documents(
        spark,
        [generate_text(rng, INSULTS[1]), *(generate_text(rng) for _ in range(50))],
    )
    assert_rows(drop_toxic(unseen_df, model).select("doc_id"), zip(range(1, 51)))


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(13)
    insults = ["".join(rng.choices("bcdfghjkmpqvwxyz", k=9)) for _ in range(120)]
    training_insults = insults[:60] * 12 + insults[60:] * 6
    texts = [
        *(generate_text(rng, insult) for insult in training_insults),
        *(generate_text(rng) for _ in range(2000)),
    ]
    labels = [
        (doc_id, int(doc_id < len(training_insults))) for doc_id in range(len(texts))
    ]
    model = ToxicityModel.fit(documents(spark, texts), table(spark, "labels", labels))
    unseen_df = documents(
        spark,
        [
            *(generate_text(rng) for _ in range(50)),
            *(generate_text(rng, insult) for insult in insults),
        ],
    )
    assert_rows(drop_toxic(unseen_df, model).select("doc_id"), zip(range(50)))


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    scores = (
        documents(spark, ["snotbad", "fine"])
        .select(model.score("text"), loaded.score("text"))
        .collect()
    )
    assert all(before == after for before, after in scores)


def test_scores_default_to_one_half_without_training_examples(spark, labelled_rows):
    docs_df = table(spark, "documents", labelled_rows[0])
    labels_df = table(spark, "labels", labelled_rows[1])
    for model in (
        ToxicityModel.fit(documents(spark, []), labels_df),
        ToxicityModel.fit(docs_df, labels_df, Training(0)),
    ):
        assert_rows(docs_df.select(model.score("text")).distinct(), [(0.5,)])


def test_held_out_labels_do_not_leak_into_training(
    spark, labelled_rows, tmp_path_factory
):
    docs, labels = labelled_rows
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in labels
    ]
    corpus_dirs = [
        support.write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    ]
    scores = toxicity_scores(spark, corpus_dirs[0]).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == labels[row.doc_id][1]
        for row in scores
    )
    assert_rows(toxicity_scores(spark, corpus_dirs[1]), map(tuple, scores))


def test_held_out_accuracy_on_sample_data(spark):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    scores = toxicity_scores(spark, corpus_dir).filter(F.col("held_out")).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 0.9 * sum(toxic for toxic, _ in outcomes)
    assert outcomes.count((0, 1)) <= 0.01 * len(outcomes)
