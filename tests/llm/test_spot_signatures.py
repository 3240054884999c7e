"""Tests for spot signatures and their matcher against a brute-force reference implementation."""

import random
import re
from itertools import groupby, islice

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import SMALL_LIMITS, assert_rows, session_settings
from tillroll.llm.set_families import MAX_SETS_PER_PARTITION
from tillroll.llm.spot_signatures import SpotRule, compare_versions, match_fingerprints
from tillroll.sources.storage import create_small_df

SAMPLE_TEXT = "The old mill was sold to a baker. It is open daily, and the smell of an oven fills the narrow street at dawn."


def reference_signatures(text, rule=SpotRule()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = rule.anchors | rule.function_words

    def build_chain(next_words):
        step = rule.spot_distance
        return tuple(islice(next_words, step - 1, step * rule.chain_length, step))

    signatures = [
        (
            word,
            *build_chain(
                token for token in words[position + 1 :] if token not in stopwords
            ),
        )
        for position, word in enumerate(words)
        if word in rule.anchors
    ]
    if len(set(signatures)) < rule.min_spots:
        signatures = [
            (word, *build_chain(words[position + 1 :]))
            for position, word in enumerate(words)
        ]
    for is_anchor, span in groupby(
        enumerate(words), lambda entry: entry[1] in rule.anchors
    ):
        span = list(span)
        if not is_anchor and (
            len(span) >= rule.stretch_words or len(span) > len(words) / 2
        ):
            signatures += [
                (word, *build_chain(words[position + 1 :])) for position, word in span
            ]
    return set(signatures) or ({text} if text else set())


def expected_classes(texts, similarity, rule=SpotRule()):
    signatures = {
        doc_id: reference_signatures(text, rule) for doc_id, text in texts.items()
    }
    edges = support.brute_force_similar_pairs(
        {doc_id: sigs or {None} for doc_id, sigs in signatures.items()}, similarity
    )
    classes = support.reference_connected_components(signatures, edges)
    return [(doc_id, len(signatures[doc_id]), classes[doc_id]) for doc_id in signatures]


def test_similarity_ignores_case_punctuation_and_menus(spark):
    cases = [
        ("same", SAMPLE_TEXT, SAMPLE_TEXT.upper().replace(",", " -"), 1.0),
        ("menu", SAMPLE_TEXT, f"Home | Shop | Contact\n{SAMPLE_TEXT}", 1.0),
        ("edited", SAMPLE_TEXT, SAMPLE_TEXT.replace("dawn", "dusk"), 6 / 8),
        ("unrelated", SAMPLE_TEXT, "Nothing alike here", 0.0),
        ("no prose", "red green blue", "one two three", 0.0),
        ("no words", "?!", "...", 0.0),
        ("empty", None, "", 1.0),
        ("one empty", SAMPLE_TEXT, None, 0.0),
    ]
    input_df = with_conflicting_columns(
        create_small_df(spark, cases, "name string, text string, other string")
    )
    compared_df = compare_versions(input_df, {"other": "other"})
    support.assert_no_python_udfs(compared_df)
    result_df = compared_df.select(
        "name", "near_other", F.col("fingerprint") == F.col("other_fingerprint")
    )
    assert_rows(
        result_df,
        [(name, similarity, similarity == 1) for name, _, _, similarity in cases],
    )


def test_shared_boilerplate_does_not_mask_bodies_without_anchors(spark):
    def make_page(prefix, n_words, boilerplate):
        return f"{boilerplate}\n{' | '.join(f'{prefix}{i}' for i in range(n_words))}\n{boilerplate}"

    texts = [make_page(prefix, 50, SAMPLE_TEXT) for prefix in ("left", "right")]
    texts += [
        make_page(prefix, 70, f"{SAMPLE_TEXT} " * 4) for prefix in ("upper", "lower")
    ]
    rows = match_fingerprints(
        documents(spark, [*texts, texts[0].replace("left20", "edited")])
    ).collect()
    assert {row.doc_id: row.class_id for row in rows} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0}
    assert len({row.fingerprint for row in rows}) == 5


@pytest.mark.parametrize(
    ("similarity", "rule", "settings"),
    [
        (0.8, SpotRule(), {}),
        (
            0.6,
            SpotRule(spot_distance=2, chain_length=2),
            SMALL_LIMITS | {MAX_SETS_PER_PARTITION.setting: "3"},
        ),
    ],
    ids=["defaults", "small limits"],
)
def test_classes_match_brute_force(spark, similarity, rule, settings):
    rng, texts = random.Random(4), []
    for n_words, n_copies, max_edits in [
        (300, 60, 8),
        (80, 50, 3),
        (30, 30, 2),
        (8, 20, 1),
    ]:
        words = [
            rng.choice([word, word, "the", "of", "is"])
            for word in support.random_words(rng, n_words)
        ]
        texts += [
            " ".join(copy)
            for copy in support.generate_near_duplicates(
                rng, words, n_copies, max_edits
            )
        ]
    rng.shuffle(texts)
    with session_settings(spark, settings):
        result_df = match_fingerprints(documents(spark, texts), similarity, rule)
        expected = expected_classes(dict(enumerate(texts)), similarity, rule)
        assert_rows(
            result_df.select("doc_id", F.size("signatures"), "class_id"), expected
        )


def test_classes_match_brute_force_on_sample_data(spark, sample_dir):
    result_df = match_fingerprints(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    expected = expected_classes(support.read_texts(sample_dir), 0.8)
    assert_rows(result_df.select("doc_id", F.size("signatures"), "class_id"), expected)


def test_edge_cases_produce_one_row_per_input_row(spark):
    long_text = " ".join(f"the w{i}" for i in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, SAMPLE_TEXT),
        (3, SAMPLE_TEXT),
        (3, "other"),
        (None, SAMPLE_TEXT),
        (None, "alone"),
    ]
    rows += [(4, long_text), (5, long_text[:-9000]), (6, "the " * 100_000)]
    result_df = match_fingerprints(
        with_conflicting_columns(table(spark, "documents", rows))
    ).select("doc_id", "class_id")
    assert_rows(
        result_df,
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 3),
            (3, 3),
            (None, 3),
            (None, None),
            (4, 4),
            (5, 4),
            (6, 6),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert match_fingerprints(documents(spark, [])).count() == 0
