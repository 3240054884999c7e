"""Tests that the Jaccard similarity join returns exactly the same pairs as a brute-force comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import SMALL_LIMITS, assert_rows, session_settings
from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_text_pairs,
)
from tillroll.llm.queries import near_copy_components
from tillroll.llm.set_families import (
    MAX_SETS_PER_PARTITION,
    meets_jaccard_threshold,
    assign_base_sets,
)
from tillroll.llm.set_skipping import scan_posting_list, find_spanning_forest
from tillroll.llm.sql import NEAR_COPY_COMPONENTS_SQL
from tillroll.sources.storage import create_small_df

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Short  TEXT"),
    (5, "short\x0btext\n"),
    (5, "short\x0btext\n"),
    (6, "short text here"),
    (7, "ÉCOLE un deux trois quatre"),
    (8, "école un deux trois quatre"),
    (8, "another text under the same id"),
    (None, "short text here"),
    (None, "alone without an id"),
    (9, "a\xa0b c d e f"),
]


@pytest.fixture(scope="module")
def tangled_texts():
    """Generate near-duplicates around the thresholds, texts with a shared passage, and small-vocabulary texts."""
    rng = random.Random(2)
    texts = []
    for n_words, n_copies, max_edits in [
        (200, 60, 3),
        (60, 40, 1),
        (25, 20, 1),
        (400, 8, 12),
        (6, 8, 1),
    ]:
        texts += support.generate_near_duplicates(
            rng, support.random_words(rng, n_words), n_copies, max_edits
        )
    passage = support.random_words(rng, 60)
    texts += [passage + support.random_words(rng, rng.randrange(20)) for _ in range(40)]
    texts += [passage[start : start + 40] for start in range(20)]
    texts += [support.random_words(rng, rng.randrange(1, 60), 2) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("n_words", "similarity", "settings"),
    [
        (5, 0.8, {}),
        (4, 0.85, {**SMALL_LIMITS, MAX_SETS_PER_PARTITION.setting: "7"}),
        (2, 0.4, {}),
    ],
    ids=["defaults", "small parts", "low threshold"],
)
def test_groups_match_brute_force(spark, tangled_texts, n_words, similarity, settings):
    sets = {
        doc_id: support.shingles(text, n_words)
        for doc_id, text in enumerate(tangled_texts)
    }
    components = support.reference_connected_components(
        sets, support.brute_force_similar_pairs(sets, similarity)
    )
    with session_settings(spark, settings):
        result = group_near_duplicates(
            documents(spark, tangled_texts), n_words, similarity
        )
        assert_rows(
            result, [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]
        )


def test_finds_all_similar_pairs_of_distinct_texts(spark, tangled_texts):
    sets = {
        tangled_texts.index(text): support.shingles(text, 5)
        for text in set(tangled_texts)
    }
    with session_settings(spark, {MAX_SETS_PER_PARTITION.setting: "7"}):
        result = find_similar_text_pairs(documents(spark, tangled_texts))
        assert_rows(
            result,
            [
                (*pair, jaccard)
                for pair, jaccard in support.brute_force_similar_pairs(
                    sets, 0.8
                ).items()
            ],
        )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    support.assert_matches_sql(
        near_copy_components(spark, sample_dir), sample_dir, NEAR_COPY_COMPONENTS_SQL
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(200_004)]
    long_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:160_004])),
        (12, " ".join(words[40_001:])),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS + long_rows))
    )
    blank = [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    short = [(4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6), (None, 1, 6), (None, 1, None)]
    unmatched = [(7, 1, 7), (8, 1, 8), (8, 2, 8), (9, 1, 9)]
    assert_rows(
        result,
        [
            *blank,
            *short,
            *unmatched,
            (10, 200_000, 10),
            (11, 160_000, 10),
            (12, 159_999, 12),
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", EDGE_CASE_ROWS + EDGE_CASE_ROWS)
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    dropped = [(5, "short\x0btext\n"), (None, "short text here")]
    assert_rows(
        result.select("doc_id", "text", "row"),
        [(*row, "row") for row in EDGE_CASE_ROWS if row not in dropped],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        drop_near_duplicates(documents(spark, []).select("doc_id", "text")).count() == 0
    )
    with pytest.raises(ValueError, match="multiple of 0.01"):
        group_near_duplicates(documents(spark, []), similarity=0.805)


def test_large_near_duplicate_group_generates_no_candidate_pairs(spark):
    rng = random.Random(3)
    words = support.random_words(rng, 200)
    texts = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(2000)
    ]
    join = jaccard_join._Join.of(documents(spark, texts), 5, 0.8)
    assert join.members.select("unit").distinct().count() == 1
    assert join._candidate_units().count() == 0


def test_large_group_of_non_core_sets_gets_its_own_base_set(spark):
    sets = [
        (0, 12, list(range(12)), 0.0),
        *((set_id, 21, list(range(20)), 0.1) for set_id in range(1, 600)),
    ]
    assignments = assign_base_sets(
        create_small_df(
            spark, sets, "set_id long, size long, shared array<long>, novelty double"
        ),
        80,
    )
    assert_rows(
        assignments.groupBy("base_id", "is_core").count(),
        [(0, True, 1), (1, True, 599)],
    )


@given(
    st.lists(
        st.tuples(st.integers(8, 14), st.integers(0, 3), st.integers(0, 9)), max_size=20
    )
)
def test_block_skipping_preserves_all_candidate_pairs(postings):
    expected = {
        (a, b)
        for size, position, a in postings
        for other_size, other_position, b in postings
        if a < b
        and meets_jaccard_threshold(
            min(size - position, other_size - other_position), size, other_size, 70
        )
    }
    assert set(scan_posting_list(sorted(postings), 70)) == expected


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 6))))
def test_spanning_forest_preserves_connected_components(edges):
    adjacency = np.array(
        [[(row, column) in edges for column in range(7)] for row in range(6)]
    )
    forest = list(zip(*find_spanning_forest(adjacency)))
    components = [
        support.reference_connected_components(
            range(13), [(a, 6 + b) for a, b in pairs]
        )
        for pairs in (forest, edges)
    ]
    assert set(forest) <= edges and components[0] == components[1]
    assert len(forest) == 13 - len(set(components[1].values()))
