"""Tests that sentence deduplication removes repeated spans and keeps the first occurrence."""

import random
from itertools import combinations

import pytest

from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm.queries import documents_without_repeats
from tillroll.llm.sentence_dedup import SpanRule, remove_repeated_spans

# Synthetic sentences of seven words each, so any three are long enough to form a span.
A, B, C, D, X, Y = (
    f"Sentence {name} has exactly seven plain words. " for name in "ABCDXY"
)


def make_sentences(prefix, word_counts):
    """Generate distinct synthetic sentences with the given word counts."""
    return [
        " ".join(f"{prefix}{i}x{j}" for j in range(n_words)) + ". "
        for i, n_words in enumerate(word_counts)
    ]


def reference_deduplicate(texts):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        removed_offsets = set()
        for start, end in sorted(span[1:] for span in SpanRule().spans_of(text)):
            words = tuple(text[start:end].lower().split())
            removed_offsets.update(range(start, end) if words in seen else ())
            seen.add(words)
        yield doc_id, "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        ), len(removed_offsets)


def test_spans_are_shortest_sentence_sequences_meeting_minimum_length():
    text = ' \nOne. Two 2.5 two! "Three?" Four\n\nfive five five five five five。Six'
    spans = [text[start:end] for _, start, end in SpanRule(2, 3, 6).spans_of(text)]
    assert spans == [
        " \nOne. Two 2.5 two! ",
        'Two 2.5 two! "Three?" ',
        '"Three?" Four\n\nfive five five five five five。',
        "Four\n\nfive five five five five five。",
        "five five five five five five。",
        'Two 2.5 two! "Three?" Four\n\n',
        "five five five five five five。Six",
    ]


def test_removes_duplicate_passage_including_short_trailing_sentences(spark):
    duplicate = "".join(make_sentences("a", [9, 27, 18, 2]))
    passage = "".join(make_sentences("b", [27, 2, 2, 2, 1]))
    result = remove_repeated_spans(
        documents(spark, [duplicate, duplicate, A + passage + B, X + passage + Y])
    )
    assert_rows(
        result.select("doc_id", "text"),
        enumerate([duplicate, "", A + passage + B, X + Y]),
    )


def test_sequences_meeting_minimum_length_are_covered_by_context_independent_spans():
    rng, rule = random.Random(5), SpanRule()
    for _ in range(100):
        sentences = make_sentences("w", rng.choices([1, 2, 5, 9, 18, 27, 45], k=8))
        doc_digests = {digest for digest, _, _ in rule.spans_of("".join(sentences))}
        for first, stop in combinations(range(len(sentences) + 1), 2):
            passage = "".join(sentences[first:stop])
            if len(passage.split()) >= (
                rule.min_words
                if stop - first >= rule.n_sentences
                else rule.enough_words
            ):
                repeated = [
                    range(start, end)
                    for digest, start, end in rule.spans_of(passage)
                    if digest in doc_digests
                ]
                assert len(set().union(*repeated)) == len(passage)


def test_removes_only_later_occurrences_of_spans(spark, any_limits):
    unpunctuated = " ".join(f"w{i}" for i in range(60)) + "\n"
    cases = [
        (A + B + C + D, A + B + C + D),
        (X + B + C + D + Y, X + Y),
        (A + B + X + C + D, A + B + X + C + D),
        ((A + B + C).upper().replace(". ", ".\n\n"), ""),
        (Y + X + A + D + Y + X + A, Y + X + A + D),
        ("Yes. No. So. Ok.", "Yes. No. So. Ok."),
        ("Yes. No. So. Ok.", "Yes. No. So. Ok."),
        (unpunctuated + "Mine.", unpunctuated + "Mine."),
        ("Yours.\n" + unpunctuated, "Yours.\n"),
        *[(A + B + C + D, "")] * 40,
    ]
    result = remove_repeated_spans(documents(spark, [text for text, _ in cases]))
    expected = [
        (doc_id, deduped, len(text) - len(deduped))
        for doc_id, (text, deduped) in enumerate(cases)
    ]
    assert_rows(result.select("doc_id", "text", "n_removed_chars"), expected)


@pytest.mark.parametrize("mean_sentence_words", [2, 12, 30, 1000])
def test_51_word_passage_yields_common_span_in_any_context(mean_sentence_words):
    rng = random.Random(mean_sentence_words)

    def generate_text(n_words):
        separators = rng.choices(
            [" ", ". ", "\n"], [2 * mean_sentence_words - 2, 1, 1], k=n_words
        )
        return "".join(
            word + separator
            for word, separator in zip(support.random_words(rng, n_words), separators)
        )

    def get_digests_in_random_context(passage):
        prefix = generate_text(rng.randrange(60))
        spans = SpanRule().spans_of(
            prefix + passage + rng.choice(" \n") + generate_text(rng.randrange(60))
        )
        return {
            digest
            for digest, start, end in spans
            if len(prefix) <= start and end <= len(prefix + passage) + 1
        }

    for _ in range(500):
        passage = generate_text(51).rstrip()
        assert get_digests_in_random_context(passage) & get_digests_in_random_context(
            passage
        )


def test_removes_duplicate_passage_within_sentence_and_keeps_surrounding_words(spark):
    passage = " ".join(support.random_words(random.Random(3), 200))
    texts = [
        f"mine before {passage} mine after",
        f"yours before it {passage} yours after it",
    ]
    first, second = (
        remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert first.text == texts[0]
    assert second.text.startswith("yours before it ") and second.text.endswith(
        " yours after it"
    )
    assert len(second.text.split()) <= 6 + 2 * (
        SpanRule.passage_words - SpanRule.run_words
    )
    with pytest.raises(ValueError, match="fit into a passage"):
        SpanRule(passage_words=30)


def test_ngram_matching_sentence_span_is_not_emitted_twice():
    text = "  " + " ".join(f"w{i:03}" + "." * (i == 39) for i in range(120))
    digests = [digest for digest, _, _ in SpanRule().spans_of(text)]
    assert len(digests) == len(set(digests)) > 2


def test_single_repeated_word_yields_bounded_span_count():
    spans = list(SpanRule().spans_of("again " * 4000))
    assert len(spans) <= 4000 / SpanRule.run_words
    assert sum(end - start for _, start, end in spans) >= len("again ") * (
        4000 - SpanRule.passage_words
    )


def test_handles_edge_case_rows(spark):
    passage = A + B + C
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, passage, passage),
        (3, passage, passage),
        (3, X, X),
        (None, passage, ""),
    ]
    rows.append((4, D * 30_000 + Y, D + Y))
    docs = with_conflicting_columns(
        table(spark, "documents", [row[:2] for row in rows])
    )
    result = remove_repeated_spans(docs)
    assert result.columns == [*docs.columns, "n_removed_chars"]
    assert_rows(
        result.select("doc_id", "text", "kept"),
        [(doc_id, deduped, "kept") for doc_id, _, deduped in rows],
    )
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_matches_sequential_reference_on_sample_data(spark, sample_dir):
    expected = list(reference_deduplicate(support.read_texts(sample_dir)))
    assert (
        0.05 < sum(n_removed > 0 for _, _, n_removed in expected) / len(expected) < 0.5
    )
    assert_rows(documents_without_repeats(spark, sample_dir), expected)
