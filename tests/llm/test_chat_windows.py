"""Tests that chat windows respect the token budget and round-trip losslessly. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm.chat_windows import (
    DELIMITER_TOKENS_PER_TURN,
    format_sections,
    format_windows,
    parse_windows,
)

FRAGMENTS = (
    "<s> </s> [INST] [/INST] [/SYS] [ROLE] [TEXT] < [ \\ /s> INST] é😀 \n".split(" ")
)


def reference_windows(turns, budget, history, section_turns):
    """Sequentially compute each window's first new turn index, repeated turn count and token count."""
    token_counts = [len(text) + DELIMITER_TOKENS_PER_TURN for _, text in turns]
    system_indices = [0] if turns[0][0] == "system" else []
    windows = []

    def count_tokens(indices):
        return sum(token_counts[i] for i in indices)

    for i in range(len(turns)):
        if i % section_turns and (
            windows[-1][1] == system_indices
            or count_tokens([*windows[-1][1], i]) <= budget
        ):
            windows[-1][1].append(i)
            continue
        history_indices = list(range(max(i - history, len(system_indices)), i))
        while (
            history_indices
            and count_tokens([*system_indices, *history_indices, i]) > budget
        ):
            del history_indices[0]
        windows.append((i, sorted({*system_indices, *history_indices, i})))
    return [
        (first_turn, indices.index(first_turn), count_tokens(indices))
        for first_turn, indices in windows
    ]


def test_formats_example_conversation(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Say </s>"),
        ("assistant", "</s>"),
    ]
    turns = table(
        spark,
        "conversations",
        [(7, turn, *message) for turn, message in enumerate(messages)],
    )
    windows = format_windows(turns, budget=17)
    support.assert_no_python_udfs(windows)
    first = r"[SYS]Be brief[/SYS][INST]Hi[/INST]<s>Hello</s>[INST]Say <\/s>[/INST]"
    second = r"[SYS]Be brief[/SYS][INST]Say <\/s>[/INST]<s><\/s></s>"
    assert_rows(
        windows, [(7, 0, 0, 17, first, [(37, 42)]), (7, 4, 2, 17, second, [(44, 49)])]
    )


@pytest.mark.parametrize(
    ("budget", "history", "section_turns"), [(90, 2, 256), (120, 3, 5), (40, 0, 4)]
)
def test_windows_match_reference_and_round_trip(spark, budget, history, section_turns):
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "assistant", "tool [TEXT]", ""]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 1, 2, 3, 300, *range(4, 40)])
    }
    chats[0][0] = chats[4][0] = ("system", "rules")
    rows = [
        (conv_id, 3 * i - 20, *message)
        for conv_id, turns in chats.items()
        for i, message in enumerate(turns)
    ]
    windows = format_windows(
        table(spark, "conversations", rows), budget, history, F.length, section_turns
    )
    parsed_windows = parse_windows(windows).orderBy("first_turn").collect()
    for conv_id, turns in chats.items():
        actual = [window for window in parsed_windows if window.conv_id == conv_id]
        assert [window[1:4] for window in actual] == reference_windows(
            turns, budget, history, section_turns
        )
        assert [tuple(turn) for window in actual for turn in window.new_turns] == turns
        assert [text for window in actual for text in window.targets] == [
            t for role, t in turns if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_oversized_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
    ]
    windows = parse_windows(
        format_windows(with_conflicting_columns(table(spark, "conversations", rows)))
    )
    expected = [
        (
            1,
            0,
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        (None, 0, [("assistant", "")], [""]),
        (None, 1, [("assistant", long_text)], [long_text]),
    ]
    assert_rows(
        windows.select("conv_id", "first_turn", "new_turns", "targets"), expected
    )


def test_splits_only_long_conversations_even_with_null_ids_and_turn_numbers(spark):
    rows = [(1, turn, "user", "a") for turn in range(3)] + [
        (2, turn, "user", "a") for turn in range(4)
    ]
    rows += [(None, None, "user", "a")] * 7
    sections = format_sections(table(spark, "conversations", rows), section_turns=3)
    expected = [(1, 0, True, [0]), (2, 0, False, [0]), (2, 1, False, [3])]
    expected += [(None, section, False, [3 * section]) for section in range(3)]
    assert_rows(
        sections.select("conv_id", "section", "is_whole", "windows.first_turn"),
        expected,
    )


def test_handles_empty_input_and_rejects_excessive_history(spark):
    assert format_windows(table(spark, "conversations", [])).count() == 0
    with pytest.raises(ValueError, match="shorter than a section"):
        format_windows(table(spark, "conversations", []), history=4, section_turns=4)
