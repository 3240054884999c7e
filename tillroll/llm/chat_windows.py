"""Split conversations into training examples that fit a token budget, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import chat_template
from tillroll.llm.chat_template import ASSISTANT, SYSTEM
from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.llm.expressions import let, nulls_last_key, null_to_empty
from tillroll.operators.joins import lookup_join

DELIMITER_TOKENS_PER_TURN = 2


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per run of word characters plus one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|\S"))


def format_windows(
    turns_df: DataFrame,
    budget: int = 512,
    history: int = 2,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = 256,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted windows of complete turns.

    Each window is filled greedily with new turns up to ``budget``. They are preceded by the conversation's leading
    system turn, if any, and as many of the previous ``history`` turns as fit. An oversized turn is never truncated:
    it gets its own window, whose ``n_tokens`` then exceeds the budget. A new window always starts every
    ``section_turns`` turns, so that a very long conversation is distributed across many tasks.

    The result has ``conv_id``, ``first_turn`` (the zero-based position of the first new turn), ``n_repeated`` turns,
    ``n_tokens``, the ``formatted`` text, and ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of
    the new assistant texts. Each assistant text is therefore a training target exactly once.

    Null roles and texts are treated as empty, and null IDs form one conversation. Rows are ordered by turn (nulls
    last), role and text. Duplicate rows are kept as separate turns.
    """
    sections_df = format_sections(
        turns_df, budget, history, count_tokens, section_turns
    )
    return sections_df.select("conv_id", F.inline_outer("windows"))


def format_sections(
    turns_df: DataFrame,
    budget: int = 512,
    history: int = 2,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = 256,
) -> DataFrame:
    """Return one row per conversation ``section`` with its ordered ``windows``, as described in ``format_windows``.

    ``is_whole`` marks single-section conversations, whose texts are shuffled only once.
    """
    if not 0 <= history < section_turns:
        raise ValueError(
            "The history must be shorter than a section, and not negative."
        )
    sections_df = _aggregate_sections(
        _assign_sections(turns_df, history, section_turns), count_tokens
    )
    prefix_sums = F.aggregate(
        "turns.n_tokens",
        F.array(F.lit(0).cast("bigint")),
        lambda sums, n_tokens: F.array_append(sums, F.element_at(sums, -1) + n_tokens),
    )
    spans = let(prefix_sums, lambda sums: _compute_window_spans(sums, budget, history))
    return sections_df.select(
        "conversation.conv_id",
        "section",
        "is_whole",
        F.transform(spans, _format_window).alias("windows"),
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows, adding ``new_turns`` and ``targets`` (the texts covered by the loss spans)."""
    window = F.struct("formatted", "n_repeated", "loss_spans")
    return windows_df.withColumns(
        {"new_turns": extract_new_turns(window), "targets": extract_targets(window)}
    )


def extract_new_turns(window: Column) -> Column:
    """Parse each turn's ``role`` and ``text`` from a formatted window, skipping the repeated context turns."""
    return F.filter(
        chat_template.parse_turns(window["formatted"]),
        lambda _, index: index >= window["n_repeated"],
    )


def extract_targets(window: Column) -> Column:
    """Return the unescaped texts covered by a window's loss spans."""

    def extract_target(span: Column) -> Column:
        return chat_template.unescape(
            F.substring(
                window["formatted"], span["start"] + 1, span["end"] - span["start"]
            )
        )

    return F.transform(window["loss_spans"], extract_target)


def _assign_sections(
    turns_df: DataFrame, history: int, section_turns: int
) -> DataFrame:
    """Replicate each turn to every ``section`` that needs it. ``place`` is set only for multi-section conversations."""
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        nulls_last_key(
            "turn",
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        ).alias("said"),
    )
    long_convs_df = materialize_with_shuffle_cleanup(
        keyed_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > section_turns)
        .drop("count")
    )
    single_section_df = lookup_join(
        keyed_df, long_convs_df, "conversation", "left_anti"
    ).selectExpr(
        "conversation",
        "said",
        "bigint(NULL) AS place",
        "true AS is_whole",
        "0L AS home",
        "0L AS section",
    )
    position = F.col("place")
    last_position = F.col("n_turns") - 1
    is_system_prompt = (position == 0) & (F.col("said.role") == SYSTEM)
    last_use = F.when(is_system_prompt, last_position).otherwise(
        F.least(position + history, last_position)
    )
    first_section = F.floor(position / section_turns)
    last_section = F.floor(last_use / section_turns)
    multi_section_df = _number_turns(
        lookup_join(keyed_df, long_convs_df, "conversation", "left_semi"), section_turns
    ).select(
        "conversation",
        "said",
        position,
        F.lit(False),
        first_section,
        F.explode(F.sequence(first_section, last_section)),
    )
    return single_section_df.union(multi_section_df)


def _number_turns(df: DataFrame, block_size: int) -> DataFrame:
    """Add each turn's position (``place``) and its conversation's ``n_turns``. Blocks are numbered separately."""
    df = df.withColumn(
        "block",
        nulls_last_key(F.floor(F.col("said.turn") / block_size).alias("number")),
    )
    keys = ["conversation", "block"]
    conv_window = Window.partitionBy("conversation")
    block_offset = (
        F.sum("count").over(conv_window.orderBy("block")) - F.col("count")
    ).alias("n_before")
    blocks_df = (
        df.groupBy(keys)
        .count()
        .select(*keys, block_offset, F.sum("count").over(conv_window).alias("n_turns"))
    )
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy("said"))
    return (
        df.withColumn("within", row_number)
        .join(blocks_df, keys)
        .withColumn("place", F.expr("n_before + within - 1"))
    )


def _aggregate_sections(
    df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Collect each section's ordered ``turns`` into one row. The first ``n_borrowed`` come from earlier sections."""

    def annotate_turn(turn: Column, index: Column) -> Column:
        role = turn["said"]["role"]
        text = turn["said"]["text"]
        return F.struct(
            F.coalesce(turn["place"], index).alias("place"),
            (count_tokens(text) + DELIMITER_TOKENS_PER_TURN)
            .cast("bigint")
            .alias("n_tokens"),
            (role == ASSISTANT).alias("is_target"),
            chat_template.opening(role).alias("opening"),
            chat_template.escape(text).alias("text"),
            chat_template.closing(role).alias("closing"),
        )

    sections_df = df.groupBy("conversation", "section", "is_whole").agg(
        F.sort_array(F.collect_list(F.struct("place", "said"))).alias("turns"),
        F.count_if(F.col("home") < F.col("section")).cast("int").alias("n_borrowed"),
    )
    first_turn = F.col("turns")[0]
    has_system_prompt = (F.coalesce(first_turn["place"], F.lit(0)) == 0) & (
        first_turn["said"]["role"] == SYSTEM
    )
    return sections_df.withColumns(
        {
            "turns": F.transform("turns", annotate_turn),
            "n_retained": has_system_prompt.cast("int"),
        }
    )


def _compute_window_spans(prefix_sums: Column, budget: int, history: int) -> Column:
    """Compute a section's windows as turn indices: history from ``context``, new turns in ``[first, stop)``."""
    n_retained = F.col("n_retained")

    def fits_budget(context_start: Column, stop: Column) -> Column:
        return (
            prefix_sums[n_retained] + prefix_sums[stop] - prefix_sums[context_start]
            <= budget
        )

    def start_span(first: Column) -> Column:
        candidates = F.sequence(first - history, first)
        context_start = F.array_min(
            F.filter(
                candidates,
                lambda start: F.when(
                    start >= n_retained, fits_budget(start, first + 1)
                ),
            )
        )
        context_start = F.coalesce(context_start, F.greatest(first, n_retained))
        return F.struct(
            context_start.alias("context"),
            first.alias("first"),
            (first + 1).alias("stop"),
        )

    def add_turn(spans: Column, index: Column) -> Column:
        last_span = F.get(spans, F.size(spans) - 1)
        has_only_system_prompt = last_span["context"] == index
        extended_spans = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), last_span.withField("stop", index + 1)
        )
        should_extend = has_only_system_prompt | fits_budget(
            last_span["context"], index + 1
        )
        return F.when(should_extend, extended_spans).otherwise(
            F.array_append(spans, start_span(index))
        )

    initial_spans = F.array().cast("array<struct<context: int, first: int, stop: int>>")
    return F.aggregate(
        F.sequence("n_borrowed", F.size("turns") - 1), initial_spans, add_turn
    )


def _format_window(span: Column) -> Column:
    """Render a span's turns as a formatted window with its token count and loss spans."""
    first_turn = F.col("turns")[span["first"]]["place"]

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["n_chars"] + F.length(turn["opening"])
        end = start + F.length(turn["text"])
        extended_spans = F.array_append(
            acc["loss_spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_loss_target = turn["is_target"] & (turn["place"] >= first_turn)
        return F.struct(
            (end + F.length(turn["closing"])).alias("n_chars"),
            (acc["n_tokens"] + turn["n_tokens"]).alias("n_tokens"),
            F.when(is_loss_target, extended_spans)
            .otherwise(acc["loss_spans"])
            .alias("loss_spans"),
        )

    def render_turns(turns: Column) -> Column:
        texts = F.transform(
            turns, lambda turn: F.concat(turn["opening"], turn["text"], turn["closing"])
        )
        initial_acc = F.struct(F.lit(0), F.lit(0), F.array())
        return F.aggregate(
            turns,
            initial_acc.cast(
                "struct<n_chars int, n_tokens bigint, loss_spans array<struct<start int, end int>>>"
            ),
            add_turn,
            lambda totals: F.struct(
                first_turn.alias("first_turn"),
                F.size(F.filter(turns, lambda turn: turn["place"] < first_turn)).alias(
                    "n_repeated"
                ),
                totals["n_tokens"].alias("n_tokens"),
                F.array_join(texts, "").alias("formatted"),
                totals["loss_spans"].alias("loss_spans"),
            ),
        )

    span_turns = F.slice("turns", span["context"] + 1, span["stop"] - span["context"])
    return let(
        F.concat(F.slice("turns", 1, F.col("n_retained")), span_turns), render_turns
    )
