"""Resample corpus sources to target shares of the word count using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.llm.expressions import count_words, nulls_last_key
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import number_rows, running_total

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]
RANDOM_BITS = 52


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("order", nulls_last_key("source")), "order", "number"
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("number") % len(weights)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixSettings:
    """Settings for allocating ``share`` of the total word count across sources according to ``weighting``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to other sources.
    Every document is first replicated once per full copy of its source that fits in the target. The remaining word
    budget is sampled without replacement, with inclusion probability proportional to ``preference``, a positive
    function of document size whose default favours full texts over fragments. Documents are ranked by random odds
    divided by inclusion odds and selected while they bring the source closer to its target, so the error is at most
    half a document.

    The random value depends only on ``seed``, id and text. Rows with the same id, text and source are sampled together,
    and null ids and sources are treated as ordinary values. Texts without words have size 0 and get only the
    guaranteed copies.
    """

    weighting: Weighting
    share: float = 1.0
    max_copies: int = 3
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and ``n_copies``, with ``source_size`` and ``target`` in words."""
        doc_sizes = materialize_with_shuffle_cleanup(self._sized(docs, "doc_id"))
        planned = self._with_copies(doc_sizes, self._source_plans(doc_sizes))
        return planned.select("doc_id", "size", "source_size", "target", "n_copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated ``n_copies`` times as computed by ``plan``."""
        plans = self._source_plans(materialize_with_shuffle_cleanup(self._sized(docs)))
        planned = self._with_copies(
            self._sized(docs, F.struct("*").alias("row")), plans
        )
        return planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
        ).select("row.*")

    def _sized(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Compute each row's ``origin`` (source join key), ``size`` (word count) and ``draw`` (uniform in (0, 1))."""
        digest = F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("bigint"), "text")
        return docs.select(
            *passthrough_cols,
            nulls_last_key("source").alias("origin"),
            count_words("text").alias("size"),
            (
                (F.shiftrightunsigned(digest, 64 - RANDOM_BITS) + 0.5)
                / 2.0**RANDOM_BITS
            ).alias("draw"),
        )

    def _rank(self) -> Column:
        """Return random odds divided by inclusion odds. Documents whose inclusion probability reaches 1 rank first."""
        inclusion_prob = F.col("chance_scale") * self.preference(F.col("size"))
        return F.when(
            F.col("size") > 0,
            F.col("draw")
            / (1 - F.col("draw"))
            * F.try_divide(1 - inclusion_prob, inclusion_prob),
        )

    def _with_copies(self, doc_sizes: DataFrame, plans: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(self._rank() <= F.col("last_rank"), F.lit(False))
        return lookup_join(doc_sizes, plans, "origin").withColumn(
            "n_copies", F.col("n_certain") + is_sampled.cast("bigint")
        )

    def _source_plans(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target, guaranteed copies and ``last_rank`` cutoff (null if nothing is sampled)."""
        weighted_size = F.sum(F.col("size") * self.preference(F.col("size"))).alias(
            "preferred_size"
        )
        totals = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size"), weighted_size
        )
        sources = (
            self._with_targets(materialize_with_shuffle_cleanup(self.weighting(totals)))
            .withColumn("origin", nulls_last_key("source"))
            .withColumn(
                "n_certain",
                F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
            )
            .withColumn(
                "words_to_draw",
                F.col("target") - F.col("n_certain") * F.col("source_size"),
            )
            .withColumn("chance_scale", F.try_divide("words_to_draw", "preferred_size"))
        )
        ranked = lookup_join(
            doc_sizes, sources.filter("words_to_draw > 0"), "origin"
        ).withColumn("rank", self._rank())
        ranked = ranked.dropna(subset="rank").groupBy("origin", "words_to_draw", "rank")
        cumulative = running_total(
            ranked.agg(F.sum("size").alias("size")),
            "size",
            "rank",
            "words_so_far",
            per=["origin"],
        )
        sampled = cumulative.filter("words_so_far - size / 2 <= words_to_draw")
        planned = sources.join(
            sampled.groupBy("origin").agg(F.max("rank").alias("last_rank")),
            "origin",
            "left",
        )
        return materialize_with_shuffle_cleanup(
            planned.select(
                "origin",
                "source_size",
                "target",
                "n_certain",
                "chance_scale",
                "last_rank",
            )
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` by water-filling: increase the words per unit of weight until no more sources hit their cap."""
        max_words = F.col("source_size") * float(self.max_copies)
        words_per_weight = 0.0
        while True:
            is_capped = F.col("weight") * words_per_weight >= max_words
            remaining_words = F.sum("source_size") * float(self.share) - F.sum(
                F.when(is_capped, max_words).otherwise(0.0)
            )
            next_words_per_weight = sources.agg(
                F.try_divide(
                    remaining_words, F.sum(F.when(~is_capped, F.col("weight")))
                )
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return sources.withColumn(
                    "target", F.least(F.col("weight") * words_per_weight, max_words)
                )
            words_per_weight = next_words_per_weight
