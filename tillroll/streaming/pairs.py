"""Streaming product co-occurrence counts over grocery order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.limits import MAX_BASKET_ROWS
from tillroll.operators.baskets import PAIR_COLUMNS, add_long_basket_counts, items_after
from tillroll.operators.joins import lookup_join
from tillroll.registry import job
from tillroll.sources import storage
from tillroll.sources.schemas import BIGINT, columns
from tillroll.sources.versioned import AppendTable, UpsertTable
from tillroll.streaming.orders import LINES_SCHEMA, read_order_line_stream
from tillroll.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches
from tillroll.workspace import materialize, repartition_by_keys

PRODUCT_PAIR_KEYS = ["product_a", "product_b"]
PAIR_COUNTS_SCHEMA = columns(product_a=BIGINT, product_b=BIGINT, n_orders=BIGINT)


@job
def stream_pair_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_orders: int = 5,
) -> DataFrame:
    """Maintain ``pair_counts``, the order count of each product pair that occurs in at least ``min_orders`` orders.

    An order counts once per pair, even if its lines are duplicated or split across batches.
    """
    counts = LivePairCounts(spark, output_dir, min_orders)
    run_batches(
        read_order_line_stream(spark, input_dir, pace).dropna(),
        counts.add,
        "pair_counts",
        output_dir,
        pace,
    )
    return counts.published.read()


class LivePairCounts:
    """Complete counts of frequent pairs in ``published``, and the internal state used to update them incrementally.

    The state counts every pair in short orders, since an infrequent pair may become frequent later. A product is
    paired once, when it first appears in an order. Once an order exceeds ``MAX_BASKET_ROWS``, its pairs are retracted
    from the state and it is counted by lookup instead, so the pairs of a very large order are never enumerated.
    """

    def __init__(self, spark: SparkSession, output_dir: str, min_orders: int) -> None:
        state_dir = f"{output_dir}/pair_state"
        self.min_orders = min_orders
        self.seen = AppendTable(spark, f"{state_dir}/seen_lines", LINES_SCHEMA)
        self.long_orders = AppendTable(
            spark, f"{state_dir}/long_orders", columns(order_id=BIGINT)
        )
        self.short_counts = UpsertTable(
            spark, f"{state_dir}/short_counts", PAIR_COUNTS_SCHEMA, PRODUCT_PAIR_KEYS
        )
        self.published = UpsertTable(
            spark, f"{output_dir}/pair_counts", PAIR_COUNTS_SCHEMA, PRODUCT_PAIR_KEYS
        )
        if self.published.next_version() == 0:
            storage.write_json(
                spark, {"min_orders": min_orders}, f"{state_dir}/threshold.json"
            )
        elif (
            stored_min_orders := storage.read_json(
                spark, f"{state_dir}/threshold.json"
            )["min_orders"]
        ) != min_orders:
            raise ValueError(
                f"{output_dir} holds the pairs of at least {stored_min_orders} orders; use a new folder."
            )

    def add(self, lines: DataFrame, version: int) -> None:
        """Update the counts with a batch of lines. The published table is written last and commits the version."""
        seen_lines = materialize(
            self.seen.read(before=version, only=lines.select("order_id").distinct())
        )
        new_lines = self.seen.append(
            lines.distinct().join(seen_lines, LINES_SCHEMA.names, "left_anti"), version
        )
        affected_lines = new_lines.withColumn("enters", F.lit(True)).union(
            seen_lines.withColumn("enters", F.lit(False))
        )
        candidate_lines = lookup_join(
            affected_lines,
            self.long_orders.read(before=version),
            "order_id",
            "left_anti",
        )
        order_sizes = candidate_lines.groupBy("order_id").count()
        new_long_orders = self.long_orders.append(
            order_sizes.filter(F.col("count") > MAX_BASKET_ROWS.of(lines)), version
        )

        deltas = materialize(
            _compute_pair_deltas(candidate_lines, new_long_orders).toDF(
                *PRODUCT_PAIR_KEYS, "change"
            )
        )
        deltas_with_counts = deltas.join(
            self.short_counts.read(
                before=version, only=deltas.select(PRODUCT_PAIR_KEYS)
            ),
            PRODUCT_PAIR_KEYS,
            "left",
        )
        n_orders = F.zeroifnull("n_orders") + F.col("change")
        totals = self.short_counts.upsert(
            deltas_with_counts.withColumn("n_orders", n_orders), version
        )
        if not self.long_orders.read(before=version + 1).isEmpty():
            totals = self._changed_totals(
                materialize(affected_lines.select("product_id").distinct()), version
            )
        self.published.upsert(
            totals.filter(F.col("n_orders") >= self.min_orders), version
        )

    def _changed_totals(self, products: DataFrame, version: int) -> DataFrame:
        """Return the pair counts that changed in ``version``, including contributions from long orders.

        Both products of every changed pair are in ``products``.
        """

        def read_affected_pairs(table: UpsertTable, before: int) -> DataFrame:
            return table.read(
                before, only=[products.toDF(key) for key in PRODUCT_PAIR_KEYS]
            )

        long_order_items = self.seen.read(
            version + 1, only=[self.long_orders.read(version + 1), products]
        ).toDF("order_id", "item")
        short_counts = materialize(
            read_affected_pairs(self.short_counts, version + 1).toDF(*PAIR_COLUMNS, "n")
        )
        totals = add_long_basket_counts(
            short_counts, materialize(long_order_items), self.min_orders
        ).toDF(*PAIR_COUNTS_SCHEMA.names)
        return totals.join(
            read_affected_pairs(self.published, version),
            PAIR_COUNTS_SCHEMA.names,
            "left_anti",
        )


def _compute_pair_deltas(lines: DataFrame, new_long_orders: DataFrame) -> DataFrame:
    """Compute the change in order count for each product pair.

    Adds 1 for each short order in which the pair is new, and subtracts 1 for each order in ``new_long_orders`` that
    already contained it.
    """
    signed_lines = lookup_join(
        lines, new_long_orders.withColumn("sign", F.lit(-1)), "order_id", "left"
    ).fillna({"sign": 1})
    is_changed = F.col("enters") | (F.col("sign") < 0)
    orders = (
        repartition_by_keys(signed_lines.filter("sign > 0 OR NOT enters"), "order_id")
        .groupBy("order_id", "sign")
        .agg(
            F.collect_list(F.when(is_changed, F.col("product_id"))).alias("moving"),
            F.collect_list(F.when(~is_changed, F.col("product_id"))).alias("staying"),
        )
    )
    changed_items = orders.select("*", F.posexplode("moving").alias("place", "product"))
    pairs = changed_items.withColumn(
        "partner", F.explode(F.concat(items_after("moving", "place"), "staying"))
    )
    return pairs.groupBy(
        F.least("product", "partner"), F.greatest("product", "partner")
    ).sum("sign")
