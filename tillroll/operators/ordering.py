"""Ranking, running totals and sequential row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.workspace import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based ``rank`` column.

    Spark limits each group to ``k`` rows per input partition before the shuffle, so skewed groups are safe.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Unlike ``dropDuplicates``, this does not depend on input order."""
    return top_k(df, 1, order_by, per=keys).drop("rank")


def get_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first ``incoming`` row per key, unless an ``existing`` row sorts before it or ties with it.

    ``existing`` only needs the key and ordering columns.
    """
    combined = incoming.withColumn("_offered", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return (
        dedupe_by_key(combined, keys, [*order_by, F.asc_nulls_first("_offered")])
        .filter("_offered")
        .drop("_offered")
    )


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: str,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including ties, overall or ``per`` non-null group.

    Rows are range-partitioned, summed within each range and offset by the totals of the preceding ranges. A group has
    at most one range per partition. Tied rows land in the same partition, so pre-aggregate heavily repeated values.
    """
    # Range boundaries are sampled, so materialize to give both sides of the join the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*per, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*per, "_range").orderBy(order_by)
    )
    with_offsets = partitioned.withColumn("_within", local_sum).join(
        _compute_range_offsets(partitioned, F.sum(value_col), per), [*per, "_range"]
    )
    return with_offsets.select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(output_col)
    )


def number_rows(df: DataFrame, key: str, output_col: str, start: int = 0) -> DataFrame:
    """Add consecutive 32-bit row numbers beginning at ``start``, ordered by a unique ``key``."""
    # Number rows in the partition that sorts them. Generated ids are consecutive within a partition.
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(key).sortWithinPartitions(key).withColumns(position_cols)
    )
    first_ids = partitioned.groupBy("_range").agg(F.min("_place").alias("_first"))
    with_offsets = partitioned.join(
        F.broadcast(
            _compute_range_offsets(partitioned, F.count("*")).join(first_ids, "_range")
        ),
        "_range",
    )
    row_number = (
        F.col("_offset") + F.col("_place") - F.col("_first") + start
    ).try_cast("int")
    overflow_error = F.raise_error(
        F.lit(f"There are more values of {key} than 32-bit numbers.")
    )
    return with_offsets.select(
        *df.columns, F.coalesce(row_number, overflow_error).alias(output_col)
    )


def _compute_range_offsets(
    partitioned: DataFrame, agg_expr: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_offset`` for each ``_range``: the sum of ``agg_expr`` over prior ranges, overall or ``per`` group."""
    preceding_window = (
        Window.partitionBy(*per)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*per, "_range").agg(agg_expr.alias("_total"))
    return totals.select(
        *per,
        "_range",
        F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias("_offset"),
    )
