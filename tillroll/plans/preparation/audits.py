"""Data quality audits that count invalid keys and values that cleaning would silently drop or pass downstream."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.demographics import plausible_age
from tillroll.functions.numbers import is_not_true, is_finite, sum_or_zero
from tillroll.functions.parsing import parse_date
from tillroll.plans.grocery import read_order_lines
from tillroll.registry import job
from tillroll.sources.tables import read_table


@job
def audit_grocery_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ten checks on grocery orders and order lines, and report checked and failed row counts.

    A row may fail several checks. Orders in the ``test`` set are expected to have no lines.
    """
    lines = read_order_lines(spark, input_dir)
    orders = read_table(spark, input_dir, "grocery_orders")
    products = read_table(spark, input_dir, "grocery_products")
    by_order = _count_rows_by_key(lines, "order_id").join(
        orders.withColumn("listed", F.lit(1)), "order_id", "full"
    )
    by_product = _join_key_counts(lines, products, "product_id")
    by_line = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("n"),
        F.count_if(is_not_true(F.col("reordered").isin(0, 1))).alias("bad_flags"),
    )

    n_lines, n_orders = F.col("n"), F.col("listed")
    has_null_id = F.isnull("order_id") | F.isnull("product_id")
    is_valid_time = F.col("order_dow").between(0, 6) & F.col(
        "order_hour_of_day"
    ).between(0, 23)
    return _union_check_results(
        _aggregate_checks(
            by_line,
            null_id=_build_check(n_lines, has_null_id),
            repeated_line=(n_lines, F.when(~has_null_id, n_lines - 1)),
            bad_flag=(n_lines, F.col("bad_flags")),
        ),
        _aggregate_checks(
            by_product, unknown_product=_build_foreign_key_check("product_id")
        ),
        _aggregate_checks(
            by_order,
            unknown_order=_build_foreign_key_check("order_id"),
            single_line=_build_check(n_lines, F.isnotnull("order_id") & (n_lines == 1)),
            null_user=_build_check(n_orders, F.isnull("user_id")),
            bad_time=_build_check(n_orders, is_not_true(is_valid_time)),
            missing_gap=_build_check(
                n_orders,
                (F.col("order_number") > 1) & F.isnull("days_since_prior_order"),
            ),
            no_lines=_build_check(
                n_orders, n_lines.isNull() & is_not_true(F.col("eval_set") == "test")
            ),
        ),
    )


@job
def audit_fashion_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ten checks on fashion transactions, customers and articles, and report checked and failed row counts."""
    transactions = read_table(spark, input_dir, "fashion_transactions")
    customers = read_table(spark, input_dir, "fashion_customers")
    articles = read_table(spark, input_dir, "fashion_articles")

    one = F.lit(1)
    n_fact_rows = F.col("n")
    n_dim_rows = F.col("listed")
    return _union_check_results(
        _aggregate_checks(
            transactions,
            bad_date=_build_check(one, parse_date("t_dat").isNull()),
            null_id=_build_check(one, F.isnull("customer_id") | F.isnull("article_id")),
            bad_price=_build_check(
                one, is_not_true((F.col("price") > 0) & is_finite("price"))
            ),
        ),
        _aggregate_checks(
            _join_key_counts(transactions, articles, "article_id"),
            long_article_id=_build_check(
                n_fact_rows, F.length(F.col("article_id").cast("string")) > 10
            ),
            unknown_article=_build_foreign_key_check("article_id"),
            repeated_article=(n_dim_rows, n_dim_rows - 1),
            unsold_article=_build_check(n_dim_rows, n_fact_rows.isNull()),
        ),
        _aggregate_checks(
            _join_key_counts(transactions, customers, "customer_id"),
            unknown_customer=_build_foreign_key_check("customer_id"),
            repeated_customer=(
                n_dim_rows,
                F.when(F.isnotnull("customer_id"), n_dim_rows - 1),
            ),
        ),
        _aggregate_checks(
            customers, bad_age=_build_check(one, plausible_age("age").isNull())
        ),
    )


def _count_rows_by_key(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def _join_key_counts(fact_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Full outer join the per-key row counts of ``fact_df`` (``n``) and ``dim_df`` (``listed``).

    Aggregating before the join avoids skew from hot keys.
    """
    return _count_rows_by_key(fact_df, join_key).join(
        _count_rows_by_key(dim_df, join_key, "listed"), join_key, "full"
    )


def _build_check(n_rows: Column, failure_condition: Column) -> tuple[Column, Column]:
    """Return the checked and failed row counts. All ``n_rows`` fail when ``failure_condition`` is true."""
    return n_rows, F.when(failure_condition, n_rows)


def _build_foreign_key_check(key: str) -> tuple[Column, Column]:
    return _build_check(F.col("n"), F.isnotnull(key) & F.isnull("listed"))


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Aggregate several checks in one pass. Each check is a pair of checked and failed counts per row of ``df``."""
    totals = (
        F.struct(
            F.lit(check_name).alias("check_name"),
            sum_or_zero(n_checked).alias("n_checked"),
            sum_or_zero(n_failed).alias("n_failed"),
        )
        for check_name, (n_checked, n_failed) in checks.items()
    )
    return df.agg(F.array(*totals).alias("checks")).select(F.inline("checks"))


def _union_check_results(*results: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, results)
