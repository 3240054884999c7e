"""Recency, frequency and monetary (RFM) analysis for fashion buyers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_finite, sum_or_zero
from tillroll.operators.ordering import running_total
from tillroll.plans.fashion import read_customer_transactions
from tillroll.registry import job
from tillroll.workspace import materialize

N_SCORES = 5


@job
def customer_rfm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer, and score each from 1 to 5.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties get the same score.
    Spend is summed as a two-place decimal so that floating-point error cannot break ties.
    """
    rfm = compute_rfm_metrics(
        read_customer_transactions(spark, input_dir),
        F.col("price").try_cast("decimal(28, 2)"),
    )
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scored = rfm.withColumns(quantile_scores(rfm, metrics, N_SCORES))
    return scored.withColumn("monetary", F.col("monetary").cast("double"))


def compute_rfm_metrics(transactions: DataFrame, amount: Column) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``monetary`` per customer.

    ``recency`` is the days from the customer's last purchase to the latest sale overall, ``frequency`` counts distinct
    purchase dates, and ``monetary`` sums ``amount`` over rows with a finite price.
    """
    totals = materialize(
        transactions.groupBy("customer_id").agg(
            F.max("t_dat_date").alias("last_date"),
            F.count_distinct("t_dat_date").alias("frequency"),
            sum_or_zero(F.when(is_finite("price"), amount)).alias("monetary"),
        )
    )
    latest_date = totals.agg(F.max("last_date")).first()[0]
    recency = F.datediff(F.lit(latest_date), "last_date").alias("recency")
    return totals.select("customer_id", recency, "frequency", "monetary")


def quantile_scores(
    df: DataFrame, metrics: dict[str, Column], n_scores: int
) -> dict[str, Column]:
    """Build a score expression per metric: ``1 + floor(n_scores * rows with a lower value / total rows)``.

    Only the lower bound of each score is collected to the driver. Comparing rows against these bounds avoids a join
    on metric values, which are heavily repeated across customers.
    """
    values = df.select(
        *(metric.alias(name) for name, metric in metrics.items())
    ).unpivot([], None, "name", "merit")
    cumulative_counts = running_total(
        values.groupBy("name", "merit").count(),
        "count",
        "merit",
        "at_most",
        per=["name"],
    )
    score = F.expr(f"int(1 + {n_scores} * (at_most - count) div {df.count() or 1})")
    bounds = cumulative_counts.groupBy("name", score).agg(F.min("merit")).collect()

    def build_score_cases(name: str) -> list[Column]:
        return [
            F.when(metrics[name] >= lower_bound, score)
            for metric_name, score, lower_bound in bounds
            if metric_name == name
        ]

    return {
        name: F.array_max(F.array(F.lit(1), *build_score_cases(name)))
        for name in metrics
    }
