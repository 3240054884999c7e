"""Churn prediction for fashion buyers."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.regression import fit_probability_expression
from tillroll.plans.fashion import CUSTOMER_DAY_KEYS, read_customer_transactions
from tillroll.plans.preparation.customers import customer_features
from tillroll.registry import job
from tillroll.sources.tables import read_table
from tillroll.workspace import map_concurrently, materialize

# Model features, derived from purchase history up to the as-of date and from customer attributes, which may be missing.
FEATURES = (
    "ln(1 + recency)",
    "sqrt(recency)",
    "ln(1 + tenure)",
    "ln(n_days)",
    "ln(units / n_days)",
    "ln(1 + recency * n_days / (1 + tenure))",
    "ln(1 + days_in_4_weeks)",
    "ln(1 + days_in_12_weeks)",
    "ln(1 + days_in_26_weeks)",
    "ln(1 + days_in_52_weeks)",
    "coalesce(ln(age), 0)",
    "double(age IS NULL)",
    "double(fn <=> 1)",
    "double(active <=> 1)",
    "double(club_status_index <=> 0)",
    "coalesce(news_freq_index, 0)",
)


@job
def predict_churn(
    spark: SparkSession, input_dir: str, horizon_days: int = 84
) -> DataFrame:
    """Predict each buyer's probability of no purchase within the horizon (default 12 weeks), now and in a backtest.

    Each model is trained on the snapshot from one horizon before its as-of date, which prevents leakage of later data.
    The backtest date is one horizon before the latest sale, and ``churned`` is only populated for backtest rows.
    """
    visits = materialize(
        read_customer_transactions(spark, input_dir).groupBy(*CUSTOMER_DAY_KEYS).count()
    )
    customers = materialize(
        customer_features(read_table(spark, input_dir, "fashion_customers"))
    )
    latest_date = visits.agg(F.max("t_dat_date")).first()[0] or date.today()

    def build_snapshot(horizons_back: int) -> DataFrame:
        as_of = latest_date - timedelta(horizons_back * horizon_days)
        enriched = _build_labelled_histories(visits, as_of, horizon_days).join(
            customers, "customer_id", "left"
        )
        features = F.array(*map(F.expr, FEATURES)).alias("features")
        return materialize(
            enriched.select(
                F.lit(as_of).alias("as_of"), "customer_id", "label", features
            )
        )

    def fit_and_predict(horizons_back: int) -> DataFrame:
        churned = F.when(F.lit(horizons_back > 0), F.col("label") == 1).alias("churned")
        probability = fit_probability_expression(snapshots[horizons_back + 1]).alias(
            "probability"
        )
        return snapshots[horizons_back].select(
            "as_of", "customer_id", churned, probability
        )

    snapshots = map_concurrently(spark, build_snapshot, range(3))
    return reduce(DataFrame.union, map_concurrently(spark, fit_and_predict, range(2)))


def _build_labelled_histories(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Aggregate history for customers with a purchase by ``as_of``. ``label`` is 1 if none follows in the horizon."""
    days_ago = F.datediff(F.lit(as_of), "t_dat_date")
    is_past = days_ago >= 0
    histories = visits.groupBy("customer_id").agg(
        F.min(F.when(is_past, days_ago)).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.count_if(is_past).alias("n_days"),
        F.sum(F.when(is_past, F.col("count"))).alias("units"),
        *(
            F.count_if(days_ago.between(0, 7 * n - 1)).alias(f"days_in_{n}_weeks")
            for n in (4, 12, 26, 52)
        ),
        (F.count_if(days_ago.between(-horizon_days, -1)) == 0)
        .cast("int")
        .alias("label"),
    )
    return histories.filter("n_days > 0")
