"""Forecast weekly unit sales for each fashion article."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.fashion import read_dated_transactions
from tillroll.registry import job
from tillroll.workspace import materialize

# Length of both the lookback window for sales rates and the training window for adjustment factors.
HISTORY_WEEKS = 26
# Weekly exponential decay factors for the current and long-run sales rates.
CURRENT_DECAY, LONG_RUN_DECAY = 0.5, 0.85
# Additive smoothing, so that an article with no recent sales still gets a nonzero forecast.
SMOOTHING_UNITS = 0.01
# Pseudo-count added to each lifecycle stage's actual and expected units, to shrink sparse stages' factors towards 1.
PRIOR_UNITS = 3
# Buckets for sales level, momentum and age that define an article's lifecycle stage (at most 560 combinations).
STAGE_BUCKET_EXPRS = {
    "level": "least(greatest(floor(log2(rate) / 2), -4), 2)",
    "momentum": "least(greatest(floor(log2(rate / long_run_rate) * 2), -6), 3)",
    "maturity": "least(age div 4, 7)",
}


@job
def forecast_article_demand(
    spark: SparkSession, input_dir: str, n_weeks: int = 4
) -> DataFrame:
    """Forecast each sold article's weekly units for the next ``n_weeks``, as of the latest sale and in a backtest.

    Weeks are aligned to end on the latest sale date. A forecast is the article's smoothed weekly rate multiplied by an
    adjustment factor: the ratio of actual to expected units for articles in the same lifecycle stage. Factors use only
    weeks that had ended by the forecast origin. ``actual`` is populated only for the backtest.
    """
    sales = read_dated_transactions(spark, input_dir).filter("article_id IS NOT NULL")
    latest_date = F.lit(sales.agg(F.max("t_dat_date")).first()[0]).cast("date")
    weeks_ago = (
        F.floor(F.datediff(latest_date, "t_dat_date") / 7).cast("int").alias("week")
    )
    features = _build_forecast_features(
        sales.groupBy("article_id", weeks_ago).count(), n_weeks
    )

    forecast_origins = [0, n_weeks]
    examples = features.withColumn("made_at", F.explode(F.lit(forecast_origins)))
    training_examples = examples.filter(
        f"origin - made_at BETWEEN weeks_ahead AND {HISTORY_WEEKS}"
    )
    adjustment_factor = (
        (F.sum("units") + PRIOR_UNITS) / (F.sum("rate") + PRIOR_UNITS)
    ).alias("share")
    stage_factors = training_examples.groupBy(
        F.col("made_at").alias("origin"), "weeks_ahead", *STAGE_BUCKET_EXPRS
    ).agg(adjustment_factor)
    forecasts = features.filter(F.col("origin").isin(forecast_origins)).join(
        F.broadcast(stage_factors), stage_factors.columns[:-1], "left"
    )
    return forecasts.select(
        F.date_sub(latest_date, 7 * F.col("origin")).alias("as_of"),
        "article_id",
        "weeks_ahead",
        "last_week",
        F.col("units").alias("actual"),
        (F.col("rate") * F.coalesce("share", F.lit(1.0))).alias("forecast"),
    )


def _build_forecast_features(weekly_sales: DataFrame, n_weeks: int) -> DataFrame:
    """Build features per article and recent ``origin`` week, with the target ``units`` for each ``weeks_ahead`` horizon.

    Weeks are indexed backwards, with 0 as the latest week.
    """
    max_origin = n_weeks + HISTORY_WEEKS
    n_retained_weeks = max_origin + HISTORY_WEEKS
    units_by_week = F.map_from_entries(
        F.collect_list(
            F.when(F.col("week") < n_retained_weeks, F.struct("week", "count"))
        )
    )
    articles = weekly_sales.groupBy("article_id").agg(
        units_by_week.alias("sold"), F.max("week").alias("first_week")
    )
    series = F.transform(
        F.sequence(F.lit(0), F.lit(n_retained_weeks)),
        lambda week: F.coalesce(F.col("sold")[week], F.lit(0)),
    )
    articles = materialize(
        articles.select("article_id", "first_week", series.alias("series"))
    )

    def get_lagged_units(lag_weeks: Column | int) -> Column:
        return F.get("series", F.col("origin") + lag_weeks)

    def compute_smoothed_rate(decay: float) -> Column:
        weighted_sum = sum(
            (get_lagged_units(lag) * decay**lag for lag in range(HISTORY_WEEKS)),
            F.lit(SMOOTHING_UNITS),
        )
        return (
            weighted_sum
            * (1 - decay)
            / (1 - F.pow(decay, F.least(F.col("age") + 1, F.lit(HISTORY_WEEKS))))
        )

    return (
        articles.withColumn(
            "origin",
            F.explode(F.sequence(F.lit(0), F.least("first_week", F.lit(max_origin)))),
        )
        .withColumn("age", F.col("first_week") - F.col("origin"))
        .withColumns(
            {
                "last_week": get_lagged_units(0),
                "rate": compute_smoothed_rate(CURRENT_DECAY),
                "long_run_rate": compute_smoothed_rate(LONG_RUN_DECAY),
            }
        )
        .withColumns(
            {
                name: F.expr(bucket_expr)
                for name, bucket_expr in STAGE_BUCKET_EXPRS.items()
            }
        )
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))))
        .withColumn("units", get_lagged_units(-F.col("weeks_ahead")))
    )
