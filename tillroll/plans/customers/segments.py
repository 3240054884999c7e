"""Behavioural segmentation of fashion buyers and grocery shoppers."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.vectors import Matrix, dot
from tillroll.operators.clustering import (
    Scaling,
    assign_segments,
    fit_centroids,
    silhouette,
)
from tillroll.operators.joins import lookup_join
from tillroll.plans.customers.rfm import compute_rfm_metrics
from tillroll.plans.fashion import read_customer_transactions
from tillroll.plans.grocery import read_order_lines, get_user_order_lines
from tillroll.registry import job
from tillroll.sources.storage import (
    read_json,
    create_small_df,
    write_json,
    write_parquet,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import map_concurrently, materialize, resolve_output_folder

RFM_COLUMNS = ("recency", "frequency", "monetary")
CUSTOMER_MODEL_FILE = "customer_segment_model.json"


@job
def customer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    restarts: int = 1,
) -> DataFrame:
    """Cluster fashion buyers on standardised RFM features and write their segment assignments.

    Also saves the scaling parameters and centroids for ``place_in_saved_segments``.
    """
    folder = resolve_output_folder(spark, output_dir)
    buyers, scaling = _build_scaled_features(spark, input_dir)
    centroids = fit_centroids(buyers, k, restarts=restarts)
    write_json(
        spark,
        {"scaling": asdict(scaling), "centres": centroids},
        f"{folder}/{CUSTOMER_MODEL_FILE}",
    )
    return _write_segments(buyers, centroids, folder)


@job
def place_in_saved_segments(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Refresh the segment table using the saved model, without refitting, so that segment ids stay stable."""
    model = read_json(spark, f"{output_dir}/{CUSTOMER_MODEL_FILE}")
    buyers, _ = _build_scaled_features(spark, input_dir, Scaling(**model["scaling"]))
    return _write_segments(buyers, model["centres"], output_dir)


def _write_segments(buyers: DataFrame, centroids: Matrix, folder: str) -> DataFrame:
    assignments = assign_segments(buyers, centroids).select(
        "customer_id", *RFM_COLUMNS, "segment"
    )
    return write_parquet(assignments, f"{folder}/customer_segments")


@job
def choose_segment_count(
    spark: SparkSession, input_dir: str, fewest: int = 2, most: int = 8
) -> DataFrame:
    """Compare candidate segment counts by unexplained variance and silhouette score."""
    features = _build_scaled_features(spark, input_dir)[0].select("features")

    def evaluate_k(k: int) -> tuple[int, int, Matrix, float, float]:
        centroids = fit_centroids(features, k)
        assignments = assign_segments(features, centroids)
        unexplained_expr = F.try_divide(
            F.sum("squared_distance"), F.sum(dot("features", "features"))
        )
        n_customers, n_segments, unexplained_ratio = assignments.agg(
            F.count("*"), F.count_distinct("segment"), unexplained_expr
        ).first()
        return (
            k,
            n_customers,
            centroids,
            unexplained_ratio or 0.0,
            silhouette(assignments) if n_segments > 1 else 0.0,
        )

    trials = map_concurrently(spark, evaluate_k, range(fewest, most + 1))
    best = max(trials, key=lambda trial: trial[-1])
    return create_small_df(
        spark,
        [(*trial, trial is best) for trial in trials],
        "k int, n_customers bigint, centres array<array<double>>, unexplained double, silhouette double, best boolean",
    )


def _build_scaled_features(
    spark: SparkSession, input_dir: str, scaling: Scaling | None = None
) -> tuple[DataFrame, Scaling]:
    rfm = compute_rfm_metrics(
        read_customer_transactions(spark, input_dir), F.col("price")
    )
    scaling = scaling or Scaling.fit(rfm, RFM_COLUMNS)
    return rfm.withColumn("features", scaling.features()), scaling


@job
def shopper_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Cluster grocery shoppers by their share of order lines per department, and save the centroids."""
    products = (
        read_table(spark, input_dir, "grocery_products")
        .select("product_id", "department_id")
        .dropna()
    )
    departments = products.agg(F.sort_array(F.collect_set("department_id"))).first()[0]
    order_lines = get_user_order_lines(
        read_order_lines(spark, input_dir),
        read_table(spark, input_dir, "grocery_orders"),
    )
    counts = (
        lookup_join(order_lines, products, "product_id")
        .groupBy("user_id", "department_id")
        .count()
    )

    count = F.col("count")
    department = F.col("department_id")
    shares = (
        F.sum(F.when(department == dept_id, count).otherwise(0)) / F.sum(count)
        for dept_id in departments
    )
    profiles = materialize(
        counts.groupBy("user_id").agg(
            F.sum(count).alias("n_lines"),
            F.min_by(department, F.struct(-count, department)).alias(
                "top_department_id"
            ),
            F.array(*shares).cast("array<double>").alias("features"),
        )
    )
    centroids = fit_centroids(profiles, k, restarts=restarts)
    model = {"departments": departments, "centres": centroids}
    write_json(
        spark,
        model,
        f"{resolve_output_folder(spark, output_dir)}/shopper_segment_model.json",
    )
    return assign_segments(profiles, centroids).select(
        "user_id", "n_lines", "top_department_id", "segment"
    )
