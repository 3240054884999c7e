"""Build and analyse the product co-purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import graph
from tillroll.operators.baskets import PAIR_COLUMNS, lift, pair_counts
from tillroll.plans.fashion import build_daily_baskets, read_purchases
from tillroll.plans.grocery import build_order_baskets, read_order_lines
from tillroll.registry import job
from tillroll.sources.storage import write_parquet
from tillroll.workspace import resolve_output_folder

MIN_SHARED_BASKETS = 5
MIN_STRONG_LIFT = 2


@job
def copurchase_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_baskets: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Write co-purchased fashion article pairs with their shared basket count and lift."""
    baskets = build_daily_baskets(read_purchases(spark, input_dir))
    edges = pair_counts(baskets, min_baskets).select(
        *PAIR_COLUMNS, "n", lift(baskets.count).alias("lift")
    )
    return write_parquet(
        edges, f"{resolve_output_folder(spark, output_dir)}/copurchase_edges"
    )


@job
def copurchase_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of fashion articles linked by strong co-purchase edges.

    A strong edge has at least five shared baskets and a lift of at least 2. Component IDs are the minimum article ID.
    """
    components = graph.connected_components(_build_strong_edges(spark, input_dir))
    assignments = components.select("node", "group", "group_size", "degree")
    return assignments.toDF("article_id", "component_id", "component_size", "degree")


@job
def product_communities(
    spark: SparkSession, input_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the fashion co-purchase graph. A higher ``resolution`` gives smaller communities."""
    communities = graph.modularity_communities(
        _build_strong_edges(spark, input_dir), resolution
    )
    assignments = communities.select("node", "strength", "group", "group_size")
    return assignments.toDF("article_id", "strength", "community_id", "community_size")


@job
def product_centrality(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Score grocery products by weighted PageRank in the co-purchase graph.

    Two products share an edge if at least five orders contain both. The edge weight is the number of such orders.
    """
    edges = pair_counts(
        build_order_baskets(read_order_lines(spark, input_dir)), MIN_SHARED_BASKETS
    ).select(*PAIR_COLUMNS, "n")
    return graph.pagerank(
        graph.build_undirected_graph(edges), iterations
    ).withColumnRenamed("node", "product_id")


def _build_strong_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the graph of pairs meeting the basket count and lift thresholds, using exact integer math for lift."""
    baskets = build_daily_baskets(read_purchases(spark, input_dir))
    n, n_a, n_b = (
        F.col(col_name).cast("decimal(18, 0)") for col_name in ("n", "n_a", "n_b")
    )
    strong_pairs = pair_counts(baskets, MIN_SHARED_BASKETS).filter(
        n * baskets.count >= n_a * n_b * MIN_STRONG_LIFT
    )
    return graph.build_undirected_graph(strong_pairs.select(*PAIR_COLUMNS, "n"))
