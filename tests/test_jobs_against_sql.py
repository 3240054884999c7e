"""Tests that every job expressible in SQL returns exactly the same rows as its DuckDB reference query."""

import pytest

from tests.support.tables import SCENARIOS, assert_matches_sql, run_selected_jobs
from tillroll.plans.customers import cohorts, rfm, shoppers
from tillroll.plans.customers import sql as customers_sql
from tillroll.plans.deliveries import late_transactions, product_catalog
from tillroll.plans.deliveries import sql as deliveries_sql
from tillroll.plans.mining import affinities, product_graph, rules
from tillroll.plans.mining import sql as mining_sql
from tillroll.plans.photos import packing
from tillroll.plans.photos import sql as photos_sql
from tillroll.plans.preparation import audits, transactions
from tillroll.plans.preparation import sql as preparation_sql
from tillroll.plans.reports import fashion_trends, grocery_demand
from tillroll.plans.reports import sql as reports_sql

REFERENCE_SQL_BY_JOB = {
    transactions.build_baskets: preparation_sql.BUILD_BASKETS_SQL,
    transactions.list_sold_articles: preparation_sql.LIST_SOLD_ARTICLES_SQL,
    audits.audit_grocery_inputs: preparation_sql.AUDIT_GROCERY_INPUTS_SQL,
    audits.audit_fashion_inputs: preparation_sql.AUDIT_FASHION_INPUTS_SQL,
    late_transactions.load_late_transactions: deliveries_sql.LOAD_LATE_TRANSACTIONS_SQL,
    product_catalog.upsert_product_catalog: deliveries_sql.UPSERT_PRODUCT_CATALOG_SQL,
    packing.article_image_catalog: photos_sql.ARTICLE_IMAGE_CATALOG_SQL,
    grocery_demand.top_products_multi_item: reports_sql.TOP_PRODUCTS_MULTI_ITEM_SQL,
    grocery_demand.product_reorder_rates: reports_sql.PRODUCT_REORDER_RATES_SQL,
    grocery_demand.category_rollup: reports_sql.CATEGORY_ROLLUP_SQL,
    grocery_demand.weekday_hour_demand: reports_sql.WEEKDAY_HOUR_DEMAND_SQL,
    grocery_demand.order_timeline: reports_sql.ORDER_TIMELINE_SQL,
    grocery_demand.order_size_distribution: reports_sql.ORDER_SIZE_DISTRIBUTION_SQL,
    fashion_trends.sales_trend: reports_sql.SALES_TREND_SQL,
    fashion_trends.trending_articles: reports_sql.TRENDING_ARTICLES_SQL,
    rfm.customer_rfm: customers_sql.CUSTOMER_RFM_SQL,
    cohorts.age_cohorts: customers_sql.AGE_COHORTS_SQL,
    cohorts.customer_retention: customers_sql.CUSTOMER_RETENTION_SQL,
    shoppers.shopper_profiles: customers_sql.SHOPPER_PROFILES_SQL,
    rules.frequent_itemsets: mining_sql.FREQUENT_ITEMSETS_SQL,
    rules.association_rules: mining_sql.ASSOCIATION_RULES_SQL,
    rules.fashion_association_rules: mining_sql.FASHION_ASSOCIATION_RULES_SQL,
    rules.maximal_bundles: mining_sql.MAXIMAL_BUNDLES_SQL,
    rules.cart_suggestions: mining_sql.CART_SUGGESTIONS_SQL,
    rules.validate_rules: mining_sql.VALIDATE_RULES_SQL,
    affinities.aisle_affinity: mining_sql.AISLE_AFFINITY_SQL,
    affinities.next_purchase_transitions: mining_sql.NEXT_PURCHASE_TRANSITIONS_SQL,
    product_graph.copurchase_edges: mining_sql.COPURCHASE_EDGES_SQL,
    product_graph.copurchase_components: mining_sql.COPURCHASE_COMPONENTS_SQL,
    product_graph.product_centrality: mining_sql.PRODUCT_CENTRALITY_SQL,
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    return run_selected_jobs(request, spark)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    input_dir, results = runs
    assert_matches_sql(results[job].result(), input_dir, REFERENCE_SQL_BY_JOB[job])
