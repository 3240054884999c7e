"""Tests for the output tables that jobs write in addition to their returned DataFrames."""

from tests.support.tables import append_rows, assert_matches_sql, assert_rows
from tillroll.plans.customers.cohorts import age_cohorts
from tillroll.plans.mining.rules import fashion_association_rules
from tillroll.plans.sql import COHORTS_CTE


def test_cohort_is_stored_for_every_customer(spark, shop_dir, tmp_path):
    age_cohorts(spark, shop_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/customer_cohorts")
    assert_matches_sql(
        stored_df,
        shop_dir,
        f"WITH {COHORTS_CTE} SELECT customer_id, cohort FROM cohorts",
    )


def test_fashion_frequent_itemsets_are_stored_and_overwritten_on_rerun(spark, tmp_path):
    for n_days, article in [(10, 2), (12, 3)]:
        sales = [
            (f"2024-01-{day + 1:02}", "a", item)
            for day in range(n_days)
            for item in (1, article, 100 + day)
        ]
        fashion_association_rules(
            spark,
            append_rows(tmp_path / str(article), fashion_transactions=sales),
            str(tmp_path),
        )
        expected = [([1], n_days), ([article], n_days), ([1, article], n_days)]
        assert_rows(spark.read.parquet(f"{tmp_path}/fashion_itemsets"), expected)
        assert spark.read.parquet(f"{tmp_path}/fashion_rules").count() == 2
