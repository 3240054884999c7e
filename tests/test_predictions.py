"""Backtests and data leakage checks for churn prediction and demand forecasting."""

from datetime import date

import numpy as np
import pytest

from tests.support.tables import append_rows, assert_matches_sql, run_sql
from tillroll.plans.customers.churn import predict_churn
from tillroll.plans.customers.sql import CHURN_LABELS_SQL
from tillroll.plans.reports.forecast import forecast_article_demand
from tillroll.plans.reports.sql import WEEKLY_DEMAND_SQL
from tillroll.sources.tables import Inputs


def test_churn_probabilities_have_high_auc_and_are_calibrated(spark, shop_dir):
    predictions_df = predict_churn(spark, shop_dir)
    assert_matches_sql(predictions_df.drop("probability"), shop_dir, CHURN_LABELS_SQL)
    assert predictions_df.toPandas().probability.between(0, 1).all()
    backtest = predictions_df.dropna().toPandas()
    if len(backtest) >= 1000:
        n_churned = backtest.churned.sum()
        n_retained = (~backtest.churned).sum()
        assert (
            backtest.probability.rank()[backtest.churned].mean() - (n_churned + 1) / 2
        ) / n_retained >= 0.75
        assert backtest.probability.mean() == pytest.approx(
            backtest.churned.mean(), abs=0.1
        )


def test_forecast_outperforms_last_week_baseline(spark, shop_dir):
    forecasts_df = forecast_article_demand(spark, shop_dir)
    assert_matches_sql(forecasts_df.drop("forecast"), shop_dir, WEEKLY_DEMAND_SQL)
    assert forecasts_df.toPandas().forecast.between(0, 1e6).all()
    backtest = forecasts_df.dropna().toPandas()
    if backtest.article_id.nunique() >= 300:
        assert (backtest.forecast - backtest.actual).abs().sum() < (
            backtest.last_week - backtest.actual
        ).abs().sum()
        assert backtest.forecast.sum() == pytest.approx(backtest.actual.sum(), rel=0.25)


@pytest.mark.parametrize("job", [predict_churn, forecast_article_demand])
def test_future_sales_do_not_leak_into_backtest(spark, sample_dir, tmp_path, job):
    sales = run_sql(sample_dir, "FROM fashion_transactions").fetchall()
    before = job(spark, sample_dir).toPandas()
    latest_date = str(before.as_of.max())
    cutoff_date = str(before.as_of.min())
    historical_sales = [sale for sale in sales if (sale[0] or "") <= cutoff_date]
    append_rows(
        tmp_path, fashion_transactions=[*historical_sales, (latest_date, "new", 1)]
    )
    inputs = Inputs(
        sample_dir, {"fashion_transactions": f"{tmp_path}/fashion_transactions.parquet"}
    )
    after = job(spark, inputs).toPandas()
    before, after = (
        pdf.dropna().sort_values(list(pdf.columns[1:-2])).iloc[:, -1]
        for pdf in (before, after)
    )
    np.testing.assert_allclose(after, before, rtol=1e-4)


@pytest.mark.parametrize(
    ("job", "guess"), [(predict_churn, 0.5), (forecast_article_demand, 2.01)]
)
def test_handles_no_history_or_no_valid_sales(spark, tmp_path, job, guess):
    input_dir = append_rows(
        tmp_path, fashion_transactions=[("never", "a", 1)], fashion_customers=[]
    )
    assert job(spark, input_dir).count() == 0
    rows = job(
        spark, append_rows(tmp_path, fashion_transactions=[("2024-01-01", "a", 1)] * 2)
    ).collect()
    assert {(row["as_of"], row[-2], row[-1]) for row in rows} == {
        (date(2024, 1, 1), None, guess)
    }
