"""Cleaning and the market view against DuckDB statements of the same rules."""

from __future__ import annotations

from shipflow.operators.cleaning import CLEANED_COLUMNS
from shipflow.plans import dashboard, etl
from tests.compare import assert_same_rows, rows_of


def test_clean_deliveries_matches_sql(spark, sf001, duck):
    got = etl.clean_deliveries(spark, sf001)
    cols = CLEANED_COLUMNS
    want = duck.execute(f"SELECT {', '.join(cols)} FROM ({etl.CLEANED_LINES_SQL})").fetchall()
    assert_same_rows(rows_of(got, cols), want)


def test_market_delivery_dashboard_matches_sql(spark, sf001, duck):
    got = dashboard.market_delivery_dashboard(spark, sf001)
    cols = got.columns
    want = duck.execute(f"SELECT {', '.join(cols)} FROM ({dashboard.MARKET_DELIVERY_DASHBOARD_SQL})").fetchall()
    assert_same_rows(rows_of(got, cols), want)
