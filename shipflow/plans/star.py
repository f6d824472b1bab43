"""Star-schema jobs: each dimension on its own and the modelling view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.operators import warehouse
from shipflow.plans import inputs


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return inputs.star(spark, data_dir)[name]


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets by exact text, with the region of each market's first line."""
    return _dimension(spark, data_dir, "dim_market")


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payment types, the NULL type included."""
    return _dimension(spark, data_dir, "dim_payment")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and shipping date that occurs, with calendar parts."""
    return _dimension(spark, data_dir, "dim_time")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by normalised ID, attributes from their first line."""
    return _dimension(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by normalised ID, attributes from their first line."""
    return _dimension(spark, data_dir, "dim_product")


def dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping mode and destination combinations."""
    return _dimension(spark, data_dir, "dim_shipping")


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather by shipping date and destination state, readings from the first line."""
    return _dimension(spark, data_dir, "dim_weather")


def ml_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column modelling view, registered in the catalog as ``ml_view``."""
    view = warehouse.ml_view(inputs.star(spark, data_dir))
    view.createOrReplaceTempView("ml_view")
    return spark.table("ml_view")


def _market_sql() -> str:
    from shipflow.plans.etl import CLEANED_LINES_SQL

    return f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
firsts AS (
  SELECT market, arg_min(order_region, (extract_file, line_no)) AS order_region,
         min((extract_file, line_no)) AS first_line
  FROM cleaned GROUP BY market)
SELECT row_number() OVER (ORDER BY first_line) AS market_key, market, order_region FROM firsts
"""


# DuckDB statement of the market dimension (without created_at) over delivery_raw.
DIM_MARKET_SQL = _market_sql()
