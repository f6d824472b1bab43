"""Dashboard jobs: market view from raw extracts and the BI figures over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.columns import exact_sum
from shipflow.operators import bi
from shipflow.plans import inputs
from shipflow.plans.etl import CLEANED_LINES_SQL
from shipflow.sources.tables import read_dashboard_filters


def market_delivery_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw extracts to the market view: sales, profit, items and late deliveries.

    No weather is needed, and the market dimension would give each line the
    text it already has. Text is exact: 'Andes' and 'Andes ' are different markets.
    """
    agg = (
        inputs.cleaned(spark, data_dir)
        .filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("total_sales"),
            F.coalesce(exact_sum("profit_per_order"), F.lit(0.0)).alias("total_profit"),
            F.count("order_item_quantity").alias("order_count"),
            F.count_if(F.col("label") == 1).alias("delayed_count"),
        )
    )
    return agg.withColumn("delay_rate", F.try_divide(F.col("delayed_count"), F.col("order_count")).cast("double"))


MARKET_DELIVERY_DASHBOARD_SQL = f"""
WITH cleaned AS ({CLEANED_LINES_SQL})
SELECT market,
       coalesce(CAST(sum(CAST(sales AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_sales,
       coalesce(CAST(sum(CAST(profit_per_order AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_profit,
       count(order_item_quantity) AS order_count,
       count(*) FILTER (WHERE label = 1) AS delayed_count,
       CASE WHEN count(order_item_quantity) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE / count(order_item_quantity) END AS delay_rate
FROM cleaned
WHERE market IS NOT NULL
GROUP BY market
"""


def _view(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    """Fact rows with the columns of the named dimensions only; the others' are NULL."""
    s = inputs.star(spark, data_dir)
    return bi.bi_fact_view(s["fact_shipments"], **{name: s[name] for name in dimensions})


def bi_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's working table: fact rows with market, mode, segment, date and delay flag."""
    return _view(spark, data_dir, "dim_market", "dim_shipping", "dim_customer")


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.filter_domains(_view(spark, data_dir, "dim_market", "dim_shipping"))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.saved_filter_kpis(_view(spark, data_dir, "dim_market", "dim_shipping"), read_dashboard_filters(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.kpi_summary(bi.default_selection(_view(spark, data_dir, "dim_market", "dim_shipping")))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.segment_summary(_view(spark, data_dir, "dim_customer"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.summary_statistics(_view(spark, data_dir))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.market_performance(_view(spark, data_dir, "dim_market"))


def shipping_mode_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.shipping_mode_analysis(_view(spark, data_dir, "dim_shipping"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.monthly_trend(_view(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str, column: str = "sales", bins: int = 20) -> DataFrame:
    return bi.value_histogram(_view(spark, data_dir), column, bins)


def formatted_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.formatted_market_report(bi.market_performance(_view(spark, data_dir, "dim_market")))


def delay_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.delay_rate_rollup(_view(spark, data_dir, "dim_market", "dim_shipping"))


def market_mode_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.market_mode_delay_matrix(_view(spark, data_dir, "dim_market", "dim_shipping"))


def cumulative_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.cumulative_market_sales(_view(spark, data_dir, "dim_market"))


# DuckDB statements of the dashboard figures over delivery_raw, for the tests.
# The working view: each cleaned line with its market and mode, the segment
# of its customer's first line, its shipping date as the order date, and the
# delay flag.
BI_VIEW_SQL = f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
seg AS (SELECT customer_id, arg_min(customer_segment, (extract_file, line_no)) AS customer_segment
        FROM cleaned GROUP BY customer_id)
SELECT c.extract_file, c.line_no, c.market, c.shipping_mode, s.customer_segment,
       c.shipping_date_parsed AS order_date, c.sales, c.profit_per_order, c.order_item_quantity,
       CASE WHEN c.delivery_status_binary = 1 THEN 1 ELSE 0 END AS delayed
FROM cleaned c LEFT JOIN seg s ON c.customer_id IS NOT DISTINCT FROM s.customer_id
"""

MARKET_PERFORMANCE_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT market,
       CAST(coalesce(round_even(sum(CAST(sales AS DECIMAL(38,4))), 2), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(round_even(sum(CAST(profit_per_order AS DECIMAL(38,4))), 2), 0) AS DOUBLE) AS total_profit,
       count(order_item_quantity) AS order_count, sum(delayed) AS delayed_count,
       sum(delayed) / count(*) AS delay_rate, round_even(sum(delayed) / count(*), 2) AS delay_rate_rounded
FROM v WHERE market IS NOT NULL GROUP BY market
"""

KPI_SUMMARY_SQL = f"""
WITH v AS ({BI_VIEW_SQL}), d AS (SELECT * FROM v WHERE market IS NOT NULL AND shipping_mode IS NOT NULL AND order_date IS NOT NULL)
SELECT count(*) AS rows,
       coalesce(CAST(sum(CAST(sales AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_sales,
       coalesce(CAST(sum(CAST(profit_per_order AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_profit,
       coalesce(sum(delayed), 0) AS delayed_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - coalesce(sum(delayed), 0)) / count(*) END AS on_time_rate
FROM d
"""

SEGMENT_SUMMARY_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT customer_segment,
       coalesce(CAST(sum(CAST(sales AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_sales,
       coalesce(CAST(sum(CAST(profit_per_order AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_profit,
       count(order_item_quantity) AS order_count
FROM v WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""

MONTHLY_TREND_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT strftime(order_date, '%Y-%m') AS month,
       coalesce(CAST(sum(CAST(sales AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_sales,
       coalesce(CAST(sum(CAST(profit_per_order AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_profit,
       avg(delayed) AS delay_rate, count(order_item_quantity) AS order_count
FROM v WHERE order_date IS NOT NULL GROUP BY 1
"""

SHIPPING_MODE_ANALYSIS_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT shipping_mode, round_even(avg(sales), 2) AS avg_sales, round_even(avg(profit_per_order), 2) AS avg_profit,
       count(order_item_quantity) AS order_count,
       CASE WHEN sum(order_item_quantity) = 0 THEN NULL
            ELSE CAST(sum(CAST(sales AS DECIMAL(38,4))) AS DOUBLE) / sum(order_item_quantity) END AS sales_per_unit
FROM v WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
"""

MARKET_MODE_DELAY_MATRIX_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT market, count(*) AS rows,
       sum(delayed) FILTER (WHERE shipping_mode = 'Standard Class') / count(*) FILTER (WHERE shipping_mode = 'Standard Class') AS standard_class,
       sum(delayed) FILTER (WHERE shipping_mode = 'Second Class') / count(*) FILTER (WHERE shipping_mode = 'Second Class') AS second_class,
       sum(delayed) FILTER (WHERE shipping_mode = 'First Class') / count(*) FILTER (WHERE shipping_mode = 'First Class') AS first_class,
       sum(delayed) FILTER (WHERE shipping_mode = 'Same Day') / count(*) FILTER (WHERE shipping_mode = 'Same Day') AS same_day
FROM v WHERE market IS NOT NULL GROUP BY market
"""

DELAY_RATE_ROLLUP_SQL = f"""
WITH v AS ({BI_VIEW_SQL})
SELECT market, shipping_mode, year(order_date) AS year,
       3 - bit_count(CAST(grouping(market, shipping_mode, year(order_date)) AS INTEGER)) AS grouping_level,
       count(*) AS rows, sum(delayed) AS delayed_count, sum(delayed) / count(*) AS delay_rate
FROM v GROUP BY CUBE (market, shipping_mode, year(order_date))
"""

CUMULATIVE_MARKET_SALES_SQL = f"""
WITH v AS ({BI_VIEW_SQL}),
m AS (SELECT market, strftime(order_date, '%Y-%m') AS month, coalesce(sum(CAST(sales AS DECIMAL(38,4))), 0) AS s
      FROM v WHERE market IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT market, month, CAST(s AS DOUBLE) AS month_sales,
       CAST(sum(s) OVER (PARTITION BY market ORDER BY month) AS DOUBLE) AS running_sales,
       CAST(sum(s) OVER (PARTITION BY market, substr(month, 1, 4) ORDER BY month) AS DOUBLE) AS ytd_sales
FROM m
"""
