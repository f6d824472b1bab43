"""Analytics jobs over cleaned and enriched deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.operators import analytics, spellings
from shipflow.plans import inputs


def top_late_states_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_late_states_per_market(inputs.enriched(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_order_gaps(inputs.cleaned(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers(inputs.cleaned(spark, data_dir))


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_delivery_time_quantiles(inputs.cleaned(spark, data_dir))


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arriving_lines(inputs.raw(spark, data_dir))


def weather_delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weather_delay_breakdown(inputs.enriched(spark, data_dir))


def product_delay_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_delay_leaderboard(inputs.enriched(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_concentration(inputs.cleaned(spark, data_dir))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a market, place or product in the cleaned lines, with the name it stands for."""
    return spellings.unify_spellings(inputs.cleaned(spark, data_dir))


def _gaps_sql() -> str:
    from shipflow.plans.etl import CLEANED_LINES_SQL

    return f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
orders AS (SELECT customer_id, order_id, min(order_date_parsed) AS order_date FROM cleaned GROUP BY 1, 2)
SELECT customer_id, order_id, order_date,
       row_number() OVER w AS order_seq,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


# DuckDB statement of customer_order_gaps over delivery_raw, for the tests.
CUSTOMER_ORDER_GAPS_SQL = _gaps_sql()


def _cleaned_cte() -> str:
    from shipflow.plans.etl import CLEANED_LINES_SQL

    return f"WITH cleaned AS ({CLEANED_LINES_SQL})"


# DuckDB statements of these jobs over delivery_raw, for the tests.
LATE_ARRIVING_LINES_SQL = """
WITH lines AS (SELECT DISTINCT extract_file, line_no, shipping_date FROM delivery_raw),
d AS (
  SELECT strptime(regexp_extract(extract_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS extract_day,
         TRY_CAST(regexp_extract(trim(split_part(shipping_date, '+', 1)), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS ship
  FROM lines)
SELECT strftime(extract_day, '%Y-%m') AS extract_month,
       CASE WHEN ship IS NULL THEN 'undated' WHEN extract_day - ship <= 2 THEN 'on_time'
            WHEN extract_day - ship <= 30 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS lines
FROM d GROUP BY 1, 2
"""

TOP_LATE_STATES_PER_MARKET_SQL = _cleaned_cte() + """,
s AS (SELECT market, order_state, count(*) AS rows, count(*) FILTER (WHERE label = 1) / count(*) AS delay_rate
      FROM cleaned WHERE market IS NOT NULL AND order_state IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY delay_rate DESC, rows DESC, order_state) AS rank FROM s)
SELECT market, CAST(rank AS INTEGER) AS rank, order_state, rows, delay_rate FROM r WHERE rank <= 5
"""

PRODUCT_DELAY_LEADERBOARD_SQL = _cleaned_cte() + """,
p AS (SELECT product_card_id, arg_min(product_name, (extract_file, line_no)) AS product_name, count(*) AS rows,
             count(*) FILTER (WHERE label = 1) AS delayed_count
      FROM cleaned GROUP BY product_card_id),
r AS (SELECT *, delayed_count / rows AS delay_rate,
             row_number() OVER (ORDER BY delayed_count DESC, delayed_count / rows DESC, product_card_id) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, product_card_id, product_name, rows, delayed_count, delay_rate FROM r WHERE rank <= 20
"""

CUSTOMER_CONCENTRATION_SQL = _cleaned_cte() + """,
c AS (SELECT customer_id, count(*) AS rows, sum(CAST(sales AS DECIMAL(38,4))) AS sales FROM cleaned GROUP BY customer_id),
t AS (SELECT count(*) AS all_rows, sum(CAST(sales AS DECIMAL(38,4))) AS all_sales FROM cleaned),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, customer_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, rows, rows / all_rows AS share_rows, CAST(sales AS DOUBLE) AS sales,
       CAST(sales AS DOUBLE) / CAST(all_sales AS DOUBLE) AS share_sales
FROM r, t WHERE rank <= 10
"""
