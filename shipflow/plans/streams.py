"""Streaming jobs over the raw extract lines.

Each run keeps its checkpoint and output under the session's shared folder,
keyed by job name; rerunning resumes from the checkpoint, so lines already
processed are neither lost nor counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.session import folder_key, work_path
from shipflow.sources.tables import table_path
from shipflow.streaming import extract_streams as es


def _folders(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = work_path(spark, "streams", f"{job}-{folder_key(data_dir)}")
    return f"{base}/checkpoint", f"{base}/output"


def stream_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-market running totals of the extract line stream."""
    checkpoint, sink = _folders(spark, "market_kpis", data_dir)
    lines = es.extract_line_stream(spark, table_path(data_dir, "delivery_raw"))
    return es.stream_market_kpis(lines, checkpoint, sink)


def stream_market_kpis_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market totals over each item's first line, right in whatever order the files arrive."""
    checkpoint, sink = _folders(spark, "market_kpis_order", data_dir)
    lines = es.extract_line_stream(spark, table_path(data_dir, "delivery_raw"))
    return es.stream_market_kpis_order(lines, checkpoint, sink)


# DuckDB statement of the same totals over delivery_raw.
STREAM_MARKET_KPIS_ORDER_SQL = """
WITH items AS (
  SELECT arg_min(lines, (extract_file, line_no)) AS line
  FROM (SELECT extract_file, line_no, market, sales, label,
          [CASE WHEN NOT isnan(id) THEN CAST(trunc(id) AS HUGEINT) END FOR id IN [order_id, customer_id, product_card_id]] AS item
        FROM delivery_raw) AS lines
  GROUP BY lines.item)
SELECT line.market AS market, count(*) AS lines,
  coalesce(sum(line.sales::DECIMAL(20, 4)) FILTER (NOT isnan(line.sales)), 0)::DOUBLE AS total_sales,
  count(*) FILTER (line.label = 1) AS delayed, count(*) FILTER (line.label IN (0, -1)) AS on_time,
  count(*) FILTER (line.label IS NULL) AS unlabelled
FROM items WHERE line.market IS NOT NULL GROUP BY 1
"""


def stream_new_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rounded coordinate with the extract line that first carried it."""
    checkpoint, sink = _folders(spark, "new_coordinates", data_dir)
    lines = es.extract_line_stream(spark, table_path(data_dir, "delivery_raw"))
    return es.stream_new_coordinates(lines, checkpoint, sink)


def stream_shipping_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per shipping day, dropping lines behind the lateness watermark."""
    checkpoint, sink = _folders(spark, "shipping_day_counts", data_dir)
    lines = es.extract_line_stream(spark, table_path(data_dir, "delivery_raw"))
    return es.stream_shipping_day_counts(lines, checkpoint, sink)
