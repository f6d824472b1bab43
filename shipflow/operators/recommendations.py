"""Actions suggested for an order request from its predicted delay risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thresholds of the suggestions: discount percent above which to cut it and
# quantity above which to split the order.
DISCOUNT_LIMIT = 20
SPLIT_ABOVE = 50


def recommendations(requests: DataFrame, predicted: str = "predicted") -> DataFrame:
    """One row per (request, action).

    Delayed: reduce_discount above 20% discount, faster_shipping for
    Standard Class, split_order above quantity 50, then always expedite and
    monitor_market. On time: keep_settings and monitor_metrics.
    """
    delayed = F.col(predicted) == 1
    actions = F.when(
        delayed,
        F.array_compact(
            F.array(
                F.when(F.col("discount_pct") > DISCOUNT_LIMIT, F.lit("reduce_discount")),
                F.when(F.col("shipping_mode") == "Standard Class", F.lit("faster_shipping")),
                F.when(F.col("order_item_quantity") > SPLIT_ABOVE, F.lit("split_order")),
                F.lit("expedite"),
                F.lit("monitor_market"),
            )
        ),
    ).otherwise(F.array(F.lit("keep_settings"), F.lit("monitor_metrics")))
    return requests.select("request_id", F.explode(actions).alias("action"))
