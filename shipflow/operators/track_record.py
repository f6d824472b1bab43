"""Late rates of a shipment's customer, product or place as they were known when it was ordered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.schema import LINE_ORDER

# Which columns have a track record, and the prefix of its two features.
TRACKED = {"customer_id": "customer", "product_card_id": "product", "market": "market", "order_state": "state"}


def extract_day(file: str = "extract_file"):
    """The date in the name of an extract (extract_yyyyMMdd.csv); NULL if there is no valid one."""
    return F.try_to_date(F.regexp_extract(file, r"^extract_(\d{8})\.csv\z", 1), "yyyyMMdd")


def track_record_features(lines: DataFrame, tracked: Mapping[str, str] = TRACKED) -> DataFrame:
    """Per cleaned line and tracked column, the earlier labelled lines with the same value and their late rate.

    A line counts as earlier if its extract day is before the order date, so a
    label that arrives later changes nothing. The line itself never counts. No
    value means no earlier lines, and no earlier lines mean no rate.

    Lines are first reduced to one row per value and day. A running total over
    these days then gives the state at every order date, and lines look theirs
    up by value and date; a value with many lines is thus spread over its dates.
    """
    arrived, ordered = F.col("_arrived"), F.col("order_date_parsed")
    labelled, late = (F.col("delivery_status_binary").isNotNull().cast("long"), F.coalesce(F.col("delivery_status_binary") == 1, F.lit(False)).cast("long"))
    rows = lines.select(*LINE_ORDER, *tracked, "order_date_parsed", extract_day().alias("_arrived"), labelled.alias("_labelled"), late.alias("_late"))
    own = F.coalesce(arrived < ordered, F.lit(False)).cast("long")  # a line dated after its own extract is not its own history
    out = rows
    for column, name in tracked.items():
        known = F.struct(arrived.alias("_day"), F.col("_labelled").alias("_n"), F.col("_late").alias("_l"))
        asked = F.struct(ordered.alias("_day"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_l"))
        days = rows.filter(F.col(column).isNotNull()).select(column, F.inline(F.array(known, asked))).filter(F.col("_day").isNotNull())
        days = days.groupBy(column, "_day").agg(F.sum("_n").alias("_n"), F.sum("_l").alias("_l"))
        before = Window.partitionBy(column).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        state = days.select(column, F.col("_day").alias("order_date_parsed"), F.sum("_n").over(before).alias("_n"), F.sum("_l").over(before).alias("_l"))
        seen = F.coalesce(F.col("_n") - own * F.col("_labelled"), F.lit(0).cast("long"))
        out = out.join(state, [column, "order_date_parsed"], "left").withColumns(
            {f"{name}_seen": seen, f"{name}_late_rate": F.try_divide(F.col("_l") - own * F.col("_late"), seen)}
        )
        out = out.drop("_n", "_l")
    return out.select(*LINE_ORDER, *[f"{name}_{figure}" for name in tracked.values() for figure in ("seen", "late_rate")])
