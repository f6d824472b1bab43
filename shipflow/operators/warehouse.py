"""Star schema: seven dimensions with dense first-seen keys and the shipment fact.

Each dimension has one row per distinct natural key (NULL is a key value),
attributes from the key's first line in (extract_file, line_no) order, and a
bigint key numbering members 1..N by first appearance. The fact has one row
per enriched line carrying the six surrogate keys and the shipping date key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.columns import date_key, whole_number_text
from shipflow.operators.sequencing import number_by_line
from shipflow.schema import LINE_ORDER


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural: tuple[str, ...]
    attributes: tuple[str, ...]
    # Attributes that are double IDs and become whole-number text.
    id_attributes: tuple[str, ...] = ()


DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_market": DimensionSpec("dim_market", "market_key", ("market",), ("order_region",)),
    "dim_payment": DimensionSpec("dim_payment", "payment_key", ("payment_type",), ()),
    "dim_customer": DimensionSpec(
        "dim_customer",
        "customer_key",
        ("customer_id",),
        (
            "order_customer_id",
            "customer_segment",
            "customer_city",
            "customer_state",
            "customer_country",
            "customer_zipcode",
        ),
        ("order_customer_id",),
    ),
    "dim_product": DimensionSpec(
        "dim_product",
        "product_key",
        ("product_card_id",),
        (
            "product_name",
            "product_category_id",
            "category_id",
            "category_name",
            "department_id",
            "department_name",
            "product_price",
        ),
        ("product_category_id", "category_id", "department_id"),
    ),
    "dim_shipping": DimensionSpec(
        "dim_shipping",
        "shipping_key",
        ("shipping_mode", "order_city", "order_state"),
        ("order_country", "latitude", "longitude"),
    ),
    "dim_weather": DimensionSpec(
        "dim_weather", "weather_key", ("weather_join_key",), ("temp", "humidity", "weather")
    ),
}

# Relations from fact key columns to dimensions (the time dimension included).
FACT_RELATIONS = [
    ("customer_key", "dim_customer"),
    ("product_key", "dim_product"),
    ("market_key", "dim_market"),
    ("payment_key", "dim_payment"),
    ("shipping_key", "dim_shipping"),
    ("weather_key", "dim_weather"),
    ("date_key", "dim_time"),
]

DIM_KEYS = {
    **{name: spec.key for name, spec in DIMENSIONS.items()},
    "dim_time": "date_key",
}

FACT_MEASURES = [
    "order_item_quantity",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_profit_per_order",
    "profit_per_order",
    "sales",
    "sales_per_customer",
]

FACT_COLUMNS = [
    "customer_key",
    "product_key",
    "market_key",
    "payment_key",
    "shipping_key",
    "weather_key",
    "date_key",
    *FACT_MEASURES,
    "order_status",
    "delivery_time",
    "delivery_status_binary",
    "label",
    "extract_file",
    "line_no",
]


def normalize_columns(df: DataFrame, date_cols: Sequence[str] = ("order_date_parsed", "shipping_date_parsed")) -> DataFrame:
    """Lower-case column names and coerce the date columns to dates."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumns({c: F.col(c).try_cast("date") for c in date_cols if c in lowered.columns})


def build_dimension(enriched: DataFrame, spec: DimensionSpec, created_at: dt.datetime) -> DataFrame:
    """One dimension: first-seen attributes per natural key, dense keys.

    The first row per key is found with one partial aggregation (a key held
    by many lines is reduced map-side); numbering runs on the much smaller
    member table, in bounded buckets of the line order.
    """
    src = enriched.withColumns({c: whole_number_text(c) for c in spec.id_attributes})
    first = (
        src.groupBy(*spec.natural)
        .agg(F.min(F.struct(*LINE_ORDER, *spec.attributes)).alias("_f"))
        .select(*spec.natural, "_f.*")
    )
    numbered = number_by_line(first, name=spec.key)
    return numbered.select(
        F.col(spec.key).cast("bigint").alias(spec.key),
        *spec.natural,
        *spec.attributes,
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def build_dim_time(enriched: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Distinct non-NULL order and shipping dates; the load day when there are none."""
    dates = (
        enriched.select(F.col("order_date_parsed").alias("d"))
        .unionByName(enriched.select(F.col("shipping_date_parsed").alias("d")))
        .filter(F.col("d").isNotNull())
        .distinct()
    )
    # The load day stands in only when no line carries any date.
    any_date = dates.limit(1).select(F.lit(1).alias("_k"))
    fallback = (
        enriched.sparkSession.range(1)
        .select(F.lit(1).alias("_k"), F.lit(created_at.date()).alias("d"))
        .join(any_date, "_k", "left_anti")
        .select("d")
    )
    with_fallback = dates.unionByName(fallback)
    return with_fallback.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("order_date"),
        F.year("d").cast("int").alias("year"),
        F.month("d").cast("int").alias("month"),
        F.quarter("d").cast("int").alias("quarter"),
        F.weekofyear("d").cast("int").alias("week"),
        F.dayofmonth("d").cast("int").alias("day"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def resolve_key(facts: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Attach a dimension's surrogate key by its natural key; NULL matches NULL."""
    renamed = dim.select(spec.key, *[F.col(c).alias(f"_d_{c}") for c in spec.natural])
    cond = None
    for c in spec.natural:
        part = facts[c].eqNullSafe(renamed[f"_d_{c}"])
        cond = part if cond is None else cond & part
    return facts.join(renamed, cond, "left").drop(*[f"_d_{c}" for c in spec.natural])


def build_fact(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per enriched line with its surrogate keys and measures."""
    out = enriched
    for name, spec in DIMENSIONS.items():
        out = resolve_key(out, dims[name], spec)
    out = out.withColumn("date_key", date_key("shipping_date_parsed"))
    return out.select(*FACT_COLUMNS)


def build_star_schema(enriched: DataFrame, created_at: dt.datetime) -> dict[str, DataFrame]:
    """All eight tables from enriched lines (lazy; the caller materializes)."""
    e = normalize_columns(enriched)
    dims = {name: build_dimension(e, spec, created_at) for name, spec in DIMENSIONS.items()}
    dims["dim_time"] = build_dim_time(e, created_at)
    return {**dims, "fact_shipments": build_fact(e, dims)}


def ml_view(star: dict[str, DataFrame]) -> DataFrame:
    """Nine modelling columns over inner joins of the fact and five dimensions."""
    f = star["fact_shipments"]
    out = (
        f.join(star["dim_customer"].select("customer_key", "customer_segment"), "customer_key")
        .join(star["dim_product"].select("product_key", F.col("category_name").alias("product_category")), "product_key")
        .join(star["dim_market"].select("market_key", "market"), "market_key")
        .join(star["dim_shipping"].select("shipping_key", "shipping_mode"), "shipping_key")
        .join(
            star["dim_weather"].select(
                "weather_key", F.col("temp").alias("weather_temp"), F.col("humidity").alias("weather_humidity")
            ),
            "weather_key",
        )
    )
    return out.select(
        "extract_file",
        "line_no",
        F.col("label").alias("target_otd"),
        "order_item_quantity",
        "sales",
        "customer_segment",
        "product_category",
        "market",
        "shipping_mode",
        "weather_temp",
        "weather_humidity",
    )
