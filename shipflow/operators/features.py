"""Feature engineering for the late-delivery model.

fact + dimensions -> feature extract (23 columns) -> value features and
imputation -> one-hot dummies with a fitted vocabulary -> the twelve model
features. The same transforms and vocabulary serve training and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Text features encoded as dummies, in the order the training table lists them.
TEXT_FEATURES = ["customer_segment", "department_name", "shipping_mode", "market", "order_region"]

# Numbers imputed with 0 before modelling.
IMPUTED = [
    "temp",
    "humidity",
    "market_delayed_rate",
    "order_item_quantity",
    "order_item_discount_rate",
    "order_item_product_price",
    "sales",
    "profit_per_order",
]

# Temperature flags: hot at or above, cold at or below (degrees Celsius).
HOT_AT = 30.0
COLD_AT = 10.0

# The twelve model inputs, in order.
MODEL_FEATURES = [
    "shipping_mode_Standard Class",
    "profit_per_order",
    "profit_per_quantity",
    "order_item_profit_ratio",
    "order_day",
    "effective_discount",
    "shipping_mode_Second Class",
    "order_item_discount_rate",
    "order_month",
    "sales",
    "profit_over_quantity",
    "discount_ratio",
]

# Model inputs that are 0/1 flags or integer calendar parts, not continuous.
DISCRETE_FEATURES = ["shipping_mode_Standard Class", "shipping_mode_Second Class", "order_day", "order_month"]

# Guard added to denominators of the ratio features.
EPSILON = 1e-5


def market_delay_rate(fact: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Per market: labelled rows, late rows and their ratio (-1 labels count as labelled)."""
    joined = fact.join(dim_market.select("market_key", "market"), "market_key", "inner")
    return joined.groupBy("market").agg(
        F.count("delivery_status_binary").alias("labelled"),
        F.count_if(F.col("delivery_status_binary") == 1).alias("delayed"),
    ).withColumn("market_delayed_rate", F.try_divide(F.col("delayed"), F.col("labelled")).cast("double"))


def feature_extract(star: dict[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Fact rows left-joined to their dimensions and the market rate.

    Every dimension is keyed by its surrogate key, so each join keeps one
    row per fact row; the planner broadcasts the small dimensions and
    sort-merges the large ones.
    """
    f = star["fact_shipments"]
    out = (
        f.join(star["dim_customer"].select("customer_key", "customer_segment"), "customer_key", "left")
        .join(star["dim_product"].select("product_key", "product_price", "department_name"), "product_key", "left")
        .join(star["dim_shipping"].select("shipping_key", "shipping_mode"), "shipping_key", "left")
        .join(star["dim_market"].select("market_key", "market", "order_region"), "market_key", "left")
        .join(star["dim_weather"].select("weather_key", "temp", "humidity"), "weather_key", "left")
        .join(
            star["dim_time"].select(
                "date_key",
                F.col("year").alias("order_year"),
                F.col("month").alias("order_month"),
                F.col("day").alias("order_day"),
                "order_date",
            ),
            "date_key",
            "left",
        )
        # One row per market. Sent to the rows, since dealing the rows out by market would give each market's to one task.
        .join(F.broadcast(rates.select("market", "market_delayed_rate")), "market", "left")
    )
    return out.select(
        "extract_file",
        "line_no",
        F.col("delivery_status_binary").alias("is_delayed"),
        "order_item_quantity",
        "order_item_discount_rate",
        "order_item_profit_ratio",
        "sales",
        "profit_per_order",
        "order_item_product_price",
        F.try_divide(F.col("sales"), F.col("order_item_quantity")).alias("sales_per_quantity"),
        F.try_divide(F.col("profit_per_order"), F.col("order_item_quantity")).alias("profit_per_quantity"),
        "order_year",
        "order_month",
        "order_day",
        "order_date",
        F.when(F.col("order_month").isin(11, 12), 1).otherwise(0).cast("int").alias("is_peak_month"),
        "customer_segment",
        "product_price",
        "department_name",
        "shipping_mode",
        "market",
        "order_region",
        "market_delayed_rate",
        "temp",
        "humidity",
    )


def clean_target(df: DataFrame, target: str = "is_delayed") -> DataFrame:
    """-1 becomes 0; everything outside {0, 1}, NULL included, is dropped."""
    mapped = F.when(F.col(target) == -1, 0).otherwise(F.col(target))
    return df.withColumn(target, mapped.cast("int")).filter(F.col(target).isin(0, 1))


def value_features(extract: DataFrame, keep_all_targets: bool = False) -> DataFrame:
    """Weekend, value, discount and price-ratio features, imputation and temperature flags."""
    df = extract if keep_all_targets else clean_target(extract)
    df = df.withColumns(
        {
            "is_weekend": F.coalesce(F.dayofweek("order_date").isin(1, 7).cast("int"), F.lit(0)),
            "total_value": F.col("order_item_product_price") * F.col("order_item_quantity"),
            "effective_discount": F.col("order_item_discount_rate") * F.col("order_item_quantity"),
        }
    )
    df = df.withColumn(
        "price_ratio_vs_total", F.coalesce(F.try_divide(F.col("order_item_product_price"), F.col("total_value")), F.lit(0.0))
    )
    df = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in IMPUTED})
    return df.withColumns(
        {
            "is_hot": (F.col("temp") >= HOT_AT).cast("int"),
            "is_cold": (F.col("temp") <= COLD_AT).cast("int"),
        }
    )


@dataclass(frozen=True)
class Vocabulary:
    """Kept values per text feature; the first value in binary order is dropped."""

    values: dict[str, list[str]]

    def dummy_names(self) -> list[str]:
        return [f"{c}_{v}" for c, vs in self.values.items() for v in vs]

    def column_names(self) -> dict[tuple[str, str], str]:
        """Column name of each kept dummy.

        Spark resolves column names without regard to case, so values that
        differ only in case ('Great Lakes', 'GREAT LAKES') get a numbered
        suffix after the first: 'market_GREAT LAKES~2'.
        """
        seen: dict[str, int] = {}
        names = {}
        for c, vs in self.values.items():
            for v in vs:
                name = f"{c}_{v}"
                n = seen.get(name.lower(), 0) + 1
                seen[name.lower()] = n
                names[(c, v)] = name if n == 1 else f"{name}~{n}"
        return names


def one_hot_vocabulary(df: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """One row per (column, non-NULL value) with its dummy name, dropped flag and rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value")) for c in columns])
    counted = (
        df.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("source_column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # By now there is one row per category.
    first = F.min("value").over(Window.partitionBy("source_column"))
    return counted.withColumn("_first", first).select(
        "source_column",
        "value",
        F.concat(F.col("source_column"), F.lit("_"), F.col("value")).alias("dummy_name"),
        (F.col("value") == F.col("_first")).alias("dropped"),
        F.col("rows").cast("bigint"),
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> Vocabulary:
    """Fit the kept dummy values; the distinct values of each category are few."""
    rows = one_hot_vocabulary(df, columns).filter(~F.col("dropped")).select("source_column", "value").collect()
    values: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        values[r["source_column"]].append(r["value"])
    return Vocabulary({c: sorted(vs, key=lambda s: s.encode("utf-8")) for c, vs in values.items()})


def one_hot(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Replace text features by 0/1 dummies of the vocabulary; NULL and dropped values are all zeros."""
    flags = {
        name: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for (c, v), name in vocab.column_names().items()
    }
    return df.withColumns(flags).drop(*vocab.values.keys())


def model_features(df: DataFrame) -> DataFrame:
    """The twelve model inputs; absent dummies are 0 and remaining NULLs become 0."""
    present = set(df.columns)
    missing = {c: F.lit(0) for c in MODEL_FEATURES if c not in present and c.startswith("shipping_mode_")}
    df = df.withColumns(missing) if missing else df
    df = df.withColumns(
        {
            "profit_over_quantity": F.try_divide(F.col("profit_per_order"), F.col("profit_per_quantity") + F.lit(EPSILON)),
            "discount_ratio": F.try_divide(F.col("effective_discount"), F.col("order_item_discount_rate") + F.lit(EPSILON)),
        }
    )
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES})


def feature_array(cols: Sequence[str] = MODEL_FEATURES):
    """The model inputs as one array<double> column, in order."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in cols])
