"""Delivery analytics beyond the dashboard: rankings, gaps, sketches and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.columns import written_date
from shipflow.session import materialize


def top_late_states_per_market(enriched: DataFrame, k: int = 5, min_rows: int = 20) -> DataFrame:
    """Per market, the k destination states with the highest delay rate.

    The ranking window runs over one row per (market, state), a table
    bounded by the destination domain, not by the lines.
    """
    per_state = (
        enriched.filter(F.col("market").isNotNull() & F.col("order_state").isNotNull())
        .groupBy("market", "order_state")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("_late"))
        .filter(F.col("rows") >= min_rows)
        .withColumn("delay_rate", F.col("_late") / F.col("rows"))
    )
    w = Window.partitionBy("market").orderBy(F.desc("delay_rate"), F.desc("rows"), F.asc("order_state"))
    return (
        per_state.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("market", "rank", "order_state", "rows", "delay_rate")
    )


def customer_order_gaps(cleaned: DataFrame) -> DataFrame:
    """Days since each customer's previous order and a running order count.

    A heavy account may hold a large share of all orders, so no task takes a
    whole customer: orders are cut into ranges of (customer, date, order) and
    numbered within each. Only a customer cut by a range's edge has orders in
    an earlier range, so there are fewer such carry-overs than ranges.
    """
    orders = cleaned.groupBy("customer_id", "order_id").agg(F.min("order_date_parsed").alias("order_date"))
    ranges = orders.repartitionByRange("customer_id", "order_date", "order_id")
    placed = materialize(ranges.withColumn("_range", F.spark_partition_id()), "customer_orders")

    earlier = Window.partitionBy("customer_id").orderBy("_range")
    carried = (
        placed.groupBy("customer_id", "_range")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("_last"))
        .select(
            F.col("customer_id").alias("_c"),
            F.col("_range").alias("_r"),
            F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lag("_last").over(earlier).alias("_carried_date"),
        )
        .filter(F.col("_before").isNotNull())
    )
    own = Window.partitionBy("customer_id", "_range").orderBy("order_date", "order_id")
    numbered = placed.select("*", F.row_number().over(own).alias("_seq"), F.lag("order_date").over(own).alias("_previous"))
    joined = numbered.join(F.broadcast(carried), F.col("customer_id").eqNullSafe(F.col("_c")) & (F.col("_range") == F.col("_r")), "left")
    previous = F.when(F.col("_seq") == 1, F.col("_carried_date")).otherwise(F.col("_previous"))
    return joined.select(
        "customer_id",
        "order_id",
        "order_date",
        (F.col("_seq") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("order_seq"),
        F.datediff("order_date", previous).cast("int").alias("days_since_previous"),
    )


def approx_distinct_customers(cleaned: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per market and month from HLL sketches.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch
    per group and task instead of every (group, customer) pair. Small groups
    stay in the sketch's exact list mode; large ones have a relative
    standard error of about 1.04 / sqrt(2^lg_config_k).
    """
    return (
        cleaned.filter(F.col("market").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("market", F.date_format("order_date_parsed", "yyyy-MM").alias("month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_delivery_time_quantiles(cleaned: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-time percentiles per shipping mode.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most n / accuracy.
    """
    agg = (
        cleaned.filter(F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(
            F.percentile_approx("delivery_time", list(probs), accuracy).alias("_q"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return agg.select(
        "shipping_mode",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("days"))).alias("z"),
        "rows",
    ).select("shipping_mode", F.col("z.p").alias("p"), F.col("z.days").cast("int").alias("days"), F.col("rows").cast("bigint"))


def late_arriving_lines(raw: DataFrame) -> DataFrame:
    """Lines by extract month and how long after shipping they reached an extract."""
    # Copies share (extract_file, line_no); only three columns cross the shuffle.
    lines = raw.select("extract_file", "line_no", "shipping_date").dropDuplicates(["extract_file", "line_no"])
    extract_day = F.to_date(F.regexp_extract("extract_file", r"(\d{8})", 1), "yyyyMMdd")
    lag = F.datediff(extract_day, written_date("shipping_date"))
    band = (
        F.when(written_date("shipping_date").isNull(), F.lit("undated"))
        .when(lag <= 2, F.lit("on_time"))
        .when(lag <= 30, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )
    return lines.groupBy(F.date_format(extract_day, "yyyy-MM").alias("extract_month"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def weather_delay_breakdown(enriched: DataFrame) -> DataFrame:
    """Delay rate by weather condition and temperature band."""
    band = (
        F.when(F.col("temp").isNull(), F.lit("unknown"))
        .when(F.col("temp") >= 30, F.lit("hot"))
        .when(F.col("temp") <= 10, F.lit("cold"))
        .otherwise(F.lit("mild"))
    )
    return (
        enriched.groupBy(F.col("weather").alias("condition"), band.alias("temp_band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("delayed_count"),
            F.avg("delivery_time").alias("avg_delivery_time"),
        )
        .withColumn("delay_rate", F.col("delayed_count") / F.col("rows"))
        .select("condition", "temp_band", "rows", "delayed_count", "delay_rate", "avg_delivery_time")
    )


def product_delay_leaderboard(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most late deliveries.

    Per-product totals are aggregated map-side; the top k are taken with a
    per-partition bounded sort and merged, never sorting all products.
    """
    per_product = enriched.groupBy("product_card_id").agg(
        F.min(F.struct("extract_file", "line_no", "product_name")).getField("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("delayed_count"),
    ).withColumn("delay_rate", F.col("delayed_count") / F.col("rows"))
    top = per_product.orderBy(F.desc("delayed_count"), F.desc("delay_rate"), F.asc("product_card_id")).limit(k)
    w = Window.orderBy(F.desc("delayed_count"), F.desc("delay_rate"), F.asc("product_card_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_card_id",
        "product_name",
        "rows",
        "delayed_count",
        "delay_rate",
    )


def customer_concentration(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Share of lines and sales held by the k largest customer accounts."""
    per_customer = cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("sales").cast("decimal(38,4)")).alias("_sales")
    )
    totals = cleaned.agg(
        F.count(F.lit(1)).alias("_all_rows"), F.sum(F.col("sales").cast("decimal(38,4)")).alias("_all_sales")
    ).first()
    top = per_customer.orderBy(F.desc("rows"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("customer_id"))
    all_rows = totals["_all_rows"]
    all_sales = float(totals["_all_sales"]) if totals["_all_sales"] is not None else None
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "rows",
        F.try_divide(F.col("rows"), F.lit(all_rows)).cast("double").alias("share_rows"),
        F.col("_sales").cast("double").alias("sales"),
        F.try_divide(F.col("_sales").cast("double"), F.lit(all_sales)).alias("share_sales"),
    )
