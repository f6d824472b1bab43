"""Dashboard queries over the fact and its market, shipping and customer dimensions.

The dashboard's working table has one row per fact row with market, mode,
segment, order date (from the fact's date key, which is the shipping date)
and a delay flag in which -1, 0 and NULL labels all count as on time.
Grouped figures drop NULL groups; sums of nothing are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.columns import exact_sum, round2

VIEW_COLUMNS = [
    "extract_file",
    "line_no",
    "market",
    "shipping_mode",
    "customer_segment",
    "order_date",
    "sales",
    "profit_per_order",
    "order_item_quantity",
    "delayed",
]


def bi_fact_view(
    fact: DataFrame,
    dim_market: DataFrame | None = None,
    dim_shipping: DataFrame | None = None,
    dim_customer: DataFrame | None = None,
) -> DataFrame:
    """Fact rows with the dashboard's columns; a missing dimension leaves NULLs."""
    out = fact
    if dim_market is not None:
        out = out.join(dim_market.select("market_key", "market"), "market_key", "left")
    else:
        out = out.withColumn("market", F.lit(None).cast("string"))
    if dim_shipping is not None:
        out = out.join(dim_shipping.select("shipping_key", "shipping_mode"), "shipping_key", "left")
    else:
        out = out.withColumn("shipping_mode", F.lit(None).cast("string"))
    if dim_customer is not None:
        customers = dim_customer.select("customer_key", "customer_segment").dropDuplicates(["customer_key"])
        out = out.join(customers, "customer_key", "left")
    else:
        out = out.withColumn("customer_segment", F.lit(None).cast("string"))
    return out.select(
        "extract_file",
        "line_no",
        "market",
        "shipping_mode",
        "customer_segment",
        F.try_to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("order_date"),
        "sales",
        "profit_per_order",
        "order_item_quantity",
        F.when(F.col("delivery_status_binary") == 1, 1).otherwise(0).cast("int").alias("delayed"),
    )


def delayed_flag_from_label(label: str = "delivery_status_binary"):
    return F.when(F.col(label) == 1, 1).otherwise(0)


def filter_domains(view: DataFrame) -> DataFrame:
    """Values offered by the filters: markets, modes and the date range."""

    def ranked(col: str) -> DataFrame:
        values = view.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        # The distinct values of a category are few; one window task ranks them.
        w = Window.orderBy(F.col("value"))
        return values.select(F.lit(col if col == "market" else "shipping_mode").alias("kind"), "value", F.row_number().over(w).cast("int").alias("position"))

    bounds = view.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    dates = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("first_date").alias("kind"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("last_date").alias("kind"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("d")
    ).select("d.kind", "d.value", F.lit(1).alias("position")).filter(F.col("value").isNotNull())
    return ranked("market").unionByName(ranked("shipping_mode")).unionByName(dates)


def default_selection(view: DataFrame) -> DataFrame:
    """The dashboard's default filter: every known market and mode, the full date range.

    Selecting all known values of a column keeps exactly its non-NULL rows.
    """
    return view.filter(
        F.col("market").isNotNull() & F.col("shipping_mode").isNotNull() & F.col("order_date").isNotNull()
    )


def global_filters(view: DataFrame, markets=None, modes=None, date_from=None, date_to=None) -> DataFrame:
    """AND of two IN lists and an inclusive date range; empty or half-given means no filter."""
    out = view
    if markets:
        out = out.filter(F.col("market").isin(list(markets)))
    if modes:
        out = out.filter(F.col("shipping_mode").isin(list(modes)))
    if date_from is not None and date_to is not None:
        out = out.filter(F.col("order_date").between(F.lit(date_from), F.lit(date_to)))
    return out


def kpi_summary(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(exact_sum("profit_per_order"), F.lit(0.0)).alias("total_profit"),
        F.coalesce(F.sum("delayed"), F.lit(0)).cast("bigint").alias("delayed_count"),
    ).withColumn("on_time_rate", F.try_divide(F.col("rows") - F.col("delayed_count"), F.col("rows")).cast("double"))


def segment_summary(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(
            F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("total_sales"),
            F.coalesce(exact_sum("profit_per_order"), F.lit(0.0)).alias("total_profit"),
            F.count("order_item_quantity").alias("order_count"),
        )
        .orderBy(F.desc("order_count"), "customer_segment")
    )


def market_performance(view: DataFrame) -> DataFrame:
    """Per market totals and delay rate, with the rounded figures the table shows."""
    agg = (
        view.filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.sum(F.col("sales").cast("decimal(38,4)")).alias("_s"),
            F.sum(F.col("profit_per_order").cast("decimal(38,4)")).alias("_p"),
            F.count("order_item_quantity").alias("order_count"),
            F.sum("delayed").cast("bigint").alias("delayed_count"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    rate = F.try_divide(F.col("delayed_count"), F.col("_rows")).cast("double")
    return agg.select(
        "market",
        F.coalesce(F.bround("_s", 2), F.lit(0)).cast("double").alias("total_sales"),
        F.coalesce(F.bround("_p", 2), F.lit(0)).cast("double").alias("total_profit"),
        "order_count",
        "delayed_count",
        rate.alias("delay_rate"),
        round2(rate).alias("delay_rate_rounded"),
    )


def shipping_mode_analysis(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(
            round2(F.avg("sales")).alias("avg_sales"),
            round2(F.avg("profit_per_order")).alias("avg_profit"),
            F.count("order_item_quantity").alias("order_count"),
            F.try_divide(exact_sum("sales"), F.sum("order_item_quantity")).alias("sales_per_unit"),
        )
    )


def monthly_trend(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("total_sales"),
            F.coalesce(exact_sum("profit_per_order"), F.lit(0.0)).alias("total_profit"),
            F.avg("delayed").alias("delay_rate"),
            F.count("order_item_quantity").alias("order_count"),
        )
        .orderBy("month")
    )


def summary_statistics(view: DataFrame, columns=("sales", "profit_per_order", "order_item_quantity")) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    from shipflow.operators.quantiles import grouped_exact_quantiles

    long = view.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("x")
    ).select("x.*").filter(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    qs = grouped_exact_quantiles(long, ["column_name"], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return moments.join(qs, "column_name").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def value_histogram(view: DataFrame, column: str = "sales", bins: int = 20) -> DataFrame:
    """Equal-width bins over non-NULL values, empty bins kept, the max in the last bin."""
    vals = view.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    b = vals.agg(F.min("v").alias("a"), F.max("v").alias("b")).first()
    if b["a"] is None:
        return view.sparkSession.createDataFrame([], "bin int, lower_edge double, upper_edge double, rows bigint")
    lo, hi = float(b["a"]), float(b["b"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = vals.select(
        F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = view.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower_edge"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper_edge"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def formatted_market_report(perf: DataFrame) -> DataFrame:
    """Money as '$ 1,235' and rates as '12.00%'."""

    def money(c: str):
        return F.concat(F.lit("$ "), F.format_number(F.col(c), 0))

    return perf.select(
        "market",
        money("total_sales").alias("total_sales_text"),
        money("total_profit").alias("total_profit_text"),
        "order_count",
        "delayed_count",
        F.concat(F.format_number(F.col("delay_rate_rounded") * 100, 2), F.lit("%")).alias("delay_rate_text"),
    )


def delay_rate_rollup(view: DataFrame) -> DataFrame:
    """Delay rates for every subset of (market, shipping_mode, year)."""
    keys = ["market", "shipping_mode", F.year("order_date").cast("int").alias("year")]
    # The cube repeats its input eight times: give it one row per finest group.
    finest = view.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum("delayed").alias("_delayed"))
    cube = finest.cube("market", "shipping_mode", "year").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_rows").alias("rows"),
        F.sum("_delayed").cast("bigint").alias("delayed_count"),
    )
    level = 3 - F.bit_count(F.col("_gid"))
    return cube.select(
        "market",
        "shipping_mode",
        "year",
        level.cast("int").alias("grouping_level"),
        "rows",
        "delayed_count",
        (F.col("delayed_count") / F.col("rows")).alias("delay_rate"),
    )


def market_mode_delay_matrix(view: DataFrame, modes=("Standard Class", "Second Class", "First Class", "Same Day")) -> DataFrame:
    """Delay rate of each market under each mode, one column per mode, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in modes:
        name = m.lower().replace(" ", "_")
        is_m = F.col("shipping_mode") == F.lit(m)
        aggs.append(F.try_divide(F.sum(F.when(is_m, F.col("delayed"))), F.count_if(is_m)).cast("double").alias(name))
    return view.filter(F.col("market").isNotNull()).groupBy("market").agg(*aggs)


def cumulative_market_sales(view: DataFrame) -> DataFrame:
    """Monthly sales per market with a running total and the year-to-date total."""
    monthly = (
        view.filter(F.col("market").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("market", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.coalesce(F.sum(F.col("sales").cast("decimal(38,4)")), F.lit(0)).alias("_s"))
    )
    # One row per market and month: windows over this small table are cheap.
    running = Window.partitionBy("market").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("market", F.substring("month", 1, 4)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "market",
        "month",
        F.col("_s").cast("double").alias("month_sales"),
        F.sum("_s").over(running).cast("double").alias("running_sales"),
        F.sum("_s").over(ytd).cast("double").alias("ytd_sales"),
    )


def saved_filter_kpis(view: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline figures of every saved filter, without pairing filters with rows.

    Fact rows are first reduced to cells of (market, mode, order date), whose
    number is bounded by the domains, not by the rows; the cube of the
    cells holds every "all values" level. Each filter then becomes equi-join
    keys: one per listed market and mode (or the cube's all-level), and for a
    date range one per month it spans, so the range join touches only the
    cells inside those months.
    """
    cells = view.groupBy("market", "shipping_mode", "order_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("sales").cast("decimal(38,4)")).alias("sales"),
        F.sum(F.col("profit_per_order").cast("decimal(38,4)")).alias("profit"),
        F.sum("delayed").alias("delayed"),
    )
    cube = (
        cells.cube("market", "shipping_mode", "order_date")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("rows").alias("rows"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            F.sum("delayed").alias("delayed"),
        )
        .withColumn("month", F.trunc("order_date", "month"))
    )
    has_m = F.coalesce(F.size("markets") > 0, F.lit(False))
    has_s = F.coalesce(F.size("shipping_modes") > 0, F.lit(False))
    has_d = F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
    # grouping_id bits: market 4, shipping_mode 2, order_date 1 (1 = all values).
    gid = (
        F.when(has_m, 0).otherwise(4) + F.when(has_s, 0).otherwise(2) + F.when(has_d, 0).otherwise(1)
    )
    months = F.when(
        has_d,
        F.when(
            F.col("date_from") <= F.col("date_to"),
            F.sequence(F.trunc("date_from", "month"), F.trunc("date_to", "month"), F.expr("interval 1 month")),
        ).otherwise(F.array().cast("array<date>")),
    ).otherwise(F.array(F.lit(None).cast("date")))
    keys = (
        filters.select(
            "filter_id",
            "date_from",
            "date_to",
            gid.alias("gid"),
            F.when(has_m, F.array_distinct(F.array_compact("markets"))).otherwise(F.array(F.lit(None).cast("string"))).alias("_m"),
            F.when(has_s, F.array_distinct(F.array_compact("shipping_modes"))).otherwise(F.array(F.lit(None).cast("string"))).alias("_s"),
            months.alias("_mo"),
        )
        .select("filter_id", "date_from", "date_to", "gid", F.explode("_m").alias("market"), "_s", "_mo")
        .select("filter_id", "date_from", "date_to", "gid", "market", F.explode("_s").alias("shipping_mode"), "_mo")
        .select("filter_id", "date_from", "date_to", "gid", "market", "shipping_mode", F.explode("_mo").alias("month"))
    )
    c = cube.alias("c")
    k = keys.alias("k")
    cond = (
        (F.col("c.gid") == F.col("k.gid"))
        & F.col("c.market").eqNullSafe(F.col("k.market"))
        & F.col("c.shipping_mode").eqNullSafe(F.col("k.shipping_mode"))
        & F.col("c.month").eqNullSafe(F.col("k.month"))
    )
    matched = (
        k.join(c, cond, "inner")
        .filter(F.col("k.month").isNull() | F.col("c.order_date").between(F.col("k.date_from"), F.col("k.date_to")))
        .groupBy(F.col("k.filter_id").alias("filter_id"))
        .agg(
            F.sum("c.rows").alias("rows"),
            F.sum("c.sales").alias("sales"),
            F.sum("c.profit").alias("profit"),
            F.sum("c.delayed").alias("delayed"),
        )
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    delayed = F.coalesce(F.col("delayed"), F.lit(0)).cast("bigint")
    return filters.select("filter_id").join(matched, "filter_id", "left").select(
        "filter_id",
        rows.alias("rows"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("total_sales"),
        F.coalesce(F.col("profit"), F.lit(0)).cast("double").alias("total_profit"),
        delayed.alias("delayed_count"),
        F.try_divide(rows - delayed, rows).cast("double").alias("on_time_rate"),
    )
