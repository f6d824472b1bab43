"""Reports on the raw extracts and the cleaning rules.

These jobs explain what cleaning does to a day's extracts: how IDs are
normalised, which line wins per item key, where the profit fences lie and
which lines they reject, how dates and payment types parse, and how raw
values conform to the declared staging schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions.columns import allowed_payment_type, whole_number_text
from shipflow.operators import cleaning, quality
from shipflow.operators.quantiles import grouped_exact_quantiles
from shipflow.operators.refreshes import replay_refreshes
from shipflow.operators.warehouse import DIM_KEYS, FACT_RELATIONS
from shipflow.plans import inputs
from shipflow.schema import ID_COLUMNS, ITEM_KEY


def normalize_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's eight double IDs as text of their whole-number part."""
    raw = inputs.raw(spark, data_dir)
    return raw.select("extract_file", "line_no", *[whole_number_text(c).alias(c) for c in ID_COLUMNS])


def first_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each item key and how many lines carry the key."""
    raw = cleaning.normalize_ids(inputs.raw(spark, data_dir), ITEM_KEY)
    return cleaning.first_line_per_key(raw)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, how the figures would change if an item's last line replaced its first."""
    return cleaning.correction_impact(inputs.raw(spark, data_dir))


# DuckDB statement of the same over delivery_raw.
CORRECTION_IMPACT_SQL = """
WITH lines AS (
  SELECT extract_file, line_no, market, sales, label, payment_type, shipping_date,
         [CASE WHEN NOT isnan(id) THEN CAST(trunc(id) AS HUGEINT) END FOR id IN [order_id, customer_id, product_card_id]] AS item
  FROM delivery_raw),
items AS (
  SELECT arg_min(lines, (extract_file, line_no)) AS kept, arg_max(lines, (extract_file, line_no)) AS latest
  FROM lines GROUP BY item)
SELECT kept.market AS market, count(*) AS items,
  count(*) FILTER (kept.sales IS DISTINCT FROM latest.sales OR kept.label IS DISTINCT FROM latest.label
    OR kept.payment_type IS DISTINCT FROM latest.payment_type OR kept.shipping_date IS DISTINCT FROM latest.shipping_date) AS corrected_items,
  coalesce(sum(kept.sales::DECIMAL(20, 4)) FILTER (NOT isnan(kept.sales)), 0)::DOUBLE AS kept_sales,
  coalesce(sum(latest.sales::DECIMAL(20, 4)) FILTER (NOT isnan(latest.sales)), 0)::DOUBLE AS latest_sales,
  count(*) FILTER (kept.label = 1) AS kept_delayed, count(*) FILTER (latest.label = 1) AS latest_delayed
FROM items GROUP BY kept.market
"""


def _survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left after first-per-key and the NULL check, as cleaning sees them."""
    return cleaning.drop_null_critical(inputs.first_lines(spark, data_dir))


def profit_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of profit and the asymmetric outlier fences."""
    q = grouped_exact_quantiles(
        _survivors(spark, data_dir).withColumn("_all", F.lit(0)), ["_all"], "profit_per_order", {"q1": 0.25, "q3": 0.75}
    )
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "n",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(cleaning.LOWER_FENCE) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(cleaning.UPPER_FENCE) * iqr).alias("upper_fence"),
    )


def profit_rule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the profit rules drop: 'outlier' beyond the fences, else 'margin'."""
    survivors = _survivors(spark, data_dir)
    fences = cleaning.profit_fences(survivors)
    inside = F.coalesce(cleaning.within_fences(fences), F.lit(False))  # a missing profit lies outside
    reason = F.when(~inside, F.lit("outlier")).when(~cleaning.margin_ok(), F.lit("margin"))
    return (
        survivors.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("extract_file", "line_no", "profit_per_order", "sales", "reason")
    )


def parse_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dates, their order, delivery days and the weather key of every raw line."""
    parsed = cleaning.parse_dates(inputs.raw(spark, data_dir))
    return parsed.select(
        "extract_file",
        "line_no",
        "order_date_parsed",
        "shipping_date_parsed",
        cleaning.temporal_ok().alias("temporal_ok"),
        cleaning.delivery_days().alias("delivery_time"),
        cleaning.weather_join_key().alias("weather_join_key"),
    )


def payment_type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payment type, what cleaning maps it to, and its line count."""
    raw = inputs.raw(spark, data_dir)
    return raw.groupBy("payment_type").agg(F.count(F.lit(1)).alias("lines")).select(
        "payment_type", allowed_payment_type("payment_type").alias("cleaned"), "lines"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and left per cleaning rule, in order."""
    return inputs.cleaning_audit(spark, data_dir)


def replay_daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the full refresh of each extract file loaded, and how that differs from the refresh before."""
    return replay_refreshes(inputs.raw(spark, data_dir), inputs.first_lines(spark, data_dir))


def conform_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-length and finite-number violations per raw column."""
    return quality.conform_types_report(inputs.raw(spark, data_dir))


def duplicate_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys on more than one raw line, with how their lines differ."""
    return quality.duplicate_item_report(inputs.raw(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys in every warehouse table and in the raw item key."""
    star = inputs.star(spark, data_dir)
    parts = [quality.primary_key_report(star[name], [key], name) for name, key in DIM_KEYS.items()]
    parts.append(quality.primary_key_report(star["fact_shipments"], ["extract_file", "line_no"], "fact_shipments"))
    parts.append(quality.primary_key_report(inputs.raw(spark, data_dir), ITEM_KEY, "delivery_raw"))
    return quality.union_all(parts)


# Columns the warehouse schema declares NOT NULL.
REQUIRED_COLUMNS = {
    "fact_shipments": ["date_key"],
    "dim_time": ["order_date", "year", "month", "quarter", "week", "day"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_card_id"],
    "dim_market": ["market"],
    "dim_payment": ["payment_type"],
    "dim_shipping": ["shipping_mode"],
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of the warehouse tables."""
    star = inputs.star(spark, data_dir)
    return quality.union_all([quality.not_null_report(star[t], cols, t) for t, cols in REQUIRED_COLUMNS.items()])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a matching dimension row, per relation."""
    star = inputs.star(spark, data_dir)
    fact = star["fact_shipments"]
    return quality.union_all(
        [quality.foreign_key_report(fact, col, star[dim], DIM_KEYS[dim], f"{col}->{dim}") for col, dim in FACT_RELATIONS]
    )


# Thresholds the data governance rules set for a day's extract.
QUALITY_THRESHOLDS = {"completeness": 0.95, "validity": 0.98, "consistency": 0.99}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, validity and consistency of the extract against fixed thresholds."""
    raw = inputs.raw(spark, data_dir)
    firsts = cleaning.parse_dates(inputs.first_lines(spark, data_dir))
    complete = cleaning.critical_ok(firsts)
    valid = cleaning.margin_ok() & cleaning.temporal_ok() & allowed_payment_type("payment_type").isNotNull()
    shares = firsts.agg(
        F.try_divide(F.count_if(complete), F.count(F.lit(1))).alias("completeness"),
        F.try_divide(F.count_if(complete & valid), F.count_if(complete)).alias("validity"),
    )
    star = inputs.star(spark, data_dir)
    fact = star["fact_shipments"]
    flagged = fact
    all_found = F.lit(True)
    for col, dim in FACT_RELATIONS:
        keys = star[dim].select(F.col(DIM_KEYS[dim]).alias(col)).distinct().withColumn(f"_in_{col}", F.lit(True))
        flagged = flagged.join(keys, col, "left")
        all_found = all_found & (F.col(col).isNull() | F.col(f"_in_{col}").isNotNull())
    consistency = flagged.agg(F.try_divide(F.count_if(all_found), F.count(F.lit(1))).alias("consistency"))
    rows = []
    for name, df in [("completeness", shares), ("validity", shares), ("consistency", consistency)]:
        rows.append(
            df.select(
                F.lit(name).alias("measure"),
                F.col(name).cast("double").alias("value"),
                F.lit(QUALITY_THRESHOLDS[name]).alias("threshold"),
                F.coalesce(F.col(name) >= F.lit(QUALITY_THRESHOLDS[name]), F.lit(False)).alias("passed"),
            )
        )
    return quality.union_all(rows)


# DuckDB statements of these reports over a table named delivery_raw; the
# tests compare each job with its statement.
_IDS_SQL = """
  SELECT *,
    CASE WHEN isnan(order_id) THEN NULL ELSE CAST(trunc(order_id) AS HUGEINT)::VARCHAR END AS oid,
    CASE WHEN isnan(customer_id) THEN NULL ELSE CAST(trunc(customer_id) AS HUGEINT)::VARCHAR END AS cid,
    CASE WHEN isnan(product_card_id) THEN NULL ELSE CAST(trunc(product_card_id) AS HUGEINT)::VARCHAR END AS pid
  FROM delivery_raw
"""

FIRST_ITEM_LINES_SQL = f"""
WITH ids AS ({_IDS_SQL})
SELECT oid AS order_id, cid AS customer_id, pid AS product_card_id,
       min(extract_file) AS extract_file,
       arg_min(line_no, (extract_file, line_no)) AS line_no,
       count(*) AS lines
FROM ids GROUP BY oid, cid, pid
"""

PROFIT_IQR_FENCES_SQL = f"""
WITH ids AS ({_IDS_SQL}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid, cid, pid ORDER BY extract_file, line_no) rn FROM ids) WHERE rn = 1),
crit AS (SELECT * FROM firsts WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
         AND sales IS NOT NULL AND NOT isnan(sales)
         AND order_item_product_price IS NOT NULL AND NOT isnan(order_item_product_price)),
q AS (SELECT count(profit_per_order) AS n, quantile_cont(profit_per_order, 0.25) AS q1, quantile_cont(profit_per_order, 0.75) AS q3
      FROM crit WHERE profit_per_order IS NOT NULL AND NOT isnan(profit_per_order))
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 100 * (q3 - q1) AS lower_fence, q3 + 10 * (q3 - q1) AS upper_fence FROM q
"""

PAYMENT_TYPE_DOMAIN_SQL = """
SELECT payment_type,
       CASE WHEN upper(payment_type) IN ('CASH', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN upper(payment_type) END AS cleaned,
       count(*) AS lines
FROM delivery_raw GROUP BY payment_type
"""

PARSE_DELIVERY_DATES_SQL = """
WITH p AS (
  SELECT extract_file, line_no, order_state,
    TRY_CAST(regexp_extract(trim(split_part(order_date, '+', 1)), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS o,
    TRY_CAST(regexp_extract(trim(split_part(shipping_date, '+', 1)), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS s
  FROM delivery_raw)
SELECT extract_file, line_no, o AS order_date_parsed, s AS shipping_date_parsed,
       coalesce(s >= o, false) AS temporal_ok,
       CASE WHEN s >= o THEN CAST(s - o AS INTEGER) END AS delivery_time,
       strftime(s, '%Y-%m-%d') || '_' || order_state AS weather_join_key
FROM p
"""
