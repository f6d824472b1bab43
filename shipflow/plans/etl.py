"""Daily ETL jobs: extracts -> raw staging -> cleaned -> enriched -> star schema.

Each job takes the folder holding the input tables and returns its output
rows. Jobs that publish tables write them under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.operators import declared
from shipflow.operators.incremental import FILES_PER_STEP, merge_dimension_keys, merge_first_lines
from shipflow.operators.masking import mask_customers
from shipflow.plans import inputs
from shipflow.schema import LINE_ORDER, RAW_SCHEMA
from shipflow.session import folder_key, materialize, new_run_path, work_path
from shipflow.sources.catalog import WAREHOUSE, define_table, point_table, reload_table, replace_table
from shipflow.sources.plain_csv import as_declared, inferred_types, read_plain_csv
from shipflow.sources.tables import read_marker, write_marker, write_parquet

RAW_TABLE = "staging.raw_delivery_data"
TYPES_TABLE = "staging.extract_types"
CLEANED_TABLE = "staging.cleaned_delivery_data"
AUDIT_TABLE = "staging.cleaning_audit"
LOOKUP_TABLE = "staging.weather_lookup"
ENRICHED_TABLE = "staging.enriched_data"
MASKED_TABLE = "masked.deliveries"

STAR_TABLES = [
    "dim_market",
    "dim_payment",
    "dim_time",
    "dim_customer",
    "dim_product",
    "dim_shipping",
    "dim_weather",
    "fact_shipments",
]


def ingest_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract lines unchanged into the raw staging table.

    Read with the declared schema; the table is truncated and refilled, so
    rerunning on the same input leaves the same table.
    """
    return reload_table(inputs.raw(spark, data_dir), RAW_TABLE)


def load_plain_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load plain CSV extracts into the raw staging table, each record numbered in its file.

    The types found in the texts are reported in the catalog's table
    staging.extract_types. Returns extract_file, row_no and the declared columns.
    """
    values = T.StructType([field for field in RAW_SCHEMA if field.name not in LINE_ORDER])
    texts = materialize(read_plain_csv(spark, folder), "plain_extracts")
    types = replace_table(inferred_types(texts, values.names), TYPES_TABLE)
    rows = as_declared(texts, values, types)
    reload_table(rows.withColumnRenamed("row_no", "line_no").select(RAW_SCHEMA.names), RAW_TABLE)
    return rows


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw lines into the cleaned staging table and record the per-rule audit.

    Fails on empty input.
    """
    folder = inputs.cleaning_folder(spark, data_dir)
    point_table(spark, AUDIT_TABLE, f"{folder}/audit")
    return point_table(spark, CLEANED_TABLE, f"{folder}/cleaned")


def mask_deliveries(spark: SparkSession, data_dir: str, secret: str | None = None, least_customers: int = 5) -> DataFrame:
    """Write a copy of the cleaned lines that hides who the customers are, named masked.deliveries in the catalog.

    Copies made with the same secret have the same pseudonyms and can be joined.
    Without one, a secret is drawn for this copy alone and kept nowhere.
    """
    path = new_run_path(spark, "masked")
    write_parquet(mask_customers(inputs.cleaned(spark, data_dir), secret or secrets.token_hex(32), least_customers), path)
    point_table(spark, MASKED_TABLE, path)
    return spark.read.parquet(path)


def enrich_deliveries_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach weather by rounded coordinate from the recorded lookups.

    The lookup result for each distinct needed coordinate is stored before
    the join; the enriched lines are written once as Parquet, which the
    staging table names.
    """
    point_table(spark, LOOKUP_TABLE, f"{inputs.lookup_folder(spark, data_dir)}/lookup")
    return point_table(spark, ENRICHED_TABLE, f"{inputs.enriched_folder(spark, data_dir)}/enriched")


def publish_star_schema(enriched: DataFrame, base: str, load_time: dt.datetime) -> dict[str, DataFrame]:
    """Write all eight tables to a fresh folder, then switch the current pointer.

    Old tables stay current until every new table is complete, so a stop or
    failure midway leaves the previous load in place; a rerun writes a new
    folder from the same input and yields identical tables.
    """
    spark = enriched.sparkSession
    run = new_run_path(spark, "star")

    def publish(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{run}/{name}")

    written = inputs.build_star(enriched, load_time, publish)
    write_marker(spark, f"{base}/CURRENT", run)
    return written


def current_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The last completely published star schema under ``base``."""
    run = read_marker(spark, f"{base}/CURRENT")
    if run is None:
        raise FileNotFoundError(f"no star schema published under {base}")
    return {name: spark.read.parquet(f"{run.strip()}/{name}") for name in STAR_TABLES}


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh of the warehouse tables; returns the fact.

    The eight tables are written as Parquet for each version of the input
    files. Only when all are complete do the warehouse tables switch to them,
    the fact last. A rerun on the same extracts finds them complete.
    """
    enrich_deliveries_weather(spark, data_dir)
    folder = inputs.star_folder(spark, data_dir)
    loaded = {name: point_table(spark, f"{WAREHOUSE}.{name}", f"{folder}/{name}") for name in STAR_TABLES}
    return loaded["fact_shipments"]


def load_declared_warehouse(spark: SparkSession, data_dir: str, database: str = "declared") -> DataFrame:
    """Load the star schema into tables with declared types; rows that break them go to a quarantine table.

    All tables are written to a new folder first and then defined anew over
    it, so a failed load leaves the last one in place and a repeated load
    doubles nothing. Returns the stored fact.
    """
    star = inputs.star(spark, data_dir)
    run = new_run_path(spark, "declared")
    judged = {name: declared.conform(name, star[name]) for name in STAR_TABLES}
    for name in STAR_TABLES:
        fact = name == "fact_shipments"
        rows = declared.fitting_facts(judged[name], judged) if fact else declared.fitting(judged[name])
        rows.write.parquet(f"{run}/{name}")
        declared.rejected(name, judged[name]).write.mode("append").parquet(f"{run}/quarantine")
    define_table(spark, f"{database}.quarantine", "table_name STRING, reason STRING, record STRING", f"{run}/quarantine")
    for name in STAR_TABLES:
        define_table(spark, f"{database}.{name}", declared.DECLARED_TABLES[name], f"{run}/{name}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.vw_ml_otd_dataset AS {declared.MODEL_VIEW.format(database)}")
    return spark.table(f"{database}.fact_shipments")


def load_time_parameter(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load the star schema with a stated load time; returns each dimension's rows and the stamp they carry.

    By default the load time is the midnight after the latest extract day, so
    a rerun or a backfill of the same extracts stamps all rows alike.
    """
    load_time = load_time or inputs.logical_load_time(inputs.raw(spark, data_dir))
    loaded = publish_star_schema(inputs.enriched(spark, data_dir), work_path(spark, "star", folder_key(data_dir)), load_time)
    counts = [
        loaded[name].agg(F.count("*").alias("row_count"), F.max("created_at").alias("created_at")).select(F.lit(name).alias("table_name"), "*")
        for name in STAR_TABLES
        if name != "fact_shipments"
    ]
    return reduce(DataFrame.union, counts)


def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table after writing the warehouse and enriched tables as Parquet and reading back."""
    enriched = enrich_deliveries_weather(spark, data_dir)
    base = work_path(spark, "star")
    publish_star_schema(enriched, base, inputs.logical_load_time(inputs.raw(spark, data_dir)))
    back = current_star(spark, base)
    back["enriched"] = write_parquet(enriched, work_path(spark, "parquet", "enriched_copy"))
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in back.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement of the cleaned lines over a table named delivery_raw; the
# tests compare clean_deliveries with it.
CLEANED_LINES_SQL = """
WITH ids AS (
  SELECT * REPLACE (
    CASE WHEN isnan(order_id) THEN NULL ELSE CAST(trunc(order_id) AS HUGEINT)::VARCHAR END AS order_id,
    CASE WHEN isnan(customer_id) THEN NULL ELSE CAST(trunc(customer_id) AS HUGEINT)::VARCHAR END AS customer_id,
    CASE WHEN isnan(product_card_id) THEN NULL ELSE CAST(trunc(product_card_id) AS HUGEINT)::VARCHAR END AS product_card_id)
  FROM delivery_raw),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product_card_id
                                 ORDER BY extract_file, line_no) AS rn
    FROM ids) WHERE rn = 1),
crit AS (
  SELECT * FROM firsts
  WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
    AND sales IS NOT NULL AND NOT isnan(sales)
    AND order_item_product_price IS NOT NULL AND NOT isnan(order_item_product_price)),
q AS (
  SELECT quantile_cont(profit_per_order, 0.25) AS q1, quantile_cont(profit_per_order, 0.75) AS q3
  FROM crit WHERE profit_per_order IS NOT NULL AND NOT isnan(profit_per_order)),
kept AS (
  SELECT crit.* FROM crit, q
  WHERE profit_per_order >= q1 - 100 * (q3 - q1) AND profit_per_order <= q3 + 10 * (q3 - q1)
    AND profit_per_order < sales),
parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(split_part(order_date, '+', 1)), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS order_date_parsed,
    TRY_CAST(regexp_extract(trim(split_part(shipping_date, '+', 1)), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS shipping_date_parsed
  FROM kept)
SELECT * EXCLUDE (order_date, shipping_date, payment_type),
  CASE WHEN upper(payment_type) IN ('CASH', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN upper(payment_type) END AS payment_type,
  CAST(label AS INTEGER) AS delivery_status_binary,
  CAST(shipping_date_parsed - order_date_parsed AS INTEGER) AS delivery_time,
  strftime(shipping_date_parsed, '%Y-%m-%d') || '_' || order_state AS weather_join_key
FROM parsed
WHERE shipping_date_parsed >= order_date_parsed
"""


def incremental_raw_merge(spark: SparkSession, data_dir: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Apply extract files in name order to the current item table; first line per key wins.

    Applied files are logged, so a restart resumes at the first unapplied
    file and reapplying a file changes nothing.
    """
    from shipflow.operators.cleaning import normalize_ids
    from shipflow.schema import ITEM_KEY

    lines = normalize_ids(inputs.raw(spark, data_dir), ITEM_KEY)
    state = work_path(spark, "incremental", "raw_items", folder_key(data_dir))
    merged = merge_first_lines(lines, ITEM_KEY, ["sales", "label", "payment_type"], state, files_per_step)
    return merged.select(*ITEM_KEY, "extract_file", "line_no", "sales", "label", "payment_type")


def incremental_dimension_keys(spark: SparkSession, data_dir: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Customer keys kept stable while extracts arrive day by day."""
    lines = inputs.enriched(spark, data_dir).select("customer_id", "extract_file", "line_no")
    state = work_path(spark, "incremental", "dim_customer", folder_key(data_dir))
    members = merge_dimension_keys(lines, "customer_id", state, files_per_step)
    return members.select(F.col("surrogate_key").alias("customer_key"), "customer_id", "first_file")


# CSV dialect of the extracts: header line, double quotes, embedded quotes
# doubled, values kept with their spaces, line breaks allowed in values.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# A file whose values may hold line breaks is read by one task, so none may grow with the input.
LINES_PER_CSV_FILE = 200_000


def write_extract_csv(df: DataFrame, path: str, lines_per_file: int = LINES_PER_CSV_FILE) -> None:
    """Write lines as headered CSV files of bounded size; NULL is an empty field, '' is a quoted empty value."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=lines_per_file).csv(path)


# Marker no written field equals: an unquoted empty field is NULL and a quoted
# empty field stays the empty string.
_NO_NULL_TEXT = "\u0000null\u0000"


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV extracts with the declared schema, no inference; a missing path fails."""
    return spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS).option("nullValue", _NO_NULL_TEXT).csv(path)


def delivery_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as a CSV extract and read them back with the declared schema."""
    path = f"{new_run_path(spark, 'csv_extract')}/extract"
    write_extract_csv(inputs.raw(spark, data_dir), path)
    return read_extract_csv(spark, path)
