"""Warehouse tables with declared types, lengths and required columns, and what to do with rows that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.operators.sequencing import number_by_line
from shipflow.operators.warehouse import DIM_KEYS, FACT_RELATIONS

# Each table's columns as they are declared. Columns of the star schema that no declaration names are left out.
DECLARED_TABLES = {
    "dim_time": """
        date_key INT NOT NULL, order_date TIMESTAMP_NTZ NOT NULL, year INT NOT NULL, month INT NOT NULL,
        quarter INT NOT NULL, week INT NOT NULL, day INT NOT NULL, created_at TIMESTAMP_NTZ""",
    "dim_customer": """
        customer_key BIGINT NOT NULL, customer_id DECIMAL(15,0) NOT NULL, order_customer_id DECIMAL(15,0),
        customer_segment VARCHAR(50), customer_city VARCHAR(100), customer_state VARCHAR(50),
        customer_country VARCHAR(100), customer_zipcode DECIMAL(10,0), created_at TIMESTAMP_NTZ""",
    "dim_product": """
        product_key BIGINT NOT NULL, product_card_id DECIMAL(15,0) NOT NULL, product_name VARCHAR(255),
        product_category_id DECIMAL(10,0), category_id DECIMAL(10,0), category_name VARCHAR(100),
        department_id DECIMAL(10,0), department_name VARCHAR(100), product_price DECIMAL(15,4), created_at TIMESTAMP_NTZ""",
    "dim_market": "market_key BIGINT NOT NULL, market VARCHAR(50) NOT NULL, order_region VARCHAR(50), created_at TIMESTAMP_NTZ",
    "dim_payment": "payment_key BIGINT NOT NULL, payment_type VARCHAR(50) NOT NULL, created_at TIMESTAMP_NTZ",
    "dim_shipping": """
        shipping_key BIGINT NOT NULL, shipping_mode VARCHAR(50) NOT NULL, order_city VARCHAR(100),
        order_state VARCHAR(50), created_at TIMESTAMP_NTZ""",
    "dim_weather": """
        weather_key BIGINT NOT NULL, composite_key VARCHAR(50), temp DECIMAL(5,2), humidity DECIMAL(5,2),
        weather VARCHAR(50), created_at TIMESTAMP_NTZ""",
    "fact_shipments": """
        fact_key BIGINT, date_key INT, customer_key BIGINT, product_key BIGINT, market_key BIGINT, payment_key BIGINT,
        shipping_key BIGINT, weather_key BIGINT, order_item_quantity INT, order_item_discount DECIMAL(15,4),
        order_item_discount_rate DECIMAL(5,4), order_item_product_price DECIMAL(15,4), order_item_profit_ratio DECIMAL(5,4),
        order_profit_per_order DECIMAL(15,4), profit_per_order DECIMAL(15,4), sales DECIMAL(15,4),
        sales_per_customer DECIMAL(15,4), order_status VARCHAR(50), delivery_status_binary INT, label INT,
        extract_file STRING, line_no BIGINT""",
}
# Declared columns that the star schema has under another name.
RENAMED = {"composite_key": "weather_join_key"}
MODEL_VIEW = """
SELECT f.label AS target_otd, f.order_item_quantity, f.sales, c.customer_segment, p.category_name AS product_category,
       m.market, s.shipping_mode, w.temp AS weather_temp, w.humidity AS weather_humidity
FROM {0}.fact_shipments f
JOIN {0}.dim_customer c ON f.customer_key = c.customer_key
JOIN {0}.dim_product p ON f.product_key = p.product_key
JOIN {0}.dim_market m ON f.market_key = m.market_key
JOIN {0}.dim_shipping s ON f.shipping_key = s.shipping_key
JOIN {0}.dim_weather w ON f.weather_key = w.weather_key
"""


def _typed(value: Column, given: str, wanted: T.DataType) -> tuple[Column, Column]:
    """A value in its declared type, and whether it doesn't fit. Numbers are rounded half away from zero; NaN is NULL."""
    if isinstance(wanted, T.VarcharType):
        return value.cast("string"), F.char_length(value) > wanted.length
    if given in ("double", "float"):
        value = F.when(~F.isnan(value), value)
    whole = isinstance(wanted, T.IntegerType | T.LongType)
    typed = (value.try_cast("decimal(38,0)") if whole else value).try_cast(wanted.simpleString())
    return typed, value.isNotNull() & typed.isNull()


def conform(table: str, rows: DataFrame) -> DataFrame:
    """The declared columns of a table's rows, with `reason` (NULL where the row fits) and `record`, the row as given in JSON."""
    given = dict(rows.dtypes)
    columns, faults = [], []
    for field in T.StructType.fromDDL(DECLARED_TABLES[table]):
        source = RENAMED.get(field.name, field.name)
        if source not in given:
            continue
        typed, unfit = _typed(F.col(source), given[source], field.dataType)
        columns.append(typed.alias(field.name))
        faults.append(F.when(unfit, F.lit(f"{field.name} does not fit {field.dataType.simpleString()}")))
        if not field.nullable:
            faults.append(F.when(typed.isNull() & ~F.coalesce(unfit, F.lit(False)), F.lit(f"{field.name} is missing")))
    reason = F.concat_ws("; ", *faults)
    return rows.select(*columns, F.when(reason != "", reason).alias("reason"), F.to_json(F.struct(*rows.columns)).alias("record"))


def fitting(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).drop("reason", "record")


def rejected(table: str, judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select(F.lit(table).alias("table_name"), "reason", "record")


def fitting_facts(judged: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fitting facts, numbered 1..N in line order. A key of a dimension row that was rejected becomes NULL.

    `dimensions` has the judged rows of each dimension.
    """
    facts = fitting(judged)
    for key, table in FACT_RELATIONS:
        # Rejected rows are few; most tables have none, and then the facts need no join.
        gone = dimensions[table].filter(F.col("reason").isNotNull()).select(F.col(DIM_KEYS[table]).alias("_gone"))
        if not gone.isEmpty():
            facts = facts.join(gone, F.col(key) == F.col("_gone"), "left")
            facts = facts.withColumn(key, F.when(F.col("_gone").isNull(), F.col(key))).drop("_gone")
    columns = [field.name for field in T.StructType.fromDDL(DECLARED_TABLES["fact_shipments"])]
    return number_by_line(facts, name="fact_key").withColumn("fact_key", F.col("fact_key").cast("bigint")).select(columns)
