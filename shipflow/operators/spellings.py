"""One name for all spellings of a market, place or product."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPELLED_COLUMNS = [
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
    "customer_country",
    "customer_state",
    "customer_city",
    "customer_segment",
    "department_name",
    "category_name",
    "product_name",
    "shipping_mode",
    "order_status",
]

# The characters with Unicode's White_Space property.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def spelling_key(text: str) -> str:
    """What all spellings of one name have in common.

    White space is trimmed and each run of it becomes one space; the rest is
    Unicode's canonical caseless matching, which ignores case and how an
    accented letter is encoded, but not the accent.
    """
    plain = _WHITE_SPACE.sub(" ", text).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", plain).casefold())


@F.pandas_udf(StringType())
def _spelling_key(texts: pd.Series) -> pd.Series:
    return texts.map(spelling_key)


def unify_spellings(lines: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS) -> DataFrame:
    """Each distinct text of each column with its rows, and the name it stands for with all of that name's rows.

    The name is the spelling with the most rows, the first in byte order among
    equals. NULL is no text; blank and empty texts are spellings of one name.
    Spark has no function for canonical caseless matching, so Python makes the
    keys, but only for the distinct texts that are left after counting.
    """
    texts = lines.select(*columns).unpivot([], list(columns), "column_name", "spelling").filter(F.col("spelling").isNotNull())
    counted = texts.groupBy("column_name", "spelling").agg(F.count("*").alias("rows"))
    same_name = Window.partitionBy("column_name", "_key")
    return (
        counted.withColumn("_key", _spelling_key("spelling"))
        .withColumn("name", F.first("spelling").over(same_name.orderBy(F.desc("rows"), "spelling")))
        .withColumn("name_rows", F.sum("rows").over(same_name))
        .select("column_name", "spelling", "rows", "name", "name_rows")
    )


def use_names(lines: DataFrame, names: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS) -> DataFrame:
    """The lines with every spelling replaced by its name; `names` comes from unify_spellings."""
    out = lines
    for column in columns:
        variants = names.filter((F.col("column_name") == column) & (F.col("spelling") != F.col("name")))
        out = out.join(variants.select(F.col("spelling").alias(column), F.col("name").alias("_name")), column, "left")
        out = out.withColumn(column, F.coalesce("_name", column)).drop("_name")
    return out.select(*lines.columns)
