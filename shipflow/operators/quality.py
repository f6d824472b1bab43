"""Integrity and conformance checks, run as jobs that report violations.

Parquet tables do not enforce keys or constraints, so the declared rules
(primary keys, required columns, foreign keys, text lengths, numeric types)
are checked by aggregations that report counts instead of rejecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.columns import whole_number_text
from shipflow.schema import ITEM_KEY, text_limit


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_report(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """rows, NULL keys, repeated keys and excess rows of one table.

    Rows are counted per key (partially on the map side, so a key held by
    many rows costs one row per task in the shuffle), then one aggregation
    over the per-key counts yields every figure.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    repeated = ~F.col("_null") & (F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(repeated).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "null_keys", "repeated_keys", "excess_rows")


def not_null_report(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per required column with its NULL count, from one aggregation."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns])
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col("rows").cast("bigint").alias("rows"),
                        F.col(f"_n_{c}").cast("bigint").alias("null_rows"),
                    )
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.*")


def foreign_key_report(fact: DataFrame, column: str, dim: DataFrame, dim_key: str, relation: str) -> DataFrame:
    """NULL references, orphan rows and distinct orphan keys of one relation.

    One left join against the dimension's distinct keys marks each
    reference as NULL, found or orphaned; one aggregation counts them.
    """
    keys = dim.select(F.col(dim_key).alias("k")).distinct().withColumn("_found", F.lit(True))
    marked = fact.select(F.col(column).alias("k")).join(keys, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("_found").isNull()
    return marked.agg(
        F.count_if(F.col("k").isNull()).cast("bigint").alias("null_refs"),
        F.count_if(orphan).cast("bigint").alias("orphans"),
        F.count_distinct(F.when(orphan, F.col("k"))).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "null_refs", "orphans", "orphan_keys")


def conform_types_report(raw: DataFrame) -> DataFrame:
    """Text longer than its declared limit and non-finite doubles, per column.

    One aggregation over the raw lines computes every column's figures.
    """
    aggs = []
    rows = []
    for f in raw.schema.fields:
        name, typ = f.name, f.dataType.simpleString()
        if typ == "string":
            limit = text_limit(name)
            too_long = F.length(F.col(name)) > F.lit(limit)
            aggs += [F.count_if(too_long).alias(f"_t_{name}"), F.max(F.length(name)).alias(f"_m_{name}")]
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit("too_long").alias("problem"),
                    F.col(f"_t_{name}").cast("bigint").alias("rows"),
                    F.when(F.col(f"_t_{name}") > 0, F.col(f"_m_{name}")).cast("int").alias("max_length"),
                )
            )
        elif typ == "double":
            bad = F.isnan(name) | (F.abs(F.col(name)) == F.lit(float("inf")))
            aggs.append(F.count_if(bad).alias(f"_f_{name}"))
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit("not_finite").alias("problem"),
                    F.col(f"_f_{name}").cast("bigint").alias("rows"),
                    F.lit(None).cast("int").alias("max_length"),
                )
            )
    return raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*").filter(F.col("rows") > 0)


def duplicate_item_report(raw: DataFrame, key_cols: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Each item key on more than one line, with how its lines differ.

    Keys with one line are removed first by a semi join, so the comparison
    work touches only repeated keys. A column differs when its minimum and
    maximum differ or when it is NULL on some lines and set on others.
    """
    key_cols = list(key_cols)
    value_cols = list(raw.columns)
    normalized = raw.select(
        *[F.col(c).alias(f"_raw_{c}") for c in value_cols], *[whole_number_text(k).alias(k) for k in key_cols]
    )
    repeated = normalized.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    rows = normalized.join(repeated, [normalized[k].eqNullSafe(repeated[k]) for k in key_cols], "left_semi")
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*[F.col(f"_raw_{c}") for c in value_cols])).alias("variants"),
        F.min("_raw_extract_file").alias("first_file"),
        F.max("_raw_extract_file").alias("last_file"),
    ]
    for c in value_cols:
        rc = F.col(f"_raw_{c}")
        aggs += [
            (F.min(rc) != F.max(rc)).alias(f"_d_{c}"),
            ((F.count(rc) > 0) & (F.count(rc) < F.count(F.lit(1)))).alias(f"_z_{c}"),
        ]
    grouped = rows.groupBy(*key_cols).agg(*aggs)
    differs = F.array_compact(
        F.array(*[F.when(F.coalesce(F.col(f"_d_{c}"), F.lit(False)) | F.col(f"_z_{c}"), F.lit(c)) for c in value_cols])
    )
    return grouped.select(
        *key_cols,
        F.col("lines").cast("bigint"),
        (F.col("lines") - F.col("variants")).cast("bigint").alias("identical_repeats"),
        F.col("variants").cast("bigint"),
        "first_file",
        "last_file",
        F.sort_array(differs).alias("differs"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return _union(frames)
