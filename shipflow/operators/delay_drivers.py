"""Combinations of shipment traits that run late more often than their parts explain."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

TRAITS = ["customer_segment", "department_name", "shipping_mode", "market", "order_region", "is_peak_month", "is_weekend", "is_hot", "is_cold"]


def delay_drivers(rows: DataFrame, traits: Sequence[str] = TRAITS, most_traits: int = 3, least_percent: int = 1) -> DataFrame:
    """Each combination of up to ``most_traits`` trait values that holds for enough rows, with its delay rate and excess.

    A trait that is not part of the combination is NULL; a row's own NULL is no
    value and belongs to no combination. The excess is the delay rate minus the
    highest one among the combinations with one trait fewer, or minus that of
    all rows for a single trait.

    Rows are first counted per distinct set of trait values, and only these
    counts are rolled up. What is left is small whatever the input: for the same
    traits, at most 100 / ``least_percent`` combinations can hold for enough rows.
    """
    traits = list(traits)
    counts = rows.groupBy(*traits).agg(F.count("*").alias("rows"), F.count_if(F.col("is_delayed") == 1).alias("delayed"))
    counts = materialize(counts, "trait_counts")
    total = counts.agg(F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed")).first()
    chosen = [list(c) for k in range(1, most_traits + 1) for c in combinations(traits, k)]
    summed = counts.groupingSets(chosen, *traits).agg(
        F.sum("rows").alias("rows"), F.sum("delayed").alias("delayed"), F.bit_count(F.grouping_id()).alias("_open")
    )
    values = sum((F.col(t).isNotNull().cast("int") for t in traits), F.lit(0))
    listed = summed.filter((values == len(traits) - F.col("_open")) & (F.col("rows") * 100 >= (total["rows"] or 0) * least_percent))
    listed = listed.select(*traits, "rows", "delayed", (F.col("delayed") / F.col("rows")).alias("delay_rate"))
    listed = materialize(listed.withColumn("_traits", F.struct(*traits)), "trait_combinations")

    # Whatever holds for a combination's rows holds for enough rows without one of its traits too, so all parts are listed.
    parts = [F.when(F.col(t).isNotNull(), F.struct(*[F.lit(None).cast(d).alias(c) if c == t else F.col(c) for c, d in rows.select(*traits).dtypes])) for t in traits]
    parts = listed.select(F.col("_traits").alias("_whole"), F.explode(F.array_compact(F.array(*parts))).alias("_traits"))
    best = parts.join(listed.select("_traits", "delay_rate"), "_traits").groupBy("_whole").agg(F.max("delay_rate").alias("_best"))
    overall = F.lit(total["delayed"] / total["rows"] if total["rows"] else None).cast("double")
    return listed.join(best, F.col("_traits") == F.col("_whole"), "left").select(
        *traits, "rows", "delayed", "delay_rate", (F.col("delay_rate") - F.coalesce("_best", overall)).alias("excess")
    )
