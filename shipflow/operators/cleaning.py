"""Cleaning of raw extract lines into the cleaned staging shape.

The rules run in a fixed order, and the order changes the result:
first line per item key, then the NULL check, then the profit fences
(computed over the lines that survived so far), then the margin rule, then
the date order. Each step is a DataFrame -> DataFrame function so it can be
reused on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.columns import (
    allowed_payment_type,
    exact_sum,
    label_as_int,
    missing,
    nan_to_null,
    whole_number_text,
    written_date,
)
from shipflow.operators.quantiles import exact_quantiles
from shipflow.schema import CRITICAL_COLUMNS, ITEM_KEY, LINE_ORDER, RAW_NAMES
from shipflow.session import materialize

# Outlier fences: q1 - LOWER_FENCE * iqr and q3 + UPPER_FENCE * iqr.
LOWER_FENCE = 100.0
UPPER_FENCE = 10.0


def normalize_ids(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace double IDs by text of their whole-number part; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: whole_number_text(c) for c in present})


MOST_REPEATS_SENT = 5_000_000  # hashes, some 400 MB on each machine


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def repeated_keys(df: DataFrame, keys: Sequence[str] = ITEM_KEY) -> DataFrame:
    """The 64-bit hashes (_r) that several rows' keys have."""
    return df.groupBy(_key_hash(keys).alias("_r")).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_r")


def split_by_repeats(
    df: DataFrame, keys: Sequence[str], most_sent: int = MOST_REPEATS_SENT, repeats: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and all rows of the other keys; NULL key parts equal each other.

    Keys are told apart by a 64-bit hash, so a key that occurs once may be among
    the others, but never the reverse. Few keys repeat: their hashes are sent to
    the rows, which then stay in place. Only more than ``most_sent`` are not.
    ``repeats`` has the stored ``repeated_keys`` if they are known.
    """
    if repeats is None:
        repeats = materialize(repeated_keys(df, keys), "repeated_keys")
    if repeats.count() <= most_sent:
        repeats = F.broadcast(repeats)
    same = _key_hash(keys) == F.col("_r")
    return df.join(repeats, same, "left_anti"), df.join(repeats, same, "left_semi")


def first_of_several(several: DataFrame, keys: Sequence[str] = ITEM_KEY, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """The first row per key in ``order``, reduced inside every map task before the shuffle, however many rows a key has.

    The struct's leading fields are the order columns, so its minimum is the first row.
    """
    rest = [c for c in several.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    return several.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*").select(*several.columns)


def first_per_key(df: DataFrame, keys: Sequence[str] = ITEM_KEY, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Keep the first row per key in ``order``; NULL key parts equal each other.

    Rows of keys that occur once pass as they are.
    """
    single, several = split_by_repeats(df, keys)
    return single.unionByName(first_of_several(several, keys, order))


def correction_impact(lines: DataFrame) -> DataFrame:
    """Per market, what the figures are with each item's first line and what they would be with its last.

    An item stays in the market of its first line. Lines delivered twice change nothing.
    """
    figures = ["market", "sales", "label", "payment_type", "shipping_date"]
    single, several = split_by_repeats(normalize_ids(lines, ITEM_KEY).select(*ITEM_KEY, *LINE_ORDER, *figures), ITEM_KEY)
    line = F.struct(*LINE_ORDER, *figures)
    both = single.select(line.alias("kept"), line.alias("latest")).unionByName(
        several.groupBy(*ITEM_KEY).agg(F.min(line).alias("kept"), F.max(line).alias("latest")).drop(*ITEM_KEY)
    )
    # Spark takes NaN as equal to NaN.
    same = reduce(Column.__and__, [F.col(f"kept.{c}").eqNullSafe(F.col(f"latest.{c}")) for c in figures[1:]])
    return both.groupBy(F.col("kept.market").alias("market")).agg(
        F.count("*").alias("items"),
        F.count_if(~same).alias("corrected_items"),
        *[F.coalesce(exact_sum(nan_to_null(f"{which}.sales")), F.lit(0.0)).alias(f"{which}_sales") for which in ("kept", "latest")],
        *[F.count_if(F.col(f"{which}.label") == 1).alias(f"{which}_delayed") for which in ("kept", "latest")],
    )


def first_line_per_key(df: DataFrame, keys: Sequence[str] = ITEM_KEY, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per key with the position of its first line and its line count."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("lines"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order], "lines")
    )


def critical_ok(df: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS):
    """True when none of the columns is missing (NULL, or NaN for doubles)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~(missing(c) if types[c] in ("double", "float") else F.col(c).isNull())
    return cond


def drop_null_critical(df: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    return df.filter(critical_ok(df, cols))


@dataclass(frozen=True)
class Fences:
    n: int
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - LOWER_FENCE * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + UPPER_FENCE * self.iqr


def profit_fences(df: DataFrame, column: str = "profit_per_order") -> Fences:
    """Exact interpolated quartiles of the column and the asymmetric fences."""
    n, (q1, q3) = exact_quantiles(df, column, [0.25, 0.75])
    return Fences(n, q1, q3)


def within_fences(fences: Fences, column: str = "profit_per_order"):
    """Both fences inclusive; NULL or NaN profit is outside."""
    c = F.col(column)
    if fences.n == 0:
        return F.lit(False)
    return (c >= F.lit(fences.lower)) & (c <= F.lit(fences.upper)) & ~F.isnan(c)


def margin_ok(profit: str = "profit_per_order", sales: str = "sales"):
    return F.coalesce(F.col(profit) < F.col(sales), F.lit(False))


def parse_dates(df: DataFrame) -> DataFrame:
    """Add order_date_parsed and shipping_date_parsed (written calendar dates)."""
    return df.withColumns(
        {
            "order_date_parsed": written_date("order_date"),
            "shipping_date_parsed": written_date("shipping_date"),
        }
    )


def temporal_ok():
    """Shipping on or after ordering; a missing date is not valid."""
    return F.coalesce(F.col("shipping_date_parsed") >= F.col("order_date_parsed"), F.lit(False))


def delivery_days():
    return F.when(temporal_ok(), F.datediff("shipping_date_parsed", "order_date_parsed"))


def weather_join_key():
    """yyyy-MM-dd of the shipping date, '_', destination state; NULL if either is."""
    return F.concat(F.date_format("shipping_date_parsed", "yyyy-MM-dd"), F.lit("_"), F.col("order_state"))


def derive_columns(df: DataFrame) -> DataFrame:
    """Payment whitelist, integer label, delivery days and the weather key."""
    return df.withColumns(
        {
            "payment_type": allowed_payment_type("payment_type"),
            "delivery_status_binary": label_as_int("label"),
            "delivery_time": delivery_days(),
            "weather_join_key": weather_join_key(),
        }
    )


CLEANED_EXTRA = [
    "order_date_parsed",
    "shipping_date_parsed",
    "delivery_status_binary",
    "delivery_time",
    "weather_join_key",
]
CLEANED_COLUMNS = [c for c in RAW_NAMES if c not in ("order_date", "shipping_date")] + CLEANED_EXTRA


def dedupe(raw: DataFrame) -> DataFrame:
    """Normalized item IDs, first line per item key."""
    return first_per_key(normalize_ids(raw, ITEM_KEY))


def clean_from_deduped(deduped: DataFrame, fences: Fences) -> DataFrame:
    """The remaining rules, applied to first-per-key lines with known fences."""
    kept = drop_null_critical(deduped).filter(within_fences(fences) & margin_ok())
    out = derive_columns(parse_dates(kept)).filter(F.col("delivery_time").isNotNull())
    return out.select(*CLEANED_COLUMNS)


def clean_and_audit(raw: DataFrame, deduped: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned lines and the per-rule audit, sharing one deduplication.

    The first-per-key lines feed the fences, the cleaned output and the
    audit, so they are stored once rather than found anew by each; `deduped`
    has them if they already are. Fails on empty input.
    """
    if raw.isEmpty():
        raise ValueError("no raw delivery lines to clean")
    if deduped is None:
        deduped = materialize(dedupe(raw), "first_lines")
    fences = profit_fences(drop_null_critical(deduped))
    return clean_from_deduped(deduped, fences), cleaning_audit(raw, deduped, fences)


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Raw lines -> cleaned lines. Fails on empty input."""
    return clean_and_audit(raw)[0]


def cleaning_audit(raw: DataFrame, deduped: DataFrame | None = None, fences: Fences | None = None) -> DataFrame:
    """Rows removed and left per cleaning rule, in rule order.

    Two aggregations: one over the input, one over the deduplicated lines
    with a flag per rule, so every step's figures come from a single pass.
    """
    if deduped is None:
        deduped = dedupe(raw)
    if fences is None:
        fences = profit_fences(drop_null_critical(deduped))
    flagged = derive_columns(parse_dates(deduped)).withColumns(
        {
            "_crit": critical_ok(deduped),
            "_fence": within_fences(fences),
            "_margin": margin_ok(),
            "_dates": F.col("delivery_time").isNotNull(),
            "_parse_fail": F.col("order_date_parsed").isNull() | F.col("shipping_date_parsed").isNull(),
        }
    )
    raw_flags = parse_dates(raw).select(
        (F.col("order_date_parsed").isNull() | F.col("shipping_date_parsed").isNull()).alias("_parse_fail"),
        allowed_payment_type("payment_type").alias("payment_type"),
    )
    first_row = raw_flags.agg(
        F.count(F.lit(1)).alias("left"),
        F.count_if("_parse_fail").alias("pf"),
        F.size(F.collect_set("payment_type")).alias("pt"),
    )
    conds = [
        F.lit(True),
        F.col("_crit"),
        F.col("_crit") & F.col("_fence"),
        F.col("_crit") & F.col("_fence") & F.col("_margin"),
        F.col("_crit") & F.col("_fence") & F.col("_margin") & F.col("_dates"),
    ]
    aggs = []
    for i, c in enumerate(conds):
        aggs += [
            F.count_if(c).alias(f"left{i}"),
            F.count_if(c & F.col("_parse_fail")).alias(f"pf{i}"),
            # At most the four accepted types, so a set is small and no row is repeated per count.
            F.size(F.collect_set(F.when(c, F.col("payment_type")))).alias(f"pt{i}"),
        ]
    steps = flagged.agg(*aggs)
    names = ["first_per_key", "null_critical", "profit_outlier", "margin", "date_order"]
    stacked = steps.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 2).alias("step_no"),
                        F.lit(name).alias("step"),
                        F.col(f"left{i}").alias("left"),
                        F.col(f"pf{i}").alias("pf"),
                        F.col(f"pt{i}").alias("pt"),
                    )
                    for i, name in enumerate(names)
                ]
            )
        ).alias("s")
    ).select("s.*")
    first = first_row.select(F.lit(1).alias("step_no"), F.lit("input").alias("step"), "left", "pf", "pt")
    allsteps = first.unionByName(stacked)
    # Six rows: an unpartitioned window is the natural way to difference them.
    prev = Window.orderBy("step_no")
    return allsteps.select(
        F.col("step_no").cast("int").alias("step_no"),
        "step",
        F.coalesce(F.lag("left").over(prev) - F.col("left"), F.lit(0)).cast("bigint").alias("rows_removed"),
        F.col("left").cast("bigint").alias("rows_left"),
        F.col("pf").cast("bigint").alias("parse_failures"),
        F.col("pt").cast("bigint").alias("payment_types"),
    )
