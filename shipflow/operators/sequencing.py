"""Dense 1..N numbering of rows in a total order, without a single-task sort.

A window ``row_number() over (order by ...)`` with no partition moves every
row into one task. Here the order is cut into buckets by an expression that
never decreases along the order; each bucket is numbered by its own window
task, and a prefix sum over the small table of bucket sizes gives each
bucket its offset. Buckets bound the work of every task, so a heavy key,
file or class cannot pile up in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Extract lines per numbering bucket: (extract_file, line_no div this).
LINE_BUCKET = 1 << 17

# Hash buckets for hash-ordered numbering: the top bits of a 64-bit hash.
HASH_BUCKET_BITS = 16


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    buckets: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "seq",
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` within ``within``.

    ``buckets`` must be a non-decreasing function of ``order`` (ascending,
    NULLs first as in Spark's default). Ties in ``order`` are numbered in an
    arbitrary but consistent way; callers pass a total order.
    """
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    within = list(within)
    tagged = df.withColumns({b: c for b, c in zip(bucket_names, _cols(buckets))})
    sizes = tagged.groupBy(*within, *bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *within, *bucket_names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    in_bucket = Window.partitionBy(*within, *bucket_names).orderBy(*_cols(order))
    # NULL is a group value like any other, so the offsets join is null-safe.
    keys = [*within, *bucket_names]
    # The offsets are sent to the rows, one per bucket: they come from a single
    # task, and that task would get every row if the rows were sent to them.
    o = F.broadcast(offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_off"))
    cond = None
    for k in keys:
        part = tagged[k].eqNullSafe(o[f"_o_{k}"])
        cond = part if cond is None else cond & part
    return (
        tagged.join(o, cond, "inner")
        .drop(*[f"_o_{k}" for k in keys])
        .withColumn(name, F.col("_off") + F.row_number().over(in_bucket))
        .drop(*bucket_names, "_off")
    )


def number_by_line(
    df: DataFrame,
    file_col: str = "extract_file",
    line_col: str = "line_no",
    name: str = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows by (extract_file, line_no), the order extract lines arrived."""
    return number_rows(
        df,
        [file_col, line_col],
        [F.col(file_col), F.floor(F.col(line_col) / F.lit(LINE_BUCKET))],
        within=within,
        name=name,
    )


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of a seed and a row's identity, stable across runs."""
    return F.xxhash64(F.lit(seed), *_cols(cols))


def hash_bucket(h: str | Column) -> Column:
    """The range of a 64-bit hash, numbered so that it never decreases with the hash."""
    return F.shiftright(h, 64 - HASH_BUCKET_BITS)


def number_by_hash(
    df: DataFrame,
    seed: int,
    identity: Sequence[str],
    within: Sequence[str] = (),
    name: str = "seq",
) -> DataFrame:
    """Number rows in the order of a seeded hash of their identity.

    The result depends on the seed and the identity columns only, not on
    partitioning or row order, so a rerun assigns the same numbers.
    """
    h = seeded_hash(seed, *identity)
    out = number_rows(
        df.withColumn("_h", h),
        [F.col("_h"), *_cols(identity)],
        [hash_bucket("_h")],
        within=within,
        name=name,
    )
    return out.drop("_h")


def uniform_from_hash(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) drawn from a seeded hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *_cols(cols))
    # Keep 53 bits so the quotient is an exact double below 1.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
