"""Exact, linearly interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here ``percentile_approx`` first brackets each wanted
rank per group (its rank error is at most n / accuracy). Brackets that still
hold more values than one task should sort are narrowed by further passes. The
last pass counts the values below each bracket and sorts only the values
strictly inside it. Values equal to a bracket edge are counted, not collected,
so a value repeated on a large share of the rows costs nothing. All passes
aggregate partially on the map side; the driver sees one row per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000
MOST_SORTED = 1_000_000  # values inside a bracket that one task sorts
_STEPS = 200  # parts into which a pass cuts a bracket that holds more


def _value_at(rank: Column, i: int) -> Column:
    """The value at a 0-based rank, from one bracket's counts and contents.

    The sketch can place a bracket edge one position past the wanted rank
    (its ranks count from p*n, the interpolation from p*(n-1)), so the
    nearest values just outside the bracket are kept as well.
    """
    below, eq_lo, eq_hi, inside = (F.col(f"_below{i}"), F.col(f"_eqlo{i}"), F.col(f"_eqhi{i}"), F.col(f"_in{i}"))
    k = rank - below
    upto_hi = eq_lo + F.size(inside) + eq_hi
    missed = F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")
    return (
        F.when(k < -1, missed)
        .when(k == -1, F.col(f"_prev{i}"))
        .when(k < eq_lo, F.col(f"_lo{i}"))
        .when(k < eq_lo + F.size(inside), F.get(inside, (k - eq_lo).cast("int")))
        .when(k < upto_hi, F.col(f"_hi{i}"))
        .when(k == upto_hi, F.col(f"_next{i}"))
        .otherwise(missed)
    )


def _narrowed(v: DataFrame, groups: list[str], brackets: DataFrame, ps: list[float], accuracy: int, most: int) -> DataFrame:
    """The brackets, cut down until none has more than ``most`` values strictly inside."""
    x, steps = F.col("v"), [j / _STEPS for j in range(_STEPS + 1)]
    while True:
        aggs = []
        for i in range(len(ps)):
            lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
            within = F.when((x > lo) & (x < hi), x)
            aggs += [
                F.first(lo).alias(f"_lo{i}"),
                F.first(hi).alias(f"_hi{i}"),
                F.count_if(x <= lo).alias(f"_upto{i}"),
                F.count(within).alias(f"_size{i}"),
                F.percentile_approx(within, steps, accuracy).alias(f"_cuts{i}"),
            ]
        cut = v.join(F.broadcast(brackets), groups).groupBy(*groups).agg(F.first("n").alias("n"), *aggs)
        edges = []
        for i, p in enumerate(ps):
            lo, hi, cuts, size = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_cuts{i}"), F.col(f"_size{i}")
            at = F.floor((F.lit(p) * (F.col("n") - 1) - F.col(f"_upto{i}")) / F.greatest(size, F.lit(1)) * _STEPS).cast("int")
            large = size > most
            edges += [
                F.when(large & (at >= 2), F.get(cuts, F.least(at, F.lit(_STEPS)) - 2)).otherwise(lo).alias(f"_lo{i}"),
                F.when(large & (at <= _STEPS - 3), F.get(cuts, F.greatest(at, F.lit(0)) + 3)).otherwise(hi).alias(f"_hi{i}"),
            ]
        largest = F.greatest(F.lit(0), *[F.col(f"_size{i}") for i in range(len(ps))])
        found = cut.select(*groups, "n", *edges, largest.alias("_largest")).collect()
        brackets = v.sparkSession.createDataFrame([tuple(r)[:-1] for r in found], brackets.schema)
        if all(r["_largest"] <= most for r in found):
            return brackets


def grouped_exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = ACCURACY,
    most_sorted: int = MOST_SORTED,
    interpolated: bool = True,
) -> DataFrame:
    """One row per group: ``n`` and one column per named probability.

    A quantile is the value at position p*(n-1) of the group's sorted
    non-NULL, non-NaN values, linearly interpolated between neighbours; or,
    not interpolated, the ceil(p*n)-th of them.
    """
    groups = list(groups)
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    margin = 3.0 / accuracy
    v = df.select(*groups, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    lows = [max(0.0, p - margin) for p in ps]
    highs = [min(1.0, p + margin) for p in ps]
    stats = v.groupBy(*groups).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", lows, accuracy).alias("_alo"),
        F.percentile_approx("v", highs, accuracy).alias("_ahi"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max"),
    )
    edges = []
    for i, p in enumerate(ps):
        lo = F.col("_min") if p - margin <= 0 else F.col("_alo")[i]
        hi = F.col("_max") if p + margin >= 1 else F.col("_ahi")[i]
        edges += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
    found = stats.select(*groups, "n", *edges)
    rows = found.collect()
    brackets = df.sparkSession.createDataFrame([tuple(r) for r in rows], found.schema)
    # A bracket spans 6 / accuracy of the ranks, and the sketch adds up to 2 / accuracy.
    if any(r["n"] * 8 / accuracy > most_sorted for r in rows):
        brackets = _narrowed(v, groups, brackets, ps, accuracy, most_sorted)
    # One row per group, and callers group by a handful of labels (a column
    # name, a shipping mode), so the bracket table is broadcast: a single
    # group must not route every value through one join partition.
    joined = v.join(F.broadcast(brackets), groups, "inner")
    aggs = [F.first("n").alias("n")]
    for i in range(len(ps)):
        lo, hi, x = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col("v")
        aggs += [
            F.first(f"_lo{i}").alias(f"_lo{i}"),
            F.first(f"_hi{i}").alias(f"_hi{i}"),
            F.count_if(x < lo).alias(f"_below{i}"),
            F.count_if(x == lo).alias(f"_eqlo{i}"),
            F.count_if((x == hi) & (hi != lo)).alias(f"_eqhi{i}"),
            F.sort_array(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"_in{i}"),
            F.max(F.when(x < lo, x)).alias(f"_prev{i}"),
            F.min(F.when(x > hi, x)).alias(f"_next{i}"),
        ]
    counted = joined.groupBy(*groups).agg(*aggs)
    outs = []
    for i, (name, p) in enumerate(zip(names, ps)):
        # As a decimal, so that a tenth of n is exact.
        pos = F.lit(p) * (F.col("n") - 1) if interpolated else F.greatest(F.ceil(F.lit(Decimal(str(p))) * F.col("n")) - 1, F.lit(0))
        r1 = F.floor(pos)
        r2 = F.least(r1 + 1, F.col("n") - 1)
        frac = pos - r1
        a, b = _value_at(r1, i), _value_at(r2, i)
        outs.append(F.when(frac == 0, a).otherwise(a + (b - a) * frac).alias(name))
    return counted.select(*groups, F.col("n").cast("bigint").alias("n"), *outs)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = ACCURACY):
    """(n, [q_p ...]) over the non-NULL, non-NaN values of ``column``."""
    named = {f"q{i}": p for i, p in enumerate(probs)}
    row = grouped_exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], column, named, accuracy).first()
    if row is None:
        return 0, [None for _ in probs]
    return int(row["n"]), [None if row[k] is None else float(row[k]) for k in named]
