"""What each day's full refresh loaded, rebuilt for all days at once.

A refresh cleans every line that has arrived by then. Its profit fences move
as lines arrive, so a line can drop out and come back. All other rules look at
one line alone, and an item's first line stays its first. What has to be found
anew for each day is therefore only the fences: two quantiles of a growing set
of profits. They come from counts per day and value range, and from a look into
the one range that holds the wanted rank.

The driver and the tasks hold one entry per extract file (its fences), never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.columns import missing
from shipflow.operators.cleaning import LOWER_FENCE, UPPER_FENCE, critical_ok, delivery_days, margin_ok, parse_dates
from shipflow.session import materialize

RANGE_ROWS = 100_000  # about as many profits as one task sorts
TOLERANCE = 0.000001  # a profit this close to a fence is inside
_FLAGS = 10_000_000  # line-and-day pairs that a task compares at a time


def _value_ranges(profits: DataFrame, range_rows: int) -> DataFrame:
    """The profits per day with the number of their value range (_range)."""
    n = profits.count()
    cuts = -(-n // range_rows) - 1
    edges = []
    if cuts > 0:
        steps = [(i + 1) / (cuts + 1) for i in range(cuts)]
        found = profits.agg(F.percentile_approx("profit_per_order", steps, 10 * (cuts + 1)).alias("e")).first()["e"]
        edges = sorted({e for e in found if np.isfinite(e)})
    if not edges:
        return profits.withColumn("_range", F.lit(0))
    ranges = Bucketizer(splits=[-np.inf, *edges, np.inf], inputCol="profit_per_order", outputCol="_at").transform(profits)
    return ranges.withColumn("_range", F.col("_at").cast("int")).drop("_at")


def _ranked_values(key: tuple, profits: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """For each wanted (day, rank), the value at that rank among one range's profits up to that day."""
    profits = profits.sort_values("profit_per_order")
    values, days, rows = (profits[c].to_numpy() for c in ("profit_per_order", "_day", "_n"))
    found = []
    for day, ranks in wanted.groupby("_day"):
        upto = np.cumsum(np.where(days <= day, rows, 0))
        at = np.searchsorted(upto, ranks["_rank"].to_numpy(), side="right")
        found.append(pd.DataFrame({"_day": day, "_which": ranks["_which"].to_numpy(), "_value": values[at]}))
    return pd.concat(found) if found else pd.DataFrame({"_day": [], "_which": [], "_value": []})


def running_quartiles(profits: DataFrame, days: int, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Exact interpolated quartiles (q1, q3) of all profits up to each day; no row for days before the first.

    ``profits`` has _day (0 to days - 1), profit_per_order without NULL or NaN, and _n, the rows with both.
    """
    ranged = materialize(_value_ranges(profits, range_rows), "profit_ranges")
    every = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    grid = ranged.select("_range").distinct().select("_range", every.alias("_day"), F.lit(0).cast("long").alias("_n"))
    counts = ranged.select("_range", "_day", "_n").unionByName(grid).groupBy("_range", "_day").agg(F.sum("_n").alias("_n"))
    counts = counts.withColumn("_n", F.sum("_n").over(Window.partitionBy("_range").orderBy("_day")))
    day = Window.partitionBy("_day")
    counts = counts.withColumns({"_upto": F.sum("_n").over(day.orderBy("_range")), "_all": F.sum("_n").over(day)})
    last = F.col("_all") - 1
    ranks = []
    for i, p in enumerate((0.25, 0.75)):
        lower = F.floor(F.lit(p) * last)
        ranks += [F.struct(F.lit(2 * i + j).alias("_which"), F.least(lower + j, last).alias("_rank")) for j in (0, 1)]
    here = F.filter(F.array(*ranks), lambda r: (r["_rank"] >= F.col("_upto") - F.col("_n")) & (r["_rank"] < F.col("_upto")))
    wanted = counts.filter(F.col("_n") > 0).select("_range", "_day", "_all", (F.col("_upto") - F.col("_n")).alias("_before"), F.inline(here))
    wanted = materialize(wanted.withColumn("_rank", F.col("_rank") - F.col("_before")), "wanted_ranks")
    inside = ranged.join(wanted.select("_range").distinct(), "_range", "left_semi")
    found = inside.groupBy("_range").cogroup(wanted.groupBy("_range")).applyInPandas(_ranked_values, "_day int, _which int, _value double")
    value = [F.max(F.when(F.col("_which") == i, F.col("_value"))) for i in range(4)]
    by_day = found.groupBy("_day").agg(*[v.alias(f"_v{i}") for i, v in enumerate(value)])
    sizes = wanted.select("_day", "_all").distinct()
    quartiles = []
    for i, p in enumerate((0.25, 0.75)):
        a, b, place = F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}"), F.lit(p) * last
        part = place - F.floor(place)
        quartiles.append(F.when(part == 0, a).otherwise(a + (b - a) * part).alias(f"q{2 * i + 1}"))
    return by_day.join(sizes, "_day").select("_day", *quartiles)


def _changes(lower: np.ndarray, upper: np.ndarray):
    """A function that lists when rows enter and leave the fences, from their own day on."""

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        days = np.arange(len(lower))
        step = max(1, _FLAGS // len(lower))
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.iloc[start : start + step]
                profit, since = rows["profit_per_order"].to_numpy()[:, None], rows["_day"].to_numpy()[:, None]
                inside = (profit >= lower) & (profit <= upper) & (days >= since)
                change = np.diff(inside.astype(np.int8), axis=1, prepend=np.int8(0))
                row, day = np.nonzero(change)
                out = rows.iloc[row][["rows", "delayed", "sales"]]
                yield out.assign(_day=day.astype(np.int32), _sign=change[row, day].astype(np.int32))

    return changes


def replay_refreshes(raw: DataFrame, first_lines: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per extract file, what a full refresh over it and all earlier files (by name) loaded, and its profit fences.

    Later files never change an earlier row. A file without a usable line still
    has its row. Before the first profit, the fences are NULL and nothing is loaded.
    """
    spark = raw.sparkSession
    files = sorted(r["extract_file"] for r in raw.select("extract_file").distinct().collect())
    if not files:
        return spark.createDataFrame([], _REPORT)
    numbered = spark.createDataFrame(list(enumerate(files)), "_day int, extract_file string")
    usable = parse_dates(first_lines.filter(critical_ok(first_lines))).filter(~missing("profit_per_order"))
    loadable = margin_ok() & delivery_days().isNotNull()
    profits = usable.join(numbered, "extract_file").groupBy("_day", "profit_per_order", loadable.alias("_loadable")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("delayed"),
        F.sum(F.col("sales").cast("decimal(20,4)")).alias("sales"),
    )
    profits = materialize(profits, "daily_profits")
    quartiles = running_quartiles(profits.select("_day", "profit_per_order", F.col("rows").alias("_n")), len(files), range_rows)

    lower, upper = np.full(len(files), np.nan), np.full(len(files), np.nan)
    for r in quartiles.collect():
        spread = r["q3"] - r["q1"]
        lower[r["_day"]], upper[r["_day"]] = r["q1"] - LOWER_FENCE * spread, r["q3"] + UPPER_FENCE * spread
    low, high = lower - TOLERANCE, upper + TOLERANCE
    # Most profits lie inside the fences of every later day: they enter once, with their file.
    tightest = zip(range(len(files)), np.maximum.accumulate(low[::-1])[::-1].tolist(), np.minimum.accumulate(high[::-1])[::-1].tolist())
    tightest = spark.createDataFrame(list(tightest), "_day int, _low double, _high double")
    candidates = profits.filter("_loadable").join(tightest, "_day")
    always = F.col("profit_per_order").between(F.col("_low"), F.col("_high"))
    figures = ["rows", "delayed", "sales"]
    steady = candidates.filter(always).select(*figures, "_day", F.lit(1).alias("_sign"))
    moving = candidates.filter(~always).select("_day", "profit_per_order", *figures)
    moving = moving.mapInPandas(_changes(low, high), steady.schema)
    changed = steady.unionByName(moving).groupBy("_day").agg(
        F.sum(F.when(F.col("_sign") > 0, F.col("rows"))).alias("added_rows"),
        F.sum(F.when(F.col("_sign") < 0, F.col("rows"))).alias("removed_rows"),
        F.sum(F.col("delayed") * F.col("_sign")).alias("delayed"),
        F.sum(F.col("sales") * F.col("_sign")).alias("sales"),
    )
    fences = [(i, f, *(None if np.isnan(x) else float(x) for x in (lower[i], upper[i]))) for i, f in enumerate(files)]
    report = spark.createDataFrame(fences, "_day int, extract_file string, lower_fence double, upper_fence double")
    report = report.join(changed, "_day", "left").fillna(0, ["added_rows", "removed_rows", "delayed"])
    upto = Window.orderBy("_day")  # one row per file by now
    return report.select(
        "extract_file",
        F.sum(F.col("added_rows") - F.col("removed_rows")).over(upto).alias("loaded_rows"),
        "added_rows",
        "removed_rows",
        F.sum("delayed").over(upto).alias("delayed_rows"),
        F.coalesce(F.sum("sales").over(upto).cast("double"), F.lit(0.0)).alias("total_sales"),
        "lower_fence",
        "upper_fence",
    )


_REPORT = (
    "extract_file string, loaded_rows long, added_rows long, removed_rows long, delayed_rows long, "
    "total_sales double, lower_fence double, upper_fence double"
)
