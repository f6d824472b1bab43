"""Custom operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipflow.functions.columns import whole_number_text, written_date
from shipflow.operators import bi, cleaning
from shipflow.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from shipflow.operators.sequencing import number_by_hash, number_rows


def test_whole_number_text_cuts_fractions(spark):
    df = spark.createDataFrame([(12.9,), (12345678.0,), (None,), (-7.5,), (float("nan"),), (12403.75,)], "x double")
    got = [r[0] for r in df.select(whole_number_text("x")).collect()]
    assert got == ["12", "12345678", None, "-7", None, "12403"]


def test_written_date_ignores_offsets_and_junk(spark):
    df = spark.createDataFrame(
        [
            ("2015-08-12 00:00:00+01:00",),
            ("2017-01-01 23:00:00-05:00",),
            ("2017-02-30 10:00:00",),
            ("  2016-03-04 05:06:07",),
            ("n/a",),
            ("",),
            (None,),
        ],
        "s string",
    )
    got = [r[0] for r in df.select(written_date("s")).collect()]
    assert got == [dt.date(2015, 8, 12), dt.date(2017, 1, 1), None, dt.date(2016, 3, 4), None, None, None]


def test_unusual_ids_and_dates_are_read_like_usual_ones(spark):
    ids = {-0.0: "0", -7.0: "-7", 7.9999999999: "8", 1e15: "1000000000000000", 1e40: None, float("inf"): None}
    df = spark.createDataFrame([(x,) for x in ids], "x double")
    assert [r[0] for r in df.select(whole_number_text("x")).collect()] == list(ids.values())
    texts = {"2015-08-1": 1, "2015-08-1 09:00": 1, "2015-08-123": 12, " 2015-08-12": 12, "2015-8-12": 12, "2015-08-1+02:00": 1, "2015-08-1x": 1}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(written_date("s")).collect()] == [dt.date(2015, 8, day) for day in texts.values()]


def test_number_rows_is_dense_with_a_hot_group(spark):
    # One group holds most rows; NULL is a group of its own.
    rows = [("hot", i % 37, i) for i in range(900)] + [("cold", i % 5, i) for i in range(40)] + [(None, 1, i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, day int, id int").repartition(5)
    got = number_rows(df, ["day", "id"], [F.col("day")], within=["g"], name="seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("day", "id")))

    def key(r):
        return (r["g"] or "", r["day"], r["id"], r["seq"])

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_number_by_hash_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(500)], "extract_file string, line_no long")
    a = number_by_hash(df, 42, ["extract_file", "line_no"], name="s").collect()
    b = number_by_hash(df.repartition(7), 42, ["extract_file", "line_no"], name="s").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["s"] for r in a) == list(range(1, 501))


@pytest.mark.parametrize("values", [[1, 2, 4, 10, None], [0.0] * 300 + [1.0, 2.0, 3.0], list(range(1001)) + [float("nan")]])
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "v double")
    n, (q1, q3) = exact_quantiles(df, "v", [0.25, 0.75])
    clean = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    assert n == len(clean)
    assert q1 == pytest.approx(float(np.quantile(clean, 0.25)))
    assert q3 == pytest.approx(float(np.quantile(clean, 0.75)))


@pytest.mark.parametrize("kind", ["spread", "ties", "one value"])
def test_quantile_brackets_narrow_to_a_bounded_size(spark, kind):
    pick = random.Random(5)
    values = {
        "spread": [pick.gauss(0, 100) for _ in range(6000)],
        "ties": [float(pick.randrange(4)) for _ in range(3000)] + [pick.random() for _ in range(3000)],
        "one value": [7.0] * 5000,
    }[kind]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", 2.0)], "g string, x double")
    probs = {"low": 0.0, "q1": 0.25, "mid": 0.5, "q3": 0.75, "high": 1.0}
    rows = grouped_exact_quantiles(df, ["g"], "x", probs, accuracy=2000, most_sorted=5).collect()
    got = {r["g"]: [r[name] for name in probs] for r in rows}
    assert got["a"] == pytest.approx(np.quantile(values, list(probs.values())).tolist())
    assert got["b"] == pytest.approx([1.0, 1.25, 1.5, 1.75, 2.0])


def test_grouped_quantiles_per_group(spark):
    rng = random.Random(3)
    rows = [("a", rng.random() * 100) for _ in range(400)] + [("b", float(rng.randint(0, 5))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in grouped_exact_quantiles(df, ["g"], "v", {"med": 0.5, "p9": 0.9}).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["med"] == pytest.approx(float(np.quantile(vals, 0.5)))
        assert got[g]["p9"] == pytest.approx(float(np.quantile(vals, 0.9)))


def _brute_knn(points: dict[int, list[float]], k: int) -> dict[int, list[float]]:
    out = {}
    for i, x in points.items():
        d = sorted(math.dist(x, y) for j, y in points.items() if j != i)
        out[i] = d[:k]
    return out


def test_histogram_constant_column(spark):
    view = spark.createDataFrame([(3.0,), (3.0,), (None,)], "sales double")
    got = bi.value_histogram(view, "sales", bins=2).orderBy("bin").collect()
    assert [(r["lower_edge"], r["upper_edge"], r["rows"]) for r in got] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_saved_filters_match_brute_force(spark):
    rng = random.Random(2)
    markets = ["Andes", "Andes ", "Sahel", None]
    modes = ["First Class", "Standard Class", None]
    view_rows = []
    for i in range(500):
        d = dt.date(2016, 1, 1) + dt.timedelta(days=rng.randint(0, 500)) if i % 17 else None
        view_rows.append((rng.choice(markets), rng.choice(modes), d, float(rng.randint(1, 100)), float(rng.randint(-5, 20)), rng.randint(0, 1)))
    view = spark.createDataFrame(
        view_rows, "market string, shipping_mode string, order_date date, sales double, profit_per_order double, delayed int"
    )
    filters = [
        (1, None, None, None, None),
        (2, ["Andes"], [], dt.date(2016, 3, 1), dt.date(2016, 9, 30)),
        (3, ["Andes ", "Andes", "Andes"], ["First Class"], None, dt.date(2016, 9, 30)),
        (4, [], ["Standard Class"], dt.date(2017, 1, 1), dt.date(2016, 1, 1)),
        (5, [None], None, None, None),
        (6, ["Nowhere"], None, dt.date(2016, 1, 1), dt.date(2017, 6, 1)),
    ]
    fdf = spark.createDataFrame(
        filters, "filter_id long, markets array<string>, shipping_modes array<string>, date_from date, date_to date"
    )
    got = {r["filter_id"]: r for r in bi.saved_filter_kpis(view, fdf).collect()}
    for fid, ms, ss, lo, hi in filters:
        sel = [
            r
            for r in view_rows
            # A NULL market or mode never matches a non-empty list.
            if (not ms or (r[0] is not None and r[0] in ms))
            and (not ss or (r[1] is not None and r[1] in ss))
            and (lo is None or hi is None or (r[2] is not None and lo <= r[2] <= hi))
        ]
        assert got[fid]["rows"] == len(sel), fid
        assert got[fid]["total_sales"] == pytest.approx(sum(r[3] for r in sel))
        assert got[fid]["delayed_count"] == sum(r[5] for r in sel)


def test_numbering_sends_offsets_to_the_rows(spark):
    df = spark.range(100).withColumn("file", F.lit("a"))
    plan = number_rows(df, ["file", "id"], ["file", F.floor(F.col("id") / 10)])._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_rows_of_unrepeated_keys_stay_in_place(spark):
    rows = [("a", None, 1), ("a", None, 2), (None, "a", 3), ("b", "c", 4), ("b", "c", 5), ("d", "e", 6)]
    df = spark.createDataFrame(rows, "k string, l string, n long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list too long for the planner to send it by itself
    try:
        single, several = cleaning.split_by_repeats(df, ["k", "l"])
        assert "SortMergeJoin" not in single._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in several._jdf.queryExecution().executedPlan().toString()
        first = cleaning.first_per_key(df, ["k", "l"], ["n"])
        assert sorted(r["n"] for r in first.collect()) == [1, 3, 4, 6]
        assert sorted(r["n"] for r in single.union(several).collect()) == [1, 2, 3, 4, 5, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
