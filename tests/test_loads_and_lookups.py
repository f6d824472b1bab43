"""Declared loads, plain CSV, ordered streams, nearby readings, drift and backtests on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shipflow.functions.columns import written_date
from shipflow.operators import declared, nearby, warehouse
from shipflow.operators.drift import drift_report
from shipflow.plans import etl
from shipflow.schema import RAW_SCHEMA
from shipflow.sources import plain_csv
from shipflow.streaming import extract_streams as es

STAMP = dt.datetime(2018, 1, 1)


def test_written_dates_are_whole(spark):
    texts = {
        "2017-03-04 10:00:00+01:00": dt.date(2017, 3, 4), " 2017-3-4": dt.date(2017, 3, 4), "2017-03-04junk": dt.date(2017, 3, 4),
        "2017": None, "2017-03": None, "2017-02-30": None, "n/a": None, "": None, None: None,
    }
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", written_date("t").alias("d")).collect()
    assert {r["t"]: r["d"] for r in got} == texts


def test_calendar_and_id_texts_of_the_dimensions(spark):
    days = [dt.date(2015, 12, 31), dt.date(2016, 1, 3), dt.date(2016, 1, 4), dt.date(2017, 10, 1)]
    lines = spark.createDataFrame(
        [(days[0], days[1], "7", 12345678.0, "a", 1), (days[2], days[3], "8", 5.9, "a", 2)],
        "order_date_parsed date, shipping_date_parsed date, customer_id string, order_customer_id double, extract_file string, line_no long",
    )
    time = {r["order_date"]: tuple(r)[2:7] for r in warehouse.build_dim_time(lines, STAMP).collect()}
    # year, month, quarter, ISO week, day
    assert time == {days[0]: (2015, 12, 4, 53, 31), days[1]: (2016, 1, 1, 53, 3), days[2]: (2016, 1, 1, 1, 4), days[3]: (2017, 10, 4, 39, 1)}
    spec = warehouse.DimensionSpec("dim_customer", "customer_key", ("customer_id",), ("order_customer_id",), ("order_customer_id",))
    customers = warehouse.build_dimension(lines, spec, STAMP).collect()
    assert {(r["customer_key"], r["customer_id"], r["order_customer_id"]) for r in customers} == {(1, "7", "12345678"), (2, "8", "5")}


def test_rows_that_break_declarations_are_set_aside(spark):
    make = spark.createDataFrame
    markets = make([(1, "Europe", "North"), (2, None, "South"), (3, "x" * 50, "é" * 50), (4, "x" * 51, "y")], "market_key long, market string, order_region string")
    judged = {"dim_market": declared.conform("dim_market", markets)}
    reasons = {r["market_key"]: r["reason"] for r in judged["dim_market"].collect()}
    assert reasons == {1: None, 2: "market is missing", 3: None, 4: "market does not fit varchar(50)"}
    empty = {name: declared.conform(name, make([], f"{key} long")) for name, key in warehouse.DIM_KEYS.items() if name != "dim_market"}
    facts = make(
        [
            (1, 1.5, 0.00005, 2.0, "a", 2), (2, -2.5, math.nan, None, "a", 1), (4, None, -9.99994, 1.0, "b", 1),
            (1, 3e9, 0.0, 1.0, "b", 2), (1, 1.0, 10.0, 1.0, "b", 3), (1, math.inf, 0.0, 1.0, "b", 4),
        ],
        "market_key long, order_item_quantity double, order_item_discount_rate double, label double, extract_file string, line_no long",
    )
    others = [f.name for f in declared.T.StructType.fromDDL(declared.DECLARED_TABLES["fact_shipments"]) if f.name not in [*facts.columns, "fact_key"]]
    facts = facts.withColumns({c: F.lit(None).cast("string" if c == "order_status" else "double") for c in others})
    checked = declared.conform("fact_shipments", facts)
    kept = declared.fitting_facts(checked, {**empty, **judged}).orderBy("fact_key").collect()
    columns = ["fact_key", "market_key", "order_item_quantity", "order_item_discount_rate", "label", "extract_file", "line_no"]
    assert [tuple(r[c] for c in columns) for r in kept] == [
        (1, None, -3, None, None, "a", 1), (2, 1, 2, Decimal("0.0001"), 2, "a", 2), (3, None, None, Decimal("-9.9999"), 1, "b", 1),
    ]
    gone = {r["reason"]: r["table_name"] for r in declared.rejected("fact_shipments", checked).collect()}
    assert gone == {"order_item_quantity does not fit int": "fact_shipments", "order_item_discount_rate does not fit decimal(5,4)": "fact_shipments"}


def test_load_time_stamps_all_dimensions(spark, sf001):
    got = etl.load_time_parameter(spark, sf001, dt.datetime(2020, 2, 3, 4, 5)).collect()
    assert len(got) == 7 and {r["created_at"] for r in got} == {dt.datetime(2020, 2, 3, 4, 5)} and all(r["row_count"] for r in got)


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_plain_csv_numbers_records_however_files_are_cut(spark, tmp_path, block):
    records = [
        ('1,a,"two\nlines, ""quoted"""', ("1", "a", 'two\nlines, "quoted"')), ('2," é ",', ("2", " é ", None)), ('3,"",NA', ("3", None, None)),
        ('4,"\n\n",n/a', ("4", "\n\n", None)), ("-5, x ,NULL", ("-5", " x ", None)), ('6.5,"a""\n""b",null ', ("6.5", 'a"\n"b', "null ")),
    ] * 7
    for name, given in (("one.csv", records), ("two.csv", records[3:9]), ("none.csv", [])):
        (tmp_path / name).write_text("n,text,more\n" + "\n\n".join(r for r, _ in given) + "\n", encoding="utf-8")
    cut = spark.newSession()
    cut.conf.set("spark.sql.files.maxPartitionBytes", block)
    cut.conf.set("spark.sql.files.openCostInBytes", 0)
    rows = plain_csv.read_plain_csv(cut, str(tmp_path))
    got = sorted(tuple(r) for r in rows.collect())
    assert [r[:2] for r in got] == [(f, k + 1) for f, n in (("one.csv", 42), ("two.csv", 6)) for k in range(n)]
    assert [r[2:] for r in got] == [v for _, v in records + records[3:9]]
    types = {r["column_name"]: r["inferred_type"] for r in plain_csv.inferred_types(rows, ["n", "text"]).collect()}
    assert types == {"n": "double", "text": "string"}
    with pytest.raises(ValueError, match="declared type: text"):
        plain_csv.as_declared(rows, declared.T.StructType.fromDDL("n double, text double"))


def test_only_records_of_several_lines_are_put_together(spark, tmp_path, capsys):
    (tmp_path / "one.csv").write_text('n,text\n1,a\n2,"b\nc"\n3,d\n', encoding="utf-8")
    records = plain_csv.numbered_records(spark, str(tmp_path))
    assert [r["record"] for r in records.orderBy("row_no").collect()] == ["n,text", "1,a", '2,"b\nc"', "3,d"]
    records.explain()
    assert "Union" in capsys.readouterr().out  # the others pass as they are


def test_texts_are_numbers_if_they_can_be_cast(spark):
    texts = ["7", " +7\t", "-7", "7.", ".5", "7e-3", "7D", "7f", "0x1.8p3", "NaN", "-Infinity", "inf", "+INF", "7 7", "0x7", "2015-01-01", "e5", "Indigo", "", "."]
    rows = spark.createDataFrame([texts], ", ".join(f"c{k} string" for k in range(len(texts))))
    got = {r["column_name"]: r["inferred_type"] for r in plain_csv.inferred_types(rows, rows.columns).collect()}
    casts = rows.select([F.array(F.col(c).try_cast("bigint").isNotNull(), F.col(c).try_cast("double").isNotNull()).alias(c) for c in rows.columns]).first()
    assert got == {c: "bigint" if casts[c][0] else "double" if casts[c][1] else "string" for c in rows.columns}


def test_no_extract_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="no extract"):
        plain_csv.read_plain_csv(spark, str(tmp_path))


def raw_lines(spark, rows):
    """Raw lines from (file, line, order, market, sales, label)."""
    df = spark.createDataFrame(rows, "extract_file string, line_no long, order_id double, market string, sales double, label double")
    return df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


def test_an_earlier_line_takes_the_place_of_the_counted_one(spark, tmp_path):
    later = [("b", 1, 1.0, "Asia", 10.0, 1.0), ("b", 2, 2.0, "Asia", 5.0, None), ("b", 3, None, None, 1.0, 1.0), ("b", 4, 3.0, "Asia", math.nan, 0.0)]
    earlier = [("a", 9, 1.9, "Europe", 7.0, -1.0), ("a", 1, 4.0, "Asia", 2.5, 1.0)]
    source, state = str(tmp_path / "lines"), [str(tmp_path / "checkpoint"), str(tmp_path / "sink")]

    def totals(rows):
        raw_lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
        found = es.stream_market_kpis_order(es.extract_line_stream(spark, source, bytes_per_batch=1), *state)
        return sorted(tuple(r) for r in found.collect())

    assert totals(later) == [("Asia", 3, 15.0, 1, 1, 1)]
    # The first order's earlier line moves it from Asia to Europe.
    assert totals(earlier) == [("Asia", 3, 7.5, 1, 1, 1), ("Europe", 1, 7.0, 0, 1, 0)]
    assert totals(later) == [("Asia", 3, 7.5, 1, 1, 1), ("Europe", 1, 7.0, 0, 1, 0)]  # sent again


def test_nearest_equals_brute_force(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1500)]
    places += [(rng.gauss(10, 0.3), ((179.9 + rng.gauss(0, 0.5) + 180) % 360) - 180) for _ in range(400)]  # on both sides of the meridian
    places += [(rng.choice([-1, 1]) * rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(200)] + [(90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0)]
    lenders = places[::3] + [(20.0, 20.0), (20.0, 20.2), (20.2, 20.0)]
    asking = [p for k, p in enumerate(places) if k % 3] + [(20.0, 20.1)]

    def km(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in y] for y in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    expected = {}
    for a in asking:
        near = [(round(d * 1000), *b) for b in lenders if (d := km(a, b)) <= 100]
        if near:
            expected[a] = min(near)[1:]
    found = nearby.nearest(spark.createDataFrame(asking, "lat double, lon double"), spark.createDataFrame(lenders, "from_lat double, from_lon double"), 100.0)
    assert {(r["lat"], r["lon"]): (r["from_lat"], r["from_lon"]) for r in found.collect()} == expected
    assert len(expected) > 400 and expected[(20.0, 20.1)] == (20.0, 20.0)


def test_drift_bins_with_ties(spark):
    known = spark.createDataFrame([(float(v), m) for v, m in zip([1, 1, 1, 2, 3, 4, 5, 5, 9, 10], "aaaaabbbbb")], "n double, mode string")
    now = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (5.0, None), (math.nan, "c")], "n double, mode string")
    got = {(r["feature"], r["bin"]): tuple(r)[2:] for r in drift_report(known, now, ["n"], ["mode"]).collect()}
    # The deciles are 1, 1, 1, 2, 3, 4, 5, 5 and 9.
    assert {k[1]: v[:2] for k, v in got.items() if k[0] == "n"} == {"0": (3, 3), "3": (1, 0), "4": (1, 0), "5": (1, 0), "6": (2, 1), "8": (1, 0), "9": (1, 0)}
    assert {k[1]: v[:2] for k, v in got.items() if k[0] == "mode"} == {"a": (5, 2), "b": (5, 0), "c": (0, 1), "none": (0, 1)}
    assert got["mode", "b"][2:] == pytest.approx((0.5, 0.0, (0.0001 - 0.5) * math.log(0.0001 / 0.5)))
