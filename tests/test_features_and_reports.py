"""Features, checks and reports on small rows, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shipflow.operators import analytics, bi, cleaning, enrichment, quality, recommendations, warehouse
from shipflow.operators import features as fe
from shipflow.plans import inputs, ml, reports
from shipflow.schema import RAW_SCHEMA

DAY = dt.date(2017, 11, 4)  # a Saturday


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def small_star(spark):
    """Three facts: one complete, one without quantity and weather, one with an unknown label and no product."""
    fact = spark.createDataFrame(
        [
            (1, 1, 1, 1, 1, 20171104, 2.0, 0.1, 0.5, 100.0, 10.0, 50.0, 1, 1.0, "a", 1),
            (1, 1, 1, 1, 2, 20171104, 0.0, None, 0.2, 80.0, 8.0, 40.0, -1, -1.0, "a", 2),
            (1, None, 1, 1, 1, None, 4.0, 0.2, 0.1, 60.0, 6.0, 15.0, None, None, "a", 3),
        ],
        "customer_key long, product_key long, market_key long, shipping_key long, weather_key long, date_key int, "
        "order_item_quantity double, order_item_discount_rate double, order_item_profit_ratio double, sales double, "
        "profit_per_order double, order_item_product_price double, delivery_status_binary int, label double, "
        "extract_file string, line_no long",
    )
    make = spark.createDataFrame
    return {
        "fact_shipments": fact,
        "dim_customer": make([(1, "Consumer")], "customer_key long, customer_segment string"),
        "dim_product": make([(1, 49.0, "Golf", "Shoes")], "product_key long, product_price double, department_name string, category_name string"),
        "dim_shipping": make([(1, "First Class")], "shipping_key long, shipping_mode string"),
        "dim_market": make([(1, "Europe", "North")], "market_key long, market string, order_region string"),
        "dim_weather": make([(1, 31.0, 40.0), (2, None, None)], "weather_key long, temp double, humidity double"),
        "dim_time": make([(20171104, 2017, 11, 4, DAY)], "date_key int, year int, month int, day int, order_date date"),
    }


@pytest.fixture(scope="module")
def extract(small_star):
    rates = fe.market_delay_rate(small_star["fact_shipments"], small_star["dim_market"])
    assert rows(rates) == [("Europe", 2, 1, 0.5)]
    return fe.feature_extract(small_star, rates)


def test_feature_extract_keeps_each_fact(extract):
    got = rows(extract, "line_no", "is_delayed", "sales_per_quantity", "profit_per_quantity", "order_month", "is_peak_month", "product_price", "temp")
    assert got == [
        (1, 1, 50.0, 5.0, 11, 1, 49.0, 31.0),
        (2, -1, None, None, 11, 1, 49.0, None),
        (3, None, 15.0, 1.5, None, 0, None, 31.0),
    ]


def test_value_features_impute_and_flag(extract):
    columns = ["line_no", "is_delayed", "is_weekend", "total_value", "effective_discount", "price_ratio_vs_total", "temp", "is_hot", "is_cold"]
    assert rows(fe.value_features(extract), *columns) == [
        (1, 1, 1, 100.0, 0.2, 0.5, 31.0, 1, 0),
        (2, 0, 1, 0.0, None, 0.0, 0.0, 0, 1),  # missing weather counts as cold
    ]
    assert fe.value_features(extract, keep_all_targets=True).count() == 3


def test_vocabulary_drops_the_first_value(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("B", "x"), ("b", None), (None, None)], "market string, mode string")
    assert rows(fe.one_hot_vocabulary(df, ["market", "mode"])) == [
        ("market", "B", "market_B", True, 1),
        ("market", "a", "market_a", False, 1),
        ("market", "b", "market_b", False, 2),
        ("mode", "x", "mode_x", True, 2),
    ]
    coded = fe.one_hot(df, fe.fit_vocabulary(df, ["market", "mode"]))
    assert coded.columns == ["market_a", "market_b"]
    assert rows(coded) == [(0, 0), (0, 0), (0, 1), (0, 1), (1, 0)]


def test_model_features_fill_what_is_missing(extract):
    row = fe.model_features(fe.value_features(extract)).filter("line_no = 2").first()
    assert [row[c] for c in fe.MODEL_FEATURES] == [0.0, 8.0, 0.0, 0.2, 4.0, 0.0, 0.0, 0.0, 11.0, 80.0, 0.0, 0.0]


def test_modelling_view_joins_by_key(small_star):
    got = rows(warehouse.ml_view(small_star), "line_no", "target_otd", "product_category", "weather_temp")
    assert got == [(1, 1.0, "Shoes", 31.0), (2, -1.0, "Shoes", None)]


def test_columns_are_lower_case_and_dates_typed(spark):
    df = spark.createDataFrame([("2017-11-04", 1), ("soon", 2)], "Order_Date_Parsed string, N int")
    assert rows(warehouse.normalize_columns(df), "order_date_parsed", "n") == [(None, 2), (DAY, 1)]


def test_null_counts_of_required_columns(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert rows(quality.not_null_report(df, ["a", "b"], "t")) == [("t", "a", 3, 1), ("t", "b", 3, 2)]


def test_declared_lengths_and_finite_numbers(spark):
    df = spark.createDataFrame(
        [("é" * 50, "p" * 255, float("nan")), ("m" * 51, "p" * 256, float("inf")), ("m" * 60, None, 1.0)],
        "market string, product_name string, sales double",
    )
    assert rows(quality.conform_types_report(df)) == [
        ("market", "too_long", 2, 60),
        ("product_name", "too_long", 1, 256),
        ("sales", "not_finite", 2, None),
    ]


def test_repeated_items_and_how_they_differ(spark):
    lines = [(1.0, 2.0, None, "a", 1, 5.0), (1.9, 2.0, None, "b", 1, None), (4.0, 4.0, 4.0, "a", 2, 1.0), (4.0, 4.0, 4.0, "a", 2, 1.0), (9.0, 1.0, 1.0, "a", 3, 1.0)]
    df = spark.createDataFrame(lines, "order_id double, customer_id double, product_card_id double, extract_file string, line_no long, sales double")
    assert rows(quality.duplicate_item_report(df)) == [
        ("1", "2", None, 2, 0, 2, "a", "b", ["extract_file", "order_id", "sales"]),
        ("4", "4", "4", 2, 1, 1, "a", "a", []),
    ]


@pytest.fixture(scope="module")
def responses(spark):
    """Weather answers made up for the test: a good one replaced by a newer one, an error, a broken body and a timeout."""
    good = '{"main": {"temp": %s, "humidity": 50}, "weather": [{"main": "Rain"}]}'
    at = dt.datetime(2020, 1, 1)
    answers = [
        (1, 1.0, 1.0, at, 200, good % 5),
        (2, 1.0, 1.0, at, 200, good % 31),
        (3, 2.0, 2.0, at, 200, good % 9),
        (4, 2.0, 2.0, at + dt.timedelta(hours=1), 500, None),
        (5, 3.0, 3.0, at, 200, "{oops"),
        (6, 4.0, 4.0, at, None, None),
    ]
    return spark.createDataFrame(answers, "request_id long, lat double, lon double, requested_at timestamp, http_status int, body string")


def test_weather_joins_by_rounded_coordinate(spark, responses):
    places = [(1, 1.0000004, 1.0), (2, 2.0, 2.0), (3, None, 1.0), (4, 7.0, 7.0)]
    lines = spark.createDataFrame(places, "line_no int, latitude double, longitude double")
    got = enrichment.enrich_with_weather(lines, enrichment.weather_lookup_table(responses))
    missing = (None, None, None)
    assert rows(got, "line_no", "temp", "humidity", "weather") == [(1, 31.0, 50.0, "Rain"), (2, *missing), (3, *missing), (4, *missing)]


def test_failed_lookups_are_listed_with_their_reason(spark, responses):
    needed = spark.createDataFrame([(float(i), float(i)) for i in range(1, 6)], "lat double, lon double")
    assert rows(enrichment.failed_lookup_retries(needed, responses)) == [
        (2.0, 2.0, "http_error", 2, 500),
        (3.0, 3.0, "bad_body", 1, 200),
        (4.0, 4.0, "timeout", 1, None),
        (5.0, 5.0, "never_requested", 0, None),
    ]


def test_delays_by_weather(spark):
    lines = [("Rain", 30.0, 1.0, 2), ("Rain", 35.0, 0.0, 4), ("Rain", 10.0, 1.0, 1), (None, None, 0.0, 3), ("Clear", 20.0, -1.0, 3)]
    df = spark.createDataFrame(lines, "weather string, temp double, label double, delivery_time int")
    assert rows(analytics.weather_delay_breakdown(df)) == [
        ("Clear", "mild", 1, 0, 0.0, 3.0),
        ("Rain", "cold", 1, 1, 1.0, 1.0),
        ("Rain", "hot", 2, 1, 0.5, 3.0),
        (None, "unknown", 1, 0, 0.0, 3.0),
    ]


def test_suggested_actions(spark):
    asked = [(1, 25.0, "Standard Class", 51, 1), (2, 20.0, "First Class", 50, 1), (3, 90.0, "Standard Class", 99, 0)]
    df = spark.createDataFrame(asked, "request_id int, discount_pct double, shipping_mode string, order_item_quantity int, predicted int")
    late = ["expedite", "faster_shipping", "monitor_market", "reduce_discount", "split_order"]
    assert rows(recommendations.recommendations(df)) == [
        *[(1, a) for a in late], (2, "expedite"), (2, "monitor_market"), (3, "keep_settings"), (3, "monitor_metrics")
    ]


def test_statistics_of_numbers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,), (None,)], "sales double")
    got = bi.summary_statistics(df, ["sales"]).first()
    assert tuple(got)[:3] == ("sales", 4, 3.0)
    assert tuple(got)[3:] == pytest.approx((2.160246899, 1.0, 1.75, 2.5, 3.75, 6.0))


def test_report_texts(spark):
    perf = spark.createDataFrame(
        [("Europe", 1234.6, -20.2, 5, 1, 0.2)],
        "market string, total_sales double, total_profit double, order_count long, delayed_count long, delay_rate_rounded double",
    )
    assert rows(bi.formatted_market_report(perf)) == [("Europe", "$ 1,235", "$ -20", 5, 1, "20.00%")]


@pytest.fixture(scope="module")
def small_extract(spark, tmp_path_factory, responses):
    """A folder of tables with seven raw lines, made up so that each cleaning rule but the profit fences drops one."""
    usual = {
        "extract_file": "deliveries_20171105.csv", "payment_type": "debit", "profit_per_order": 10.0, "sales": 100.0,
        "customer_id": 7.0, "product_card_id": 3.0, "order_item_product_price": 50.0, "order_item_quantity": 2.0,
        "order_date": "2017-11-01 00:00:00+01:00", "shipping_date": "2017-11-04 00:00:00+01:00", "latitude": 1.0,
        "longitude": 1.0, "label": 1.0, "market": "Europe", "shipping_mode": "First Class", "order_state": "Kent",
    }
    changes = [
        {"profit_per_order": 5.0}, {"order_id": 1.5}, {"sales": None}, {"profit_per_order": 100.0},
        {"shipping_date": "2017-10-01", "profit_per_order": 20.0}, {"order_date": "soon"},
        {"payment_type": "cheque", "market": "Africa", "label": 0.0},
    ]
    lines = [{**usual, "line_no": i, "order_id": float(i), **change} for i, change in enumerate(changes, 1)]
    folder = str(tmp_path_factory.mktemp("tables"))
    raw = spark.createDataFrame([tuple(line.get(f.name) for f in RAW_SCHEMA.fields) for line in lines], RAW_SCHEMA)
    raw.write.parquet(f"{folder}/delivery_raw.parquet")
    responses.write.parquet(f"{folder}/weather_responses.parquet")
    return folder


def test_audit_counts_each_rule(spark, small_extract):
    assert rows(reports.cleaning_audit(spark, small_extract)) == [
        (1, "input", 0, 7, 1, 1),
        (2, "first_per_key", 1, 6, 1, 1),
        (3, "null_critical", 1, 5, 1, 1),
        (4, "profit_outlier", 0, 5, 1, 1),
        (5, "margin", 1, 4, 1, 1),
        (6, "date_order", 2, 2, 0, 1),
    ]


def test_ids_become_whole_number_text(spark, small_extract):
    got = rows(reports.normalize_item_ids(spark, small_extract), "line_no", "order_id", "customer_id", "category_id")
    assert got[:3] == [(1, "1", "7", None), (2, "1", "7", None), (3, "3", "7", None)]


def test_first_lines_are_read_from_the_extracts_unless_an_item_has_several(spark, small_extract):
    firsts = inputs.first_lines(spark, small_extract)
    assert any("delivery_raw.parquet" in file for file in firsts.inputFiles())
    assert sorted(map(str, firsts.collect())) == sorted(map(str, cleaning.dedupe(inputs.raw(spark, small_extract)).collect()))


def test_quality_gate_shares(spark, small_extract):
    assert rows(reports.quality_gate(spark, small_extract)) == [
        ("completeness", pytest.approx(5 / 6), 0.95, False),
        ("consistency", 1.0, 0.99, True),
        ("validity", pytest.approx(1 / 5), 0.98, False),
    ]


def test_training_table_and_its_csv(spark, small_extract):
    assert rows(ml.class_distribution(spark, small_extract)) == [(0, 1, 50.0), (1, 1, 50.0)]
    table = ml.build_ml_dataset(spark, small_extract)
    assert rows(table, "line_no", "is_delayed", "market_Europe") == [(1, 1, 1), (7, 0, 0)]
    assert rows(ml.export_ml_dataset_csv(spark, small_extract)) == rows(table)
    # All features come from one stored table, so the split joins no dimension again.
    plan = ml.stratified_split(spark, small_extract)._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_key" not in plan and "product_key" not in plan


def test_rows_are_not_dealt_out_by_market(spark, small_extract):
    joins = ml.feature_extract(spark, small_extract)._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in joins.splitlines() if "Join LeftOuter" in line)
    assert "market#" in last and "rightHint=(strategy=broadcast)" in last


def test_requests_outside_the_bounds_are_invalid(spark):
    usual = {"sales": 10.0, "order_item_quantity": 1, "order_item_product_price": 5.0, "discount_pct": 0.0, "profit_per_order": 1.0, "shipping_mode": "Same Day"}
    wrong = [{}, {"sales": 0.5}, {"order_item_quantity": 1001}, {"discount_pct": None}, {"shipping_mode": "same day"}, {"profit_per_order": None}]
    kinds = "sales double, order_item_quantity int, order_item_product_price double, discount_pct double, profit_per_order double, shipping_mode string, id int"
    df = spark.createDataFrame([(*{**usual, **w}.values(), i) for i, w in enumerate(wrong)], kinds)
    assert [r[0] for r in df.orderBy("id").select(ml.request_validity()).collect()] == [True] + [False] * 5
    made = df.filter("id = 0").withColumns({"order_date": F.lit(None).cast("date"), "order_item_profit_ratio": F.lit(None).cast("double")})
    features = ml.request_features(made, {"shipping_mode": ["Same Day"]}).first()["features"]
    assert features == pytest.approx([0, 1, 1, 0.1, 1, 0, 0, 0, 1, 10, 1, 0], abs=1e-4)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_order_gaps_of_an_account_spread_over_many_ranges(spark, coalesce):
    orders = [("heavy", f"{i:04d}", DAY + dt.timedelta(days=i * i % 97)) for i in range(600)]
    orders += [(f"c{i}", f"{i}", DAY) for i in range(50)] + [(None, "b", DAY), (None, "a", DAY), (None, "c", DAY + dt.timedelta(days=3))]
    lines = [*orders, *[(c, o, d + dt.timedelta(days=1)) for c, o, d in orders[::7]]]  # later lines of the same orders
    expected, last = [], {}
    for customer, order, day in sorted(orders, key=lambda r: (r[0] or "", r[2], r[1])):
        seq, previous = last.get(customer, (0, None))
        expected.append((customer, order, day, seq + 1, (day - previous).days if previous else None))
        last[customer] = (seq + 1, day)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        gaps = analytics.customer_order_gaps(spark.createDataFrame(lines, "customer_id string, order_id string, order_date_parsed date"))
        assert rows(gaps) == sorted(expected, key=repr)
    finally:
        spark.conf.set(setting, before)


def test_filter_values_and_date_range(spark):
    view = spark.createDataFrame(
        [("Europe", "Same Day", DAY), ("Africa", None, DAY + dt.timedelta(days=9)), (None, "First Class", None), ("Europe", "Same Day", DAY)],
        "market string, shipping_mode string, order_date date",
    )
    assert rows(bi.filter_domains(view), "kind", "value", "position") == [
        ("first_date", "2017-11-04", 1),
        ("last_date", "2017-11-13", 1),
        ("market", "Africa", 1),
        ("market", "Europe", 2),
        ("shipping_mode", "First Class", 1),
        ("shipping_mode", "Same Day", 2),
    ]
