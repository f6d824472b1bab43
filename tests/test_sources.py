"""Sources, sinks and the lookup fetcher on rows built here."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from shipflow.operators import bi, enrichment
from shipflow.sources.tables import read_star_tables


def fake_weather(place: dict, attempt: int):
    """A made-up lookup service: no network, and every third place answers only when asked again."""
    at = int(place["place"])
    if at % 7 == 0:
        raise ConnectionError("made up: no answer")
    if at % 3 == 0 and attempt == 1:
        return (500, '{"cod": 500}') if at % 2 else (200, '{"main": ')
    if at == 11:
        time.sleep(2)
    return 200, '{"main": {"temp": %d, "humidity": 50}, "weather": [{"main": "Rain"}]}' % at


def test_lookups_are_paced_and_go_on_where_they_stopped(spark, tmp_path):
    lines = [(10.0 + (n % 20), 1.0, "a", 100 - n) for n in range(60)] + [(None, 1.0, "a", 0), (5.0, 5.0, "a", 200), (1.0, 1.0, "a", 201)]
    frame = spark.createDataFrame(lines, "latitude double, longitude double, extract_file string, line_no long")
    places = enrichment.places_to_ask(frame, spark.createDataFrame([(5.0, 5.0)], "lat double, lon double"))
    assert [r["lat"] for r in places.orderBy("place").collect()] == [10.0 + n for n in reversed(range(20))] + [1.0]
    pace = enrichment.Pace(batch=6, at_once=2, timeout=1.0, pause=0, backoff=0)
    store = str(tmp_path / "lookups")

    def stops(place, attempt):
        if place["place"] > 12:
            os._exit(1)  # made up: the machine goes down in the third batch
        return fake_weather(place, attempt)

    with pytest.raises(Exception):
        enrichment.fetch_lookups(places, stops, store, pace)
    kept = {name: os.path.getmtime(f"{store}/{name}/_SUCCESS") for name in sorted(os.listdir(store)) if os.path.exists(f"{store}/{name}/_SUCCESS")}
    assert list(kept) == ["batch=000000001", "batch=000000002"]
    found = enrichment.with_reading(enrichment.fetch_lookups(places, fake_weather, store, pace)).join(places, ["lat", "lon"])
    assert kept == {name: os.path.getmtime(f"{store}/{name}/_SUCCESS") for name in kept}  # no request is repeated
    got = {r["place"]: (r["batch"], r["attempts"], r["http_status"], r["temp"]) for r in found.collect()}
    failed = {7, 11, 14, 21}
    assert got == {
        n: (1 + (n - 1) // 6, *((3, None, None) if n in failed else (2 if n % 3 == 0 else 1, 200, float(n)))) for n in range(1, 22)
    }


def test_places_are_read_once_for_many_batches(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(place):
        read.add(1)
        return place

    places = spark.range(1, 101).selectExpr("double(id) lat", "0D lon", "id place")
    counted = spark.createDataFrame(places.rdd.map(seen), places.schema)
    pace = enrichment.Pace(batch=5, pause=0, backoff=0)
    found = enrichment.fetch_lookups(counted, lambda place, attempt: (200, "{}"), str(tmp_path / "lookups"), pace)
    assert sorted((r["lat"], r["batch"]) for r in found.collect()) == [(float(n), 1 + (n - 1) // 5) for n in range(1, 101)]
    assert read.value <= 300  # to count them and to deal them out, not once for each of the 20 batches


def test_missing_dimension_leaves_nulls_missing_fact_fails(spark):
    base = tempfile.mkdtemp(prefix="star-")
    spark.createDataFrame(
        [(1, 1, 1, 20160102, 5.0, 1.0, 2.0, 1, "f", 1)],
        "market_key long, shipping_key long, customer_key long, date_key int, sales double, "
        "profit_per_order double, order_item_quantity double, delivery_status_binary int, extract_file string, line_no long",
    ).write.parquet(f"{base}/fact_shipments")
    spark.createDataFrame([(1, "Andes")], "market_key long, market string").write.parquet(f"{base}/dim_market")
    t = read_star_tables(spark, base, ["fact_shipments", "dim_market", "dim_shipping", "dim_customer"])
    row = bi.bi_fact_view(t["fact_shipments"], t["dim_market"], t["dim_shipping"], t["dim_customer"]).first()
    assert row["market"] == "Andes" and row["shipping_mode"] is None and row["customer_segment"] is None
    with pytest.raises(FileNotFoundError):
        read_star_tables(spark, tempfile.mkdtemp(prefix="empty-"), ["fact_shipments"])
