"""Laws the warehouse must keep, checked on the sf0.01 tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shipflow.operators.warehouse import DIMENSIONS
from shipflow.plans import etl, inputs, reports
from tests.compare import assert_same_rows, rows_of


def test_keys_are_unique_dense_and_resolved(spark, sf001):
    pk = {r["table_name"]: r for r in reports.check_primary_keys(spark, sf001).collect()}
    for name, r in pk.items():
        if name != "delivery_raw":
            assert (r["null_keys"], r["repeated_keys"], r["excess_rows"]) == (0, 0, 0), name
    for r in reports.check_foreign_keys(spark, sf001).collect():
        assert r["orphans"] == 0 and r["orphan_keys"] == 0, r["relation"]
    star = inputs.star(spark, sf001)
    for name, spec in DIMENSIONS.items():
        k = star[name].agg(F.min(spec.key).alias("lo"), F.max(spec.key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
        assert (k["lo"], k["hi"]) == (1, k["n"]), name


def test_counts_follow_the_enriched_lines(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in etl.warehouse_table_counts(spark, sf001).collect()}
    enriched = inputs.enriched(spark, sf001)
    assert counts["fact_shipments"] == counts["enriched"] == enriched.count()
    for name, spec in DIMENSIONS.items():
        assert counts[name] == enriched.select(*spec.natural).distinct().count(), name


def test_incremental_keys_equal_first_seen_keys(spark, sf001):
    inc = etl.incremental_dimension_keys(spark, sf001).select("customer_key", "customer_id")
    full = inputs.star(spark, sf001)["dim_customer"].select("customer_key", "customer_id")
    assert_same_rows(rows_of(inc, inc.columns), rows_of(full, inc.columns))


def test_rebuilding_the_star_gives_identical_tables(spark, sf001):
    lines = inputs.enriched(spark, sf001)
    load_time = inputs.logical_load_time(inputs.raw(spark, sf001))
    a = etl.publish_star_schema(lines, tempfile.mkdtemp(prefix="star-a-"), load_time)
    b = etl.publish_star_schema(lines, tempfile.mkdtemp(prefix="star-b-"), load_time)
    for name in a:
        cols = a[name].columns
        assert_same_rows(rows_of(a[name], cols), rows_of(b[name], cols))
