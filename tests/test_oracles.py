"""Jobs against DuckDB statements of the same rules, at sf0.01."""

from __future__ import annotations

import pytest

from shipflow.plans import analytics, etl, star


def test_distinct_customer_sketch_within_error(spark, sf001, duck):
    got = {(r["market"], r["month"]): (r["customers"], r["rows"]) for r in analytics.approx_distinct_customers(spark, sf001).collect()}
    exact = duck.sql(
        f"WITH cleaned AS ({etl.CLEANED_LINES_SQL}) SELECT market, strftime(order_date_parsed, '%Y-%m') AS month, "
        "count(DISTINCT customer_id) AS c, count(*) AS n FROM cleaned "
        "WHERE market IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for market, month, c, n in exact:
        est, rows = got[(market, month)]
        assert rows == n
        assert abs(est - c) <= (2 if c <= 1000 else 0.05 * c)


def test_delivery_time_percentiles_within_rank_error(spark, sf001, duck):
    got = analytics.approx_delivery_time_quantiles(spark, sf001).collect()
    values = {}
    for mode, t in duck.sql(
        f"WITH cleaned AS ({etl.CLEANED_LINES_SQL}) SELECT shipping_mode, delivery_time FROM cleaned WHERE shipping_mode IS NOT NULL"
    ).fetchall():
        values.setdefault(mode, []).append(t)
    for r in got:
        vals = sorted(values[r["shipping_mode"]])
        n = len(vals)
        assert r["rows"] == n and r["days"] in vals
        lo = sum(1 for v in vals if v < r["days"])
        hi = sum(1 for v in vals if v <= r["days"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
