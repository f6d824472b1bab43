"""Refresh replays, delay drivers, spellings, masked copies and track records against brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipflow.operators import cleaning
from shipflow.operators.delay_drivers import TRAITS, delay_drivers
from shipflow.operators.masking import PLACE, mask_customers
from shipflow.operators.refreshes import replay_refreshes
from shipflow.operators.spellings import unify_spellings, use_names
from shipflow.operators.track_record import track_record_features
from shipflow.plans import etl, inputs, ml


@pytest.mark.parametrize("range_rows", [100_000, 700])
def test_replayed_refreshes_equal_cleaning_each_day_anew(spark, sf001, range_rows):
    raw, firsts = inputs.raw(spark, sf001), inputs.first_lines(spark, sf001)
    got = {r["extract_file"]: r for r in replay_refreshes(raw, firsts, range_rows).collect()}
    files = sorted(r[0] for r in raw.select("extract_file").distinct().collect())
    assert sorted(got) == files
    ok = cleaning.margin_ok() & cleaning.delivery_days().isNotNull()
    lines = cleaning.parse_dates(cleaning.drop_null_critical(firsts)).select("extract_file", "profit_per_order", "sales", "label", ok.alias("ok")).toPandas()
    name, profit = lines["extract_file"].to_numpy(), lines["profit_per_order"].to_numpy(dtype=float)
    before = np.zeros(len(lines), dtype=bool)
    for file in files:
        known = name <= file
        profits = profit[known & ~np.isnan(profit)]
        row = got[file]
        if len(profits) == 0:
            assert (row["lower_fence"], row["upper_fence"], row["loaded_rows"], row["total_sales"]) == (None, None, 0, 0.0)
            continue
        q1, q3 = np.quantile(profits, [0.25, 0.75])
        low, high = q1 - 100 * (q3 - q1), q3 + 10 * (q3 - q1)
        assert (row["lower_fence"], row["upper_fence"]) == pytest.approx((low, high), abs=1e-6)
        kept = known & lines["ok"].to_numpy() & (profit >= low - 1e-6) & (profit <= high + 1e-6)
        want = (kept.sum(), (kept & ~before).sum(), (before & ~kept).sum(), (kept & (lines["label"] == 1)).sum())
        assert (row["loaded_rows"], row["added_rows"], row["removed_rows"], row["delayed_rows"]) == want
        assert row["total_sales"] == pytest.approx(lines["sales"][kept].sum(), abs=1e-3)
        before = kept
    assert sum(r["removed_rows"] for r in got.values()) > 0  # the fences did move past some lines
    assert got[files[-1]]["loaded_rows"] == inputs.cleaned(spark, sf001).count()


def test_replay_of_nothing_and_of_unusable_lines(spark, sf001):
    raw = inputs.raw(spark, sf001)
    nothing = raw.limit(0)
    assert replay_refreshes(nothing, cleaning.dedupe(nothing)).collect() == []
    unusable = raw.limit(3).withColumn("sales", F.lit(None).cast("double")).withColumn("extract_file", F.lit("a"))
    assert [tuple(r) for r in replay_refreshes(unusable, cleaning.dedupe(unusable)).collect()] == [("a", 0, 0, 0, 0, 0.0, None, None)]


def _drivers(rows: list[dict], traits: list[str], least_percent: int) -> dict:
    """Every combination by itself, counted row by row."""
    seen, late = Counter(), Counter()
    for row in rows:
        held = [(t, row[t]) for t in traits if row[t] is not None]
        for k in range(4):
            for combination in combinations(held, k):
                seen[combination] += 1
                late[combination] += row["is_delayed"] == 1
    rate = {c: late[c] / n for c, n in seen.items()}
    return {
        c: (n, late[c], rate[c], rate[c] - max(rate[p] for p in combinations(c, len(c) - 1)))
        for c, n in seen.items()
        if c and n * 100 >= len(rows) * least_percent
    }


def test_delay_drivers_equal_brute_force(spark, sf001):
    features = ml._value_features(spark, sf001).select(*TRAITS, "is_delayed")
    small = spark.createDataFrame([("a", 1, 1), ("a", None, 0), (None, 1, 1), ("", 0, 0), ("a", 1, 1)], "market string, is_hot int, is_delayed int")
    for rows, traits, percent in ((features, TRAITS, 1), (small, ["market", "is_hot"], 30), (small.limit(0), ["market", "is_hot"], 1)):
        found = delay_drivers(rows, traits, least_percent=percent).collect()
        got = {tuple((t, r[t]) for t in traits if r[t] is not None): (r["rows"], r["delayed"], r["delay_rate"], r["excess"]) for r in found}
        assert len(got) == len(found)
        want = _drivers([r.asDict() for r in rows.collect()], traits, percent)
        assert got.keys() == want.keys()
        assert all(got[c] == pytest.approx(want[c]) for c in want)


def test_spellings_of_one_name(spark):
    e_acute, e_and_accent, wide_space = chr(0xE9), "e" + chr(0x301), chr(0x3000)
    texts = ["Europe", "Europe", "EUROPE ", f"{wide_space}europe", "Caf" + e_acute, "CAF" + e_and_accent.upper(), "Cafe", "stra" + chr(0xDF) + "e", "STRASSE",
             "New  York", "new york", "new york", "", " ", None, "a" + chr(0x1C), "a"]
    lines = spark.createDataFrame([(t, "x") for t in texts], "market string, order_city string")
    columns = ["market", "order_city"]
    names = unify_spellings(lines, columns)
    got = {r["spelling"]: (r["rows"], r["name"], r["name_rows"]) for r in names.filter("column_name = 'market'").collect()}
    assert got == {
        "Europe": (2, "Europe", 4), "EUROPE ": (1, "Europe", 4), f"{wide_space}europe": (1, "Europe", 4),
        "Caf" + e_acute: (1, "CAF" + e_and_accent.upper(), 2), "CAF" + e_and_accent.upper(): (1, "CAF" + e_and_accent.upper(), 2), "Cafe": (1, "Cafe", 1),
        "stra" + chr(0xDF) + "e": (1, "STRASSE", 2), "STRASSE": (1, "STRASSE", 2),
        "New  York": (1, "new york", 3), "new york": (2, "new york", 3), "": (1, "", 2), " ": (1, "", 2),
        "a" + chr(0x1C): (1, "a" + chr(0x1C), 1), "a": (1, "a", 1),
    }
    named = use_names(lines, names, columns)
    assert named.count() == len(texts) and named.filter("market IS NULL").count() == 1
    assert unify_spellings(named, columns).filter("spelling != name").count() == 0


def _kept_places(rows: list[tuple], least: int) -> list[tuple]:
    """The places that may stay, step by step as a person would do it."""
    out, left = {}, list(range(len(rows)))
    for parts in (3, 2, 1):
        customers = defaultdict(set)
        for i in left:
            if None not in rows[i][:parts]:
                customers[rows[i][:parts]] |= {rows[i][3]} - {None}
        for i in left:
            if len(customers.get(rows[i][:parts], ())) >= least:
                out[i] = rows[i][:parts] + (None,) * (3 - parts)
        left = [i for i in left if i not in out]
    return [out.get(i, (None,) * 3) for i in range(len(rows))]


def test_masked_lines_hide_customers(spark, sf001, caplog):
    secret = "made up for this test"
    lines = inputs.cleaned(spark, sf001)
    odd = spark.createDataFrame(
        [("A", "s", "c", "1"), ("A", "s", "c", "2"), ("A", "s", None, "1"), ("A", "s", "d", "3"), ("A", None, "c", "4"), ("A", None, "c", "5"),
         (None, "s", "c", "1"), (None, "s", "c", "2"), ("B", "s", "c", None), ("B", "s", "c", "1"), ("A", "s", "c", "2")],
        ", ".join(f"{c} string" for c in [*PLACE, "customer_id"]),
    )
    for rows, least in ((lines, 5), (odd, 2)):
        original = [tuple(r) for r in rows.select(*PLACE, "customer_id").collect()]
        ids = [None if r[3] is None else hmac.new(secret.encode(), r[3].encode(), hashlib.sha256).hexdigest() for r in original]
        masked = mask_customers(rows, secret, least)
        want = Counter((*place, i) for place, i in zip(_kept_places(original, least), ids))
        assert Counter(tuple(r) for r in masked.select(*PLACE, "customer_id").collect()) == want
        assert secret not in masked._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        mask_customers(odd, "")
    stored = etl.mask_deliveries(spark, sf001, secret)
    unchanged = [c for c in stored.columns if c not in (*PLACE, "customer_id")]
    assert set(lines.columns) - set(stored.columns) == {"customer_zipcode", "latitude", "longitude", "order_customer_id"}
    assert stored.count() == lines.count() and stored.select(unchanged).exceptAll(lines.select(unchanged)).isEmpty()


def test_track_record_knows_only_what_had_arrived(spark):
    day = dt.date
    rows = [
        ("extract_20170101.csv", 1, "m", 1, day(2016, 12, 1)),
        ("extract_20170102.csv", 1, "m", -1, day(2017, 1, 2)),  # the first label only: the second arrives on this day
        ("extract_20170103.csv", 1, "m", 1, day(2017, 2, 1)),  # ordered after its own extract: not its own history
        ("extract_20170230.csv", 1, "m", 1, day(2017, 1, 3)),  # no valid day: in no history
        ("extract_20170104.csv", 1, None, 1, day(2017, 2, 1)),
        ("extract_20170104.csv", 2, "m", None, day(2017, 2, 1)),
    ]
    lines = spark.createDataFrame(rows, "extract_file string, line_no long, market string, delivery_status_binary int, order_date_parsed date")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in track_record_features(lines, {"market": "market"}).collect()}
    assert [got[r[:2]] for r in rows] == [(0, None), (1, 1.0), (2, 0.5), (2, 0.5), (0, None), (3, pytest.approx(2 / 3))]
