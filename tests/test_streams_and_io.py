"""Streams, incremental loads and CSV round trips on rows built here or read from the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from shipflow.operators.cleaning import CLEANED_COLUMNS, clean_deliveries
from shipflow.operators.incremental import merge_first_lines
from shipflow.plans import etl
from shipflow.schema import ITEM_KEY, RAW_SCHEMA
from shipflow.sources.tables import read_delivery_raw
from shipflow.streaming import extract_streams as es
from tests.compare import assert_same_rows, rows_of


def _raw(spark, data_root):
    return read_delivery_raw(spark, os.path.join(data_root, "sf0.001"))


def _land_files(spark, raw, folder: str, parts: int) -> None:
    """Write the lines as several files, one per write, oldest extracts first."""
    files = sorted(r[0] for r in raw.select("extract_file").distinct().collect())
    step = max(1, len(files) // parts)
    for i in range(0, len(files), step):
        chunk = files[i : i + step]
        raw.filter(F.col("extract_file").isin(chunk)).coalesce(1).write.mode("append").parquet(folder)


def test_stream_market_kpis_equals_batch_and_survives_restart(spark, data_root):
    raw = _raw(spark, data_root)
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/src"
    _land_files(spark, raw, src, 4)
    # Re-send one file's lines as a new file: repeats arrive in a later batch.
    first = raw.select("extract_file").orderBy("extract_file").first()[0]
    raw.filter(F.col("extract_file") == first).coalesce(1).write.mode("append").parquet(src)
    lines = es.extract_line_stream(spark, src, bytes_per_batch=str(2))
    got = es.stream_market_kpis(lines, f"{work}/ck", f"{work}/out")
    want = (
        raw.dropDuplicates(["extract_file", "line_no"])
        .filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sales").cast("decimal(38,4)")).cast("double").alias("total_sales"),
            F.count_if(F.col("label") == 1).alias("delayed"),
            F.count_if(F.col("label").isin(0, -1)).alias("on_time"),
            F.count_if(F.col("label").isNull()).alias("unlabelled"),
        )
    )
    cols = want.columns
    assert_same_rows(rows_of(got, cols), rows_of(want, cols))
    # A restart with nothing new keeps the same totals.
    again = es.stream_market_kpis(es.extract_line_stream(spark, src, bytes_per_batch=str(2)), f"{work}/ck", f"{work}/out")
    assert_same_rows(rows_of(again, cols), rows_of(want, cols))


def test_stream_new_coordinates_emits_each_pair_once(spark, data_root):
    raw = _raw(spark, data_root)
    work = tempfile.mkdtemp(prefix="stream-")
    _land_files(spark, raw, f"{work}/src", 5)
    got = es.stream_new_coordinates(es.extract_line_stream(spark, f"{work}/src", bytes_per_batch=1), f"{work}/ck", f"{work}/out")
    rows = got.collect()
    assert len(rows) == len({(r["lat"], r["lon"]) for r in rows})
    lat = F.rint(F.col("latitude") * 1e6) / 1e6
    lon = F.rint(F.col("longitude") * 1e6) / 1e6
    want = (
        raw.select(lat.alias("lat"), lon.alias("lon"), "extract_file", "line_no")
        .dropna(subset=["lat", "lon"])
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("extract_file", "line_no")).alias("f"))
        .select("lat", "lon", F.col("f.extract_file").alias("first_file"), F.col("f.line_no").alias("first_line"))
    )
    assert_same_rows([tuple(r) for r in rows], rows_of(want, ["lat", "lon", "first_file", "first_line"]))


def test_incremental_merge_restarts_and_ignores_reapplied_files(spark, data_root):
    from shipflow.operators.cleaning import normalize_ids

    lines = normalize_ids(_raw(spark, data_root), ITEM_KEY)
    state = tempfile.mkdtemp(prefix="merge-")
    files = sorted(r[0] for r in lines.select("extract_file").distinct().collect())
    # A first run that stopped after part of the files.
    merge_first_lines(lines.filter(F.col("extract_file").isin(files[: len(files) // 3])), ITEM_KEY, ["sales"], state, 50)
    got = merge_first_lines(lines, ITEM_KEY, ["sales"], state, 50)
    again = merge_first_lines(lines, ITEM_KEY, ["sales"], state, 50)
    cols = [*ITEM_KEY, "extract_file", "line_no", "sales"]
    want = lines.groupBy(*ITEM_KEY).agg(F.min(F.struct("extract_file", "line_no", "sales")).alias("f")).select(*ITEM_KEY, "f.*")
    assert_same_rows(rows_of(got, cols), rows_of(want, cols))
    assert_same_rows(rows_of(again, cols), rows_of(want, cols))


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up lines with commas, quotes, line breaks, spaces, non-ASCII text,
    # NaN, NULL and empty strings.
    values = {f.name: None for f in RAW_SCHEMA.fields}
    odd_rows = []
    for i, text in enumerate(['a,b', 'say "hi"', "two\nlines", "  padded  ", "Belhølán ™", "", None]):
        row = dict(values, extract_file="extract_20990101.csv", line_no=i, product_name=text, market=text)
        row["sales"] = float("nan") if i == 0 else 1234567.891 + i
        row["latitude"] = -45.0202706
        odd_rows.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    df = spark.createDataFrame(odd_rows, RAW_SCHEMA)
    path = f"{tempfile.mkdtemp(prefix='csv-')}/extract"
    etl.write_extract_csv(df, path)
    back = etl.read_extract_csv(spark, path)
    cols = df.columns
    assert_same_rows(rows_of(back, cols), rows_of(df, cols), digits=12)


def test_csv_files_have_a_bounded_number_of_lines(spark, tmp_path):
    lines = spark.range(0, 25, 1, 1).select([F.col("id").cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])
    path = str(tmp_path / "extract")
    etl.write_extract_csv(lines, path, lines_per_file=10)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 3
    assert_same_rows(rows_of(etl.read_extract_csv(spark, path), lines.columns), rows_of(lines, lines.columns))


def test_cleaning_the_odd_tables_matches_sql(spark, data_root):
    import duckdb

    odd = os.path.join(data_root, "odd")
    got = clean_deliveries(read_delivery_raw(spark, odd))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW delivery_raw AS SELECT * FROM read_parquet('{odd}/delivery_raw.parquet')")
    want = con.execute(f"SELECT {', '.join(CLEANED_COLUMNS)} FROM ({etl.CLEANED_LINES_SQL})").fetchall()
    assert_same_rows(rows_of(got, CLEANED_COLUMNS), want)


@pytest.mark.parametrize("merge", ["items", "keys"])
def test_a_stop_between_writing_and_logging_loses_nothing(spark, data_root, monkeypatch, merge):
    from shipflow.operators import incremental
    from shipflow.operators.cleaning import normalize_ids

    lines = normalize_ids(_raw(spark, data_root), ITEM_KEY)
    if merge == "items":
        run = lambda state: incremental.merge_first_lines(lines, ITEM_KEY, ["sales"], state, 300)
    else:
        run = lambda state: incremental.merge_dimension_keys(lines.select("customer_id", "extract_file", "line_no"), "customer_id", state, 300)
    expected = run(tempfile.mkdtemp(prefix="merge-"))
    state, log = tempfile.mkdtemp(prefix="merge-"), incremental._log
    calls = []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        log(*args)

    monkeypatch.setattr(incremental, "_log", stop)
    with pytest.raises(InterruptedError):
        run(state)
    monkeypatch.setattr(incremental, "_log", log)
    assert_same_rows(rows_of(run(state), expected.columns), rows_of(expected, expected.columns))


@pytest.mark.parametrize("job", ["stream_market_kpis", "stream_new_coordinates", "stream_shipping_day_counts"])
def test_streams_read_single_files_and_folders_alike(spark, data_root, job):
    from shipflow.plans import streams

    raw, results = _raw(spark, data_root), []
    folder, single = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="tables-")
    raw.repartition(3).write.parquet(f"{folder}/delivery_raw.parquet")
    raw.toPandas().to_parquet(f"{single}/delivery_raw.parquet", index=False)
    for where in (folder, single):
        got = getattr(streams, job)(spark, where)
        # Watermarks may drop other late lines where batches differ; each table is one batch here.
        results.append(rows_of(got, got.columns))
    assert results[0]
    assert_same_rows(*results)


def test_missing_profit_is_an_outlier(spark, data_root):
    from shipflow.plans import reports

    rows = reports.profit_rule_rejects(spark, os.path.join(data_root, "odd")).filter("profit_per_order IS NULL").collect()
    assert all(r["reason"] == "outlier" for r in rows)


def test_dashboard_view_without_a_dimension(spark, data_root, monkeypatch):
    from shipflow.plans import dashboard, inputs

    tables = inputs.star(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(inputs, "star", lambda *_: {**tables, "dim_market": None})
    view = dashboard.bi_fact_view(spark, os.path.join(data_root, "sf0.001"))
    assert view.count() == tables["fact_shipments"].count() and view.filter("market IS NOT NULL").count() == 0


def test_load_time_without_a_date_in_the_names(spark):
    import datetime as dt

    from shipflow.plans import inputs

    lines = spark.createDataFrame([("extract.csv",), ("extract_99999999.csv",)], "extract_file string")
    began = dt.datetime.now()
    assert began <= inputs.logical_load_time(lines) <= dt.datetime.now()


def test_a_later_session_finds_stored_results(tmp_path):
    """Two sessions with the same configured folder use the same place for models and stream state."""
    import subprocess
    import sys

    code = (
        "from shipflow.session import build_session, work_path;"
        f"s = build_session('local[1]', **{{'spark.checkpoint.dir': '{tmp_path}'}});"
        "print('AT', work_path(s, 'models'))"
    )
    found = [subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120).stdout.split("AT ")[-1] for _ in range(2)]
    assert found[0] == found[1] and "models" in found[0]
