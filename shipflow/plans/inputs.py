"""The chain of stage outputs every job starts from.

raw -> cleaned -> enriched -> star schema. Each stage is published once per
version of its input files (a fingerprint of their paths, sizes and
modification times) as Parquet under the session's shared folder, and jobs
downstream read the published tables instead of recomputing them. A stage
is written to a fresh folder and then named by an atomically replaced
marker, so a failed or concurrent build never exposes partial tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.operators.cleaning import clean_and_audit, first_of_several, normalize_ids, repeated_keys, split_by_repeats
from shipflow.operators.enrichment import distinct_coordinates, enrich_with_weather, weather_lookup_table
from shipflow.operators.warehouse import DIMENSIONS, build_dim_time, build_dimension, build_fact, normalize_columns
from shipflow.schema import ITEM_KEY, LINE_ORDER
from shipflow.session import new_run_path, work_path
from shipflow.sources.tables import (
    _fs_and_path,
    read_delivery_raw,
    read_marker,
    read_star_tables,
    read_weather_responses,
    table_path,
    write_marker,
)

STAR_TABLES = [
    "dim_market",
    "dim_payment",
    "dim_time",
    "dim_customer",
    "dim_product",
    "dim_shipping",
    "dim_weather",
    "fact_shipments",
]


RULES_VERSION = 3  # raise it when a stage's rules change, so that older results are built anew


def fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Version of the input tables: paths, sizes and modification times of their files."""
    parts = [f"rules {RULES_VERSION}"]
    for name in tables:
        fs, path = _fs_and_path(spark, table_path(data_dir, name))
        for st in fs.listStatus(path):
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def stage_folder(
    spark: SparkSession, stage: str, data_dir: str, tables: Sequence[str], build: Callable[[], dict[str, DataFrame]]
) -> str:
    """The folder of the stage's tables for this input version, built and published if absent."""
    marker = work_path(spark, "stages", f"{stage}-{fingerprint(spark, data_dir, tables)}", "CURRENT")
    run = read_marker(spark, marker)
    if run is None:
        run = new_run_path(spark, stage)

        def write(name: str, df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{run}/{name}")
            return df

        _concurrently(write, build())
        write_marker(spark, marker, run)
    return run.strip()


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery_raw(spark, data_dir)


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each item.

    Only those of items with several lines are stored, once per version of the
    raw extracts. All others are read from the extracts, so that these aren't
    written a second time.
    """
    lines = normalize_ids(raw(spark, data_dir), ITEM_KEY)
    keys = stage_folder(spark, "repeated_items", data_dir, ["delivery_raw"], lambda: {"keys": repeated_keys(lines)})
    single, several = split_by_repeats(lines, ITEM_KEY, repeats=spark.read.parquet(f"{keys}/keys"))
    firsts = stage_folder(spark, "repeated_first_lines", data_dir, ["delivery_raw"], lambda: {"lines": first_of_several(several)})
    return single.unionByName(spark.read.schema(lines.schema).parquet(f"{firsts}/lines"))


def cleaning_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaned lines and their audit are stored, as tables cleaned and audit."""

    def build() -> dict[str, DataFrame]:
        cleaned_lines, audit = clean_and_audit(raw(spark, data_dir), first_lines(spark, data_dir))
        return {"cleaned": cleaned_lines, "audit": audit}

    return stage_folder(spark, "cleaned", data_dir, ["delivery_raw"], build)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines, published once per version of the raw extracts."""
    return spark.read.parquet(f"{cleaning_folder(spark, data_dir)}/cleaned")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-rule audit of the published cleaning."""
    return spark.read.parquet(f"{cleaning_folder(spark, data_dir)}/audit")


def lookup_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the lookup results for the coordinates of the cleaned lines are stored, as table lookup."""

    def build() -> dict[str, DataFrame]:
        needed = distinct_coordinates(cleaned(spark, data_dir)).select("lat", "lon")
        lookup = weather_lookup_table(read_weather_responses(spark, data_dir))
        return {"lookup": lookup.join(needed, ["lat", "lon"], "left_semi")}

    return stage_folder(spark, "weather_lookup", data_dir, ["delivery_raw", "weather_responses"], build)


def enriched_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaned lines with weather are stored, as table enriched."""

    def build() -> dict[str, DataFrame]:
        lookup = spark.read.parquet(f"{lookup_folder(spark, data_dir)}/lookup")  # stored before the join
        return {"enriched": enrich_with_weather(cleaned(spark, data_dir), lookup)}

    return stage_folder(spark, "enriched", data_dir, ["delivery_raw", "weather_responses"], build)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines with weather, published once per version of both inputs."""
    return spark.read.parquet(f"{enriched_folder(spark, data_dir)}/enriched")


def logical_load_time(raw_lines: DataFrame) -> dt.datetime:
    """Load time of a run: midnight after the latest extract day.

    Deriving it from the data makes a rerun of the same extracts stamp the
    same ``created_at``. When no file name has a valid date, it is now.
    """
    day = raw_lines.select(
        F.max(F.try_to_date(F.regexp_extract("extract_file", r"(\d{8})", 1), "yyyyMMdd")).alias("d")
    ).first()["d"]
    if day is None:
        return dt.datetime.now()
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def build_star(
    lines: DataFrame, load_time: dt.datetime, publish: Callable[[str, DataFrame], DataFrame], readings: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Dimensions first, each published; the fact resolves keys against the published dimensions.

    Only the weather dimension needs weather. `readings` has its columns of
    the lines if the lines themselves have none.
    """
    e = normalize_columns(lines)
    sources = {"dim_weather": e if readings is None else normalize_columns(readings)}
    plans = {name: build_dimension(sources.get(name, e), spec, load_time) for name, spec in DIMENSIONS.items()}
    plans["dim_time"] = build_dim_time(e, load_time)
    # The dimensions are independent jobs, each small next to the cluster:
    # submitted together, they share the executors instead of queueing.
    out = _concurrently(publish, plans)
    out["fact_shipments"] = publish("fact_shipments", build_fact(e, out))
    return out


def _concurrently(publish: Callable[[str, DataFrame], DataFrame], plans: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run one publishing job per frame from its own thread; errors propagate."""
    with ThreadPoolExecutor(max_workers=max(1, len(plans))) as pool:
        futures = {name: pool.submit(publish, name, df) for name, df in plans.items()}
        return {name: f.result() for name, f in futures.items()}


def star_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the eight star tables are stored, published once per version of the inputs."""
    marker = work_path(
        spark, "stages", f"star-{fingerprint(spark, data_dir, ['delivery_raw', 'weather_responses'])}", "CURRENT"
    )
    run = read_marker(spark, marker)
    if run is None:
        run = new_run_path(spark, "star")

        def publish(name: str, df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{run}/{name}")
            return spark.read.parquet(f"{run}/{name}")

        # Joining weather moves every line, so only the columns that the weather dimension needs are moved.
        lines = cleaned(spark, data_dir)
        places = lines.select("weather_join_key", *LINE_ORDER, "latitude", "longitude")
        readings = enrich_with_weather(places, spark.read.parquet(f"{lookup_folder(spark, data_dir)}/lookup"))
        build_star(lines, logical_load_time(raw(spark, data_dir)), publish, readings)
        write_marker(spark, marker, run)
    return run.strip()


def star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight star tables; None for a dimension that has gone missing."""
    return read_star_tables(spark, star_folder(spark, data_dir), STAR_TABLES)
