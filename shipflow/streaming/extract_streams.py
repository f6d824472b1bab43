"""Streaming jobs over extract lines as they arrive.

Each job reads extract files as a Structured Streaming file source, keeps
its progress in a checkpoint folder so a restart neither loses nor repeats
lines, and writes results through ``foreachBatch`` into batch-numbered
folders: rewriting a batch after a failure replaces that batch's output, so
every batch takes effect exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipflow.functions.columns import exact_sum, nan_to_null, round_half_even_6, written_date
from shipflow.operators.cleaning import normalize_ids
from shipflow.schema import ITEM_KEY, LINE_ORDER, RAW_SCHEMA
from shipflow.sources.tables import conform, list_names, path_exists


def extract_line_stream(
    spark: SparkSession, path: str, bytes_per_batch: int = 4 << 30
) -> DataFrame:
    """Extract lines from a table stored as one Parquet file or as a folder of them.

    New files are picked up as they land, up to ``bytes_per_batch`` per batch.
    """
    stream = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        # A stream refuses the plain path of a single file, but not a pattern that only this path fits.
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )
    return conform(stream, RAW_SCHEMA)


def _run(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def _done_batches(spark: SparkSession, base: str) -> list[str]:
    return [n for n in list_names(spark, base) if n.startswith("batch=") and path_exists(spark, f"{base}/{n}/_SUCCESS")]


MARKET_KPI_SCHEMA = "market string, lines bigint, total_sales double, delayed bigint, on_time bigint, unlabelled bigint"


def stream_market_kpis(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Running per-market totals of a line stream; returns the final totals.

    Repeated lines (same extract_file and line_no) are dropped across
    batches by the state store, so the totals equal the batch aggregation
    however the stream is cut. The state keeps one entry per line key; a
    RocksDB state store holds it on disk at scale.
    """
    spark = lines.sparkSession
    unique = lines.dropDuplicates(["extract_file", "line_no"])
    totals = (
        unique.filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sales").cast("decimal(38,4)")).alias("total_sales"),
            F.count_if(F.col("label") == 1).alias("delayed"),
            F.count_if(F.col("label").isin(0, -1)).alias("on_time"),
            F.count_if(F.col("label").isNull()).alias("unlabelled"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch carries every market's current totals.
        batch.select(
            "market",
            "lines",
            F.col("total_sales").cast("double").alias("total_sales"),
            "delayed",
            "on_time",
            "unlabelled",
        ).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    _run(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    done = _done_batches(spark, sink)
    if not done:
        return spark.createDataFrame([], MARKET_KPI_SCHEMA)
    return spark.read.parquet(f"{sink}/{max(done)}")


def stream_market_kpis_order(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Per-market totals over each item's first line, however the lines arrive.

    Every batch stores, for the items that it touches, the earliest of their
    lines. The earliest of several earliest lines is the earliest of all, so
    neither order, cuts, repeats nor restarts matter: an earlier line that
    arrives late takes the place of the one counted so far in all totals. At
    the end of a run, the new batches are merged with the items known before
    into one table, from which the totals are added up and the next run goes on.
    """
    spark = lines.sparkSession
    figures = ["market", "sales", "label"]
    kept = StructType([RAW_SCHEMA[c] for c in [*LINE_ORDER, *figures]])
    schema = f"{', '.join(f'{c} string' for c in ITEM_KEY)}, line {kept.simpleString()}"

    def first_lines(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ITEM_KEY).agg(F.min("line").alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        first_lines(batch).write.mode("overwrite").parquet(_batch_path(f"{sink}/changes", batch_id))

    items = normalize_ids(lines, ITEM_KEY).select(*ITEM_KEY, F.struct(*LINE_ORDER, *figures).alias("line"))
    _run(items.writeStream.foreachBatch(write), checkpoint)

    merged = max(_done_batches(spark, f"{sink}/items"), default=None)
    new = [n for n in _done_batches(spark, f"{sink}/changes") if merged is None or n > merged]
    if new:
        paths = [f"{sink}/changes/{n}" for n in new] + ([f"{sink}/items/{merged}"] if merged else [])
        merged = max(new)
        first_lines(spark.read.schema(schema).parquet(*paths)).write.mode("overwrite").parquet(f"{sink}/items/{merged}")
    known = spark.read.schema(schema).parquet(f"{sink}/items/{merged}") if merged else spark.createDataFrame([], schema)
    return known.select("line.*").filter(F.col("market").isNotNull()).groupBy("market").agg(
        F.count("*").alias("lines"),
        F.coalesce(exact_sum(nan_to_null("sales")), F.lit(0.0)).alias("total_sales"),
        F.count_if(F.col("label") == 1).alias("delayed"),
        F.count_if(F.col("label").isin(0, -1)).alias("on_time"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )


def stream_new_coordinates(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Emit each rounded coordinate once, the first time it appears.

    Per batch, the first line of each pair is found by a partial
    aggregation (a coordinate shared by a heavy account is reduced
    map-side), then pairs already emitted by earlier batches are removed by
    an anti join against the stored output. The stored output is the state:
    it survives restarts, and a replayed batch rewrites only its own folder.
    """
    spark = lines.sparkSession
    coords = (
        lines.select(
            round_half_even_6("latitude").alias("lat"),
            round_half_even_6("longitude").alias("lon"),
            "extract_file",
            "line_no",
        )
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("lat", "lon").agg(F.min(F.struct("extract_file", "line_no")).alias("_f"))
        firsts = firsts.select("lat", "lon", F.col("_f.extract_file").alias("first_file"), F.col("_f.line_no").alias("first_line"))
        earlier = [n for n in _done_batches(spark, sink) if n < f"batch={batch_id:012d}"]
        if earlier:
            seen = spark.read.parquet(*[f"{sink}/{n}" for n in earlier]).select("lat", "lon")
            firsts = firsts.join(seen, ["lat", "lon"], "left_anti")
        firsts.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    _run(coords.writeStream.foreachBatch(write), checkpoint)
    done = _done_batches(spark, sink)
    if not done:
        return spark.createDataFrame([], "lat double, lon double, first_file string, first_line bigint")
    return spark.read.parquet(*[f"{sink}/{n}" for n in done])


def stream_shipping_day_counts(lines: DataFrame, checkpoint: str, sink: str, lateness: str = "30 days") -> DataFrame:
    """Shipments per shipping day with a lateness watermark.

    The watermark trails the latest shipping date seen by ``lateness``;
    lines whose shipping day is older than that when they arrive are
    dropped, and the state of days behind the watermark is released. Each
    batch writes the days it changed; the latest write of a day wins.
    """
    spark = lines.sparkSession
    shipped = written_date("shipping_date").cast("timestamp").alias("ship_ts")
    dated = lines.select("extract_file", "line_no", shipped).filter(F.col("ship_ts").isNotNull())
    counts = (
        dated.withWatermark("ship_ts", lateness)
        .dropDuplicates(["extract_file", "line_no", "ship_ts"])  # a line sent again counts once
        .groupBy(F.window("ship_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("shipments"))
        .select(F.to_date(F.col("w.start")).alias("shipping_day"), "shipments")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    done = _done_batches(spark, sink)
    if not done:
        return spark.createDataFrame([], "shipping_day date, shipments bigint")
    all_rows = spark.read.parquet(*[f"{sink}/{n}" for n in done])
    latest = all_rows.groupBy("shipping_day").agg(F.max_by("shipments", "batch_id").alias("shipments"))
    return latest.select("shipping_day", F.col("shipments").cast("bigint"))
