"""Reading the input tables and writing staged and published tables."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shipflow.schema import RAW_SCHEMA, WEATHER_RESPONSE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``.

    A missing table fails with an analysis error naming the path.
    """
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a frame onto a declared schema: same names, order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delivery_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract lines with the declared 43-column schema.

    Parquet extracts carry their own types; the projection pins names,
    order and types to the declaration so that nothing is inferred.
    """
    return conform(read_table(spark, data_dir, "delivery_raw"), RAW_SCHEMA)


def read_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "weather_responses"), WEATHER_RESPONSE_SCHEMA)


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def read_dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write Snappy-compressed Parquet and return the frame read back.

    Write errors propagate: a failed write fails the job.
    """
    df.write.mode(mode).option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically (re)place a small text file: write aside, then rename over the old one."""
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def write_rows(spark: SparkSession, folder: str, rows: list[tuple], schema: T.StructType) -> None:
    """Store a few rows as a folder with one Parquet file, complete once it has _SUCCESS, without a Spark job."""
    stored = to_arrow_schema(schema)
    arrays = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(stored)]
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_arrays(arrays, schema=stored), buffer)
    for name, content in (("part-00000.parquet", buffer.getvalue().to_pybytes()), ("_SUCCESS", b"")):
        fs, target = _fs_and_path(spark, f"{folder}/{name}")
        out = fs.create(target, True)
        out.write(bytearray(content))
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when absent."""
    fs, target = _fs_and_path(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs_and_path(spark, path)
    return bool(fs.exists(target))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of entries in a folder (empty when absent)."""
    fs, target = _fs_and_path(spark, path)
    if not fs.exists(target):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(target))


def read_star_tables(
    spark: SparkSession, base: str, names: list[str], required: tuple[str, ...] = ("fact_shipments",)
) -> dict[str, DataFrame | None]:
    """Published tables under ``base``; a missing optional table reads as None.

    A missing required table (the fact) fails the job; the dashboard then
    leaves the columns of a missing dimension NULL.
    """
    out: dict[str, DataFrame | None] = {}
    for name in names:
        path = f"{base}/{name}"
        if path_exists(spark, path):
            out[name] = spark.read.parquet(path)
        elif name in required:
            raise FileNotFoundError(f"required table missing: {path}")
        else:
            out[name] = None
    return out
