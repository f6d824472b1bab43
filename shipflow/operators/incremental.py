"""Incremental loads: extract files applied in file-name order, safe to restart.

State lives in folders: one output folder per applied step and a log of
applied files. A step writes its output, then logs its files. Only logged
steps count as stored: after a stop in between, the rerun writes that step
anew and continues. Files already logged are skipped, which makes reapplying
a file a no-op. Applying several files in one step gives the
same result as applying them one by one, because within a step each key's
first line is its smallest (extract_file, line_no).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.operators.sequencing import number_by_line
from shipflow.sources.tables import list_names, path_exists

FILES_PER_STEP = 400  # a stop loses the work on this many files at most


def applied_files(spark: SparkSession, state: str) -> set[str]:
    log = f"{state}/applied"
    steps = [f"{log}/{n}" for n in list_names(spark, log) if path_exists(spark, f"{log}/{n}/_SUCCESS")]
    if not steps:
        return set()
    return {r["extract_file"] for r in spark.read.schema("extract_file string").parquet(*steps).collect()}


def pending_files(lines: DataFrame, state: str) -> list[str]:
    """Extract files not yet applied, in file-name order (one name per file)."""
    done = applied_files(lines.sparkSession, state)
    names = [r["extract_file"] for r in lines.select("extract_file").distinct().collect()]
    return sorted(n for n in names if n not in done)


def _steps(spark: SparkSession, state: str, folder: str) -> list[str]:
    """Folders of the steps that are complete, which their log entry says."""
    return [f"{state}/{folder}/{n}" for n in list_names(spark, f"{state}/applied") if path_exists(spark, f"{state}/applied/{n}/_SUCCESS")]


def _log(spark: SparkSession, state: str, step: str, files: Sequence[str]) -> None:
    spark.createDataFrame([(f,) for f in files], "extract_file string").write.mode("overwrite").parquet(
        f"{state}/applied/{step}"
    )


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, "left_anti")


def merge_first_lines(lines: DataFrame, keys: Sequence[str], columns: Sequence[str], state: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Current item table: first line per key over all applied files.

    ``lines`` carries normalized keys, extract_file, line_no and ``columns``.
    """
    spark = lines.sparkSession
    todo = pending_files(lines, state)
    for i in range(0, len(todo), files_per_step):
        chunk = todo[i : i + files_per_step]
        step = f"step={chunk[0]}"
        batch = lines.filter(F.col("extract_file").isin(chunk))
        firsts = (
            batch.groupBy(*keys)
            .agg(F.min(F.struct("extract_file", "line_no", *columns)).alias("_f"))
            .select(*keys, "_f.*")
        )
        current = _steps(spark, state, "items")
        if current:
            firsts = _null_safe_anti(firsts, spark.read.parquet(*current), keys)
        firsts.write.mode("overwrite").parquet(f"{state}/items/{step}")
        _log(spark, state, step, chunk)
    current = _steps(spark, state, "items")
    if not current:
        return spark.createDataFrame([], lines.select(*keys, "extract_file", "line_no", *columns).schema)
    return spark.read.parquet(*current)


def merge_dimension_keys(lines: DataFrame, key: str, state: str, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Stable surrogate keys: members keep theirs, new members get the next numbers.

    Within a step, new members are numbered by their first line; the step's
    numbers start after the largest key stored so far.
    """
    spark = lines.sparkSession
    todo = pending_files(lines, state)
    for i in range(0, len(todo), files_per_step):
        chunk = todo[i : i + files_per_step]
        step = f"step={chunk[0]}"
        batch = lines.filter(F.col("extract_file").isin(chunk))
        firsts = batch.groupBy(key).agg(F.min(F.struct("extract_file", "line_no")).alias("_f")).select(key, "_f.*")
        current = _steps(spark, state, "members")
        offset = 0
        if current:
            stored = spark.read.parquet(*current)
            firsts = _null_safe_anti(firsts, stored, [key])
            offset = stored.agg(F.max("surrogate_key")).first()[0] or 0
        numbered = number_by_line(firsts, name="_n").select(
            (F.col("_n") + F.lit(offset)).cast("bigint").alias("surrogate_key"),
            key,
            F.col("extract_file").alias("first_file"),
        )
        numbered.write.mode("overwrite").parquet(f"{state}/members/{step}")
        _log(spark, state, step, chunk)
    current = _steps(spark, state, "members")
    if not current:
        return spark.createDataFrame([], f"surrogate_key bigint, {key} string, first_file string")
    return spark.read.parquet(*current)
