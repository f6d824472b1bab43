"""Plain CSV extracts: no declared types, no line numbers, and records that may hold line breaks.

Large files are read in blocks by many tasks. A line starts a record if an
even number of quotes stands before it in its file, so each block is first
counted on its own, and running totals over the blocks then tell where its
records start and which numbers they have. The numbers don't depend on how the
files are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.session import materialize

# Texts that stand for a missing value, as common readers of plain CSV take them.
MISSING = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
# Options under which each record is parsed: a quote in a quoted value is doubled, spaces count.
_DIALECT = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
_DIALECT |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}

# What a text has to look like to be read as such a number. A failed cast takes far longer than a look at the text.
_BLANK = r"[\x00-\x20\x7f]*"
_LOOKS_LIKE = {
    "bigint": rf"^{_BLANK}[+-]?[0-9]+{_BLANK}$",
    "double": rf"(?i)^{_BLANK}[+-]?(nan|inf|infinity|0x[0-9a-f.]+p[+-]?[0-9]+|[0-9.]+(e[+-]?[0-9]+)?)[df]?{_BLANK}$",
}


def numbered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in a folder as text: extract_file, row_no (0 for the header) and record.

    Values with quotes or line breaks have to be in quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("extract_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),  # rises within a block
        F.col("value").alias("line"),
    )
    so_far = Window.partitionBy("extract_file", "block").orderBy("at")
    quotes = F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit("")))
    # Whether a quote is open in front of the line, if none was in front of the block.
    open_here = F.coalesce(F.sum(quotes).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumns({"open": open_here, "quotes": quotes})
    blank = F.col("line").isin("", "\r")  # outside of quotes, such a line is no record
    starts = [F.sum(((F.col("open") == k) & ~blank).cast("long")).over(so_far).alias(f"starts{k}") for k in (0, 1)]
    lines = materialize(lines.select("*", *starts), "csv_lines")

    # One row per block from here on.
    counts = [F.count_if((F.col("open") == k) & ~blank).alias(f"n{k}") for k in (0, 1)]
    blocks = lines.groupBy("extract_file", "block").agg(F.sum("quotes").alias("quotes"), *counts)
    before = Window.partitionBy("extract_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("block_open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    own = F.when(F.col("block_open") == 0, F.col("n0")).otherwise(F.col("n1"))
    blocks = blocks.select("extract_file", "block", "block_open", F.coalesce(F.sum(own).over(before), F.lit(0)).alias("earlier"))

    running = F.when(F.col("block_open") == 0, F.col("starts0")).otherwise(F.col("starts1"))
    placed = lines.join(materialize(blocks, "csv_blocks"), ["extract_file", "block"]).filter(~blank | (F.col("open") != F.col("block_open")))
    placed = placed.withColumn("row_no", F.col("earlier") + running - 1)
    # Most records are one line: no quote is open in front of it, and all of its quotes are closed.
    alone = (F.col("open") == F.col("block_open")) & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    whole = F.array_join(F.transform(parts, lambda part: part["line"]), "\n")
    several = placed.filter(~alone).groupBy("extract_file", "row_no").agg(whole.alias("record"))
    records = placed.filter(alone).select("extract_file", "row_no", F.col("line").alias("record")).unionByName(several)
    return records.withColumn("record", F.rtrim(F.col("record"), F.lit("\r")))


def read_plain_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's CSV files as text columns, with extract_file and row_no from 1 in each file.

    Every file has the same header. Missing values are NULL. Blank lines are
    no records. Fails when there is no file, or when headers differ.
    """
    records = materialize(numbered_records(spark, folder), "csv_records")
    headers = [r["record"] for r in records.filter(F.col("row_no") == 0).select("record").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"the extracts in {folder} have different headers" if headers else f"there is no extract in {folder}")
    names = [name.strip('"') for name in headers[0].split(",")]
    parsed = records.filter(F.col("row_no") > 0).withColumn("values", F.from_csv("record", ", ".join(f"`{name}` STRING" for name in names), _DIALECT))
    return parsed.select("extract_file", "row_no", *[_present(F.col("values")[name]).alias(name) for name in names])


def _present(value: Column) -> Column:
    return F.when(~value.isin(MISSING), value)


def inferred_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """column_name and inferred_type of text columns: bigint or double if all values are such numbers, else string.

    A column without values is a double.
    """

    def unfit_values(c: str, kind: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & F.when(F.col(c).rlike(_LOOKS_LIKE[kind]), F.col(c).try_cast(kind)).isNull())

    unfit = [unfit_values(c, kind).alias(f"{kind}_{k}") for k, c in enumerate(columns) for kind in ("bigint", "double")]
    values = [F.count(c).alias(f"n_{k}") for k, c in enumerate(columns)]
    found = rows.agg(*unfit, *values)
    kinds = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when((F.col(f"bigint_{k}") == 0) & (F.col(f"n_{k}") > 0), "bigint").when(F.col(f"double_{k}") == 0, "double").otherwise("string").alias("inferred_type"),
        )
        for k, c in enumerate(columns)
    ]
    return found.select(F.inline(F.array(*kinds)))


def as_declared(rows: DataFrame, declared: T.StructType, types: DataFrame | None = None) -> DataFrame:
    """The text columns in their declared types. Fails when a column's values don't fit; absent columns fail too.

    `types` are the rows' inferred types, if they are known already.
    """
    numbers = [field.name for field in declared if not isinstance(field.dataType, T.StringType)]
    types = inferred_types(rows, numbers) if types is None else types.filter(F.col("column_name").isin(numbers))
    unfit = [r["column_name"] for r in types.filter(F.col("inferred_type") == "string").collect()]
    if unfit:
        raise ValueError(f"values don't fit the declared type: {', '.join(unfit)}")
    return rows.select("extract_file", "row_no", *[F.col(field.name).cast(field.dataType).alias(field.name) for field in declared])
