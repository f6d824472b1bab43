"""Remove lines that many documents share, keeping one copy of each.

Lines are compared by key: the line without ASCII white space at its ends,
A-Z lower-cased. A key of enough characters that enough documents hold loses
all its lines but those of the largest doc_id that has it. Lines that stay
keep their text and order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_WHITE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column, min_chars: int) -> Column:
    """A 96-bit hash of a line's key; null for a key that is too short."""
    bare = F.btrim(line, F.lit(_WHITE_SPACE))
    # lower() would also change other alphabets, so it serves ASCII lines only.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    low = F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))
    return F.when(F.char_length(bare) >= min_chars, F.struct(F.xxhash64(low).alias("a"), F.hash(low).alias("b")))


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: bool = True
) -> DataFrame:
    """The documents with shared lines removed from `text`, plus n_lines and n_dropped unless `counts` is off.

    n_lines counts a text's lines before the removal. A null or empty text is
    one empty line and becomes an empty text. Every row is a document of its
    own for the count; rows that share a doc_id keep or lose a line together.
    All other columns pass through, and existing columns named n_lines or
    n_dropped are replaced.
    """
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), lambda x: _key(x, min_chars)), F.isnotnull))
    held = materialize(docs.select("doc_id", F.explode(keys).alias("key")).select("doc_id", "key.a", "key.b"), "line-keys")
    shared = held.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    # Written out, so that the join below can split the rows of a very common line.
    shared = materialize(shared.filter(F.col("n") >= min_documents).drop("n"), "shared-lines")
    lost = (
        held.join(shared, ["a", "b"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set(F.struct("a", "b")).alias("__lost"))
    )
    kept = F.filter("__lines", lambda x: ~F.coalesce(F.array_contains("__lost", _key(x, min_chars)), F.lit(False)))
    numbers = {"n_lines": F.size("__lines").cast("long"), "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")}
    return (
        docs.join(lost, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
        .withColumn("__lines", _lines(F.col("text")))
        .withColumn("__kept", F.when(F.col("__lost").isNull(), F.col("__lines")).otherwise(kept))
        .withColumns({"text": F.array_join("__kept", "\n"), **(numbers if counts else {})})
        .drop("__id", "__lost", "__lines", "__kept")
    )
