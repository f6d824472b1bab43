"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 3, 1


def held_out() -> Column:
    """Whether a document's label is kept back for measuring; decided by its doc_id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most_per_class: int) -> DataFrame:
    """text and label (0 or 1) of labelled documents that aren't held out.

    Of each class at most `most_per_class` documents, chosen and ordered by a
    hash of their doc_id. Null labels and labels without a document give no rows.
    """
    usable = labels.select("doc_id", F.col(target).cast("int").alias("label")).filter(~held_out())
    order = F.xxhash64("doc_id").alias("order")
    classes = [
        usable.filter(F.col("label") == label).select("doc_id", "label", order).orderBy("order", "doc_id").limit(most_per_class)
        for label in (0, 1)
    ]
    # Two bounded lists of ids, so small enough to send to every task.
    chosen = F.broadcast(reduce(DataFrame.union, classes))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label", "order")
