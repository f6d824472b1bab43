"""Keep or drop documents by a list of ids without moving their texts, where the list is short enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

MOST_SENT_IDS = 1_000_000


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among the ids (one column)."""
    return docs.join(_sendable(ids), "doc_id", "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the ids (one column). Those with a null doc_id stay."""
    return docs.join(_sendable(ids), "doc_id", "left_anti")


def _sendable(ids: DataFrame) -> DataFrame:
    """Distinct ids: sent to every task up to a million of them, else left to be shuffled."""
    ids = materialize(ids.toDF("doc_id").distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= MOST_SENT_IDS else ids
