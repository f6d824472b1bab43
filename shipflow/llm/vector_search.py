"""Exact top-k by integer inner product, with a uniform threshold in three phases.

Vectors are cut into slices of components. A row's score is the sum of its
slices' partial scores, so a row that reaches a total of T has at least one
slice with a partial score of T / slices or more. That gives the phases:

1. every task reports the best totals among the top rows of each slice's own list;
   the k-th best total known for a query is a cutoff no winner lies below;
2. the cutoffs go to all tasks, which keep the rows that reach the even
   share of it in some slice;
3. only those rows have their remaining slices added up, and those that
   reach the cutoff compete for the k places.

Queries are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.session import new_run_path

SLICES = 4
BLOCK_QUERIES = 2048
_PAIRS = 1 << 21  # pairs of a query and a row that a task scores at a time
_FOUND = "query_id long, vec_id long, score long"


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of equal width, of the longest without one; missing components are 0. Whole numbers of this size are exact as doubles."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width or 0, counts.max(initial=0))))
    row = np.repeat(np.arange(len(vectors)), counts)
    column = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    out[row, column] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _task(queries: np.ndarray, query_ids: np.ndarray, k: int, cutoffs: np.ndarray | None) -> Callable:
    """The work of a task in phase 1 (without cutoffs) or in phases 2 and 3."""
    edges = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)

    step = max(1, _PAIRS // max(len(query_ids), 1))
    nothing = np.zeros(0, dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(nothing, nothing)] * len(query_ids)  # ids and scores of each query's best rows so far
        for batch in (b.slice(start, step) for b in batches for start in range(0, b.num_rows, step)):
            ids = batch.column("vec_id").to_numpy()
            rows = matrix(batch.column("vector"), queries.shape[1])
            slices = [rows[:, a:b] @ queries[:, a:b].T for a, b in zip(edges, edges[1:])]
            for q, query_id in enumerate(query_ids):
                others = ids != query_id
                if cutoffs is None:
                    lists = [_best(np.where(others, part[:, q], -np.inf), ids, k) for part in slices]
                    near = np.unique(np.concatenate(lists))
                else:
                    share = cutoffs[q] / SLICES
                    near = np.flatnonzero(np.logical_or.reduce([part[:, q] >= share for part in slices]))
                near = near[others[near]]
                totals = sum(part[near, q] for part in slices)
                if cutoffs is not None:
                    near, totals = near[totals >= cutoffs[q]], totals[totals >= cutoffs[q]]
                if len(near):
                    known, scores = np.append(best[q][0], ids[near]), np.append(best[q][1], totals.astype(np.int64))
                    top = _best(scores, known, k)
                    best[q] = (known[top], scores[top])
        found = [np.repeat(query_ids, [len(known) for known, _ in best]), *map(np.concatenate, zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], names=["query_id", "vec_id", "score"])

    return search


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, *others: str) -> DataFrame:
    """vec_id, the vector with each component x as floor(scale * x), and other columns, without unusable rows."""
    doubles = F.col(vector_col).cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(doubles, lambda x: F.floor(x * scale).cast("double"))
    return vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"), *others
    )


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the highest inner product for each query, but for the query's own id.

    Both inputs have vec_id and vector (whole numbers, see whole_vectors).
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id, and fewer than k rows give as many results. Components that the
    shorter of two vectors lacks count as 0. Without queries or rows the
    result is empty.
    """
    spark = rows.sparkSession
    stored = f"{new_run_path(spark, 'queries')}/blocks"
    # A file holds one block, so the driver and the tasks never see more queries at once.
    blocks = -(-queries.count() // BLOCK_QUERIES)
    queries.repartition(max(blocks, 1)).write.option("maxRecordsPerFile", BLOCK_QUERIES).parquet(stored)
    found = spark.createDataFrame([], _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for file in sorted(spark.read.schema("vec_id long, vector array<double>").parquet(stored).inputFiles()):
        block = spark.read.parquet(file).orderBy("vec_id").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        vectors = block["vector"].combine_chunks()
        ids = block["vec_id"].to_numpy()
        wanted = matrix(vectors, int(vectors.value_lengths().to_numpy().max()))
        known = rows.mapInArrow(_task(wanted, ids, k, None), _FOUND)
        known = known.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
        cutoffs = np.full(len(ids), -np.inf)
        for row in known.collect():
            cutoffs[np.searchsorted(ids, row["query_id"])] = row["score"]
        found = found.union(rows.mapInArrow(_task(wanted, ids, k, cutoffs), _FOUND))
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
