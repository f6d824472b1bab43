"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Rows are sorted by length and cut into buckets. A bucket has one sorted list
of values for each coordinate of its directions. For an inner product of at
least t with an anchor a, a row of a bucket no longer than l must point within
the angle arccos(t / (|a| l)) of the anchor. On any coordinate that leaves a
range of values, which is one stretch of the coordinate's list. The stretches
of the anchor's largest coordinates are intersected, and only rows in all of
them are multiplied out. As better rows turn up, t rises and the ranges narrow;
a bucket whose longest row can't reach t is skipped.

Anchors are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.llm.vector_search import matrix
from shipflow.session import materialize, new_run_path

BUCKET_ROWS = 4096
BLOCK_ANCHORS = 8192
FOCUS = 3  # coordinates whose ranges are intersected
_FOUND = "request long, vec_id long, score long"


class _Requests:
    """What to look for: for each request an anchor, a range of scores, and whether the label must be the anchor's."""

    def __init__(self, anchors: pa.Table, of: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int, bucket_rows: int) -> None:
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        self.vectors = matrix(anchors["vector"].combine_chunks())
        self.of, self.low, self.high, self.same_label, self.k, self.bucket_rows = of, low, high, same_label, k, bucket_rows


def _near(lists: np.ndarray, order: np.ndarray, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
    """The rows of a bucket whose focus coordinates allow this cosine with a direction."""
    if cosine <= -1:
        return slice(None)
    hits = np.zeros(len(lists), dtype=np.int8)
    needed = 0
    reach = np.arccos(min(cosine, 1.0))
    for f in focus:
        angle = np.arccos(np.clip(direction[f], -1, 1))
        least, most = np.cos(min(np.pi, angle + reach)), np.cos(max(0.0, angle - reach))
        first, end = np.searchsorted(lists[:, f], [least - 1e-9, most + 1e-9])
        if end - first < len(lists):
            hits[order[first:end, f]] += 1
            needed += 1
    return np.flatnonzero(hits == needed) if needed else slice(None)


def _search(requests: _Requests) -> Callable:
    """The work of a task: the best k rows for each request among the task's rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, k = requests.vectors, requests.k
        lengths = np.linalg.norm(anchors, axis=1)
        directions = anchors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        edges = np.searchsorted(requests.of, np.arange(len(anchors) + 1))
        least = requests.low.astype(float)  # what a row must reach to matter
        best = np.full((len(requests.of), k), -np.inf)
        best_ids = np.zeros((len(requests.of), k), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, requests.bucket_rows):
                bucket = batch.slice(at, requests.bucket_rows)
                ids, labels = bucket.column("vec_id").to_numpy(), bucket.column("label").to_numpy()
                rows = matrix(bucket.column("vector"), anchors.shape[1])
                sizes = np.linalg.norm(rows, axis=1)
                longest = sizes.max()
                unit = rows / np.maximum(sizes, 1e-300)[:, None]
                order = np.argsort(unit, axis=0)
                lists = np.take_along_axis(unit, order, axis=0)
                for a in range(len(anchors)):
                    own = slice(edges[a], edges[a + 1])
                    if own.start == own.stop:
                        continue
                    needed, room = least[own].min(), lengths[a] * longest
                    if needed > room * (1 + 1e-9):
                        continue
                    near = _near(lists, order, directions[a], focus[a], needed / room) if needed > 0 else slice(None)
                    scores = rows[near] @ anchors[a]
                    fits = (scores >= needed) & ((labels[near] == requests.labels[a]) == requests.same_label) & (ids[near] != requests.ids[a])
                    scores, found = scores[fits], ids[near][fits]
                    for r in range(own.start, own.stop):
                        here = (scores >= least[r]) & (scores <= requests.high[r])
                        if here.any():
                            all_scores = np.concatenate([best[r], scores[here]])
                            all_ids = np.concatenate([best_ids[r], found[here]])
                            top = np.lexsort((all_ids, -all_scores))[:k]
                            best[r], best_ids[r] = all_scores[top], all_ids[top]
                            least[r] = max(least[r], best[r, -1])
        request, place = np.nonzero(best > -np.inf)
        parts = [request, best_ids[request, place], best[request, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["request", "vec_id", "score"])

    return search


def _best(rows: DataFrame, requests: _Requests) -> DataFrame:
    """request, vec_id, score and rank of the best k rows for each request; ties go to the smaller vec_id."""
    sent = rows.sparkSession.sparkContext.broadcast(requests)
    place = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(lambda batches: _search(sent.value)(batches), _FOUND)
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= requests.k)


def mine(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int,
    negatives: int,
    least_percent: int,
    most_percent: int,
    bucket_rows: int = BUCKET_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    `rows` has vec_id, a whole-number label and vector (whole numbers, see
    whole_vectors); `anchors` has the vec_ids of the rows to serve. An anchor's
    positives are the `positives` rows of its label with the highest inner
    product. For each, the negatives are the `negatives` best rows of other
    labels whose score is between the two percentages of the positive's.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score. Ties go to the smaller vec_id; fewer rows give as many
    results. Rows without a label take no part. Of rows that share a vec_id,
    the one with the smallest vector counts. Empty tables give an empty result.
    """
    spark = rows.sparkSession
    single = rows.filter(F.col("label").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
    single = single.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # By length, so that a bucket holds rows of like length; by id too, so that many rows of one length spread.
    index = single.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
    index = materialize(index.drop("length"), "buckets")

    run = new_run_path(spark, "negatives")
    chosen = index.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    # A file holds one block, so the driver and the tasks never see more anchors at once.
    blocks = -(-chosen.count() // block_anchors)
    chosen.repartition(max(blocks, 1)).write.option("maxRecordsPerFile", block_anchors).parquet(f"{run}/anchors")
    kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], kinds).write.parquet(f"{run}/found")
    for file in sorted(spark.read.schema(index.schema).parquet(f"{run}/anchors").inputFiles()):
        block = spark.read.parquet(file).orderBy("vec_id").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        each = np.arange(block.num_rows)
        anywhere = np.full(len(each), np.inf)
        near = _best(index, _Requests(block, each, -anywhere, anywhere, True, positives, bucket_rows)).orderBy("request", "rank").toArrow()
        of, ids, scores = (near[name].to_numpy() for name in ("request", "vec_id", "score"))
        if not len(of):
            continue
        low, high = -(-scores * least_percent // 100), scores * most_percent // 100
        low = np.where(low > high, np.inf, low)  # a negative score has no such range
        pairs = pa.table({"request": np.arange(len(of)), "anchor_id": block["vec_id"].to_numpy()[of], "positive_id": ids, "positive_score": scores})
        hard = _best(index, _Requests(block, of, low, high, False, negatives, bucket_rows)).join(F.broadcast(spark.createDataFrame(pairs)), "request")
        hard.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(f"{run}/found")
    return spark.read.schema(kinds).parquet(f"{run}/found")
