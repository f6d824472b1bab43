"""Cut a corpus into shards of nearly equal bytes, keeping equal texts together.

Rows fall into ordered atomic groups by the leading bits of their text's
hash, so equal texts always share a group. A binary search finds the smallest
shard capacity for which the groups, taken in order, still fit into the
wanted number of shards; the cuts are then laid as evenly as that capacity
allows. There are at most 65,536 groups however large the corpus is, so only
their sizes reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.session import materialize

GROUP_BITS = 16
ROW_OVERHEAD = 16


def smallest_capacity(ends: list[int], n_shards: int) -> int:
    """The least capacity for which contiguous groups fit into n_shards shards.

    ends: the running sum of the group sizes.
    """

    def fits(capacity: int) -> bool:
        done = 0
        for _ in range(n_shards):
            at = bisect_right(ends, done + capacity)
            if at == len(ends):
                return True
            if at == 0 or ends[at - 1] == done:
                return False
            done = ends[at - 1]
        return False

    low, high = -(-ends[-1] // n_shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], n_shards: int) -> list[int]:
    """The first group of shards 1 to n_shards - 1; no shard exceeds the smallest capacity.

    Within that capacity each shard takes an even share of what is left.
    """
    if not sizes:
        return [0] * (n_shards - 1)
    ends = list(accumulate(sizes))
    total, capacity = ends[-1], smallest_capacity(ends, n_shards)
    # What must be placed before each cut so that the rest still fits behind it.
    needed = [total]
    for _ in range(n_shards - 1):
        starts_from = bisect_left([0, *ends], needed[-1] - capacity)
        needed.append([0, *ends][starts_from])
    needed = needed[1:][::-1]
    cuts, done = [], 0
    for k in range(n_shards - 1):
        share = done + (total - done) / (n_shards - k)
        at = bisect_left(ends, share)
        if at > 0 and share - ends[at - 1] < ends[min(at, len(ends) - 1)] - share and ends[at - 1] > done:
            at -= 1
        at = min(at, bisect_right(ends, done + capacity) - 1)
        at = max(at, bisect_left(ends, needed[k]) if needed[k] else -1)
        cuts.append(at + 1)
        done = ends[at] if at >= 0 else 0
    return cuts


def _shard_of(group: Column, cuts: list[int]) -> Column:
    """How many cuts lie at or before a group."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= group)) if cuts else F.lit(0)


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """One row per document: its shard and its place there, numbered from 0.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed 16),
    text_crc32, shard and slot. A null text counts as an empty one; repeated
    rows each get a slot of their own; an empty table gives no rows. Other
    columns of the input are ignored. A text that alone outweighs a shard's
    share makes its shard larger than the rest, since equal texts stay
    together.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).cache()
    found = groups.orderBy("group").collect()
    ids = [g["group"] for g in found]
    starts = cut_points([g["bytes"] for g in found], n_shards)
    cuts = [ids[c] if c < len(ids) else 1 << GROUP_BITS for c in starts]

    # Slots are counted within cells of bounded size: a group, or a part of a
    # large one, so that no task has to order all copies of a common text.
    most = max(64, sum(g["n"] for g in found) >> 14)
    parts = groups.select("group", F.ceil(F.col("n") / most).alias("parts"))
    placed = rows.join(F.broadcast(parts), "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    placed = placed.withColumn("place", F.row_number().over(Window.partitionBy("group", "part").orderBy("doc_id")))
    cells = placed.groupBy("group", "part").agg(F.count("*").alias("n"))
    cells = cells.withColumn("shard", _shard_of(F.col("group"), cuts))
    before = Window.partitionBy("shard").orderBy("group", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("group", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(cells), ["group", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")
    )
