"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

Equal sets are merged first. Each remaining set lists its n-grams from the
rarest to the commonest. Two sets that are similar enough share one n-gram
among the first few of both lists, and two when each list is read one n-gram
further. That gives two ways to bring candidates together:

* large sets are found by scanning inverted lists: every n-gram at the head
  of a set's list points to the set;
* small sets list every subset of two n-grams at the head instead, which is
  more to write but brings far fewer false candidates together.

The size up to which a set counts as small is where the estimated cost of both
ways is least. In each list the sets are first compared with one hub only,
which joins up large groups of near copies at a cost linear in their number.
Pairs that are then still apart, yet could be similar by their sizes and
places in the list, are compared directly. Each comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.llm.components import connected_components
from shipflow.llm.id_joins import only, without
from shipflow.llm.words import hash_shingles, hash_words, mix, text_slices
from shipflow.session import materialize

WORDS = 5
PERCENT = 80  # of the union that two linked documents must share
COUNTER_BITS = 17
LARGEST_SMALL_SET = 400
_LEVEL_SHIFT = 60
_LEAST_MARKS = 512


def _counts(docs: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """Signed counters of all n-grams, and the count above which an n-gram stands out from the noise.

    The table has a fixed size. An n-gram adds its own sign to its own
    counter, so that others sharing the counter cancel out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTER_BITS)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                grams, _ = hash_shingles(*hash_words(part), words)
                table += np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), _signs(grams), len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at].astype(np.int64))], names=["at", "n"])

    found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << COUNTER_BITS)
    table[found["at"].to_numpy()] = found["n"].to_numpy()
    # Half the counters are within the median; a few common n-grams can't move it.
    noise = float(np.median(np.abs(table))) / 0.67
    return table, max(16.0, 6 * noise)


def _signs(grams: np.ndarray) -> np.ndarray:
    return np.where(grams & np.uint64(1), 1.0, -1.0)


def _ids(grams: np.ndarray, table: np.ndarray, common: float) -> np.ndarray:
    """N-grams as numbers that sort from rare to common: a level in the top bits, then the hash."""
    estimate = table[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)] * _signs(grams)
    level = np.clip(np.floor(np.log2(np.maximum(estimate, 1) / common)) + 1, 0, 7).astype(np.uint64)
    return ((level << np.uint64(_LEVEL_SHIFT)) | (mix(grams) >> np.uint64(64 - _LEVEL_SHIFT))).astype(np.int64)


def _document_sets(texts: pa.Array, words: int, table: np.ndarray, common: float) -> Iterator[np.ndarray]:
    for part in text_slices(texts):
        grams, offsets = hash_shingles(*hash_words(part), words)
        ids = _ids(grams, table, common)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(ids[a:b])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *arrays]))


def _head_size(n: int, percent: int) -> int:
    """How many of a set's rarest n-grams to look at: similar sets share two of them."""
    return n - -(-percent * n // 100) + 2


def _describe(percent: int, words: int, table, common: float):
    """Each document's set size, two sums that only equal sets share, the cost of scanning its lists, and its marks.

    The marks are bits, at least as many as the set has n-grams, each telling
    whether an even or odd number of n-grams fall on it. Two sets differ in at
    least as many n-grams as marks. The brief marks are the same, folded onto
    512 bits.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, costs, marks, brief = [], [], [], [], [], []
            for grams in _document_sets(batch.column("text"), words, table.value, common):
                sizes.append(len(grams))
                mixed = mix(grams.astype(np.uint64))
                first.append(mixed.sum(dtype=np.uint64))
                second.append((mixed * (mixed >> np.uint64(32))).sum(dtype=np.uint64))
                levels = grams[: _head_size(len(grams), percent) - 1] >> _LEVEL_SHIFT
                costs.append(float((1 + np.where(levels > 0, common * 2.0 ** (levels - 1), 1.0) / 2).sum()))
                bits = max(_LEAST_MARKS, 1 << (len(grams) - 1).bit_length()) if len(grams) else _LEAST_MARKS
                odd = np.bincount((mixed & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                marks.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                brief.append(np.packbits(odd.reshape(-1, _LEAST_MARKS).sum(axis=0) & 1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.array(costs, pa.float64()),
                    _lists(marks),
                    _lists(brief),
                ],
                names=["doc_id", "n", "a", "b", "cost", "marks", "brief"],
            )

    return describe


def _boundary(sets: DataFrame, percent: int) -> int:
    """The largest size of a small set: where listing pairs up to it and single n-grams beyond costs least."""
    by_size = sets.filter(F.col("n").between(1, LARGEST_SMALL_SET)).groupBy("n").agg(F.sum("cost").alias("scanned"), F.count("*").alias("sets"))
    best, saved, total = 0, 0.0, 0.0
    for row in by_size.orderBy("n").collect():
        total += row["scanned"] - row["sets"] * math.comb(_head_size(row["n"], percent), 2)
        if total > saved:
            best, saved = row["n"], total
    return best


def _list_sets(percent: int, words: int, table, common: float, boundary: int):
    """One row for each list a set stands in: key, doc, n, and how many of the set's n-grams come before."""
    # A set just below the boundary may match one above it, so it stands in both kinds of list.
    large_from = math.ceil((boundary + 1) * percent / 100)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, np.ndarray, np.ndarray]] = []
            for text, grams in enumerate(_document_sets(batch.column("text"), words, table.value, common)):
                n = len(grams)
                head = grams[: _head_size(n, percent)]
                if n >= large_from:
                    single = head[: max(_head_size(n, percent) - 1, 1)]
                    rows.append((text, n, single, np.arange(len(single))))
                if n <= boundary:
                    low, high = np.triu_indices(len(head), 1)
                    double = mix(head[low].astype(np.uint64) * np.uint64(3) + mix(head[high].astype(np.uint64)))
                    rows.append((text, n, double.view(np.int64), high - 1))
            counts = [len(keys) for *_, keys, _ in rows]
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([none, *(keys for *_, keys, _ in rows)])),
                    batch.column("doc_id").take(pa.array(np.repeat(np.array([r[0] for r in rows], np.int64), counts))),
                    pa.array(np.repeat(np.array([r[1] for r in rows], np.int32), counts)),
                    pa.array(np.concatenate([none, *(before for *_, before in rows)]).astype(np.int32)),
                ],
                names=["key", "doc", "n", "before"],
            )

    return post


def _may_link(n: Column, before: Column, other_n: Column, other_before: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places in a list can still share enough."""
    return F.least(n - before, other_n - other_before) * (100 + percent) >= (n + other_n) * percent


def _halved(marks: Column, other: Column) -> Column:
    """The marks folded onto half as many bits where the other set has fewer. Similar sets are one halving apart at most."""
    half = F.size(other)
    folded = F.zip_with(F.slice(marks, 1, half), F.slice(marks, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(marks) > half, folded).otherwise(marks)


def _similar(pairs: DataFrame, described: DataFrame, docs: DataFrame, words: int, table, common: float, percent: int) -> DataFrame:
    """The pairs a, b whose whole sets are similar enough."""
    # Their marks rule most others out before any whole set is fetched.
    own = described.select("doc_id", "n", "marks")
    marked = pairs.join(own.toDF("a", "na", "ma"), "a").join(own.toDF("b", "nb", "mb"), "b")
    a, b = _halved(F.col("ma"), F.col("mb")), _halved(F.col("mb"), F.col("ma"))
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    pairs = materialize(marked.filter(differ * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)).select("a", "b"), "pairs")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_document_sets(batch.column("text"), words, table.value, common))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets)], names=["doc_id", "grams"])

    texts = only(docs, pairs.select("a").union(pairs.select("b")))
    sets = materialize(texts.mapInArrow(whole, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, grams array<long>"), "sets")
    both = pairs.join(sets.toDF("b", "gb"), "b").join(sets.toDF("a", "ga"), "a")
    shared = F.size(F.array_intersect("ga", "gb"))
    return both.filter(shared * 100 >= (F.size("ga") + F.size("gb") - shared) * percent).select("a", "b")


def link_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's set size and group: doc_id, n_shingles and component_id.

    Two documents are linked when 100 * shared >= percent * united, over
    their sets of word n-grams (a text with fewer words has one n-gram, all
    of them). component_id is the smallest doc_id that links lead to, the
    document's own included. Null, empty and wordless texts have no n-grams
    and no links. doc_id must be unique and not null. Other columns are
    ignored, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    counters, common = _counts(docs, words)
    table = docs.sparkSession.sparkContext.broadcast(counters)
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = materialize(
        docs.mapInArrow(
            _describe(percent, words, table, common), f"doc_id {kind}, n long, a long, b long, cost double, marks array<long>, brief array<long>"
        ),
        "described",
    )
    sets = described.filter(F.col("n") > 0).groupBy("a", "b", "n").agg(F.min("doc_id").alias("doc"), F.any_value("cost").alias("cost"))
    sets = materialize(sets, "sets")

    post = _list_sets(percent, words, table, common, _boundary(sets, percent))
    listed = only(docs, sets.select("doc")).mapInArrow(post, f"key long, doc {kind}, n int, before int")
    lists = Window.partitionBy("key").orderBy("before", "doc")
    hub = F.first(F.struct("doc", "n", "before")).over(lists)
    listed = listed.select("*", hub.alias("hub"), F.lead("doc").over(lists).isNotNull().alias("more"))
    listed = materialize(listed.filter((F.col("doc") != F.col("hub.doc")) | F.col("more")).drop("more"), "lists")

    near = _may_link(F.col("n"), F.col("before"), F.col("hub.n"), F.col("hub.before"), percent) & (F.col("doc") != F.col("hub.doc"))
    tried = listed.filter(near).select(F.col("doc").alias("a"), F.col("hub.doc").alias("b")).distinct()
    links = materialize(_similar(tried, described, docs, words, table, common, percent), "similar")

    groups = materialize(connected_components(links), "groups")
    links = links.union(_similar(_apart(listed, groups, described, percent), described, docs, words, table, common, percent))
    groups = connected_components(links)
    members = described.select("doc_id", "n", "a", "b").join(
        sets.join(groups, sets["doc"] == groups["node"], "left").select("a", "b", "n", F.coalesce("component", "doc").alias("group")),
        ["a", "b", "n"],
        "left",
    )
    return members.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, but of each group of linked ones only that with the smallest doc_id.

    Rows that repeat a doc_id stay or go together, and those without one stay.
    """
    groups = link_similar(docs, words, percent)
    return without(docs, groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"))


def _apart(listed: DataFrame, groups: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b that share a list and could be similar, but aren't in one group yet."""
    words = _LEAST_MARKS // 64
    marks = described.select(F.col("doc_id").alias("doc"), *[F.col("brief")[k].alias(f"m{k}") for k in range(words)])
    joined = listed.join(groups.withColumnRenamed("node", "doc"), "doc", "left").join(marks, "doc")
    rows = materialize(
        joined.select("key", "doc", "n", "before", F.coalesce("component", "doc").alias("group"), F.col("hub.doc").alias("hub"), *marks.columns[1:]),
        "grouped",
    )
    main = rows.filter(F.col("doc") == F.col("hub")).select("key", F.col("group").alias("main"))
    rows = rows.join(main, "key")
    # Those outside the hub's group are few where the list holds near copies.
    x, y = rows.filter(F.col("group") != F.col("main")).alias("x"), rows.alias("y")
    differ = sum((F.bit_count(F.col(f"x.m{k}").bitwiseXOR(F.col(f"y.m{k}"))) for k in range(words)), F.lit(0))
    met = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.group") != F.col("y.group"))
        & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc")))
        & (F.col("x.doc") != F.col("y.hub"))
        & (F.col("y.doc") != F.col("y.hub"))
        & _may_link(F.col("x.n"), F.col("x.before"), F.col("y.n"), F.col("y.before"), percent)
        & (differ * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
    )
    return x.join(y, met).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()
