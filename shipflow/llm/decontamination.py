"""Find passages of benchmark items in documents, edited a little or not at all.

A document is compared with an item through windows of as many words as the
item has. Each window gets a SimHash fingerprint of its words. An index of the
items' fingerprints cuts them into blocks and files each item under every
value within one bit of its own, block by block: a fingerprint within the
radius must then agree with the item's entry in one block at least, so none is
lost. The candidates' word runs are then compared exactly, each weighted by
how often it occurs.

Fingerprints are only worked out for windows that hold at least one of the
items' word runs. Windows without any have a similarity of zero. A document
shorter than an item is a window by itself, and is compared exactly with every
item that shares a word run with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.llm.words import hash_shingles, hash_words, text_slices
from shipflow.session import new_run_path

WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 16
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the `size` words from each start: each bit is the majority of the words' hashes."""
    low, high = int(starts.min()), int(starts.max()) + size
    bits = np.unpackbits(words[low:high].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    majority = 2 * (sums[starts - low + size] - sums[starts - low]) > size
    return np.packbits(majority, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all fingerprints within a radius of others."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS) -> None:
        self.prints, self.radius = prints, radius
        # With this many blocks, fewer than two bits per block differ on average, so one block has one at most.
        count = radius // 2 + 1
        edges = np.linspace(0, 64, count + 1).astype(int)
        self.blocks = []
        for shift, width in zip(edges[:-1], np.diff(edges)):
            own = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            values = np.concatenate([own, *(own ^ np.uint64(1 << bit) for bit in range(width))])
            order = np.argsort(values, kind="stable")
            self.blocks.append((shift, width, values[order], order % len(prints)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: of the given fingerprints and of the indexed ones within the radius."""
        pairs = []
        for shift, width, values, items in self.blocks:
            own = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            counts = last - first
            given = np.repeat(np.arange(len(prints)), counts)
            entry = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            found = items[entry]
            close = np.bitwise_count(prints[given] ^ self.prints[found]) <= self.radius
            pairs.append(given[close] * len(self.prints) + found[close])
        both = np.unique(np.concatenate(pairs))
        return both // len(self.prints), both % len(self.prints)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over united word runs, each counted as often as it occurs."""
    grams, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(grams)), np.bincount(at[len(a) :], minlength=len(grams))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class ItemFinder:
    """The items of one block, ready to be found in texts."""

    def __init__(self, ids: list[int], texts: pa.Array) -> None:
        words, offsets = hash_words(texts)
        grams, gram_offsets = hash_shingles(words, offsets, WORDS)
        sizes = np.diff(offsets)
        self.ids = ids
        self.grams = [grams[a:b] for a, b in zip(gram_offsets[:-1], gram_offsets[1:])]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for g, n in zip(self.grams, sizes) if n >= WORDS)]))
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        # Items too short for a run of that length are one shorter run.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero((sizes > 0) & (sizes < WORDS)):
            run = hash_shingles(words[offsets[item] : offsets[item + 1]], np.array([0, sizes[item]]), int(sizes[item]))[0]
            self.short.setdefault(int(sizes[item]), {}).setdefault(int(run[0]), []).append(int(item))
        self.by_size = {}
        for size in np.unique(sizes[sizes >= WORDS]):
            items = np.flatnonzero(sizes == size)
            prints = np.concatenate([fingerprints(words, offsets[i : i + 1], int(size)) for i in items])
            grams, holders = np.concatenate([self.grams[i] for i in items]), np.repeat(items, size - WORDS + 1)
            order = np.argsort(grams, kind="stable")
            self.by_size[int(size)] = (items, grams[order], holders[order], HammingIndex(prints))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Text position, item id, similarity, first word and number of words of each item's best window in each text."""
        words, offsets = hash_words(texts)
        for size, items in self.short.items():
            runs, run_offsets = hash_shingles(words, offsets, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            owners = np.searchsorted(run_offsets, at, side="right") - 1
            found = {(int(text), item): int(run) for run, text in zip(at[::-1], owners[::-1]) for item in items[int(runs[run])]}
            for (text, item), run in found.items():
                yield text, self.ids[item], 1.0, run - int(run_offsets[text]), size
        grams, gram_offsets = hash_shingles(words, offsets, WORDS)
        hits = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[np.isin(grams[hits], self.known)]
        owners = np.searchsorted(gram_offsets, hits, side="right") - 1
        for text in np.unique(owners):
            own_hits = hits[owners == text] - gram_offsets[text]
            own_words = words[offsets[text] : offsets[text + 1]]
            own_grams = grams[gram_offsets[text] : gram_offsets[text + 1]]
            for item, (similarity, start, size) in self._best(own_words, own_grams, own_hits).items():
                yield int(text), self.ids[item], similarity, start, size

    def _best(self, words: np.ndarray, grams: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        best: dict[int, tuple[float, int, int]] = {}
        for size, (items, known, holders, index) in self.by_size.items():
            last = len(words) - size
            if len(grams) < LEAST_SIMILARITY * (size - WORDS + 1):
                continue  # too short to be similar
            own = hits[np.isin(grams[hits], known)]
            if not len(own):
                continue
            if last < 0:
                for item in np.unique(holders[np.isin(known, grams[own])]):
                    if (similarity := weighted_similarity(grams, self.grams[item])) >= LEAST_SIMILARITY:
                        best[int(item)] = (similarity, 0, len(words))
                continue
            # Windows that hold a word run of an item of their size.
            opened = np.zeros(len(words) + 2, dtype=np.int32)
            np.add.at(opened, np.maximum(own - (size - WORDS), 0), 1)
            np.add.at(opened, own + 1, -1)
            starts = np.flatnonzero(np.cumsum(opened)[: last + 1] > 0)
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > 4 * size) + 1) if len(starts) else []:
                for given, found in zip(*index.near(fingerprints(words, part, size))):
                    start, item = int(part[given]), int(items[found])
                    similarity = weighted_similarity(grams[start : start + size - WORDS + 1], self.grams[item])
                    if similarity >= LEAST_SIMILARITY and similarity > best.get(item, (0.0,))[0]:
                        best[item] = (similarity, start, size)
        return best


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each item found in each document.

    Returns doc_id, item_id, similarity (0.8 or more), first_word and n_words
    of the best window. Items come in blocks of bounded size, each against
    all documents. Null texts hold nothing. An item of fewer than five words
    is found where it stands unchanged; one without words is not looked for. Repeated rows are each searched. Without items or
    documents the result is empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    stored = f"{new_run_path(spark, 'items')}/blocks"
    items = items.filter(F.col("text").isNotNull()).select("item_id", "text")
    items.repartition(max(-(-items.count() // BLOCK_ITEMS), 1)).write.option("maxRecordsPerFile", BLOCK_ITEMS).parquet(stored)
    kind, item_kind = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {kind.simpleString()}, item_id {item_kind.simpleString()}, similarity double, first_word int, n_words int"
    found = spark.createDataFrame([], schema)
    for file in sorted(spark.read.schema(items.select("item_id", "text").schema).parquet(stored).inputFiles()):
        block = spark.read.parquet(file).toArrow().combine_chunks()
        if block.num_rows:
            ids = block["item_id"]
            shared = spark.sparkContext.broadcast((ids.to_pylist(), ids.type, block["text"].to_pylist()))
            found = found.union(docs.select("doc_id", "text").mapInArrow(_search(shared), schema))
    return found


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, id_type, texts = shared.value
        finder = ItemFinder(ids, pa.array(texts, pa.string()))
        for batch in batches:
            at, rows = 0, []
            for part in text_slices(batch.column("text")):
                rows += [(at + text, *rest) for text, *rest in finder.search(part)]
                at += len(part)
            texts_at, items, similarities, starts, sizes = zip(*rows) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(texts_at, pa.int64())),
                    pa.array(items, id_type),
                    pa.array(similarities, pa.float64()),
                    pa.array(starts, pa.int32()),
                    pa.array(sizes, pa.int32()),
                ],
                names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
            )

    return search
