"""Encode texts as ids of a SentencePiece vocabulary by streaming Viterbi, and decode them.

The best segmentation of a text is the one whose pieces have the highest sum
of log-probabilities. The search walks over the text once and keeps only a
window as long as the longest piece. As soon as every path that can still win
runs through one boundary, the ids up to it are final: they are written out
and forgotten, so memory doesn't grow with the text.

Where two characters follow each other that do so in no piece, such as a
letter and a space, all paths meet. The stretches in between repeat a lot in
running text: of many texts at once, each distinct stretch is segmented once,
and a task remembers the ids of those it has met.

A vocabulary built by merging stores merge order, not probabilities. Its
pieces then get log-probabilities from their rank by Zipf's law.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipflow.llm.words import text_bytes, text_slices

SPACE = "▁"
_MOST_REMEMBERED = 150_000
_LONGEST_REMEMBERED = 64
_NORMAL, _BYTE = 1, 6
_UNIGRAM = 1


class PieceCodec:
    """The pieces of a model file, with encode and decode.

    Decoding an encoding gives the text back exactly: characters without a
    piece, and the space mark itself, are spelled as UTF-8 bytes.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        # By every beginning of a piece: its score and id if it is a piece itself.
        self.starts: dict[str, tuple[float, int]] = {}
        self.pieces: list[bytes] = []
        self.bytes = [0] * 256
        by_rank = proto.trainer_spec.model_type != _UNIGRAM
        for i, piece in enumerate(proto.pieces):
            self.pieces.append(b"")
            if piece.type == _BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value], self.pieces[i] = i, bytes([value])
            elif piece.type == _NORMAL:
                score = -math.log(2 - piece.score) if by_rank else piece.score
                self.starts[piece.piece] = (score, i)
                self.pieces[i] = piece.piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.starts), default=1)
        self.unknown = min((s for s, _ in self.starts.values()), default=0.0) - 10.0
        for piece in list(self.starts):
            for end in range(1, len(piece)):
                self.starts.setdefault(piece[:end], (-math.inf, -1))
        self.known: dict[str, bytes] = {}
        self.sizes = np.array([len(p) for p in self.pieces], dtype=np.int64)
        self.joined = np.zeros((256, 256), dtype=bool)  # pairs of bytes that no path cuts
        self.joined[:, 0x80:0xC0] = True  # inside a character
        for spelled in self.pieces:
            self.joined[list(spelled[:-1]), list(spelled[1:])] = True
        self.spelling = np.frombuffer(b"".join(self.pieces), dtype=np.uint8)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; an empty text has none."""
        return self.encode_all(pa.array([text]))[0].tolist()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and each text's first id (n + 1 offsets)."""
        data, starts = text_bytes(texts)
        filled = np.flatnonzero(np.diff(starts))
        if not len(filled):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        # Every text gets a space in front.
        data = np.insert(data, starts[filled], 32)
        opens = starts[filled] + np.arange(len(filled))
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = ~self.joined[data[:-1], data[1:]]
        begins[opens] = True
        first = np.flatnonzero(begins)
        edges = pa.array(np.append(first, len(data)), pa.int64())
        stretches = pa.LargeStringArray.from_buffers(len(first), edges.buffers()[1], pa.py_buffer(data)).dictionary_encode()
        each = [self.known.get(s) or self._segmented(s) for s in stretches.dictionary.to_pylist()]
        ids, counts = _gather(np.frombuffer(b"".join(each), dtype=np.int32), np.array([len(x) // 4 for x in each]), stretches.indices.to_numpy())
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = np.zeros(len(texts) + 1, dtype=np.int64)
        ends[filled + 1] = before[np.append(np.searchsorted(first, opens[1:]), len(first))]
        return ids, np.maximum.accumulate(ends)

    def _segmented(self, stretch: str) -> bytes:
        """The ids of a stretch as bytes, remembered if it is short."""
        ids: list[int] = []
        # A literal space mark is set apart, so that it can't be read as a space.
        for k, part in enumerate(stretch.split(SPACE)):
            if k:
                ids += [self.bytes[b] for b in SPACE.encode()]
            ids += self.segment(part.replace(" ", SPACE))
        found = np.array(ids, dtype=np.int32).tobytes()
        if len(stretch) <= _LONGEST_REMEMBERED and len(self.known) < _MOST_REMEMBERED:
            self.known[stretch] = found
        return found

    def segment(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation, given out as soon as they are certain."""
        find, size, longest, spelled = self.starts.get, len(text), self.longest, self.unknown
        low = 0  # the boundary up to which all is given out; the lists begin there
        look = 2 * longest  # how many boundaries to keep before looking where the paths meet
        room = min(size, 3 * longest) + 1
        best = [0.0] + [-math.inf] * room  # the best score up to each boundary
        came = [0] * (room + 1)  # the boundary before it on that path
        piece = [-1] * (room + 1)  # and the piece between the two
        for start in range(size):
            at = start - low
            if at + longest >= len(best) and len(best) <= size - low:
                best += [-math.inf] * room
                came += [0] * room
                piece += [-1] * room
            here = best[at]
            # One character can always be spelled out.
            if here + spelled > best[at + 1]:
                best[at + 1], came[at + 1], piece[at + 1] = here + spelled, at, -1
            to = at
            for end in range(start + 1, (start + longest if start + longest < size else size) + 1):
                found = find(text[start:end])
                if found is None:
                    break
                to += 1
                score = here + found[0]
                if score > best[to]:
                    best[to], came[to], piece[to] = score, at, found[1]
            if at + 1 >= look:
                # All paths go on from the boundaries after this one; where those paths meet, all before is certain.
                alive = {k for k in range(at + 1, min(at + longest, size - low) + 1) if best[k] > -math.inf}
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(came[last])
                (meet,) = alive
                if meet:
                    yield from self._path(text[low : low + meet], came, piece)
                    low += meet
                    best, piece = best[meet:], piece[meet:]
                    came = [k - meet for k in came[meet:]]
                # Twice what is left, so that long ways back to the meeting point stay rare.
                look = max(2 * longest, 2 * (at + 1 - meet))
        yield from self._path(text[low:], came, piece)

    def _path(self, text: str, came: list[int], piece: list[int]) -> list[int]:
        """The ids on the best path to the end of a text."""
        ids, end = [], len(text)
        while end > 0:
            start = came[end]
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids += [self.bytes[b] for b in reversed(text[start:end].replace(SPACE, " ").encode())]
            end = start
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ids from encode."""
        return self.decode_all(np.array(ids, dtype=np.int64), np.array([0, len(ids)]))[0]

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of all ids from encode_all."""
        data, sizes = _gather(self.spelling, self.sizes, ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        spelled = data.tobytes()
        return [spelled[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


def _gather(values: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of values with these sizes, those wanted, put together, and their sizes."""
    begins, counts = (np.cumsum(sizes) - sizes)[wanted], sizes[wanted]
    shift = begins - (np.cumsum(counts) - counts)
    return values[np.arange(counts.sum()) + np.repeat(shift, counts)], counts


@cache
def _codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python worker, with the stretches it remembers."""
    return PieceCodec(model)


def load_model(docs: DataFrame, model_path: str) -> bytes:
    """The bytes of a model file, which the driver or any store Spark reads may hold."""
    if "://" in model_path:
        return bytes(docs.sparkSession.read.format("binaryFile").load(model_path).first()["content"])
    with open(model_path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str, checked: bool = False) -> DataFrame:
    """Every document's ids: doc_id, ids and n_ids. Null and empty texts have no ids.

    With `checked`, the ids are decoded again, and `exact` says whether that
    gives the text back (for a null text, an empty one). Repeated rows are
    encoded alike, other columns are ignored, and an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(docs, model_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                ids, offsets = codec.encode_all(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                columns = [batch.column("doc_id").slice(at, len(texts)), lists, pa.array(np.diff(offsets), pa.int32())]
                names = ["doc_id", "ids", "n_ids"]
                if checked:
                    same = [a == b for a, b in zip(codec.decode_all(ids, offsets), texts.fill_null("").to_pylist())]
                    columns, names = [*columns, pa.array(same, pa.bool_())], [*names, "exact"]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, ids array<int>, n_ids int" + (", exact boolean" if checked else "")
    return docs.select("doc_id", "text").mapInArrow(encoded, columns)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of encoded documents: doc_id and text. Null or empty ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(load_model(encoded, model_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            lists = batch.column("ids")
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(int)
            texts = codec.decode_all(lists.flatten().to_numpy(zero_copy_only=False), offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")
