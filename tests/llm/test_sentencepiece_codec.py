"""Encoding against the library's own search over the same pieces, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from shipflow.llm import sentencepiece_codec as codec

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    "", "a", " a", "  a  b ", "▁x ▁", "日本語 text\n\ttab", "\U0001f600 ok", "ab\x00c", "x" * 3000, "The international organisation",
    "".join(random.Random(1).choice("abcdefghij") for _ in range(3000)),
]


@pytest.fixture(scope="module")
def pieces():
    with open(MODEL, "rb") as f:
        return codec.PieceCodec(f.read())


@pytest.mark.parametrize("text", TEXTS)
def test_round_trip(pieces, text):
    assert pieces.decode(pieces.encode(text)) == text


def test_scores_equal_the_library(pieces):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(MODEL, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        if piece.piece in pieces.starts:
            piece.score = pieces.starts[piece.piece][0]
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in [t for t in TEXTS if t.isascii() and "\x00" not in t and t]:
        ours, theirs = (sum(model.pieces[i].score for i in ids) for ids in (pieces.encode(text), library.encode(text)))
        assert ours == pytest.approx(theirs, rel=1e-5)


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None), (0, "")], "doc_id long, text string")
    encoded = codec.encode_documents(docs, MODEL)
    assert all(r["n_ids"] == len(r["ids"]) for r in encoded.collect())
    got = sorted(tuple(r) for r in codec.decode_documents(encoded, MODEL).collect())
    assert got == sorted([*enumerate(TEXTS), (99, ""), (0, "")])
    assert codec.encode_documents(docs.limit(0), MODEL).count() == 0
