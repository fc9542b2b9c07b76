import math
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tastemill.llm import jobs, pieces
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
)

FRAGMENTS = [*"aeinst .=-\r\n▁é😀\x00", "the", "tion", "    ", "****", "ing"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
# Synthetic user-defined symbols, some of which overlap or share a prefix.
SYMBOLS = ["<turn>", "<turn>x", "<end▁turn>", "\n", "\n\n", "n>é", "▁<a"]
TEXT_WITH_SYMBOLS = st.lists(
    st.sampled_from([*SYMBOLS, "<end turn>", "<tur", *FRAGMENTS])
).map("".join)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module", params=["bytes", "unknown"])
def unigram(request, model_file, tmp_path_factory):
    """Convert the default model to a unigram model whose scores sum without rounding error."""
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -round(256 * math.log(piece_id + 2)) / 256
    if request.param == "unknown":
        proto.trainer_spec.byte_fallback = False
        proto.normalizer_spec.remove_extra_whitespaces = True
        del proto.pieces[3:259]
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return pieces.load_model(str(path)), SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module", params=["BPE", "UNIGRAM"])
def with_symbols(request, model_file, tmp_path_factory):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = getattr(TrainerSpec, request.param)
    if request.param == "UNIGRAM":
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -round(256 * math.log(piece_id + 2)) / 256
    for symbol in SYMBOLS:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    path = tmp_path_factory.mktemp("symbols") / "symbols.model"
    path.write_bytes(proto.SerializeToString())
    return pieces.load_model(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_WITH_SYMBOLS, min_size=1))
def test_user_defined_symbols_match_sentencepiece(with_symbols, texts):
    model, library = with_symbols
    ids = model.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_bpe_ids_match_sentencepiece(model, library, texts):
    ids = model.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_unigram_ids_match_sentencepiece(unigram, texts):
    model, library = unigram
    ids = model.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode_batch(ids).to_pylist() == list(
        map(library.decode, ids.to_pylist())
    )


def test_edge_case_rows_round_trip_without_truncation(spark, model, library):
    docs = make_edge_case_documents(spark).withColumn("token_ids", lit("replaced"))
    rows = pieces.encode_checked(docs, model).collect()
    assert len(rows) == docs.count() and preserves_colliding_columns(rows)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.round_trip and row.n_tokens == len(row.token_ids)


def test_decode_handles_empty_control_and_invalid_ids(spark, model, library):
    word = library.piece_to_id("▁word")
    lead_byte = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word, 2],
        [word, lead_byte],
        [word, -1],
        [word, 10**6],
        [word, None],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<long>")
    texts = [row.text for row in pieces.decode(df, model).collect()]
    assert texts == ["", "", "word", "word\ufffd", *["word ⁇ "] * 3]


def test_empty_input(spark, model):
    assert pieces.encode_checked(documents(spark, []), model).collect() == []


def test_rejects_unsupported_model_type(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "words.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="unigram and BPE"):
        pieces.load_model(str(tmp_path / "words.model"))


def test_job_matches_sentencepiece(spark, small_data, library):
    texts = dict(
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        r.doc_id: r.token_ids
        for r in jobs.tokenized_documents(spark, small_data).collect()
    }
    assert actual == {doc_id: library.encode(text) for doc_id, text in texts.items()}
