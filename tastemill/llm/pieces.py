"""SentencePiece encoding and decoding of a text column, with a unigram or a BPE model."""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tastemill.llm.batches import (
    RaggedArray,
    TokenSpans,
    make_batched_udf,
    lengths_to_offsets,
    is_utf8_char_start,
    struct_array,
)
from tastemill.llm.columns import sanitize_text, with_struct_fields
from tastemill.llm.lattice import NO_PIECE, MergeOrder, PieceIndex, segment_words
from tastemill.llm.symbols import SymbolMatcher

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece constants: the whitespace marker, the score penalty for an unknown character, and
# the unigram score bonus for each byte of a user-defined piece after the first.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
SYMBOL_BONUS = 0.1


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for one model file (a few megabytes), serialized to the tasks that use them."""

    index: PieceIndex
    merges: MergeOrder | None
    symbols: SymbolMatcher | None
    separates: np.ndarray
    surfaces: RaggedArray
    opens_word: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int
    unknown_score: float
    prefixed: bool
    normalizer: bytes | None

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries no piece can span, and tokenize each distinct word once."""
        text_bytes = RaggedArray.of_texts(self._normalized(texts))
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self.separates[byte_pairs]
        is_boundary[text_bytes.bounds] = True
        if self.symbols:
            self.symbols.cut_out(text_bytes, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        words, vocabulary = TokenSpans(
            text_bytes, boundaries[:-1], boundaries[1:]
        ).numbered()
        code_points = RaggedArray.of_texts(vocabulary).code_points()
        pieces, characters = segment_words(
            code_points, self.index, self.merges, self.unknown_score
        )
        if self.byte_ids is not None:
            pieces = self._with_bytes(pieces, characters)
        if self.symbols:
            pieces = self.symbols.put_in(pieces, vocabulary)
        ids = pieces.spell(words)
        return (
            self._with_unknown_runs(ids) if self.byte_ids is None else ids
        ).to_lists()

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        raw_ids = RaggedArray.of_lists(id_lists)
        in_vocab = (raw_ids.values >= 0) & (raw_ids.values < len(self.surfaces))
        ids = RaggedArray(
            np.where(in_vocab, raw_ids.values, self.unknown_id).astype(np.int32),
            raw_ids.bounds,
        )
        ids = ids.where(self.surfaces.lengths[ids.values] > 0)
        prefix_lengths = np.zeros(len(ids), int)
        if self.prefixed:
            non_empty = ids.lengths > 0
            prefix_lengths[non_empty] = self.opens_word[
                ids.values[ids.bounds[:-1][non_empty]]
            ]
        rows = zip(
            self.surfaces.spell(ids).to_binary().to_pylist(), prefix_lengths.tolist()
        )
        return pa.array(
            [raw[skip:].decode(errors="replace") for raw, skip in rows], pa.string()
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        if self.normalizer:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normalizer
            )
            strings = [processor.normalize(text) for text in strings]
        elif self.prefixed:
            strings = [text and " " + text for text in strings]
        return pc.replace_substring(
            pa.array(strings, pa.large_string()), SPACE_MARK, " "
        )

    def _with_bytes(self, pieces: RaggedArray, characters: np.ndarray) -> RaggedArray:
        """Apply byte fallback: replace each unknown character with its UTF-8 byte pieces."""
        is_unknown = pieces.values == NO_PIECE
        utf8 = RaggedArray.of_texts(
            pa.array(map(chr, characters[is_unknown].tolist()), pa.string())
        )
        widths = np.ones(len(is_unknown), np.int64)
        widths[is_unknown] = utf8.lengths
        ids = np.repeat(pieces.values, widths)
        ids[ids == NO_PIECE] = self.byte_ids[utf8.values]
        return RaggedArray(ids, lengths_to_offsets(widths)[pieces.bounds])

    def _with_unknown_runs(self, pieces: RaggedArray) -> RaggedArray:
        """Collapse each run of unknown characters into a single unknown piece."""
        is_unknown = pieces.values == NO_PIECE
        row_ids = pieces.owners()
        continues_run = np.zeros(len(is_unknown), bool)
        continues_run[1:] = (
            is_unknown[1:] & is_unknown[:-1] & (row_ids[1:] == row_ids[:-1])
        )
        ids = np.where(is_unknown, np.int32(self.unknown_id), pieces.values)
        return RaggedArray(ids, pieces.bounds).where(~continues_run)


def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    _check_supported(model)
    ids = {}
    symbols = {}
    surfaces = []
    byte_ids = np.zeros(256, np.int32)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            ids[surface := piece.piece.replace(SPACE_MARK, " ")] = piece_id
            surfaces.append(surface.encode())
        elif piece.type == piece_types.USER_DEFINED:
            symbols[surface := piece.piece.replace(SPACE_MARK, " ")] = piece_id
            surfaces.append(surface.encode())
        elif piece.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(piece.piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    scores = np.array([piece.score for piece in model.pieces])
    scores[list(symbols.values())] = [
        SYMBOL_BONUS * (len(sym.encode()) - 1) for sym in symbols
    ]
    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    index = PieceIndex(ids if is_bpe else ids | symbols, scores)
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        index=index,
        merges=MergeOrder(ids, index) if is_bpe else None,
        symbols=SymbolMatcher(symbols) if is_bpe and symbols else None,
        separates=_separating_byte_pairs([*ids, *symbols]),
        surfaces=RaggedArray.of_texts(pa.array(surfaces, pa.binary())),
        opens_word=np.array([piece.piece[0] == SPACE_MARK for piece in model.pieces]),
        byte_ids=byte_ids if trainer_spec.byte_fallback else None,
        unknown_id=trainer_spec.unk_id,
        unknown_score=scores[list(ids.values())].min() - UNKNOWN_PENALTY,
        prefixed=normalizer_spec.add_dummy_prefix,
        normalizer=serialized if needs_normalizer else None,
    )


def encode(
    docs: DataFrame, model: PieceModel, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add ``output`` with the piece ids of each text, without truncation or BOS/EOS tokens.

    A null or empty text has no ids. Runtime is linear in text length, even for a single very long
    word. No shuffle is needed, duplicate rows get identical ids, empty input gives empty output,
    and an existing ``output`` column is replaced.
    """
    ids = make_batched_udf(model.encode_batch, "array<int>")(sanitize_text(text))
    return with_struct_fields(docs, struct(ids.alias(output)))


def decode(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add or replace ``output`` with the text decoded from each list of piece ids.

    This inverts :func:`encode` up to the model's normalization, which always treats U+2581 as a
    space. A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    text = make_batched_udf(model.decode_batch, "string")(col(ids).cast("array<int>"))
    return with_struct_fields(df, struct(text.alias(output)))


def encode_checked(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Encode and decode in one pass, with the same results as :func:`encode` and :func:`decode`.

    Adds or replaces ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the decoded
    text matches the input.
    """
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    round_trip_udf = make_batched_udf(partial(_round_trip_batch, model), schema)
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text)))


def _round_trip_batch(model: PieceModel, texts: pa.Array) -> pa.Array:
    ids = model.encode_batch(texts)
    return struct_array(
        token_ids=ids,
        n_tokens=ids.value_lengths().cast(pa.int64()),
        round_trip=pc.equal(model.decode_batch(ids), texts),
    )


def _check_supported(model: ModelProto) -> None:
    trainer_spec = model.trainer_spec
    piece_types = ModelProto.SentencePiece
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that mark the ends of words are not supported")
    if any(
        piece.type == piece_types.UNUSED or " " in piece.piece for piece in model.pieces
    ):
        raise ValueError(
            "models with unused pieces or unmarked spaces are not supported"
        )


def _separating_byte_pairs(surfaces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that cross a character boundary and occur in no piece."""
    piece_bytes = RaggedArray.of_texts(pa.array(surfaces, pa.string()))
    byte_pairs = piece_bytes.values[:-1].astype(np.uint16) << 8 | piece_bytes.values[1:]
    is_boundary = is_utf8_char_start(np.arange(1 << 16))
    is_boundary[byte_pairs[np.diff(piece_bytes.owners()) == 0]] = False
    return is_boundary
