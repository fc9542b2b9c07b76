"""Tokenization and feature extraction for the secret tagger: token shape, context and file type.

A token is a run of letters, digits, ``_``, ``+`` and non-ASCII characters, or any other single
non-whitespace character. Newlines are also tokens, but are never part of a secret.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.batches import RaggedArray, TokenSpans, build_byte_mask

FEATURE_BITS = 18
# Lookback window in tokens. Texts in a batch are separated by this many newlines to isolate them.
CONTEXT_RADIUS = 4

_WORD_BYTES = build_byte_mask(rb"[A-Za-z0-9_+\x80-\xFF]")
_PUNCTUATION_BYTES = ~_WORD_BYTES & build_byte_mask(rb"[^\x20\x09\x0B-\x0D]")
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_JOINER = 16
_CHARACTER_CLASSES = (
    _LOWER * build_byte_mask(rb"[a-z]")
    + _UPPER * build_byte_mask(rb"[A-Z]")
    + _DIGIT * build_byte_mask(rb"[0-9]")
    + _FOREIGN * build_byte_mask(rb"[\x80-\xFF]")
    + _JOINER * build_byte_mask(rb"[_+]")
).astype(np.uint8)
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 32)
_TRANSITION_RATE_BINS = (0.001, 0.15, 0.3)

# Syntactic roles of tokens near a secret, as regexes matched against the lowercased token.
_ROLE_PATTERNS = {
    "name": r"(pass|password|passwd|passphrase|pwd|secret|token|key|auth|credentials?)$",
    "scheme": r"^(bearer|basic)$",
    "armour": r"^private$",
    "equals": r"^=$",
    "colon": r"^:$",
    "quote": r"""^["'`]$""",
    "at": r"^@$",
    "slash": r"^/$",
    "link": r"^[-.]$",
    "line_end": r"^\n$",
    "mark": r"^[[:punct:]]$",
}
_ROLE_IDS = {name: role_id for role_id, name in enumerate(_ROLE_PATTERNS, 1)}


class TokenBatch:
    """The tokens of a batch of texts, and their features."""

    def __init__(self, texts: pa.Array):
        text_bytes = RaggedArray.of_texts(texts, b"\n" * CONTEXT_RADIUS)
        is_word = _WORD_BYTES.take(text_bytes.values)
        is_punct = _PUNCTUATION_BYTES.take(text_bytes.values)
        starts = np.flatnonzero(is_word & ~np.roll(is_word, 1) | is_punct)
        ends = np.flatnonzero(is_word & ~np.roll(is_word, -1) | is_punct) + 1
        self.tokens = TokenSpans(text_bytes, starts, ends)
        self.line_ends = text_bytes.values[starts] == ord("\n")

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature template, holding each token's hashed feature index."""
        token_ids, vocabulary = self.tokens.numbered()
        lowercase_vocab = pc.ascii_lower(vocabulary)
        vocab_bytes = RaggedArray.of_texts(vocabulary)
        role = _role_features(lowercase_vocab).take(token_ids.values)
        shape = _shape_features(vocab_bytes).take(token_ids.values)
        token_hash = (
            RaggedArray.of_texts(lowercase_vocab)
            .hashes()
            .astype(np.uint32)
            .take(token_ids.values)
        )
        starts_at_prev_end = self.tokens.starts == np.roll(self.tokens.ends, 1)
        is_adjacent = (starts_at_prev_end & ~np.roll(self.line_ends, 1)).astype(
            np.uint32
        )
        left_context = sum(
            np.roll(role, lag) << 4 * (CONTEXT_RADIUS - lag)
            for lag in range(1, CONTEXT_RADIUS + 1)
        )
        right_context = np.roll(role << 1 | is_adjacent, -1)
        file_type = np.repeat(
            _file_type_features(RaggedArray(role, token_ids.bounds)), token_ids.lengths
        )
        templates = (
            is_adjacent,
            shape,
            shape & ~np.uint32(0xF0),
            token_hash,
            _prefix_features(vocab_bytes).take(token_ids.values),
            np.roll(token_hash, 1) << 1 | is_adjacent,
            np.roll(token_hash, 2),
            np.roll(token_hash << 1 | is_adjacent, -1),
            np.roll(shape, 1) << 5 | role << 1 | is_adjacent,
            np.roll(shape << 1 | is_adjacent, -1) << 4 | role,
            np.roll(shape, 2) << 2 | np.roll(is_adjacent, 1) << 1 | is_adjacent,
            left_context << 4 | role,
            (left_context & 0xFF00) << 1 | role << 5 | right_context,
            (left_context & 0xFFF0) | role,
            shape << 4 | file_type,
        )
        for template_id, values in enumerate(templates):
            mixed = (
                values * np.uint32(2 * len(templates) + 1) + template_id
            ) * np.uint32(0x9E3779B1)
            yield (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B) >> 32 - FEATURE_BITS


def _role_features(lowercase_vocab: pa.Array) -> np.ndarray:
    matches = [
        np.asarray(pc.match_substring_regex(lowercase_vocab, pattern))
        for pattern in _ROLE_PATTERNS.values()
    ]
    return np.select(matches, list(_ROLE_IDS.values())).astype(np.uint32)


def _shape_features(vocab_bytes: RaggedArray) -> np.ndarray:
    """Encode each token's character classes, length bin and class transition rate bin."""
    classes = _CHARACTER_CLASSES.take(vocab_bytes.values)
    # Ignore transitions common in ordinary words and identifiers: those to lowercase, and those
    # involving non-ASCII characters, "_" or "+".
    transitions = (classes != np.roll(classes, 1)) & (classes & (_UPPER | _DIGIT) > 0)
    transitions &= np.roll(classes, 1) & (_FOREIGN | _JOINER) == 0
    transitions[vocab_bytes.bounds[:-1]] = False
    class_mask = np.bitwise_or.reduceat(classes, vocab_bytes.bounds[:-1]).astype(
        np.int64
    )
    length_bin = np.digitize(vocab_bytes.lengths, _LENGTH_BINS)
    transition_bin = np.digitize(
        vocab_bytes.sums(transitions) / vocab_bytes.lengths, _TRANSITION_RATE_BINS
    )
    return (class_mask << 8 | length_bin << 4 | transition_bin).astype(np.uint32)


def _prefix_features(vocab_bytes: RaggedArray) -> np.ndarray:
    """Encode the first three bytes of long tokens, since many services use fixed key prefixes."""
    long_ids = np.flatnonzero(vocab_bytes.lengths >= 16)
    prefixes = np.zeros(len(vocab_bytes), np.uint32)
    for offset in range(3):
        prefixes[long_ids] = (
            prefixes[long_ids] << 8
            | vocab_bytes.values[vocab_bytes.bounds[long_ids] + offset]
        )
    return prefixes


def _file_type_features(roles: RaggedArray) -> np.ndarray:
    """Encode each text's assignment density (high in config files) and a private key marker flag."""
    is_assignment = np.isin(roles.values, [_ROLE_IDS["equals"], _ROLE_IDS["colon"]])
    density_bin = np.digitize(roles.sums(is_assignment) / roles.lengths, (0.05, 0.12))
    has_key_marker = roles.sums(roles.values == _ROLE_IDS["armour"]) > 0
    return (density_bin << 1 | has_key_marker).astype(np.uint32)
