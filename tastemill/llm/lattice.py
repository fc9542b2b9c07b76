"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are stacked into a matrix and processed one character at a time. Substring
hashes are looked up in the sorted vocabulary keys, and the argmax over the pieces ending at each
position gives that position's backpointer.

A unigram model scores a path by summing its piece scores. A BPE model has no such scores, but its
merges define exactly one path on which every adjacent pair of pieces would remain unmerged if
encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Masking all other arcs makes the same search return that path.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tastemill.llm.batches import RaggedArray, lengths_to_offsets

NO_PIECE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_PER_CHUNK = 1 << 15
_LEADING_BITS = 18
_MEMO_BITS = 20


class PieceIndex:
    """Pieces keyed by the polynomial hash of their code points, sorted for binary search.

    Arrays indexed by piece id have a trailing sentinel entry for ``NO_PIECE``.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        chars = RaggedArray.of_texts(pa.array(list(ids), pa.string())).code_points()
        piece_ids = np.fromiter(ids.values(), np.int32)
        self.longest = int(chars.lengths.max())
        powers = _HASH_BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        exponents = chars.bounds[1:][chars.owners()] - np.arange(len(chars.values)) - 1
        keys = np.add.reduceat(
            _to_hash_digits(chars.values) * powers[exponents], chars.bounds[:-1]
        )
        order = np.argsort(keys)
        self._sorted_keys = np.append(keys[order], ~np.uint64(0))
        self._sorted_ids = np.append(piece_ids[order], np.int32(NO_PIECE))
        prefixes = np.arange(1 << _LEADING_BITS, dtype=np.uint64) << 64 - _LEADING_BITS
        self._first_with_lead = np.searchsorted(self._sorted_keys, prefixes).astype(
            np.int32
        )
        self._keys, self._shifts = np.zeros((2, len(scores) + 1), np.uint64)
        self._keys[piece_ids], self._shifts[piece_ids] = keys, powers[chars.lengths]
        self.scores = np.append(scores, -np.inf)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up piece ids by key. A prefix table resolves most; the rest use binary search."""
        positions = self._first_with_lead.take(
            (keys >> 64 - _LEADING_BITS).view(np.int64)
        )
        needs_search = self._sorted_keys.take(positions) < keys
        positions[needs_search] = np.searchsorted(self._sorted_keys, keys[needs_search])
        found = self._sorted_keys.take(positions) == keys
        return np.where(found, self._sorted_ids.take(positions), NO_PIECE)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id for the concatenation of each pair, or ``NO_PIECE``."""
        return self.find(self._keys[left] * self._shifts[right] + self._keys[right])

    def arcs(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by ``[last_char, piece_length - 1, word]``."""
        length, num_words = words.shape
        arcs = np.full(
            (length, min(length, self.longest), num_words), NO_PIECE, np.int32
        )
        keys = digits = _to_hash_digits(words)
        for offset in range(arcs.shape[1]):
            arcs[offset:, offset] = self.find(keys)
            keys = keys[:-1] * _HASH_BASE + digits[offset + 1 :]
        return arcs


class MergeOrder:
    """Determines which pairs of BPE pieces can be adjacent.

    For each piece and each merge step, stores the score of the next merge and the first and last
    symbols. Two pieces are compatible unless, at some step, the symbols on either side of their
    boundary form a piece that outranks the next merge within both pieces.
    """

    def __init__(self, ids: Mapping[str, int], index: PieceIndex):
        self._index = index
        shape = (len(index.scores), index.longest)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.full((2, *shape), NO_PIECE, np.int32)
        self._reachable = np.ones(shape[0], bool)
        self._memo: np.ndarray | None = None
        piece_scores = dict(zip(ids, index.scores[list(ids.values())].tolist()))
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids.get(symbols[0], NO_PIECE)
                self._last[piece_id, step] = ids.get(symbols[-1], NO_PIECE)
                merge_scores = [
                    piece_scores.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                self._next_score[piece_id, step] = best_score
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._reachable[piece_id] = len(symbols) == 1

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``right`` may follow ``left``, memoized in a fixed-size cache."""
        if self._memo is None:
            self._memo = np.zeros(1 << _MEMO_BITS, np.int64)
        pairs = (left.astype(np.int64) + 2 << 32) + right
        slots = (pairs.view(np.uint64) * _HASH_BASE >> np.uint64(64 - _MEMO_BITS)).view(
            np.int64
        )
        cached = self._memo[slots]
        misses = np.flatnonzero(np.abs(cached) != pairs)
        if len(misses):
            cached[misses] = np.where(
                self._stay_apart(left[misses], right[misses]),
                pairs[misses],
                -pairs[misses],
            )
            self._memo[slots[misses]] = cached[misses]
        return cached > 0

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compatible = self._reachable[right]
        pending = np.flatnonzero(compatible & (left != NO_PIECE))
        left_step, right_step = np.zeros((2, len(pending)), np.int64)
        while len(pending):
            left_idx = (left[pending], left_step)
            right_idx = (right[pending], right_step)
            boundary_piece = self._index.joined(
                self._last[left_idx], self._first[right_idx]
            )
            boundary_score = self._index.scores[boundary_piece]
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            # Break ties in favor of the leftmost merge.
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pending = pending[active]
        return compatible


def segment_words(
    words: RaggedArray,
    index: PieceIndex,
    merges: MergeOrder | None,
    unknown_score: float,
) -> tuple[RaggedArray, np.ndarray]:
    """Segment words given as code points, returning piece ids and each piece's last code point.

    An out-of-vocabulary character can be emitted as ``NO_PIECE`` with score ``unknown_score``.
    """
    is_piece_end = np.zeros(len(words.values), bool)
    piece_ids = np.zeros(len(words.values), np.int32)
    lengths = words.lengths
    for length in np.unique(lengths).tolist():
        starts = words.bounds[:-1][lengths == length]
        chunk_size = max(_CHARACTERS_PER_CHUNK // length, 1)
        for offset in range(0, len(starts), chunk_size):
            positions = (
                np.arange(length)[:, None] + starts[offset : offset + chunk_size]
            )
            arcs = index.arcs(words.values[positions])
            piece_ids[positions], sizes = _viterbi_forward(
                arcs, index.scores, merges, unknown_score
            )
            is_piece_end[positions] = _viterbi_backtrack(sizes)
    pieces = RaggedArray(
        piece_ids[is_piece_end], lengths_to_offsets(words.sums(is_piece_end))
    )
    return pieces, words.values[is_piece_end]


def _viterbi_forward(
    arcs: np.ndarray,
    scores: np.ndarray,
    merges: MergeOrder | None,
    unknown_score: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute backpointers: id and size of the last piece on the best path to each character."""
    length, max_piece_length, num_words = arcs.shape
    word_idx = np.arange(num_words)
    best_scores = np.zeros((length + 1, num_words))
    pieces = np.full((length + 1, num_words), NO_PIECE, np.int32)
    sizes = np.zeros((length + 1, num_words), np.int32)
    for end in range(1, length + 1):
        lookback = min(end, max_piece_length)
        candidates = arcs[end - 1, :lookback]
        arc_scores = scores[candidates]
        if merges is not None:
            in_vocab = candidates != NO_PIECE
            previous = pieces[end - lookback : end][::-1]
            arc_scores[in_vocab] = np.where(
                merges.allows(previous[in_vocab], candidates[in_vocab]), 0, -np.inf
            )
        arc_scores[0, candidates[0] == NO_PIECE] = unknown_score
        path_scores = best_scores[end - lookback : end][::-1] + arc_scores
        # Break ties in favor of the path with the longest final piece.
        best_arc = lookback - 1 - path_scores[::-1].argmax(axis=0)
        best_scores[end], pieces[end] = (
            path_scores[best_arc, word_idx],
            candidates[best_arc, word_idx],
        )
        sizes[end] = best_arc + 1
    return pieces[1:], sizes[1:]


def _viterbi_backtrack(sizes: np.ndarray) -> np.ndarray:
    """Follow backpointers from the end of each word and flag the last character of each piece."""
    is_piece_end = np.zeros(sizes.shape, bool)
    word_idx = np.arange(sizes.shape[1])
    positions = np.full(len(word_idx), len(sizes) - 1)
    while len(word_idx):
        is_piece_end[positions, word_idx] = True
        positions = positions - sizes[positions, word_idx]
        word_idx = word_idx[positions >= 0]
        positions = positions[positions >= 0]
    return is_piece_end


def _to_hash_digits(code_points: np.ndarray) -> np.ndarray:
    """Map code points to nonzero hash digits so that a leading NUL changes the hash."""
    return (code_points.astype(np.uint64) + np.uint64(1)) * _HASH_BASE
