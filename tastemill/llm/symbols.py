"""User-defined symbols of a BPE model, such as chat markers, which are never split or merged."""

import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.batches import RaggedArray, lengths_to_offsets


class SymbolMatcher:
    """Finds user-defined symbols before BPE encoding, using leftmost-longest matching."""

    def __init__(self, ids: Mapping[str, int]):
        longest_first = sorted(ids, key=len, reverse=True)
        self._pattern = re.compile("|".join(map(re.escape, longest_first)).encode())
        self._spellings = pa.array(list(ids), pa.string())
        self._ids = np.fromiter(ids.values(), np.int32)

    def cut_out(self, texts: RaggedArray, is_boundary: np.ndarray) -> None:
        """Update the per-byte word boundary mask in place so that each symbol is its own word."""
        data = texts.values.tobytes()
        for bounds in pairwise(texts.bounds.tolist()):
            for match in self._pattern.finditer(data, *bounds):
                is_boundary[match.start() : match.end()] = False
                is_boundary[match.start()] = is_boundary[match.end()] = True

    def put_in(self, pieces: RaggedArray, words: pa.Array) -> RaggedArray:
        """Return each word's ``pieces``, substituting the symbol id for words that are symbols."""
        symbol_indices = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        lengths = np.append(pieces.lengths, np.ones(len(self._ids), np.int64))
        piece_lookup = RaggedArray(
            np.append(pieces.values, self._ids), lengths_to_offsets(lengths)
        )
        lookup_indices = np.where(
            symbol_indices < 0, np.arange(len(words)), len(words) + symbol_indices
        )
        return piece_lookup.spell(
            RaggedArray(lookup_indices, np.arange(len(words) + 1))
        )
