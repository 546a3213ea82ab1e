"""Build sets of hashed word shingles for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from salesmart.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
    to_list_array,
)
from salesmart.llm.kernels.words import WHITE_SPACE, Words, build_translation_table

_CASE_FOLD_TABLE = build_translation_table(WHITE_SPACE, lower_case=True)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct 64-bit shingle hashes in ascending order, delimited by `offsets`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle each text. Texts under `width` words yield one shingle, or none if they have no words."""
        words = Words.split(texts, _CASE_FOLD_TABLE)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that shingles never cross texts and short texts fill a whole shingle.
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[ranges(starts[:-1], word_counts)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(rolling_hashes)]
            )
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = mix64(rolling_hashes[ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digest(self, seed: int) -> np.ndarray:
        """Return one signed 64-bit hash per set."""
        prefix_sums = np.cumulative_sum(
            mix64(self.hashes + np.uint64(seed)), include_initial=True
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)

    def smallest(self, counts: np.ndarray) -> pa.ListArray:
        """Return the `counts` smallest hashes of each set, reinterpreted as signed integers."""
        selected = self.hashes[ranges(self.offsets[:-1], counts)]
        return to_list_array(selected.view(np.int64), lengths_to_offsets(counts))
