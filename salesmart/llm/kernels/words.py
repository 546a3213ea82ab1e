"""Split a batch of texts into words and hash them without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
)

SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str, lower_case: bool = False) -> bytes:
    """Build a translation table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


def ascii_except(excluded: str) -> str:
    return "".join(
        character for character in map(chr, range(128)) if character not in excluded
    )


def concat_text_bytes(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each prefixed with a space, and translate them with `table`.

    Return the bytes and the offsets of those spaces. Nulls are treated as empty strings. Eight
    trailing spaces pad the buffer so that an 8-byte read is safe at any text position.
    """
    parts = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return b" ".join([b"", *parts, b" " * 7]).translate(table), lengths_to_offsets(
        lengths + 1
    )


def sliding_integer_view(
    data: bytes | np.ndarray, dtype: str, step: int = 1
) -> np.ndarray:
    """Return a strided view of the overlapping integers that start every `step` bytes of `data`."""
    count = max((memoryview(data).nbytes - np.dtype(dtype).itemsize) // step + 1, 0)
    return np.ndarray(count, dtype, data, strides=(step,))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, delimited by `offsets`. Word i is `lengths[i]` bytes of `data` at `starts[i]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> "Words":
        data, byte_offsets = concat_text_bytes(texts, table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_integer_view(self.data, "<u8")
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, tail_counts)
        chunk_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tails = chunks[self.starts[word_idx] + chunk_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - chunk_offsets, 8)]
        tails = mix64(tails - chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(
            tails, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length].decode() for start, length in spans]
