"""Bit-sliced n-gram Bloom filters for all languages, where each slot holds a language bitmask."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.kernels.arrays import mix64
from salesmart.llm.kernels.words import (
    SPACE,
    ascii_except,
    build_translation_table,
    concat_text_bytes,
    sliding_integer_view,
)

# An n-gram of UTF-8 bytes is the low n bytes of the 32-bit integer that begins at its position.
ORDER_MASKS = (2**24 - 1, 2**32 - 1)
_NON_LETTER_TABLE = build_translation_table(ascii_except(string.ascii_letters))
_HASH_MULTIPLIERS = mix64(np.arange(1, 4, dtype=np.uint64)).astype(np.uint32) | 1


def extract_four_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams of all texts and the per-text offsets. Every text has at least one 4-gram.

    Texts are lowercased, and each run of non-letter ASCII is collapsed to a single space.
    """
    data, byte_offsets = concat_text_bytes(pc.utf8_lower(texts), _NON_LETTER_TABLE)
    text_bytes = np.frombuffer(data, np.uint8)
    keep_mask = np.ones(len(text_bytes), bool)
    keep_mask[1:] = (text_bytes[1:] != SPACE) | (text_bytes[:-1] != SPACE)
    keep_mask[byte_offsets], keep_mask[byte_offsets[-1] :] = True, True
    offsets = byte_offsets - np.searchsorted(np.flatnonzero(~keep_mask), byte_offsets)
    ngrams = sliding_integer_view(text_bytes[keep_mask], "<u4")[: offsets[-1]].copy()
    # Pad each text's trailing n-grams with spaces so they don't include bytes of the next text.
    for valid_bytes in (1, 2):
        tail_idx = offsets[1:][np.diff(offsets) >= valid_bytes] - valid_bytes
        padding = int.from_bytes(b" " * (4 - valid_bytes)) << (8 * valid_bytes)
        ngrams[tail_idx] = (ngrams[tail_idx] % 256**valid_bytes) | padding
    return ngrams, offsets


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    mixed = ngrams ^ ngrams >> 15
    return (mixed * multiplier >> 32 - slot_bits for multiplier in _HASH_MULTIPLIERS)


def build_bloom_filter(ngrams: np.ndarray, slot_bits: int) -> bytes:
    """Build the Bloom filter for one language, packed as one bit per slot."""
    bits = np.zeros(2**slot_bits, bool)
    for slots in _hash_to_slots(ngrams.astype(np.uint32), slot_bits):
        bits[slots] = True
    return np.packbits(bits).tobytes()


class LanguageFilter:
    """Bit-sliced Bloom filters for `languages`: each byte holds one slot for eight languages."""

    def __init__(
        self, languages: Sequence[str], filters: Sequence[bytes], slot_bits: int
    ):
        self.languages = list(languages)
        self._slot_bits = slot_bits
        self._masks = np.zeros((-(-len(filters) // 8), 2**slot_bits), np.uint8)
        self.false_positive_rates = np.zeros(len(filters))
        for lang_idx, packed in enumerate(filters):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            self._masks[lang_idx // 8] |= bits << lang_idx % 8
            self.false_positive_rates[lang_idx] = bits.mean() ** len(_HASH_MULTIPLIERS)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        With false positive rate f, a true fraction s is observed as s + f (1 - s). Correcting
        for this removes the bias toward languages with more saturated filters.
        """
        ngrams, offsets = extract_four_grams(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        for order_mask in ORDER_MASKS:
            masks = np.full((len(self._masks), len(ngrams)), 255, np.uint8)
            for slots in _hash_to_slots(
                ngrams & np.uint32(order_mask), self._slot_bits
            ):
                masks &= self._masks.take(slots, axis=1)
            for lang_idx in range(len(self.languages)):
                hits[:, lang_idx] += _popcounts(
                    masks[lang_idx // 8] & 1 << lang_idx % 8, offsets
                )
        hit_rates = hits / (len(ORDER_MASKS) * np.diff(offsets))[:, None]
        fp_rates = np.minimum(self.false_positive_rates, 1 - 1e-9)
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)


def _popcounts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags between consecutive offsets, one 64-bit word at a time."""
    packed = np.packbits(flags, bitorder="little")
    words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
    prefix_sums = np.cumulative_sum(
        np.bitwise_count(words), dtype=np.int64, include_initial=True
    )
    word_idx, bit_idx = np.divmod(offsets, 64)
    return np.diff(
        prefix_sums[word_idx]
        + np.bitwise_count(words[word_idx] & (1 << bit_idx.view(np.uint64)) - 1)
    )
