"""Encode text as token ids using the `tokenizers` library and a bounded per-word cache."""

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.kernels.arrays import lengths_to_offsets, ranges
from salesmart.llm.kernels.words import WHITE_SPACE, Words, build_translation_table

_SEPARATOR_TABLE = build_translation_table(WHITE_SPACE)
_ENTRY_DTYPE = np.dtype(
    [("word", np.uint64), ("start", np.int32), ("length", np.int32)]
)
_ENCODE_BATCH_SIZE = 1_024


class Encoder:
    """Tokenizer wrapper that encodes without special tokens, truncation or padding.

    If the tokenizer discards whitespace, words can be encoded independently and concatenated.
    They are then looked up in a direct-mapped cache, and only misses go to the library, which is
    several times slower than a lookup.
    """

    def __init__(self, path: str, cache_slots: int = 2**22, cached_ids: int = 2**24):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._drops_white_space()
        self._entries = np.zeros(cache_slots, _ENTRY_DTYPE)
        self._ids = np.empty(cached_ids, np.uint32)
        self._cached_ids = cached_ids
        self._used = 0

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `eos_id` to each text if given."""
        if self._by_word:
            words = Words.split(texts, _SEPARATOR_TABLE)
            entries = self._look_up(words)
            ids = self._ids[ranges(entries["start"], entries["length"])]
            offsets = lengths_to_offsets(entries["length"])[words.offsets]
        else:
            ids, offsets = self._encode_each(pc.fill_null(texts, "").to_pylist())
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(lengths)

    def _drops_white_space(self) -> bool:
        words = [
            "Sales",
            "rose",
            "12.5%",
            "in",
            "the",
            "première",
            "quarter,",
            "it's",
            "said.",
        ]
        per_word_ids, _ = self._encode_each(words)
        separators = [*WHITE_SPACE, WHITE_SPACE]
        joined_ids = [
            self._encode_each([sep.join(["", *words, ""])])[0] for sep in separators
        ]
        return all(np.array_equal(ids, per_word_ids) for ids in joined_ids)

    def _look_up(self, words: Words) -> np.ndarray:
        """Return the cache entry locating each word's ids, encoding and caching any misses."""
        if self._used >= self._cached_ids:
            self._entries[:], self._used = 0, 0
        hashes = words.hashes()
        slots = (hashes % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["word"] != hashes)
        unique_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, offsets = self._encode_each(words.strings(misses[first_indices]))
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end - len(self._ids)))
        self._ids[self._used : end] = ids
        new_entries = np.rec.fromarrays(
            [unique_hashes, self._used + offsets[:-1], np.diff(offsets)], _ENTRY_DTYPE
        )
        self._entries[slots[misses[first_indices]]], self._used = new_entries, end
        entries[misses] = new_entries[inverse]
        return entries


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a Python worker."""
    return Encoder(path)
