"""Find approximate matches of benchmark items in sequences of hashed words.

The random walk of Chakraborty, Goldenberg and Koucký (CGK, 2016) emits the word at a pointer,
then advances the pointer by a random bit that depends on the step and that word. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming
distance. A few sampled steps of one walk then form a locality-sensitive hash (LSH) signature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from salesmart.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
)

# Items of similar length share a window size. Walks rarely stay synchronized beyond the largest
# size, so longer items are covered by multiple windows.
_WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48])
_MAX_SINGLE_WINDOW_SIZE = 60
_SAMPLED_STEPS = 3
_CALIBRATION_TRIALS = 400
_MAX_WALKS = 4_096
_POINTER_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Walks:
    """Independent CGK walks over windows of `size` words. Both arrays have one row per step.

    `coins` seeds each step's random bit. `weights` is zero except at the steps a walk samples.
    """

    size: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, size: int, count: int, rng: np.random.Generator) -> "Walks":
        steps = 2 * size
        coins, weights = rng.integers(0, 2**64, (2, steps, count), np.uint64) | 1
        # Sample one step from each third of the walk, so that the samples cover different words.
        fractions = np.arange(_SAMPLED_STEPS)[:, None] + rng.random(
            (_SAMPLED_STEPS, count)
        )
        is_sampled = np.zeros((steps, count), bool)
        is_sampled[
            (fractions * steps / _SAMPLED_STEPS).astype(int), np.arange(count)
        ] = True
        return cls(size, coins, weights * is_sampled)

    @property
    def count(self) -> int:
        return self.coins.shape[1]

    def first(self, count: int) -> "Walks":
        return Walks(
            self.size, self.coins[:, :count].copy(), self.weights[:, :count].copy()
        )

    def chunks(self, num_windows: int) -> Iterator[slice]:
        """Split the windows into chunks whose pointers fit in the CPU cache."""
        chunk_size = max(_POINTER_BATCH_SIZE // self.count, 1)
        return (
            slice(start, start + chunk_size)
            for start in range(0, num_windows, chunk_size)
        )

    def signatures(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return signatures of shape (walks, windows), padding windows past their text's end."""
        parts = [
            self._walk(words, starts[chunk], ends[chunk])
            for chunk in self.chunks(len(starts))
        ]
        return np.hstack(parts)

    def _walk(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        positions = starts[:, None] + np.arange(self.size + 1)
        in_bounds = positions < np.minimum(starts + self.size, ends)[:, None]
        # Padding is 0, which never advances a pointer, so pointers cannot leave their window.
        windows = (words.take(positions, mode="clip") * in_bounds).ravel()
        pointers = np.tile(np.arange(len(starts)) * (self.size + 1), (self.count, 1))
        signatures = np.zeros(pointers.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            emitted = windows.take(pointers)
            sampled_walks = np.flatnonzero(weights)
            signatures[sampled_walks] += (
                emitted[sampled_walks] * weights[sampled_walks, None]
            )
            emitted *= coins[:, None]
            emitted >>= 63
            pointers += emitted.view(np.int64)
        return signatures


class WindowSignatureTable:
    """Signature lookup table for the windows covering all items of one window size."""

    def __init__(self, walks: Walks, items: Sequence[np.ndarray]):
        self.walks = walks
        words = np.concatenate(items)
        offsets = lengths_to_offsets([len(item) for item in items])
        lengths = np.diff(offsets)
        window_counts = -(-lengths // walks.size)
        self.item = np.repeat(np.arange(len(items)), window_counts)
        window_starts = ranges(np.zeros_like(window_counts), window_counts) * walks.size
        self.offset = np.minimum(window_starts, lengths[self.item] - walks.size)
        signatures = walks.signatures(
            words, offsets[self.item] + self.offset, offsets[self.item + 1]
        )
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures.ravel()[order]
        self._windows = (order % len(self.item)).astype(np.int32)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (walk, probe window, indexed window) arrays for matching signatures."""
        for chunk in self.walks.chunks(len(starts)):
            signatures = self.walks.signatures(words, starts[chunk], ends[chunk])
            lower_bounds = np.searchsorted(self._signatures, signatures)
            walk, probe = np.nonzero(
                self._signatures.take(lower_bounds, mode="clip") == signatures
            )
            lower_bounds = lower_bounds[walk, probe]
            counts = (
                np.searchsorted(self._signatures, signatures[walk, probe], "right")
                - lower_bounds
            )
            indexed = self._windows[ranges(lower_bounds, counts)]
            yield np.repeat(walk, counts), np.repeat(
                probe, counts
            ) + chunk.start, indexed


def apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `item` with `num_edits` word substitutions, insertions and deletions."""
    words = item.tolist()
    for num_removed, num_added in rng.choice(
        [(1, 1), (0, 1), (1, 0)], num_edits
    ).tolist():
        pos = rng.integers(len(words))
        words[pos : pos + num_removed] = rng.integers(
            1, 2**64, num_added, np.uint64
        ).tolist()
    return np.array(words, np.uint64)


def _calibrate_walks(
    size: int,
    items: list[np.ndarray],
    max_edits: np.ndarray,
    recall: float,
    rng: np.random.Generator,
) -> Walks:
    """Return the fewest walks that reach `recall` on trial copies with the maximum allowed edits.

    Trials probe only at the item's own window offsets, so a scan of all windows has higher recall.
    """
    sampled_ids = rng.integers(len(items), size=_CALIBRATION_TRIALS)
    originals = [items[item_id] for item_id in sampled_ids]
    copies = [
        apply_random_edits(items[item_id], max_edits[item_id], rng)
        for item_id in sampled_ids
    ]
    words = np.concatenate(copies)
    offsets = lengths_to_offsets([len(copy) for copy in copies])
    num_walks = 64
    while num_walks <= _MAX_WALKS:
        table = WindowSignatureTable(Walks.draw(size, num_walks, rng), originals)
        starts = offsets[table.item] + table.offset
        ends = offsets[table.item + 1]
        first_hit = np.full(_CALIBRATION_TRIALS, num_walks)
        for walk, probe, indexed in table.collisions(words, starts, ends):
            is_same_item = table.item[probe] == table.item[indexed]
            np.minimum.at(
                first_hit, table.item[probe[is_same_item]], walk[is_same_item]
            )
        required_walks = int(np.quantile(first_hit, recall, method="higher")) + 1
        if required_walks <= num_walks:
            return table.walks.first(required_walks)
        num_walks *= 2
    raise ValueError(f"a recall of {recall} is out of reach with so many edits")


def find_best_alignment(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `item` to a span of `text`, and its earliest end.

    Uses the bit-parallel algorithm of Myers (1999), storing a column of deltas in two integers.
    """
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class ItemIndex:
    """Index for matching non-empty `items` with up to `edit_share` of their words edited."""

    def __init__(
        self, items: list[np.ndarray], edit_share: float, recall: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        lengths = np.array([len(item) for item in items], np.int64)
        self._items = items
        self._edits = np.floor(lengths * edit_share + 1e-9).astype(np.int64)
        self._bigrams = np.zeros(1 << int(16 * lengths.sum()).bit_length(), bool)
        for item in items:
            self._bigrams[self._bigram_slots(item)] = True
        segment_lengths = lengths // -(-lengths // _MAX_SINGLE_WINDOW_SIZE)
        window_sizes = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES, segment_lengths, "right") - 1
        ]
        self._classes = []
        for size in np.unique(window_sizes).tolist():
            item_ids = np.flatnonzero(window_sizes == size)
            bucket_items = [items[item_id] for item_id in item_ids]
            max_edits = self._edits[item_ids]
            table = WindowSignatureTable(
                _calibrate_walks(size, bucket_items, max_edits, recall, rng),
                bucket_items,
            )
            # Some window has at most the average number of edits; each edit breaks two bigrams.
            min_bigrams = (
                size - 1 - 2 * int((max_edits // (lengths[item_ids] // size)).max())
            )
            self._classes.append((table, item_ids, min_bigrams))

    def _bigram_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            mix64(words[:-1] * GOLDEN_RATIO_64 + words[1:]) & len(self._bigrams) - 1
        ).view(np.int64)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return (text, item, edit distance, end) for the best match found per text and item."""
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for text_id, item_id, first, last in self._candidate_spans(words, offsets):
            item = self._items[item_id]
            max_edits = int(self._edits[item_id])
            current_best = best_matches.get((text_id, item_id), (max_edits + 1, 0))
            if current_best[0] == 0:
                continue
            margin = max_edits + min(len(item), _MAX_SINGLE_WINDOW_SIZE)
            start = max(first - margin, 0)
            stop = last + len(item) + margin
            span = words[offsets[text_id] : offsets[text_id + 1]][start:stop]
            distance, end = find_best_alignment(item.tolist(), span.tolist())
            if distance < current_best[0]:
                best_matches[text_id, item_id] = distance, start + end
        return [(*pair, *match) for pair, match in best_matches.items()]

    def _candidate_spans(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Merge nearby candidate start positions into (text, item, first, last) spans."""
        candidates = np.vstack(
            [np.empty((0, 3), int), *self._candidates(words, offsets)]
        )
        candidates = np.unique(candidates, axis=0)
        deltas = np.diff(candidates, axis=0, prepend=-1)
        is_span_start = deltas[:, :2].any(axis=1) | (
            deltas[:, 2] > _MAX_SINGLE_WINDOW_SIZE
        )
        for start, stop in pairwise([*np.flatnonzero(is_span_start), len(candidates)]):
            yield [*candidates[start].tolist(), int(candidates[stop - 1, 2])]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        cumulative_hits = lengths_to_offsets(self._bigrams[self._bigram_slots(words)])
        cumulative_hits = np.pad(cumulative_hits, (0, _MAX_SINGLE_WINDOW_SIZE), "edge")
        for table, item_ids, min_bigrams in self._classes:
            # Windows with too few benchmark bigrams cannot match, so skip their walks.
            window_hits = (
                cumulative_hits[table.walks.size - 1 :][: len(words)]
                - cumulative_hits[: len(words)]
            )
            starts = np.flatnonzero(window_hits >= min_bigrams)
            text_ids = np.searchsorted(offsets, starts, "right") - 1
            for _, probe, indexed in table.collisions(
                words, starts, offsets[text_ids + 1]
            ):
                pairs = np.unique(probe * len(table.item) + indexed)
                probe, indexed = np.divmod(pairs, len(table.item))
                item_starts = (
                    starts[probe] - offsets[text_ids[probe]] - table.offset[indexed]
                )
                yield np.column_stack(
                    [text_ids[probe], item_ids[table.item[indexed]], item_starts]
                )
