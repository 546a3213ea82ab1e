"""Re-Pair compression of token ids (Larsson and Moffat, 1999), with random-access decoding.

Frequent symbol pairs are repeatedly replaced with new symbols. To allow vectorization, each pass
replaces all pairs whose frequency is close to that of the most frequent pair.
"""

from dataclasses import dataclass

import numpy as np

from salesmart.llm.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from salesmart.llm.kernels.words import sliding_integer_view

# Storing a rule and its length costs four symbols, so less frequent pairs save no space.
_MIN_PAIR_COUNT = 5
# Each pass selects the pairs whose count is at least this fraction of the highest count.
_PASS_SHARE = 1 / 24
# Stop when a pass could save no more than this fraction of the symbols.
_MIN_SAVING = 0.01
_SLOT_BITS = 18


def _symbol_dtype(alphabet_size: int) -> np.dtype:
    return np.dtype("<u2" if alphabet_size <= 2**15 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """Re-Pair grammar. Terminal i is token id `alphabet[i]`; later symbols are rows of `rules`.

    Each rule is a pair of earlier symbols, and `expansions` holds its expanded length in tokens.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used).astype("<u4")
        dtype = _symbol_dtype(len(alphabet))
        symbols = (np.cumsum(is_used) - 1).astype(dtype).take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(alphabet), "<u4")
        while len(symbols) > _MIN_PAIR_COUNT and len(lengths) < np.iinfo(dtype).max:
            symbols, new_rules = _replace_pairs(symbols, len(lengths))
            if not len(new_rules):
                break
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype="<u4"))
        return cls(alphabet, rules, lengths[len(alphabet) :], symbols)

    def to_bytes(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in vars(self).items()}

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, expansions: bytes, symbols: bytes
    ) -> "Grammar":
        dtype = _symbol_dtype(len(alphabet) // 4)
        return cls(
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(rules, dtype).reshape(-1, 2),
            np.frombuffer(expansions, "<u4"),
            np.frombuffer(symbols, dtype),
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in [start, stop), expanding only symbols that overlap the range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.expansions])
        offsets = lengths_to_offsets(lengths.take(self.symbols))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return self.alphabet[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        left, right = np.ascontiguousarray(self.rules.T)
        decoded = np.empty(offsets[end] - offsets[first], self.symbols.dtype)
        symbols = self.symbols[first:end]
        positions = offsets[first:end] - offsets[first]
        while len(symbols):
            decoded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols.take(nonterminals) - num_terminals
            positions = positions.take(nonterminals)
            left_symbols = left.take(rule_ids)
            symbols = np.concatenate([left_symbols, right.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + lengths.take(left_symbols)]
            )
        return self.alphabet.take(
            decoded[start - offsets[first] : stop - offsets[first]]
        )


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass, returning the compressed symbols and new rules numbered from `next_symbol`."""
    pairs = sliding_integer_view(
        symbols, f"<u{2 * symbols.itemsize}", symbols.itemsize
    ).copy()
    frequent_pairs = _find_frequent_pairs(
        pairs, np.iinfo(symbols.dtype).max - next_symbol
    )
    if not len(frequent_pairs):
        return symbols, np.empty((0, 2), symbols.dtype)
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)
    # Resolve overlaps by selecting the more frequent pair, or every other one in a run of equals.
    is_selected = ranks > 0
    is_selected[1:] &= ranks[1:] >= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlaps, prepend=-1) > 1, overlaps, 0)
    )
    is_selected[overlaps[(overlaps - run_starts) % 2 == 0]] = False
    positions = np.flatnonzero(is_selected)
    pair_ids = ranks.take(positions) - 1
    meets_min_count = (
        np.bincount(pair_ids, minlength=len(frequent_pairs)) >= _MIN_PAIR_COUNT
    )
    eligible = np.flatnonzero(meets_min_count.take(pair_ids))
    positions = positions.take(eligible)
    pair_ids = pair_ids.take(eligible)
    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (
        (next_symbol - 1 + np.cumsum(meets_min_count))
        .astype(symbols.dtype)
        .take(pair_ids)
    )
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), frequent_pairs[meets_min_count].view(
        symbols.dtype
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` top pairs by ascending frequency, or none if the saving is too small."""
    sorted_pairs = np.sort(pairs)
    # Only occurrences beyond a pair's first `_MIN_PAIR_COUNT - 1` need to be counted.
    shifted = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    repeats = shifted.compress(shifted == sorted_pairs[: len(shifted)])
    unique_pairs, excess_counts = np.unique(repeats, return_counts=True)
    if excess_counts.sum() <= _MIN_SAVING * len(pairs):
        return pairs[:0]
    counts = excess_counts + _MIN_PAIR_COUNT - 1
    candidates = np.flatnonzero(counts >= _PASS_SHARE * counts.max())
    return unique_pairs[
        candidates[np.argsort(counts[candidates], kind="stable")][-limit:]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in `frequent_pairs`, or 0 if absent.

    On a hash collision between two frequent pairs, one is deferred to a later pass.
    """
    bit_width = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> 64 - bit_width | 1)
    shift = bit_width - _SLOT_BITS
    table = np.zeros(2**_SLOT_BITS, np.min_scalar_type(len(frequent_pairs)))
    table[frequent_pairs * multiplier >> shift] = np.arange(1, len(frequent_pairs) + 1)
    ranks = table.take(pairs * multiplier >> shift)
    return ranks * (np.insert(frequent_pairs, 0, 0).take(ranks) == pairs)
