"""Similarity join of probe sets against one tile's indexed sets, using set relations to skip work.

Index-level and answer-level skipping follow Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Sets list their shingles in one global order. A set's `size` also counts
shingles unique to that set; those sort first and are omitted from its list.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from salesmart.llm.kernels.arrays import from_list_array, lengths_to_offsets, ranges

_FIELDS = ("id", "size", "copies", "place")


def min_overlap(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets of this combined size to meet the Jaccard threshold."""
    return -(
        -size_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )


class IndexedSets:
    """The sets of a tile, with shingles dictionary-encoded as zero-based term IDs."""

    def __init__(self, rows: pa.Table):
        self.ids, self.sizes, self.copies, self.places = (
            rows[name].to_numpy() for name in _FIELDS
        )
        shingles, self.offsets = from_list_array(rows["shingles"])
        self.vocabulary, self.terms = np.unique(shingles, return_inverse=True)
        self.lengths = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(self.ids)), self.lengths)

    def terms_of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the term IDs of in-vocabulary shingles and the length of the suffix starting at each."""
        terms = np.searchsorted(self.vocabulary, shingles)
        positions = np.flatnonzero(self.vocabulary.take(terms, mode="clip") == shingles)
        return terms[positions], len(shingles) - positions


class BlockIndex:
    """Inverted index of set prefixes, with posting lists blocked by set size and sorted by position.

    All entries in a block require the same overlap with a probe set. Once one entry's suffix is
    too short to reach it, so are all later ones, and the rest of the block is skipped.
    """

    def __init__(self, sets: IndexedSets, threshold: Fraction):
        self._threshold = threshold
        self._span = int(sets.sizes.max()) + 1
        suffix_lengths = sets.offsets[sets.owners + 1] - np.arange(len(sets.terms))
        # Probe sets are at least as large as the sets they match, so a shorter prefix can be indexed.
        in_prefix = (
            suffix_lengths >= min_overlap(2 * sets.sizes, threshold)[sets.owners]
        )
        set_idx = sets.owners[in_prefix]
        sizes = sets.sizes[set_idx]
        block_keys = sets.terms[in_prefix] * self._span + sizes
        self._blocks, block_idx = np.unique(block_keys, return_inverse=True)
        entries = block_idx * self._span + sizes - suffix_lengths[in_prefix]
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = set_idx[order]
        self._block_starts = lengths_to_offsets(np.bincount(block_idx))

    def probe(
        self, terms: np.ndarray, suffix_lengths: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the indexed sets no larger than `size` that pass the position filter, with duplicates."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_size = -(-size * numerator // denominator)
        max_sizes = np.minimum(
            suffix_lengths * (numerator + denominator) // numerator - size,
            min(size, self._span - 1),
        )
        is_feasible = max_sizes >= min_size
        base_keys = terms[is_feasible] * self._span
        first_block = np.searchsorted(self._blocks, base_keys + min_size)
        end_block = np.searchsorted(
            self._blocks, base_keys + max_sizes[is_feasible], "right"
        )
        blocks = ranges(first_block, end_block - first_block)
        sizes = self._blocks[blocks] % self._span
        max_positions = sizes - min_overlap(size + sizes, self._threshold)
        starts = self._block_starts[blocks]
        stops = np.searchsorted(
            self._entries, blocks * self._span + max_positions, "right"
        )
        return self._owners[ranges(starts, stops - starts)]


class OverlapCounter:
    """Exact intersection sizes for successive probe sets, updated incrementally between similar sets.

    Only shingles in the symmetric difference of two probe sets can change an overlap, so a
    near-duplicate costs a few posting list scans instead of a comparison with every candidate.
    A shingle found in most indexed sets stores the complement of its posting list, which keeps
    every list short in a tile of near-duplicates.
    """

    def __init__(self, sets: IndexedSets):
        self._sets = sets
        self._is_common = 2 * np.bincount(sets.terms) > len(sets.ids)
        common_terms = np.flatnonzero(self._is_common)
        is_common = self._is_common[sets.terms]
        is_missing = np.ones((len(common_terms), len(sets.ids)), bool)
        is_missing[
            np.searchsorted(common_terms, sets.terms[is_common]), sets.owners[is_common]
        ] = False
        missing_term_idx, complement_set_idx = np.nonzero(is_missing)
        terms = np.concatenate([sets.terms[~is_common], common_terms[missing_term_idx]])
        self._listed = np.concatenate([sets.owners[~is_common], complement_set_idx])[
            np.argsort(terms)
        ]
        self._list_lengths = np.bincount(terms, minlength=len(sets.vocabulary))
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._terms = np.empty(0, np.int64)
        self._is_member = np.zeros(len(sets.vocabulary), bool)
        self._overlap = np.zeros(len(sets.ids), np.int64)
        self.is_known = np.zeros(len(sets.ids), bool)

    def move_to(self, terms: np.ndarray) -> None:
        """Make `terms` the probe set. Update cached overlaps if the change is small, else invalidate them."""
        added = terms[~self._is_member[terms]]
        self._is_member[self._terms] = False
        self._is_member[terms] = True
        removed = self._terms[~self._is_member[self._terms]]
        self._terms = terms
        if len(added) + len(removed) < len(terms):
            self._overlap += self._count_held(added) - self._count_held(removed)
        else:
            self.is_known[:] = False

    def of(self, candidates: np.ndarray) -> np.ndarray:
        """Return the current probe set's overlap with each indexed set in `candidates`."""
        if len(uncached := candidates[~self.is_known[candidates]]):
            self._compare(uncached)
        return self._overlap[candidates]

    def _count_held(self, terms: np.ndarray) -> np.ndarray:
        """Count how many of `terms` each indexed set contains."""
        lengths = self._list_lengths[terms]
        is_common = self._is_common[terms]
        postings = self._listed[ranges(self._list_starts[terms], lengths)]
        signed_counts = np.bincount(
            postings, np.repeat(1.0 - 2 * is_common, lengths), len(self._overlap)
        )
        return signed_counts.astype(np.int64) + np.count_nonzero(is_common)

    def _compare(self, set_idx: np.ndarray) -> None:
        lengths = self._sets.lengths[set_idx]
        is_shared = self._is_member[
            self._sets.terms[ranges(self._sets.offsets[set_idx], lengths)]
        ]
        self._overlap[set_idx] = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        self.is_known[set_idx] = True


def join_tile(
    index_rows: pa.Table, probe_rows: pa.Table, threshold: Fraction
) -> pa.Table:
    """Join each probe set to the similar indexed sets that precede it by `size` and `place`.

    The result (node, peer, links) has one row per matched set instead of one per pair: `links`
    counts its matches, including their exact duplicates, and the edges to `peer` preserve the
    connected components.
    """
    sets = IndexedSets(index_rows.sort_by("id"))
    index = BlockIndex(sets, threshold)
    overlaps = OverlapCounter(sets)
    roots = np.arange(len(sets.ids))
    match_counts = np.zeros(len(sets.ids), np.int64)
    id_to_idx = {set_id: idx for idx, set_id in enumerate(sets.ids.tolist())}
    shingles, offsets = from_list_array(probe_rows["shingles"])
    external_edges = []
    columns = [probe_rows[name].to_pylist() for name in _FIELDS]
    for start, stop, set_id, size, copies, tiebreaker in zip(
        offsets, offsets[1:], *columns
    ):
        terms, suffix_lengths = sets.terms_of(shingles[start:stop])
        overlaps.move_to(terms)
        is_candidate = (sets.sizes < size) | (sets.sizes == size) & (
            sets.places < tiebreaker
        )
        # Skip the index lookup if every candidate's overlap is already cached.
        if not overlaps.is_known[is_candidate].all():
            is_candidate &= (
                np.bincount(
                    index.probe(terms, suffix_lengths, size),
                    minlength=len(is_candidate),
                )
                > 0
            )
            if 2 * np.count_nonzero(is_candidate) > len(is_candidate):
                # Cache the few remaining overlaps too, so the next near-duplicate is fully incremental.
                overlaps.of(np.arange(len(is_candidate)))
        candidates = np.flatnonzero(is_candidate)
        required_overlap = min_overlap(size + sets.sizes[candidates], threshold)
        matches = candidates[overlaps.of(candidates) >= required_overlap]
        if not len(matches):
            continue
        match_counts[matches] += copies
        if set_id in id_to_idx:
            match_counts[id_to_idx[set_id]] += sets.copies[matches].sum()
            matches = np.append(matches, id_to_idx[set_id])
        else:
            external_edges.append((set_id, matches[0], sets.copies[matches].sum()))
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    matched_idx = np.flatnonzero(match_counts)
    local_edges = np.column_stack(
        [sets.ids[matched_idx], matched_idx, match_counts[matched_idx]]
    )
    nodes, peer_idx, counts = np.vstack(
        [local_edges, np.array(external_edges, np.int64).reshape(-1, 3)]
    ).T
    return pa.table({"node": nodes, "peer": sets.ids[roots[peer_idx]], "links": counts})
