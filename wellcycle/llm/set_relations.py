"""Set similarity join within one bounded tile, using index-level and answer-level skipping (Wang et al., VLDB 2017)."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wellcycle.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


class Tile:
    """A partition of potentially similar sets, indexed in ascending order of size.

    ``sets`` has one row per set: its ``size``; its ``shingles`` in global order, excluding those unique to the set,
    which sort first; ``charge``, the indices of the shingles this tile owns; and its join ``side``. A pair is emitted
    only if the tile owns its first common shingle and, in a ``two_sided`` tile, the sides differ. This ensures that
    each pair is emitted by exactly one tile.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction, two_sided: bool):
        self.sets = sets.sort_by([("size", "ascending"), ("set_id", "ascending")])
        self.part = threshold.numerator
        self.whole = threshold.denominator
        self.two_sided = two_sided
        self.sizes, self.sides = (
            self.sets["size"].to_numpy(),
            self.sets["side"].to_numpy(),
        )
        shingles, self.bounds = _flatten_lists(self.sets["shingles"])
        unique_shingles, self.tokens, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        set_indices = offsets_to_segment_ids(self.bounds)
        self.positions = (
            np.arange(len(shingles)) + (self.sizes - self.bounds[1:])[set_indices]
        )
        self.marks = np.zeros(len(unique_shingles), bool)
        self.holders = set_indices[np.argsort(self.tokens)]
        self.holder_bounds = lengths_to_offsets(counts)

        owned_indices, owned_offsets = _flatten_lists(self.sets["charge"])
        self.in_charge = np.zeros(len(shingles), bool)
        self.in_charge[
            owned_indices + self.bounds[offsets_to_segment_ids(owned_offsets)]
        ] = True
        self.probe_ends = (
            self.bounds[:-1]
            + np.maximum.reduceat(owned_indices, owned_offsets[:-1])
            + 1
        )
        self._index_prefixes(set_indices)

    def _index_prefixes(self, set_indices: np.ndarray) -> None:
        """Build an inverted index of prefix tokens, with postings blocked by set size and sorted by token position."""
        sizes, self.stride = self.sizes[set_indices], int(self.sizes[-1]) + 1
        indexed = np.flatnonzero(self.positions <= sizes - self._needed(sizes, sizes))
        keys = self.tokens[indexed] * self.stride + sizes[indexed]
        self.block_keys, blocks, lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        entry_keys = blocks * self.stride + self.positions[indexed]
        order = np.argsort(entry_keys)
        self.block_starts, self.entry_keys, self.entries = (
            lengths_to_offsets(lengths),
            entry_keys[order],
            set_indices[indexed[order]],
        )

    def _needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
        return -(-self.part * (size + other_size) // (self.part + self.whole))

    def _tokens_of(self, set_idx: int) -> np.ndarray:
        return self.tokens[self.bounds[set_idx] : self.bounds[set_idx + 1]]

    def candidates(self, set_idx: int) -> np.ndarray:
        """Return the lower-indexed sets that may be similar to ``set_idx``, limited to pairs this tile owns.

        Index-level skipping: blocks that fail the length filter are skipped, and the scan of each remaining block stops
        at the first entry whose position is too late to reach the required overlap.
        """
        prefix = slice(self.bounds[set_idx], self.probe_ends[set_idx])
        size = self.sizes[set_idx]
        base_keys = self.tokens[prefix] * self.stride
        min_size = -(-self.part * size // self.whole)
        max_sizes = np.minimum(
            size,
            (size - self.positions[prefix]) * (self.part + self.whole) // self.part
            - size,
        )
        first_blocks = self.block_keys.searchsorted(base_keys + min_size)
        n_blocks = np.maximum(
            self.block_keys.searchsorted(base_keys + max_sizes, "right") - first_blocks,
            0,
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        block_sizes = self.block_keys[blocks] % self.stride
        starts = self.block_starts[blocks]
        max_positions = block_sizes - self._needed(size, block_sizes)
        n_entries = (
            self.entry_keys.searchsorted(blocks * self.stride + max_positions, "right")
            - starts
        )
        hits, first_hit_indices = np.unique(
            self.entries[concat_ranges(starts, n_entries)], return_index=True
        )
        is_owned = self.in_charge[prefix].repeat(n_blocks).repeat(n_entries)[
            first_hit_indices
        ] & (hits < set_idx)
        return hits[
            (
                is_owned & (self.sides[hits] != self.sides[set_idx])
                if self.two_sided
                else is_owned
            )
        ]

    def count_overlaps(self, set_idx: int, others: np.ndarray) -> np.ndarray:
        """Count the tokens that ``set_idx`` shares with each set in ``others``."""
        starts = self.bounds[others]
        lengths = self.bounds[others + 1] - self.bounds[others]
        is_shared = self._held_by(set_idx, self.tokens[concat_ranges(starts, lengths)])
        return np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])

    def _held_by(self, set_idx: int, tokens: np.ndarray) -> np.ndarray:
        self.marks[self._tokens_of(set_idx)] = True
        in_set = self.marks[tokens]
        self.marks[self._tokens_of(set_idx)] = False
        return in_set

    def _surplus_overlaps(self, set_idx: int, other_idx: int) -> np.ndarray:
        """Return every set's overlap with the tokens that are in ``set_idx`` but not in ``other_idx``."""
        difference = self._tokens_of(set_idx)[
            ~self._held_by(other_idx, self._tokens_of(set_idx))
        ]
        starts = self.holder_bounds[difference]
        postings = self.holders[
            concat_ranges(starts, self.holder_bounds[difference + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self.sizes))

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield tuples of a set's index, the lower-indexed sets similar to it, and its overlaps with them.

        Answer-level skipping: once a set's matches are known, it serves as a pivot for those matches. Their overlaps
        are derived from the pivot's by adjusting for the few tokens that differ, instead of being recomputed.
        """
        pending = np.ones(len(self.sizes), bool)
        pending[0] = False
        for pivot in reversed(range(len(self.sizes))):
            if not pending[pivot] or not len(candidates := self.candidates(pivot)):
                continue
            overlaps = np.full(len(self.sizes), -1)
            overlaps[candidates] = self.count_overlaps(pivot, candidates)
            neighbors = self._similar(pivot, candidates, overlaps)
            yield pivot, neighbors, overlaps[neighbors]
            for neighbor in neighbors[pending[neighbors]]:
                pending[neighbor] = False
                if len(candidates := self.candidates(neighbor)):
                    uncached = candidates[overlaps[candidates] < 0]
                    overlaps[uncached] = self.count_overlaps(pivot, uncached)
                    derived = (
                        overlaps
                        + self._surplus_overlaps(neighbor, pivot)
                        - self._surplus_overlaps(pivot, neighbor)
                    )
                    matches = self._similar(neighbor, candidates, derived)
                    yield neighbor, matches, derived[matches]

    def _similar(
        self, set_idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps[candidates]
            >= self._needed(self.sizes[set_idx], self.sizes[candidates])
        ]
