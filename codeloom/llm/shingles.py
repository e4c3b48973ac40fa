"""Per-task kernels for the Jaccard similarity join: shingling, blocking keys and pair verification within tiles."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from codeloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
)
from codeloom.llm.words import encode_words

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MIXER = 0x9E3779B97F4A7C15
_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = encode_words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _MIXER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(rolling_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def max_symmetric_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest symmetric difference at which two sets of this total size meet the Jaccard threshold."""
    return (
        total_size
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )


class SetPartitions(NamedTuple):
    """Sets partitioned by hash range, with one blocking key for the contents of each partition.

    Size band `b` ends at 2 ** b. A set is partitioned once for each band that could contain a match of equal
    or greater size, and all sets in a band use the same ranges. Similar sets differ in fewer than `needed`
    partitions, so under any fixed key order their prefixes of length `needed` share a key. Unrelated sets
    almost never do, since each key covers several shingles.

    Partitioning `i` belongs to set `sets[i]` and spans `bounds[i]:bounds[i + 1]` in `keys` and `sizes`.
    """

    sets: np.ndarray
    needed: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray

    def first(self, levels: np.ndarray) -> np.ndarray:
        """Return each partitioning's prefix key indices: lowest level (must be below 64) first, then largest partition."""
        row_indices = offsets_to_row_indices(self.bounds)
        sort_keys = np.sort(
            row_indices << 42
            | levels << 36
            | (15 - np.minimum(self.sizes, 15)) << 32
            | np.arange(len(row_indices))
        )
        return sort_keys[concat_ranges(self.bounds[:-1], self.needed)] & 2**32 - 1


def partition_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> SetPartitions:
    sizes = np.array([len(values) for values in sets])
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    first_band, last_band = (2 ** np.arange(62)).searchsorted([sizes, max_match_sizes])
    band_counts = (last_band - first_band + 1) * (sizes > 0)
    set_indices = np.repeat(np.arange(len(sets)), band_counts)
    bands = concat_ranges(first_band, band_counts)
    prefix_lengths = (
        max_symmetric_difference(
            sizes[set_indices] + np.minimum(max_match_sizes[set_indices], 2**bands),
            threshold,
        )
        + 1
    )
    # Use 25% more partitions than any set in the band needs, so every set can skip its least selective keys.
    partition_counts = max_symmetric_difference(2 * 2**bands, threshold) * 5 // 4 + 1

    offsets = lengths_to_offsets(partition_counts)
    lengths = sizes[set_indices]
    values = np.concatenate(
        [np.empty(0, np.uint64), *(sets[index] for index in set_indices)]
    )
    key_indices = (
        (values >> 33).view(np.int64) * np.repeat(partition_counts, lengths) >> 31
    ) + np.repeat(offsets[:-1], lengths)
    keys = concat_ranges(bands << 32, partition_counts).view(np.uint64) * _MIXER
    np.add.at(keys, key_indices, values)
    return SetPartitions(
        set_indices,
        prefix_lengths,
        offsets,
        keys.view(np.int64),
        np.bincount(key_indices, minlength=len(keys)),
    )


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words. Each element toggles the bit it hashes to."""
    num_words = max(map(len, sets)) * _BITS_PER_SHINGLE // 64 + 1
    signatures = np.zeros((len(sets), num_words), np.uint64)
    for signature, values in zip(signatures, sets):
        np.bitwise_xor.at(
            signature, ((values >> 6) % num_words).view(np.int64), 1 << (values & 63)
        )
    return signatures


def overlap_upper_bounds(
    signature: np.ndarray, other_signatures: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on intersection size. Each differing bit implies an element in only one of the two sets."""
    return (
        total_sizes
        - np.bitwise_count(other_signatures ^ signature).sum(axis=1, dtype=np.int64)
    ) // 2


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def find_similar_in_tile(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    threshold: Fraction,
    every_pair: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield index pairs of similar sets from different groups, with their overlap. `sets` must be in ascending size order.

    Unless `every_pair` is set, each match merges its two groups, so n near-duplicates cost n intersections.
    """
    sizes = np.array([len(values) for values in sets])
    signatures = build_bitmaps(sets)
    groups = groups.copy()
    band_starts = (sizes * threshold.denominator).searchsorted(
        sizes * threshold.numerator
    )
    for right in range(1, len(sets)):
        left_indices = (
            band_starts[right]
            + (groups[band_starts[right] : right] != groups[right]).nonzero()[0]
        )
        total_sizes = sizes[left_indices] + sizes[right]
        min_overlaps = (
            total_sizes - max_symmetric_difference(total_sizes, threshold) + 1
        ) // 2
        slack = (
            overlap_upper_bounds(
                signatures[right], signatures[left_indices], total_sizes
            )
            - min_overlaps
        )
        candidates = (slack >= 0).nonzero()[0]
        candidates = candidates[np.argsort(-slack[candidates], kind="stable")]
        while len(candidates):
            best, candidates = candidates[0], candidates[1:]
            left = left_indices[best]
            if (overlap_size := overlap(sets[left], sets[right])) >= min_overlaps[best]:
                yield left, right, overlap_size
                if not every_pair:
                    groups[groups == groups[right]] = groups[left]
                    candidates = candidates[
                        groups[left_indices[candidates]] != groups[left]
                    ]
