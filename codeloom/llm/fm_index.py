"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard. All query operations are vectorised."""

import numpy as np

from codeloom.llm.arrays import lengths_to_offsets, is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = (~(is_group_start & np.append(is_group_start[1:], True))).nonzero()[0]
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RankedBits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view(np.uint64)
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """A wavelet tree with the nodes of each level concatenated into one bit vector (Claude and Navarro, 2012).

    It branches on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore
    ends at a symbol's rank plus the number of smaller symbols, the LF mapping that backward search needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            go_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An index of positive symbols that stores their Burrows-Wheeler transform in a wavelet tree.

    Every `sample_rate`-th text position is sampled; neither the text nor its full suffix array is stored.
    A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase `symbols[end - length:end]`.

        A negative symbol is out of vocabulary and never matches.
        """
        ranges = np.stack(
            (np.zeros(len(ends), np.int64), np.full(len(ends), self._rows))
        )
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active] - step]
            start, end = ranges[:, active] = self._preceding.sorted_rank(
                ranges[:, active], symbol
            ) * (symbol >= 0)
            active = active[(start < end) & (lengths[active] > step)]
            if not len(active):
                break
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
