"""BagMinHash signatures and exact overlaps for texts represented as bags of word shingles.

The similarity of two bags is their weighted Jaccard index: the sum over all shingles of the
smaller count, divided by the sum of the larger. BagMinHash is from Ertl, KDD 2018.
"""

import numpy as np
import pyarrow as pa

from candlehouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    factorize,
    sizes_to_offsets,
    segment_positions,
)
from candlehouse.llm.words import Words

# A point packs a float32 arrival time (high bits) and a 32-bit hash, so points sort by time.
_EMPTY_SLOT = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
_MAX_POINTS_PER_STEP = 64
_MATRIX_COLUMNS = 2048


class ShingleBags:
    """The distinct shingles of each text, weighted by count.

    A text shorter than ``shingle_size`` words, even an empty one, becomes a single shingle.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> None:
        words = Words(texts)
        self.sizes = np.maximum(words.counts - shingle_size + 1, 1)
        bag_ids = np.repeat(np.arange(len(texts)), self.sizes)
        starts = words.bounds[bag_ids] + segment_positions(self.sizes)
        lengths = np.minimum(words.counts, shingle_size)[bag_ids]
        shingles = np.zeros(len(starts), np.uint64)
        shingles[lengths > 0] = words.window_hashes(
            starts[lengths > 0], lengths[lengths > 0]
        )
        codes, is_first = factorize(shingles + mix64(bag_ids))
        self.owners = bag_ids[is_first]
        self.shingles = shingles[is_first]
        self.weights = np.bincount(codes)

    def signatures(self, size: int) -> np.ndarray:
        """Compute a BagMinHash signature of ``size`` components for each bag.

        Two signatures match in each component with probability equal to the bags' similarity.

        Each unit of a shingle's weight has a Poisson process whose points are assigned to random
        components, and each component keeps its earliest point. The units form a hierarchy: those
        from 2**(n-1) up to 2**n share a parent process with their combined rate. Random bits map
        each of its points to one unit, and the point is accepted if that unit is within the weight.
        A weight w therefore needs O(log w) processes. A process stops once its time exceeds that of
        every component of its bag.
        """
        num_levels = np.frexp(self.weights - 1)[1] + 1
        shingle_idx = np.repeat(np.arange(len(num_levels)), num_levels)
        level = segment_positions(num_levels)
        lower_bounds = (1 << level) // 2
        rates = np.maximum(lower_bounds, 1).astype(np.uint64)
        cutoffs = (self.weights[shingle_idx] - lower_bounds).astype(np.uint64)
        seeds = self.shingles[shingle_idx] ^ mix64(level)
        bag_ids = self.owners[shingle_idx]

        min_points = np.full((len(self.sizes), size), _EMPTY_SLOT)
        last_times, num_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            steps = np.arange(
                num_drawn,
                num_drawn + min(max(num_drawn, 1), _MAX_POINTS_PER_STEP),
                dtype="u8",
            )
            random_bits = mix64(seeds + steps[:, None] * GOLDEN_GAMMA)
            times = (
                last_times
                - np.cumsum(np.log(((random_bits >> 12) + 0.5) * 2.0**-52), axis=0)
                / rates
            )
            hashes = mix64(random_bits)
            accepted = hashes & rates - 1 < cutoffs
            components = bag_ids * size + ((hashes >> 32) * size >> 32).view(np.int64)
            points = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            points |= hashes & 0xFFFFFFFF
            np.minimum.at(min_points.ravel(), components[accepted], points[accepted])

            max_times = (
                (min_points.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
            )
            active = np.flatnonzero(times[-1].astype(np.float32) <= max_times[bag_ids])
            seeds = seeds[active]
            bag_ids = bag_ids[active]
            rates = rates[active]
            cutoffs = cutoffs[active]
            last_times = times[-1][active]
            num_drawn = num_drawn + len(steps)
        return min_points.astype(np.uint32)

    def pair_overlaps(self) -> np.ndarray:
        """Return the weighted overlap of bag i in the first half with bag i in the second half."""
        num_pairs = len(self.sizes) // 2
        codes, is_first = factorize(self.shingles + mix64(self.owners % num_pairs))
        min_weights = np.minimum(self.weights[is_first][codes], self.weights)[~is_first]
        return np.bincount(
            self.owners[~is_first] - num_pairs, min_weights, num_pairs
        ).astype(np.int64)

    def cross_overlaps(self, num_left: int) -> np.ndarray:
        """Return the matrix of weighted overlaps between the first ``num_left`` bags and the rest.

        The overlaps are computed as a product of two indicator matrices, in which each column
        represents the n-th occurrence of a shingle present on both sides.
        """
        bag_ids = np.repeat(self.owners, self.weights)
        occurrences = np.repeat(self.shingles, self.weights) + mix64(
            segment_positions(self.weights)
        )
        codes, _ = factorize(occurrences)
        on_side = np.zeros((2, len(codes)), bool)
        on_side[(bag_ids >= num_left).astype(int), codes] = True
        is_shared = on_side.all(axis=0)
        bag_ids = bag_ids[is_shared[codes]]
        columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

        overlaps = np.zeros((num_left, len(self.sizes) - num_left), np.int64)
        for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            indicators = np.zeros(
                (len(self.sizes), columns[in_chunk].max() - start + 1), np.float32
            )
            indicators[bag_ids[in_chunk], columns[in_chunk] - start] = 1
            overlaps += (indicators[:num_left] @ indicators[num_left:].T).astype(
                np.int64
            )
        return overlaps


def band_keys(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Return one LSH key per band for each signature. Keys from different bands never match."""
    components = np.arange(signatures.shape[1], dtype=np.uint64) << 32
    keys = (
        mix64(signatures | components)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
    )
    offsets = sizes_to_offsets(np.full(len(signatures), num_bands))
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())
