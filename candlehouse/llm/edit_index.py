"""Find passages within a small word-level edit distance of a bounded set of items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a word sequence.
Each step emits the current word, and a pseudorandom bit derived from the step and that word decides
whether to advance. Walks over similar sequences quickly resynchronize after each edit, which maps
edit distance to Hamming distance. Sampling a few steps of a walk then gives a locality-sensitive
hash (LSH), and independent repetitions increase its recall.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlehouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    segment_positions,
)
from candlehouse.llm.words import Words, letter_or_digit

_MAX_WINDOW_WORDS = 64
_SAMPLED_STEPS = 3
_TRIALS = 500
_MAX_CELLS = 1 << 18


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into words, ignoring case, whitespace and ASCII punctuation."""
    return Words(pc.utf8_lower(texts), letter_or_digit)


def cgk_hash_keys(windows: np.ndarray, repetitions: range) -> np.ndarray:
    """Compute one LSH key per repetition for each row of word hashes by sampling its CGK walk."""
    num_windows, length = windows.shape
    num_steps = 2 * length
    # A walk advances on about half its steps. Zero-pad in case it runs past the end of its window.
    padded = np.pad(windows, ((0, 0), (0, length))).ravel()
    seeds = mix64(np.array(repetitions))
    sampled_steps = (
        mix64(seeds - np.arange(1, _SAMPLED_STEPS + 1, dtype="u8")[:, None]) % num_steps
    )
    multipliers = (
        mix64(seeds + np.arange(num_steps, dtype="u8")[:, None] * GOLDEN_GAMMA) | 1
    )

    positions = np.tile(np.arange(num_windows) * num_steps, (len(repetitions), 1))
    keys = np.repeat(seeds[:, None], num_windows, axis=1)
    for step in range(num_steps):
        hashed = padded[positions] * multipliers[step][:, None]
        active_reps = np.flatnonzero((sampled_steps == step).any(axis=0))
        keys[active_reps] += hashed[active_reps]
        positions += hashed.view(np.int64) < 0
    return keys.T


def substring_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` mark positive
    and negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        eq = masks.get(word, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> high_bit & 1) - (hn >> high_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


class EditDistanceIndex:
    """LSH index that matches each item within ``max_edit_ratio`` times its word count in edits.

    Search windows have the same length as the item. For each length, repetitions are added until
    the target ``recall`` is reached on copies with the maximum allowed number of edits. Recall is
    higher for closer copies, and exact copies are always found. Walks fail to resynchronize after
    very many edits, so items over 64 words are indexed in chunks. In any match, at least one chunk
    has an edit ratio no higher than the whole item's. Verification still uses the whole item.
    """

    def __init__(self, items: pa.Array, max_edit_ratio: float, recall: float) -> None:
        words = normalize_words(items)
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._edit_share = max_edit_ratio
        num_chunks = -(-words.counts // _MAX_WINDOW_WORDS)
        item_ids = np.repeat(np.arange(len(num_chunks)), num_chunks)
        lengths = (
            words.counts[item_ids] + segment_positions(num_chunks)
        ) // num_chunks[item_ids]
        starts = sizes_to_offsets(lengths)[:-1]

        # Sparse table from bigram hash to a bitmask of the window lengths that contain the bigram.
        self._pair_lengths = np.zeros(
            1 << min(len(words).bit_length() + 5, 23), np.uint64
        )
        length_bits = 1 << np.repeat(lengths - 1, lengths).astype(np.uint64)
        np.bitwise_or.at(self._pair_lengths, self._pair_slots(words), length_bits[:-1])
        self._shelves = []
        for length in np.unique(lengths).tolist():
            chunks = words.hashes[starts[lengths == length, None] + np.arange(length)]
            bucket = _LengthBucket(
                chunks, item_ids[lengths == length], self._most_edits(length), recall
            )
            self._shelves.append(bucket)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, edit distance)`` for each match."""
        words, candidates = normalize_words(texts), []
        length_masks = self._pair_lengths[self._pair_slots(words)]
        bigram_hits = np.flatnonzero(length_masks)
        hit_masks = length_masks[bigram_hits]
        words_left = words.room()
        for bucket in self._shelves:
            starts = bucket.screen(
                bigram_hits[hit_masks >> bucket.length - 1 & 1 > 0], words_left
            )
            candidates.extend(bucket.candidates(words, starts, words_left))
        if candidates:
            yield from self._verify(
                words, *np.divmod(np.unique(np.concatenate(candidates)), len(words))
            )

    def _verify(
        self, words: Words, item_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Merge each item's overlapping candidates into spans and check their exact distances."""
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        margin = 2 * (self._bounds[item_ids + 1] - self._bounds[item_ids])
        begins = np.maximum(starts - margin, words.bounds[text_ids])
        ends = np.minimum(starts + margin, words.bounds[text_ids + 1])
        is_first = (np.diff(item_ids, prepend=-1) > 0) | (begins >= np.roll(ends, 1))
        spans = zip(
            text_ids[is_first],
            item_ids[is_first],
            begins[is_first],
            ends[np.roll(is_first, -1)],
        )
        for text_id, item_id, begin, end in spans:
            pattern = self._hashes[
                self._bounds[item_id] : self._bounds[item_id + 1]
            ].tolist()
            distance = substring_distance(pattern, words.hashes[begin:end].tolist())
            if distance <= self._most_edits(len(pattern)):
                yield int(text_id), int(item_id), distance

    def _most_edits(self, length: int) -> int:
        return int(Fraction(str(self._edit_share)) * length)

    def _pair_slots(self, words: Words) -> np.ndarray:
        bigram_hashes = words.hashes[:-1] * GOLDEN_GAMMA + words.hashes[1:]
        return (bigram_hashes >> 32 & len(self._pair_lengths) - 1).view(np.int64)


class _LengthBucket:
    """LSH tables for all items or chunks of a single length."""

    def __init__(
        self, items: np.ndarray, numbers: np.ndarray, max_edits: int, recall: float
    ) -> None:
        self.length = items.shape[1]
        self._edits = max_edits
        self._repetitions = self._calibrate(items, recall)
        keys = cgk_hash_keys(items, self._repetitions).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = numbers.astype(np.int32)[order // len(self._repetitions)]

    def screen(self, bigram_hits: np.ndarray, words_left: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows with enough matching bigrams to be worth embedding.

        An edit destroys at most two of an item's bigrams, so this filter has no false negatives.
        """
        min_hits = self.length - 1 - 2 * self._edits
        if min_hits < 1:
            return np.arange(len(words_left))
        earliest = np.maximum(bigram_hits[min_hits - 1 :] - (self.length - 2), 0)
        latest = bigram_hits[: len(earliest)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        counts = latest - earliest + 1
        starts = np.repeat(earliest, counts) + segment_positions(counts)
        return starts[words_left[starts] >= self.length - self._edits]

    def candidates(
        self, words: Words, starts: np.ndarray, words_left: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield item-window collisions from any repetition, as ``item_id * len(words) + start``."""
        offsets = np.arange(self.length)
        batch_size = max(1, _MAX_CELLS // max(len(self._repetitions), self.length))
        for batch_offset in range(0, len(starts), batch_size):
            batch = starts[batch_offset : batch_offset + batch_size]
            windows = words.hashes.take(batch[:, None] + offsets, mode="clip")
            keys = cgk_hash_keys(
                windows * (offsets < words_left[batch, None]), self._repetitions
            ).ravel()
            first_match = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - first_match
            item_ids = self._holders[
                np.repeat(first_match, counts) + segment_positions(counts)
            ].astype(np.int64)
            positions = np.repeat(np.repeat(batch, len(self._repetitions)), counts)
            yield np.unique(item_ids * len(words) + positions)

    def _calibrate(self, items: np.ndarray, recall: float) -> range:
        """Return enough repetitions to reach the target ``recall`` on randomly edited items."""
        rng = np.random.default_rng(self.length)
        originals = items[rng.integers(len(items), size=_TRIALS)]
        edited, num_reps = self._edited(originals, rng), 0
        while len(originals) > (1 - recall) * _TRIALS:
            reps = range(num_reps, num_reps := max(num_reps + 1, num_reps * 3 // 2))
            missed = (
                cgk_hash_keys(originals, reps) != cgk_hash_keys(edited, reps)
            ).all(axis=1)
            originals = originals[missed]
            edited = edited[missed]
        return range(num_reps)

    def _edited(self, originals: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Randomly delete, substitute or insert words, then pad or truncate to the window size."""
        random_words = rng.integers(
            1, 2**63, (len(originals), self.length, 2), dtype=np.uint64
        )
        is_edited = rng.random(originals.shape).argsort(axis=1) < self._edits
        edit_ops = np.where(is_edited, rng.integers(1, 4, originals.shape), 0)
        # An op's low bit inserts a random word before the original; its high bit drops the original.
        slots = np.stack([random_words[..., 0], originals], axis=2).reshape(
            len(originals), -1
        )
        unused = np.stack([edit_ops & 1 == 0, edit_ops > 1], axis=2).reshape(
            len(originals), -1
        )
        order = np.pad(unused, ((0, 0), (0, self.length))).argsort(
            axis=1, kind="stable"
        )
        return np.take_along_axis(
            np.hstack([slots, random_words[..., 1]]), order[:, : self.length], 1
        )
