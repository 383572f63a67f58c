"""Test vectorized word splitting and hashing against a plain Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm.arrays import slices_by_size
from candlehouse.llm.words import Words
from tests.llm.samples import words_of


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaab\x00é \n\t\x1c", max_size=60), max_size=6))
def test_words_match_reference_and_hashes_are_equal_iff_windows_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    data = words.data.tobytes()
    assert [
        data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    for length in (1, 3):
        starts = np.flatnonzero(words.room() >= length)
        windows = [tuple(expected[start : start + length]) for start in starts]
        hashes = words.window_hashes(starts, length).tolist()
        assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_window_hash_is_independent_of_surrounding_text():
    isolated = Words(pa.array(["a b c"]))
    embedded = Words(pa.array(["x", "y\ta  b\nc z"]))
    assert isolated.window_hashes(np.array([0]), 3) == embedded.window_hashes(
        np.array([2]), 3
    )


def test_slices_cover_all_rows_and_respect_row_boundaries():
    slices = list(slices_by_size(np.array([10, 10, 5000, 10]), 1000))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4)]
