"""Tests for record packing, size-based slicing and word windows."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantgauge.llm.arrays import pack, slice_by_size, unpack
from plantgauge.llm.words import Words
from tests.llm.corpus import split_words


@pytest.mark.parametrize("size", [0, 1, 63, 64, 100_000])
def test_pack_unpack_round_trip(size):
    records = np.zeros(size, [("small", "<i8"), ("flag", "?")])
    records["small"] = np.random.default_rng(0).integers(0, 16, size)
    assert np.array_equal(unpack(pack(records), records.dtype), records)
    assert len(pack(records)) < 600 + 0.6 * size


def test_slices_cover_all_rows_and_isolate_oversized_row():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6))
def test_window_ids_and_hashes_match_iff_words_match(texts):
    expected = [
        bigram
        for text in texts
        for bigram in zip(split_words(text), split_words(text)[1:])
    ]
    windows = Words.of(pa.array(texts)).windows(2)
    for labels in (windows.ids(), *windows.hashes(lanes=2)):
        assert len(labels) == len(expected)
        assert len(set(labels)) == len(set(expected)) == len(set(zip(labels, expected)))
