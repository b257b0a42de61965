"""Tests for the array helpers, comparing word hashing with pure-Python tokenization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from phrasemill.llm import arrays
from tests.llm.documents import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb é\0\t\n\x1c😀", max_size=60), max_size=12
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.chunked_array([pa.array(["skipped", *texts], pa.string())[1:]])
    hashes, counts = arrays.hash_lowercase_words(column)
    words = [words_of(text, lower=True) for text in texts]
    assert counts.tolist() == list(map(len, words))
    all_words = sum(words, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    hashes, _ = arrays.hash_lowercase_words(
        pa.array([f"{first}{second}. {second}{first}."])
    )
    assert hashes[0] != hashes[1]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes):
    batches = [
        sizes[row_slice]
        for row_slice in arrays.iter_bounded_slices(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 20 for batch in batches)


def test_unique_and_lookup_are_exact_for_hashes_sharing_high_or_low_bits():
    rng = np.random.default_rng(1)
    base_hashes = rng.integers(0, 2**64, 3_000, np.uint64)
    hashes = rng.choice(
        np.r_[base_hashes, base_hashes ^ np.uint64(1), base_hashes ^ np.uint64(2**63)],
        40_000,
    )
    for values in (hashes, hashes[:1], hashes[:0], hashes % np.uint64(500)):
        expected = np.unique(values, return_inverse=True, return_counts=True)
        assert all(
            map(np.array_equal, arrays.unique_with_inverse_and_counts(values), expected)
        )
        for keys in (expected[0][::2].copy(), expected[0][:0]):
            indices = arrays.HashIndex(keys).find(values)
            assert np.array_equal(indices, arrays.index_in(values, keys))


def test_unpacking_handles_slices_chunks_and_nulls():
    column = arrays.packed(np.arange(6, dtype=np.int32), np.array([0, 2, 2, 6]))
    chunked = pa.chunked_array([column[2:], pa.nulls(1, pa.binary()), column[:2]])
    assert arrays.unpack_values(chunked, np.int32).tolist() == [2, 3, 4, 5, 0, 1]
    assert arrays.packed_offsets(chunked, 4).tolist() == [0, 4, 4, 6, 6]
    assert arrays.unpack_values(column[:0], np.int32).tolist() == []
