"""Build each document's set of word shingles, keeping only those shared with another document."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from phrasemill.llm import arrays
from phrasemill.llm.blocks import TextBlocks, group_by_shard, assign_shards

_REQUEST_SCHEMA = "block int, shard int, keys array<int>, holders array<int>"
_RESPONSE_SCHEMA = "block int, shard int, bands array<tinyint>"
_PROFILE_SCHEMA = (
    "doc_id bigint, row_key bigint, set_id bigint, size bigint, "
    "shared array<bigint>, bands array<tinyint>"
)


def build_shingle_profiles(
    blocks: TextBlocks, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with its shingle set's ``size`` and ``set_id``.

    Identical sets have the same id, and an empty set has a null id. ``shared`` lists the shingles
    that occur in multiple documents, and ``bands`` the base-2 logarithm of their document frequency.
    Both are empty if the set has too few shared shingles to reach ``threshold`` with any other set,
    and for all but one of the identical sets in a block.

    Shingles are counted by a 32-bit hash within their shard. A collision can only overestimate a
    shingle's frequency, equally in all documents, so it affects performance but not correctness.
    """
    n_shards = blocks.count

    def build_requests(block: pa.Table) -> pa.Table:
        distinct_shingles, doc_counts = np.unique(
            compute_shingle_sets(block["text"], shingle_size)[0], return_counts=True
        )
        keys = distinct_shingles.astype(np.int32)
        doc_counts = doc_counts.astype(np.int32)
        return group_by_shard(
            block,
            assign_shards(distinct_shingles, n_shards),
            keys=keys,
            holders=doc_counts,
        )

    responses_df = (
        blocks.each(build_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_count_document_frequencies, _RESPONSE_SCHEMA)
    )
    return blocks.each_with(
        responses_df,
        lambda block, responses: _build_block_profiles(
            block, responses, shingle_size, threshold
        ),
        _PROFILE_SCHEMA,
    )


def compute_shingle_sets(
    texts: arrays.ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    word_hashes, word_counts = arrays.hash_lowercase_words(texts)
    offsets = arrays.lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[arrays.segment_positions(word_counts, offsets[:-1])] = word_hashes
    window_hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        window_hashes = arrays.extend_hashes(
            window_hashes, padded[shift : shift - shingle_size]
        )

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingles = window_hashes[arrays.segment_positions(shingle_counts, offsets[:-1])]
    text_ids = arrays.segment_ids(shingle_counts)
    for start, end in pairwise(arrays.lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_indices, _ = arrays.find_equal_runs(text_ids, shingles)
    return shingles[distinct_indices], np.bincount(
        text_ids[distinct_indices], minlength=len(word_counts)
    )


def _count_document_frequencies(questions: pa.Table) -> pa.Table:
    key_indices = pc.dictionary_encode(
        arrays.flatten_lists(questions["keys"])
    ).indices.to_numpy()
    bands = np.log2(
        np.bincount(key_indices, arrays.flatten_lists(questions["holders"]))
    ).astype(np.int8)
    bands_per_request = arrays.to_list_array(
        bands[key_indices], arrays.list_lengths(questions["keys"])
    )
    return questions.select(["block", "shard"]).append_column(
        "bands", bands_per_request
    )


def _build_block_profiles(
    block: pa.Table, responses: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    shingles, set_sizes = compute_shingle_sets(block["text"], shingle_size)
    bands = arrays.flatten_lists(responses["bands"])[
        np.unique(shingles, return_inverse=True)[1]
    ]
    set_ids = arrays.segment_sums(shingles, set_sizes).view(np.int64)
    shared_counts = arrays.segment_sums((bands > 0).astype(np.int64), set_sizes)

    is_candidate = np.zeros(len(set_sizes), bool)
    is_candidate[np.unique(set_ids, return_index=True)[1]] = True
    is_candidate &= (
        shared_counts * threshold.denominator >= set_sizes * threshold.numerator
    )
    shingle_mask = (bands > 0) & np.repeat(is_candidate, set_sizes)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "set_id": pa.array(set_ids, mask=set_sizes == 0),
            "size": set_sizes,
            "shared": arrays.to_list_array(
                shingles[shingle_mask], shared_counts * is_candidate
            ),
            "bands": arrays.to_list_array(
                bands[shingle_mask], shared_counts * is_candidate
            ),
        }
    )
