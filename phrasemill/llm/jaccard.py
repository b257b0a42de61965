"""Exact near-duplicate clustering with a Jaccard similarity self-join on word shingles.

Identical sets are deduplicated before the join. Sets that share a signature (see ``prefixes``) form
a *bucket*, and only pairs within a bucket are verified. To avoid enumerating all pairs in a large
group of near-duplicates, each member is first compared with two pivots of each of its buckets, and
pairs already in the same cluster are skipped. The remaining pairs are verified unless an overlap
bound prunes them, so the clusters match those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.graph.components import label_connected_components
from phrasemill.graph.network import Graph
from phrasemill.llm import arrays
from phrasemill.llm.blocks import BLOCK_BYTES, TextBlocks, store_and_free
from phrasemill.llm.columns import row_key
from phrasemill.llm.prefixes import PrefixScheme
from phrasemill.llm.shingles import build_shingle_profiles
from phrasemill.operators.joins import lookup_join, salted_join
from phrasemill.runtime.frames import with_columns_once
from phrasemill.runtime.scratch import materialize, run_with_scratch_cleanup, release

_SETS_SCHEMA = (
    "set_id bigint, size bigint, shared array<bigint>, typicality bigint, alone bigint, "
    "parity array<bigint>, signature array<bigint>, reach array<int>, spare array<int>"
)
_SIGNATURE_COLUMNS = ("signature", "reach", "spare")
_MEMBER_COLUMNS = ("set_id", "size", "label", "reach", "spare")
# Pivot passes repeat while the unresolved pairs per signature exceed this limit and each pass
# resolves at least _MIN_PROGRESS of them.
_CANDIDATE_PAIRS_PER_SIGNATURE = 2
_MIN_PROGRESS = 0.25
_PARITY_WORDS = 8
# A bucket, or the candidates of one set, is salted across tasks at this many rows per task.
_ROWS_PER_TASK = 256


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    combine_from: tuple[int, ...] = (4, 10),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``row_key`` for
    each input row.

    A document's set holds its distinct shingles of ``width`` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents are linked if their similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Shingles with
    a document frequency of at least ``2 ** combine_from[0]`` are indexed in pairs, from the next
    listed power in triples, and so on; this only affects performance. Shingles and sets are
    compared by 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows each
    produce an output row. Null ids are linked like any other but never chosen as a cluster's id.
    Other columns are ignored, texts are never truncated, and empty input gives an empty result.
    """

    def compute_clusters() -> DataFrame:
        profiles, sets = _build_signature_index(
            docs, threshold, width, combine_from, block_bytes
        )
        return _assign_component_ids(
            profiles, _cluster_similar_sets(sets, _to_fraction(threshold))
        )

    return run_with_scratch_cleanup(docs.sparkSession, compute_clusters)


def find_jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    combine_from: tuple[int, ...] = (4, 10),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, a larger ``other_id`` and ``similarity``.

    These are the edges behind ``cluster_by_jaccard``. Documents with identical sets are represented
    by their smallest id, and the others are paired only with it. Null ids are excluded. The output
    is quadratic in the size of a near-duplicate group, so use the much cheaper clustering for
    deduplication.
    """

    def compute_pairs() -> DataFrame:
        profiles, sets = _build_signature_index(
            docs, threshold, width, combine_from, block_bytes
        )
        doc_sets = profiles.select("doc_id", "set_id").dropna().distinct()
        canonical_ids = materialize(
            doc_sets.groupBy("set_id").agg(F.min("doc_id").alias("first"))
        )
        duplicates = lookup_join(
            doc_sets, canonical_ids, ["set_id"], ["doc_id"]
        ).filter("first < doc_id")
        members = _explode_signatures(sets)
        min_similarity = _to_fraction(threshold)
        load = members.groupBy("signature").agg(_num_tasks(F.count("*")))
        pairs = _generate_bucket_pairs(members, F.lit(True), sets, load, min_similarity)
        candidates = store_and_free(_filter_candidate_pairs(pairs, min_similarity))
        edges = store_and_free(_verified_links(candidates, sets, min_similarity))
        for side, other_side in ("ab", "ba"):
            edges = lookup_join(
                edges, canonical_ids.toDF(side, f"{side}_id"), [side], [other_side]
            )
        id_exprs = "least(a_id, b_id) AS doc_id", "greatest(a_id, b_id) AS other_id"
        near_duplicates = edges.selectExpr(*id_exprs, "similarity")
        return near_duplicates.union(duplicates.selectExpr("first", "doc_id", "1D"))

    return run_with_scratch_cleanup(docs.sparkSession, compute_pairs)


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id in each Jaccard cluster, with all its columns.

    Rows with the same id and text are deduplicated. Texts without words are not clustered, so they
    are all kept.
    """
    clusters = cluster_by_jaccard(docs, **settings)
    canonical_keys = clusters.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("row_key")
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    canonical_docs = keyed_docs.join(canonical_keys, "row_key", "left_semi").withColumn(
        "copy", row_num
    )
    return canonical_docs.filter("copy = 1").select("row.*")


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _build_signature_index(
    docs: DataFrame,
    threshold: float,
    width: int,
    combine_from: tuple[int, ...],
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the documents' shingle profiles and signature sets."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width positive")
    scheme = PrefixScheme(_to_fraction(threshold), combine_from)
    blocks = TextBlocks.of(docs, block_bytes)
    profiles = store_and_free(build_shingle_profiles(blocks, width, scheme.threshold))
    return profiles, store_and_free(_build_signature_sets(profiles, scheme))


def _build_signature_sets(profiles: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return each distinct set that may have a match, with its signatures and summary columns.

    ``typicality`` is the mean band of its shingles, ``alone`` the number of shingles unique to the
    set, and ``parity`` a bitmap in which each shared shingle flips one bit.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_bounded_slices(
                arrays.list_lengths(batch["shared"]), 2**18
            ):
                yield _with_signatures(batch[rows], scheme)

    candidate_sets = profiles.filter(F.size("shared") > 0).select(
        "set_id", "size", "shared", "bands"
    )
    return candidate_sets.dropDuplicates(["set_id"]).mapInArrow(
        add_signatures, _SETS_SCHEMA
    )


def _with_signatures(sets: pa.RecordBatch, scheme: PrefixScheme) -> pa.RecordBatch:
    tokens = arrays.flatten_lists(sets["shared"]).view(np.uint64)
    bands = arrays.flatten_lists(sets["bands"])
    sizes = sets["size"].to_numpy()
    shared_counts = arrays.list_lengths(sets["shared"])
    spans = pairwise(arrays.lengths_to_offsets(shared_counts))
    signatures = [
        scheme.signatures(tokens[start:end], bands[start:end], size)
        for (start, end), size in zip(spans, sizes.tolist())
    ]
    parity = np.zeros(len(sets) * _PARITY_WORDS, np.uint64)
    word_idx = arrays.segment_ids(shared_counts) * _PARITY_WORDS + (
        tokens // 64 % _PARITY_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(parity, word_idx, np.uint64(1) << tokens % 64)
    new_columns = {
        "typicality": (arrays.segment_sums(bands.astype(np.int64), shared_counts) << 20)
        // sizes,
        "alone": sizes - shared_counts,
        "parity": arrays.to_list_array(parity, np.full(len(sets), _PARITY_WORDS)),
    }
    for name, parts in zip(_SIGNATURE_COLUMNS, zip(*signatures)):
        lengths = np.array([len(part) for part in parts])
        new_columns[name] = arrays.to_list_array(np.concatenate(parts), lengths)
    return pa.record_batch(
        {name: sets[name] for name in ("set_id", "size", "shared")} | new_columns
    )


def _explode_signatures(sets: DataFrame) -> DataFrame:
    """Return one row per set and signature, with each set initially in its own cluster."""
    signature_cols = F.inline(F.arrays_zip(*_SIGNATURE_COLUMNS))
    return sets.select(
        "set_id", "size", "typicality", F.col("set_id").alias("label"), signature_cols
    )


def _cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame | None:
    """Return the ``id`` and cluster ``label`` of each matched set, or None if no sets match."""
    members = _explode_signatures(sets)
    num_signatures = sets.agg(F.sum(F.size("reach"))).first()[0] or 0
    label_map, prev_unresolved = None, float("inf")
    for seed in count():
        buckets = store_and_free(_find_unresolved_buckets(members, seed))
        pairs_in_bucket = F.col("outsiders").cast("double") * F.col("members")
        num_unresolved = buckets.agg(F.sum(pairs_in_bucket)).first()[0]
        if not num_unresolved:
            break
        load = buckets.select("signature", _num_tasks(F.col("members")))
        lookup = buckets.select("signature", "least_size", "main_label", "pivots")
        bucket_members = lookup_join(members, lookup, ["signature"], ["set_id"], load)
        can_match = _meets_threshold(
            F.col("reach"), F.col("size") + F.col("least_size"), threshold
        )
        members = store_and_free(bucket_members.filter(can_match).drop("least_size"))
        too_many_pairs = (
            num_unresolved > _CANDIDATE_PAIRS_PER_SIGNATURE * num_signatures
        )
        use_pivots = (
            seed == 0
            or too_many_pairs
            and num_unresolved <= (1 - _MIN_PROGRESS) * prev_unresolved
        )
        if use_pivots:
            pairs = _generate_pivot_pairs(members)
        else:
            pairs = _generate_bucket_pairs(
                members, F.expr("label <> main_label"), sets, load, threshold
            )
        candidates = store_and_free(_filter_candidate_pairs(pairs, threshold))
        edges = store_and_free(_verified_links(candidates, sets, threshold))
        release(buckets, candidates)
        members = members.drop("main_label", "pivots")
        if not edges.isEmpty():
            components = _find_connected_components(edges)
            label_map = (
                components
                if label_map is None
                else _compose_label_merges(label_map, components)
            )
            members = _update_member_labels(members.drop("label"), label_map)
        if not use_pivots:
            break
        prev_unresolved = num_unresolved
    return label_map


def _num_tasks(rows: Column) -> Column:
    return F.ceil(rows / _ROWS_PER_TASK)


def _find_unresolved_buckets(members: DataFrame, seed: int) -> DataFrame:
    """Return buckets with multiple clusters: the largest one, the count outside it, and pivots.

    One pivot is sampled by hash, so it most likely comes from the largest group. The other has the
    most frequent shingles, as would the original from which a group's variants derive. Both rules
    are the same in every bucket, so each member is compared with few distinct pivots.
    """
    sample_hash = F.xxhash64("set_id", F.lit(seed))
    member = F.struct(*_MEMBER_COLUMNS).alias("member")
    clusters = members.groupBy("signature", "label").agg(
        F.count("*").alias("members"),
        F.min(F.struct(sample_hash, member)).alias("drawn"),
        F.max(F.struct("typicality", sample_hash, member)).alias("typical"),
        F.min("size").alias("least_size"),
    )
    buckets = clusters.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "label"))["label"].alias("main_label"),
        F.array_distinct(F.array(F.min("drawn").member, F.max("typical").member)).alias(
            "pivots"
        ),
        F.min("least_size").alias("least_size"),
    )
    return buckets.filter("outsiders > 0")


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    return members.select(
        F.struct(*_MEMBER_COLUMNS).alias("a"), F.explode("pivots").alias("b")
    )


def _generate_bucket_pairs(
    members: DataFrame,
    right_filter: Column,
    sets: DataFrame,
    load: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Pair each member with those in its bucket that pass ``right_filter``, pruning by bitmap.

    Every differing bit implies a differing shingle (Sandes, Teodoro and Melo, 2020). The bitmap
    filter is part of the join, so variants just below the threshold are dropped before any further
    shuffle.
    """
    enriched = members.join(sets.select("set_id", "alone", "parity"), "set_id")

    def select_side(rows: DataFrame, side: str) -> DataFrame:
        summary_cols = (
            F.col(name).alias(f"{side}_{name}") for name in ("alone", "parity")
        )
        return rows.select(
            "signature", F.struct(*_MEMBER_COLUMNS).alias(side), *summary_cols
        )

    left = select_side(enriched, "a")
    right = select_side(enriched.filter(right_filter), "b")
    hamming_terms = (
        f"bit_count(a_parity[{i}] ^ b_parity[{i}])" for i in range(_PARITY_WORDS)
    )
    max_overlap = F.expr(
        f"(a.size + b.size - a_alone - b_alone - {' - '.join(hamming_terms)}) div 2"
    )
    pairs = salted_join(left, right, ["signature"], ["a.set_id"], load)
    return pairs.filter(
        _meets_threshold(max_overlap, F.expr("a.size + b.size"), threshold)
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return overlap.cast("bigint") * (denominator + numerator) >= total_size * numerator


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct cross-cluster pairs whose overlap upper bound meets the threshold."""
    max_overlap = F.expr(
        "least(a.spare, b.spare) + least(a.reach - a.spare, b.reach - b.spare)"
    )
    can_match = _meets_threshold(max_overlap, F.expr("a.size + b.size"), threshold)
    sides = [F.col(side).dropFields("reach", "spare") for side in "ab"]
    candidates = pairs.filter((F.col("a.label") != F.col("b.label")) & can_match)
    return candidates.select(
        F.least(*sides).alias("a"), F.greatest(*sides).alias("b")
    ).distinct()


def _verified_links(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return labels ``a`` and ``b`` and the ``similarity`` of candidates meeting the threshold."""
    pairs = candidates
    for side, other_side in ("ab", "ba"):
        shingles = sets.select("set_id", F.col("shared").alias(f"{side}_shared"))
        load = candidates.groupBy(f"{side}.set_id").agg(_num_tasks(F.count("*")))
        keyed_pairs = pairs.withColumn("set_id", F.col(f"{side}.set_id"))
        pairs = lookup_join(
            keyed_pairs, shingles, ["set_id"], [f"{other_side}.set_id"], load
        )
    with_overlap = with_columns_once(
        pairs, overlap=F.size(F.array_intersect("a_shared", "b_shared"))
    )
    matches = with_overlap.filter(
        _meets_threshold(F.col("overlap"), F.expr("a.size + b.size"), threshold)
    )
    similarity_expr = "overlap / (a.size + b.size - overlap) AS similarity"
    return matches.selectExpr("a.label AS a", "b.label AS b", similarity_expr)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (src, dst)")
    vertices = symmetric_edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("degree")
    )
    return label_connected_components(
        Graph(materialize(vertices), symmetric_edges)
    ).select("id", "label")


def _update_member_labels(members: DataFrame, label_map: DataFrame) -> DataFrame:
    """Relabel members. A set has at most one row per signature, so the join needs no salting."""
    joined = members.join(label_map, F.col("set_id") == F.col("id"), "left").drop("id")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _apply_label_merges(
    rows: DataFrame, label_map: DataFrame, spread_by: str
) -> DataFrame:
    new_labels = label_map.selectExpr("id AS label", "label AS merged")
    joined = lookup_join(rows, new_labels, ["label"], [spread_by], how="left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _compose_label_merges(label_map: DataFrame, updates: DataFrame) -> DataFrame:
    new_entries = updates.join(label_map, "id", "left_anti")
    return materialize(
        _apply_label_merges(label_map, updates, "id").unionByName(new_entries)
    )


def _assign_component_ids(
    profiles: DataFrame, label_map: DataFrame | None
) -> DataFrame:
    label = F.coalesce("set_id", "row_key").alias("label")
    rows = profiles.select(
        "doc_id", "row_key", F.col("size").alias("n_shingles"), label
    )
    if label_map is not None:
        rows = materialize(_apply_label_merges(rows, label_map, "row_key"))
    clusters = materialize(
        rows.groupBy("label").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
    )
    load = clusters.select("label", "component_size")
    joined = lookup_join(rows, clusters, ["label"], ["row_key"], load)
    return joined.select(
        "doc_id", "n_shingles", "component_id", "component_size", "row_key"
    )
