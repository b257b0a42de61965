"""Find distributionally similar words with exact similarity joins over their contexts.

A context is a collocate together with the side it occurs on. Comparing all words that share a
context would be quadratic for the most common contexts, so both joins use prefix filtering
(Bayardo, Ma and Srikant, 2007; Xiao et al., 2008). Contexts are ordered from rare to common. Two
words can be similar only if both have a large enough suffix (``tail``) starting at their first
shared context. Common contexts sort last and have short suffixes, so they generate almost no
candidates, but they still count in full during verification. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.association import lift
from phrasemill.operators.counts import PAIR_KEY, symmetrize_pairs
from phrasemill.operators.joins import lookup_join, salted_join
from phrasemill.operators.ordering import with_position, with_running_sums
from phrasemill.operators.scoring import filter_attracted_pairs
from phrasemill.runtime.scratch import materialize
from phrasemill.runtime.session import shuffle_partitions

MIN_CONTEXTS = 10
CHUNK_CONTEXTS = 256
_SIGNATURE_PARTS = 4
_WORD_KEYS = ["word", "corpus"]
_CONTEXT_KEYS = ["collocate", "side", "corpus"]
_ROUNDING_TOLERANCE = 1e-9
# Fraction of the minimum cosine that a candidate must reach on its rare contexts alone.
_SHOWN_SHARE = 0.2


def jaccard_neighbours(
    scores: DataFrame,
    min_jaccard: Fraction = Fraction(2, 5),
    min_contexts: int = MIN_CONTEXTS,
    chunk_contexts: int = CHUNK_CONTEXTS,
) -> DataFrame:
    """Find word pairs per corpus whose context sets have Jaccard similarity >= ``min_jaccard``.

    ``scores`` holds all-time scores. Contexts come from its positively associated pairs.
    """
    vectors = _ContextVectors.of(
        scores, min_contexts, chunk_contexts, carried="signature"
    )
    p = min_jaccard.numerator
    q = min_jaccard.denominator

    def meets_threshold(overlap: str, total_size: str = "size_a + size_b") -> str:
        return f"({overlap}) * {p + q} >= ({total_size}) * {p}"

    # Each bit that differs between two signatures implies a context that only one word has.
    hamming_distance = " + ".join(
        f"bit_count(signature_a[{part}] ^ signature_b[{part}])"
        for part in range(_SIGNATURE_PARTS)
    )
    entries = vectors.entries.selectExpr(
        "context", "id", "size", "signature", "position AS tail"
    )
    candidates = _candidates(
        index=entries.filter(meets_threshold("tail", "2 * size")),
        probes=entries.filter(f"tail * {q} >= size * {p}"),
        viable=f"""(size_a < size_b OR size_a = size_b AND id_a < id_b)
                   AND {meets_threshold("least(tail_a, tail_b)")}
                   AND {meets_threshold(f"(size_a + size_b - ({hamming_distance})) div 2")}""",
    )
    return (
        vectors.compare(
            candidates, per_context="1", similar=F.expr(meets_threshold("overlap"))
        )
        .withColumn("jaccard", F.expr("overlap / (size_a + size_b - overlap)"))
        .selectExpr("corpus", "word_a", "word_b", "overlap AS shared", "jaccard")
    )


def cosine_neighbours(
    scores: DataFrame,
    min_cosine: float = 0.5,
    min_contexts: int = MIN_CONTEXTS,
    chunk_contexts: int = CHUNK_CONTEXTS,
) -> DataFrame:
    """Find word pairs per corpus whose context vectors have cosine similarity >= ``min_cosine``.

    Contexts are weighted by log lift. Here ``tail`` is the suffix's share of the squared norm, and
    the squared cosine cannot exceed the product of the two tails. A word's share in each of the
    other word's remaining contexts is also capped by its largest squared weight (``peak``). This
    stops hub words, the most expensive to verify, from becoming candidates for every small vector
    they share a context with.

    Contexts are joined until these upper bounds drop to a cutoff somewhat below ``min_cosine``.
    Later contexts contribute less than the cutoff, so the partial dot product must make up the
    difference. Most incidental matches fail this check and are pruned before vectors are shuffled.
    """
    vectors = _ContextVectors.of(scores, min_contexts, chunk_contexts, carried="peak")
    cutoff = min_cosine * (1 - _SHOWN_SHARE) - _ROUNDING_TOLERANCE
    squared_weights = vectors.entries.withColumn("square", F.expr("weight * weight"))
    probes = materialize(
        with_running_sums(squared_weights, ["id"], {"tail": "square"})
        .filter(F.col("tail") >= cutoff**2)
        .select("context", "id", "size", "position", "peak", "tail", "weight")
    )
    candidates = _candidates(
        index=probes.filter(F.col("tail") >= cutoff),
        probes=probes,
        viable=f"""id_a <> id_b AND tail_a >= tail_b
                   AND least(tail_a, peak_a * position_b)
                       * least(tail_b, peak_b * position_a) >= {cutoff**2}D""",
        promising=f"sum(weight_a * weight_b) >= {min_cosine * _SHOWN_SHARE}D",
    )
    product = """element_at(weights_a, int(array_position(contexts_a, context)))
                 * element_at(weights_b, int(array_position(contexts_b, context)))"""
    matches = vectors.compare(
        candidates, per_context=product, similar=F.col("overlap") >= min_cosine
    )
    return matches.selectExpr(
        "corpus", "word_a", "word_b", "least(overlap, 1D) AS cosine"
    )


@dataclass(frozen=True)
class _ContextVectors:
    """Sparse unit vectors, keyed by integer id, for the ``words`` that have enough contexts.

    ``entries`` excludes contexts unique to one word, since they cannot match. Its ``position``
    ranks a word's contexts starting from the most common. Entries are shuffled several times, so
    they include only the word's ``size`` and one summary column (``carried``): peak or signature.
    """

    words: DataFrame
    entries: DataFrame
    chunk_contexts: int

    @classmethod
    def of(
        cls, scores: DataFrame, min_contexts: int, chunk_contexts: int, carried: str
    ) -> _ContextVectors:
        weighted_pairs = filter_attracted_pairs(scores).select(
            *PAIR_KEY, F.log(lift()).alias("weight")
        )
        word_contexts = symmetrize_pairs(materialize(weighted_pairs))
        words = materialize(
            word_contexts.withColumn("hash", F.xxhash64("collocate", "side"))
            .groupBy(*_WORD_KEYS)
            .agg(
                F.count("*").alias("size"),
                F.expr("sqrt(sum(weight * weight)) AS length"),
                F.expr(
                    "try_divide(max(weight * weight), sum(weight * weight)) AS peak"
                ),
                _context_bitmap().alias("signature"),
            )
            .filter(F.col("size") >= min_contexts)
            .select(
                *_WORD_KEYS,
                "size",
                "length",
                carried,
                F.monotonically_increasing_id().alias("id"),
            )
        )
        raw_entries = lookup_join(
            word_contexts,
            words,
            _WORD_KEYS,
            ["collocate"],
            words.select(*_WORD_KEYS, "size"),
        )
        contexts = materialize(
            raw_entries.groupBy(*_CONTEXT_KEYS)
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
            .withColumn("context", F.monotonically_increasing_id())
        )
        entries = (
            lookup_join(
                raw_entries, contexts, _CONTEXT_KEYS, ["id"], contexts.drop("context")
            )
            .withColumn("weight", F.try_divide("weight", "length"))
            .select("id", "size", carried, "context", "holders", "weight")
        )
        entries = with_position(entries, ["id"], [F.desc("holders"), "context"])
        return cls(words, entries, chunk_contexts)

    def compare(
        self, candidates: DataFrame, per_context: str, similar: Column
    ) -> DataFrame:
        """Verify candidates and return the word pairs that satisfy ``similar``.

        ``overlap`` is the sum of ``per_context`` over the shared contexts. No row holds a full
        vector. Each word's contexts are hashed into a power-of-two number of chunks, so each chunk
        of the larger vector joins to exactly one chunk of the smaller. Only the smaller vector's
        chunks are shuffled with the candidates.
        """

        def chunk_count(size_col: str) -> str:
            return f"ceil(pow(2, ceil(log2({size_col} / {self.chunk_contexts}))))"

        chunk_id = F.expr(f"pmod(xxhash64(context), {chunk_count('size')}) AS chunk")
        chunks = materialize(
            self.entries.groupBy("id", chunk_id)
            .agg(F.collect_list(F.struct("context", "weight")).alias("held"))
            .selectExpr(
                "id", "chunk", "held.context AS contexts", "held.weight AS weights"
            )
        )
        chunk_pairs = candidates.selectExpr(
            "*", f"explode(sequence(0L, {chunk_count('size_b')} - 1)) AS chunk_b"
        ).selectExpr("*", f"chunk_b % {chunk_count('size_a')} AS chunk_a")
        matches = (
            _join_both_sides(
                chunk_pairs, chunks, ["id", "chunk"], load=F.size("contexts")
            )
            .withColumn(
                "context", F.explode(F.array_intersect("contexts_a", "contexts_b"))
            )
            .groupBy(*candidates.columns)
            .agg(F.expr(f"sum({per_context}) AS overlap"))
            .filter(similar)
        )
        words = self.words.selectExpr("id", "corpus", "word", "size AS load")
        return _join_both_sides(matches, words, ["id"], load=F.col("load")).selectExpr(
            "corpus_a AS corpus",
            "least(word_a, word_b) AS word_a",
            "greatest(word_a, word_b) AS word_b",
            "size_a",
            "size_b",
            "overlap",
        )


def _candidates(
    index: DataFrame, probes: DataFrame, viable: str, promising: str = "true"
) -> DataFrame:
    """Return the ``id`` and ``size`` of word pairs with a shared context that satisfies ``viable``.

    In ``viable``, columns of ``index`` have the suffix ``_a`` and those of ``probes`` have ``_b``.
    ``promising`` is an aggregate predicate over all viable rows of a word pair. In the result,
    ``_a`` is the word with fewer contexts.
    """
    index = _add_column_suffix(index, "a", keep="context")
    probes = _add_column_suffix(probes, "b", keep="context")
    a_is_smaller = "size_a < size_b OR size_a = size_b AND id_a < id_b"
    pair_cols = (
        F.expr(f"if({a_is_smaller}, {name}_{side}, {name}_{other}) AS {name}_{side}")
        for side, other in ("ab", "ba")
        for name in ("id", "size")
    )
    return materialize(
        salted_join(probes, index, ["context"], spread_by=["id_b"])
        .filter(viable)
        .groupBy(*pair_cols)
        .agg(F.expr(promising).alias("promising"))
        .filter("promising")
        .drop("promising")
        # Candidate rows are small but expensive to verify, so prevent partition coalescing.
        .repartition(shuffle_partitions(index.sparkSession), "id_a", "id_b")
    )


def _join_both_sides(
    rows: DataFrame, lookup: DataFrame, key: list[str], load: Column
) -> DataFrame:
    """Join ``lookup`` twice, once for word ``_a`` and once for word ``_b``."""
    for side, other in ("ab", "ba"):
        join_key = [f"{name}_{side}" for name in key]
        side_lookup = _add_column_suffix(lookup, side)
        rows = lookup_join(
            rows, side_lookup, join_key, [f"id_{other}"], lookup.select(*key, load)
        )
    return rows


def _context_bitmap() -> Column:
    """Aggregate a word's contexts into a fixed-size bitmap, toggling the bit each one hashes to."""
    bit_mask = "shiftleft(1L, int(shiftrightunsigned(hash, 58)))"
    return F.array(
        *(
            F.expr(
                f"bit_xor(if(pmod(hash, {_SIGNATURE_PARTS}) = {part}, {bit_mask}, 0L))"
            )
            for part in range(_SIGNATURE_PARTS)
        )
    )


def _add_column_suffix(
    df: DataFrame, suffix: str, keep: str | None = None
) -> DataFrame:
    return df.toDF(
        *(name if name == keep else f"{name}_{suffix}" for name in df.columns)
    )
