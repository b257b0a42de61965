"""Encode and decode text columns with a SentencePiece BPE vocabulary, in Arrow batches.

No shuffle is required. By default, results are verified against the sentencepiece library, which
encodes every distinct segment of each batch and decodes every list of ids; any mismatch fails the
job. ``verify=False`` skips that overhead, and executors then do not need the library installed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from phrasemill.llm import arrays
from phrasemill.llm.agenda import SPACE_MARKER, Encoder
from phrasemill.llm.piece_model import BYTE, CONTROL, NORMAL, PieceModel
from phrasemill.runtime import filesystem

_TOKEN_IDS_TYPE = ArrayType(IntegerType())
_IDS_PER_SLICE = 2**20


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from any path that Spark can read.

    Defaults to the local file ``piece_bpe_32k.model`` in the TOKENIZER_DIR directory.
    """
    path = (
        path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/piece_bpe_32k.model"
    )
    return PieceModel.parse(filesystem.read_bytes(spark, path))


def encode(
    docs: DataFrame, model: PieceModel, round_trip: bool = False, verify: bool = True
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``, without truncation or BOS/EOS tokens.

    With ``round_trip``, also append the text ``decoded`` from those ids. Null or empty text yields
    no ids, and ties between merge scores go to the leftmost pair. All rows and other columns are
    preserved, except columns whose names collide with an output column. Empty input yields no rows.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    output_types = {
        "ids": _TOKEN_IDS_TYPE,
        **({"decoded": StringType()} if round_trip else {}),
    }
    return _apply_codec(
        docs,
        "text",
        output_types,
        encode_batch,
        arrays.text_slices,
        lambda: _Codec(model, verify),
    )


def decode(df: DataFrame, model: PieceModel, verify: bool = True) -> DataFrame:
    """Replace the ``ids`` column with the ``decoded`` text.

    A null list decodes to an empty string. Null and control ids are skipped, invalid UTF-8 bytes
    become U+FFFD, and an out-of-vocabulary id raises an error.
    """
    return _apply_codec(
        df,
        "ids",
        {"decoded": StringType()},
        lambda codec, ids: [codec.decode(ids)],
        lambda ids: arrays.iter_bounded_slices(
            arrays.list_lengths(ids), _IDS_PER_SLICE
        ),
        lambda: _Codec(model, verify),
    )


def _apply_codec(
    df: DataFrame,
    input_col: str,
    output_types: dict[str, DataType],
    transform_fn: Callable[[_Codec, pa.Array], list[pa.Array]],
    slice_fn: Callable[[pa.Array], Iterator[slice]],
    codec_factory: Callable[[], _Codec],
) -> DataFrame:
    passthrough_schema = df.drop(input_col, *output_types).schema
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, dtype) for name, dtype in output_types.items()),
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or codec_factory()
            for chunk in map(batch.__getitem__, slice_fn(batch[input_col])):
                columns = [
                    *chunk.select(passthrough_schema.names).columns,
                    *transform_fn(codec, chunk[input_col]),
                ]
                yield pa.record_batch(columns, schema.names)

    return df.drop(*output_types).mapInArrow(process_batches, schema)


class _Codec:
    """Per-task lookup tables for a model, plus sentencepiece processors if ``verify`` is set."""

    def __init__(self, model: PieceModel, verify: bool):
        def to_surface_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            surface_by_type = {NORMAL: piece.replace(SPACE_MARKER, " "), CONTROL: ""}
            return surface_by_type.get(piece_type, model.unknown_surface).encode()

        self._encoder = Encoder(model)
        self._surfaces = pa.array(
            map(to_surface_bytes, model.pieces, model.types), pa.large_binary()
        )
        self._is_control = np.array(model.types) == CONTROL
        self._is_prefixed = np.array(
            [piece[0] == SPACE_MARKER for piece in model.pieces]
        )
        self._is_prefixed &= model.adds_prefix
        self._library = None
        if verify:
            import sentencepiece

            processor_cls = sentencepiece.SentencePieceProcessor
            self._library = processor_cls(model_proto=model.serialized)
            self._segment_library = processor_cls(
                model_proto=model.serialized_without_prefix
            )

    def encode(self, column: pa.Array) -> pa.ListArray:
        texts = [
            _decode_utf8_lossy(raw)
            for raw in column.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        return self._encoder.encode(
            texts, self._verify_segments if self._library else None
        )

    def _verify_segments(self, segments: pa.Array, ids: pa.ListArray) -> None:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        _require_equal(
            ids, self._segment_library.encode(texts, num_threads=1), "encodes"
        )

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        flat_ids = pc.list_flatten(column)
        valid_mask = flat_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        ids = flat_ids.drop_null().to_numpy()
        lengths = arrays.segment_sums(valid_mask, arrays.list_lengths(column))
        data, offsets = arrays.get_text_buffers(self._surfaces.take(ids))

        def decode_row(start: int, end: int) -> str:
            """Decode each run between control ids separately, since a character cannot span one."""
            control_positions = start + np.flatnonzero(self._is_control[ids[start:end]])
            runs = [
                run
                for run in zip(
                    [start, *control_positions + 1], [*control_positions, end]
                )
                if run[0] < run[1]
            ]
            text = "".join(
                _decode_utf8_lossy(data[offsets[a] : offsets[b]].tobytes())
                for a, b in runs
            )
            return text[1:] if runs and self._is_prefixed[ids[runs[0][0]]] else text

        row_offsets = arrays.lengths_to_offsets(lengths)
        texts = pa.array(
            map(decode_row, row_offsets[:-1], row_offsets[1:]), pa.string()
        )
        if self._library:
            rows = np.split(ids, row_offsets[1:-1])
            _require_equal(
                texts, [self._library.decode(row.tolist()) for row in rows], "decodes"
            )
        return texts


def _decode_utf8_lossy(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def _require_equal(actual: pa.Array, expected: list, operation: str) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        actual_row, expected_row = next(
            pair for pair in zip(actual.to_pylist(), expected) if pair[0] != pair[1]
        )
        mismatch_index = len(os.path.commonprefix([actual_row, expected_row]))
        context = slice(max(mismatch_index - 5, 0), mismatch_index + 5)
        raise ValueError(
            f"sentencepiece {operation} {expected_row[context]!r} where we have {actual_row[context]!r}"
        )
