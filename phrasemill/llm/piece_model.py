"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for the piece types and the BPE model type, from the upstream sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces``, ``scores`` and ``types`` are indexed by piece id."""

    serialized: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_prefix: bool
    unknown_surface: str

    @property
    def serialized_without_prefix(self) -> bytes:
        """The model for encoding text fragments: an appended field disables ``add_dummy_prefix``."""
        return self.serialized + bytes([3 << 3 | 2, 2, 3 << 3, False])

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a BPE model with byte fallback and no normalisation; raise ValueError for others."""
        model_fields = list(_fields(serialized))
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        types = tuple(entry.get(3, NORMAL) for entry in entries)
        feature_checks = {
            "a model type other than BPE": trainer.get(3) != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(35),
            "white space as a suffix": trainer.get(24),
            "normalisation rules": normalizer.get(2),
            "collapsed white space": normalizer.get(4, True),
            "unescaped white space": not normalizer.get(5, True),
            "user-defined or unused pieces": set(types)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unsupported := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"unsupported SentencePiece model: it has {', '.join(unsupported)}"
            )
        return cls(
            serialized=serialized,
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=types,
            adds_prefix=bool(normalizer.get(3, True)),
            unknown_surface=trainer[44].decode() if 44 in trainer else " ⁇ ",
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_length = {1: 8, 5: 4}.get(wire_type)
            length, offset = (
                (fixed_length, offset)
                if fixed_length
                else _read_varint(message, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model file")
