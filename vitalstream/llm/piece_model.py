"""Parse a SentencePiece model into lookup tables: its pieces, their lattice costs, and each id's surface form."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np

SPACE_MARK = "▁"

# A merge is packed into one integer as (rank, position in the word, tie-breaker), with this many bits per field.
MERGE_FIELD_BITS = 20

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNITS_PER_NAT = 2**24


class PairRanks(NamedTuple):
    """Merge ranks by byte pair: its rank as a two-character piece, and the best rank of any piece it starts or ends."""

    alone: np.ndarray
    as_start: np.ndarray
    as_end: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A lossless unigram or BPE model: it does not normalize text and uses byte fallback for unknown characters.

    Pieces are stored with plain spaces in place of the whitespace marker.
    """

    serialized: bytes
    is_bpe: bool
    adds_space: bool
    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    first_byte_id: int

    @staticmethod
    def load(path: str | Path) -> PieceModel:
        """Read a ``.model`` file."""
        serialized = Path(path).read_bytes()
        messages = {_PIECE: [], _TRAINER: [], _NORMALIZER: []}
        for field_number, value in _fields(serialized):
            messages.get(field_number, []).append(value)
        trainer, normalizer = (
            dict(_fields(b"".join(messages[field_number])))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        entries = [
            {_SCORE: 0.0, _KIND: _NORMAL} | dict(_fields(entry))
            for entry in messages[_PIECE]
        ]
        kinds = [entry[_KIND] for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIMS_SPACES, True)
            or not trainer.get(_BYTE_FALLBACK)
        ):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so it could not be decoded exactly"
            )
        if (
            model_type > _BPE
            or trainer.get(_SPACE_AS_SUFFIX)
            or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        surfaces = [_get_surface_bytes(entry) for entry in entries]
        ids = {
            surfaces[piece_id].decode(): piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        scores = {piece: entries[piece_id][_SCORE] for piece, piece_id in ids.items()}
        adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        return PieceModel(
            serialized,
            model_type == _BPE,
            adds_space,
            ids,
            scores,
            surfaces,
            kinds.index(_BYTE),
        )

    def costs(self) -> dict[str, list[int]]:
        """Return the lattice edge cost of each reachable piece.

        In a unigram model the cost is the piece's negative log probability. In a BPE model it is the sequence of
        merges that builds the piece. BPE greedily applies the best available merge, so it produces the segmentation
        whose sorted merges are lexicographically smallest.
        """
        if not self.is_bpe:
            return {
                piece: [round(-score * _UNITS_PER_NAT)]
                for piece, score in self.scores.items()
            }
        ranks = self._merge_ranks()
        return {
            piece: merges
            for piece in ranks
            if (merges := _get_merge_sequence(piece, ranks)) is not None
        }

    def pair_ranks(self) -> PairRanks:
        """Return the BPE merge ranks of every byte pair. A unigram model has no merges, so all get a sentinel rank."""
        alone, as_start, as_end = np.full((3, 2**16), len(self.ids), np.int32)
        for piece, rank in sorted(
            self._merge_ranks().items(), key=lambda item: -item[1]
        ):
            if self.is_bpe and len(piece) > 1:
                piece_bytes = piece.encode()
                as_start[int.from_bytes(piece_bytes[:2])] = as_end[
                    int.from_bytes(piece_bytes[-2:])
                ] = rank
                if len(piece_bytes) == 2:
                    alone[int.from_bytes(piece_bytes)] = rank
        return PairRanks(alone, as_start, as_end)

    def for_single_words(self) -> bytes:
        """Return the serialized model with ``add_dummy_prefix`` disabled, so the library adds no leading space.

        Appending the field is enough because later protobuf values override earlier ones.
        """
        return self.serialized + bytes([_NORMALIZER << 3 | 2, 2, _ADDS_SPACE << 3, 0])

    def inner_byte_pairs(self) -> np.ndarray:
        """Return a mask, indexed by 16-bit byte pair, of the pairs that can occur inside a piece or a character."""
        is_inner = np.zeros((256, 256), bool)
        is_inner[:, 0x80:0xC0] = True
        for first, second in {
            pair
            for piece in map(str.encode, self.ids)
            for pair in zip(piece, piece[1:])
        }:
            is_inner[first, second] = True
        return is_inner.ravel()

    def _merge_ranks(self) -> dict[str, int]:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        return {piece: rank_by_score[score] for piece, score in self.scores.items()}


def _get_merge_sequence(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or None if the piece is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    max_key = (0, 0)
    while len(boundaries) > 2:
        pairs = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[merged], start, mid)
            for start, mid, stop in pairs
            if (merged := piece[start:stop]) in ranks
        ]
        if not candidates:
            return None
        rank, start, mid = min(candidates)
        boundaries.remove(mid)
        # A merge that depends on one of equal or lower priority runs right after it: best rank first, then leftmost.
        tie_breaker = (
            2 * rank + 1 + (start >= max_key[1])
            if merges and (rank, start) <= max_key
            else 0
        )
        max_key = max(max_key, (rank, start))
        merges.append(
            (max_key[0] << MERGE_FIELD_BITS | max_key[1]) << MERGE_FIELD_BITS
            | tie_breaker
        )
    return merges


def _get_surface_bytes(entry: dict) -> bytes:
    text = entry[_TEXT].decode()
    if entry[_KIND] == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return (
        {_CONTROL: "", _UNKNOWN: " ⁇ "}
        .get(entry[_KIND], text.replace(SPACE_MARK, " "))
        .encode()
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield each protobuf field's number and value: an int (varint), float (32-bit) or bytes (length-delimited)."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 5:
            (value,), position = (
                struct.unpack_from("<f", message, position),
                position + 4,
            )
        else:
            value, position = _read_varint(message, position)
            if tag & 7 == 2:
                value, position = message[position : position + value], position + value
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
