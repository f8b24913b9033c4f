"""Token file segments, which store documents' token ids as directly addressable codes (DACs).

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Each id is replaced by its frequency rank, which is split into chunks of bits. Level 0 holds every
token's lowest chunk, and level k + 1 holds the next chunk of only the tokens that need one. Each
level has a continuation bitmap, and a token's position in the next level is the number of set bits
before its own. A rank directory gives that number in constant time.

A segment consists of `MAGIC`, the byte length of each section as a 64-bit integer, and the
sections, each padded to a multiple of eight bytes. All numbers are little-endian. The sections are:

    doc_ids   int64   sorted ascending
    offsets   int64   offset of each document's first token, then the total token count
    symbols   uint32  token id for each rank
    and for each level:
    chunks    uint8   4-bit chunks are packed two per byte, low nibble first
    bitmap    uint64  least significant bit first, padded to whole 512-bit blocks
    ranks     uint32  number of set bits before each block, then the total
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pageworth.llm.batches import counts_to_offsets

MAGIC = b"TOKDAC01"
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SECTION_TYPES = ("<i8", "<i8", "<u4", *("u1", "<u8", "<u4") * len(CHUNK_BITS))


def encode_segment(
    doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[symbols] = np.arange(len(symbols))

    sections, values = [doc_ids, offsets, symbols], rank_by_id[token_ids]
    for bits in CHUNK_BITS:
        chunks = values.astype(np.uint8) & (2**bits - 1)
        if bits == 4:
            nibbles = _pad_to_multiple(chunks, 2)
            chunks = nibbles[::2] | nibbles[1::2] << 4
        has_more = values >= 2**bits
        bitmap = np.packbits(
            _pad_to_multiple(has_more, _BLOCK_BITS), bitorder="little"
        ).view("<u8")
        ranks = counts_to_offsets(
            np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        sections += [chunks, bitmap, ranks]
        values = values.take(np.flatnonzero(has_more)) >> bits

    raw = [
        np.asarray(part, dtype).tobytes()
        for part, dtype in zip(sections, _SECTION_TYPES)
    ]
    lengths = np.array([len(part) for part in raw], "<i8")
    return b"".join(
        [MAGIC, lengths.tobytes(), *(part + bytes(-len(part) % 8) for part in raw)]
    )


class _Level(NamedTuple):
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        if self.bits == 8:
            return self.chunks[indices]
        return self.chunks[indices // 2] >> 4 * (indices % 2) & 15

    def all_chunks(self, count: int) -> np.ndarray:
        if self.bits == 8:
            return self.chunks
        return np.column_stack([self.chunks & 15, self.chunks >> 4]).ravel()[:count]

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory entry and part of one block."""
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        mask_widths = np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        masks = np.array([2**width - 1 for width in range(65)], np.uint64)[mask_widths]
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & masks
        )
        return self.ranks[block] + popcounts.sum(axis=1, dtype=np.int64)


class Segment:
    """A zero-copy view of an encoded segment. The buffer may be memory-mapped."""

    def __init__(self, buffer) -> None:
        raw = np.frombuffer(buffer, np.uint8)
        start = len(MAGIC) + 8 * len(_SECTION_TYPES)
        if len(raw) < start or raw[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token segment")
        sections = []
        for length, dtype in zip(raw[len(MAGIC) : start].view("<i8"), _SECTION_TYPES):
            if start + length > len(raw):
                raise ValueError("the token segment is cut off")
            sections.append(raw[start : start + length].view(dtype))
            start += length + -length % 8
        self.doc_ids, self.offsets, self._symbols, *rest = sections
        self._levels = list(map(_Level, CHUNK_BITS, rest[::3], rest[1::3], rest[2::3]))

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at `positions`, reading only their chunks and bitmap blocks."""
        indices = np.asarray(positions, np.int64)
        if np.any((indices < 0) | (indices >= self.offsets[-1])):
            raise IndexError("position outside the segment")
        values = np.zeros_like(indices)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices).astype(np.int64) << shift
            has_more = level.continues(indices)
            pending = pending[has_more]
            indices = level.rank(indices[has_more])
            shift += level.bits
        return self._symbols[values]

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in order, with one sequential pass over each level."""
        counts = [self.offsets[-1], *(level.ranks[-1] for level in self._levels)]
        high_bits = np.empty(0, np.uint32)
        for level, count in reversed(list(zip(self._levels, counts))):
            values = level.all_chunks(count).astype(np.uint32)
            has_more = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_more)] |= high_bits << level.bits
            high_bits = values
        return self._symbols[high_bits]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(-len(values) % multiple, values.dtype)])
