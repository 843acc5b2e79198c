"""Wavelet matrix: an integer sequence stored as one bit plane per bit.

Plane 0 holds the most significant bit of each value. The values are then stably partitioned, zeros first,
and the next plane holds the next bit in that order. Rank and select map positions between planes, so
the planes alone support random access, counting a value, and locating its occurrences.
"""

import struct
from functools import cached_property
from itertools import product

import numpy as np
import zstandard

_HEADER_FORMAT = "<4sQB"
_MAGIC = b"WVM1"
_CHUNK_SIZE = 2**15


class BitPlane:
    """A bit vector packed into 64-bit words, with a lazily built rank index of the set bits before each word."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array, padded by at least one bit so that ``rank`` accepts the end position."""
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        return self._ones_before[word_index] + _popcount_below(
            self.words[word_index], (positions & 63).astype(np.uint64)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_index] if bit else ~self.words[word_index]
        rank_in_word = ranks - prefix_counts[word_index]
        offset = np.zeros(len(word_index), np.uint64)
        for stride in (32, 16, 8, 4, 2, 1):
            candidate = offset + np.uint64(stride)
            offset = np.where(
                _popcount_below(words, candidate) <= rank_in_word, candidate, offset
            )
        return 64 * word_index + offset.astype(np.int64)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of non-negative integers that can be queried without decoding it."""

    def __init__(self, planes: list[BitPlane]):
        self._planes = planes

    def __len__(self) -> int:
        return self._planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from a sequence, with one plane per bit of its maximum value."""
        max_value = int(values.max(initial=1))
        values, planes = values.astype(np.min_scalar_type(max_value)), []
        for level in reversed(range(max_value.bit_length())):
            bits = values & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            parts = (
                values[chunk].compress(mask[chunk])
                for mask in (~bits, bits)
                for chunk in _chunk_slices(len(bits))
            )
            values = np.concatenate(list(parts))
        return cls(planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        """Deserialize the output of ``to_bytes``. Corrupt data raises an error."""
        magic, length, levels = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("Not a wavelet matrix")
        words = np.frombuffer(
            zstandard.decompress(data[struct.calcsize(_HEADER_FORMAT) :]), "<u8"
        )
        return cls(
            [
                BitPlane(plane, length)
                for plane in words.reshape(levels, length // 64 + 1)
            ]
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header (magic, length, plane count) followed by the planes in a checksummed Zstandard frame."""
        words = b"".join(plane.words.tobytes() for plane in self._planes)
        frame = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(words)
        return struct.pack(_HEADER_FORMAT, _MAGIC, len(self), len(self._planes)) + frame

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of a value."""
        start, end = self._final_range(value)
        return int(end - start)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        positions = np.arange(*self._final_range(value))
        for level, plane in enumerate(reversed(self._planes)):
            bit = (value >> level) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions in reverse order."""
        values = np.zeros(len(self), np.min_scalar_type(2 ** len(self._planes) - 1))
        for level, plane in enumerate(reversed(self._planes)):
            values[plane.zeros :] |= 1 << level
            bits = plane.bits()
            partitioned = values
            values = np.empty_like(values)
            for mask, chunk in product((~bits, bits), _chunk_slices(len(bits))):
                indices = np.flatnonzero(mask[chunk])
                values[chunk][indices], partitioned = (
                    partitioned[: len(indices)],
                    partitioned[len(indices) :],
                )
        return values

    def _final_range(self, value: int) -> np.ndarray:
        """Return the half-open range that a value occupies after the final partitioning step."""
        bounds = np.array([0, len(self) if 0 <= value < 2 ** len(self._planes) else 0])
        for level, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = plane.descend(bounds, (value >> level) & 1)
        return bounds


def _popcount_below(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & ((np.uint64(1) << bit_offsets) - np.uint64(1)))


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length + 1, _CHUNK_SIZE)
    ]
