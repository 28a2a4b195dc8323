"""Wavelet matrix (Claude and Navarro, SPIRE 2012): an integer sequence stored as bit planes.

The first plane holds the most significant bit of every value. The values are then stably sorted by that bit, the
next plane holds their next bit, and so on. This takes no more bits than the values themselves, while rank and select
on the planes support random access, counting and locating a value without decoding the whole sequence.
"""

from functools import cached_property

import numpy as np

BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8
_PACK_BATCH_SIZE = 1 << 15


def _unpack_bits(packed: np.ndarray, count: int | None = None) -> np.ndarray:
    return np.unpackbits(packed, count=count, bitorder="little").view(bool)


class BitPlane:
    """A bit vector in 512-bit blocks with little-endian bit order. One counter per block supports rank and select."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self.blocks = packed.reshape(-1, _BLOCK_BYTES)

    @cached_property
    def ones_before(self) -> np.ndarray:
        """The cumulative count of set bits before each block, followed by the total."""
        return np.append(
            0,
            np.bitwise_count(self.blocks.view(np.uint64))
            .sum(axis=1, dtype=np.int64)
            .cumsum(),
        )

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, offsets = np.divmod(positions, BLOCK_BITS)
        masks = (1 << np.clip(offsets[:, None] - np.arange(0, BLOCK_BITS, 8), 0, 8)) - 1
        return self.ones_before[block_ids] + np.bitwise_count(
            self.blocks[block_ids] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = (
            self.ones_before
            if bit
            else np.arange(len(self.ones_before)) * BLOCK_BITS - self.ones_before
        )
        block_ids, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(_unpack_bits(self.blocks[block_ids]) == bit)
        first_match = np.searchsorted(matches, inverse * BLOCK_BITS)
        return (
            block_ids[inverse] * BLOCK_BITS
            + matches[first_match + ranks - block_ranks[block_ids[inverse]]]
            % BLOCK_BITS
        )


def pack_planes(values: np.ndarray) -> bytes:
    """Encode unsigned ``values`` as bit planes, one per bit of the maximum value, each padded to a block boundary."""
    num_levels = max(1, int(values.max(initial=0)).bit_length())
    length = len(values)
    planes = np.zeros((num_levels, (length // BLOCK_BITS + 1) * _BLOCK_BYTES), np.uint8)
    for plane, shift in zip(planes, reversed(range(num_levels))):
        # The higher bits are already encoded, so downcast to a narrower dtype that is faster to copy.
        values = values.astype(np.min_scalar_type(1 << shift), copy=False)
        zeros, ones = [values[:0]], []
        for start in range(0, length, _PACK_BATCH_SIZE):
            batch = values[start : start + _PACK_BATCH_SIZE]
            is_set = (batch & (1 << shift)) != 0
            packed = np.packbits(is_set, bitorder="little")
            plane[start // 8 : start // 8 + len(packed)] = packed
            if shift:
                zeros.append(batch.take(np.flatnonzero(~is_set), mode="wrap"))
                ones.append(batch.take(np.flatnonzero(is_set), mode="wrap"))
        values = np.concatenate(zeros + ones)
    return planes.tobytes()


class WaveletMatrix:
    """Query a sequence of ``length`` values encoded by :func:`pack_planes`."""

    def __init__(self, planes: bytes, length: int):
        rows = np.frombuffer(planes, np.uint8).reshape(
            -1, (length // BLOCK_BITS + 1) * _BLOCK_BYTES
        )
        self.planes = [BitPlane(row) for row in rows]
        self.length = length

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before[-1])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones, positions - ones)

    def _run(self, value: int, start: int, end: int) -> range:
        """Map the occurrences of ``value`` in ``[start, end)`` to their contiguous range after the last plane."""
        if not 0 <= value < 1 << len(self.planes):
            return range(0)
        bounds = np.clip([start, end], 0, self.length)
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = self._descend(plane, bounds, value >> shift & 1)
        return range(*bounds)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            values = values << 1 | bits
            positions = self._descend(plane, positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        return len(self._run(value, start, self.length if end is None else end))

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        value_range = self._run(value, 0, self.length)
        positions = np.arange(value_range.start, value_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts, from the last plane to the first."""
        values = _unpack_bits(self.planes[-1].packed, self.length).view(np.uint8)
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            values = values.astype(np.min_scalar_type(1 << shift), copy=False)
            merged = np.empty_like(values)
            remaining = np.split(values, [self._zeros(plane)])
            remaining[1] |= 1 << shift
            for start in range(0, self.length, _PACK_BATCH_SIZE):
                batch = merged[start : start + _PACK_BATCH_SIZE]
                is_set = _unpack_bits(
                    plane.packed[start // 8 : (start + _PACK_BATCH_SIZE) // 8],
                    len(batch),
                )
                for bit, indices in enumerate(map(np.flatnonzero, (~is_set, is_set))):
                    batch[indices], remaining[bit] = (
                        remaining[bit][: len(indices)],
                        remaining[bit][len(indices) :],
                    )
            values = merged
        return values
