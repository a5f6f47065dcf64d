"""Elias-Fano encoding for non-decreasing sequences of unsigned integers.

Each value's low bits are stored verbatim. Its high part is stored in unary: the value at index ``i``
sets bit ``high + i`` of a bit vector. This takes fewer than ``2 + log2(max_value / count)`` bits per
value, rounded up. The position of every 256th set bit is sampled, so a select query scans only a short range.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256
# Header fields: value count, bit width of the low parts, and size of the high bit vector in bytes.
_HEADER_FORMAT = "<IBI"
_SAMPLE_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**30 values."""

    count: int
    low_width: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low_bits = (
            values[:, None] >> np.arange(low_width, dtype=np.uint64) & 1
        ).astype(np.uint8)
        set_bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(set_bit_positions.max(initial=-1) + 1, np.uint8)
        high_bits[set_bit_positions] = 1
        highs, lows = (
            np.packbits(bits.ravel(), bitorder="little")
            for bits in (high_bits, low_bits)
        )
        return cls(
            count,
            low_width,
            set_bit_positions[::_SAMPLE_INTERVAL].astype(_SAMPLE_TYPE),
            highs,
            lows,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        body = data[struct.calcsize(_HEADER_FORMAT) :]
        samples = np.frombuffer(body, _SAMPLE_TYPE, -(-count // _SAMPLE_INTERVAL))
        bits = np.frombuffer(body, np.uint8)[samples.nbytes :]
        return cls(count, low_width, samples, bits[:high_bytes], bits[high_bytes:])

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_width, len(self.highs)
        )
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        lows = (low_bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return highs << self.low_width | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits with rank in ``[start, stop)``, scanning between the enclosing samples."""
        start_sample = start // _SAMPLE_INTERVAL
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.highs, start_bit, stop_bit)
        )
        return set_bit_positions[
            start
            - start_sample * _SAMPLE_INTERVAL : stop
            - start_sample * _SAMPLE_INTERVAL
        ]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
