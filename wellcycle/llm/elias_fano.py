"""Elias-Fano encoding of a non-decreasing sequence, with a sampled index for random access."""

import struct
from dataclasses import dataclass

import numpy as np

MAGIC = b"EFS1"
# Header fields: magic bytes, value count, low-bit width, and the size of the high bit vector in bytes.
HEADER_FORMAT = "<4sIBI"
SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``count`` values up to ``u``, stored in about ``2 + log2(u / count)`` bits each.

    The ``low_width`` low bits of each value are bit-packed in ``lows``. The high bits of value ``i``, plus ``i``, give
    the position of the ``i``-th set bit in ``highs``. ``samples`` stores the position of every 256th set bit as a
    32-bit integer, so ``select`` only scans from the preceding sample.
    """

    count: int
    low_width: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of up to one billion non-negative integers."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) <= 10**9 or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "expected between one and a billion non-negative values that never decrease"
            )
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> low_width) + np.arange(len(values))
        high_bits = np.zeros(set_positions[-1] + 1, bool)
        low_bits = np.empty((len(values), low_width), bool)
        high_bits[set_positions] = True
        for bit in range(low_width):
            low_bits[:, bit] = values >> bit & 1
        packed = (
            np.packbits(bits.ravel(), bitorder="little")
            for bits in (high_bits, low_bits)
        )
        return cls(
            len(values),
            low_width,
            set_positions[::SAMPLE_INTERVAL].astype("<u4"),
            *packed,
        )

    def select(self, start: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values from index ``start``. The cost depends on ``count``, not on the sequence length."""
        if start < 0 or count < 1 or start + count > self.count:
            raise IndexError(
                f"values {start} to {start + count - 1} are not all among the {self.count} encoded"
            )
        start_sample, offset = divmod(start, SAMPLE_INTERVAL)
        stop_sample = -(-(start + count) // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_positions = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.highs, start_bit, stop_bit))[
                offset : offset + count
            ]
        )
        low_bits = _unpack_bit_range(
            self.lows, start * self.low_width, (start + count) * self.low_width
        ).reshape(count, self.low_width)
        return (
            set_positions - np.arange(start, start + count)
        ) << self.low_width | low_bits @ (1 << np.arange(self.low_width))

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, high bits and low bits, all little-endian."""
        header = struct.pack(
            HEADER_FORMAT, MAGIC, self.count, self.low_width, len(self.highs)
        )
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Create a zero-copy view over the output of ``to_bytes`` without decoding any values."""
        magic, count, low_width, n_high_bytes = struct.unpack_from(HEADER_FORMAT, data)
        samples = np.frombuffer(
            data, "<u4", -(-count // SAMPLE_INTERVAL), struct.calcsize(HEADER_FORMAT)
        )
        packed = np.frombuffer(
            data, np.uint8, offset=struct.calcsize(HEADER_FORMAT) + samples.nbytes
        )
        if magic != MAGIC or len(packed) != n_high_bytes + -(-count * low_width // 8):
            raise ValueError("not a whole Elias-Fano sequence")
        return cls(
            count, low_width, samples, packed[:n_high_bytes], packed[n_high_bytes:]
        )


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
