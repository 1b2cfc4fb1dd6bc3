"""Vectorized CRC-32. Strings of equal length are stacked into a byte matrix and processed column by column."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wellcycle.llm.batches import to_byte_buffer

# The reflected CRC-32 polynomial used by zlib and Ethernet, and the initial and final XOR value.
POLYNOMIAL = np.uint32(0xEDB88320)
ALL_ONES = np.uint32(0xFFFFFFFF)
MIN_BLOCK_BYTES = 32


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * POLYNOMIAL)
    return table


CRC_TABLE = _build_crc_table()


def crc32_by_length(strings: pa.Array) -> np.ndarray:
    """Compute the unsigned CRC-32 of each string's bytes."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    checksums = np.zeros(len(strings), np.uint32)
    # Downcast the lengths because NumPy uses a linear-time radix sort for small integer types.
    sort_order = np.argsort(
        lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    for indices in (
        np.split(sort_order, np.flatnonzero(np.diff(lengths[sort_order])) + 1)
        if len(strings)
        else ()
    ):
        matrix = sliding_window_view(data, lengths[indices[0]])[offsets[indices]]
        checksums[indices] = (
            _update_crc_blockwise(np.full(len(indices), ALL_ONES), matrix) ^ ALL_ONES
        )
    return checksums


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC registers after updating each with its row of ``matrix``."""
    for column in np.ascontiguousarray(matrix.T):
        registers = CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _update_crc_blockwise(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``_update_crc`` in O(sqrt(width)) steps, since text without spaces can produce very long words.

    Rows are split into blocks whose CRCs are computed together, starting from zero. Because CRC is linear, the blocks
    can then be combined by advancing the register over a block of zeros and XORing in each block's CRC.
    """
    n_rows, width = matrix.shape
    block_size = max(1 << width.bit_length() // 2, MIN_BLOCK_BYTES)
    head, body = np.hsplit(matrix, [width % block_size])
    registers = _update_crc(registers, head)
    if body.size:
        blocks = body.reshape(-1, block_size)
        shift_tables = _build_shift_tables(block_size)
        for block_crcs in (
            _update_crc(np.zeros(len(blocks), np.uint32), blocks).reshape(n_rows, -1).T
        ):
            shifted = (
                table.take((registers >> 8 * byte).astype(np.uint8))
                for byte, table in enumerate(shift_tables)
            )
            registers = np.bitwise_xor.reduce([block_crcs, *shifted])
    return registers


def _build_shift_tables(n_zeros: int) -> np.ndarray:
    """Build four lookup tables, one per register byte, that advance a CRC register over ``n_zeros`` zero bytes."""
    registers = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
    )
    return _update_crc(registers, np.zeros((1, n_zeros), np.uint8)).reshape(4, 256)
