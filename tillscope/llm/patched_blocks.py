"""Patched frame-of-reference (PFOR) encoding for blocks of 256 unsigned 32-bit integers.

A block stores its values as deltas from their minimum, at a bit width that fits a chosen percentile of them. The rest
are exceptions, whose high bits are stored separately and patched in during decoding. The block layout is:

- the minimum, as 4 little-endian bytes;
- one byte each for the bit width, the number of exceptions and the width of their high bits;
- the low bits, as one 32-byte bit plane per bit, least significant first;
- one byte per exception, holding its position in the block;
- the exceptions' high bits, as one bit plane per bit, each padded to a byte boundary.

Within a bit plane, the first value maps to the most significant bit of the first byte.
"""

from math import ceil

import numpy as np

BLOCK_SIZE = 256

_HEADER_BYTES = 7


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _to_bit_planes(values: np.ndarray, n_bits: int) -> np.ndarray:
    planes = np.empty((len(values), n_bits, values.shape[1] // 8), np.uint8)
    for bit in range(n_bits):
        if bit % 8 == 0:
            byte_values = (values >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte_values & (1 << bit % 8)).reshape(
            len(values), -1
        )
    return planes.reshape(len(values), -1)


def _from_bit_planes(planes: np.ndarray) -> np.ndarray:
    n_blocks, n_bits, plane_bytes = planes.shape
    values = np.zeros(n_blocks * plane_bytes * 8, np.uint32)
    for start_bit in range(0, n_bits, 8):
        byte_values = np.zeros(len(values), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, n_bits)):
            byte_values += np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        values |= byte_values.astype(np.uint32) << start_bit
    return values.reshape(n_blocks, -1)


def _used_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask of the non-padding bytes for each of the four sections, padded to the same size across blocks."""
    widths, exception_counts, high_widths = (
        headers[:, offset, None, None].astype(int) for offset in range(4, _HEADER_BYTES)
    )
    high_plane_bytes = ceil(exception_counts.max() / 8)
    return [
        np.ones(headers.shape, bool),
        (np.arange(widths.max())[:, None] < widths) & np.ones(BLOCK_SIZE // 8, bool),
        np.arange(8 * high_plane_bytes) < exception_counts[:, 0],
        (np.arange(high_widths.max())[:, None] < high_widths)
        & (8 * np.arange(high_plane_bytes) < exception_counts),
    ]


def _concat_sections(sections: list[np.ndarray]) -> np.ndarray:
    return np.hstack([section.reshape(len(section), -1) for section in sections])


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more blocks and return their bytes and sizes. A partial block is padded with its last value."""
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, max(ceil(percentile / 100 * BLOCK_SIZE) - 1, 0)] - minima
    )
    high_widths = _bit_lengths(sorted_blocks[:, -1] - minima) - widths
    deltas = blocks - minima[:, None]
    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    minimum_bytes = minima.astype("<u4").view(np.uint8).reshape(-1, 4)
    headers = np.column_stack(
        [minimum_bytes, widths, exception_counts.astype(np.uint8), high_widths]
    )
    masks = _used_byte_masks(headers)
    exception_positions = np.zeros(masks[2].shape, np.uint8)
    exception_bits = np.zeros(masks[2].shape, np.uint32)
    exception_positions[masks[2]], exception_bits[masks[2]] = (
        positions,
        high_bits[block_indices, positions],
    )
    sections = [
        headers,
        _to_bit_planes(deltas, widths.max()),
        exception_positions,
        _to_bit_planes(exception_bits, high_widths.max()),
    ]
    is_used = _concat_sections(masks)
    return _concat_sections(sections)[is_used], np.count_nonzero(is_used, axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values of one or more consecutive blocks, given their bytes and each block's start offset."""
    headers = data[block_offsets[:, None] + np.arange(_HEADER_BYTES)]
    masks = _used_byte_masks(headers)
    is_used = _concat_sections(masks)
    padded = np.zeros(is_used.shape, np.uint8)
    padded[is_used] = data
    sections = np.split(
        padded, np.cumsum([mask[0].size for mask in masks[:-1]]), axis=1
    )
    _, low_planes, exception_positions, high_planes = (
        section.reshape(mask.shape)
        for section, mask in zip(sections, masks, strict=True)
    )

    deltas = _from_bit_planes(low_planes)
    block_indices = np.repeat(np.arange(len(block_offsets)), headers[:, 5])
    deltas[block_indices, exception_positions[masks[2]]] |= (
        _from_bit_planes(high_planes)[masks[2]] << headers[block_indices, 4]
    )
    return (deltas + np.ascontiguousarray(headers[:, :4]).view("<u4")).ravel()
