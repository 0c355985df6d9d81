"""CRC-32C of many byte strings at once, and the masked form that record files store."""

from __future__ import annotations

import functools

import numpy as np

_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8


@functools.cache
def _byte_tables() -> np.ndarray:
    """Row k: the checksum state that each byte leaves when k zero bytes follow it."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(_POLYNOMIAL), state >> 1)
    rows = [state]
    for _ in range(7):
        rows.append(rows[0][rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    return np.array(rows, dtype=np.uint32)


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    return (tables[0][state & 0xFF] ^ tables[1][state >> 8 & 0xFF]
            ^ tables[2][state >> 16 & 0xFF] ^ tables[3][state >> 24])


@functools.cache
def _skip_tables(level: int) -> np.ndarray:
    """What 8 * 2**level zero bytes make of each byte of a state."""
    if level:
        return np.array([_apply(_skip_tables(level - 1), row) for row in _skip_tables(level - 1)])
    rows = np.array([np.arange(256, dtype=np.uint32) << (8 * k) for k in range(4)], dtype=np.uint32)
    for _ in range(8):
        rows = _byte_tables()[0][rows & 0xFF] ^ (rows >> 8)
    return rows


def crc32c(texts: list[bytes]) -> np.ndarray:
    """The CRC-32C of each byte string, which must have at least 4 bytes.

    Each string becomes 8-byte words whose states are computed together; then neighbouring
    states are joined pairwise until each string has one.
    """
    if not texts:
        return np.empty(0, np.uint32)
    # Starting from all ones equals inverting the first four bytes; leading zeros change nothing.
    padded = b"".join(part for t in texts for part in
                      (bytes(-len(t) % 8), bytes(255 - b for b in t[:4]), t[4:]))
    words = np.frombuffer(padded, np.uint8).reshape(-1, 8)
    state = np.zeros(len(words), np.uint32)
    for k in range(8):
        state ^= _byte_tables()[7 - k][words[:, k]]
    count = np.array([(len(t) + 7) // 8 for t in texts])
    level = 0
    while count.max() > 1:
        odd = count % 2
        joined = (count + odd) // 2
        before = np.cumsum(2 * joined) - 2 * joined + odd - (np.cumsum(count) - count)
        even = np.zeros(2 * joined.sum(), np.uint32)
        even[np.arange(len(state)) + np.repeat(before, count)] = state
        state = _apply(_skip_tables(level), even[0::2]) ^ even[1::2]
        count, level = joined, level + 1
    return state ^ np.uint32(0xFFFFFFFF)


def masked_crc32c(texts: list[bytes]) -> np.ndarray:
    """Checksums rotated and shifted, so that a checksum of stored checksums stays meaningful."""
    crc = crc32c(texts)
    return (crc >> 15 | crc << 17) + np.uint32(_MASK_DELTA)
