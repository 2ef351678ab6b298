"""CRC-32C (Castagnoli) checksums of many byte strings at once, with numpy."""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0x82F63B78
_ONES = np.uint32(0xFFFFFFFF)


def _byte_tables() -> np.ndarray:
    """tables[k][v]: the checksum state after byte v and k zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(_POLYNOMIAL), first >> 1)
    tables = [first]
    for _ in range(3):
        tables.append((tables[-1] >> 8) ^ first[tables[-1] & 255])
    return np.array(tables, dtype=np.uint32)


_TABLES = _byte_tables()


def _advance(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    """States after the little-endian 32-bit ``words`` (one row per step, one column per state)."""
    one, two, three, four = _TABLES
    for word in words:
        x = state ^ word
        state = four[x & 255] ^ three[(x >> 8) & 255] ^ two[(x >> 16) & 255] ^ one[x >> 24]
    return state


def crc32c(payloads: list[bytes], block: int = 1024) -> np.ndarray:
    """The checksum of each payload of four or more bytes.

    All payloads are cut into blocks that advance side by side; then each payload's
    blocks are combined, which takes a few table lookups per block. ``block`` is a
    multiple of four.
    """
    if not payloads:
        return np.zeros(0, np.uint32)
    counts = [-(-len(x) // block) for x in payloads]
    data = np.frombuffer(b"".join(y for x, n in zip(payloads, counts, strict=True) for y in (bytes(n * block - len(x)), x)),
                         np.uint8).copy()
    ends = np.cumsum(counts) * block
    starts = ends - np.array([len(x) for x in payloads])
    data[(starts[:, None] + np.arange(4)).ravel()] ^= 255  # a checksum starts from all ones; zeros in front change nothing
    parts = _advance(np.zeros(sum(counts), np.uint32), np.ascontiguousarray(data.view("<u4").reshape(-1, block // 4).T))
    shifted = np.array([_advance(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), np.zeros((block // 4, 1), np.uint32))
                        for k in range(4)]).tolist() if max(counts) > 1 else None
    parts, found, at = parts.tolist(), [], 0
    for n in counts:
        state = parts[at]
        for part in parts[at + 1:at + n]:
            state = (shifted[0][state & 255] ^ shifted[1][state >> 8 & 255] ^ shifted[2][state >> 16 & 255]
                     ^ shifted[3][state >> 24] ^ part)
        found.append(state)
        at += n
    return np.array(found, np.uint32) ^ _ONES


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums as record files store them, so that data that holds checksums can itself be checked."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(0xA282EAD8)
