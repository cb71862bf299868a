"""Word shingles of a text as 64-bit hashes, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

#: A-Z to a-z; the six white-space characters 0x20 and 0x09-0x0D part the words.
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of ``text``, as sorted hashes.

    A text with fewer words is one shingle; a text without words, or NULL, has
    none.
    """
    found = words(text) if text else []
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(width, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        out *= _STEP
        out += each[k : len(found) - width + 1 + k]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return np.unique(out)
