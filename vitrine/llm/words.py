"""Words of a text and hashes of word windows, vectorised for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, which is what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

PIECE_BYTES = 1 << 20
SEPARATORS = " \t\n\x0b\x0c\r"
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def as_bytes(text: str | bytes | None) -> bytes:
    if text is None:
        return b""
    return text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass")


def word_lists(text: str | bytes | None) -> Iterator[list[bytes]]:
    """The words in order, in lists that cover about ``PIECE_BYTES`` of text each."""
    data, start = as_bytes(text), 0
    while len(data) - start > PIECE_BYTES:
        stop = start + PIECE_BYTES
        while stop < len(data) and data[stop] not in b" \t\n\x0b\x0c\r":
            stop += 1
        yield data[start:stop].split()
        start = stop
    yield data[start:].split()


class WordTable(dict):
    """Remembers a value per word; a full table still answers but learns no new words.

    Worker processes live on and keep the table of every step they took part in, about 150 bytes a word.
    Only values that cost much to find again are worth a larger ``limit``.
    """

    def __init__(self, value=xxhash.xxh3_64_intdigest, limit: int = 60_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, word: bytes):
        found = self.value(word)
        if len(self) < self.limit:
            self[word] = found
        return found


_plain = WordTable()


def word_hashes(text: str | bytes | None, table: WordTable = _plain) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    parts = [np.fromiter(map(table.__getitem__, words), np.uint64, len(words)) for words in word_lists(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(hashes: np.ndarray, width: int, factor: int = FIRST) -> np.ndarray:
    """A hash for every ``width`` consecutive entries; empty if there are fewer.

    Windows of 1, 2, 4, ... entries are joined to the wanted width, so the cost grows with
    its logarithm.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out, covered = None, 0
    power, span, left = hashes, 1, width
    n = len(hashes) - width + 1
    while left:
        if left & 1:
            piece = power[covered:covered + n]
            out = piece.copy() if out is None else out * np.uint64(pow(factor, span, 1 << 64)) + piece
            covered += span
        left >>= 1
        if left:
            power = power[:-span] * np.uint64(pow(factor, span, 1 << 64)) + power[span:]
            span *= 2
    return out


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective mix of 64-bit values, a different one for each seed."""
    out = (values ^ np.uint64((seed * SECOND + FIRST) % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(29)
    return out


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(values).view(np.int64)
