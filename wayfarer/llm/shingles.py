"""Hashed words and word shingles of whole texts, computed with numpy.

A word is a maximal run of bytes other than ASCII white space; ASCII capitals
are lowered.  A word's 64-bit hash depends on its bytes alone, so any two
tasks agree on it.  Texts of any length are read in blocks cut between words,
which bounds the memory a very long text takes.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective finaliser: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


POWERS = _powers(BASE, BLOCK + 1)
INVERSE = _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def _block_hashes(data: bytes, prefix: int | None = None) -> np.ndarray:
    """Hashes of the words of one block, or of their first ``prefix`` bytes:
    differences of a running polynomial sum, shifted back to the word's start."""
    codes = np.frombuffer(data, np.uint8)
    gap = np.ones(len(codes) + 2, bool)
    gap[1:-1] = SPACE[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    end = np.minimum(end, start + prefix) if prefix else end
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * POWERS[:len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * INVERSE[start] + (end - start).astype(np.uint64))


def _blocks(data: bytes):
    """Blocks of at most BLOCK bytes that end at white space; a longer word
    is a block of its own, cut into equal pieces by the caller."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            cut = max(data.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut < at:
                while end < len(data) and not SPACE[data[end]]:
                    end += 1
            else:
                end = cut + 1
        yield data[at:end]
        at = end


def _long_word_hash(word: bytes) -> np.ndarray:
    """One hash for a word longer than a block, folded piece by piece."""
    h = np.array([len(word)], np.uint64)
    for i in range(0, len(word), BLOCK):
        codes = np.frombuffer(word[i:i + BLOCK], np.uint8)
        h = mix(h * np.uint64(BASE) + ((codes + np.uint64(1)) * POWERS[:len(codes)]).sum(dtype=np.uint64))
    return h


def word_hashes(data: bytes | None, prefix: int | None = None, lower: bool = True) -> np.ndarray:
    """The 64-bit hashes of a text's words, in order; none for null or blank.
    With ``prefix``, the hashes of the words' first bytes; without ``lower``,
    capitals stay apart."""
    if not data:
        return np.empty(0, np.uint64)
    data = data.lower() if lower else data
    if len(data) <= BLOCK:
        return _block_hashes(data, prefix)
    return np.concatenate([_block_hashes(b, prefix) if len(b) <= BLOCK else _long_word_hash(b.strip()[:prefix])
                           for b in _blocks(data)])


def sequences(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n]
    for i in range(1, width):
        h = h * np.uint64(BASE) + words[i:i + n]
    return mix(h)


def shingle_set(data: bytes | None, width: int) -> np.ndarray:
    """The distinct shingles of a text, sorted.  A text of fewer words is one
    shingle, its whole sequence; a text without words has none."""
    words = word_hashes(data)
    if not len(words):
        return words
    h = np.sort(sequences(words, min(width, len(words))))
    return h[np.append(True, h[1:] != h[:-1])]
