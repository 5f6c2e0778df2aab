"""Words of UTF-8 texts as 64-bit hashes, computed with NumPy on whole texts.

A word is, unless other separators are named, a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; ``A`` to ``Z`` count as ``a`` to ``z``. Equal words have equal hashes in
every task and session, so hashes can be joined, counted and stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 20

# What separates words, by byte.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# White space, control characters and ASCII punctuation: words of letters and digits.
PUNCTUATION = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
_random = np.random.Generator(np.random.PCG64(20231))
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACE_VALUES = _random.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2**64; at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 12), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _piece_hashes(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = separators[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])


def word_hashes(text: bytes | memoryview, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The hash of each word of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= PIECE_BYTES:
        return _piece_hashes(data, separators) if len(data) else np.zeros(0, np.uint64)
    cuts = [0]
    while cuts[-1] < len(data):
        at = cuts[-1] + PIECE_BYTES
        while at < len(data) and not separators[data[at]]:
            after = np.flatnonzero(separators[data[at : at + PIECE_BYTES]])
            at += int(after[0]) if len(after) else PIECE_BYTES
        cuts.append(min(at, len(data)))
    return np.concatenate([_piece_hashes(data[a:b], separators) for a, b in zip(cuts, cuts[1:])])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every window of ``n`` words, in order (none if there are fewer words)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(n):
        total += words[place : place + count] * _PLACE_VALUES[place]
    return mix(total)


def shingle_set(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct ``n``-word shingle hashes; fewer words form one shingle, none give none."""
    if 0 < len(words) < n:
        return ngram_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(ngram_hashes(words, n))


def utf8_texts(column: pa.Array) -> Iterator[memoryview]:
    """The bytes of each string of an Arrow column without copying; null gives no bytes."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    view = memoryview(data) if data is not None else memoryview(b"")
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield view[start:end]
