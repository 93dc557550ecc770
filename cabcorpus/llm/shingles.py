"""Word shingles as sets of 64-bit hashes, and their min-hashes, in numpy.

Words are what white space separates, in lower case.  A shingle is ``WIDTH``
words in a row; a text of fewer words is one shingle, and a blank text has
none.  Hashes depend on the bytes only, so all tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np

WIDTH = 5
SIMILARITY = 0.8

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CHUNK_BYTES = 2 ** 19


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    def run(base: int) -> np.ndarray:
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, dtype=np.uint64)]))
    return run(_BASE), run(pow(_BASE, -1, 2 ** 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def hashed(data: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of some texts in word order, and where each text's begin."""
    joined = np.frombuffer(b"\n".join([b"", *data, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(joined > 32))  # white space to word and back, in turn
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    power, inverse = powers(max(_CHUNK_BYTES * 2, 2 ** int(len(joined)).bit_length()))
    sums = np.cumsum((joined + np.uint64(1)) * power[:len(joined)])
    words = mixed((sums[ends - 1] - sums[starts - 1]) * inverse[starts])

    text_ends = np.cumsum([len(d) + 1 for d in data])
    offsets = np.searchsorted(starts, np.concatenate([[0], text_ends]), side="right" if not len(data) else "left")
    counts = np.diff(offsets)
    first, last = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        total = total * _STEP + np.where(at + k < last, padded[k:k + len(words)], np.uint64(0))
    whole = (at + width <= last) | (at == first)
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(1, counts - width + 1), 0))])


def shingles(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of consecutive texts: the shingle hashes of the group (with
    repeats) and the offsets at which its texts begin and end."""
    group, size = [], 0
    for text in texts:
        data = (text or "").lower().encode("utf-8", "replace")
        if group and size + len(data) > _CHUNK_BYTES:
            yield hashed(group)
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield hashed(group)


def distinct(hashes: np.ndarray) -> np.ndarray:
    own = np.sort(hashes)
    return own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for hashes, offsets in shingles(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield distinct(hashes[a:b])


def set_key(elements: np.ndarray) -> bytes:
    """16 bytes that two texts share exactly if their shingle sets are equal."""
    return blake2b(elements.tobytes(), digest_size=16).digest()


def sketches(texts: list[str | None], n: int, seed: int = 1) -> Iterator[tuple[bytes, np.ndarray]]:
    """The set key and ``n`` min-hashes of each text.

    A min-hash is a sampled shingle: for a random order of all shingles, the
    first one in the set.  Two sets agree on one with a probability equal to
    their Jaccard similarity.  A blank text gets zeros.
    """
    factors, shifts = _orders(n, seed)
    for hashes, offsets in shingles(texts):
        filled = np.flatnonzero(np.diff(offsets))
        lowest = np.zeros((len(offsets) - 1, n), dtype=np.uint64)
        if len(filled):
            for k in range(n):
                lowest[filled, k] = np.minimum.reduceat(mixed_once(hashes ^ shifts[k]) * factors[k], offsets[filled])
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            yield set_key(distinct(hashes[a:b])), lowest[i]


def mixed_once(h: np.ndarray) -> np.ndarray:
    h = h * _STEP
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _orders(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return (random.integers(1, 2 ** 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            random.integers(1, 2 ** 63, n, dtype=np.uint64))
