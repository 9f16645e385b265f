"""Circulant MinHash signatures and exact set comparison, on numpy arrays.

Classic MinHash draws one random permutation per signature coordinate. Here two
permutations of the 2^32 slots give all of them: the first scatters the
shingles over the circle, the second ranks the slots, and coordinate ``k`` uses
the same ranking turned ``k`` steps around the circle.
"""

from __future__ import annotations

import numpy as np
import xxhash

from sparkmine.llm.words import hash_words, mix, ngram_hashes

_TURN = 0x9E3779B9
_CHUNK = 1 << 15


def shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z taken as a-z.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = hash_words(text.lower().split())
    if not len(hashes):
        return hashes
    return np.unique(ngram_hashes(hashes, min(words_per_shingle, len(hashes))))


def _rank_slots(slots: np.ndarray, spare: np.ndarray) -> None:
    """The second permutation, in place: a one-to-one scramble of 32-bit slots."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(slots, np.uint32(shift), out=spare)
        np.bitwise_xor(slots, spare, out=slots)
        np.multiply(slots, np.uint32(factor), out=slots)


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """``len(sets) x coordinates`` minima; the sets must not be empty."""
    out = np.full((len(sets), coordinates), 0xFFFFFFFF, np.uint32)
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    slots = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(slots), _CHUNK):
        part, own = slots[at:at + _CHUNK], owner[at:at + _CHUNK]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        rows = own[starts]
        turned, spare = np.empty_like(part), np.empty_like(part)
        for k in range(coordinates):
            np.add(part, np.uint32(k * _TURN & 0xFFFFFFFF), out=turned)
            _rank_slots(turned, spare)
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(turned, starts))
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of coordinates; the band's number is part of the key."""
    rows = signature.shape[1] // bands
    parts = signature.astype(np.uint64).reshape(len(signature), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(rows):
        keys = mix(keys * np.uint64(0x100000001B3) + parts[:, :, j])
    return keys


def set_digest(hashes: np.ndarray) -> bytes:
    """128-bit digest that equal shingle sets share."""
    return xxhash.xxh3_128_digest(hashes.tobytes())


def linked(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Whether the sets' Jaccard similarity is at least ``min_percent`` percent, exactly."""
    if 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= min_percent * (len(a) + len(b) - common)


def spanning_links(ids: list[int], sets: list[np.ndarray], groups: list[int],
                   min_percent: int) -> list[tuple[int, int]]:
    """Links that join all of these sets which similar pairs join, one per merge.

    Members of the same group count as joined already. All intersections come
    from one product of the sets' membership matrix with itself, taken in
    column blocks; shingles that only one set holds are left out.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    values, inverse, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    column = np.cumsum(held > 1) - 1
    keep = held[inverse] > 1
    owner, column = owner[keep], column[inverse[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float64)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        block = np.zeros((n, width), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    similar = 100 * common >= min_percent * (sizes[:, None] + sizes[None, :] - common)
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    first: dict[int, int] = {}
    for i, group in enumerate(groups):
        root[i] = find(first.setdefault(group, i))
    links = []
    for i, j in np.argwhere(np.triu(similar, 1)):
        a, b = find(int(i)), find(int(j))
        if a != b:
            root[b] = a
            links.append((ids[i], ids[j]))
    return links
