"""Sets of word shingles, hashed for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHINGLE = 5
_RNG = np.random.default_rng(20)
_PLACES = _RNG.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _RNG.integers(1, 2 ** 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: a hash of each, the number of its text, and its first byte and end
    in ``raw``, which holds the texts in UTF-8 with A-Z in lower case, each followed by a line end.
    ``begins`` is where each text begins."""

    hashes: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray
    raw: np.ndarray


def words_of(texts: list[str]) -> Words:
    """Words are what stands between spaces and the characters 9 to 13."""
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), np.uint8).copy()
    raw[(raw >= 65) & (raw <= 90)] += 32
    sizes = [len(t) if t.isascii() else len(t.encode("utf-8", "replace")) for t in texts]
    ends_of_texts = np.cumsum(np.array(sizes, np.int64) + 1)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edge = np.concatenate([[0], edge]) if len(inside) and inside[0] else edge
    starts, ends = edge[::2], edge[1::2]
    hashes = np.empty(0, np.uint64)
    if len(starts):
        length = ends - starts
        first = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(first, length)
        mixed = mix((raw[inside].astype(np.uint64) + np.uint64(1)) * _PLACES[place & 255] + (place >> 8).astype(np.uint64))
        hashes = mix(np.add.reduceat(mixed, first) + length.astype(np.uint64))
    return Words(hashes, np.searchsorted(ends_of_texts, starts, side="right"), starts, ends,
                 ends_of_texts - np.array(sizes, np.int64) - 1, raw)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other and sorted in each, and how many
    each text has. A text of fewer words than a shingle has one: all its words; one without words has
    none."""
    found = words_of(texts)
    words, owner = found.hashes, found.owner
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    padded = np.append(words, np.zeros(SHINGLE - 1, np.uint64))
    whole = sum((padded[k: k + len(words)] * _STEPS[k] for k in range(SHINGLE)), np.zeros(len(words), np.uint64))
    keep = np.arange(len(words)) + SHINGLE <= (first + counts)[owner]
    for t in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        a, n = first[t], counts[t]
        whole[a] = (words[a: a + n] * _STEPS[:n]).sum(dtype=np.uint64) + np.uint64(n)
        keep[a] = True
    hashes, owner = mix(whole[keep]), owner[keep]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))
