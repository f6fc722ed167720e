"""Sets of word shingles, and their circulant MinHash signatures.

The scheme is that of Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). A first
permutation scatters the elements. Coordinate k is then the least value that a second permutation, shifted circularly
by k, gives to any of them. So all values of one element lie side by side in a single table.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from deskbook.llm.batches import split_words

# Shingles are hashed into a universe of this many bits for the permutations. Sets are compared on all 64.
UNIVERSE_BITS = 22

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Texts are alike if their shingles of `width` words have a Jaccard similarity of `percent` or more.

    Two texts become candidates if all `band_rows` coordinates of any of the `bands` agree. With the defaults, a pair
    at 75% is missed about five times in a million, and a pair at 80% about five times in a hundred million.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes. A-Z are lower-cased, and white space parts words.

        A text with fewer words than `width` has them all as its one shingle, and a text without words has none.
        """
        words = split_words(pc.ascii_lower(texts))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[coded.indices.to_numpy()]
        shingles = _combine_hashes(
            sliding_window_view(np.pad(hashes, (0, self.width)), self.width)
        )
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start >= self.width:
                own = np.sort(shingles[start : end - self.width + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            else:
                sets.append(
                    _combine_hashes(hashes[None, start:end])
                    if end > start
                    else hashes[:0]
                )
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        scatter, shifted = _build_permutations(self.seed, self.bands * self.band_rows)
        places = scatter[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        least = np.full(shifted.shape[1], 1 << UNIVERSE_BITS, np.int32)
        for start in range(0, len(places), _SHINGLE_BATCH_SIZE):
            np.minimum(
                least,
                shifted[places[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=least,
            )
        return least

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set and band, a hash of the band's number and coordinates."""
        bands = np.array([self.signature(own) for own in sets], np.uint64).reshape(
            -1, self.bands, self.band_rows
        )
        return _combine_hashes(
            bands + (np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32))
        ).view(np.int64)

    def alike(self, shared, size, other_size):
        """Whether sets of these sizes that share so many shingles reach the threshold. Also for arrays and columns."""
        return (shared > 0) & (
            100 * shared >= self.percent * (size + other_size - shared)
        )


@lru_cache(maxsize=1)
def _build_permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and a view whose row i holds the second one at i + 1, i + 2, ... around the circle."""
    random = np.random.default_rng(seed)
    scatter, circle = (
        random.permutation(np.arange(1 << UNIVERSE_BITS, dtype=np.int32))
        for _ in range(2)
    )
    return scatter, sliding_window_view(
        np.concatenate([circle[1:], circle[:shifts]]), shifts
    )


def _combine_hashes(values: np.ndarray) -> np.ndarray:
    """One hash of each sequence along the last axis."""
    folded = np.zeros(values.shape[:-1], np.uint64)
    for place in range(values.shape[-1]):
        folded ^= values[..., place]
        folded *= _GOLDEN_RATIO
        folded ^= folded >> np.uint64(29)
    return folded
