"""Near-duplicate clustering within a training sample, using MinHash.

The fraction of matching positions in two signatures estimates the Jaccard similarity of the texts'
shingles. This detects near-duplicates even when one word in twenty differs, at which point their
SimHash fingerprints are too far apart to match.
"""

from itertools import islice

import numpy as np
from xxhash import xxh32_intdigest

NUM_PERMUTATIONS = 128

_SHINGLE_WORDS = 3
_MIN_SIMILARITY = 0.5
_SHINGLE_BATCH_SIZE = 1 << 11
# Multiplying by an odd number permutes the 32-bit hashes.
_HASH_MULTIPLIERS = np.array(
    [xxh32_intdigest(b"", seed) | 1 for seed in range(NUM_PERMUTATIONS)], "<u4"
)


def signature(text: str) -> bytes:
    """Compute a text's MinHash signature. A short text is treated as a single shingle."""
    words = text.encode().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(_SHINGLE_WORDS, len(words)))
    )
    hashes = np.fromiter(map(xxh32_intdigest, map(b" ".join, zip(*shifted))), "<u4")
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, "<u4")
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = np.outer(
            hashes[start : start + _SHINGLE_BATCH_SIZE], _HASH_MULTIPLIERS
        )
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.tobytes()


def cluster_near_duplicates(signatures: list[bytes]) -> np.ndarray:
    """Return a cluster id for each signature, independent of input order.

    Signatures are bucketed by LSH bands of two hashes. Each is compared only with the first in its
    bucket, and their clusters are merged if at least half their hashes match. This avoids
    all-pairs comparison within large sets of duplicates.
    """
    hashes = np.frombuffer(b"".join(signatures), "<u4").reshape(-1, NUM_PERMUTATIONS)
    hashes, inverse = np.unique(hashes, axis=0, return_inverse=True)
    clusters = np.arange(len(hashes))
    for band in hashes.view("<u8").T:
        _, first_indices, bucket = np.unique(
            band, return_index=True, return_inverse=True
        )
        representatives = first_indices[bucket]
        candidates = np.flatnonzero(clusters != clusters[representatives])
        matches = candidates[
            (hashes[candidates] == hashes[representatives[candidates]]).mean(axis=1)
            >= _MIN_SIMILARITY
        ]
        _merge(clusters, matches, representatives[matches])
    return clusters[inverse.ravel()]


def _merge(clusters: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the clusters of each ``a``, ``b`` pair in place, using the smallest member as id."""
    while (clusters[a] != clusters[b]).any():
        lower, higher = np.sort([clusters[a], clusters[b]], axis=0)
        np.minimum.at(clusters, higher, lower)
        while (clusters[clusters] != clusters).any():
            clusters[:] = clusters[clusters]
