"""Word shingling and set sketches (fingerprints, MinHash signatures and parity bitmaps)."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from ordertrail.llm.words import WHITESPACE_WORD_PATTERN, hash_words, split_words

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature array<int>, parity binary"
)

_PARITY_BITS_PER_SHINGLE = 4
_SHINGLE_BATCH_SIZE = 1024

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words has one shingle. A text with no words has none.
    """
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    for hashes in words.by_text(hash_words(words.vocabulary)):
        window_size = min(width, len(hashes))
        count = len(hashes) - window_size + 1
        shingles = hashes[:count]
        for offset in range(1, window_size):
            shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + hashes[
                offset : offset + count
            ]
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def sketch_texts(texts: pa.Array, width: int, minhashes: int, seed: int) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets share a 128-bit fingerprint."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=minhashes, dtype=np.uint32)
        | 1
    )
    sets = list(shingle_sets(texts, width))
    signatures = np.concatenate(
        [_minhash_signature(shingles, multipliers) for shingles in sets]
    )
    return [
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * minhashes, signatures.view(np.int32)
        ),
        [_parity_bitmap(shingles) for shingles in sets],
    ]


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each permutation ``x * multiplier mod 2^32``."""
    hashes = (shingles >> 32).astype(np.uint32)
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle toggles one bit."""
    n_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    bucket_counts = np.bincount(
        shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1).tobytes()


def find_candidate_pairs(
    sizes: np.ndarray, bitmaps: list[bytes], groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return cross-group index pairs that may meet the Jaccard threshold, closest first.

    Sets must be sorted by ascending size. Shared shingles cancel in the XOR of two parity bitmaps,
    so its popcount is a lower bound on the symmetric difference and there are no false negatives
    (Sandes et al., "Bitmap Filter", 2017). The longer bitmap is XOR-folded to match the shorter.
    """
    max_distance = (1 - threshold) / (1 + threshold)
    ends = np.searchsorted(
        sizes * threshold.numerator, sizes * threshold.denominator, "right"
    )
    pairs = [np.empty((0, 2), int)]
    distances = [np.empty(0)]
    folded = np.empty((0, 0), np.uint64)
    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 : ends[i]] != groups[i])
        if not len(candidates):
            continue
        if (length := len(bitmaps[i]) // 8) != folded.shape[1]:
            folded = np.zeros((len(sizes), length), np.uint64)
            folded[i:] = [_fold_bitmap(bitmap, length) for bitmap in bitmaps[i:]]
        hamming = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[i]
        within_bound = (
            hamming * max_distance.denominator <= size_sums * max_distance.numerator
        )
        pairs.append(
            np.column_stack([np.full(within_bound.sum(), i), candidates[within_bound]])
        )
        distances.append(hamming[within_bound] / size_sums[within_bound])
    return np.concatenate(pairs)[np.argsort(np.concatenate(distances), kind="stable")]


def _fold_bitmap(bitmap: bytes, length: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, length))


def are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)
