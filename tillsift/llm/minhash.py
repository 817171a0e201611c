"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from collections.abc import Container
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillsift.llm.batches import sizes_to_offsets, split_words

# Each signature chunk is a 64-bit integer that stores one symbol per byte.
CHUNK_SYMBOLS = 8

_NEGLIGIBLE_PROBABILITY = 1e-7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _symbol_mask(positions: Container[int]) -> int:
    return int.from_bytes(
        [255 * (i in positions) for i in range(CHUNK_SYMBOLS)], "little", signed=True
    )


@dataclass(frozen=True)
class MinHash:
    """Configuration and signature computation for b-bit MinHash over shingles of `shingle_words` words.

    Two shingle sets are similar if their Jaccard similarity is at least `similarity_pct` percent.

    A signature has `chunks` chunks (LSH bands) of eight symbols, each holding `bits` bits of one minimum hash. Two
    signatures are a candidate pair if they differ in at most `chunk_errors` symbols of at least one chunk.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    chunks: int = 16
    bits: int = 8
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.chunks) < 1
            or not 1 <= self.similarity_pct <= 100
        ):
            raise ValueError(
                "shingle_words and chunks must be positive, and similarity_pct from 1 to 100"
            )
        if not 1 <= self.bits <= 8 or not 0 <= self.chunk_errors < CHUNK_SYMBOLS:
            raise ValueError(
                f"bits must be from 1 to 8, and chunk_errors below {CHUNK_SYMBOLS}"
            )

    @property
    def guaranteed_distance(self) -> int:
        """Maximum Hamming distance, in symbols, at which the pigeonhole principle guarantees a candidate pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """False negative probability for two sets exactly at the threshold. It drops quickly as similarity rises."""
        return (1 - self._at_most(CHUNK_SYMBOLS)[self.chunk_errors]) ** self.chunks

    @property
    def plausible_distance(self) -> int:
        """Hamming distance above which a candidate pair is pruned without comparing its shingle sets."""
        cdf = self._at_most(self.chunks * CHUNK_SYMBOLS)
        return max(
            self.guaranteed_distance,
            sum(prob < 1 - _NEGLIGIBLE_PROBABILITY for prob in cdf),
        )

    def _at_most(self, n_symbols: int) -> list[float]:
        """Return the binomial CDF of the mismatch count among `n_symbols` symbols, for sets at the threshold."""
        p = (1 - self.similarity_pct / 100) * (1 - 2**-self.bits)
        return list(
            accumulate(
                comb(n_symbols, k) * p**k * (1 - p) ** (n_symbols - k)
                for k in range(n_symbols + 1)
            )
        )

    def error_masks(self) -> list[int]:
        """Return one bitmask per combination of symbol positions allowed to differ within a chunk."""
        return [
            ~_symbol_mask(positions)
            for positions in combinations(range(CHUNK_SYMBOLS), self.chunk_errors)
        ]

    def error_masks_by_part(self) -> dict[int, list[int]]:
        """Group error masks by the mask of the first chunk part they leave intact, out of `chunk_errors` + 1 parts."""
        n_parts = self.chunk_errors + 1
        parts = {
            _symbol_mask(
                range(CHUNK_SYMBOLS * i // n_parts, CHUNK_SYMBOLS * (i + 1) // n_parts)
            ): []
            for i in range(n_parts)
        }
        for mask in self.error_masks():
            parts[next(part for part in parts if mask & part == part)].append(mask)
        return parts

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `shingle_words` words yields one shingle of all its words, or none if it has no words.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
        )
        word_hashes = vocab_hashes[words.indices.to_numpy()]
        return [
            self._shingle_set(word_hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]

    def _shingle_set(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1].copy()
        for i in range(1, width):
            shingles = (
                shingles ^ shingles >> np.uint64(31)
            ) * _HASH_MULTIPLIER + word_hashes[i : i + len(shingles)]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of signature chunks per shingle set. The signature of an empty set is not meaningful."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        symbols = np.zeros((len(sets), self.chunks * CHUNK_SYMBOLS), np.uint8)
        permuted = np.empty_like(values)
        for i in range(symbols.shape[1]):
            # Multiplying by an odd number permutes the 32-bit integers.
            np.multiply(
                values, np.uint32(xxhash.xxh32_intdigest(b"", i) | 1), out=permuted
            )
            symbols[sizes > 0, i] = np.minimum.reduceat(
                permuted, starts
            ) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        return symbols.view("<i8")
