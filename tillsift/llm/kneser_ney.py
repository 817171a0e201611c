"""Character n-gram language models with interpolated Kneser-Ney smoothing, trained with Spark.

The formulas are from Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
A character is a UTF-16 code unit, so a 4-gram packs into one 64-bit integer, with its last character in the high bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import skew_aware_join
from tillsift.llm.batches import sizes_to_offsets

ORDER = 4
ALPHABET_SIZE = 2**16

_GRAMS_PER_BLOCK = 2 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases characters and maps whitespace to a space and digits to zero."""
    characters = map(chr, range(ALPHABET_SIZE))
    normalized = (
        " " if char.isspace() else "0" if char.isdecimal() else char.lower()[0]
        for char in characters
    )
    return np.fromiter(map(ord, normalized), "<u2", ALPHABET_SIZE)


def iter_ngram_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Yield the n-gram ending at each character of `texts`, in bounded blocks. Texts are left-padded with spaces.

    Each block includes its segment offsets and the index of the text each segment came from.
    """
    segments, text_indices, block_size = [], [], 0
    for text_index, text in enumerate(texts):
        units = _build_normalization_table()[
            np.frombuffer((" " * (ORDER - 1) + text.as_py()).encode("utf-16-le"), "<u2")
        ]
        for start in range(0, len(units) - ORDER + 1, _GRAMS_PER_BLOCK):
            count = min(len(units) - ORDER + 1 - start, _GRAMS_PER_BLOCK)
            segments.append(
                np.ndarray(count, "<u8", units[start:], strides=units.strides)
            )
            text_indices.append(text_index)
            block_size += count
            if block_size >= _GRAMS_PER_BLOCK:
                yield np.concatenate(segments), sizes_to_offsets(
                    [*map(len, segments)]
                ), text_indices
                segments, text_indices, block_size = [], [], 0
    if segments:
        yield np.concatenate(segments), sizes_to_offsets(
            [*map(len, segments)]
        ), text_indices


def _hashed(ngrams: np.ndarray, order: np.ndarray | int) -> np.ndarray:
    return ngrams * _HASH_MULTIPLIER + np.asarray(order, np.uint64)


def _ngram_context(ngrams: np.ndarray, order: np.ndarray | int) -> np.ndarray:
    return ngrams % np.uint64(ALPHABET_SIZE) ** (
        np.asarray(order, np.uint64) - np.uint64(1)
    )


@dataclass(frozen=True)
class _SortedTable:
    """A lookup table keyed by hash and queried with binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> "_SortedTable":
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or zero if it is missing."""
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their sum per context. The remaining mass backs off to the lower order."""

    by_gram: _SortedTable
    by_context: _SortedTable

    @classmethod
    def of(
        cls, ngrams: np.ndarray, orders: np.ndarray, weights: np.ndarray
    ) -> "CharacterModel":
        contexts = _hashed(_ngram_context(ngrams, orders), orders)
        return cls(
            _SortedTable.of_sums(_hashed(ngrams, orders), weights),
            _SortedTable.of_sums(contexts, weights),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order in range(1, ORDER + 1):
            suffix = ngrams >> np.uint64(16 * (ORDER - order))
            backoff_weight = 1 - self.by_context.get(
                _hashed(_ngram_context(suffix, order), order)
            )
            probability = (
                self.by_gram.get(_hashed(suffix, order)) + backoff_weight * probability
            )
        return -np.log2(probability)


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per `lang` from the `count` of each `gram`, which may be split across several rows.

    Statistics are computed before pruning. Each language then gets an equal share of `max_ngrams` for its most frequent
    n-grams, and the pruned probability mass backs off to the lower order. This bounds the data collected and broadcast.
    """
    top_order = counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("count").alias("frequency")
    )
    levels = [checkpoint(top_order).withColumn("order", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        by_suffix = levels[-1].groupBy(
            "lang", F.shiftrightunsigned("gram", 16).alias("gram")
        )
        level = by_suffix.agg(
            F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        )
        levels.append(level.withColumn("order", F.lit(order)))
    ngrams = checkpoint(
        reduce(DataFrame.unionByName, levels).withColumn(
            "tier", F.expr("int(4 * log2(frequency))")
        )
    )
    max_per_language = max_ngrams // max(1, ngrams.select("lang").distinct().count())

    by_order = Window.partitionBy("lang", "order")
    by_tier_desc = Window.partitionBy("lang").orderBy(F.desc("tier"))
    n1, n2 = (
        F.greatest(F.sum(name).over(by_order), F.lit(1)) for name in ("once", "twice")
    )
    tiers = (
        ngrams.groupBy("lang", "order", "tier")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(count = 1) AS once"),
            F.expr("count_if(count = 2) AS twice"),
        )
        .withColumns(
            {"discount": n1 / (n1 + 2 * n2), "stored": F.sum("size").over(by_tier_desc)}
        )
        .filter(f"stored <= {max_per_language}")
        .select("lang", "order", "tier", "discount")
    )
    # The alphabet size bounds the n-grams per context, and so the size of each window partition.
    by_context = Window.partitionBy(
        "lang", "order", F.expr("gram & (shiftleft(1L, 16 * (order - 1)) - 1)")
    )
    weight_table = (
        skew_aware_join(
            ngrams.withColumn("total", F.sum("count").over(by_context)),
            tiers,
            ["lang", "order", "tier"],
        )
        .selectExpr("lang", "gram", "order", "(count - discount) / total AS weight")
        .toArrow()
    )
    models = {}
    for lang in sorted(weight_table["lang"].unique().to_pylist()):
        lang_rows = weight_table.filter(pc.equal(weight_table["lang"], lang))
        ngram, order, weight = (
            lang_rows[name].to_numpy() for name in ("gram", "order", "weight")
        )
        models[lang] = CharacterModel.of(ngram.view(np.uint64), order, weight)
    return models
