from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns, documents, generate_text
from tests.support import bag, get_physical_plan
from tillsift.llm.mixing import (
    MixConfig,
    allocate_word_budget,
    mix_documents,
    prose_quality,
)

MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SOURCE_DOC_COUNTS = {"B": 8, "a": 120, "b": 30, "é": 15, "😀": 40, None: 60}
ROWS = [
    (source_idx * 1000 + i, generate_text(i, 1 + i * 13 % 50), None, source)
    for source_idx, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for i in range(count)
]
EDGE_CASE_ROWS = [
    (None, "no\x0bid\u00a0here", None, "a"),
    (1, None, None, "void"),
    (2, " \n", None, "a"),
    ROWS[20],
]


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_allocates_full_epochs_then_samples_up_to_source_target(any_spark):
    rows = [*ROWS, *EDGE_CASE_ROWS, (9999, generate_text(0, 3000), None, "b")]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    allocation_df = allocate_word_budget(
        add_conflicting_columns(documents(any_spark, rows)), MIX
    )
    by_source = defaultdict(list)
    for row in allocation_df.collect():
        by_source[row.source].append(row)

    assert sum(map(len, by_source.values())) == len(
        rows
    ) and "Python" not in get_physical_plan(allocation_df)
    for source, target in reference_targets(sizes).items():
        source_rows, epochs = by_source[source], round(target) // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=1.5)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in source_rows
        )
        assert (
            len(
                {row.doc_id for row in source_rows if row.size and row.taken % row.size}
            )
            <= 1
        )


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    docs = add_conflicting_columns(
        documents(spark, [*ROWS, (9998, None), (9999, "long " * 300_000, None, "z")])
    )
    allocations = allocate_word_budget(docs, MIX).filter("size > 0").collect()
    mixed_df = mix_documents(docs.repartition(3), MIX)
    assert mixed_df.columns == docs.columns
    assert bag(mixed_df, "doc_id") == +Counter(
        {(row.doc_id,): int(row.taken / row.size + 0.5) for row in allocations}
    )


def test_sampling_is_weighted_by_quality(spark):
    quality_scores = ["9", "1", "0", "NaN", None]
    rows = [(i, "word", quality_scores[i % 5], "a") for i in range(10_000)] + [
        (-1, "unnamed", "9", "b")
    ]
    allocation_df = allocate_word_budget(
        documents(spark, rows),
        MixConfig({"a": 1}, budget=0.04, quality=lambda: F.col("lang")),
    )
    sample_counts = Counter(
        rows[row.doc_id][2:] for row in allocation_df.filter("taken > 0").collect()
    )
    assert (
        set(sample_counts) == {("9", "a"), ("1", "a")} and sample_counts.total() == 400
    )
    assert sample_counts["1", "a"] == pytest.approx(43, abs=20)


def test_prose_scores_higher_than_noise(spark):
    docs = documents(
        spark, [(1, "Plain, ordinary prosé."), (2, "x#$% 1234 &*|"), (3, None)]
    )
    clean_score, noisy_score, empty_score = (
        row[0] for row in docs.select(prose_quality()).collect()
    )
    assert clean_score == empty_score == 1 and noisy_score < 0.01


def test_empty_input_returns_no_allocations(spark):
    assert allocate_word_budget(documents(spark, []), MIX).isEmpty()
