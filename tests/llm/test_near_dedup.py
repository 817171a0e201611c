from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    create_df,
    generate_text,
    reference_components,
)
from tests.support import bag
from tillsift.llm.minhash import MinHash
from tillsift.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    find_candidate_groups,
)
from tillsift.llm.queries import read_documents, similar_documents


def brute_force(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
    ]
    return bag(
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_components(shingles, edges).items()
    )


@pytest.mark.parametrize(("session", "width"), [("spark", 2), ("strained_spark", 5)])
def test_clusters_match_brute_force_with_small_blocks(request, session, width):
    chain = [generate_text("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 10 // width, step))
    texts = [
        *chain,
        *(generate_text(seed, 30) for seed in range(20)),
        *[generate_text("copy", 40)] * 25,
    ]
    texts += [
        replace_random_words(
            generate_text("cluster", 150), (6 + seed % 25) // width, seed
        )
        for seed in range(70)
    ]
    texts += [
        "a b c d e",
        "A B\tC\x0bD E f",
        "a b c d e f g h",
        "É x",
        "é x",
        "a\u00a0b",
    ]
    texts += ["one", "ONE ", "one one", "one one one"]
    texts += [
        None,
        "",
        " \n",
        "",
        generate_text("long", 60_000),
        generate_text("long", 52_000),
        generate_text("long", 30_000),
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    docs = add_conflicting_columns(documents(request.getfixturevalue(session), rows))
    assert bag(
        find_near_duplicates(docs, MinHash(width), block_shingles=5000)
    ) == brute_force(rows, width)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_guaranteed_distance_are_candidates(spark, chunk_errors):
    minhash = MinHash(chunks=4, chunk_errors=chunk_errors)
    rng = np.random.default_rng(1)
    rows = []
    for pair in range(40):
        left = rng.integers(0, 256, (4, 8), np.uint8)
        right = left.copy()
        # Worst case: all but one chunk exceed the mismatch limit by one. In odd-numbered pairs, every chunk does.
        for chunk in range(4):
            right[
                chunk,
                rng.permutation(8)[
                    : chunk_errors + (chunk != pair // 2 % 4 or pair % 2)
                ],
            ] ^= 1
        assert (left != right).sum() == minhash.guaranteed_distance + pair % 2
        rows += [
            (2 * pair + side, signature.view("<i8").ravel())
            for side, signature in enumerate([left, right])
        ]
    members = defaultdict(set)
    for group_id, member in find_candidate_groups(
        create_df(spark, "id long, signature array<long>", rows), minhash
    ).collect():
        members[group_id].add(member)
    assert members == {2 * pair: {2 * pair, 2 * pair + 1} for pair in range(0, 40, 2)}


def test_buckets_are_complete_when_many_chunks_share_a_prefix(any_spark):
    minhash = MinHash(chunks=1)
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 3, (300, 8), np.uint8) * np.uint8(127)
    symbols[:150, :4] = 1
    chunks = symbols.view("<i8")
    buckets = defaultdict(list)
    for member, chunk in enumerate(chunks.ravel().tolist()):
        for mask in minhash.error_masks():
            buckets[mask, chunk & mask].append(member)
    expected = {
        (members[0], member)
        for members in buckets.values()
        if len(members) > 1
        for member in members
    }
    signatures_df = create_df(
        any_spark, "id long, signature array<long>", list(enumerate(chunks))
    )
    assert bag(find_candidate_groups(signatures_df, minhash)) == bag(expected)


def test_signature_distances_match_expected_binomial_distribution():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}x{word}" for word in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    symbols = minhash.signatures(minhash.shingle_sets(pa.array(texts))).view(np.uint8)
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((25.5, 4.5), abs=0.6)
    assert (
        distances.max() <= minhash.plausible_distance
        and minhash.miss_probability < 2e-5
    )


def test_keeps_one_doc_id_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (2, replace_random_words(text, 1, 0)),
        (2, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    assert bag(drop_near_duplicates(docs)) == bag(docs.collect()[:6])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    rows = (
        read_documents(spark, str(sample_data / "sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    assert bag(similar_documents(spark, str(sample_data / "sf0.001"))) == brute_force(
        rows, 2
    )
