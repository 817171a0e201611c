import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, pairwise, starmap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import bag
from tillsift.llm.queries import read_documents, repeated_passages
from tillsift.llm.repeats import remove_repeats, find_repeat_groups
from tillsift.llm.suffix_array import common_prefix, left_diverse_intervals


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + width] for _, text in texts for i in range(len(text) - width + 1)
    )
    for doc_id, text in texts:
        span_end, removal_mask = 0, []
        for i in range(len(text)):
            span_end = i + width if counts[text[i : i + width]] > 1 else span_end
            removal_mask.append(i < span_end)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def outcome(result_df):
    return bag(result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept_bytes"))


@given(st.text("ab", min_size=1, max_size=25), st.integers(1, 4))
def test_left_diverse_intervals_match_maximal_repeats(text, min_length):
    data = text.encode()
    suffix_array = sorted(range(len(data)), key=lambda i: data[i:])
    lcp = list(starmap(common_prefix, pairwise(data[i:] for i in suffix_array)))
    intervals = left_diverse_intervals(
        lcp, [data[i - 1] if i else None for i in suffix_array], min_length
    )

    occurrences = defaultdict(list)
    padded = f"^{text}$"
    for i in range(len(text)):
        for stop in range(i + min_length, len(text) + 1):
            occurrences[text[i:stop]].append(i)
    assert sorted(
        (length, sorted(suffix_array[rank] for rank in ranks))
        for length, ranks in intervals
    ) == sorted(
        (len(repeat), starts)
        for repeat, starts in occurrences.items()
        if len({padded[i] for i in starts}) > 1
        and len({padded[i + len(repeat) + 1] for i in starts}) > 1
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 30_000)
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
        (4, passage[500:899]),
    ]
    rows += [(5, long_text), (6, long_text[60_000:70_000] + "|" + long_text[-400:])]
    rows += [(7, "é" * 201), (8, "ab" * 100_000), (9, "z" * 400)]
    rows += [
        (10, None),
        (11, ""),
        (None, generate_text(1, 90)),
        (None, generate_text(2, 90)),
        *[(12, generate_text(3, 90))] * 2,
    ]
    rows += [
        (13, generate_text(4, 99)[:300]),
        (14, generate_text(4, 99)[300:]),
        (15, generate_text(4, 99)),
        (16, f"{generate_text(5, 70)}+" * 2),
    ]
    rows += [
        (100 + i, replace_random_words(generate_text("hot", 300), i % 3, i))
        for i in range(30)
    ]
    assert outcome(
        remove_repeats(add_conflicting_columns(documents(spark, rows)))
    ) == bag(brute_force(rows, 400))


@pytest.mark.parametrize(("session", "width"), [("spark", 1), ("strained_spark", 14)])
def test_finds_all_repeats_when_hot_anchors_are_split(request, session, width):
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices("aab", k=rng.randrange(90))) + chr(200 + i))
        for i in range(60)
    ]
    result_df = remove_repeats(
        documents(request.getfixturevalue(session), rows), width, fragments_per_anchor=3
    )
    assert outcome(result_df) == bag(brute_force(rows, width))


def test_fully_removes_periodic_text_with_hot_anchor(any_spark):
    patterns = [f"{generate_text('refrain', 8)}\n", "語é", "z"]
    texts = [
        f"{generate_text(seed, 9)}{pattern * (500 + seed)}{generate_text(-seed, 9)}"
        for pattern in patterns
        for seed in range(1, 5)
    ]
    rows = list(enumerate([*texts, texts[0], patterns[0] * 3000]))
    result_df = remove_repeats(documents(any_spark, rows), fragments_per_anchor=2)
    assert outcome(result_df) == bag(brute_force(rows, 400))


def test_groups_cover_periodic_text_with_hot_anchor(spark):
    rows = [(doc_id, f"{doc_id}{'abcde' * 20}{doc_id}") for doc_id in range(3)]
    groups = find_repeat_groups(
        documents(spark, rows), 14, fragments_per_anchor=1
    ).collect()
    covered = {
        (row.doc_id, offset)
        for row in groups
        for offset in range(row.start, row.start + row.length)
    }
    assert covered == {
        (doc_id, offset) for doc_id, text in rows for offset in range(1, len(text) - 1)
    }


def test_group_lists_all_occurrences_of_maximal_repeat(spark):
    common = generate_text("common", 500)
    rare = generate_text("rare", 100)
    rows = [
        (1, f"1{common}1"),
        (2, f"22{common}2{rare}"),
        (3, f"{rare}3{common}3"),
        (4, f"4{common}5{common}6"),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
    assert sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    ) == [
        (len(rare), [(2, len(common) + 3), (3, 0)]),
        (
            len(common),
            [(1, 1), (2, 2), (3, len(rare) + 1), (4, 1), (4, len(common) + 2)],
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    rows = (
        read_documents(spark, str(sample_data / "sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    assert bag(repeated_passages(spark, str(sample_data / "sf0.001"))) == bag(
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, kept_bytes in brute_force(rows, 400)
    )
