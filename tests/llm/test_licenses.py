import re

import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import bag, get_physical_plan
from tillsift.llm.license_notices import LICENSE_NOTICES, LicenseNotice
from tillsift.llm.licenses import LshBanding, scan_licenses
from tillsift.llm.queries import license_matches


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_notices_at_any_offset_without_matching_similar_licenses(spark):
    rows = [
        (
            10 * i + offset,
            f"{generate_text(i, offset)}\n{notice.text.upper()} {generate_text(0, offset % 2 * 50)}",
        )
        for i, notice in enumerate(LICENSE_NOTICES)
        for offset in range(4)
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert bag(matches_df, "doc_id", "license", "first_word", "containment") == bag(
        (doc_id, LICENSE_NOTICES[doc_id // 10].license, doc_id % 10, 1.0)
        for doc_id, _ in rows
    )
    assert "Python" not in get_physical_plan(matches_df)


def test_modified_notice_detection_matches_brute_force(any_spark):
    # Synthetic notices of varying length.
    notices = [
        LicenseNotice(f"L{length}", generate_text(length, length))
        for length in (3, 6, 7, 12, 17, 40, 300)
    ]
    rows = [
        (
            100 * i + trial,
            f"{generate_text(trial, trial)} {replace_random_words(text, trial * len(text) // 1200, trial)} end",
        )
        for i, (_, text) in enumerate(notices)
        for trial in range(8, 38)
    ]
    containment_scores = [
        (
            doc_id,
            notice.license,
            len(shingles(notice.text) & shingles(text)) / len(shingles(notice.text)),
        )
        for doc_id, text in rows
        for notice in notices
    ]
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert any(containment < 0.85 for _, _, containment in expected)
    assert bag(
        scan_licenses(documents(any_spark, rows), notices),
        "doc_id",
        "license",
        "containment",
    ) == bag(expected)


def test_handles_edge_case_documents(spark):
    notice_text = "All rights reserved."
    fragmented_notice = f"Released under the {generate_text(1, 99)} under the MIT {generate_text(2, 99)} the MIT License"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, fragmented_notice),
        (None, notice_text),
        (5, notice_text),
        (5, notice_text),
    ]
    rows += [
        (
            6,
            f"{notice_text} {generate_text(3, 200_000)} Released under the MIT License.",
        ),
        (7, notice_text * 5000),
    ]
    assert bag(
        scan_licenses(add_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "license",
        "first_word",
    ) == bag(
        [
            *((doc_id, "All-Rights-Reserved", 0) for doc_id in (None, 5, 6, 7)),
            (6, "MIT", 200_003),
        ]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_lsh_band_counts_meet_target_miss_rate():
    assert [LshBanding().settings(length) for length in (1, 4, 5, 100)] == [
        (1, 1),
        (2, 1),
        (4, 16),
        (4, 1),
    ]
    assert (1 - 0.6**2) ** 16 <= LshBanding().miss_rate


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(documents(spark, []), [LicenseNotice("short", "two words")])


def test_query_includes_all_exact_substring_matches(spark, sample_data):
    docs = spark.read.parquet(str(sample_data / "sf0.01/documents.parquet")).collect()
    expected = {
        (row.doc_id, notice.license)
        for row in docs
        for notice in LICENSE_NOTICES
        if notice.text in row.text
    }
    assert expected and expected <= set(
        bag(license_matches(spark, str(sample_data / "sf0.01")), "doc_id", "license")
    )
