from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 150), "aa" if i % 9 else None, f"s{i % 2}")
        for i in range(80)
    ]
    unknown_lang_rows = [
        (100, None, "aa", "s0"),
        (101, "1234", None, None),
        (102, "совсем другой язык " * 9, None, "s0"),
    ]
    exact_duplicates = [clean_rows[3], (103, clean_rows[4][1], "aa", "s1")]
    near_duplicates = [(104, replace_random_words(clean_rows[5][1], 1, 0), "aa", "s1")]
    edge_cases = [
        (None, generate_text("no id", 50), None, "s0"),
        (105, generate_text("long", 4000), "aa", "s1"),
    ]
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *unknown_lang_rows,
                *exact_duplicates,
                *near_duplicates,
                *edge_cases,
            ],
        )
    )
    expected_dtypes, input_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == expected_dtypes
        input_counts.append(Counter(row.doc_id for row in docs.collect()))
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))

    for before, after, dropped in zip(
        input_counts,
        input_counts[1:],
        [unknown_lang_rows, exact_duplicates, near_duplicates],
    ):
        assert before - after == Counter(row[0] for row in dropped)
    assert {input_counts[4][doc_id] for doc_id in range(0, 80, 2)} == {2}
    assert {input_counts[4][doc_id] for doc_id in range(1, 80, 2)} == {1, 2}
    assert (
        Counter(
            piece.doc_id
            for row in docs.collect()
            for piece in row.pieces
            if piece.start == 0
        )
        == input_counts[4]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
