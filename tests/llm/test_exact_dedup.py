import os
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    add_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import assert_tables_equal, bag
from tillsift.llm.exact_dedup import StreamingDeduplicator, deduplicate
from tillsift.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    ranked_ids = [[entry[2] for entry in sorted(group)] for group in groups.values()]
    return bag(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_ids
        for rank, doc_id in enumerate(ids)
    )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "a b"),
        (2, "ab"),
        (3, "a\x0b\x0cb"),
        (4, "a\u00a0b"),
        (5, "A b"),
        (6, None),
        (7, ""),
        (8, "\r\n"),
    ]
    rows += [
        (9, "é é"),
        (10, "éé "),
        (None, "é\té"),
        (11, "twice"),
        (11, "twice"),
        (12, long_text),
        (13, long_text + " "),
    ]
    rows += [(14, long_text + "!"), *((doc_id, "hot") for doc_id in range(20, 60))]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicator = deduplicate(docs)
    assert bag(deduplicator.decisions(), *RESULT_COLUMNS) == brute_force(rows)
    deduplicated_df = deduplicator.survivors()
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        3,
        4,
        5,
        8,
        9,
        11,
        13,
        14,
        20,
    ]


def test_streaming_restores_state_on_restart_and_handles_hash_collisions(
    strained_spark, tmp_path
):
    source_dir = tmp_path / "in [1]"
    state_dir = tmp_path / "state"

    def length_digest(content):
        return F.length(content).cast("string")

    batches = [
        [(5, "same"), (6, "one"), (7, "seven"), (8, "se ven")],
        [(3, "sa me"), (4, "t w o"), (9, "seven")],
    ]
    for i, batch in enumerate(batches):
        existing_files = set(source_dir.glob("*.parquet"))
        documents(strained_spark, batch).coalesce(1).write.mode("append").parquet(
            str(source_dir)
        )
        for file in set(source_dir.glob("*.parquet")) - existing_files:
            os.utime(file, (0, file.stat().st_mtime - i * 400 * 86400))
        deduplicator = StreamingDeduplicator(
            strained_spark,
            str(source_dir),
            DOCUMENTS_SCHEMA,
            str(state_dir),
            digest=length_digest,
        )
        query = deduplicator.start()
        query.awaitTermination()
    assert bag(deduplicator.decisions(), *RESULT_COLUMNS) == brute_force(
        batches[0] + batches[1]
    )
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_respects_filter_on_file_backed_input(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a"), (3, "a")]).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicator = deduplicate(
        spark.read.parquet(str(tmp_path / "docs")).filter("doc_id > 1")
    )
    assert bag(deduplicator.decisions(), *RESULT_COLUMNS) == brute_force(
        [(2, "a"), (3, "a")]
    )


def test_empty_input_returns_no_rows(spark):
    deduplicator = deduplicate(documents(spark, []))
    assert deduplicator.decisions().isEmpty() and deduplicator.survivors().isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_data}/sf0.01/documents.parquet'"
        )
        expected = pa.table(conn.sql(EXACT_DUPLICATES_SQL))
    assert_tables_equal(
        exact_duplicates(spark, str(sample_data / "sf0.01")).toArrow(), expected
    )
