"""Tests for reading, loading and exporting CSV. The malformed lines are synthetic."""

import csv
import gzip

import pytest
from pyspark.errors import AnalysisException

from tests.odd_data import HEADER, csv_line
from tests.support import Sale, after, bag, raw, table, collect_tuples
from tillsift.plans.ingest import MALFORMED_LINES, load_deliveries, read_load_outcomes
from tillsift.sources import csv_batches
from tillsift.sources.line_archive import restore_files
from tillsift.streaming.ingest import load_as_delivered


def read_landing_records(spark, landing):
    return csv_batches.to_records(csv_batches.read_lines(spark, str(landing)))


def test_fields_are_loaded_exactly_as_written(spark, landing):
    lines = [
        ' a ,"s,1","12"" \\",NULL, 1.5d ,2024-03-05 12:00:00,2024-03-05 12:00:00.5,""',
        '#b,\\,"""",,\t,,"",\\N',
    ]
    (landing / "f.csv").write_bytes(
        "\r\n".join(["\ufeff" + HEADER, *lines, ""]).encode()
    )
    assert bag(
        csv_batches.get_well_formed_rows(read_landing_records(spark, landing))
    ) == bag(
        [
            (
                " a ",
                "s,1",
                '12" \\',
                "NULL",
                " 1.5d ",
                after(),
                after(seconds=0.5),
                None,
            ),
            ("#b", "\\", '"', None, "\t", None, None, "\\N"),
        ]
    )


def test_line_numbers_are_preserved_across_file_splits(strained_spark, landing):
    lines = [
        csv_line(Sale(str(line_no))) if line_no % 7 else "" for line_no in range(1, 301)
    ]
    for name in ("one.csv", "two.csv"):
        (landing / name).write_text("\n".join(lines))
    assert (
        csv_batches.read_lines(strained_spark, str(landing))
        .select("split_start")
        .distinct()
        .count()
        > 5
    )
    assert bag(
        read_landing_records(strained_spark, landing),
        "file_name",
        "line_no",
        "transaction_id",
    ) == bag(
        (name, line_no, str(line_no))
        for name in ("one.csv", "two.csv")
        for line_no in range(2, 301)
        if line_no % 7
    )


def test_malformed_record_rejects_entire_delivery(warehouse, landing, deliver, caplog):
    deliver("good [1]+%.csv", Sale("a"), Sale("a"))
    deliver("bad file.csv", Sale("b"), "cut,off")
    deliver("folder/part-1.csv", Sale("c"))
    deliver("folder/part-2.csv", "", HEADER)
    deliver("_uploading.csv", Sale("d"))
    (landing / "no bytes.csv").touch()
    (landing / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line(Sale('e'))}".encode())
    )
    load_deliveries(warehouse, str(landing))

    assert bag(warehouse.bronze.raw_rows()) == bag([Sale("a"), Sale("a"), Sale("e")])
    assert bag(read_load_outcomes(warehouse).drop("load_id")) == bag(
        [
            ("good [1]+%.csv", 2, 0, True),
            ("packed.csv.gz", 1, 0, True),
            ("bad file.csv", 2, 1, False),
            ("folder", 2, 1, False),
        ]
    )
    assert bag(warehouse.load(MALFORMED_LINES).drop("load_id")) == bag(
        [
            ("bad file.csv", 3, "field_count", "cut,off"),
            ("folder/part-2.csv", 3, "transaction_time", HEADER),
        ]
    )
    assert "bad file.csv, folder" in caplog.text


def test_missing_landing_folder_raises(warehouse, landing):
    with pytest.raises(FileNotFoundError):
        load_deliveries(warehouse, str(landing / "misspelled"))


def test_large_archived_file_is_restored_as_one_multipart_delivery(spark, landing):
    sales = [Sale(str(i)) for i in range(10)]
    lines = [
        ("a=b.csv", line_no, text)
        for line_no, text in enumerate([HEADER, *map(csv_line, sales)], start=1)
    ]
    restore_files(
        table(spark, "batch_file_lines", lines[::-1]), str(landing), lines_per_part=4
    )
    records_df = read_landing_records(spark, landing)
    assert len(list(landing.rglob("part-*"))) == 3
    assert set(collect_tuples(records_df, "delivery")) == {("a=b.csv",)}
    assert bag(csv_batches.get_well_formed_rows(records_df)) == bag(sales)


def test_export_round_trips_and_is_readable_by_standard_csv_reader(spark, tmp_path):
    texts = [
        " x ",
        '"',
        '""',
        '"a"',
        'a"',
        '",',
        "\\",
        '\\"',
        "a\nb",
        "\r",
        "a\r\n",
        "#",
        "\0",
        " ",
        "é" * 5000,
    ]
    sales = [
        Sale(text, text, sold=after(microseconds=1), batch=f"b{i % 2}")
        for i, text in enumerate(texts)
    ]
    export_dir = tmp_path / "export"
    csv_batches.export_batches(
        raw(spark, [*sales, Sale("", batch=""), [None] * 8]), str(export_dir)
    )

    assert bag(csv_batches.read_export(spark, str(export_dir))) == bag(
        [*sales, Sale(None, batch=None), [None] * 8]
    )
    assert len(list(export_dir.glob("delivery=*"))) == 3
    [csv_path] = export_dir.glob("delivery=b1/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert ",".join(header) == HEADER
    assert sorted((record[0], record[7]) for record in records) == sorted(
        (text, "b1") for text in texts[1::2]
    )


def test_export_can_be_reingested(spark, warehouse, tmp_path):
    sales = [Sale(" a ", product='x, "y"'), Sale("b", sold=None, batch="b2")]
    csv_batches.export_batches(raw(spark, sales), str(tmp_path / "export"))
    load_deliveries(warehouse, str(tmp_path / "export"))
    assert bag(warehouse.bronze.raw_rows()) == bag(sales)


def test_export_never_overwrites(spark, landing):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        csv_batches.export_batches(raw(spark, [Sale("a")]), str(landing))


@pytest.mark.parametrize("streaming", [False, True])
def test_quarantine_preserves_source_file_names_and_line_numbers(
    spark, warehouse, landing, streaming
):
    valid_line = csv_line(Sale("a"))
    lines = [
        ("big.csv", line_no, "cut,off" if line_no % 100_001 == 4 else valid_line)
        for line_no in range(1, 100_010)
    ]
    lines += [
        ("ü" * 120 + ".csv", line_no, text)
        for line_no, text in [(1, HEADER), (2, valid_line), (7, HEADER)]
    ]
    archive_df = table(spark, "batch_file_lines", lines)
    restore_files(archive_df, str(landing))
    if streaming:
        load_as_delivered(warehouse, str(landing)).awaitTermination()
    else:
        load_deliveries(warehouse, str(landing))
    quarantined = bag(warehouse.load(MALFORMED_LINES).drop("load_id"))
    assert quarantined == bag(csv_batches.build_reject_report(archive_df))
    assert {line_no for _, line_no, _, _ in quarantined} == {4, 100_005, 7}


def test_multiline_parsing_is_opt_in_and_still_rejects_malformed_files(
    spark, warehouse, tmp_path
):
    sales = [Sale("a\r\nb", product='"\n\n,'), Sale("c", batch="b2")]
    export_dir = tmp_path / "export"
    csv_batches.export_batches(raw(spark, sales), str(export_dir))
    assert not csv_batches.get_malformed_records(
        read_landing_records(spark, export_dir)
    ).isEmpty()
    valid_line = csv_line(Sale("d"))
    for name, line in {
        "short": "cut,off",
        "long": f"{valid_line},x",
        "time": HEADER,
        "blank": " ",
        "windows": "",
    }.items():
        (export_dir / name).write_bytes(
            f"{HEADER}\r\n{line}\r\n{valid_line}\r\n".encode()
        )
    load_deliveries(warehouse, str(export_dir), multiline=True)
    assert bag(warehouse.bronze.raw_rows()) == bag([*sales, Sale("d")])
    rejected = read_load_outcomes(warehouse).filter("NOT accepted").collect()
    assert {row.delivery for row in rejected} == {"short", "long", "time", "blank"}
