"""Restore delivered files from an archive table with one row per line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.functions.text import folder_name

LINES_PER_PART = 100_000

# A restored part file starts with this prefix, the header's original line number, and the hex-encoded source file name.
HEADER_PREFIX = "#archived "
_HEADER_PATTERN = rf"\A{HEADER_PREFIX}(\d+) ([0-9A-F]*) "


def extract_original_file_name(header: Column) -> Column:
    """Extract the source file name from a restored part file's `header`, or return null for any other header."""
    return F.when(
        header.rlike(_HEADER_PATTERN),
        F.unhex(F.regexp_extract(header, _HEADER_PATTERN, 2)).cast("string"),
    )


def extract_original_line_number(header: Column) -> Column:
    """Extract the line number that `header` corresponds to in the source file, defaulting to 1."""
    return F.coalesce(
        F.regexp_extract(header, _HEADER_PATTERN, 1).try_cast("long"), F.lit(1)
    )


def restore_files(
    lines: DataFrame, landing: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write each `file_name` in `lines` to `landing` as one delivery, with `line_text` ordered by `line_no`.

    Large files are split into parts so that no single task has to write a whole file. Each part's header, which is not
    loaded as a record, gives readers the original file name and line numbers. Lines missing from the archive are
    written as empty lines.
    """
    previous_line_no = F.lag("line_no").over(
        Window.partitionBy("delivery", "part").orderBy("line_no")
    )
    output_text_sql = rf"""concat(
        if(previous IS NULL, concat('{HEADER_PREFIX}', header_line, ' ', hex(file_name), ' '), ''),
        repeat('\n', int(line_no - coalesce(previous + 1, header_line))),
        line_text)"""
    (
        lines.filter("line_no > 0")
        .withColumns(
            {
                "delivery": folder_name("file_name"),
                "part": F.expr(f"(line_no - 1) div {lines_per_part}"),
            }
        )
        .withColumns(
            {
                "previous": previous_line_no,
                "header_line": F.expr(f"greatest(part * {lines_per_part}, 1)"),
            }
        )
        .sortWithinPartitions("delivery", "part", "line_no")
        .selectExpr("delivery", "part", f"{output_text_sql} AS value")
        .write.mode("append")
        .partitionBy("delivery", "part")
        .option("maxRecordsPerFile", 0)
        .text(landing, lineSep="\n")
    )
