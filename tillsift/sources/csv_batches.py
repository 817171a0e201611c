"""Read, validate and export CSV batches.

A delivery is a top-level entry in a landing directory: one file, or one directory of files. In each file, line 1 is a
header, empty lines are ignored, and every other line is one record with the eight Bronze columns by position.
Fields may be double-quoted, with inner quotes doubled, and empty fields are null.

Files are split into lines by Spark's text source and parsed with `from_csv`. The CSV source would need less code, but
it does not expose line numbers, silently skips whitespace-only lines, and treats the first record as the header if
line 1 is empty. It is used only where quoted fields may contain line breaks.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsift.common.files import Folder, create_file_stream_reader, without_globbing
from tillsift.common.scratch import checkpoint, materialize_to_parquet, work_table
from tillsift.common.skew import repartition_for_write, skew_aware_join
from tillsift.functions.text import folder_name
from tillsift.functions.times import TIMESTAMP_FORMAT, as_time
from tillsift.schema import BRONZE_SCHEMA, BRONZE_COLUMNS
from tillsift.sources.line_archive import (
    HEADER_PREFIX,
    extract_original_line_number,
    extract_original_file_name,
)

# CSV dialect for deliveries: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_EXPORT_OPTIONS = {
    **DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
_TIME_COLUMNS = tuple(
    field.name for field in BRONZE_SCHEMA if not isinstance(field.dataType, StringType)
)
_LINE_TEXT = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
)
_STRING_SCHEMA = ", ".join(f"{name} string" for name in (*BRONZE_COLUMNS, "unparsed"))
_IS_RECORD = "line_no > 1 AND NOT line_text <=> ''"

# Spark's parser fails the whole job on a line with too many fields, so such lines are rejected without being parsed.
_MAX_FIELDS = 10_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the Bronze columns parsed from `line_text` and a rejection `reason`, which is null for well-formed lines.

    The reason is `field_count` or the name of the first timestamp column with a non-null, invalid value.
    Invalid IDs and numbers do not make a line malformed: they are still loaded into Bronze.
    """
    delimiter_count_sql = (
        """regexp_count(regexp_replace(line_text, '"[^"]*"', ''), ',')"""
    )
    safe_line = F.expr(
        f"if(octet_length(line_text) > {_MAX_FIELDS} AND {delimiter_count_sql} > {_MAX_FIELDS}, ',', line_text)"
    )
    fields = F.from_csv(
        safe_line,
        _STRING_SCHEMA,
        {**DIALECT, "lineSep": "\n", "columnNameOfCorruptRecord": "unparsed"},
    )
    # Wrap the parser in a generator so it runs once per line; a plain column would be inlined into every later filter.
    return _validate_fields(lines.withColumn("fields", F.explode(F.array(fields))))


def _validate_fields(records_df: DataFrame) -> DataFrame:
    bronze_columns = {
        name: (as_time if name in _TIME_COLUMNS else F.col)(f"fields.{name}")
        for name in BRONZE_COLUMNS
    }
    invalid_timestamp_cases = " ".join(
        f"WHEN fields.{name} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in _TIME_COLUMNS
    )
    reason = F.expr(
        f"CASE WHEN fields.unparsed IS NOT NULL THEN 'field_count' {invalid_timestamp_cases} END"
    )
    return (
        records_df.withColumns(bronze_columns)
        .withColumn("reason", reason)
        .drop("fields")
    )


def build_reject_report(lines: DataFrame) -> DataFrame:
    """Parse numbered `lines` (`file_name`, `line_no`, `line_text`) and return malformed records with their reasons."""
    return get_malformed_records(parse_lines(lines.filter(_IS_RECORD)))


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the file name, line number, rejection reason and text of each malformed record."""
    return records_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def get_well_formed_rows(records_df: DataFrame) -> DataFrame:
    """Return the well-formed parsed records as Bronze rows."""
    return records_df.filter("reason IS NULL").select(*BRONZE_COLUMNS)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _select_with_file_metadata(
    source_df: DataFrame, landing: str, content_expr: str
) -> DataFrame:
    """Select `content_expr` from a file source, with each row's file path relative to `landing` and split offset."""
    depth = Folder(source_df.sparkSession, landing).depth()
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return source_df.select(
        _percent_decode(relative_path).alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.expr(content_expr),
    )


def _resolve_delivery_paths(
    landing: str, deliveries: Sequence[str] | None
) -> list[str]:
    paths = (
        [landing]
        if deliveries is None
        else [f"{landing}/{name}" for name in deliveries]
    )
    return [without_globbing(path) for path in paths]


def read_lines(
    spark: SparkSession, landing: str, deliveries: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from the given `deliveries` in `landing` (all by default). Large files are split across tasks."""
    return _select_with_file_metadata(
        spark.read.options(**_LINE_OPTIONS).text(
            _resolve_delivery_paths(landing, deliveries)
        ),
        landing,
        _LINE_TEXT,
    )


def stream_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream lines from files as they arrive in `landing`, with the same schema as `read_lines`."""
    return _select_with_file_metadata(
        create_file_stream_reader(spark)
        .options(**_LINE_OPTIONS)
        .text(without_globbing(landing)),
        landing,
        _LINE_TEXT,
    )


def read_multiline(
    spark: SparkSession, landing: str, deliveries: Sequence[str] | None = None
) -> DataFrame:
    """Read deliveries like `read_lines`, allowing line breaks in quoted fields. Each file is read by one task.

    Each row is a record already split into `fields`, so downstream line numbers count records, not physical lines.
    """
    reader = spark.read.schema(_STRING_SCHEMA).options(
        **DIALECT, columnNameOfCorruptRecord="unparsed"
    )
    records_df = reader.csv(
        _resolve_delivery_paths(landing, deliveries),
        multiLine=True,
        recursiveFileLookup=True,
    )
    return _select_with_file_metadata(records_df, landing, "struct(*) AS fields")


def _parse_with_position(lines: DataFrame) -> DataFrame:
    """Validate each line, add its `position` in the task, and keep its text only where it is needed downstream."""
    lines = lines.withColumn("position", F.monotonically_increasing_id())
    if "fields" in lines.columns:
        serialized_line = F.to_csv(F.col("fields").dropFields("unparsed"), DIALECT)
        parsed_df = _validate_fields(
            lines.withColumn(
                "line_text", F.coalesce("fields.unparsed", serialized_line)
            )
        )
    else:
        parsed_df = parse_lines(lines)
    needs_line_text = F.expr("reason IS NOT NULL OR line_text = ''") | F.col(
        "line_text"
    ).startswith(HEADER_PREFIX)
    return parsed_df.withColumn(
        "line_text", F.when(needs_line_text, F.col("line_text"))
    )


class ParsedFiles:
    """Files parsed once and materialized, so that validation and loading use the same data.

    One aggregate per file split provides both the validation results and the line numbers. Lines are numbered without
    shuffling them: within a split by their position in the task, across splits by a running total of line counts.
    """

    def __init__(self, parsed_df: DataFrame) -> None:
        file_window = Window.partitionBy("path").orderBy("split_start")
        header = F.first("opening.line_text").over(file_window)

        def exclude_header(count_column: str, flag_field: str) -> Column:
            return F.expr(
                f"{count_column} - int(split_start = 0 AND opening.{flag_field}) AS {count_column}"
            )

        flagged_df = parsed_df.selectExpr(
            "*",
            "NOT line_text <=> '' AS is_filled",
            "is_filled AND reason IS NOT NULL AS is_bad",
        )
        split_stats_df = flagged_df.groupBy("path", "split_start").agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(is_filled) AS record_count"),
            F.expr("count_if(is_bad) AS malformed_count"),
            F.expr("min(struct(position, line_text, is_filled, is_bad)) AS opening"),
        )
        first_line_no = (
            extract_original_line_number(header)
            + F.sum("line_count").over(file_window)
            - F.col("line_count")
        )
        self._parsed = parsed_df
        self._splits = checkpoint(
            split_stats_df.select(
                "path",
                "split_start",
                F.coalesce(
                    extract_original_file_name(header), _extract_delivery_name("path")
                ).alias("delivery"),
                F.coalesce(extract_original_file_name(header), "path").alias(
                    "file_name"
                ),
                (first_line_no - F.col("opening.position")).alias("shift"),
                F.expr("if(split_start = 0, opening.position, -1) AS header_position"),
                exclude_header("record_count", "is_filled"),
                exclude_header("malformed_count", "is_bad"),
            )
        )

    def outcomes(self) -> DataFrame:
        """Return total and malformed record counts per non-empty delivery, marked `accepted` if none are malformed."""
        aggregations = (
            F.sum(name).alias(name) for name in ("record_count", "malformed_count")
        )
        totals_df = (
            self._splits.groupBy("delivery")
            .agg(*aggregations)
            .filter("record_count > 0")
        )
        return totals_df.withColumn("accepted", F.expr("malformed_count = 0"))

    def records(self) -> DataFrame:
        """Return each record's delivery, file name, line number, Bronze columns and, if malformed, reason and text."""
        return (
            skew_aware_join(self._parsed, self._splits, ["path", "split_start"])
            .filter("position != header_position AND NOT line_text <=> ''")
            .selectExpr(
                "delivery",
                "file_name",
                "position + shift AS line_no",
                "reason",
                "line_text",
                *BRONZE_COLUMNS,
            )
        )


@contextmanager
def parsed_files(lines: DataFrame) -> Iterator[ParsedFiles]:
    """Parse `lines` into a temporary Parquet table that exists until the context exits.

    Accepts the output of `read_lines` or `read_multiline`, or a micro-batch of `stream_lines`.
    """
    with work_table(_parse_with_position(lines)) as parsed_df:
        yield ParsedFiles(parsed_df)


def to_records(lines: DataFrame) -> DataFrame:
    """Return `ParsedFiles.records` for `lines`, backed by Parquet retained for the lifetime of the application."""
    return ParsedFiles(materialize_to_parquet(_parse_with_position(lines))).records()


def _extract_delivery_name(path_column: str) -> Column:
    """Extract the first path segment, or the decoded name if it is a `delivery=<escaped name>` partition directory."""
    first_segment = F.substring_index(path_column, "/", 1)
    partition_value = _percent_decode(
        F.regexp_substr(first_segment, F.lit(r"(?s)(?<=\Adelivery=).*"))
    )
    return F.coalesce(partition_value, first_segment)


def export_batches(df: DataFrame, output_dir: str) -> None:
    """Write raw rows as CSV with headers to a new `output_dir`, one `delivery=<source_batch>` partition per batch.

    Rows without a batch name share a partition. Large batches are split across multiple files and tasks.
    """
    repartitioned_df = repartition_for_write(df.select(*BRONZE_COLUMNS), "source_batch")
    writer = repartitioned_df.withColumn(
        "delivery", folder_name("source_batch")
    ).write.partitionBy("delivery")
    writer.options(**_EXPORT_OPTIONS).csv(output_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of `export_batches`. Quoted line breaks are preserved; empty strings are read as null."""
    reader = spark.read.schema(BRONZE_SCHEMA).options(**_EXPORT_OPTIONS)
    return reader.csv(
        without_globbing(export_dir),
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
