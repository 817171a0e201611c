import math
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import NOON, Sale, after, bag, raw, collect_tuples
from tillsift.functions.numbers import as_price, as_quantity, money, percentage
from tillsift.functions.text import (
    folder_name,
    is_missing,
    normalized_id,
    string_literal,
)
from tillsift.functions.times import (
    as_time,
    hour_start,
    minutes_between,
    timestamp_literal,
    week_start,
)


def apply_to_texts(spark, column_fn, texts):
    df = raw(spark, map(Sale, texts)).select(
        "transaction_id", column_fn("transaction_id")
    )
    return dict(collect_tuples(df))


def test_as_quantity_accepts_only_ascii_integers_within_int64_range(spark):
    valid = {
        "+2": 2,
        "002": 2,
        " -3 ": -3,
        "0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [
            "3.7",
            "2.0",
            "1e2",
            "1_000",
            "\uff12",
            "0x1F",
            "\t1",
            "1\n",
            "+",
            "",
            None,
            str(2**63),
        ]
    )
    assert apply_to_texts(spark, as_quantity, [*valid, *invalid]) == valid | invalid


def test_as_price_accepts_only_decimals_infinity_and_nan(spark):
    valid = {
        ".5": 0.5,
        "12.": 12.0,
        " 1.2e+02 ": 120.0,
        "-INF": -math.inf,
        "+Infinity": math.inf,
        "-nan": math.nan,
    }
    invalid = dict.fromkeys(
        [
            "N/A",
            "1.5d",
            "2f",
            "12,50",
            "0x1p3",
            ".",
            "1e",
            "1.2.3",
            "\u0131nf",
            "",
            None,
        ]
    )
    assert bag(apply_to_texts(spark, as_price, [*valid, *invalid]).items()) == bag(
        (valid | invalid).items()
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(" +-.eE019", max_size=7), min_size=150, max_size=200))
def test_numeric_parsing_matches_python(spark, texts):
    def try_parse(numeric_type, text):
        try:
            return numeric_type(text)
        except ValueError:
            return None

    assert apply_to_texts(spark, as_quantity, texts) == {
        text: try_parse(int, text) for text in texts
    }
    assert apply_to_texts(spark, as_price, texts) == {
        text: try_parse(float, text) for text in texts
    }


def test_is_missing_matches_only_null_empty_or_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        character: character.isspace() and character not in separators
        for character in characters
    }
    expected |= {None: True, "": True, " \t\u3000": True, " x ": False}
    assert apply_to_texts(spark, is_missing, expected) == expected


def test_normalized_id_trims_whitespace_and_uppercases_only_ascii(spark):
    expected = {
        " str-001\t": "STR-001",
        "a b": "A B",
        "straße": "STRAßE",
        "\u200bx": "\u200bX",
    }
    assert apply_to_texts(spark, normalized_id, expected) == expected


def test_folder_names_are_short_ascii_and_distinct(spark):
    names = apply_to_texts(
        spark, folder_name, ["batch 1.csv", "é", "è", "x" * 500, "x" * 501, "a\nb"]
    )
    assert names["batch 1.csv"] == "batch 1.csv"
    assert len(set(names.values())) == len(names)
    assert all(
        name.isascii() and name.isprintable() and len(name) < 100
        for name in names.values()
    )


def test_string_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\n "label"'
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text


def test_percentage_rounds_half_up(spark):
    pairs = [
        (23, 4000),
        (1, 800),
        (1, 3),
        (2, 3),
        (0, 7),
        (7, 7),
        (10**12 + 1, 3 * 10**12),
    ]
    df = spark.createDataFrame([*pairs, (0, 0)], "part long, whole long").select(
        percentage("part", "whole")
    )
    expected = [
        math.floor(Fraction(10000 * part, whole) + Fraction(1, 2)) / 100
        for part, whole in pairs
    ]
    assert [value for (value,) in collect_tuples(df)] == [*expected, None]


def test_money_rounding_tolerates_floating_point_error(spark):
    amounts = [
        f"{math.nextafter(0.305, 0)}D",
        f"{math.nextafter(0.305, 1)}D",
        "double('inf')",
    ]
    assert collect_tuples(spark.range(1).select(*map(money, amounts))) == [
        (0.31, 0.31, math.inf)
    ]


def test_money_avoids_double_rounding(spark):
    assert collect_tuples(
        spark.range(1).select(*map(money, ["10.0049996D", "-10.0049996D", "1e13D"]))
    ) == [(10, -10, 1e13)]


@pytest.mark.parametrize(
    ("seconds", "minutes"), [(7259.999999, 120), (7260, 121), (-59.9, 0), (-90, -1)]
)
def test_minutes_are_truncated_toward_zero(spark, seconds, minutes):
    df = raw(
        spark,
        [
            Sale(
                "a",
                sold=after(microseconds=7),
                ingested=after(seconds=seconds, microseconds=7),
            )
        ],
    )
    assert (
        df.select(minutes_between("transaction_time", "ingestion_time")).first()[0]
        == minutes
    )


def test_time_functions_ignore_dst_gap_in_session_time_zone(strained_spark):
    sale = Sale(
        "2024-03-10 02:30:00.5",
        sold=datetime(2024, 3, 10, 2, 30),
        ingested=datetime(2024, 3, 10, 4),
    )
    df = raw(strained_spark, [sale]).select(
        minutes_between("transaction_time", "ingestion_time"),
        hour_start("transaction_time"),
        week_start("transaction_time"),
        as_time("transaction_id"),
        timestamp_literal(after(hours=2).replace(tzinfo=timezone(timedelta(hours=2)))),
    )
    half_second = timedelta(seconds=0.5)
    assert collect_tuples(df) == [
        (90, datetime(2024, 3, 10, 2), date(2024, 3, 4), sale.sold + half_second, NOON)
    ]
