"""Test column expressions against hand-checked values. Malformed text and JSON are synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tastemill.functions import numbers, text
from tastemill.functions.csv_text import split_fields, split_records
from tests.odd_tables import IDEOGRAPHIC_SPACE, NO_BREAK_SPACE
from tests.support import at

MISSING_PLACEHOLDER = "Información no disponible"


def apply(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def parse_csv(spark, contents):
    return apply(
        spark, lambda content: transform(split_records(content), split_fields), contents
    )


def test_lenient_integers_with_ansi_mode_on_and_off(spark, session_setting):
    valid = {
        "9": 9,
        "9.0": 9,
        "8.7": 8,
        "-8.7": -8,
        " +08 ": 8,
        "-2147483648.9": -(2**31),
    }
    invalid = [
        "",
        "abc",
        "1e1",
        "NaN",
        "8,5",
        "9.",
        ".5",
        "９",
        "9\n",
        "\t9",
        "2147483648",
        None,
    ]
    for ansi in ("true", "false"):
        session_setting("spark.sql.ansi.enabled", ansi)
        actual = apply(
            spark,
            lambda value: numbers.parse_lenient_integer(value, "int"),
            [*valid, *invalid],
        )
        assert actual == [*valid.values(), *[None] * len(invalid)]


def test_strict_integers_and_ids(spark):
    values = ["08", " +8 ", "-8", "9.0", "", str(2**63 - 1), str(2**63)]
    assert apply(spark, numbers.strict_integer, values) == [
        8,
        8,
        -8,
        None,
        None,
        2**63 - 1,
        None,
    ]
    assert apply(spark, numbers.digits_id, values) == [
        8,
        None,
        None,
        None,
        None,
        2**63 - 1,
        None,
    ]


def test_numbers_are_formatted_without_padding_or_exponent(spark):
    assert apply(spark, text.rating_text, [9.3, 10.0, 10.03], "double") == [
        "9.3",
        "10.0",
        "10.03",
    ]
    actual = apply(spark, numbers.plain_decimal, [8.0, 8.5, 1e7, 1e-5, None], "double")
    assert actual == ["8", "8.5", "10000000", "0.00001", None]


def test_ratios_are_rounded_half_up_exactly(spark):
    def divide_by_thousand(total):
        return numbers.rounded_ratio(total, lit(1000), 2)

    assert apply(spark, divide_by_thousand, [1005, 1004, -1005], "bigint") == [
        1.01,
        1.0,
        -1.01,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.lists(st.text('a ,"\n\r\\#é🎬', max_size=6), min_size=1, max_size=4)
            ),
            st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            st.sampled_from(["\n", "\r\n", "\n\n"]),
        ),
        min_size=20,
    )
)
def test_python_csv_writer_output_round_trips(spark, files):
    def serialize_record(record, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    contents = [
        line_sep.join(serialize_record(row, quoting) for row in rows)
        for rows, quoting, line_sep in files
    ]
    assert parse_csv(spark, contents) == [rows for rows, _, _ in files]


def test_csv_parsing_preserves_unbalanced_quotes_and_large_fields(spark):
    large_field = 'x",\n' * 200_000
    contents = [
        '5" disk,a\nb,7" disk\n',
        'a\rb,"open\nc',
        '"' + large_field.replace('"', '""') + '",end',
    ]
    assert parse_csv(spark, contents) == [
        [['5" disk', "a"], ["b", '7" disk']],
        [["a\rb", '"open'], ["c"]],
        [[large_field, "end"]],
    ]


def test_tags_are_split_without_normalization(spark):
    tag_strings = [None, "", "A,B", "A, A", "A, ", " a,  b"]
    expected = [None, [""], ["A,B"], ["A", "A"], ["A", ""], [" a", " b"]]
    assert apply(spark, text.split_tags, tag_strings) == expected


def test_clean_synopsis_strips_credits_and_surrounding_whitespace(spark):
    credit = text.SYNOPSIS_CREDIT
    spaces = " " * 100_000
    synopses = [
        f"{IDEOGRAPHIC_SPACE}{credit} a{credit}b\n{NO_BREAK_SPACE}",
        credit,
        f"a{spaces}b ",
    ]
    actual = apply(spark, text.clean_synopsis, [*synopses, credit.lower()])
    assert actual == ["ab", "", f"a{spaces}b", credit.lower()]
