import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, subtract_months
from salesmart.functions.money import difference, ratio, rounded_quotient
from salesmart.functions.parsing import parse_date, parse_decimal, parse_integer, trim
from tests.support import create_df, settings, collect_tuples

# Synthetic malformed and edge-case inputs, mapped to their expected outputs.
PARSER_CASES = {
    trim: {" a b\t": "a b", " \u3000x \n": "x", "  ": "", "\u200bx": "\u200bx"},
    parse_integer: {
        " 12 ": 12,
        "+007": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["12.0", "1,000", "", "0x1F", "1e1", "１", "9223372036854775808", "1 2"]
        ),
        **dict.fromkeys(
            ["\x011", "1\x7f", "\x1f1", "1\uff123", "+", "-", "1-", "1L", "12.", "~1"]
        ),
    },
    parse_date: {
        "2024-1-5": date(2024, 1, 5),
        "\t0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["2024-02-30", "2024", "2024-01-05 10:00", "0000-01-01", "24-01-05"]
        ),
    },
    parse_decimal: {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal(0),
        "6.0479E+2": Decimal("604.79"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "5.": Decimal(5),
        **dict.fromkeys(
            ["NaN", "Infinity", "1e16", "1e999999999", "$1", "1,5", ".", "1d", "e1"]
        ),
        **dict.fromkeys(
            ["1\uff123", "\x011.5", "0d", "1e2147483647", "1e99999999999", "1e"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_handle_edge_cases(spark, parse, ansi):
    cases = {**PARSER_CASES[parse], None: None}
    input_df = create_df(spark, "text string", [(text,) for text in cases]).repartition(
        1
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(collect_tuples(input_df.select("text", parse("text")))) == cases


def _reference_parse_numbers(text: str) -> tuple[int | None, Decimal | None]:
    integer = int(text) if re.fullmatch("[+-]?[0-9]+", text) else None
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    if not is_number or abs(float(text)) >= 1e16:
        return integer, None
    return integer, Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_parsers_match_reference_on_random_input(spark):
    # Generate fuzz input from the characters that Spark's casts treat specially.
    whitespace = " \t\r\x85\xa0\N{IDEOGRAPHIC SPACE}"
    alphabet = "0159" * 6 + "+-..eEdfL_,~\0\x1f\x7f\N{FULLWIDTH DIGIT TWO}" + whitespace
    rng = random.Random(1)
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 8))) for _ in range(20_000)}
    input_df = create_df(spark, "text string", [(text,) for text in texts]).repartition(
        2
    )
    parsed_df = input_df.select(
        "text", trim("text"), parse_integer("text"), parse_decimal("text")
    )
    for text, trimmed, *numbers in collect_tuples(parsed_df):
        assert (trimmed, *numbers) == (
            text.strip(whitespace),
            *_reference_parse_numbers(text.strip(whitespace)),
        )


def test_trim_runs_in_linear_time_on_long_internal_whitespace(spark):
    text = F.concat(F.lit(" a"), F.repeat(F.lit(" "), 2_000_000), F.lit("b "))
    input_df = spark.range(1).select(text.alias("text"))
    assert input_df.select(F.length(trim("text"))).first()[0] == 2_000_002


def _apply_to_pairs(spark, function, pairs) -> list:
    input_df = create_df(spark, "a decimal(28,2), b decimal(28,2)", pairs)
    return [
        value
        for (value,) in collect_tuples(
            input_df.select(function(F.col("a"), F.col("b")))
        )
    ]


def test_difference_treats_single_null_operand_as_zero(spark):
    pairs = [(5, 2), (5, None), (None, 2), (None, None)]
    assert _apply_to_pairs(spark, difference, pairs) == [3, 5, -2, None]


def test_ratio_defaults_to_zero_unless_numerator_is_null(spark):
    pairs = [(1, 4), (1, 0), (1, None), (None, 4), (0, -4)]
    assert list(map(str, _apply_to_pairs(spark, ratio, pairs))) == [
        "0.25",
        "0.0",
        "0.0",
        "None",
        "0.0",
    ]


def test_rounded_quotient_avoids_double_rounding(spark):
    pairs = [(1, 8), (-1, 8), ("1249999999.99", 10**10), (1, 0)]
    rounded = _apply_to_pairs(spark, lambda a, b: rounded_quotient(a, b, 2), pairs)
    assert rounded == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), None]


def test_month_key_uses_floor_division(spark):
    keys = [20250230, 0, -1, -100, 2**63 - 1, -(2**63)]
    input_df = create_df(spark, "date_key long", [(key,) for key in keys])
    assert collect_tuples(input_df.select(month_key())) == [
        (key // 100,) for key in keys
    ]


def test_subtract_months_preserves_month_end(spark):
    dates_df = create_df(
        spark, "day date", [("2024-04-30",), ("2024-04-15",), ("2024-05-30",)]
    )
    shifted_dates = collect_tuples(dates_df.select(subtract_months(F.col("day"), 3)))
    assert shifted_dates == [
        (date(2024, 1, 31),),
        (date(2024, 1, 15),),
        (date(2024, 2, 29),),
    ]
