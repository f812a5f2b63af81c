from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from ledgerloom.functions import accounts, numbers, periods, text
from tests.support import configured


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression maps each input string to its expected value."""

    def assert_results(expression, expected: dict) -> None:
        input_col = explode(lit(list(expected)).cast("array<string>")).alias("text")
        result_df = (
            spark.range(1).select(input_col).select("text", expression(F.col("text")))
        )
        assert dict(result_df.collect()) == expected

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_clean_text_trims_all_whitespace_characters(check):
    assert len(text.WHITE_SPACE) == 29
    check(
        text.clean_text,
        {f"{char}a{char}b{char}": f"a{char}b" for char in text.WHITE_SPACE},
    )


def test_null_markers_require_exact_match(check):
    check(
        text.clean_text,
        {
            "N/A": None,
            " N/A": "N/A",
            "NAN": "NAN",
            "": None,
            "\u3000": None,
            "\u200b": "\u200b",
        },
    )


def test_has_text_is_consistent_with_clean_text(check):
    check(text.has_text, {"a": True, " nan": True})
    check(text.has_text, dict.fromkeys(["nan", "", "\x1c ", "\u3000 ", None], False))


def test_unwrap_always_drops_first_and_last_characters(check):
    check(
        text.unwrap,
        {"[005930]": "005930", "005930": "0593", "😀1😀": "1", "ab": "", "x": ""},
    )


def test_to_amount_returns_null_on_overflow_for_any_exponent(check):
    check(
        numbers.to_amount,
        dict.fromkeys(["1e32", "-1e33", "1e2147483647", "1e" + "9" * 30]),
    )


def test_to_amount_preserves_precision_and_rounds_half_away_from_zero(check):
    expected = {
        "1,234": "1234",
        "+1234.0": "1234",
        "-1,2,3": "-123",
        "1e3": "1000",
        "9,007,199,254,740,993": "9007199254740993",
        "-0.0000005": "-0.000001",
        "5E-7": "0.000001",
        "0e50": "0",
        "1e-999999999": "0",
        "9" * 32: "9" * 32,
    }
    check(numbers.to_amount, {raw: Decimal(value) for raw, value in expected.items()})


def test_to_amount_returns_null_for_invalid_input(check):
    invalid_inputs = [
        "(12)",
        "1d",
        "nan",
        "1.",
        ".5",
        ",1",
        "1,,0",
        " 1",
        "1\n",
        "１",
        "1e32",
    ]
    invalid_inputs.append("1" + ",0" * 9999)
    check(numbers.to_amount, dict.fromkeys(invalid_inputs))


def test_format_amount_uses_plain_notation_without_trailing_zeros(check):
    expected = {
        "1,000": "1000",
        "0": "0",
        "-0.50": "-0.5",
        "1e-6": "0.000001",
        "x": None,
    }
    check(lambda col: numbers.format_amount(numbers.to_amount(col)), expected)


def test_integer_codes(check):
    expected = {"011": 11, " 11\u3000": 11, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["1" * 19, "-1", "1.0", "1 1", "１"])
    check(lambda col: numbers.to_integer_code(text.strip(col)), expected)


def test_year_is_parsed_from_file_name_only(check):
    check(
        periods.year_of_file,
        {
            "a/2017_x.txt": "2017",
            "20171.txt": "2017",
            "2017/x.txt": None,
            "a/201": None,
        },
    )


def test_closing_dates(check):
    invalid_inputs = [
        "2021-02-29",
        "2021-2-28",
        "2021-02-28 ",
        "20210228",
        "0000-01-01",
        None,
    ]
    check(
        periods.to_closing_date,
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("%ifrs%", {"K-IFRS": True, "a\nifrs\n": True, "ifr": False, None: None}),
        ("%é%", {"é": True, "É": False}),
        ("a_c", {"abc": True, "a😀c": True, "ac": False, "abc\n": False}),
        ("\\%.", {"\\x.": True, "%.": False, "\\xy": False}),
        ("%포괄%연결%", {"포괄손익 - 연결": True, "연결 포괄손익": False}),
    ],
)
def test_wildcards(check, pattern, expected):
    check(lambda col: text.matches_wildcards(col, pattern), expected)


def test_character_bigrams_use_code_points(check):
    check(
        text.character_pairs,
        {"abab": ["ab", "ba"], "a😀b": ["a😀", "😀b"], "😀": [], "": []},
    )


def test_label_normalization_removes_numbering_whitespace_and_notes(check):
    labels = ["매출액", "Ⅰ. 매 출 액", "10. 매출액(주26)", "매출액 (주: 긴 설명)"]
    check(
        accounts.wording_of,
        dict.fromkeys(labels, "매출액") | {"R&D (손실)": "r&d(손실)"},
    )
