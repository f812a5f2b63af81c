"""Expressions for numeric parsing and arithmetic. None of them raises on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, replace, rtrim, signum, when

from ledgerloom.schemas import AMOUNT_TYPE, INTEGER

_MANTISSA_PATTERN = r"[+-]?[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?"
_PLAIN_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}[eE][+-]?[0-9]++\z"


def remove_thousands_separators(text: Column) -> Column:
    """Remove thousands separators (commas) from the text."""
    return replace(text, lit(","), lit(""))


def to_amount(text: Column) -> Column:
    """Parse a number such as ``-1,234.5`` or ``1e3`` as a decimal with a scale of six.

    Return null for anything else, including ``(12)``, ``1d``, padding and over 32 integer digits.
    """
    cleaned = remove_thousands_separators(text)
    # The decimal cast rejects 0e50 and throws on extreme exponents such as 1e-999999999.
    magnitude = F.abs(cleaned.try_cast("double"))
    scientific = when(magnitude < 1e-9, "0").when(magnitude < 1e33, cleaned)
    number = when(text.rlike(_PLAIN_NUMBER_PATTERN), cleaned).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )
    return number.try_cast(AMOUNT_TYPE)


def format_amount(amount: Column) -> Column:
    """Return the shortest plain decimal string that round-trips through :func:`to_amount`."""
    return rtrim(rtrim(amount.cast(AMOUNT_TYPE).cast("string"), lit("0")), lit("."))


def to_integer_code(text: Column) -> Column:
    """Parse 1 to 18 digits as an integer, so that 011 equals 11. Other text returns null."""
    return when(is_integer_code(text), text).try_cast(INTEGER)


def is_integer_code(text: Column) -> Column:
    """Return whether the text consists of 1 to 18 digits."""
    return text.rlike(r"\A[0-9]{1,18}\z")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def clip(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(limit))
