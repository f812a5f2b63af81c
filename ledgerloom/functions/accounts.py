"""Expressions for account codes and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from ledgerloom.functions.text import lower_ascii, remove_white_space

# Prefix of the standard account codes shared by all companies. Other codes are company-specific.
SHARED_CODE_PREFIX = "std_"

# Annotations that do not change a label's meaning: outline numbers such as "3." or "Ⅲ.",
# and note references such as "(주12)" or "(주: ...)".
_OUTLINE_NUMBER_PATTERN = r"\A(?:[0-9]+|[Ⅰ-Ⅻ]+|[IVX]+)\."
_NOTE_PATTERN = r"\(주석?[0-9:][^)]*\)"


def is_shared_code(account_code: Column) -> Column:
    """Return whether the account code is shared by all companies. Null returns false."""
    return account_code.isNotNull() & account_code.startswith(SHARED_CODE_PREFIX)


def wording_of(label: Column) -> Column:
    """Normalize a label: remove whitespace, outline number and note references; lowercase ASCII."""
    cleaned = regexp_replace(
        remove_white_space(label), f"{_OUTLINE_NUMBER_PATTERN}|{_NOTE_PATTERN}", ""
    )
    return lower_ascii(cleaned)
