"""Strict parsers for raw strings. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

# Placeholder strings that upstream sources use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

# Spark's casts also accept '5d', 'inf' and '2017-1', so validate the format before casting.
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_OR_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z"


def is_missing(text: Column) -> Column:
    """Check whether a string is null, empty or exactly matches a missing-value marker such as ``NA``."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def parse_text(text: Column) -> Column:
    """Replace missing-value markers with null and leave other strings unchanged."""
    return when(~is_missing(text), text)


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, or ``yyyy-MM`` as the first of the month. Surrounding spaces are ignored."""
    trimmed = trim(text)
    return when(trimmed.rlike(_MONTH_OR_DATE_PATTERN), trimmed.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces.

    Accepts ASCII digits with an optional sign, decimal point and exponent.
    """
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(
        trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero, so ``1990.0`` is a valid year. Return null on 32-bit overflow."""
    return parse_number(text).try_cast("int")
