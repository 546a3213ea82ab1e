"""Trim and parse exported string columns. Invalid values become null instead of raising.

Spark's casts accept input that is invalid in an export, such as times of day, control characters
and non-ASCII digits, so each value's format is validated before casting. The expressions are kept
small: the JVM does not JIT-compile methods over 8,000 bytes, and one method parses a whole row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from salesmart.schemas import MONEY

# Regex patterns for the accepted formats of each type.
_INTEGER = r"[+-]?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC = _DECIMAL + r"(?:[eE][+-]?[0-9]++)?"

OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"


def _is_trimmed(column: str) -> Column:
    """Check whether a string starts and ends with visible ASCII. Most do and can skip the regex."""
    return F.expr(
        f"`{column}` BETWEEN '!' AND '~' AND substr(`{column}`, -1) BETWEEN '!' AND '~'"
    )


def trim(column: str) -> Column:
    """Trim all Unicode whitespace; Spark's own `trim` leaves tabs and non-breaking spaces."""
    stripped = F.regexp_replace(column, OUTER_WHITESPACE_PATTERN, "")
    return F.when(_is_trimmed(column), F.col(column)).otherwise(stripped)


def _extract_full_match(column: str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches `pattern`, otherwise an empty string."""
    return F.regexp_extract(column, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def parse_integer(column: str) -> Column:
    """Parse an optionally signed 64-bit integer: '007' is 7, '12.0' is null."""
    # This cast is only lenient about leading and trailing characters.
    number = F.when(_is_trimmed(column), F.col(column)).otherwise(
        _extract_full_match(column, _INTEGER)
    )
    return number.try_cast("long")


def parse_date(column: str) -> Column:
    """Parse a valid year-month-day date: '2024-1-5' is accepted, '2024' and timestamps are not."""
    return _extract_full_match(column, _DATE).try_cast("date")


def parse_decimal(column: str, kind: DecimalType = MONEY) -> Column:
    """Parse decimal or scientific notation as `kind`, rounding half away from zero."""
    text = F.col(column)
    number = _extract_full_match(column, _SCIENTIFIC)
    # Handle extreme exponents by magnitude, as casting them to decimal would hang or fail the task.
    magnitude = F.abs(number.try_cast("double"))
    return (
        F.when(text.rlike(rf"\A{_DECIMAL}\z"), text)
        .when(magnitude < 1e-40, F.lit("0"))
        .when(magnitude < 1e40, number)
        .try_cast(kind)
    )


def parse_as(column: str, kind: DataType) -> Column:
    """Parse a string column as one of the data types supported in staging."""
    match kind:
        case LongType():
            return parse_integer(column)
        case DateType():
            return parse_date(column)
        case DecimalType():
            return parse_decimal(column, kind)
        case StringType():
            return trim(column)
    raise TypeError(f"text cannot be parsed as {kind.simpleString()}")
