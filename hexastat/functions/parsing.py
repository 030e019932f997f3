"""Strict parsers from raw strings to typed columns. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"r'^ *-?[0-9]{1,12}(?:[.][0-9]+)? *\z'"
_INTEGER_PATTERN = r"r'^ *-?[0-9]{1,12} *\z'"
_ISO_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    # A bare cast would also accept '1e5', 'NaN', '+3' or '2021-4'.
    return F.expr(
        f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS {data_type}) END"
    )


def number(text: str, data_type: str = "double") -> Column:
    """Parse a number with 1 to 12 integer digits. A minus sign, decimal part and surrounding spaces are optional."""
    return _cast_if_matches(text, _NUMBER_PATTERN, data_type)


def french_number(text: str) -> Column:
    """Parse a number to six decimal places, accepting a decimal comma. Suppressed-value markers become null."""
    return number(f"replace({text}, ',', '.')", "decimal(20, 6)")


def rounded_number(text: str) -> Column:
    """Parse a number and round half away from zero, using a decimal to avoid floating-point error."""
    return number(text, "decimal(13, 0)").cast("bigint")


def integer(text: str) -> Column:
    """Parse a 32-bit integer, rejecting values with a decimal point."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def iso_date(text: str) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def piece(text: str, separator: str, position: int) -> Column:
    """Split on the regex `separator` and return the token at 1-based `position`, or null if out of range."""
    return F.expr(f"try_element_at(split({text}, r'{separator}'), {position})")


def uri_tags(text: str) -> Column:
    """Extract the last segment of each URI in a `|`-delimited list, deduplicated and sorted."""
    last_segment = "regexp_replace(uri, '(?s)^.+[/#]', '')"
    return F.expr(
        f"sort_array(array_distinct(transform(split({text}, '[|]'), uri -> {last_segment})))"
    )
