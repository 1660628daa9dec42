"""Parsers for raw string columns. Each returns null for malformed input.

Parsing is deliberately stricter than Spark's casts: ``1e3``, ``inf`` and ``2025-3-1`` are more
likely to be corrupt than valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import WHITE_SPACE

# Placeholders that export tools write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

_DIGITS = r"-?[0-9]{1,9}"
_DECIMALS = r"(?:\.[0-9]{1,6})?"
_ZERO_DECIMALS = r"(?:\.0{1,6})?"
_DATE_FROM_1900 = r"\A(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _extract_trimmed(name: str, pattern: str, ignored_suffix: str = "") -> Column:
    """Extract a full match of ``pattern``, ignoring outer whitespace and the suffix, or null."""
    raw = F.col(name)
    padded_pattern = rf"\A{WHITE_SPACE}*({pattern}){ignored_suffix}{WHITE_SPACE}*\z"
    # Fast path: nearly all values match exactly, and matching is cheaper than extracting.
    text = F.when(raw.rlike(rf"\A{pattern}\z"), raw).otherwise(
        F.regexp_extract(raw, padded_pattern, 1)
    )
    return F.nullif(text, F.lit(""))


def parse_number(name: str) -> Column:
    """Parse an exact decimal: an optional minus, up to nine digits and up to six decimal places."""
    return _extract_trimmed(name, _DIGITS + _DECIMALS).cast("decimal(15,6)")


def parse_whole(name: str) -> Column:
    """Parse an integer value as a bigint; ``007`` and ``12.0`` are accepted."""
    return _extract_trimmed(name, _DIGITS, _ZERO_DECIMALS).cast("bigint")


def parse_date(name: str) -> Column:
    """Parse a valid date in or after 1900 in strict ``yyyy-MM-dd`` format."""
    return F.when(F.col(name).rlike(_DATE_FROM_1900), F.col(name).try_cast("date"))


def fits_decimal_places(name: str, places: int) -> Column:
    """Check that a parsed number needs at most ``places`` decimals (0 for units, 2 for money)."""
    return F.expr(f"{name} = round({name}, {places})")
