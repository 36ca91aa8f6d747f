"""Parse scraped text into typed values. Invalid input yields null instead of failing the job, regardless of ANSI mode.

Each parser validates the exact format first, because Spark's casts are too permissive for the warehouse.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    from_json,
    lit,
    nullif,
    pmod,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

from deedhouse.schemas import MONEY

# The county's site truncates amounts that overflow their cell and appends this marker.
TRUNCATION_MARKER = "..."
# Gifts and transfers within a family are recorded at one dollar.
NOMINAL_PRICE = 1
US_DATE_FORMAT = "MM/dd/yyyy"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Return the value for `key` in a small static mapping, or null. The mapping is sent to the JVM as one literal."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), key
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("int"))


def to_fraction(text: Column) -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point, such as `.25`, as a double."""
    return when(text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"), text.try_cast("double"))


def to_dollars(amount: Column) -> Column:
    """Parse a listed sale amount as whole dollars in the 32-bit range, ignoring surrounding spaces."""
    return to_integer(trim(amount)).cast(MONEY)


def to_money(price: Column) -> Column:
    """Parse an owner history price such as `$9,500.50`."""
    stripped = translate(price, "$,", "")
    return when(
        stripped.rlike(r"\A[+-]?\d{1,17}(?:\.\d\d?)?\z"), stripped.try_cast(MONEY)
    )


def is_truncated(amount: Column) -> Column:
    return amount.contains(TRUNCATION_MARKER)


def nominal_price_to_null(amount: Column) -> Column:
    """Replace a nominal transfer price with null, since it does not reflect market value. Zero is preserved."""
    return nullif(amount, lit(NOMINAL_PRICE))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_sale_date(text: Column) -> Column:
    """Parse a valid calendar date in MM/dd/yyyy (leading zeros optional) or yyyy-MM-dd format."""
    year_first = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(_US_DATE_PATTERN), year_first.try_cast("date")).otherwise(
        to_iso_date(text)
    )


def format_us_date(date: Column) -> Column:
    return date_format(date, US_DATE_FORMAT)


def to_decade(year: Column) -> Column:
    return year - pmod(year, lit(10))
