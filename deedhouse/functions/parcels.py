"""Derive parcel identifiers and attributes from the text of county listings."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    split_part,
    substring,
    substring_index,
    when,
)

from deedhouse.functions.values import lookup_value
from deedhouse.schemas import PARCEL_ID_LENGTH, TAX_MAP_ID_LENGTH


def truncate_parcel_id(parcel_id: Column) -> Column:
    return substring(parcel_id, 1, PARCEL_ID_LENGTH)


def truncate_tax_map_id(tax_map_id: Column) -> Column:
    return substring(tax_map_id, 1, TAX_MAP_ID_LENGTH)


def parcel_id_fits(parcel_id: Column) -> Column:
    """Check whether the id fits without truncation, which could attribute its sale to a different parcel."""
    return length(parcel_id) <= PARCEL_ID_LENGTH


def land_use_type(description: Column) -> Column:
    """`R` for `R-Semi-Detached`."""
    return substring(substring_index(description, "-", 1), 1, 1)


def land_use_subtype(description: Column) -> Column:
    """`Semi` for `R-Semi-Detached`: the second hyphenated piece, untrimmed, or empty text if there is none."""
    return split_part(description, lit("-"), lit(2))


def extract_street(address: Column) -> Column:
    """Strip a leading numeric house number, leaving the text that the county's street search matches on."""
    return regexp_replace(address, r"\A\d++ ++", "")


def extract_street_initial(address: Column, initials: str = ascii_lowercase) -> Column:
    """Return the entry in `initials` that matches the street's first character case-insensitively, or null."""
    initial_lookup = {
        variant: initial
        for initial in initials
        for variant in (initial.lower(), initial.upper())
    }
    return lookup_value(substring(extract_street(address), 1, 1), initial_lookup)


def parse_floor_area(base_area: Column) -> Column:
    """Parse square footage from text such as `1,853`. Return null for zero or invalid input."""
    digits = replace(base_area, lit(","))
    return when(digits.rlike(r"\A(?!0++\z)\d{1,9}\z"), digits.try_cast("int"))


def year_built(built_and_effective_year: Column) -> Column:
    """Parse the year built, e.g. 1931 from `1931 / 1941`. Return null for values like `0 / 0` or `UNK / 1990`."""
    year = substring(built_and_effective_year, 1, 4)
    return when(year.rlike(r"[1-9]\d{3}"), year.try_cast("int"))
