"""Parse street addresses into a standardized house number, street, suffix and unit."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

from deedhouse.functions.values import empty_to_null, lookup_value

# Postal abbreviations for street suffixes, directions and unit designators, mapped to their space-separated variants.
SUFFIXES = {
    "ALY": "ALLEY",
    "AVE": "AVENUE AV AVEN",
    "BLVD": "BOULEVARD",
    "CIR": "CIRCLE",
    "CT": "COURT",
    "DR": "DRIVE",
    "HWY": "HIGHWAY",
    "LN": "LANE LA",
    "PIKE": "PK",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET STR",
    "TER": "TERRACE TERR",
    "TPKE": "TURNPIKE",
    "TRL": "TRAIL",
    "WAY": "WY",
}
DIRECTIONS = {
    "N": "NORTH",
    "NE": "NORTHEAST",
    "E": "EAST",
    "SE": "SOUTHEAST",
    "S": "SOUTH",
    "SW": "SOUTHWEST",
    "W": "WEST",
    "NW": "NORTHWEST",
}
NUMBERED_UNITS = {
    "APT": "APARTMENT",
    "BLDG": "BUILDING",
    "FL": "FLOOR",
    "LOT": "",
    "STE": "SUITE",
    "UNIT": "#",
}
PLAIN_UNITS = {
    "BSMT": "BASEMENT",
    "FRNT": "FRONT",
    "LOWR": "LOWER",
    "REAR": "",
    "UPPR": "UPPER",
}

ADDRESS_PARTS = ("house_number", "street", "suffix", "unit")


def _build_abbreviation_lookup(abbreviations: Mapping[str, str]) -> dict[str, str]:
    return {
        spelling: abbr
        for abbr, variants in abbreviations.items()
        for spelling in (abbr, *variants.split())
    }


def _build_alternation_pattern(abbreviations: Mapping[str, str]) -> str:
    return f"(?:{'|'.join(_build_abbreviation_lookup(abbreviations))})"


_HOUSE_NUMBER_PATTERN = r"\d++[A-Z]?(?:-\d++[A-Z]?)?(?: \d/\d)?"
_UNIT_PATTERN = rf"{_build_alternation_pattern(NUMBERED_UNITS)} (?:[A-Z]|\S*\d\S*)|{_build_alternation_pattern(PLAIN_UNITS)}"
_ADDRESS_PATTERN = rf"\A(?:({_HOUSE_NUMBER_PATTERN}) )?(.+?)(?: ({_build_alternation_pattern(SUFFIXES)}))?(?: ({_UNIT_PATTERN}))?\z"


def clean_address(address: Column) -> Column:
    """Uppercase an address and collapse whitespace, periods and commas into single spaces."""
    padded = replace(upper(address), lit("#"), lit(" # "))
    normalized = trim(regexp_replace(padded, r"[\s\p{Z}.,]++", " "))
    return regexp_replace(
        normalized, rf"( {_build_alternation_pattern(NUMBERED_UNITS)}) #", "$1"
    )


def parse_address(address: Column) -> dict[str, Column]:
    """Parse the output of `clean_address` into `ADDRESS_PARTS`. Missing parts and house number 0 become null."""
    number, street, suffix, unit = (
        empty_to_null(regexp_extract(address, _ADDRESS_PATTERN, group))
        for group in (1, 2, 3, 4)
    )
    return {
        "house_number": empty_to_null(regexp_replace(number, r"\A0++", "")),
        # Only abbreviate a direction that precedes another word: in `WEST ST`, it is the street name itself.
        "street": when(
            street.contains(" "), _abbreviate_first_word(street, DIRECTIONS)
        ).otherwise(street),
        "suffix": _abbreviate_first_word(suffix, SUFFIXES),
        "unit": _abbreviate_first_word(unit, NUMBERED_UNITS | PLAIN_UNITS),
    }


def _abbreviate_first_word(text: Column, abbreviations: Mapping[str, str]) -> Column:
    first_word = substring_index(text, " ", 1)
    abbr = lookup_value(first_word, _build_abbreviation_lookup(abbreviations))
    return coalesce(concat(abbr, substr(text, length(first_word) + 1)), text)
