"""Normalize owner names for comparison and build the match keys used in identity resolution."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

# Accented uppercase letters and their common ASCII equivalents.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Legal form abbreviations, mapped to patterns for their variants.
_LEGAL_FORMS = {
    "LLC": "L L C|LIMITED LIABILITY COMPANY",
    "LP": "L P|LIMITED PARTNERSHIP",
    "INC": "INCORPORATED",
    "CORP": "CORPORATION",
    "CO": "COMPANY",
    "LTD": "LIMITED",
}
_INSTITUTION_WORDS = "LLP|BANK|AUTHORITY|ASSOCIATION|ASSN|CHURCH|COUNTY|TOWNSHIP|BOROUGH|HOLDINGS|PARTNERS|PROPERTIES"
_TRUST_WORDS = "TRUST|ESTATE"
# Keywords that identify a business, as opposed to a public body or a charity.
_INVESTOR_WORDS = "LLC|INC|LP|CORP|BANK"
# Annotations that clerks append to a name: a mailing agent (C/O), a bracketed role, or unnamed co-owners (ET AL).
_ANNOTATION_PATTERN = (
    r"(?s)\sC[/\\]O\s.*+|<[^<>]*+>|\([^()]*+\)|\sET\.? ?(?:AL|UX|VIR)\b"
)


def normalize_owner_name(owner_name: Column) -> Column:
    """Uppercase a name and collapse whitespace, preserving accents and punctuation. Return null if it is blank."""
    return when(
        owner_name.rlike(r"\S"), upper(trim(regexp_replace(owner_name, r"\s++", " ")))
    )


def clean_owner_name(owner_name: Column) -> Column:
    """Remove periods and commas, then apply `normalize_owner_name`. Return null if the result is blank."""
    return normalize_owner_name(translate(owner_name, ".,", ""))


def build_name_key(owner_name: Column) -> Column:
    """Build a match key that ignores differences in case, accents, punctuation, annotations and legal form spelling."""
    name = translate(upper(owner_name), _ACCENTED, _UNACCENTED)
    name = regexp_replace(name, rf"{_ANNOTATION_PATTERN}|['’]", "")
    name = regexp_replace(name, r"&|\sAND\s", " & ")
    name = trim(regexp_replace(name, r"[^\p{L}\p{M}\p{N}&]++", " "))
    for abbr, variants in _LEGAL_FORMS.items():
        name = regexp_replace(name, rf" (?:{variants})\z", f" {abbr}")
    return regexp_replace(name, r"\ATHE ", "")


def owner_kind(name_key: Column) -> Column:
    """Classify a key from `build_name_key` as `firm` (including public bodies), `trust`, `household` or `person`."""
    return (
        when(
            name_key.rlike(
                rf"(?:\A| )(?:{'|'.join(_LEGAL_FORMS)}|{_INSTITUTION_WORDS})(?: |\z)"
            ),
            "firm",
        )
        .when(name_key.rlike(rf"(?:\A| )(?:{_TRUST_WORDS})(?: |\z)"), "trust")
        .when(name_key.contains(" & "), "household")
        .otherwise("person")
    )


def is_investor(owner: Column) -> Column:
    """Check whether a name from `normalize_owner_name` contains a business keyword.

    Words are delimited by spaces, commas and periods. A null name yields false.
    """
    return coalesce(
        owner.rlike(rf"(?<![^ ,.])(?:{_INVESTOR_WORDS})(?![^ ,.])"), lit(False)
    )
