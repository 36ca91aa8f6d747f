"""Filters that mirror the county's sales search: by street prefix and date range, or a backfill by year and initial."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from string import ascii_lowercase
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    explode,
    left,
    length,
    lit,
    lower,
    make_date,
    posexplode,
    position,
    split,
    when,
)

from deedhouse.functions.parcels import extract_street_initial, extract_street
from deedhouse.functions.values import to_iso_date

DEFAULT_SEARCH_DAYS = 365


def street_key() -> Column:
    """Return the lowercase street name used as the search key. Storing it as a column enables predicate pushdown."""
    return lower(extract_street(col("property_address")))


def on_street(prefix: str, key: Column | None = None) -> Column:
    """Check whether `street_key`, or a stored `key`, starts with `prefix`. Case-insensitive, with no wildcards."""
    return (street_key() if key is None else key).startswith(lower(lit(prefix)))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    @classmethod
    def parse(
        cls, start: str | None = None, end: str | None = None, today: date | None = None
    ) -> Self:
        """Parse yyyy-MM-dd dates. `start` defaults to 365 days ago and `end` to today, independently of each other."""
        today = today or date.today()
        return cls(
            (
                today - timedelta(days=DEFAULT_SEARCH_DAYS)
                if start is None
                else _parse_iso_date(start)
            ),
            today if end is None else _parse_iso_date(end),
        )

    def matches(self) -> Column:
        return col("sales_date").between(self.start, self.end)

    def years(self) -> range:
        return range(self.start.year, self.end.year + 1)


@dataclass(frozen=True)
class StreetSearch:
    """A search for sales within `period` on streets that start with `street`."""

    street: str
    period: Period

    @classmethod
    def parse(
        cls,
        street: str,
        start: str | None = None,
        end: str | None = None,
        today: date | None = None,
    ) -> Self:
        """Parse a search from user input. Raises `ValueError` for an empty street or an invalid date."""
        if not street:
            raise ValueError("a search needs the start of a street name")
        return cls(street, Period.parse(start, end, today))

    def matches_listed(self) -> Column:
        """Return a predicate for the `listed_sales` rows that match this search."""
        return self.period.matches() & on_street(self.street, col("street_key"))

    def __str__(self) -> str:
        return f"streets starting with {self.street!r} from {self.period.start} to {self.period.end}"


@dataclass(frozen=True)
class Backfill:
    """A backfill over an inclusive year range, with one search (slice) per year and street initial.

    Add digits to `initials` to include streets such as `2ND AVE`.
    """

    first_year: int
    last_year: int
    initials: str = ascii_lowercase

    def __post_init__(self):
        for year in (self.first_year, self.last_year):
            if isinstance(year, bool) or not isinstance(year, int):
                raise TypeError(f"years must be integers, not {year!r}")
        if not date.min.year <= self.first_year <= self.last_year <= date.max.year:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is no ascending range of years"
            )
        if not self.initials or len(set(self.initials.lower())) < len(self.initials):
            raise ValueError(
                f"the initials must be distinct characters, not {self.initials!r}"
            )

    def initial(self) -> Column:
        return extract_street_initial(col("property_address"), self.initials)

    @property
    def period(self) -> Period:
        return Period(date(self.first_year, 1, 1), date(self.last_year, 12, 31))

    def matches(self) -> Column:
        return self.period.matches() & self.initial().isNotNull()

    def matches_listed(self) -> Column:
        """Return a predicate for the `listed_sales` rows that match this backfill."""
        return self.matches() & col("street_key").isNotNull()

    def precedence(self) -> list[Column]:
        """Return sort keys that reproduce the slice run order: year descending, then position in `initials`."""
        return [-F.year("sales_date"), position(self.initial(), lit(self.initials))]

    def slices(self, spark: SparkSession) -> DataFrame:
        """Return one row per slice, with its date range and run order."""
        years = spark.range(self.first_year, self.last_year + 1, numPartitions=1)
        prefixes = posexplode(split(lit(self.initials), "")).alias(
            "letter_pos", "prefix"
        )
        year = col("sale_year")
        return years.select(col("id").cast("int").alias("sale_year"), prefixes).select(
            year,
            "prefix",
            make_date(year, lit(1), lit(1)).alias("start_date"),
            make_date(year, lit(12), lit(31)).alias("end_date"),
            (
                (self.last_year - year) * len(self.initials) + col("letter_pos") + 1
            ).alias("run_order"),
        )

    def slice_counts(self, sales: DataFrame) -> DataFrame:
        """Count matching rows and distinct parcels per slice, including empty slices."""
        match_counts = (
            sales.filter(self.matches())
            .groupBy(
                F.year("sales_date").alias("sale_year"), self.initial().alias("prefix")
            )
            .agg(
                count("*").alias("n_rows"),
                count_distinct("parcel_id").alias("n_parcels"),
            )
        )
        joined_df = self.slices(sales.sparkSession).join(
            match_counts, ["sale_year", "prefix"], "left"
        )
        return joined_df.fillna(0, ["n_rows", "n_parcels"])

    def empty_slices(self, matched_sales: DataFrame) -> list[tuple[int, str]]:
        """Return the (year, initial) pairs with no matching sales, in run order."""
        matched_keys = set(
            matched_sales.select(F.year("sales_date"), self.initial())
            .distinct()
            .collect()
        )
        return [
            key
            for key in product(reversed(self.period.years()), self.initials)
            if key not in matched_keys
        ]


def count_search_matches(searches: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Count matching rows and distinct parcels for each search in a single pass over the sales.

    Each street is exploded into one prefix per distinct search length, which turns the prefix match into an equi-join.
    """
    resolved_searches = _resolve_searches(searches)
    valid_searches = resolved_searches.filter("is_valid").select(
        "search_id", "prefix", "range_start", "range_end"
    )
    prefix_lengths = valid_searches.agg(collect_set(length("prefix"))).scalar()
    street_prefixes = (
        staged_df.select(
            "parcel_id",
            "sales_date",
            street_key().alias("street"),
            prefix_lengths.alias("lengths"),
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("street"))
        .select("parcel_id", "sales_date", left("street", "length").alias("prefix"))
    )
    match_stats = (
        street_prefixes.join(valid_searches, "prefix")
        .filter(col("sales_date").between(col("range_start"), col("range_end")))
        .groupBy("search_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("parcel_id").alias("n_parcels"),
            F.max("sales_date").alias("last_sale_date"),
        )
    )
    counts = {
        name: when(col("is_valid"), coalesce(name, lit(0)))
        for name in ("n_rows", "n_parcels")
    }
    return (
        resolved_searches.drop("prefix")
        .join(match_stats, "search_id", "left")
        .withColumns(counts)
    )


def _resolve_searches(searches: DataFrame) -> DataFrame:
    def resolve_date(column: str, default: Column) -> Column:
        return when(col(column).isNull(), default).otherwise(to_iso_date(col(column)))

    start = resolve_date("start_date", date_sub("requested_on", DEFAULT_SEARCH_DAYS))
    end = resolve_date("end_date", col("requested_on"))
    is_valid = (
        (coalesce("street_name", lit("")) != "") & start.isNotNull() & end.isNotNull()
    )
    return searches.select(
        "search_id",
        is_valid.alias("is_valid"),
        when(is_valid, start).alias("range_start"),
        when(is_valid, end).alias("range_end"),
        lower("street_name").alias("prefix"),
    )


def _parse_iso_date(text: str) -> date:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"{text!r} is not written yyyy-MM-dd")
    return date.fromisoformat(text)
