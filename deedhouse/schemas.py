"""Table schemas, and the mappings between page labels and columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MONEY = "decimal(19,2)"
MONEY_TOTAL = "decimal(29,2)"
PARCEL_ID_LENGTH = 11
TAX_MAP_ID_LENGTH = 14

SALE_YEAR_PARTITION = "year(sales_date)"


def ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    `key` lists the columns that identify rows for in-place updates. `lineage` lists additional stored columns that
    record a row's origin; they are only returned on request. `partition` is a SQL expression for the integer partition
    value; without one, a table with a key is range-partitioned on that key. Files are sorted by `order`, which
    defaults to the key.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    lineage: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ddl(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        """The physical schema: the table's columns, its lineage columns, and the job that wrote the row."""
        return {**self.types, **self.lineage, "job": "string"}


class Attribute(NamedTuple):
    label: str
    column: str
    data_type: str


# The building attributes: label on the county's residential page, warehouse column and type.
BUILDING_ATTRIBUTES = (
    Attribute("Card", "card", "string"),
    Attribute("Class", "class", "string"),
    Attribute("Grade", "grade", "string"),
    Attribute("CDU", "cdu", "string"),
    Attribute("Style", "style", "string"),
    Attribute("Acres", "acres", "double"),
    Attribute("Year Built / Effective Year", "year_built_effective_year", "string"),
    Attribute("Remodeled Year", "remodeled_year", "string"),
    Attribute("Base Area", "base_area", "string"),
    Attribute("Finished Bsmt Area", "finished_bsmt_area", "string"),
    Attribute("Number of Stories", "number_of_stories", "int"),
    Attribute("Exterior Wall", "exterior_wall", "string"),
    Attribute("Basement", "basement", "string"),
    Attribute("Physical Condition", "physical_condition", "string"),
    Attribute("Heating", "heating", "string"),
    Attribute("Heating Fuel Type", "heat_fuel_type", "string"),
    Attribute("Heating System", "heating_system", "string"),
    Attribute("Attic Code", "attic_code", "string"),
    Attribute("Fireplaces: 1 Story/2 Story", "fireplaces", "string"),
    Attribute("Parking", "parking", "string"),
    Attribute("Total Rooms", "total_rooms", "int"),
    Attribute("Full Baths", "full_baths", "int"),
    Attribute("Half Baths", "half_baths", "int"),
    Attribute("Total Fixtures", "total_fixtures", "int"),
    Attribute("Additional Fixtures", "additional_fixtures", "int"),
    Attribute("Bed Rooms", "bed_rooms", "int"),
    Attribute("Family Room", "family_room", "int"),
    Attribute("Living Units", "living_units", "int"),
)
BUILDING_TYPES = {
    attribute.column: attribute.data_type for attribute in BUILDING_ATTRIBUTES
}

# Labels in the county's site block, keyed by column, in page order. The closing label only delimits the last field.
SITE_LABELS = {
    "site_location": "Site Location",
    "legal_description": "Legal Description",
    "map_number": "Map Number",
    "municipality": "Municipality",
    "school_district": "School District",
    "property_type": "Property Type",
    "homestead_status_next": "Homestead Status - Next School Bill Cycle",
    "homestead_status_current": "Homestead Status - Current School Bill Cycle",
    "homestead_percent": "Homestead %",
    "homestead_approved_year": "Homestead Approved Year",
    "additional_info": "Additional Info",
}
CLOSING_SITE_LABEL = "Veteran's Exemption"

SITE_ATTRIBUTES = (
    "legal_description",
    "municipality",
    "school_district",
    "property_type",
)
STAGED_SITE_FIELDS = ("site_location", *SITE_ATTRIBUTES)

# The seven sale columns, in result grid and CSV order, and the matching CSV header.
SALE_TYPES = {
    "parcel_id": "string",
    "tax_map_id": "string",
    "owner_name": "string",
    "property_address": "string",
    "sales_date": "date",
    "sales_amount": "string",
    "land_use_description": "string",
}
SALE_COLUMNS = tuple(SALE_TYPES)
CSV_HEADER = (
    "ParcelID",
    "TaxMapID",
    "OwnerName",
    "PropertyAddress",
    "SalesDate",
    "SalesAmount",
    "LandUseDescription",
)

SALES_FILES = Table(
    "sales_files", {"file_id": "bigint", "file_name": "string", "csv_text": "string"}
)
CAPTURED_PAGES = Table(
    "captured_pages",
    {
        "page_id": "bigint",
        "page_kind": "string",
        "parcel_id": "string",
        "url": "string",
        "html": "string",
        "captured_at": "timestamp",
    },
    order=("page_kind", "parcel_id"),
)
STREET_SEARCHES = Table(
    "street_searches",
    {
        "search_id": "bigint",
        "street_name": "string",
        "start_date": "string",
        "end_date": "string",
        "requested_on": "date",
    },
)

SALES_UPLOAD = Table(
    "sales_upload",
    {
        "src_seq": "bigint",
        "batch_id": "bigint",
        "scraped_at": "timestamp",
        **SALE_TYPES,
    },
    lineage={"date_text": "string", "page_id": "bigint", "row_pos": "int"},
)
DIM_PARCEL = Table(
    "dim_parcel",
    {
        "id": "bigint",
        "parcel_id": "string",
        "tax_map_id": "string",
        "property_address": "string",
        "land_use_type": "string",
        "land_use_subtype": "string",
        **dict.fromkeys(SITE_ATTRIBUTES, "string"),
        "last_modified_date": "timestamp",
    },
    key=("parcel_id", "id"),
    lineage={"batch_id": "bigint", "page_id": "bigint"},
)
FACT_SALES = Table(
    "fact_sales",
    {
        "id": "bigint",
        "sales_date": "date",
        "sales_amount": MONEY,
        "owner_name": "string",
    },
    lineage={"batch_id": "bigint", "page_id": "bigint"},
    partition=SALE_YEAR_PARTITION,
)
AMOUNT_ERRORS = Table("sales_upload_amount_errors", SALE_TYPES)
RESIDENTIAL_DETAILS = Table(
    "dim_parcel_residential_details",
    {"id": "bigint", **BUILDING_TYPES},
    lineage={"page_id": "bigint", "is_placeholder": "boolean"},
)
RESIDENTIAL_STAGING = Table(
    "stg_parcel_residential_details",
    {"src_seq": "bigint", "parcel_id": "string", **BUILDING_TYPES},
    lineage=RESIDENTIAL_DETAILS.lineage,
)
SITE_STAGING = Table(
    "stg_parcel_site_details",
    {
        "src_seq": "bigint",
        "parcel_id": "string",
        **dict.fromkeys(STAGED_SITE_FIELDS, "string"),
    },
    lineage={"page_id": "bigint"},
)
HISTORY_STAGING = Table(
    "stg_sale_history",
    {
        "src_seq": "bigint",
        "parcel_id": "string",
        "owner": "string",
        "sale_date": "string",
        "sale_price": "string",
    },
    lineage={"page_id": "bigint"},
)
WAREHOUSE_TABLES = (
    SALES_UPLOAD,
    DIM_PARCEL,
    FACT_SALES,
    AMOUNT_ERRORS,
    RESIDENTIAL_DETAILS,
    RESIDENTIAL_STAGING,
    SITE_STAGING,
    HISTORY_STAGING,
)

# Control tables, created on first insert.
REJECTS = Table(
    "rejects",
    {
        "source": "string",
        "source_id": "bigint",
        "parcel_id": "string",
        "reason": "string",
        "raw": "string",
    },
)
LOADED_FILES = Table(
    "loaded_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "n_bytes": "bigint",
        "modified_micros": "bigint",
        "digest": "string",
    },
)
# Result pages already parsed into `listed_sales`, and site pages whose sale history has been merged.
PARSED_PAGES = Table("parsed_pages", {"page_id": "bigint"})
APPLIED_PAGES = Table("applied_pages", {"page_id": "bigint"})
# All parsed result grid rows. `street_key` is the lowercased street name; `problem` is set for malformed rows.
LISTED_SALES = Table(
    "listed_sales",
    {
        "page_id": "bigint",
        "row_pos": "int",
        **SALE_TYPES,
        **dict.fromkeys(("street_key", "problem", "raw"), "string"),
    },
    partition=SALE_YEAR_PARTITION,
    order=("street_key",),
)
# One worklist of pending parcels per detail kind, and a log of parcels removed from the worklists.
_WORKLIST_TYPES = {"parcel_id": "string", "id": "bigint", "batch_id": "bigint"}
WORKLISTS = {
    kind: Table(f"{kind}_worklist", _WORKLIST_TYPES, key=DIM_PARCEL.key)
    for kind in ("residential", "site")
}
FINISHED_PARCELS = Table(
    "finished_parcels",
    {"detail_kind": "string", **_WORKLIST_TYPES, "page_id": "bigint"},
)
# Rows removed from each table by a repair, with the job that originally wrote them.
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        {**table.types, "outcome": "string"},
        lineage={**table.lineage, "written_by": "string"},
    )
    for table in (FACT_SALES, RESIDENTIAL_DETAILS)
}
# Single-row metadata table for the bucketed index of dimension keys.
PARCEL_INDEX = Table(
    "parcel_index",
    {
        "folder": "string",
        "n_buckets": "int",
        "n_parcels": "bigint",
        "last_id": "bigint",
    },
)
OWNER_IDENTITIES = Table(
    "owner_identities",
    {
        "owner_name": "string",
        "owner_id": "bigint",
        "canonical_name": "string",
        "owner_kind": "string",
        "n_records": "bigint",
    },
)
CONTROL_TABLES = (
    REJECTS,
    LOADED_FILES,
    PARSED_PAGES,
    APPLIED_PAGES,
    LISTED_SALES,
    *WORKLISTS.values(),
    FINISHED_PARCELS,
    *QUARANTINE_TABLES.values(),
    PARCEL_INDEX,
    OWNER_IDENTITIES,
)
