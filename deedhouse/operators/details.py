"""Find parcels missing building or site details, and prepare staged details for the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedhouse.operators.grouping import first_per_key


def find_parcels_missing_building(parcels: DataFrame, details: DataFrame) -> DataFrame:
    """Return parcels without a details row. Placeholder rows count, so vacant land is not looked up repeatedly."""
    return parcels.join(details.select("id"), "id", "left_anti")


def find_parcels_missing_site(parcels: DataFrame) -> DataFrame:
    """Return parcels with a null municipality. Any other value, even an empty string, marks site details as loaded."""
    return parcels.filter(col("municipality").isNull())


def find_unstaged_site_parcels(
    parcels: DataFrame, site_staging: DataFrame
) -> DataFrame:
    """Return parcels whose site details are neither loaded nor staged."""
    return find_parcels_missing_site(parcels).join(
        site_staging.select("parcel_id").distinct(), "parcel_id", "left_anti"
    )


def get_pending_site_rows(site_staging: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return staged site rows, excluding parcels whose site details are already loaded."""
    loaded_ids = parcels.filter(col("municipality").isNotNull()).select("parcel_id")
    return site_staging.join(loaded_ids, "parcel_id", "left_anti")


def deduplicate_staging(staging: DataFrame) -> DataFrame:
    """Keep the first staged row per parcel, ordered by `src_seq`."""
    return first_per_key(staging, ["parcel_id"], ["src_seq"])


def join_site_details(parcels: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner join parcels missing site details to `sites`, overwriting shared columns. `sites` is unique by parcel."""
    site_columns = [name for name in sites.columns if name != "parcel_id"]
    return (
        find_parcels_missing_site(parcels).drop(*site_columns).join(sites, "parcel_id")
    )
