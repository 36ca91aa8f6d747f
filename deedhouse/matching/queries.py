"""Name, address and parcel matching queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.matching import addresses, networks, owners
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    OWNER_IDENTITIES,
    SALES_UPLOAD,
    SITE_STAGING,
)
from deedhouse.sources.tables import read_table, read_tables
from deedhouse.sources.warehouse import Warehouse


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners transitively connected by nominal transfers."""
    return networks.find_transfer_networks(read_table(spark, data_dir, FACT_SALES))


def parcel_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels transitively connected by shared tax map ids."""
    return networks.find_lineage_groups(
        *read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL)
    )


def similar_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of owner names with an edit distance of one or two."""
    return owners.find_similar_names(read_table(spark, data_dir, FACT_SALES))


def owner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every owner name in sales and history records to a stable person, household or firm id.

    In a warehouse, reuse the ids that `resolve_owners` persisted alongside the canonical names and owner kinds.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    previous = (
        snapshot.read(OWNER_IDENTITIES)
        if snapshot.has_table(OWNER_IDENTITIES)
        else None
    )
    identities = owners.owner_identities(
        *read_tables(spark, data_dir, *owners.OWNER_SOURCES), previous
    )
    return identities.selectExpr("owner_name", "owner_id", "n_records AS n_rows")


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized address per parcel, split into house number, street, suffix and unit."""
    return addresses.standardize_addresses(
        *read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL, SITE_STAGING)
    )
