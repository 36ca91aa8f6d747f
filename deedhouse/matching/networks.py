"""Group owners linked by property transfers, and related parcels, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, trim

from deedhouse.functions.parcels import truncate_parcel_id, truncate_tax_map_id
from deedhouse.operators.components import connected_components
from deedhouse.operators.facts import get_deeds, parcel_date_window
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize


def find_transfer_networks(facts: DataFrame) -> DataFrame:
    """Group owners connected by unpriced transfers, such as families, their trusts and affiliated firms."""
    transfers = get_deeds(facts).withColumn(
        "giver", lag("owner").over(parcel_date_window())
    )
    unpriced_transfers = transfers.filter(col("sales_amount").isNull()).select(
        "giver", "owner"
    )
    return connected_components(unpriced_transfers).toDF(
        "owner", "n_links", "network", "network_size"
    )


def find_lineage_groups(staged_sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Group parcels that have shared a tax map id, directly or transitively: splits, mergers and mistyped ids.

    Each parcel is linked to the minimum parcel id for its tax map id, which avoids generating all pairs.
    """
    id_columns = [
        truncate_parcel_id(col("parcel_id")).alias("node"),
        truncate_tax_map_id(col("tax_map_id")).alias("tax_map_id"),
    ]
    id_pairs = materialize(
        staged_sales.select(*id_columns).union(parcels.select(*id_columns)).distinct()
    )
    valid_pairs = id_pairs.filter(trim("tax_map_id") != "")
    shared_ids = (
        valid_pairs.groupBy("tax_map_id")
        .agg(F.min("node").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    components = connected_components(
        join_groups(valid_pairs, shared_ids, ["tax_map_id"]).select("node", "first")
    )
    return (
        id_pairs.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("parcel_id"),
            coalesce("component", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
