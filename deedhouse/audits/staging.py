"""Audit the load outcomes of staged sales and the data that loads skip by design."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    struct,
    upper,
    when,
)

from deedhouse.functions.parcels import (
    truncate_tax_map_id,
    extract_street_initial,
    extract_street,
)
from deedhouse.functions.values import empty_to_null
from deedhouse.operators import sales
from deedhouse.operators.grouping import first_per_key, join_groups, last_per_key
from deedhouse.schemas import PARCEL_ID_LENGTH


def classify_staged_sales(
    staged: DataFrame, parcels: DataFrame, facts: DataFrame
) -> DataFrame:
    """Classify each staged row by its expected load outcome, so that every row is accounted for.

    The `outcome` is an amount or id validation error, or else `already_stored`, `duplicate` or `loaded`. It is
    resolved once per distinct sale and joined back, since a sale may have been staged any number of times.
    """
    id_cols = ["src_seq", "batch_id", "parcel_id"]
    invalid = staged.select(*id_cols, sales.sale_problem().alias("outcome")).filter(
        col("outcome").isNotNull()
    )

    dedup_keys = ["parcel_id", "sales_date", "sales_amount", "owner_name"]
    undated_key_cols = [
        when(col("sales_date").isNull(), col(name)).alias(name)
        for name in dedup_keys[2:]
    ]
    loadable = sales.get_loadable_sales(staged).select(
        *id_cols, "sales_date", *undated_key_cols
    )
    stored_keys = sales.get_stored_sale_dates(facts, parcels).withColumn(
        "is_stored", lit(True)
    )
    first_occurrences = loadable.groupBy(*dedup_keys).agg(
        F.min("src_seq").alias("first_seq")
    )
    sale_lookup = first_occurrences.join(
        stored_keys, ["parcel_id", "sales_date"], "left"
    )
    outcome = (
        when(col("is_stored"), "already_stored")
        .when(col("src_seq") > col("first_seq"), "duplicate")
        .otherwise("loaded")
    )
    return invalid.unionByName(
        join_groups(loadable, sale_lookup, dedup_keys).select(
            *id_cols, outcome.alias("outcome")
        )
    )


def find_unsearchable_streets(staged: DataFrame) -> DataFrame:
    """Count the sales that no search by year and street initial can match, grouped by reason and street."""
    street = extract_street(col("property_address"))
    reason = (
        when(coalesce(street, lit("")) == "", "no_address")
        .when(extract_street_initial(col("property_address")).isNull(), "other_initial")
        .when(col("sales_date").isNull(), "no_date")
    )
    unsearchable = staged.select(
        reason.alias("reason"), upper(street).alias("street"), "parcel_id"
    ).dropna(subset="reason")
    return unsearchable.groupBy("reason", "street").agg(
        count("*").alias("n_rows"), count_distinct("parcel_id").alias("n_parcels")
    )


def find_malformed_parcel_ids(staged: DataFrame, parcels: DataFrame) -> DataFrame:
    """Find staged parcel ids that are not eleven digits and suggest the most likely repair for each.

    A load rejects sales whose id is too long, and creates a duplicate parcel if an id has lost its leading zero. The
    repair candidates are the id's first eleven digits, its last eleven, and its first run of digits, each left-padded
    with zeros. `is_confirmed` is true if the candidate's stored parcel shares a tax map id with one of the staged rows.
    Confirmed candidates rank first, then stored ones, with ties broken in the order listed above.
    """
    raw_id = col("parcel_id")
    id_pattern = rf"\d{{{PARCEL_ID_LENGTH}}}"
    digits = empty_to_null(regexp_replace(raw_id, r"\D", ""))
    defect = (
        when(digits.isNull(), "no_number")
        .when(raw_id.rlike(rf"\A[\s\u00a0]*+{id_pattern}[\s\u00a0]*+\z"), "padded")
        .when(length(digits) < PARCEL_ID_LENGTH, "too_short")
        .when(length(digits) > PARCEL_ID_LENGTH, "too_long")
        .otherwise("extra_characters")
    )
    candidate_exprs = (
        digits,
        right(digits, lit(PARCEL_ID_LENGTH)),
        empty_to_null(regexp_extract(raw_id, r"\d+", 0)),
    )
    candidates = posexplode(
        array(*[lpad(expr, PARCEL_ID_LENGTH, "0") for expr in candidate_exprs])
    )
    malformed_counts = (
        staged.filter(~raw_id.rlike(rf"\A{id_pattern}\z"))
        .groupBy("parcel_id", "tax_map_id")
        .count()
    )
    repairs = malformed_counts.select(
        "*", defect.alias("defect"), candidates.alias("guess", "repaired_id")
    )
    stored_parcels = parcels.select(
        raw_id.alias("repaired_id"), "id", col("tax_map_id").alias("stored_tax_map_id")
    )
    tax_map_matches = truncate_tax_map_id(col("tax_map_id")) == col("stored_tax_map_id")
    checked_repairs = (
        repairs.join(stored_parcels, "repaired_id", "left")
        .groupBy("parcel_id", "defect", "guess", "repaired_id", "id")
        .agg(
            F.sum("count").alias("n_rows"),
            (count_if(tax_map_matches) > 0).alias("is_confirmed"),
        )
    )
    return first_per_key(
        checked_repairs,
        ["parcel_id"],
        [~col("is_confirmed"), col("id").isNull(), "guess"],
    ).drop("guess")


def detect_attribute_drift(staged: DataFrame, parcels: DataFrame) -> DataFrame:
    """Find dimension attributes that differ from the parcel's latest staged sale. Loads never update these attributes."""
    dated_sales = sales.with_parcel_attributes(
        staged.filter(col("sales_date").isNotNull())
    )
    staged_attributes = dated_sales.select(
        "parcel_id",
        "sales_date",
        "src_seq",
        struct(*sales.LISTED_ATTRIBUTES).alias("listed"),
    )
    latest_attributes = last_per_key(
        staged_attributes, ["parcel_id"], ["sales_date", "src_seq"]
    )
    comparisons = [
        struct(
            lit(name).alias("attribute_name"),
            col(name).alias("stored_value"),
            col("listed")[name].alias("staged_value"),
        )
        for name in sales.LISTED_ATTRIBUTES
    ]
    unpivoted = parcels.join(latest_attributes, "parcel_id").select(
        "parcel_id", inline(array(*comparisons)), "sales_date"
    )
    return unpivoted.filter(~col("stored_value").eqNullSafe(col("staged_value")))
