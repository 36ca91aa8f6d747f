"""Entity resolution for owner names that refer to the same person, household or firm.

Names that are equal after cleaning resolve to one owner. Similarity alone is not enough, since many different people
have names one or two characters apart. Fuzzy matches require further evidence: both names were recorded for the same
deed, or one is a likely typo of a much more frequent buyer name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    length,
    lit,
    min_by,
    overlay,
    regexp_count,
    sequence,
    struct,
    trim,
    xxhash64,
)

from deedhouse.functions.owners import (
    clean_owner_name,
    build_name_key,
    owner_kind,
    normalize_owner_name,
)
from deedhouse.functions.parcels import truncate_parcel_id
from deedhouse.operators.components import connected_components
from deedhouse.operators.edit_distance import find_near_pairs
from deedhouse.operators.grouping import first_per_key, join_groups
from deedhouse.operators.history import validate_history
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    OWNER_IDENTITIES,
    SALES_UPLOAD,
)
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.warehouse import Warehouse, new_job_name

# A name can be treated as a typo of one that appears on at least this many times as many deeds.
TYPO_FREQUENCY_RATIO = 25
OWNER_SOURCES = (FACT_SALES, SALES_UPLOAD, HISTORY_STAGING, DIM_PARCEL)


def find_similar_names(facts: DataFrame) -> DataFrame:
    """Return all pairs of owner names with an edit distance of one or two, as possible misspellings."""
    names = facts.select(normalize_owner_name(col("owner_name")).alias("name"))
    return find_near_pairs(names, "name").toDF("name_a", "name_b", "distance")


def resolve_owners(warehouse: Warehouse) -> None:
    """Refresh the warehouse's `owner_identities` table, preserving existing owner ids.

    Names no longer in staging are retained with a record count of zero, so they reuse their id if they reappear.
    """
    with warehouse.transaction(new_job_name("resolve-owners")) as transaction:
        previous = transaction.read(OWNER_IDENTITIES)
        resolved = owner_identities(*map(transaction.read, OWNER_SOURCES), previous)
        current = transaction.replace(OWNER_IDENTITIES, resolved)
        inactive = previous.join(current, "owner_name", "left_anti")
        transaction.append(OWNER_IDENTITIES, inactive.withColumn("n_records", lit(0)))


def owner_identities(
    facts: DataFrame,
    staged_sales: DataFrame,
    history: DataFrame,
    parcels: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return one row per raw owner name with its `owner_id`, `canonical_name`, `owner_kind` and `n_records`.

    The canonical name is the owner's most frequent name, and the id is its hash. Pass the result of a `previous`
    run to keep ids stable when new sales change the canonical name.
    """
    records = materialize(_build_owner_records(facts, staged_sales, history, parcels))
    n_deeds = count_distinct(struct("parcel_id", "sales_date")).alias("n_deeds")

    def count_names_and_match_typos() -> tuple[DataFrame, DataFrame]:
        name_counts = materialize(
            records.groupBy("key").agg(n_deeds, F.sum("n_records").alias("n_uses"))
        )
        return name_counts, materialize(_match_typos_to_frequent_names(name_counts))

    # Materialize the edges so the expensive name cleaning is not recomputed on every use.
    same_deed_edges, (name_counts, typo_edges) = run_concurrently(
        facts.sparkSession,
        lambda: materialize(_match_on_same_deed(records)),
        count_names_and_match_typos,
    )
    canonical_names = _select_canonical_names(
        same_deed_edges.union(typo_edges), name_counts
    )

    names = records.groupBy("owner_name", "key").agg(
        F.sum("n_records").alias("n_records")
    )
    resolved = names.join(canonical_names, "key", "left").withColumn(
        "canonical_name", coalesce("best", "key")
    )
    identities = resolved.select(
        "owner_name",
        xxhash64("canonical_name").alias("owner_id"),
        "canonical_name",
        owner_kind(col("canonical_name")).alias("owner_kind"),
        "n_records",
    )
    return (
        identities
        if previous is None
        else _carry_over_ids(materialize(identities), previous)
    )


def _build_owner_records(
    facts: DataFrame, staged_sales: DataFrame, history: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return distinct buyer records from all three sources, with the cleaned name (`core`) and match `key`."""
    sale_columns = ["owner_name", "sales_date"]
    parcel_id = truncate_parcel_id(trim("parcel_id")).alias("parcel_id")
    stored_sales = facts.join(parcels.select("id", "parcel_id"), "id", "left")
    records = stored_sales.select(*sale_columns, parcel_id).union(
        staged_sales.select(*sale_columns, parcel_id)
    )
    records = records.union(validate_history(history).select(*sale_columns, parcel_id))
    counts = records.groupBy(*records.columns).agg(count("*").alias("n_records"))
    cleaned = counts.filter(col("owner_name").rlike(r"[^\s.,]")).withColumn(
        "core", clean_owner_name(col("owner_name"))
    )
    return cleaned.withColumn("key", _match_key("core"))


def _match_key(name_column: str) -> Column:
    return get(
        array_remove(array(build_name_key(col(name_column)), name_column), ""), 0
    )


def _match_on_same_deed(records: DataFrame) -> DataFrame:
    """Pair the keys of similar names with the same parcel and date. An equal price on another parcel is not evidence.

    Names are similar if their edit distance is at most two, or one appends words to the other, such as a spouse's name.
    """
    deed_keys = ["sales_date", "parcel_id"]
    names = records.select("core", *deed_keys).dropna()
    multi_name_deeds = (
        names.groupBy(*deed_keys)
        .agg((F.min("core") < F.max("core")).alias("differ"))
        .filter("differ")
    )
    names = materialize(
        join_groups(names, multi_name_deeds, deed_keys, "left_semi").distinct()
    )
    fuzzy_matches = find_near_pairs(names, "core", within=deed_keys).select(
        "text_a", "text_b"
    )
    n_words = explode(sequence(lit(1), regexp_count("core", lit(" ")) + 1))
    prefixes = names.withColumn("n_words", n_words).select(
        *deed_keys,
        expr("substring_index(core, ' ', n_words)").alias("core"),
        col("core").alias("longer")
    )
    prefix_matches = (
        prefixes.filter("core != longer")
        .join(names, [*deed_keys, "core"])
        .select("core", "longer")
    )
    return fuzzy_matches.union(prefix_matches).select(
        _match_key("text_a"), _match_key("text_b")
    )


def _match_typos_to_frequent_names(name_counts: DataFrame) -> DataFrame:
    """Match names to a much more frequent name that differs by one substituted, deleted, inserted or moved character."""

    def generate_deletion_variants(names: DataFrame) -> DataFrame:
        position = explode(sequence(lit(1), length("key") + 1))
        return names.withColumn("at", position).withColumn(
            "stem", xxhash64(overlay("key", lit(""), "at", 1))
        )

    frequent_names = name_counts.filter(col("n_deeds") >= TYPO_FREQUENCY_RATIO)
    max_length = frequent_names.agg(F.max(length("key"))).scalar()
    names = name_counts.filter(length("key") <= max_length + 1)

    frequency_order = [-col("n_meant"), "meant"]
    corrections = generate_deletion_variants(frequent_names).selectExpr(
        "stem", "key AS meant", "n_deeds AS n_meant"
    )
    best_corrections = materialize(
        first_per_key(corrections, ["stem"], frequency_order)
    )
    candidates = (
        generate_deletion_variants(names)
        .select("stem", "key", "n_deeds")
        .join(best_corrections, "stem")
    )
    typos = candidates.filter(col("n_meant") >= TYPO_FREQUENCY_RATIO * col("n_deeds"))
    return first_per_key(typos, ["key"], frequency_order).select("key", "meant")


def _select_canonical_names(edges: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Map each linked `key` to the most frequent key (`best`) in its connected component."""
    components = connected_components(edges).select(
        col("node").alias("key"), "component"
    )
    frequency_order = struct(-col("n_deeds"), -col("n_uses"), "key")
    canonical_names = (
        name_counts.join(components, "key")
        .groupBy("component")
        .agg(min_by("key", frequency_order).alias("best"))
    )
    return join_groups(components, canonical_names, ["component"])


def _carry_over_ids(identities: DataFrame, previous: DataFrame) -> DataFrame:
    """Assign each previous id to the owner with the largest share of its records.

    An owner assigned several ids keeps the one with the most records.
    """
    matched = identities.join(
        previous.select("owner_name", col("owner_id").alias("earlier_id")), "owner_name"
    )
    overlaps = matched.groupBy("owner_id", "earlier_id").agg(
        F.sum("n_records").alias("weight")
    )
    # An owner whose hash equals the previous id takes priority; otherwise two owners would share that id.
    is_different_id = col("owner_id") != col("earlier_id")
    best_matches = first_per_key(
        overlaps, ["earlier_id"], [is_different_id, -col("weight"), "owner_id"]
    )
    id_mapping = first_per_key(
        best_matches, ["owner_id"], [-col("weight"), "earlier_id"]
    )
    with_previous_ids = join_groups(identities, id_mapping, ["owner_id"], "left")
    return with_previous_ids.withColumn(
        "owner_id", coalesce("earlier_id", "owner_id")
    ).select(*identities.columns)
