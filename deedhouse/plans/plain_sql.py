"""Reference DuckDB SQL for the output of the warehouse jobs. New surrogate keys are arbitrary, so they are omitted."""

from deedhouse.audits.plain_sql import TRUNCATED_AMOUNT_RECOVERY
from deedhouse.extract.plain_sql import (
    OWNER_HISTORY_EXTRACT,
    RESIDENTIAL_PROJECTION,
    RESIDENTIAL_VALUE_REJECTS,
    RESULT_PAGES_EXTRACT,
    RESULT_RECORDS,
    SITE_PROJECTION,
)
from deedhouse.functions.plain_sql import LOAD_TIME, street
from deedhouse.operators.plain_sql import (
    HISTORY_PROBLEM,
    LISTED_ATTRIBUTES,
    PARCEL_PROJECTION,
    SALE_SELECT_LIST,
    SALE_PROBLEM,
    SITE_STAGING_PRUNE,
    STAGING_REJECTS,
    TOP_AMOUNTS,
    validated_history_sql,
    distinct_history_sql,
    distinct_sales,
    new_sales_sql,
)
from deedhouse.schemas import SITE_ATTRIBUTES, WAREHOUSE_TABLES
from deedhouse.sources.plain_sql import CSV_RECORDS


def _join_sites_sql(sites_sql: str, last_column: str) -> str:
    attributes = ", ".join(
        f"if(s.parcel_id IS NULL, p.{name}, s.{name}) AS {name}"
        for name in SITE_ATTRIBUTES
    )
    return f"""
    SELECT p.id, p.parcel_id, p.property_address, {attributes},
           if(s.parcel_id IS NULL, p.last_modified_date, {LOAD_TIME}) AS last_modified_date, {last_column}
    FROM dim_parcel p LEFT JOIN ({sites_sql}) s ON s.parcel_id = if(p.municipality IS NULL, p.parcel_id, NULL)"""


WAREHOUSE_SETUP = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count("{column}") AS n_null FROM {table.name}"""
    for table in WAREHOUSE_TABLES
    for position, (column, data_type) in enumerate(table.types.items(), start=1)
)

_NEW_SALES = new_sales_sql(distinct_sales("FROM sales_upload", "src_seq"))

LOAD_SALES = f"""
SELECT parcel_id, sales_date, sales_amount, owner_name, false AS is_new FROM fact_sales LEFT JOIN dim_parcel USING (id)
UNION ALL
SELECT parcel_id, sales_date, sales_amount, owner_name, true FROM ({_NEW_SALES})"""

MERGED_PARCELS = f"""
SELECT *, false AS is_new FROM dim_parcel
UNION ALL BY NAME
SELECT *, {LOAD_TIME} AS last_modified_date, true AS is_new
FROM ({PARCEL_PROJECTION}) ANTI JOIN dim_parcel USING (parcel_id)"""

TRUNCATED_AMOUNT_QUARANTINE = f"""
SELECT {SALE_SELECT_LIST}, false AS is_new FROM sales_upload_amount_errors
UNION ALL
SELECT {SALE_SELECT_LIST}, true FROM sales_upload WHERE contains(sales_amount, '...')"""

_STREET_MATCHES = f"""
SELECT * FROM ({RESULT_PAGES_EXTRACT})
WHERE sales_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31' AND starts_with(lower({street()}), 'm')"""

STREET_SALES_LOAD = f"""
SELECT parcel_id, sales_date, sales_amount, owner_name, page_id,
       parcel_id NOT IN (SELECT parcel_id FROM dim_parcel) AS new_parcel
FROM ({new_sales_sql(distinct_sales(_STREET_MATCHES, "page_id, row_pos"))})"""

_SLICE_ORDER = f"year(sales_date) DESC, lower(left({street()}, 1)), page_id, row_pos"
BACKFILL_ROWS = f"""
SELECT * FROM ({RESULT_PAGES_EXTRACT})
WHERE year(sales_date) BETWEEN 2015 AND 2024 AND regexp_matches({street()}, '^[A-Za-z]')"""

# The next two queries expect `BACKFILL_ROWS` to be available as `found`.
BACKFILL_FACTS = distinct_sales("FROM found", _SLICE_ORDER)
BACKFILL_PARCELS = f"""
SELECT left(f.parcel_id, 11) AS parcel_id, {LISTED_ATTRIBUTES} FROM found f
QUALIFY row_number() OVER (PARTITION BY left(f.parcel_id, 11) ORDER BY {_SLICE_ORDER}) = 1"""

BACKFILL_SALES = f"""
WITH found AS MATERIALIZED ({BACKFILL_ROWS})
SELECT p.*, count(f.sales_date) AS n_sales, CAST(sum(f.sales_amount) AS DECIMAL(29,2)) AS total_amount
FROM ({BACKFILL_PARCELS}) p LEFT JOIN ({BACKFILL_FACTS}) f ON f.parcel_id = p.parcel_id GROUP BY ALL"""

RESIDENTIAL_MERGE = """
SELECT *, false AS is_new FROM dim_parcel_residential_details
UNION ALL
SELECT p.id, s.* EXCLUDE (src_seq, parcel_id), true
FROM stg_parcel_residential_details s JOIN dim_parcel p ON p.parcel_id = s.parcel_id
WHERE p.id NOT IN (SELECT id FROM dim_parcel_residential_details)
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.src_seq) = 1"""

SALE_HISTORY_MERGE = f"""
SELECT id, sales_date, sales_amount, owner_name
FROM ({new_sales_sql(distinct_history_sql("FROM stg_sale_history", "src_seq"))}) JOIN dim_parcel USING (parcel_id)"""

DIM_PARCEL_ENRICH = _join_sites_sql(
    "FROM stg_parcel_site_details QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY src_seq) = 1",
    "s.parcel_id IS NOT NULL AS is_updated",
)

SITE_STAGING_REFRESH = f"""
SELECT * EXCLUDE (src_seq), false AS is_new FROM ({SITE_STAGING_PRUNE})
UNION ALL
SELECT * EXCLUDE (page_id), true FROM ({SITE_PROJECTION}) ANTI JOIN stg_parcel_site_details USING (parcel_id)
WHERE parcel_id IN (SELECT parcel_id FROM dim_parcel WHERE municipality IS NULL)"""

FIRST_BUILDING_PER_PARCEL = f"""
FROM ({RESIDENTIAL_PROJECTION}) QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY page_id) = 1"""

ENRICH_RESIDENTIAL = f"""
SELECT p.id, p.parcel_id, b.* EXCLUDE (parcel_id)
FROM dim_parcel p JOIN ({FIRST_BUILDING_PER_PARCEL}) b ON b.parcel_id = p.parcel_id
WHERE p.id NOT IN (SELECT id FROM dim_parcel_residential_details)"""

ENRICH_SITE = _join_sites_sql(SITE_PROJECTION, "s.page_id")

PAGE_HISTORY = distinct_history_sql(
    f"FROM ({OWNER_HISTORY_EXTRACT}) WHERE page_id IN (SELECT page_id FROM ({SITE_PROJECTION}))",
    "entry_pos",
)

ENRICH_SITE_HISTORY = f"""
SELECT id, parcel_id, sales_date, sales_amount, owner_name
FROM ({new_sales_sql(PAGE_HISTORY)}) JOIN dim_parcel USING (parcel_id) WHERE municipality IS NULL"""

WAREHOUSE_REFRESH = f"""
WITH parcels AS MATERIALIZED ({MERGED_PARCELS}),
loaded AS MATERIALIZED (SELECT parcel_id, sales_date, sales_amount FROM ({LOAD_SALES})),
facts AS (
    FROM loaded
    UNION ALL
    SELECT parcel_id, sales_date, sales_amount FROM ({PAGE_HISTORY}) ANTI JOIN loaded USING (parcel_id, sales_date)
    WHERE parcel_id IN (SELECT parcel_id FROM parcels WHERE municipality IS NULL))
SELECT p.parcel_id, p.is_new, coalesce(p.municipality, s.municipality) AS municipality,
       d.id IS NOT NULL OR b.page_id IS NOT NULL AS has_details,
       if(d.id IS NULL, b.bed_rooms, d.bed_rooms) AS bed_rooms,
       count(f.parcel_id) AS n_sales, CAST(sum(f.sales_amount) AS DECIMAL(29,2)) AS total_amount,
       max(f.sales_date) AS last_sale_date
FROM parcels p
LEFT JOIN dim_parcel_residential_details d ON d.id = p.id
LEFT JOIN ({FIRST_BUILDING_PER_PARCEL}) b ON b.parcel_id = p.parcel_id
LEFT JOIN ({SITE_PROJECTION}) s ON s.parcel_id = p.parcel_id
LEFT JOIN facts f ON f.parcel_id = p.parcel_id
GROUP BY 1, 2, 3, 4, 5"""

ENRICH_REQUESTED_PARCELS = f"""
SELECT r.parcel_id, p.id IS NOT NULL AS is_known, s.page_id AS site_page_id, b.page_id AS residential_page_id,
       if(is_known, coalesce(p.municipality, s.municipality), NULL) AS municipality,
       if(is_known AND d.id IS NULL, b.bed_rooms, d.bed_rooms) AS bed_rooms,
       is_known AND d.id IS NULL AND b.page_id IS NOT NULL AS details_added,
       coalesce(h.n_sales, 0) AS n_sales_added, CAST(h.amount AS DECIMAL(29,2)) AS amount_added
FROM (SELECT DISTINCT parcel_id FROM ({TRUNCATED_AMOUNT_QUARANTINE})) r
LEFT JOIN dim_parcel p ON p.parcel_id = r.parcel_id
LEFT JOIN dim_parcel_residential_details d ON d.id = p.id
LEFT JOIN ({FIRST_BUILDING_PER_PARCEL}) b ON b.parcel_id = r.parcel_id
LEFT JOIN ({SITE_PROJECTION}) s ON s.parcel_id = r.parcel_id
LEFT JOIN (SELECT parcel_id, count(*) AS n_sales, sum(sales_amount) AS amount
           FROM ({new_sales_sql(PAGE_HISTORY)}) GROUP BY 1) h ON h.parcel_id = p.parcel_id"""

WAREHOUSE_REPAIR = """
SELECT 'fact_sales' AS table_name, id, sales_date, sales_amount, owner_name,
       CASE WHEN id NOT IN (SELECT id FROM dim_parcel) THEN 'orphan'
            WHEN sales_date IS NULL OR row_number() OVER same_day = 1 THEN 'kept'
            WHEN sales_amount IS NOT DISTINCT FROM first_value(sales_amount) OVER same_day
                 AND owner_name IS NOT DISTINCT FROM first_value(owner_name) OVER same_day THEN 'duplicate'
            ELSE 'conflict' END AS outcome
FROM fact_sales
WINDOW same_day AS (PARTITION BY id, sales_date ORDER BY sales_amount DESC NULLS LAST, owner_name NULLS LAST)
UNION ALL
SELECT 'dim_parcel_residential_details', id, NULL, NULL, NULL, if(id IN (SELECT id FROM dim_parcel), 'kept', 'orphan')
FROM dim_parcel_residential_details"""

QUARANTINE_RELEASE = f"""
SELECT e.parcel_id, e.sales_date, e.sales_amount, e.owner_name,
       CASE WHEN recovered_amount IS NULL THEN 'unrecovered' WHEN p.id IS NULL THEN 'unknown_parcel'
            WHEN f.id IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER same_day = 1 THEN 'released' ELSE 'duplicate' END AS outcome,
       CASE WHEN f.id IS NOT NULL THEN f.sales_amount
            WHEN p.id IS NOT NULL THEN first_value(recovered_amount) OVER same_day END AS fact_amount
FROM sales_upload_amount_errors e
LEFT JOIN ({TRUNCATED_AMOUNT_RECOVERY}) r USING (parcel_id, sales_date, sales_amount)
LEFT JOIN dim_parcel p ON p.parcel_id = e.parcel_id
LEFT JOIN ({TOP_AMOUNTS}) f ON f.id = p.id AND f.sales_date = e.sales_date
WINDOW same_day AS (PARTITION BY e.parcel_id, e.sales_date
                    ORDER BY recovered_amount DESC NULLS LAST, e.owner_name NULLS LAST, e.sales_amount)"""

# The rejects table without `raw`, whose format is unspecified.
REJECT_REASONS = f"""
FROM ({STAGING_REJECTS}
      UNION ALL SELECT 'sales_files', file_id, parcel_id, coalesce(problem, {SALE_PROBLEM}) FROM ({CSV_RECORDS})
      UNION ALL SELECT 'results', page_id, parcel_id, coalesce(problem, {SALE_PROBLEM}) FROM ({RESULT_RECORDS})
      UNION ALL SELECT 'site', page_id, parcel_id, {HISTORY_PROBLEM}
                FROM ({validated_history_sql(OWNER_HISTORY_EXTRACT)}) LEFT JOIN dim_parcel USING (parcel_id)
      UNION ALL SELECT 'residential', page_id, parcel_id, 'bad_number' FROM ({RESIDENTIAL_VALUE_REJECTS}))
WHERE reason IS NOT NULL"""
