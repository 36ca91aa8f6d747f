"""DuckDB SQL implementations of the audits."""

from deedhouse.extract.plain_sql import DATALET_EXTRACT, SITE_BLOCK_EXTRACT
from deedhouse.functions.plain_sql import to_iso_date, quote_literal, street
from deedhouse.operators.plain_sql import (
    AMOUNT,
    LISTED_ATTRIBUTES,
    TOP_AMOUNTS,
    validated_history_sql,
    distinct_history_sql,
)
from deedhouse.schemas import BUILDING_ATTRIBUTES, STAGED_SITE_FIELDS, WAREHOUSE_TABLES

FOREIGN_KEY_CHECK = """
SELECT table_name, id, count(*) AS n_rows
FROM (SELECT 'fact_sales' AS table_name, id FROM fact_sales
      UNION ALL SELECT 'dim_parcel_residential_details', id FROM dim_parcel_residential_details)
WHERE id NOT IN (SELECT id FROM dim_parcel) GROUP BY ALL"""

_MAX_LENGTH_OVERRIDES = {
    ("dim_parcel", "parcel_id"): 11,
    ("dim_parcel", "tax_map_id"): 14,
    ("dim_parcel", "land_use_type"): 1,
}
_RULES = [
    *[
        (
            table.name,
            column,
            "length",
            f'length("{column}") > {_MAX_LENGTH_OVERRIDES.get((table.name, column), 255)}',
        )
        for table in WAREHOUSE_TABLES
        for column, data_type in table.types.items()
        if data_type == "string"
    ],
    *[
        (table, column, "not_null", f"{column} IS NULL")
        for table in ("sales_upload", "sales_upload_amount_errors")
        for column in ("parcel_id", "tax_map_id")
    ],
    ("dim_parcel", "id", "not_null", "id IS NULL"),
    ("dim_parcel", "id", "unique", "count(id) OVER (PARTITION BY id) > 1"),
    (
        "dim_parcel",
        "parcel_id",
        "unique",
        "count(parcel_id) OVER (PARTITION BY parcel_id) > 1",
    ),
    (
        "dim_parcel_residential_details",
        "id",
        "unique",
        "count(id) OVER (PARTITION BY id) > 1",
    ),
    (
        "fact_sales",
        "id,sales_date",
        "unique",
        "count(sales_date) OVER (PARTITION BY id, sales_date) > 1",
    ),
]
CONSTRAINT_CHECK = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) FILTER (broken) AS n_rows
        FROM (SELECT {condition} AS broken FROM {table})"""
    for table, column, rule, condition in _RULES
)

MISSING_RESIDENTIAL = """
SELECT parcel_id, id, row_number() OVER (ORDER BY parcel_id DESC) AS list_position
FROM dim_parcel ANTI JOIN dim_parcel_residential_details USING (id)"""

MISSING_SITE = """
SELECT parcel_id, id, row_number() OVER (ORDER BY parcel_id DESC) AS list_position
FROM dim_parcel ANTI JOIN stg_parcel_site_details USING (parcel_id) WHERE municipality IS NULL"""

ENRICHMENT_BACKLOG = "\nUNION ALL\n".join(
    f"""SELECT '{kind}' AS detail_kind, (SELECT count(*) FROM dim_parcel) AS n_parcels, count(*) AS n_pending,
               count(*) FILTER (n_good > 0) AS n_captured, count(*) FILTER (n_good = 0) AS n_failed,
               count(*) FILTER (n_good IS NULL) AS n_untried, count(*) = 0 AS is_finished
        FROM ({pending}) LEFT JOIN (SELECT parcel_id, count(html) AS n_good FROM captured_pages
                                    WHERE page_kind = '{kind}' GROUP BY ALL) USING (parcel_id)"""
    for kind, pending in (("residential", MISSING_RESIDENTIAL), ("site", MISSING_SITE))
)

CAPTURE_QUEUE = f"""
WITH wanted AS (
    SELECT 'residential' AS page_kind, parcel_id FROM ({MISSING_RESIDENTIAL})
    UNION ALL SELECT 'site', parcel_id FROM ({MISSING_SITE})),
attempts AS (
    SELECT *, if(page_kind <> 'site', html IS NOT NULL,
                 page_id IN (SELECT page_id FROM ({SITE_BLOCK_EXTRACT}) WHERE municipality IS NOT NULL)) AS is_usable
    FROM captured_pages),
due AS (
    SELECT page_kind, parcel_id, count(page_id) AS n_attempts, max(captured_at) AS last_attempt_at,
           max(captured_at) + to_hours(CAST(least(pow(2, count(page_id) - 1), 168) AS INTEGER)) AS retry_after
    FROM wanted LEFT JOIN attempts USING (page_kind, parcel_id) GROUP BY 1, 2 HAVING count(*) FILTER (is_usable) = 0)
SELECT *, row_number() OVER (ORDER BY retry_after NULLS FIRST, parcel_id DESC, page_kind) AS queue_position FROM due"""

PARCEL_ID_REPAIRS = r"""
WITH malformed AS (
    SELECT *, nullif(regexp_replace(parcel_id, '[^0-9]', '', 'g'), '') AS digits,
           nullif(regexp_extract(parcel_id, '[0-9]+'), '') AS first_run
    FROM sales_upload WHERE NOT regexp_full_match(parcel_id, '[0-9]{11}')),
guessed AS (
    SELECT *, unnest([1, 2, 3]) AS guess, lpad(unnest([digits, right(digits, 11), first_run]), 11, '0') AS repaired_id
    FROM malformed),
judged AS (
    SELECT m.parcel_id, digits, guess, repaired_id, id, count(*) AS n_rows,
           count(*) FILTER (left(m.tax_map_id, 14) = p.tax_map_id) > 0 AS is_confirmed
    FROM guessed m LEFT JOIN dim_parcel p ON p.parcel_id = repaired_id GROUP BY 1, 2, 3, 4, 5)
SELECT parcel_id,
       CASE WHEN digits IS NULL THEN 'no_number'
            WHEN regexp_full_match(parcel_id, '[\s\x0b\xa0]*[0-9]{11}[\s\x0b\xa0]*') THEN 'padded'
            WHEN length(digits) < 11 THEN 'too_short' WHEN length(digits) > 11 THEN 'too_long'
            ELSE 'extra_characters' END AS defect,
       repaired_id, id, n_rows, is_confirmed
FROM judged QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY is_confirmed DESC, id IS NULL, guess) = 1"""

STAGED_SALE_OUTCOMES = f"""
WITH judged AS (
    SELECT s.*, {AMOUNT} AS amount, CASE
        WHEN sales_amount IS NULL THEN 'no_amount'
        WHEN contains(sales_amount, '...') THEN 'cut_amount'
        WHEN {AMOUNT} IS NULL THEN 'bad_amount'
        WHEN length(parcel_id) > 11 THEN 'long_id'
        WHEN EXISTS (SELECT 1 FROM fact_sales f JOIN dim_parcel p USING (id)
                     WHERE p.parcel_id = s.parcel_id AND f.sales_date = s.sales_date) THEN 'already_stored' END AS fate
    FROM sales_upload s)
SELECT src_seq, batch_id, parcel_id, coalesce(fate, if(row_number() OVER same_sale = 1, 'loaded', 'duplicate'))
    AS outcome
FROM judged
WINDOW same_sale AS (PARTITION BY fate, parcel_id, sales_date, if(sales_date IS NULL, amount, NULL),
                                  if(sales_date IS NULL, owner_name, NULL) ORDER BY src_seq)"""

SLICE_ROW_COUNTS = f"""
WITH slices AS (
    SELECT CAST(y AS INTEGER) AS sale_year, chr(CAST(unnest(range(97, 123)) AS INTEGER)) AS prefix
    FROM range(1995, 2025) years(y)),
found AS (
    SELECT year(sales_date) AS sale_year, lower(regexp_extract({street()}, '^[A-Za-z]')) AS prefix, parcel_id
    FROM sales_upload)
SELECT s.sale_year, s.prefix, make_date(s.sale_year, 1, 1) AS start_date, make_date(s.sale_year, 12, 31) AS end_date,
       CAST(row_number() OVER (ORDER BY s.sale_year DESC, s.prefix) AS INTEGER) AS run_order,
       count(parcel_id) AS n_rows, count(DISTINCT parcel_id) AS n_parcels
FROM slices s LEFT JOIN found USING (sale_year, prefix) GROUP BY 1, 2"""

BACKFILL_MISSED_STREETS = f"""
SELECT CASE WHEN coalesce(written, '') = '' THEN 'no_address'
            WHEN NOT regexp_matches(written, '^[A-Za-z]') THEN 'other_initial'
            WHEN sales_date IS NULL THEN 'no_date' END AS reason,
       upper(written) AS street, count(*) AS n_rows, count(DISTINCT parcel_id) AS n_parcels
FROM (SELECT *, {street()} AS written FROM sales_upload) WHERE reason IS NOT NULL GROUP BY ALL"""

STREET_SEARCH_BATCH = f"""
WITH bounds AS (
    SELECT *, if(start_date IS NULL, requested_on - 365, {to_iso_date("start_date")}) AS first_day,
              if(end_date IS NULL, requested_on, {to_iso_date("end_date")}) AS last_day FROM street_searches),
searches AS (
    SELECT *, coalesce(street_name, '') <> '' AND first_day IS NOT NULL AND last_day IS NOT NULL AS is_valid
    FROM bounds),
sales AS MATERIALIZED (SELECT parcel_id, sales_date, lower({street()}) AS street FROM sales_upload)
SELECT search_id, is_valid, if(is_valid, first_day, NULL) AS range_start, if(is_valid, last_day, NULL) AS range_end,
       if(is_valid, count(parcel_id), NULL) AS n_rows, if(is_valid, count(DISTINCT parcel_id), NULL) AS n_parcels,
       if(is_valid, max(sales_date), NULL) AS last_sale_date
FROM searches LEFT JOIN sales ON sales_date BETWEEN first_day AND last_day AND starts_with(street, lower(street_name))
GROUP BY 1, 2, 3, 4"""

PARCEL_ATTRIBUTE_DRIFT = f"""
WITH newest AS (
    SELECT left(s.parcel_id, 11) AS parcel_id, sales_date, {LISTED_ATTRIBUTES} FROM sales_upload s
    WHERE sales_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY left(s.parcel_id, 11) ORDER BY sales_date DESC, src_seq DESC) = 1)
SELECT * FROM (
    SELECT parcel_id, unnest(['tax_map_id', 'property_address', 'land_use_type', 'land_use_subtype']) AS attribute_name,
           unnest([p.tax_map_id, p.property_address, p.land_use_type, p.land_use_subtype]) AS stored_value,
           unnest([n.tax_map_id, n.property_address, n.land_use_type, n.land_use_subtype]) AS staged_value, sales_date
    FROM dim_parcel p JOIN newest n USING (parcel_id))
WHERE stored_value IS DISTINCT FROM staged_value"""

HISTORY_RECONCILIATION = f"""
WITH listed AS (
    SELECT id, sales_date, sales_amount FROM ({distinct_history_sql("FROM stg_sale_history", "src_seq")})
    JOIN dim_parcel USING (parcel_id) WHERE sales_date IS NOT NULL)
SELECT id, sales_date, h.sales_amount AS history_amount, f.sales_amount AS fact_amount,
       CASE WHEN f.id IS NULL THEN 'history_only' WHEN h.id IS NULL THEN 'fact_only'
            WHEN h.sales_amount IS NOT DISTINCT FROM f.sales_amount THEN 'match' ELSE 'amount_differs' END AS status
FROM listed h FULL JOIN (FROM ({TOP_AMOUNTS}) WHERE id IN (SELECT id FROM listed)) f USING (id, sales_date)"""

TRUNCATED_AMOUNT_RECOVERY = f"""
WITH cut_off AS (
    SELECT DISTINCT parcel_id, sales_date, sales_amount, CASE WHEN contains(sales_amount, '...')
        THEN nullif(regexp_replace(string_split(sales_amount, '...')[1], '[^0-9]', '', 'g'), '') END AS digits
    FROM sales_upload_amount_errors)
SELECT e.parcel_id, e.sales_date, e.sales_amount, count(DISTINCT price) AS n_candidates,
       if(count(DISTINCT price) = 1, max(price), NULL) AS recovered_amount
FROM cut_off e LEFT JOIN (FROM ({validated_history_sql("FROM stg_sale_history")}) WHERE price > 1) h
    ON h.parcel_id = e.parcel_id AND h.sales_date = e.sales_date AND starts_with(CAST(floor(price) AS VARCHAR), digits)
GROUP BY ALL"""

DOUBLE_RECORDED_SALES = """
SELECT id, a.sales_date, sales_amount, owner_name, max(b.sales_date) AS earlier_date,
       CAST(a.sales_date - max(b.sales_date) AS INTEGER) AS days_apart
FROM fact_sales a JOIN fact_sales b USING (id, sales_amount, owner_name)
WHERE sales_amount > 0 AND a.sales_date - b.sales_date BETWEEN 1 AND 14 GROUP BY 1, 2, 3, 4"""

PAGE_LABEL_AUDIT = f"""
SELECT label, bool_or(e.label IS NOT NULL) AS is_expected, count(page_id) AS n_pages,
       count(*) FILTER (label_value = '') AS n_empty, count(DISTINCT nullif(label_value, '')) AS n_values,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM ({DATALET_EXTRACT}) JOIN captured_pages USING (page_id)
FULL JOIN (VALUES {", ".join(f"({quote_literal(attribute.label)})" for attribute in BUILDING_ATTRIBUTES)}) e(label)
    USING (label)
WHERE label <> '' GROUP BY 1"""

RECAPTURE_DIFFERENCES = f"""
SELECT parcel_id, field_name, count(*) AS n_pages, count(DISTINCT [shown]) AS n_values,
       first(shown ORDER BY page_id) AS first_value, last(shown ORDER BY page_id) AS last_value
FROM (SELECT parcel_id, page_id, unnest({list(STAGED_SITE_FIELDS)}) AS field_name,
             unnest([{", ".join(STAGED_SITE_FIELDS)}]) AS shown FROM ({SITE_BLOCK_EXTRACT}))
WHERE parcel_id IS NOT NULL GROUP BY ALL HAVING n_values > 1"""
