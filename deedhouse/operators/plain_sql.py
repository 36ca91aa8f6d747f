"""DuckDB SQL implementations of the load steps, and subqueries shared by other statements."""

from deedhouse.functions.plain_sql import to_dollars, to_money, owner, sale_date, street
from deedhouse.schemas import SALE_COLUMNS

SALE_SELECT_LIST = ", ".join(SALE_COLUMNS)
AMOUNT = to_dollars("sales_amount")
LISTED_ATTRIBUTES = """left(tax_map_id, 14) AS tax_map_id, property_address,
    left(string_split(land_use_description, '-')[1], 1) AS land_use_type,
    CASE WHEN land_use_description IS NOT NULL THEN coalesce(string_split(land_use_description, '-')[2], '') END
        AS land_use_subtype"""


def validated_records_sql(records_sql: str) -> str:
    """Build a query that maps each record's `fields` list to the sale columns and adds a `problem` code."""
    return f"""
    SELECT *, CASE WHEN len(fields) <> 7 THEN 'bad_width'
                   WHEN parcel_id IS NULL OR tax_map_id IS NULL THEN 'missing_id'
                   WHEN fields[5] <> '' AND sales_date IS NULL THEN 'bad_date' END AS problem
    FROM (SELECT *, nullif(fields[1], '') AS parcel_id, nullif(fields[2], '') AS tax_map_id,
                 nullif(fields[3], '') AS owner_name, nullif(fields[4], '') AS property_address,
                 {sale_date("fields[5]")} AS sales_date, nullif(fields[6], '') AS sales_amount,
                 nullif(fields[7], '') AS land_use_description
          FROM ({records_sql}))"""


def distinct_sales(staged_sql: str, order_by: str, undated_scope: str = "0") -> str:
    """Build a query that parses and deduplicates loadable sales, keeping the first row by `order_by`."""
    return f"""
    SELECT * FROM (SELECT * REPLACE (nullif({AMOUNT}, 1) AS sales_amount) FROM ({staged_sql})
                   WHERE length(parcel_id) <= 11 AND {AMOUNT} IS NOT NULL)
    QUALIFY 1 = CASE WHEN sales_date IS NULL
        THEN row_number() OVER (PARTITION BY parcel_id, sales_date, sales_amount, owner_name, {undated_scope}
                                ORDER BY {order_by})
        ELSE row_number() OVER (PARTITION BY parcel_id, sales_date ORDER BY {order_by}) END"""


def new_sales_sql(sales_sql: str) -> str:
    return f"""
    SELECT * FROM ({sales_sql}) s WHERE NOT EXISTS (
        SELECT 1 FROM fact_sales f JOIN dim_parcel p USING (id)
        WHERE p.parcel_id = s.parcel_id AND f.sales_date = s.sales_date)"""


def validated_history_sql(history_sql: str) -> str:
    return f"""
    SELECT *, nullif(price, 1) AS sales_amount, "owner" AS owner_name,
           CASE WHEN trim(sale_date, ' ') <> '' AND sales_date IS NULL THEN 'bad_date'
                WHEN trim(sale_price, ' ') <> '' AND price IS NULL THEN 'bad_amount' END AS problem
    FROM (SELECT *, {sale_date("trim(sale_date, ' ')")} AS sales_date, {to_money("trim(sale_price, ' ')")} AS price
          FROM ({history_sql}))"""


def distinct_history_sql(history_sql: str, order_by: str) -> str:
    return f"""
    SELECT * FROM ({validated_history_sql(history_sql)}) WHERE problem IS NULL
    QUALIFY 1 = CASE WHEN sales_date IS NULL
        THEN row_number() OVER (PARTITION BY parcel_id, sales_date, sales_amount, owner_name ORDER BY {order_by})
        ELSE row_number() OVER (PARTITION BY parcel_id, sales_date ORDER BY {order_by}) END"""


TOP_AMOUNTS = """
SELECT id, sales_date, max(sales_amount) AS sales_amount FROM fact_sales WHERE sales_date IS NOT NULL GROUP BY ALL"""

DEEDS = f"""
SELECT *, {owner()} AS "owner" FROM fact_sales WHERE sales_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, sales_date
                           ORDER BY sales_amount DESC NULLS LAST, owner_name NULLS LAST) = 1"""

STREET_PREFIX_FILTER = f"SELECT src_seq, {SALE_SELECT_LIST} FROM sales_upload WHERE starts_with(lower({street()}), 'm')"

SALES_DATE_FILTER = f"""
SELECT src_seq, {SALE_SELECT_LIST} FROM sales_upload WHERE sales_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'"""

PARCEL_PROJECTION = f"""
SELECT left(s.parcel_id, 11) AS parcel_id, {LISTED_ATTRIBUTES} FROM sales_upload s
QUALIFY row_number() OVER (PARTITION BY left(s.parcel_id, 11) ORDER BY src_seq) = 1"""

VALID_AMOUNT_FILTER = f"""
SELECT * EXCLUDE (batch_id, scraped_at) REPLACE (nullif({AMOUNT}, 1) AS sales_amount)
FROM sales_upload WHERE length(parcel_id) <= 11 AND {AMOUNT} IS NOT NULL"""

SALES_KEY_LOOKUP = f"""
SELECT src_seq, id, sales_date, sales_amount, owner_name
FROM ({VALID_AMOUNT_FILTER}) JOIN dim_parcel USING (parcel_id)"""

FACT_SALES_MERGE = f"""
SELECT id, sales_date, sales_amount, owner_name
FROM ({new_sales_sql(distinct_sales("FROM sales_upload", "src_seq"))}) JOIN dim_parcel USING (parcel_id)"""

SALE_HISTORY_TYPING = f"""
SELECT src_seq, sale_date, sale_price, sales_date, sales_amount, problem
FROM ({validated_history_sql("FROM stg_sale_history")})"""

SITE_STAGING_PRUNE = """
SELECT * FROM stg_parcel_site_details s
WHERE NOT EXISTS (SELECT 1 FROM dim_parcel p WHERE p.parcel_id = s.parcel_id AND p.municipality IS NOT NULL)"""

SALE_PROBLEM = f"""CASE WHEN sales_amount IS NULL OR contains(sales_amount, '...') THEN NULL
    WHEN {AMOUNT} IS NULL THEN 'bad_amount' WHEN length(parcel_id) > 11 THEN 'long_id' END"""
HISTORY_PROBLEM = "coalesce(problem, CASE WHEN id IS NULL THEN 'unknown_parcel' END)"

STAGING_REJECTS = f"""
SELECT * FROM (
    SELECT 'sales_upload' AS source, src_seq AS source_id, parcel_id, {SALE_PROBLEM} AS reason FROM sales_upload
    UNION ALL
    SELECT 'stg_sale_history', src_seq, parcel_id, {HISTORY_PROBLEM}
    FROM ({validated_history_sql("FROM stg_sale_history")}) LEFT JOIN dim_parcel USING (parcel_id))
WHERE reason IS NOT NULL"""
