"""Plain DuckDB SQL equivalents of the CSV and database connectors' output."""

from deedhouse.operators.plain_sql import SALE_SELECT_LIST, validated_records_sql

_FIELDS = r"""
SELECT file_id, list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda field:
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM (SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record FROM sales_files)"""

CSV_RECORDS = (
    f"WITH split AS MATERIALIZED ({_FIELDS}) {validated_records_sql('FROM split')}"
)

SALES_CSV_SCAN = (
    f"SELECT file_id, {SALE_SELECT_LIST} FROM ({CSV_RECORDS}) WHERE problem IS NULL"
)

SALES_CSV_VALIDATION = f"""
SELECT file_id, file_name, count(fields) AS n_records, count(fields) - count(problem) AS n_accepted,
       count(*) FILTER (problem = 'bad_width') AS n_bad_width, count(*) FILTER (problem = 'missing_id') AS n_missing_id,
       count(*) FILTER (problem = 'bad_date') AS n_bad_date, count(problem) = 0 AS is_clean
FROM sales_files LEFT JOIN ({CSV_RECORDS}) USING (file_id) GROUP BY ALL"""

SALES_CSV_EXPORT = """
SELECT nullif(parcel_id, '') AS parcel_id, nullif(tax_map_id, '') AS tax_map_id, nullif(owner_name, '') AS owner_name,
       nullif(property_address, '') AS property_address, strftime(sales_date, '%m/%d/%Y') AS sales_date,
       nullif(sales_amount, '') AS sales_amount, nullif(land_use_description, '') AS land_use_description
FROM sales_upload"""

WAREHOUSE_DATABASE_PUBLISH = """
SELECT id, parcel_id, legal_description, sales_date, sales_amount, owner_name
FROM fact_sales LEFT JOIN dim_parcel USING (id)"""
