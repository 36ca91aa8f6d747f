"""Plain DuckDB SQL equivalents of the streaming jobs' final tables."""

from deedhouse.extract.plain_sql import SITE_BLOCK_EXTRACT, SITE_PROJECTION
from deedhouse.operators.plain_sql import (
    AMOUNT,
    SALE_SELECT_LIST,
    distinct_sales,
    new_sales_sql,
)
from deedhouse.schemas import SITE_ATTRIBUTES

INCREMENTAL_SALES_INGEST = f"""
SELECT batch_id, parcel_id, sales_date, sales_amount, owner_name
FROM ({new_sales_sql(distinct_sales("FROM sales_upload", "batch_id, src_seq", undated_scope="batch_id"))})"""

WORKLIST_UPKEEP = f"""
WITH parcels AS (
    SELECT id, parcel_id, municipality, NULL AS batch_id FROM dim_parcel
    UNION ALL
    SELECT NULL, left(parcel_id, 11), NULL, min(batch_id) FROM sales_upload
    WHERE left(parcel_id, 11) NOT IN (SELECT parcel_id FROM dim_parcel) GROUP BY 2)
SELECT 'residential' AS detail_kind, parcel_id, batch_id, page_id IS NULL AS is_pending, page_id
FROM (FROM parcels ANTI JOIN dim_parcel_residential_details USING (id))
LEFT JOIN (SELECT parcel_id, min(page_id) AS page_id FROM captured_pages
           WHERE page_kind = 'residential' AND html IS NOT NULL GROUP BY 1) USING (parcel_id)
UNION ALL
SELECT 'site', parcel_id, batch_id, page_id IS NULL, page_id
FROM (FROM parcels WHERE municipality IS NULL)
LEFT JOIN (FROM ({SITE_PROJECTION}) WHERE municipality IS NOT NULL) USING (parcel_id)"""

STREAM_SALES_DEDUP = f"SELECT DISTINCT {SALE_SELECT_LIST} FROM sales_upload"

STREAM_MONTHLY_TOTALS = f"""
SELECT municipality, CAST(date_trunc('month', sales_date) AS DATE) AS sale_month, count(*) AS n_sales,
       count(*) - count(sales_amount) AS n_nominal, CAST(sum(sales_amount) AS DECIMAL(29,2)) AS total_amount
FROM ({distinct_sales("FROM sales_upload WHERE sales_date IS NOT NULL", "src_seq")})
LEFT JOIN dim_parcel USING (parcel_id) GROUP BY ALL"""

STREAM_LOAD_QUALITY = f"""
SELECT to_timestamp(floor(epoch(scraped_at) / 3600) * 3600) AS window_start, count(*) AS n_rows,
       count(*) - count(sales_amount) AS n_no_amount, count(*) FILTER (contains(sales_amount, '...')) AS n_cut_amount,
       count(*) FILTER (NOT contains(sales_amount, '...') AND {AMOUNT} IS NULL) AS n_bad_amount,
       count(*) - count(sales_date) AS n_undated
FROM sales_upload GROUP BY ALL"""

STREAM_CURRENT_OWNER = f"""
WITH latest AS (
    SELECT parcel_id, sales_date, src_seq, owner_name, nullif({AMOUNT}, 1) AS sales_amount FROM sales_upload
    WHERE sales_date IS NOT NULL AND length(parcel_id) <= 11
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY sales_date DESC, src_seq) = 1)
SELECT *, (SELECT max(s.sales_date) FROM sales_upload s WHERE s.parcel_id = l.parcel_id AND s.sales_date < l.sales_date)
    AS previous_sale_date
FROM latest l"""

STREAM_SITE_ENRICHMENT = f"""
WITH applied AS (
    FROM ({SITE_BLOCK_EXTRACT}) WHERE parcel_id IN (SELECT parcel_id FROM dim_parcel WHERE municipality IS NULL)
    QUALIFY count(municipality) OVER (PARTITION BY parcel_id ORDER BY page_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
SELECT id, p.parcel_id, {", ".join(f"if(page_id IS NULL, p.{name}, a.{name}) AS {name}" for name in SITE_ATTRIBUTES)},
       coalesce(captured_at, last_modified_date) AS last_modified_date, page_id
FROM dim_parcel p
LEFT JOIN (FROM applied QUALIFY page_id = max(page_id) OVER (PARTITION BY parcel_id)) a ON a.parcel_id = p.parcel_id
LEFT JOIN captured_pages USING (page_id)"""

STREAM_SALE_PAGE_MATCH = """
SELECT src_seq, page_id, p.parcel_id, page_kind,
       (epoch_us(captured_at) - epoch_us(scraped_at)) // 1000000 AS delay_seconds
FROM sales_upload s JOIN captured_pages p ON p.parcel_id = left(s.parcel_id, 11)
WHERE page_kind IN ('residential', 'site') AND html IS NOT NULL
  AND captured_at BETWEEN scraped_at AND scraped_at + INTERVAL 72 HOUR"""

STREAM_CAPTURE_RETRIES = """
WITH attempts AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY parcel_id, page_kind ORDER BY captured_at)
              + INTERVAL 30 MINUTE AS after_gap
    FROM captured_pages WHERE parcel_id IS NOT NULL)
SELECT parcel_id, page_kind, min(captured_at) AS burst_start, max(captured_at) AS burst_end, count(*) AS n_attempts,
       count(*) - count(html) AS n_failed, count(html) > 0 AS is_captured
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY parcel_id, page_kind ORDER BY captured_at) AS burst
      FROM attempts)
GROUP BY parcel_id, page_kind, burst"""
