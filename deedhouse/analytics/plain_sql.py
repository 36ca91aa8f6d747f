"""Plain DuckDB SQL equivalents of the exact market reports."""

from deedhouse.extract.plain_sql import SITE_BLOCK_EXTRACT
from deedhouse.functions.plain_sql import parse_floor_area, owner, street
from deedhouse.operators.plain_sql import DEEDS, TOP_AMOUNTS
from deedhouse.schemas import BUILDING_TYPES

PRICED_SALES = """
SELECT *, CAST(sales_amount AS DOUBLE) AS amount, CAST(year(sales_date) AS INTEGER) AS sale_year,
       CAST(date_trunc('month', sales_date) AS DATE) AS sale_month
FROM fact_sales JOIN dim_parcel USING (id) WHERE sales_date IS NOT NULL AND sales_amount > 0"""

MONTHLY_PRICE_TREND = f"""
SELECT municipality, land_use_type, sale_month, count(*) AS n_sales,
       CAST(sum(sales_amount) AS DECIMAL(29,2)) AS total_amount,
       min(sales_amount) AS min_amount, max(sales_amount) AS max_amount, median(amount) AS median_amount
FROM ({PRICED_SALES}) GROUP BY ALL"""

YEARLY_PRICE_CHANGE = f"""
WITH years AS (
    SELECT school_district, sale_year, count(*) AS n_sales, median(amount) AS median_amount
    FROM ({PRICED_SALES}) WHERE land_use_type = 'R' GROUP BY ALL)
SELECT y.*, p.median_amount AS prior_median, y.median_amount / p.median_amount AS price_ratio,
       CAST(rank() OVER (PARTITION BY y.sale_year ORDER BY y.median_amount DESC) AS INTEGER) AS price_rank
FROM years y LEFT JOIN years p
    ON p.school_district IS NOT DISTINCT FROM y.school_district AND p.sale_year = y.sale_year - 1"""

TRAILING_YEAR_PRICES = f"""
WITH sales AS (FROM ({PRICED_SALES}) WHERE land_use_type = 'R'),
months AS (
    SELECT municipality, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS sale_month
    FROM (SELECT municipality, min(sale_month) AS first_month, max(sale_month) AS last_month FROM sales GROUP BY ALL))
SELECT m.municipality, m.sale_month, count(*) FILTER (s.sale_month = m.sale_month) AS n_month,
       count(amount) AS n_trailing,
       avg(amount) AS trailing_mean, median(amount) AS trailing_median
FROM months m LEFT JOIN sales s ON s.municipality IS NOT DISTINCT FROM m.municipality
    AND s.sale_month BETWEEN m.sale_month - INTERVAL 11 MONTH AND m.sale_month
GROUP BY 1, 2"""

PRICE_PER_SQUARE_FOOT = f"""
SELECT school_district, style, sale_year, count(*) AS n_sales, median(amount / area) AS median_per_sqft,
       sum(amount) / sum(area) AS overall_per_sqft
FROM ({PRICED_SALES}) JOIN (SELECT id, style, {parse_floor_area()} AS area FROM dim_parcel_residential_details) USING (id)
WHERE area IS NOT NULL GROUP BY ALL"""

SEASONAL_PROFILE = f"""
WITH sales AS (
    SELECT *, amount / median(amount) OVER (PARTITION BY land_use_type, sale_year) AS relative_price
    FROM ({PRICED_SALES})),
months AS (
    SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS month_of_year
    FROM (SELECT land_use_type, count(*) AS n_type FROM sales GROUP BY ALL))
SELECT m.land_use_type, month_of_year, count(amount) AS n_sales, count(amount) / max(n_type) AS sales_share,
       median(relative_price) AS price_factor
FROM months m LEFT JOIN sales s
    ON s.land_use_type IS NOT DISTINCT FROM m.land_use_type AND month(sales_date) = month_of_year
GROUP BY 1, 2"""

TOP_STREETS = f"""
SELECT municipality, decade,
       CAST(row_number() OVER (PARTITION BY municipality, decade ORDER BY median_amount DESC, street) AS INTEGER)
           AS street_rank, street, n_sales, median_amount
FROM (SELECT municipality, sale_year // 10 * 10 AS decade, upper({street()}) AS street, count(*) AS n_sales,
             median(amount) AS median_amount
      FROM ({PRICED_SALES}) WHERE land_use_type = 'R' AND municipality IS NOT NULL AND property_address IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 3)
QUALIFY street_rank <= 10"""

PRICE_OUTLIERS = f"""
SELECT id, sales_date, sales_amount, municipality, land_use_type, n_peers, peer_median,
       CASE WHEN amount > 3 * peer_median THEN 'high' WHEN 3 * amount < peer_median THEN 'low' END AS direction
FROM (SELECT *, count(*) OVER peers AS n_peers, median(amount) OVER peers AS peer_median FROM ({PRICED_SALES})
      WINDOW peers AS (PARTITION BY municipality, land_use_type, sale_year))
WHERE n_peers >= 5 AND direction IS NOT NULL"""

SALE_QUALIFICATION = f"""
WITH checked AS (
    SELECT d.*, municipality, land_use_type, CASE
        WHEN p.id IS NULL THEN 'unknown_parcel'
        WHEN coalesce(sales_amount, 0) <= 0 THEN 'no_price'
        WHEN owner_name IS NOT NULL AND sales_date - 14 <= lag(sales_date)
             OVER (PARTITION BY d.id, sales_amount, owner_name ORDER BY sales_date) THEN 'recorded_twice'
        WHEN count("owner") OVER (PARTITION BY "owner", sales_date, sales_amount) > 1 THEN 'package' END AS flaw
    FROM ({DEEDS}) d LEFT JOIN dim_parcel p ON p.id = d.id)
SELECT id, sales_date, sales_amount, owner_name, coalesce(flaw,
       if(n_peers >= 5 AND (sales_amount > 3 * typical OR 3 * sales_amount < typical), 'outlier', 'open_market'))
           AS verdict
FROM (SELECT *, count(*) OVER peers AS n_peers, median(CAST(sales_amount AS DECIMAL(22,3))) OVER peers AS typical
      FROM checked WINDOW peers AS (PARTITION BY flaw, municipality, land_use_type, year(sales_date)))"""

MARKET_ROLLUP = """
SELECT CASE grouping(school_district, municipality) WHEN 3 THEN 'county' WHEN 1 THEN 'district' ELSE 'municipality' END
           AS area_level,
       school_district, municipality, sale_year, count(*) AS n_sales, count(DISTINCT id) AS n_parcels,
       count(*) - count(sales_amount) AS n_nominal, CAST(sum(sales_amount) AS DECIMAL(29,2)) AS total_amount
FROM (SELECT *, CAST(year(sales_date) AS INTEGER) AS sale_year FROM fact_sales JOIN dim_parcel USING (id))
WHERE sale_year IS NOT NULL GROUP BY ROLLUP (school_district, municipality), ROLLUP (sale_year) HAVING count(*) > 0"""

PARCEL_TURNOVER = """
SELECT municipality, p.sale_year, count(*) AS n_parcels, count(*) FILTER (was_sold) AS n_sold,
       count(*) FILTER (NOT was_sold) AS n_transferred, count(*) FILTER (was_sold) / count(*) AS turnover
FROM (SELECT id, municipality, CAST(unnest(range(1985, 2025)) AS INTEGER) AS sale_year FROM dim_parcel) p
LEFT JOIN (SELECT id, year(sales_date) AS sale_year, coalesce(max(sales_amount), 0) > 0 AS was_sold
           FROM fact_sales GROUP BY ALL) USING (id, sale_year)
GROUP BY 1, 2"""

COMPARABLE_SALES = f"""
WITH sales AS MATERIALIZED (
    SELECT id, sales_date, sales_amount, municipality, style, {parse_floor_area()} AS area
    FROM ({TOP_AMOUNTS}) JOIN dim_parcel USING (id) JOIN dim_parcel_residential_details USING (id)
    WHERE sales_amount > 0 AND area IS NOT NULL)
SELECT s.id, s.sales_date, CAST(row_number() OVER nearest AS INTEGER) AS comp_rank, c.id AS comp_id,
       c.sales_date AS comp_date, c.sales_amount AS comp_amount, abs(s.area - c.area) AS area_gap
FROM sales s JOIN sales c USING (municipality, style)
WHERE s.id <> c.id AND s.sales_date - c.sales_date BETWEEN 1 AND 365
WINDOW nearest AS (PARTITION BY s.id, s.sales_date ORDER BY abs(s.area - c.area), c.sales_date DESC, c.id)
QUALIFY comp_rank <= 5"""

_PURCHASES = f"""
SELECT id, sales_date AS buy_date, lead(sales_date) OVER later AS sell_date, sales_amount AS buy_amount,
       lead(sales_amount) OVER later AS sell_amount
FROM ({TOP_AMOUNTS}) WHERE sales_amount > 0 WINDOW later AS (PARTITION BY id ORDER BY sales_date)"""

REPEAT_SALE_PAIRS = f"""
SELECT *, CAST(sell_date - buy_date AS INTEGER) AS days_held, CAST(sell_amount - buy_amount AS DECIMAL(19,2)) AS gain,
       ln(CAST(sell_amount AS DOUBLE) / CAST(buy_amount AS DOUBLE)) * 365.25 / (sell_date - buy_date)
           AS annual_log_return
FROM ({_PURCHASES}) WHERE sell_date IS NOT NULL"""

QUICK_RESALE_RATES = f"""
SELECT municipality, CAST(year(buy_date) AS INTEGER) AS purchase_year, count(*) AS n_purchases,
       count(gain) AS n_flipped,
       count(gain) / count(*) AS flip_share, CAST(median(gain) AS DOUBLE) AS median_gain
FROM (SELECT *, if(sell_date - buy_date <= 365, CAST(sell_amount - buy_amount AS DECIMAL(22,3)), NULL) AS gain
      FROM ({_PURCHASES}))
JOIN dim_parcel USING (id) GROUP BY ALL"""

HOLDING_TIME_SURVIVAL = """
WITH holdings AS (
    SELECT *, lead(sales_date) OVER (PARTITION BY id ORDER BY sales_date) AS sold_on
    FROM (SELECT DISTINCT id, land_use_subtype, sales_date FROM fact_sales JOIN dim_parcel USING (id)
          WHERE sales_date <= DATE '2024-12-31')),
ended AS (
    SELECT land_use_subtype, CAST((coalesce(sold_on, DATE '2024-12-31') - sales_date) // 365 AS INTEGER) AS years_held,
           count(*) AS n_ended, count(sold_on) AS n_sold FROM holdings GROUP BY ALL)
SELECT *, product(1 - n_sold / n_at_risk) OVER (PARTITION BY land_use_subtype ORDER BY years_held) AS survival
FROM (SELECT land_use_subtype, years_held,
             CAST(sum(n_ended) OVER (PARTITION BY land_use_subtype ORDER BY years_held DESC) AS BIGINT) AS n_at_risk,
             n_sold
      FROM ended)"""

PARCEL_PROFILE = f"""
SELECT id, parcel_id, property_address, municipality, style, bed_rooms, count(sales_date) AS n_sales,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
       last(owner_name ORDER BY sales_date) AS current_owner,
       last(sales_amount ORDER BY sales_date) FILTER (sales_amount > 0) AS last_price,
       max(sales_date) FILTER (sales_amount > 0) AS last_price_date
FROM dim_parcel LEFT JOIN dim_parcel_residential_details USING (id) LEFT JOIN ({DEEDS}) USING (id) GROUP BY ALL"""

OWNERSHIP_PERIODS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sales_date)
              - row_number() OVER (PARTITION BY id, "owner" ORDER BY sales_date) AS run FROM ({DEEDS})),
periods AS (
    SELECT id, "owner", min(sales_date) AS valid_from, first(sales_amount ORDER BY sales_date) AS purchase_amount,
           count(*) AS n_deeds FROM runs GROUP BY id, "owner", run)
SELECT id, valid_from, lead(valid_from) OVER chain AS valid_to, "owner", lag("owner") OVER chain AS previous_owner,
       purchase_amount, n_deeds
FROM periods WINDOW chain AS (PARTITION BY id ORDER BY valid_from)"""

YEAR_END_TOP_OWNERS = f"""
WITH held AS (
    SELECT as_of_year, id, last("owner" ORDER BY sales_date) AS "owner"
    FROM (SELECT *, CAST(unnest(range(greatest(year(sales_date), 1985), 2025)) AS INTEGER) AS as_of_year FROM ({DEEDS}))
    GROUP BY 1, 2)
SELECT as_of_year,
       CAST(row_number() OVER (PARTITION BY as_of_year ORDER BY n_parcels DESC, "owner") AS INTEGER) AS owner_rank,
       "owner", n_parcels, n_parcels / sum(n_parcels) OVER (PARTITION BY as_of_year) AS parcel_share
FROM (SELECT as_of_year, "owner", count(*) AS n_parcels FROM held WHERE "owner" IS NOT NULL GROUP BY ALL)
QUALIFY owner_rank <= 20"""

PACKAGE_DEALS = f"""
SELECT *, count(*) OVER deal AS n_parcels, CAST(sales_amount AS DOUBLE) / count(*) OVER deal AS allocated_amount
FROM (SELECT DISTINCT {owner()} AS "owner", sales_date, sales_amount, id FROM fact_sales)
WHERE "owner" IS NOT NULL AND sales_date IS NOT NULL AND sales_amount > 0
WINDOW deal AS (PARTITION BY "owner", sales_date, sales_amount) QUALIFY n_parcels > 1"""

HOUSING_STOCK_PROFILE = f"""
SELECT municipality,
       TRY_CAST(regexp_extract(year_built_effective_year, '^[1-9][0-9]{{3}}') AS INTEGER) // 10 * 10 AS decade_built,
       count(*) AS n_homes, median({parse_floor_area()}) AS median_area, avg(bed_rooms) AS mean_bed_rooms,
       avg(full_baths) AS mean_full_baths,
       count(*) FILTER (regexp_full_match(remodeled_year, '[0-9]{{4}}')) AS n_remodeled
FROM dim_parcel_residential_details JOIN dim_parcel USING (id)
WHERE {" OR ".join(f'"{column}" IS NOT NULL' for column in BUILDING_TYPES)} GROUP BY ALL"""

HOMESTEAD_SHARE = f"""
SELECT municipality, count(*) AS n_parcels, count(*) FILTER (homestead_status_current = 'Approved') AS n_approved,
       count(*) FILTER (homestead_status_next = 'Approved') AS n_approved_next, n_approved / n_parcels AS approved_share
FROM (SELECT b.* FROM ({SITE_BLOCK_EXTRACT}) b JOIN captured_pages USING (page_id) WHERE b.parcel_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY b.parcel_id ORDER BY captured_at DESC, b.page_id DESC) = 1)
WHERE property_type = 'Residential' GROUP BY 1"""

MARKET_DOWNTURNS = f"""
WITH months AS MATERIALIZED (FROM ({TRAILING_YEAR_PRICES}) WHERE n_trailing >= 5),
peaks AS (
    SELECT municipality, sale_month AS peak_month, trailing_median AS peak_median,
           lead(sale_month) OVER (PARTITION BY municipality ORDER BY sale_month) AS recovery_month
    FROM months m
    WHERE NOT EXISTS (SELECT 1 FROM months e WHERE e.municipality IS NOT DISTINCT FROM m.municipality
                      AND e.sale_month < m.sale_month AND e.trailing_median > m.trailing_median))
SELECT p.municipality, peak_month, peak_median, sale_month AS trough_month, trailing_median AS trough_median,
       (peak_median - trailing_median) / peak_median AS depth, recovery_month,
       CAST(date_diff('month', peak_month, recovery_month) AS INTEGER) AS months_to_recover
FROM peaks p JOIN months m ON m.municipality IS NOT DISTINCT FROM p.municipality
    AND sale_month > peak_month AND sale_month < coalesce(recovery_month, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY p.municipality, peak_month ORDER BY trailing_median, sale_month) = 1"""

_IS_FIRM = "list_has_any(string_split_regex({}, '[ ,.]'), ['LLC', 'INC', 'LP', 'CORP', 'BANK'])"
INVESTOR_FLOWS = f"""
WITH periods AS (
    SELECT municipality, valid_from, valid_to, CAST(unnest(range(1985, 2025)) AS INTEGER) AS sale_year,
           {_IS_FIRM.format('"owner"')} AS to_firm, {_IS_FIRM.format("previous_owner")} AS from_firm
    FROM ({OWNERSHIP_PERIODS}) JOIN dim_parcel USING (id) WHERE land_use_type = 'R')
SELECT municipality, sale_year, count(*) FILTER (starts) AS n_transfers,
       count(*) FILTER (starts AND to_firm) AS n_firm_buys, count(*) FILTER (starts AND from_firm) AS n_firm_sales,
       count(*) FILTER (in_force) AS n_homes, count(*) FILTER (in_force AND to_firm) AS n_firm_held,
       n_firm_held / nullif(n_homes, 0) AS firm_share
FROM (SELECT *, year(valid_from) = sale_year AS starts,
             year(valid_from) <= sale_year AND (valid_to IS NULL OR year(valid_to) > sale_year) AS in_force
      FROM periods)
GROUP BY 1, 2"""
