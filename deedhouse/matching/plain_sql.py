"""DuckDB SQL equivalents of the exact matching queries."""

from deedhouse.functions.plain_sql import owner
from deedhouse.operators.plain_sql import DEEDS

# Propagates the minimum node label over `links(node, neighbour)` until convergence.
_CONNECTED_COMPONENTS_CTE = """
reach(node, smallest) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT l.neighbour, min(changed.smallest)
    FROM reach changed JOIN links l ON l.node = changed.node JOIN recurring.reach known ON known.node = l.neighbour
    WHERE changed.smallest < known.smallest GROUP BY 1)"""

OWNER_NETWORKS = f"""
WITH RECURSIVE transfers AS (SELECT *, lag("owner") OVER (PARTITION BY id ORDER BY sales_date) AS giver FROM ({DEEDS})),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([giver, "owner"]) AS node, unnest(["owner", giver]) AS neighbour
    FROM transfers WHERE sales_amount IS NULL AND giver <> "owner"),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS "owner", n_links, smallest AS network, count(*) OVER (PARTITION BY smallest) AS network_size
FROM reach JOIN (SELECT node, count(*) AS n_links FROM links GROUP BY ALL) USING (node)"""

PARCEL_LINEAGE_GROUPS = f"""
WITH RECURSIVE sightings AS (
    SELECT left(parcel_id, 11) AS parcel_id, left(tax_map_id, 14) AS tax_map_id FROM sales_upload
    UNION SELECT left(parcel_id, 11), left(tax_map_id, 14) FROM dim_parcel),
links AS MATERIALIZED (
    SELECT a.parcel_id AS node, b.parcel_id AS neighbour FROM sightings a JOIN sightings b USING (tax_map_id)
    WHERE trim(tax_map_id, ' ') <> ''
    UNION SELECT parcel_id, parcel_id FROM sightings),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS parcel_id, smallest AS group_id, count(*) OVER (PARTITION BY smallest) AS group_size FROM reach"""

SIMILAR_OWNER_NAMES = f"""
WITH names AS (SELECT DISTINCT {owner()} AS name FROM fact_sales WHERE name IS NOT NULL),
-- DuckDB measures distance in bytes, so each non-ASCII letter is swapped for a lower-case one, which no name has.
accents AS (SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
            FROM (SELECT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter FROM names)),
plain AS MATERIALIZED (SELECT name, translate(name, (FROM accents), 'abcdefghijklmnopqrstuvwxyz') AS bytes FROM names)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.bytes, b.bytes) AS INTEGER) AS distance
FROM (SELECT *, length(name) + unnest(range(-2, 3)) AS other_length FROM plain) a
JOIN plain b ON length(b.name) = other_length AND a.name < b.name WHERE distance <= 2"""
