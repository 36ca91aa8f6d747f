"""DuckDB SQL equivalents of the extractors. They support only the non-nested HTML tables on the county website."""

from deedhouse.functions.plain_sql import (
    cells,
    fraction,
    integer,
    strip_hidden_markup,
    quote_literal,
    extract_table_rows,
    extract_visible_text,
)
from deedhouse.operators.plain_sql import SALE_SELECT_LIST, validated_records_sql
from deedhouse.schemas import (
    BUILDING_ATTRIBUTES,
    CLOSING_SITE_LABEL,
    SITE_LABELS,
    STAGED_SITE_FIELDS,
)

_PARSERS_BY_TYPE = {
    "string": lambda text: f"nullif({text}, '')",
    "int": integer,
    "double": fraction,
}


def _select_pages(kind: str) -> str:
    return f"SELECT * REPLACE ({strip_hidden_markup()} AS html) FROM captured_pages WHERE page_kind = '{kind}' AND html IS NOT NULL"


def _extract_table_by_id(table_id: str) -> str:
    return rf"""regexp_extract_all(html, '(?is)<table[^>]*\sid=["''](?-i:{table_id})["''][^>]*>(.*?)</table>', 1)[1]"""


def _extract_cells_by_class(class_name: str) -> str:
    pattern = rf"""(?is)<td[^>]*\sclass=["''](?:[^"'']* )?(?-i:{class_name})(?: [^"'']*)?["''][^>]*>(.*?)</td>"""
    return f"list_transform(regexp_extract_all(html, '{pattern}', 1), lambda td: {extract_visible_text('td')})"


def _extract_site_field(label: str) -> str:
    field = f"list_filter(fields, lambda field: starts_with(field, {quote_literal(label)}))[1]"
    return (
        rf"trim(regexp_replace({field}[{len(label) + 1}:], '[ :\n]+', ' ', 'g'), ' ')"
    )


PAGE_VISIBLE_TEXT = f"""
SELECT *, CAST(CASE WHEN visible_text = '' THEN 0 ELSE len(string_split(visible_text, chr(10))) END AS INTEGER)
    AS n_lines
FROM (SELECT page_id, page_kind, CASE WHEN html IS NOT NULL THEN {extract_visible_text(strip_hidden_markup())} END AS visible_text
      FROM captured_pages)"""

_GRID = r"""regexp_extract(html, '(?is)\sid=["''](?-i:Form1)["''].*?<center>\s*<table[^>]*>(.*?)</table>', 1)"""
_GRID_ROWS = f"""
SELECT page_id, row_pos, {cells("tr")} AS cells
FROM (SELECT page_id, CAST(generate_subscripts(trs, 1) - 1 AS INTEGER) AS row_pos, unnest(trs) AS tr
      FROM (SELECT page_id, {extract_table_rows(_GRID)} AS trs FROM ({_select_pages("results")})))"""

RESULT_ROWS_EXTRACT = f"""
SELECT page_id, row_pos, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS cell_pos, unnest(cells) AS cell_text
FROM ({_GRID_ROWS})"""

_GRID_RECORDS = f"""
SELECT page_id, row_pos, list_filter(cells, lambda cell: cell <> 'Map Link') AS fields FROM ({_GRID_ROWS})
WHERE row_pos >= 4"""

RESULT_RECORDS = (
    f"WITH grid AS MATERIALIZED ({_GRID_RECORDS}) {validated_records_sql('FROM grid')}"
)

RESULT_PAGES_EXTRACT = f"SELECT page_id, row_pos, {SALE_SELECT_LIST} FROM ({RESULT_RECORDS}) WHERE problem IS NULL"

_DATALET_CELLS = f"""
SELECT page_id, parcel_id, {_extract_cells_by_class("DataletSideHeading")} AS labels, {_extract_cells_by_class("DataletData")} AS texts
FROM ({_select_pages("residential")})"""

DATALET_EXTRACT = f"""
SELECT page_id, parcel_id, label, arg_max(label_value, pos) AS label_value
FROM (SELECT page_id, parcel_id, generate_subscripts(labels, 1) AS pos, unnest(labels) AS label,
             unnest(texts) AS label_value FROM ({_DATALET_CELLS}))
WHERE label IS NOT NULL AND label_value IS NOT NULL GROUP BY ALL"""

_NUMERIC_LABELS = ", ".join(
    f"({quote_literal(label)}, '{column}', '{dtype}')"
    for label, column, dtype in BUILDING_ATTRIBUTES
    if dtype != "string"
)
RESIDENTIAL_VALUE_REJECTS = f"""
SELECT page_id, parcel_id, column_name, label_value AS raw_value
FROM ({DATALET_EXTRACT}) JOIN (VALUES {_NUMERIC_LABELS}) attributes(label, column_name, kind) USING (label)
WHERE label_value <> '' AND CASE kind WHEN 'int' THEN {integer("label_value")}
    ELSE {fraction("label_value")} END IS NULL"""

_TYPED_ATTRIBUTES = ", ".join(
    f'max({_PARSERS_BY_TYPE[dtype]("label_value")}) FILTER (label = {quote_literal(label)} AND NOT is_placeholder) AS "{column}"'
    for label, column, dtype in BUILDING_ATTRIBUTES
)
RESIDENTIAL_PROJECTION = f"""
SELECT page_id, s.parcel_id, is_placeholder, {_TYPED_ATTRIBUTES}
FROM (SELECT page_id, parcel_id, len(labels) = 0 OR labels[1] = 'Total OBY Value' AS is_placeholder FROM ({_DATALET_CELLS})) s
LEFT JOIN ({DATALET_EXTRACT}) USING (page_id) GROUP BY 1, 2, 3"""

_FIELD_START_PATTERN = quote_literal(
    f"(?m)^({'|'.join([*SITE_LABELS.values(), CLOSING_SITE_LABEL])})([: ]|$)"
)
SITE_BLOCK_EXTRACT = rf"""
SELECT page_id, parcel_id, {", ".join(f"{_extract_site_field(label)} AS {column}" for column, label in SITE_LABELS.items())}
FROM (SELECT page_id, parcel_id,
             string_split(regexp_replace({extract_visible_text("block")}, {_FIELD_START_PATTERN}, chr(9) || '\1\2', 'g'), chr(9))[2:]
                 AS fields
      FROM (SELECT page_id, parcel_id, {_extract_table_by_id("Parcel")} AS block FROM ({_select_pages("site")}))
      WHERE block IS NOT NULL)"""

SITE_PROJECTION = f"""
SELECT parcel_id, page_id, {", ".join(STAGED_SITE_FIELDS)} FROM ({SITE_BLOCK_EXTRACT}) WHERE parcel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY page_id) = 1"""

OWNER_HISTORY_EXTRACT = f"""
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1 AS INTEGER) AS entry_pos, parcel_id,
       cells[1] AS "owner", cells[-2] AS sale_date, cells[-1] AS sale_price
FROM (SELECT page_id, parcel_id, pos, {cells("tr")} AS cells
      FROM (SELECT page_id, parcel_id, generate_subscripts(trs, 1) AS pos, unnest(trs) AS tr
            FROM (SELECT page_id, parcel_id, {extract_table_rows(_extract_table_by_id("Owner History"))} AS trs
                  FROM ({_select_pages("site")}))))
WHERE len(cells) >= 2 AND cells[1] NOT IN ('', 'Owner')"""

PARCEL_LOOKUP = """
SELECT page_id, parcel_id, page_kind, url, captured_at FROM captured_pages
WHERE parcel_id IN (SELECT parcel_id FROM dim_parcel WHERE municipality IS NULL)"""
