"""DuckDB reference implementations of the column functions.

Each package has a `plain_sql` module that expresses its queries in plain SQL, without optimizing for scale. The tests
compare Spark results against those reference queries, which are built from the expressions here.
"""

LOAD_TIME = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def fraction(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST({text} AS DOUBLE) END"


def to_dollars(amount: str) -> str:
    return f"""CAST({integer(f"trim({amount}, ' ')")} AS DECIMAL(19,2))"""


def to_money(price: str) -> str:
    stripped = f"regexp_replace({price}, '[$,]', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]{{1,17}}(\.[0-9]{{1,2}})?')
        THEN TRY_CAST({stripped} AS DECIMAL(19,2)) END"""


def to_iso_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'
        THEN TRY_CAST({text} AS DATE) END"""


def sale_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') AND {text} NOT LIKE '%0000'
        THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) ELSE {to_iso_date(text)} END"""


def street(address: str = "property_address") -> str:
    return f"regexp_replace({address}, '^[0-9]+ +', '')"


def owner(name: str = "owner_name") -> str:
    return rf"nullif(trim(regexp_replace(upper(replace({name}, 'ß', 'ss')), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '')"


def parse_floor_area(text: str = "base_area") -> str:
    digits = f"replace({text}, ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{1,9}}') THEN nullif(TRY_CAST({digits} AS INTEGER), 0) END"


def strip_hidden_markup(html: str = "html") -> str:
    return rf"regexp_replace({html}, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g')"


def extract_visible_text(html: str) -> str:
    text = rf"regexp_replace({html}, '(?i)[\t\r\n]|</t[dh]\s*>', ' ', 'g')"
    text = rf"regexp_replace({text}, '(?i)<br\b[^>]*>|</tr\s*>', chr(10), 'g')"
    text = rf"regexp_replace({text}, '<[/!]?[A-Za-z][^>]*>', '', 'g')"
    text = f"""array_to_string(list_transform(regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|[^&]+|&'), lambda piece:
        CASE WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(CAST(piece[3:-2] AS INTEGER))
             WHEN regexp_full_match(piece, '&#[xX][0-9A-Fa-f]+;') THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
             WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
             WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN '''' WHEN piece = '&nbsp;' THEN ' '
             ELSE piece END), '')"""
    lines = rf"string_split(regexp_replace({text}, '[ \x{{A0}}]+', ' ', 'g'), chr(10))"
    non_empty_lines = f"list_filter(list_transform({lines}, lambda line: trim(line, ' ')), lambda line: line <> '')"
    return f"coalesce(array_to_string({non_empty_lines}, chr(10)), '')"


def extract_table_rows(html: str) -> str:
    return rf"regexp_extract_all({html}, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)"


def cells(row: str) -> str:
    return rf"list_transform(regexp_extract_all({row}, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1), lambda td: {extract_visible_text('td')})"
