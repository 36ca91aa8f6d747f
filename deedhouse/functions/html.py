"""Find HTML elements and extract their visible text.

Run `preprocess_html` once per page; the `find_*` functions expect its output or a fragment of it. `visible_text` also
accepts the output of `strip_hidden_markup`.
The patterns use possessive quantifiers to avoid backtracking and deep recursion in the JVM on long pages.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    get,
    greatest,
    instr,
    left,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from deedhouse.functions.values import lookup_value

_NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
}
_SPACE_CODE_POINTS = (0x09, 0x0A, 0x0D, 0xA0)

_TAG_NAME_PATTERN = r"[a-z][^\s/<>]*+"
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_DEPTH_MARKER_PATTERN = r"(?:/-?\d++/)?+"
_ATTRIBUTE_PATTERN = r"""\s*+[^\s=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?"""
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
# Browsers insert these tags but raw captures may lack them, so they are ignored when matching a path.
_ROW_GROUP_TAGS = "tbody|thead|tfoot"
_BRACKET_FREE_VALUE_PATTERN = r"""=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|(?!["'])[^\s<>]*+)"""
_PLAIN_TEXT_PATTERN = r"\A(?:[^<&\s\u00a0]++(?: (?!\z))?)*+\z"

# These three patterns match after an opening angle bracket. Factoring out that prefix is several times faster.
_COMMENT_PATTERN = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE_PATTERN = rf"(script|style){_TAG_NAME_END_PATTERN}.*?(?:</\1{_TAG_NAME_END_PATTERN}[^>]*+>|\z)"
_TAG_WITH_BRACKETED_VALUE_PATTERN = (
    rf"(?=[a-z][^<>=]*+(?:{_BRACKET_FREE_VALUE_PATTERN}[^<>=]*+)*+=)(?<=(<))({_TAG_NAME_PATTERN})"
    rf"(?:(\s++id\s*+{_BRACKET_FREE_VALUE_PATTERN})|(\s++class\s*+{_BRACKET_FREE_VALUE_PATTERN})|{_ATTRIBUTE_PATTERN})*+\s*+(>)"
)

_TAG_PREFIX_PATTERN = rf"</?{_TAG_NAME_PATTERN}(?=[^<>]*+>)"
_LEAF_ELEMENT_PATTERN = rf"<({_TAG_NAME_PATTERN})[\s>][^<]*+</\1(?=[\s>])"
# Matches through the next tag name that needs a depth marker, or to the end of the page if there is none.
_SEGMENT_PATTERN = rf"(?i)(?!\z)(?:[^<]++|{_LEAF_ELEMENT_PATTERN}|(?!{_TAG_PREFIX_PATTERN})<)*+(?:{_TAG_PREFIX_PATTERN})?"


def preprocess_html(html: Column) -> Column:
    """Strip hidden markup and add the same depth marker to matching start and end tags, e.g. `<div/3/ id=x>`.

    Depth is tracked per tag name. The markers let a non-recursive regex find an element's end tag at any nesting
    depth. Most elements are leaves, which need no marker.
    """
    segments = regexp_extract_all(strip_hidden_markup(html), lit(_SEGMENT_PATTERN), 0)

    def add_depth_marker(segment: Column, depth: Column) -> Column:
        return coalesce(
            concat(segment, lit("/"), depth.cast("string"), lit("/")), segment
        )

    return _let(
        segments,
        lambda parts: array_join(
            zip_with(parts, _compute_tag_depths(parts), add_depth_marker), ""
        ),
    )


def strip_hidden_markup(html: Column) -> Column:
    """Remove markup that could be misparsed as a tag.

    Comments, scripts and styles are dropped. Tags with an angle bracket in an attribute keep only their id and class.
    """
    return regexp_replace(
        html,
        f"(?is)<(?:{_COMMENT_PATTERN}|{_SCRIPT_OR_STYLE_PATTERN}|{_TAG_WITH_BRACKETED_VALUE_PATTERN})",
        "$2$3$4$5$6",
    )


def find_elements_by_tag(html: Column, tag: str) -> Column:
    """Return the inner HTML of the outermost `tag` elements in document order. Unclosed ones end at the next `tag`."""
    pattern = f"(?i){_build_start_tag_pattern(tag, 'tag')}({_content('tag')}(?=</)|(?:[^<]++|<(?!/?{tag}{_TAG_NAME_END_PATTERN}))*+)"
    return regexp_extract_all(html, lit(pattern), 2)


def find_elements_by_class(html: Column, class_name: str) -> Column:
    """Return the inner HTML of all elements with the given class, in document order."""
    escaped = _escape_regex(class_name)
    quoted_patterns = [
        rf"{quote}\s*+(?>[^\s{quote}]++\s++)*?{escaped}(?=[\s{quote}])"
        for quote in "\"'"
    ]
    return _extract_element_contents(
        html,
        _build_start_tag_pattern_with_attribute(
            "class", "|".join([*quoted_patterns, rf"{escaped}(?=[\s>])"])
        ),
    )


def find_element_by_id(
    html: Column, element_id: str, tag: str = _TAG_NAME_PATTERN
) -> Column:
    """Return the inner HTML of the first element with the given id (and `tag`, if specified), or null."""
    return get(
        _extract_element_contents(
            html, _build_start_tag_pattern_with_id(element_id, tag)
        ),
        0,
    )


def find_element_by_path(html: Column, root_id: str, path: Sequence[str]) -> Column:
    """Return the inner HTML of the first element matching `#root_id > path[0] > path[1] ...`, or null."""
    steps = [
        _build_preceding_siblings_pattern(f"sibling{depth}")
        + _build_start_tag_pattern(tag, f"step{depth}")
        for depth, tag in enumerate(path, 1)
    ]
    pattern = f"(?i){_build_start_tag_pattern_with_id(root_id)}{''.join(steps)}({_content(f'step{len(path)}')})"
    return get(regexp_extract_all(html, lit(pattern), 2 * len(path) + 3), 0)


def row_cells(row: Column) -> Column:
    """Extract the visible text of each data cell in a table row."""
    return extract_visible_texts(find_elements_by_tag(row, "td"))


def extract_visible_texts(elements: Column) -> Column:
    """Apply `visible_text` to each array element, with a fast path for the common case of plain text."""
    return transform(
        elements,
        lambda html: when(html.rlike(_PLAIN_TEXT_PATTERN), html).otherwise(
            visible_text(html)
        ),
    )


def visible_text(html: Column) -> Column:
    """Convert HTML to trimmed, non-empty lines. Row ends and `<br>` become LF; cell ends become spaces."""
    text = regexp_replace(html, r"[\t\r\n\u00a0]", " ")
    text = regexp_replace(text, rf"(?i)</t[dh]{_TAG_NAME_END_PATTERN}[^>]*+>", " ")
    text = regexp_replace(
        text, rf"(?i)<(?:/?br|/tr){_TAG_NAME_END_PATTERN}[^>]*+>", "\n"
    )
    text = regexp_replace(text, r"<[a-zA-Z/!?][^>]*+>", "")
    text = regexp_replace(
        _decode_entities(text), r"(?=[ \n]{2})(?: *+(\n)[ \n]*+|( ) ++)", "$1$2"
    )
    return btrim(text, lit(" \n"))


def _escape_regex(text: str) -> str:
    return rf"(?-i:\Q{text}\E)"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def _compute_tag_depths(segments: Column) -> Column:
    """Compute the depth of the trailing tag of every segment except the last.

    With tags sorted by name, the nth start tag at index i is preceded by n start tags and i - n end tags, and vice
    versa for end tags. Tags with other names only add a constant offset to the depths for a given name.
    """

    def to_tag_struct(tag: Column, pos: Column) -> Column:
        return struct(
            lower(ltrim(tag, lit("/"))),
            pos.alias("at"),
            tag.startswith("/").alias("is_end"),
        )

    def compute_ordered_depths(indexed_tags: Column) -> Column:
        start_tags = F.filter(indexed_tags, lambda tag: ~tag.is_end)
        end_tags = F.filter(indexed_tags, lambda tag: tag.is_end)
        start_depths = transform(
            start_tags,
            lambda tag, n: struct(tag.at.alias("at"), (2 * n - tag.i).alias("level")),
        )
        end_depths = transform(
            end_tags,
            lambda tag, n: struct(
                tag.at.alias("at"), (tag.i - 2 * n - 1).alias("level")
            ),
        )
        return sort_array(concat(start_depths, end_depths)).level

    tag_segments = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    tags = transform(tag_segments, lambda segment: substring_index(segment, "<", -1))
    sorted_tags = sort_array(transform(tags, to_tag_struct))
    return _let(
        transform(sorted_tags, lambda tag, i: tag.withField("i", i)),
        compute_ordered_depths,
    )


def _build_start_tag_pattern(tag: str, group: str) -> str:
    """Build a start tag pattern that captures the tag name and depth marker in a named group."""
    return f"<(?<{group}>{tag}{_TAG_NAME_END_PATTERN}{_DEPTH_MARKER_PATTERN})[^>]*+>"


def _build_start_tag_pattern_with_attribute(
    attribute: str, value_pattern: str, tag: str = _TAG_NAME_PATTERN
) -> str:
    """Build a start tag pattern with a `tag` capture group. The empty `void` group matches only for void elements."""
    name_pattern = f"(?:(?=(?:{_VOID_TAGS}){_TAG_NAME_END_PATTERN})(?<void>)|)(?<tag>{tag}{_DEPTH_MARKER_PATTERN})"
    return rf"<{name_pattern}(?=\s)(?>{_ATTRIBUTE_PATTERN})*?\s*+{attribute}\s*+=\s*+(?:{value_pattern})[^>]*+>"


def _build_start_tag_pattern_with_id(
    element_id: str, tag: str = _TAG_NAME_PATTERN
) -> str:
    escaped = _escape_regex(element_id)
    unquoted_patterns = [] if " " in element_id else [rf"{escaped}(?=[\s>])"]
    return _build_start_tag_pattern_with_attribute(
        "id", "|".join([f'"{escaped}"', f"'{escaped}'", *unquoted_patterns]), tag
    )


def _content(group: str) -> str:
    """Build a pattern matching up to the end tag with the name and depth in `group`, or to the end of the page."""
    return rf"(?:[^<]++|<(?!/\k<{group}>{_TAG_NAME_END_PATTERN}))*+"


def _build_preceding_siblings_pattern(group: str) -> str:
    """Build a pattern that skips preceding text and siblings without entering closed elements or leaving the parent."""
    element_pattern = f"{_build_start_tag_pattern(_TAG_NAME_PATTERN, group)}(?:{_content(group)}</[^>]*+>)?"
    return f"(?>[^<]++|<(?!/?[a-z])|</?(?:{_VOID_TAGS}|{_ROW_GROUP_TAGS}){_TAG_NAME_END_PATTERN}[^>]*+>|{element_pattern})*?"


def _extract_element_contents(html: Column, start_tag_pattern: str) -> Column:
    """Extract the inner HTML of all matching elements, including nested ones.

    `start_tag_pattern` must come from `_build_start_tag_pattern_with_attribute`. An unclosed element extends to the
    end of the page, unless it is a void element.
    """
    return regexp_extract_all(
        html, lit(rf"(?i){start_tag_pattern}(?=(\k<void>|{_content('tag')}))"), 3
    )


def _decode_entities(text: Column) -> Column:
    """Decode HTML entities, handling the segment after each ampersand separately to avoid double decoding."""
    segments = transform(
        split(text, "&"),
        lambda segment, i: when(i == 0, segment).otherwise(
            _decode_entity_segment(segment)
        ),
    )
    return array_join(segments, "")


def _decode_entity_segment(segment: Column) -> Column:
    semicolon_pos = instr(segment, ";")
    entity = left(segment, semicolon_pos - 1)
    character = coalesce(
        lookup_value(entity, _NAMED_ENTITIES), _decode_numeric_entity(entity)
    )
    return coalesce(
        concat(character, substr(segment, semicolon_pos + 1)), concat(lit("&"), segment)
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as `#233` or `#xE9`. Return null for an invalid Unicode code point."""
    code_point = (
        when(entity.rlike(r"\A#0*\d{1,7}\z"), substr(entity, lit(2)))
        .when(
            entity.rlike(r"\A#[xX]0*\p{XDigit}{1,6}\z"),
            conv(substr(entity, lit(3)), 16, 10),
        )
        .cast("int")
    )
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(code_point.isin(*_SPACE_CODE_POINTS), " ").when(is_valid, character)
