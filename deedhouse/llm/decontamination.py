"""Detect benchmark contamination with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A *window* is a sequence of consecutive words from a benchmark item, represented as a set of (shingle, offset) pairs. A
document span of the same length matches the window if it has enough of those shingles at the same offsets. Any match
must include one of the window's few rarest shingles, so only those are used as join keys for candidate generation.
This keeps shingles that are common to many windows and documents from causing a join explosion.

Uses only DataFrame expressions and scans the documents once.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from deedhouse.llm.frames import ascii_lower, document_key, exclude_by_keys
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

# Applied after ASCII lowercasing. Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Broadcast threshold for the benchmark shingles. Above it, the document shingles are shuffled instead.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report where windows of the `benchmark` items (`item_id`, `text`) occur in each document.

    An item shorter than `window_words` forms a single window, and an item with no words has none. A window matches
    where at least a `containment` fraction of its shingles appear at their offsets; 1 requires an exact word match.

    Returns one row per input row: `doc_id`, `n_words`, the matched `spans` as merged half-open word ranges, the number
    of words in them as `n_hit`, and the sorted distinct `item_ids` that matched. Null text has no words. Duplicate rows
    each get a result, and other columns are ignored. Items with a null id still match but are omitted from `item_ids`.
    Each text must fit in task memory. Empty input returns no rows, and an empty benchmark matches nothing.
    """
    word_counts, findings = _search_documents(
        docs, benchmark, window_words, shingle_words, containment, broadcast_bytes
    )
    return word_counts.join(findings, "key", "left").select(
        "key.doc_id",
        col("n_words").cast("bigint").alias("n_words"),
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    _, findings = _search_documents(
        docs, benchmark, window_words, shingle_words, containment, BROADCAST_BYTES
    )
    return exclude_by_keys(docs, materialize(findings.select("key")))


def _search_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
    broadcast_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return `key` and `n_words` for every input row, and the findings for keys with at least one match."""
    if not 1 <= shingle_words <= window_words or not 0 < containment <= 1:
        raise ValueError(
            "shingles must fit in a window, and the containment must be above 0 and at most 1"
        )
    windows = materialize(_build_item_windows(benchmark, window_words))
    window_shingles = materialize(
        _build_window_shingles(
            windows, shingle_words, Fraction(containment).limit_denominator(10_000)
        )
    )
    scan_results = materialize(
        _find_shingle_matches(docs, window_shingles, broadcast_bytes)
    )

    matches = (
        scan_results.filter(col("shingle").isNotNull()).drop("is_first").distinct()
    )
    occurrences = _verify_candidates(
        _generate_candidates(
            matches, _select_prefix_shingles(window_shingles, matches)
        ),
        window_shingles,
        matches,
    )
    return scan_results.filter("is_first").select(
        "key", "n_words"
    ), _aggregate_findings(materialize(occurrences), windows)


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce(text_col, lit(""))), lit(WORD_PATTERN), 0
    )


def _word_ngrams(words_col: str, n: int) -> Column:
    """Return the word n-grams as strings, or a single string of all the words if there are fewer than `n`."""
    starts = sequence(lit(1), greatest(size(words_col) - n + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, n), " ")
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        size("words") > 0
    )
    return items.select(
        "item_id", explode(_word_ngrams("words", window_words)).alias("window")
    ).distinct()


def _build_window_shingles(
    windows: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Explode each distinct `window` into (`offset`, `shingle`) rows, with `n_shingles` and the matches `needed`."""
    distinct_windows = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    width = least(size("words"), lit(shingle_words))
    n_shingles = size("words") - width + 1
    return distinct_windows.select(
        "window",
        size("words").alias("length"),
        width.alias("width"),
        n_shingles.alias("n_shingles"),
        ceil(n_shingles * containment.numerator / containment.denominator).alias(
            "needed"
        ),
        posexplode(_word_ngrams("words", shingle_words)).alias("offset", "shingle"),
    )


def _find_shingle_matches(
    docs: DataFrame, window_shingles: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Find every `position` of a benchmark `shingle` in the documents. Each document always has one `is_first` row."""
    benchmark_shingles = window_shingles.select(
        col("shingle").alias("wanted")
    ).distinct()
    estimated_bytes, widths = window_shingles.agg(
        F.sum(octet_length("shingle") + _ROW_BYTES), collect_set("width")
    ).first()
    if (estimated_bytes or 0) <= broadcast_bytes:
        benchmark_shingles = broadcast(benchmark_shingles)

    def build_shingle(width: int) -> Column:
        return concat_ws(
            " ", *[get("words", col("position") + offset) for offset in range(width)]
        )

    tokenized = docs.select(
        document_key().alias("key"), _tokenize("text").alias("words")
    )
    positions = tokenized.select(
        "*",
        size("words").alias("n_words"),
        posexplode_outer("words").alias("position", "word"),
    )
    # Shingles near the end of a text are truncated, so they match either a shorter benchmark shingle or nothing.
    shingles = positions.select(
        "*",
        posexplode(array(*map(build_shingle, sorted(widths) or [1]))).alias(
            "nth", "shingle"
        ),
    )
    is_first = (coalesce("position", lit(0)) == 0) & (col("nth") == 0)
    joined = shingles.join(benchmark_shingles, col("shingle") == col("wanted"), "left")
    return joined.filter(is_first | col("wanted").isNotNull()).select(
        "key",
        "n_words",
        is_first.alias("is_first"),
        "position",
        col("wanted").alias("shingle"),
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, enough that any occurrence must include one."""
    frequencies = matches.groupBy("shingle").agg(count("*").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    ranked = join_groups(window_shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter(col("rank") <= col("n_shingles") - col("needed") + 1)


def _generate_candidates(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the candidate `start` positions where a prefix shingle matches and the window fits in the document."""
    start = col("position") - col("offset")
    in_bounds = (col("n_words") >= col("length")) & start.between(
        0, col("n_words") - col("length")
    )
    return (
        matches.join(prefixes, "shingle")
        .filter(in_bounds)
        .select("key", "window", start.alias("start"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the candidates where enough of the window's shingles match, as strings, at their expected offsets."""
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", col("start") + col("offset")
    )
    matched = expected.join(matches, ["key", "position", "shingle"], "left_semi")
    match_counts = matched.groupBy("key", "window", "start", "length", "needed").agg(
        count("*").alias("n_found")
    )
    return match_counts.filter("n_found >= needed").select(
        "key", "window", "start", expr("start + length").alias("end")
    )


def _aggregate_findings(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    by_position = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    spans = flagged.withColumn("span", F.sum("opens").over(by_position)).groupBy(
        "key", "span"
    )
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy(
        "key"
    )
    hits = spans.agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
    items = occurrences.select("key", "window").distinct().join(windows, "window")
    return hits.join(
        items.groupBy("key").agg(sort_array(collect_set("item_id")).alias("item_ids")),
        "key",
    )
