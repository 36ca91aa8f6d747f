"""Exact Jaccard similarity join on word shingles, using size-banded tiles, bitmap filters and sorted intersection.

Comparing all sets of similar size would be quadratic in the corpus size, so sets are first blocked into *canopies* by
prefix filtering: with shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes
(Xiao et al., 2008). Each prefix shingle is assigned a leader set, and a canopy contains the sets that have a shingle
with the same leader. Most documents have only unique shingles in their prefix and belong to no canopy.

Each canopy is partitioned into size *bands*, and each band into *slabs* of bounded weight and set count. A *tile*
compares two slabs from the same or adjacent bands. The first pass assigns each set to just one of its canopies and
compares slabs along a tree, which finds most links (similar pairs) in linear time. The second pass is exhaustive but
skips pairs that are already connected. A very large group of near-duplicates therefore takes linear work, and no link
that affects the connected components is missed.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from deedhouse.llm.arrays import (
    release_unused_memory,
    extend_hash,
    is_new,
    concat_ranges,
    split_words,
)
from deedhouse.llm.blocks import BLOCK_BYTES, Block, TextBlocks, truncate_hashes
from deedhouse.llm.frames import (
    broadcast_if_few,
    document_key,
    filter_by_keys,
    exclude_by_keys,
    materialize_large,
)
from deedhouse.operators.components import connected_components
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

# Frequencies only need to give a consistent global order, so one shingle in 2^4 may collide and share a count.
_SPARE_BITS = 4
# Fixed per-set overhead in a slab's weight, added to the set's shingle count.
_SET_WEIGHT = 64
# Approximate limit on sets per slab. Even small sets cost a Python loop iteration each when a tile is compared.
SLAB_SETS = 256
_BITS_PER_SHINGLE = 4

_SETS = "digest binary, n_shingles bigint, n_shared bigint, prefix array<bigint>, shingles binary"
_LINKS = "a bigint, b bigint, jaccard double"
_SLAB_GROUP = ["canopy", "band", "pool"]
# Shared pool for sets whose class (connected component) is too small for dedicated slabs.
_MIXED = -1


@dataclass(frozen=True)
class Similarity:
    """Match criteria: sets of `shingle_words`-word shingles match at a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def suffices(self, overlap, size, other_size):
        """Check in integer arithmetic whether the overlap meets the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def band(self, size: Column) -> Column:
        """Return the size band. Bands are wide enough that matching sets are at most one band apart."""
        return floor(log(size) / math.log(1.01 / self.threshold))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slab_weight: int = 250_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are identified by a 64-bit hash. A text shorter
    than the shingle length forms a single shingle. Null or blank text has no shingles and matches nothing. Duplicate
    rows count as copies of each other. Rows with a null ID take part in matching, but `component_id` is null only if
    the component has no other ID. Other columns are ignored. Each text must fit in a task's memory. Empty input
    returns no rows.

    `slab_weight` is the approximate number of shingles on each side of a tile. It does not affect the result.
    """
    members = _assign_groups(docs, similarity, slab_weight, block_bytes)
    min_ids = (
        members.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("key.doc_id").alias("lowest"))
    )
    labelled = join_groups(members, min_ids, ["group"], "left")
    return labelled.select(
        "key.doc_id",
        "n_shingles",
        coalesce("lowest", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slab_weight: int = 250_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate each `find_near_duplicate_groups` group to one row with the smallest ID, preserving all columns.

    Rows without words belong to no group and are always kept.
    """
    members = _assign_groups(docs, similarity, slab_weight, block_bytes).filter(
        "group IS NOT NULL"
    )
    members = members.groupBy("group", "key").agg(count("*").alias("n_rows"))
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = members.groupBy("group").agg(
        F.min(sort_key)["key"].alias("keeper")
    )
    flagged = join_groups(members, canonical_keys, ["group"]).withColumn(
        "stays", col("key") == col("keeper")
    )
    duplicate_keys = materialize(
        flagged.filter("NOT stays OR n_rows > 1").select("key", "stays")
    )
    deduplicated = filter_by_keys(docs, duplicate_keys.filter("stays")).dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_by_keys(docs, duplicate_keys).union(deduplicated)


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slab_weight: int = 250_000,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs underlying `find_near_duplicate_groups`, collapsing identical sets to their smallest ID.

    Returns two DataFrames: the pairs (`doc_a`, `doc_b`, `jaccard`) with the smaller ID first, and each input row's
    `doc_id` and `representative_id`. Unlike the components, the pairs grow quadratically with the size of a group.
    """
    rows, nodes, sets = _deduplicate_sets(docs, similarity, block_bytes)
    members = _assign_canopies(
        sets.withColumn("class", col("node")), similarity
    ).distinct()
    members = materialize(members.withColumn("pool", lit(_MIXED)))
    bands = _count_slabs(members, slab_weight)
    links = _compare_tiles(
        sets, members, bands, _build_remaining_tiles(bands), similarity, every_link=True
    )
    links = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard"
    ).distinct()
    for side in ("a", "b"):
        links = links.join(
            nodes.select(col("node").alias(side), col("lowest").alias(f"id_{side}")),
            side,
        )
    ids = sort_array(array("id_a", "id_b"))
    labelled = join_groups(rows, nodes, ["digest"], "left")
    return (
        links.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "jaccard"),
        labelled.select(
            "key.doc_id", coalesce("lowest", "key.doc_id").alias("representative_id")
        ),
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, slab_weight: int, block_bytes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and an arbitrary `group` ID, which is null for rows without shingles."""
    rows, nodes, sets = _deduplicate_sets(docs, similarity, block_bytes)
    classes = _cluster_sets(sets, similarity, slab_weight)
    groups = nodes.join(classes, "node", "left").select(
        "digest", coalesce("class", "node").alias("group")
    )
    return materialize(
        join_groups(rows, groups, ["digest"], "left").select(
            "key", "n_shingles", "group"
        )
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with their set `digest`, one `node` per digest, and the shingle sets of candidate nodes."""
    blocks = TextBlocks(docs, document_key(), block_bytes)
    max_words = blocks.max_words
    rows = blocks.with_counts(
        lambda block: ShingleSets(block, similarity.shingle_words, max_words),
        lambda block, sets, counts: _describe_sets(
            block, sets, counts.of_keys, similarity
        ),
        StructType(
            [StructField("key", blocks.carried_type), *StructType.fromDDL(_SETS)]
        ),
    )
    rows = materialize_large(rows.withColumn("row", monotonically_increasing_id()))
    by_digest = rows.filter("n_shingles > 0").groupBy("digest")
    nodes = materialize(
        by_digest.agg(F.min("row").alias("node"), F.min("key.doc_id").alias("lowest"))
    )
    candidates = rows.filter("n_shared IS NOT NULL").withColumnRenamed("row", "node")
    first_nodes = broadcast_if_few(
        materialize(
            candidates.groupBy("digest").agg(F.min("node").alias("node")).drop("digest")
        )
    )
    return (
        rows,
        nodes,
        candidates.join(first_nodes, "node", "left_semi").drop("key", "digest"),
    )


class ShingleSets:
    """Sorted, distinct shingle hashes for each text in a block, concatenated into one array."""

    def __init__(self, block: Block, shingle_words: int, max_words: int):
        words, text_indices, word_hashes = split_words(block.texts)
        n_words = np.bincount(text_indices, minlength=len(block.carried))
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.zeros(len(words) + len(n_words) * shingle_words, np.uint64)
        padded[np.arange(len(words)) + text_indices * shingle_words] = word_hashes[
            words
        ]
        hashes = padded
        for length in range(1, shingle_words):
            hashes = extend_hash(hashes[:-1], padded[length:])

        counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes = hashes[
            concat_ranges(
                np.cumsum(n_words + shingle_words) - n_words - shingle_words, counts
            )
        ]
        offsets = np.append(0, np.cumsum(counts))
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_distinct = is_new(hashes)
        is_distinct[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[is_distinct]
        self.offsets = np.append(0, np.cumsum(is_distinct))[offsets]
        self.keys = truncate_hashes(self.hashes, max_words, _SPARE_BITS)
        self.weights = np.ones(len(self.keys))


def _describe_sets(
    block: Block, sets: ShingleSets, uses: np.ndarray, similarity: Similarity
) -> pa.Table:
    """Return one row per text, including shingles only for a set's first occurrence and only if enough are shared.

    `n_shared` counts the shingles that also occur elsewhere. `prefix` lists the rarest of them, and is long enough that
    any matching set must contain at least one.
    """
    digests, details = [], []
    seen = set()
    for start, end in pairwise(sets.offsets):
        shingles = sets.hashes[start:end]
        counts = uses[start:end]
        digests.append(xxhash.xxh3_128_digest(shingles))
        n_shared = int(np.count_nonzero(counts > 1))
        min_overlap = math.ceil(similarity.threshold * len(shingles))
        if n_shared < max(min_overlap, 1) or digests[-1] in seen:
            details.append((None, None, None))
        else:
            seen.add(digests[-1])
            shared = shingles[np.argsort(counts, kind="stable")][-n_shared:]
            details.append(
                (
                    n_shared,
                    shared[: n_shared - min_overlap + 1].view(np.int64),
                    shingles.tobytes(),
                )
            )
    n_shared, prefix, shingles = zip(*details)
    return pa.table(
        {
            "key": block.carried,
            "digest": digests,
            "n_shingles": np.diff(sets.offsets),
            "n_shared": pa.array(n_shared, pa.int64()),
            "prefix": pa.array(prefix, pa.list_(pa.int64())),
            "shingles": pa.array(shingles, pa.binary()),
        }
    )


def _cluster_sets(
    sets: DataFrame, similarity: Similarity, slab_weight: int
) -> DataFrame:
    """Return the connected component (`class`) of every `node` with at least one link."""
    all_members = _assign_canopies(sets.withColumn("class", col("node")), similarity)
    initial_members = materialize(
        _filter_to_first_canopy(all_members).withColumn("pool", lit(_MIXED))
    )
    bands = _count_slabs(initial_members, slab_weight)
    classes = _compute_classes(
        _compare_tiles(
            sets, initial_members, bands, _build_tree_tiles(bands), similarity
        )
    )

    labelled = sets.join(broadcast_if_few(classes), "node", "left").withColumn(
        "class", coalesce("class", "node")
    )
    members = materialize(_assign_canopies(labelled, similarity).distinct())
    if members.isEmpty():
        return classes
    pooled = materialize(_assign_pools(members, slab_weight))
    pools = _count_slabs(pooled, slab_weight)
    new_links = _compare_tiles(
        sets, pooled, pools, _build_remaining_tiles(pools), similarity
    )
    return (
        classes
        if new_links.isEmpty()
        else _compute_classes(new_links.select("a", "b").union(classes))
    )


def _compute_classes(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links.select("a", "b")).selectExpr(
            "node", "component AS class"
        )
    )


def _assign_canopies(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign canopies so that matching sets from different classes share at least one.

    Returns `canopy`, `band`, `node`, `class` and `weight`. Applies a positional filter: the overlap of two sets is
    bounded by the number of shingles each has `left`, counting from their rarest common shingle. This bound must let
    the smaller set match a set of its own size, and let both match the smallest such set.
    """
    size = col("n_shingles")
    postings = sets.select(
        "node",
        "class",
        size,
        "n_shared",
        posexplode("prefix").alias("place", "shingle"),
    )
    postings = postings.withColumn("left", col("n_shared") - col("place"))
    can_lead = similarity.suffices(col("left"), size, size)
    leaders = postings.groupBy("shingle").agg(
        (F.min("class") < F.max("class")).alias("is_shared"),
        F.min(when(can_lead, col("class"))).alias("canopy"),
        F.min(when(can_lead, size)).alias("smallest"),
    )
    joined = join_groups(
        postings, leaders.filter("is_shared AND canopy IS NOT NULL"), ["shingle"]
    )
    joined = joined.filter(
        (size >= col("smallest"))
        & similarity.suffices(col("left"), size, col("smallest"))
    )
    band = similarity.band(size).alias("band")
    weight = (size + _SET_WEIGHT).alias("weight")
    return joined.select("canopy", band, "node", "class", weight)


def _filter_to_first_canopy(members: DataFrame) -> DataFrame:
    """Keep each set in its lowest-numbered canopy and in the canopy it leads, which connects the two."""
    own_canopy = F.max(when(col("canopy") == col("node"), col("canopy")))
    canopies = array_distinct(array_compact(array(F.min("canopy"), own_canopy))).alias(
        "canopy"
    )
    return (
        members.groupBy("band", "node", "class", "weight")
        .agg(canopies)
        .withColumn("canopy", explode("canopy"))
    )


def _assign_pools(members: DataFrame, slab_weight: int) -> DataFrame:
    """Assign a dedicated `pool` to each class filling at least 1/8 of a slab, to skip comparisons within the class."""
    keys = ["canopy", "band", "class"]
    sizes = members.groupBy(*keys).agg(
        _fractional_slab_count(slab_weight).alias("filled")
    )
    pool = when(col("filled") * 8 >= 1, col("class")).otherwise(_MIXED)
    return join_groups(members, sizes, keys).withColumn("pool", pool).drop("filled")


def _fractional_slab_count(slab_weight: int) -> Column:
    return greatest(F.sum("weight") / slab_weight, count("*") / SLAB_SETS)


def _count_slabs(members: DataFrame, slab_weight: int) -> DataFrame:
    n_slabs = least(ceil(_fractional_slab_count(slab_weight)), count("*"))
    return materialize(
        members.groupBy(*_SLAB_GROUP).agg(
            n_slabs.alias("n_slabs"), count("*").alias("n_sets")
        )
    )


def _pair_neighbouring_pools(pools: DataFrame) -> DataFrame:
    """Within each canopy, pair each pool with itself, later pools in its band, and all pools in the next band."""
    other_pools = pools.selectExpr(
        "canopy",
        "explode(array(band - 1, band)) band",
        "band other_band",
        "pool other_pool",
        "n_slabs other_n_slabs",
    )
    return pools.join(other_pools, ["canopy", "band"]).filter(
        "band < other_band OR pool <= other_pool"
    )


def _build_tree_tiles(bands: DataFrame) -> DataFrame:
    """Pair each slab with its parent in a binary tree, and each root with itself and the next band's root."""
    pairs = _pair_neighbouring_pools(bands).filter("band < other_band OR n_sets > 1")
    slabs = pairs.withColumn(
        "slab", expr("explode(sequence(0, if(band = other_band, n_slabs - 1, 0)))")
    )
    return slabs.withColumn("other_slab", expr("slab DIV 2"))


def _build_remaining_tiles(pools: DataFrame) -> DataFrame:
    """Build all tiles except those with the same single-class pool on both sides."""
    pairs = _pair_neighbouring_pools(pools).filter(
        (col("pool") != col("other_pool")) | (col("pool") == _MIXED)
    )
    tiles = pairs.withColumn("slab", expr("explode(sequence(0, n_slabs - 1))"))
    first_slab = "if(band = other_band AND pool = other_pool, slab, 0)"
    return tiles.withColumn(
        "other_slab", expr(f"explode(sequence({first_slab}, other_n_slabs - 1))")
    )


def _compare_tiles(
    sets: DataFrame,
    members: DataFrame,
    pools: DataFrame,
    tiles: DataFrame,
    similarity: Similarity,
    every_link: bool = False,
) -> DataFrame:
    """Shuffle both slabs' sets to each tile and return the links between classes as `a`, `b` and `jaccard`."""
    left_cols = "band, pool, slab"
    right_cols = "other_band, other_pool, other_slab"
    sides = tiles.selectExpr(
        "canopy",
        f"concat_ws('/', canopy, {left_cols}, {right_cols}) AS tile",
        "band = other_band AND pool = other_pool AND slab = other_slab AS diagonal",
        f"stack(2, true, {left_cols}, false, {right_cols}) AS (is_left, band, pool, slab)",
    ).filter("is_left OR NOT diagonal")
    slabs = join_groups(members, pools, _SLAB_GROUP).withColumn(
        "slab", pmod(xxhash64("node"), col("n_slabs"))
    )
    assignments = slabs.join(sides, [*_SLAB_GROUP, "slab"]).select(
        "tile", "diagonal", "is_left", "node", "class"
    )
    by_tile = (
        sets.select("node", "shingles")
        .join(broadcast_if_few(materialize(assignments)), "node")
        .groupBy("tile")
    )
    return materialize_large(
        by_tile.applyInArrow(
            lambda tile: release_unused_memory(
                _find_tile_links(tile, similarity, every_link)
            ),
            _LINKS,
        )
    )


def _find_tile_links(
    tile: pa.Table, similarity: Similarity, every_link: bool
) -> pa.Table:
    """Find the links in one tile. Unless `every_link` is set, merge linked classes to skip already connected pairs."""
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = compute_bitmap_signatures(sets)
    classes = tile["class"].to_numpy().copy()
    is_left = tile["is_left"].to_numpy()
    is_diagonal = tile["diagonal"][0].as_py()
    right_indices = np.flatnonzero(~is_left)
    links = []
    for i in np.flatnonzero(is_left):
        candidates = np.arange(i + 1, len(sets)) if is_diagonal else right_indices
        candidates = candidates[classes[candidates] != classes[i]]
        bounds = compute_overlap_bounds(
            signatures[i], signatures[candidates], sizes[i], sizes[candidates]
        )
        candidates = candidates[
            similarity.suffices(bounds, sizes[i], sizes[candidates])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = _intersection_size(sets[i], sets[j])
            if similarity.suffices(overlap, sizes[i], sizes[j]):
                links.append(
                    (classes[i], classes[j], overlap, sizes[i] + sizes[j] - overlap)
                )
                if not every_link:
                    classes[classes == classes[j]] = classes[i]
                    candidates = candidates[classes[candidates] != classes[i]]
    a, b, overlap, union = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table({"a": a, "b": b, "jaccard": overlap / union})


def compute_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, with the bit for each shingle's hash set."""
    n_bits = -(-_BITS_PER_SHINGLE * max(map(len, sets)) // 64) * 64
    bits = np.zeros((len(sets), n_bits), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % np.uint64(n_bits)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def compute_overlap_bounds(
    signature: np.ndarray, others: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the overlaps between one set and the others.

    Each bit that differs between two signatures implies a shingle found in only one set (Sandes et al., 2020).
    """
    hamming_distances = np.bitwise_count(signature ^ others).sum(axis=1, dtype=np.int64)
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left))
