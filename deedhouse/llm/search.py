"""Exact top-k maximum inner product search, using cover trees over the queries and the data.

Both trees share a top level that is distributed across the cluster: well-separated centres partition the vectors into
cells with covering radii. Each query first searches its own cell and uses the kth score as a pruning threshold. It is
then routed only to cells whose upper bound reaches that threshold. Cells are split into tiles of bounded size, where
the lower levels of both trees are built and searched together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from deedhouse.llm.arrays import expand_group_ids, concat_ranges
from deedhouse.llm.cover_tree import (
    DualTreeSearch,
    compute_score_bounds,
    select_separated_centres,
)
from deedhouse.sources.folders import materialize

_ROUTING_BATCH_ROWS = 256
# Components of this magnitude or more are rejected because squaring them risks overflow.
_MAX_MAGNITUDE = 1e150


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They do not affect the result.

    A tile holds about `tile_points` data vectors and `tile_queries` queries. Up to `max_cells` cell centres are
    selected from a sample of at most `sample_rows` vectors, the only vectors collected to the driver.
    """

    tile_points: int = 16_384
    tile_queries: int = 8_192
    leaf_size: int = 128
    max_cells: int = 1_024
    sample_rows: int = 4_096


def find_top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Find the `k` data rows with the highest inner product per query. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and rows with the query's own
    id are excluded. Scores are doubles, and are exact for integers as long as they stay below 2^53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Neither candidates nor queries are deduplicated. Other columns are ignored, and the result is empty if either input
    is empty. A finite component with magnitude 1e150 or more fails the job.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    n_points, n_dims = data.agg(count("*"), F.max(F.size("vector"))).first()
    n_dims = max(n_dims or 0, 1)
    centres = _select_centres(
        data,
        n_dims,
        min(-(-n_points // layout.tile_points), layout.max_cells),
        layout.sample_rows,
    )
    data = materialize(_place(data, centres))
    queries = materialize(
        _place(queries, centres).withColumn("query", monotonically_increasing_id())
    )

    radii = np.zeros(len(centres))
    partition_counts = np.zeros(len(centres), np.int64)
    for cell, size, radius in (
        data.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        radii[cell], partition_counts[cell] = radius, -(-size // layout.tile_points)

    def search_cells(probes: DataFrame) -> DataFrame:
        return _search_tiles(probes, data, partition_counts, n_dims, k, layout)

    local_top_k = materialize(
        _select_top_k(search_cells(queries.withColumn("floor", lit(-np.inf))), k)
    )
    thresholds = local_top_k.filter(col("rank") == k).select(
        "query", col("score").alias("floor")
    )
    cross_cell_probes = _route_queries(
        queries.join(thresholds, "query", "left").fillna(-np.inf, "floor"),
        centres,
        radii,
    )
    return _select_top_k(
        local_top_k.drop("rank").union(search_cells(cross_cell_probes)), k
    ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < np.inf))
    is_too_large = (
        greatest(array_max("embedding"), -array_min("embedding")) >= _MAX_MAGNITUDE
    )
    overflow_error = raise_error(
        concat(lit("a component is too large to be squared in vector "), "id")
    )
    vector = (
        when(is_too_large, overflow_error).otherwise(col("embedding")).alias("vector")
    )
    return typed_vectors.filter(col("id").isNotNull() & is_finite).select("id", vector)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to `n_dims` columns.

    Truncation is safe because a query's extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(n_dims, lengths.max(initial=0))))
    matrix[expand_group_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]


def _select_centres(
    data: DataFrame, n_dims: int, n_cells: int, sample_rows: int
) -> np.ndarray:
    sample = data.orderBy(xxhash64("id"), "id").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return np.zeros((1, n_dims))
    points = _to_matrix(sample["vector"], n_dims)
    return points[select_separated_centres(points, 0.0, n_cells)[0]]


def _place(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the `cell` of the nearest centre and the `distance` from it."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], centres.shape[1])
            cell = (
                (points @ centres.T - (centres**2).sum(axis=1) / 2)
                .argmax(axis=1)
                .astype(np.int32)
            )
            distance = np.linalg.norm(points - centres[cell], axis=1)
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )

    return vectors.mapInArrow(
        assign_cells, "id bigint, vector array<double>, cell int, distance double"
    )


def _route_queries(
    queries: DataFrame, centres: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Replicate each query to every other cell whose score upper bound is at least the query's threshold (`floor`)."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, input_batch.num_rows, _ROUTING_BATCH_ROWS):
                batch = input_batch.slice(start, _ROUTING_BATCH_ROWS)
                bounds = compute_score_bounds(
                    _to_matrix(batch["vector"], centres.shape[1]), 0.0, centres, radii
                )
                is_other_cell = batch["cell"].to_numpy()[:, None] != np.arange(
                    len(centres)
                )
                row_idx, cell_idx = np.nonzero(
                    is_other_cell & (bounds >= batch["floor"].to_numpy()[:, None])
                )
                offsets = np.searchsorted(
                    row_idx, np.arange(batch.num_rows + 1)
                ).astype(np.int32)
                cells = pa.ListArray.from_arrays(offsets, cell_idx.astype(np.int32))
                yield batch.select(["query", "id", "vector", "floor"]).append_column(
                    "cell", cells
                )

    routed = queries.mapInArrow(
        route,
        "query bigint, id bigint, vector array<double>, floor double, cell array<int>",
    )
    return materialize(routed).withColumn("cell", explode("cell"))


def _search_tiles(
    probes: DataFrame,
    data: DataFrame,
    n_data_parts: np.ndarray,
    n_dims: int,
    k: int,
    layout: SearchLayout,
) -> DataFrame:
    """Search every pair of query and data partitions within each cell.

    Rows are hash-partitioned by id, so identical vectors do not cause skew.
    """
    n_query_parts = np.zeros_like(n_data_parts)
    for cell, size in probes.groupBy("cell").count().collect():
        n_query_parts[cell] = -(-size // layout.tile_queries)

    def group_by_tile(
        df: DataFrame,
        key: str,
        part_col: str,
        n_parts: np.ndarray,
        replica_col: str,
        n_replicas: np.ndarray,
    ):
        tiled = df.filter((_of_cell(n_parts) > 0) & (_of_cell(n_replicas) > 0))
        tiled = tiled.withColumn(part_col, pmod(xxhash64(key), _of_cell(n_parts)))
        tiled = tiled.withColumn(
            replica_col, explode(sequence(lit(0), _of_cell(n_replicas) - 1))
        )
        return tiled.groupBy("cell", "query_part", "data_part")

    def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        search = DualTreeSearch(
            _to_matrix(queries["vector"], n_dims),
            query_ids,
            queries["floor"].to_numpy(),
            k,
            layout.leaf_size,
        )
        if queries.num_rows and points.num_rows:
            search.run(_to_matrix(points["vector"], n_dims), points["id"].to_numpy())
        row_idx, hit_idx = np.nonzero(search.scores > -np.inf)
        hits = {
            "query_id": query_ids[row_idx],
            "vec_id": search.found[row_idx, hit_idx],
            "score": search.scores[row_idx, hit_idx],
        }
        return pa.table({"query": queries["query"].to_numpy()[row_idx], **hits})

    query_tiles = group_by_tile(
        probes, "query", "query_part", n_query_parts, "data_part", n_data_parts
    )
    data_tiles = group_by_tile(
        data.drop("distance"),
        "id",
        "data_part",
        n_data_parts,
        "query_part",
        n_query_parts,
    )
    return query_tiles.cogroup(data_tiles).applyInArrow(
        search_tile, "query bigint, query_id bigint, vec_id bigint, score double"
    )


def _of_cell(values_by_cell: np.ndarray) -> Column:
    return lit(values_by_cell.tolist()).cast("array<bigint>")[col("cell")]


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
