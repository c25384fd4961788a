"""Approximate maximum inner product search (MIPS) over balanced posting lists (Chen et al., "SPANN").

Vectors are stored in the posting lists of balanced clusters, and boundary vectors are replicated across several.
Only the centroid graph is held in memory. A query probes the lists whose centroid is within a given ratio of the
distance to its nearest centroid, so easy queries probe fewer lists than hard ones. The ratio is calibrated on a
sample of the queries as the smallest value that reaches a target recall against brute-force search.

MIPS is reduced to nearest-neighbour search by adding a dimension that gives all indexed vectors the same norm
(Neyshabur and Srebro, 2015). Scores are always computed from the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    as_matrix,
    list_array,
    concat_ranges,
    find_run_boundaries,
)
from tillhouse.llm.centroids import CentroidGraph, l2_normalize
from tillhouse.llm.frames import Columns, bounded_sample, map_batches, store, stored
from tillhouse.operators.running import top_n_per_group

_RESULTS_SCHEMA = "query_id long, found array<struct<cost: double, vec_id: long>>"
# Approximate number of vectors and queries in a cell, the slice of a posting list that a task scores at once.
_CELL_VECTORS = 4096
_CELL_QUERIES = 1024
_QUERIES_PER_BATCH = 128


class ProbeConfig(NamedTuple):
    """Probe limits: at most the `beam` nearest lists, each within `ratio` times the distance to the nearest."""

    beam: int
    ratio: float


@dataclass(frozen=True)
class VectorIndex:
    """A vector index that returns up to `neighbours` results per query.

    Attributes:
        postings: One row per posting list and vector, with `list`, `vec_id` and `embedding`.
        sizes: Number of vectors in each list, including replicas.
        residents: Number of vectors that have each list as their primary (nearest) list.
    """

    graph: CentroidGraph
    postings: DataFrame
    sizes: np.ndarray
    residents: np.ndarray
    neighbours: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def build_index(
    df: DataFrame,
    neighbours: int = 20,
    replicas: int = 4,
    boundary_ratio: float = 1.2,
    sample_size: int = 65_536,
) -> VectorIndex:
    """Index all valid vectors. Short vectors are treated as zero-padded, and duplicate rows are dropped.

    Ties are broken by the smaller id, so a search can only return the first `neighbours` copies of a vector,
    excluding the query itself. Further copies are not indexed, so a frequent vector does not skew its lists.

    Args:
        replicas: Maximum number of posting lists per vector.
        boundary_ratio: A vector is replicated to lists within this ratio of its distance to the nearest centroid.
        sample_size: Maximum number of vectors used to fit the centroids, with at most one centroid per eight.
    """
    deduped = filter_valid_vectors(df).distinct()
    with stored(
        top_n_per_group(deduped, ["embedding"], ["vec_id"], neighbours + 1, "copy"),
        "vectors",
    ) as vectors:
        norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
        num_vectors, width, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        sample = bounded_sample(
            vectors.drop("copy"), "vec_id", sample_size, num_vectors
        ).toArrow()["embedding"]
        points = (
            _apply_mips_transform(as_matrix(sample, width), max_norm)
            if num_vectors
            else np.ones((1, 2), np.float32)
        )
        graph = CentroidGraph.fit(
            points, max(min(2 * math.isqrt(num_vectors), len(points) // 8), 1)
        )
        build_postings = partial(
            _build_postings, graph, max_norm, replicas, boundary_ratio
        )
        postings = store(
            map_batches(
                vectors,
                build_postings,
                f"list int, resident boolean, {deduped.schema.toDDL()}",
            ),
            "lists",
        )
    sizes = np.zeros((len(graph.centroids), 2), np.int64)
    for list_id, *counts in (
        postings.groupBy("list").agg(F.count("*"), F.count_if("resident")).collect()
    ):
        sizes[list_id] = counts
    return VectorIndex(graph, postings, *sizes.T, neighbours)


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> ProbeConfig:
    """Find the smallest probe limits that reach `target_recall` on up to `sample_size` queries.

    The ground truth is computed by brute force in a single pass over all vectors.
    """
    valid_queries = filter_valid_vectors(queries)
    num_lists = len(index.sizes)
    sample = bounded_sample(
        valid_queries, "vec_id", sample_size, valid_queries.count()
    ).toArrow()
    exact_search = partial(
        _score_batches, index.neighbours, _get_vector_dimension(index.graph), sample
    )
    ground_truth = _merge_top_k(
        map_batches(index.postings.filter("resident"), exact_search, _RESULTS_SCHEMA),
        index.neighbours,
    )
    true_neighbours = index.postings.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    true_neighbours = true_neighbours.agg(
        F.collect_list("list").alias("lists")
    ).collect()
    query_positions = {
        query_id: position
        for position, query_id in enumerate(sample["vec_id"].to_pylist())
    }
    beam = 2 * index.neighbours
    while true_neighbours:
        list_ids, ratios = _find_nearest_lists(index.graph, sample["embedding"], beam)
        required_ratios = np.full((len(list_ids), num_lists), np.inf)
        np.put_along_axis(required_ratios, list_ids, ratios, axis=1)
        ratio = np.quantile(
            [
                required_ratios[query_positions[row.query_id], row.lists].min()
                for row in true_neighbours
            ],
            target_recall,
            method="higher",
        )
        if ratio < np.inf:
            return ProbeConfig(beam, float(ratio) * (1 + 1e-5))
        beam *= 2
    return ProbeConfig(beam, math.inf)


def search(
    index: VectorIndex, queries: DataFrame, probing: ProbeConfig | None = None
) -> DataFrame:
    """Return the approximate nearest neighbours of each valid query, excluding vectors with the query's id.

    Each query probes enough lists to fill its result, regardless of the ratio. Results are deduplicated by id,
    keeping the best score. If `probing` is omitted, it is calibrated on these queries.

    Returns:
        `query_id`, a 1-based `rank`, `vec_id`, and the double-precision inner product as `score`.
    """
    valid_queries = filter_valid_vectors(queries).distinct()
    route = partial(
        _route_queries,
        index.graph,
        index.residents,
        index.neighbours,
        probing or calibrate_probes(index, queries),
    )
    routed = store(
        map_batches(
            valid_queries, route, f"lists array<int>, {valid_queries.schema.toDDL()}"
        ),
        "queries",
    )
    probes = routed.select(F.explode("lists").alias("list"), "vec_id", "embedding")
    probe_counts = np.zeros_like(index.sizes)
    for list_id, count in probes.groupBy("list").count().collect():
        probe_counts[list_id] = count

    # Salt large or hot lists into a grid of cells to limit skew. Each vector-query pair lands in exactly one cell.
    num_vector_salts = _lookup_by_list(index.sizes // _CELL_VECTORS + 1)
    num_query_salts = _lookup_by_list(probe_counts // _CELL_QUERIES + 1)
    postings = index.postings.filter(_lookup_by_list(probe_counts) > 0)
    postings = postings.select(
        "*",
        _assign_salt(num_vector_salts).alias("down"),
        _explode_salts(num_query_salts).alias("across"),
    )
    probes = probes.select(
        "*",
        _explode_salts(num_vector_salts).alias("down"),
        _assign_salt(num_query_salts).alias("across"),
    )
    count, width = index.neighbours, _get_vector_dimension(index.graph)

    def score_cell(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return pa.table(
            _find_nearest_neighbours(count, width, cell_queries, cell_vectors)
        )

    cells = postings.groupBy("list", "down", "across").cogroup(
        probes.groupBy("list", "down", "across")
    )
    return _merge_top_k(cells.applyInArrow(score_cell, _RESULTS_SCHEMA), count)


def _lookup_by_list(values: np.ndarray) -> Column:
    return F.get(F.from_json(F.lit(str(values.tolist())), "array<long>"), F.col("list"))


def _assign_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _merge_top_k(partial_results: DataFrame, count: int) -> DataFrame:
    """Merge each query's partial results, which may contain duplicate vectors, into its top `count`."""
    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    merged = map_batches(by_query, partial(_merge, count), _RESULTS_SCHEMA)
    return merged.select("query_id", F.posexplode("found")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - F.col("col.cost")).alias("score"),
    )


def _get_vector_dimension(graph: CentroidGraph) -> int:
    """Return the dimension of the indexed vectors, excluding the extra MIPS dimension."""
    return graph.centroids.shape[1] - 1


def _apply_mips_transform(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Map vectors onto the unit sphere so that the nearest points have the largest inner products."""
    scaled = vectors / longest
    return l2_normalize(
        np.column_stack((scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))))
    )


def _find_nearest_lists(
    graph: CentroidGraph, queries: pa.Array, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest lists and their distances relative to the nearest one.

    The nearest quarter all get a ratio of 1; otherwise a query that lies on a centroid would probe too few lists.
    """
    points = l2_normalize(
        np.pad(as_matrix(queries, _get_vector_dimension(graph)), ((0, 0), (0, 1)))
    )
    list_ids, distances = graph.search(points, beam)
    ratios = np.sqrt((distances + 1e-6) / (distances[:, :1] + 1e-6))
    ratios[:, : beam // 4] = 1
    return list_ids, ratios


def _build_postings(
    graph: CentroidGraph,
    longest: float,
    replicas: int,
    ratio: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        list_ids, is_assigned = graph.closure(
            _apply_mips_transform(
                as_matrix(batch["embedding"], _get_vector_dimension(graph)), longest
            ),
            replicas,
            ratio,
        )
        row_indices, list_ranks = np.nonzero(is_assigned)
        replicated = {
            name: batch[name].take(row_indices) for name in ("vec_id", "embedding")
        }
        yield {"list": list_ids[is_assigned], "resident": list_ranks == 0, **replicated}


def _route_queries(
    graph: CentroidGraph,
    residents: np.ndarray,
    count: int,
    probing: ProbeConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        list_ids, ratios = _find_nearest_lists(graph, batch["embedding"], probing.beam)
        needs_more_candidates = (
            np.cumsum(residents[list_ids], axis=1) - residents[list_ids] <= count
        )
        should_probe = (ratios <= probing.ratio) | needs_more_candidates
        probe_lists = list_array(list_ids[should_probe], should_probe.sum(axis=1))
        yield {
            "lists": probe_lists,
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
        }


def _score_batches(
    count: int, width: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return (_find_nearest_neighbours(count, width, queries, batch) for batch in batches)


def _find_nearest_neighbours(
    count: int, width: int, queries: pa.Table, vectors: pa.Table | pa.RecordBatch
) -> Columns:
    """Return the top `count` vectors by inner product for each query.

    Matrix multiplication may round identical vectors differently, so it is only used to select candidates, with a
    tolerance. Candidates are rescored in a fixed summation order so that identical vectors tie exactly across cells.
    """
    query_matrix = as_matrix(queries["embedding"], width)
    vector_matrix = as_matrix(vectors["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    results = [(query_ids[:0], np.empty(0), vec_ids[:0])]
    for start in range(0, len(query_matrix) if len(vec_ids) else 0, _QUERIES_PER_BATCH):
        block = query_matrix[start : start + _QUERIES_PER_BATCH]
        block_ids = query_ids[start : start + _QUERIES_PER_BATCH]
        approx_scores = np.where(
            block_ids[:, None] == vec_ids, -np.inf, block @ vector_matrix.T
        )
        kth = max(len(vec_ids) - count, 0)
        tolerance = 1e-12 * np.abs(block).sum(axis=1) * np.abs(vector_matrix).max()
        rows, columns = np.nonzero(
            approx_scores
            > (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
        results.append(
            _select_top_k(
                count,
                block_ids[rows],
                -(block[rows] * vector_matrix[columns]).sum(axis=1),
                vec_ids[columns],
            )
        )
    return _group_results_by_query(*map(np.concatenate, zip(*results, strict=True)))


def _merge(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge partial results sorted by query id, carrying the last query's running top-k into the next batch."""
    top_k = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    for batch in batches:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["found"].value_lengths().to_numpy()
        )
        candidates = query_ids, *(
            values.to_numpy() for values in batch["found"].flatten().flatten()
        )
        top_k = _select_top_k(count, *map(np.append, top_k, candidates))
        is_complete = top_k[0] < batch["query_id"][-1].as_py()
        yield _group_results_by_query(*(values[is_complete] for values in top_k))
        top_k = tuple(values[~is_complete] for values in top_k)
    yield _group_results_by_query(*top_k)


def _select_top_k(
    count: int, query_ids: np.ndarray, costs: np.ndarray, vec_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the `count` lowest-cost distinct vector ids for each query, sorted by cost."""
    order = np.lexsort((costs, vec_ids, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((costs[order], query_ids[order]))]
    order = order[
        concat_ranges(0, np.diff(find_run_boundaries(query_ids[order]))) < count
    ]
    return query_ids[order], costs[order], vec_ids[order]


def _group_results_by_query(
    query_ids: np.ndarray, costs: np.ndarray, vec_ids: np.ndarray
) -> Columns:
    """Collect each query's consecutive results into one row. Costs are negated scores, so the best sort first."""
    bounds = find_run_boundaries(query_ids)
    results = list_array(
        pa.StructArray.from_arrays([costs, vec_ids], ["cost", "vec_id"]),
        np.diff(bounds),
    )
    return {"query_id": query_ids[bounds[:-1]], "found": results}
