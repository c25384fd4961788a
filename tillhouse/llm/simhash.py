"""Near-duplicate detection with SimHash (Charikar) and a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight byte positions. The index has one
posting list per position and byte value. A pair's collision count is the number of lists that contain both
fingerprints, and the Hamming distance is only computed for pairs that reach the guaranteed minimum.

A single index over the corpus would have only 2,048 lists, so it is sharded. A pair that reaches the minimum
matches in k of its first d + k bytes. Each combination of k such bytes is a shard key, and each shard indexes
the remaining positions. Tasks emit a spanning forest of the edges they find rather than every matching pair.

A large near-duplicate group skews its shards, which are then searched in cells of bounded size. A first pass over
blocks of sorted fingerprints connects most of the group at linear cost. A second pass compares only the remaining
fingerprints with the whole shard, since edges within a connected component are redundant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    split_by_weight,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_boundaries,
)
from tillhouse.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    select_keyed_texts,
    get_batch_keys,
    map_batches,
    pack_rows_as_structs,
    scan_texts,
    store,
    stored,
)
from tillhouse.llm.words import to_utf8_bytes
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_lookup

_SEED = 42
_BYTES = 8
_SHARD = ("mask", "shard")
# Cells are batched so that a task counts collisions for about this many possible pairs at a time.
_MAX_PAIRS_PER_BATCH = 1 << 19
_MAX_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with too few words forms a single shingle;
    a null or blank text has fingerprint 0 and is matched like any other. A row with a null id adds no edges:
    it takes the group of an identical fingerprint, if any. Fingerprints with the same minimum id belong to
    the same group. `block_size` is the number of fingerprints indexed together and does not affect the result.

    Returns:
        Each row's key, its 64-bit `fingerprint`, and the minimum id in its group as `component_id`.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "fingerprints are only sure to share a byte at a distance of 0 to 7 bits"
        )
    hashed = scan_texts(
        select_keyed_texts(docs),
        partial(_compute_fingerprints, shingle_words),
        f"{KEY_SCHEMA}, fingerprint long",
    )
    fingerprints = store(hashed, "fingerprints")
    distinct_fingerprints = (
        fingerprints.filter(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    with stored(distinct_fingerprints, "nodes") as nodes:
        index = _ShardedIndex.sized_for(nodes.count(), max_distance, block_size)
        with stored(index.crowded_shards(nodes), "shards") as skewed_shards:
            groups = _merge_components(
                nodes, index.links_within_blocks(nodes, skewed_shards)
            )
            if not skewed_shards.isEmpty():
                groups = _merge_components(
                    groups, index.links_across_blocks(groups, skewed_shards)
                )
    return join_lookup(fingerprints, groups, "fingerprint").select(
        *KEY_COLUMNS, "fingerprint", F.col("node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Ungrouped rows are deduplicated by text."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_docs = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # A nullable hash would change the join key's type, and the resulting cast would add a shuffle of the texts.
    canonical_keys = canonical_docs.groupBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("text_hash"))
    ).agg(
        F.struct(
            "doc_id", F.coalesce(F.min("text_hash"), F.lit(0)).alias("text_hash")
        ).alias("_key")
    )
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    # Rows are partially deduplicated before the shuffle, and the join reuses the window's partitioning.
    deduped = (
        pack_rows_as_structs(docs)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return deduped.join(canonical_keys, "_key").select("_row.*")


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each fingerprint with the smallest `node` in its connected component."""
    with_roots = nodes.join(find_connected_components(edges), "node", "left")
    return store(
        with_roots.select("fingerprint", F.coalesce("root", "node").alias("node")),
        "groups",
    )


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    bits = np.array(
        [
            _compute_simhash_bits(text, shingle_words)
            for text in to_utf8_bytes(batch["text"])
        ]
    )
    return {
        **get_batch_keys(batch),
        "fingerprint": np.packbits(bits, bitorder="little").view("<i8"),
    }


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Compute the 64 SimHash bits by strict majority vote over the XXH64 hashes of the shingles."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


@dataclass(frozen=True)
class _ShardedIndex:
    """An inverted index over distinct fingerprints, with shard keys made of `shard_bytes` fingerprint bytes."""

    max_distance: int
    shard_bytes: int
    block_size: int

    @classmethod
    def sized_for(
        cls, num_fingerprints: int, max_distance: int, block_size: int
    ) -> "_ShardedIndex":
        """Pick the shortest key that fits a typical shard in half a block, leaving one matching byte to count collisions."""
        max_shard_bytes = _BYTES - max_distance - 1
        sufficient_sizes = (
            size
            for size in range(max_shard_bytes)
            if 2 * num_fingerprints <= block_size * 256**size
        )
        return cls(max_distance, next(sufficient_sizes, max_shard_bytes), block_size)

    def crowded_shards(self, nodes: DataFrame) -> DataFrame:
        """Return the skewed shards, which have more than `block_size` fingerprints."""
        return (
            self._sharded(nodes)
            .groupBy(*_SHARD)
            .count()
            .filter(F.col("count") > self.block_size)
        )

    def links_within_blocks(
        self, nodes: DataFrame, skewed_shards: DataFrame
    ) -> DataFrame:
        """Find edges within each shard or, for skewed shards, within each block of sorted fingerprints."""
        sort_key = F.when(F.col("count").isNotNull(), F.col("fingerprint"))
        sharded_nodes = join_lookup(
            self._sharded(nodes), skewed_shards, _SHARD
        ).withColumn("place", sort_key)
        sorted_nodes = sharded_nodes.repartitionByRange(
            *_SHARD, "place"
        ).sortWithinPartitions(*_SHARD, "place")
        block_id = F.when(
            F.col("place").isNotNull(),
            F.floor(F.monotonically_increasing_id() / self.block_size),
        )
        return self._links(
            sorted_nodes.withColumn("cell", F.xxhash64(*_SHARD, block_id))
        )

    def links_across_blocks(
        self, groups: DataFrame, skewed_shards: DataFrame
    ) -> DataFrame:
        """Find edges in skewed shards with one cell per block pair, skipping pairs within the shard's largest group."""
        skewed_nodes = join_lookup(
            self._sharded(groups), skewed_shards, _SHARD, "left_semi"
        )
        largest_group = F.max(F.struct("count", "node"))
        block_counts = (
            skewed_nodes.groupBy(*_SHARD, "node")
            .count()
            .groupBy(*_SHARD)
            .agg(
                largest_group["node"].alias("largest"),
                F.ceil(largest_group["count"] / self.block_size).alias("settled"),
                F.ceil(
                    (F.sum("count") - largest_group["count"]) / self.block_size
                ).alias("open"),
            )
        )
        with_block_counts = join_lookup(
            skewed_nodes,
            store(block_counts.filter(F.col("open") > 0), "blocks"),
            _SHARD,
            "inner",
        )
        # Blocks outside the largest group ("open") are numbered first, followed by those inside it ("settled").
        in_largest_group = F.col("node") == F.col("largest")
        fingerprint_hash = F.xxhash64("fingerprint")
        block_id = F.when(
            in_largest_group, F.col("open") + F.pmod(fingerprint_hash, "settled")
        ).otherwise(F.pmod(fingerprint_hash, "open"))
        num_paired_blocks = F.col("open") + F.when(in_largest_group, 0).otherwise(
            F.col("settled")
        )
        replicated = with_block_counts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
        )
        cells = replicated.withColumn(
            "cell",
            F.xxhash64(
                *_SHARD, F.least(block_id, "other"), F.greatest(block_id, "other")
            ),
        )
        return self._links(cells.repartition("cell").sortWithinPartitions("cell"))

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return edges with the same connectivity as all matching pairs. Each cell's rows must be contiguous."""
        find_edges = partial(
            _find_near_duplicate_edges, self.max_distance, self.shard_bytes
        )
        return map_batches(
            cells.select("cell", "mask", "fingerprint", "node"),
            find_edges,
            "node long, root long",
        )

    def _sharded(self, nodes: DataFrame) -> DataFrame:
        byte_combinations = combinations(
            range(self.max_distance + self.shard_bytes), self.shard_bytes
        )
        masks = [
            F.lit(sum(0xFF << 8 * position for position in positions)).cast("long")
            for positions in byte_combinations
        ]
        masked = nodes.withColumn("mask", F.explode(F.array(*masks)))
        return masked.withColumn(
            "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )


def _find_near_duplicate_edges(
    max_distance: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for cells, masks, fingerprints, nodes in _rebatch_by_cell(batches):
        left, right, collision_counts = _count_pair_collisions(
            cells, masks, fingerprints
        )
        is_candidate = collision_counts + shard_bytes >= _BYTES - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        node_ids, node_indices = np.unique(nodes, return_inverse=True)
        roots = _find_component_roots(
            len(node_ids), node_indices[left[is_match]], node_indices[right[is_match]]
        )
        has_parent = roots != np.arange(len(node_ids))
        yield {"node": node_ids[has_parent], "root": node_ids[roots[has_parent]]}


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows grouped by cell into column arrays with a bounded pair count, without splitting any cell."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        pending = np.hstack((pending, [values.to_numpy() for values in batch.columns]))
        cell_starts = find_run_boundaries(pending[0])[:-1]
        for start, end in pairwise(
            cell_starts[
                split_by_weight(np.diff(cell_starts) ** 2, _MAX_PAIRS_PER_BATCH)
            ]
        ):
            yield pending[:, start:end]
        pending = pending[:, cell_starts[-1] :]
    if pending.size:
        yield pending


def _count_pair_collisions(
    cells: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list within their cell, and the number of lists each pair shares."""
    cell_indices = sizes_to_parent_indices(np.diff(find_run_boundaries(cells)))
    encoded_pairs = []
    for shift in range(0, 8 * _BYTES, 8):
        row_indices = np.flatnonzero((masks >> shift) & 0xFF == 0)
        list_keys = (
            cell_indices[row_indices] << 8 | (fingerprints[row_indices] >> shift) & 0xFF
        )
        order = np.argsort(list_keys, kind="stable")
        postings = row_indices[order]
        bounds = find_run_boundaries(list_keys[order])
        next_positions = np.arange(1, len(postings) + 1)
        num_following = np.repeat(bounds[1:], np.diff(bounds)) - next_positions
        encoded_pairs.append(
            np.repeat(postings, num_following) << 32
            | postings[concat_ranges(next_positions, num_following)]
        )
    pairs, collision_counts = np.unique(
        np.concatenate(encoded_pairs), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, collision_counts


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to `num_nodes` - 1 to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
