"""Near-duplicate detection with 64-bit SimHash fingerprints.

A fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance
between fingerprints. Candidate pairs come from a range join on grids with unit cells: the axes are
partitioned into groups, and each grid omits ``max_distance`` of the groups. Two points within that
distance differ in at most that many groups, so they share a cell in at least one grid. Candidates
within the Manhattan bound are then verified by Hamming distance. There are no false negatives.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderflow.llm.frames import (
    document_key,
    deduplicate_by_key,
    map_texts,
    unique_column_name,
)
from orderflow.operators.graphs import connected_components
from orderflow.sources.scratch import materialize, materialize_with_metric

HASH_SEED = 42

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
#: Probability that two random two-bit segments have the same popcount.
_AXIS_COLLISION_PROBABILITY = 3 / 8
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts are not truncated. Null and empty texts have
    fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    components = _find_components(fingerprints, max_distance)
    # Spark can split a skewed component only if the join does not reuse the aggregation's shuffle.
    component_ids = materialize(
        components.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    component_lookup = components.join(component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(component_lookup, "fingerprint").select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each group from ``near_duplicate_groups``, with all its columns.

    Null ids sort last. Ties are broken by a row hash, and exact duplicates are reduced to one row.
    """
    components = _find_components(
        _compute_fingerprints(docs, shingle_words, id_column, text_column), max_distance
    )
    key_column = unique_column_name(docs, "_key")
    canonical_keys = components.groupBy("component").agg(F.min("key").alias(key_column))
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_column, document_key(id_column, text_column)),
        key_column,
        text_column,
    )
    return unique_docs.join(canonical_keys, key_column, "semi").drop(key_column)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles. Text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    cell_rows: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full near-duplicate graph.

    ``fingerprints`` has ``num_fingerprints`` distinct values. A cell with more than ``cell_rows``
    of them is split into slices, and each pair of slices is compared in its own tile. Tasks emit a
    spanning forest of their matches, so large clusters do not produce a quadratic number of edges.
    """
    masks = _grid_masks(num_fingerprints, max_distance, cell_rows)
    cell_keys = [xxhash64(lit(mask), col("counts").bitwiseAND(mask)) for mask in masks]
    cell_assignments = fingerprints.select(
        "fingerprint", _segment_counts(col("fingerprint")).alias("counts")
    ).withColumn("cell", explode(array(*cell_keys)))

    num_slices = ceil(count("*") / cell_rows).alias("slices")
    skewed_cells = materialize(
        cell_assignments.groupBy("cell").agg(num_slices).filter("slices > 1")
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    other_slice_ids = array_remove(sequence(lit(0), col("slices") - 1), slice_id)
    tiles = (
        cell_assignments.join(skewed_cells, "cell", "left")
        .withColumn("other", explode_outer(other_slice_ids))
        .groupBy(
            xxhash64("cell", least(slice_id, "other"), greatest(slice_id, "other"))
        )
        .agg(collect_list(struct("fingerprint", "counts")).alias("points"))
        .filter(size("points") > 1)
        .select("points")
    )
    return tiles.mapInArrow(
        lambda batches: (
            _link_tiles(batch["points"], max_distance) for batch in batches
        ),
        "a long, b long",
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    def fingerprint_texts(texts: pa.Array) -> list[int]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [fingerprint(text, shingle_words) for text in encoded]

    return materialize(
        docs.select(
            col(id_column).alias("id"),
            document_key(id_column, text_column).alias("key"),
            map_texts(fingerprint_texts, "long", text_column).alias("fingerprint"),
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum ``id``, minimum ``key`` and ``component`` of each distinct fingerprint."""
    distinct_fingerprints, num_fingerprints = materialize_with_metric(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.min("key").alias("key")
        ),
        count("*"),
    )
    components = connected_components(
        spanning_edges(distinct_fingerprints, num_fingerprints, max_distance)
    )
    return distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint",
        "id",
        "key",
        coalesce("component", "fingerprint").alias("component"),
    )


def _segment_counts(value: Column) -> Column:
    """Encode segment popcounts in unary (00, 01, 11), so popcount(XOR) is the Manhattan distance."""
    low = value.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(value, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(num_fingerprints: int, max_distance: int, cell_rows: int) -> list[int]:
    """Return a bit mask selecting the axes of each grid. Larger inputs use more, finer grids."""
    if not 0 <= max_distance <= _SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {_SEGMENTS - 2}")
    min_axes = math.log(
        max(4 * num_fingerprints / cell_rows, 1), 1 / _AXIS_COLLISION_PROBABILITY
    )
    num_groups = max_distance + 2
    while (
        num_groups < _SEGMENTS
        and _SEGMENTS * (1 - max_distance / num_groups) < min_axes
    ):
        num_groups += 1
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(_SEGMENTS)
            if axis % num_groups not in excluded_groups
        )
        for excluded_groups in itertools.combinations(range(num_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs found within each tile."""
    fingerprints, counts = (
        field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
    )
    tile_sizes = tiles.value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    positions = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max(initial=0)):
        positions = positions[positions + offset < tile_ends[positions]]
        matches = positions[
            np.bitwise_count(counts[positions] ^ counts[positions + offset])
            <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the ``(left, right)`` node pairs and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
