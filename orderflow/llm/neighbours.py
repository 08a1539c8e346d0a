"""Approximate maximum inner product search (MIPS) on balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid; boundary vectors are replicated
to several lists. A query looks up its nearest centroids in an in-memory graph and probes only the
lists whose centroid is within a given ratio of the minimum distance. That ratio is calibrated by
measuring recall against brute-force search.

The posting lists stay in Spark. They are packed into bounded-size shards and cogrouped with
bounded-size query blocks, so neither oversized nor frequently probed lists cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from orderflow.functions.evaluation import with_pushdown_barrier
from orderflow.llm.centroids import CentroidGraph
from orderflow.llm.frames import bounded_sample
from orderflow.sources.scratch import materialize

_PARTIAL_RESULT_SCHEMA = "query_id long, found array<struct<loss double, id long>>"
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building a vector index."""

    #: Maximum sample size for fitting the centroids. All vectors are indexed regardless.
    max_sample_rows: int = 65_536
    #: Target vectors per list before replication. Lists grow beyond this once their number reaches
    #: the cap of one per four sampled vectors.
    list_rows: int = 32
    replicas: int = 6
    #: Boundary vectors have a squared distance to another centroid within this ratio of the minimum.
    boundary_ratio: float = 1.5
    shard_rows: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class ProbeConfig:
    """Centroid search beam width, distance ratio for pruning lists, and the measured recall."""

    beam: int
    max_ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class MipsTransform:
    """Reduces MIPS to nearest-neighbour search (Bachrach et al., 2014)."""

    dimensions: int
    max_norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stack vectors as matrix rows, zero-padded or truncated to ``dimensions``.

        Inner products with indexed vectors are unaffected.
        """
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), lengths.max(initial=self.dimensions)))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return rows[:, : self.dimensions]

    def indexed_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale vectors into the unit ball and append a coordinate that gives them unit norm."""
        rows = self.matrix(vectors) / self.max_norm
        extra_coords = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", rows, rows), 0))
        return np.column_stack([rows, extra_coords])

    def query_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Append a zero coordinate to query vectors and scale them to unit norm."""
        rows = np.pad(self.matrix(vectors), ((0, 0), (0, 1)))
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select the ``id`` and ``vector`` columns expected for indexing and querying.

    Drops rows whose id is null or whose vector is null, empty, all zeros or contains a null or
    non-finite component. Other columns are ignored. Shorter vectors are treated as zero-padded.
    """
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    ).filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index with posting lists in Spark and an in-memory centroid graph."""

    layout: IndexConfig
    space: MipsTransform
    graph: CentroidGraph
    #: Columns ``id``, ``vector`` and ``lists`` (assigned posting lists, primary list first).
    vectors: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> VectorIndex:
        """Index the output of ``select_valid_vectors``. Empty input produces an empty index."""
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        count, dimensions, max_norm = vectors.select(
            F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
        ).first()
        transform = MipsTransform(dimensions or 1, max_norm or 1.0)
        sample = bounded_sample(vectors, config.max_sample_rows, "id").toArrow()
        points = transform.indexed_points(
            sample["vector"] if len(sample) else pa.array([[0.0]])
        )
        num_lists = max(min(count // config.list_rows, len(points) // 4), 1)
        graph = CentroidGraph.fit(points, num_lists, config.seed)

        @arrow_udf("array<long>")
        def assign_lists(batch: pa.Array) -> pa.Array:
            batch_points = transform.indexed_points(batch)
            assignments = graph.assign(
                batch_points, config.replicas, config.boundary_ratio
            )
            return pa.array(assignments, pa.list_(pa.int64()))

        indexed_vectors = materialize(
            vectors.withColumn("lists", assign_lists("vector"))
        )
        return cls(config, transform, graph, indexed_vectors)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        max_queries: int = 200,
    ) -> ProbeConfig:
        """Find the cheapest probe settings that reach ``target_recall``.

        Recall is measured on a sample of at most ``max_queries`` queries.
        """
        sample = bounded_sample(queries, max_queries, "id").toArrow()
        points = dict(
            zip(sample["id"].to_pylist(), self.space.query_points(sample["vector"]))
        )
        ground_truth = self.vectors.join(broadcast(self.exact_search(sample, k)), "id")
        true_neighbours = (
            ground_truth.select("query_id", "id", "lists").distinct().collect()
        )

        beam = 16
        while true_neighbours:
            list_ratios = {
                qid: dict(zip(*self.graph.search(point, beam)))
                for qid, point in points.items()
            }
            required_ratios = np.array(
                [
                    min(list_ratios[qid].get(list_id, np.inf) for list_id in list_ids)
                    for qid, _, list_ids in true_neighbours
                ]
            )
            # Beam recall must exceed the target to leave headroom for pruning by distance ratio.
            if np.mean(required_ratios < np.inf) >= (1 + target_recall) / 2:
                max_ratio = float(
                    np.quantile(required_ratios, target_recall, method="inverted_cdf")
                )
                return ProbeConfig(
                    beam, max_ratio, float(np.mean(required_ratios <= max_ratio))
                )
            beam *= 2
        return ProbeConfig(beam, np.inf)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probe_config: ProbeConfig,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``id``, ``score``.

        The score is the double-precision inner product, with ties broken by ascending id. A query
        never matches its own id. Probing continues past the distance ratio until ``k`` other
        vectors have been seen or the index is exhausted. Duplicate query or index rows count once.
        """
        candidates = materialize(self._contenders(k))
        shard_layout = _ShardLayout.packed(
            candidates, len(self.graph.centroids), self.layout.shard_rows
        )
        probes = materialize(self._probes(queries, shard_layout, k, probe_config))
        block_counts = probes.groupBy("shard").agg(
            ceil(F.count("*") / block_rows).alias("blocks")
        )
        salted_probes = probes.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        replicated_postings = (
            _build_postings(candidates, shard_layout)
            .join(block_counts.toDF("shard", "blocks"), "shard")
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        )
        transform = self.space
        partial_results = (
            salted_probes.groupBy("shard", "block")
            .cogroup(replicated_postings.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, transform, k),
                _PARTIAL_RESULT_SCHEMA,
            )
        )
        return _merge_top_k(partial_results, k)

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force ``search`` over all vectors. Intended for a small table of queries."""
        transform = self.space

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidate_groups = [(np.arange(len(queries)), np.arange(len(batch)))]
                yield from _search_top_k(
                    queries, pa.table(batch), candidate_groups, transform, k
                ).to_batches()

        return _merge_top_k(
            self._contenders(k)
            .drop("lists")
            .mapInArrow(search_batches, _PARTIAL_RESULT_SCHEMA),
            k,
        )

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector, as no others can reach a top ``k``."""
        id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        return (
            self.vectors.withColumn("place", id_rank)
            .filter(col("place") <= k + 1)
            .drop("place")
        )

    def _probes(
        self,
        queries: DataFrame,
        shard_layout: _ShardLayout,
        k: int,
        probe_config: ProbeConfig,
    ) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``lists`` to read in that shard."""
        transform, graph = self.space, self.graph

        def select_lists(
            point: np.ndarray, beam: int = probe_config.beam
        ) -> np.ndarray:
            list_ids, ratios = graph.search(point, beam)
            primary_counts = shard_layout.residents[list_ids]
            if primary_counts.sum() <= k and beam < len(graph.centroids):
                return select_lists(point, 2 * beam)
            return list_ids[
                (ratios <= probe_config.max_ratio)
                | (primary_counts.cumsum() - primary_counts <= k)
            ]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                b[start : start + 512]
                for b in batches
                for start in range(0, len(b), 512)
            ):
                lists_per_query = [
                    select_lists(point)
                    for point in transform.query_points(batch["vector"])
                ]
                list_ids = np.concatenate(lists_per_query)
                rows = np.repeat(
                    np.arange(len(batch)), [len(lists) for lists in lists_per_query]
                )
                shard_counts = shard_layout.parts[list_ids]
                shard_offsets = np.arange(shard_counts.sum()) - (
                    shard_counts.cumsum() - shard_counts
                ).repeat(shard_counts)
                rows = rows.repeat(shard_counts)
                list_ids = list_ids.repeat(shard_counts)
                yield _group_by_shard(
                    batch, rows, list_ids, shard_layout.first[list_ids] + shard_offsets
                )

        return queries.mapInArrow(route_queries, _routed_schema(queries))


@dataclass(frozen=True)
class _ShardLayout:
    """Each posting list's first shard, shard count and number of primary (non-replica) ids."""

    first: np.ndarray
    parts: np.ndarray
    residents: np.ndarray

    @classmethod
    def packed(
        cls, indexed_vectors: DataFrame, num_lists: int, shard_rows: int
    ) -> _ShardLayout:
        """Pack consecutive posting lists into shards, splitting oversized lists across several."""
        postings = indexed_vectors.select(
            "id", posexplode("lists").alias("rank", "list")
        )
        primary_count = count_distinct(when(col("rank") == 0, col("id")))
        list_stats = postings.groupBy("list").agg(struct(F.count("*"), primary_count))
        stats_by_list = dict(list_stats.collect())
        assignments, shard, shard_size = [], 0, 0
        for list_size, num_primary in (
            stats_by_list.get(list_id, (0, 0)) for list_id in range(num_lists)
        ):
            if shard_size and shard_size + list_size > shard_rows:
                shard, shard_size = shard + 1, 0
            num_shards = max(math.ceil(list_size / shard_rows), 1)
            assignments.append((shard, num_shards, num_primary))
            shard = shard + num_shards - 1
            shard_size = shard_size + list_size
        return cls(*np.array(assignments).T)


def _build_postings(
    indexed_vectors: DataFrame, shard_layout: _ShardLayout
) -> DataFrame:
    """Return one row per vector and assigned ``shard``, with its ``lists`` in that shard."""

    def route_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch["lists"].value_parent_indices().to_numpy()
        list_ids = batch["lists"].flatten().to_numpy()
        shard_offsets = batch["draw"].to_numpy()[rows] % shard_layout.parts[list_ids]
        return _group_by_shard(
            batch, rows, list_ids, shard_layout.first[list_ids] + shard_offsets
        )

    salted_vectors = indexed_vectors.withColumn("draw", xxhash64("id"))
    return salted_vectors.mapInArrow(
        lambda batches: map(route_vectors, batches), _routed_schema(indexed_vectors)
    )


def _routed_schema(vectors: DataFrame) -> str:
    vector_type = vectors.schema["vector"].dataType.simpleString()
    return f"id long, vector {vector_type}, shard long, lists array<long>"


def _group_by_shard(
    batch: pa.RecordBatch, rows: np.ndarray, list_ids: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Group (row, list, shard) triples into one record per row and shard, collecting list ids."""
    triples = pa.table({"row": rows, "shard": shard_ids, "list": list_ids})
    groups = triples.group_by(["row", "shard"], use_threads=False).aggregate(
        [("list", "list")]
    )
    rows, shard_ids, list_ids = (column.combine_chunks() for column in groups.columns)
    replicated = batch.select(["id", "vector"]).take(rows)
    return replicated.append_column("shard", shard_ids).append_column("lists", list_ids)


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists_per_row = table["lists"].combine_chunks()
    list_ids = lists_per_row.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_list_ids, starts = np.unique(list_ids[order], return_index=True)
    rows = lists_per_row.value_parent_indices().to_numpy()[order]
    return dict(zip(unique_list_ids, np.split(rows, starts[1:])))


def _search_shard(
    queries: pa.Table, postings: pa.Table, transform: MipsTransform, k: int
) -> pa.Table:
    query_rows = _rows_by_list(queries)
    posting_rows = _rows_by_list(postings)
    candidate_groups = [
        (query_rows[list_id], posting_rows[list_id])
        for list_id in query_rows
        if list_id in posting_rows
    ]
    return _search_top_k(queries, postings, candidate_groups, transform, k)


def _search_top_k(
    queries: pa.Table,
    vectors: pa.Table,
    candidate_groups: list[tuple[np.ndarray, np.ndarray]],
    transform: MipsTransform,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` vectors within the given (query rows, vector rows) groups."""
    query_ids = queries["id"].to_numpy()
    vector_ids = vectors["id"].to_numpy()
    query_matrix = transform.matrix(queries["vector"])
    vector_matrix = transform.matrix(vectors["vector"])
    is_first_occurrence = np.zeros(len(vector_ids), bool)
    is_first_occurrence[np.unique(vector_ids, return_index=True)[1]] = True
    # Matrix product rounding varies by block, so these scores only select a shortlist to rescore.
    tolerance = 1e-12 * np.linalg.norm(query_matrix, axis=1) * transform.max_norm
    top_scores = np.full((len(query_matrix), k), -np.inf)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    is_scored = np.zeros((len(query_matrix), len(vector_matrix)), bool)
    for group_rows, columns in candidate_groups:
        columns = columns[is_first_occurrence[columns]]
        for rows in np.array_split(
            group_rows, 1 + len(group_rows) * len(columns) // _SCORE_BATCH_SIZE
        ):
            scores = query_matrix[rows] @ vector_matrix[columns].T
            is_new = ~is_scored[np.ix_(rows, columns)] & (
                query_ids[rows, None] != vector_ids[columns]
            )
            is_scored[np.ix_(rows, columns)] = True
            merged = np.hstack([top_scores[rows], np.where(is_new, scores, -np.inf)])
            top_scores[rows] = np.partition(merged, -k, axis=1)[:, -k:]
            row_idx, col_idx = np.nonzero(
                is_new & (scores >= (top_scores[rows, 0] - tolerance[rows])[:, None])
            )
            shortlist.append(
                (rows[row_idx], columns[col_idx], scores[row_idx, col_idx])
            )

    rows, columns, scores = map(np.concatenate, zip(*shortlist))
    keep_mask = scores >= (top_scores[:, 0] - tolerance)[rows]
    rows = rows[keep_mask]
    columns = columns[keep_mask]
    losses = np.zeros(len(rows))
    for axis in range(transform.dimensions):
        losses -= query_matrix[rows, axis] * vector_matrix[columns, axis]
    order = np.lexsort((vector_ids[columns], losses, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    offsets = np.searchsorted(rows[order], np.arange(len(query_matrix) + 1)).astype(
        np.int32
    )
    hits = pa.StructArray.from_arrays(
        [losses[order], vector_ids[columns[order]]], ["loss", "id"]
    )
    return pa.table(
        {"query_id": query_ids, "found": pa.ListArray.from_arrays(offsets, hits)}
    )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge partial results into a deduplicated top ``k`` per query. ``loss`` is the negated score."""
    sorted_hits = sort_array(flatten(collect_list("found"))).alias("found")
    merged = partial_results.groupBy("query_id").agg(sorted_hits)
    distinct_hits = F.filter(
        "found", lambda hit, i: ~hit.eqNullSafe(get("found", i - 1))
    )
    with_barrier = merged.withColumn("found", with_pushdown_barrier(col("found")))
    return with_barrier.select(
        "query_id", posexplode(F.slice(distinct_hits, 1, k))
    ).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.id",
        (0.0 - col("col.loss")).alias("score"),
    )
