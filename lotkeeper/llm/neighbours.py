"""Approximate nearest neighbour search by cosine similarity, using a sharded proximity graph.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters are spread across
all shards. Each shard builds its own graph. Queries are replicated to every shard in blocks, beam
search candidates are rescored exactly, and Spark merges the top results from each shard.

A vector is valid if it has an id, is non-zero, and has only finite, non-null components. Only
vectors of the same dimension are compared. Duplicate ids keep the vector that sorts first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lotkeeper.llm.arrays import sizes_to_offsets, members
from lotkeeper.llm.proximity_graph import ProximityGraph, GraphSettings
from lotkeeper.operators.keyed import first_per_key
from lotkeeper.sources.scratch import materialize

SHARD_SIZE = 8192
QUERY_BLOCK_SIZE = 8192

_SCORING_BATCH_SIZE = 256
_MAX_TASKS = 200_000
_NODE_SCHEMA = (
    "dimension int, shard bigint, node int, vec_ids array<bigint>, embedding array<double>, "
    "edges array<int>, is_start boolean"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A vector index with one proximity graph per shard.

    Attributes:
        nodes: One row per distinct vector in a shard, with its ids and edges. To persist the index,
            write this DataFrame anywhere, then read it back and pass it to the constructor.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = SHARD_SIZE,
        settings: GraphSettings = GraphSettings(),
    ) -> GraphIndex:
        """Build an index from the valid ``vec_id, embedding`` rows. Other columns are ignored."""

        def build_shard(shard: pa.Table) -> pa.Table:
            unique_vectors, row_nodes = np.unique(
                _list_array_to_matrix(shard["embedding"]), axis=0, return_inverse=True
            )
            graph = ProximityGraph.build(_l2_normalise(unique_vectors), settings)
            vec_ids = shard["vec_id"].to_numpy()
            node_ids = np.arange(len(unique_vectors), dtype=np.int32)
            return pa.table(
                {
                    "dimension": shard["dimension"][: len(unique_vectors)],
                    "shard": shard["shard"][: len(unique_vectors)],
                    "node": node_ids,
                    "vec_ids": _build_list_array(
                        vec_ids[np.lexsort([vec_ids, row_nodes])],
                        np.bincount(row_nodes),
                    ),
                    "embedding": _matrix_to_list_array(unique_vectors),
                    "edges": _matrix_to_list_array(graph.edges),
                    "is_start": np.isin(node_ids, graph.starts),
                }
            )

        num_shards = max(1, math.ceil(vectors.count() / shard_size))
        sharded = _repartition_and_group(
            _filter_valid_vectors(vectors).withColumn(
                "shard", _hash_partition_id(num_shards)
            ),
            num_shards,
            "shard",
        )
        return cls(materialize(sharded.applyInArrow(build_shard, _NODE_SCHEMA)))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        beam_width: int = 96,
        block_size: int = QUERY_BLOCK_SIZE,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` matches.

        Ranks start at 1. The score is the double-precision cosine similarity of the original
        vectors, with ties broken by the smaller id. A query with fewer than ``k`` candidates
        returns all of them. Empty queries or an empty index return no rows.

        Args:
            queries: ``vec_id, embedding``. Other columns are ignored.
            beam_width: Beam search width in each shard. Larger values improve recall.
            skip_own_id: Exclude the match that has the same id as the query.
        """

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(nodes) and len(query_block)):
                return _MATCH_SCHEMA.empty_table()
            return _ShardGraph(nodes).nearest(
                query_block, k, max(beam_width, k + 1), skip_own_id
            )

        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        query_blocks = _filter_valid_vectors(queries).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        grouped_nodes, grouped_queries = (
            _repartition_and_group(df, num_shards * num_blocks, "shard", "block")
            for df in (
                self.nodes.withColumn("block", _explode_partition_ids(num_blocks)),
                query_blocks.withColumn("shard", _explode_partition_ids(num_shards)),
            )
        )
        matches = grouped_nodes.cogroup(grouped_queries).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


class _ShardGraph:
    """One shard's proximity graph, with the full-precision vector and the ids of each node."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        self._vectors = _rescale_vectors(_list_array_to_matrix(nodes["embedding"]))
        self._norms = _norms(self._vectors)
        vec_ids = nodes["vec_ids"].combine_chunks()
        self._ids = vec_ids.flatten().to_numpy()
        self._copies = vec_ids.value_lengths().to_numpy()
        entry_points = np.flatnonzero(nodes["is_start"].to_numpy())
        self._graph = ProximityGraph(
            _l2_normalise(self._vectors),
            _list_array_to_matrix(nodes["edges"]),
            entry_points,
        )

    def nearest(
        self, query_block: pa.Table, k: int, beam_width: int, skip_own_id: bool
    ) -> pa.Table:
        results = []
        id_offsets = sizes_to_offsets(self._copies)
        for start in range(0, len(query_block), _SCORING_BATCH_SIZE):
            batch = query_block.slice(start, _SCORING_BATCH_SIZE)
            query_ids = batch["vec_id"].to_numpy()
            queries = _rescale_vectors(_list_array_to_matrix(batch["embedding"]))
            candidates = self._graph.search(_l2_normalise(queries), beam_width)
            query_idx = np.nonzero(candidates >= 0)[0]
            node_idx = candidates[candidates >= 0]
            dot_products = np.sum(queries[query_idx] * self._vectors[node_idx], axis=1)
            scores = dot_products / (_norms(queries)[query_idx] * self._norms[node_idx])
            # Duplicate vectors tie on score, so only a node's lowest ids can reach the top k.
            pair_idx, duplicate_idx = members(np.minimum(self._copies[node_idx], k + 1))
            vec_ids = self._ids[id_offsets[node_idx[pair_idx]] + duplicate_idx]
            query_idx = query_idx[pair_idx]
            scores = scores[pair_idx]
            order = np.lexsort([vec_ids, -scores, query_idx])
            if skip_own_id:
                order = order[vec_ids[order] != query_ids[query_idx[order]]]
            top_k = order[members(np.bincount(query_idx[order]))[1] < k]
            results.append(
                pa.table(
                    [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
                    _MATCH_SCHEMA,
                )
            )
        return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>)"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_not_zero = exists("embedding", lambda value: value != 0)
    valid = typed.filter(col("vec_id").isNotNull() & is_finite & is_not_zero)
    deduplicated = first_per_key(valid, ["vec_id"], ["embedding"])
    return deduplicated.withColumn("dimension", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(num_partitions - 1)))


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition explicitly and group, since Spark would coalesce by size, not compute cost."""
    num_tasks = min(2 * num_groups, _MAX_TASKS)
    return df.repartition(num_tasks, "dimension", *keys).groupBy("dimension", *keys)


def _list_array_to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return _build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep squares in range without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.sum(vectors * vectors, axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / _norms(scaled)[:, None]).astype(np.float32)
