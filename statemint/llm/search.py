"""Exact top-k search by inner product over integer vectors.

Queries are dealt into tiles and candidates into shards of bounded size. Each
pair of a tile and a shard is one matrix product that keeps only the k best
candidates of each query; the short lists then merge in a tree. Tiles and
shards meet by an equal key, so no task holds more than one of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_QUERIES = 4096
SHARD_VECTORS = 8192
# Short lists that one merge step joins for a query.
MERGE_FAN_IN = 64
# Queries multiplied at once within a tile.
_SLAB = 256


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with a key and a vector without NULLs, and the vector's length."""
    whole = F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    return rows.where(F.col(key).isNotNull() & whole).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), F.size(vector).alias("dim")
    )


def _blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
    """One row per (dim, name): the ids in ascending order and their vectors, as bytes."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        flat = table.column("v").combine_chunks()
        flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
        v = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        return pa.table({
            "dim": pa.array([key[0].as_py()], pa.int32()), name: pa.array([key[1].as_py()], pa.int32()),
            f"{name}_ids": pa.array([ids[order].astype(np.int64).tobytes()], pa.binary()),
            f"{name}_v": pa.array([v[order].astype(np.int64).tobytes()], pa.binary()),
        })

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("dim", name).applyInArrow(
        pack, f"dim int, {name} int, {name}_ids binary, {name}_v binary"
    )


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of a and b, in floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best_per_query(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's k best; ties go to the smaller id. ``ids`` must ascend."""
    found = []
    for at in range(0, len(query_ids), _SLAB):
        own, scores = query_ids[at : at + _SLAB], _products(queries[at : at + _SLAB], vectors)
        for q, row in zip(own, scores, strict=True):
            others = np.flatnonzero(ids != q)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                pick = np.concatenate((above, np.flatnonzero(row == least)[: k - len(above)]))
            else:
                pick = np.arange(len(row))
            found.append((np.full(len(pick), q), ids[others[pick]], row[pick]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """Each query's k candidates with the highest inner product: query_id, rank (from 1), ``key``, score.

    Vectors hold integers. Rows whose key or vector is NULL, or whose vector
    holds a NULL, take no part; vectors of different lengths never meet. A
    query is never its own candidate. Fewer candidates than k are all
    returned, a query without any gets no row. Ties go to the smaller key. A
    key that occurs in several rows counts once for each. Other columns are
    ignored. Products beyond 64 bits wrap around.
    """
    left, right = _usable(queries, key, vector), _usable(candidates, key, vector)
    tiles = -(-left.count() // TILE_QUERIES) or 1
    shards = -(-right.count() // SHARD_VECTORS) or 1
    tile = _blocks(left, "tile", tiles).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    shard = _blocks(right, "shard", shards).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                dim, number, tile_ids, tile_v, shard_ids, shard_v = (c[row].as_py() for c in batch.columns)
                a, b = np.frombuffer(tile_ids, np.int64), np.frombuffer(shard_ids, np.int64)
                found = best_per_query(
                    a, np.frombuffer(tile_v, np.int64).reshape(len(a), dim),
                    b, np.frombuffer(shard_v, np.int64).reshape(len(b), dim), k,
                )
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x) for x in found), pa.array(np.full(len(found[0]), number, np.int32))],
                    ["query_id", "id", "score", "list"],
                )

    met = tile.join(shard, ["dim", "tile", "shard"])
    best = met.select("dim", "shard", "tile_ids", "tile_v", "shard_ids", "shard_v").mapInArrow(
        multiply, "query_id long, id long, score long, list int"
    )
    lists = shards
    while True:
        lists = -(-lists // MERGE_FAN_IN)
        best = best.withColumn("list", F.floor(F.col("list") / MERGE_FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "list").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if lists == 1:
            return best.select("query_id", "rank", F.col("id").alias(key), "score")
