"""Near-duplicate vectors: an exact range join in a metric space.

Cosine similarity of unit vectors is a distance between points.  Pivots,
taken from the data, divide the points into cells: each belongs to its
nearest pivot.  By the triangle inequality only points near a cell's
boundary can have neighbours across it, and these are also sent to that
cell as guests.  So a point's own cell sees all its neighbours, and cells
join independently.  A cell is cut into blocks, and each task compares two of
them by matrix products, so its memory does not grow with the table or with a
dense region; no list of pairs is made.  Equal vectors are one point with a
weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.tables import components, partitions, stored

PER_CELL = 8_000
MOST_PIVOTS = 1_024  # beyond that, cells have more blocks
BLOCK_BYTES = 32 << 20  # of a block's vectors in double precision
ROWS = 512  # of a matrix product at a time


def _unit(vectors: list[np.ndarray] | np.ndarray) -> np.ndarray:
    rows = np.asarray(vectors, np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very large and very small vectors keep their direction
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _rows(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _assign(pivots: np.ndarray, radius: float):
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))

    def assign(batches):
        for batch in batches:
            if not len(batch):
                continue
            square = 2 - 2 * _unit(_rows(batch.column("vector"), pivots.shape[1])) @ pivots.T
            home = square.argmin(1)
            # Distance to the plane half-way between the own pivot and another one.
            edge = (square - square[np.arange(len(home)), home][:, None]) / (2 * between[home])
            near = edge <= radius + 1e-6
            near[np.arange(len(home)), home] = True
            row, cell = np.nonzero(near)
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])], [*out.schema.names, "cell", "home"])

    return assign


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place reachable from each of n over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _join_blocks(least: float, dim: int):
    """Compare the points of a block (``own``) with those of another; the same points may be in both."""

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, ids, weight = (table[c].to_numpy() for c in ("own", "id", "weight"))
        vectors = table["vector"]
        points = _unit(_rows(vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors, dim))
        left, right = np.flatnonzero(own), np.flatnonzero(~own)
        rough, margin = points[right].astype(np.float32), (dim + 4) * 2.0**-23  # more than single precision can be off
        links, n, root = np.zeros(len(left)), len(ids), np.arange(len(ids))
        for start in range(0, len(left), ROWS):
            rows = left[start:start + ROWS]
            cosine = points[rows].astype(np.float32) @ rough.T
            if (np.abs(cosine - least) < margin).any():  # too close to call
                cosine = points[rows] @ points[right].T
            a, b = np.nonzero(cosine >= least)
            a, b = a[ids[rows[a]] != ids[right[b]]], b[ids[rows[a]] != ids[right[b]]]
            links[start:start + ROWS] = np.bincount(a, weight[right[b]], len(rows))
            if len(a):
                root = _roots(n, np.concatenate([rows[a], np.arange(n)]), np.concatenate([right[b], root]))
        out = np.zeros(n, np.int64)
        out[left] = links.astype(np.int64)
        return pa.table({"id": ids, "own": own, "n": out, "root": ids[root]})

    return join


def _paired(dealt: DataFrame, per_block: int, seed: int = 11) -> DataFrame:
    """Each point once for every pair of blocks it is needed in: with ``own`` in the
    pairs of its own block of its own cell, and without in those of the block it is seen in."""
    blocks = lambda rows: F.ceil(rows / per_block).cast("int")
    cells = dealt.groupBy("cell").agg(blocks(F.count_if("home")).alias("own_blocks"), blocks(F.count("*")).alias("all_blocks"))
    place = lambda count: F.pmod(F.xxhash64("id", F.lit(seed)), count).cast("int")
    pair = lambda i, j, own: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(own).alias("own"))
    every = lambda count, use: F.transform(F.sequence(F.lit(0), F.col(count) - 1), use)
    seen = F.when(F.col("own_blocks") > 0, every("own_blocks", lambda i: pair(i, place(F.col("all_blocks")), False)))
    own = F.when(F.col("home"), every("all_blocks", lambda j: pair(place(F.col("own_blocks")), j, True)))
    both = F.flatten(F.array_compact(F.array(seen, own)))
    return dealt.join(F.broadcast(cells), "cell").select("id", "weight", "vector", "cell", F.explode(both).alias("pair")).select("id", "weight", "vector", "cell", "pair.*")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links`` (other vectors with a cosine of
    ``least`` or more), ``component_id`` (smallest id reachable) and ``kept``.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; so do vectors of unlike length.  Repeated ids keep a
    row each.  A null id is never a ``component_id`` of others.
    """
    spark = vectors.sparkSession
    value = vectors[column].cast("array<float>") if dict(vectors.dtypes)[column] == "array<float>" else vectors[column].cast("array<double>")
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"), value.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    points = rows.where(sound).groupBy("vector").agg(F.count("*").alias("weight"), F.min("vec_id").alias("least"))
    points = stored(points.withColumn("id", F.xxhash64("vector", F.lit(7))), "points")
    links, weights = None, None
    for dim, n in sorted(points.groupBy(F.size("vector")).count().toLocalIterator()):  # vectors of one table have one length, or few
        own = points.where(F.size("vector") == dim).select("id", "weight", "vector")
        k = min(MOST_PIVOTS, -(-n // PER_CELL))
        pivots = _unit([row.vector for row in own.orderBy("id").select("vector").limit(k).collect()])
        radius = float(np.sqrt(max(0.0, 2 - 2 * least)))
        kind = own.schema["vector"].dataType.simpleString()
        dealt = own.mapInArrow(_assign(pivots, radius), f"id long, weight long, vector {kind}, cell int, home boolean")
        found = stored(_paired(dealt, max(1, BLOCK_BYTES // (8 * dim))).groupBy("cell", "i", "j").applyInArrow(_join_blocks(least, dim), "id long, own boolean, n long, root long"), "cells")
        link, weight_ = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")), found.where("own").groupBy("id").agg(F.sum("n").alias("n"))
        links, weights = (link, weight_) if links is None else (links.unionByName(link), weights.unionByName(weight_))
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = points.join(weights, "id").join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    least_ids = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    known = placed.join(least_ids, "root").select("vector", (F.col("n") + F.col("weight") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
