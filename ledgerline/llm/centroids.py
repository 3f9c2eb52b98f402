"""Clusters of vectors by Lloyd's algorithm, dealt out by columns.

Vectors are cut into blocks of columns.  A task that reads one block knows only
the same columns of the centroids and finds what they add to each squared
distance.  The blocks of a vector are then added up and its nearest centroid is
taken.  Back at the blocks, the sums of each cluster give the new columns of its
centroid.  No task ever needs whole vectors or whole centroids, so long vectors
and many clusters fit, and all arithmetic is on whole numbers, so the order in
which tasks finish changes nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.session import job_folder

CLUSTERS, ROUNDS, DIMENSIONS, STEPS_PER_UNIT, SEED = 16, 3, 64, 64, 1
#: Columns that one task handles at a time.
BLOCK_COLUMNS = 32
#: Largest whole number a component may become; squared distances of up to 64 of them then fit into 64 bits.
LARGEST = 1 << 27
KINDS = (np.int8, np.int16, np.int32, np.int64)


def on_grid(values: np.ndarray, steps_per_unit: int) -> np.ndarray:
    """Components as whole numbers of steps, rounded down."""
    steps = np.floor(values.astype(np.float64) * steps_per_unit)
    if steps.size and np.abs(steps).max() > LARGEST:
        raise ValueError(f"a vector component is beyond {LARGEST // steps_per_unit}, so distances would not be exact")
    return steps.astype(np.int64)


def squeezed(numbers: np.ndarray) -> bytes:
    """A matrix of whole numbers in the smallest type that holds them, which the first byte names."""
    low, high = (int(numbers.min()), int(numbers.max())) if numbers.size else (0, 0)
    number = next(at for at, kind in enumerate(KINDS) if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)
    return bytes([number]) + numbers.astype(KINDS[number]).tobytes()


def spread(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, KINDS[data[0]], offset=1).reshape(-1, columns).astype(np.int64)


def _store_blocks(vectors: DataFrame, dimensions: int, steps_per_unit: int, folder: str) -> DataFrame:
    """``(pack, block, ids, data)``: a pack is a run of vectors, and its ids are kept with its first block."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def cut(batches):
        from pyspark import TaskContext
        pack = TaskContext.get().partitionId() << 32
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            grid = on_grid(flat, steps_per_unit).reshape(-1, dimensions)
            starts = range(0, dimensions, BLOCK_COLUMNS)
            ids = [batch.column("id").to_pylist()] + [None] * (len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([pack] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
                 pa.array(ids, pa.list_(batch.schema.field("id").type)),
                 pa.array([squeezed(grid[:, at:at + BLOCK_COLUMNS]) for at in starts], pa.binary())],
                ["pack", "block", "ids", "data"])
            pack += 1

    vectors.mapInArrow(cut, f"pack long, block int, ids array<{id_type}>, data binary") \
        .write.partitionBy("block").parquet(folder)
    return vectors.sparkSession.read.schema(f"pack long, ids array<{id_type}>, data binary, block int").parquet(folder)


def _block_distances(centroids: np.ndarray):
    """What the given columns of the centroids add to the squared distance of each vector to each centroid."""
    def work(batches):
        for batch in batches:
            found = []
            for data in batch.column("data").to_pylist():
                part = spread(data, centroids.shape[1])
                found.append(squeezed((part ** 2).sum(axis=1)[:, None] - 2 * part @ centroids.T
                                      + (centroids ** 2).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column("pack"), pa.array(found, pa.binary())], ["pack", "distances"])
    return work


def _nearest(clusters: int):
    """Nearest centroid of each vector of a pack and the distance to it, from the distances of all blocks."""
    def work(pack: pa.Table) -> pa.Table:
        total = sum(spread(part, clusters) for part in pack.column("distances").to_pylist())
        label = total.argmin(axis=1)  # the first of equals
        return pa.table({"pack": pack.column("pack")[:1], "labels": [squeezed(label)],
                         "nearest": [squeezed(total[np.arange(len(total)), label])]})
    return work


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(pack, labels, nearest)``: the nearest centroid of every vector, written once and read again."""
    parts = None
    for block, at in enumerate(range(0, centroids.shape[1], BLOCK_COLUMNS)):
        part = (blocks.where(F.col("block") == block).select("pack", "data")
                .mapInArrow(_block_distances(centroids[:, at:at + BLOCK_COLUMNS].copy()), "pack long, distances binary"))
        parts = part if parts is None else parts.unionByName(part)
    folder = job_folder(blocks.sparkSession, "nearest-centroids")
    parts.groupBy("pack").applyInArrow(_nearest(len(centroids)), "pack long, labels binary, nearest binary") \
        .write.parquet(folder)
    return blocks.sparkSession.read.parquet(folder)


def move(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    dimensions = centroids.shape[1]

    def add_up(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, data, labels in zip(*(batch.column(name).to_pylist() for name in ("block", "data", "labels"))):
                part = spread(data, min(BLOCK_COLUMNS, dimensions - block * BLOCK_COLUMNS))
                label = spread(labels, 1)[:, 0]
                for cluster in np.unique(label).tolist():
                    own = part[label == cluster]
                    sums[block, cluster] = sums.get((block, cluster), 0) + np.append(own.sum(axis=0), len(own))
        keys = list(zip(*sums)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.int32()), pa.array(keys[1], pa.int32()),
                                          pa.array(map(squeezed, sums.values()), pa.binary())], ["block", "cluster", "sums"])

    def mean(found: pa.Table) -> pa.Table:
        total = sum(spread(part, 1)[:, 0] for part in found.column("sums").to_pylist())
        return pa.table({"block": found.column("block")[:1], "cluster": found.column("cluster")[:1],
                         "centre": pa.array([(total[:-1] // total[-1]).tolist()], pa.list_(pa.int64()))})

    columns = (blocks.select("pack", "block", "data").join(assigned.select("pack", "labels"), "pack")
               .mapInArrow(add_up, "block int, cluster int, sums binary")
               .groupBy("block", "cluster").applyInArrow(mean, "block int, cluster int, centre array<long>"))
    moved = centroids.copy()
    for block, cluster, centre in columns.collect():  # as many numbers as the centroids have
        moved[cluster, block * BLOCK_COLUMNS:][:len(centre)] = centre
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    steps_per_unit: int = STEPS_PER_UNIT, seed: int = SEED, id_column: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector, and the centroids.

    The first result has the id, ``cluster`` and ``distance``.  Components count
    in whole steps of ``1 / steps_per_unit``.  The centroids start as the vectors
    whose seeded ids have the smallest SHA-256 and move ``rounds`` times.  Of two
    equally near centroids the first is taken.  Vectors that are null, have
    another length, or hold a null, infinite or undefined component are left
    out; repeated rows count and are returned as often as they come; rows without
    an id are clustered but start no centroid unless there are too few others.  With fewer vectors than
    ``clusters`` there are as many centroids as vectors.  A component of over
    ``LARGEST`` steps raises an error, as distances would not be exact.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
              .where((F.size("vector") == dimensions) & F.forall("vector", lambda x: F.abs(x) < float("inf"))))
    blocks = _store_blocks(usable, dimensions, steps_per_unit, job_folder(spark, "vector-blocks"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = on_grid(np.array([row.vector for row in first], np.float64), steps_per_unit).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move(blocks, assign(blocks, centroids), centroids)
    id_type = usable.schema["id"].dataType

    def one_by_one(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                labels, nearest = (spread(batch.column(name)[at].as_py(), 1)[:, 0] for name in ("labels", "nearest"))
                yield pa.RecordBatch.from_arrays([batch.column("ids")[at].values, pa.array(labels.astype(np.int32)),
                                                  pa.array(nearest)], ["id", "cluster", "distance"])

    assigned = assign(blocks, centroids) if len(centroids) else spark.createDataFrame(
        [], "pack long, labels binary, nearest binary")
    found = (blocks.where("block = 0").select("pack", "ids").join(assigned, "pack")
             .mapInArrow(one_by_one, f"id {id_type.simpleString()}, cluster int, distance long"))
    return found.withColumnRenamed("id", id_column), centroids


def cluster_report(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``found`` with the inertia of each vector's cluster and of all, and a digest of its centroid."""
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    rows = [(number, sums[number], sum(sums.values()), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
            for number, centre in enumerate(centroids.tolist()) if number in sums]
    named = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster")
