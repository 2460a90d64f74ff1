"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes form its key in each of
several tables.  The narrower the angle between two vectors, the likelier they
share a key.  Vectors of one bucket are compared by exact cosine inside tasks, which
report how many links each vector has and what it is connected to, never the pairs.
A large bucket is cut into blocks, and each pair of blocks is a task's unit of work,
so no task holds more than two blocks.  Equal vectors enter once with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import connected_components
from tidewater.llm.scratch import Scratch
from tidewater.session import read_table

#: Vectors in a block of a bucket.
BLOCK = 1024


def plane_keys(matrix: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Key of every vector in every table: the signs of ``bits`` products."""
    planes = np.random.Generator(np.random.PCG64(5)).standard_normal((matrix.shape[1], tables * bits))
    signs = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def linked_in_block(unit: np.ndarray, keys: np.ndarray, counts: np.ndarray, sides: np.ndarray, table: int, least: float):
    """Links of the vectors of one or two blocks that share a bucket of ``table``.

    Returns for each vector how many vectors it links to that no earlier table has shown it, and
    the first vector that it is connected to.  ``sides`` tells the two blocks apart; with two
    blocks only links between them count, because each block is also compared with itself.
    """
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    if sides[0] != sides[-1]:
        close &= sides[:, None] != sides[None, :]
    a, b = np.nonzero(close)
    fresh = np.ones(len(a), bool)
    for earlier in range(table):
        fresh &= keys[a, earlier] != keys[b, earlier]
    links = np.bincount(a[fresh], counts[b[fresh]], len(unit)).astype(np.int64)
    first = np.arange(len(unit))
    while len(a):
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    return links, first


def hashed_vectors(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """Add ``unit`` (the vector at length one, packed doubles) and ``keys`` (one per table)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            values = batch["embedding"].flatten().to_numpy().astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = values[starts[rows][:, None] + np.arange(size)]
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                keys = plane_keys(matrix, tables, bits)
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"], part["n"], pa.array([size] * len(rows), pa.int32()),
                    pa.array([v.tobytes() for v in matrix], pa.binary()), pa.array(list(keys), pa.list_(pa.int64())),
                ], ["vec_id", "n", "size", "unit", "keys"])

    return vectors.mapInArrow(run, "vec_id bigint, n bigint, size int, unit binary, keys array<bigint>")


def compare_tiles(tiles: DataFrame, least: float) -> DataFrame:
    """Compare the vectors of each ``tile``; returns ``vec_id``, ``links`` and ``first`` per vector and tile."""
    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = rows["vec_id"].to_numpy()
        unit = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(ids), -1)
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, first = linked_in_block(
            unit, keys, rows["n"].to_numpy(), rows["block"].to_numpy(), rows["table"][0].as_py(), least
        )
        return ids, links, ids[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None:
                return
            tile = held["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
            last = len(cuts) - 2 if batch is not None else len(cuts) - 1
            found = [compare(held.slice(a, b - a)) for a, b in zip(cuts[:last], cuts[1:]) if b - a > 1]
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "links", "first"])
            held = held.slice(cuts[last])

    return tiles.repartition("tile").sortWithinPartitions("tile", "block", "vec_id").mapInArrow(
        run, "vec_id bigint, links bigint, first bigint"
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def hash_plan(rows: int, least: float, missed: float = 0.0002) -> tuple[int, int]:
    """How many tables and bits to hash ``rows`` vectors with.

    A bit more for each doubling keeps buckets equally full as the table grows.  Longer keys agree less
    often, so more tables make up for them: a pair at cosine ``least`` is missed with a chance of ``missed``.
    """
    bits = max(10, math.ceil(math.log2(max(rows, 1) / 64)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(1 - agree)) if agree < 1 else 1, bits


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group them.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable) and ``kept`` (whether that is the row's own), one row per input row.  Vectors that are
    null, empty, all zero, or hold null or non-finite numbers link with nothing, and so do vectors of
    different lengths.  Every reported link is exact.  A pair at ``least`` is missed with a chance of about
    0.0002 (:func:`hash_plan`), closer pairs less.  Rows with a null vec_id are left alone.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    sound = (
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    value = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    usable = vectors.where(F.coalesce(F.expr(sound), F.lit(False))).select("vec_id", "embedding", *value)
    equal = usable.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")
    )
    distinct = scratch.save(equal, "distinct")
    tables, bits = hash_plan(distinct.count(), least)
    hashed = scratch.save(
        hashed_vectors(distinct.select(F.col("first_id").alias("vec_id"), "n", "embedding"), tables, bits), "hashed"
    )
    placed = hashed.select("*", F.posexplode("keys").alias("table", "key"))
    buckets = scratch.save(
        placed.groupBy("size", "table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m"))
        .where("m > 1").drop("m"), "buckets",
    )
    blocked = placed.join(buckets, ["size", "table", "key"]).withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = blocked.select("vec_id", "n", "unit", "keys", "table", "size", "key", "block", other)
    tile = F.xxhash64("size", "table", "key", F.least("block", "other"), F.greatest("block", "other"))
    compared = scratch.save(
        compare_tiles(tiles.select("vec_id", "n", "unit", "keys", "table", "block", tile.alias("tile")), least), "compared"
    )
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("first").alias("b")), scratch)
    known = scratch.save(
        distinct.select("h1", "h2", "n", F.col("first_id").alias("vec_id")).join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")),
        "classes",
    )
    found = usable.select("vec_id", "h1", "h2").join(known, ["h1", "h2"]).select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept")
    )
    alone = vectors.where(~F.coalesce(F.expr(sound), F.lit(False)))
    return found.union(alone.select("vec_id", F.lit(0).cast("bigint"), "vec_id", F.lit(True)))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at cosine 0.95."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
