"""Connected components of an undirected graph held in DataFrames.

Alternates two edge rewrites: every node hands its larger neighbours to the
smallest node it sees, then its smaller neighbours (and itself) too.  Edges turn
into stars around each component's smallest node after about log(n) rounds.  No
node's neighbours are ever gathered: a round is one aggregate per node and one
join, and a node with very many neighbours is a skewed join that adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``, both bigint) to its component.

    Returns ``node`` and ``component``, the smallest node reachable.  Loops and
    edges with a null end are ignored; repeated edges and either direction are
    fine; no edges give an empty table.
    """
    stars = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = scratch.save(both.groupBy("u").agg(F.min("v").alias("m")), "nearest")
        large = (
            both.join(nearest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        large = scratch.save(large, "large")
        nearest_large = scratch.save(large.groupBy("u").agg(F.min("v").alias("m")), "nearest")
        small = large.join(nearest_large, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u <> v").distinct()
        small = scratch.save(small, "edges")
        for done in (stars, nearest, large, nearest_large):
            scratch.drop(done)
        stars, before, state = small, state, _state(small)
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
