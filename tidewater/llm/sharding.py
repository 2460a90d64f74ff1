"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, without a
ring or a lookup table.  With one more shard, only the rows that the new shard
takes move: a share of 1 / (n + 1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sequence import keyed_row_number
from tidewater.session import read_table

#: Ranges of the hashed key inside a shard that are numbered side by side.
SLOT_RANGES = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: the last jump that stays below ``shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        target = np.floor((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = target < shards
        live = live[inside]
        shard[live] = target[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number from 0 to ``shards - 1`` of a key column of any type; a null key is a key too."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document its shard and a place in it.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes and one separator),
    ``text_crc32``, ``law`` (``key``: doc_id and shard count decide), ``shard``, ``slot``
    (0, 1, 2, ... inside the shard, in the order of the hashed key) and ``grown_shard``, the
    shard with one shard more.  A null text counts as empty.  Rows with a null doc_id share
    a shard, and rows with equal keys get different slots.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("slot")), 1)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        place.alias("_place"),
        F.floor(place / F.lit(2**63 // SLOT_RANGES)).cast("bigint").alias("_range"),
    )
    order = ["_place", "doc_id", "text_crc32", "size"]
    return keyed_row_number(rows, ["shard"], order, "_range", "_number").select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("_number") - 1).alias("slot"), "grown_shard"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table dealt into eight shards."""
    return assign_shards(read_table(spark, folder, "documents"), 8)
