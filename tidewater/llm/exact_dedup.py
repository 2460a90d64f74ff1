"""Exact de-duplication through an extendible-hash index on shared files.

Texts are equal when they match byte for byte after every run of blanks became
one space.  The index holds one entry per distinct text, keyed by the leading
bits of the text's SHA-256.  A directory of 2**depth slots maps a key prefix to a
bucket.  An overfull bucket splits on its next key bit, and the directory doubles
when the bucket already uses all its bits.  Each bucket is one Parquet folder
below the shared checkpoint folder.

The entries come from one aggregate on the texts, which compares their bytes, and
documents find their entry by a join on the whole SHA-256.  Copies collapse on the map side before the
shuffle, so a text that fills a third of the corpus reaches its owner as one
entry per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.session import read_table

#: Key bits that buckets may use; keys are the top bits of a SHA-256, so they spread evenly.
KEY_BITS = 30


def normalised(text: Column) -> Column:
    """The text with each run of blanks replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash_key(text: Column) -> Column:
    """:data:`KEY_BITS` bits of a text's hash, as a number."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)


@dataclass
class Directory:
    """Slots of an extendible hash: ``slots[key prefix of depth bits]`` is a bucket number."""

    depth: int
    slots: list[int]

    def bucket(self, key: Column) -> Column:
        """Bucket of a key column."""
        return F.get(F.lit(self.slots), F.shiftright(key, KEY_BITS - self.depth).cast("int"))


def build_directory(entries: DataFrame, capacity: int) -> Directory:
    """Split buckets until none holds more than ``capacity`` entries.

    ``entries`` has one row per document with the ``key`` of its text.  Only counts per key
    prefix reach the driver: at most sixteen numbers for each full bucket.
    """
    total = entries.count()
    fine = min(KEY_BITS, (8 * total // capacity).bit_length())
    prefix = F.shiftright("key", KEY_BITS - fine).alias("p")
    counts = {r.p: r.n for r in entries.groupBy(prefix).agg(F.count("*").alias("n")).toLocalIterator()}
    upto = list(accumulate((counts.get(p, 0) for p in range(1 << fine)), initial=0))

    def load(prefix: int, bits: int) -> int:
        return upto[(prefix + 1) << (fine - bits)] - upto[prefix << (fine - bits)]

    depth, slots, buckets, unchecked = 0, [0], [(0, 0)], [0]
    while unchecked:
        bucket = unchecked.pop()
        prefix, bits = buckets[bucket]
        if bits == fine or load(prefix, bits) <= capacity:
            continue
        if bits == depth:
            slots = [b for b in slots for _ in (0, 1)]
            depth += 1
        buckets[bucket] = (2 * prefix, bits + 1)
        buckets.append((2 * prefix + 1, bits + 1))
        width = 1 << (depth - bits - 1)
        slots[(2 * prefix + 1) * width : (2 * prefix + 2) * width] = [len(buckets) - 1] * width
        unchecked += [bucket, len(buckets) - 1]
    return Directory(depth, slots)


def build_index(docs: DataFrame, scratch: Scratch, capacity: int = 500_000) -> tuple[DataFrame, Directory]:
    """Write the index of ``docs`` and return it with its directory.

    The directory is made from the keys alone.  Texts then go to the bucket of their key, where those
    with equal keys form a chain and are told apart byte by byte.  Columns: ``bucket``, ``key``,
    ``text_sha256``, ``keep_id`` (smallest doc_id of the text) and ``group_size``.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    directory = build_directory(texts.select(hash_key(F.col("text")).alias("key")), capacity)
    key = hash_key(F.col("text"))
    chains = texts.groupBy(directory.bucket(key).alias("bucket"), key.alias("key"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    entries = scratch.save(chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "entries")
    path = scratch.path("index")
    entries.repartition("bucket").sortWithinPartitions("bucket", "key", "text_sha256").write.partitionBy("bucket").parquet(path)
    scratch.drop(entries)
    return docs.sparkSession.read.schema(entries.schema).parquet(path), directory


def duplicate_groups(docs: DataFrame, capacity: int = 500_000) -> DataFrame:
    """Say for every document which document of its text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row
    per input row.  A null or empty text is the empty text, equal to all other empty ones.
    A null doc_id never wins over a number.  Rows that repeat a doc_id and text count one
    by one in ``group_size`` and share ``kept``; :func:`drop_duplicates` keeps one of them.
    """
    index, directory = build_index(docs, Scratch(docs.sparkSession, "exact-dedup"), capacity)
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    keyed = texts.select("doc_id", hash_key(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return keyed.withColumn("bucket", directory.bucket(F.col("key"))).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, capacity: int = 500_000) -> DataFrame:
    """The documents that stay, with all columns: one row for each distinct text.

    Whole documents are matched by doc_id.  Rows whose doc_id is null or occurs more than
    once are matched by their text too, so that no text is lost with another one.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    groups = scratch.save(duplicate_groups(docs, capacity), "groups")
    shared = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").select("doc_id")
    shared = scratch.save(shared, "shared-ids")
    gone = groups.where("NOT kept").select("doc_id").union(shared).distinct()
    stay = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").select(docs.columns)
    if shared.isEmpty():
        return stay
    kept = groups.where("kept").select("keep_id", "text_sha256").distinct()
    # whole rows in one column, so that no name can clash
    odd = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("digest"), F.struct("*").alias("row"))
    odd = odd.join(shared.toDF("shared"), F.col("doc_id").eqNullSafe(F.col("shared")), "left_semi")
    odd = odd.join(kept, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return stay.union(odd.dropDuplicates(["digest"]).select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table."""
    return duplicate_groups(read_table(spark, folder, "documents"))
