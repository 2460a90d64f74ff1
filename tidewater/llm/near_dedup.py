"""Near-duplicate documents by one-permutation MinHash.

A document is its set of word shingles.  One hash per shingle is enough: the hash
range is cut into bins, each bin keeps its smallest hash, and an empty bin borrows
from a filled one that it picks by its own random order (optimal densification).
Groups of bins form bands; documents that agree on a whole band share a bucket.

Each member of a bucket is first paired with the bucket's smallest document and with
two random ones.  These candidates are confirmed on their full shingle sets, and the
confirmed links join most documents that belong together.  Where the members of a
bucket are still in several groups, all pairs across groups are compared inside
tasks, a pair of bounded blocks at a time, which report only what became connected.
So every two documents that share a bucket are compared or already in one group.
Documents with equal sets enter once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.graph import connected_components
from tidewater.llm.scratch import Scratch, rows_that_may_match
from tidewater.llm.words import mix, shingle_hashes, text_bytes, text_pieces, word_hashes
from tidewater.session import read_table

BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
#: Documents, and shingles of all its documents, in a block of a bucket.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
_ORDERS = np.argsort(np.random.Generator(np.random.PCG64(3)).random((BINS, BINS)), axis=1)


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin for sorted distinct hashes; empty bins borrow a filled one's."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    filled = np.zeros(BINS, bool)
    minima = np.zeros(BINS, np.uint64)
    filled[bins[first]] = True
    minima[bins[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    orders = _ORDERS[empty]
    source = orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]
    minima[empty] = minima[source]
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    bands = minima.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, i])
    return keys


def text_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, as sorted hashes; ASCII letters count in either case."""
    words, bounds = word_hashes(*text_bytes(texts), fold_case=True)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        yield shingle_hashes(words[a:b], width)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``set_hash`` and ``bands``; without shingles, the last two are null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                sizes, hashes, bands = [], [], []
                for shingles in text_shingles(piece["text"], width):
                    sizes.append(len(shingles))
                    hashes.append(int(mix(shingles).sum().view(np.int64)) if len(shingles) else None)
                    bands.append(band_keys(bin_minima(shingles)).view(np.int64) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_hash", "bands"])

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row ``doc_id`` and its whole shingle set as packed 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                sets = [s.tobytes() for s in text_shingles(piece["text"], width)]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def bucket_centres(members: DataFrame) -> DataFrame:
    """Per bucket of ``n`` > 1 members the smallest document, ``least``, and two random ones, ``first`` and ``last``."""
    shuffled = F.struct(F.xxhash64("doc_id", "bucket").alias("order"), "doc_id")
    return members.select("doc_id", F.explode("bands").alias("bucket")).groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.min(shuffled)["doc_id"].alias("first"), F.max(shuffled)["doc_id"].alias("last"),
        F.count("*").alias("n"),
    ).where("n > 1")


def candidate_stars(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each bucket's members to its centres."""
    return (
        members.select("doc_id", F.explode("bands").alias("bucket")).join(centres, "bucket")
        .select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.array("least", "first", "last"))).alias("b"))
        .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union or more."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sided = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
    sided = sided.join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b")
    # no link between sets whose sizes alone rule it out
    sizes = [F.octet_length(c) for c in ("left", "right")]
    possible = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    return sided.where(possible).select("a", "b", "left", "right").mapInArrow(overlap, pairs.schema)


def open_tiles(members: DataFrame, centres: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """What is left to compare in buckets whose members are in several ``groups``.

    The largest group of a bucket and its other members are cut into blocks.  A ``tile`` is a block
    of the others, marked ``probing``, with one more block of either kind.  Centres are left out:
    every member was compared with them.  Buckets with the same members are compared once.
    """
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rest = scratch.save(
        grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.explode("bands").alias("bucket"))
        .join(centres.where("n > 3"), "bucket").where("doc_id NOT IN (least, first, last)")
        .select("bucket", "component", "doc_id", "n_shingles"), "rest",
    )
    parts = rest.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("doc_id")).alias("print")
    )
    blocks = f"cast(ceil(greatest({{0}} / {BLOCK}, {{1}} / {BLOCK_SHINGLES})) as int)"
    divided = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "shingles")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"),
        F.sum("shingles").alias("shingles"), F.bit_xor("print").alias("print"),
    ).where("parts > 1").dropDuplicates(["n", "print"]).select(
        "bucket", F.col("main.component").alias("main"), F.expr(blocks.format("main.n", "main.shingles")).alias("main_blocks"),
        F.expr(blocks.format("(n - main.n)", "(shingles - main.shingles)")).alias("other_blocks"),
    )
    placed = rest.join(scratch.save(divided, "divided"), "bucket").withColumn("other", F.col("component") != F.col("main"))
    block = "if(other, main_blocks + pmod(xxhash64(doc_id), other_blocks), pmod(xxhash64(doc_id), main_blocks))"
    facing = "explode(sequence(if(other, 0, main_blocks), main_blocks + other_blocks - 1))"
    return placed.withColumn("block", F.expr(block)).withColumn("facing", F.expr(facing)).where("block <> facing").select(
        "doc_id", (F.col("block") > F.col("facing")).alias("probing"),
        F.xxhash64("bucket", F.least("block", "facing"), F.greatest("block", "facing")).alias("tile"),
    )


def common_shingles(sets: list[np.ndarray], probing: np.ndarray) -> np.ndarray:
    """How many shingles each ``probing`` set has in common with every set."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    owners, columns = owners[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((np.count_nonzero(probing), len(sets)))
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        held = np.zeros((len(sets), min(width, int(columns[b - 1]) + 1 - start)), np.float32)
        held[owners[a:b], columns[a:b] - start] = 1
        common += held[probing] @ held.T
    return common


def tile_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the documents of each tile; edges ``a``, ``b`` that connect what its links connect."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, probing = rows["doc_id"].to_numpy(), rows["probing"].to_numpy()
        held = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in held])
        common = common_shingles(held, probing)
        a, b = np.nonzero(100 * common >= percent * (sizes[probing][:, None] + sizes - common))
        a = np.flatnonzero(probing)[a]
        first, before = np.arange(len(ids)), None
        while before is None or (first != before).any():
            before = first.copy()
            np.minimum.at(first, a, before[b])
            np.minimum.at(first, b, before[a])
            first = first[first]
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return tiles.join(sets, "doc_id").groupBy("tile").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal shingle sets.

    Two documents are linked when their sets of ``width``-word shingles share ``percent`` of their
    union or more.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id of the
    group) and ``kept`` (whether that is the row's own), one row per input row.  A text with fewer
    words is one shingle; null texts and texts without words are linked with nothing.  Repeated
    rows share their group.  Rows with a null doc_id are kept, without a group.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    signed = scratch.save(signatures(docs, width), "signatures")
    grouped = signed.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_hash")
    # equal sets have equal bands, so the first document stands for all of them
    distinct = scratch.save(grouped.agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("s")).select("set_hash", "s.*"), "distinct")
    centres = scratch.save(bucket_centres(distinct), "centres")
    pairs = scratch.save(candidate_stars(distinct, centres), "pairs")
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    involved = scratch.save(involved, "involved")
    texts = rows_that_may_match(docs.select("doc_id", "text"), involved, "doc_id").join(involved, "doc_id", "left_semi")
    sets = scratch.save(shingle_sets(texts, width).dropDuplicates(["doc_id"]), "sets")
    groups = connected_components(confirmed_links(pairs, sets, percent), scratch)
    found = scratch.save(tile_links(open_tiles(distinct, centres, groups, scratch), sets, percent), "found")
    if not found.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(found), scratch)
    merged = distinct.join(groups, distinct["doc_id"] == groups["node"]).select("set_hash", "component")
    first = distinct.select("set_hash", F.col("doc_id").alias("_first"))
    classes = scratch.save(
        first.join(merged, "set_hash", "left").select("set_hash", F.coalesce("component", "_first").alias("component")), "classes"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, and every document without a group; all columns.

    Rows that share a doc_id stay together if one of them does, so that no text is lost with another one.
    """
    groups = near_duplicate_groups(docs, width, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    gone = groups.where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by two-word shingles and 80 percent."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=2)
