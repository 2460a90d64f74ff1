"""Passages that repeat across documents, found in a compacted De Bruijn graph.

Every run of ``width`` words is an edge from its first ``width - 1`` words to its last ones.
Only edges that several documents share matter, and most edges belong to one document, so
documents first exchange a quarter of their short word runs: each edge holds one that is chosen
by its content alone, hence a shared edge holds a shared one.

Each shared edge takes the coordinates of its first occurrence, in the document with the
smallest id, its source.  Edges at neighbouring places of a source are compacted into one path
unless some document enters or leaves between them.  Whoever holds the first edge of a path then
holds it whole, so only first edges are looked up in the other documents.  A path counts only if
the words there equal those at its coordinates in the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch, rows_that_may_match
from tidewater.llm.words import mix, text_bytes, text_pieces, word_hashes
from tidewater.session import read_table

#: Words in the short runs that documents exchange first.
SHORT = 7
_STEP = np.uint64(0xD6E8FEB86659FD93)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on."""
    n = max(len(words) - width + 1, 0)
    out = words[:n].copy()
    for i in range(1, width):
        out = out * _STEP + words[i : i + n]
    return mix(out)


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among ``width`` neighbours, from each place on."""
    out = np.zeros(max(len(values) - width + 1, 0), np.int64)
    for a in range(0, len(out), 1 << 18):
        b = min(a + (1 << 18), len(out))
        out[a:b] = np.arange(a, b) + sliding_window_view(values[a : b + width - 1], width).argmin(axis=1)
    return out


class Edges:
    """The edges in the texts of a batch: the ``row`` and word ``start`` of each, and its ``anchor``, the short run chosen for it."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words, bounds = word_hashes(*text_bytes(texts), fold_case=False)
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        n = max(len(row) - width + 1, 0)
        self.at = np.flatnonzero(row[:n] == row[len(row) - n :])
        self.row = row[self.at]
        self.start = self.at - bounds[self.row]
        short = min(SHORT, width)
        runs = run_hashes(self.words, short)
        self.anchor = runs[lowest_places(runs, width - short + 1)[self.at]]


def anchors(docs: DataFrame, width: int) -> DataFrame:
    """The distinct anchors of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                edges = Edges(piece["text"], width)
                first = np.unique(mix(edges.anchor + edges.row.astype(np.uint64) * _STEP), return_index=True)[1]
                first.sort()
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"].take(pa.array(edges.row[first])), pa.array(edges.anchor[first].view(np.int64))], ["doc_id", "anchor"]
                )

    return docs.mapInArrow(run, "doc_id bigint, anchor bigint")


def edges_at(docs: DataFrame, width: int) -> DataFrame:
    """The edges of each document whose anchor is in its list ``anchors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                edges = Edges(piece["text"], width)
                lists = piece["anchors"]
                owner = np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().to_numpy())
                listed = mix(lists.flatten().to_numpy().view(np.uint64) + owner * _STEP)
                chosen = np.flatnonzero(np.isin(mix(edges.anchor + edges.row.astype(np.uint64) * _STEP), listed))
                hashes = run_hashes(edges.words, width).view(np.int64)[edges.at[chosen]]
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"].take(pa.array(edges.row[chosen])), pa.array(edges.start[chosen].astype(np.int32)), pa.array(hashes),
                ], ["doc_id", "start", "edge"])

    return docs.mapInArrow(run, "doc_id bigint, start int, edge bigint")


def compacted_paths(edges: DataFrame) -> DataFrame:
    """Nonbranching paths of the edges that occur more than once.

    Returns the first ``edge`` of each path, its source coordinates (``source``, ``at``) and the number of
    ``edges``.  Two edges belong together if the second occurs right after the first and nowhere else; a sum
    over the places of each, and over the places that follow, tells.
    """
    here, following = F.xxhash64("doc_id", "start"), F.xxhash64("doc_id", F.col("start") + 1)
    places = edges.groupBy("edge").agg(
        F.min(F.struct("doc_id", "start")).alias("s"), F.bit_xor(here).alias("here"), F.bit_xor(following).alias("following")
    )
    # the sum over a single place is that of the source alone
    shared = places.select("edge", F.col("s.doc_id").alias("source"), F.col("s.start").alias("at"), "here", "following")
    shared = shared.where(F.col("here") != F.xxhash64("source", "at"))
    along = Window.partitionBy("source").orderBy("at", "edge")
    goes_on = (F.lag("at").over(along) + 1 == F.col("at")) & (F.lag("following").over(along) == F.col("here"))
    marked = shared.withColumn("begin", F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("at", "edge")))
    marked = marked.select("source", F.last("begin", ignorenulls=True).over(along).alias("path"))
    return marked.groupBy("source", "path").agg(F.count("*").cast("int").alias("edges")).select("path.edge", "source", "path.at", "edges")


def repeated_stretches(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Where documents later than its source hold a path: ``doc_id``, ``start``, ``source``, ``at`` and the number of ``edges``."""
    likely = rows_that_may_match(edges, paths.select("edge"), "edge")
    return likely.join(paths, "edge").where("doc_id > source").select("doc_id", "start", "source", "at", "edges")


def _digest(words: list[bytes], start: int, edges: int, width: int) -> bytes:
    return hashlib.blake2b(b" ".join(words[start : start + edges + width - 1]), digest_size=16).digest()


def source_digests(docs: DataFrame, stretches: DataFrame, width: int) -> DataFrame:
    """A digest of the words of every stretch as its source has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                rows = []
                for source, text, wanted in zip(*(piece[c].to_pylist() for c in ("doc_id", "text", "wanted"))):
                    words = text.encode().split()
                    rows += [(source, w["at"], w["edges"], _digest(words, w["at"], w["edges"], width)) for w in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["source", "at", "edges", "digest"]
                )

    wanted = stretches.select(F.col("source").alias("doc_id"), "at", "edges").distinct()
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "edges")).alias("wanted"))
    return docs.join(wanted, "doc_id").mapInArrow(run, "source bigint, at int, edges int, digest binary")


def without_stretches(docs: DataFrame, width: int) -> DataFrame:
    """Take the words of the ``stretches`` out of each text, if they are what the digests say."""
    def kept(text: bytes, stretches: list[dict] | None) -> tuple[int, int, bytes]:
        words = text.split()
        keep = np.ones(len(words), bool)
        for s in stretches or ():
            if _digest(words, s["start"], s["edges"], width) == s["digest"]:
                keep[s["start"] : s["start"] + s["edges"] + width - 1] = False
        left = words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]
        return len(words), len(words) - len(left), b" ".join(left)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                texts = piece["text"].cast(pa.binary()).to_pylist()
                rows = [kept(t or b"", s) for t, s in zip(texts, piece["stretches"].to_pylist())]
                n, removed, left = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return docs.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def drop_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every run of ``width`` words that a document with a smaller doc_id holds too.

    Words are separated by blanks and compared as they are.  Runs are judged on the texts as given,
    so what is removed from one document still removes it from later ones.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by single blanks.

    Null and empty texts have no words.  Rows without a doc_id keep all words and remove none
    elsewhere; rows that share a doc_id count as one document.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages", free_shuffles=True)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    placed = scratch.save(anchors(known, width), "anchors")
    several = placed.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    lists = scratch.save(placed.join(several, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "lists")
    scratch.drop(placed)
    found = edges_at(known.join(lists, "doc_id"), width)
    twice = known.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not twice.isEmpty():
        # a place must not count twice
        found = found.join(twice, "doc_id", "left_anti").union(found.join(twice, "doc_id", "left_semi").distinct())
    edges = scratch.save(found, "edges")
    scratch.drop(lists)
    paths = scratch.save(compacted_paths(edges), "paths")
    stretches = scratch.save(repeated_stretches(edges, paths), "stretches")
    scratch.drop(edges)
    digests = scratch.save(source_digests(known, stretches, width), "digests")
    proven = stretches.join(digests, ["source", "at", "edges"]).groupBy("doc_id").agg(F.collect_set(F.struct("start", "edges", "digest")).alias("stretches"))
    return without_stretches(texts.join(scratch.save(proven, "proven"), "doc_id", "left"), width)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the ``documents`` table keeps without repeated runs of 13 words, as counts and a digest of the text."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
