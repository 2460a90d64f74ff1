"""Hard negatives for contrastive training, found through an inverted multi-index.

Every vector is cut into halves, and each half has a codebook of its own.  The two nearest
codewords name the cell a vector lies in.  For an anchor, a codeword's product with the
anchor's half plus the reach of the vectors around it bounds what that half can score, so
the sum of two half bounds bounds a whole cell.  A heap walks both sorted lists of half
bounds at once and yields the cells from the highest bound down.  A search is over when no
cell left can hold anything better than what it has found, so results are exact.

Searches go in rounds.  In each, every open search names its next cells, the cells' vectors
are scored in blocks, and the best of each block are merged with what was known.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch

#: Vectors that the codebooks are fitted on, and codewords of each half.
SAMPLE, CODEWORDS = 10_000, 32
#: Vectors and searches that meet in one task.
BLOCK = 4096
#: Vectors that a search looks at in its first round; each further round takes ten times more.
FIRST_LOOK = 2000
#: Larger components could make scores that do not fit 64 bits.
LARGEST = 1 << 23


def fit_codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centres of ``size`` clusters at most (k-means from evenly spaced points)."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(size, len(distinct))).astype(int)]
    for _ in range(steps):
        nearest = nearest_codeword(points, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size).astype(np.float64)


class MultiIndex:
    """The codebooks, the reach of each codeword (greatest distance of a half it stands for) and the size of each cell."""

    def __init__(self, codebooks: list[np.ndarray], reach: list[np.ndarray], cells: np.ndarray) -> None:
        self.codebooks, self.reach, self.cells = codebooks, reach, cells

    def half_bounds(self, anchor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per half, the codewords from the highest bound down: their products with the anchor and the slack around them."""
        out = []
        for part, centres, reach in zip(np.split(anchor, [self.codebooks[0].shape[1]]), self.codebooks, self.reach):
            # a little more slack than needed makes up for rounding
            out.append((centres @ part, np.linalg.norm(part) * reach * (1 + 1e-9) + 1))
        return out

    def next_cells(self, anchor: np.ndarray, seen: int, least: float, most: float, look: int) -> tuple[list[int], int, bool]:
        """The cells to score next, how many have then been passed, and whether more may follow.

        Passes ``seen`` cells, then goes on until the bound is below ``least`` or the cells hold
        ``look`` vectors.  Cells that lie wholly above ``most`` are passed without scoring.
        """
        (p, p_slack), (q, q_slack) = self.half_bounds(anchor)
        first, second = np.argsort(-(p + p_slack)), np.argsort(-(q + q_slack))
        highs = (p + p_slack)[first].tolist(), (q + q_slack)[second].tolist()
        lows = (p - p_slack)[first].tolist(), (q - q_slack)[second].tolist()
        sizes = self.cells[first][:, second].tolist()
        heap, passed, chosen, rows = [(-highs[0][0] - highs[1][0], 0, 0)], 0, [], 0
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < least:
                return chosen, passed, False
            if passed >= seen and rows >= look:
                return chosen, passed, True
            if j + 1 < len(second):
                heapq.heappush(heap, (-highs[0][i] - highs[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-highs[0][i + 1] - highs[1][0], i + 1, 0))
            passed += 1
            if passed > seen and sizes[i][j] and lows[0][i] + lows[1][j] <= most:
                chosen.append(int(first[i]) * len(second) + int(second[j]))
                rows += sizes[i][j]
        return chosen, passed, False


def build_index(vectors: DataFrame, size: int, scratch: Scratch) -> tuple[DataFrame, MultiIndex]:
    """Put every vector into its cell; the codebooks come from at most :data:`SAMPLE` vectors."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    halves = np.split(_matrix(sample["vector"], size), [size // 2], axis=1)
    codebooks = [fit_codebook(h, CODEWORDS) for h in halves]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.split(_matrix(batch["vector"], size), [size // 2], axis=1)
            (a, far_a), (b, far_b) = (nearest_codeword(h, c) for h, c in zip(parts, codebooks))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c) for c in (a.astype(np.int32), b.astype(np.int32), far_a, far_b))],
                [*batch.schema.names, "first", "second", "far_first", "far_second"],
            )

    placed = scratch.save(
        vectors.mapInArrow(run, "vec_id bigint, label int, vector binary, first int, second int, far_first double, far_second double"), "placed"
    )
    cells = placed.groupBy("first", "second").agg(F.count("*").alias("n"), F.max("far_first").alias("a"), F.max("far_second").alias("b"))
    counts = np.zeros([len(c) for c in codebooks], np.int64)
    reach = [np.zeros(len(c)) for c in codebooks]
    for row in cells.collect():
        counts[row["first"], row["second"]] = row["n"]
        reach[0][row["first"]] = max(reach[0][row["first"]], row["a"])
        reach[1][row["second"]] = max(reach[1][row["second"]], row["b"])
    cell = (F.col("first") * F.lit(len(codebooks[1])) + F.col("second")).alias("cell")
    return placed.select("vec_id", "label", "vector", cell), MultiIndex(codebooks, reach, counts)


def _visits(searches: DataFrame, index: MultiIndex, size: int, look: int) -> DataFrame:
    """Add to each search the ``cells`` it scores next, how many it has ``seen``, and whether it is still ``open``."""
    shipped = searches.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = {name: batch[name].to_pylist() for name in ("seen", "least", "most")}
            found = [
                shipped.value.next_cells(anchor, seen, least, most, look)
                for anchor, seen, least, most in zip(_matrix(batch["vector"], size), at["seen"], at["least"], at["most"])
            ]
            cells, seen, left = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch["anchor_id"], batch["positive_id"], pa.array(cells, pa.list_(pa.int32())), pa.array(seen, pa.int32()), pa.array(left, pa.bool_()),
            ], ["anchor_id", "positive_id", "cells", "seen", "open"])

    return searches.select("anchor_id", "positive_id", "vector", "seen", "least", "most").mapInArrow(
        run, "anchor_id bigint, positive_id bigint, cells array<int>, seen int, open boolean"
    )


def _scored(visits: DataFrame, rows: DataFrame, size: int, same_label: bool, top: int) -> DataFrame:
    """The ``top`` vectors of each block of a visited cell for each visiting search."""
    crowds = visits.groupBy("cell").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}) as int)").alias("crowds"))
    blocks = rows.groupBy("cell").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}) as int)").alias("blocks"))
    tiles = crowds.join(blocks, "cell")
    every = "explode(sequence(0, {} - 1))"
    asking = visits.join(tiles, "cell").withColumn("crowd", F.expr("cast(pmod(xxhash64(anchor_id, positive_id), crowds) as int)"))
    asking = asking.withColumn("block", F.expr(every.format("blocks"))).drop("crowds", "blocks")
    asked = rows.join(tiles, "cell").withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
    asked = asked.withColumn("crowd", F.expr(every.format("crowds"))).drop("crowds", "blocks")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids, labels, vectors = right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], size)
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            for a in range(0, len(left), 256):
                part = left.slice(a, 256)
                scores = exact_products(_matrix(part["vector"], size), vectors)
                own = part["label"].to_numpy()[:, None] == labels
                fits = own & (part["anchor_id"].to_numpy()[:, None] != ids) if same_label else ~own
                fits &= (scores >= part["least"].to_numpy()[:, None]) & (scores <= part["most"].to_numpy()[:, None])
                for i in np.flatnonzero(fits.any(axis=1)).tolist():
                    at = np.flatnonzero(fits[i])
                    at = at[np.argsort(-scores[i, at], kind="stable")[:top]]
                    found.append((part["anchor_id"][i].as_py(), part["positive_id"][i].as_py(), ids[at], scores[i, at]))
        sizes = [len(f[2]) for f in found]
        columns = [np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in (0, 1)]
        columns += [np.concatenate([f[k] for f in found] or [np.zeros(0)]).astype(np.int64) for k in (2, 3)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns)))

    key = ["cell", "block", "crowd"]
    return asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(compare, "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, as 64-bit integers."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_matches(searches: DataFrame, rows: DataFrame, index: MultiIndex, size: int, same_label: bool, top: int, scratch: Scratch) -> DataFrame:
    """The ``top`` highest scores of each search, ties by smaller vec_id, as ``vec_id``, ``score`` and ``rank``.

    A search has ``anchor_id``, ``positive_id``, ``label``, ``vector``, and the bounds ``least`` and ``most`` of a
    fitting score.  It finds vectors of its own label, itself aside, or of any other.
    """
    names = ["anchor_id", "positive_id"]
    left = scratch.save(searches.withColumn("seen", F.lit(0)).withColumn("floor", F.col("least")), "searches")
    best, look = None, FIRST_LOOK
    order = Window.partitionBy(*names).orderBy(F.desc("score"), "vec_id")
    while not left.isEmpty():
        asked = left.select(*names, "vector", "seen", F.col("floor").alias("least"), "most")
        steps = scratch.save(_visits(asked, index, size, look), "steps")
        visits = steps.select(*names, F.explode("cells").alias("cell")).join(
            left.select(*names, "label", "vector", F.col("floor").alias("least"), "most"), names
        )
        found = _scored(visits, rows, size, same_label, top)
        found = found if best is None else found.union(best.drop("rank"))
        best = scratch.save(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "best")
        # a full list raises the least score that still matters
        worst = best.where(F.col("rank") == top).select(*names, F.col("score").alias("worst"))
        left = left.drop("seen", "floor").join(steps.where("open").select(*names, "seen"), names).join(worst, names, "left")
        left = scratch.save(left.withColumn("floor", F.greatest("least", "worst")).drop("worst"), "searches")
        look *= 10
    return best if best is not None else searches.sparkSession.createDataFrame(
        [], "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint, rank int"
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest vectors of other labels that score clearly less.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` has the ``vec_id`` of the anchors.  Components
    are multiplied by ``scale`` and rounded down, and a score is the inner product of these whole numbers.  An
    anchor's positives are the ``positives`` highest scores of its own label.  A negative's score lies between ``low``
    and ``high`` percent of the positive's.  Ties go to the smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows with a null in ``vec_id``, ``label`` or ``embedding``, with non-finite components, or with components of
    2**23 and more after scaling take no part; neither do vectors of another length than most.  Of rows that share a
    vec_id, the one with the smallest label and vector counts.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives", free_shuffles=True)
    sound = f"label IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 1 AND forall(embedding, x -> x IS NOT NULL AND abs(cast(x as double)) * {scale} < {LARGEST})"
    whole = F.expr(f"transform(embedding, x -> cast(floor(cast(x as double) * {scale}) as int))").alias("whole")
    usable = vectors.where(sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"), whole)
    single = scratch.save(usable.groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("r")).select("vec_id", "r.*"), "vectors")
    common = single.groupBy(F.size("whole").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["whole"].flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "label", "vector"])

    packed = scratch.save(single.where(F.size("whole") == size).mapInArrow(pack, "vec_id bigint, label int, vector binary"), "packed")
    if packed.isEmpty():
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        )
    rows, index = build_index(packed, size, scratch)
    chosen = packed.join(anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct(), "vec_id").withColumnRenamed("vec_id", "anchor_id")
    limit = 1 << 62
    own = chosen.select("anchor_id", F.col("anchor_id").alias("positive_id"), "label", "vector", F.lit(-limit).alias("least"), F.lit(limit).alias("most"))
    near = best_matches(own, rows, index, size, True, positives, scratch).select("anchor_id", F.col("vec_id").alias("positive_id"), "score")

    wide = "cast(score as decimal(38,0))"
    windows = near.where("score >= 0").select(
        "anchor_id", "positive_id", F.expr(f"({wide} * {low} + 99) div 100").alias("least"), F.expr(f"{wide} * {high} div 100").alias("most")
    )
    searches = windows.join(chosen, "anchor_id").select("anchor_id", "positive_id", "label", "vector", "least", "most")
    found = best_matches(searches, rows, index, size, False, negatives, scratch)
    return found.join(near.withColumnRenamed("score", "positive_score"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
