"""Document quality from supervised subword embeddings.

Every word, every run of three and five bytes, and the mark "this word repeats the
one before" is a feature, hashed into one table of small learned vectors.  A
document is the average of its features' vectors; a softmax layer turns that into
class probabilities.  Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.

For scoring, the layer is folded into the table: averaging is linear, so each
feature needs one number, and a document of any length costs one pass of array
operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.scratch import Scratch
from tidewater.llm.words import mix, text_bytes, text_pieces, word_hashes
from tidewater.session import read_table

#: Rows of the feature table, as a power of two.
TABLE_BITS = 17
GRAMS = (3, 5)


def text_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features of several texts, and the text that each belongs to."""
    shift = np.uint64(64 - TABLE_BITS)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    rows, owners = [], []
    for n in GRAMS:
        if len(raw) >= n:
            grams = np.zeros(len(raw) - n + 1, np.uint64)
            for i in range(n):
                grams = (grams << np.uint64(8)) | raw[i : len(raw) - n + 1 + i]
            same = owner[: len(grams)] == owner[n - 1 :]
            rows.append(((grams * np.uint64(0x9E3779B97F4A7C15)) >> shift)[same].astype(np.int32))
            owners.append(owner[: len(grams)][same])
    words, bounds = word_hashes(raw, offsets, fold_case=False)
    of_word = np.repeat(np.arange(len(sizes), dtype=np.int32), np.diff(bounds))
    rows.append((mix(words) >> shift).astype(np.int32))
    owners.append(of_word)
    repeats = np.flatnonzero((words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1]))
    rows.append(np.zeros(len(repeats), np.int32))
    owners.append(of_word[repeats])
    return np.concatenate(rows), np.concatenate(owners)


@dataclass
class FeatureWeights:
    """Log-odds of class 1 against 0: one number for each feature, and a constant."""

    weights: np.ndarray
    constant: float


class SubwordClassifier:
    """Feature vectors and a softmax layer for the classes 0 and 1."""

    def __init__(self, size: int = 8, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / size, 1 / size, (1 << TABLE_BITS, size)).astype(np.float32)
        self.layer = np.zeros((size, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def train(self, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 48_000, rate: float = 0.5) -> None:
        """Take ``steps`` gradient steps, one document each, in as many rounds as that needs.

        ``features`` holds the distinct table rows of each document and their shares.
        """
        rng = np.random.default_rng(2)
        rounds = -(-steps // len(labels))
        total, step = rounds * len(labels), 0
        for _ in range(rounds):
            for i in rng.permutation(len(labels)):
                rows, shares = features[i]
                speed = rate * (1 - step / total)
                step += 1
                mean = shares @ self.vectors[rows]
                odds = mean @ self.layer + self.bias
                chance = np.exp(odds - odds.max())
                chance /= chance.sum()
                chance[labels[i]] -= 1
                back = self.layer @ chance
                self.layer -= speed * np.outer(mean, chance)
                self.bias -= speed * chance
                # a step along the average's gradient: rare features move as far as their share says
                self.vectors[rows] -= (speed * len(rows) ** 0.5) * shares[:, None] * back

    def folded(self) -> FeatureWeights:
        """The layer folded into the vectors."""
        weights = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        return FeatureWeights(weights.astype(np.float32), float(self.bias[1] - self.bias[0]))


def train_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 8_000) -> FeatureWeights:
    """Train on at most ``sample`` labelled documents, those with the smallest hashed doc_id.

    One task trains on the features of that sample, about fifteen kilobytes for each document, and
    only the weights reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                rows, owners = text_features(*text_bytes(piece["text"]))
                keys, counts = np.unique(owners.astype(np.int64) << TABLE_BITS | rows, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(piece.num_rows + 1) << TABLE_BITS)
                found = [
                    (k & ((1 << TABLE_BITS) - 1), c / max(1, c.sum()))
                    for k, c in ((keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:]))
                ]
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"], piece["_label"],
                    pa.array([k.astype("<i4").tobytes() for k, _ in found], pa.binary()),
                    pa.array([c.astype("<f4").tobytes() for _, c in found], pa.binary()),
                ], ["doc_id", "label", "rows", "shares"])

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("label", T.IntegerType()),
        T.StructField("rows", T.BinaryType()), T.StructField("shares", T.BinaryType()),
    ])
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "_label")
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        rows.sort(key=lambda row: (str(row[0]), row[1:]))
        model = SubwordClassifier()
        if rows:
            features = [(np.frombuffer(keys, "<i4"), np.frombuffer(shares, "<f4")) for _, _, keys, shares in rows]
            model.train(features, np.array([label for _, label, _, _ in rows]))
        made = model.folded()
        yield pa.RecordBatch.from_pydict({"weights": [made.weights.tobytes()], "constant": [made.constant]})

    counted = Scratch(docs.sparkSession, "quality").save(chosen.mapInArrow(count, schema), "features")
    made = counted.repartition(1).mapInArrow(fit, "weights binary, constant double").first()
    return FeatureWeights(np.frombuffer(made.weights, np.float32), made.constant)


def _scored(docs: DataFrame, model: FeatureWeights, columns: list[str], least: float | None) -> DataFrame:
    """``columns`` of the rows with their ``score``, or without it those that reach ``least``."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shipped.value.weights, shipped.value.constant
        for batch in batches:
            for piece in text_pieces(batch):
                rows, owners = text_features(*text_bytes(piece["text"]))
                n = piece.num_rows
                sums = np.bincount(owners, weights[rows], n)
                odds = sums / np.maximum(np.bincount(owners, minlength=n), 1) + bias
                scores = 1 / (1 + np.exp(-odds))
                if least is None:
                    yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(scores)], ["doc_id", "score"])
                else:
                    yield piece.filter(pa.array(scores >= least))

    kept = [docs.schema[c] for c in columns]
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())] if least is None else kept)
    return docs.select(columns if least is not None else [*columns, "text"]).mapInArrow(run, schema)


def score_quality(docs: DataFrame, model: FeatureWeights) -> DataFrame:
    """Probability that each document is of class 1, from its whole text alone.

    Returns ``doc_id`` and ``score``, one row per input row.  A null or empty text gets what the
    model says of no features.
    """
    return _scored(docs, model, ["doc_id"], None)


def keep_good(docs: DataFrame, model: FeatureWeights, least: float) -> DataFrame:
    """The documents whose score is ``least`` or more, with all their columns."""
    return _scored(docs, model, docs.columns, least)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: every fifth by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels`` without the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_classifier(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
