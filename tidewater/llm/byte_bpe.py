"""Byte-level BPE: text to token ids and back.

Pre-tokens come from :mod:`tidewater.llm.pretokens`.  Each distinct one is merged
once per worker and remembered, so most of a corpus costs a slice and a lookup per
word.  Ids and the byte offsets of their tokens are kept side by side; decoding
copies the vocabulary's bytes to those offsets in one array operation.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.llm.pretokens import pretoken_starts
from tidewater.llm.words import span_hashes, text_pieces
from tidewater.session import read_table

#: About twice the distinct pre-tokens that a worker remembers before it starts afresh.
CACHE_WORDS = 1_000_000


def encode_by_words(texts: list[str], ids_of: Callable[[list[str]], list[bytes]], dtype: np.dtype) -> list[np.ndarray]:
    """Ids of each text, put together from those of its pre-tokens.

    ``ids_of`` gets the distinct pre-tokens of all texts and returns the packed ids of each.
    Pre-tokens are told apart by a 64-bit hash from one prefix sum over the code points.
    """
    joined = "".join(texts)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    starts = pretoken_starts(points, bounds[:-1])
    ends = np.append(starts[1:], len(joined))[: len(starts)]
    _, first, which = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
    packed = ids_of([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])

    table = np.frombuffer(b"".join(packed), dtype)
    sizes = np.array([len(x) for x in packed], np.int64) // dtype.itemsize
    lengths = sizes[which]
    places = np.zeros(len(which) + 1, np.int64)
    np.cumsum(lengths, out=places[1:])
    ids = table[np.repeat((np.cumsum(sizes) - sizes)[which] - places[:-1], lengths) + np.arange(places[-1])]
    return np.split(ids, places[np.searchsorted(starts, bounds[1:-1])]) if texts else []


class WordCache(dict):
    """Pre-token to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS // 2:
            self.clear()
        ids = self[word] = np.array(merge_pairs(word.encode(), self.ranks), "<u4").tobytes()
        return ids


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: join the adjacent pair of lowest rank, leftmost first, until none is left."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    n = len(word)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    found = ((ranks.get(word[i : i + 2]), i, i + 1, i + 2) for i in range(n - 1))
    heap = [x for x in found if x[0] is not None]
    heapq.heapify(heap)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        if end[a] != b or end[b] != c:
            continue
        end[a], end[b], before[c] = c, 0, a
        if c < n and (rank := ranks.get(word[a : end[c]])) is not None:
            heapq.heappush(heap, (rank, a, c, end[c]))
        if (left := before[a]) >= 0 and (rank := ranks.get(word[left:c])) is not None:
            heapq.heappush(heap, (rank, left, a, c))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class BytePairCodec:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.cache = WordCache(ranks)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths = lengths
        self.offsets = np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return encode_by_words(texts, lambda words: list(map(self.cache.__getitem__, words)), np.dtype("<u4"))

    def token_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the encoded text's bytes, and the length of those at the end."""
        out = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.lengths[ids], out=out[1:])
        return out

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, put where ``offsets`` says."""
        shift = np.repeat(self.offsets[ids] - offsets[:-1], self.lengths[ids])
        return self.bytes[np.arange(offsets[-1]) + shift].tobytes()


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def _map_texts(docs: DataFrame, rank_path: str, fields: list[T.StructField], work) -> DataFrame:
    """Run ``work(codec, texts)``, which gives the columns ``fields``, beside each doc_id."""
    with open(rank_path, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped.value)
        for batch in batches:
            for piece in text_pieces(batch):
                columns = work(codec, [t or "" for t in piece["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns], ["doc_id", *(f.name for f in fields)])

    schema = T.StructType([docs.schema["doc_id"], *fields])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every document and the byte offset of each token in its text.

    Returns ``doc_id``, ``ids`` and ``offsets`` (arrays of equal length), one row per input row.
    A null or empty text has no tokens.  Special tokens' strings are ordinary text.
    """
    def work(codec: BytePairCodec, texts: list[str]) -> list[pa.Array]:
        ids = codec.encode(texts)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        offsets = [codec.token_offsets(x)[:-1] for x in ids]
        lists = ((np.concatenate(x) if x else np.zeros(0)) for x in (ids, offsets))
        return [pa.ListArray.from_arrays(ends, pa.array(values.astype(t))) for values, t in zip(lists, (np.int32, np.int64))]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("offsets", T.ArrayType(T.LongType()))]
    return _map_texts(docs, rank_path, fields, work)


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Turn ``ids`` of :func:`encode_texts` back into ``text``; null ids give an empty text."""
    with open(rank_path, "rb") as f:
        shipped = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shipped.value)
        for batch in batches:
            every = (np.array(x or [], np.int64) for x in batch["ids"].to_pylist())
            texts = [codec.decode(ids, codec.token_offsets(ids)).decode("utf-8", "replace") for ids in every]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())])
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``, one row per input row; a null text counts as empty.
    """
    def work(codec: BytePairCodec, texts: list[str]) -> list[pa.Array]:
        ids = codec.encode(texts)
        decoded = (codec.decode(x, codec.token_offsets(x)) for x in ids)
        return [
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
        ]

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
    return _map_texts(docs, rank_path, fields, work)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(read_table(spark, folder, "documents"), path)
