"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in the order of their doc_id, an end id closes each, and the
ids fill sequences of a fixed length.  A file holds record batches of fixed-size
lists, so the i-th sequence of a memory-mapped file is a slice at a known place:
``tokens`` and ``mask`` (false where the last sequence of a file is padded).
``doc_ids`` and ``begins`` name the documents that begin in a sequence and where.

Tasks own doc_id ranges and write one file each under a temporary name, then rename
it.  A repeated or lost task therefore leaves one whole file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.byte_bpe import CACHE_WORDS, encode_by_words
from tidewater.llm.scratch import Scratch
from tidewater.llm.words import PIECE_BYTES, text_pieces
from tidewater.session import read_table

#: Sequences in one record batch.
BATCH_SEQUENCES = 256


class CachedTokenizer:
    """A tokenizer file that remembers the ids of words.

    Byte-level vocabularies encode pre-tokens one by one, so remembered ids equal those of the
    whole text.  Texts with special tokens, and other kinds of vocabularies, go to the library
    as they are.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        kind = repr(self.tokenizer.pre_tokenizer)
        self.by_word = (
            kind.startswith("ByteLevel(") and "add_prefix_space=False" in kind and "use_regex=True" in kind
            and self.tokenizer.normalizer is None and self.tokenizer.truncation is None
        )
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0] if self.by_word else None
        # words of the last stretch of texts and of the one before it
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        done = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in done]

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of pre-tokens other than blanks, encoded as the lines of one text.

        No such pre-token holds a line break, so the ids of the breaks tell them apart.
        """
        ids = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids
        packed = np.array(ids, self.dtype)
        size, data = self.dtype.itemsize, packed.tobytes()
        breaks = np.flatnonzero(packed == self.line_break) * size
        for a, b in zip([0, *(breaks + size).tolist()], [*breaks.tolist(), len(data)]):
            yield data[a:b]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens around them."""
        whole = [i for i, t in enumerate(texts) if not self.by_word or any(s in t for s in self.special)]
        apart = dict(zip(whole, self._library([texts[i] for i in whole])))
        rest = encode_by_words(["" if i in apart else t for i, t in enumerate(texts)], self._remembered, self.dtype)
        return [np.frombuffer(apart[i], self.dtype) if i in apart else ids for i, ids in enumerate(rest)]

    def _remembered(self, words: list[str]) -> list[bytes]:
        """Ids of distinct pre-tokens, after learning those not met before."""
        if len(self.known) > CACHE_WORDS // 2:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, words))
        lost = [i for i, ids in enumerate(found) if ids is None]
        new: list[int] = []
        for i in lost:
            if (ids := self.older.get(words[i])) is None:
                new.append(i)
            else:
                found[i] = self.known[words[i]] = ids
        for blank, learn in ((True, self._library), (False, self._words)):
            if here := [i for i in new if words[i].isspace() == blank]:
                for i, ids in zip(here, learn([words[i] for i in here])):
                    found[i] = self.known[words[i]] = ids
        return found


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> CachedTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedTokenizer(definition)


class SequenceWriter:
    """Packs documents into the sequences of one file."""

    def __init__(self, sink, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype = length, dtype
        ids = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([
            ("tokens", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("begins", pa.list_(pa.int32())),
        ])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.documents: list[tuple[int | None, int]] = []
        self.held = self.written = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document."""
        self.documents.append((doc_id, self.held))
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._flush(self.held // self.length)

    def _flush(self, sequences: int) -> None:
        size = sequences * self.length
        ids = np.concatenate([np.zeros(0, self.dtype), *self.parts])
        real, rest = ids[:size], ids[size:]
        tokens = np.zeros(size, self.dtype)
        tokens[: len(real)] = real
        here = [d for d in self.documents if d[1] < size]
        places = np.array([at for _, at in here], np.int64)
        bounds = np.searchsorted(places, np.arange(sequences + 1) * self.length).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(real)), self.length),
            pa.ListArray.from_arrays(bounds, pa.array([d for d, _ in here], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array((places % self.length).astype(np.int32))),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema), None)
        self.written += len(real)
        self.documents = [(d, at - size) for d, at in self.documents[len(here) :]]
        self.parts, self.held = [rest], len(rest)

    def close(self) -> int:
        """Pad the last sequence, end the file, and return how many ids it holds."""
        if self.held:
            self._flush(-(-self.held // self.length))
        self.file.close()
        return self.written


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, length: int = 2048, file_docs: int = 20_000
) -> DataFrame:
    """Encode ``docs`` into Arrow files below ``folder``, which every executor must reach.

    Returns the manifest: ``file``, ``first`` (ids in all files before it) and ``n_ids``.  A file
    covers a range of about ``file_docs`` doc_ids.  Documents with a null doc_id come
    first, and a null text gives just the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shipped.value)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name, partial = f"tokens-{part:06d}.arrow", f"{root}/_writing-{uuid.uuid4().hex}"
        end = np.array([end_id], tokenizer.dtype)
        with store.open_output_stream(partial) as sink:
            out = SequenceWriter(sink, length, tokenizer.dtype)
            for batch in batches:
                for piece in text_pieces(batch, limit=PIECE_BYTES * 2):
                    texts = [t or "" for t in piece["text"].to_pylist()]
                    for doc_id, ids in zip(piece["doc_id"].to_pylist(), tokenizer.encode(texts)):
                        out.add(doc_id, np.concatenate([ids, end]))
            n = out.close()
        store.move(partial, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "n_ids": [n]})

    ranges = docs.select("doc_id", "text").repartitionByRange(docs.count() // file_docs + 1, "doc_id")
    files = ranges.sortWithinPartitions("doc_id").mapInArrow(write, "file string, n_ids bigint")
    manifest = Scratch(docs.sparkSession, "token-files").save(files, "manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"), "n_ids")


def read_documents(source, first: int = 0) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """The documents of one open file: doc_id, place of the first id counted from ``first``, ids."""
    reader = pa.ipc.open_file(source)
    doc_id, start, parts = None, first, []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        tokens = batch["tokens"].flatten().to_numpy()
        tokens = tokens[: batch["mask"].flatten().true_count]
        length = batch.schema.field("tokens").type.list_size
        row = np.repeat(np.arange(batch.num_rows), batch["begins"].value_lengths().to_numpy())
        begins = (row * length + batch["begins"].flatten().to_numpy()).tolist()
        at = 0
        for next_id, begin in zip(batch["doc_ids"].flatten().to_pylist(), begins):
            parts.append(tokens[at:begin])
            if ids := sum(map(len, parts)):
                yield doc_id, start, np.concatenate(parts)
            doc_id, start, at, parts = next_id, start + ids, begin, []
        parts.append(tokens[at:])
    if sum(map(len, parts)):
        yield doc_id, start, np.concatenate(parts)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files of a manifest back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for file, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                with store.open_input_file(f"{root}/{file}") as source:
                    rows = [(d, s, len(x), zlib.crc32(x.astype("<u4").tobytes())) for d, s, x in read_documents(source, first)]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    # one task for each file; by default the short list of files would end up in a single one
    files = manifest.repartition(max(manifest.count(), 1), "file")
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files in the shared folder and read them back.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = Scratch(spark, "token-files").path("ids")
    manifest = write_token_files(read_table(spark, folder, "documents"), target, path)
    return read_token_files(manifest, target)
