"""Pre-tokens, byte-level BPE and token files against the public libraries and exact round trips."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import byte_bpe, token_files
from tidewater.llm.pretokens import pretoken_starts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_pretokens_match_the_pattern():
    rng = random.Random(1)
    pattern = regex.compile(SPLIT)
    for _ in range(800):
        texts = ["".join(rng.choice("ab1'stremvld  \n\t\xa0.!é中́") for _ in range(rng.choice([0, 1, 3, 40, 200]))) for _ in range(3)]
        starts = np.cumsum([0, *map(len, texts)])
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        want = [starts[i] + m.start() for i, t in enumerate(texts) for m in pattern.finditer(t)]
        assert pretoken_starts(points, starts[:-1]).tolist() == want


def test_ids_equal_the_library_and_decode_to_the_text(real_docs, odd_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = real_docs.select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10**6, "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = byte_bpe.encode_texts(docs, path)
    for r in encoded.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert len(r.offsets) == len(r.ids) and (not r.ids or r.offsets[0] == 0)
    assert {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, path).collect()} == texts
    for r in byte_bpe.round_trip_digests(docs, path).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_long_words_merge_like_short_ones(vocabularies):
    with open(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = byte_bpe.BytePairCodec(f.read())
    text = "ab" * 20000
    (ids,) = codec.encode([text])
    assert codec.decode(ids, codec.token_offsets(ids)) == text.encode()


def test_token_files_hold_every_document_in_order(spark, real_docs, vocabularies, scratch):
    special = spark.createDataFrame([(10**6, "a <|endoftext|> b"), (10**6 + 1, None), (10**6 + 2, "!!! !")], "doc_id bigint, text string")
    docs = real_docs.select("doc_id", "text").union(special)
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, scratch, path, length=64, file_docs=40)
    got = {r.doc_id: r for r in token_files.read_token_files(manifest, scratch).collect()}
    tokenizer, at = Tokenizer.from_file(path), 0
    for r in sorted(docs.collect()):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert sum(r.n_ids for r in manifest.collect()) == at


def test_token_files_of_no_documents(no_docs, vocabularies, scratch):
    manifest = token_files.write_token_files(no_docs, scratch, os.path.join(vocabularies, "byte_bpe_50k.json"))
    assert token_files.read_token_files(manifest, scratch).count() == 0
