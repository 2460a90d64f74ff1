"""Empty tables, clashing names, repeated ids and very regular words."""

import os
import random

import corpus_pipeline
import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, credentials, exact_dedup, mixing, near_dedup, vectors
from tidewater.llm.words import word_hashes


def regular_word(letters, size=2048, first=0):
    """The letters in the order of the parity of ones in each place's number."""
    return "".join(letters[(i.bit_count() + first) % 2] for i in range(size))


def test_long_regular_words_keep_their_own_ids():
    words = [regular_word("ab"), regular_word("ab", first=1)]
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes, _ = word_hashes(raw, np.array([0, len(raw)]), fold_case=True)
    assert len(set(hashes.tolist())) == 2
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = byte_bpe.BytePairCodec(f.read())
    library = tiktoken.Encoding("own", pat_str=r"\p{L}+", mergeable_ranks=codec.cache.ranks, special_tokens={})
    assert [x.tolist() for x in codec.encode(words)] == [library.encode_ordinary(w) for w in words]


def test_empty_tables_pass_every_stage(spark, no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == exact_dedup.drop_duplicates(no_docs).count() == 0
    assert near_dedup.drop_near_duplicates(no_docs).count() == mixing.take_mix(no_docs).count() == 0


def test_pipeline_runs_on_an_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_names_and_ids_that_clash_lose_no_text(spark):
    rows = [(1, "one text here", "a", 1), (1, "another text", "a", 2), (2, "one text here", "a", 3), (2, "a third text", "a", 4), (3, "alone", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _digest int").withColumn("_copies", F.lit(7))
    texts = {r[1] for r in rows}
    for kept in (exact_dedup.drop_duplicates(docs), near_dedup.drop_near_duplicates(docs)):
        assert kept.columns == docs.columns
        assert {r.text for r in kept.collect()} == texts
    assert exact_dedup.drop_duplicates(docs).count() == 4
    assert mixing.take_mix(docs).columns == docs.columns


def test_unlabelled_secrets_of_a_labelled_format_are_found(spark):
    # all credentials here are made up for the test
    rng = random.Random(5)

    def secret():
        return "-".join("".join(rng.choices("ABCDEFGHJK", k=4)) + "".join(rng.choices("0123456789", k=3)) for _ in range(4))

    ordinary = ["internationalisation", "report-2024-final", "chapter12section", "Donaudampfschifffahrt"]
    texts = [f"token = {secret()} and {rng.choice(ordinary)}" for _ in range(300)] + [f"see {secret()} or {rng.choice(ordinary)}" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.spans for r in credentials.find_credentials(docs, credentials.learn_formats(docs)).collect()}
    assert all([(s.kind, s.start, s.end) for s in found[i]] == [("format", 4, 35)] for i in range(300, 400))
    assert all([s.kind for s in found[i]] == ["assign"] for i in range(300))


def test_longer_keys_come_with_more_tables():
    plans = [vectors.hash_plan(n, 0.95) for n in (1000, 10**6, 10**9)]
    assert plans[0] == (21, 10) and plans[0][1] < plans[1][1] < plans[2][1]
    for tables, bits in plans:
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** tables < 0.0003
