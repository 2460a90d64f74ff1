"""Quality, mixing, sharding, credentials, embeddings and the pipeline."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm import credentials, mixing, quality, sharding, vectors
from tidewater.llm.automata import infer


def test_quality_is_learned_and_holds_on_other_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (6, None), (99, 1)], "doc_id bigint, quality int")
    model = quality.train_classifier(odd_docs, labels)
    scores = [r.score for r in quality.score_quality(odd_docs, model).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(odd_docs, model, 0.0).columns == odd_docs.columns
    assert quality.score_quality(no_docs, quality.train_classifier(no_docs, labels)).count() == 0


def test_targets_share_the_excess_of_full_sources(spark):
    sizes = [("a", 100), ("b", 10), ("c", 1000), (None, 5), ("d", 0)]
    frame = spark.createDataFrame(sizes, "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(frame, (1, 2, 3), 3).collect()}
    # by hand: b (30), null (15) and d (0) are full; a and c share the rest as 1 to 3
    left = 1115 - 30 - 15
    assert got == pytest.approx({"b": 30, None: 15, "d": 0, "a": left / 4, "c": left * 3 / 4})


def test_mix_comes_near_its_targets_and_repeats(spark, real_docs, odd_docs, no_docs):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([1, 20, 60, 3000 if i < 40 else 5]), rng.choice("aaabc")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    once, twice = (sorted(mixing.mix_sources(docs).collect()) for _ in range(2))
    assert once == twice
    taken = {}
    for r in once:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 0.02 * target for target, words in taken.items())
    assert mixing.mix_sources(odd_docs).count() == 9
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_long_documents_are_likelier_to_enter_and_short_ones_fill_the_target(spark):
    # a may fill a third of all; one of its documents holds nearly that much
    rows = [(i, 5000 if i % 10 == 0 else 10, "a") for i in range(2000)]
    docs = [*rows, (5000, 1_200_000, "a"), (5001, 1_500_000, "b")]
    docs = spark.createDataFrame(docs, "doc_id bigint, n int, source string").selectExpr("doc_id", "repeat('w ', n) AS text", "source")
    mixed = [r for r in mixing.mix_sources(docs).collect() if r.doc_id != 5001]
    target = mixed[0].target
    assert abs(sum(r.taken for r in mixed) - target) <= 0.001 * target

    even = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', IF(id % 4 < 2, 400, 10)) AS text", "IF(id % 2 = 0, 'a', 'b') AS source")
    sampled = [r for r in mixing.mix_sources(even).collect() if r.target < r.source_size]
    share = {n: sum(r.copies for r in sampled if r.size == n) / sum(r.size == n for r in sampled) for n in (10, 400)}
    assert 0.1 < share[10] < share[400] - 0.1 < 0.9


def test_a_source_that_is_taken_whole_is_summed_in_many_ranges(spark, monkeypatch):
    summed, inner = [], mixing.keyed_running_sum
    monkeypatch.setattr(mixing, "keyed_running_sum", lambda rows, *args: summed.append(rows) or inner(rows, *args))
    docs = spark.range(2000).selectExpr("id AS doc_id", "'some words' AS text", "'a' AS source")
    assert {r.copies for r in mixing.mix_sources(docs).collect()} == {1}
    assert max(r["count"] for r in summed[0].groupBy("_range").count().collect()) < 20


def test_one_more_shard_takes_rows_only_into_itself(real_docs, odd_docs, no_docs):
    keys = np.random.default_rng(1).integers(0, 2**63, 20000).astype(np.uint64)
    for n in (1, 2, 8, 31):
        before, after = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert set(after[before != after]) <= {n}
        assert abs((before != after).mean() - 1 / (n + 1)) < 0.02
        assert np.bincount(before, minlength=n).min() > 0.8 * len(keys) / n
    rows = sharding.assign_shards(real_docs, 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    odd = sharding.assign_shards(odd_docs, 4).collect()
    assert len(odd) == 9 and len({(r.shard, r.slot) for r in odd}) == 9
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_automaton_generalises_over_its_examples():
    rng = random.Random(2)
    codes = ["A9" * rng.randrange(3, 12) for _ in range(300)]
    learned = infer(codes)
    assert learned.log_likelihood("A9" * 14, 2) > learned.log_likelihood("AA99" * 7, 2) + 10


def test_fixed_credentials_and_learned_formats(spark, no_docs):
    # all credentials here are made up for the test
    rng = random.Random(4)
    texts = [f"some words token = \"{rng.getrandbits(160):040x}\" and aVeryLongOrdinaryWordHere{i}" for i in range(200)]
    texts += ["token: token=\"abcxyzabcxyzabcxyz\" x", "AKIAABCDEFGHIJKLMN1 PassWord:'0123456789ab'", None, "", "é deadbeefdeadbeef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = credentials.learn_formats(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_credentials(docs, model).collect()}
    assert got[0][:2] == [("assign", 11, 60), ("hex", 20, 60)]
    # a value that is too short uses up its text: no second match begins inside it
    assert [s for s in got[200] if s[0] != "format"] == []
    assert got[201] == [("access", 0, 19), ("assign", 20, 42)]
    assert got[202] == got[203] == [] and got[204] == [("hex", 2, 18)]
    assert credentials.find_credentials(no_docs, credentials.learn_formats(no_docs)).count() == 0


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + rng.standard_normal(16) * 0.12).tolist()) for i in range(400)]
    rows += [(500, rows[0][1]), (501, None), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] + [1.0] * 15), (505, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame).collect()}
    x = np.array([v for _, v in rows[:401]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    ids = [i for i, _ in rows[:401]]
    assert [got[i].n_links for i in ids] == (close.sum(axis=1) - 1).tolist()
    low = np.arange(401)
    for _ in range(50):
        low = np.array([low[row].min() for row in close])
    assert [got[i].component_id for i in ids] == [ids[k] for k in low]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(501, 506))


def test_blocks_of_a_large_bucket_count_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rng = np.random.default_rng(7)
    rows = [(i, (np.ones(8) + rng.standard_normal(8) * 0.01).tolist()) for i in range(50)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(49, 0)}


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert "ids" in corpus_pipeline.STAGES[-1][1](spark, docs, folder).columns
