"""Exact, near and line de-duplication against brute force on small rows."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import fence
from tidewater.llm import exact_dedup, near_dedup
from tidewater.llm.graph import connected_components
from tidewater.llm.scratch import Scratch


def components(nodes, links):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        above, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return row[-1]


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    edges = spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert got == components({n for link in links for n in link}, links)
    empty = connected_components(edges.limit(0), Scratch(spark, "test"))
    assert empty.count() == 0


def test_exact_groups_of_odd_rows(odd_docs):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.duplicate_groups(odd_docs).collect()}
    by_id = {k[0]: r for k, r in rows.items()}
    assert (by_id[2].keep_id, by_id[2].group_size, by_id[2].kept) == (1, 3, False)
    assert by_id[None].keep_id == 1 and not by_id[None].kept
    assert (by_id[4].keep_id, by_id[3].kept) == (3, True)
    assert by_id[6].group_size == 2 and by_id[6].kept
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 5, 6, 8]


def test_exact_groups_match_plain_grouping_at_any_bucket_size(real_docs):
    normal = {r.doc_id: re.sub(r"[ \t-\r]+", " ", r.text or "") for r in real_docs.collect()}
    first = {}
    for doc_id in sorted(normal):
        first.setdefault(normal[doc_id], doc_id)
    for capacity in (3, 1000):
        got = {r.doc_id: r.keep_id for r in exact_dedup.duplicate_groups(real_docs, capacity).collect()}
        assert got == {d: first[t] for d, t in normal.items()}


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.range(64).select(F.shiftleft("id", exact_dedup.KEY_BITS - 6).alias("key"))
    made = exact_dedup.build_directory(entries, 10)
    load = [r.n for r in entries.groupBy(made.bucket(F.col("key"))).agg(F.count("*").alias("n")).collect()]
    assert max(load) <= 10 and sum(load) == 64 and len(made.slots) == 1 << made.depth


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    size = min(width, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(50)}"
        rows.append((i, " ".join(words[: rng.choice([60, 60, 58, 3, 1])])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = {i: shingles(t, 2) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs, width=2).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    want = components(sets, links)
    assert sum(got[i].component_id != want[i] for i in sets) <= 1
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("block", [1024, 16])
def test_copies_that_only_match_their_original_stay_one_group(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(8)
    original = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(300):
        words = list(original)
        # the original has a doc_id in the middle, so that no bucket has it as its smallest
        for at in rng.sample(range(2, 98, 2), 4 if i != 150 else 0):
            words[at] = f"n{i}-{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.near_duplicate_groups(docs, width=2).collect()
    assert sum(r.component_id != 0 for r in got) <= 1


def test_near_groups_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(odd_docs, width=2).collect()}
    assert (got[2].component_id, got[2].kept, got[3].n_shingles, got[5].n_shingles) == (1, False, 0, 1)
    assert got[3].kept and got[4].kept and got[None].kept and got[None].component_id is None
    assert near_dedup.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0
