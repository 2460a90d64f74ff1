"""Repeated passages, phrases and hard negatives against brute force on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import collocations, hard_negatives, passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_words(docs, width):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for d, w in words:
        for i in range(len(w) - width + 1):
            run = tuple(w[i : i + width])
            first[run] = min(d, first.get(run, d)) if d is not None else first.get(run, float("inf"))
    out = []
    for d, w in words:
        keep = [True] * len(w)
        for i in range(len(w) - width + 1):
            if d is not None and first[tuple(w[i : i + width])] < d:
                keep[i : i + width] = [False] * width
        out.append((d, len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)))
    return sorted(out, key=repr)


def test_passages_match_a_search_of_every_run(spark):
    rng = random.Random(1)
    pool = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randrange(3, 30))] for _ in range(12)]
    docs = [(i * 7 % 101, " ".join(w for _ in range(rng.randrange(6)) for w in rng.choice(pool))) for i in range(100)]
    docs += [(200, None), (201, ""), (202, "ax " * 400), (203, "\tax\n" * 90), (None, docs[0][1]), (204, " ".join(pool[0])), (204, " ".join(pool[0] + pool[1]))]
    docs += [(204, " ".join(pool[0]))]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id bigint, text string, edge int")
    for width in (4, 9):
        got = passages.drop_repeated_passages(frame, width)
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()), key=repr) == kept_words(docs, width)
    assert passages.drop_repeated_passages(frame.limit(0)).count() == 0


def best_phrases(docs, longest, least, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + k] for q, b in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= percent * f[q[i : i + k]]
        }
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 64)
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "中", "of", "the", "x" * 300]
    docs = [(" ".join(rng.choices(words, [5, 5, 3, 1, 1, 6, 6, 1], k=rng.randrange(40))) + rng.choice([".", "\n", " "]), rng.choice(["en", "de", None])) for _ in range(300)]
    docs += [(None, "en"), ("", None), ("new york, city", "und"), ("the of " * 3000, "en")]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "text string, lang string, n int")
    for least, top in ((5, 1000), (20, 7)):
        got = collocations.collocations(frame, 4, least, 80, top).collect()
        assert sorted(tuple(r) for r in got) == best_phrases(docs, 4, least, 80, top)
    assert collocations.collocations(frame.limit(0)).count() == 0


def nearest(rows, anchors, positives, negatives):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    out = []
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i) for i, (_, v) in whole.items() if i != a)
        for score, p in [(s, i) for s, i in scores if whole[i][0] == whole[a][0]][:positives]:
            fits = [(s, i) for s, i in scores if whole[i][0] != whole[a][0] and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FIRST_LOOK", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), (rng.standard_normal(8) + i % 4).tolist()) for i in range(400)]
    rows += [(i, 1, rows[5][2]) for i in range(400, 410)]
    odd = [(500, None, rows[0][2]), (501, 1, None), (502, 1, [float("nan")] * 8), (503, 1, [None] * 8), (504, 1, [1.0]), (None, 1, rows[0][2])]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:3]], "vec_id bigint, label int, embedding array<double>, rank int")
    anchors = frame.where("vec_id % 20 = 0").select("vec_id")
    got = hard_negatives.mine_hard_negatives(frame, anchors)
    assert sorted(tuple(r) for r in got.collect()) == nearest(rows, range(0, 410, 20), 5, 10)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), anchors).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, anchors.where(F.lit(False))).count() == 0
