"""Phrases whose words occur together far more often than their parts suggest.

Counting follows the stripes pattern.  The words of a phrase but its last are a prefix,
and each prefix keys a counter of the words that follow it.  Tasks fill such counters
for their own texts, a shuffle brings the counters of a prefix together, and adding them
up word by word gives its stripe.  Stripes hold all that scoring needs: the phrases that
extend a prefix, their counts, which are the totals of the next longer prefixes, and the
largest extension, which tells whether the prefix is only a part of a longer phrase.

Prefixes of one, two and three words take a pass each.  A phrase can only be frequent if
its parts are, so a pass leaves out what the pass before found to be rare.  It knows that
from a bitmap of fixed size: with very many frequent phrases the bitmap fills up and more
rare ones are counted, but no frequent one is lost, and exact counts decide in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.llm.words import bytes_hashes, mix, text_bytes, text_pieces, word_bounds
from tidewater.session import read_table

#: Bits in the bitmap of frequent phrases, and words that a worker reads at once.
BITMAP_BITS = 1 << 24
PIECE_BYTES = 4 << 20
#: Counters that a task adds up before it hands them on.
HELD = 1 << 22
#: Prefixes with a thousandth of all words or more have their stripes cut into this many parts.
PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_BLANK = _BREAK.copy()
_BLANK[[9, 32]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Id of the phrase that ``word`` makes of ``prefix``."""
    return mix(prefix * _STEP + word)


class Words:
    """The words of some texts in order: ``ids`` (by language and lower-cased word) and ``joined``, whether the next word is of the same piece."""

    def __init__(self, piece: pa.RecordBatch) -> None:
        raw, offsets = text_bytes(piece["text"])
        self.starts, self.ends = word_bounds(raw, offsets, _BLANK)
        self.raw = _SMALL[raw]
        langs = piece["lang"].dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], np.uint64)
        owner = np.searchsorted(offsets, self.starts, side="right") - 1
        self.lang = langs.indices.to_numpy()[owner] if len(owner) else owner
        self.ids = np.zeros(0, np.uint64)
        if len(owner):
            self.ids = mix(bytes_hashes(raw, self.starts, self.ends, fold_case=True) ^ salts[self.lang])
        breaks = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(_BREAK[raw], out=breaks[1:])
        at = breaks[self.starts]
        self.joined = np.append((at[1:] == at[:-1]) & (owner[1:] == owner[:-1]), [False] * bool(len(owner)))


def _spoken(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``id`` and its count ``n`` for every word of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, limit=PIECE_BYTES):
                words = Words(piece)
                ids, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
                raw = words.raw.tobytes()
                found = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.langs, pa.string()).take(pa.array(words.lang[first])),
                    pa.array(found, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(counts, pa.int64()),
                ], ["lang", "word", "id", "n"])

    rows = _spoken(docs).mapInArrow(run, "lang string, word string, id bigint, n bigint")
    return rows.groupBy("lang", "word").agg(F.first("id").alias("id"), F.sum("n").alias("n"))


def bitmap(ids: DataFrame) -> np.ndarray:
    """Bitmap of :data:`BITMAP_BITS` bits with one set for each ``id``."""
    slot = F.col("id").bitwiseAND(F.lit(BITMAP_BITS - 1))
    words = ids.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(id & {63} as int))")).alias("bits"))
    made = np.zeros(BITMAP_BITS // 64, np.int64)
    rows = words.toArrow()
    made[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return made.view(np.uint64)


def _listed(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = ids & np.uint64(BITMAP_BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def followers(words: Words, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Prefix and next word wherever a prefix of ``len(bitmaps)`` words goes on and its phrase may be frequent.

    It can only be if the phrase without its last and the one without its first word are.
    """
    n = len(words.ids)
    ids, whole = words.ids, _listed(words.ids, bitmaps[0])
    for length, bits in enumerate(bitmaps[1:], 2):
        m = max(n - length + 1, 0)
        whole = whole[:m] & whole[1 : m + 1] & words.joined[:m]
        ids = extend(ids[:m], words.ids[length - 1 :])
        whole &= _listed(ids, bits)
    length = len(bitmaps)
    m = len(whole) - 1
    at = np.flatnonzero(whole[:-1] & whole[1:] & words.joined[: max(m, 0)])
    return ids[at], words.ids[at + length]


def _add_up(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``n`` of equal pairs; the pairs come back in order."""
    order = np.lexsort((word, prefix))
    prefix, word, n = prefix[order], word[order], n[order]
    first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1]))[: len(prefix)])
    return prefix[first], word[first], np.add.reduceat(n, first) if len(first) else n


def partial_stripes(docs: DataFrame, bitmaps: list[np.ndarray], heavy: np.ndarray) -> DataFrame:
    """Each task's own stripes: ``prefix``, ``part``, and the lists ``words`` and ``counts``."""
    shipped = docs.sparkSession.sparkContext.broadcast((bitmaps, heavy))

    def rows(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = np.where(np.isin(prefix, shipped.value[1]), word % np.uint64(PARTS), np.uint64(0)).astype(np.int32)
        order = np.lexsort((part, prefix))
        prefix, part, word, n = prefix[order], part[order], word[order], n[order]
        first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1]))[: len(prefix)])
        for a in range(0, len(first), 4096):
            cut = first[a : a + 4096]
            end = first[a + 4096] if a + 4096 < len(first) else len(prefix)
            offsets = pa.array(np.append(cut, end) - cut[0], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(prefix[cut].view(np.int64)), pa.array(part[cut]),
                pa.ListArray.from_arrays(offsets, pa.array(word[cut[0] : end].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(n[cut[0] : end])),
            ], ["prefix", "part", "words", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in text_pieces(batch, limit=PIECE_BYTES):
                prefix, word = followers(Words(piece), shipped.value[0])
                held.append(_add_up(prefix, word, np.ones(len(prefix), np.int64)))
                size += len(held[-1][0])
                if size >= HELD:
                    held = [_add_up(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size >= HELD * 3 // 4:
                        yield from rows(*held[0])
                        held, size = [], 0
        if size:
            yield from rows(*_add_up(*map(np.concatenate, zip(*held))))

    return _spoken(docs).mapInArrow(run, "prefix bigint, part int, words array<bigint>, counts array<bigint>")


def merge_stripes(partial: DataFrame, least: int) -> DataFrame:
    """Add up the counters of each prefix.

    Returns per ``prefix`` and ``part`` its ``extensions``: ``phrase``, last ``word`` and count ``n`` of the
    phrases that occur ``least`` times or more.
    """
    def flat(rows: pa.Table) -> tuple[np.ndarray, ...]:
        lists = rows["words"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        stripe = np.repeat(np.cumsum(np.append(False, _changes(rows))), sizes)
        return stripe, lists.flatten().to_numpy(), rows["counts"].combine_chunks().flatten().to_numpy()

    def merged(rows: pa.Table) -> tuple[pa.Table, np.ndarray, tuple[np.ndarray, ...]]:
        stripe, word, n = _add_up(*flat(rows))
        return rows.take(np.append(0, np.flatnonzero(_changes(rows)) + 1)), stripe, (word, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            heads, stripe, (word, n) = merged(pa.concat_tables([held, rows]) if held else rows)
            last = len(heads) - 1
            yield finished(heads.slice(0, last), stripe[stripe < last], word[stripe < last], n[stripe < last])
            # the last stripe may go on in the next batch
            rest = [pa.array([x[stripe == last]], pa.list_(pa.int64())) for x in (word, n)]
            held = pa.table([heads["prefix"][last:], heads["part"][last:], *rest], ["prefix", "part", "words", "counts"])
        if held:
            heads, stripe, (word, n) = merged(held)
            yield finished(heads, stripe, word, n)

    def finished(heads: pa.Table, stripe: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        keep = n >= least
        offsets = np.append(0, np.cumsum(np.bincount(stripe[keep], minlength=len(heads))))
        prefix = heads["prefix"].to_numpy()
        phrase = extend(prefix[stripe[keep]].view(np.uint64), word[keep].view(np.uint64)).view(np.int64)
        entries = pa.StructArray.from_arrays([pa.array(phrase), pa.array(word[keep]), pa.array(n[keep])], ["phrase", "word", "n"])
        return pa.RecordBatch.from_arrays([
            pa.array(prefix), pa.array(heads["part"].to_numpy()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries),
        ], ["prefix", "part", "extensions"])

    return partial.repartition("prefix", "part").sortWithinPartitions("prefix", "part").mapInArrow(
        run, "prefix bigint, part int, extensions array<struct<phrase: bigint, word: bigint, n: bigint>>"
    )


def _changes(rows: pa.Table) -> np.ndarray:
    prefix, part = rows["prefix"].to_numpy(), rows["part"].to_numpy()
    return (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])


def frequent_phrases(docs: DataFrame, words: DataFrame, longest: int, least: int, scratch: Scratch) -> DataFrame:
    """The phrases of 1 to ``longest`` words that occur ``least`` times or more.

    Returns ``lang``, ``words`` (a list), the count ``n``, and ``longer``, the count of the most
    frequent phrase with one more word at the end.
    """
    known = words.where(F.col("n") >= least).select("lang", "id", "word", "n")
    every = words.agg(F.sum("n")).first()[0] or 0
    phrases = scratch.save(known.select("lang", F.col("id").alias("phrase"), F.array("word").alias("words"), "n"), "phrases")
    found, bitmaps = [], []
    for _ in range(1, longest):
        bitmaps.append(bitmap(phrases.select(F.col("phrase").alias("id"))))
        heavy = phrases.where(F.col("n") * 1000 >= every).select("phrase").toArrow()["phrase"].to_numpy().astype(np.int64)
        stripes = scratch.save(merge_stripes(partial_stripes(docs, bitmaps, heavy.view(np.uint64)), least), "stripes")
        largest = stripes.groupBy(F.col("prefix").alias("phrase")).agg(F.max(F.array_max(F.col("extensions.n"))).alias("longer"))
        found.append(phrases.join(largest, "phrase", "left").select("lang", "words", "n", "longer"))
        heads = phrases.select("lang", "phrase", "words")
        longer = (
            stripes.select("prefix", F.explode("extensions").alias("e")).select("prefix", "e.*")
            .join(heads.withColumnRenamed("phrase", "prefix"), "prefix")
            .join(known.select(F.col("id").alias("word"), F.col("word").alias("last")), "word")
        )
        phrases = scratch.save(longer.select("lang", "phrase", F.concat("words", F.array("last")).alias("words"), "n"), "phrases")
    every_length = phrases.select("lang", "words", "n", F.lit(None).cast("bigint").alias("longer"))
    for shorter in found:
        every_length = every_length.union(shorter)
    return every_length


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    Words are lower-cased (ASCII) and never cross one of ``.,;:!?`` or a line end.  A phrase of 2 to
    ``longest`` words that occurs ``a`` >= ``least`` times is cut in two where it is weakest; with
    ``l`` and ``r`` occurrences of the parts its score is 2,000,000 ``a`` / (``l`` + ``r``), rounded
    down.  Phrases found inside a longer one in ``percent`` of their occurrences or more are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; ties go to the more frequent phrase, then in byte order.  Rows without a language count
    as ``und``; null and empty texts have no words, repeated rows count again, other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "collocations", free_shuffles=True)
    words = scratch.save(vocabulary(docs), "vocabulary")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = scratch.save(frequent_phrases(docs, words, longest, least, scratch), "frequent")
    wide = "decimal(38,0)"
    counts = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("f"))
    candidates = phrases.where("size(words) > 1").select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "longer")

    # a frequent phrase around this one implies one with a single word more, at least as frequent
    ends = F.expr("array_join(slice(words, 2, size(words) - 1), ' ')")
    before = candidates.select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("preceded"))
    around = F.coalesce(F.greatest("longer", "preceded"), F.lit(0)).cast(wide)
    free = candidates.join(before, ["lang", "phrase"], "left").where(around * 100 < F.col("a").cast(wide) * percent)

    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')").alias("tail"),
    )
    cuts = cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr(f"cast(a as {wide}) * 2000000 div (cast(l as {wide}) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
    scored = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # the first of each share hold the first of all, so no task ranks a whole language
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    ranked = ranked.where(F.col("rank") <= top).join(sizes, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
