"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the corpus's words.  A source whose target exceeds
its size repeats: each document enters as many whole times as the target holds,
and the rest of the target is a sample without repeats.  The sample orders the
documents by their random odds divided by their inclusion odds and takes them
from the smallest on until the words of the target are reached.  Inclusion odds grow with the
square root of a document's length: connected text is worth more, and short documents at the
end close the gap to the target.  What the next document in the order would exceed is filled by
later, shorter ones.  The random numbers are hashes of the doc_id, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch
from tidewater.operators.sequence import keyed_running_sum
from tidewater.session import read_table

#: Ranges of the random order for each factor e of a rank; their words are summed before those of single rows.
RANGES_PER_E = 1000
#: Times that the order is gone through; each time, documents too long for what is left of the target are passed over.
PASSES = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in code-point
    order, null last, take ``weights`` in turn and share the total size by them.  No target
    exceeds ``most_copies`` times its source's size; the excess is shared again by weight.
    Adds ``source_no`` and ``target``.

    Sources fill up in the order of limit / weight.  If the first k are full, the others get
    weight * (total - their limits) / (their weights); k is the least number for which that
    fits the next source.  One row per source is scanned, never documents.
    """
    n = len(weights)
    ordered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ordered.select(
        "*",
        F.element_at(F.lit([float(w) for w in weights]), F.col("source_no") % n + 1).alias("_weight"),
        (F.col("source_size") * most_copies).alias("_limit"),
    )
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    rest = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = weighted.withColumn("_rate", left / rest)
    fits = F.when(F.col("_rate") * F.col("_weight") <= F.col("_limit"), F.col("_rate"))
    rated = rated.withColumn("_level", F.first(fits, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("_limit").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")))
    return rated.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, seed: int = 1
) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (both of its source), ``taken`` (words that enter, repeats counted) and ``copies``.  A null
    text has no words; a document without words enters once when its source is wanted at all
    and is never repeated.  The words taken of a source come within a few hundredths of its
    target if it has documents shorter than that.  Rows with equal doc_id and size are interchangeable.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sized = scratch.save(docs.select("doc_id", "source", words.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.save(source_targets(totals, weights, most_copies), "targets").withColumnRenamed("source", "_source")

    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(share).cast("bigint")
    # the odds of a whole source do not change the order: where the target is reached decides how many enter
    inclusion_odds = F.sqrt(F.greatest("size", F.lit(1)))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    rank = chance / (1 - chance) / inclusion_odds
    ranked = rows.select(
        "doc_id", "size", "source_no", "source_size", "target", whole.alias("_whole"), rank.alias("_rank"),
        (F.col("target") - whole * F.col("source_size")).alias("_rest"),
        F.floor(F.ln(rank) * RANGES_PER_E).alias("_range"), F.lit(False).alias("_sampled"),
    )
    for number in range(PASSES):
        # the last document may exceed what is left if more than half of it fits
        beyond = F.col("size") / 2 if number == PASSES - 1 else F.lit(0)
        fits = ~F.col("_sampled") & (F.col("size") > 0) & (F.col("size") - beyond <= F.col("_rest"))
        summed = keyed_running_sum(
            ranked.withColumn("_open", F.when(fits, F.col("size"))),
            ["source_no"], ["_rank", "doc_id", "size"], "_range", "_open", "_upto",
        )
        enters = F.coalesce((F.col("_open") > 0) & (F.col("_upto") - beyond <= F.col("_rest")), F.lit(False))
        summed = scratch.save(summed.withColumn("_enters", enters), "summed")
        filled = summed.groupBy("source_no").agg(F.sum(F.when(F.col("_enters"), F.col("size")).otherwise(0)).alias("_filled"))
        ranked = summed.join(filled, "source_no").select(
            "doc_id", "size", "source_no", "source_size", "target", "_whole", "_rank",
            (F.col("_rest") - F.col("_filled")).alias("_rest"), "_range", (F.col("_sampled") | F.col("_enters")).alias("_sampled"),
        )
    copies = F.when(F.col("size") > 0, F.col("_whole") + F.col("_sampled").cast("bigint")).otherwise((F.col("target") > 0).cast("bigint"))
    return ranked.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_sources` takes it, all columns kept.

    Documents are matched by doc_id; rows that repeat a doc_id all enter as often as the
    one taken least, and rows with a null doc_id enter once.
    """
    copies = mix_sources(docs, weights, most_copies, seed).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("copies").alias("copies"))
    # whole rows in one column, so that no name can clash
    taken = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id", "left")
    repeats = F.array_repeat("row", F.coalesce("copies", F.lit(1)).cast("int"))
    return taken.select(F.explode(repeats).alias("row")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of the ``documents`` table with source weights 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))
