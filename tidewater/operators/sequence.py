"""Ordered scans per key that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; with a hot vehicle, job or container that task holds a large share of the
table.  These helpers split each key's sequence into buckets that follow the
order (a day of event time, a range of log positions) and work in two levels:

1. a small per-(key, bucket) summary, built with an ordinary aggregate that
   Spark combines map-side, and scanned per key (one row per bucket);
2. the rows themselves, windowed per (key, bucket), so a hot key spreads over
   as many tasks as it has buckets.

The results equal a whole-key window exactly, because for every key the bucket
is a non-decreasing function of the order columns and the order is total.
:func:`spread_bucket` leaves keys with few rows in one bucket each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import epoch_micros

#: Rows of one key that a single task may scan in order.
WHOLE_KEY_ROWS = 100_000
#: Keys that may be listed as the ones to spread.
MOST_SPREAD = 1000


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a TIMESTAMP_NTZ: whole ``seconds`` since the epoch."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def position_bucket(pos: Column, width: int) -> Column:
    """Bucket number of an integer log position: ``pos // width``."""
    return F.floor(pos / F.lit(width)).cast("bigint")


def spread_bucket(df: DataFrame, key: str, bucket: Column) -> Column:
    """``bucket`` for keys with many rows in ``df``, and a single bucket for every other key.

    A key with few rows needs no spreading, and its buckets of one or two rows would make the
    summary as large as the rows.  A key has many rows if it holds more than ``WHOLE_KEY_ROWS``
    or a share of ``1 / MOST_SPREAD``.  If that makes more than ``MOST_SPREAD`` keys, all keys are
    spread, so the list of keys stays short however large ``df`` is.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.select(F.sum("_n")).scalar()
    many = per_key.where(F.col("_n") > F.least(F.lit(WHOLE_KEY_ROWS), total / MOST_SPREAD))
    keys = many.limit(MOST_SPREAD + 1).select(F.collect_list(key)).scalar()
    spread = (F.size(keys) > MOST_SPREAD) | F.array_contains(keys, F.col(key))
    return F.when(spread, bucket).otherwise(F.lit(0))


def _struct(cols: Sequence[str], prefix: str) -> Column:
    return F.struct(*[F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(cols)])


def keyed_shift(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    columns: Mapping[str, str],
    exists_as: str | None = None,
    forward: bool = False,
) -> DataFrame:
    """Add the previous (or with ``forward`` the next) row's ``columns`` per key.

    ``columns`` maps source column to output name.  Rows without a neighbour get
    nulls; ``exists_as`` names an optional boolean column telling whether one exists.
    Key columns must be non-null.
    """
    src = list(columns)
    order_cols = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    edge = F.struct(*order_cols, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(src)])
    summary = df.groupBy(*keys, bucket).agg(
        (F.min(edge) if forward else F.max(edge)).alias("_edge")
    )
    over_buckets = Window.partitionBy(*keys).orderBy(bucket)
    neighbour_bucket = (F.lead if forward else F.lag)("_edge").over(over_buckets)
    summary = summary.select(*keys, bucket, neighbour_bucket.alias("_nb"))

    # every bucket has one summary, so this equals an inner join; but Spark can drop
    # an outer join for a later scan that sums up its buckets without the neighbours
    complete = reduce(and_, [F.col(c).isNotNull() for c in (*keys, bucket)])
    joined = df.where(complete).join(summary, [*keys, bucket], "left")
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = (F.lead if forward else F.lag)(_struct(src, "_v")).over(within)
    from_bucket = F.when(
        F.col("_nb").isNotNull(),
        F.struct(*[F.col(f"_nb._v{i}").alias(f"_v{i}") for i in range(len(src))]),
    )
    joined = joined.withColumn("_shift", F.coalesce(inner, from_bucket))
    out = joined
    for i, c in enumerate(src):
        out = out.withColumn(columns[c], F.col(f"_shift._v{i}"))
    if exists_as:
        out = out.withColumn(exists_as, F.col("_shift").isNotNull())
    return out.drop("_nb", "_shift")


def keyed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    columns: Mapping[str, str],
    exists_as: str | None = None,
) -> DataFrame:
    """Previous row's ``columns`` per key in ``order`` (see :func:`keyed_shift`)."""
    return keyed_shift(df, keys, order, bucket, columns, exists_as, forward=False)


def keyed_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    columns: Mapping[str, str],
    exists_as: str | None = None,
) -> DataFrame:
    """Next row's ``columns`` per key in ``order`` (see :func:`keyed_shift`)."""
    return keyed_shift(df, keys, order, bucket, columns, exists_as, forward=True)


def keyed_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    out: str,
) -> DataFrame:
    """Inclusive running sum of ``value`` per key in ``order`` (nulls add nothing)."""
    summary = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, bucket, F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_before")
    )
    joined = df.join(summary, [*keys, bucket])
    running = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.col("_before") + F.coalesce(F.sum(value).over(running), F.lit(0))
    return joined.withColumn(out, total.cast("bigint")).drop("_before")


def keyed_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, out: str
) -> DataFrame:
    """1-based position of each row per key in ``order``."""
    return keyed_running_sum(
        df.withColumn("_one", F.lit(1)), keys, order, bucket, "_one", out
    ).drop("_one")
