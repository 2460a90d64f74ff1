"""Intermediate tables of one operator run, kept in the shared checkpoint folder.

A written table cuts the lineage: a lost executor costs only its running tasks.
It also gives the next join fresh statistics, so adaptive execution can split a
skewed side or broadcast a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of its own below the shared folder, for one run of ``job``.

    With ``free_shuffles`` the shuffle files behind a table go as soon as the table is written.
    Without it they stay until the driver collects its garbage.
    """

    def __init__(self, spark: SparkSession, job: str, free_shuffles: bool = False) -> None:
        self.spark = spark
        self.free_shuffles = free_shuffles
        self.root = run_dir(spark, job)
        self._count = 0

    def path(self, name: str) -> str:
        """A new path for ``name``; no two calls give the same one."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back from the written files."""
        path = self.path(name)
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, str(self.free_shuffles or before == "true").lower())
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that :meth:`save` of this object wrote and nothing reads any more."""
        path = getattr(saved, "scratch_path", "")
        if path.startswith(f"{self.root}/"):
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def rows_that_may_match(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Drop most rows whose ``column`` is not in ``ids`` (one bigint column), without a shuffle of ``rows``.

    The ids are hashed into a bitmap of 2**23 bits, kept as at most 2**17 words, so what is
    broadcast has a fixed size.  Every row with a listed id stays; of the others, as many as the
    bitmap is full.  A join must follow to drop those.
    """
    name = ids.columns[0]

    def place(c: str) -> Column:
        return F.xxhash64(F.col(c).cast("bigint")).bitwiseAND(F.lit(2**17 - 1))

    words = ids.groupBy(place(name).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(cast({name} as bigint)), 58) as int))")).alias("_bits")
    )
    marked = rows.withColumn("_word", place(column)).join(F.broadcast(words), "_word")
    bit = F.expr(f"shiftrightunsigned(_bits, cast(shiftrightunsigned(xxhash64(cast({column} as bigint)), 58) as int)) & 1L")
    return marked.where(bit == 1).select(rows.columns)
