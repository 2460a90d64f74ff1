"""Writers: Parquet landing, outboxes, versioned snapshots, keyed merges and JDBC.

Each writer is a plain Spark write with a repeatable outcome, so a task or stage
retry, or a rerun of the whole job, leaves the same data behind:

* outbox appends insert only keys not yet present (``left_anti`` join);
* snapshots go to a new ``version=N`` folder, never over the data being read;
* keyed merges write the hash buckets a batch touches to new folders, which one
  small file written last makes visible;
* JDBC full loads truncate and reload a table whose DDL was created up front.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COL = "_bucket"
_STATE_SCHEMA = (
    "buckets int, schema string, folders map<int,string>, parts map<int,array<struct<merges:int,folder:string>>>"
)
_WRITE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the Parquet files directly in ``path``."""
    fs, p = _fs(spark, path)
    sizes = [s.getLen() for s in fs.listStatus(p) if s.getPath().getName().endswith(".parquet")]
    return len(sizes), sum(sizes)


# ---------------------------------------------------------------- parquet


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as Parquet (optionally partitioned) and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


@contextmanager
def files_up_to(spark: SparkSession, max_file_kb: int) -> Iterator[None]:
    """Within this block, rebalanced writes make files of at most ``max_file_kb``.

    Adaptive execution splits and merges write tasks by the bytes it measured in the shuffle.
    Those are uncompressed columns in fast compression, so the Parquet files are smaller still.  It
    may add a fifth to the size it is told.
    """
    before = spark.conf.get(_WRITE_SIZE, None)
    spark.conf.set(_WRITE_SIZE, f"{max(max_file_kb * 1024 * 4 // 5, 1)}b")
    try:
        yield
    finally:
        spark.conf.unset(_WRITE_SIZE) if before is None else spark.conf.set(_WRITE_SIZE, before)


def write_landing(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_file_kb: int = 512000,
    compression: str = "gzip",
) -> str:
    """Land ``df`` as compressed Parquet with column statistics and a file-size cap.

    The rows of a partition folder are brought together first and spread over as many
    writers as their bytes need, so neither many tasks nor one large row make many small
    files.  What one input task holds for a folder stays in one file: keep
    ``spark.sql.files.maxPartitionBytes`` below the cap.

    Partitions are replaced dynamically: a rerun overwrites only the partition
    folders it writes and leaves all others in place.
    """
    with files_up_to(df.sparkSession, max_file_kb):
        (
            df.hint("rebalance", *[F.col(c) for c in partition_by])
            .write.mode("overwrite")
            .option("compression", compression)
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.enable.statistics", "true")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    return path


# ---------------------------------------------------------------- outbox


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Existing entries are never changed and a rerun on the same input adds
    nothing.  The existing keys are read before the job writes, and files are
    committed only when the job ends, so a retried task sees the same keys.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    if path_exists(spark, path):
        seen = spark.read.parquet(path).select(*key).distinct()
        fresh = fresh.join(seen, list(key), "left_anti")
    fresh.write.mode("append").parquet(path)


# ---------------------------------------------------------------- versions


def _version_name(n: int) -> str:
    return f"version={n:010d}"


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version below ``base`` (marked by ``_SUCCESS``)."""
    names = sorted(d for d in list_dirs(spark, base) if d.startswith("version="))
    for name in reversed(names):
        if path_exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version below ``base`` and return its path."""
    spark = df.sparkSession
    names = [d for d in list_dirs(spark, base) if d.startswith("version=")]
    n = 1 + max((int(d.split("=", 1)[1]) for d in names), default=0)
    path = f"{base}/{_version_name(n)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version below ``base``, or None when there is none."""
    path = current_version(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


# ---------------------------------------------------------------- keyed merge


def key_bucket(key: Sequence[str], buckets: int) -> Column:
    """Hash bucket of a key; a merge target keeps one folder of rows for each."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _merge_state(spark: SparkSession, target: str) -> Row | None:
    """The newest committed state of a merge target: bucket count, schema and parts of each bucket."""
    state = read_current(spark, f"{target}/state", _STATE_SCHEMA)
    return None if state is None else state.first()


def _parts(state: Row) -> dict[int, list]:
    """Parts of each bucket, oldest first, as pairs of the number of merges in a part and its folder."""
    if state["parts"] is None:  # written when a bucket was always one folder
        return {b: [(1, folder)] for b, folder in state["folders"].items()}
    return {b: [tuple(p) for p in parts] for b, parts in state["parts"].items()}


def merge_table_exists(spark: SparkSession, target: str) -> bool:
    """Whether a merge into ``target`` has ever been completed."""
    return current_version(spark, f"{target}/state") is not None


def _read_folders(spark: SparkSession, target: str, state: Row, folders: Iterable[str]) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(state["schema"]))
    paths = [f"{target}/{f}" for f in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into(
    target: str,
    batch: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
    gradual: bool = False,
) -> None:
    """Merge ``batch`` into the keyed Parquet table at ``target``.

    ``resolve`` reduces a frame holding old and new rows to the surviving rows of
    each key.  Only the hash buckets the batch touches are read and rewritten, so a
    small batch costs little against a large table.  They go to a new folder, and
    one small state file written last makes them visible: a merge that stops midway
    changes nothing, and readers of the state before it keep their files.  Those
    superseded files stay until :func:`superseded_folders` are removed.

    Many merges that each touch all buckets would rewrite the whole table every time.
    With ``gradual`` a bucket may have several parts.  A merge adds one and takes in only
    those that hold no more merges than it does, so after n merges a row has been written
    about log2(n) times.  :func:`read_merged` then needs ``resolve`` too.

    The table remembers its bucket count.  A merge with another count rewrites the
    whole table into the new buckets.  A large bucket is written by several tasks.
    """
    spark = batch.sparkSession
    state = _merge_state(spark, target)
    kept: dict[int, list] = {}
    merges: dict[int, int] = {}
    rows = batch
    if state is not None:
        old = _parts(state)
        if state["buckets"] == buckets and gradual:
            kept = {b: list(parts) for b, parts in old.items()}
            for b, parts in kept.items():
                merges[b] = 1
                while parts and parts[-1][0] <= merges[b]:
                    merges[b] += parts.pop()[0]
        elif state["buckets"] == buckets:
            # at most one number for each bucket
            touched = {r[0] for r in batch.select(key_bucket(key, buckets)).distinct().collect()}
            kept = {b: parts for b, parts in old.items() if b not in touched}
        taken = [folder for b, parts in old.items() for _, folder in parts[len(kept.get(b, [])):]]
        if taken:
            rows = _read_folders(spark, target, state, taken).select(*batch.columns).unionByName(batch)
    merged = resolve(rows)
    folder = f"data/{uuid.uuid4().hex}"
    (
        merged.withColumn(BUCKET_COL, key_bucket(key, buckets)).hint("rebalance", F.col(BUCKET_COL))
        .write.partitionBy(BUCKET_COL).parquet(f"{target}/{folder}")
    )
    prefix = f"{BUCKET_COL}="
    for name in list_dirs(spark, f"{target}/{folder}"):
        if name.startswith(prefix):
            b = int(name.removeprefix(prefix))
            kept[b] = [*kept.get(b, []), (merges.get(b, 1), f"{folder}/{name}")]
    # one partition: each one would start a Python task of its own
    new_state = spark.sparkContext.parallelize([(buckets, merged.schema.json(), None, kept)], 1)
    write_version(spark.createDataFrame(new_state, _STATE_SCHEMA), f"{target}/state")


def read_merged(
    spark: SparkSession, target: str, resolve: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The rows of a merge target as of its last completed merge.

    A table with ``gradual`` merges is read with the ``resolve`` that they were given.
    """
    state = _merge_state(spark, target)
    if state is None:
        raise FileNotFoundError(f"no merge into {target} has been completed")
    parts = _parts(state).values()
    rows = _read_folders(spark, target, state, [folder for p in parts for _, folder in p])
    if all(len(p) <= 1 for p in parts):
        return rows
    if resolve is None:
        raise ValueError(f"{target} has rows that are still to be merged: pass resolve")
    return resolve(rows).select(*rows.columns)


def superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """Bucket folders of a merge target that its current state does not use.

    They serve readers that started before the last merge, or come from a merge that is
    running or has stopped; remove them when there is none of these.
    """
    state = _merge_state(spark, target)
    used = {folder for parts in _parts(state).values() for _, folder in parts} if state else set()
    found = [
        f"data/{merge}/{bucket}"
        for merge in list_dirs(spark, f"{target}/data") for bucket in list_dirs(spark, f"{target}/data/{merge}")
    ]
    return [f"{target}/{f}" for f in found if f not in used]


# ---------------------------------------------------------------- jdbc


def _connect(spark: SparkSession, url: str, props: dict | None):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def jdbc_execute(spark: SparkSession, url: str, statements: Sequence[str], props: dict | None = None) -> None:
    """Run DDL or DML statements over one JDBC connection opened by the driver."""
    conn = _connect(spark, url, props)
    try:
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        st.close()
    finally:
        conn.close()


def jdbc_transaction(spark: SparkSession, url: str, statements: Sequence[str], props: dict | None = None) -> None:
    """Run DML statements so that all of them take effect at once, or none if one fails."""
    conn = _connect(spark, url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_create_table(spark: SparkSession, url: str, table: str, ddl: str) -> None:
    """Run ``ddl`` unless the database already has ``table``."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        exists = conn.getMetaData().getTables(None, None, table, None).next()
    finally:
        conn.close()
    if not exists:
        jdbc_execute(spark, url, [ddl])


def jdbc_full_load(
    df: DataFrame,
    url: str,
    table: str,
    props: dict | None = None,
    batchsize: int = 10000,
    max_connections: int = 8,
) -> None:
    """Replace all rows of an existing JDBC table with ``df``, keeping its DDL.

    Uses truncate-and-insert, so declared types, NOT NULL columns and the primary
    key survive.  Rerunning after a failure reaches the same final rows.  At most
    ``max_connections`` tasks write at once, so a large cluster does not flood the
    database with connections; the shuffle before them leaves the query itself as wide as it is.
    """
    (
        df.repartition(max_connections).write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batchsize)
        .option("numPartitions", max_connections)
        .options(**(props or {}))
        .save()
    )


def jdbc_replace_rows(
    df: DataFrame, url: str, table: str, types: Mapping[str, str], key: str, props: dict | None = None, max_connections: int = 8
) -> None:
    """Replace all rows of ``table`` in one step.  ``types`` has its columns and their types, ``key`` its primary key.

    The rows are first loaded into a staging table beside it.  One transaction then swaps the contents, so
    readers see the old rows or the new ones, never a mixture, and a load that fails leaves the old ones.
    """
    spark = df.sparkSession
    declared = ", ".join(f'"{c}" {t}{" NOT NULL" if c == key else ""}' for c, t in types.items())
    jdbc_create_table(spark, url, table, f'CREATE TABLE {table} ({declared}, PRIMARY KEY ("{key}"))')
    staging = f"{table}_NEXT"
    jdbc_full_load(df.select(*types), url, staging, props, max_connections=max_connections)
    # the staging table has the types that Spark gives its columns
    columns, cast = ", ".join(f'"{c}"' for c in types), ", ".join(f'CAST("{c}" AS {t})' for c, t in types.items())
    jdbc_transaction(spark, url, [
        f"DELETE FROM {table}", f"INSERT INTO {table} ({columns}) SELECT {cast} FROM {staging}", f"DELETE FROM {staging}",
    ], props)


def jdbc_read(spark: SparkSession, url: str, table: str, props: dict | None = None) -> DataFrame:
    """Read a whole JDBC table."""
    return (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .options(**(props or {})).load()
    )
