"""Session-level helpers: table loading, scratch locations and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their own tables, ledgers and streaming checkpoints below it,
    because every executor and a restarted driver must see them.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(_CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """Path of a new folder for one run of ``job`` below the shared folder; its first writer creates it."""
    return f"{shared_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Session settings these jobs are designed for on a large cluster: adaptive
#: execution (coalesces small shuffle partitions, splits skewed join partitions,
#: switches to broadcast only below the size threshold), RocksDB state for the
#: streaming jobs' keyed state, scan splits small enough that parsing text keeps every core busy, and micro-second timestamps in Parquet so row-group
#: statistics stay usable.  ``spark.sql.shuffle.partitions`` should be sized so
#: a partition is a few hundred megabytes at the data's scale.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`SCALE_CONF` to a session builder."""
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    return builder
