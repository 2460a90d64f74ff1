"""Keeping lake folders fast to read: many small files become few large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tidewater.sources import sinks

#: Part of the size limit that files are meant to fill.
FILL = 0.8


def compact_folder(spark: SparkSession, folder: str, max_file_kb: int = 512000) -> bool:
    """Rewrite the newest version below ``folder`` in as few files of ``max_file_kb`` as hold it.

    The files go to a new version, which readers see once it is complete, so they find
    every row exactly once at any time; a run that stops leaves the old version current.
    Returns whether there was anything to merge.
    """
    current = sinks.current_version(spark, folder)
    if current is None:
        return False
    files, size = sinks.data_files(spark, current)
    # rows are dealt out by number, so files get some room for uneven ones
    wanted = max(1, math.ceil(size / (max_file_kb * 1024 * FILL)))
    if files <= wanted:
        return False
    sinks.write_version(spark.read.parquet(current).repartition(wanted), folder)
    return True


def compact(spark: SparkSession, folders: Sequence[str], max_file_kb: int = 512000, parallel: int = 8) -> list[str]:
    """Compact each folder, up to ``parallel`` at a time; returns those that were rewritten."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = pool.map(lambda folder: compact_folder(spark, folder, max_file_kb), folders)
        return [folder for folder, rewritten in zip(folders, done) if rewritten]
