"""Spark jobs for a database-to-lake migration and the monitoring around it.

The package loads sharded relational tables and landed CSV files into a Parquet
lake, replays captured changes, and turns job notifications, job logs, container
logs and scraped metrics into alerts and health reports.  Every job is a plain
function from DataFrames (or a table folder) to a DataFrame, so the same code
runs in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
