"""Writing new table snapshots.

Parquet has no in-place ``UPDATE`` or ``MERGE``, so a job that changes a table
writes a complete new snapshot to a fresh folder and readers move to it.
Folders are never reused, so a rerun or a retried task cannot mix two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to the new folder ``path`` and return the path."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one JSON document per row (the text of ``column``) to the new folder ``path``."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
