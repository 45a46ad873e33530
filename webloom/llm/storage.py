"""Intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from webloom.session import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet into a new shared folder and read them from there.

    This cuts the lineage as a checkpoint does and takes less room. The folder
    stays for whoever still reads the returned table.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
