"""Readers for the stored tables.

Tables are Parquet, one folder or file per table under a base path. The
readers only declare the scan; Catalyst prunes columns and pushes filters
into it for every query built on top.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other fault of the storage is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_activity(spark: SparkSession, base: str) -> DataFrame:
    """The activity table: one row per user event, as received."""
    return read_table(spark, base, "activity")
