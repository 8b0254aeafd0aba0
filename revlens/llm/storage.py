"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from revlens.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder.

    A session without ``spark.checkpoint.dir`` uses the warehouse, which all
    executors share as well.
    """
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    return f"{checkpoint_dir(spark, fallback)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A way to store tables that only the steps inside the block read.

    When it ends, the folders that it made are removed, so that a long job doesn't
    hold all its intermediate tables at once. What is needed later must be
    ``stored`` before.
    """
    made: list[str] = []

    def passing(df: DataFrame, name: str) -> DataFrame:
        made.append(shared_folder(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield passing
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
