"""Activity rows from a relational database through Spark's JDBC source.

The caller's SQL runs in the database (its filters and joins are pushed
there as written); Spark reads the result in ``num_partitions`` parallel
ranges of ``partition_column`` when one is given. Column names are used as
returned — no header aliasing — and ``date`` is parsed to wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.text import parse_timestamp_text


def read_jdbc(spark: SparkSession, url: str, query: str, options: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return its rows with
    ``date`` as ``timestamp_ntz`` (text dates must fit the accepted layouts;
    others become NULL)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    df = reader.load()
    if "date" in df.columns:
        kind = df.schema["date"].dataType.typeName()
        if kind == "string":
            df = df.withColumn("date", parse_timestamp_text(F.col("date")))
        elif kind == "date":
            df = df.withColumn("date", F.col("date").cast("timestamp_ntz"))
        elif kind == "timestamp":
            df = df.withColumn("date", F.col("date").cast("timestamp_ntz"))
    return df
