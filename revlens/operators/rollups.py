"""Shared rollups that many metrics start from.

Distinct-user metrics are computed in two levels: first aggregate at
``(keys, user_id)`` — partial aggregation on the map side collapses a very
active user to one row per task before anything is shuffled — then roll that
up per key. This replaces ``count(DISTINCT user_id)``, which Spark would plan
with an Expand that duplicates every input row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import by_cols, clean_money, col_or, count_orders, sum_money


def user_rollup(df: DataFrame, by: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """One row per ``by`` key and user_id (NULL user_id forms its own row).

    Columns: ``by``, user_id, revenue (sum of non-NULL non-NaN revenue, 0 if
    none), orders (rows with revenue > 0), priced_rows (rows with non-NULL
    non-NaN revenue), rows, first_date, last_date (earliest and latest
    non-NULL date).
    """
    by = by_cols(by)
    revenue = col_or(df, "revenue")
    return df.groupBy(*by, col_or(df, "user_id").alias("user_id")).agg(
        sum_money(revenue).alias("revenue"),
        count_orders(revenue).alias("orders"),
        F.count(clean_money(revenue)).alias("priced_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.min(col_or(df, "date")).alias("first_date"),
        F.max(col_or(df, "date")).alias("last_date"),
    )


def per_key_users(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``measures`` per ``keys`` plus the distinct non-NULL users.

    ``measures`` maps an output name to a summable column (for example a
    cleaned revenue). The result has ``keys``, ``users`` and each measure
    summed; a measure with no non-NULL value stays NULL for the caller to
    default.
    """
    per_user = df.groupBy(*keys, col_or(df, "user_id").alias("_user")).agg(
        *[F.sum(c).alias(name) for name, c in measures.items()]
    )
    return per_user.groupBy(*keys).agg(
        F.count("_user").alias("users"),
        *[F.sum(name).alias(name) for name in measures],
    )


def empty_result(df: DataFrame, by: Iterable[str], ddl: str) -> DataFrame:
    """An empty result with the ``by`` columns of ``df`` followed by ``ddl``.

    Metrics whose input column is absent return this typed empty table.
    """
    schema = df.select(*by_cols(by)).schema
    for field in df.sparkSession.createDataFrame([], ddl).schema.fields:
        schema = schema.add(field)
    return df.sparkSession.createDataFrame([], schema)


def combine_per_key(parts: list[DataFrame], by: Iterable[str]) -> DataFrame:
    """Put side by side the columns of several one-row-per-key tables.

    The tables are stacked (missing columns NULL) and grouped once by key,
    instead of being joined in a chain: one small shuffle, and no chain of
    joins on the key. On a table partitioned by that key, such a chain makes
    dynamic partition pruning nest a copy of each side inside the next and
    the plan grows exponentially.
    """
    by = by_cols(by)
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in by]
    return stacked.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c) for c in values])
