"""Column helpers shared by the operators.

Each helper maps Columns to a Column, so it stays inside whole-stage codegen.
They encode the analytics' conventions in one place: NaN counts as missing
money, empty sums are 0, ratios with a zero divisor are NULL (or 0 where a
metric says so), labels use fixed calendar formats and rounding is half to
even, as the dashboard numbers are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark types of the activity columns that have a fixed meaning.
ACTIVITY_TYPES: dict[str, T.DataType] = {
    "event_id": T.LongType(),
    "dataset_id": T.StringType(),
    "date": T.TimestampNTZType(),
    "user_id": T.StringType(),
    "revenue": T.DoubleType(),
    "channel": T.StringType(),
    "event_type": T.StringType(),
    "marketing_cost": T.DoubleType(),
    "subscription": T.StringType(),
    "session_duration": T.DoubleType(),
    "page_views": T.LongType(),
    "device": T.StringType(),
    "country": T.StringType(),
    "received_at": T.TimestampNTZType(),
}


def col_or(df: DataFrame, name: str, default=None, dtype: T.DataType | None = None) -> Column:
    """``df[name]`` when the column exists, else a typed literal default.

    Uploaded and frozen tables carry only some activity columns; metrics
    branch on the schema while the plan is built instead of failing.
    """
    dtype = dtype or ACTIVITY_TYPES.get(name, T.StringType())
    if name in df.columns:
        return F.col(name)
    return F.lit(default).cast(dtype)


def clean_money(c: Column | str) -> Column:
    """A measure with NaN turned into NULL, so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def sum_money(c: Column | str) -> Column:
    """Sum of the non-NULL, non-NaN values, 0.0 when there are none."""
    return F.coalesce(F.sum(clean_money(c)), F.lit(0.0))


def count_orders(revenue: Column | str) -> Column:
    """Rows whose revenue is strictly positive (NULL and NaN are not)."""
    r = clean_money(revenue)
    return F.count_if(F.coalesce(r > 0, F.lit(False)))


def with_columns_of_activity(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with those of the named activity columns that it lacks as NULLs,
    so that results which rest on them are empty or 0."""
    return df.withColumns({name: col_or(df, name) for name in names if name not in df.columns})


def count_rows(df: DataFrame) -> Column:
    """The number of activity rows; a row that stands for several has it in ``_rows``."""
    return F.sum("_rows") if "_rows" in df.columns else F.count(F.lit(1))


def mean_over_rows(df: DataFrame, value: Column) -> Column:
    """Mean of ``value`` over all activity rows that have one."""
    if "_rows" not in df.columns:
        return F.avg(value)
    return F.try_divide(F.sum(value * F.col("_rows")), F.sum(F.when(value.isNotNull(), F.col("_rows"))))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den``, NULL on a zero divisor.

    The product is taken first: for counts it is exact, so the only rounding
    is the division's and half-way values stay exactly half-way.
    """
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, 0.0 unless the divisor is positive."""
    return F.when(den > 0, ratio(num, den)).otherwise(F.lit(0.0))


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even on the binary value, like Python's ``round``."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def month_label(d: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def day_label(d: Column | str) -> Column:
    """Calendar day as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def week_label(d: Column | str) -> Column:
    """Monday-based week of the year as ``yyyy-Www`` (not ISO).

    Days before the year's first Monday are week 00; weeks never cross a
    year. Week number = (day_of_year + 6 - weekday) div 7 with Monday = 0.
    """
    d = F.col(d) if isinstance(d, str) else d
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def month_index(d: Column | str) -> Column:
    """Months since year 0, so differences count calendar months."""
    return F.year(d) * F.lit(12) + F.month(d)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", start, end)


def weekday_name(d: Column | str) -> Column:
    """English weekday name, Monday ... Sunday."""
    return F.date_format(d, "EEEE")


def by_cols(by: Iterable[str]) -> list[str]:
    """Grouping columns as a list (``by`` may be a string or a sequence)."""
    if isinstance(by, str):
        return [by]
    return list(by)
