"""Uploaded CSV exports: header aliasing, date coercion, row loading,
rejects and per-file KPIs.

Each upload is one row holding the file's CSV text. Files are small but
their number grows with the data, so every step is a row-wise Spark
expression or a grouping by ``file_id``: lines come from ``posexplode``,
fields from a quote-aware split, header aliases from a fold over the rule
list, dates from the accepted layouts. No file is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import ACTIVITY_TYPES, ratio_or_zero
from revlens.sources.text import parse_timestamp_text, plain_integer, plain_number, split_csv_line, split_csv_records

# Header alias rules as (substring of the lower-cased name, target name), in
# the order they are applied. Spreadsheet exports use the short list.
ALIAS_RULES = (
    ("date", "date"),
    ("user", "user_id"),
    ("customer", "user_id"),
    ("client", "user_id"),
    ("revenue", "revenue"),
    ("amount", "revenue"),
    ("sum", "revenue"),
    ("price", "revenue"),
    ("value", "revenue"),
)
SHEET_ALIAS_RULES = (
    ("date", "date"),
    ("user", "user_id"),
    ("revenue", "revenue"),
    ("amount", "revenue"),
)

# Activity columns an upload can fill, and how each field text is typed.
UPLOAD_COLUMNS = ("date", "user_id", "revenue", "channel", "event_type", "marketing_cost",
                  "subscription", "session_duration", "page_views", "device", "country")


def _rules(rules) -> Column:
    return F.array(*[F.struct(F.lit(sub).alias("sub"), F.lit(target).alias("target")) for sub, target in rules])


def normalized_names(fields: Column, source_type: Column) -> Column:
    """Apply the alias rules to header ``fields``, in rule order.

    A rule is skipped when some field already carries its target name;
    otherwise the leftmost field whose lower-cased name contains the rule's
    substring is renamed to the target.
    """
    def apply(names: Column, rule: Column) -> Column:
        hit = F.array_position(F.transform(names, lambda n: F.instr(F.lower(n), rule["sub"]) > 0), F.lit(True))
        renamed = F.transform(names, lambda n, i: F.when(i == hit - 1, rule["target"]).otherwise(n))
        return F.when(F.array_contains(names, rule["target"]), names).otherwise(renamed)

    rules = F.when(source_type == F.lit("google_sheets"), _rules(SHEET_ALIAS_RULES)).otherwise(_rules(ALIAS_RULES))
    return F.aggregate(rules, fields, apply)


def upload_headers(files: DataFrame, fields: Column | None = None, *carry: str) -> DataFrame:
    """One row per file: its header ``fields`` (default: those of its first line)
    as written and as normalized, with the ``carry`` columns."""
    if fields is None:
        fields = split_csv_line(F.substring_index(F.col("content"), "\n", 1))
    return files.select("file_id", "dataset_id", "source_type", *carry, fields.alias("source_fields")).withColumn(
        "names", normalized_names(F.col("source_fields"), F.col("source_type")))


def normalize_columns(files: DataFrame) -> DataFrame:
    """One row per file and header field: its name as written and after the
    alias rules, 1-based position, and whether it was renamed."""
    heads = upload_headers(files)
    pairs = F.arrays_zip(F.col("source_fields").alias("source_column"), F.col("names").alias("column"))
    return heads.select("file_id", F.posexplode(pairs).alias("_i", "_f")).select(
        "file_id",
        (F.col("_i") + 1).cast("int").alias("position"),
        F.col("_f.source_column").alias("source_column"),
        F.col("_f.column").alias("column"),
        (F.col("_f.source_column") != F.col("_f.column")).alias("renamed"),
    )


def upload_lines(files: DataFrame) -> DataFrame:
    """Data lines of every file with their fields and the file's names.

    Every line after the header is a data line, except an empty last line
    (the trailing line end). ``line_no`` counts data lines from 1.
    """
    heads = upload_headers(files, None, "filename", "uploaded_at", "owner_id", "content")
    texts = heads.withColumn("_lines", F.split("content", "\n", -1)).withColumn("_n", F.size("_lines")).drop("content")
    lines = texts.select("*", F.posexplode("_lines").alias("_idx", "line"))
    data = lines.where((F.col("_idx") > 0) & ~((F.col("_idx") == F.col("_n") - 1) & (F.col("line") == "")))
    return data.select(
        "file_id", "dataset_id", "source_type", "filename", "uploaded_at", "owner_id",
        F.col("_idx").cast("int").alias("line_no"), "names", "source_fields",
        split_csv_line(F.col("line")).alias("fields"),
    )


def upload_records(files: DataFrame) -> DataFrame:
    """``upload_lines`` for files whose quoted fields may hold line feeds: one
    row per record after the header, numbered from 1."""
    records = split_csv_records(F.col("content"))
    empty = F.array(F.lit(""))
    return (upload_headers(files.withColumn("_records", records), F.col("_records")[0], "_records")
            .select("*", F.posexplode("_records").alias("line_no", "fields"), F.size("_records").alias("_n"))
            .where((F.col("line_no") > 0) & ~((F.col("line_no") == F.col("_n") - 1) & (F.col("fields") == empty)))
            .drop("_records", "_n"))


def _field(names: Column, fields: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name))
    value = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(value != "", value)


def coerce_dates(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Parse the date field of every data line of files that have one.

    ``parsed`` is NULL and ``ok`` false when the text fits no accepted layout
    or names an impossible date.
    """
    lines = upload_lines(files) if lines is None else lines
    dated = lines.where(F.array_contains("names", F.lit("date")))
    pos = F.array_position(F.col("names"), F.lit("date")).cast("int")
    text = F.try_element_at(F.col("fields"), pos)
    out = dated.select("file_id", "line_no", text.alias("date_text"))
    out = out.withColumn("parsed", parse_timestamp_text(F.col("date_text")))
    return out.withColumn("ok", F.col("parsed").isNotNull())


def upload_rejects(files: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Files with a date field where some line's date does not parse, with the
    first bad line, the number of bad lines and the first bad text."""
    dates = coerce_dates(files) if dates is None else dates
    bad = dates.where(~F.col("ok")).groupBy("file_id").agg(
        F.min("line_no").alias("first_bad_line"),
        F.count(F.lit(1)).alias("bad_lines"),
        F.min_by("date_text", "line_no").alias("bad_text"),
    )
    return files.select("file_id", "dataset_id").join(bad, on="file_id").select(
        "file_id", "dataset_id", F.col("first_bad_line").cast("int").alias("first_bad_line"),
        "bad_lines", "bad_text")


def _typed(names: Column, fields: Column, name: str) -> Column:
    text = _field(names, fields, name)
    dtype = ACTIVITY_TYPES[name]
    if name == "date":
        return parse_timestamp_text(text)
    if dtype.typeName() == "double":
        return plain_number(text)
    if dtype.typeName() == "long":
        return plain_integer(text)
    return text


def ingest_upload_files(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Activity rows of every accepted file (files with a bad date are left
    out whole). Fields fill the activity column of exactly their normalized
    name; other fields go to ``extra`` (normalized name to text)."""
    lines = upload_lines(files) if lines is None else lines
    rejected = upload_rejects(files, coerce_dates(files, lines)).select("file_id")
    accepted = lines.join(rejected, on="file_id", how="left_anti")
    names, fields = F.col("names"), F.col("fields")
    known = F.array(*[F.lit(c) for c in UPLOAD_COLUMNS])
    first = F.filter(F.sequence(F.lit(1), F.size(names)),
                     lambda i: (F.array_position(names, F.element_at(names, i)) == i)
                     & ~F.array_contains(known, F.element_at(names, i)))
    extra = F.map_from_arrays(
        F.transform(first, lambda i: F.element_at(names, i)),
        F.transform(first, lambda i: F.nullif(F.try_element_at(fields, i), F.lit(""))),
    )
    return accepted.select(
        "file_id", "line_no", "dataset_id",
        *[_typed(names, fields, c).cast(ACTIVITY_TYPES[c]).alias(c) for c in UPLOAD_COLUMNS],
        extra.alias("extra"),
    )


def upload_kpis(files: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Headline KPIs of each accepted file on its own.

    Without a user_id field every row is a user; without a revenue field
    revenue is 0 and every row is an order.
    """
    rows = ingest_upload_files(files) if rows is None else rows
    heads = upload_headers(files).select(
        "file_id",
        F.array_contains("names", F.lit("user_id")).alias("has_user_id"),
        F.array_contains("names", F.lit("revenue")).alias("has_revenue"))
    per_user = rows.groupBy("file_id", "dataset_id", "user_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("_rev"),
        F.count_if(F.coalesce(F.col("revenue") > 0, F.lit(False))).alias("_orders"),
        F.count(F.lit(1)).alias("_rows"))
    agg = per_user.groupBy("file_id", "dataset_id").agg(
        F.count("user_id").alias("_users"), F.sum("_rev").alias("_rev"),
        F.sum("_orders").alias("_orders"), F.sum("_rows").alias("_rows"))
    out = agg.join(heads, on="file_id")
    users = F.when(F.col("has_user_id"), F.col("_users")).otherwise(F.col("_rows")).cast("bigint")
    revenue = F.when(F.col("has_revenue"), F.col("_rev")).otherwise(F.lit(0.0))
    orders = F.when(F.col("has_revenue"), F.col("_orders")).otherwise(F.col("_rows")).cast("bigint")
    return out.select(
        "file_id", "dataset_id", "has_user_id", "has_revenue",
        users.alias("total_users"), revenue.alias("total_revenue"), orders.alias("total_orders"),
        ratio_or_zero(revenue, users).alias("arpu"), ratio_or_zero(revenue, orders).alias("aov"),
    )


def upload_audit(files: DataFrame) -> DataFrame:
    """Ingest-log rows of the accepted files: data lines and header fields."""
    lines = upload_lines(files)
    rejected = upload_rejects(files, coerce_dates(files, lines)).select("file_id")
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    heads = upload_headers(files, None, "filename", "uploaded_at", "owner_id").withColumn("cols", F.size("source_fields"))
    return (heads.join(rejected, on="file_id", how="left_anti").join(counts, on="file_id", how="left")
            .select(F.col("file_id").alias("load_id"), "source_type", "filename", "dataset_id",
                    F.col("uploaded_at").alias("upload_date"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("cols").cast("int").alias("cols"), "owner_id"))

