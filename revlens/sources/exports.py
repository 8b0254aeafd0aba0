"""Folders of CSV exports whose files differ in their headers.

A file is one record of the scan, since a quoted field may hold line feeds and only
a reader that began at the top can tell them from the ends of records. Files are
spread over tasks by size, so a folder may hold any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.uploads import coerce_dates, ingest_upload_files, upload_records, upload_rejects


def export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file below ``path``, named ``folder/name``. Files in a folder
    ``google_sheets`` follow the header rules for spreadsheets."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    # Paths come as URLs, in which a plus sign stands for itself.
    path = F.split(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/")
    folder = F.element_at(path, -2)
    return files.select(F.concat_ws("/", folder, F.element_at(path, -1)).alias("file_id"), folder.alias("source_type"),
                        F.lit(None).cast("string").alias("dataset_id"), F.col("value").alias("content"))


def read_csv_exports(files: DataFrame) -> DataFrame:
    """Activity rows of every accepted file of ``export_files``, with its name as ``source_file``
    and the number of each record. A file with a bad date gives no rows."""
    rows = ingest_upload_files(files, upload_records(files))
    return rows.drop("dataset_id").withColumnsRenamed({"file_id": "source_file", "line_no": "record_no"})


def csv_export_rejects(files: DataFrame) -> DataFrame:
    """The quarantine: every file that is left out, with the reason."""
    bad = upload_rejects(files, coerce_dates(files, upload_records(files)))
    reason = F.format_string("bad_date at record %d: %s", "first_bad_line", F.coalesce("bad_text", F.lit("")))
    return bad.select(F.col("file_id").alias("source_file"), reason.alias("reason"))
