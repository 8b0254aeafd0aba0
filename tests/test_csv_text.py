"""CSV text split by Spark expressions, compared with Python's csv module, and
folders of exports with differing headers."""

import csv
import io
import os
import time

from pyspark.sql import functions as F

from revlens.sources.exports import csv_export_rejects, export_files, read_csv_exports

ODD = ["", "a", "a,b", ",", "a,,b,", '"a,b",c', '"say ""hi""",x', '""""', "é,\"ü,ß\"", '"x"', ' "a" ,b', '"a"b,c', '"a,b']
# Quotes that don't enclose a whole field are part of it.
LITERAL = {"": [""], ' "a" ,b': [' "a" ', "b"], '"a"b,c': ['"a"b', "c"], '"a,b': ['"a', "b"]}


def as_csv(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue().removesuffix("\n")


def split(spark, text, how):
    return spark.createDataFrame([(text,)], "t string").select(how(F.col("t"))).first()[0]


def test_folder_of_exports(spark, scratch):
    """Made-up exports: headers differ, a field spans lines, one file has a bad date."""
    files = {
        "upload/a 1.csv": 'Order Date,Customer,Amount,note\n2025-01-02,u1,5,"two\nlines"\n2025-01-03,u2,1e2,\n',
        "upload/b.csv": "amount,day\n3,x",
        "google_sheets/c.csv": "Date,user,price\n2025-02-01,u3,4\n",
        "upload/bad.csv": "date,user\n2025-01-01,u1\nsoon,u2\n",
        "upload/empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text)
    exports = export_files(spark, scratch)
    rows = {(r.source_file, r.record_no): r for r in read_csv_exports(exports).collect()}
    assert set(rows) == {("upload/a 1.csv", 1), ("upload/a 1.csv", 2), ("upload/b.csv", 1), ("google_sheets/c.csv", 1)}
    first = rows["upload/a 1.csv", 1]
    assert (first.user_id, first.revenue, first.extra["note"]) == ("u1", 5.0, "two\nlines")
    assert rows["upload/a 1.csv", 2].revenue == 100.0
    assert rows["google_sheets/c.csv", 1].extra == {"price": "4"} and rows["google_sheets/c.csv", 1].revenue is None
    assert [tuple(r) for r in csv_export_rejects(exports).collect()] == [("upload/bad.csv", "bad_date at record 2: soon")]
