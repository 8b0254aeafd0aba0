"""Small document tables made up for the tests."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source); an extra column clashes with inner names."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA).selectExpr("*", "'kept' AS id", "1 AS length", "2 AS size")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
