import hashlib
import re

from revlens.llm.exact_copies import copy_groups, drop_copies
from tests.llm.documents import by_id, documents

ROWS = [(5, "a b"), (3, "ab"), (4, "a\tb "), (9, None), (8, ""), (7, " \n"), (1, "Ab"), (2, "x" * 200_000), (6, "x" * 200_000),
        (10, "a b"), *[(n, "same text") for n in range(100, 400)]]


def test_groups_match_brute_force(spark):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    found = by_id(copy_groups(documents(spark, ROWS)))
    assert len(found) == len(ROWS)
    for content, members in groups.items():
        for _, doc_id in members:
            row = found[doc_id]
            assert row.keep_id == min(members)[1] and row.group_size == len(members)
            assert row.kept == (doc_id == row.keep_id)
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")])
    assert copy_groups(docs).where("kept").count() == 3
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "c"), (1, "a"), (1, "b")]


def test_empty_table(spark):
    assert copy_groups(documents(spark, [])).count() == 0
    assert drop_copies(documents(spark, [])).count() == 0
