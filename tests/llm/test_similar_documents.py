import random
from pathlib import Path

import pytest

from revlens.llm.components import components
from revlens.llm.similar_documents import similar_documents
from revlens.session import checkpoint_dir
from tests.llm.documents import by_id, documents


def expected(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    def top(i):
        return i if root[i] == i else top(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows, passage = [(0, None), (1, " "), (2, "Two words"), (3, "two WORDS"), (4, "É é"), (5, "é é")], "this passage stands in many texts of the table "
    for base in range(12):
        text = [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.choice([1, 3, 25])):
            for _ in range(rng.choice([0, 0, 1, 2])):  # edits add up, so ends of a chain may differ
                text = [*text]
                text[rng.randrange(len(text))] = f"new{rng.randrange(999)}"
            rows.append((len(rows) * 3, passage * (base % 3) + " ".join(text)))
    rng.shuffle(rows)
    found = by_id(similar_documents(documents(spark, rows), words=words, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected(rows, words, percent)


def test_repeated_and_missing_rows(spark):
    rows = similar_documents(documents(spark, [(1, "a b c"), (1, "a b c"), (2, "x")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (1, 1), (2, 2)]
    assert similar_documents(documents(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 90L, 80L"))
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(40), 0), 80: 80, 90: 80}


def test_leaves_only_tables_that_the_result_reads(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    text = " ".join(f"w{i}" for i in range(60))
    found = similar_documents(documents(spark, [(1, text), (2, text + " more"), (3, "another text")]))
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert left == {"prefixes", "verified", "links", "components"}
    assert {i: r.component_id for i, r in by_id(found).items()} == {1: 1, 2: 1, 3: 3}
