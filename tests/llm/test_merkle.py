import hashlib

import numpy as np

from revlens.llm import merkle, sha256
from tests.llm.documents import by_id, documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def roots(rows):
    """Root of every tree and of all, hashed plainly; None sorts first."""
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(leaf_of(row))
    subroots = {k: climb(trees[k]) for k in sorted(trees, key=lambda k: (k is not None, (k or "").encode()))}
    return subroots, climb(list(subroots.values()))


def test_stored_states_hash_like_the_standard_library():
    digests = np.arange(80, dtype=np.uint32).reshape(10, 8) * np.uint32(0x9E3779B1)
    blocks = sha256.as_hex(digests)
    text = [d.astype(">u4").tobytes().hex() for d in digests]
    state = sha256.absorb(np.tile(sha256.START, (10, 1)), blocks)
    two = sha256.finish(sha256.absorb(state, blocks[::-1]), np.full(10, 2))
    assert [d.astype(">u4").tobytes().hex() for d in two] == [digest(a, b) for a, b in zip(text, text[::-1])]


def check(spark, rows):
    """Folding a changed leaf gives the root of a tree built with that change."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    docs = docs.selectExpr("*", "1 AS place", "2 AS tree", "sha2(CAST(doc_id AS string), 256) AS other")
    entries = merkle.manifest(docs, columns, carry=("place", "other"))
    same, changed = by_id(merkle.fold(entries)), by_id(merkle.fold(entries, "other"))
    subroots, root = roots(rows)
    assert len(same) == len(rows)
    for row in rows:
        found = same[row[0]]
        assert (found.leaf, found.subroot, found.root, found.folded_root) == (leaf_of(row), subroots[row[2]], root, root)
        assert found.place == 1
    return same, changed


def test_manifest_of_odd_rows(spark):
    rows = [(i, None if i % 5 else "web", [None, "", "en", "é", "single"][min(i % 4, i)], i if i % 3 else None, None if i % 7 == 0 else "ä" * i)
            for i in range(41)] + [(99, "x", "alone", 1, "one leaf in its tree")]
    same, changed = check(spark, rows)
    subroots, root = roots(rows)
    # Document 99 is the only leaf of its tree: the changed root follows from the other subroots.
    assert changed[99].folded_root == climb([digest("99") if k == "alone" else v for k, v in subroots.items()])
    assert all(r.folded_root != root for r in changed.values())
    english = [r for r in rows if r[2] == "en"]
    first = [leaf_of(r) for r in english]
    assert same[english[0][0]].siblings.startswith(first[1] + digest(first[2], first[3]))


def test_manifest_of_one_row_and_of_none(spark):
    same, _ = check(spark, [(5, "web", None, 3, "abc")])
    assert same[5].siblings == "" and same[5].root == same[5].leaf
    assert merkle.fold(merkle.manifest(documents(spark, []), ("doc_id", "text"))).count() == 0


def test_trees_of_many_parts(spark):
    rows = [(i, "web", "en" if i % 10 else "de", i, f"text {i}") for i in range(9500)]
    check(spark, rows)
