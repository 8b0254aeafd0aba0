import math

import numpy as np
import pytest

from revlens.llm.vector_codes import NearestEntries, encode, fingerprint, train, whole_vectors, with_label_error
from tests.llm.documents import by_id

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string, codes int"


def plain(rows, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = -(-max(map(len, kept.values())) // parts)
    cut = {i: [(v + [0] * (parts * width))[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (distance(v, books[p][e]), e))
    for _ in range(rounds):
        codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if codes[i][p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return codes, {i: sum(distance(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut.items()}, books


def test_cells_find_the_nearest_entry():
    rng = np.random.default_rng(1)
    for width in (1, 4, 9):
        entries = rng.integers(-40, 40, (30, width))
        entries[7] = entries[3]  # a tie that goes to the lower index
        rows = rng.integers(-90, 90, (3000, width))
        finder = NearestEntries(entries)
        distances = np.square(rows[:, None] - entries).sum(axis=2)
        for _ in range(2):
            index, distance = finder.find(rows)
            assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    finder = NearestEntries(np.array([[0, 0], [1000, 1000], [1000, 0]]))
    assert finder.candidates(np.array([[0, 0]])).tolist() == [[True, False, False]]


@pytest.mark.parametrize("parts,entries", [(4, 16), (3, 1000)])
def test_codes_equal_plain_comparison(spark, parts, entries):
    rng = np.random.default_rng(parts)
    rows = [(i * 3, [float(x) for x in np.float32(rng.normal(0, 1, 8))], int(i % 4) or None) for i in range(300)]
    rows += [(1, None, 1), (2, [1.0, None], 1), (4, [float("nan")] * 8, 2), (5, [float("-inf")] * 8, 2),
             (7, [0.5, -0.5], 3), (8, [], 3), (10, rows[5][1], 3), (11, rows[5][1], 3)]
    vectors = whole_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    books = train(vectors, parts, entries)
    found = by_id(with_label_error(encode(vectors, books)), "id")
    codes, errors, expected = plain(rows, parts, entries, 2)
    assert books.tolist() == expected
    assert {i: r.codes for i, r in found.items()} == codes
    assert {i: r.error for i, r in found.items()} == errors
    for r in found.values():
        assert r.label_error == sum(x.error for x in found.values() if x.label == r.label)


def test_no_vectors(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA))
    books = train(vectors)
    assert with_label_error(encode(vectors, books)).count() == 0
    assert len(fingerprint(books)) == 64


def test_components_too_large_to_compare_exactly(spark):
    with pytest.raises(Exception, match="within"):
        train(whole_vectors(spark.createDataFrame([(1, [3e30], 1, "", 1)], SCHEMA)))
