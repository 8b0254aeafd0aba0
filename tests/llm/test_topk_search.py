import numpy as np

from revlens.llm.topk_search import nearest, scaled_vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def expected(rows, k):
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, _ in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = {}
    for q in (i for i in good if i % 50 == 0):
        scores = [(-int(good[q][:len(v)] @ v[:len(good[q])]), i) for i, v in good.items() if i != q]
        found.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)})
    return found


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 12).tolist(), "x") for i in range(400)]
    rows += [(i, [0.5] * 12, "same") for i in range(400, 600)]
    rows += [(650, None, ""), (700, [None] * 12, ""), (750, [float("nan")] * 12, ""), (751, [float("inf")] * 12, ""), (752, [1.0] * 3, "")]
    vectors = scaled_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    for block in (4096, 4):
        found = nearest(vectors, vectors.where("id % 50 = 0"), k=5, block=block).collect()
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == expected(rows, 5)
        assert len(found) == 5 * 12


def test_few_or_no_rows(spark):
    vectors = scaled_vectors(spark.createDataFrame([(0, [1.0, -1.0], ""), (1, [-1.0, 0.0], "")], SCHEMA))
    assert [tuple(r) for r in nearest(vectors, vectors.where("id = 0")).collect()] == [(0, 1, 1, -65536)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
