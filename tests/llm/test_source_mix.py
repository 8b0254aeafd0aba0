import pytest

from revlens.llm.source_mix import mix_sources
from tests.llm.documents import by_id, documents


def shared(sizes, weights=(5, 2, 1), cap=3):
    """Targets by resharing what capped sources can't take, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, float(sum(sizes.values()))
    while True:
        left = [s for s in names if s not in target]
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if share[s] > cap * sizes[s]]
        if not over:
            return {**target, **share}
        target.update({s: cap * sizes[s] for s in over})


@pytest.mark.parametrize("extra", [0, 3000])
def test_sources_reach_their_targets(spark, extra):
    rows, n = [], 0
    for source, docs in [("a", 40), ("b", 900 + extra), (None, 300), ("é", 2), ("z", 500), ("none", 1)]:
        for i in range(docs):
            n += 1
            rows.append((n, "word " * (0 if source == "none" else 1 + (i * 7) % 60), source))
    rows.append((0, None, "a"))
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = shared(sizes)
    source_of = {r[0]: r[2] for r in rows}
    found = by_id(mix_sources(documents(spark, rows).drop("size")))
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for doc_id, row in found.items():
        source = source_of[doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(wanted[source])
        assert 0 <= row.copies <= 3
        taken[source] += row.copies * row.size
    for source in sizes:
        assert abs(taken[source] - wanted[source]) <= 31
    again = by_id(mix_sources(documents(spark, rows[::-1])))
    assert {i: r.copies for i, r in again.items()} == {i: r.copies for i, r in found.items()}


def test_empty_and_wordless_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.copies for r in mix_sources(documents(spark, [(1, None), (1, " ")])).collect()] == [0, 0]
