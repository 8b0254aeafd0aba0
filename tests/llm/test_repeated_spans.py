import random

from revlens.llm import repeated_spans
from tests.llm.documents import by_id, documents


def expected(rows, window=13):
    first, words = {}, {i: (t or "").split(" ") if t else [] for i, t in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    found = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at:at + window])] < i:
                gone.update(range(at, at + window))
        found[i] = len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)
    return found


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CHUNK_WORDS", 700)
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghé") + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 25, 60, 60)]
    rows = [(0, None), (1, ""), (2, "same " * 40 + "end"), (3, "same " * 13 + "x")]
    for i in range(4, 160):
        text = []
        for _ in range(rng.randrange(5)):
            text += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)[rng.randrange(3):]
        rows.append((i * 7 % 1009, " ".join(text)))
    rows += [(2000 + i, rows[50 + i % 3][1]) for i in range(30)]
    rng.shuffle(rows)
    rows = [(i, t.strip(" ") if t else t) for i, t in rows]
    found = by_id(repeated_spans.remove_repeats(documents(spark, rows)))
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in found.items()} == expected(rows)


def test_owners_follow_the_text_and_not_the_partitions(spark, monkeypatch):
    used, matched = [], repeated_spans._matched
    monkeypatch.setattr(repeated_spans, "_matched", lambda texts, keys, owners, *rest, **more: used.append(owners) or matched(texts, keys, owners, *rest, **more))
    rows = [(i * 2 ** 40 - 2 ** 44, " ".join(str(k % 50) for k in range(i, i + 40))) for i in range(40)]
    for size, owners in ((repeated_spans.OWNER_BYTES, 1), (400, 1 + sum(len(t) for _, t in rows) // 400)):
        monkeypatch.setattr(repeated_spans, "OWNER_BYTES", size)
        found = by_id(repeated_spans.remove_repeats(documents(spark, rows)))
        assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in found.items()} == expected(rows)
        assert set(used) == {owners}
        used.clear()


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    found = repeated_spans.remove_repeats(documents(spark, [(5, text), (5, text), (6, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(5, 0), (5, 0), (6, 20)]
    assert repeated_spans.remove_repeats(documents(spark, [])).count() == 0
