import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import recurrent_lm as lm
from tests.llm.documents import by_id, documents


def small_model(symbols=7):
    hashes = np.arange(1, symbols + 1, dtype=np.uint64)
    vocabulary = lm.Vocabulary(hashes, np.arange(symbols, 0, -1) * 10, 5, 400, 20, symbols)
    weights = lm.Weights.new(vocabulary, 5, seed=3)
    return vocabulary, lm.Weights({k: v.astype(np.float64) for k, v in weights.items()})


def test_probabilities_sum_to_one():
    vocabulary, w = small_model()
    size = len(vocabulary.symbol_counts)
    states = lm._advance(w, np.array([[2, 5, 0]]), np.zeros((1, 5)))[-1]
    total = np.exp([lm._log_probability(w, states, np.array([s]))[0] for s in range(size)]).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_gradients_match_differences():
    _, w = small_model()
    rng = np.random.default_rng(0)
    lanes, state = rng.integers(0, 9, (3, 6)), rng.normal(0, 0.5, (3, 5))

    def loss():
        keep = []
        states = lm._advance(w, lanes[:, :-1], state, keep)
        return -lm._log_probability(w, states.reshape(-1, 5).astype(np.float64), lanes[:, 1:].T.reshape(-1)).mean()

    grad, _ = lm._gradients(w, lanes[:, :-1], lanes[:, 1:], state)
    for name, place in itertools.product(w, range(3)):
        at = tuple(rng.integers(0, n) for n in w[name].shape)
        before, step = w[name][at], 1e-2
        w[name][at] = before + step
        high = loss()
        w[name][at] = before - step
        low = loss()
        w[name][at] = before
        assert grad[name][at] == pytest.approx((high - low) / (2 * step), abs=2e-4), name


def test_texts_begin_with_an_empty_state():
    _, w = small_model()
    after_another, alone = np.array([[3, 5, lm.END, 4]]), np.array([[lm.END, 4]])
    assert np.allclose(lm._advance(w, after_another, np.ones((1, 5)))[-1], lm._advance(w, alone, np.zeros((1, 5)))[-1])


def test_training_holds_every_word_and_end_in_its_place():
    rng = np.random.default_rng(4)
    for parts in (1, 2, 7, 64):
        texts = [np.append(rng.integers(2, 10 ** 9, n), lm.END) for n in (0, 1, 900, *rng.integers(0, 90, 30))]
        line = [lm.END, *np.concatenate(texts).tolist()]
        wanted = Counter(zip(line, line[1:]))
        cut = lm._parts(texts, parts)
        found = Counter(pair for row in cut.tolist() for pair in zip(row, row[1:]))
        assert len(cut) == parts and found.keys() == wanted.keys()
        assert (found - wanted).total() < parts and not wanted - found


def test_a_long_text_is_read_alone_once_the_others_ended(monkeypatch):
    _, w = small_model()
    rng, read, advance = np.random.default_rng(5), [], lm._advance
    monkeypatch.setattr(lm, "_advance", lambda w, symbols, *rest: read.append(symbols.size) or advance(w, symbols, *rest))
    texts = [np.append(rng.integers(2, 9, n), lm.END) for n in (3000, *[10] * 99)]
    together = lm._score_texts(w, texts, lanes=100)
    assert sum(read) < 5 * sum(map(len, texts))
    assert np.allclose(together, [lm._score_texts(w, [t])[0] for t in texts], rtol=1e-4)


def test_vocabulary_covers_most_of_the_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    texts = documents(spark, [(i, " ".join(words[i::10])) for i in range(10)])
    vocabulary = lm.learn_vocabulary(texts)
    assert vocabulary.symbol_counts[2:].sum() == 0.7 * len(words)
    assert vocabulary.total == len(words) + 10


def test_scores_learn_order_and_base_matches_counts(spark):
    rng = np.random.default_rng(2)
    cycle = "one two three four five six".split()
    rows = []
    for i in range(300):
        at = rng.integers(6)
        rows.append((i, " ".join(cycle[(at + k) % 6] for k in range(rng.integers(1, 60))) + (f" Rare{i % 40}" if i % 3 else "")))
    rows += [(300, None), (301, ""), (302, "unseen words"), (303, "one " * 3000)]
    found = by_id(lm.score_documents(documents(spark, rows), F.col("doc_id") % 5 != 0, rounds=8, rate=0.05))
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(t for i, own in tokens.items() if i % 5 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
    held_out = [r for i, r in found.items() if i % 5 == 0 and i < 300]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_training_texts_without_words(spark):
    rows = [(i, ["a" + " " * 400 + "b", " " * 400, "", None][i % 4]) for i in range(40)]
    texts = documents(spark, rows).selectExpr("doc_id AS id", "text")
    weights = lm.train(texts, lm.learn_vocabulary(texts))
    assert all(np.isfinite(x).all() for x in weights.values())


def test_large_corpora_are_learnt_whole_like_small_ones(spark):
    texts = documents(spark, [(i, "a b c d " * 40) for i in range(20)]).selectExpr("doc_id AS id", "text")
    vocabulary = lm.learn_vocabulary(texts)
    small = lm.train(texts, vocabulary)
    vocabulary.total = 10 ** 9  # as if the corpus were large
    large = lm.train(texts, vocabulary)
    assert all(np.allclose(small[k], large[k], atol=1e-5) for k in small)


def test_empty_table(spark):
    assert lm.score_documents(documents(spark, []), F.lit(True)).count() == 0
    assert lm.score_documents(documents(spark, [(1, "a b")]), F.lit(False)).first().n_known == 0
