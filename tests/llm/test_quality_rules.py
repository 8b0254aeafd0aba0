import math
import re
from collections import Counter

import numpy as np
import pytest

from revlens.llm import ngram_model
from revlens.llm.quality_rules import judge, repeated_words
from tests.llm.documents import by_id, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The plain counts of a text, taken one by one."""
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def test_counts_equal_plain_ones(spark):
    texts = [None, "", " \n\t ", "a b c a b c", "x\ny\nx\n\n\nx \nx", "ä\x1cö <b>&amp;</b> #1\x0bz", "a a a a", "w " * 3000,
             "a b", "one two three four\rone two three", "ß" * 9000, " ".join(f"w{i % 60}" for i in range(200))]
    found = by_id(judge(documents(spark, [*enumerate(texts), (0, None)])))
    for i, text in enumerate(texts):
        row = found[i]
        n_words, *_, repeated = counts = plain(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row.kept and row.base_failed)
    assert judge(documents(spark, [])).count() == 0


def test_repeated_runs_of_many_distinct_words():
    words = np.concatenate([np.arange(10) << 40, np.arange(100), np.arange(10) << 40])
    assert repeated_words(words) == 20


def expected_chances(words):
    """Interpolated modified Kneser-Ney, straight from its definition, for (context, character)."""
    grams = {n: Counter() for n in range(1, 6)}
    for word in words:
        text = f" {word} "
        for end in range(2, len(text) + 1):
            own = text[max(0, end - 5):end]
            grams[len(own)][own] += 1
    for n in range(4, 0, -1):
        grams[n].update(Counter(g[1:] for g in grams[n + 1]))
    less = {}
    for n, counts in grams.items():
        of = [sum(v == i for v in counts.values()) for i in range(5)]
        base = of[1] / (of[1] + 2 * of[2]) if of[1] else 0
        less[n] = [0, *[max(0, i - (i + 1) * base * of[i + 1] / of[i]) if of[i] and of[1] else i / 2 for i in (1, 2, 3)]]

    def chance(context, char):
        if len(context) == 5:
            return chance(context[1:], char)
        own = {g: v for g, v in grams[len(context) + 1].items() if g[:-1] == context}
        shorter = chance(context[1:], char) if context else ngram_model.ANY_CHARACTER
        if not own:
            return shorter
        total, rest = sum(own.values()), 1.0
        for value in own.values():
            rest -= (value - less[len(context) + 1][min(3, value)]) / total
        mine = own.get(context + char, 0)
        return (mine - less[len(context) + 1][min(3, mine)]) / total + rest * shorter

    return chance


def test_model_follows_its_definition(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcde"), rng.integers(1, 9), p=[.4, .3, .15, .1, .05])) for _ in range(600)]
    rows = [(i, " ".join(words[i::20])) for i in range(20)]
    model, chance = ngram_model.train(documents(spark, rows)), expected_chances(words)
    tried = [*words[:50], "zz", "abz", "e", "aaaaaaaaaaaa"]
    for word, score in zip(tried, model.word_scores("en", tried)):
        text = f" {word} "
        assert score == pytest.approx(sum(math.log(chance(text[max(0, i - 4):i], text[i])) for i in range(1, len(text))), rel=1e-4)
    assert len(ngram_model.train(documents(spark, rows), most=8).keys) < 60


def test_bands_reject_junk_and_keep_usual_texts(spark):
    rng = np.random.default_rng(3)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "der", "vin"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    rows = [(i, " ".join(word() for _ in range(rng.integers(60, 400)))) for i in range(300)]
    junk = ["".join(chr(c) for c in rng.integers(33, 127, 9)) for _ in range(80)]  # made up: random characters
    found = by_id(judge(documents(spark, [*rows, (1000, " ".join(junk))])))
    assert all(found[i].kept for i, _ in rows)
    assert not found[1000].kept and not found[1000].base_failed


def test_bands_reject_texts_with_passages_of_junk(spark):
    rng = np.random.default_rng(4)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "der", "vin"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    code = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))  # made up: stands for keys and codes
    rows = [(i, " ".join(word() for _ in range(300))) for i in range(300)]
    mixed = [(1000 + i, " ".join(code() if n % 6 == 0 else word() for n in range(300))) for i in range(3)]
    found = by_id(judge(documents(spark, [*rows, *mixed])))
    assert all(found[i].kept for i, _ in rows)
    assert not any(found[i].kept or found[i].base_failed for i, _ in mixed)
