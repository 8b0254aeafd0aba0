import itertools

import numpy as np

from revlens.llm import language_id
from revlens.llm.language_id import best_labels, identify, train
from tests.llm.documents import documents

ENGLISH = "the house and the garden were quiet when the children went home with their mother "
GERMAN = "das haus und der garten waren ruhig als die kinder mit ihrer mutter nach hause gingen "
GREEK = "το σπίτι και ο κήπος ήταν ήσυχα όταν τα παιδιά πήγαν στο σπίτι με τη μητέρα τους "


def labelled(spark):
    rows = [(i, text) for i, text in enumerate([ENGLISH, GERMAN, GREEK] * 10)]
    return documents(spark, rows).selectExpr(
        "doc_id", "text", "CASE doc_id % 3 WHEN 0 THEN 'en' WHEN 1 THEN 'de' ELSE 'el' END AS lang").union(
        spark.sql("SELECT 99L, NULL, 'xx' UNION ALL SELECT 98L, 'text', NULL"))


def test_labels_whole_texts_and_spans(spark):
    model = train(labelled(spark))
    assert model.languages == ["de", "el", "en"]
    texts = [ENGLISH, GERMAN.upper(), "η μητέρα", ENGLISH * 3 + GERMAN, None, "", "12 %", ENGLISH * 5000, "漢字"]
    found = {r.doc_id: r for r in identify(documents(spark, list(enumerate(texts))), model, carry=("source",)).collect()}
    assert [found[i].lang_pred for i in range(8)] == ["en", "de", "el", "en", "und", "und", "und", "en"]
    assert found[8].lang_pred in model.languages
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].score > 0.9 > found[3].score
    words = len(ENGLISH.split())
    assert [tuple(s) for s in found[3].spans] == [("en", 0, 3 * words), ("de", 3 * words, len(GERMAN.split()))]
    assert identify(documents(spark, []), model).count() == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores = rng.normal(0, 2, (6, 3))
        def value(path):
            return sum(scores[range(6), path]) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        assert np.isclose(value(best_labels(scores, 2.5).tolist()), max(value(list(p)) for p in itertools.product(range(3), repeat=6)))


def test_whole_text_shortcut_agrees_with_viterbi(monkeypatch):
    rng = np.random.default_rng(3)
    tables = [np.array([[-10.0, 0, -30], [-10, -30, 0]]), *(-rng.exponential(8, (n, 3)) for n in rng.integers(1, 9, 3000))]
    short = [best_labels(scores, 15.0) for scores in tables]
    skipped = sum(language_id.one_language(scores, 15.0) is not None for scores in tables)
    monkeypatch.setattr(language_id, "one_language", lambda scores, penalty: None)
    plain = [best_labels(scores, 15.0) for scores in tables]
    assert short[0].tolist() == [1, 2]
    assert all(np.array_equal(a, b) for a, b in zip(short, plain))
    assert skipped > 500


def test_words_of_many_texts_are_learnt_together(monkeypatch):
    rng, learnt = np.random.default_rng(1), []
    model = language_id.LanguageModel(["a", "b"], rng.integers(0, 9, (2, 1 << language_id.TABLE_BITS)), {}, 15.0)
    learn = model._learn
    monkeypatch.setattr(model, "_learn", lambda words: learnt.append(len(words)) or learn(words))
    texts = [None, "", *[f"word{i} again  Word{i // 2}" for i in range(200)]]
    together = model.read(texts)
    assert learnt == [301]
    for alone in (model.read(texts, most_words=5, together=1), [model.read([t])[0] for t in texts]):
        for (scores, letters), (own_scores, own_letters) in zip(together, alone, strict=True):
            assert np.array_equal(scores, own_scores) and np.array_equal(letters, own_letters)


def test_no_labels_to_learn_from(spark):
    model = train(labelled(spark).where("lang IS NULL"))
    assert identify(documents(spark, [(1, "a")]), model).first().lang_pred == "und"


def test_filter_keeps_columns_with_any_name(spark):
    model = train(labelled(spark))
    docs = documents(spark, [(1, ENGLISH), (2, "12 %"), (3, None), (4, GERMAN)]).selectExpr("*", "'x' AS score", "7 AS spans", "text AS _text")
    kept = language_id.in_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.score, r.spans, r.text) for r in kept.collect()) == [(1, "x", 7, ENGLISH), (4, "x", 7, GERMAN)]
    assert language_id.in_known_languages(docs.limit(0), model).count() == 0
