import corpus_pipeline
from tests.llm.test_language_id import ENGLISH, GERMAN


def test_stages_take_effect(spark, scratch):
    words = [*ENGLISH.split(), *[f"{w}{i}" for i, w in enumerate((ENGLISH * 4).split())]]
    near = " ".join([*words[:20], "suddenly", *words[20:]])
    texts = [" ".join(words), " ".join(words) + "  ", near, GERMAN * 2, None, "", "123", GERMAN + ENGLISH + "more words", *[f"{ENGLISH} number {i} {GERMAN}" for i in range(2)]]
    rows = [(i, t, "de" if i in (3, 7) else "en", f"site{i % 3}", 0) for i, t in enumerate(texts)]
    base = f"{scratch}/tables"
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{base}/documents.parquet")
    docs, seen = spark.read.parquet(f"{base}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen.append(sorted(r.doc_id for r in docs.collect()))
    assert seen[0] == [0, 1, 2, 3, 7, 8, 9]
    assert seen[1] == [1, 2, 3, 7, 8, 9]
    assert seen[2] == [1, 3, 7, 8, 9]
    assert set(seen[3]) <= set(seen[2]) and seen[3]
    packed = corpus_pipeline.run(spark, base).collect()
    assert sorted(r.doc_id for r in packed) == seen[3] and all(len(r.ids) == 4 * r.length for r in packed)
