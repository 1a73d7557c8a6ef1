"""The whole preparation on small documents. Credentials are made up for the test."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect_and_keeps_the_rest(spark):
    words = "the cat and the dog were in the house with them when it began to rain over all the hills near the old town"
    rows = [(i, f"{words} {i} " + " ".join(f"w{i * 31 + k}" for k in range(30)), "en", f"s{i % 2}", 0) for i in range(40)]
    rows += [(50, rows[3][1], "en", "s1", 0), (51, None, "en", "s1", 0), (52, "12 34", None, None, 0), (53, rows[4][1] + " end", None, None, 0),
             (54, "Please keep password=hunter2xyz away from all of them", "en", "s0", 0), (5, rows[5][1], "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = docs.collect()
        docs = spark.createDataFrame(seen[name], docs.schema)
    ids = lambda name: sorted(r["doc_id"] for r in seen[name])
    assert ids("language") == sorted(r[0] for r in rows if r[0] not in (51, 52))
    assert ids("near duplicates") == ids("secrets") == [*range(40), 54]
    assert [r["text"] for r in seen["secrets"] if r["doc_id"] == 54] == ["Please keep [REDACTED] away from all of them"]
    assert set(ids("source mix")) <= set(ids("secrets")) and max(ids("source mix").count(i) for i in ids("secrets")) == 2
    out = pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in out} == set(ids("source mix"))


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "the cat sat on the mat", None), (2, "дом у моря", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == rows[:2]


def test_texts_filed_under_another_language_are_dropped(spark):
    english = "the cat and the dog were in the house with them when it began to rain over the hills"
    german = "die Katze und der Hund waren mit ihnen im Haus, als es über den Hügeln zu regnen begann"
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5 + [(german, "en"), (german, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [*rows[:10], (11, german, "de")]


def test_a_copy_without_its_last_sixth_is_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(600)]
    texts = [words[:300], words[:250], words[300:], words[300:545], words[:150] + words[450:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2, 4]


def test_run_on_the_given_tables(spark, odd_dir):
    assert pipeline.run(spark, odd_dir).count() > 0


def test_extra_columns_may_be_named_like_those_of_a_stage(spark):
    # The password is made up for the test.
    row = (1, "the cat password = hunter22x", "en", "a", 28, "s", 2, "x", "y")
    docs = spark.createDataFrame([row, (2, "12 34", None, "a", 5, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string, langs int, lang_pred string, secrets string")
    known = pipeline.keep_known_languages(spark, docs, "")
    assert [tuple(r) for r in known.collect()] == [row]
    clean = pipeline.remove_secrets(spark, known, "")
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [(1, "the cat [REDACTED]", "en", "a", 18, "s", 2, "x", "y")]
