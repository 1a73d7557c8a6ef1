"""Language identification: held-out accuracy, mixtures and odd texts."""

from geomart.llm import languages


def test_held_out_accuracy(spark, mid_dir):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = [r for r in languages.identify_documents(spark, mid_dir).collect() if r["held_out"] and r["lang_pred"] != "und"]
    assert len(rows) > 100 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_mixed_and_odd_texts(spark):
    english, french = "the cat and the dog were in the house with them ", "les chats et les chiens étaient dans la maison avec eux "
    train = spark.createDataFrame([(english * 5, "en"), (french * 5, "fr"), (None, "de"), ("no label", None)], "text string, lang string")
    model = languages.learn(train)
    assert model[0] == ["en", "fr"]
    texts = [english, french, english * 8 + french * 8, None, "", "123 — 😀", "É", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "q", 0.0) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, share double")
    got = {r["doc_id"]: r for r in languages.identify(docs, model, keep=("doc_id",)).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 3, 4, 5)] == ["en", "fr", "und", "und", "und"]
    assert got[6]["lang_pred"] != "und" and got[7]["lang_pred"] != "und"
    assert {x["lang"] for x in got[2]["langs"]} == {"en", "fr"} and len(got[0]["langs"]) == 1
    assert languages.identify(docs.limit(0), model).count() == 0
    nothing = languages.learn(train.limit(0))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_every_language_of_a_text_is_found(spark):
    texts = {"en": "the cat and the dog were in the house with them ", "fr": "les chats et les chiens étaient dans la maison avec eux ",
             "de": "der Hund und die Katze waren mit ihnen im Haus geblieben ", "ru": "кошка и собака были вместе с ними в старом доме ",
             "fi": "kissa ja koira olivat heidän kanssaan vanhassa talossa "}
    model = languages.learn(spark.createDataFrame([(t * 5, lang) for lang, t in texts.items()], "text string, lang string"))
    docs = spark.createDataFrame([("".join(t * 8 for t in texts.values()),), (texts["de"] * 8,)], "text string")
    mixed, single = languages.identify(docs.coalesce(1), model).collect()
    assert {x["lang"] for x in mixed["langs"]} == set(texts)
    assert mixed["score"] < 0.3 and [x["lang"] for x in single["langs"]] == ["de"]
