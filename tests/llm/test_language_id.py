import os

from pyspark.sql import functions as F

from crimelens.llm.language_id import document_languages, language_of, train_languages


def test_held_out_documents_are_named_right(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = found.where("held_out and lang is not null and lang_pred <> 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")
    ).first()
    assert rows > 100 and right > 0.9


def test_the_label_of_a_held_out_document_has_no_say(spark):
    # Made-up sentences in two languages; every held-out row carries the wrong label.
    text = {"en": "the house of the king is on the hill", "de": "das Haus des Königs steht auf dem Hügel"}
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = [(i, lang, f"{t} {i}") for i in range(100) for lang, t in [list(text.items())[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    wrong = docs.withColumn("lang", F.when(held, "zz").otherwise(F.col("lang")))
    found = document_languages(wrong).where("held_out").collect()
    assert found and all(r.lang_pred == ("en", "de")[r.doc_id % 2] and 0 <= r.score <= 1 for r in found)


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    # Made-up sentences; the German ones are four texts, repeated.
    german = ["das Haus des Königs steht auf dem Hügel", "der Hund schläft", "wir gehen heute nach Hause", "die Sonne scheint"]
    rows = [("de", german[i % 4]) for i in range(4000)] + [("de", None)] * 4000 + [("en", f"the house of the king is on the hill {i}") for i in range(50)]
    model = train_languages(spark.createDataFrame(rows, "lang string, text string"), rows_per_language=10)
    assert [model.predict(t)[0] for t in german] == ["de"] * 4


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame(
        [("en", "plain words"), ("en", "more words"), ("en", None), (None, "no label"), ("de", "12 34")], "lang string, text string"
    )
    model = train_languages(docs)
    texts = spark.createDataFrame([(None,), ("",), ("12 %",), ("words " * 100_000,)], "text string")
    found = texts.select(language_of(model, F.col("text")).alias("f")).select("f.*").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False]
    nothing = train_languages(docs.where("lang is null"))
    assert {r[0] for r in docs.select(language_of(nothing, F.col("text"))["lang_pred"]).collect()} == {"und"}
    assert document_languages(spark.createDataFrame([], "doc_id long, lang string, text string")).collect() == []
