import random
import zlib

from pyspark.sql import functions as F

from weft.llm.language_id import document_languages, learn_dictionaries, predict_language


def test_held_out_accuracy(spark, medium):
    found = document_languages(spark, medium).where("held_out and lang_pred <> 'und'")
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_long_texts_are_as_clear_as_short_ones(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    dictionaries = learn_dictionaries(docs)
    # texts of one language, varied by mixing up their words
    draw, texts = random.Random(3), []
    for lang in sorted(dictionaries):
        words = " ".join(r.text for r in docs.where(F.col("lang") == lang).collect() if r.text).split()
        texts.append((lang, " ".join(draw.choices(words, k=600_000))))
    found = spark.createDataFrame(texts, "lang string, text string").select("lang", predict_language(F.col("text"), dictionaries).alias("found"))
    assert [(r.found.lang, r.found.rejected) for r in found.collect()] == [(lang, False) for lang, _ in texts]


def test_odd_texts(spark):
    english, french = "the cat sat on the mat and then it ran away ", "le chat est sur le tapis et puis il est parti "
    # "lang" and "score" also are names of the result's fields
    labelled = spark.createDataFrame(
        [(english * 9, "en", 1), (english * 8, "en", 1), (french * 9, "fr", 1), (None, "fr", 1), ("x", None, 1)], "text string, lang string, score int"
    )
    dictionaries = learn_dictionaries(labelled)
    assert list(dictionaries) == ["en", "fr"]
    texts = ["the cat ran away and sat", "le chat est parti", None, "", "12 34 ½ ²", "zz", french * 5000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(predict_language(F.col("text"), dictionaries)).collect()]
    assert [r.lang for r in found] == ["en", "fr", "und", "und", "und", "en", "fr"]
    assert [r.rejected for r in found] == [False, False, True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in found)


def test_copies_take_one_place_in_a_dictionary(spark):
    words = ["apple", "pear", "plum"]
    labelled = spark.createDataFrame([(w, "en") for w in words * 5], "text string, lang string")
    assert sorted(learn_dictionaries(labelled, samples=3)["en"].decode().split()) == words


def test_without_training_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert learn_dictionaries(empty) == {}
    found = spark.createDataFrame([("word",)], "text string").select(predict_language(F.col("text"), {})).first()[0]
    assert (found.lang, found.rejected) == ("und", True)
