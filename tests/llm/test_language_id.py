"""Held-out accuracy on the sample tables, and defined results for odd texts."""

from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from zonemetrics.llm.language_id import LanguageModel, learn_languages, predict_language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 != 0"))
    rows = predict_language(docs.where("doc_id % 4 = 0"), model, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_unseen_words_back_off_to_shorter_ngrams():
    model = LanguageModel.learned([("a", "hello", 3), ("b", "quux", 3)])
    assert model.evidence("hello") == [model.words["hello"]]
    assert model.evidence("hellish") == [model.ngrams[" hell"]]
    assert model.evidence("xo") == [model.ngrams["o "]] or len(model.evidence("xo")) >= 1
    assert model.evidence("zzz") == []


def test_odd_texts(spark):
    model = LanguageModel.learned([("en", "hello", 3), ("de", "hallo", 3)], {"de": 2, "en": 5})
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "Hello!"), (5, "HALLO 5"), (6, "жж")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, round(r.score, 2)) for r in predict_language(docs, model, ["doc_id"]).collect()}
    assert [found[i][0] for i in range(1, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert found[6][1] == 0.5  # nothing speaks for either language
    assert all(0 <= score <= 1 for _, score in found.values())


def test_commonest_language_is_that_of_most_documents(spark):
    rows = [("a", "one two three four five six")] + [("b", "seven")] * 3
    model = learn_languages(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string"))
    assert model.commonest == "b"


def test_nothing_learned_and_empty_table(spark):
    empty = learn_languages(no_documents(spark))
    docs = odd_documents(spark)
    found = predict_language(docs, empty, ["doc_id"])
    assert found.where((F.col("lang_pred") == "und") & (F.col("score") == 0)).count() == docs.count()
    assert predict_language(no_documents(spark), empty, ["doc_id"]).collect() == []
