"""Language identification without anything to learn from."""

from pyspark.sql import functions as F

from tillstar.llm import language


def test_texts_are_undetermined_when_no_language_is_known(spark):
    schema = "doc_id bigint, text string, lang string"
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (None, "", None)], schema)
    for learn_from in (docs.where("lang IS NULL"), docs.limit(0)):
        model = language.fit_languages(learn_from, F.lit(True))
        assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()} == {("und", 0.0)}
    assert language.identify_languages(docs.limit(0), model).count() == 0
