"""Tests for stemming and tokenization."""

from pyspark.sql import functions as F

from streetledger.functions.stemming import stem
from streetledger.functions.text import tokenize
from tests.support import to_multiset

WORD_FORMS_BY_STEM = {
    "садов": "садовая садовой садовую садовыми",
    "приморск": "приморск приморске приморском приморский",
    "елкин": "ёлкино елкина",
    "набережн": "набережная набережной",
    "лин": "линия линии линией линию",
    "площад": "площадь площади площадью",
    "важн": "важнейшие важного",
    "осен": "осенняя осеннего",
    "радост": "радость радости",
    "независим": "независимость независимости",
    "прочита": "прочитавши прочитала прочитавшая",
    "стро": "строился",
    "ли": "ли",
    "снт": "снт",
    "main": "main",
}


def test_inflected_forms_have_same_stem(spark):
    expected = [
        (word, word_stem)
        for word_stem, forms in WORD_FORMS_BY_STEM.items()
        for word in forms.split()
    ]
    words_df = spark.createDataFrame(expected, "word string, expected string")
    assert to_multiset(words_df.select("word", stem(F.col("word")))) == to_multiset(
        expected
    )


def test_tokenize_splits_on_non_alphanumeric_characters(spark):
    tokens = (
        spark.range(1)
        .select(tokenize(F.lit("1-я Ёлочная_7/2Б, Майская №½")))
        .first()[0]
    )
    assert tokens == ["1", "я", "ёлочная", "7", "2б", "маи", "ская", "½"]
