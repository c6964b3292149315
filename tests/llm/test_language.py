"""Tests for language identification, using held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.llm.language import (
    features,
    filter_by_language,
    train_language_model,
    with_language,
)
from loanloom.llm.queries import document_languages
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import make_documents_df, read_sample_rows, with_extra_columns
from tests.support import row_multiset

# Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk or en de vi øj",
    "no": "sk or en de vi øy",
    "sv": "sk or en de vi ät",
    "es": "la ci os ma qu ñe",
    "pt": "la ci os ma qu ão",
    "xx": "жа ри ко ну ты мя",
}


def generate_language_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "da"), ("", "fi"), ("123", "fi"), ("unlabelled", None)]
    rows += [(generate_language_text("es", 0), "es")] * 200
    return train_language_model(
        with_extra_columns(make_labelled_df(spark, rows), "draw", "place"), 240
    )


def test_predicts_held_out_languages_accurately(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    relabelled = documents.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = row_multiset(document_languages(spark, small_dir))
    assert row_multiset(document_languages(spark, str(tmp_path))) == expected


def test_chunked_feature_extraction_matches_unchunked(monkeypatch):
    expected = features(generate_language_text("da", 0))
    monkeypatch.setattr("loanloom.llm.language._GRAMS_AT_ONCE", 7)
    np.testing.assert_equal(features(generate_language_text("da", 0)), expected)


def test_trains_one_classifier_per_family_and_intra_family_pair(model):
    assert model.languages == (("da", "no", "sv"), ("es", "pt"), ("xx",))
    assert model.family_weights.shape[1] == 3
    assert [weights.shape[1] for weights in model.pair_weights] == [3, 1, 0]


def test_distinguishes_closely_related_languages(model):
    for language in SYLLABLES:
        assert {
            model.predict(generate_language_text(language, seed))[0]
            for seed in range(100, 130)
        } == {language}


def test_with_language_handles_edge_case_rows(spark, model):
    mostly_swedish = (
        generate_language_text("es", 1, 3000)
        + " "
        + generate_language_text("sv", 1, 100_000)
    )
    rows = [(1, None), (2, ""), (3, "12 ½ !? \U0001f642"), (4, mostly_swedish)]
    rows += [(None, generate_language_text("pt", 200).upper())] * 2
    predictions = with_language(
        with_extra_columns(make_documents_df(spark, rows), "score", "computed"), model
    )
    actual = [
        (r.doc_id, r.lang_pred, round(r.score), r.computed)
        for r in predictions.collect()
    ]
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "sv", 1),
        *[(None, "pt", 1)] * 2,
    ]
    assert row_multiset(actual) == row_multiset((*row, "computed") for row in expected)


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    rows = [
        (1, generate_language_text("da", 200)),
        (2, generate_language_text("es", 200)),
        (3, "これは知らない言葉"),
        (4, None),
    ]
    documents = with_extra_columns(make_documents_df(spark, rows), "score", "language")
    assert row_multiset(filter_by_language(documents, model, 0.5)) == row_multiset(
        documents.where("doc_id < 3")
    )
    assert row_multiset(
        filter_by_language(documents, model, 0.5, ["es"])
    ) == row_multiset(documents.where("doc_id = 2"))


def test_untrained_model_predicts_und_and_keeps_documents_with_letters(spark):
    model = train_language_model(make_labelled_df(spark, []))
    documents = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert [row[2:] for row in with_language(documents, model).collect()] == [
        ("und", 0)
    ] * 2
    assert row_multiset(filter_by_language(documents, model, 0.5)) == row_multiset(
        [(1, "words")]
    )
    assert with_language(make_documents_df(spark, []), model).collect() == []


def test_single_language_model_always_predicts_that_language(spark):
    model = train_language_model(make_labelled_df(spark, [("a", "en")]))
    assert model.predict("anything") == ("en", 1.0)
