"""Test language identification on held-out documents and edge cases."""

import zlib

import pytest
from pyspark.sql import functions as F

from ordergauge.llm.corpus import read_documents
from ordergauge.llm.language_id import fit_languages
from ordergauge.llm.queries import languages
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows

OTHER_LANGUAGE_SYLLABLES = "ción ño que dad ez rr ado ll os mi".split()


@pytest.fixture(scope="module")
def model(spark):
    rows = [("one", generate_text(n, 80)) for n in range(20)]
    rows += [("two", generate_text(n, 80, OTHER_LANGUAGE_SYLLABLES)) for n in range(20)]
    rows += [(None, "unlabelled"), ("three", None), ("four", ""), rows[0]]
    return fit_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows = (
        languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert len(rows) == read_documents(spark, sample_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_label = F.when(is_held_out, "leak").otherwise(F.col("lang"))
    relabelled = read_documents(spark, sample_dir).withColumn("lang", masked_label)
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert languages(spark, str(tmp_path)).where("lang_pred = 'leak'").isEmpty()


def test_small_training_sample_covers_every_language(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    predictions = (
        fit_languages(docs, bytes_per_language=40_000)
        .predict(docs)
        .join(docs, "doc_id")
    )
    accuracy_df = predictions.groupBy("lang").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) > 0.9


def test_every_edge_case_row_gets_a_prediction(spark, model):
    assert model.languages == ["one", "two"]
    predictions = model.predict(documents(spark, EDGE_CASE_ROWS)).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )


def test_accepted_filters_by_language_without_modifying_rows(spark, model):
    valid_rows = [
        (1, generate_text(99, 30)),
        (1, generate_text(99, 30)),
        (None, generate_text(98, 30, OTHER_LANGUAGE_SYLLABLES).upper()),
    ]
    docs = documents(
        spark,
        [*valid_rows, (3, "12 34"), (4, None), (5, "漢字かな交じり文 привет мир")],
    )
    assert model.accepted(docs).columns == docs.columns
    assert_same_rows(model.accepted(docs), documents(spark, valid_rows))
    assert_same_rows(
        model.accepted(docs, languages=["two"]), documents(spark, valid_rows[2:])
    )


def test_score_is_fraction_of_text_in_predicted_language(spark, model):
    text_one = generate_text(70, 900)
    text_two = generate_text(71, 900, OTHER_LANGUAGE_SYLLABLES)
    rows = [
        (percent, f"{text_one[: 40 * percent]} {text_two[: 40 * (100 - percent)]}")
        for percent in (100, 70, 20)
    ]
    actual = {
        row.doc_id: row[1:] for row in model.predict(documents(spark, rows)).collect()
    }
    assert actual == {
        100: ("one", pytest.approx(1.0, abs=0.05)),
        70: ("one", pytest.approx(0.7, abs=0.05)),
        20: ("two", pytest.approx(0.8, abs=0.05)),
    }


def test_breaks_ties_alphabetically(spark):
    train_df = spark.createDataFrame(
        [("b", "same words"), ("a", "same words")], ["lang", "text"]
    )
    prediction = (
        fit_languages(train_df).predict(documents(spark, [(1, "same words")])).first()
    )
    assert (prediction.lang_pred, prediction.score) == (
        "a",
        pytest.approx(0.5, abs=0.01),
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert_same_rows(
        empty_model.predict(documents(spark, [(1, "words")])), [(1, "und", 0.0)]
    )
    assert empty_model.accepted(documents(spark, [(1, "words")])).isEmpty()
    assert model.predict(documents(spark, [])).isEmpty()
