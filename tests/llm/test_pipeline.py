"""Test each stage of the corpus pipeline. The credential in the test data is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordergauge.llm.packing import assemble_sequences
from ordergauge.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def make_labelled_documents(spark, rows):
    return documents(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") % 5 != 0, "en"),
            "n_chars": F.length("text").cast("long"),
        }
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_stage_affects_only_its_target_rows(
    spark, settings, monkeypatch, broadcast
):
    if not broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr("ordergauge.llm.corpus.MOST_BROADCAST_ROWS", -1)
    rows = [(n, generate_text(n, 200)) for n in range(20)]
    rows += [
        (20, "1234 5678"),
        (21, None),
        (22, generate_text(3, 200).replace(" ", "\n")),
    ]
    rows += [
        (23, generate_text(4, 195)),
        (24, generate_text(24, 200) + " password=made-up-word"),
    ]
    docs, affected_ids = make_labelled_documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, ""))
        assert output_df.dtypes == docs.dtypes
        affected_ids[name], docs = (
            sorted(row.doc_id for row in docs.exceptAll(output_df).collect()),
            output_df,
        )
    assert affected_ids == {
        "language_id": [20, 21],
        "exact_dedup": [22],
        "jaccard_join": [23],
        "secret_scan": [24],
    }
    assert docs.where("doc_id = 24").first().text.endswith("password=[REDACTED]")
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(20), 24]
    sequence_lengths = [
        len(row.ids) // 4 for row in assemble_sequences(packed_df).collect()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) == sum(
        row.length for row in packed_df.collect()
    )


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    make_labelled_documents(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    blank_ids = {
        doc_id for doc_id, text in EDGE_CASE_ROWS if doc_id and not (text or "").strip()
    }
    assert packed_rows and not blank_ids & {row.doc_id for row in packed_rows}
    assert all(row.offset + row.length <= 4096 for row in packed_rows)


def test_empty_table_produces_no_sequences(spark, tmp_path):
    make_labelled_documents(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
