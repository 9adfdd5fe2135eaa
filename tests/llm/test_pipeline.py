"""End-to-end tests for the corpus pipeline. All texts, insults and addresses are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    replace_words,
)
from wattshed.llm.tokenizing import pack_ids, build_text_encoder
from wattshed.operators.tables import create_summary_df
from wattshed.sources.scratch import materialize

PASSAGE = generate_text(5000, 30)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels = [(n, int(n < 20)) for n in range(0, 100, 2)]
    create_summary_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_summary_df(spark, [(0, PASSAGE)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_applies_only_its_own_transformation(
    spark, corpus_dir, tokenizer_json
):
    toxic_rows = [
        (n, f"{generate_text(n, 50)} you stupid worthless idiot") for n in range(20)
    ]
    clean_rows = [(n, generate_text(n, 100)) for n in range(20, 100)] + list(
        dict.fromkeys(EDGE_CASE_ROWS)
    )
    duplicate_rows = [
        (100, generate_text(20, 100)),
        (101, replace_words(generate_text(21, 100), [50])),
        (22, "shorter"),
        (9008, generate_text(9008, 30)),
    ]
    contaminated_row = (
        102,
        f"{generate_text(102, 40)} {replace_words(PASSAGE, [7, 19])}",
    )
    pii_row = (103, "write to kim@example.org")
    redacted_row = (103, "write to [EMAIL]")
    expected = {
        "toxicity": [*clean_rows, *duplicate_rows, contaminated_row, pii_row],
        "near_dedup": [*clean_rows, contaminated_row, pii_row],
        "decontamination": [*clean_rows, pii_row],
        "pii": [*clean_rows, redacted_row],
    }
    docs = documents(spark, [*toxic_rows, *expected["toxicity"]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, (*cleaning_stages, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(
            expected[name]
        ), name
    assert docs.filter("n_chars != length(text)").isEmpty()

    chunks = pack(spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in chunks} == {doc_id for doc_id, _ in expected["pii"]}
    packed_ids = [bytes(row.ids) for row in chunks if row.doc_id == 103]
    assert packed_ids == [
        build_text_encoder(tokenizer_json)(pa.array([redacted_row[1]]))[0]
        + pack_ids([2])
    ]


def test_pipeline_handles_empty_corpus(spark, corpus_dir, no_documents):
    no_documents.write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
