import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.llm import queries
from tests.llm import corpora


@pytest.mark.parametrize(
    "docs", [corpora.edge_case_documents(), []], ids=["odd", "empty"]
)
def test_end_to_end_on_edge_case_and_empty_tables(spark, tmp_path, docs):
    docs_df = corpora.with_conflicting_columns(
        spark.createDataFrame(docs, corpora.DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids").collect()
    assert {row.doc_id for row in rows} == ({6, 7, None, -8} if docs else set())
    assert all(row.lossless and row.key == "key" for row in rows)


def test_tokenize_stage_handles_in_memory_edge_case_rows(spark):
    rows = (
        corpus_pipeline.tokenize(spark, corpora.edge_case_df(spark), "")
        .drop("token_ids")
        .collect()
    )
    sorted_rows = sorted(rows, key=lambda row: row.position)
    assert [row.doc_id for row in sorted_rows] == [
        doc[0] for doc in corpora.edge_case_documents()
    ]
    assert all(row.lossless and row.row == "row" for row in rows)
