"""Every training-text job over tables without rows, and over tables with nulls and repeated rows."""

import pytest

import corpus_pipeline
from flockstat.llm import (
    bpe, decontamination, jaccard_join, license_scan, passage_dedup, quality_model, quality_rules, token_files, toxicity, warc,
)

JOBS = [license_scan.document_licenses, token_files.document_token_files, warc.archived_pages, bpe.encoded_documents,
        quality_rules.document_quality, decontamination.contaminated_documents, toxicity.document_toxicity,
        quality_model.document_quality_scores, jaccard_join.document_classes, passage_dedup.documents_without_repeats]


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_tables_without_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_documents_delivered_twice_stay_once(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another text"), (2, "a third"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[1:]))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_odd_row_has_a_result(spark, data_root, job):
    table, key = ("pages", "page_id") if job is warc.archived_pages else ("documents", "doc_id")
    ids = {r[0] for r in spark.read.parquet(f"{data_root}/odd/{table}.parquet").select(key).collect()}
    assert {r[0] for r in job(spark, f"{data_root}/odd").select(key).collect()} == ids
