"""Tests that every corpus job handles empty tables and is exposed through the CLI."""

import pytest

from starcast.__main__ import build_parser
from starcast.__main__ import discover_jobs as jobs_of
from starcast.llm import jobs
from tests.llm.samples import DOCUMENT_SCHEMA

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# The two excluded jobs read files and are tested separately.
TABLE_JOBS = {
    name: job
    for name, job in jobs_of([jobs]).items()
    if name not in ("resolve_revisits", "filter_urls")
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert build_parser([jobs]).parse_args([name, empty_dir]).data_dir == empty_dir
    assert TABLE_JOBS[name](spark, empty_dir).collect() == []
