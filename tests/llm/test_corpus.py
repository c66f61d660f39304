from collections import Counter

import pytest
from pyspark.sql.functions import count, expr

from starcast.llm import bloom
from starcast.llm.corpus import document_key, replicate_documents
from tests.frames import bag, count_shuffled_rows
from tests.llm.samples import documents

UNIQUE_ROWS = [(n, f"text {n}") for n in range(2000)]
DUPLICATE_ROWS = [(5, "text 5")] * 30 + [(None, None)] * 3 + [(5, "the same id")] * 2

pytestmark = pytest.mark.usefixtures("no_broadcast")


def run_repeat_documents(spark, rows, repeats_expr):
    docs = documents(spark, rows)
    key = document_key("text")
    repeat_counts = (
        docs.groupBy(key.alias("key"))
        .agg(count("*").alias("copies"))
        .withColumn("repeats", expr(repeats_expr))
    )
    return replicate_documents(docs, key, repeat_counts).select("doc_id", "text")


@pytest.mark.parametrize(
    "rows",
    [UNIQUE_ROWS[:10] + DUPLICATE_ROWS, DUPLICATE_ROWS, []],
    ids=["mixed", "only copies", "empty"],
)
@pytest.mark.parametrize(
    "max_keys", [bloom.MAX_SIEVED_KEYS, 0], ids=["sieved", "too many keys"]
)
def test_duplicate_rows_do_not_inflate_repeat_count(spark, monkeypatch, rows, max_keys):
    monkeypatch.setattr(bloom, "MAX_SIEVED_KEYS", max_keys)
    expected = Counter({row: 1 if row[0] is None else row[0] % 3 for row in rows})
    assert (
        bag(run_repeat_documents(spark, rows, "coalesce(key.doc_id, 1) % 3"))
        == expected
    )


def test_bloom_filter_false_positives_get_default_repeat_count(spark, monkeypatch):
    monkeypatch.setattr(bloom, "BITS_PER_KEY", 3)
    expected = Counter({row: 2 for row in UNIQUE_ROWS if row[0] % 3})
    assert (
        bag(run_repeat_documents(spark, UNIQUE_ROWS, "if(key.doc_id % 3 = 0, 0, 2)"))
        == expected
    )


def test_documents_with_default_repeat_count_are_not_shuffled(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    result = run_repeat_documents(
        spark, UNIQUE_ROWS + DUPLICATE_ROWS, "if(key.doc_id < 3, 0, 2)"
    )
    assert bag(result) == Counter({row: 2 for row in UNIQUE_ROWS[3:] + DUPLICATE_ROWS})
    assert 0 < count_shuffled_rows(result) <= 30
