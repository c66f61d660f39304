import random
from collections import Counter

import pytest

import corpus_pipeline
from starcast.llm.corpus import DOCUMENT_COLUMNS
from starcast.storage.scratch import materialize
from tests.frames import bag, make_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    count_gapless_sequences,
    compute_expected_chunks,
    get_tokenizer_path,
)

REPEATED = (1, "two words", "en", "web", 9)
SAME_ID = (1, "same id", None, "web", None)
NO_ID = (None, "no id", "en", "web", 5)
EMPTY = (3, "", "", "", 0)
BLANK = (None,) * len(DOCUMENT_COLUMNS)
LONG_DOCUMENT = (4, " ".join(generate_words(random.Random(27), 60_000)), "en", "web", 0)
EDGE_CASE_ROWS = [SAME_ID, NO_ID, EMPTY, LONG_DOCUMENT, *[REPEATED] * 3, *[BLANK] * 2]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = make_df(
        spark,
        [(n, int(n < 100)) for n in range(0, 140, 2)],
        "doc_id bigint, quality int",
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir):
    rng = random.Random(17)
    # Documents 100-139 are deliberately corrupted, and the email address is fictitious.
    texts = {
        n: (" " if n < 100 else "$$$ ").join(generate_words(rng, 80))
        for n in range(140)
    }
    texts |= {
        1: texts[1] + " ann@example.org",
        200: texts[3],
        201: texts[5] + " and more",
    }
    docs = documents(spark, [(n, text, f"source {n % 3}") for n, text in texts.items()])
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir))
        rows_by_stage[name] = docs.collect()
        assert (
            name == "packing"
            or ", ".join(map(" ".join, docs.dtypes)) == DOCUMENT_SCHEMA
        )

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["quality"] == Counter([*range(100), 200, 201])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter(range(100))
    )
    assert (
        set(id_counts["mixing"].values()) == {1, 2} and len(id_counts["mixing"]) < 100
    )
    assert (
        id_counts["mixing"].total() == pytest.approx(150, abs=1)
        and id_counts["packing"] == id_counts["mixing"]
    )
    for row in rows_by_stage["personal_data"] + rows_by_stage["mixing"]:
        assert row.text == texts[row.doc_id].replace(
            "ann@example.org", "[EMAIL]"
        ) and row.n_chars == len(row.text)


def run_stage_on_edge_cases(spark, data_dir, stage_name):
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    return dict(corpus_pipeline.STAGES)[stage_name](spark, docs, data_dir)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [SAME_ID, NO_ID, LONG_DOCUMENT, *[REPEATED] * 3]),
        ("near_duplicates", [SAME_ID, NO_ID, LONG_DOCUMENT, EMPTY, REPEATED]),
        ("personal_data", EDGE_CASE_ROWS),
    ],
    ids=["quality", "near_duplicates", "personal_data"],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, data_dir, name, expected
):
    assert bag(run_stage_on_edge_cases(spark, data_dir, name)) == Counter(expected)


def test_mixing_samples_non_empty_edge_case_rows_once_or_twice(spark, data_dir):
    output_counts = bag(run_stage_on_edge_cases(spark, data_dir, "mixing"))
    input_counts = Counter(EDGE_CASE_ROWS)
    assert (
        set(output_counts) == {SAME_ID, NO_ID, LONG_DOCUMENT, REPEATED}
        and output_counts[LONG_DOCUMENT] == 1
    )
    assert all(
        input_counts[row] <= count <= 2 * input_counts[row]
        for row, count in output_counts.items()
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, data_dir):
    pieces = run_stage_on_edge_cases(spark, data_dir, "packing").collect()
    expected = compute_expected_chunks(
        [row[:2] for row in EDGE_CASE_ROWS], get_tokenizer_path(), 2048
    )
    assert Counter((*piece[:4], piece.ids) for piece in pieces) == Counter(expected)
    assert count_gapless_sequences(pieces, 2048) <= len(pieces) - 7


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert result.count() == 0
