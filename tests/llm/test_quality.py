import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from starcast.llm.corpus import read_corpus_table
from starcast.llm.cotraining import L2_PENALTIES, CoTrainingConfig, co_train
from starcast.llm.logistic import fit_calibrated, sigmoid
from starcast.llm.quality_views import document_views, to_feature_matrices
from starcast.storage.scratch import materialize
from tests.frames import make_df, get_physical_plan
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.where("doc_id % 3 > 0"))
    held_out = (
        model.score(docs)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert held_out.keep[held_out.quality == 1].mean() >= 0.98
    assert held_out.keep[held_out.quality == 0].mean() <= 0.1
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.02
    assert min(model.pseudo_labels) > 0

    unlabelled_df = materialize(docs.select(document_views().alias("views")))
    for scored_df in (
        model.score(docs).where("keep").select("doc_id"),
        model.confident_labels(unlabelled_df, 0.9),
    ):
        assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_co_training_learns_unlabelled_spam_type_from_metadata_view(spark):
    rng = random.Random(13)

    def generate_text(kind):
        words = generate_words(rng, 60)
        if kind == "shouting":
            return "!! ".join(words).upper()
        return " ".join(words if kind == "good" else words[:20] * 3)

    # Of the deliberately corrupted texts, only the all-caps ones are labelled, but the repetitive ones share their source.
    doc_specs = (
        [("good", "press")] * 60
        + [("shouting", "farm")] * 60
        + [("good", "press"), ("looping", "farm")] * 150
    )
    docs = documents(
        spark,
        [
            (n, generate_text(kind), source)
            for n, (kind, source) in enumerate(doc_specs)
        ],
    )
    labels = make_df(spark, [(n, int(n < 60)) for n in range(120)], LABEL_SCHEMA)
    held_out = documents(
        spark,
        [
            (n, generate_text("looping" if n % 2 else "good"), "elsewhere")
            for n in range(40)
        ],
    )

    baseline_rows, co_trained_rows = (
        co_train(docs, labels, CoTrainingConfig(exchanges=n)).score(held_out).collect()
        for n in (0, 2)
    )
    assert sum(row.keep for row in baseline_rows) > 35
    assert [row.keep for row in co_trained_rows] == [
        row.doc_id % 2 == 0 for row in co_trained_rows
    ]


def test_scores_match_single_process_co_training(spark):
    rng, n_labelled = random.Random(26), 90
    is_good = np.array([rng.random() < 0.6 for _ in range(300)])
    # The low-quality texts are deliberately corrupted to varying degrees, and mostly come from one source.
    texts = [
        " ".join(
            generate_words(rng, 40) + ["$$$"] * (0 if good else rng.randint(1, 30))
        )
        for good in is_good
    ]
    sources = [
        ("farm", "press")[int(good != (rng.random() < 0.03))] for good in is_good
    ]
    docs = documents(spark, zip(range(300), texts, sources, strict=True))
    sort_keys = col("doc_id") >= n_labelled, xxhash64(lit(0), "doc_id", "text")
    table = (
        docs.orderBy(*sort_keys)
        .select("doc_id", document_views().alias("views"))
        .toArrow()
    )
    doc_ids = table["doc_id"].to_numpy()
    views = to_feature_matrices(table["views"].combine_chunks())

    prior_logit = np.log(is_good[:n_labelled].sum() / (~is_good[:n_labelled]).sum())
    labels_by_view = [dict(enumerate(is_good[doc_ids[:n_labelled]])) for _ in views]
    for _ in range(3):
        logits_by_view = [
            fit_calibrated(
                view[list(view_labels)],
                np.array(list(view_labels.values())),
                n_labelled,
                penalty,
            ).log_odds(view)
            for view, view_labels, penalty in zip(
                views, labels_by_view, L2_PENALTIES, strict=True
            )
        ]
        combined_logits = sum(logits_by_view) - prior_logit
        pseudo_label_counts = [
            len(view_labels) - n_labelled for view_labels in labels_by_view
        ]
        for logits, view_labels in zip(
            logits_by_view, reversed(labels_by_view), strict=True
        ):
            for row_index in np.flatnonzero(
                (np.abs(logits) >= np.log(9)) & (logits * combined_logits > 0)
            ):
                view_labels.setdefault(row_index, logits[row_index] > 0)

    labels = make_df(spark, enumerate(is_good[:n_labelled].astype(int)), LABEL_SCHEMA)
    model = co_train(docs, labels, CoTrainingConfig(exchanges=2))
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert model.pseudo_labels == pseudo_label_counts and min(pseudo_label_counts) > 0
    assert [scores[doc_id] for doc_id in doc_ids] == pytest.approx(
        sigmoid(combined_logits), abs=1e-4
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(14)
    # Every other text is deliberately corrupted.
    rows = [
        (n, ("### " if n % 2 else " ").join(generate_words(rng, 50)), "en", "web", 250)
        for n in range(60)
    ]
    good_text = rows[0][1]
    edge_cases = [
        (100, None, "en", "web", 5),
        (101, " ", None, None, None),
        (None, good_text, None, None, -7),
        rows[0],
        rows[1],
    ]
    edge_cases.append((102, " ".join(generate_words(rng, 100_000)), "xx", "new", 2**62))
    docs = with_conflicting_columns(make_df(spark, rows + edge_cases, DOCUMENT_SCHEMA))
    labels = make_df(
        spark,
        [(n, 1 - n % 2) for n in range(50)] + [(0, 0), (50, None), (None, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    scored_rows = (
        co_train(docs, labels, CoTrainingConfig(max_labels=30, exchanges=1))
        .score(docs)
        .collect()
    )
    assert [row.keep for row in scored_rows] == [True, False] * 30 + [
        False,
        False,
        True,
        True,
        False,
        True,
    ]


def test_single_class_training_rejects_only_empty_documents(spark):
    docs = documents(spark, [(1, "some words"), (2, "other words"), (3, "")])
    scored_df = co_train(docs, make_df(spark, [(1, 0)], LABEL_SCHEMA)).score(docs)
    assert scored_df.select("score", "keep").collect() == [
        (0.5, True),
        (0.5, True),
        (0.0, False),
    ]


def test_calibration_corrects_for_overfitting():
    rng = np.random.default_rng(15)
    features = rng.normal(size=(600, 80))
    targets = rng.random(300) < 0.8
    predicted = sigmoid(
        fit_calibrated(features[:300], targets, 300, penalty=0.01).log_odds(
            features[300:]
        )
    )
    assert predicted == pytest.approx(targets.mean(), abs=0.12)
