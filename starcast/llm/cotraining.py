"""A document quality classifier trained with co-training (Blum and Mitchell 1998).

One classifier uses a document's content and the other its page metadata. In each round both score
all unlabelled documents, and each passes a sample of its high-confidence predictions to the other as
pseudo-labels. Both are calibrated on ground-truth labels, so their log-odds can be summed into one
score to which an uninformative view contributes little.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    stack,
    tanh,
    when,
    xxhash64,
)

from starcast.llm.corpus import DOCUMENT_COLUMNS, text_or_empty
from starcast.llm.logistic import LinearModel, fit_calibrated, logit
from starcast.llm.quality_views import VIEWS, document_views, to_feature_matrices
from starcast.llm.sampling import salted_top_per_group, sample_by_id
from starcast.storage.scratch import discard, materialize

# L2 regularisation strength for each view.
L2_PENALTIES = (0.02, 10.0)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on a seeded sample of at most ``max_labels`` labelled documents. In each
    of the ``exchanges`` rounds, each classifier produces at most ``per_exchange`` new pseudo-labels,
    sampled from all documents whose predicted class has a probability of at least ``confidence``.
    """

    max_labels: int = 8000
    exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.9
    seed: int = 0


class QualityModel(NamedTuple):
    """A calibrated classifier per view, the prior log-odds, and the number of pseudo-labels each view received."""

    classifiers: Sequence[LinearModel] = ()
    prior: float = 0.0
    pseudo_labels: Sequence[int] = ()

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the document columns, ``content_score``, ``metadata_score``, their combined ``score`` and ``keep``.

        Scores are probabilities of good quality, and ``keep`` is true when ``score`` is at least ``threshold``.
        Documents with null or blank text score 0, and an untrained model scores all others 0.5. Null
        metadata is treated as a distinct value. Each row is scored independently, on its full text
        without truncation. Other columns are dropped regardless of their names.
        """
        scored = docs.select(
            *DOCUMENT_COLUMNS, self._log_odds(document_views()).alias("odds")
        )
        score = when(_has_words(), _sigmoid(self._combined("odds"))).otherwise(0.0)
        return scored.select(
            *DOCUMENT_COLUMNS,
            *(
                _sigmoid(col("odds")[view_index]).alias(f"{view}_score")
                for view_index, view in enumerate(VIEWS)
            ),
            score.alias("score"),
            (score >= threshold).alias("keep"),
        )

    def _log_odds(self, views: Column) -> Column:
        classifiers = self.classifiers

        @arrow_udf("array<double>")
        def log_odds(batch: pa.Array) -> pa.Array:
            logits = np.column_stack(
                list(map(LinearModel.log_odds, classifiers, to_feature_matrices(batch)))
            )
            return pa.FixedSizeListArray.from_arrays(logits.ravel(), len(VIEWS)).cast(
                pa.list_(pa.float64())
            )

        return log_odds(views) if classifiers else lit([0.0] * len(VIEWS))

    def _combined(self, odds_col: str) -> Column:
        """Sum the views' log-odds, assuming conditional independence. Both include the prior, so subtract it once."""
        return col(odds_col)[0] + col(odds_col)[1] - self.prior

    def confident_labels(self, unlabelled: DataFrame, confidence: float) -> DataFrame:
        """Return a row per confident prediction that agrees with the combined score, with its ``teacher`` view and ``label``."""
        scored = unlabelled.withColumn("odds", self._log_odds(col("views")))
        # The filter below must not reference the odds column directly, or Spark would evaluate the UDF twice per row.
        stack_args = (
            lit(0),
            col("odds")[0],
            self._combined("odds"),
            lit(1),
            col("odds")[1],
            self._combined("odds"),
        )
        predictions = scored.select(
            *unlabelled.columns,
            stack(lit(2), *stack_args).alias("teacher", "opinion", "combined"),
        )
        is_confident = (F.abs("opinion") >= logit(confidence)) & (
            col("opinion") * col("combined") > 0
        )
        return predictions.filter(is_confident).select(
            *unlabelled.columns, "teacher", (col("opinion") > 0).alias("label")
        )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a quality model on ``docs`` and ``labels``, where ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1.

    Null labels, conflicting labels for the same id and labels with no matching document are ignored. Documents
    with blank text are excluded from training, those with a null id are treated as unlabelled, and duplicate rows
    count once. Returns an untrained model if either class has no labelled examples, including on empty input.
    """
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text").alias("lot")
    features = materialize(
        docs.filter(_has_words()).select(
            "doc_id", doc_hash, document_views().alias("views")
        )
    )
    sampled_labels = _sample_labels(features, labels, config)
    labelled = _collect_examples(
        features.join(broadcast(sampled_labels), "doc_id"), config.max_labels
    )
    true_labels = labelled["label"].to_numpy()

    model = QualityModel()
    if 0 < true_labels.sum() < len(true_labels):
        unlabelled = features.join(
            broadcast(sampled_labels), "doc_id", "left_anti"
        ).drop("doc_id")
        training_sets = [labelled] * len(VIEWS)
        model = _fit_views(training_sets, len(true_labels))
        for round_index in range(config.exchanges):
            training_sets = _exchange_pseudo_labels(
                model, unlabelled, training_sets, round_index, config
            )
            model = _fit_views(training_sets, len(true_labels))
    discard(features, sampled_labels)
    return model


def _sample_labels(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Materialize ``doc_id`` and ``label`` for at most ``max_labels`` documents, a sample small enough to broadcast."""
    positive_rates = labels.groupBy("doc_id").agg(
        avg((col("quality").cast("double") > 0).cast("int")).alias("share")
    )
    consistent_labels = positive_rates.filter("share IN (0, 1)").selectExpr(
        "doc_id", "share = 1 AS label"
    )
    matched_labels = materialize(
        consistent_labels.join(features.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        sample_by_id(matched_labels, "doc_id", config.max_labels, config.seed)
    )
    discard(matched_labels)
    return sampled_labels


def _collect_examples(df: DataFrame, limit: int) -> pa.Table:
    return (
        df.select("lot", "views", "label")
        .distinct()
        .orderBy("lot", "views")
        .limit(limit)
        .toArrow()
    )


def _exchange_pseudo_labels(
    model: QualityModel,
    unlabelled: DataFrame,
    training_sets: list[pa.Table],
    round_index: int,
    config: CoTrainingConfig,
) -> list[pa.Table]:
    """Extend each view's training set with a new sample of the other view's high-confidence pseudo-labels."""
    confident = model.confident_labels(unlabelled, config.confidence)
    order_by = [xxhash64(lit(round_index), "lot"), "views"]
    sampled = (
        salted_top_per_group(confident, "teacher", order_by, config.per_exchange)
        .toArrow()
        .sort_by("place")
    )
    extended_sets = []
    for view_index, examples in enumerate(training_sets):
        pseudo_labelled = sampled.filter(
            sampled["teacher"].to_numpy() != view_index
        ).select(examples.column_names)
        merged = pa.concat_tables(
            [examples, pseudo_labelled], promote_options="default"
        )
        extended_sets.append(
            merged.take(
                np.sort(np.unique(merged["lot"].to_numpy(), return_index=True)[1])
            )
        )
    return extended_sets


def _fit_views(training_sets: list[pa.Table], n_labelled: int) -> QualityModel:
    """Fit a classifier per view on its training set, whose first ``n_labelled`` rows have ground-truth labels."""
    classifiers = []
    for view_index, examples in enumerate(training_sets):
        features = to_feature_matrices(examples["views"].combine_chunks())[view_index]
        classifiers.append(
            fit_calibrated(
                features,
                examples["label"].to_numpy(),
                n_labelled,
                L2_PENALTIES[view_index],
            )
        )
    prior = logit(training_sets[0]["label"].to_numpy()[:n_labelled].mean())
    return QualityModel(
        classifiers, prior, [len(examples) - n_labelled for examples in training_sets]
    )


def _has_words() -> Column:
    return text_or_empty().rlike(r"\S")


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
