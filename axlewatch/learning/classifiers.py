"""Fitted classifiers with a common interface that maps ``features`` to one score per class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Protocol

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    col,
    concat,
    exp,
    lit,
    transform,
    zeroifnull,
    zip_with,
)

from axlewatch.functions.core import json_literal
from axlewatch.functions.numbers import clamp
from axlewatch.learning.groves import Grove, sum_tree_outputs, sum_tree_votes
from axlewatch.learning.kernels import KernelMap
from axlewatch.session import run_concurrently

SCORES_COLUMN = "class_scores"
# Log-odds are clamped to this magnitude so that probabilities do not underflow to zero.
_MAX_LOG_ODDS = 700.0
# Limit concurrent saves and loads, as each needs several times the ensemble's size in memory.
_ENSEMBLE_BATCH_SIZE = 2


class Classifier(Protocol):
    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Add ``evidence``: a non-negative score for each class, proportional to its probability."""

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write any model artifacts to ``path`` and return the JSON-serializable state that ``load`` needs."""


def best_class(scores: Column) -> Column:
    """Return the index of the highest score. Ties go to the lowest index."""
    return array_position(scores, array_max(scores)).cast("int") - 1


def classify(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``class_scores``, which sum to 1, and the index of the highest-scoring class as ``prediction``."""
    return evidence_to_predictions(classifier.with_evidence(df))


def evidence_to_predictions(df: DataFrame) -> DataFrame:
    """Replace ``evidence`` with normalized ``class_scores`` and a ``prediction``."""
    return (
        df.withColumn(
            "total_evidence", aggregate("evidence", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn(
            SCORES_COLUMN,
            transform("evidence", lambda score: score / col("total_evidence")),
        )
        .withColumn("prediction", best_class(col(SCORES_COLUMN)))
        .drop("evidence", "total_evidence")
    )


def _apply_model(model, df: DataFrame, vector: Column, output_col: str) -> DataFrame:
    """Run a Spark ML model on ``vector`` and add its ``output_col`` as the array column ``result``."""
    scored_df = model.transform(df.withColumn("vector", vector))
    return scored_df.select(*df.columns, vector_to_array(output_col).alias("result"))


@dataclass(frozen=True)
class Forest:
    """A random forest trained as several sub-ensembles. All trees have equal weight."""

    groves: Sequence[Grove]

    def with_evidence(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "evidence", sum_tree_votes(df.sparkSession, self.groves, col("features"))
        )

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        tasks = [
            partial(ensemble.save, spark, f"{path}/grove-{index}")
            for index, ensemble in enumerate(self.groves)
        ]
        run_concurrently(spark, tasks, _ENSEMBLE_BATCH_SIZE)
        return {"groves": len(self.groves), "as_arrays": True}

    @classmethod
    def load(cls, spark: SparkSession, path: str, state: Mapping[str, Any]) -> Forest:
        """Load a forest saved as arrays or, for backward compatibility, as Spark ML models."""
        loader = Grove.load if state.get("as_arrays") else Grove.load_model
        tasks = [
            partial(loader, spark, f"{path}/grove-{index}")
            for index in range(state["groves"])
        ]
        return cls(run_concurrently(spark, tasks, _ENSEMBLE_BATCH_SIZE))


def append_class_indicators(
    features: Column, class_index: Column, class_count: int
) -> Column:
    """Append a one-hot encoding of ``class_index`` to ``features``, for a binary one-vs-rest model."""
    return concat(
        features,
        array(*[(class_index == index).cast("double") for index in range(class_count)]),
    )


@dataclass(frozen=True)
class BoostedGrove:
    """Gradient-boosted trees. For multiclass problems, a single binary model scores each class one-vs-rest."""

    grove: Grove
    class_count: int

    def with_evidence(self, df: DataFrame) -> DataFrame:
        class_indicators = (
            np.eye(self.class_count).tolist() if self.class_count > 2 else [[]]
        )
        raw_margins = sum_tree_outputs(
            df.sparkSession, self.grove, col("features"), class_indicators
        )
        margins = col("margins")
        if self.class_count == 2:
            margins = array(-margins[0], margins[0])
        probabilities = transform(
            margins,
            lambda x: 1 / (1 + exp(clamp(-2 * x, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))),
        )
        return (
            df.withColumn("margins", raw_margins)
            .withColumn("evidence", probabilities)
            .drop("margins")
        )

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.grove.save(spark, f"{path}/grove")
        return {"class_count": self.class_count}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, state: Mapping[str, Any]
    ) -> BoostedGrove:
        return cls(Grove.load(spark, f"{path}/grove"), state["class_count"])


@dataclass(frozen=True)
class Boosted:
    """Like ``BoostedGrove``, for boosted trees that were published as a Spark ML model."""

    model: GBTClassificationModel
    class_count: int

    def with_evidence(self, df: DataFrame) -> DataFrame:
        if self.class_count == 2:
            scored_df = _apply_model(
                self.model, df, array_to_vector("features"), "probability"
            )
            return scored_df.withColumnRenamed("result", "evidence")
        df = df.withColumn("evidence", json_literal([], "array<double>"))
        for class_index in range(self.class_count):
            vector = array_to_vector(
                append_class_indicators(
                    col("features"), lit(class_index), self.class_count
                )
            )
            scored_df = _apply_model(self.model, df, vector, "probability")
            df = scored_df.withColumn(
                "evidence", array_append("evidence", col("result")[1])
            ).drop("result")
        return df

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.model.save(f"{path}/trees")
        return {"class_count": self.class_count}

    @classmethod
    def load(cls, spark: SparkSession, path: str, state: Mapping[str, Any]) -> Boosted:
        return cls(GBTClassificationModel.load(f"{path}/trees"), state["class_count"])


def dot(features: Column, weights: Sequence[float]) -> Column:
    products = zip_with(
        features,
        json_literal(list(weights), "array<double>"),
        lambda value, weight: value * weight,
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class Linear:
    """A classifier with one margin per class, linear in the features or in their kernel map.

    For logistic regression, the softmax of the margins gives probabilities. An SVM needs the Platt scaling parameters
    in ``curves``: ``A`` and ``B`` of 1 / (1 + exp(A * margin + B)) per class, or ``None`` for an unseen class.
    """

    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    kernel: KernelMap | None = None
    curves: Sequence[Sequence[float] | None] | None = None

    @classmethod
    def two_class(cls, weights: Sequence[float], intercept: float) -> Linear:
        return cls([[0.0] * len(weights), list(weights)], [0.0, intercept])

    def with_margins(self, df: DataFrame) -> DataFrame:
        features = col("features")
        if self.kernel:
            products = self.kernel.followed_by(self.weights).apply(features)
        else:
            products = array(
                *[dot(features, row) if any(row) else lit(0.0) for row in self.weights]
            )
        intercepts = json_literal(list(self.intercepts), "array<double>")
        return df.withColumn(
            "margins",
            zip_with(products, intercepts, lambda product, bias: product + bias),
        )

    def evidence_from(self, margins: Column) -> Column:
        if not self.curves:
            return transform(margins, lambda margin: exp(margin - array_max(margins)))

        def calibrate(margin: Column, params: Column) -> Column:
            return zeroifnull(
                1
                / (
                    1
                    + exp(
                        clamp(
                            params[0] * margin + params[1],
                            -_MAX_LOG_ODDS,
                            _MAX_LOG_ODDS,
                        )
                    )
                )
            )

        return zip_with(
            margins, json_literal(self.curves, "array<array<double>>"), calibrate
        )

    def with_evidence(self, df: DataFrame) -> DataFrame:
        return (
            self.with_margins(df)
            .withColumn("evidence", self.evidence_from(col("margins")))
            .drop("margins")
        )

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, state: Mapping[str, Any]) -> Linear:
        return cls(
            **{**state, "kernel": state["kernel"] and KernelMap(**state["kernel"])}
        )


CLASSIFIER_TYPES = {
    cls.__name__: cls for cls in (Forest, BoostedGrove, Boosted, Linear)
}
